"""Queries that run each corpus operator on a full table from a data folder, reducing large outputs to digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from vacancylens.llm.chat import (
    format_conversations,
    parse_turns,
    split_by_turn_limit,
    add_text_parts,
    extract_loss_text,
)
from vacancylens.llm.columns import to_utf8_bytes
from vacancylens.llm.decontamination import find_contamination
from vacancylens.llm.language import identify_languages, train_language_model
from vacancylens.llm.merkle import (
    DOCUMENT_FIELDS,
    build_manifest,
    compute_root_from_proof,
    leaf_digest,
)
from vacancylens.llm.pii import BASE_KINDS, find_personal_data, train_default_model
from vacancylens.llm.prefix_trie import build_trie, hash_ending_conversations
from vacancylens.llm.quality import THRESHOLD, score_quality, train_rules
from vacancylens.llm.repeats import remove_repeats
from vacancylens.llm.secret_scan import scan_secrets, train_default_forest
from vacancylens.llm.sharding import balance_shards, shard_manifest
from vacancylens.llm.simhash import near_duplicate_groups
from vacancylens.llm.tables import load_tokenizer, read_table
from vacancylens.llm.vector_search import build_index, search
from vacancylens.sources.scratch import create_scratch_folder

SHARDS = 8
FOLDS = 5
NEIGHBOURS = 20
QUERY_STRIDE = 20
SEGMENT_TURNS = 1024


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set excluded from training, or null if its id is null."""
    return crc32(col("doc_id").cast("string")) % FOLDS == 0


def _format_spans(spans: Column, label: str) -> Column:
    return array_join(
        transform(
            spans, lambda span: concat_ws(":", span[label], span["start"], span["end"])
        ),
        ",",
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching benchmark items."""
    annotated_docs = find_contamination(
        _read_texts(spark, folder), read_table(spark, folder, "benchmark")
    )
    return annotated_docs.select("doc_id", "contamination.*").select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts and a digest of each document's PII pattern matches, plus all spans as ``kind:start:end``."""
    base_spans = F.filter("pii.spans", lambda span: span["base"])

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_personal_data(_read_texts(spark, folder), train_default_model()).select(
        "doc_id",
        *map(count_matches, BASE_KINDS),
        sha2(_format_spans(base_spans, "kind"), 256).alias("base_sha256"),
        _format_spans(col("pii.spans"), "kind").alias("spans"),
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to one of eight shards balanced by byte size. ``slot`` is its position in the shard."""
    docs = _read_texts(spark, folder)
    slot_map = balance_shards(docs, create_scratch_folder(spark, "slot-map"), SHARDS)
    return shard_manifest(docs, slot_map).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    tokens = load_tokenizer(spark).round_trip("text", packed=True)
    return (
        _read_texts(spark, folder)
        .withColumn("tokens", tokens)
        .select(
            "doc_id",
            (length("tokens.ids") / 4).cast("long").alias("n_tokens"),
            sha2("tokens.ids", 256).alias("ids_sha256"),
            sha2("tokens.decoded", 256).alias("decoded_sha256"),
        )
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeats of at least 200 bytes; return each document's removal counts and a digest of what remains."""
    n_bytes = length(to_utf8_bytes("text")).cast("long")
    return remove_repeats(_read_texts(spark, folder)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("deduplicated.kept")).alias("n_removed"),
        size("deduplicated.removed").cast("long").alias("n_spans"),
        sha2("deduplicated.kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(_read_texts(spark, folder))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def chat_round_trip(
    turns: DataFrame, turns_per_segment: int = SEGMENT_TURNS
) -> DataFrame:
    """Format plain-text conversations, parse them back, and hash the parsed turns and the loss text.

    Conversations longer than ``turns_per_segment`` are formatted and parsed in segments across multiple
    tasks. A digest cannot be computed from independent parts, so the parsed segments are concatenated
    into one row before hashing. Segmentation does not affect the result.
    """
    short_convs, long_convs = split_by_turn_limit(
        add_text_parts(turns), turns_per_segment
    )
    unsegmented = _parse_formatted_examples(format_conversations(short_convs))
    segments = _parse_formatted_examples(
        format_conversations(long_convs, turns_per_segment=turns_per_segment), "segment"
    )

    def concat_segments(name: str) -> Column:
        sortable = struct(col("segment").isNull(), "segment", name)
        return array_join(sort_array(collect_list(sortable))[name], "").alias(name)

    totals = (F.sum(name).alias(name) for name in ("n_turns", "formatted_chars"))
    reassembled = segments.groupBy("conv_id").agg(
        concat_segments("transcript"), concat_segments("trained"), *totals
    )
    return unsegmented.unionByName(reassembled).select(
        "conv_id",
        "n_turns",
        sha2("transcript", 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _parse_formatted_examples(examples: DataFrame, *passthrough_cols: str) -> DataFrame:
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return examples.withColumn("turns", parse_turns(col("formatted"))).select(
        "conv_id",
        *passthrough_cols,
        size("turns").cast("long").alias("n_turns"),
        array_join(lines, "").alias("transcript"),
        extract_loss_text(col("formatted"), col("loss_spans")).alias("trained"),
        length("formatted").cast("long").alias("formatted_chars"),
    )


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's candidate count and the spans classified as secrets, as ``rule:start:end``."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    secrets = F.filter("secrets", lambda candidate: candidate["is_secret"])
    return scan_secrets(docs, train_default_forest(spark), path="source").select(
        "doc_id",
        size("secrets").cast("long").alias("n_candidates"),
        size(secrets).cast("long").alias("n_secrets"),
        (size(secrets) > 0).alias("has_secret"),
        array_max("secrets.probability").alias("top_probability"),
        _format_spans(secrets, "rule").alias("spans"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% marked ``held_out``.

    Rows with a null id belong to no fold: they get a prediction but are excluded from training.
    """
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", "lang", _is_held_out().alias("held_out")
    )
    model = train_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs.drop("lang"), model).select(
        "doc_id",
        "held_out",
        col("language.lang").alias("lang_pred"),
        "language.score",
        array_join("language.mixture.lang", ",").alias("languages"),
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 other vectors by inner product for each vector whose id is a multiple of 20."""
    vectors = read_table(spark, folder, "embeddings")
    return search(
        build_index(vectors),
        vectors.filter(col("vec_id") % QUERY_STRIDE == 0),
        NEIGHBOURS,
    )


def shared_prefixes(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return each prefix trie node with its totals and a digest of the ids of the conversations that end there."""
    trie = build_trie(turns, conversations)
    return trie.nodes.join(hash_ending_conversations(trie), "node", "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        coalesce("ends_sha256", sha2(lit(""), 256)).alias("ends_sha256"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a rule ensemble trained without the 20% marked ``held_out``."""
    docs = _read_texts(spark, folder)
    model = train_rules(
        docs, read_table(spark, folder, "labels").filter(~_is_held_out())
    )
    predicted = (col("quality.score") >= THRESHOLD).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", _is_held_out().alias("held_out"), "quality.score", predicted
    )


def verified_documents(docs: DataFrame, received_col: str) -> DataFrame:
    """Build the documents' Merkle manifest and verify the fields in each row's ``received_col`` struct against it."""
    received_digest = leaf_digest(
        [col(received_col)[name] for name in DOCUMENT_FIELDS]
    ).alias("claimed")
    manifest = build_manifest(
        docs.select(*DOCUMENT_FIELDS, received_digest), keep=["claimed"]
    )
    siblings = transform("proof", lambda step: concat(step["left"], step["right"]))
    with_roots = manifest.entries.select(
        "doc_id",
        "leaf",
        "subroot",
        lit(manifest.root).cast("string").alias("root"),
        sha2(array_join(siblings, ""), 256).alias("proof_sha256"),
        compute_root_from_proof("claimed").alias("folded_root"),
    )
    return with_roots.withColumn("verified", col("folded_root") == col("root"))
