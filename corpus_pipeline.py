"""Turn raw documents into token ids: language filtering, near-deduplication, decontamination, redaction, BPE.

    spark-submit corpus_pipeline.py <folder with documents and benchmark> <new output folder>

Each stage reads the previous stage's output, and its result is materialized in the shared
folder before the next stage starts. Every stage except the last preserves its input columns,
including any extra ones. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from vacancylens.llm.columns import unique_column_name, to_utf8_bytes
from vacancylens.llm.decontamination import drop_contaminated
from vacancylens.llm.language import filter_by_language, train_language_model
from vacancylens.llm.secret_scan import redact_secrets, train_default_forest
from vacancylens.llm.shuffles import store
from vacancylens.llm.simhash import drop_near_duplicates
from vacancylens.llm.tables import load_tokenizer, read_table
from vacancylens.session import build_session


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is mostly in a language not present in ``lang``.

    The model is trained on all labelled rows. Retained rows with no ``lang`` get the predicted language.
    """
    return filter_by_language(docs, train_language_model(docs), fill="lang")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash cluster, and deduplicate identical rows."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a tag, using ``source`` as the path, and recompute ``n_chars`` for modified texts.

    No rows are dropped: null and empty texts pass through unchanged, and duplicate rows are each redacted.
    """
    original_col = unique_column_name(docs, "original")
    redacted_df = redact_secrets(
        docs.withColumn(original_col, col("text")),
        train_default_forest(spark),
        path="source",
    )
    n_chars = when(col("text") != col(original_col), length("text")).otherwise(
        col("n_chars")
    )
    return redacted_df.withColumn("n_chars", n_chars).drop(original_col)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's id, language, source, ``token_ids``, ``n_tokens`` and ``lossless`` round-trip flag.

    A null text produces no tokens. The round trip is lossy only for text that is not valid UTF-8.
    """
    return docs.withColumn("bpe", load_tokenizer(spark).round_trip("text")).select(
        "doc_id",
        "lang",
        "source",
        col("bpe.ids").alias("token_ids"),
        size("bpe.ids").cast("long").alias("n_tokens"),
        (col("bpe.decoded") == to_utf8_bytes("text")).alias("lossless"),
    )


STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("secret_scan", redact_credentials),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
