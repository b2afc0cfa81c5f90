"""Resolve company name variants to a canonical employer, so rankings and profiles count it once."""

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    exists,
    explode,
    greatest,
    length,
    levenshtein,
    lit,
    lower,
    nullif,
    overlay,
    regexp_replace,
    replace,
    reverse,
    sequence,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    trim,
    when,
    xxhash64,
)

from vacancylens.functions.geography import clean_city
from vacancylens.functions.values import ColumnOrName, evaluate_once, null_if_empty
from vacancylens.operators.graph import connected_components
from vacancylens.operators.relational import (
    keep_first,
    salted_left_join,
    get_shuffle_partitions,
    top_k,
    union_all,
)
from vacancylens.sources.scratch import materialize
from vacancylens.vocabulary import UNKNOWN_COMPANY

# Legal-form suffixes, with dots removed and umlauts transliterated.
LEGAL_FORM_WORDS = (
    "gmbh",
    "ggmbh",
    "mbh",
    "gesmbh",
    "ag",
    "se",
    "kg",
    "kgaa",
    "ohg",
    "gbr",
    "ug",
    "eg",
    "ev",
    "ek",
    "und co",
    "co",
    "haftungsbeschraenkt",
    "haftungsbeschrankt",
    "aktiengesellschaft",
    "ltd",
    "inc",
    "llc",
    "plc",
    "sa",
    "sarl",
    "bv",
)
# Standard ASCII transliterations of German letters.
_TRANSLITERATIONS = {"ä": "ae", "ö": "oe", "ü": "ue", "ß": "ss"}

# Maps each accented Latin letter to its base letter.
_ACCENTED = {
    letter: base
    for letter in map(chr, range(0xC0, 0x250))
    if letter.islower() and (base := unicodedata.normalize("NFD", letter)[0]) != letter
}


def name_key(company: ColumnOrName) -> Column:
    """Build a lowercase match key by stripping accents, punctuation, whitespace and legal form.

    Umlauts are transliterated, so "Müller" and "Mueller" share a key, but "Muller" does not.
    """
    key = regexp_replace(lower(company), "(?<=[aou])\N{COMBINING DIAERESIS}", "e")
    for letter, replacement in _TRANSLITERATIONS.items():
        key = replace(key, lit(letter), lit(replacement))
    key = translate(key, "".join(_ACCENTED), "".join(_ACCENTED.values()))
    key = regexp_replace(key, r"[\p{M}.]", "")
    key = trim(regexp_replace(key, r"[^\p{L}\p{N}]+", " "))
    key = regexp_replace(key, f"(?: (?:{'|'.join(LEGAL_FORM_WORDS)})){{1,5}}$| ", "")
    return coalesce(nullif(key, lit("")), company)


def resolve_names(*tables: DataFrame, dominance: int = 10) -> DataFrame:
    """Return one row per company spelling in the tables, with its canonical ``employer``.

    Spellings with the same ``name_key`` form one employer, named after its most frequent spelling. A
    key of any length that is one typo away from another, or lacks its umlauts, is merged into it only
    if the other is at least ``dominance`` times as frequent and advertises the same title in the
    same city. ``match`` records which rule applied.
    The placeholder for a missing company name is excluded.
    """
    postings = union_all(
        [table.select("company", "link", "title", "location") for table in tables]
    )
    postings = postings.filter(~col("company").isin("", UNKNOWN_COMPANY))
    company_counts = postings.groupBy("company").agg(
        count_distinct(null_if_empty("link")).alias("postings")
    )
    spellings = materialize(
        company_counts.withColumn("key", name_key("company")), "spellings"
    )

    components = connected_components(_typo_edges(postings, spellings, dominance))
    members = spellings.join(
        components.withColumnRenamed("node", "key"), "key", "left"
    ).withColumn("component", coalesce("component", "key"))
    canonical = F.min(struct(-col("postings"), "company", "key"))
    employers = members.groupBy("component").agg(
        canonical.alias("usual"), F.sum("postings").alias("employer_postings")
    )
    match_type = (
        when(col("company") == col("usual.company"), "usual")
        .when(col("key") == col("usual.key"), "same_key")
        .otherwise("typo")
    )
    return salted_left_join(
        members, employers, ["component"], spread_by="company"
    ).select(
        "company",
        col("usual.company").alias("employer"),
        match_type.alias("match"),
        "postings",
        "employer_postings",
    )


def _variant_hashes(key: Column) -> Column:
    """Return hashes of the key, its single-character deletions and its form without umlauts.

    Keys one typo apart share a variant, as do some that are two apart. Every variant includes the
    key's digits, because "Werk 1" and "Werk 2" are not typos of each other.
    """
    deletion_hashes = evaluate_once(
        regexp_replace(key, r"\D+", ""),
        lambda digits: transform(
            sequence(lit(1), length(key) + 1),
            lambda pos: xxhash64(digits, overlay(key, lit(""), pos, 1)),
        ),
    )
    return array_union(
        deletion_hashes, array(xxhash64(regexp_replace(key, "([aou])e", "$1")))
    )


def _with_variants(keys: DataFrame, key: Column) -> DataFrame:
    """Explode each distinct key into one row per ``variant``, repartitioning first to allow for the fan-out."""
    distinct_keys = (
        keys.select(key).repartition(get_shuffle_partitions(keys), key).distinct()
    )
    return distinct_keys.withColumn("variant", explode(_variant_hashes(key)))


def _prevent_broadcast(names: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that the next join broadcasts neither side.

    Spark estimates both names and their exploded variants from the names' compressed size, so a
    broadcast would collect a table on the driver that is up to 100 times larger than estimated.
    """
    return names.hint("merge")


def _is_one_typo_apart(left: Column, right: Column) -> Column:
    """Check whether keys differ by one insertion, deletion, substitution or transposition, or by missing umlauts."""

    def is_transposition(pos: Column) -> Column:
        return overlay(left, reverse(substring(left, pos, 2)), pos, 2) == right

    normalized_left, normalized_right = (
        regexp_replace(key, "([aou])e", "$1") for key in (left, right)
    )
    has_transposition = exists(sequence(lit(1), length(left)), is_transposition)
    return (
        (levenshtein(left, right, 1) >= 0)
        | (normalized_left == normalized_right)
        | has_transposition
    )


def _typo_edges(postings: DataFrame, spellings: DataFrame, dominance: int) -> DataFrame:
    """Build edges from each rare, misspelled key to the frequent key that it matches.

    Keys are blocked by variant, title and city, and compared only with their block's most frequent key.
    """
    key = col("key")
    # Repartition explicitly: Spark would size tasks by the keys and ignore the fan-out into variants.
    key_counts = spellings.repartition(get_shuffle_partitions(spellings), key).groupBy(
        key
    )
    key_counts = key_counts.agg(F.sum("postings").alias("postings"))
    variants = materialize(
        key_counts.withColumn("variant", explode(_variant_hashes(key))), "variants"
    )
    dominance_flags = variants.groupBy("variant").agg(
        (F.max("postings") >= dominance * F.min("postings")).alias("uneven")
    )
    candidates = variants.join(dominance_flags.filter("uneven"), "variant", "left_semi")

    offers = postings.select("company", "title", "location").distinct()
    evidence = (
        offers.join(
            _prevent_broadcast(spellings.select("company", key)).join(
                candidates, "key"
            ),
            "company",
        )
        .withColumns({"title": lower("title"), "city": clean_city("location")})
        .drop("company", "location")
    )
    evidence = materialize(evidence.dropna().distinct(), "typos")
    blocking_keys = ["variant", "title", "city"]
    top_keys = evidence.groupBy(*blocking_keys).agg(
        F.max(struct("postings", key)).alias("leader")
    )
    rare_keys = salted_left_join(
        evidence, top_keys, blocking_keys, spread_by="key"
    ).filter(col("leader.postings") >= dominance * greatest("postings", lit(1)))
    matches = keep_first(
        rare_keys.filter(_is_one_typo_apart(key, col("leader.key"))),
        ["key"],
        [desc("leader")],
    )
    return matches.select(key.alias("a"), col("leader.key").alias("b"))


def match_typed_names(
    source: DataFrame, *board_tables: DataFrame, min_shared: float = 0.5
) -> DataFrame:
    """Return one row per spelling in ``source``, with the matching job board ``employer`` or null.

    The board's names are trusted, so frequency is ignored. A spelling with no exact key match is
    matched to a key one typo away if that key also advertises at least ``min_shared`` of the
    spelling's offers (distinct title and city pairs). Ties go to the smaller key.
    """

    def get_distinct_offers(*tables: DataFrame) -> DataFrame:
        postings = (
            union_all(
                [table.select("company", "title", "location") for table in tables]
            )
            .dropna()
            .distinct()
        )
        # Portals often append a slogan after a dash.
        title = substring_index(lower("title"), " - ", 1)
        return postings.select(
            name_key("company"), title, clean_city("location")
        ).distinct()

    employers = resolve_names(*board_tables).select(
        name_key("company").alias("meant"), "employer"
    )
    employers = materialize(employers.distinct(), "employers")
    spellings = (
        source.filter(~trim("company").isin("", UNKNOWN_COMPANY))
        .groupBy("company")
        .count()
    )
    spellings = materialize(
        spellings.withColumn("key", name_key("company")), "spellings"
    )

    key, board_key = col("key"), col("meant")
    unmatched = spellings.join(
        _prevent_broadcast(employers), key == board_key, "left_anti"
    )
    pairs = _with_variants(unmatched, key).join(
        _prevent_broadcast(_with_variants(employers, board_key)), "variant"
    )
    pairs = (
        pairs.filter(_is_one_typo_apart(key, board_key))
        .select(key, board_key)
        .distinct()
    )
    source_offers = (
        get_distinct_offers(source).toDF("key", "title", "city").join(pairs, "key")
    )
    board_offers = (
        get_distinct_offers(*board_tables)
        .toDF("meant", "title", "city")
        .withColumn("shared", lit(True))
    )
    overlap = source_offers.join(
        board_offers, ["meant", "title", "city"], "left"
    ).groupBy(key, board_key)
    overlap = overlap.agg((count("shared") / count("*")).alias("share")).filter(
        col("share") >= min_shared
    )
    typos = keep_first(overlap, ["key"], [desc("share"), board_key])

    match_type = when(col("share").isNotNull(), "typo").when(
        col("employer").isNotNull(), "same_key"
    )
    matched = spellings.join(typos, "key", "left").withColumn(
        "meant", coalesce(board_key, key)
    )
    return matched.join(_prevent_broadcast(employers), "meant", "left").select(
        "company", "employer", match_type.alias("match"), col("count").alias("postings")
    )


def apply_canonical_names(df: DataFrame, names: DataFrame, spread_by: str) -> DataFrame:
    """Replace ``company`` with its employer from ``resolve_names``, leaving unmatched spellings unchanged."""
    joined = salted_left_join(
        df, names.select("company", "employer"), ["company"], spread_by
    )
    return joined.withColumn("company", coalesce("employer", "company")).select(
        *df.columns
    )


def rank_employers(postings: DataFrame, names: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` employers by posting count, with the number of spellings of each."""
    spellings = postings.groupBy("company").count()
    totals = (
        apply_canonical_names(spellings, names, spread_by="company")
        .groupBy("company")
        .agg(F.sum("count").alias("postings"), count("*").alias("spellings"))
    )
    return top_k(totals, "company", "postings", k).select(
        "company", "rank", "postings", "spellings"
    )
