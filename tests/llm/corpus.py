"""Small synthetic corpora for testing the corpus operators."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Names that collide with the operators' temporary and output columns.
CLASHING_NAMES = (
    "digest",
    "copy",
    "rank",
    "component",
    "fingerprint",
    "owner_high",
    "data",
    "start",
    "spans",
    "shard",
    "virtual_slot",
    "language",
    "contamination",
    "deduplicated_spans",
    "secrets",
    "pii",
    "_salt",
    "a.b",
    "parts",
    "size",
    "original",
    "bpe",
    "node",
    "depth",
    "slot",
    "tree",
    "leaf",
    "proof",
    "label",
    "_serial",
)

EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n "),
    (903, "Ünïcödé 漢字 \U0001f600 İSTANBUL\x00nul nbsp"),
    (904, "said twice"),
    (904, "said twice"),
    (904, "another text under the same id"),
    (None, "a text without an id"),
    (None, None),
]


def prose(
    seed: int, num_words: int, syllables: str = "ka to mi ra su ne lo pi an er"
) -> str:
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(rows, schema).coalesce(2)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CLASHING_NAMES))


def clashing_columns_preserved(rows: list, replaced: str | None = None) -> bool:
    return all(
        row[name] == name for row in rows for name in CLASHING_NAMES if name != replaced
    )
