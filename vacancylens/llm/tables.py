"""Input table and tokenizer loaders for the corpus jobs."""

import os
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from vacancylens.llm.bpe import Tokenizer, Vocabulary

RANK_FILE = "byte_bpe_50k.tiktoken"

_read_vocabulary = lru_cache(maxsize=1)(Vocabulary.read)


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{directory}/{name}.parquet")


def load_tokenizer(
    spark: SparkSession, directory: str | None = None, rank_file: str = RANK_FILE
) -> Tokenizer:
    """Load a tokenizer from a rank file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Tokenizer(
        spark,
        _read_vocabulary(
            os.path.join(directory or os.environ["TOKENIZER_DIR"], rank_file)
        ),
    )
