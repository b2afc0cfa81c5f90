"""Token features of postings and the time-based train/test split shared by the models."""

from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    lit,
    pmod,
    transform,
    when,
    xxhash64,
)

from vacancylens.functions.technologies import stack, trim_labels
from vacancylens.vocabulary import REQUIREMENT_KEYWORDS

TOKEN_BUCKETS = 1 << 20


class Evaluation(NamedTuple):
    """Scores of a model and a constant baseline on the held-out rows."""

    metric: str
    held_out_rows: int
    model: float | None
    baseline: float | None


class Estimates(NamedTuple):
    """Predictions, one per held-out link, and their evaluation."""

    predictions: DataFrame
    evaluation: Evaluation


def split_by_first_seen(df: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split into training rows (first seen before ``cutoff``) and held-out rows (all others)."""
    is_training = col("first_seen") < lit(cutoff)
    return df.filter(is_training), df.filter(~is_training | col("first_seen").isNull())


def stored_stack() -> Column:
    """Return a history record's technology stack, trimming the stored labels first."""
    return stack(trim_labels("technologies"))


def prefix_tokens(prefix: str, tokens: Column) -> Column:
    """Prefix tokens with their source, so that a title word and a technology never collide."""
    return transform(tokens, lambda token: concat(lit(f"{prefix}="), token))


def skill_tokens() -> Column:
    """Return tokens for a history record's technologies and true requirement flags."""
    flags = array_compact(
        array(*(when(col(flag), flag) for flag in REQUIREMENT_KEYWORDS))
    )
    return concat(prefix_tokens("technology", stored_stack()), flags)


def fit_vectorizer(
    training: DataFrame, buckets: int = TOKEN_BUCKETS
) -> Callable[[DataFrame], DataFrame]:
    """Fit a vectorizer and return a function that encodes ``tokens`` as a sparse binary ``features`` vector.

    Tokens are hashed into ``buckets``, and each bucket in use gets a feature index. This bounds the
    size of the models, which are broadcast, without dropping rare tokens.
    """
    hashed = transform(
        "tokens", lambda token: pmod(xxhash64(token), lit(buckets)).cast("string")
    )
    # A vectorizer needs at least one token, even if no row has any.
    placeholder = training.sparkSession.range(1, numPartitions=1).select(array(lit("")))
    vectorizer = CountVectorizer(
        inputCol="buckets", outputCol="features", binary=True, vocabSize=buckets + 1
    )
    model = vectorizer.fit(training.select(hashed.alias("buckets")).union(placeholder))
    return lambda df: model.transform(df.withColumn("buckets", hashed)).drop("buckets")
