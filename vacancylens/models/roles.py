"""Predict a posting's role from its required skills, for titles that are vague or misleading."""

import logging
from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, array_position, avg, col, count, lit

from vacancylens.functions.titles import job_role
from vacancylens.models.features import (
    Estimates,
    Evaluation,
    fit_vectorizer,
    skill_tokens,
    split_by_first_seen,
)
from vacancylens.sources.scratch import materialize
from vacancylens.vocabulary import OTHER_ROLE, ROLE_KEYWORDS

log = logging.getLogger(__name__)


def predict_roles(master: DataFrame, cutoff: date) -> Estimates:
    """Train on the postings first seen before ``cutoff`` and predict the role of all others.

    The title provides the label and is never a feature. Without training data, every posting gets
    the default role with chance-level confidence.
    """
    examples = master.select(
        "link",
        "first_seen",
        job_role("title").alias("job_role"),
        skill_tokens().alias("tokens"),
    )
    training, held_out = split_by_first_seen(examples, cutoff)
    role_counts = dict(training.groupBy("job_role").count().collect())
    roles = sorted(role_counts, key=lambda role: (-role_counts[role], role)) or [
        OTHER_ROLE
    ]
    if role_counts:
        classified = _classify(training, held_out, roles)
    else:
        log.warning(
            "no posting was first seen before %s; roles are not predicted but guessed",
            cutoff,
        )
        defaults = {
            "predicted_role": lit(OTHER_ROLE),
            "confidence": lit(1 / (len(ROLE_KEYWORDS) + 1)),
        }
        classified = held_out.withColumns(defaults)

    predictions = classified.select("link", "job_role", "predicted_role", "confidence")
    predictions = materialize(predictions, "predictions")
    scores = predictions.agg(
        count("*"),
        avg((col("job_role") == col("predicted_role")).cast("int")),
        avg((col("job_role") == roles[0]).cast("int")),
    )
    evaluation = Evaluation("accuracy", *scores.first())
    log.info("role model: %s", evaluation)
    return Estimates(predictions, evaluation)


def _classify(training: DataFrame, held_out: DataFrame, roles: list[str]) -> DataFrame:
    """Classify held-out rows with Bernoulli naive Bayes, which suits binary features and trains in one pass."""
    vectorize = fit_vectorizer(training)
    label = array_position(lit(roles), col("job_role")) - 1
    labelled = vectorize(training).withColumn("label", label)
    # With default smoothing, thousands of rare features absent from a posting would penalize minority classes.
    model = NaiveBayes(modelType="bernoulli", smoothing=0.05).fit(labelled)
    return model.transform(vectorize(held_out)).withColumns(
        {
            "predicted_role": lit(roles)[col("prediction").cast("int")],
            "confidence": array_max(vector_to_array(col("probability"))),
        }
    )
