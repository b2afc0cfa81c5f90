"""Estimate annual salaries for the many postings that do not state one."""

import logging
import math
from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    count,
    exp,
    lit,
    lower,
    percentile_approx,
    regexp_extract_all,
    trim,
)

from vacancylens.functions.extraction import salary_midpoint
from vacancylens.functions.geography import clean_city, infer_country, postal_code
from vacancylens.functions.titles import job_role
from vacancylens.models.features import (
    Estimates,
    Evaluation,
    fit_vectorizer,
    prefix_tokens,
    skill_tokens,
    split_by_first_seen,
)
from vacancylens.sources.scratch import materialize

log = logging.getLogger(__name__)

# A salary that differs from the median by this factor gets half weight. Far more extreme values are
# monthly pay or not salaries at all, so their weight decays towards zero.
OUTLIER_FACTOR = 3.0
# Regularization strength: each coefficient shrinks towards zero as if this many postings had shown no effect.
PRIOR_ROWS = 3.0
# Fallback in euros, used with a warning only when no training row states a salary.
DEFAULT_SALARY = 60_000.0


def _feature_tokens() -> Column:
    categorical_features = {
        "role": job_role("title"),
        "level": lower(trim("experience_level")),
        "country": infer_country(postal_code("location")),
        "city": clean_city("location"),
    }
    words = regexp_extract_all(lower("title"), lit(r"[\p{L}\p{N}]+"), 0)
    return concat(
        array_compact(
            array(
                *(
                    concat(lit(f"{name}="), value)
                    for name, value in categorical_features.items()
                )
            )
        ),
        prefix_tokens("word", array_distinct(coalesce(words, array()))),
        skill_tokens(),
    )


def estimate_salaries(master: DataFrame, cutoff: date) -> Estimates:
    """Train on the salaries first seen before ``cutoff`` and estimate a salary for each held-out posting.

    Without training data, every estimate is ``DEFAULT_SALARY``.
    """
    examples = master.select(
        "link",
        "first_seen",
        salary_midpoint("salary_extracted").alias("stated_salary"),
        _feature_tokens().alias("tokens"),
    )
    salary = col("stated_salary")
    training, held_out = split_by_first_seen(examples, cutoff)
    labelled = materialize(
        training.filter(salary > 0).select(salary, "tokens"), "salaries"
    )
    row_count, median = labelled.agg(count("*"), percentile_approx(salary, 0.5)).first()
    if row_count:
        estimated = _fit_predict_ridge(
            labelled, held_out, median, PRIOR_ROWS / row_count
        )
    else:
        median = DEFAULT_SALARY
        log.warning(
            "no salary was first seen before %s; assuming %.0f for all", cutoff, median
        )
        estimated = held_out.withColumn("estimated_salary", lit(median))

    predictions = materialize(
        estimated.select("link", salary, "estimated_salary"), "predictions"
    )
    errors = predictions.filter(salary.isNotNull()).agg(
        count("*"),
        avg(F.abs(salary - col("estimated_salary"))),
        avg(F.abs(salary - median)),
    )
    evaluation = Evaluation("mean absolute error", *errors.first())
    log.info("salary model: %s", evaluation)
    return Estimates(predictions, evaluation)


def _fit_predict_ridge(
    training: DataFrame, held_out: DataFrame, median: float, penalty: float
) -> DataFrame:
    """Predict with weighted ridge regression on log salary, as level, location and role act multiplicatively.

    All salaries and tokens are used. The solver is iterative, so its memory use is linear rather
    than quadratic in the number of tokens.
    """
    label = F.log(col("stated_salary") / median)
    weight = 1 / (1 + F.pow(label / math.log(OUTLIER_FACTOR), 8))
    mean, mean_square = training.agg(
        *(F.sum(weight * label**power) / F.sum(weight) for power in (1, 2))
    ).first()
    # MLlib divides the penalty by the labels' standard deviation.
    scaled_penalty = penalty * math.sqrt(max(0, mean_square - mean**2))
    vectorize = fit_vectorizer(training)
    ridge = LinearRegression(
        solver="l-bfgs",
        weightCol="weight",
        regParam=scaled_penalty,
        standardization=False,
        tol=1e-4,
    )
    model = ridge.fit(
        vectorize(training.withColumns({"label": label, "weight": weight}))
    )
    estimated = model.transform(vectorize(held_out))
    return estimated.withColumn("estimated_salary", median * exp("prediction"))
