"""Jobs that fit a model on the history and publish its output.

Evaluation metrics are recorded in the output's manifest, so consumers can check them before using it.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vacancylens.models.clusters import cluster_stacks
from vacancylens.models.features import Estimates
from vacancylens.sources.master import read_existing_master
from vacancylens.sources.versions import publish_table


def publish_estimates(
    spark: SparkSession,
    model: Callable[[DataFrame, date], Estimates],
    master_path: str,
    output_path: str,
    cutoff: date,
) -> DataFrame:
    """Publish the predictions of ``predict_roles`` or ``estimate_salaries`` from ``cutoff`` onwards."""
    predictions, evaluation = model(read_existing_master(spark, master_path), cutoff)
    return publish_table(
        predictions, output_path, cutoff=str(cutoff), evaluation=evaluation._asdict()
    )


def publish_clusters(
    spark: SparkSession, master_path: str, output_path: str, k: int = 8
) -> DataFrame:
    """Publish each posting's skill cluster, along with cluster sizes and top technologies."""
    assignments, profiles = cluster_stacks(read_existing_master(spark, master_path), k)
    return publish_table(
        assignments, output_path, clusters=[profile._asdict() for profile in profiles]
    )
