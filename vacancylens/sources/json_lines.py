"""Read and write splittable JSON Lines files with a lossless round trip."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vacancylens.sources.tables import empty_table

# Spark's default format would truncate timestamps to milliseconds.
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def write_json_lines(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> None:
    df.write.partitionBy(*partition_by).option(
        "timestampNTZFormat", _TIMESTAMP_FORMAT
    ).json(folder)


def read_json_lines(
    spark: SparkSession, folders: Sequence[str], schema: StructType
) -> DataFrame:
    """Read JSON Lines with an explicit schema. A malformed record fails the job instead of producing nulls."""
    if not folders:
        return empty_table(spark, schema)
    return spark.read.json(list(folders), schema=schema, mode="FAILFAST")
