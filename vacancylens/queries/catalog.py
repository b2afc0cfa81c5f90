"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from vacancylens.queries import (
    dashboard,
    history,
    ingest,
    market,
    models,
    streams,
    text,
    warehouse,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in (ingest, text, history, warehouse, dashboard, market, streams, models)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and inspect.getmodule(member) is module
    and name[0] != "_"
}
