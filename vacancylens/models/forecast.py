"""Forecast new postings per technology and day."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    greatest,
    lag,
    lit,
    regr_slope,
    sequence,
    size,
    unix_date,
    when,
)

from vacancylens.analytics.tallies import explode_with_total_row, drop_total_rows
from vacancylens.models.features import stored_stack
from vacancylens.sources.scratch import materialize


def forecast_demand(
    master: DataFrame,
    train_start: date,
    train_end: date,
    horizon: int = 14,
    half_life: float = 28.0,
) -> DataFrame:
    """Train on ``train_start`` to ``train_end`` and return ``forecast`` and ``actual`` over the horizon.

    A single technology has too few daily postings to estimate its own seasonality. Weekly
    seasonality and trend are therefore fitted on the whole market and scaled by each technology's
    share, which is exponentially weighted with a half-life of ``half_life`` days.
    """
    forecast_end = train_end + timedelta(horizon)
    postings = master.filter(col("first_seen").between(train_start, forecast_end))
    exploded = explode_with_total_row(postings, stored_stack())
    daily_counts = materialize(
        exploded.groupBy("tech_name", col("first_seen").alias("day")).count(), "daily"
    )
    training = daily_counts.filter(col("day") <= lit(train_end))
    forecast_days = sequence(lit(train_end + timedelta(1)), lit(forecast_end))

    weighted_count = F.sum(
        col("count") * F.pow(0.5, datediff(lit(train_end), "day") / half_life)
    )
    market = training.filter(col("tech_name").isNull())
    shares = (
        drop_total_rows(training)
        .groupBy("tech_name")
        .agg(weighted_count.alias("weight"))
        .select(
            "tech_name",
            (col("weight") / market.select(weighted_count).scalar()).alias("share"),
            explode(forecast_days).alias("day"),
        )
    )
    volumes = _fit_market(market, train_start).withColumn("day", explode(forecast_days))
    trend = col("level") + col("slope") * (unix_date("day") - col("centre"))
    volume = greatest(trend, lit(0.0)) * col("factors")[F.weekday("day")]
    return (
        shares.join(volumes, "day")
        .join(daily_counts, ["tech_name", "day"], "left")
        .select(
            "tech_name",
            "day",
            coalesce("count", lit(0)).alias("actual"),
            (col("share") * volume).alias("forecast"),
        )
    )


def _fit_market(market: DataFrame, train_start: date) -> DataFrame:
    """Return one row with seven weekday ``factors`` and the linear trend of the seasonally adjusted volumes."""
    # A run after an outage finds several days' postings at once; spread them over those days.
    day_after_previous = date_add(lag("day").over(Window.orderBy("day")), 1)
    covered_days = sequence(coalesce(day_after_previous, lit(train_start)), "day")
    rates = market.withColumn("covered", covered_days).select(
        (col("count") / size("covered")).alias("rate"), explode("covered").alias("day")
    )
    weekday = F.weekday("day")
    epoch_day = unix_date("day")
    rates = rates.withColumn("factor", avg("rate").over(Window.partitionBy(weekday)))
    adjusted_rate = col("rate") / col("factor")
    factors = [
        coalesce(avg(when(weekday == n, col("rate"))), avg("rate")) for n in range(7)
    ]
    return rates.agg(
        array(*factors).alias("factors"),
        avg(adjusted_rate).alias("level"),
        avg(epoch_day).alias("centre"),
        coalesce(regr_slope(adjusted_rate, epoch_day), lit(0.0)).alias("slope"),
    )
