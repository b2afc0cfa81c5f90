"""Per-run sighting analytics that cannot be derived from first and last seen dates.

Sightings are deduplicated by link and run before any per-link processing, so each link's group
size is bounded by the number of runs.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    create_map,
    explode,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    last,
    lead,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from vacancylens.functions.geography import clean_city
from vacancylens.functions.sequences import split_at_gaps
from vacancylens.functions.values import null_if_empty
from vacancylens.operators.history import (
    UPDATABLE_COLUMNS,
    drop_missing_links,
    group_by_link,
    deduplicate_sightings,
)
from vacancylens.operators.relational import broadcast_if_small

TOTAL_LABEL = "ALL"


def _number_runs(sightings: DataFrame) -> DataFrame:
    run_window = Window.orderBy("extracted_at")
    runs = (
        sightings.select("extracted_at")
        .distinct()
        .withColumns(
            {
                "run_no": row_number().over(run_window),
                "is_newest": lead("extracted_at").over(run_window).isNull(),
            }
        )
    )
    return broadcast_if_small(runs)


def _sessionize_sightings(sightings: DataFrame, runs: DataFrame) -> DataFrame:
    """Return ``link``, ``spell_no`` and the ``first`` and ``last`` run number of each spell."""
    numbered = drop_missing_links(sightings).join(runs, "extracted_at")
    runs_by_link = group_by_link(numbered).agg(
        sort_array(collect_set("run_no")).alias("runs")
    )
    spells = runs_by_link.select(
        "link", posexplode(split_at_gaps("runs", 1)).alias("place", "spell")
    )
    return spells.select("link", (col("place") + 1).alias("spell_no"), "spell.*")


def posting_spells(sightings: DataFrame) -> DataFrame:
    """Sessionize each link's sightings into spells of consecutive runs. Days without a run do not end a spell."""
    runs = _number_runs(sightings)
    start_runs = runs.select(
        col("run_no").alias("first"), col("extracted_at").alias("first_run")
    )
    end_runs = runs.toDF("last_run", "last", "is_open")
    spells = (
        _sessionize_sightings(sightings, runs)
        .join(start_runs, "first")
        .join(end_runs, "last")
    )
    return spells.select(
        "link",
        "spell_no",
        "first_run",
        "last_run",
        col("length").alias("runs"),
        "is_open",
    )


def snapshot_churn(sightings: DataFrame) -> DataFrame:
    """For each run, count the links that stayed, appeared, returned or vanished since the previous run."""
    runs = _number_runs(sightings)
    arrival_type = when(col("spell_no") == 1, "appeared").otherwise("returned")
    run_by_event = create_map(arrival_type, "first", lit("vanished"), col("last") + 1)
    event_types = ("appeared", "returned", "vanished")
    events = _sessionize_sightings(sightings, runs).select(
        explode(run_by_event).alias("move", "run_no")
    )
    counts = events.groupBy("run_no").agg(
        *(count_if(col("move") == event).alias(event) for event in event_types)
    )

    arrivals = col("appeared") + col("returned")
    active_links = F.sum(arrivals - col("vanished")).over(Window.orderBy("run_no"))
    padded_counts = counts.unionByName(
        runs.select("run_no"), allowMissingColumns=True
    ).fillna(0)
    totals = padded_counts.groupBy("run_no").agg(
        *(F.sum(event).alias(event) for event in event_types)
    )
    return (
        totals.join(runs, "run_no")
        .withColumn("links", active_links)
        .select(
            "extracted_at",
            "links",
            (col("links") - arrivals).alias("stayed"),
            *event_types,
        )
    )


def build_change_history(sightings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, with validity intervals, of the columns that the merge overwrites."""
    link_window = Window.partitionBy("link_hash", "link").orderBy("extracted_at")
    forward_filled = [
        last(null_if_empty(name), True).over(link_window).alias(name)
        for name in UPDATABLE_COLUMNS
    ]
    states = deduplicate_sightings(sightings).withColumn("link_hash", xxhash64("link"))
    states = states.withColumn("state", struct(*forward_filled))
    has_changed = ~col("state").eqNullSafe(lag("state").over(link_window))
    return (
        states.withColumn("changed", has_changed)
        .filter("changed")
        .select(
            "link",
            row_number().over(link_window).alias("version"),
            col("extracted_at").alias("valid_from"),
            lead("extracted_at").over(link_window).alias("valid_to"),
            "state.*",
        )
    )


def estimate_market_reach(sightings: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct postings and employers per day and city, with subtotals and a grand total.

    HyperLogLog sketches are built once at the finest grain and merged for the coarser grains.
    With ``2 ** 14`` buckets the standard error is 0.8%, and small groups are practically exact.
    """
    with_location = drop_missing_links(sightings).filter(col("location").isNotNull())
    metric_cols = {"postings": "link", "employers": "company"}
    sketches = with_location.groupBy(
        clean_city("location").alias("city"),
        col("extracted_at").cast("date").cast("string").alias("day"),
    ).agg(
        *(
            hll_sketch_agg(null_if_empty(column), precision).alias(name)
            for name, column in metric_cols.items()
        )
    )
    grain = lit(["day_city", "day", "city", "total"])[
        grouping_id("day", "city").cast("int")
    ]
    cube = sketches.cube("day", "city").agg(
        grain.alias("grain"),
        *(hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in metric_cols),
    )
    return cube.fillna(TOTAL_LABEL, ["day", "city"]).select(
        "grain", "day", "city", *metric_cols
    )
