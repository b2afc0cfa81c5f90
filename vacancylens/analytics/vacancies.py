"""Vacancy lifecycle analytics: how long a vacancy stays open and how often it is reposted."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    floor,
    lit,
    lower,
    product,
    sequence,
    sha2,
    sort_array,
    struct,
    to_json,
    trim,
    unix_date,
    when,
)

from vacancylens.analytics.selection import initial_load_date, latest_run_date
from vacancylens.operators.graph import MAX_TASK_EDGES, connected_components
from vacancylens.operators.relational import rank_within, salted_left_join
from vacancylens.operators.staging import vacancy_code
from vacancylens.sources.scratch import materialize
from vacancylens.vocabulary import UNKNOWN_COMPANY, UNKNOWN_LEVEL, UNKNOWN_TITLE


def survival_curves(master: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier estimates of time online per experience level.

    Open postings are right-censored, whereas a plain mean would treat them as closed today.
    Postings from the initial load are excluded because their true start date is unknown.
    """
    durations = master.filter(
        (col("first_seen") <= col("last_seen"))
        & (col("first_seen") > initial_load_date(master))
    ).select(
        coalesce("experience_level", lit(UNKNOWN_LEVEL)).alias("experience_level"),
        datediff("last_seen", "first_seen").alias("days"),
        (col("last_seen") < latest_run_date(master)).alias("ended"),
    )
    counts = durations.groupBy("experience_level", "days").agg(
        count_if("ended").alias("closed"), count_if(~col("ended")).alias("censored")
    )
    level_window = Window.partitionBy("experience_level")
    at_risk = F.sum(col("closed") + col("censored")).over(
        level_window.orderBy(desc("days"))
    )
    survival = product(1 - col("closed") / col("at_risk")).over(
        level_window.orderBy("days")
    )
    return counts.withColumn("at_risk", at_risk).select(
        "experience_level",
        "days",
        "at_risk",
        "closed",
        "censored",
        survival.alias("survival"),
    )


def find_reposts(master: DataFrame, max_gap_days: int = 30) -> DataFrame:
    """Find reposts of postings that closed 1 to ``max_gap_days`` days earlier.

    This is an as-of join on employer, title and location that avoids a pairwise self-join within
    each group: closed postings are aggregated into a short list per group and date bucket, and
    each posting is joined to the single list for its ``first_seen`` bucket.
    """
    match_cols = ("company", "title", "location")
    eligible_postings = master.filter(
        (col("company") != UNKNOWN_COMPANY)
        & (col("title") != UNKNOWN_TITLE)
        & col("location").isNotNull()
    )
    join_keys = [f"{name}_key" for name in match_cols]
    postings = eligible_postings.withColumns(
        {f"{name}_key": trim(lower(name)) for name in match_cols}
    )

    def to_bucket(day: Column | str) -> Column:
        return floor(unix_date(day) / max_gap_days)

    # Two links per day suffice: the second is a fallback when the first is a self-match.
    with_last_seen = postings.filter(col("last_seen").isNotNull())
    candidates = rank_within(with_last_seen, [*join_keys, "last_seen"], ["link"], 2)
    buckets_in_range = sequence(
        to_bucket(date_add("last_seen", 1)),
        to_bucket(date_add("last_seen", max_gap_days)),
    )
    latest_first = struct((-unix_date("last_seen")).alias("order"), "link", "last_seen")
    candidates_by_bucket = (
        candidates.withColumn("block", explode(buckets_in_range))
        .groupBy(*join_keys, "block")
        .agg(sort_array(collect_list(latest_first)).alias("takedowns"))
    )

    def is_predecessor(candidate: Column) -> Column:
        gap_days = datediff("first_seen", candidate["last_seen"])
        return gap_days.between(1, max_gap_days) & (candidate["link"] != col("link"))

    starts = postings.select(
        *join_keys,
        to_bucket("first_seen").alias("block"),
        "link",
        "company",
        "first_seen",
    )
    joined = salted_left_join(
        starts, candidates_by_bucket, [*join_keys, "block"], spread_by="link"
    )
    previous = explode(F.slice(F.filter("takedowns", is_predecessor), 1, 1))
    return joined.withColumn("previous", previous).select(
        "link",
        col("previous.link").alias("previous_link"),
        "company",
        datediff("first_seen", "previous.last_seen").alias("gap_days"),
    )


def group_vacancies(
    master: DataFrame, max_task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Resolve each posting to a vacancy, with that vacancy's posting count and date range.

    Postings are connected if they share a vacancy code, or the same external URL, title and
    location. The graph's nodes are these match keys rather than the postings, so all postings
    with the same keys collapse into a single edge.
    """
    has_url_key = (
        col("external_url").startswith("http")
        & col("title").isNotNull()
        & col("location").isNotNull()
    )
    url_key = sha2(to_json(array("external_url", "title", "location")), 224)
    postings = master.select(
        "link",
        "first_seen",
        "last_seen",
        concat(lit("code:"), vacancy_code()).alias("a"),
        when(has_url_key, url_key).alias("b"),
    )
    components = connected_components(postings.select("a", "b"), max_task_edges)

    node = coalesce("a", "b", concat(lit("link:"), "link"))
    with_component = salted_left_join(
        postings.withColumn("node", node), components, ["node"], spread_by="link"
    )
    members = materialize(
        with_component.select(
            "link",
            "first_seen",
            "last_seen",
            coalesce("component", "node").alias("key"),
        ),
        "vacancy-members",
    )
    vacancies = members.groupBy("key").agg(
        F.min("link").alias("vacancy_id"),
        count("*").alias("advertisements"),
        F.min("first_seen").alias("opened"),
        F.max("last_seen").alias("last_online"),
    )
    return salted_left_join(
        members.select("key", "link"), vacancies, ["key"], "link"
    ).drop("key")
