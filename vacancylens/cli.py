"""Run a batch job, report, streaming job or predefined query from the command line."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vacancylens import schemas
from vacancylens.analytics.selection import Baseline, Filters, Status
from vacancylens.models.roles import predict_roles
from vacancylens.models.salaries import estimate_salaries
from vacancylens.operators.search import DEFAULT_RULES, SearchRules
from vacancylens.plans import daily, history, ingest, models, reports, upkeep, warehouse
from vacancylens.queries.catalog import QUERIES
from vacancylens.session import build_session
from vacancylens.sources.master import MasterStore
from vacancylens.sources.pages import PageStore
from vacancylens.sources.snapshots import DEFAULT_SOURCE
from vacancylens.sources.tables import read_vocabulary
from vacancylens.sources.versions import VersionedFolder, publish_table
from vacancylens.streaming.demand import NewPostingTechDemand
from vacancylens.streaming.history import LiveHistory
from vacancylens.streaming.ingest import DocumentLoader, LiveSnapshots
from vacancylens.streaming.runtime import read_parquet_stream
from vacancylens.streaming.sessions import PostingSessions
from vacancylens.streaming.volumes import RollingCityVolume, EmployerVolume
from vacancylens.vocabulary import DEFAULT_VOCABULARY, Phrase

Arguments = argparse.Namespace

REPORT_PAGES = {
    "overview": reports.market_overview,
    "languages": reports.language_panel,
    "weekly": reports.weekly_trends,
    "deep-dive": reports.deep_dive_page,
}
MODELS = {"roles": predict_roles, "salaries": estimate_salaries}

_OPTIONS = {
    "--responses": {
        "required": True,
        "help": "Parquet table of stored search responses",
    },
    "--documents": {"required": True, "help": "folder of JSON snapshot documents"},
    "--snapshots": {"required": True, "help": "location of the raw snapshots"},
    "--pages": {
        "required": True,
        "help": "page store, or plain Parquet table of pages",
    },
    "--fetched": {
        "required": True,
        "help": "Parquet table, or another page store, with the pages to add",
    },
    "--master": {"required": True, "help": "location of the history"},
    "--json": {"required": True, "help": "location of the history as JSON"},
    "--warehouse": {"required": True, "help": "location of the star schema"},
    "--loads": {"required": True, "help": "Parquet table of unchecked warehouse loads"},
    "--lake": {
        "required": True,
        "help": "folder for snapshots, history and star schema",
    },
    "--tables": {"required": True, "help": "folder that holds the input tables"},
    "--arrivals": {"required": True, "help": "folder in which Parquet files land"},
    "--page-arrivals": {
        "required": True,
        "help": "folder in which Parquet files of pages land",
    },
    "--target": {"required": True, "help": "location that the job publishes to"},
    "--vocabulary": {"help": "Parquet table of phrases (default: the built-in ones)"},
    "--old-vocabulary": {
        "required": True,
        "help": "Parquet table of phrases before the edit",
    },
    "--new-vocabulary": {
        "required": True,
        "help": "Parquet table of phrases after the edit",
    },
    "--archive": {
        "required": True,
        "help": "folder of JSON snapshot documents, or a Parquet table of them",
    },
    "--progress": {
        "required": True,
        "help": "location of the records that are finished",
    },
    "--parts": {"type": int, "default": 16, "help": "how often to save"},
    "--seed": {"help": "plain Parquet history to start from"},
    "--rebuild": {
        "action": "store_true",
        "help": "discard the history and enrich afresh",
    },
    "--source": {
        "default": DEFAULT_SOURCE,
        "help": "name of the job board, for manifests",
    },
    "--detail-url": {
        "default": DEFAULT_RULES.detail_url,
        "help": "prefix of a posting's link",
    },
    "--listing-cap": {
        "type": int,
        "default": DEFAULT_RULES.listing_cap,
        "help": "per search",
    },
    "--output": {"help": "publish the result here instead of printing its first rows"},
    "--as-of": {
        "type": date.fromisoformat,
        "help": "first day to leave out (default: today)",
    },
    "--role": {"help": "keep only this job role"},
    "--city": {
        "action": "append",
        "default": [],
        "help": "keep this city; may be repeated",
    },
    "--status": {"type": Status, "choices": list(Status), "default": Status.ALL},
    "--baseline": {
        "type": Baseline,
        "choices": list(Baseline),
        "default": Baseline.PUBLICATION,
    },
    "--published-only": {"action": "store_true", "help": "require a publication date"},
    "--named-technology-only": {
        "action": "store_true",
        "help": "require a real technology",
    },
    "--interval": {
        "help": "keep running, e.g. '5 minutes' (default: catch up and stop)"
    },
    "--batch-size": {
        "type": int,
        "default": 2**36,
        "help": "most input bytes per batch",
    },
    "--max-late-days": {
        "type": int,
        "help": "drop later rows and their state (default: never)",
    },
    "--cutoff": {
        "type": date.fromisoformat,
        "required": True,
        "help": "first day not learned from",
    },
    "--clusters": {"type": int, "default": 8, "help": "number of clusters"},
    "location": {"help": "any location that a job has published to"},
    "model": {"choices": list(MODELS)},
    "page": {"choices": list(REPORT_PAGES)},
    "name": {
        "choices": list(QUERIES),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
}
_INGEST_OPTIONS = "--detail-url --listing-cap"
_MERGE_OPTIONS = "--pages --vocabulary --seed"
_FILTER_OPTIONS = (
    "--as-of --role --city --status --baseline --published-only --named-technology-only"
)
_STREAM_OPTIONS = "--target --interval --batch-size"

_commands: dict[str, tuple[Callable, list[str]]] = {}


def _command(name: str, options: str) -> Callable:
    """Register a subcommand. A trailing ``?`` marks a flag as optional. The handler may return an exit status."""

    def register(handler: Callable[[SparkSession, Arguments], int | None]) -> Callable:
        _commands[name] = handler, options.split()
        return handler

    return register


def _vocabulary(spark: SparkSession, args: Arguments) -> Sequence[Phrase]:
    return (
        read_vocabulary(spark, args.vocabulary)
        if args.vocabulary
        else DEFAULT_VOCABULARY
    )


def _rules(args: Arguments) -> SearchRules:
    return SearchRules(listing_cap=args.listing_cap, detail_url=args.detail_url)


def _publish_or_show(result: DataFrame, args: Arguments) -> None:
    if args.output:
        publish_table(result, args.output)
    else:
        result.show(500, truncate=80)


def _exit_status(checks: DataFrame) -> int:
    checks.show(truncate=False)
    return 0 if all(check.passed for check in checks.collect()) else 1


def _run_streaming_job(
    spark: SparkSession, args: Arguments, job, **schema_by_option
) -> None:
    streams = [
        read_parquet_stream(
            spark, getattr(args, option), schema, maxBytesPerTrigger=args.batch_size
        )
        for option, schema in schema_by_option.items()
    ]
    job.start(*streams, interval=args.interval).awaitTermination()


@_command("daily", f"--responses --lake {_MERGE_OPTIONS} {_INGEST_OPTIONS} --source")
def _daily(spark: SparkSession, args: Arguments) -> int:
    """Run the daily pipeline: ingest, merge, build and validate. Exits with 1 if a check fails."""
    settings = _vocabulary(spark, args), args.seed, _rules(args), args.source
    result = daily.daily_refresh(
        spark, args.responses, args.pages, args.lake, *settings
    )
    return _exit_status(result.checks)


@_command("ingest", f"--responses --snapshots {_INGEST_OPTIONS} --source")
def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Ingest search responses into one raw snapshot per run."""
    ingest.ingest_responses(
        spark, args.responses, args.snapshots, _rules(args), args.source
    )


@_command("import-documents", "--documents --snapshots")
def _import_documents(spark: SparkSession, args: Arguments) -> None:
    """Convert JSON snapshot documents into raw snapshots."""
    ingest.import_documents(spark, args.documents, args.snapshots)


@_command("plan-fetches", "--snapshots --master --pages --target --vocabulary")
def _plan_fetches(spark: SparkSession, args: Arguments) -> None:
    """List the pages needed by new postings that are missing from the page store."""
    history.plan_fetches(
        spark,
        args.snapshots,
        args.master,
        args.pages,
        args.target,
        _vocabulary(spark, args),
    )


@_command("add-pages", "--fetched --pages")
def _add_pages(spark: SparkSession, args: Arguments) -> None:
    """Add fetched pages to a page store, which lets jobs read only the pages they need."""
    added_count = PageStore(spark, args.pages, missing_ok=True).add(
        PageStore(spark, args.fetched).read()
    )
    print(f"{added_count} frames added")


@_command("compact-pages", "--pages")
def _compact_pages(spark: SparkSession, args: Arguments) -> None:
    """Compact a page store's older batches so that lookups open fewer files."""
    PageStore(spark, args.pages).compact()


@_command("merge", f"--snapshots --master {_MERGE_OPTIONS} --rebuild --source")
def _merge(spark: SparkSession, args: Arguments) -> None:
    """Merge the latest snapshot into the history."""
    settings = _vocabulary(spark, args), args.seed, args.rebuild, args.source
    history.merge_latest(spark, args.snapshots, args.pages, args.master, *settings)


@_command("backfill", f"--snapshots --master {_MERGE_OPTIONS} --source")
def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Merge every snapshot into the history."""
    settings = _vocabulary(spark, args), args.seed, args.source
    history.backfill(spark, args.snapshots, args.pages, args.master, *settings)


@_command(
    "enrich-backlog", "--snapshots --pages --master --progress --vocabulary --parts"
)
def _enrich_backlog(spark: SparkSession, args: Arguments) -> None:
    """Enrich the links missing from the history, resuming from saved progress."""
    paths = args.snapshots, args.pages, args.master, args.progress
    upkeep.EnrichmentBacklog(spark, *paths, _vocabulary(spark, args)).run(args.parts)


@_command("retag", "--master --pages --old-vocabulary --new-vocabulary --output")
def _retag(spark: SparkSession, args: Arguments) -> None:
    """Re-tag the postings affected by a vocabulary change and report the changes per label."""
    retagged = upkeep.retag_history(
        spark, args.master, args.pages, args.old_vocabulary, args.new_vocabulary
    )
    _publish_or_show(retagged.labels, args)


@_command("repair-dates", "--archive --master")
def _repair_dates(spark: SparkSession, args: Arguments) -> None:
    """Restore the history's first and last seen dates from the snapshot archive."""
    upkeep.repair_dates(spark, args.archive, args.master).links.groupBy(
        "status"
    ).count().show()


@_command("import-history", "--json --master --source?")
def _import_history(spark: SparkSession, args: Arguments) -> None:
    """Import a history from JSON lines or a single JSON document of any size."""
    history.import_history(spark, args.json, args.master, args.source)


@_command("compact-history", "--master")
def _compact_history(spark: SparkSession, args: Arguments) -> None:
    """Compact the history into evenly sized partitions."""
    history.compact_history(spark, args.master)


@_command("export-history", "--master --json")
def _export_history(spark: SparkSession, args: Arguments) -> None:
    """Export the history as JSON lines."""
    warehouse.export_and_load_staging(spark, args.master, args.json)


@_command("build", "--master --warehouse --pages? --vocabulary")
def _build(spark: SparkSession, args: Arguments) -> int:
    """Rebuild and validate the star schema, including languages if --pages is set. Exits with 1 if a check fails."""
    checks = warehouse.build_and_check(
        spark, args.master, args.warehouse, args.pages, _vocabulary(spark, args)
    )
    return _exit_status(checks)


@_command("refresh", "--master --warehouse --pages? --vocabulary --output")
def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Upsert the changed vacancies into the star schema and report them."""
    _publish_or_show(
        warehouse.refresh_star(
            spark, args.master, args.warehouse, args.pages, _vocabulary(spark, args)
        ),
        args,
    )


@_command("load", "--loads --target")
def _load(spark: SparkSession, args: Arguments) -> None:
    """Cast unvalidated warehouse loads to typed columns and quarantine malformed records."""
    warehouse.load_unchecked(spark, args.loads, args.target)


@_command("report", f"page --warehouse {_FILTER_OPTIONS} --output")
def _report(spark: SparkSession, args: Arguments) -> None:
    """Compute a dashboard page from the star schema."""
    filters = Filters(
        role=args.role,
        cities=args.city,
        status=args.status,
        baseline=args.baseline,
        published_only=args.published_only,
        named_technology_only=args.named_technology_only,
    )
    _publish_or_show(
        REPORT_PAGES[args.page](
            spark, args.warehouse, args.as_of or date.today(), filters
        ),
        args,
    )


@_command("estimate", "model --master --target --cutoff")
def _estimate(spark: SparkSession, args: Arguments) -> None:
    """Train a role or salary model on postings before the cutoff and publish predictions for newer ones."""
    models.publish_estimates(
        spark, MODELS[args.model], args.master, args.target, args.cutoff
    )


@_command("cluster", "--master --target --clusters")
def _cluster(spark: SparkSession, args: Arguments) -> None:
    """Cluster postings by skill profile."""
    models.publish_clusters(spark, args.master, args.target, args.clusters)


@_command("query", "name --tables --output")
def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query on a directory of tables."""
    _publish_or_show(QUERIES[args.name](spark, args.tables), args)


@_command("status", "location")
def _status(spark: SparkSession, args: Arguments) -> None:
    """Print a location's current manifest and its unused directories."""
    versions = VersionedFolder(spark, args.location)
    print(
        json.dumps(
            {**vars(versions.current), "unused": versions.unused_folders()}, indent=2
        )
    )


@_command("stream-snapshots", f"--arrivals {_STREAM_OPTIONS} {_INGEST_OPTIONS}")
def _stream_snapshots(spark: SparkSession, args: Arguments) -> None:
    """Update raw snapshots from a stream of search responses."""
    job = LiveSnapshots(spark, args.target, _rules(args))
    _run_streaming_job(spark, args, job, arrivals=schemas.SEARCH_RESPONSES)


@_command("stream-documents", f"--documents {_STREAM_OPTIONS}")
def _stream_documents(spark: SparkSession, args: Arguments) -> None:
    """Load JSON snapshot documents as they arrive."""
    job = DocumentLoader(spark, args.target)
    job.watch(
        args.documents, args.interval, maxBytesPerTrigger=args.batch_size
    ).awaitTermination()


@_command("stream-history", f"--arrivals {_STREAM_OPTIONS} {_MERGE_OPTIONS}")
def _stream_history(spark: SparkSession, args: Arguments) -> None:
    """Update the history from a stream of sightings."""
    job = LiveHistory(
        spark, args.target, args.pages, _vocabulary(spark, args), args.seed
    )
    _run_streaming_job(spark, args, job, arrivals=schemas.SIGHTINGS)


@_command("stream-employers", f"--arrivals {_STREAM_OPTIONS} --max-late-days")
def _stream_employers(spark: SparkSession, args: Arguments) -> None:
    """Update daily volume per employer from a stream of sightings."""
    job = EmployerVolume(spark, args.target, args.max_late_days)
    _run_streaming_job(spark, args, job, arrivals=schemas.SIGHTINGS)


@_command("stream-cities", f"--arrivals {_STREAM_OPTIONS} --max-late-days")
def _stream_cities(spark: SparkSession, args: Arguments) -> None:
    """Update rolling seven-day volume per city from a stream of sightings."""
    job = RollingCityVolume(spark, args.target, args.max_late_days)
    _run_streaming_job(spark, args, job, arrivals=schemas.SIGHTINGS)


@_command("stream-sessions", f"--arrivals {_STREAM_OPTIONS}")
def _stream_sessions(spark: SparkSession, args: Arguments) -> None:
    """Sessionize a stream of sightings into each posting's online periods."""
    _run_streaming_job(
        spark, args, PostingSessions(spark, args.target), arrivals=schemas.SIGHTINGS
    )


@_command(
    "stream-demand",
    f"--arrivals --page-arrivals --master --vocabulary {_STREAM_OPTIONS}",
)
def _stream_demand(spark: SparkSession, args: Arguments) -> None:
    """Update daily technology demand for new postings from streams of sightings and pages."""
    existing_postings = MasterStore(spark, args.master).read()
    job = NewPostingTechDemand(
        spark, args.target, existing_postings, _vocabulary(spark, args)
    )
    _run_streaming_job(
        spark, args, job, arrivals=schemas.SIGHTINGS, page_arrivals=schemas.PAGES
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="vacancylens", description=__doc__)
    subparsers = parser.add_subparsers(metavar="command", required=True)
    for name, (handler, options) in _commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            flag, optional, _ = option.partition("?")
            subparser.add_argument(
                flag,
                **_OPTIONS[flag]
                | ({"required": False, "default": None} if optional else {}),
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("vacancylens").setLevel(logging.INFO)
    return args.run(build_session(), args) or 0
