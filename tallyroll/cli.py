"""Command-line interface. Run with `python -m tallyroll <job> ...` or pass the same arguments via `spark-submit`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyroll.plans import ingest, publish, whole_report
from tallyroll.plans.collect import Service, collect
from tallyroll.plans.corrections import apply_corrections
from tallyroll.plans.resume import resume_listings
from tallyroll.plans.summary import refresh_summary
from tallyroll.plans.sync import SyncedTables
from tallyroll.queries import audits, loads, models, pages, reports, requests, streams
from tallyroll.reports.dashboard import build_dashboard
from tallyroll.reports.scope import Scope
from tallyroll.schemas import EXPENSES, MEMBERS, REPORT_REQUESTS
from tallyroll.session import build_session
from tallyroll.sources import pages as page_kinds
from tallyroll.sources.database import Database
from tallyroll.sources.existing_tables import ExistingTables, TableNames
from tallyroll.sources.landing import Landing
from tallyroll.sources.pages import DATE_KEY, read_pages
from tallyroll.sources.service import HttpSource, Manners
from tallyroll.sources.store import Store, failing_clearly
from tallyroll.sources.tables import require_columns
from tallyroll.streaming.batches import Progress
from tallyroll.streaming.tables import stream_pages

Arguments = argparse.Namespace


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the `tallyroll.queries` modules, keyed by name."""
    return {
        name: function
        for module in (reports, requests, pages, loads, audits, streams, models)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_rate_limits(args: Arguments) -> Manners:
    return Manners(concurrency=args.concurrency, pause_seconds=args.pause_seconds)


def _collect(spark: SparkSession, args: Arguments) -> None:
    """Fetch one run from the service into the landing zone and load the new records."""
    urls = args.roster_url, args.expenses_url
    service = Service.over_http(
        *urls, args.chambers, _build_rate_limits(args), args.since_parameter
    )
    collect(
        service,
        Landing(spark, args.landing),
        Store(spark, args.store),
        args.run_id,
        args.lookback_days,
    )


def _resume(spark: SparkSession, args: Arguments) -> None:
    """Fetch only the missing or failed expense pages of landed full-listing runs."""
    source = HttpSource(args.expenses_url, DATE_KEY)
    members = Store(spark, args.store).members.read()
    resume_listings(
        Landing(spark, args.landing), members, source, _build_rate_limits(args)
    )


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Load landed runs that have not been ingested yet."""
    ingest.ingest_landing(spark, args.landing, args.store, args.lookback_days)


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Load runs as they land, resuming from the checkpoint."""
    store = Store(spark, args.store)
    landing = Landing(spark, args.landing)
    stream_pages(
        store, landing, Progress(args.checkpoint, args.every), args.lookback_days
    ).awaitTermination()


def _rebuild(spark: SparkSession, args: Arguments) -> None:
    """Create a new store from all landed pages, including late-arriving documents."""
    landing = Landing(spark, args.landing)
    ingest.rebuild_store(
        Store(spark, args.store),
        landing.read("roster_pages"),
        landing.read("expense_pages"),
    )


def _adopt(spark: SparkSession, args: Arguments) -> None:
    """Initialize a new store from existing Parquet tables without copying them."""
    require_columns(spark, args.members, MEMBERS)
    require_columns(spark, args.expenses, EXPENSES)
    Store(spark, args.store).adopt(args.members, args.expenses)


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Copy a store to a new location, compacting each table into a single part."""
    Store(spark, args.store).compact_into(args.output)


def _correct(spark: SparkSession, args: Arguments) -> None:
    """Update stored expenses to the latest version of each document in the landed pages."""
    expense_pages = Landing(spark, args.landing).read("expense_pages")
    apply_corrections(
        Store(spark, args.store),
        read_pages(expense_pages, page_kinds.EXPENSES).records(),
    )


def _summarise(spark: SparkSession, args: Arguments) -> None:
    """Merge newly stored expenses into the monthly summary."""
    refresh_summary(Store(spark, args.store))


def _get_database(spark: SparkSession) -> Database:
    database = Database.from_environment(spark)
    if database is None:
        raise SystemExit("Name the database in TALLYROLL_JDBC_URL.")
    return database


def _resolve_source(
    spark: SparkSession, args: Arguments
) -> Store | SyncedTables | ExistingTables:
    if args.source != "database":
        return Store(spark, args.source)
    return (
        ExistingTables(_get_database(spark), *args.tables)
        if args.tables
        else SyncedTables(_get_database(spark))
    )


def _sync(spark: SparkSession, args: Arguments) -> None:
    """Sync the store to the database at TALLYROLL_JDBC_URL."""
    SyncedTables(_get_database(spark)).mirror(Store(spark, args.store), args.after_run)


def _show(spark: SparkSession, args: Arguments) -> None:
    """Print a dashboard with the period's metrics and rankings and a drilldown for the selected members."""
    tables = _resolve_source(spark, args)
    with failing_clearly():
        sections = build_dashboard(
            Scope(*tables.read_both()), args.start, args.end, args.parties, args.labels
        )
        for name, section in sections.items():
            print(name)
            section.orderBy(
                "position" if "position" in section.columns else section.columns
            ).show(args.rows, False)


def _overview(spark: SparkSession, args: Arguments) -> None:
    """Write the summary metrics and rankings for a table of requests."""
    publish.publish_overview(spark, args.store, args.requests, args.output)


def _drilldown(spark: SparkSession, args: Arguments) -> None:
    """Write the drilldown on the selected members for a table of requests."""
    publish.publish_drilldown(spark, args.store, args.requests, args.output)


def _report(spark: SparkSession, args: Arguments) -> None:
    """Write all report sections, with formatted currency values, for a table of requests."""
    if args.source == "database":
        report_requests = spark.read.schema(REPORT_REQUESTS).parquet(args.requests)
        whole_report.publish_from_database(
            _resolve_source(spark, args), report_requests, args.output
        )
    else:
        whole_report.publish_report(spark, args.source, args.requests, args.output)


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query on a data folder and show or write the result."""
    result = get_named_queries()[args.name](spark, args.data)
    if args.into:
        result.write.parquet(args.into)
    else:
        result.show(truncate=False)


def _days(text: str) -> int | None:
    return None if text == "all" else int(text)


_OPTIONS = {
    "--store": {"required": True, "help": "the folder of the store"},
    "--landing": {"required": True, "help": "the folder of the landed pages"},
    "--requests": {"required": True, "help": "a Parquet table of report requests"},
    "--output": {"required": True, "help": "a new folder to write to"},
    "--members": {"required": True, "help": "a Parquet table of members"},
    "--expenses": {"required": True, "help": "a Parquet table of expenses"},
    "--lookback-days": {
        "type": _days,
        "default": 0,
        "help": "days of grace for late documents, or 'all'",
    },
    "--roster-url": {
        "required": True,
        "help": "the roster listing; {id} stands for the chamber",
    },
    "--expenses-url": {
        "required": True,
        "help": "a member's expense listing; {id} stands for the member",
    },
    "--since-parameter": {
        "help": "the service's parameter for listing expenses only from a day on, if it has one"
    },
    "--chambers": {
        "type": int,
        "nargs": "+",
        "default": [0],
        "help": "the chambers whose rosters to fetch",
    },
    "--run-id": {
        "type": int,
        "help": "the number of this run; by default the one after the last that landed",
    },
    "--concurrency": {
        "type": int,
        "default": Manners.concurrency,
        "help": "requests in flight at once",
    },
    "--pause-seconds": {
        "type": float,
        "default": Manners.pause_seconds,
        "help": "the wait after each request",
    },
    "--checkpoint": {
        "required": True,
        "help": "the folder in which the stream saves its progress",
    },
    "--every": {
        "help": "keep polling at this interval, such as '10 minutes', instead of stopping when caught up"
    },
    "--after-run": {
        "type": int,
        "help": "send only the expenses of runs after this one",
    },
    "--source": {
        "required": True,
        "help": "the folder of a store, or 'database' for that of TALLYROLL_JDBC_URL",
    },
    "--tables": {
        "type": TableNames.parse,
        "nargs": 2,
        "metavar": ("EXPENSES", "MEMBERS"),
        "help": "a database's own tables, each as table:our_column=their_column,...; by default those of `sync`",
    },
    "--start": {"help": "the first month, as yyyy-MM"},
    "--end": {"help": "the last month, as yyyy-MM"},
    "--parties": {
        "nargs": "*",
        "help": "the parties whose members can be chosen; by default all",
    },
    "--labels": {
        "nargs": "*",
        "default": [],
        "help": "the members to look at closely, each as 'name (party)'",
    },
    "--rows": {
        "type": int,
        "default": 20,
        "help": "how many rows of each section to print",
    },
    "--data": {
        "required": True,
        "help": "a folder that holds the input tables as <name>.parquet",
    },
    "--into": {"help": "a new folder to write the result to as Parquet"},
    "name": {
        "choices": sorted(get_named_queries()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
}

_JOBS = {
    _collect: "--roster-url --expenses-url --landing --store --run-id --chambers --concurrency --pause-seconds "
    "--lookback-days --since-parameter",
    _resume: "--expenses-url --landing --store --concurrency --pause-seconds",
    _ingest: "--landing --store --lookback-days",
    _stream: "--landing --store --checkpoint --every --lookback-days",
    _rebuild: "--landing --store",
    _adopt: "--store --members --expenses",
    _compact: "--store --output",
    _correct: "--landing --store",
    _summarise: "--store",
    _sync: "--store --after-run",
    _report: "--source --tables --requests --output",
    _show: "--source --tables --start --end --parties --labels --rows",
    _overview: "--store --requests --output",
    _drilldown: "--store --requests --output",
    _query: "name --data --into",
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tallyroll")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job, options in _JOBS.items():
        subparser = subparsers.add_parser(
            job.__name__.lstrip("_"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tallyroll").setLevel(logging.INFO)
    args.job(SparkSession.getActiveSession() or build_session(), args)
