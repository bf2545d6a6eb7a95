"""Run the collection, persistence and validation jobs, or any named query."""

import argparse
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from offerlake.catalog import discover_queries
from offerlake.collection.runs import DEFAULT_SAMPLE_SIZE
from offerlake.functions.times import MARKET_TIMEZONE, to_utc
from offerlake.history.archive import archive_stale
from offerlake.history.current import CURRENT_VIEW
from offerlake.history.table import HistoryTable
from offerlake.plans.collect import (
    DEFAULT_SETTINGS,
    CollectSettings,
    default_categories,
    ingest,
)
from offerlake.plans.upsert import upsert_batches
from offerlake.reports import deals, sellers, volumes
from offerlake.reports.validation import validate_recent
from offerlake.schemas import CATEGORIES, HISTORY
from offerlake.session import build_session
from offerlake.sources.editions import superseded_outputs
from offerlake.sources.pages import MAX_PAGES_LIMIT
from offerlake.sources.tables import read_landed
from offerlake.staging.batch_files import read_batch_files
from offerlake.streaming.ingest import SCHEDULE_SETTINGS, ScheduledIngest

REPORTS = {
    "categories": volumes.category_report,
    "badges": volumes.promotion_type_report,
    "categories-by-badge": volumes.category_type_report,
    "top-discounts": deals.top_discounts,
    "top-price-changes": deals.top_price_changes,
    "top-sellers": sellers.top_sellers,
}


def zoned_time(text: str) -> datetime:
    return to_utc(datetime.fromisoformat(text))


def _load_categories(spark: SparkSession, path: str | None) -> DataFrame:
    return (
        spark.read.schema(CATEGORIES).parquet(path)
        if path
        else default_categories(spark)
    )


def _open_history_table(path: str) -> HistoryTable:
    history = HistoryTable(build_session(), path)
    if not history.exists():
        raise SystemExit(f"there is no history table at {path}")
    return history


def _output_result(df: DataFrame, output: str | None) -> int:
    if output:
        df.write.parquet(output)
    else:
        df.show(100, truncate=60)
    return 0


def create(args: argparse.Namespace) -> int:
    """Create the history table from a Parquet export of an existing history."""
    spark = build_session()
    if not HistoryTable(spark, args.history).create(
        read_landed(spark, args.export, HISTORY)
    ):
        raise SystemExit(
            f"there is a history table at {args.history} already; it was left as it is"
        )
    return 0


def collect(args: argparse.Namespace) -> int:
    """Merge discounted offers from landed pages into the history table and report on each run."""
    spark = build_session()
    settings = CollectSettings(args.sources, args.max_pages)
    if not (args.history or args.dry_run):
        raise SystemExit("give either --history or --dry-run")
    history = HistoryTable(spark, args.history) if not args.dry_run else None
    categories = _load_categories(spark, args.categories)
    reports = ingest(
        spark,
        args.pages,
        history,
        args.reports,
        categories,
        settings,
        not args.dry_run,
        args.limit,
    )
    reports.select("summary.*").show()
    return 0


def follow(args: argparse.Namespace) -> int:
    """Incrementally merge newly landed runs, once or on a schedule."""
    spark = build_session()
    settings = CollectSettings(args.sources, args.max_pages)
    job = ScheduledIngest(
        spark,
        args.state,
        args.history,
        _load_categories(spark, args.categories),
        settings,
    )
    job.start(args.pages, args.every).awaitTermination()
    return 0


def upsert(args: argparse.Namespace) -> int:
    """Upsert JSON batches from an inbox into the history table, rejecting invalid batches in full."""
    spark = build_session()
    upsert_batches(
        read_batch_files(spark, args.inbox),
        HistoryTable(spark, args.history),
        args.reports,
    ).show()
    return 0


def validate(args: argparse.Namespace) -> int:
    """Check that all recently collected offers are discounted. Exit with status 1 on failure."""
    result_df = validate_recent(
        _open_history_table(args.history).read(), args.as_of, args.hours, args.zone
    )
    passed, findings = result_df.selectExpr(
        "passed", "to_json(struct(*), map('ignoreNullFields', 'false'))"
    ).first()
    print(findings)
    return 0 if passed else 1


def report(args: argparse.Namespace) -> int:
    """Run one of the standard reports on the history table."""
    return _output_result(
        REPORTS[args.name](_open_history_table(args.history).rows()), args.output
    )


def archive(args: argparse.Namespace) -> int:
    """Move stale prices from the history table to an archive table."""
    history = _open_history_table(args.history)
    archive_stale(
        history, HistoryTable(history.spark, args.archive, view=None), args.unseen_since
    )
    return 0


def view(args: argparse.Namespace) -> int:
    """Register a catalog view of the current promotions that reflects subsequent merges."""
    _open_history_table(args.history).share_view(args.name)
    return 0


def superseded(args: argparse.Namespace) -> int:
    """List the folders of a history table or an output that are no longer in use and can be expired."""
    spark = build_session()
    history = HistoryTable(spark, args.path, view=None)
    for folder in (
        history.superseded_folders()
        if history.exists()
        else superseded_outputs(spark, args.path)
    ):
        print(folder)
    return 0


def query(args: argparse.Namespace) -> int:
    """Run a named query over a folder of tables, and show the first rows or write the full result."""
    return _output_result(
        discover_queries()[args.name](build_session(), args.data_dir), args.output
    )


def queries(args: argparse.Namespace) -> int:
    """List the named queries."""
    for name, function in discover_queries().items():
        print(f"{name:30}{function.__doc__.splitlines()[0]}")
    return 0


def _add_page_options(
    parser: argparse.ArgumentParser, defaults: CollectSettings
) -> None:
    parser.add_argument("pages", help="folder of landed page files")
    parser.add_argument(
        "--source",
        action="append",
        dest="sources",
        default=[],
        help="repeatable; default all",
    )
    parser.add_argument(
        "--max-pages",
        type=int,
        choices=range(1, MAX_PAGES_LIMIT + 1),
        default=defaults.max_pages,
    )
    parser.add_argument("--categories", help="Parquet table of category names")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="offerlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    commands = {}
    for handler in (
        create,
        collect,
        follow,
        upsert,
        validate,
        report,
        archive,
        view,
        superseded,
        query,
        queries,
    ):
        commands[handler] = subparsers.add_parser(
            handler.__name__, help=handler.__doc__, description=handler.__doc__
        )
        commands[handler].set_defaults(run=handler)

    commands[create].add_argument(
        "export", help="Parquet files with the nineteen history columns"
    )

    _add_page_options(commands[collect], DEFAULT_SETTINGS)
    commands[collect].add_argument(
        "--history", help="history table; needed unless this is a dry run"
    )
    commands[collect].add_argument(
        "--dry-run", action="store_true", help="neither read nor write the history"
    )
    commands[collect].add_argument(
        "--limit", type=int, default=DEFAULT_SAMPLE_SIZE, help="sample size per run"
    )

    _add_page_options(commands[follow], SCHEDULE_SETTINGS)
    commands[follow].add_argument(
        "--state", required=True, help="folder for the checkpoint and run summaries"
    )
    commands[follow].add_argument(
        "--every", help="keep running at this interval, such as '1 hour'"
    )

    commands[upsert].add_argument(
        "inbox", help="folder with one subfolder of JSON lines per run"
    )

    for handler in (collect, upsert):
        commands[handler].add_argument(
            "--reports", required=True, help="folder for the job's reports"
        )
    for handler in (create, follow, upsert, validate, report, archive, view):
        commands[handler].add_argument("--history", required=True, help="history table")

    commands[validate].add_argument(
        "--as-of", type=zoned_time, help="time with a zone; default now"
    )
    commands[validate].add_argument("--hours", type=int, default=24)
    commands[validate].add_argument("--zone", default=MARKET_TIMEZONE)

    commands[archive].add_argument("--archive", required=True, help="archive table")
    commands[archive].add_argument("--unseen-since", type=zoned_time, required=True)

    commands[view].add_argument(
        "--name", default=CURRENT_VIEW, help="may include a database"
    )
    commands[superseded].add_argument(
        "path", help="history table, reports folder or export"
    )

    commands[query].add_argument("name", choices=discover_queries(), metavar="NAME")
    commands[query].add_argument(
        "data_dir", help="folder that holds each table as NAME.parquet"
    )
    commands[report].add_argument("name", choices=REPORTS)
    for handler in (report, query):
        commands[handler].add_argument(
            "--output",
            help="new Parquet folder for the whole result; default is to show it",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    return args.run(args)
