"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from counthouse.plans.feed.compaction import compact_landing
from counthouse.plans.feed.decode import TOPICS
from counthouse.plans.quality.marts import check_marts
from counthouse.plans.warehouse.erasure import deleted_customers
from counthouse.registry import discover_queries
from counthouse.session import build_session
from counthouse.sources.catalog import Sources
from counthouse.sources.jdbc import JdbcReader
from counthouse.sources.kafka import read_topics
from counthouse.sources.schemas import OPERATIONAL_SCHEMAS
from counthouse.store import Store
from counthouse.streaming.account_mirror import AccountMirror
from counthouse.streaming.account_sessions import AccountSessions
from counthouse.streaming.account_snapshots import AccountSnapshots
from counthouse.streaming.hourly_totals import HourlyTotals
from counthouse.streaming.pass_through import PassThroughTransfers
from counthouse.streaming.quarantine import Quarantine
from counthouse.streaming.settlement_times import SettlementTimes
from counthouse.streaming.velocity_alerts import VelocityAlerts

MESSAGE_JOBS = {
    "account-mirror": AccountMirror,
    "account-snapshots": AccountSnapshots,
    "hourly-totals": HourlyTotals,
    "quarantine": Quarantine,
    "settlement-times": SettlementTimes,
}
TRANSACTION_JOBS = {
    "account-sessions": AccountSessions,
    "pass-through": PassThroughTransfers,
    "velocity-alerts": VelocityAlerts,
}

OPTIONS = {
    "--sources": {"metavar": "FOLDER", "help": "folder of the source tables"},
    "--store": {
        "metavar": "FOLDER",
        "help": "folder under which the jobs keep their tables",
    },
    "--kafka": {
        "metavar": "SERVERS",
        "help": "read the change feed from these Kafka servers",
    },
    "--jdbc": {
        "metavar": "URL",
        "help": "read the operational tables from this database",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": 'keep running, such as every "1 minute"',
    },
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "UTC unless it has a zone; default: now",
    },
    "--date": {"type": date.fromisoformat, "help": "the reporting date"},
    "--since": {
        "type": date.fromisoformat,
        "help": "the first landing date; default: all",
    },
    "--between": {
        "type": date.fromisoformat,
        "nargs": 2,
        "help": "the month-ends in this range",
    },
    "--nightly": {
        "action": "store_true",
        "help": "also take the snapshots of all missed midnights",
    },
    "--output": {
        "metavar": "FOLDER",
        "help": "write Parquet to this new folder instead of printing",
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("counthouse").setLevel(logging.INFO)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:32} {inspect.getdoc(query)}")
        return 0
    return args.run(build_session(f"counthouse {args.command}"), args) or 0


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query."""
    query = discover_queries()[args.name]
    if args.date and "day" not in inspect.signature(query).parameters:
        raise SystemExit(f"{args.name} takes no date")
    _write_or_show(
        query(spark, args.sources, **({"day": args.date} if args.date else {})), args
    )


def _run_sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL statement on the stored tables."""
    Store(spark, args.store).create_views()
    _write_or_show(spark.sql(args.statement), args)


def _land_changes(spark: SparkSession, args: Namespace) -> None:
    """Write the change feed to the landing zone as Parquet files."""
    landing = Store(spark, args.store).platform.landing
    landing.land_changes(
        _read_message_stream(spark, args), every=args.every
    ).awaitTermination()


def _land_full_extract(spark: SparkSession, args: Namespace) -> None:
    """Write a full extract of the operational tables to the landing zone."""
    source = JdbcReader(spark, args.jdbc) if args.jdbc else Sources(spark, args.sources)
    landing = Store(spark, args.store).platform.landing
    extracted_tables = landing.land_extract(
        source, list(OPERATIONAL_SCHEMAS), _get_run_time(args)
    )
    print("Extracted:", ", ".join(extracted_tables) or "nothing")


def _load_raw(spark: SparkSession, args: Namespace) -> None:
    """Load new landing files into the raw tables."""
    platform = Store(spark, args.store).platform
    platform.raw.load(platform.landing, every=args.every).awaitTermination()


def _show_unloaded_files(spark: SparkSession, args: Namespace) -> None:
    """Show the landing files that have no records in the raw tables."""
    platform = Store(spark, args.store).platform
    platform.raw.unloaded_files(platform.landing).show(truncate=False)


def _compact_landing_files(spark: SparkSession, args: Namespace) -> None:
    """Compact small change feed files in the landing zone."""
    compact_landing(Store(spark, args.store).platform.landing, args.since).show()


def _update_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Update the snapshots, dimensions and transaction fact table from the raw tables."""
    platform = Store(spark, args.store).platform
    platform.warehouse.run(platform.raw.read(), _get_run_time(args), args.nightly)


def _update_daily_summary(spark: SparkSession, args: Namespace) -> None:
    """Merge changes into the transaction fact table and update its daily summary."""
    store = Store(spark, args.store)
    store.summary.run(store.platform.raw.read(), _get_run_time(args))


def _erase_customers(spark: SparkSession, args: Namespace) -> int:
    """Erase customers deleted in the change feed; list stale copies and exit with 1 if any remain."""
    customers = deleted_customers(Sources(spark, args.sources).messages())
    stale_copies = Store(spark, args.store).erasure.run(customers)
    print(*stale_copies, sep="\n")
    return 1 if stale_copies else 0


def _list_unused_folders(spark: SparkSession, args: Namespace) -> None:
    """List the folders no longer referenced by any table."""
    store = Store(spark, args.store)
    streams = [
        job_class(spark, store.stream_folder(name))
        for name, job_class in (MESSAGE_JOBS | TRANSACTION_JOBS).items()
    ]
    for table in (
        *store.tables(),
        *(table for stream in streams for table in stream.tables),
    ):
        for folder in table.unused_folders():
            print(folder)


def _check_marts(spark: SparkSession, args: Namespace) -> int:
    """Run column-level data quality checks on the marts, and exit with 1 if any fail."""
    return 0 if check_marts(Store(spark, args.store).platform.warehouse).passed else 1


def _update_indicator(spark: SparkSession, args: Namespace) -> None:
    """Update the borrower-profile indicator, by default for every month-end."""
    indicator = Store(spark, args.store).indicator
    indicator.run(Sources(spark, args.sources), [args.date] if args.date else None)


def _update_profitability(spark: SparkSession, args: Namespace) -> None:
    """Update the profitability fact table, by default for every month-end."""
    fact = Store(spark, args.store).profitability
    sources = Sources(spark, args.sources)
    if args.date:
        fact.load(sources, args.date)
    else:
        fact.backfill(sources, args.between)


def _rebuild_risk_return(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the monthly loan-level risk and return mart."""
    Store(spark, args.store).risk_return.refresh(Sources(spark, args.sources))


def _run_streaming_job(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job."""
    if args.job in MESSAGE_JOBS:
        job_class = MESSAGE_JOBS[args.job]
        stream = _read_message_stream(spark, args)
    elif args.sources:
        job_class = TRANSACTION_JOBS[args.job]
        stream = Sources(spark, args.sources).transaction_stream()
    else:
        raise SystemExit(f"{args.job} reads the transaction table and needs --sources")
    folder = Store(spark, args.store).stream_folder(args.job)
    job_class(spark, folder).start(stream, args.every).awaitTermination()


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show()


def _read_message_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.kafka:
        return read_topics(spark, args.kafka, TOPICS)
    return Sources(spark, args.sources).message_stream()


def _get_run_time(args: Namespace) -> datetime:
    return args.run_time or datetime.now(UTC)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="counthouse", description="A bank's data platform on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str,
        handler: Callable,
        required: Sequence[str],
        optional: Sequence[str] = (),
    ) -> ArgumentParser:
        """Register a subcommand and its options. Options joined by | are mutually exclusive."""
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option_spec in (*required, *optional):
            group = subparser.add_mutually_exclusive_group(
                required=option_spec in required
            )
            for option in option_spec.split("|"):
                group.add_argument(option, **OPTIONS[option])
        return subparser

    subparsers.add_parser("list", help="List the ready-made queries.")
    query_parser = add_command(
        "query", _run_query, ["--sources"], ["--date", "--output"]
    )
    query_parser.add_argument("name", choices=discover_queries(), metavar="NAME")
    add_command("sql", _run_sql, ["--store"], ["--output"]).add_argument("statement")
    add_command("land", _land_changes, ["--sources|--kafka", "--store"], ["--every"])
    add_command(
        "extract", _land_full_extract, ["--sources|--jdbc", "--store"], ["--run-time"]
    )
    add_command("load-raw", _load_raw, ["--store"], ["--every"])
    add_command("unloaded", _show_unloaded_files, ["--store"])
    add_command("compact", _compact_landing_files, ["--store"], ["--since"])
    add_command(
        "warehouse", _update_warehouse, ["--store"], ["--run-time", "--nightly"]
    )
    add_command("summary", _update_daily_summary, ["--store"], ["--run-time"])
    add_command("erase", _erase_customers, ["--sources", "--store"])
    add_command("unused", _list_unused_folders, ["--store"])
    add_command("check-marts", _check_marts, ["--store"])
    add_command("indicator", _update_indicator, ["--sources", "--store"], ["--date"])
    add_command(
        "profitability",
        _update_profitability,
        ["--sources", "--store"],
        ["--date|--between"],
    )
    add_command("risk-return", _rebuild_risk_return, ["--sources", "--store"])
    stream_parser = add_command(
        "stream", _run_streaming_job, ["--sources|--kafka", "--store"], ["--every"]
    )
    stream_parser.add_argument("job", choices=[*MESSAGE_JOBS, *TRANSACTION_JOBS])
    return parser
