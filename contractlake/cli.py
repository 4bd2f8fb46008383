"""Command-line interface with one command per job, for scheduled or manual runs.

Reports are printed as JSON lines. The exit status is 1 if a stage failed or a check did not pass.
"""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from contractlake.contracts import WEATHER, YIELD, load_contract
from contractlake.functions.clock import PERIODS
from contractlake.operators.checks import list_findings
from contractlake.plans import corrections, gates, intake, layers
from contractlake.plans.lot_codes import merge_lot_codes
from contractlake.plans.season import Retry, StageFailed, run_season
from contractlake.plans.staleness import audit_gold
from contractlake.quality.timeliness import cadence_compliance, freshness
from contractlake.queries import QUERIES
from contractlake.session import create_session
from contractlake.sources.catalog import declare_table
from contractlake.sources.compaction import compact
from contractlake.sources.deliveries import Deliveries
from contractlake.sources.files import Location
from contractlake.sources.lake import Lake
from contractlake.sources.raw import read_csv
from contractlake.streaming.layers import stream_gold
from contractlake.streaming.quality_windows import stream_window_checks
from contractlake.streaming.runner import await_all
from contractlake.streaming.silences import stream_silences

logger = logging.getLogger(__name__)

# A command returns False if one of its checks failed.
Command = Callable[[SparkSession, Namespace], bool | None]


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("contractlake").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or create_session(args.cores)
    try:
        return 1 if args.command(spark, args) is False else 0
    except StageFailed as error:
        logger.error("%s", error)
        return 1


def _run(spark: SparkSession, args: Namespace) -> None:
    """Run the pipeline from raw files through bronze, silver and gold for the given seasons."""
    lake = _build_lake(spark, args)
    retry = Retry(wait_seconds=args.retry_wait)
    run_season(lake, args.seasons, retry, gate=args.gate, whole_seasons=args.whole)


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest the given seasons from a dataset's raw CSV file into bronze."""
    layers.ingest_bronze(_build_lake(spark, args), args.dataset, args.seasons)


def _clean(spark: SparkSession, args: Namespace) -> None:
    """Cast, filter and deduplicate bronze rows into silver for the given seasons."""
    layers.clean_silver(
        _build_lake(spark, args), args.dataset, args.seasons, args.whole
    )


def _gate(spark: SparkSession, args: Namespace) -> bool:
    """Clean bronze into silver, publishing only the seasons that pass contract validation."""
    lake = _build_lake(spark, args)
    bronze = layers.read_bronze(lake, args.dataset, args.seasons)
    report = gates.publish_passing_seasons(lake, args.dataset, bronze)
    return _print_and_check_report(
        layers.filter_seasons(report, args.seasons), verdict="published"
    )


def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """Quarantine the bronze rows dropped by cleaning, with their rejection reasons."""
    lake = _build_lake(spark, args)
    bronze = layers.read_bronze(lake, args.dataset)
    quarantined = gates.quarantine_dropped_rows(lake, args.dataset, bronze).read()
    _print_and_check_report(quarantined.groupBy("failed_column", "reason").count())


def _uploads(spark: SparkSession, args: Namespace) -> None:
    """Load the uploaded files that pass contract validation, and quarantine the rest."""
    uploads = Deliveries(spark, args.deliveries).uploads()
    _print_and_check_report(
        intake.validate_and_load_uploads(_build_lake(spark, args), uploads)
        .groupBy("verdict")
        .count()
    )


def _gold(spark: SparkSession, args: Namespace) -> None:
    """Build gold from silver for the given seasons."""
    layers.build_gold(_build_lake(spark, args), args.seasons, args.whole)


def _rebuild(spark: SparkSession, args: Namespace) -> None:
    """Run a full refresh of gold from all seasons in silver."""
    lake = _build_lake(spark, args)
    for dataset in args.silver:
        layers.rebuild_silver(lake, dataset)
    layers.rebuild_gold(lake)


def _declare(spark: SparkSession, args: Namespace) -> None:
    """Register gold as an external SQL table, or add its new partitions to the catalog."""
    print(declare_table(_build_lake(spark, args).gold(), args.namespace, args.seasons))


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge a dataset's feed of late and corrected messages into silver."""
    lake = _build_lake(spark, args)
    messages = Deliveries(spark, args.deliveries).feed(lake.contract(args.dataset))
    corrections.merge_into_silver(lake, args.dataset, messages)


def _lots(spark: SparkSession, args: Namespace) -> None:
    """Merge lot codes that differ only in spacing and case, in silver and gold."""
    _print_and_check_report(merge_lot_codes(_build_lake(spark, args)))


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Stream the yield and weather feeds into silver and one season of gold."""
    lake = _build_lake(spark, args)
    deliveries = Deliveries(spark, args.deliveries, args.files_per_batch)
    feeds = deliveries.feed_stream(lake.harvests), deliveries.feed_stream(lake.weather)
    stream_gold(lake, args.season, *feeds, args.every).awaitTermination()


def _monitor(spark: SparkSession, args: Namespace) -> None:
    """Run streaming reports on a feed's daily data quality and on lots that stop reporting."""
    lake = _build_lake(spark, args)
    deliveries = Deliveries(spark, args.deliveries, args.files_per_batch)
    messages = deliveries.feed_stream(lake.contract(args.dataset))
    monitors = (stream_window_checks, stream_silences)
    await_all(
        [
            start_monitor(lake, args.dataset, messages, args.every)
            for start_monitor in monitors
        ]
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files in a dataset's silver table."""
    file_counts = compact(_build_lake(spark, args).silver(args.dataset))
    _print_and_check_report(
        file_counts.groupBy()
        .sum("files_before", "files_after")
        .toDF("files_before", "files_after")
    )


def _freshness(spark: SparkSession, args: Namespace) -> bool:
    """Check that a dataset's silver table met its freshness SLA at a given time."""
    lake = _build_lake(spark, args)
    report = freshness(
        lake.silver(args.dataset).read(), lake.contract(args.dataset), args.as_of
    )
    return _print_and_check_report(report, verdict="passed")


def _cadence(spark: SparkSession, args: Namespace) -> bool:
    """Check that a feed met the daily or weekly delivery SLA in its contract."""
    messages = Deliveries(spark, args.deliveries).feed(args.contract)
    return _print_and_check_report(
        cadence_compliance(messages, args.contract, args.by), verdict="passed"
    )


def _staleness(spark: SparkSession, args: Namespace) -> bool:
    """Check which seasons in gold are stale relative to silver."""
    return _print_and_check_report(
        audit_gold(_build_lake(spark, args)), verdict="up_to_date"
    )


def _check(spark: SparkSession, args: Namespace) -> bool:
    """List every column and value in a CSV or Parquet table that violates a contract."""
    source = Location(spark, args.table)
    is_csv = ".csv" in source.name
    df = (
        read_csv(source, args.contract)
        if is_csv
        else spark.read.parquet(source.pattern)
    )
    findings = list_findings(df, args.contract)
    report = findings.withColumn("passed", col("severity") != "error")
    return _print_and_check_report(report.orderBy(*findings.columns), verdict="passed")


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query on a folder of delivered tables, and write the result as Parquet."""
    QUERIES[args.name](spark, args.deliveries).write.parquet(args.output)


_ARGUMENTS = {
    "root": {"help": "the lake's folder, as a path or URI"},
    "dataset": {"help": "the name in the dataset's contract, such as yield or weather"},
    "season": {"help": "such as 2024"},
    "seasons": {"nargs": "+", "metavar": "season", "help": "such as 2024"},
    "namespace": {"help": "the catalog namespace, which is created if it is absent"},
    "deliveries": {
        "help": "a folder of delivered tables, such as weather_feed.parquet"
    },
    "as_of": {
        "type": datetime.fromisoformat,
        "help": "such as 2025-03-01T06:00, by default UTC",
    },
    "contract": {
        "type": load_contract,
        "help": "a TOML, JSON or YAML contract document",
    },
    "table": {"help": "a file or folder; it is read as CSV if its name holds .csv"},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "output": {"help": "a folder that does not exist yet"},
    "--retry-wait": {
        "type": float,
        "default": 30,
        "help": "seconds before the first retry",
    },
    "--gate": {
        "action": "store_true",
        "help": "publish only if both datasets pass all checks",
    },
    "--whole": {
        "action": "store_true",
        "help": "also remove stored lots that have no rows now",
    },
    "--seasons": {
        "nargs": "+",
        "default": [],
        "help": "list only these, as after writing them",
    },
    "--by": {"help": "also judge each value of this column, such as lote"},
    "--silver": {
        "nargs": "+",
        "default": [],
        "help": "first rebuild these datasets from bronze",
    },
    "--every": {"help": 'keep running at this interval, such as "5 minutes"'},
    "--files-per-batch": {
        "type": int,
        "help": "take at most this many new files at a time",
    },
}

_COMMANDS: dict[Command, tuple[str, ...]] = {
    _run: ("root", "seasons", "--retry-wait", "--gate", "--whole"),
    _ingest: ("root", "dataset", "seasons"),
    _clean: ("root", "dataset", "seasons", "--whole"),
    _gate: ("root", "dataset", "seasons"),
    _quarantine: ("root", "dataset"),
    _uploads: ("root", "deliveries"),
    _gold: ("root", "seasons", "--whole"),
    _rebuild: ("root", "--silver"),
    _declare: ("root", "namespace", "--seasons"),
    _merge: ("root", "dataset", "deliveries"),
    _lots: ("root",),
    _stream: ("root", "season", "deliveries", "--every", "--files-per-batch"),
    _monitor: ("root", "dataset", "deliveries", "--every", "--files-per-batch"),
    _compact: ("root", "dataset"),
    _freshness: ("root", "dataset", "as_of"),
    _cadence: ("contract", "deliveries", "--by"),
    _staleness: ("root",),
    _check: ("contract", "table"),
    _query: ("name", "deliveries", "output"),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="contractlake", description=__doc__)
    parser.add_argument("--cores", type=int, help="run on this many local cores")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arguments in _COMMANDS.items():
        name = command.__name__.lstrip("_")
        help_text = command.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        if "root" in arguments:
            _add_lake_options(subparser)
    return parser


def _add_lake_options(parser: ArgumentParser) -> None:
    add_argument = parser.add_argument_group(
        "the lake's contracts and layout"
    ).add_argument
    contract_kwargs = {"type": load_contract, "metavar": "DOCUMENT"}
    add_argument(
        "--yield-contract",
        default=YIELD,
        help="instead of the built-in one",
        **contract_kwargs
    )
    add_argument(
        "--weather-contract",
        default=WEATHER,
        help="instead of the built-in one",
        **contract_kwargs
    )
    add_argument(
        "--other-contract",
        default=[],
        action="append",
        help="of a further dataset",
        **contract_kwargs
    )
    add_argument("--gold-name", default=Lake.gold_name, help="default: %(default)s")
    add_argument(
        "--no-lot-folders",
        action="store_true",
        help="partition new tables by time alone",
    )
    add_argument(
        "--period",
        choices=PERIODS,
        default=Lake.period,
        help="the time that one folder holds",
    )


def _build_lake(spark: SparkSession, args: Namespace) -> Lake:
    return Lake(
        spark,
        args.root,
        harvests=args.yield_contract,
        weather=args.weather_contract,
        other_contracts=tuple(args.other_contract),
        gold_name=args.gold_name,
        lot_folders=not args.no_lot_folders,
        period=args.period,
    )


def _print_and_check_report(report: DataFrame, verdict: str | None = None) -> bool:
    """Print a report as JSON lines, fetching one partition at a time.

    Returns True if the `verdict` column is true in every row, or if no column is given.
    """
    passed = True
    for row in report.toLocalIterator():
        print(json.dumps(row.asDict(), ensure_ascii=False, default=str))
        passed &= verdict is None or bool(row[verdict])
    return passed
