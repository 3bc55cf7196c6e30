"""The command line: one subcommand per job, for a scheduler to call."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from wakeline import schemas
from wakeline.fleet import queries as fleet
from wakeline.models import queries as models
from wakeline.plans import gold, refresh
from wakeline.plans import queries as plans
from wakeline.plans.bronze import build_bronze, to_bronze
from wakeline.plans.comparison import (
    COMBINED_SILVER_SCHEMA,
    combine_feeds,
    diff_versions,
)
from wakeline.plans.corrections import CorrectedSilver
from wakeline.plans.incremental import CurrentVessels, FactLog, MergedSilver
from wakeline.plans.silver import build_silver, read_silver
from wakeline.ports import queries as ports
from wakeline.quality import queries as quality
from wakeline.quality.quarantine import quarantine_lines
from wakeline.reports import queries as reports
from wakeline.session import ObjectStore, build_session
from wakeline.storage.compaction import compact
from wakeline.storage.releases import Releases
from wakeline.storage.snapshots import Snapshots
from wakeline.storage.table import DEFAULT_FORMAT, Table
from wakeline.streaming.layers import BronzeStream, SilverStream
from wakeline.streaming.live import HourlyTraffic, LatestPositions, SpeedingAlerts
from wakeline.streaming.sessions import ReportingSessions
from wakeline.streaming.sources import landed_csv, landed_reports
from wakeline.tracks import queries as tracks

Options = argparse.Namespace

INCREMENTAL_TABLES = {
    "silver": MergedSilver,
    "fact": FactLog,
    "vessels": CurrentVessels,
}
STREAMS = {
    "bronze": BronzeStream,
    "silver": SilverStream,
    "hourly-traffic": HourlyTraffic,
    "latest-positions": LatestPositions,
    "sessions": ReportingSessions,
    "speeding": SpeedingAlerts,
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of the `queries` modules."""
    return {
        name: function
        for module in (plans, quality, reports, tracks, ports, fleet, models)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _bronze(spark: SparkSession, options: Options) -> None:
    """Replace the bronze table with the raw CSV files."""
    build_bronze(spark, options.raw, options.bronze, options.format)


def _silver(spark: SparkSession, options: Options) -> None:
    """Replace the silver table with the cleaned bronze table."""
    build_silver(spark, options.bronze, options.silver, options.format)


def _dimensions(spark: SparkSession, options: Options) -> None:
    """Replace the four gold dimensions."""
    gold.build_dimensions(spark, options.silver, options.gold, options.format)


def _fact(spark: SparkSession, options: Options) -> None:
    """Replace the movement fact."""
    build = gold.build_keyed_fact if options.with_keys else gold.build_fact
    build(spark, options.silver, options.gold, options.format)


def _export(spark: SparkSession, options: Options) -> None:
    """Copy the gold tables to plain Parquet."""
    gold.export_gold(spark, options.gold, options.format)


def _refresh(spark: SparkSession, options: Options) -> None:
    """Run those five jobs in order."""
    lake = refresh.Lakehouse(options.root, options.format)
    if options.refresh_id is None:
        refresh.refresh(spark, options.raw, lake)
    else:
        stages = refresh.build_refresh_stages(spark, options.raw, lake)
        journal = refresh.RefreshJournal(spark, lake.journal_path(options.refresh_id))
        refresh.resume(stages, journal, retry_delay=options.retry_delay)
        refresh.summarize_stages(stages, journal).show()


def _publish(spark: SparkSession, options: Options) -> None:
    """Build a numbered version of gold and switch readers to it at once."""
    silver = read_silver(spark, options.silver, options.format)
    gold.publish_gold(
        silver, Releases(spark, options.releases), options.version, options.format
    )


def _snapshot(spark: SparkSession, options: Options) -> None:
    """Keep the present state of silver under a load id."""
    silver = read_silver(spark, options.silver, options.format)
    Snapshots(spark, options.snapshots, schemas.SILVER_SCHEMA).write(
        silver, options.load_id
    )


def _diff(spark: SparkSession, options: Options) -> None:
    """Write to a new folder what changed in silver between two load ids."""
    snapshots = Snapshots(spark, options.snapshots, schemas.SILVER_SCHEMA)
    diff_versions(*map(snapshots.read_as_of, options.between)).write.save(
        options.output, options.format
    )


def _combine(spark: SparkSession, options: Options) -> None:
    """Replace the table that combines the silver tables of two receiver networks."""
    feeds = (
        read_silver(spark, path, options.format)
        for path in (options.main, options.second)
    )
    Table(spark, options.table, COMBINED_SILVER_SCHEMA, options.format).overwrite(
        combine_feeds(*feeds)
    )


def _load(spark: SparkSession, options: Options) -> None:
    """Take a daily load of Parquet reports into a table that is kept up to date."""
    load = to_bronze(
        spark.read.schema(schemas.LOADED_FEED_SCHEMA).parquet(options.reports)
    )
    INCREMENTAL_TABLES[options.kind](spark, options.table, options.format).take_in(load)


def _correct(spark: SparkSession, options: Options) -> None:
    """Apply retractions and amendments to a corrected copy of silver, made on first use."""
    corrected = CorrectedSilver(spark, options.table, options.unmatched, options.format)
    if not corrected.table.exists():
        corrected.start(read_silver(spark, options.silver, options.format))
    corrected.apply(
        spark.read.schema(schemas.CORRECTIONS_SCHEMA).parquet(options.notices)
    )


def _compact(spark: SparkSession, options: Options) -> None:
    """Merge the small files of a silver table that is stored by report date."""
    schema = spark.read.load(options.table, options.format).schema
    compact(
        Table(spark, options.table, schema, options.format, "report_date"),
        schemas.REPORT_KEY,
    )


def _quarantine(spark: SparkSession, options: Options) -> None:
    """Sort archived CSV lines into accepted and faulty ones."""
    lines = spark.read.schema(schemas.CSV_LINES_SCHEMA).parquet(options.lines)
    quarantine_lines(lines, options.accepted, options.quarantined, options.format)


def _stream(spark: SparkSession, options: Options) -> None:
    """Keep a table up to date from a landing folder: CSV files for bronze, Parquet loads otherwise."""
    zones = (
        [spark.read.schema(schemas.SEA_ZONES_SCHEMA).parquet(options.zones)]
        if options.zones
        else []
    )
    job = STREAMS[options.kind](spark, options.table, *zones, options.format)
    source = landed_csv if options.kind == "bronze" else landed_reports
    stream = source(spark, options.landing, options.files_per_batch)
    job.start(stream, options.checkpoint, options.interval).awaitTermination()


def _query(spark: SparkSession, options: Options) -> None:
    """Run an audit, report, analysis or model on a dataset folder, and write its result to a new folder."""
    discover_queries()[options.name](spark, options.data).write.save(
        options.output, options.format
    )


def build_parser() -> argparse.ArgumentParser:
    """The parser for all subcommands."""
    parser = argparse.ArgumentParser(
        prog="wakeline", description="Lakehouse jobs for ship position reports."
    )
    commands = parser.add_subparsers(required=True, metavar="JOB")

    def command(
        run: Callable[[SparkSession, Options], None], *locations: str
    ) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_")
        job = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        job.set_defaults(job=name, run=run)
        for location in locations:
            job.add_argument(f"--{location}", required=True, metavar="URI")
        job.add_argument(
            "--format",
            default=DEFAULT_FORMAT,
            help="table format: parquet, orc or delta",
        )
        return job

    command(_bronze, "raw", "bronze")
    command(_silver, "bronze", "silver")
    command(_dimensions, "silver", "gold")
    fact = command(_fact, "silver", "gold")
    fact.add_argument(
        "--with-keys",
        action="store_true",
        help="write the variant with dimension keys instead",
    )
    command(_export, "gold")
    daily = command(_refresh, "raw", "root")
    daily.add_argument(
        "--refresh-id", help="retry failed stages, and resume if run again with this id"
    )
    daily.add_argument(
        "--retry-delay",
        type=float,
        default=refresh.RETRY_DELAY_SECONDS,
        metavar="SECONDS",
    )
    command(_publish, "silver", "releases").add_argument(
        "--version", type=int, required=True
    )
    command(_snapshot, "silver", "snapshots").add_argument(
        "--load-id", type=int, required=True
    )
    command(_diff, "snapshots", "output").add_argument(
        "--between", type=int, nargs=2, required=True, metavar="ID"
    )
    command(_combine, "main", "second", "table")
    command(_load, "reports", "table").add_argument("kind", choices=INCREMENTAL_TABLES)
    command(_correct, "silver", "notices", "table", "unmatched")
    command(_compact, "table")
    command(_quarantine, "lines", "accepted", "quarantined")
    stream = command(_stream, "landing", "table", "checkpoint")
    stream.add_argument("kind", choices=STREAMS)
    stream.add_argument(
        "--zones", metavar="URI", help="the sea zones, for the speeding stream"
    )
    stream.add_argument(
        "--interval", help="such as '1 minute'; without it, stop when up to date"
    )
    stream.add_argument("--files-per-batch", type=int)
    command(_query, "data", "output").add_argument("name", choices=discover_queries())
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the job that the arguments name."""
    parser = build_parser()
    options = parser.parse_args(arguments)
    if options.job == "stream" and (options.kind == "speeding") != bool(options.zones):
        parser.error("--zones is needed by the speeding stream, and by no other")
    logging.basicConfig()
    logging.getLogger("wakeline").setLevel(logging.INFO)
    spark = build_session(
        f"wakeline {options.job}", ObjectStore.from_environment(), options.format
    )
    options.run(spark, options)
