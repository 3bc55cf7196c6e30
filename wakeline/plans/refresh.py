"""Daily full refresh of every layer from the raw feed, with optional retries and resumption."""

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from wakeline.concurrency import run_concurrently
from wakeline.plans import gold
from wakeline.plans.bronze import build_bronze
from wakeline.plans.silver import build_silver, get_silver_table
from wakeline.schemas import BRONZE_SCHEMA
from wakeline.storage.files import Location
from wakeline.storage.inventory import get_row_counts
from wakeline.storage.table import DEFAULT_FORMAT, Table

RETRY_DELAY_SECONDS = 300.0

log = logging.getLogger(__name__)


class StageFailedError(RuntimeError):
    """Raised when a refresh stage fails. `stage` is its name, and the original error is chained."""

    def __init__(self, stage: str):
        self.stage = stage
        super().__init__(f"The {stage} stage failed")


class Stage(NamedTuple):
    """A refresh job and the tables it overwrites."""

    name: str
    run: Callable[[], object]
    outputs: dict[str, Table]


@dataclass(frozen=True)
class Lakehouse:
    """Storage paths for each layer under a root, which can be any URI that Spark can write to."""

    root: str
    table_format: str = DEFAULT_FORMAT

    @property
    def bronze_path(self) -> str:
        """Path of the bronze table."""
        return f"{self.root}/bronze/ais_data"

    @property
    def silver_path(self) -> str:
        """Path of the silver table."""
        return f"{self.root}/silver/ais_clean"

    @property
    def gold_path(self) -> str:
        """Directory containing the gold tables and their exports."""
        return f"{self.root}/gold"

    def journal_path(self, refresh_id: str) -> str:
        """Return the journal path for a refresh, such as a given day's run."""
        return f"{self.root}/refreshes/{refresh_id}"


def build_refresh_stages(
    spark: SparkSession, raw_path: str, lake: Lakehouse
) -> list[Stage]:
    """Return the five stages in execution order. Stages exchange data only through stored tables."""
    bronze_path = lake.bronze_path
    silver_path = lake.silver_path
    gold_path = lake.gold_path
    table_format = lake.table_format
    tables = gold.get_gold_tables(spark, gold_path, table_format)
    exports = gold.get_exported_tables(spark, gold_path)
    return [
        Stage(
            "bronze",
            partial(build_bronze, spark, raw_path, bronze_path, table_format),
            {"bronze": Table(spark, bronze_path, BRONZE_SCHEMA, table_format)},
        ),
        Stage(
            "silver",
            partial(build_silver, spark, bronze_path, silver_path, table_format),
            {"silver": get_silver_table(spark, silver_path, table_format)},
        ),
        Stage(
            "dimensions",
            partial(gold.build_dimensions, spark, silver_path, gold_path, table_format),
            {name: tables[name] for name in gold.DIMENSION_TABLES},
        ),
        Stage(
            "fact",
            partial(gold.build_fact, spark, silver_path, gold_path, table_format),
            {gold.FACT_TABLE: tables[gold.FACT_TABLE]},
        ),
        Stage(
            "export",
            partial(gold.export_gold, spark, gold_path, table_format),
            {f"{name}.parquet": table for name, table in exports.items()},
        ),
    ]


def refresh(spark: SparkSession, raw_path: str, lake: Lakehouse) -> None:
    """Rebuild bronze, silver, gold and the exports from the raw feed, overwriting all existing rows.

    The dimension and fact stages run concurrently, and a failure in one does not cancel the other.
    A failure raises `StageFailedError` before any downstream stage starts, and a failed write
    leaves the table's existing rows intact.
    """
    bronze, silver, dimensions, fact, export = build_refresh_stages(
        spark, raw_path, lake
    )
    for stage_group in ([bronze], [silver], [dimensions, fact], [export]):
        run_concurrently(spark, [partial(_run_stage, stage) for stage in stage_group])


class RefreshJournal:
    """Persistent state of a refresh, stored as empty marker files so that each update is atomic."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Location(spark, path)

    def start_run(self) -> int:
        """Record a start or restart of the refresh and return the run number."""
        runs_dir = self._folder / "runs"
        run_number = len(runs_dir.names()) + 1
        (runs_dir / str(run_number)).create()
        return run_number

    def note_attempt(self, stage: str) -> None:
        """Record that a stage attempt is about to start."""
        (self._folder / stage / "attempts" / str(self.n_attempts(stage) + 1)).create()

    def note_finished(self, stage: str, run_number: int) -> None:
        """Record that all of a stage's tables have been written."""
        (self._folder / stage / "finished" / str(run_number)).create()

    def n_attempts(self, stage: str) -> int:
        """Return a stage's attempt count across all runs."""
        return len((self._folder / stage / "attempts").names())

    def finished_in_run(self, stage: str) -> int | None:
        """Return the number of the run that completed a stage, or None if it is incomplete."""
        return next(map(int, (self._folder / stage / "finished").names()), None)


def resume(
    stages: Sequence[Stage],
    journal: RefreshJournal,
    retries: int = 1,
    retry_delay: float = RETRY_DELAY_SECONDS,
) -> None:
    """Run the stages in order, skipping those marked as finished in the journal.

    A failed stage is retried after `retry_delay` seconds, and its error is re-raised once retries are
    exhausted. Only the journal determines completion, so output from a failed attempt is never trusted.
    """
    run_number = journal.start_run()
    for stage in stages:
        if journal.finished_in_run(stage.name) is None:
            _run_with_retries(stage, journal, retries, retry_delay)
            journal.note_finished(stage.name, run_number)


def summarize_stages(stages: Sequence[Stage], journal: RefreshJournal) -> DataFrame:
    """Summarise each stage of a completed refresh: attempts, finishing run, and table and row counts."""
    summaries = (
        get_row_counts(stage.outputs).agg(
            lit(stage.name).alias("stage"),
            lit(journal.n_attempts(stage.name)).alias("n_attempts"),
            lit(journal.finished_in_run(stage.name)).alias("finished_in_run"),
            lit(len(stage.outputs)).alias("n_tables"),
            F.sum("n_rows").alias("n_rows"),
        )
        for stage in stages
    )
    return reduce(DataFrame.unionByName, summaries)


def _run_stage(stage: Stage) -> None:
    log.info("Running stage %s", stage.name)
    try:
        stage.run()
    except Exception as error:
        raise StageFailedError(stage.name) from error


def _run_with_retries(
    stage: Stage, journal: RefreshJournal, retries: int, retry_delay: float
) -> None:
    for retries_left in range(retries, -1, -1):
        journal.note_attempt(stage.name)
        try:
            stage.run()
            return
        except Exception:
            if not retries_left:
                raise
            log.warning(
                "Stage %s failed; retrying in %s seconds",
                stage.name,
                retry_delay,
                exc_info=True,
            )
            time.sleep(retry_delay)
