"""Apply the provider's correction notices, which delete (`retract`) or update (`amend`) earlier reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, isnull, lit, struct, when

from wakeline.functions.times import REPORT_TIME_PATTERN, parse_utc
from wakeline.operators.dedup import deduplicate_by_key
from wakeline.operators.joins import (
    broadcast_if_small,
    join_null_safe,
    hint_shuffle_join,
)
from wakeline.plans.silver import with_report_date
from wakeline.schemas import (
    CORRECTIONS_SCHEMA,
    DATE,
    LONG,
    REPORT_KEY,
    SILVER_SCHEMA,
    build_schema,
)
from wakeline.storage.scratch import materialized
from wakeline.storage.table import (
    DEFAULT_FORMAT,
    Table,
    keep_layout,
    get_partition_values,
)

AMENDABLE_COLUMNS = ("draught", "destination")

# Corrected rows store the notice metadata and their original values, which are needed to apply later notices.
_AMENDMENT_SCHEMA = build_schema(
    correction_id=LONG,
    issued_at=CORRECTIONS_SCHEMA["issued_at"].dataType,
    **{f"reported_{name}": SILVER_SCHEMA[name].dataType for name in AMENDABLE_COLUMNS},
)
CORRECTED_SILVER_SCHEMA = build_schema(
    SILVER_SCHEMA,
    **{field.name: field.dataType for field in _AMENDMENT_SCHEMA},
    report_date=DATE,
)


def read_notices(corrections: DataFrame) -> DataFrame:
    """Filter to supported notice kinds and parse their keys to match silver. `timestamp_text` keeps the raw value."""
    supported = corrections.filter(col("correction_kind").isin("retract", "amend"))
    timestamp_columns = {
        "timestamp_text": col("timestamp"),
        "timestamp": parse_utc("timestamp", REPORT_TIME_PATTERN),
    }
    return with_report_date(supported.withColumns(timestamp_columns))


def get_latest_notices(notices: DataFrame) -> DataFrame:
    """Return the most recently issued notice for each report, breaking ties by highest `correction_id`."""
    return deduplicate_by_key(
        notices, REPORT_KEY, [desc("issued_at"), desc("correction_id")]
    )


def apply_corrections(reports: DataFrame, latest_notices: DataFrame) -> DataFrame:
    """Apply each notice that is newer than its report's current correction, and return only the updated reports.

    Retracted reports are included, flagged with `is_retracted`.
    """
    notice = struct("correction_kind", "issued_at", "correction_id", *AMENDABLE_COLUMNS)
    updates = {name: col(f"notice.{name}") for name in ("correction_id", "issued_at")}
    updates["is_retracted"] = col("notice.correction_kind") == "retract"
    for name in AMENDABLE_COLUMNS:
        original_value = when(isnull("correction_id"), col(name)).otherwise(
            col(f"reported_{name}")
        )
        updates |= {
            name: coalesce(f"notice.{name}", original_value),
            f"reported_{name}": original_value,
        }
    return (
        join_null_safe(
            reports,
            hint_shuffle_join(
                latest_notices.select(*REPORT_KEY, notice.alias("notice"))
            ),
            REPORT_KEY,
            "inner",
        )
        .filter(
            "correction_id IS NULL OR (notice.issued_at, notice.correction_id) > (issued_at, correction_id)"
        )
        .withColumns(updates)
        .drop("notice")
    )


class CorrectedSilver:
    """Silver table partitioned by report date, with idempotent in-place corrections in any order or batching.

    `retracted`, at `<path>_retracted`, stores each deleted report with its latest retraction, so that
    a later amendment can restore it. `unmatched` stores notices whose report has not arrived or
    never existed; these are retried on every run. An interrupted run can safely be rerun.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        unmatched_path: str,
        table_format: str = DEFAULT_FORMAT,
    ):
        self.table = Table(
            spark, path, CORRECTED_SILVER_SCHEMA, table_format, "report_date"
        )
        self.retracted = Table(
            spark,
            f"{path.rstrip('/')}_retracted",
            CORRECTED_SILVER_SCHEMA,
            table_format,
            "report_date",
        )
        self.unmatched = Table(spark, unmatched_path, CORRECTIONS_SCHEMA, table_format)

    def start(self, silver: DataFrame) -> None:
        """Overwrite the table with uncorrected silver rows. Unmatched notices are kept for retry."""
        null_columns = {
            field.name: lit(None).cast(field.dataType) for field in _AMENDMENT_SCHEMA
        }
        uncorrected = with_report_date(silver).withColumns(null_columns)
        self.table.overwrite(uncorrected)
        if self.retracted.exists():
            self.retracted.overwrite(uncorrected.limit(0))

    def apply(self, corrections: DataFrame) -> None:
        """Update and delete reports, rewriting only the affected date partitions."""
        pending = self.unmatched.read_for_update()
        with materialized(
            read_notices(corrections.unionByName(pending).distinct())
        ) as notices:
            latest = get_latest_notices(notices.dropna(subset=["mmsi", "timestamp"]))
            with materialized(self._named_by(latest)) as matched, materialized(
                apply_corrections(matched, latest)
            ) as changes:
                self._store(changes)
                unmatched = join_null_safe(
                    notices,
                    hint_shuffle_join(matched.select(*REPORT_KEY)),
                    REPORT_KEY,
                    "anti",
                )
                unmatched = unmatched.withColumn("timestamp", col("timestamp_text"))
                self.unmatched.overwrite(unmatched.select(CORRECTIONS_SCHEMA.names))

    def _named_by(self, notices: DataFrame) -> DataFrame:
        """Return the reports that match the notices, preferring active rows over retracted ones."""
        dates = get_partition_values(notices, "report_date")
        active = self.table.read_for_update(dates).withColumn(
            "is_retracted", lit(False)
        )
        candidates = active.unionByName(
            self.retracted.read_for_update(dates).withColumn("is_retracted", lit(True))
        )
        matched = join_null_safe(
            candidates,
            broadcast_if_small(notices.select(*REPORT_KEY)),
            REPORT_KEY,
            "semi",
        )
        return deduplicate_by_key(matched, REPORT_KEY, ["is_retracted"])

    def _store(self, changes: DataFrame) -> None:
        """Write the changes, saving retracted reports before deleting them so that a failure cannot lose data."""
        retracted = changes.filter("is_retracted").drop("is_retracted")
        self.retracted.merge(
            retracted,
            lambda existing, new: get_latest_notices(existing.unionByName(new)),
        )
        dates = get_partition_values(changes, "report_date")
        keys = broadcast_if_small(changes.select(*REPORT_KEY))
        unchanged = join_null_safe(
            self.table.read_partitions(dates), keys, REPORT_KEY, "anti"
        )
        amended = (
            changes.filter("NOT is_retracted")
            .drop("is_retracted")
            .hint("rebalance", "report_date")
        )
        self.table.rewrite(unchanged.unionByName(amended), dates, keep_layout)
