"""Match two silver datasets by report key: two feeds, or two versions of one table.

Each input has one row per key. Rows are matched with a union and a window of at most two rows, because
a null-safe join would reshuffle data that the cleaning step has already partitioned by that key.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, equal_null, lag, lit, struct, when
from pyspark.sql.window import WindowSpec

from wakeline.functions.text import join_matching_names
from wakeline.schemas import REPORT_KEY, SILVER_SCHEMA, STRING, build_schema

COMBINED_SILVER_SCHEMA = build_schema(SILVER_SCHEMA, heard_by=STRING)

_VALUE_COLUMNS = [name for name in SILVER_SCHEMA.names if name not in REPORT_KEY]


def combine_feeds(primary: DataFrame, secondary: DataFrame) -> DataFrame:
    """Merge two feeds, recording the source in `heard_by`. For reports in both, keep the primary row unchanged."""
    combined, key_window = _union_with_key_window(primary, secondary)
    source_feed = (
        when(col("is_second"), "second")
        .when(col("is_paired"), "both")
        .otherwise("main")
    )
    return (
        combined.withColumn("is_paired", count("*").over(key_window) == 2)
        .filter("NOT (is_second AND is_paired)")
        .select(*SILVER_SCHEMA.names, source_feed.alias("heard_by"))
    )


def diff_versions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the reports `added`, `removed` or `changed` between two versions, with the changed column names."""
    combined, key_window = _union_with_key_window(old, new)
    change_kind = (
        when(col("is_paired"), "changed")
        .when(col("is_second"), "added")
        .otherwise("removed")
    )
    changed_columns = join_matching_names(
        {name: ~equal_null(name, f"old.{name}") for name in _VALUE_COLUMNS}
    )
    return (
        combined.withColumn(
            "old", lag(struct(*_VALUE_COLUMNS)).over(key_window.orderBy("is_second"))
        )
        .withColumn("is_paired", count("*").over(key_window) == 2)
        .filter(~col("is_paired") | (col("old") != struct(*_VALUE_COLUMNS)))
        .select(
            *REPORT_KEY,
            change_kind.alias("change_kind"),
            when(col("is_paired"), changed_columns).alias("changed_columns"),
        )
    )


def _union_with_key_window(
    first: DataFrame, second: DataFrame
) -> tuple[DataFrame, WindowSpec]:
    first_tagged = first.select(*SILVER_SCHEMA.names, lit(False).alias("is_second"))
    second_tagged = second.select(*SILVER_SCHEMA.names, lit(True).alias("is_second"))
    return first_tagged.unionByName(second_tagged), Window.partitionBy(*REPORT_KEY)
