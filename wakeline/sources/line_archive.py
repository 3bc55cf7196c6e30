"""The line archive: source CSV files stored as a table of `file_name`, `line_no` and `line_text`."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wakeline.sources.feed_csv import LINE_RANGE, parse_data_lines

LINES_PER_RANGE = 50_000


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse archived lines with the same rules as file ingestion (see `parse_data_lines`)."""
    return parse_data_lines(lines.filter("line_no <> 1"))


def restore_files(lines: DataFrame, output_dir: str) -> None:
    """Restore archived files line for line, appending to `output_dir/file_name=<name>/line_range=<number>/`.

    Each range of `LINES_PER_RANGE` line numbers becomes one file, so large files are written in parallel.
    Ranges are numbered from 0, and only range 0 contains the header.
    """
    (
        lines.withColumn(LINE_RANGE, expr(f"(line_no - 1) div {LINES_PER_RANGE}"))
        .repartition("file_name", LINE_RANGE)
        .sortWithinPartitions("file_name", LINE_RANGE, "line_no")
        .select("file_name", LINE_RANGE, "line_text")
        .write.mode("append")
        .partitionBy("file_name", LINE_RANGE)
        .text(output_dir)
    )
