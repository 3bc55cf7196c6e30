"""Traffic aggregates per grid cell."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, floor, lit, percentile_approx

from wakeline.functions.grid import Grid
from wakeline.functions.measures import has_position, is_valid
from wakeline.reports.breakdowns import traffic_totals, vessel_subtotals

# Limits the percentile sketch's rank error to 0.1% of a cell's report count.
_SKETCH_ACCURACY = 1_000


def compute_traffic_density(
    silver: DataFrame, zoom_levels: Sequence[int] = (1, 8, 64)
) -> DataFrame:
    """Compute report count, vessel count and mean speed per cell at each zoom level (in cells per degree).

    Reports are aggregated once, at the finest level, which must be a multiple of all the others.
    """
    finest_level = max(zoom_levels)
    if any(finest_level % level for level in zoom_levels):
        raise ValueError(f"Zoom levels must divide the finest one: {zoom_levels}")
    rescaled_cells = {
        axis: floor(col(axis) * col("cells_per_degree") / finest_level).cast("int")
        for axis in ("cell_y", "cell_x")
    }
    return (
        silver.filter(has_position())
        .withColumns(Grid(finest_level).cell_columns())
        .groupBy("cell_y", "cell_x", "mmsi")
        .agg(*vessel_subtotals())
        .withColumn("cells_per_degree", explode(lit(list(zoom_levels))))
        .withColumns(rescaled_cells)
        .groupBy("cells_per_degree", "cell_y", "cell_x")
        .agg(*traffic_totals())
    )


def compute_speed_percentiles(
    silver: DataFrame, cells_per_degree: int = 8
) -> DataFrame:
    """Estimate the p50, p90 and p99 speeds per cell, using sketches that merge across tasks."""
    quantiles = {"p50_sog": 0.5, "p90_sog": 0.9, "p99_sog": 0.99}
    estimates = percentile_approx("sog", list(quantiles.values()), _SKETCH_ACCURACY)
    return (
        silver.filter(has_position() & is_valid("sog"))
        .withColumns(Grid(cells_per_degree).cell_columns())
        .groupBy("cell_y", "cell_x")
        .agg(
            count("*").alias("n_reports"),
            *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )
