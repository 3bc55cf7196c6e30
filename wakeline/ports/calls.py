"""Port calls derived from position data only."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    when,
)

from wakeline.delivery_period import DeliveryPeriod
from wakeline.functions.times import (
    DAY_SECONDS,
    add_seconds,
    day_start,
    seconds_between,
    utc_date,
)
from wakeline.operators.sequences import asof_join, collapse_runs
from wakeline.operators.spatial import with_enclosing_circle

MIN_CALL_SECONDS = 900
MIN_NOTICE_SECONDS = 1_800
ON_TIME_SECONDS = 1_800
MAX_APPROACH_SECONDS = 21_600


def find_port_calls(fixes: DataFrame, ports: DataFrame) -> DataFrame:
    """Group a vessel's consecutive fixes in one port into calls, excluding brief transits.

    A single fix outside the port ends a call. A reporting gap does not, because transmitters are often
    off at berth. `is_open` is true if the vessel has no later fix.
    """
    fixes_with_port = with_enclosing_circle(fixes, ports, "port_id")
    return (
        collapse_runs(
            fixes_with_port, ["mmsi"], ["port_id"], expr("port_id <=> previous.port_id")
        )
        .filter(
            isnotnull("port_id")
            & (seconds_between("first_time", "last_time") >= MIN_CALL_SECONDS)
        )
        .select("mmsi", "first_time", "last_time", "port_id", "n_rows", "is_last")
        .toDF("mmsi", "arrival", "departure", "port_id", "n_fixes", "is_open")
    )


def filter_outside_ports(positions: DataFrame, ports: DataFrame) -> DataFrame:
    """Return rows whose position is outside every port's radius."""
    return (
        with_enclosing_circle(positions, ports, "port_id")
        .filter("port_id IS NULL")
        .drop("port_id")
    )


def compute_peak_occupancy(calls: DataFrame, period: DeliveryPeriod) -> DataFrame:
    """Compute call counts, peak occupancy and the earliest peak time per port and day.

    Arrivals and departures are aggregated to a net change per second before the running sum, which
    bounds each window partition to one row per second even for the busiest port.
    """
    start_date, end_date = period.bounds()
    dates = sequence(
        greatest(utc_date("arrival"), start_date),
        least(utc_date("departure"), end_date),
    )
    midnight = day_start("report_date")
    is_entry = col("change") > 0
    exit_time = least(add_seconds("departure", 1), add_seconds(midnight, DAY_SECONDS))
    occupancy_changes = (
        calls.filter(
            (utc_date("arrival") <= end_date) & (utc_date("departure") >= start_date)
        )
        .withColumn("report_date", explode(dates))
        .withColumn("change", explode(lit([1, -1])))
        .withColumn(
            "time", when(is_entry, greatest("arrival", midnight)).otherwise(exit_time)
        )
        .groupBy("port_id", "report_date", "time")
        .agg(
            F.sum("change").alias("change"),
            count_if(is_entry).alias("n_calls"),
            count_if(is_entry & (col("arrival") >= midnight)).alias("n_arrivals"),
        )
    )
    cumulative_window = Window.partitionBy("port_id", "report_date").orderBy("time")
    return (
        occupancy_changes.withColumn("present", F.sum("change").over(cumulative_window))
        .groupBy("port_id", "report_date")
        .agg(
            F.sum("n_calls").alias("n_calls"),
            F.sum("n_arrivals").alias("n_arrivals"),
            F.max("present").alias("peak_vessels"),
            expr("min_by(time, struct(-present, time)) AS peak_time"),
        )
    )


def match_declared_etas(calls: DataFrame, fixes: DataFrame) -> DataFrame:
    """Join each arrival to the latest ETA declared between 24 hours and 30 minutes before it."""
    declared_etas = fixes.filter("eta_ts IS NOT NULL").select(
        "mmsi", "timestamp", "eta_ts"
    )
    arrivals = calls.select("mmsi", "arrival", "port_id")
    return (
        asof_join(
            arrivals,
            declared_etas,
            ["mmsi"],
            "arrival",
            (-MIN_NOTICE_SECONDS, -DAY_SECONDS),
            "declared",
        )
        .selectExpr(
            *arrivals.columns, "declared.timestamp AS declared_at", "declared.eta_ts"
        )
        .withColumn("error_seconds", seconds_between("eta_ts", "arrival"))
        .withColumn("on_time", F.abs("error_seconds") <= ON_TIME_SECONDS)
    )


def compute_waiting_times(calls: DataFrame, offshore_stops: DataFrame) -> DataFrame:
    """Compute the number of arrivals that waited offshore and their wait times, per port and day.

    A stop counts as a wait if the vessel's next call begins within six hours of the stop's end.
    Multiple waits before the same call are summed.
    """
    waits = offshore_stops.withColumn(
        "seconds", seconds_between("start_time", "end_time")
    )
    arrivals = calls.selectExpr("mmsi", "arrival AS timestamp", "port_id")
    waits_with_call = asof_join(
        waits, arrivals, ["mmsi"], "end_time", (0, MAX_APPROACH_SECONDS), "call"
    )
    return (
        arrivals.unionByName(
            waits_with_call.select("mmsi", "call.*", "seconds"),
            allowMissingColumns=True,
        )
        .groupBy(arrivals.columns)
        .agg(F.sum("seconds").alias("seconds"))
        .groupBy("port_id", utc_date("timestamp").alias("report_date"))
        .agg(
            count("*").alias("n_arrivals"),
            count("seconds").alias("n_waited"),
            avg("seconds").alias("mean_wait_seconds"),
            F.max("seconds").alias("max_wait_seconds"),
        )
    )
