"""The date range covered by a set of loads. Reports dated outside it are caused by clock errors."""

import datetime
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, sequence

from wakeline.functions.times import utc_date


@dataclass(frozen=True)
class DeliveryPeriod:
    """An inclusive date range from `first` to `last`, empty if they are `None`."""

    first: datetime.date | None
    last: datetime.date | None

    @classmethod
    def of(cls, loads: DataFrame) -> "DeliveryPeriod":
        """Create the period spanning the earliest to the latest `load_date`."""
        return cls(*loads.agg(F.min("load_date"), F.max("load_date")).first())

    def bounds(self) -> tuple[Column, Column]:
        """Return the first and last dates as literal columns."""
        return lit(self.first).cast("date"), lit(self.last).cast("date")

    def holds(self, timestamp: Column | str) -> Column:
        """Check whether the UTC date of `timestamp` falls within the period."""
        return utc_date(timestamp).between(*self.bounds())

    def dates(self, spark: SparkSession) -> DataFrame:
        """Return one `report_date` row per date in the period."""
        return spark.range(1, numPartitions=1).select(
            explode(sequence(*self.bounds())).alias("report_date")
        )
