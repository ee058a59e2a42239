"""How many ships were active in any period, from one small stored summary per day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voyagemart.session import reliable_checkpoint

#: Logarithm of a sketch's size: estimates are off by about 0.8%, and small counts are exact.
SKETCH_SIZE = 14
PERIODS = (7, 30, 365)


class ActiveShips:
    """Sketches of the ships active on each day, as a Parquet table with a partition per day."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def read(self) -> DataFrame:
        try:
            return self.spark.read.schema("ships binary, batch_date date").parquet(self.path)
        except AnalysisException:
            return self.spark.createDataFrame([], "ships binary, batch_date date")

    def add(self, voyages: DataFrame) -> None:
        """Merge voyages into the summaries of their days; those of other days stay as they are, and
        voyages that were added before change nothing."""
        new = voyages.groupBy("batch_date").agg(F.hll_sketch_agg("ship_id", SKETCH_SIZE).alias("ships"))
        stored = self.read().join(voyages.select("batch_date").distinct(), "batch_date", "left_semi")
        both = new.select("ships", "batch_date").unionByName(stored).groupBy("batch_date").agg(F.hll_union_agg("ships").alias("ships"))
        # The stored days are read before they are replaced.
        days = reliable_checkpoint(both).repartition("batch_date")
        days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_date").parquet(self.path)

    def by_period(self, periods: Sequence[int] = PERIODS) -> DataFrame:
        """Ships active in the last 7, 30 and 365 days up to each stored day: batch_date, days,
        ships_estimate. Only the summaries are read, of which there is one per day."""
        day = F.datediff("batch_date", F.lit("1970-01-01").cast("date"))
        counts = [F.hll_sketch_estimate(F.hll_union_agg("ships").over(Window.orderBy(day).rangeBetween(1 - n, 0))) for n in periods]
        each = F.array(*(F.struct(F.lit(n).alias("days"), c.alias("ships_estimate")) for n, c in zip(periods, counts, strict=True)))
        return self.read().select("batch_date", each.alias("periods")).select("batch_date", F.inline("periods"))
