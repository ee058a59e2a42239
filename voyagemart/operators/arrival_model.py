"""When ships arrive, learned from how long earlier legs took.

Time at sea grows with distance at a pace that depends on route and weather. Paces are geometric means
over the legs that had arrived before the month in which a leg departed, so an estimate never knows
what came later, and estimates of past legs don't change as new ones arrive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voyagemart.functions.kpi import is_finite

#: A route or kind of weather is trusted half as soon as this many legs of it are known.
HALF_TRUSTED_LEGS = 10
MAX_HOURS = 24.0 * 365


def _known_before(legs: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """For each month of departure and each value of ``keys``: mean log pace and log duration of the
    legs that arrived in earlier months, and their numbers."""
    sums = [F.count("log_pace"), F.sum("log_pace"), F.count("log_hours"), F.sum("log_hours")]
    parts = [f"{name}_{x}" for x in ("paces", "pace", "durations", "duration")]
    learned = legs.where("log_hours IS NOT NULL").groupBy(*keys, F.col("arrived_month").alias("month")).agg(*(x.alias(p) for x, p in zip(sums, parts, strict=True)))
    wanted = legs.select(*keys, "month").distinct().withColumn("wanted", F.lit(True))
    months = wanted.join(learned, [*keys, "month"], "full")
    earlier = Window.partitionBy(*keys).orderBy("month").rangeBetween(Window.unboundedPreceding, -1)
    known = months.select(*keys, "month", "wanted", *(F.coalesce(F.sum(p).over(earlier), F.lit(0)).alias(p) for p in parts))
    return known.where("wanted").drop("wanted")


def predicted_arrivals(legs: DataFrame) -> DataFrame:
    """One row per leg that has departed: leg_id, departed_at and predicted_arrival.

    The prediction is null only if no leg had arrived before the month. Legs whose distance can't be
    used get the usual duration of their route. Missing routes and weather are values of their own.
    """
    hours = (F.unix_micros("arrived_at") - F.unix_micros("departed_at")) / 3.6e9
    distance = F.when(is_finite("distance") & (F.col("distance") > 0), F.log("distance"))
    month = lambda at: (F.year(at) * 12 + F.month(at)).cast("int")
    rows = legs.where("departed_at IS NOT NULL").select(
        *("leg_id", "departed_at"),
        F.coalesce("route_id", F.lit("")).alias("route"),
        F.coalesce(F.lower(F.trim("weather_conditions")), F.lit("")).alias("weather"),
        *(month("departed_at").alias("month"), month("arrived_at").alias("arrived_month")),
        distance.alias("log_distance"),
        F.when(hours > 0, F.log(hours)).alias("log_hours"),
    )
    rows = rows.withColumn("log_pace", F.col("log_hours") - F.col("log_distance")).withColumn("fleet", F.lit(0))
    known = rows
    for keys, name in ((["fleet"], "all"), (["route"], "route"), (["weather"], "weather")):
        known = known.join(_known_before(rows, keys, name), [*keys, "month"])

    def usual(what: str, *names: str) -> Column:
        """The fleet's mean, moved by what is known of the route and the weather."""
        mean = F.try_divide(F.col(f"all_{what}"), F.col(f"all_{what}s"))
        moves = ((F.col(f"{x}_{what}") - F.col(f"{x}_{what}s") * mean) / (F.col(f"{x}_{what}s") + HALF_TRUSTED_LEGS) for x in names)
        return sum(moves, mean)

    log_hours = F.coalesce(F.col("log_distance") + usual("pace", "route", "weather"), usual("duration", "route", "weather"))
    took = F.greatest(F.least(F.exp(log_hours), F.lit(MAX_HOURS)), F.lit(1 / 60))
    arrival = F.timestamp_micros((F.unix_micros("departed_at") + F.when(log_hours.isNotNull(), took) * 3.6e9).cast("bigint"))
    return known.select("leg_id", "departed_at", arrival.alias("predicted_arrival"))
