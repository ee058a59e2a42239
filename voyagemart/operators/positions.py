"""Reports over ship positions: encounters, noon positions, and ships that fall silent.

All take usable position reports: with a time, a place, and the plain id of a known ship.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voyagemart.operators.legs import EARTH_RADIUS_NM, miles_between

#: Sides of the cells in which reports are compared, in units of the largest distance and time. Larger
#: cells need fewer copies of each report but compare more pairs.
CELL_SIDES = 4


def ship_encounters(positions: DataFrame, miles: float = 10.0, hours: float = 3.0) -> DataFrame:
    """Pairs of ships with reports at most ``miles`` and ``hours`` apart: ship_a, ship_b, meetings
    (pairs of such reports), first_at, last_at and closest.

    Places are points in space, so neither the 180th meridian nor a pole separates neighbours. Each
    report is copied to the cells of space and time within half the largest distance; two reports
    that meet are both in the cell of their midpoint, and are compared there alone.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    sides = [miles / EARTH_RADIUS_NM] * 3 + [hours]
    axes = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat), F.unix_micros("reported_at") / 3.6e9]
    cell = lambda value, side: F.floor(value / (CELL_SIDES * side))
    # A little more than half, as sums and quotients are rounded.
    around = [F.sequence(cell(F.col(f"at{k}") - 0.501 * side, side), cell(F.col(f"at{k}") + 0.501 * side, side)) for k, side in enumerate(sides)]
    placed = positions.dropDuplicates(["report_id"]).select("ship_id", "reported_at", "latitude", "longitude", *(axis.alias(f"at{k}") for k, axis in enumerate(axes)))
    for k, cells in enumerate(around):
        placed = placed.withColumn(f"cell{k}", F.explode(cells))
    a, b = placed.alias("a"), placed.alias("b")
    near = F.col("a.ship_id") < F.col("b.ship_id")
    for k, side in enumerate(sides):
        x, y = F.col(f"a.at{k}"), F.col(f"b.at{k}")
        near = near & (F.col(f"a.cell{k}") == F.col(f"b.cell{k}")) & (F.col(f"a.cell{k}") == cell((x + y) / 2, side))
    apart = F.abs(F.unix_micros("a.reported_at") - F.unix_micros("b.reported_at"))
    distance = miles_between(F.col("a.latitude"), F.col("a.longitude"), F.col("b.latitude"), F.col("b.longitude"))
    met = a.join(b, near & (apart <= hours * 3.6e9)).withColumn("distance", distance).where(F.col("distance") <= miles)
    return met.groupBy(F.col("a.ship_id").alias("ship_a"), F.col("b.ship_id").alias("ship_b")).agg(
        F.count("*").alias("meetings"),
        F.min(F.least("a.reported_at", "b.reported_at")).alias("first_at"),
        F.max(F.greatest("a.reported_at", "b.reported_at")).alias("last_at"),
        F.min("distance").alias("closest"),
    )


def noon_positions(positions: DataFrame, max_hours: int = 24) -> DataFrame:
    """One row per ship and day whose noon (UTC) lies between two reports at most ``max_hours`` apart:
    ship_id, noon_date, latitude and longitude, on the shorter great circle between the reports."""
    # A ship sends a few reports a day, which bounds the rows of this window.
    track = Window.partitionBy("ship_id").orderBy("reported_at", "report_id")
    later = F.lead(F.struct("reported_at", "latitude", "longitude")).over(track)
    pairs = positions.dropDuplicates(["report_id"]).withColumn("next", later)
    day = F.to_date(F.col("reported_at") + F.expr("INTERVAL 12 HOURS") - F.expr("INTERVAL 1 MICROSECOND"))
    pairs = pairs.withColumn("noon_date", day).withColumn("noon", F.col("noon_date").cast("timestamp") + F.expr("INTERVAL 12 HOURS"))
    start, noon, end = (F.unix_micros(x) for x in ("reported_at", "noon", "next.reported_at"))
    pairs = pairs.where((end > noon) & (end - start <= max_hours * 3_600_000_000)).withColumn("passed", (noon - start) / (end - start))

    def point(latitude: str, longitude: str) -> list[Column]:
        lat, lon = F.radians(latitude), F.radians(longitude)
        return [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]

    angle = miles_between(F.col("latitude"), F.col("longitude"), F.col("next.latitude"), F.col("next.longitude")) / EARTH_RADIUS_NM
    pairs = pairs.withColumn("angle", angle)
    here, there = F.sin((1 - F.col("passed")) * F.col("angle")), F.sin(F.col("passed") * F.col("angle"))
    x, y, z = (here * p + there * q for p, q in zip(point("latitude", "longitude"), point("next.latitude", "next.longitude"), strict=True))
    still = (F.col("angle") == 0) | (F.col("passed") == 0)
    return pairs.select(
        "ship_id",
        "noon_date",
        F.when(still, F.col("latitude")).otherwise(F.degrees(F.atan2(z, F.sqrt(x * x + y * y)))).alias("latitude"),
        F.when(still, F.col("longitude")).otherwise(F.degrees(F.atan2(y, x))).alias("longitude"),
    )


def single_reports(positions: DataFrame) -> DataFrame:
    """Each report as a span of its own, to be merged by ``reporting_spans``."""
    return positions.select("ship_id", F.col("reported_at").alias("first_at"), F.col("reported_at").alias("last_at"), "report_id", "latitude", "longitude")


def reporting_spans(spans: DataFrame, hours: int) -> DataFrame:
    """Merge spans of the same ship that are at most ``hours`` apart. A span has the place of its last
    report; of several at that time, the one with the largest report_id."""
    before = Window.partitionBy("ship_id").orderBy("first_at", "last_at", "report_id").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.unix_micros(F.max("last_at").over(before))
    apart = F.coalesce((F.unix_micros("first_at") - reached > hours * 3_600_000_000).cast("int"), F.lit(1))
    merged = spans.withColumn("apart", apart).withColumn("span", F.sum("apart").over(before.rowsBetween(Window.unboundedPreceding, 0)))
    last = F.max(F.struct("last_at", "report_id", "latitude", "longitude"))
    return merged.groupBy("ship_id", "span").agg(F.min("first_at").alias("first_at"), last.alias("last")).select("ship_id", "first_at", "last.*")


def silences(spans: DataFrame, hours: int) -> DataFrame:
    """Silences between a ship's spans, and after its last one if other ships have reported more than
    ``hours`` later: ship_id, silent_from, resumed_at (null if not yet), latitude and longitude."""
    latest = spans.agg(F.max("last_at").alias("latest"))
    resumed = F.lead("first_at").over(Window.partitionBy("ship_id").orderBy("first_at"))
    found = spans.withColumn("resumed_at", resumed).join(F.broadcast(latest))
    over = F.unix_micros("latest") - F.unix_micros("last_at") > hours * 3_600_000_000
    return found.where(F.col("resumed_at").isNotNull() | over).select("ship_id", F.col("last_at").alias("silent_from"), "resumed_at", "latitude", "longitude")


USABLE_POSITIONS_SQL = """
p AS (
  SELECT DISTINCT report_id, upper(trim(ship_id)) AS ship_id, reported_at, latitude, longitude FROM ais_positions
  WHERE reported_at IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    AND upper(trim(ship_id)) IN (SELECT upper(trim(ship_id)) FROM fleet_ships)
)
"""

# DuckDB statements of the reports above, used to test them.
SHIP_ENCOUNTERS_SQL = f"""
WITH {USABLE_POSITIONS_SQL}, m AS (
  SELECT a.ship_id AS ship_a, b.ship_id AS ship_b, a.reported_at AS at_a, b.reported_at AS at_b,
    2 * 3440.065 * asin(sqrt(least(1, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
      + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance
  FROM p a JOIN p b ON a.ship_id < b.ship_id AND b.reported_at BETWEEN a.reported_at - INTERVAL 3 HOUR AND a.reported_at + INTERVAL 3 HOUR
)
SELECT ship_a, ship_b, count(*) AS meetings, min(least(at_a, at_b)) AS first_at, max(greatest(at_a, at_b)) AS last_at, min(distance) AS closest
FROM m WHERE distance <= 10 GROUP BY ALL
"""

SILENCES_SQL = f"""
WITH {USABLE_POSITIONS_SQL}, t AS (
  SELECT ship_id, reported_at, max_by(latitude, report_id) AS latitude, max_by(longitude, report_id) AS longitude FROM p GROUP BY ALL
), g AS (SELECT *, lead(reported_at) OVER (PARTITION BY ship_id ORDER BY reported_at) AS resumed_at FROM t)
SELECT ship_id, reported_at AS silent_from, resumed_at, latitude, longitude FROM g
WHERE coalesce(resumed_at, (SELECT max(reported_at) FROM p)) > reported_at + INTERVAL 48 HOUR
"""
