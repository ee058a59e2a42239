"""Ship dimension with history: which type and fuel a ship had in which period."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ship_dimension_history(voyages: DataFrame) -> DataFrame:
    """One row per ship and version, with the first and last date on which it holds.

    A ship's state on a batch date is that of its last row in file order. A version lasts until
    the day before the state changes; the last one has no end. A state that comes back later is a
    new version. Rows without ship, type or fuel are left out.
    """
    known = voyages.where("ship_id IS NOT NULL AND ship_type IS NOT NULL AND fuel_type IS NOT NULL")
    last = F.max(F.struct("source_file", "line_no", "ship_type", "fuel_type")).alias("last")
    per_day = known.groupBy("ship_id", "batch_date").agg(last)
    state, by_date = F.struct("last.ship_type", "last.fuel_type"), Window.partitionBy("ship_id").orderBy("batch_date")
    starts = per_day.withColumn("state", state).withColumn("before", F.lag("state").over(by_date)).where("before IS NULL OR state <> before")
    return starts.select(
        "ship_id",
        F.row_number().over(by_date).alias("version"),
        "state.ship_type",
        "state.fuel_type",
        F.col("batch_date").cast("date").alias("valid_from"),
        F.date_sub(F.lead("batch_date").over(by_date), 1).alias("valid_to"),
    )


def leg_attributes_by_date(legs: DataFrame, voyages: DataFrame) -> DataFrame:
    """Each leg with the version, type and fuel that its ship had on the day (UTC) of departure; null if
    that isn't known.

    Versions are matched by ship and month, so a busy ship's legs never meet all of its versions.
    """
    day = F.to_date("departed_at")
    last_day = legs.agg(F.max(day)).first()[0]
    history = ship_dimension_history(voyages)
    until = F.coalesce("valid_to", F.greatest(F.lit(last_day), "valid_from"))
    months = F.sequence(F.trunc("valid_from", "month"), F.trunc(until, "month"), F.expr("INTERVAL 1 MONTH"))
    versions = history.withColumn("month", F.explode(months)).alias("h")
    rows = legs.select("leg_id", "ship_id", "departed_at", "CO2_emissions", day.alias("day"), F.trunc(day, "month").alias("month")).alias("l")
    valid = (F.col("l.day") >= F.col("h.valid_from")) & (F.col("l.day") <= F.coalesce("h.valid_to", "l.day"))
    found = rows.join(versions, (F.col("l.ship_id") == F.col("h.ship_id")) & (F.col("l.month") == F.col("h.month")) & valid, "left")
    return found.select("leg_id", "l.ship_id", "departed_at", "version", "ship_type", "fuel_type", "CO2_emissions")


# DuckDB statements of the history and its use, used to test them.
SHIP_DIMENSION_HISTORY_SQL = """
WITH d AS (
  SELECT DISTINCT ON (ship_id, batch_date) ship_id, batch_date, ship_type, fuel_type FROM voyage_records
  WHERE ship_id IS NOT NULL AND ship_type IS NOT NULL AND fuel_type IS NOT NULL
  ORDER BY ship_id, batch_date, source_file DESC, line_no DESC
), c AS (
  SELECT *, lag(ship_type) OVER w AS type0, lag(fuel_type) OVER w AS fuel0 FROM d WINDOW w AS (PARTITION BY ship_id ORDER BY batch_date)
)
SELECT ship_id, CAST(row_number() OVER w AS INTEGER) AS version, ship_type, fuel_type, CAST(batch_date AS DATE) AS valid_from,
  CAST(lead(batch_date) OVER w - INTERVAL 1 DAY AS DATE) AS valid_to
FROM c WHERE type0 IS NULL OR type0 <> ship_type OR fuel0 <> fuel_type
WINDOW w AS (PARTITION BY ship_id ORDER BY batch_date)
"""

LEG_ATTRIBUTES_SQL = f"""
WITH h AS ({SHIP_DIMENSION_HISTORY_SQL})
SELECT leg_id, l.ship_id, departed_at, version, ship_type, fuel_type, CO2_emissions
FROM voyage_legs l LEFT JOIN h ON h.ship_id = l.ship_id AND CAST(departed_at AS DATE) BETWEEN valid_from AND coalesce(valid_to, DATE '9999-12-31')
"""
