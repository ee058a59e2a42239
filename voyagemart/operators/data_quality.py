"""Data-quality reports on voyage rows: measures that cannot give a KPI, month names without a
calendar number, category spellings that split groups, repeated and re-delivered lines, batch
sizes and stored ship attributes that disagree with the voyages.

Each report reads only the columns it needs, so the Parquet scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voyagemart.config import VOYAGE_COLUMNS
from voyagemart.functions.kpi import month_number
from voyagemart.operators.ordering import bounded_broadcast, keep_first, one_per_line


def invalid_measures(voyages: DataFrame) -> DataFrame:
    """One row per voyage row and broken rule (a row may break several)."""
    d, f, c = F.col("distance"), F.col("fuel_consumption"), F.col("CO2_emissions")

    def missing(x):
        return x.isNull() | F.isnan(x)

    rules = F.array(
        F.when(missing(d) | missing(f) | missing(c), F.lit("missing_measure")),
        F.when(d == 0, F.lit("zero_distance")),
        F.when(d < 0, F.lit("negative_distance")),
        F.when(f < 0, F.lit("negative_fuel")),
        F.when(c < 0, F.lit("negative_co2")),
    )
    flagged = voyages.select("source_file", "line_no", F.filter(rules, lambda x: x.isNotNull()).alias("_r"))
    return flagged.where(F.size("_r") > 0).select("source_file", "line_no", F.explode("_r").alias("rule"))


def month_name_anomalies(voyages: DataFrame) -> DataFrame:
    """Month values (NULL included) that are not exact English month names, with their row counts."""
    counted = voyages.groupBy("month").agg(F.count(F.lit(1)).alias("voyages"))
    return counted.where(month_number("month").isNull())


def text_variant_groups(voyages: DataFrame, columns=("ship_type", "fuel_type", "weather_conditions")) -> DataFrame:
    """Category values that differ only by case or surrounding white space.

    Values are first counted per column (partial aggregation), then grouped by their normalised
    form; only groups with two or more stored spellings are kept.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    long = voyages.select(F.explode(pairs).alias("_p")).select("_p.column_name", "_p.value").where(
        F.col("value").isNotNull()
    )
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    normalized = F.lower(F.regexp_replace("value", r"(?U)^\s+|\s+$", ""))
    grouped = per_value.groupBy("column_name", normalized.alias("normalized")).agg(
        F.array_sort(F.collect_list("value")).alias("variants"),
        F.sum("_n").alias("voyages"),
    )
    return grouped.where(F.size("variants") >= 2)


def repeated_lines(voyages: DataFrame) -> DataFrame:
    """Voyage records repeated at different lines of one file (the ten voyage columns all equal,
    NULL equal to NULL, NaN equal to NaN): first line and number of distinct lines per group.

    Equal lines have equal hashes, so whole lines are compared only where a hash repeats.
    """
    v = one_per_line(voyages, VOYAGE_COLUMNS).withColumn("_hash", F.xxhash64("source_file", *VOYAGE_COLUMNS))
    repeated = v.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_hash")
    groups = v.join(bounded_broadcast(repeated), "_hash", "left_semi").groupBy("source_file", *VOYAGE_COLUMNS).agg(
        F.min("line_no").alias("first_line_no"), F.count(F.lit(1)).alias("copies")
    )
    return groups.where(F.col("copies") >= 2).select("source_file", "first_line_no", "copies")


def redelivered_files(voyages: DataFrame) -> DataFrame:
    """Source files with some line present more than once: largest repeat count and distinct lines."""
    per_line = voyages.groupBy("source_file", "line_no").agg(
        F.count(F.lit(1)).alias("_n"), F.min("batch_id").alias("_batch")
    )
    per_file = per_line.groupBy("source_file").agg(
        F.min("_batch").alias("batch_id"), F.max("_n").alias("copies"), F.count(F.lit(1)).alias("lines")
    )
    return per_file.where(F.col("copies") > 1)


def rows_per_batch(voyages: DataFrame) -> DataFrame:
    """Per batch: its file and date, stored rows and distinct line numbers."""
    return voyages.groupBy("batch_id").agg(
        F.min("source_file").alias("source_file"),
        F.min("batch_date").alias("batch_date"),
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("line_no").alias("lines"),
    )


def ship_attribute_conflicts(voyages: DataFrame, stored_ships: DataFrame) -> DataFrame:
    """Stored ships whose type or fuel differs (null-safe) from their first voyage row."""
    first = keep_first(voyages.where(F.col("ship_id").isNotNull()), ["ship_id"], ["ship_type", "fuel_type"])
    stored = stored_ships.select(
        F.col("ship_id").alias("_sid"),
        F.col("ship_type").alias("stored_ship_type"),
        F.col("fuel_type").alias("stored_fuel_type"),
    )
    j = first.join(stored, first["ship_id"] == stored["_sid"], "inner")
    differs = ~F.col("stored_ship_type").eqNullSafe(F.col("ship_type")) | ~F.col("stored_fuel_type").eqNullSafe(
        F.col("fuel_type")
    )
    return j.where(differs).select(
        "ship_id",
        "stored_ship_type",
        "stored_fuel_type",
        F.col("ship_type").alias("voyage_ship_type"),
        F.col("fuel_type").alias("voyage_fuel_type"),
    )


# DuckDB statements of some reports above over voyage_records, used as test oracles.
MONTH_NAME_ANOMALIES_SQL = """
SELECT month, count(*) AS voyages FROM voyage_records
WHERE month IS NULL OR month NOT IN ('January', 'February', 'March', 'April', 'May', 'June', 'July',
  'August', 'September', 'October', 'November', 'December')
GROUP BY month
"""

REDELIVERED_FILES_SQL = """
WITH per_line AS (
  SELECT source_file, line_no, count(*) AS n, min(batch_id) AS b FROM voyage_records GROUP BY ALL
)
SELECT source_file, min(b) AS batch_id, max(n) AS copies, count(*) AS lines
FROM per_line GROUP BY source_file HAVING max(n) > 1
"""

ROWS_PER_BATCH_SQL = """
SELECT batch_id, min(source_file) AS source_file, min(batch_date) AS batch_date, count(*) AS rows,
  count(DISTINCT line_no) AS lines
FROM voyage_records GROUP BY batch_id
"""

INVALID_MEASURES_SQL = """
WITH v AS (SELECT * FROM voyage_records)
SELECT source_file, line_no, 'missing_measure' AS rule FROM v
  WHERE distance IS NULL OR isnan(distance) OR fuel_consumption IS NULL OR isnan(fuel_consumption)
     OR CO2_emissions IS NULL OR isnan(CO2_emissions)
UNION ALL SELECT source_file, line_no, 'zero_distance' FROM v WHERE distance = 0
UNION ALL SELECT source_file, line_no, 'negative_distance' FROM v WHERE distance < 0
UNION ALL SELECT source_file, line_no, 'negative_fuel' FROM v WHERE fuel_consumption < 0
UNION ALL SELECT source_file, line_no, 'negative_co2' FROM v WHERE CO2_emissions < 0
"""

REPEATED_LINES_SQL = """
SELECT source_file, min(line_no) AS first_line_no, count(*) AS copies
FROM (SELECT DISTINCT ON (source_file, line_no) * FROM voyage_records)
GROUP BY source_file, ship_id, ship_type, route_id, month, distance, fuel_type, fuel_consumption,
  CO2_emissions, weather_conditions, engine_efficiency
HAVING count(*) >= 2
"""

SHIP_ATTRIBUTE_CONFLICTS_SQL = """
WITH first AS (
  SELECT ship_id, ship_type, fuel_type FROM (
    SELECT ship_id, ship_type, fuel_type, row_number() OVER (PARTITION BY ship_id ORDER BY source_file, line_no) AS rn
    FROM voyage_records WHERE ship_id IS NOT NULL
  ) WHERE rn = 1
)
SELECT f.ship_id, s.ship_type AS stored_ship_type, s.fuel_type AS stored_fuel_type,
  f.ship_type AS voyage_ship_type, f.fuel_type AS voyage_fuel_type
FROM first f JOIN fleet_ships s ON s.ship_id = f.ship_id
WHERE s.ship_type IS DISTINCT FROM f.ship_type OR s.fuel_type IS DISTINCT FROM f.fuel_type
"""

TEXT_VARIANT_GROUPS_SQL = """
WITH long AS (
  SELECT column_name, value FROM (
    UNPIVOT (SELECT ship_type, fuel_type, weather_conditions FROM voyage_records)
    ON ship_type, fuel_type, weather_conditions INTO NAME column_name VALUE value
  )
)
SELECT column_name, lower(regexp_replace(value, '^\\s+|\\s+$', '', 'g')) AS normalized,
  list_sort(list(DISTINCT value)) AS variants, count(*) AS voyages
FROM long GROUP BY 1, 2 HAVING count(DISTINCT value) >= 2
"""
