"""The voyage star schema: KPIs and grades per voyage, three dimensions and the fuel fact.

``with_kpis`` derives fuel and CO2 per nautical mile and grades both A/B/C. The dimensions are
the distinct routes, the months numbered by first appearance in file order, and the ships,
either every distinct (ship, type, fuel) triple or one row per ship from its first voyage.
The month id reaches the facts through a null-safe broadcast join of the small month table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voyagemart.session import materialise_counted, reliable_checkpoint
from voyagemart.config import MEASURE_COLUMNS, REFRESH_FACT_COLUMNS
from voyagemart.functions.kpi import co2_grade, eff_grade, month_number, nan_to_null, ratio
from voyagemart.operators.ordering import (
    RunningOffsets,
    bounded_broadcast,
    broadcast_if_small,
    keep_first,
    number_by_first_appearance,
)


def clean_measures(df: DataFrame, columns: Sequence[str] = MEASURE_COLUMNS) -> DataFrame:
    """Turn NaN into NULL in the measure columns, keeping column order."""
    return df.withColumns({c: nan_to_null(c) for c in columns if c in df.columns})


def with_kpis(df: DataFrame) -> DataFrame:
    """Add ``fuel_per_nm``, ``co2_per_nm``, ``eff_grade`` and ``co2_grade`` (NaN measures become NULL)."""
    df = clean_measures(df)
    df = df.withColumns(
        {
            "fuel_per_nm": ratio("fuel_consumption", "distance"),
            "co2_per_nm": ratio("CO2_emissions", "distance"),
        }
    )
    return df.withColumns({"eff_grade": eff_grade("fuel_per_nm"), "co2_grade": co2_grade("co2_per_nm")})


def voyage_kpi_grades(voyages: DataFrame) -> DataFrame:
    """Per voyage row: file position, the two KPIs and their grades."""
    return with_kpis(voyages).select("source_file", "line_no", "fuel_per_nm", "co2_per_nm", "eff_grade", "co2_grade")


def ship_dimension_distinct(voyages: DataFrame) -> DataFrame:
    """Every distinct (ship_id, ship_type, fuel_type) triple; NULLs compare equal."""
    return voyages.select("ship_id", "ship_type", "fuel_type").distinct()


def ship_dimension_first(voyages: DataFrame) -> DataFrame:
    """One row per ship_id (NULL is one ship), with type and fuel of its first voyage row."""
    return keep_first(voyages, ["ship_id"], ["ship_type", "fuel_type"])


def route_dimension(voyages: DataFrame) -> DataFrame:
    """The distinct route ids (a NULL route gives one row)."""
    return voyages.select("route_id").distinct()


def month_dimension(voyages: DataFrame, start: Column | int = 1) -> DataFrame:
    """Distinct month strings (exact, NULL is one) numbered from ``start`` by first appearance in
    file order, with the calendar number of exact English month names."""
    months = number_by_first_appearance(voyages, "month", "month_id", start=start)
    return months.select("month", month_number("month").alias("month_num"), "month_id")


def attach_month_id(facts: DataFrame, months: DataFrame, stored: bool = False) -> DataFrame:
    """Add ``month_id`` through a null-safe many-to-one join on the month string.

    A derived month table is materialised and broadcast when small; a ``stored`` one is left to
    Spark's planner, which broadcasts it from its file size.
    """
    lookup = months.select(F.col("month").alias("_month"), "month_id")
    lookup = lookup if stored else bounded_broadcast(lookup)
    joined = facts.join(lookup, facts["month"].eqNullSafe(lookup["_month"]), "left")
    return joined.drop("_month")


def fuel_fact(voyages: DataFrame, months: DataFrame, keep: Sequence[str] = (), stored: bool = False) -> DataFrame:
    """One graded fact row per voyage row with its month id, in the refresh layout.

    ``keep`` names extra voyage columns to carry in front (for example the file position);
    ``stored`` says the month table is already materialised (see ``attach_month_id``).
    """
    facts = attach_month_id(with_kpis(voyages), months, stored=stored)
    return facts.select(*keep, *REFRESH_FACT_COLUMNS)


# A file of at most this many rows is numbered inside one task.
ROWS_PER_FILE_IN_TASK = 5_000_000


def number_in_file_order(df: DataFrame, start: Column | int = 1, id_col: str = "id") -> DataFrame:
    """Add ``id_col`` = ``start`` + position in file order (source_file, then line_no), no gaps.

    Files are counted first (one row per file) and their starting offsets come from an exact
    running sum over those counts. When every file is small enough, rows are numbered within
    their file by a window that shares its shuffle on ``source_file`` with the offset join. A
    file larger than ``ROWS_PER_FILE_IN_TASK`` would put too many rows in one task, so then all
    rows are ranked by the range-partitioned running count instead. Copies of a line take
    consecutive ids.
    """
    files, n_files, stats = materialise_counted(
        df.groupBy("source_file").agg(F.count(F.lit(1)).alias("_rows")), largest=F.max("_rows")
    )
    largest = stats["largest"] or 0
    start_col = start if isinstance(start, Column) else F.lit(start)
    if largest > ROWS_PER_FILE_IN_TASK:
        ranked = RunningOffsets(df, ["source_file", "line_no"]).rows
        return ranked.withColumn(id_col, (start_col + F.col("_start")).cast("long")).drop("_start")
    file_start = RunningOffsets(files, ["source_file"], weight="_rows", small_rows=n_files).rows.select(
        F.col("source_file").alias("_file"), F.col("_start").alias("_file_start")
    )
    file_start = broadcast_if_small(file_start, n_files)
    in_file = F.row_number().over(Window.partitionBy("source_file").orderBy("line_no"))
    numbered = df.withColumn("_in_file", in_file)
    joined = numbered.join(file_start, numbered["source_file"] == file_start["_file"], "inner")
    ids = (start_col + F.col("_file_start") + F.col("_in_file") - 1).cast("long")
    return joined.withColumn(id_col, ids).drop("_file", "_file_start", "_in_file")


@dataclass(frozen=True)
class Star:
    """The four star tables built from one set of voyage rows."""

    ship_dimension: DataFrame
    route_dimension: DataFrame
    month_dimension: DataFrame
    fuel_fact: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """Tables in write order: dimensions before the fact."""
        return {
            "ship_dimension": self.ship_dimension,
            "route_dimension": self.route_dimension,
            "month_dimension": self.month_dimension,
            "fuel_fact": self.fuel_fact,
        }


def build_star(voyages: DataFrame, ships: str = "distinct", keep: Sequence[str] = ()) -> Star:
    """Build the star from voyage rows. ``ships`` is ``"distinct"`` (every triple, as a full
    refresh keeps it) or ``"first"`` (one row per ship, as the keyed daily load keeps it)."""
    if ships not in ("distinct", "first"):
        raise ValueError("ships must be 'distinct' or 'first'")
    # Materialised once; read back from Parquet it carries its size, so Spark broadcasts it.
    months = reliable_checkpoint(month_dimension(voyages))
    ship_dim = ship_dimension_distinct(voyages) if ships == "distinct" else ship_dimension_first(voyages)
    return Star(ship_dim, route_dimension(voyages), months, fuel_fact(voyages, months, keep, stored=True))


def star_join_wide(voyages: DataFrame) -> DataFrame:
    """Each fact with the attributes of its first-row ship and of its month.

    The facts keep their file position; a NULL ship id matches the NULL-key ship row. Ship and
    month tables are materialised and broadcast when small, else joined by shuffle.
    """
    star = build_star(voyages, ships="first", keep=("source_file", "line_no"))
    ships = bounded_broadcast(
        star.ship_dimension.select(
            F.col("ship_id").alias("_ship_id"), F.col("ship_type").alias("dim_ship_type"),
            F.col("fuel_type").alias("dim_fuel_type"),
        )
    )
    months = F.broadcast(
        star.month_dimension.select(
            F.col("month_id").alias("_month_id"), F.col("month").alias("dim_month"), "month_num"
        )
    )
    f = star.fuel_fact
    wide = f.join(ships, f["ship_id"].eqNullSafe(ships["_ship_id"]), "left").join(
        months, f["month_id"] == months["_month_id"], "left"
    )
    return wide.select(
        "source_file",
        "line_no",
        "ship_id",
        F.col("dim_ship_type").alias("ship_type"),
        F.col("dim_fuel_type").alias("fuel_type"),
        "route_id",
        "month_id",
        F.col("dim_month").alias("month"),
        "month_num",
        "distance",
        "fuel_consumption",
        "CO2_emissions",
        "fuel_per_nm",
        "co2_per_nm",
        "eff_grade",
        "co2_grade",
    )


__all__ = [
    "Star",
    "attach_month_id",
    "build_star",
    "clean_measures",
    "fuel_fact",
    "month_dimension",
    "number_in_file_order",
    "route_dimension",
    "ship_dimension_distinct",
    "ship_dimension_first",
    "star_join_wide",
    "voyage_kpi_grades",
    "with_kpis",
]


# DuckDB statement of the per-row KPIs and grades, used as a test oracle for the jobs above:
# NaN is missing, x/0 is +/-infinity by the sign of x, 0/0 and missing operands are NULL.
KPI_ROWS_SQL = """
WITH v AS (
  SELECT *,
    CASE WHEN isnan(distance) THEN NULL ELSE distance END AS d,
    CASE WHEN isnan(fuel_consumption) THEN NULL ELSE fuel_consumption END AS f,
    CASE WHEN isnan(CO2_emissions) THEN NULL ELSE CO2_emissions END AS c
  FROM voyage_records
), k AS (
  SELECT *,
    CASE WHEN f IS NULL OR d IS NULL THEN NULL
         WHEN d = 0 THEN CASE WHEN f > 0 THEN 'inf'::DOUBLE WHEN f < 0 THEN '-inf'::DOUBLE END
         ELSE f / d END AS fuel_per_nm,
    CASE WHEN c IS NULL OR d IS NULL THEN NULL
         WHEN d = 0 THEN CASE WHEN c > 0 THEN 'inf'::DOUBLE WHEN c < 0 THEN '-inf'::DOUBLE END
         ELSE c / d END AS co2_per_nm
  FROM v
), g AS (
  SELECT *,
    CASE WHEN fuel_per_nm < 21.1e0 THEN 'A' WHEN fuel_per_nm < 34.2e0 THEN 'B' ELSE 'C' END AS eff_grade,
    CASE WHEN co2_per_nm < 58.6e0 THEN 'A' WHEN co2_per_nm < 95.0e0 THEN 'B' ELSE 'C' END AS co2_grade
  FROM k
)
"""

VOYAGE_KPI_GRADES_SQL = KPI_ROWS_SQL + """
SELECT source_file, line_no, fuel_per_nm, co2_per_nm, eff_grade, co2_grade FROM g
"""

MONTH_DIMENSION_SQL = """
WITH firsts AS (
  SELECT month, min(struct_pack(s := source_file, l := line_no)) AS first_pos
  FROM voyage_records GROUP BY month
)
SELECT month,
  CASE month WHEN 'January' THEN 1 WHEN 'February' THEN 2 WHEN 'March' THEN 3 WHEN 'April' THEN 4
    WHEN 'May' THEN 5 WHEN 'June' THEN 6 WHEN 'July' THEN 7 WHEN 'August' THEN 8
    WHEN 'September' THEN 9 WHEN 'October' THEN 10 WHEN 'November' THEN 11 WHEN 'December' THEN 12 END AS month_num,
  CAST(row_number() OVER (ORDER BY first_pos.s, first_pos.l) AS INTEGER) AS month_id
FROM firsts
"""

ROUTE_DIMENSION_SQL = "SELECT DISTINCT route_id FROM voyage_records"

SHIP_DIMENSION_DISTINCT_SQL = "SELECT DISTINCT ship_id, ship_type, fuel_type FROM voyage_records"

SHIP_DIMENSION_FIRST_SQL = """
SELECT ship_id, ship_type, fuel_type FROM (
  SELECT ship_id, ship_type, fuel_type,
         row_number() OVER (PARTITION BY ship_id ORDER BY source_file, line_no) AS rn
  FROM voyage_records
) WHERE rn = 1
"""

FACT_SERIAL_IDS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY source_file, line_no) AS BIGINT) AS id, source_file, line_no
FROM voyage_records
"""

FULL_REFRESH_FACT_SQL = KPI_ROWS_SQL + """
, firsts AS (
  SELECT month, min(struct_pack(s := source_file, l := line_no)) AS first_pos FROM voyage_records GROUP BY month
), months AS (
  SELECT month, CAST(row_number() OVER (ORDER BY first_pos.s, first_pos.l) AS INTEGER) AS month_id FROM firsts
)
SELECT ship_id, route_id, d AS distance, f AS fuel_consumption, c AS CO2_emissions, weather_conditions,
  CASE WHEN isnan(engine_efficiency) THEN NULL ELSE engine_efficiency END AS engine_efficiency,
  fuel_per_nm, co2_per_nm, eff_grade, co2_grade, m.month_id
FROM g LEFT JOIN months m ON g.month IS NOT DISTINCT FROM m.month
"""

STAR_JOIN_WIDE_SQL = KPI_ROWS_SQL + """
, firsts AS (
  SELECT month, min(struct_pack(s := source_file, l := line_no)) AS first_pos FROM voyage_records GROUP BY month
), months AS (
  SELECT month, CAST(row_number() OVER (ORDER BY first_pos.s, first_pos.l) AS INTEGER) AS month_id,
    CASE month WHEN 'January' THEN 1 WHEN 'February' THEN 2 WHEN 'March' THEN 3 WHEN 'April' THEN 4
      WHEN 'May' THEN 5 WHEN 'June' THEN 6 WHEN 'July' THEN 7 WHEN 'August' THEN 8
      WHEN 'September' THEN 9 WHEN 'October' THEN 10 WHEN 'November' THEN 11 WHEN 'December' THEN 12 END AS month_num
  FROM firsts
), ships AS (
  SELECT ship_id, ship_type, fuel_type FROM (
    SELECT ship_id, ship_type, fuel_type, row_number() OVER (PARTITION BY ship_id ORDER BY source_file, line_no) AS rn
    FROM voyage_records
  ) WHERE rn = 1
)
SELECT g.source_file, g.line_no, g.ship_id, s.ship_type, s.fuel_type, g.route_id, m.month_id, m.month, m.month_num,
  g.d AS distance, g.f AS fuel_consumption, g.c AS CO2_emissions, g.fuel_per_nm, g.co2_per_nm, g.eff_grade, g.co2_grade
FROM g
LEFT JOIN ships s ON g.ship_id IS NOT DISTINCT FROM s.ship_id
LEFT JOIN months m ON g.month IS NOT DISTINCT FROM m.month
"""
