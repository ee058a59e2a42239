"""Profiles of a voyage table: first rows, column layout, null counts, row count and summary
statistics with exact quartiles.

Each profile covers every column in one aggregation pass and reshapes the single result row
into one row per column; only quartiles need their own distributed ranking.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from voyagemart.config import MEASURE_COLUMNS
from voyagemart.functions.kpi import nan_to_null
from voyagemart.operators.ordering import FILE_ORDER, exact_quantiles, join_on_keys


def head_rows(df: DataFrame, n: int = 5, order: Sequence[str] = FILE_ORDER) -> DataFrame:
    """The first ``n`` rows in ``order`` (a per-task top-n merged once, never a full sort)."""
    return df.orderBy(*order).limit(n)


def row_count(df: DataFrame) -> DataFrame:
    """One row: the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def _is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))


def _present(df: DataFrame, name: str):
    c = F.col(f"`{name}`")
    return nan_to_null(c) if _is_floating(df, name) else c


def null_counts(df: DataFrame) -> DataFrame:
    """One row per column: how many rows hold NULL (or NaN in a floating column)."""
    aggs = [F.count_if(_present(df, c).isNull()).cast("long").alias(f"_n{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count")) for i, c in enumerate(df.columns)]
    )
    return wide.select(F.explode(pairs).alias("_p")).select("_p.column_name", "_p.null_count")


def schema_info(df: DataFrame) -> DataFrame:
    """One row per column in stored order: position, name, simple type name, non-null count and
    the table's row count."""
    aggs = [F.count(_present(df, c)).alias(f"_n{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    pairs = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"_n{i}").alias("non_null"),
            )
            for i, f in enumerate(df.schema.fields)
        ]
    )
    return wide.select(F.explode(pairs).alias("_p"), "_rows").select(
        "_p.position", "_p.column_name", "_p.data_type", "_p.non_null", F.col("_rows").alias("rows")
    )


def describe(df: DataFrame, columns: Sequence[str] = MEASURE_COLUMNS) -> DataFrame:
    """Summary statistics per numeric column over its non-null, non-NaN values.

    One row per column: n, mean, sample deviation (NULL below two values), min, exact q25, q50,
    q75 and max. Infinite values take part by IEEE arithmetic; a statistic that comes out NaN is
    NULL. A column without values gives n 0 and NULLs.
    """
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), nan_to_null(F.col(c)).cast("double").alias("value")) for c in columns])
        ).alias("_m"),
    ).select("_m.column_name", "_m.value")
    long = long.where(F.col("value").isNotNull())
    stats = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"),
        nan_to_null(F.avg("value")).alias("mean"),
        nan_to_null(F.stddev_samp("value")).alias("sd"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quartiles = exact_quantiles(
        long, "value", [0.25, 0.5, 0.75], groups=["column_name"],
        names=["q25", "q50", "q75"],
    ).drop("n")
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)], "column_name string, _ord int")
    out = join_on_keys(join_on_keys(F.broadcast(names), stats, ["column_name"], "left"), quartiles, ["column_name"], "left")
    return out.select(
        "column_name",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        "mean",
        "sd",
        "min",
        "q25",
        "q50",
        "q75",
        "max",
    )


# DuckDB statements of the profiles above over voyage_records, used as test oracles.
ROW_COUNT_SQL = "SELECT count(*) AS rows FROM voyage_records"

DESCRIBE_COLUMNS_SQL = """
WITH long AS (
  SELECT name AS column_name, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
  FROM (UNPIVOT voyage_records ON distance, fuel_consumption, CO2_emissions, engine_efficiency
        INTO NAME name VALUE value)
)
SELECT column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS sd, min(value) AS min,
  quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
  max(value) AS max
FROM long GROUP BY column_name
"""

_VOYAGE_RECORD_COLUMNS = (
    ("source_file", False), ("line_no", False), ("batch_id", False), ("batch_date", False), ("ship_id", False),
    ("ship_type", False), ("route_id", False), ("month", False), ("distance", True), ("fuel_type", False),
    ("fuel_consumption", True), ("CO2_emissions", True), ("weather_conditions", False), ("engine_efficiency", True),
)

NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL{f' OR isnan({c})' if floating else ''}) AS null_count "
    "FROM voyage_records"
    for c, floating in _VOYAGE_RECORD_COLUMNS
)

HEAD_ROWS_SQL = "SELECT * FROM voyage_records ORDER BY source_file, line_no LIMIT 5"

DESCRIBE_WITH_KPIS_SQL = """
WITH v AS (
  SELECT
    CASE WHEN isnan(distance) THEN NULL ELSE distance END AS distance,
    CASE WHEN isnan(fuel_consumption) THEN NULL ELSE fuel_consumption END AS fuel_consumption,
    CASE WHEN isnan(CO2_emissions) THEN NULL ELSE CO2_emissions END AS CO2_emissions,
    CASE WHEN isnan(engine_efficiency) THEN NULL ELSE engine_efficiency END AS engine_efficiency
  FROM voyage_records
), k AS (
  SELECT *,
    CASE WHEN fuel_consumption IS NULL OR distance IS NULL THEN NULL
         WHEN distance = 0 THEN CASE WHEN fuel_consumption > 0 THEN 'inf'::DOUBLE WHEN fuel_consumption < 0 THEN '-inf'::DOUBLE END
         ELSE fuel_consumption / distance END AS fuel_per_nm,
    CASE WHEN CO2_emissions IS NULL OR distance IS NULL THEN NULL
         WHEN distance = 0 THEN CASE WHEN CO2_emissions > 0 THEN 'inf'::DOUBLE WHEN CO2_emissions < 0 THEN '-inf'::DOUBLE END
         ELSE CO2_emissions / distance END AS co2_per_nm
  FROM v
), long AS (
  SELECT name AS column_name, value
  FROM (UNPIVOT k ON distance, fuel_consumption, CO2_emissions, engine_efficiency, fuel_per_nm, co2_per_nm
        INTO NAME name VALUE value)
), stats AS (
  SELECT column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS sd, min(value) AS min,
    quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
    max(value) AS max
  FROM long GROUP BY column_name
)
SELECT column_name, n,
  CASE WHEN isnan(mean) THEN NULL ELSE mean END AS mean, CASE WHEN isnan(sd) THEN NULL ELSE sd END AS sd,
  min, CASE WHEN isnan(q25) THEN NULL ELSE q25 END AS q25, CASE WHEN isnan(q50) THEN NULL ELSE q50 END AS q50,
  CASE WHEN isnan(q75) THEN NULL ELSE q75 END AS q75, max
FROM stats
"""
