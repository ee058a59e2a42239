"""Reports over delivery time: daily fleet totals, trailing windows, running totals per ship,
month-over-month intensity and rows that arrive months after the month they report.

Windows run after aggregation, over one row per day or per (ship, day), so their partitions
stay small even when one ship holds a large share of all voyages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voyagemart.functions.kpi import month_number, nan_to_null
from voyagemart.operators.ordering import one_per_line
from voyagemart.operators.star import clean_measures


def daily_fleet_fuel(voyages: DataFrame) -> DataFrame:
    """Per batch date: voyages, distinct ships, total fuel and total CO2 (copies once)."""
    v = clean_measures(one_per_line(voyages, ["batch_date", "ship_id", "fuel_consumption", "CO2_emissions"]))
    return v.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("voyages"),
        F.countDistinct("ship_id").alias("ships"),
        F.sum("fuel_consumption").alias("total_fuel"),
        F.sum("CO2_emissions").alias("total_co2"),
    )


def rolling_fuel(voyages: DataFrame, days: int = 7) -> DataFrame:
    """Fleet fuel per batch date and its trailing total over ``days`` calendar days."""
    v = clean_measures(one_per_line(voyages, ["batch_date", "fuel_consumption"]))
    per_day = v.groupBy("batch_date").agg(F.coalesce(F.sum("fuel_consumption"), F.lit(0.0)).alias("day_fuel"))
    day_no = F.datediff(F.col("batch_date"), F.lit("1970-01-01").cast("date"))
    w = Window.orderBy(day_no).rangeBetween(-(days - 1), 0)
    return per_day.select("batch_date", "day_fuel", F.sum("day_fuel").over(w).alias(f"fuel_{days}d"))


def ship_daily_running_total(voyages: DataFrame) -> DataFrame:
    """Per ship and batch date: CO2 that day and the ship's running total to date."""
    v = clean_measures(one_per_line(voyages, ["ship_id", "batch_date", "CO2_emissions"])).where(
        F.col("ship_id").isNotNull()
    )
    per_day = v.groupBy("ship_id", "batch_date").agg(
        F.coalesce(F.sum("CO2_emissions"), F.lit(0.0)).alias("day_co2")
    )
    w = Window.partitionBy("ship_id").orderBy("batch_date").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select("ship_id", "batch_date", "day_co2", F.sum("day_co2").over(w).alias("running_co2"))


def ship_month_over_month(voyages: DataFrame) -> DataFrame:
    """Per ship and delivery month: fuel intensity, the previous listed month's and the change."""
    v = clean_measures(one_per_line(voyages, ["ship_id", "batch_date", "distance", "fuel_consumption"])).where(
        F.col("ship_id").isNotNull()
        & F.col("fuel_consumption").isNotNull()
        & F.col("distance").isNotNull()
        & (F.col("distance") > 0)
    )
    per_month = v.groupBy("ship_id", F.date_format("batch_date", "yyyy-MM").alias("batch_month")).agg(
        nan_to_null(F.try_divide(F.sum("fuel_consumption"), F.sum("distance"))).alias("fuel_intensity")
    )
    w = Window.partitionBy("ship_id").orderBy("batch_month")
    prev = F.lag("fuel_intensity").over(w)
    return per_month.select(
        "ship_id", "batch_month", "fuel_intensity", prev.alias("prev_intensity")
    ).withColumn("change", nan_to_null(F.col("fuel_intensity") - F.col("prev_intensity")))


def with_lag_months(voyages: DataFrame) -> DataFrame:
    """Rows with an exact month name, with ``lag_months`` = (delivery month - reported month) mod 12."""
    v = voyages.withColumn("_month_num", month_number("month")).where(F.col("_month_num").isNotNull())
    return v.withColumn("lag_months", F.pmod(F.month("batch_date") - F.col("_month_num"), F.lit(12)).cast("int"))


def late_rows(voyages: DataFrame, min_lag: int = 2) -> DataFrame:
    """Distinct lines reported ``min_lag`` or more months before their delivery month."""
    v = with_lag_months(one_per_line(voyages, ["batch_date", "month"]))
    return v.where(F.col("lag_months") >= min_lag).select("source_file", "line_no", "batch_date", "month", "lag_months")


def late_arrival_summary(voyages: DataFrame) -> DataFrame:
    """Rows per month lag and their share of all rows with an exact month name (copies once)."""
    v = with_lag_months(one_per_line(voyages, ["batch_date", "month"]))
    per_lag = v.groupBy("lag_months").agg(F.count(F.lit(1)).alias("voyages"))
    return per_lag.select("lag_months", "voyages", (F.col("voyages") / F.sum("voyages").over(Window.partitionBy())).alias("share"))


# DuckDB statements of some reports above over voyage_records, used as test oracles.
DAILY_FLEET_FUEL_SQL = """
SELECT batch_date, count(*) AS voyages, count(DISTINCT ship_id) AS ships,
  sum(CASE WHEN isnan(fuel_consumption) THEN NULL ELSE fuel_consumption END) AS total_fuel,
  sum(CASE WHEN isnan(CO2_emissions) THEN NULL ELSE CO2_emissions END) AS total_co2
FROM (SELECT DISTINCT ON (source_file, line_no) * FROM voyage_records)
GROUP BY batch_date
"""

LATE_ROWS_REPORT_SQL = """
WITH v AS (
  SELECT DISTINCT ON (source_file, line_no) source_file, line_no, batch_date, month,
    CASE month WHEN 'January' THEN 1 WHEN 'February' THEN 2 WHEN 'March' THEN 3 WHEN 'April' THEN 4
      WHEN 'May' THEN 5 WHEN 'June' THEN 6 WHEN 'July' THEN 7 WHEN 'August' THEN 8
      WHEN 'September' THEN 9 WHEN 'October' THEN 10 WHEN 'November' THEN 11 WHEN 'December' THEN 12 END AS m
  FROM voyage_records
)
SELECT source_file, line_no, batch_date, month, CAST(((month(batch_date) - m) % 12 + 12) % 12 AS INTEGER) AS lag_months
FROM v WHERE m IS NOT NULL AND ((month(batch_date) - m) % 12 + 12) % 12 >= 2
"""

ROLLING_7DAY_FUEL_SQL = """
WITH d AS (
  SELECT batch_date, coalesce(sum(CASE WHEN isnan(fuel_consumption) THEN NULL ELSE fuel_consumption END), 0) AS day_fuel
  FROM (SELECT DISTINCT ON (source_file, line_no) * FROM voyage_records) GROUP BY batch_date
)
SELECT batch_date, day_fuel,
  sum(day_fuel) OVER (ORDER BY batch_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS fuel_7d
FROM d
"""

SHIP_DAILY_RUNNING_TOTAL_SQL = """
WITH d AS (
  SELECT ship_id, batch_date, coalesce(sum(CASE WHEN isnan(CO2_emissions) THEN NULL ELSE CO2_emissions END), 0) AS day_co2
  FROM (SELECT DISTINCT ON (source_file, line_no) * FROM voyage_records) WHERE ship_id IS NOT NULL GROUP BY ALL
)
SELECT ship_id, batch_date, day_co2, sum(day_co2) OVER (PARTITION BY ship_id ORDER BY batch_date) AS running_co2 FROM d
"""

SHIP_MONTH_OVER_MONTH_SQL = """
WITH v AS (
  SELECT ship_id, strftime(batch_date, '%Y-%m') AS batch_month,
    CASE WHEN isnan(distance) THEN NULL ELSE distance END AS d,
    CASE WHEN isnan(fuel_consumption) THEN NULL ELSE fuel_consumption END AS f
  FROM (SELECT DISTINCT ON (source_file, line_no) * FROM voyage_records)
), m AS (
  SELECT ship_id, batch_month, sum(f) / sum(d) AS fuel_intensity
  FROM v WHERE ship_id IS NOT NULL AND f IS NOT NULL AND d > 0 GROUP BY ALL
)
SELECT ship_id, batch_month, fuel_intensity,
  lag(fuel_intensity) OVER (PARTITION BY ship_id ORDER BY batch_month) AS prev_intensity,
  fuel_intensity - lag(fuel_intensity) OVER (PARTITION BY ship_id ORDER BY batch_month) AS change
FROM m
"""

LATE_ARRIVAL_SUMMARY_SQL = """
WITH v AS (
  SELECT DISTINCT ON (source_file, line_no) batch_date,
    CASE month WHEN 'January' THEN 1 WHEN 'February' THEN 2 WHEN 'March' THEN 3 WHEN 'April' THEN 4
      WHEN 'May' THEN 5 WHEN 'June' THEN 6 WHEN 'July' THEN 7 WHEN 'August' THEN 8
      WHEN 'September' THEN 9 WHEN 'October' THEN 10 WHEN 'November' THEN 11 WHEN 'December' THEN 12 END AS m
  FROM voyage_records
), l AS (
  SELECT CAST(((month(batch_date) - m) % 12 + 12) % 12 AS INTEGER) AS lag_months FROM v WHERE m IS NOT NULL
)
SELECT lag_months, count(*) AS voyages, count(*) / sum(count(*)) OVER () AS share FROM l GROUP BY lag_months
"""
