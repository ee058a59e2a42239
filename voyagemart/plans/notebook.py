"""The interactive profiling run as one batch job: profile the voyage rows, compare fuel types,
then load the star by full refresh, and report every step as rows of one summary table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voyagemart.session import reliable_checkpoint
from voyagemart.config import MEASURE_COLUMNS
from voyagemart.operators import fleet_reports, profile
from voyagemart.operators.star import with_kpis
from voyagemart.plans.loads import full_refresh
from voyagemart.plans.warehouse import Warehouse

SUMMARY_SCHEMA = "section string, item string, statistic string, value double, text string"


def _long(df: DataFrame, section: str, item: str, stats: list[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(s).alias("statistic"), F.col(s).cast("double").alias("value")) for s in stats])
    return df.select(F.lit(section).alias("section"), F.col(item).cast("string").alias("item"), F.explode(pairs).alias("_p")).select(
        "section", "item", "_p.statistic", "_p.value"
    )


def _samples(voyages: DataFrame) -> DataFrame:
    """The first rows in file order, one text for each column."""
    cells = F.array(*[F.struct(F.lit(c).alias("statistic"), F.col(f"`{c}`").cast("string").alias("text")) for c in voyages.columns])
    item = F.concat_ws(":", "source_file", "line_no")
    rows = profile.head_rows(voyages).select(F.lit("sample").alias("section"), item.alias("item"), F.explode(cells).alias("_c"))
    return rows.select("section", "item", "_c.statistic", F.lit(None).cast("double").alias("value"), "_c.text")


def _types(voyages: DataFrame) -> DataFrame:
    rows = [("schema", f.name, "type", None, f.dataType.simpleString()) for f in voyages.schema]
    return voyages.sparkSession.createDataFrame(rows, SUMMARY_SCHEMA)


def profile_and_load(voyages: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Sample rows, schema, row count, null counts, summary statistics before and after the KPIs,
    KPI means by fuel type, and the row count of every table the refresh stored, as (section,
    item, statistic, value, text). Samples and types are texts, all else is a value.
    """
    stats = ["n", "mean", "sd", "min", "q25", "q50", "q75", "max"]
    # The measures do not change when the KPIs are added, so one pass over all six columns
    # gives both the profile before and the one after.
    described = profile.describe(with_kpis(voyages), (*MEASURE_COLUMNS, "fuel_per_nm", "co2_per_nm"))
    is_measure = F.col("column_name").isin(*MEASURE_COLUMNS)
    parts = [
        _long(profile.row_count(voyages).withColumn("_item", F.lit(None)), "rows", "_item", ["rows"]),
        _long(profile.null_counts(voyages), "null_counts", "column_name", ["null_count"]),
        _long(described.where(is_measure), "describe", "column_name", stats),
        _long(described.where(~is_measure), "describe_kpis", "column_name", stats),
        _long(
            fleet_reports.mean_kpi_by_fuel_type(voyages),
            "mean_by_fuel_type", "fuel_type", ["mean_fuel_per_nm", "mean_co2_per_nm"],
        ),
    ]
    report = _samples(voyages).unionByName(_types(voyages))
    for p in parts:
        report = report.unionByName(p, allowMissingColumns=True)
    report = reliable_checkpoint(report)
    full_refresh(voyages, warehouse)
    for table in ("ship_dimension", "route_dimension", "month_dimension", "fuel_fact"):
        stored = warehouse.read(table).agg(F.count(F.lit(1)).alias("rows")).withColumn("_item", F.lit(table))
        report = report.unionByName(_long(stored, "loaded", "_item", ["rows"]), allowMissingColumns=True)
    return report
