"""Physical plans: no Python evaluation anywhere, broadcast joins for the small star lookups,
and column pruning at the Parquet scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from voyagemart import jobs
from voyagemart.operators import data_quality, fleet_reports, fuel_model, star

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "name",
    [
        "voyage_kpi_grades", "star_join_wide", "fact_serial_ids", "describe_with_kpis", "ship_kpi_summary",
        "weather_fuel_effect", "kpi_quartiles_by_ship_type", "ship_rank_in_type", "landing_csv_ingest",
        "foreign_key_check", "text_variant_groups", "rolling_7day_fuel",
    ],
)
def test_no_python_in_plan(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_fact_month_join_is_broadcast(spark, data_root):
    v = spark.read.parquet(f"{data_root}/sf0.001/voyage_records.parquet")
    plan = _plan(star.build_star(v).fuel_fact)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    v = spark.read.parquet(f"{data_root}/sf0.001/voyage_records.parquet")
    plan = _plan(fleet_reports.mean_kpi_by_fuel_type(v))
    read_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "ship_id" not in read_schema and "weather_conditions" not in read_schema
    assert "fuel_type" in read_schema and "distance" in read_schema


def test_repeated_lines_compare_only_lines_with_equal_hashes(spark, data_root):
    v = spark.read.parquet(f"{data_root}/sf0.001/voyage_records.parquet")
    plan = _plan(data_quality.repeated_lines(v))
    assert "LeftSemi" in plan and "xxhash64" in plan


def test_habits_are_joined_without_shuffling_voyages(spark):
    rows = spark.range(20).selectExpr("id % 3 AS ship_id", "double(id) AS off")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(fuel_model._less_own_habit(rows, "ship_id"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
