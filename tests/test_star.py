"""Hand-computed cases for KPIs, grades, the month dimension, the ship dimensions and the fact."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests.edge_rows import edge_voyages, voyages_from
from voyagemart.operators import fleet_reports, star

INF = float("inf")


def test_kpis_and_grades_on_boundaries(spark):
    got = {r["line_no"]: r for r in star.voyage_kpi_grades(edge_voyages(spark)).collect()}
    expected = {
        2: (21.0, 58.5, "A", "A"),
        3: (21.1, 58.6, "B", "B"),
        4: (34.2, 95.0, "C", "C"),
        5: (34.2, 95.0, "C", "C"),
        6: (INF, -INF, "C", "A"),
        7: (None, None, "C", "C"),
        8: (None, None, "C", "C"),
    }
    for line, (fuel, co2, eg, cg) in expected.items():
        r = got[line]
        assert (r["fuel_per_nm"], r["co2_per_nm"], r["eff_grade"], r["co2_grade"]) == (fuel, co2, eg, cg), line


def test_grades_same_with_ansi_mode(spark):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "true")
    try:
        grades = [r["eff_grade"] for r in star.voyage_kpi_grades(edge_voyages(spark)).orderBy("line_no").collect()]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert grades == ["A", "B", "C", "C", "C", "C", "C"]


def test_nan_measure_counts_as_null(spark):
    rows = [("f", 2, 1, None, "S1", "T", "R", "May", 10.0, "HFO", float("nan"), 30.0, "Calm", 80.0)]
    r = star.voyage_kpi_grades(voyages_from(spark, rows)).first()
    assert r["fuel_per_nm"] is None and r["eff_grade"] == "C"
    assert r["co2_per_nm"] == 3.0


def test_month_dimension_by_first_appearance(spark):
    months = {r["month"]: (r["month_id"], r["month_num"]) for r in star.month_dimension(edge_voyages(spark)).collect()}
    assert months == {"March": (1, 3), "January": (2, 1), None: (3, None), "january": (4, None)}


def test_month_dimension_follows_file_then_line(spark):
    rows = [
        ("b.csv", 2, 2, None, "S1", "T", "R", "May", 1.0, "HFO", 1.0, 1.0, "Calm", 1.0),
        ("a.csv", 9, 1, None, "S1", "T", "R", "June", 1.0, "HFO", 1.0, 1.0, "Calm", 1.0),
        ("a.csv", 3, 1, None, "S1", "T", "R", " March", 1.0, "HFO", 1.0, 1.0, "Calm", 1.0),
    ]
    got = {r["month"]: r["month_id"] for r in star.month_dimension(voyages_from(spark, rows)).collect()}
    assert got == {" March": 1, "June": 2, "May": 3}


def test_fact_attaches_null_month(spark):
    s = star.build_star(edge_voyages(spark), ships="distinct", keep=("line_no",))
    facts = {r["line_no"]: r["month_id"] for r in s.fuel_fact.collect()}
    assert facts == {2: 1, 3: 2, 4: 1, 5: 1, 6: 3, 7: 4, 8: 3}
    assert s.fuel_fact.count() == 7
    assert s.ship_dimension.count() == 6


def test_ship_dimension_first_keeps_first_row(spark):
    got = {r["ship_id"]: r["fuel_type"] for r in star.ship_dimension_first(edge_voyages(spark)).collect()}
    assert got == {"S1": "HFO", "S2": "HFO", "S3": None, "S4": "Diesel"}


def test_mean_by_fuel_type(spark):
    got = {r["fuel_type"]: (r["mean_fuel_per_nm"], r["mean_co2_per_nm"]) for r in fleet_reports.mean_kpi_by_fuel_type(edge_voyages(spark)).collect()}
    assert set(got) == {"Diesel", "HFO"}
    assert got["Diesel"] == pytest.approx((21.1, 58.6))
    assert got["HFO"][0] == pytest.approx(29.8)
    assert got["HFO"][1] == pytest.approx(82.833333333)


def test_mean_with_both_infinities_is_null(spark):
    rows = [
        ("f", 2, 1, None, "S1", "T", "R", "May", 0.0, "HFO", 5.0, 1.0, "Calm", 1.0),
        ("f", 3, 1, None, "S1", "T", "R", "May", 0.0, "HFO", -5.0, 1.0, "Calm", 1.0),
    ]
    r = fleet_reports.mean_kpi_by_fuel_type(voyages_from(spark, rows)).first()
    assert r["mean_fuel_per_nm"] is None and r["mean_co2_per_nm"] == INF


def test_star_join_keeps_row_count_and_uses_first_ship(spark):
    v = edge_voyages(spark)
    wide = star.star_join_wide(v)
    assert wide.count() == v.count()
    s3 = wide.where(F.col("ship_id") == "S1").select("fuel_type").distinct().collect()
    assert [r[0] for r in s3] == ["HFO"]


def test_number_in_file_order_counts_copies(spark):
    rows = [(f, ln, 1, None, "S", "T", "R", "May", 1.0, "HFO", 1.0, 1.0, "Calm", 1.0) for f, ln in
            [("b", 2), ("a", 3), ("a", 2), ("a", 2), ("c", 5)]]
    got = star.number_in_file_order(voyages_from(spark, rows)).select("id", "source_file", "line_no").orderBy("id").collect()
    assert [(r[0], r[1], r[2]) for r in got] == [(1, "a", 2), (2, "a", 2), (3, "a", 3), (4, "b", 2), (5, "c", 5)]


def test_ratio_sign_of_zero_is_ignored(spark):
    rows = [("f", 2, 1, None, "S1", "T", "R", "May", -0.0, "HFO", 5.0, -2.0, "Calm", 1.0)]
    r = star.voyage_kpi_grades(voyages_from(spark, rows)).first()
    assert r["fuel_per_nm"] == INF and r["co2_per_nm"] == -INF
    assert not math.isnan(r["fuel_per_nm"])


def test_number_in_file_order_for_a_file_too_big_for_one_task(spark, monkeypatch):
    rows = [(f, ln, 1, None, "S", "T", "R", "May", 1.0, "HFO", 1.0, 1.0, "Calm", 1.0) for f, ln in
            [("b", 2), ("a", 3), ("a", 2), ("a", 2), ("c", 5), ("a", 7)]]
    monkeypatch.setattr(star, "ROWS_PER_FILE_IN_TASK", 2)
    got = star.number_in_file_order(voyages_from(spark, rows), start=11).select("id", "source_file", "line_no").orderBy("id").collect()
    assert [(r[0], r[1], r[2]) for r in got] == [(11, "a", 2), (12, "a", 2), (13, "a", 3), (14, "a", 7), (15, "b", 2), (16, "c", 5)]


def test_ship_rank_same_on_both_paths(spark, sf001, monkeypatch):
    from voyagemart.operators import ordering

    v = spark.read.parquet(f"{sf001}/voyage_records.parquet")
    single = sorted(tuple(r) for r in fleet_reports.ship_rank_in_type(v).collect())
    monkeypatch.setattr(ordering, "SINGLE_TASK_ROWS", 0)
    spread = sorted(tuple(r) for r in fleet_reports.ship_rank_in_type(v).collect())
    assert single == spread and len(single) > 10
