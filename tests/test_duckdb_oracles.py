"""Each job with a DuckDB statement of its result must return the same rows at sf0.01."""

from __future__ import annotations

import duckdb
import pytest

from tests.compare import assert_same_rows
from voyagemart import jobs
from voyagemart.operators import data_quality, fleet_reports, fuel_model, history, positions, profile, star, timeline

ORACLES = {
    "voyage_kpi_grades": star.VOYAGE_KPI_GRADES_SQL,
    "month_dimension": star.MONTH_DIMENSION_SQL,
    "route_dimension": star.ROUTE_DIMENSION_SQL,
    "ship_dimension_distinct": star.SHIP_DIMENSION_DISTINCT_SQL,
    "ship_dimension_first": star.SHIP_DIMENSION_FIRST_SQL,
    "fact_serial_ids": star.FACT_SERIAL_IDS_SQL,
    "row_count": profile.ROW_COUNT_SQL,
    "describe_columns": profile.DESCRIBE_COLUMNS_SQL,
    "describe_with_kpis": profile.DESCRIBE_WITH_KPIS_SQL,
    "mean_kpi_by_fuel_type": fleet_reports.MEAN_KPI_BY_FUEL_TYPE_SQL,
    "mean_kpi_by_ship_type": fleet_reports.MEAN_KPI_BY_SHIP_TYPE_SQL,
    "grade_counts": fleet_reports.GRADE_COUNTS_SQL,
    "ship_kpi_summary": fleet_reports.SHIP_KPI_SUMMARY_SQL,
    "top_emitting_ships": fleet_reports.TOP_EMITTING_SHIPS_SQL,
    "kpi_quartiles_by_ship_type": fleet_reports.KPI_QUARTILES_BY_SHIP_TYPE_SQL,
    "month_name_anomalies": data_quality.MONTH_NAME_ANOMALIES_SQL,
    "redelivered_files": data_quality.REDELIVERED_FILES_SQL,
    "rows_per_batch": data_quality.ROWS_PER_BATCH_SQL,
    "invalid_measures_report": data_quality.INVALID_MEASURES_SQL,
    "daily_fleet_fuel": timeline.DAILY_FLEET_FUEL_SQL,
    "late_rows_report": timeline.LATE_ROWS_REPORT_SQL,
    "null_counts": profile.NULL_COUNTS_SQL,
    "head_rows": profile.HEAD_ROWS_SQL,
    "text_variant_groups": data_quality.TEXT_VARIANT_GROUPS_SQL,
    "grade_threshold_calibration": fleet_reports.GRADE_THRESHOLD_CALIBRATION_SQL,
    "full_refresh_star": star.FULL_REFRESH_FACT_SQL,
    "star_join_wide": star.STAR_JOIN_WIDE_SQL,
    "grade_mix_by_ship_type": fleet_reports.GRADE_MIX_BY_SHIP_TYPE_SQL,
    "route_kpi_summary": fleet_reports.ROUTE_KPI_SUMMARY_SQL,
    "weather_fuel_effect": fleet_reports.WEATHER_FUEL_EFFECT_SQL,
    "multi_fuel_ships": fleet_reports.MULTI_FUEL_SHIPS_SQL,
    "emission_rollup": fleet_reports.EMISSION_ROLLUP_SQL,
    "emission_cube": fleet_reports.EMISSION_CUBE_SQL,
    "ship_rank_in_type": fleet_reports.SHIP_RANK_IN_TYPE_SQL,
    "engine_efficiency_bands": fleet_reports.ENGINE_EFFICIENCY_BANDS_SQL,
    "monthly_grade_pivot": fleet_reports.MONTHLY_GRADE_PIVOT_SQL,
    "rolling_7day_fuel": timeline.ROLLING_7DAY_FUEL_SQL,
    "ship_daily_running_total": timeline.SHIP_DAILY_RUNNING_TOTAL_SQL,
    "ship_month_over_month": timeline.SHIP_MONTH_OVER_MONTH_SQL,
    "late_arrival_summary": timeline.LATE_ARRIVAL_SUMMARY_SQL,
    "repeated_lines_report": data_quality.REPEATED_LINES_SQL,
    "ship_attribute_conflicts": data_quality.SHIP_ATTRIBUTE_CONFLICTS_SQL,
    "ship_dimension_history": history.SHIP_DIMENSION_HISTORY_SQL,
    "leg_attributes_by_date": history.LEG_ATTRIBUTES_SQL,
    "fuel_use_change": fuel_model.FUEL_USE_CHANGES_SQL,
    "ship_encounters": positions.SHIP_ENCOUNTERS_SQL,
    "silent_ship_alerts": positions.SILENCES_SQL,
}

TABLES = (
    *("voyage_records", "fleet_ships", "fleet_routes", "fleet_months", "load_ledger"),
    *("voyage_legs", "ship_particulars", "intensity_lines", "ais_positions"),
)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_duckdb(spark, folder, duck, name):
    actual = getattr(jobs, name)(spark, folder).toPandas()
    expected = duck.execute(ORACLES[name]).fetchdf()
    expected.columns = actual.columns if len(expected.columns) == len(actual.columns) else expected.columns
    assert_same_rows(actual, expected, rel=1e-9)
