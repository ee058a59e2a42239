"""Runnable jobs: one function per report or load, each taking ``(spark, data_dir)``.

``data_dir`` holds the stored tables as ``<name>.parquet``: ``voyage_records``,
``voyage_csv_lines``, ``fleet_ships``, ``fleet_routes``, ``fleet_months`` and ``load_ledger``, and
for the reports over legs ``voyage_legs``, ``ship_particulars``, ``intensity_lines`` and
``ais_positions``.
Jobs that write keep their warehouse in a new folder under the session's checkpoint root, seeded
from the stored dimensions where the job starts from them, and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voyagemart.config import MEASURE_COLUMNS
from voyagemart.operators import activity, approximate, arrival_model, checks, data_quality, dependencies, fleet_reports, fuel_model, history, legs, positions, profile, route_sequences, star, timeline
from voyagemart.operators.ordering import one_per_line
from voyagemart.plans import incremental, loads
from voyagemart.plans.landing_load import load_landing_lines
from voyagemart.plans.notebook import profile_and_load
from voyagemart.plans.port_voyages import record_port_voyages
from voyagemart.plans.warehouse import Warehouse
from voyagemart.session import reliable_checkpoint, scratch_path
from voyagemart.sources import landing
from voyagemart.sources import tables as t
from voyagemart.streaming import voyage_streams as streams


def _voyages(spark: SparkSession, data_dir: str) -> DataFrame:
    return t.voyage_records(spark, data_dir)


# --- star schema -------------------------------------------------------------------------------


def voyage_kpi_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.voyage_kpi_grades(_voyages(spark, data_dir))


def month_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.month_dimension(_voyages(spark, data_dir))


def route_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.route_dimension(_voyages(spark, data_dir))


def ship_dimension_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.ship_dimension_distinct(_voyages(spark, data_dir))


def ship_dimension_first(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.ship_dimension_first(_voyages(spark, data_dir))


def star_join_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.star_join_wide(_voyages(spark, data_dir))


def fact_serial_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _voyages(spark, data_dir).select("source_file", "line_no")
    return star.number_in_file_order(rows).select("id", "source_file", "line_no")


# --- profiles ----------------------------------------------------------------------------------


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.head_rows(_voyages(spark, data_dir))


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.row_count(_voyages(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.null_counts(_voyages(spark, data_dir))


def schema_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.schema_info(_voyages(spark, data_dir))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe(_voyages(spark, data_dir), MEASURE_COLUMNS)


def describe_with_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    kpis = star.with_kpis(_voyages(spark, data_dir))
    return profile.describe(kpis, (*MEASURE_COLUMNS, "fuel_per_nm", "co2_per_nm"))


# --- fleet reports -----------------------------------------------------------------------------


def mean_kpi_by_fuel_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet_reports.mean_kpi_by_fuel_type(_voyages(spark, data_dir))


def mean_kpi_by_ship_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet_reports.mean_kpi_by_ship_type(_voyages(spark, data_dir))


def grade_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet_reports.grade_counts(_voyages(spark, data_dir))


def grade_mix_by_ship_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet_reports.grade_mix_by_ship_type(_voyages(spark, data_dir))


def ship_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet_reports.ship_kpi_summary(_voyages(spark, data_dir))


def route_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet_reports.route_kpi_summary(_voyages(spark, data_dir))


def weather_fuel_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet_reports.weather_fuel_effect(_voyages(spark, data_dir))


def multi_fuel_ships(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet_reports.multi_fuel_ships(_voyages(spark, data_dir))


def emission_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet_reports.emission_rollup(_voyages(spark, data_dir))


def emission_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet_reports.emission_cube(_voyages(spark, data_dir))


def monthly_grade_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet_reports.monthly_grade_pivot(_voyages(spark, data_dir))


def top_emitting_ships(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet_reports.top_emitting_ships(_voyages(spark, data_dir))


def ship_rank_in_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet_reports.ship_rank_in_type(_voyages(spark, data_dir))


def kpi_quartiles_by_ship_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet_reports.kpi_quartiles_by_ship_type(_voyages(spark, data_dir))


def engine_efficiency_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet_reports.engine_efficiency_bands(_voyages(spark, data_dir))


def grade_threshold_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet_reports.grade_threshold_calibration(_voyages(spark, data_dir))


def approx_distinct_ships_per_route(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_distinct_ships_per_route(_voyages(spark, data_dir))


def approx_kpi_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_kpi_percentiles(_voyages(spark, data_dir))


# --- delivery timeline -------------------------------------------------------------------------


def daily_fleet_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.daily_fleet_fuel(_voyages(spark, data_dir))


def rolling_7day_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.rolling_fuel(_voyages(spark, data_dir), days=7)


def ship_daily_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.ship_daily_running_total(_voyages(spark, data_dir))


def ship_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.ship_month_over_month(_voyages(spark, data_dir))


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.late_rows(_voyages(spark, data_dir))


def late_arrival_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.late_arrival_summary(_voyages(spark, data_dir))


# --- data quality and constraint checks --------------------------------------------------------


def invalid_measures_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return data_quality.invalid_measures(_voyages(spark, data_dir))


def month_name_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return data_quality.month_name_anomalies(_voyages(spark, data_dir))


def text_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return data_quality.text_variant_groups(_voyages(spark, data_dir))


def repeated_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return data_quality.repeated_lines(_voyages(spark, data_dir))


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return data_quality.redelivered_files(_voyages(spark, data_dir))


def rows_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return data_quality.rows_per_batch(_voyages(spark, data_dir))


def ship_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return data_quality.ship_attribute_conflicts(_voyages(spark, data_dir), t.fleet_ships(spark, data_dir))


def length_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.length_violations(_voyages(spark, data_dir))


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    dims = {"ship_id": t.fleet_ships(spark, data_dir), "route_id": t.fleet_routes(spark, data_dir)}
    return checks.orphan_keys(_voyages(spark, data_dir), dims)


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    v = _voyages(spark, data_dir)
    months = star.month_dimension(v)
    candidates = {
        "ship_dimension": (
            star.ship_dimension_first(v).select("ship_id").unionByName(t.fleet_ships(spark, data_dir).select("ship_id")),
            "ship_id",
        ),
        "route_dimension": (
            star.route_dimension(v).unionByName(t.fleet_routes(spark, data_dir).select("route_id")),
            "route_id",
        ),
        "month_dimension": (
            months.select("month_id").unionByName(t.fleet_months(spark, data_dir).select("month_id")),
            "month_id",
        ),
    }
    return checks.key_violations(candidates)


# --- landing CSV -------------------------------------------------------------------------------


def landing_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landing files once and store both tables; returns the stored voyage rows."""
    root = scratch_path(spark, "landing_csv_ingest")
    return landing.store_lines(t.voyage_csv_lines(spark, data_dir), f"{root}/voyage_rows", f"{root}/quarantine")


def landing_csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.quarantine_lines(t.voyage_csv_lines(spark, data_dir))


# --- loads -------------------------------------------------------------------------------------


def _seeded_warehouse(spark: SparkSession, data_dir: str, name: str, ledger: bool = False) -> Warehouse:
    """A new warehouse holding the stored dimensions (and optionally the load ledger)."""
    wh = Warehouse(spark, scratch_path(spark, name))
    wh.seed("ship_dimension", t.fleet_ships(spark, data_dir))
    wh.seed("route_dimension", t.fleet_routes(spark, data_dir))
    wh.seed("month_dimension", t.fleet_months(spark, data_dir))
    if ledger:
        wh.seed("load_ledger", t.load_ledger(spark, data_dir))
    return wh


def create_star_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return loads.create_star_tables(_seeded_warehouse(spark, data_dir, "create_star_tables"))


def full_refresh_star(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, scratch_path(spark, "full_refresh_star"))
    return loads.full_refresh(_voyages(spark, data_dir), wh)


def daily_append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _seeded_warehouse(spark, data_dir, "daily_append_load")
    return loads.daily_append(_voyages(spark, data_dir), wh)


def incremental_batches_to_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return incremental.batches_to_load(_voyages(spark, data_dir), t.load_ledger(spark, data_dir))


def _pending(spark: SparkSession, data_dir: str) -> DataFrame:
    v = _voyages(spark, data_dir)
    return incremental.pending_rows(v, incremental.batches_to_load(v, t.load_ledger(spark, data_dir)))


def incremental_new_ships(spark: SparkSession, data_dir: str) -> DataFrame:
    return incremental.new_ships(_pending(spark, data_dir), t.fleet_ships(spark, data_dir))


def incremental_new_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return incremental.new_routes(_pending(spark, data_dir), t.fleet_routes(spark, data_dir))


def incremental_new_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return incremental.new_months(_pending(spark, data_dir), t.fleet_months(spark, data_dir))


def incremental_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _seeded_warehouse(spark, data_dir, "incremental_daily_load", ledger=True)
    return incremental.IncrementalLoad(_voyages(spark, data_dir), wh).run()


def backfill_all_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, scratch_path(spark, "backfill_all_batches"))
    return incremental.backfill(_voyages(spark, data_dir), wh)


def landing_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _seeded_warehouse(spark, data_dir, "landing_star_load")
    return load_landing_lines(t.voyage_csv_lines(spark, data_dir), wh)


def notebook_profile_run(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, scratch_path(spark, "notebook_profile_run"))
    return profile_and_load(_voyages(spark, data_dir), wh)


def column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dependencies between voyage columns; the rows that break them are stored beside."""
    lines = reliable_checkpoint(one_per_line(_voyages(spark, data_dir), dependencies.COLUMNS))
    found = dependencies.column_dependencies(lines)
    wh = Warehouse(spark, scratch_path(spark, "column_dependencies"))
    wh.overwrite("dependency_violation", dependencies.dependency_violations(lines, found))
    return found


# --- legs --------------------------------------------------------------------------------------


def ship_dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.ship_dimension_history(_voyages(spark, data_dir))


def cii_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return legs.carbon_ratings(*(t.read_table(spark, data_dir, x) for x in (t.VOYAGE_LEGS, t.SHIP_PARTICULARS, t.INTENSITY_LINES)))


def eeoi_calculation(spark: SparkSession, data_dir: str) -> DataFrame:
    return legs.operational_index(t.read_table(spark, data_dir, t.VOYAGE_LEGS))


def leg_track_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return legs.track_check(*(t.read_table(spark, data_dir, x) for x in (t.AIS_POSITIONS, t.FLEET_SHIPS, t.VOYAGE_LEGS)))


def eta_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrival_model.predicted_arrivals(t.read_table(spark, data_dir, t.VOYAGE_LEGS))


def leg_attributes_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.leg_attributes_by_date(t.read_table(spark, data_dir, t.VOYAGE_LEGS), _voyages(spark, data_dir))


def shared_route_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_sequences.shared_route_sequences(t.read_table(spark, data_dir, t.VOYAGE_LEGS))


# --- positions ---------------------------------------------------------------------------------


def _positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return legs.usable_positions(*(t.read_table(spark, data_dir, x) for x in (t.AIS_POSITIONS, t.FLEET_SHIPS)))


def ship_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    return positions.ship_encounters(_positions(spark, data_dir))


def noon_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return positions.noon_positions(_positions(spark, data_dir))


def port_to_port_voyages(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse(spark, scratch_path(spark, "port_voyages"))
    return record_port_voyages(*(t.read_table(spark, data_dir, x) for x in (t.AIS_POSITIONS, t.FLEET_SHIPS)), wh)


# --- fuel model --------------------------------------------------------------------------------


def fuel_consumption_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return fuel_model.estimate_fuel(_voyages(spark, data_dir))


def fuel_anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    return fuel_model.fuel_anomalies(_voyages(spark, data_dir))


# --- streams -----------------------------------------------------------------------------------


def _voyage_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.file_stream(spark, t.table_pattern(data_dir, t.VOYAGE_RECORDS), streams.VOYAGE_SCHEMA)


def _stream_folders(spark: SparkSession, name: str) -> tuple[str, str]:
    root = scratch_path(spark, name)
    return f"{root}/sink", f"{root}/checkpoint"


def stream_dedup_redelivered(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.dedup_redelivered(_voyage_stream(spark, data_dir), *_stream_folders(spark, "stream_dedup"))


def stream_grade_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.grade_alerts(_voyage_stream(spark, data_dir), *_stream_folders(spark, "stream_grade_alerts"))


def stream_daily_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.daily_emissions(_voyage_stream(spark, data_dir), *_stream_folders(spark, "stream_daily_emissions"))


def stream_ship_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.ship_totals(_voyage_stream(spark, data_dir), *_stream_folders(spark, "stream_ship_totals"))


def stream_fact_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.fact_ingest(_voyage_stream(spark, data_dir), *_stream_folders(spark, "stream_fact_ingest"))


def stream_landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = streams.file_stream(spark, t.table_pattern(data_dir, t.VOYAGE_CSV_LINES), streams.LANDING_SCHEMA)
    return streams.landing_ingest(lines, *_stream_folders(spark, "stream_landing_ingest"))


def fuel_use_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return fuel_model.fuel_use_changes(_voyages(spark, data_dir))


def active_ships_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    ships = activity.ActiveShips(spark, scratch_path(spark, "active_ships"))
    ships.add(_voyages(spark, data_dir))
    return ships.by_period()


def silent_ship_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    reports = streams.file_stream(spark, t.table_pattern(data_dir, t.AIS_POSITIONS), streams.POSITION_SCHEMA)
    return streams.silent_ships(reports, t.fleet_ships(spark, data_dir), *_stream_folders(spark, "silent_ships"))


def ais_position_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    reports = streams.file_stream(spark, t.table_pattern(data_dir, t.AIS_POSITIONS), streams.POSITION_SCHEMA)
    ships, sailed = (t.read_table(spark, data_dir, x) for x in (t.FLEET_SHIPS, t.VOYAGE_LEGS))
    return streams.position_ingest(reports, ships, sailed, *_stream_folders(spark, "ais_position_ingest"))


__all__ = [name for name, obj in list(globals().items()) if callable(obj) and not name.startswith("_") and obj.__module__ == __name__]
