"""Learned estimates on unseen rows, planted abnormal voyages, and reports over ship positions."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from voyagemart import jobs
from voyagemart.operators import activity, arrival_model, fuel_model, positions
from voyagemart.sources import tables
from voyagemart.streaming import voyage_streams as streams


def test_estimates_beat_the_mean_of_the_ship_type(spark, sf001):
    rows = jobs.fuel_consumption_model(spark, sf001).toPandas()
    rows = rows[(rows.fuel_consumption > 0) & (rows.fuel_consumption < float("inf")) & rows.expected_fuel.notna()]
    mean = rows[~rows.held_out].groupby("ship_type").fuel_consumption.mean()
    held = rows[rows.held_out]
    error = (held.fuel_consumption - held.expected_fuel).abs().mean()
    assert error < 0.8 * (held.fuel_consumption - held.ship_type.map(mean)).abs().mean()


def test_planted_abnormal_voyages_are_flagged(spark, sf001):
    """The abnormal voyages are made up for the test: one in 500 burns thirty times its fuel."""
    voyages = tables.voyage_records(spark, sf001).where("distance > 0 AND distance < 1e6 AND fuel_consumption > 0 AND fuel_consumption < 1e9")
    planted = F.pmod(F.xxhash64("line_no", "source_file"), F.lit(500)) == 0
    changed = voyages.withColumn("fuel_consumption", F.when(planted, 30 * F.col("fuel_consumption")).otherwise(F.col("fuel_consumption")))
    flagged = {(r.source_file, r.line_no) for r in fuel_model.fuel_anomalies(changed).collect()}
    wanted = {(r.source_file, r.line_no) for r in voyages.where(planted).select("source_file", "line_no").collect()}
    total = voyages.select("source_file", "line_no").distinct().count()
    print(len(wanted), len(wanted & flagged), len(flagged), total)
    assert len(wanted & flagged) >= 0.9 * len(wanted) and len(flagged - wanted) < 0.05 * total


def test_no_rows_give_no_estimates(spark, sf001):
    assert fuel_model.estimate_fuel(tables.voyage_records(spark, sf001).limit(0)).isEmpty()


def test_positions_are_stored_once_with_their_leg(spark, sf001):
    stored = jobs.ais_position_ingest(spark, sf001)
    assert stored.count() == stored.select("report_id").distinct().count() > 0
    on_leg = stored.where("leg_id IS NOT NULL").groupBy("leg_id").agg(F.count("*").alias("n"))
    checked = jobs.leg_track_check(spark, sf001).join(on_leg, "leg_id", "left")
    assert checked.count() > 0 and checked.where("NOT positions <=> n").isEmpty()


def test_position_ingest_keeps_rejected_reports(spark, scratch):
    at = dt.datetime(2025, 3, 1)
    rows = [(1, " ab-1 ", at, 1.0, 2.0, 102.3), (2, "AB-1", None, 1.0, 2.0, 1.0), (3, "AB-1", at, 91.0, 2.0, 1.0), (4, "X", at, 1.0, 2.0, 1.0), (1, " ab-1 ", at, 1.0, 2.0, 102.3)]
    spark.createDataFrame(rows, streams.POSITION_SCHEMA).write.parquet(f"{scratch}/in")
    ships = spark.createDataFrame([("AB-1 ",), ("ab-1",), (None,)], "ship_id string")
    sailed = spark.createDataFrame([(7, "Ab-1", "R", at, None), (8, "AB-1", "S", at, None)], "leg_id bigint, ship_id string, route_id string, departed_at timestamp, arrived_at timestamp")
    reports = streams.file_stream(spark, f"{scratch}/in/*.parquet", streams.POSITION_SCHEMA)
    stored = streams.position_ingest(reports, ships, sailed, f"{scratch}/sink", f"{scratch}/checkpoint").collect()
    assert [(r["report_id"], r["ship_id"], r["leg_id"], r["speed_knots"]) for r in stored] == [(1, "AB-1", 8, 102.3)]
    rejected = {r["report_id"]: r["reason"] for r in streams.rejected_positions(spark, f"{scratch}/sink").collect()}
    assert rejected == {2: "no time", 3: "no place", 4: "unknown ship"}


def test_arrivals_are_predicted_from_earlier_months(spark, sf001):
    sailed = tables.read_table(spark, sf001, tables.VOYAGE_LEGS)
    found = arrival_model.predicted_arrivals(sailed)
    both = found.join(sailed.select("leg_id", "arrived_at"), "leg_id").toPandas()
    assert len(both) == sailed.where("departed_at IS NOT NULL").count()
    first = both.arrived_at[both.arrived_at > both.departed_at].min().to_period("M")
    assert (both.predicted_arrival.isna() == (both.departed_at.dt.to_period("M") <= first)).all()
    assert not (both.predicted_arrival <= both.departed_at).any()
    ended = both[(both.departed_at.dt.year == 2025) & (both.arrived_at > both.departed_at)]
    assert ((ended.predicted_arrival - ended.arrived_at).abs() / (ended.arrived_at - ended.departed_at)).median() <= 0.25
    # Later legs don't change earlier predictions.
    past = arrival_model.predicted_arrivals(sailed.where("departed_at < '2025-01-01'")).toPandas().set_index("leg_id").predicted_arrival
    now = both.set_index("leg_id").predicted_arrival[past.index]
    assert ((past - now).abs().dropna() < pd.Timedelta("1s")).all() and (past.isna() == now.isna()).all()
    assert arrival_model.predicted_arrivals(sailed.limit(0)).isEmpty()


def test_a_thirsty_ship_is_normal_for_itself(spark, sf001):
    voyages = tables.voyage_records(spark, sf001)
    ship = voyages.where("ship_id IS NOT NULL").groupBy("ship_id").count().orderBy(F.desc("count")).first()["ship_id"]
    own = F.col("ship_id") == ship
    odd = own & (F.pmod(F.xxhash64("source_file", "line_no"), F.lit(100)) == 3)
    used = F.when(odd, 40 * F.col("fuel_consumption")).when(own, 4 * F.col("fuel_consumption")).otherwise(F.col("fuel_consumption"))
    changed = voyages.withColumn("fuel_consumption", used)
    usual = {(r.source_file, r.line_no) for r in fuel_model.fuel_anomalies(voyages).where(own).collect()}
    flagged = {(r.source_file, r.line_no) for r in fuel_model.fuel_anomalies(changed).where(own).collect()}
    lines = voyages.where(own & F.col("fuel_consumption").between(1, 1e9) & (F.col("distance") > 0)).select("source_file", "line_no", odd.alias("odd")).distinct().collect()
    planted = {(r.source_file, r.line_no) for r in lines if r.odd}
    assert len(planted) > 10 and len(planted & flagged) >= 0.9 * len(planted)
    assert len(flagged - planted - usual) < 0.02 * len(lines)


def _reports(spark, rows):
    start = dt.datetime(2025, 3, 1)
    return spark.createDataFrame([(k, s, start + dt.timedelta(hours=h), float(a), float(b), 1.0) for k, s, h, a, b in rows], streams.POSITION_SCHEMA)


def test_encounters_across_the_date_line_and_the_pole(spark):
    rows = [(1, "A", 0, 10, 179.95), (2, "B", 3, 10, -179.95), (2, "B", 3, 10, -179.95), (3, "C", 1, 89.95, 0), (4, "D", 1, 89.95, 180), (5, "E", 3.01, 10, 179.95), (6, "A", 90, 10, 5), (7, "B", 90, 10.2, 5)]
    got = {(r["ship_a"], r["ship_b"]): (r["meetings"], r["closest"]) for r in positions.ship_encounters(_reports(spark, rows)).collect()}
    assert got == {("A", "B"): (1, pytest.approx(5.91, abs=0.01)), ("C", "D"): (1, pytest.approx(6.0, abs=0.01)), ("B", "E"): (1, pytest.approx(5.91, abs=0.01))}


def test_noon_positions(spark):
    rows = [(1, "A", 6, 0, 179), (2, "A", 18, 0, -177), (3, "A", 36, 10, 5), (4, "A", 36, 20, 6), (5, "A", 60, 30, 7), (6, "A", 85, 1, 1), (7, "B", 11, 0, 0)]
    got = {r["noon_date"].day: (round(r["latitude"], 6), round(r["longitude"], 6)) for r in positions.noon_positions(_reports(spark, rows)).collect()}
    # The second noon has two reports at that very time, and the third is followed by too long a gap.
    assert got == {1: (0, -179), 2: (20, 6)}


def test_silence_is_raised_once_and_withdrawn(spark, scratch):
    ships = spark.createDataFrame([("A",), ("B",)], "ship_id string")
    files = [
        [(1, "A", 0, 1, 1), (2, "B", 0, 2, 2)],
        [(3, "B", 60, 2, 3)],  # A is silent now, and B was for a while
        [(4, "B", 70, 2, 4)],
        [(5, "A", 30, 1, 2), (6, "B", 20, 2, 5), (6, "B", 20, 2, 5)],  # late reports
        [(7, "B", 100, 2, 6), (8, "A", 200, 1, 3)],
    ]
    events = []
    for k, rows in enumerate(files):
        _reports(spark, rows).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        # Each turn is a restart that finds one new file.
        stream = streams.file_stream(spark, f"{scratch}/in/*.parquet", streams.POSITION_SCHEMA)
        found = streams.silent_ships(stream, ships, f"{scratch}/sink", f"{scratch}/checkpoint")
        alerts = streams.silence_alerts(spark, f"{scratch}/sink").where(F.col("epoch") == k).collect()
        events.append({(r["ship_id"], (r["silent_from"] - dt.datetime(2025, 3, 1)).total_seconds() / 3600, r["event"]) for r in alerts})
    assert events[:3] == [set(), {("A", 0, "raised"), ("B", 0, "raised")}, set()]
    assert events[3] == {("A", 0, "withdrawn"), ("B", 0, "withdrawn")}
    assert events[4] == {("A", 30, "raised"), ("B", 100, "raised")}
    assert {(r["ship_id"], r["resumed_at"] is None) for r in found.collect()} == {("A", False), ("B", True)}


def test_active_ships_from_daily_summaries(spark, sf001, scratch):
    voyages = tables.voyage_records(spark, sf001).select("batch_date", "ship_id")
    ships = activity.ActiveShips(spark, f"{scratch}/ships")
    ships.add(voyages.where("batch_date < '2025-06-01'"))
    before = {r["batch_date"]: bytes(r["ships"]) for r in ships.read().collect()}
    ships.add(voyages.where("batch_date >= '2025-06-01'"))
    assert before.items() <= {r["batch_date"]: bytes(r["ships"]) for r in ships.read().collect()}.items()
    ships.add(voyages.where("batch_date >= '2025-09-01'"))  # delivered again
    rows = voyages.distinct().toPandas()
    got = ships.by_period().collect()
    assert len(got) == 3 * rows.batch_date.nunique()
    days = pd.to_datetime(rows.batch_date)
    for r in got:
        end = pd.Timestamp(r["batch_date"])
        exact = rows.ship_id[(days <= end) & (days > end - pd.Timedelta(days=r["days"]))].nunique()
        assert abs(r["ships_estimate"] - exact) <= max(1, 0.05 * exact)
