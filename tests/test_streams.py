"""Streaming jobs fed file by file, stopped and restarted, against their batch equivalents."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from voyagemart import jobs
from voyagemart.operators import star, timeline
from voyagemart.operators.ordering import one_per_line
from voyagemart.sources import landing
from voyagemart.streaming import voyage_streams as vs


@pytest.fixture(scope="module")
def voyages(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.001/voyage_records.parquet")


def _deliver(voyages, folder, files):
    """Write each source file's rows as its own Parquet file, in file order."""
    os.makedirs(folder, exist_ok=True)
    for i, name in enumerate(files):
        part = voyages.where(F.col("source_file") == name)
        part.coalesce(1).write.parquet(f"{folder}/tmp-{i:04d}")
        produced = [f for f in os.listdir(f"{folder}/tmp-{i:04d}") if f.endswith(".parquet")]
        os.rename(f"{folder}/tmp-{i:04d}/{produced[0]}", f"{folder}/file-{i:04d}.parquet")
        time.sleep(0.01)


def _run_in_two_parts(spark, voyages, scratch, job):
    files = sorted(r[0] for r in voyages.select("source_file").distinct().collect())
    landing_dir, sink, ck = f"{scratch}/in", f"{scratch}/sink", f"{scratch}/ck"
    half = len(files) // 2
    _deliver(voyages, landing_dir, files[:half])

    def src():
        return vs.file_stream(spark, f"{landing_dir}/file-*.parquet", vs.VOYAGE_SCHEMA, max_files_per_trigger=1)

    job(src(), sink, ck)
    _deliver(voyages, landing_dir + "2", files[half:])
    for f in sorted(os.listdir(landing_dir + "2")):
        if f.startswith("file-"):
            os.rename(f"{landing_dir}2/{f}", f"{landing_dir}/{f.replace('file-', 'file-1')}")
    job(src(), sink, ck)
    return job(src(), sink, ck)


def test_dedup_after_restart_equals_batch(spark, voyages, scratch):
    got = _run_in_two_parts(spark, voyages, scratch, vs.dedup_redelivered)
    expected = one_per_line(voyages)
    assert got.count() == expected.count()
    assert got.select("source_file", "line_no").distinct().count() == got.count()


def test_daily_emissions_after_restart(spark, voyages, scratch):
    got = _run_in_two_parts(spark, voyages, scratch, vs.daily_emissions)
    expected = timeline.daily_fleet_fuel(voyages).drop("ships")
    assert_same_rows(got.toPandas(), expected.select(*got.columns).toPandas(), rel=1e-9)


def test_ship_totals_after_restart(spark, voyages, scratch):
    got = _run_in_two_parts(spark, voyages, scratch, vs.ship_totals)
    v = star.clean_measures(one_per_line(voyages)).where(F.col("ship_id").isNotNull())
    expected = v.groupBy("ship_id").agg(
        F.count(F.lit(1)).alias("voyages"), F.sum("distance").alias("total_distance"), F.sum("CO2_emissions").alias("total_co2")
    )
    assert_same_rows(got.toPandas(), expected.toPandas(), rel=1e-9)


def test_fact_ingest_after_restart_matches_refresh(spark, voyages, scratch):
    got = _run_in_two_parts(spark, voyages, scratch, vs.fact_ingest)
    deduped = one_per_line(voyages)
    expected = star.build_star(deduped, keep=("source_file", "line_no")).fuel_fact.select(*got.columns)
    assert_same_rows(got.toPandas(), expected.toPandas())


def test_grade_alerts_once(spark, voyages, scratch):
    got = _run_in_two_parts(spark, voyages, scratch, vs.grade_alerts)
    k = star.with_kpis(one_per_line(voyages))
    expected = k.where("eff_grade = 'C' AND co2_grade = 'C' AND abs(fuel_per_nm) < 'inf' AND abs(co2_per_nm) < 'inf'")
    assert got.count() == expected.count()
    assert got.select("source_file", "line_no").distinct().count() == got.count()


def test_landing_stream_skips_seen_files(spark, data_root, scratch):
    lines = spark.read.parquet(f"{data_root}/sf0.001/voyage_csv_lines.parquet")
    folder = f"{scratch}/in"
    lines.coalesce(1).write.parquet(folder)
    sink, ck = f"{scratch}/sink", f"{scratch}/ck"

    def src():
        return vs.file_stream(spark, folder, vs.LANDING_SCHEMA)

    vs.landing_ingest(src(), sink, ck)
    lines.coalesce(1).write.mode("append").parquet(folder)
    got = vs.landing_ingest(src(), sink, ck)
    expected = landing.ingest_lines(lines)
    assert_same_rows(got.toPandas(), expected.toPandas())
    assert vs.quarantined(spark, sink).count() == landing.quarantine_lines(lines).count()


def test_late_file_is_stored_and_its_copy_dropped(spark, voyages, scratch):
    files = sorted(r[0] for r in voyages.select("source_file").distinct().collect())
    newest, oldest = files[-1], files[0]
    folder, sink, ck = f"{scratch}/in", f"{scratch}/sink", f"{scratch}/ck"
    for k, name in enumerate([newest, oldest, newest]):
        # The oldest file's delivery date is moved years back, far behind the newest.
        rows = voyages.where(F.col("source_file") == name).withColumn("batch_date", F.date_sub("batch_date", 1000 * (name == oldest)))
        rows.coalesce(1).write.parquet(f"{folder}/part-{k}.parquet")
        got = vs.dedup_redelivered(vs.file_stream(spark, f"{folder}/part-*.parquet", vs.VOYAGE_SCHEMA), sink, ck)
    expected = one_per_line(voyages.where(F.col("source_file").isin(newest, oldest)))
    assert got.count() == expected.count()


def test_stream_reads_a_folder_of_part_files_like_one_file(spark, voyages, scratch):
    voyages.coalesce(1).write.parquet(f"{scratch}/one/tmp")
    part = next(f for f in os.listdir(f"{scratch}/one/tmp") if f.endswith(".parquet"))
    os.rename(f"{scratch}/one/tmp/{part}", f"{scratch}/one/voyage_records.parquet")
    voyages.repartition(4).write.parquet(f"{scratch}/many/voyage_records.parquet")
    one, many = (jobs.stream_ship_totals(spark, f"{scratch}/{x}").toPandas() for x in ("one", "many"))
    assert len(one) > 0
    assert_same_rows(one, many, rel=1e-9)
