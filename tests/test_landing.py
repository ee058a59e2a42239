"""Landing CSV parsing on small files written by the tests, covering the faults deliveries show."""

from __future__ import annotations

import os

import pytest
from voyagemart.sources import landing

HEADER = "ship_id,ship_type,route_id,month,distance,fuel_type,fuel_consumption,CO2_emissions,weather_conditions,engine_efficiency"


def _lines(spark, files: dict[str, list[str]]):
    rows = []
    for i, (name, lines) in enumerate(sorted(files.items())):
        rows += [(name, 100 + i, n + 1, text) for n, text in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, batch_id long, line_no long, line string")


# Made-up landing files for the test; several lines are deliberately broken.
FILES = {
    "ok.csv": [
        HEADER + "\r",
        "S1,Tanker,R1,March,10.5,HFO,100,300,Calm,80\r",
        "\r",
        'S2,Tanker,R1,NA,20,n/a,"1.5e2",#N/A,"Moderate, swell ""2m"" from W",81',
        "S3,Ferry,R2,May,30",
        "",
        "S1,Tanker,R1,March,10.5,HFO,100,300,Calm,80\r",
    ],
    "reordered.csv": [
        "month,remarks,fuel_consumption,CO2_emissions,ship_id,route_id,distance,fuel_type,weather_conditions,engine_efficiency,ship_type",
        "June,late,5,15,S9,R3,1,LNG,  Calm ,70,Bulk Carrier",
    ],
    "missing.csv": [
        "ship_id,ship_type,route_id,month,distance,fuel_type,fuel_consumption,co2_emissions,weather_conditions,engine_efficiency",
        "S1,Tanker,R1,March,10,HFO,100,300,Calm,80",
    ],
    "header_only.csv": [HEADER],
    "bad_number.csv": [HEADER, "S1,Tanker,R1,March,10,HFO,100,300,Calm,80", "S1,Tanker,R1,March,approx 310,HFO,100,300,Calm,80"],
    "long_line.csv": [HEADER, "S1,Tanker,R1,March,10,HFO,100,300,Calm,80", "S1,Tanker,R1,March,10,HFO,100,300,Calm,80,extra"],
    "both.csv": [HEADER, 'S1,Tanker,R1,March,"12,5",HFO,100,300,Calm,80,extra', "S1,Tanker,R1,March,x,HFO,100,300,Calm,80"],
}


def test_ingest_accepted_files(spark):
    got = {(r["file_name"], r["line_no"]): r for r in landing.ingest_lines(_lines(spark, FILES)).collect()}
    assert sorted(got) == [("ok.csv", 2), ("ok.csv", 4), ("ok.csv", 5), ("ok.csv", 7), ("reordered.csv", 2)]
    r = got[("ok.csv", 4)]
    assert r["month"] is None and r["fuel_type"] is None and r["CO2_emissions"] is None
    assert r["fuel_consumption"] == 150.0
    assert r["weather_conditions"] == 'Moderate, swell "2m" from W'
    short = got[("ok.csv", 5)]
    assert short["distance"] == 30.0 and short["fuel_type"] is None and short["engine_efficiency"] is None
    assert got[("ok.csv", 2)]["engine_efficiency"] == 80.0
    re_ = got[("reordered.csv", 2)]
    assert (re_["ship_id"], re_["ship_type"], re_["weather_conditions"], re_["distance"]) == ("S9", "Bulk Carrier", "  Calm ", 1.0)


def test_quarantine_reasons(spark):
    got = {r["file_name"]: r for r in landing.quarantine_lines(_lines(spark, FILES)).collect()}
    assert sorted(got) == ["bad_number.csv", "both.csv", "long_line.csv", "missing.csv"]
    assert got["missing.csv"]["reason"] == "missing_column"
    assert got["missing.csv"]["missing_columns"] == ["CO2_emissions"]
    assert got["missing.csv"]["first_bad_line"] is None
    assert (got["bad_number.csv"]["reason"], got["bad_number.csv"]["first_bad_line"]) == ("bad_number", 3)
    assert (got["long_line.csv"]["reason"], got["long_line.csv"]["first_bad_line"]) == ("too_many_fields", 3)
    assert (got["both.csv"]["reason"], got["both.csv"]["first_bad_line"]) == ("too_many_fields", 2)
    assert got["both.csv"]["missing_columns"] == []


def test_read_csv_files_round_trip(spark, scratch):
    for name, lines in FILES.items():
        with open(os.path.join(scratch, name), "w", newline="") as fh:
            fh.write("\n".join(lines) + "\n")
    lines = landing.read_csv_lines(spark, scratch, batch_id=7)
    assert lines.where("file_name like '%ok.csv'").count() == len(FILES["ok.csv"])
    accepted = landing.ingest_lines(lines)
    assert accepted.count() == 5
    assert landing.quarantine_lines(lines).count() == 4


def test_long_quoted_field_and_both_tables(spark, scratch):
    # Made up for the test: a remark of 100,000 characters with a comma and a doubled quote.
    remark = "x" * 50_000 + ', ""' + "y" * 50_000
    header = "ship_id,ship_type,route_id,month,distance,fuel_type,fuel_consumption,CO2_emissions,weather_conditions,engine_efficiency"
    rows = [("a.csv", 1, 1, header), ("a.csv", 1, 2, f'S,T,R,May,1,HFO,2,3,"{remark}",4'), ("b.csv", 2, 1, "ship_id")]
    lines = spark.createDataFrame(rows, "file_name string, batch_id bigint, line_no bigint, line string")
    got = landing.store_lines(lines, f"{scratch}/rows", f"{scratch}/quarantine").collect()
    assert [r["weather_conditions"] for r in got] == [remark.replace('""', '"')]
    assert [r["file_name"] for r in spark.read.parquet(f"{scratch}/quarantine").collect()] == ["b.csv"]


def test_large_file_is_read_in_blocks_with_exact_line_numbers(spark, scratch):
    lines = [f"{n},{'x' * (n % 90)}" + "\r" * (n % 7 == 0) if n % 11 else "" for n in range(1, 20_001)]
    with open(os.path.join(scratch, "a.csv"), "w", newline="") as fh:
        fh.write("\n".join(lines))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        assert spark.read.text(scratch).rdd.getNumPartitions() > 4
        got = landing.read_csv_lines(spark, scratch).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [r["line"] for r in sorted(got, key=lambda r: r["line_no"])] == lines
    assert sorted(r["line_no"] for r in got) == list(range(1, 20_001))
