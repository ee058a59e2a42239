"""Small voyage tables built by the tests, with the boundary and missing-value cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from voyagemart.sources.tables import RECORD_COLUMNS

VOYAGE_SCHEMA = (
    "source_file string, line_no bigint, batch_id bigint, batch_date date, ship_id string, ship_type string, "
    "route_id string, month string, distance double, fuel_type string, fuel_consumption double, "
    "CO2_emissions double, weather_conditions string, engine_efficiency double"
)

# Made-up boundary rows for the tests: exact thresholds, a repeated row, division by zero, 0/0,
# a missing distance.
# (line_no, ship_id, fuel_type, month, distance, fuel_consumption, CO2_emissions)
EDGE = [
    (2, "S1", "HFO", "March", 1.0, 21.0, 58.5),
    (3, "S1", "Diesel", "January", 1.0, 21.1, 58.6),
    (4, "S2", "HFO", "March", 1.0, 34.2, 95.0),
    (5, "S2", "HFO", "March", 1.0, 34.2, 95.0),
    (6, "S3", None, None, 0.0, 5.0, -5.0),
    (7, "S3", "Diesel", "january", 0.0, 0.0, 0.0),
    (8, "S4", "Diesel", None, None, 10.0, 30.0),
]


def edge_voyages(spark: SparkSession, source_file: str = "landing/a.csv", batch_id: int = 1) -> DataFrame:
    rows = [
        (source_file, ln, batch_id, dt.date(2024, 3, 1), ship, "Tanker", "R1", month, d, fuel, f, c, "Calm", 90.0)
        for ln, ship, fuel, month, d, f, c in EDGE
    ]
    return spark.createDataFrame(rows, VOYAGE_SCHEMA).select(*RECORD_COLUMNS)


def voyages_from(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, VOYAGE_SCHEMA)
