"""Readers for the stored voyage tables (one Parquet dataset per table under a data folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voyagemart.config import VOYAGE_COLUMNS

VOYAGE_RECORDS = "voyage_records"
VOYAGE_CSV_LINES = "voyage_csv_lines"
FLEET_SHIPS = "fleet_ships"
FLEET_ROUTES = "fleet_routes"
FLEET_MONTHS = "fleet_months"
LOAD_LEDGER = "load_ledger"
VOYAGE_LEGS = "voyage_legs"
SHIP_PARTICULARS = "ship_particulars"
INTENSITY_LINES = "intensity_lines"
AIS_POSITIONS = "ais_positions"

# Voyage record columns in stored order: file lineage first, then the ten voyage columns.
RECORD_COLUMNS: tuple[str, ...] = ("source_file", "line_no", "batch_id", "batch_date", *VOYAGE_COLUMNS)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_pattern(data_dir: str, name: str) -> str:
    """Path pattern that only matches table ``name``. A stream reads a pattern's match in full,
    whether it is one file or a folder of part files."""
    return f"{data_dir.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``; Parquet keeps its schema, so nothing is inferred."""
    return spark.read.parquet(table_path(data_dir, name))


def voyage_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, VOYAGE_RECORDS)


def voyage_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, VOYAGE_CSV_LINES)


def fleet_ships(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FLEET_SHIPS)


def fleet_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FLEET_ROUTES)


def fleet_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FLEET_MONTHS)


def load_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LOAD_LEDGER)


def require_columns(df: DataFrame, columns: tuple[str, ...] | list[str]) -> None:
    """Fail when a required column is absent; names match exactly, case included."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise KeyError(f"missing required columns: {', '.join(missing)}")
