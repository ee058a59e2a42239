"""The whole load from delivered lines to the star: parse, quarantine, new dimension members, facts.

Each run stores its facts and rejected files under a load id of its own, and lists the files it has
finished last. Only listed loads count, so a run that stopped midway adds nothing and the next one
takes its files again. Storage grows by a folder for each run, however many files it delivers.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voyagemart.config import TABLE_LAYOUTS, ColumnSpec
from voyagemart.operators.star import attach_month_id, with_kpis
from voyagemart.plans.incremental import new_months, new_routes, new_ships
from voyagemart.plans.warehouse import Warehouse, layout_schema
from voyagemart.session import reliable_checkpoint
from voyagemart.sources.landing import QUARANTINE_SCHEMA, accepted_rows, parse_lines, rejected_files

FACTS, QUARANTINE, FILES = "landing_fact", "landing_quarantine", "landing_file"
LOAD_ID = ColumnSpec("load_id", "string")
FACT_LAYOUT = (
    ColumnSpec("file_name", "string"),
    ColumnSpec("line_no", "bigint"),
    ColumnSpec("batch_id", "bigint"),
    *(c for c in TABLE_LAYOUTS["fuel_fact"] if c.name not in ("id", "created_at")),
)


FILE_LAYOUT = (ColumnSpec("file_name", "string"), LOAD_ID)


def _finished(warehouse: Warehouse, table: str) -> DataFrame:
    """Rows of the table that finished loads have stored."""
    loads = warehouse.read(FILES).select("load_id").distinct()
    return warehouse.read(table).join(loads, "load_id", "left_semi").drop("load_id")


def landing_facts(warehouse: Warehouse) -> DataFrame:
    """All facts loaded so far, one for each data line of an accepted file."""
    return _finished(warehouse, FACTS).select(*(c.name for c in FACT_LAYOUT))


def quarantined_files(warehouse: Warehouse) -> DataFrame:
    """The files rejected so far, with their reasons."""
    return _finished(warehouse, QUARANTINE)


def load_landing_lines(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Load the files among ``lines`` that the warehouse lacks; returns all its landing facts.

    A month stored under several ids counts as the smallest of them. Rejected files go to
    quarantine and add nothing to the star.
    """
    for table in ("ship_dimension", "route_dimension", "month_dimension"):
        warehouse.create_if_absent(table, layout_schema(TABLE_LAYOUTS[table]))
    warehouse.create_if_absent(FACTS, layout_schema((*FACT_LAYOUT, LOAD_ID)), partition_by=("load_id",))
    warehouse.create_if_absent(QUARANTINE, StructType.fromDDL(f"{QUARANTINE_SCHEMA}, load_id string"), partition_by=("load_id",))
    warehouse.create_if_absent(FILES, layout_schema(FILE_LAYOUT))
    load_id = uuid.uuid4().hex
    new = lines.join(warehouse.read(FILES), "file_name", "left_anti")
    files = reliable_checkpoint(new.select("file_name").distinct())
    if files.isEmpty():
        return landing_facts(warehouse)
    parsed = parse_lines(new)
    warehouse.append(QUARANTINE, rejected_files(parsed), {"load_id": load_id})

    rows = reliable_checkpoint(accepted_rows(parsed, keep=("batch_id",)))
    in_order = rows.withColumnRenamed("file_name", "source_file")
    warehouse.append("ship_dimension", new_ships(in_order, warehouse.read("ship_dimension")))
    warehouse.append("route_dimension", new_routes(in_order, warehouse.read("route_dimension")))
    warehouse.append("month_dimension", new_months(in_order, warehouse.read("month_dimension")))

    months = warehouse.read("month_dimension").groupBy("month").agg(F.min("month_id").alias("month_id"))
    facts = attach_month_id(with_kpis(rows), months)
    warehouse.append(FACTS, facts.hint("rebalance"), {"load_id": load_id})
    # One output file, so that all files of the load are finished at once.
    warehouse.append(FILES, files.withColumn("load_id", F.lit(load_id)).coalesce(1))
    return landing_facts(warehouse)
