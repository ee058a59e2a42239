"""Loads in which a file delivered again replaces its earlier facts, with ship totals kept up to date.

Every delivery writes new partitions and then one row that commits it. Rows of deliveries without
that row are never read, so a run that stops midway leaves nothing behind that counts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voyagemart.config import VOYAGE_COLUMNS
from voyagemart.functions.kpi import nan_to_null
from voyagemart.operators.ordering import broadcast_if_small
from voyagemart.plans.warehouse import Warehouse
from voyagemart.session import materialise_counted

SUMMED = ("distance", "fuel_consumption", "CO2_emissions")
_SUMS = "voyages bigint, distance double, fuel_consumption double, CO2_emissions double"
_FACTS = ", ".join(f"{c} {'double' if c in (*SUMMED, 'engine_efficiency') else 'string'}" for c in VOYAGE_COLUMNS)
_TABLES = {
    "delivery": "name string, number bigint, delivery string",
    "delivered_fact": f"source_file string, line_no bigint, {_FACTS}, delivery string",
    "file_ship_total": f"source_file string, ship_id string, {_SUMS}, delivery string",
    "ship_total": f"ship_id string, {_SUMS}, delivery string",
}


class CorrectedLoads:
    """Facts by file, subtotals by file and ship, and totals by ship.

    A correction replaces the subtotals of its files. Totals of the ships in them are added up from
    subtotals, so nothing is subtracted and no fact of another file is read.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        for table, schema in _TABLES.items():
            parts = () if table == "delivery" else ("delivery",)
            warehouse.create_if_absent(table, warehouse.spark.createDataFrame([], schema).schema, parts)

    def _committed(self, table: str) -> DataFrame:
        # One row per delivery, each of which may hold any number of files.
        return self.warehouse.read(table).join(self.warehouse.read("delivery").select("delivery", "number"), "delivery")

    def _current(self, table: str) -> DataFrame:
        """Rows of each file's latest delivery."""
        latest = self._committed("file_ship_total").groupBy("source_file").agg(F.max("number").alias("number"))
        latest = broadcast_if_small(*materialise_counted(latest))
        return self._committed(table).join(latest, ["source_file", "number"]).drop("number", "delivery")

    def facts(self) -> DataFrame:
        return self._current("delivered_fact")

    def totals(self) -> DataFrame:
        """One row per ship with facts: voyages and sums of its measures. Ships without an id are one."""
        values = ["voyages", *SUMMED]
        latest = self._committed("ship_total").groupBy("ship_id").agg(F.max_by(F.struct(*values), "number").alias("last"))
        return latest.select("ship_id", "last.*").where("voyages > 0")

    def deliver(self, name: str, rows: DataFrame) -> None:
        """Store the files in ``rows`` in place of their earlier facts.

        A file must come whole, each line once. A ``name`` that was delivered before is skipped, so a
        run can be repeated after a stop.
        """
        wh = self.warehouse
        done = wh.read("delivery")
        if not done.where(F.col("name") == name).isEmpty():
            return
        delivery = f"d-{uuid.uuid4().hex}"

        def store(table: str, df: DataFrame) -> DataFrame:
            wh.append(table, df, {"delivery": delivery})
            return wh.read(table).where(F.col("delivery") == delivery).drop("delivery")

        facts = store("delivered_fact", rows.select("source_file", "line_no", *VOYAGE_COLUMNS))
        sums = [F.sum(nan_to_null(c)).alias(c) for c in SUMMED]
        new = store("file_ship_total", facts.groupBy("source_file", "ship_id").agg(F.count("*").alias("voyages"), *sums))

        files = broadcast_if_small(*materialise_counted(new.select("source_file").distinct()))
        old = self._current("file_ship_total").join(files.withColumn("again", F.lit(True)), "source_file", "left")
        # Replaced subtotals add nothing, but their ships get a new total.
        kept = [F.when(F.col("again").isNull(), F.col(c)).alias(c) for c in ("voyages", *SUMMED)]
        parts = old.select("ship_id", "again", *kept).unionByName(new.drop("source_file").withColumn("again", F.lit(True)))
        sums = [F.coalesce(F.sum("voyages"), F.lit(0)).alias("voyages"), *(F.sum(c).alias(c) for c in SUMMED)]
        totals = parts.groupBy("ship_id").agg(F.max("again").alias("again"), *sums).where("again").drop("again")
        store("ship_total", totals)

        number = (done.agg(F.max("number")).first()[0] or 0) + 1
        wh.append("delivery", wh.spark.createDataFrame([(name, number, delivery)], _TABLES["delivery"]).coalesce(1))
