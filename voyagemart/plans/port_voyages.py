"""The whole job from raw position reports to voyages: quarantine, ports, voyages between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voyagemart.functions.kpi import nan_to_null
from voyagemart.operators.legs import judged_positions
from voyagemart.operators.ports import find_ports, port_table, voyages_between_ports
from voyagemart.plans.warehouse import Warehouse
from voyagemart.session import reliable_checkpoint

QUARANTINE, PORTS, VOYAGES = "position_quarantine", "port", "port_voyage"
#: Reported when a ship's speed is not available.
NO_SPEED = 102.3
#: Ships below this speed, in knots, lie still.
STILL_BELOW = 0.5


def record_port_voyages(reports: DataFrame, ships: DataFrame, warehouse: Warehouse, miles: float = 2.0) -> DataFrame:
    """Store rejected reports with their reason, the ports found, and the voyages, which are returned.

    Every run replaces the three tables, so one that stopped is simply repeated.
    """
    unknown = F.coalesce(nan_to_null("speed_knots"), F.lit(NO_SPEED)) == NO_SPEED
    judged = judged_positions(reports.dropDuplicates(["report_id"]), ships)
    judged = reliable_checkpoint(judged.withColumn("reason", F.coalesce("reason", F.when(unknown, "no speed"))))
    warehouse.overwrite(QUARANTINE, judged.where("reason IS NOT NULL"))
    usable = judged.where("reason IS NULL").drop("reason")
    slow = F.col("speed_knots") < STILL_BELOW
    in_port = reliable_checkpoint(find_ports(usable.where(slow), miles))
    warehouse.overwrite(PORTS, port_table(in_port))
    under_way = usable.where(~slow).withColumn("port", F.lit(None).cast("bigint"))
    warehouse.overwrite(VOYAGES, voyages_between_ports(in_port.unionByName(under_way)))
    return warehouse.read(VOYAGES)
