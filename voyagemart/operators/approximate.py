"""Approximate fleet views: sketch-based distinct ship counts and KPI percentiles.

Both use mergeable sketches (HyperLogLog++ and the Greenwald-Khanna summary behind
``percentile_approx``) that combine partially on every task, so their cost is one pass with a
small shuffle no matter how hot a route or ship type is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voyagemart.functions.kpi import is_finite
from voyagemart.operators.ordering import one_per_line
from voyagemart.operators.star import with_kpis


def approx_distinct_ships_per_route(voyages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null ships per non-null route (relative standard deviation ``rsd``)."""
    v = voyages.where(F.col("route_id").isNotNull())
    return v.groupBy("route_id").agg(F.approx_count_distinct("ship_id", rsd).cast("long").alias("ships_estimate"))


def approx_kpi_percentiles(voyages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate p50, p90, p99 of finite fuel per nautical mile per ship type;
    each percentile's rank error is at most n / ``accuracy``."""
    k = with_kpis(one_per_line(voyages, ["ship_type", "distance", "fuel_consumption", "CO2_emissions"]))
    k = k.where(F.col("ship_type").isNotNull() & is_finite("fuel_per_nm"))
    out = k.groupBy("ship_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("fuel_per_nm", [0.5, 0.9, 0.99], accuracy).alias("_p"),
    )
    return out.select("ship_type", "n", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"), F.col("_p")[2].alias("p99"))
