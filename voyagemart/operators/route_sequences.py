"""Sequences of routes that several ships sail in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voyagemart.session import materialise_counted, reliable_checkpoint

#: Longest sequence compared in the first pass; each pass doubles it.
FIRST_LENGTH = 4


def _runs(legs: DataFrame) -> DataFrame:
    """Unbroken series of known routes: ship_id, run and routes. A ship sails one leg at a time, which
    bounds a series."""
    in_order = Window.partitionBy("ship_id").orderBy("departed_at", "leg_id")
    numbered = legs.where("ship_id IS NOT NULL AND departed_at IS NOT NULL").select(
        "ship_id", "route_id", F.row_number().over(in_order).alias("leg"), F.count_if(F.col("route_id").isNull()).over(in_order).alias("run")
    )
    routes = F.sort_array(F.collect_list(F.struct("leg", "route_id")))["route_id"]
    return numbered.where("route_id IS NOT NULL").groupBy("ship_id", "run").agg(routes.alias("routes")).where(F.size("routes") > 1)


def shared_route_sequences(legs: DataFrame, min_ships: int = 2) -> DataFrame:
    """Routes sailed on consecutive legs by at least ``min_ships`` ships, and the number of ships.

    Sequences may have any length. Those within a longer one that as many ships follow are left
    out. Each pass compares sequences up to twice as long, starting only where the longest ones of
    the pass before were shared.
    """
    runs = reliable_checkpoint(_runs(legs))
    starts = runs.select("ship_id", "run", F.explode(F.sequence(F.lit(1), F.size("routes") - 1)).alias("start"))
    shortest, longest, shared = 2, FIRST_LENGTH, None
    while True:
        lengths = F.sequence(F.lit(shortest), F.least(F.lit(longest), F.size("routes") - F.col("start") + 1))
        open_starts = starts.join(runs, ["ship_id", "run"]).where(F.size("routes") - F.col("start") + 1 >= shortest)
        pieces = open_starts.select("ship_id", "run", "start", F.explode(F.transform(lengths, lambda n: F.slice("routes", F.col("start"), n))).alias("routes"))
        ships = pieces.groupBy("routes", "ship_id").agg(F.lit(1).alias("one")).groupBy("routes").agg(F.count("*").alias("ships"))
        found = reliable_checkpoint(ships.where(F.col("ships") >= min_ships))
        shared = found if shared is None else shared.unionByName(found)
        full = pieces.where(F.size("routes") == longest).join(found.where(F.size("routes") == longest), "routes", "left_semi")
        starts, count = materialise_counted(full.select("ship_id", "run", "start"))
        if not count:
            break
        shortest, longest = longest + 1, 2 * longest
    # A longer sequence with as many ships has, one route longer, a sequence with as many ships.
    n = F.size("routes")
    parts = F.array(F.slice("routes", F.lit(1), n - 1), F.slice("routes", F.lit(2), n - 1))
    within = shared.where(n > 2).select(F.explode(parts).alias("routes"), "ships")
    return shared.join(within, ["routes", "ships"], "left_anti").select("routes", "ships")
