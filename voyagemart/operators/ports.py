"""Ports found where ships lie still, and the voyages between them."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voyagemart.operators.legs import EARTH_RADIUS_NM, miles_between
from voyagemart.session import materialise_counted, reliable_checkpoint

AXES = ("x", "y", "z")


def smallest_linked(links: DataFrame) -> DataFrame:
    """For links (a, b) between ids: every id in them with the smallest id that it is linked to,
    directly or through others, as columns node and least.

    Each pass takes the least id of the neighbours, then that id's own least one, so long chains
    need few passes.
    """
    both = links.select(F.inline(F.array(*(F.struct(F.col(p).alias("node"), F.col(q).alias("other")) for p, q in product("ab", repeat=2))))).distinct()
    both = reliable_checkpoint(both)
    total = F.sum(F.col("least").cast("decimal(38,0)"))
    least, _, now = materialise_counted(both.groupBy("node").agg(F.min("other").alias("least")), total=total)
    before = None
    while now != before:
        before = now
        near = both.join(least.withColumnRenamed("node", "other"), "other").groupBy("node").agg(F.min("least").alias("least"))
        near = reliable_checkpoint(near)
        jump = near.select(F.col("node").alias("least"), F.col("least").alias("next"))
        least, _, now = materialise_counted(near.join(jump, "least").select("node", F.col("next").alias("least")), total=total)
    return least


def _distance(p: Column, q: Column) -> Column:
    return miles_between(p["latitude"], p["longitude"], q["latitude"], q["longitude"])


def find_ports(still: DataFrame, miles: float = 2.0) -> DataFrame:
    """Reports of ships at rest (report_id, latitude, longitude), each with its ``port``: the smallest
    report_id among all reports linked to it by steps of at most ``miles``.

    Reports fall into cells so small that all in a cell are linked, however many they are. Close
    cells are linked by their outermost reports; only where these are too far apart, and nothing
    else links the cells, are the reports near the other cell compared.
    """
    reach = miles / EARTH_RADIUS_NM
    side = 0.999 * reach / 3**0.5
    lat, lon = F.radians("latitude"), F.radians("longitude")
    places = still.select("*", (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"))
    places = reliable_checkpoint(places.select("*", F.struct(*(F.floor(F.col(a) / side).alias(a) for a in AXES)).alias("cell")))

    place = F.struct("latitude", "longitude")
    directions = [d for d in product((-1, 0, 1), repeat=3) if any(d)]
    outermost = [F.max_by(place, sum(k * F.col(a) for k, a in zip(d, AXES, strict=True))) for d in directions]
    bounds = [f(a).alias(f"{name}_{a}") for a in AXES for name, f in (("min", F.min), ("max", F.max))]
    cells = reliable_checkpoint(places.groupBy("cell").agg(F.min("report_id").alias("node"), F.array_distinct(F.array(*outermost)).alias("ends"), *bounds))

    around = F.array(*(F.struct(*((F.col(f"cell.{a}") + k).alias(a) for k, a in zip(d, AXES, strict=True))) for d in product(range(-2, 3), repeat=3)))
    one, two = cells.withColumn("near", F.explode(around)).alias("one"), cells.alias("two")
    linked = F.exists(F.col("one.ends"), lambda p: F.exists(F.col("two.ends"), lambda q: _distance(p, q) <= miles))
    pairs = one.join(two, (F.col("one.near") == F.col("two.cell")) & (F.col("one.node") <= F.col("two.node")))
    pairs = reliable_checkpoint(pairs.select(F.col("one.node").alias("a"), F.col("two.node").alias("b"), linked.alias("linked")))
    links = pairs.where("linked").select("a", "b")
    ports = smallest_linked(links)

    group = lambda end: ports.select(F.col("node").alias(end), F.col("least").alias(f"port_{end}"))
    apart = pairs.where("NOT linked").join(group("a"), "a").join(group("b"), "b").where("port_a <> port_b").select("a", "b")

    def facing(end: str, other: str) -> DataFrame:
        """Places of one cell that are near enough to the bounds of the other."""
        inside = places.join(cells.select("cell", F.col("node").alias(end)), "cell").select(end, *AXES, "latitude", "longitude").distinct()
        box = cells.select(F.col("node").alias(other), *(f"{m}_{x}" for x in AXES for m in ("min", "max")))
        gap = sum(F.pow(F.greatest(F.col(f"min_{x}") - F.col(x), F.col(x) - F.col(f"max_{x}"), F.lit(0.0)), 2) for x in AXES)
        return apart.join(box, other).join(inside, end).where(gap <= (1.001 * reach) ** 2).select("a", "b", place.alias(f"place_{end}"))

    close = facing("a", "b").join(facing("b", "a"), ["a", "b"]).where(_distance(F.col("place_a"), F.col("place_b")) <= miles)
    ports = smallest_linked(links.unionByName(close.select("a", "b").distinct()))
    named = cells.join(ports, "node").select("cell", F.col("least").alias("port"))
    return places.join(named, "cell").select(*still.columns, "port")


def port_table(in_port: DataFrame) -> DataFrame:
    """One row per port: its middle, and how many reports of how many ships lie in it."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    x, y, z = F.avg(F.cos(lat) * F.cos(lon)), F.avg(F.cos(lat) * F.sin(lon)), F.avg(F.sin(lat))
    return in_port.groupBy("port").agg(
        F.degrees(F.atan2(z, F.sqrt(x * x + y * y))).alias("latitude"), F.degrees(F.atan2(y, x)).alias("longitude"), F.count("*").alias("reports"), F.countDistinct("ship_id").alias("ships")
    )


def voyages_between_ports(positions: DataFrame) -> DataFrame:
    """One row per two successive stays of a ship, from reports whose ``port`` is null under way.

    A stay is an unbroken run of reports in one port. The distance is that along all reports from
    the last one of a stay to the first one of the next.
    """
    # A ship sends a few reports a day, which bounds the rows of this window.
    track = Window.partitionBy("ship_id").orderBy("reported_at", "report_id")
    here = F.struct("reported_at", "latitude", "longitude", "port")
    rows = positions.select("ship_id", "report_id", "reported_at", here.alias("here"), F.lag(here).over(track).alias("last"))
    port, last_port = F.col("here.port"), F.col("last.port")
    rows = rows.withColumn("arrives", port.isNotNull() & ~port.eqNullSafe(last_port))
    stays = F.count_if("arrives").over(track.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # The report that ends a voyage begins a stay, but still belongs to the voyage.
    rows = rows.withColumn("voyage_no", stays - F.col("arrives").cast("int")).where((port.isNull() | F.col("arrives")) & (F.col("voyage_no") > 0))
    left = F.col("last.port").isNotNull()
    voyages = rows.groupBy("ship_id", "voyage_no").agg(
        F.max(F.when(left, F.col("last.port"))).alias("from_port"),
        F.max(F.when(F.col("arrives"), port)).alias("to_port"),
        F.max(F.when(left, F.col("last.reported_at"))).alias("departed_at"),
        F.max(F.when(F.col("arrives"), F.col("reported_at"))).alias("arrived_at"),
        F.sum(_distance(F.col("last"), F.col("here"))).alias("distance"),
    )
    return voyages.where("to_port IS NOT NULL")
