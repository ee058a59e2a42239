"""Sketch-based views against exact answers, within the stated error bounds."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from voyagemart.functions.kpi import is_finite
from voyagemart.operators import approximate, star
from voyagemart.operators.ordering import one_per_line


def test_distinct_ships_per_route_within_bounds(spark, sf001):
    v = spark.read.parquet(f"{sf001}/voyage_records.parquet")
    est = {r["route_id"]: r["ships_estimate"] for r in approximate.approx_distinct_ships_per_route(v).collect()}
    exact = {
        r["route_id"]: r["n"]
        for r in v.where(F.col("route_id").isNotNull()).groupBy("route_id").agg(F.countDistinct("ship_id").alias("n")).collect()
    }
    assert set(est) == set(exact)
    for route, n in exact.items():
        assert abs(est[route] - n) <= max(1, 0.05 * n), route


def test_kpi_percentiles_rank_within_one_percent(spark, sf001):
    v = spark.read.parquet(f"{sf001}/voyage_records.parquet")
    got = {r["ship_type"]: r for r in approximate.approx_kpi_percentiles(v).collect()}
    k = star.with_kpis(one_per_line(v)).where(F.col("ship_type").isNotNull() & is_finite("fuel_per_nm"))
    values = {}
    for r in k.select("ship_type", "fuel_per_nm").collect():
        values.setdefault(r[0], []).append(r[1])
    assert set(got) == set(values)
    for t, vals in values.items():
        s = np.sort(np.array(vals))
        n = len(s)
        assert got[t]["n"] == n
        for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            q = got[t][name]
            assert q in set(vals)
            lo, hi = np.searchsorted(s, q, "left"), np.searchsorted(s, q, "right")
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (t, name)
