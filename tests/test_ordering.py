"""Exact quantiles and running positions against brute force, on skewed and tied inputs."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from voyagemart.operators.ordering import RunningOffsets, exact_quantiles, keep_first, number_by_first_appearance, one_per_line


def _brute(values, p):
    v = sorted(values)
    h = p * (len(v) - 1)
    lo, hi = int(np.floor(h)), int(np.ceil(h))
    if lo == hi:
        return v[lo]
    return v[lo] + (v[hi] - v[lo]) * (h - lo)


def test_exact_quantiles_match_brute_force_on_hot_group(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(6000):
        g = "hot" if i % 3 else rnd.choice(["a", "b", None])
        v = float(rnd.choice([1, 2, 2, 2, 3, 5, 8])) if g == "hot" else rnd.uniform(-5, 5)
        rows.append((i, g, v))
    rows.append((10_000, "single", 4.25))
    df = spark.createDataFrame(rows, "id long, g string, v double")
    q = exact_quantiles(df, "v", [0.25, 0.5, 0.9], ["g"])
    got = {r["g"]: r for r in q.collect()}
    groups = {}
    for _, g, v in rows:
        groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, vals in groups.items():
        assert got[g]["n"] == len(vals)
        for name, p in zip(("q0", "q1", "q2"), (0.25, 0.5, 0.9)):
            assert got[g][name] == pytest.approx(_brute(vals, p), rel=1e-12, abs=1e-12), (g, p)


def test_exact_quantiles_with_infinities(spark):
    inf = float("inf")
    df = spark.createDataFrame([(1, 1.0), (2, inf), (3, inf), (4, 2.0)], "id long, v double")
    r = exact_quantiles(df, "v", [0.0, 0.25, 0.5, 1.0]).first()
    # sorted: 1, 2, inf, inf; 0.25 -> h=0.75 between 1 and 2; 0.5 -> h=1.5 between 2 and inf.
    assert (r["q0"], r["q1"], r["q2"], r["q3"]) == (1.0, 1.75, inf, inf)


def test_running_offsets_both_paths_agree(spark):
    rnd = random.Random(3)
    rows = [(f"f{rnd.randint(0, 300):04d}", rnd.randint(1, 9)) for _ in range(2000)]
    df = spark.createDataFrame(rows, "k string, w long").groupBy("k").agg(F.sum("w").alias("w"))
    distributed = {r["k"]: r["_start"] for r in RunningOffsets(df, ["k"], weight="w", buckets=5).rows.collect()}
    single = {r["k"]: r["_start"] for r in RunningOffsets(df, ["k"], weight="w", small_rows=10).rows.collect()}
    expected, acc = {}, 0
    for k, w in sorted((r["k"], r["w"]) for r in df.collect()):
        expected[k] = acc
        acc += w
    assert distributed == expected == single


def test_keep_first_and_numbering_with_null_keys(spark):
    df = spark.createDataFrame(
        [("b", 1, None, "x"), ("a", 5, None, "y"), ("a", 2, "k", "z"), ("a", 9, "k", "w")],
        "source_file string, line_no long, key string, val string",
    )
    first = {r["key"]: r["val"] for r in keep_first(df, ["key"], ["val"]).collect()}
    assert first == {None: "y", "k": "z"}
    ids = {r["key"]: r["id"] for r in number_by_first_appearance(df, "key", "id", start=10).collect()}
    assert ids == {"k": 10, None: 11}


def test_exact_quantiles_of_no_values(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "id long, v double")
    rows = exact_quantiles(df, "v", [0.5]).collect()
    assert [(r["n"], r["q0"]) for r in rows] == [(0, None)]
    grouped = spark.createDataFrame([("a", None)], "g string, v double")
    assert exact_quantiles(grouped, "v", [0.5], ["g"]).count() == 0


def test_copies_are_dropped_and_other_files_are_not_shuffled(spark):
    rows = [("a", 1, 1.0), ("a", 65, 1.0), ("b", 70, 2.0), ("b", 70, 2.0), ("b", 134, 2.0), ("c", None, None), ("c", None, None), (None, 3, 4.0), (None, 3, 4.0)]
    lines = spark.createDataFrame(rows, "source_file string, line_no long, distance double")
    assert sorted(map(str, one_per_line(lines).collect())) == sorted(map(str, lines.distinct().collect()))
    single = one_per_line(lines.where("source_file = 'a'"), ["distance"])
    assert single.count() == 2 and "Exchange" not in single._jdf.queryExecution().executedPlan().toString()
