"""Column dependencies and shared route sequences, compared with brute force."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from voyagemart.operators import dependencies
from voyagemart.operators.route_sequences import shared_route_sequences
from voyagemart.sources import tables


def _fewest_exceptions(rows, left, right):
    seen = defaultdict(Counter)
    for r in rows:
        seen[tuple(r[c] for c in left)][r[right]] += 1
    return len(rows) - sum(max(values.values()) for values in seen.values())


def test_dependencies_by_brute_force(spark, sf001):
    lines = tables.voyage_records(spark, sf001).select("line_no", *dependencies.COLUMNS).distinct().where("line_no % 5 = 2")
    # Made up for the test: route and fuel type together determine this column.
    lines = lines.withColumn("weather_conditions", F.pmod(F.hash("route_id", "fuel_type"), F.lit(7)).cast("string")).cache()
    rows = [r.asDict() for r in lines.collect()]
    want = {}
    for size in (1, 2):
        for left in combinations(sorted(dependencies.COLUMNS), size):
            for right in set(dependencies.COLUMNS) - set(left):
                if size == 1 or not any((c, right) in want for c in left):
                    n = _fewest_exceptions(rows, left, right)
                    if n <= 0.05 * len(rows):
                        want[",".join(left), right] = n
    found = dependencies.column_dependencies(lines)
    assert {(r["determinant"], r["dependent"]): r["exceptions"] for r in found.collect()} == want
    assert ("ship_id", "ship_type") in want and any("," in left for left, _ in want)
    broken = dependencies.dependency_violations(lines, found)
    assert broken.where("value <=> usual").isEmpty()
    counts = {(r["determinant"], r["dependent"]): r["count"] for r in broken.groupBy("determinant", "dependent").count().collect()}
    assert counts == {k: n for k, n in want.items() if n}


def test_no_rows_have_no_dependencies(spark, sf001):
    none = tables.voyage_records(spark, sf001).limit(0)
    found = dependencies.column_dependencies(none)
    assert found.isEmpty() and dependencies.dependency_violations(none, found).isEmpty()


def _sequences(rows):
    """All shared sequences by listing every part of every ship's series of routes."""
    tracks = defaultdict(list)
    for ship, at, leg, route in rows:
        if ship is not None and at is not None:
            tracks[ship].append((at, leg, route))
    ships = defaultdict(set)
    for ship, track in tracks.items():
        routes = [r for _, _, r in sorted(track, key=lambda x: x[:2])]
        for i in range(len(routes)):
            for j in range(i + 2, len(routes) + 1):
                if routes[j - 1] is None or routes[i] is None or routes[i + 1] is None:
                    break
                ships[tuple(routes[i:j])].add(ship)
    shared = {s: len(x) for s, x in ships.items() if len(x) > 1}
    inner = {(part, n) for s, n in shared.items() if len(s) > 2 for part in (s[1:], s[:-1])}
    return {s: n for s, n in shared.items() if (s, n) not in inner}


def _legs(spark, rows):
    return spark.createDataFrame(rows, "ship_id string, departed_at timestamp, leg_id bigint, route_id string")


def _found(legs):
    rows = shared_route_sequences(legs).collect()
    assert len({tuple(r["routes"]) for r in rows}) == len(rows)
    return {tuple(r["routes"]): r["ships"] for r in rows}


def test_sequences_of_any_length(spark):
    at = dt.datetime(2025, 1, 1)
    tracks = {
        "A": "PQRSTUVWXYZPQRSTUVWXYPP",
        "B": "KPQRSTUVWXYZPQRSTUVWXYPP",
        "C": "PQR-STUVPPPP",
        "D": "PPPQ",
        "E": "P",
        None: "PQRS",
    }
    rows = [(ship, at + dt.timedelta(days=k // 2), k, None if r == "-" else r) for ship, track in tracks.items() for k, r in enumerate(track)]
    rows.append(("D", None, 99, "Q"))
    want = _sequences(rows)
    assert max(map(len, want)) == 23
    assert _found(_legs(spark, rows)) == want
    assert _found(_legs(spark, rows).limit(0)) == {}


def test_sequences_by_brute_force(spark, sf001):
    legs = tables.read_table(spark, sf001, tables.VOYAGE_LEGS).select("ship_id", "departed_at", "leg_id", "route_id")
    # Fewer routes make longer sequences.
    coarse = legs.withColumn("route_id", F.substring("route_id", 1, 8))
    for some in (legs, coarse):
        want = _sequences([tuple(r) for r in some.collect()])
        assert want and _found(some) == want


def test_failing_dependencies_are_not_counted_over_all_rows(spark, monkeypatch):
    same = [F.lit("x").alias(c) for c in dependencies.COLUMNS if c not in ("batch_id", "ship_id")]
    rows = spark.range(400).select((F.col("id") % 40).alias("batch_id"), F.col("id").alias("ship_id"), *same)
    tried, count = [], dependencies._exceptions
    monkeypatch.setattr(dependencies, "_exceptions", lambda part, candidates: tried.append(candidates) or count(part, candidates))
    holds, fails = (("ship_id",), "batch_id"), (("batch_id",), "ship_id")
    assert dependencies._within(rows, 5, [holds, fails]) == {holds: 0}
    assert tried[-1] == [holds]
