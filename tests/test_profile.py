"""Profiles of a small table whose values are counted by hand."""

from __future__ import annotations

from voyagemart.operators import profile


def test_schema_info(spark):
    rows = [("S1", 1.5, 10), (None, float("nan"), 11), ("", None, None), ("NaN", float("inf"), 13)]
    table = spark.createDataFrame(rows, "ship_id string, distance double, `line no` bigint")
    assert [tuple(r) for r in profile.schema_info(table).orderBy("position").collect()] == [
        (1, "ship_id", "string", 3, 4),
        (2, "distance", "double", 2, 4),
        (3, "line no", "bigint", 3, 4),
    ]
    assert [tuple(r)[3:] for r in profile.schema_info(table.limit(0)).collect()] == [(0, 0)] * 3


def test_summary_of_few_values(spark):
    table = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (9.0,), (None,), (float("nan"),)], "distance double")
    found = profile.describe(table, ["distance"]).first().asDict()
    assert [x for x in found.values() if isinstance(x, (int, float))] == [4, 4.0, found["sd"], 1.0, 1.75, 3.0, 5.25, 9.0]
    assert abs(found["sd"] - (38 / 3) ** 0.5) < 1e-12
