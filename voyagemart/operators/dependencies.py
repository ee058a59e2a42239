"""Which columns determine others, as a star schema assumes of its keys, and the rows that break this."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voyagemart.operators.ordering import bounded_broadcast

#: From those that usually have many values to those with few.
COLUMNS = ("batch_id", "source_file", "batch_date", "ship_id", "route_id", "weather_conditions", "ship_type", "month", "fuel_type")
#: Candidates are first tried on all rows of one in so many values of a determinant column.
PARTS = 4
Dependency = tuple[tuple[str, ...], str]


def _exceptions(rows: DataFrame, candidates: list[Dependency]) -> dict[Dependency, int]:
    """For each candidate the fewest rows to leave out, so that its columns determine the other one.

    Rows are counted once per set of columns, whichever of them is the dependent; only counts are
    shuffled after that. The driver gets one number per candidate.
    """
    if not candidates:
        return {}
    unused = [sum(1 << k for k, c in enumerate(reversed(COLUMNS)) if c not in (*left, right)) for left, right in candidates]
    sets = sorted({tuple(sorted((*left, right))) for left, right in candidates})
    counts = rows.groupingSets([[F.col(c) for c in s] for s in sets], *COLUMNS).agg(F.grouping_id().alias("unused"), F.count("*").alias("n"))
    asked = rows.sparkSession.createDataFrame(
        [(k, u, right) for k, (u, (_, right)) in enumerate(zip(unused, candidates, strict=True))], "candidate int, unused bigint, dependent string"
    )
    left = [F.when(F.col("dependent") != c, F.col(c)).alias(c) for c in COLUMNS]
    most = counts.join(F.broadcast(asked), "unused").groupBy("candidate", *left).agg((F.sum("n") - F.max("n")).alias("n"))
    return {candidates[r["candidate"]]: r["n"] for r in most.groupBy("candidate").agg(F.sum("n").alias("n")).collect()}


def _within(rows: DataFrame, most: float, candidates: list[Dependency]) -> dict[Dependency, int]:
    """Exceptions over all rows of the candidates that have at most ``most``.

    All rows never have fewer exceptions than a part of them. A candidate with too many in a part is
    thus known to fail, and its many combinations of values need not be counted in the other rows.
    """
    still = []
    for column in COLUMNS:
        led = [d for d in candidates if d[0][0] == column]
        found = _exceptions(rows.where(F.pmod(F.xxhash64(column), F.lit(PARTS)) == 0), led)
        still += [d for d in led if found.get(d, 0) <= most]
    return {d: n for d, n in _exceptions(rows, still).items() if n <= most}


def column_dependencies(rows: DataFrame, max_share: float = 0.05) -> DataFrame:
    """Columns, or sets of two, that determine another column in all but ``max_share`` of the rows:
    determinant, dependent, exceptions and share.

    A set is left out if one of its columns suffices. Nulls are equal. ``rows`` is read several times,
    so store it first if it is costly.
    """
    total = rows.count()
    single = _within(rows, max_share * total, [((a,), b) for a in COLUMNS for b in COLUMNS if a != b])
    # Columns that determine each other without exception are alike in every set, so one stands for all.
    alike = {a: [b for b in COLUMNS if a == b or single.get(((a,), b)) == single.get(((b,), a)) == 0] for a in COLUMNS}
    first = [a for a in COLUMNS if alike[a][0] == a]
    open_pairs = [((a, b), c) for a, b in combinations(first, 2) for c in first if c not in (a, b) and ((a,), c) not in single and ((b,), c) not in single]
    pairs = {((x, y), z): n for ((a, b), c), n in _within(rows, max_share * total, open_pairs).items() for x in alike[a] for y in alike[b] for z in alike[c]}
    found = [(",".join(sorted(left)), right, n, n / total) for (left, right), n in {**single, **pairs}.items()]
    return rows.sparkSession.createDataFrame(found, "determinant string, dependent string, exceptions bigint, share double")


def dependency_violations(rows: DataFrame, dependencies: DataFrame) -> DataFrame:
    """The rows to leave out for each dependency: determinant, dependent, source_file, line_no, the
    value found and the usual one for its determinant (of equally frequent ones the smallest)."""
    each = []
    for d in dependencies.where("exceptions > 0").collect():  # at most a few hundred sets of columns
        left = d["determinant"].split(",")
        keys = [F.col(c).cast("string") for c in left] + [F.lit(None).cast("string")] * (2 - len(left))
        each.append(F.struct(F.lit(d["determinant"]).alias("determinant"), F.lit(d["dependent"]).alias("dependent"), keys[0].alias("key"), keys[1].alias("key2"), F.col(d["dependent"]).cast("string").alias("value")))
    if not each:
        return rows.sparkSession.createDataFrame([], "determinant string, dependent string, source_file string, line_no bigint, value string, usual string")
    cells = rows.select("source_file", "line_no", F.inline(F.array(*each)))
    group = ["determinant", "dependent", "key", "key2"]
    counts = cells.groupBy(*group, "value").agg(F.count("*").alias("n"))
    usual = counts.groupBy(*group).agg(F.min(F.struct((-F.col("n")).alias("n"), "value"))["value"].alias("usual"))

    def matched(a: DataFrame, b: DataFrame, on: list[str]) -> DataFrame:
        same = F.lit(True)
        for c in on:
            same = same & F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
        return a.alias("a").join(b.alias("b"), same)

    odd = matched(counts, usual, group).where("NOT a.value <=> b.usual").select("a.*", "b.usual")
    return matched(cells, bounded_broadcast(odd), [*group, "value"]).select("a.determinant", "a.dependent", "a.source_file", "a.line_no", "a.value", "b.usual")
