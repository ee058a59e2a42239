"""Order-dependent building blocks: copies, first rows per key, numbering by first appearance,
exact running positions, and size-checked broadcasts.

File order is ``(source_file, line_no)``. Rows sharing both are copies of a re-delivered file and
are identical, so "first" is well defined up to copies. None of these operators sorts the whole
table in one task: keys are reduced with partial aggregation before they shuffle, and global
positions come from a range-partitioned two-level running sum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voyagemart.session import materialise_counted, reliable_checkpoint
from voyagemart.config import BROADCAST_ROW_LIMIT

FILE_ORDER: tuple[str, str] = ("source_file", "line_no")


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with NULL matching NULL, keeping the left key columns once.

    The right keys are renamed first, so both sides may derive from the same DataFrame.
    """
    if not keys:
        raise ValueError("a join needs at least one key")
    renamed = right.withColumnsRenamed({k: f"_rk_{i}" for i, k in enumerate(keys)})
    cond = None
    for i, k in enumerate(keys):
        c = left[k].eqNullSafe(renamed[f"_rk_{i}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"_rk_{i}" for i in range(len(keys))])


def files_with_copies(df: DataFrame) -> tuple[DataFrame, int]:
    """Source files with a line present more than once, and how many there are.

    Each 64 neighbouring lines of a file are marked in the bits of one number, so only a small part
    of the lines' number is shuffled.
    """
    block, marked = F.shiftright("line_no", 6).alias("_block"), F.expr("bit_count(bit_or(shiftleft(1L, cast(line_no & 63 AS int))))")
    blocks = df.groupBy("source_file", block).agg(F.count("*").alias("_rows"), marked.alias("_lines"))
    return materialise_counted(blocks.where(F.col("_rows") > F.coalesce("_lines", F.lit(0))).select("source_file").distinct())


def one_per_line(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Keep one row per ``(source_file, line_no)``, dropping copies of re-delivered files.

    Copies are identical rows, so this is a hash-based ``distinct`` over the file position and
    ``columns`` (all columns when not named). Only the rows of files that have copies go through
    it; all others are neither shuffled nor kept in memory.
    """
    rows = df if columns is None else df.select(*FILE_ORDER, *[c for c in columns if c not in FILE_ORDER])
    files, n_files = files_with_copies(df)
    if not n_files:
        return rows
    files = broadcast_if_small(files, n_files)
    single, copied = (join_on_keys(rows, files, ["source_file"], how) for how in ("left_anti", "left_semi"))
    return single.unionByName(copied.distinct())


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Materialise a derived lookup once and mark it for broadcast only when its row count is
    within ``max_rows``; a larger one is left to a shuffle join (with adaptive skew splits)."""
    materialised, rows = materialise_counted(df)
    return broadcast_if_small(materialised, rows, max_rows)


def broadcast_if_small(df: DataFrame, rows: int, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when its known row count is within ``max_rows``."""
    return F.broadcast(df) if rows <= max_rows else df


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    order: Sequence[str] = FILE_ORDER,
) -> DataFrame:
    """One row per key (NULL is one key) with ``values`` taken from the key's first row in ``order``.

    A minimum over ``struct(order..., values...)`` aggregates partially on every task before the
    shuffle, so a key holding a large share of all rows reaches the final step as one row per task.
    """
    first = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in values])).alias("_first")
    out = df.groupBy(*keys).agg(first)
    return out.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in values])


def number_by_first_appearance(
    df: DataFrame,
    key: str,
    id_col: str,
    start: Column | int = 1,
    order: Sequence[str] = FILE_ORDER,
) -> DataFrame:
    """Number the distinct values of ``key`` (NULL is one value) ``start, start+1, ...`` by the
    position of their first row in ``order``.

    The table is first reduced to one row per distinct value; only that small result is numbered.
    """
    first = df.groupBy(key).agg(F.min(F.struct(*[F.col(c) for c in order])).alias("_first"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    w = Window.orderBy(F.col("_first"))
    return first.select(key, (F.row_number().over(w) - 1 + start_col).cast("int").alias(id_col))


# Up to this many rows, a running sum is computed in one task rather than by range partitioning.
SINGLE_TASK_ROWS = 200_000


class RunningOffsets:
    """Exclusive running sums of a weight within groups, in a total order, exact at any scale.

    Rows are range-partitioned on ``(groups..., order...)`` so that bucket ``b`` holds only keys
    below those of bucket ``b + 1``. Each bucket sums locally; the per-bucket totals, at most
    ``buckets + groups`` rows, are summed in bucket order and joined back. No group, however large,
    is ever gathered into one task. The bucket of every row is fixed by a reliable checkpoint,
    because range boundaries come from sampling and the partitioned rows are used twice.
    """

    def __init__(
        self,
        df: DataFrame,
        order: Sequence[Column | str],
        groups: Sequence[str] = (),
        weight: str | None = None,
        buckets: int | None = None,
        small_rows: int | None = None,
    ) -> None:
        spark = df.sparkSession
        n_buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
        w = F.lit(1).cast("long") if weight is None else F.col(weight).cast("long")
        self.groups = tuple(groups)
        if small_rows is not None and small_rows <= SINGLE_TASK_ROWS:
            self._single_task(df.withColumn("_w", w), order_cols, groups)
            return
        ranged = reliable_checkpoint(
            df.withColumn("_w", w)
            .repartitionByRange(n_buckets, *[F.col(g) for g in groups], *order_cols)
            .withColumn("_bucket", F.spark_partition_id())
        )
        local_w = (
            Window.partitionBy("_bucket", *groups)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        local = ranged.withColumn("_local", F.coalesce(F.sum("_w").over(local_w), F.lit(0)))
        totals = ranged.groupBy("_bucket", *groups).agg(F.sum("_w").alias("_bucket_total"))
        before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
        offsets = bounded_broadcast(
            totals.withColumn("_offset", F.coalesce(F.sum("_bucket_total").over(before), F.lit(0)))
        )
        self.group_totals = offsets.groupBy(*groups).agg(F.sum("_bucket_total").alias("n"))
        joined = join_on_keys(local, offsets.drop("_bucket_total"), ["_bucket", *groups])
        self.rows = joined.withColumn("_start", F.col("_offset") + F.col("_local")).drop(
            "_local", "_bucket", "_offset"
        )

    def _single_task(self, df: DataFrame, order_cols: list[Column], groups: Sequence[str]) -> None:
        """Running sums by one window per group, for an input whose row count was checked to be
        small (at most ``SINGLE_TASK_ROWS`` rows in all)."""
        before = Window.partitionBy(*groups).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
        self.rows = df.withColumn("_start", F.coalesce(F.sum("_w").over(before), F.lit(0))).drop("_w")
        self.group_totals = df.groupBy(*groups).agg(F.sum("_w").alias("n"))


#: Rank error of the sketch that brackets each quantile is n / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def _interpolated(lo_value: Column, hi_value: Column, h: Column) -> Column:
    """The value at fractional position ``h`` from its neighbours; NaN from infinities is NULL."""
    whole = F.floor(h) == F.ceil(h)
    q = F.when(whole | hi_value.isNull(), lo_value).otherwise(lo_value + (hi_value - lo_value) * (h - F.floor(h)))
    return F.nanvl(q, F.lit(None).cast("double"))


def exact_quantiles(
    df: DataFrame,
    value: str,
    fractions: Sequence[float],
    groups: Sequence[str] = (),
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Exact quantiles of ``value`` per group, with linear interpolation.

    For fraction p over the n sorted non-null values, position h = p(n-1) counted from 0; the
    result is the value at h when h is whole, else ``v[lo] + (v[hi] - v[lo]) * (h - lo)``. NaN
    results are NULL. Output: groups, ``n`` and one column per fraction (``names``, default
    ``q0``, ``q1``, ...).

    A sketch gives two cut points around each quantile. They divide the values into intervals,
    whose exact counts tell which interval holds each wanted position. Only the values of these
    few narrow intervals are ranked, each distinct value once. The sketch decides how much is
    ranked, never the result.
    """
    names = list(names or [f"q{i}" for i in range(len(fractions))])
    keys = list(groups) or ["_all"]
    vals = df.where(F.col(value).isNotNull()).select(*groups, F.col(value).cast("double").alias("_v"))
    vals = reliable_checkpoint(vals if groups else vals.withColumn("_all", F.lit(0)))

    margin = 2 / SKETCH_ACCURACY
    cuts = [min(1.0, max(0.0, p + side)) for p in fractions for side in (-margin, margin)]
    sketch = F.percentile_approx("_v", cuts, SKETCH_ACCURACY).alias("_cuts")
    sizes = vals.groupBy(*groups).agg(F.count(F.lit(1)).alias("n"), sketch)
    sizes, n_groups = materialise_counted(sizes if groups else sizes.withColumn("_all", F.lit(0)))

    interval = sum(((F.col("_v") > F.col("_cuts")[i]).cast("int") for i in range(len(cuts))), F.lit(0))
    placed = join_on_keys(vals, broadcast_if_small(sizes.drop("n"), n_groups), keys).select(*keys, interval.alias("_interval"), "_v")
    before = Window.partitionBy(*keys).orderBy("_interval").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy(*keys, "_interval").agg(F.count(F.lit(1)).alias("_rows"))
    counts = counts.withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0)))

    positions = [F.struct(F.lit(i).alias("i"), (F.lit(float(p)) * (F.col("n") - 1)).alias("h")) for i, p in enumerate(fractions)]
    wanted = sizes.where("n > 0").select(*keys, F.explode(F.array(*positions)).alias("_t")).select(*keys, "_t.i", "_t.h")
    wanted = wanted.withColumn("_pos", F.explode(F.array_distinct(F.array(F.floor("h"), F.ceil("h")))))
    within = (F.col("_pos") >= F.col("_before")) & (F.col("_pos") < F.col("_before") + F.col("_rows"))
    wanted, n_wanted = materialise_counted(join_on_keys(wanted, counts, keys).where(within).drop("_rows"))

    held = broadcast_if_small(wanted.select(*keys, "_interval").distinct(), n_wanted)
    inside = join_on_keys(placed, held, [*keys, "_interval"], "left_semi").groupBy(*keys, "_interval", "_v").agg(F.count(F.lit(1)).alias("_same"))
    up_to = Window.partitionBy(*keys, "_interval").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = inside.withColumn("_end", F.sum("_same").over(up_to))
    picked = join_on_keys(ranked, broadcast_if_small(wanted, n_wanted), [*keys, "_interval"])
    offset = F.col("_pos") - F.col("_before")
    picked = picked.where((offset < F.col("_end")) & (offset >= F.col("_end") - F.col("_same")))

    ends = []
    for i in range(len(fractions)):
        own = F.col("i") == i
        low = F.col("_pos") == F.floor("h")
        ends += [F.max(F.when(own & low, F.col("_v"))).alias(f"_lo{i}"), F.max(F.when(own & ~low, F.col("_v"))).alias(f"_hi{i}")]
    found = join_on_keys(sizes.drop("_cuts"), picked.groupBy(*keys).agg(*ends), keys, "left")
    out = [_interpolated(F.col(f"_lo{i}"), F.col(f"_hi{i}"), F.lit(float(p)) * (F.col("n") - 1)).alias(name) for i, (p, name) in enumerate(zip(fractions, names, strict=True))]
    return found.select(*groups, "n", *out)
