"""A model of the fuel that a voyage needs, voyages that used an abnormal amount, and ships whose use
changed for good.

Fuel grows with distance at a rate that depends on ship, fuel and weather, so the model is linear in
logarithms. It is fitted in one pass over all training rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import RFormula
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voyagemart.functions.kpi import is_finite, ratio
from voyagemart.operators.ordering import bounded_broadcast, join_on_keys, one_per_line
from voyagemart.session import reliable_checkpoint

CATEGORIES = ("ship_type", "fuel_type", "weather_conditions")
#: One voyage in this many is held out of the training, by a hash of its file position.
HELD_OUT_ONE_IN = 5
#: Median absolute deviations of a normal distribution in one standard deviation.
MADS_PER_DEVIATION = 1.4826
#: A ship's or route's own habit counts half as soon as it rests on this many voyages.
HALF_TRUSTED_VOYAGES = 5


def estimate_fuel(voyages: DataFrame) -> DataFrame:
    """One row per voyage line: fuel_consumption, expected_fuel and whether the line was held out.

    Lines without a finite distance above 0 have no estimate. Names that differ in case or outer
    white space count as equal, and missing ones as a value of their own. Without any line to
    learn from, no line has an estimate.
    """
    lines = one_per_line(voyages, ["ship_id", "route_id", "ship_type", "fuel_type", "weather_conditions", "distance", "fuel_consumption"])
    usable = lambda c: is_finite(c) & (F.col(c) > 0)
    rows = lines.select(
        *("source_file", "line_no", "ship_id", "route_id", "fuel_consumption"),
        *(F.coalesce(F.lower(F.trim(c)), F.lit("unknown")).alias(c) for c in CATEGORIES),
        (F.pmod(F.xxhash64("source_file", "line_no"), F.lit(HELD_OUT_ONE_IN)) == 0).alias("held_out"),
        usable("distance").alias("known"),
        F.when(usable("distance"), F.log("distance")).otherwise(0.0).alias("log_distance"),
        F.when(usable("fuel_consumption"), F.log("fuel_consumption")).alias("log_fuel"),
    )
    rows = reliable_checkpoint(rows)  # read again by the fit and the scoring
    out = ["source_file", "line_no", "ship_id", "route_id", "ship_type", "fuel_consumption", "held_out"]
    training = rows.where("known AND log_fuel IS NOT NULL AND NOT held_out")
    if training.isEmpty():
        return rows.select(*out, F.lit(None).cast("double").alias("expected_fuel"))
    # A value that no training row has gets a place of its own, so that its rows can be scored.
    features = RFormula(formula=f"log_fuel ~ log_distance + {' + '.join(CATEGORIES)}", handleInvalid="keep")
    model = Pipeline(stages=[features, LinearRegression(regParam=1e-6, solver="normal")]).fit(training)
    return model.transform(rows).select(*out, F.when(F.col("known"), F.exp("prediction")).alias("expected_fuel"))


def _less_own_habit(rows: DataFrame, key: str) -> DataFrame:
    """Take the median deviation of each ``key`` off its rows, drawn towards 0 where there are few."""
    n = F.count("off")
    habit = rows.groupBy(key).agg((F.percentile_approx("off", 0.5, 1_000) * n / (n + HALF_TRUSTED_VOYAGES)).alias("habit"))
    return join_on_keys(rows, bounded_broadcast(habit), [key], "left").withColumn("off", F.col("off") - F.col("habit")).drop("habit")


def fuel_anomalies(voyages: DataFrame, deviations: float = 4.0) -> DataFrame:
    """Voyage lines whose fuel is abnormal for their ship, route, distance and weather.

    The model gives the fuel that such a voyage usually needs; what a ship or a route always uses more
    or less is added to it. Lines more than ``deviations`` from there are returned, measured in
    logarithms by the usual spread of their ship type, which abnormal voyages hardly affect.
    """
    scored = estimate_fuel(voyages).where(is_finite("fuel_consumption") & (F.col("fuel_consumption") > 0) & F.col("expected_fuel").isNotNull())
    scored = reliable_checkpoint(scored.withColumn("off", F.log(F.col("fuel_consumption") / F.col("expected_fuel"))))
    for key in ("ship_type", "ship_id", "route_id"):
        scored = _less_own_habit(scored, key)
    scored = reliable_checkpoint(scored)
    spread = scored.groupBy("ship_type").agg((MADS_PER_DEVIATION * F.percentile_approx(F.abs("off"), 0.5, 10_000)).alias("spread"))
    scored = scored.join(bounded_broadcast(spread), "ship_type").withColumn("deviation", F.try_divide("off", "spread"))
    expected = (F.col("fuel_consumption") / F.exp("off")).alias("expected_fuel")
    columns = ["source_file", "line_no", "ship_id", "route_id", "ship_type", "fuel_consumption", expected, "deviation"]
    return scored.where(F.abs("deviation") > deviations).select(columns)


def fuel_use_changes(voyages: DataFrame, least: int = 20, clear: float = 30.0) -> DataFrame:
    """When each ship's fuel per nautical mile changed most, and whether it changed for good: ship_id,
    voyages, change_date, before, after and changed.

    A date splits a ship's voyages into two parts of at least ``least``. The best split leaves the
    smallest squared deviations (in logarithms) from the means of the parts; it counts as a change if it
    explains ``clear`` times as much as one voyage usually deviates. Only sums per day are ordered, so
    a busy ship is no larger than others.
    """
    use = ratio("fuel_consumption", "distance")
    lines = one_per_line(voyages, ["ship_id", "batch_date", "fuel_consumption", "distance"])
    rows = lines.where(F.col("ship_id").isNotNull() & is_finite(use) & (use > 0)).select("ship_id", "batch_date", F.log(use).alias("x"))
    days = rows.groupBy("ship_id", "batch_date").agg(F.count("*").alias("n"), F.sum("x").alias("sum"))
    ships = rows.groupBy("ship_id").agg(F.count("*").alias("voyages"), F.sum("x").alias("total"), (F.var_pop("x") * F.count("*")).alias("squares"), (F.min("x") < F.max("x")).alias("differ"))
    earlier = Window.partitionBy("ship_id").orderBy("batch_date").rowsBetween(Window.unboundedPreceding, -1)
    splits = days.select("ship_id", "batch_date", F.sum("n").over(earlier).alias("n"), F.sum("sum").over(earlier).alias("sum")).join(ships.where("differ"), "ship_id")
    splits = splits.withColumn("rest", F.col("voyages") - F.col("n")).where((F.col("n") >= least) & (F.col("rest") >= least))
    before, after = F.col("sum") / F.col("n"), (F.col("total") - F.col("sum")) / F.col("rest")
    gain = F.col("n") * F.col("rest") / F.col("voyages") * F.pow(before - after, 2)
    # The earliest of the best splits is the one with the smallest date among the largest gains.
    best = F.min(F.struct((-gain).alias("loss"), "batch_date", before.alias("before"), after.alias("after"), "voyages", "squares"))
    found = splits.groupBy("ship_id").agg(best.alias("best")).select("ship_id", "best.*")
    usual = (F.col("squares") + F.col("loss")) / (F.col("voyages") - 2)
    return found.select("ship_id", "voyages", F.col("batch_date").alias("change_date"), F.exp("before").alias("before"), F.exp("after").alias("after"), (-F.col("loss") > clear * usual).alias("changed"))


# DuckDB statement of the changes, used to test them.
FUEL_USE_CHANGES_SQL = """
WITH r AS (
  SELECT ship_id, batch_date, ln(fuel_consumption / distance) AS x
  FROM (SELECT DISTINCT source_file, line_no, ship_id, batch_date, fuel_consumption, distance FROM voyage_records)
  WHERE ship_id IS NOT NULL AND isfinite(fuel_consumption) AND isfinite(distance) AND distance <> 0 AND fuel_consumption / distance > 0
), s AS (
  SELECT ship_id, d, count(*) AS voyages, count(*) FILTER (batch_date < d) AS n, avg(x) FILTER (batch_date < d) AS before,
    avg(x) FILTER (batch_date >= d) AS after, var_pop(x) * count(*) AS squares,
    var_pop(x) FILTER (batch_date < d) * count(*) FILTER (batch_date < d) + var_pop(x) FILTER (batch_date >= d) * count(*) FILTER (batch_date >= d) AS remains
  FROM r JOIN (SELECT DISTINCT ship_id, batch_date AS d FROM r) USING (ship_id) GROUP BY ALL
), b AS (
  SELECT * FROM s WHERE n >= 20 AND voyages - n >= 20 AND squares > 0
  QUALIFY row_number() OVER (PARTITION BY ship_id ORDER BY round(remains, 9), d) = 1
)
SELECT ship_id, voyages, d AS change_date, exp(before) AS before, exp(after) AS after, squares - remains > 30 * remains / (voyages - 2) AS changed FROM b
"""
