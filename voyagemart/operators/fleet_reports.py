"""Grouped fleet reports over voyage rows: KPI means, grade mixes, per-ship and per-route totals,
rollups and cubes, rankings and quantiles.

Each report is a single logical plan over the voyage rows. Grouped aggregates combine partially
on every task before their shuffle, so hot ships or routes do not concentrate rows in one task.
Reports that count re-delivered files once drop copies on ``(source_file, line_no)`` first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voyagemart.functions.kpi import is_finite, month_number, nan_to_null
from voyagemart.operators.ordering import RunningOffsets, exact_quantiles, join_on_keys, one_per_line
from voyagemart.session import reliable_checkpoint
from voyagemart.operators.star import KPI_ROWS_SQL, clean_measures, with_kpis


def _null_nan(c):
    return nan_to_null(c)


def mean_kpis(voyages: DataFrame, key: str) -> DataFrame:
    """Unweighted mean fuel and CO2 per nautical mile per non-null ``key`` value (a mean of
    ratios, every row counted); infinities take part and +inf with -inf gives NULL."""
    k = with_kpis(voyages).where(F.col(key).isNotNull())
    return k.groupBy(key).agg(
        _null_nan(F.avg("fuel_per_nm")).alias("mean_fuel_per_nm"),
        _null_nan(F.avg("co2_per_nm")).alias("mean_co2_per_nm"),
    )


def mean_kpi_by_fuel_type(voyages: DataFrame) -> DataFrame:
    """Compare fuel types: mean fuel and CO2 per nautical mile per stored fuel type."""
    return mean_kpis(voyages, "fuel_type")


def mean_kpi_by_ship_type(voyages: DataFrame) -> DataFrame:
    """Compare ship types: mean fuel and CO2 per nautical mile per stored ship type."""
    return mean_kpis(voyages, "ship_type")


def grade_counts(voyages: DataFrame) -> DataFrame:
    """Voyages per (eff_grade, co2_grade) pair, every row counted."""
    k = with_kpis(voyages)
    return k.groupBy("eff_grade", "co2_grade").agg(F.count(F.lit(1)).alias("voyages"))


def grade_mix_by_ship_type(voyages: DataFrame) -> DataFrame:
    """Efficiency and CO2 grade counts per stored ship type, copies counted once."""
    k = with_kpis(one_per_line(voyages, ["ship_type", "distance", "fuel_consumption", "CO2_emissions"]))

    def n(col, g):
        return F.count_if(F.col(col) == g).cast("long")

    return k.groupBy("ship_type").agg(
        F.count(F.lit(1)).alias("voyages"),
        n("eff_grade", "A").alias("eff_a"),
        n("eff_grade", "B").alias("eff_b"),
        n("eff_grade", "C").alias("eff_c"),
        n("co2_grade", "A").alias("co2_a"),
        n("co2_grade", "B").alias("co2_b"),
        n("co2_grade", "C").alias("co2_c"),
    )


def _intensity(num: str, den: str):
    """sum(num) / sum(den) over rows where both are present and den > 0 (NULL if none)."""
    ok = F.col(num).isNotNull() & F.col(den).isNotNull() & (F.col(den) > 0)
    s_num = F.sum(F.when(ok, F.col(num)))
    s_den = F.sum(F.when(ok, F.col(den)))
    return F.when(s_den.isNotNull(), _null_nan(F.try_divide(s_num, s_den)))


def ship_kpi_summary(voyages: DataFrame) -> DataFrame:
    """Per ship (NULL is a group): voyages, distinct routes, totals and fuel intensity."""
    v = clean_measures(one_per_line(voyages, ["ship_id", "route_id", "distance", "fuel_consumption", "CO2_emissions"]))
    return v.groupBy("ship_id").agg(
        F.count(F.lit(1)).alias("voyages"),
        F.countDistinct("route_id").alias("routes"),
        F.sum("distance").alias("total_distance"),
        F.sum("fuel_consumption").alias("total_fuel"),
        F.sum("CO2_emissions").alias("total_co2"),
        _intensity("fuel_consumption", "distance").alias("fuel_intensity"),
    )


def route_kpi_summary(voyages: DataFrame) -> DataFrame:
    """Per route (NULL is a group): traffic, distinct ships, totals, CO2 intensity, share graded C."""
    k = with_kpis(one_per_line(voyages, ["route_id", "ship_id", "distance", "fuel_consumption", "CO2_emissions"]))
    return k.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("voyages"),
        F.countDistinct("ship_id").alias("ships"),
        F.sum("distance").alias("total_distance"),
        F.sum("CO2_emissions").alias("total_co2"),
        _intensity("CO2_emissions", "distance").alias("co2_intensity"),
        (F.count_if(F.col("co2_grade") == "C") / F.count(F.lit(1))).alias("share_co2_c"),
    )


def weather_fuel_effect(voyages: DataFrame) -> DataFrame:
    """Per stored weather value: voyages, finite fuel-per-nm count, its mean and exact median."""
    k = with_kpis(one_per_line(voyages, ["weather_conditions", "distance", "fuel_consumption", "CO2_emissions"]))
    counts = k.groupBy("weather_conditions").agg(
        F.count(F.lit(1)).alias("voyages"),
        F.count_if(is_finite("fuel_per_nm")).cast("long").alias("n_finite"),
        _null_nan(F.avg(F.when(is_finite("fuel_per_nm"), F.col("fuel_per_nm")))).alias("mean_fuel_per_nm"),
    )
    finite = k.where(is_finite("fuel_per_nm"))
    med = exact_quantiles(
        finite, "fuel_per_nm", [0.5], groups=["weather_conditions"],
        names=["median_fuel_per_nm"],
    ).drop("n")
    out = join_on_keys(counts, med, ["weather_conditions"], "left")
    return out.select("weather_conditions", "voyages", "n_finite", "mean_fuel_per_nm", "median_fuel_per_nm")


def multi_fuel_ships(voyages: DataFrame) -> DataFrame:
    """Ships whose rows carry two or more distinct non-null fuel types (exact text)."""
    v = one_per_line(voyages, ["ship_id", "fuel_type"]).where(
        F.col("ship_id").isNotNull()
    )
    per_ship = v.groupBy("ship_id").agg(
        F.array_sort(F.collect_set("fuel_type")).alias("fuel_types"),
        F.count(F.lit(1)).alias("voyages"),
    )
    return per_ship.where(F.size("fuel_types") >= 2)


def emission_rollup(voyages: DataFrame) -> DataFrame:
    """CO2 by (ship_type, fuel_type), subtotals per ship_type and a grand total, with a level."""
    v = clean_measures(one_per_line(voyages, ["ship_type", "fuel_type", "CO2_emissions"]))
    out = v.rollup("ship_type", "fuel_type").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("voyages"),
        F.sum("CO2_emissions").alias("total_co2"),
    )
    level = F.when(F.col("_gid") == 0, 2).when(F.col("_gid") == 1, 1).otherwise(0).cast("int")
    return out.select(level.alias("level"), "ship_type", "fuel_type", "voyages", "total_co2")


def emission_cube(voyages: DataFrame) -> DataFrame:
    """CO2 over every subset of (ship_type, fuel_type, month_num); ``mask`` marks rolled-up columns."""
    v = clean_measures(one_per_line(voyages, ["ship_type", "fuel_type", "month", "CO2_emissions"]))
    v = v.withColumn("month_num", month_number("month"))
    out = v.cube("ship_type", "fuel_type", "month_num").agg(
        F.grouping_id().cast("int").alias("mask"),
        F.count(F.lit(1)).alias("voyages"),
        F.sum("CO2_emissions").alias("total_co2"),
    )
    return out.select("mask", "ship_type", "fuel_type", "month_num", "voyages", "total_co2")


def monthly_grade_pivot(voyages: DataFrame) -> DataFrame:
    """Per ship type, CO2 grade C voyages in each calendar month, one column per month."""
    k = with_kpis(one_per_line(voyages, ["ship_type", "month", "distance", "fuel_consumption", "CO2_emissions"]))
    k = k.withColumn("month_num", month_number("month")).where(
        F.col("month_num").isNotNull()
    )
    return k.groupBy("ship_type").agg(
        *[
            F.count_if((F.col("month_num") == m) & (F.col("co2_grade") == "C")).cast("long").alias(f"m{m:02d}")
            for m in range(1, 13)
        ]
    )


def top_emitting_ships(voyages: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` ships with the largest total CO2; ties by ship_id ascending."""
    v = clean_measures(one_per_line(voyages, ["ship_id", "CO2_emissions"])).where(F.col("ship_id").isNotNull())
    totals = v.groupBy("ship_id").agg(F.sum("CO2_emissions").alias("total_co2")).where(
        F.col("total_co2").isNotNull()
    )
    top = totals.orderBy(F.col("total_co2").desc(), F.col("ship_id").asc()).limit(k)
    w = Window.orderBy(F.col("total_co2").desc(), F.col("ship_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "ship_id", "total_co2")


def ship_rank_in_type(voyages: DataFrame) -> DataFrame:
    """Dense rank of ships within their stored ship type by fuel intensity, lowest first.

    The rank of an intensity is one more than the number of distinct intensities below it in
    its type, from an exact running count over the distinct (type, intensity) values; a type
    with very many ships is ranked across tasks rather than in one window partition.
    """
    v = clean_measures(one_per_line(voyages, ["ship_type", "ship_id", "distance", "fuel_consumption"]))
    v = v.where(F.col("ship_type").isNotNull() & F.col("ship_id").isNotNull())
    pairs = v.groupBy("ship_type", "ship_id").agg(_intensity("fuel_consumption", "distance").alias("fuel_intensity"))
    pairs = reliable_checkpoint(pairs.where(F.col("fuel_intensity").isNotNull()))
    levels = pairs.select("ship_type", "fuel_intensity").distinct()
    ranked = RunningOffsets(levels, ["fuel_intensity"], groups=["ship_type"], small_rows=pairs.count()).rows
    ranked = ranked.select(
        F.col("ship_type").alias("_t"), F.col("fuel_intensity").alias("_i"), (F.col("_start") + 1).cast("int").alias("rank")
    )
    out = pairs.join(ranked, (pairs["ship_type"] == ranked["_t"]) & (pairs["fuel_intensity"] == ranked["_i"]), "inner")
    return out.select("ship_type", "ship_id", "fuel_intensity", "rank")


def kpi_quartiles_by_ship_type(voyages: DataFrame) -> DataFrame:
    """Exact quartiles of finite fuel per nautical mile per non-null stored ship type."""
    k = with_kpis(one_per_line(voyages, ["ship_type", "distance", "fuel_consumption", "CO2_emissions"]))
    k = k.where(F.col("ship_type").isNotNull() & is_finite("fuel_per_nm"))
    return exact_quantiles(
        k, "fuel_per_nm", [0.25, 0.5, 0.75], groups=["ship_type"],
        names=["q25", "q50", "q75"],
    ).select("ship_type", "n", "q25", "q50", "q75")


def engine_efficiency_bands(voyages: DataFrame, width: float = 5.0) -> DataFrame:
    """Fuel per nautical mile across bands of engine efficiency ``width`` points wide."""
    k = with_kpis(one_per_line(voyages, ["engine_efficiency", "distance", "fuel_consumption", "CO2_emissions"]))
    k = k.where(F.col("engine_efficiency").isNotNull())
    k = k.withColumn("band_start", (F.lit(width) * F.floor(F.col("engine_efficiency") / F.lit(width))).cast("double"))
    return k.groupBy("band_start").agg(
        F.count(F.lit(1)).alias("voyages"),
        F.count_if(is_finite("fuel_per_nm")).cast("long").alias("n_finite"),
        _null_nan(F.avg(F.when(is_finite("fuel_per_nm"), F.col("fuel_per_nm")))).alias("mean_fuel_per_nm"),
    )


def grade_threshold_calibration(
    voyages: DataFrame,
    fractions: tuple[float, float] = (1 / 3, 2 / 3),
) -> DataFrame:
    """Data-driven cut points for both KPIs beside the current thresholds and the split they give."""
    from voyagemart.config import CO2_GRADE_BOUNDS, EFF_GRADE_BOUNDS

    k = with_kpis(voyages)
    long = k.select(
        "source_file",
        "line_no",
        F.explode(
            F.array(
                F.struct(F.lit("fuel_per_nm").alias("kpi"), F.col("fuel_per_nm").alias("value")),
                F.struct(F.lit("co2_per_nm").alias("kpi"), F.col("co2_per_nm").alias("value")),
            )
        ).alias("_k"),
    ).select("source_file", "line_no", "_k.kpi", "_k.value")
    long = long.where(is_finite("value") & (F.col("value") > 0))
    bounds = long.sparkSession.createDataFrame(
        [("fuel_per_nm", *EFF_GRADE_BOUNDS), ("co2_per_nm", *CO2_GRADE_BOUNDS)],
        "kpi string, low double, high double",
    )
    lb = long.join(F.broadcast(bounds), "kpi")
    shares = lb.groupBy("kpi").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("value") < F.col("low")).alias("_a"),
        F.count_if((F.col("value") >= F.col("low")) & (F.col("value") < F.col("high"))).alias("_b"),
        F.count_if(F.col("value") >= F.col("high")).alias("_c"),
        F.first("low").alias("low"),
        F.first("high").alias("high"),
    )
    cuts = exact_quantiles(
        long, "value", list(fractions), groups=["kpi"],
        names=["cut_1", "cut_2"],
    )
    out = cuts.join(shares, "kpi")
    return out.select(
        "kpi",
        "n",
        "cut_1",
        "cut_2",
        "low",
        "high",
        (F.col("_a") / F.col("_n")).alias("share_a"),
        (F.col("_b") / F.col("_n")).alias("share_b"),
        (F.col("_c") / F.col("_n")).alias("share_c"),
    )


# DuckDB statements of some reports above, used as test oracles.
MEAN_KPI_BY_FUEL_TYPE_SQL = KPI_ROWS_SQL + """
SELECT fuel_type,
  CASE WHEN isnan(avg(fuel_per_nm)) THEN NULL ELSE avg(fuel_per_nm) END AS mean_fuel_per_nm,
  CASE WHEN isnan(avg(co2_per_nm)) THEN NULL ELSE avg(co2_per_nm) END AS mean_co2_per_nm
FROM g WHERE fuel_type IS NOT NULL GROUP BY fuel_type
"""

MEAN_KPI_BY_SHIP_TYPE_SQL = MEAN_KPI_BY_FUEL_TYPE_SQL.replace("fuel_type", "ship_type")

GRADE_COUNTS_SQL = KPI_ROWS_SQL + """
SELECT eff_grade, co2_grade, count(*) AS voyages FROM g GROUP BY ALL
"""

SHIP_KPI_SUMMARY_SQL = """
WITH v AS (
  SELECT ship_id, route_id,
    CASE WHEN isnan(distance) THEN NULL ELSE distance END AS d,
    CASE WHEN isnan(fuel_consumption) THEN NULL ELSE fuel_consumption END AS f,
    CASE WHEN isnan(CO2_emissions) THEN NULL ELSE CO2_emissions END AS c
  FROM (SELECT DISTINCT ON (source_file, line_no) * FROM voyage_records)
)
SELECT ship_id, count(*) AS voyages, count(DISTINCT route_id) AS routes,
  sum(d) AS total_distance, sum(f) AS total_fuel, sum(c) AS total_co2,
  sum(f) FILTER (WHERE f IS NOT NULL AND d > 0) / sum(d) FILTER (WHERE f IS NOT NULL AND d > 0) AS fuel_intensity
FROM v GROUP BY ship_id
"""

TOP_EMITTING_SHIPS_SQL = """
WITH t AS (
  SELECT ship_id, sum(CASE WHEN isnan(CO2_emissions) THEN NULL ELSE CO2_emissions END) AS total_co2
  FROM (SELECT DISTINCT ON (source_file, line_no) * FROM voyage_records)
  WHERE ship_id IS NOT NULL GROUP BY ship_id
)
SELECT CAST(row_number() OVER (ORDER BY total_co2 DESC, ship_id) AS INTEGER) AS rank, ship_id, total_co2
FROM t WHERE total_co2 IS NOT NULL ORDER BY total_co2 DESC, ship_id LIMIT 10
"""

KPI_QUARTILES_BY_SHIP_TYPE_SQL = KPI_ROWS_SQL.replace(
    "FROM voyage_records", "FROM (SELECT DISTINCT ON (source_file, line_no) * FROM voyage_records)"
) + """
SELECT ship_type, count(*) AS n,
  quantile_cont(fuel_per_nm, 0.25) AS q25, quantile_cont(fuel_per_nm, 0.5) AS q50,
  quantile_cont(fuel_per_nm, 0.75) AS q75
FROM g WHERE ship_type IS NOT NULL AND isfinite(fuel_per_nm) GROUP BY ship_type
"""

_DEDUPED_KPI_ROWS_SQL = KPI_ROWS_SQL.replace(
    "FROM voyage_records", "FROM (SELECT DISTINCT ON (source_file, line_no) * FROM voyage_records)"
)

GRADE_MIX_BY_SHIP_TYPE_SQL = _DEDUPED_KPI_ROWS_SQL + """
SELECT ship_type, count(*) AS voyages,
  count(*) FILTER (WHERE eff_grade = 'A') AS eff_a, count(*) FILTER (WHERE eff_grade = 'B') AS eff_b,
  count(*) FILTER (WHERE eff_grade = 'C') AS eff_c, count(*) FILTER (WHERE co2_grade = 'A') AS co2_a,
  count(*) FILTER (WHERE co2_grade = 'B') AS co2_b, count(*) FILTER (WHERE co2_grade = 'C') AS co2_c
FROM g GROUP BY ship_type
"""

ROUTE_KPI_SUMMARY_SQL = _DEDUPED_KPI_ROWS_SQL + """
SELECT route_id, count(*) AS voyages, count(DISTINCT ship_id) AS ships, sum(d) AS total_distance,
  sum(c) AS total_co2,
  sum(c) FILTER (WHERE c IS NOT NULL AND d > 0) / sum(d) FILTER (WHERE c IS NOT NULL AND d > 0) AS co2_intensity,
  (count(*) FILTER (WHERE co2_grade = 'C'))::DOUBLE / count(*) AS share_co2_c
FROM g GROUP BY route_id
"""

WEATHER_FUEL_EFFECT_SQL = _DEDUPED_KPI_ROWS_SQL + """
SELECT weather_conditions, count(*) AS voyages, count(*) FILTER (WHERE isfinite(fuel_per_nm)) AS n_finite,
  avg(fuel_per_nm) FILTER (WHERE isfinite(fuel_per_nm)) AS mean_fuel_per_nm,
  quantile_cont(fuel_per_nm, 0.5) FILTER (WHERE isfinite(fuel_per_nm)) AS median_fuel_per_nm
FROM g GROUP BY weather_conditions
"""

MULTI_FUEL_SHIPS_SQL = """
SELECT ship_id, list_sort(list(DISTINCT fuel_type) FILTER (WHERE fuel_type IS NOT NULL)) AS fuel_types, count(*) AS voyages
FROM (SELECT DISTINCT ON (source_file, line_no) * FROM voyage_records)
WHERE ship_id IS NOT NULL GROUP BY ship_id
HAVING count(DISTINCT fuel_type) >= 2
"""

EMISSION_ROLLUP_SQL = """
SELECT CAST(2 - grouping(ship_type) - grouping(fuel_type) AS INTEGER) AS level, ship_type, fuel_type,
  count(*) AS voyages, sum(CASE WHEN isnan(CO2_emissions) THEN NULL ELSE CO2_emissions END) AS total_co2
FROM (SELECT DISTINCT ON (source_file, line_no) * FROM voyage_records)
GROUP BY ROLLUP (ship_type, fuel_type)
"""

EMISSION_CUBE_SQL = """
WITH v AS (
  SELECT ship_type, fuel_type, CO2_emissions,
    CASE month WHEN 'January' THEN 1 WHEN 'February' THEN 2 WHEN 'March' THEN 3 WHEN 'April' THEN 4
      WHEN 'May' THEN 5 WHEN 'June' THEN 6 WHEN 'July' THEN 7 WHEN 'August' THEN 8
      WHEN 'September' THEN 9 WHEN 'October' THEN 10 WHEN 'November' THEN 11 WHEN 'December' THEN 12 END AS month_num
  FROM (SELECT DISTINCT ON (source_file, line_no) * FROM voyage_records)
)
SELECT CAST(grouping(ship_type, fuel_type, month_num) AS INTEGER) AS mask, ship_type, fuel_type, month_num,
  count(*) AS voyages, sum(CASE WHEN isnan(CO2_emissions) THEN NULL ELSE CO2_emissions END) AS total_co2
FROM v GROUP BY CUBE (ship_type, fuel_type, month_num)
"""

SHIP_RANK_IN_TYPE_SQL = """
WITH v AS (
  SELECT ship_type, ship_id,
    CASE WHEN isnan(distance) THEN NULL ELSE distance END AS d,
    CASE WHEN isnan(fuel_consumption) THEN NULL ELSE fuel_consumption END AS f
  FROM (SELECT DISTINCT ON (source_file, line_no) * FROM voyage_records)
  WHERE ship_type IS NOT NULL AND ship_id IS NOT NULL
), p AS (
  SELECT ship_type, ship_id, sum(f) FILTER (WHERE f IS NOT NULL AND d > 0) / sum(d) FILTER (WHERE f IS NOT NULL AND d > 0) AS fuel_intensity
  FROM v GROUP BY ALL
)
SELECT ship_type, ship_id, fuel_intensity,
  CAST(dense_rank() OVER (PARTITION BY ship_type ORDER BY fuel_intensity) AS INTEGER) AS rank
FROM p WHERE fuel_intensity IS NOT NULL
"""

ENGINE_EFFICIENCY_BANDS_SQL = _DEDUPED_KPI_ROWS_SQL + """
SELECT 5 * floor(engine_efficiency / 5) AS band_start, count(*) AS voyages,
  count(*) FILTER (WHERE isfinite(fuel_per_nm)) AS n_finite,
  avg(fuel_per_nm) FILTER (WHERE isfinite(fuel_per_nm)) AS mean_fuel_per_nm
FROM g WHERE engine_efficiency IS NOT NULL AND NOT isnan(engine_efficiency) GROUP BY ALL
"""

MONTHLY_GRADE_PIVOT_SQL = _DEDUPED_KPI_ROWS_SQL + """
, m AS (
  SELECT ship_type, co2_grade,
    CASE month WHEN 'January' THEN 1 WHEN 'February' THEN 2 WHEN 'March' THEN 3 WHEN 'April' THEN 4
      WHEN 'May' THEN 5 WHEN 'June' THEN 6 WHEN 'July' THEN 7 WHEN 'August' THEN 8
      WHEN 'September' THEN 9 WHEN 'October' THEN 10 WHEN 'November' THEN 11 WHEN 'December' THEN 12 END AS mn
  FROM g
)
SELECT ship_type,
""" + ",\n".join(
    f"  count(*) FILTER (WHERE mn = {m} AND co2_grade = 'C') AS m{m:02d}" for m in range(1, 13)
) + """
FROM m WHERE mn IS NOT NULL GROUP BY ship_type
"""

GRADE_THRESHOLD_CALIBRATION_SQL = KPI_ROWS_SQL + """
, long AS (
  SELECT 'fuel_per_nm' AS kpi, fuel_per_nm AS value, 21.1e0 AS low, 34.2e0 AS high FROM g
  UNION ALL SELECT 'co2_per_nm', co2_per_nm, 58.6e0, 95.0e0 FROM g
)
SELECT kpi, count(*) AS n, quantile_cont(value, 1.0 / 3) AS cut_1, quantile_cont(value, 2.0 / 3) AS cut_2,
  any_value(low) AS low, any_value(high) AS high,
  (count(*) FILTER (WHERE value < low))::DOUBLE / count(*) AS share_a,
  (count(*) FILTER (WHERE value >= low AND value < high))::DOUBLE / count(*) AS share_b,
  (count(*) FILTER (WHERE value >= high))::DOUBLE / count(*) AS share_c
FROM long WHERE isfinite(value) AND value > 0 GROUP BY kpi
"""
