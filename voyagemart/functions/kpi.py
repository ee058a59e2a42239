"""Column expressions for voyage KPIs: null-safe ratios, A/B/C bands and the month lookup.

Every function returns a native Spark ``Column``, so the work stays inside whole-stage code
generation; nothing here runs Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from voyagemart.config import CO2_GRADE_BOUNDS, EFF_GRADE_BOUNDS, GRADE_LABELS, MONTH_NUMBERS

ColumnOrName = Column | str


def _inf(sign: float = 1.0) -> Column:
    return F.lit(sign * float("inf"))


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: ColumnOrName) -> Column:
    """Treat NaN as missing: NaN becomes NULL, everything else is kept."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def is_finite(c: ColumnOrName) -> Column:
    """True for a number that is neither missing, NaN nor infinite."""
    x = _col(c)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != _inf())


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """``numerator / denominator`` with floating-point semantics and missing values as NULL.

    A nonzero value over a zero denominator is +/- infinity by the sign of the value (the sign
    of a zero denominator is ignored); 0/0, a NaN or a NULL operand gives NULL. The guard keeps
    ANSI mode from raising on a zero divisor.
    """
    n = nan_to_null(numerator)
    d = nan_to_null(denominator)
    by_zero = F.when(n > 0, _inf()).when(n < 0, _inf(-1.0))
    quotient = F.when(n.isNull() | d.isNull(), F.lit(None).cast("double")).when(d == 0, by_zero).otherwise(n / d)
    return nan_to_null(quotient)


def band(c: ColumnOrName, bounds: Sequence[float], labels: Sequence[str]) -> Column:
    """Label ``c`` by strict upper bounds: ``labels[i]`` for the first ``c < bounds[i]``, else the last label.

    A missing value fails every comparison and takes the last label.
    """
    if len(labels) != len(bounds) + 1:
        raise ValueError("band needs exactly one more label than bounds")
    x = _col(c)
    expr = None
    for bound, label in zip(bounds, labels):
        cond = x < F.lit(float(bound))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(labels[-1])


def eff_grade(fuel_per_nm: ColumnOrName, bounds: Sequence[float] = EFF_GRADE_BOUNDS) -> Column:
    """Fuel-efficiency grade: A below 21.1, B below 34.2, else C (missing grades C)."""
    return band(fuel_per_nm, bounds, GRADE_LABELS)


def co2_grade(co2_per_nm: ColumnOrName, bounds: Sequence[float] = CO2_GRADE_BOUNDS) -> Column:
    """CO2-intensity grade: A below 58.6, B below 95.0, else C (missing grades C)."""
    return band(co2_per_nm, bounds, GRADE_LABELS)


def month_lookup() -> Column:
    """Literal map from exact English month names to 1..12."""
    pairs = []
    for name, num in MONTH_NUMBERS.items():
        pairs += [F.lit(name), F.lit(num)]
    return F.create_map(*pairs)


def month_number(month: ColumnOrName) -> Column:
    """Calendar number of an exact English month name; any other string or NULL gives NULL."""
    m = _col(month)
    return F.when(m.isNull(), F.lit(None).cast("int")).otherwise(F.try_element_at(month_lookup(), m).cast("int"))
