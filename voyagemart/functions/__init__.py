"""Native column expressions used across the voyage jobs."""

from voyagemart.functions.kpi import (
    band,
    co2_grade,
    eff_grade,
    is_finite,
    month_lookup,
    month_number,
    nan_to_null,
    ratio,
)

__all__ = [
    "band",
    "co2_grade",
    "eff_grade",
    "is_finite",
    "month_lookup",
    "month_number",
    "nan_to_null",
    "ratio",
]
