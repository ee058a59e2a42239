"""Constants of the voyage warehouse: month names, grade thresholds, CSV tokens and table layouts."""

from __future__ import annotations

from dataclasses import dataclass

# Exact English month names and their calendar numbers; any other spelling gets no number.
MONTH_NUMBERS: dict[str, int] = {
    "January": 1,
    "February": 2,
    "March": 3,
    "April": 4,
    "May": 5,
    "June": 6,
    "July": 7,
    "August": 8,
    "September": 9,
    "October": 10,
    "November": 11,
    "December": 12,
}

# Grade cut points, strict upper bounds: below the first is A, below the second is B, else C.
EFF_GRADE_BOUNDS: tuple[float, float] = (21.1, 34.2)
CO2_GRADE_BOUNDS: tuple[float, float] = (58.6, 95.0)
GRADE_LABELS: tuple[str, str, str] = ("A", "B", "C")

# The ten voyage columns a landing file must name in its header, in canonical order.
VOYAGE_COLUMNS: tuple[str, ...] = (
    "ship_id",
    "ship_type",
    "route_id",
    "month",
    "distance",
    "fuel_type",
    "fuel_consumption",
    "CO2_emissions",
    "weather_conditions",
    "engine_efficiency",
)
MEASURE_COLUMNS: tuple[str, ...] = ("distance", "fuel_consumption", "CO2_emissions", "engine_efficiency")
TEXT_COLUMNS: tuple[str, ...] = tuple(c for c in VOYAGE_COLUMNS if c not in MEASURE_COLUMNS)

# Whole-field tokens read as missing values: the usual CSV-reader default set, the empty string too.
MISSING_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Warehouse string limits in characters (trailing spaces are not counted).
LENGTH_LIMITS: dict[str, int] = {
    "ship_id": 50,
    "route_id": 50,
    "weather_conditions": 50,
    "ship_type": 100,
    "fuel_type": 100,
    "month": 20,
    "eff_grade": 1,
    "co2_grade": 1,
}


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    data_type: str
    max_length: int | None = None


# Fixed layouts of the four warehouse tables, dimensions before the fact.
TABLE_LAYOUTS: dict[str, tuple[ColumnSpec, ...]] = {
    "ship_dimension": (
        ColumnSpec("ship_id", "string", 50),
        ColumnSpec("ship_type", "string", 100),
        ColumnSpec("fuel_type", "string", 100),
    ),
    "route_dimension": (ColumnSpec("route_id", "string", 50),),
    "month_dimension": (
        ColumnSpec("month_id", "int"),
        ColumnSpec("month", "string", 20),
        ColumnSpec("month_num", "int"),
    ),
    "fuel_fact": (
        ColumnSpec("id", "bigint"),
        ColumnSpec("ship_id", "string", 50),
        ColumnSpec("route_id", "string", 50),
        ColumnSpec("month_id", "int"),
        ColumnSpec("distance", "double"),
        ColumnSpec("fuel_consumption", "double"),
        ColumnSpec("CO2_emissions", "double"),
        ColumnSpec("weather_conditions", "string", 50),
        ColumnSpec("engine_efficiency", "double"),
        ColumnSpec("fuel_per_nm", "double"),
        ColumnSpec("co2_per_nm", "double"),
        ColumnSpec("eff_grade", "string", 1),
        ColumnSpec("co2_grade", "string", 1),
        ColumnSpec("created_at", "timestamp_ntz"),
    ),
}
DIMENSION_KEYS: dict[str, str] = {
    "ship_dimension": "ship_id",
    "route_dimension": "route_id",
    "month_dimension": "month_id",
}

# Fact columns of a full refresh, in stored order (no id or stamp; month_id last).
REFRESH_FACT_COLUMNS: tuple[str, ...] = (
    "ship_id",
    "route_id",
    "distance",
    "fuel_consumption",
    "CO2_emissions",
    "weather_conditions",
    "engine_efficiency",
    "fuel_per_nm",
    "co2_per_nm",
    "eff_grade",
    "co2_grade",
    "month_id",
)

# Largest number of rows a derived lookup may hold and still be broadcast to every task.
BROADCAST_ROW_LIMIT = 2_000_000
