"""Column expressions. Each returns a ``Column`` that runs inside whole-stage codegen."""

from envmart.functions.numbers import (
    exact_mean,
    exact_sum,
    parse_measure,
    total_usage,
)
from envmart.functions.text import (
    address_metro,
    compact_month,
    dash_month,
    lookup,
    lookup_strict,
    split_district,
    year_month,
)
from envmart.functions.time import (
    hour_label,
    look_back,
    parse_compact_date,
    parse_compact_hour,
    parse_hour24,
    seoul_wall_clock,
    utc_wall_clock,
)

__all__ = [
    "address_metro",
    "compact_month",
    "dash_month",
    "exact_mean",
    "exact_sum",
    "hour_label",
    "look_back",
    "lookup",
    "lookup_strict",
    "parse_compact_date",
    "parse_compact_hour",
    "parse_hour24",
    "parse_measure",
    "seoul_wall_clock",
    "split_district",
    "total_usage",
    "utc_wall_clock",
    "year_month",
]
