"""Column-level helpers: amounts, elapsed days, exact rounding, cutoffs."""

from .columns import (
    line_amount,
    mean_tenths_half_even,
    mean_tenths_half_up,
    parse_split_month,
    safe_ratio,
    tenths_to_double,
    ts_literal,
    whole_days,
)

__all__ = [
    "line_amount",
    "mean_tenths_half_even",
    "mean_tenths_half_up",
    "parse_split_month",
    "safe_ratio",
    "tenths_to_double",
    "ts_literal",
    "whole_days",
]
