"""Column expressions shared by the operators: dates, integer arithmetic and text."""

from strata.functions.dates import date_lit, month_boundaries, parse_yyyymmdd, timestamp_ntz_lit, year_boundaries
from strata.functions.numbers import int_div, rate, rounded_percentage, truncated_mean
from strata.functions.text import decode, remove_all, strip_prefix, substring_from, trim_spaces

__all__ = ["date_lit", "decode", "int_div", "month_boundaries", "parse_yyyymmdd", "rate", "remove_all",
           "rounded_percentage", "strip_prefix", "substring_from", "timestamp_ntz_lit", "trim_spaces",
           "truncated_mean", "year_boundaries"]
