"""Strict string parsers. Malformed values become null instead of failing the job.

Spark's built-in casts are too permissive for lab data: they accept "12d" and "NaN" as numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, regexp_like, when

DIGITS = "[0-9]+"
INTEGER = "[+-]?[0-9]+"
DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)"
EXPONENT = "(?:[eE][+-]?[0-9]+)?"


def matches(text: Column | str, pattern: str) -> Column:
    """Return whether the entire string matches ``pattern``."""
    return regexp_like(text, lit(rf"\A(?:{pattern})\z"))


def _cast_if_matches(text: Column | str, pattern: str, data_type: str) -> Column:
    text = col(text) if isinstance(text, str) else text
    return when(matches(text, pattern), text.try_cast(data_type))


def parse_digits(text: Column | str, data_type: str = "bigint") -> Column:
    """Parse a digits-only string as a number."""
    return _cast_if_matches(text, DIGITS, data_type)


def parse_integer(text: Column | str, data_type: str = "bigint") -> Column:
    """Parse an integer with an optional sign."""
    return _cast_if_matches(text, INTEGER, data_type)


def parse_decimal(text: Column | str) -> Column:
    """Parse a decimal without an exponent as a double, allowing surrounding spaces."""
    return _cast_if_matches(text, f" *{DECIMAL} *", "double")


def parse_number(text: Column | str) -> Column:
    """Parse a decimal with an optional exponent as a double, allowing surrounding spaces."""
    return _cast_if_matches(text, f" *{DECIMAL}{EXPONENT} *", "double")


def parse_flag(text: Column) -> Column:
    """Parse a hit flag as a boolean. Trackers export either 1/0 or True/False."""
    return when(text.isin("1", "True"), True).when(text.isin("0", "False"), False)
