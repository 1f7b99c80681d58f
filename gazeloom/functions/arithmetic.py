"""Exact integer division for timestamps and frames, and guards for floating-point values.

Times are kept as integer ticks and never go through floating-point division, so that a sample
exactly on a grid point stays on it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, exp, lit, nanvl, pmod


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Return the floor of ``dividend / divisor``. The divisor must be positive."""
    return call_function("div", dividend - pmod(dividend, divisor), lit(divisor))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Return the ceiling of ``dividend / divisor``. The divisor must be positive."""
    return floor_div(dividend + (divisor - 1), divisor)


def nearest_div(dividend: Column, divisor: Column | int) -> Column:
    """Round ``dividend / divisor`` to the nearest integer, with ties to even."""
    shifted = dividend * 2 + divisor
    is_tie_below_odd = pmod(shifted, divisor * 4) == divisor * 2
    return floor_div(shifted, divisor * 2) - is_tie_below_odd.cast("int")


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null. Spark sorts NaN above all numbers and propagates it in averages."""
    return nanvl(value, lit(None).cast("double"))


def is_finite(value: Column | str) -> Column:
    """Return whether a value is neither NaN nor infinite."""
    return F.abs(value) < float("inf")


def logistic(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-log_odds))
