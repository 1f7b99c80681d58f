"""Convert ages to months and bucket them for reporting."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, rint, when

from gazeloom.functions.recode import recode

DAYS_PER_MONTH = 365.25 / 12
YEARLY_BREAKS = (12, 24, 36, 48, 60)


def age_in_months(age: Column, unit: Column | str) -> Column:
    """Convert an age from ``unit`` to months, treating n whole years as n + 0.5 years."""
    conversions = {
        "months": age,
        "days": age / DAYS_PER_MONTH,
        "years": rint(age * 12),
        "whole years": age * 12 + 6,
    }
    return recode(unit, conversions)


def age_band(age: Column, breaks: Sequence[int] = YEARLY_BREAKS) -> Column:
    """Return the age band, e.g. "(12,24]", or null unless strictly between the outer breaks."""
    bands = [
        when((age > lower) & (age <= upper), f"({lower},{upper}]")
        for lower, upper in pairwise(breaks)
    ]
    return when(age < breaks[-1], coalesce(*bands))


def age_year(age: Column) -> Column:
    """Convert an age in months to completed years, clamped to [1, 4]."""
    return when(age < 24, 1).when(age < 36, 2).when(age < 48, 3).when(age >= 48, 4)
