"""Map lab-specific codes to the canonical values used in the common tables."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, trim, when

# Frame codes entered by manual coders. "." (shifting) and "-" (away) are treated as missing.
FRAME_CODES = {"1": "target", "0": "distractor", "0.5": "other", ".5": "other"}

# The coder faces the child, so the coder's left is the child's right.
CHILD_VIEW_SIDES = {"l": "right", "r": "left"}

# Coding method for each raw format family.
CODING_METHOD_BY_FAMILY = {
    "tracker": "eyetracking",
    "messages": "eyetracking",
    "flags": "eyetracking",
    "labels": "eyetracking",
    "frames": "manual gaze coding",
    "tiers": "manual gaze coding",
    "hits": "preprocessed eyetracking",
    "steps": "preprocessed eyetracking",
}


def recode(
    value: Column | str, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Look up a value in a small mapping, returning ``default`` for null or unmapped values."""
    value = col(value) if isinstance(value, str) else value
    (old, new), *remaining = mapping.items()
    result = when(value == old, new)
    for old, new in remaining:
        result = result.when(value == old, new)
    return result.otherwise(default)


def frame_code_to_aoi(code: Column | str) -> Column:
    """Map a manual frame code to its area of interest (AOI)."""
    return recode(code, FRAME_CODES, "missing")


def side_to_aoi(side: Column, target_side: Column) -> Column:
    """Map a left or right look to target or distractor, or null if either side is null."""
    return when(side == target_side, "target").when(side != target_side, "distractor")


def look_score(aoi: Column | str) -> Column:
    """Return 1 for a target look, 0 for a distractor look and null otherwise."""
    return recode(aoi, {"target": 1, "distractor": 0})


def _expand_abbreviation(text: Column | str, *words: str) -> Column:
    """Return the word that ``text`` matches in full or by its first letter, ignoring case."""
    trimmed = trim(text)
    return coalesce(
        *(when(trimmed.rlike(rf"(?i)\A({word[0]}|{word})\z"), word) for word in words)
    )


def normalize_sex(text: Column | str) -> Column:
    """Normalize a value to "male" or "female", or null if unrecognized."""
    return _expand_abbreviation(text, "male", "female")


def sex_or_unspecified(text: Column | str) -> Column:
    """Normalize a value to "male" or "female", defaulting to "unspecified"."""
    return coalesce(normalize_sex(text), lit("unspecified"))


def normalize_side(text: Column | str) -> Column:
    """Normalize a value to "left" or "right", or null if unrecognized."""
    return _expand_abbreviation(text, "left", "right")


def select_by_side(
    side: Column | str, left: Column | str, right: Column | str
) -> Column:
    """Select the left or right column according to ``side``, or null for any other value."""
    left, right = (
        col(value) if isinstance(value, str) else value for value in (left, right)
    )
    return recode(side, {"left": left, "right": right})
