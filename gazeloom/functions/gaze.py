"""Clean binocular gaze coordinates and map them to areas of interest (AOIs)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, substr, try_element_at, when

from gazeloom.functions.parsing import parse_number
from gazeloom.functions.recode import side_to_aoi

# Message rows store this prefix and the message text in the left-eye x column.
MESSAGE_PREFIX = "# Message: "


def is_sample() -> Column:
    """Return whether a tracker row is a gaze sample."""
    return col("row_type") == "SMP"


def is_trial_sample() -> Column:
    """Return whether a row is an image-pair sample, excluding calibration and filler videos."""
    stimulus = col("stimulus")
    return is_sample() & stimulus.contains("_") & ~stimulus.contains(".avi")


def is_message() -> Column:
    """Return whether a tracker row is a message from the presentation software."""
    return (col("row_type") == "MSG") & col("l_por_x").startswith(MESSAGE_PREFIX)


def message_text() -> Column:
    """Extract the text of a message row, or null for other rows."""
    return when(is_message(), substr("l_por_x", lit(len(MESSAGE_PREFIX) + 1)))


def on_screen(value: Column, size: Column) -> Column:
    """Null out coordinates not strictly within the screen. Trackers write 0 on track loss."""
    return when((value > 0) & (value < size), value)


def off_the_border(value: Column, size: Column) -> Column:
    """Null out coordinates that are not at least one pixel inside both screen edges."""
    return when(value.between(1, size - 1), value)


def merge_eyes(left: Column, right: Column) -> Column:
    """Average both eyes' coordinates, falling back to whichever is non-null."""
    return coalesce((left + right) / 2, left, right)


def gaze_position(
    keep: Callable[[Column, Column], Column] = on_screen,
) -> dict[str, Column]:
    """Return x and y columns with a bottom-left origin. Rows must include the screen size."""
    width = col("screen_w")
    height = col("screen_h")
    x = merge_eyes(keep(parse_number("l_por_x"), width), keep(col("r_por_x"), width))
    y = merge_eyes(keep(col("l_por_y"), height), keep(col("r_por_y"), height))
    return {"x": x, "y": height - y}


def _between(value: Column, lower: Column, upper: Column) -> Column:
    return (value > lower) & (value < upper)


def classify_region_aoi(x: Column, y: Column, target_side: Column) -> Column:
    """Map a point to an AOI using the eight bounding-box columns. The left box takes precedence.

    If the target side is null, a point inside a box is labelled with that box's side.
    """

    def in_box(prefix: str) -> Column:
        in_x_range = _between(x, col(f"{prefix}_x_min"), col(f"{prefix}_x_max"))
        return in_x_range & _between(y, col(f"{prefix}_y_min"), col(f"{prefix}_y_max"))

    side = when(in_box("l"), "left").when(in_box("r"), "right")
    fallback = when(x.isNull() | y.isNull(), "missing").otherwise("other")
    return coalesce(side_to_aoi(side, target_side), side, fallback)


def topmost_box(x: Column, y: Column, boxes: Column) -> Column:
    """Return the name of the last box (name, x, y, w, h) that strictly contains the point."""

    def contains_point(box: Column) -> Column:
        left = box["x"].cast("bigint")
        bottom = box["y"].cast("bigint")
        return _between(x, left, left + box["w"]) & _between(
            y, bottom, bottom + box["h"]
        )

    return try_element_at(F.filter(boxes, contains_point), lit(-1))["name"]
