"""Jobs that process wide-format hand-coding sheets without a prior import."""
