"""Column expressions shared by the reports. All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from pluvio.functions.time import calendar_parts, date_text, local_date, shift_days, time_gap_seconds
from pluvio.functions.wind import COMPASS_POINTS, compass_point, direction_bin

__all__ = [
    "COMPASS_POINTS",
    "calendar_parts",
    "compass_point",
    "date_text",
    "direction_bin",
    "local_date",
    "shift_days",
    "time_gap_seconds",
]
