"""Wind direction expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The eight compass points, clockwise from north at 45 degree steps.
COMPASS_POINTS = ["N", "NE", "E", "SE", "S", "SW", "W", "NW"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def direction_bin(deg: str | Column = "wind_direction_avg", width: int = 10) -> Column:
    """Direction truncated down to a multiple of ``width`` degrees.

    Truncation, not rounding: 19 falls in bin 10 and 359 in bin 350, while 360
    keeps a bin of its own. A null direction gives a null bin.
    """
    return (F.floor(_col(deg) / width) * width).cast("long")


def compass_point(deg: str | Column = "wind_direction_avg") -> Column:
    """Nearest of the eight compass points; null for a null direction.

    The sector of N spans 337.5 up to 22.5 degrees, so 22 is N, 23 NE, 337 NW,
    338 N and 360 N. ``get`` returns null for a null index.
    """
    index = F.pmod(F.floor((_col(deg) + 22.5) / 45), F.lit(8)).cast("int")
    return F.get(F.array(*[F.lit(p) for p in COMPASS_POINTS]), index)
