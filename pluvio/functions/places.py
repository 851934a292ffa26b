"""Distances between places, and a grid that finds all places within a given reach.

Cells are small enough that any two places in one cell are within reach of each other.
Rows of cells have equal height; towards the poles they hold fewer cells, so that no cell
gets narrower than it has to. To join places within reach, give one side its ``cell`` and
the other its ``cells_within_reach``, join on equality, and compare ``distance_km``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
_KM_PER_DEGREE = math.radians(EARTH_RADIUS_KM)
_ROW = 10**8  # cell numbers leave room for so many cells in a row


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def distance_km(lat_a: str | Column, lon_a: str | Column, lat_b: str | Column, lon_b: str | Column) -> Column:
    """Great-circle distance of two places given in degrees."""
    lat_a, lon_a, lat_b, lon_b = (F.radians(_col(c)) for c in (lat_a, lon_a, lat_b, lon_b))
    chord = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin((lon_b - lon_a) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt(chord), F.lit(1.0)))


class Grid:
    """Cells for places up to ``reach_km`` (at most 1000) apart."""

    def __init__(self, reach_km: float):
        if not 0 < reach_km <= 1000:
            raise ValueError("reach_km must be above 0 and at most 1000")
        self.reach_km = reach_km
        self.side_km = reach_km * 0.98 / math.sqrt(2)
        self.height = self.side_km / _KM_PER_DEGREE

    def _row(self, lat: Column) -> Column:
        return F.floor((lat + 90) / self.height)

    def _cells_in_row(self, row: Column) -> Column:
        low, high = row * self.height - 90, (row + 1) * self.height - 90
        widest = F.when((low <= 0) & (high >= 0), F.lit(0.0)).otherwise(F.least(F.abs(low), F.abs(high)))
        return F.greatest(F.lit(1), F.ceil(F.cos(F.radians(widest)) * (360 * _KM_PER_DEGREE / self.side_km)))

    def _cell(self, row: Column, lon: Column) -> Column:
        return F.floor((lon + 180) / 360 * self._cells_in_row(row))

    def cell(self, lat: str | Column, lon: str | Column) -> Column:
        """The cell a place lies in."""
        row = self._row(_col(lat))
        return row * _ROW + F.pmod(self._cell(row, _col(lon)), self._cells_in_row(row))

    def cells_within_reach(self, lat: str | Column, lon: str | Column) -> Column:
        """All cells, the place's own included, that may hold places within reach of it."""
        lat, lon = _col(lat), _col(lon)
        reach = self.reach_km / EARTH_RADIUS_KM
        degrees = math.degrees(reach) * 1.0001
        # The meridians that touch the circle around the place; at a pole it crosses all of them.
        aside = F.degrees(F.asin(F.least(F.lit(math.sin(reach)) / F.cos(F.radians(lat)), F.lit(1.0)))) * 1.0001
        aside = F.when(F.abs(lat) + degrees >= 90, F.lit(180.0)).otherwise(aside)

        def in_row(row: Column) -> Column:
            count = self._cells_in_row(row)
            first = self._cell(row, lon - aside)
            last = F.least(self._cell(row, lon + aside), first + count - 1)
            return F.transform(F.sequence(first, last), lambda c: row * _ROW + F.pmod(c, count))

        return F.flatten(F.transform(F.sequence(self._row(lat - degrees), self._row(lat + degrees)), in_row))
