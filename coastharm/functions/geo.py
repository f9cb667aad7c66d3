"""Inverse transverse Mercator as Spark column expressions.

Station positions arrive as SWEREF 99 TM (EPSG:3006) easting and northing.
SWEREF 99 TM is a transverse Mercator grid on the GRS 80 ellipsoid with
central meridian 15 degrees E, scale 0.9996, false easting 500 000 m and
false northing 0; its datum is taken as WGS 84.  The inverse uses Krüger's
series to fourth order in the third flattening ``n`` (Karney, "Transverse
Mercator with an accuracy of a few nanometers", J. Geodesy 2011), followed by
the conformal-to-geodetic latitude series in ``e^2``.  Everything stays in
the JVM, so a projection over billions of rows is a whole-stage-codegen
expression rather than a Python call per point.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TransverseMercator:
    semi_major: float = 6378137.0
    inverse_flattening: float = 298.257222101
    scale: float = 0.9996
    central_meridian: float = 15.0
    false_easting: float = 500000.0
    false_northing: float = 0.0

    def constants(self) -> dict[str, float]:
        f = 1.0 / self.inverse_flattening
        n = f / (2.0 - f)
        e2 = f * (2.0 - f)
        rect = self.semi_major / (1.0 + n) * (1.0 + n**2 / 4.0 + n**4 / 64.0)
        return {
            "kR": self.scale * rect,
            "d1": n / 2.0 - 2.0 * n**2 / 3.0 + 37.0 * n**3 / 96.0 - n**4 / 360.0,
            "d2": n**2 / 48.0 + n**3 / 15.0 - 437.0 * n**4 / 1440.0,
            "d3": 17.0 * n**3 / 480.0 - 37.0 * n**4 / 840.0,
            "d4": 4397.0 * n**4 / 161280.0,
            "A": e2 + e2**2 + e2**3 + e2**4,
            "B": -(7.0 * e2**2 + 17.0 * e2**3 + 30.0 * e2**4) / 6.0,
            "C": (224.0 * e2**3 + 889.0 * e2**4) / 120.0,
            "D": -4279.0 * e2**4 / 1260.0,
        }


SWEREF99_TM = TransverseMercator()


def inverse_tm_numpy(easting, northing, grid: TransverseMercator = SWEREF99_TM):
    """The same series in NumPy, for checks and small lookups."""
    import numpy as np

    k = grid.constants()
    x = (np.asarray(northing, dtype=float) - grid.false_northing) / k["kR"]
    y = (np.asarray(easting, dtype=float) - grid.false_easting) / k["kR"]
    big_x, big_y = x.copy(), y.copy()
    for j, d in enumerate((k["d1"], k["d2"], k["d3"], k["d4"]), start=1):
        big_x -= d * np.sin(2 * j * x) * np.cosh(2 * j * y)
        big_y -= d * np.cos(2 * j * x) * np.sinh(2 * j * y)
    p = np.arcsin(np.sin(big_x) / np.cosh(big_y))
    s = np.sin(p) ** 2
    lat = np.degrees(p + np.sin(p) * np.cos(p) * (k["A"] + k["B"] * s + k["C"] * s**2 + k["D"] * s**3))
    lon = grid.central_meridian + np.degrees(np.arctan(np.sinh(big_y) / np.cos(big_x)))
    return lat, lon


def reproject(
    df: DataFrame,
    easting: str = "e",
    northing: str = "n",
    latitude: str = "latitude",
    longitude: str = "longitude",
    grid: TransverseMercator = SWEREF99_TM,
) -> DataFrame:
    """Add WGS 84 ``latitude`` and ``longitude`` computed from grid coordinates.

    The series is evaluated in three projections (normalised coordinates,
    conformal coordinates, latitude/longitude) so that each expression tree
    stays small.  NULL input gives NULL output.
    """
    k = grid.constants()
    x0, y0 = "__tm_x", "__tm_y"
    bx, by, bp = "__tm_X", "__tm_Y", "__tm_p"
    out = df.withColumns(
        {
            x0: (F.col(northing) - F.lit(grid.false_northing)) / F.lit(k["kR"]),
            y0: (F.col(easting) - F.lit(grid.false_easting)) / F.lit(k["kR"]),
        }
    )
    cx, cy = F.col(x0), F.col(y0)
    terms = list(enumerate((k["d1"], k["d2"], k["d3"], k["d4"]), start=1))
    sum_x = sum((F.lit(d) * F.sin(F.lit(2.0 * j) * cx) * F.cosh(F.lit(2.0 * j) * cy) for j, d in terms), F.lit(0.0))
    sum_y = sum((F.lit(d) * F.cos(F.lit(2.0 * j) * cx) * F.sinh(F.lit(2.0 * j) * cy) for j, d in terms), F.lit(0.0))
    out = out.withColumns({bx: cx - sum_x, by: cy - sum_y})
    out = out.withColumn(bp, F.asin(F.sin(F.col(bx)) / F.cosh(F.col(by))))
    p = F.col(bp)
    s = F.sin(p) * F.sin(p)
    series = F.lit(k["A"]) + F.lit(k["B"]) * s + F.lit(k["C"]) * s * s + F.lit(k["D"]) * s * s * s
    lat = F.degrees(p + F.sin(p) * F.cos(p) * series)
    lon = F.lit(grid.central_meridian) + F.degrees(F.atan(F.sinh(F.col(by)) / F.cos(F.col(bx))))
    return out.withColumns({latitude: lat, longitude: lon}).drop(x0, y0, bx, by, bp)


def planar_distance(e1: Column, n1: Column, e2: Column, n2: Column) -> Column:
    """Euclidean distance in grid metres."""
    return F.sqrt(F.pow(e2 - e1, 2) + F.pow(n2 - n1, 2))


__all__ = ["TransverseMercator", "SWEREF99_TM", "reproject", "inverse_tm_numpy", "planar_distance"]
