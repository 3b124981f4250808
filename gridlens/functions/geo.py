"""Inverse transverse Mercator (UTM → WGS84 latitude/longitude) as native column arithmetic.

Uses Krüger's series to fourth order in the third flattening n, as given by Karney,
"Transverse Mercator with an accuracy of a few nanometers", J. Geodesy 85 (2011); the truncation
error is far below 1e-8 degrees inside a UTM zone. Every step is a built-in Spark expression, so the
conversion runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS84 ellipsoid and UTM constants.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
UTM_K0 = 0.9996
UTM_FALSE_EASTING = 500000.0
UTM_FALSE_NORTHING_SOUTH = 10000000.0


def _series_coefficients() -> tuple[float, list[float], list[float]]:
    n = WGS84_F / (2 - WGS84_F)
    n2, n3, n4 = n * n, n ** 3, n ** 4
    big_a = WGS84_A / (1 + n) * (1 + n2 / 4 + n4 / 64)
    beta = [
        n / 2 - 2 * n2 / 3 + 37 * n3 / 96 - n4 / 360,
        n2 / 48 + n3 / 15 - 437 * n4 / 1440,
        17 * n3 / 480 - 37 * n4 / 840,
        4397 * n4 / 161280,
    ]
    delta = [
        2 * n - 2 * n2 / 3 - 2 * n3 + 116 * n4 / 45,
        7 * n2 / 3 - 8 * n3 / 5 - 227 * n4 / 45,
        56 * n3 / 15 - 136 * n4 / 35,
        4279 * n4 / 630,
    ]
    return big_a, beta, delta


def utm_to_latlon(easting: Column, northing: Column, zone: int, south: bool) -> tuple[Column, Column]:
    """Latitude and longitude in degrees of UTM coordinates in metres; null when either is null."""
    big_a, beta, delta = _series_coefficients()
    lon0 = 6.0 * zone - 183.0
    n0 = UTM_FALSE_NORTHING_SOUTH if south else 0.0
    xi = (northing - F.lit(n0)) / F.lit(UTM_K0 * big_a)
    eta = (easting - F.lit(UTM_FALSE_EASTING)) / F.lit(UTM_K0 * big_a)
    xi_p = xi
    eta_p = eta
    for j, b in enumerate(beta, start=1):
        xi_p = xi_p - F.lit(b) * F.sin(xi * (2 * j)) * F.cosh(eta * (2 * j))
        eta_p = eta_p - F.lit(b) * F.cos(xi * (2 * j)) * F.sinh(eta * (2 * j))
    chi = F.asin(F.sin(xi_p) / F.cosh(eta_p))
    phi = chi
    for j, d in enumerate(delta, start=1):
        phi = phi + F.lit(d) * F.sin(chi * (2 * j))
    latitude = F.degrees(phi)
    longitude = F.lit(lon0) + F.degrees(F.atan2(F.sinh(eta_p), F.cos(xi_p)))
    both = easting.isNotNull() & northing.isNotNull()
    return F.when(both, latitude), F.when(both, longitude)


def add_latlon(df, easting: str, northing: str, zone: int, south: bool,
               latitude: str = "latitude", longitude: str = "longitude"):
    """Add latitude and longitude columns computed from two UTM columns.

    Same series as `utm_to_latlon`, staged through intermediate columns: each intermediate is
    computed once per row and the generated code stays small.
    """
    big_a, beta, delta = _series_coefficients()
    lon0 = 6.0 * zone - 183.0
    n0 = UTM_FALSE_NORTHING_SOUTH if south else 0.0
    xi, eta = F.col("__utm_xi"), F.col("__utm_eta")
    out = df.withColumn("__utm_xi", (F.col(northing) - F.lit(n0)) / F.lit(UTM_K0 * big_a)).withColumn(
        "__utm_eta", (F.col(easting) - F.lit(UTM_FALSE_EASTING)) / F.lit(UTM_K0 * big_a))
    xi_p, eta_p = xi, eta
    for j, b in enumerate(beta, start=1):
        xi_p = xi_p - F.lit(b) * F.sin(xi * (2 * j)) * F.cosh(eta * (2 * j))
        eta_p = eta_p - F.lit(b) * F.cos(xi * (2 * j)) * F.sinh(eta * (2 * j))
    out = out.withColumn("__utm_xi_p", xi_p).withColumn("__utm_eta_p", eta_p)
    out = out.withColumn("__utm_chi", F.asin(F.sin(F.col("__utm_xi_p")) / F.cosh(F.col("__utm_eta_p"))))
    chi = F.col("__utm_chi")
    phi = chi
    for j, d in enumerate(delta, start=1):
        phi = phi + F.lit(d) * F.sin(chi * (2 * j))
    both = F.col(easting).isNotNull() & F.col(northing).isNotNull()
    lon = F.lit(lon0) + F.degrees(F.atan2(F.sinh(F.col("__utm_eta_p")), F.cos(F.col("__utm_xi_p"))))
    out = out.withColumn(latitude, F.when(both, F.degrees(phi))).withColumn(longitude, F.when(both, lon))
    return out.drop("__utm_xi", "__utm_eta", "__utm_xi_p", "__utm_eta_p", "__utm_chi")
