"""Spherical geometry as native Spark column expressions.

Everything here builds ``Column`` expressions, so it runs inside whole-stage
code generation: great-circle distance, moving a position along the sky,
HEALPix ring-scheme pixel ids, and the zone/cell keys used by cone joins.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ARCSEC_PER_DEG = 3600.0
MAS_PER_RAD = 180.0 / math.pi * 3600.0 * 1000.0
ARCSEC_PER_RAD = 180.0 / math.pi * 3600.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def separation_deg(ra1, dec1, ra2, dec2) -> Column:
    """Great-circle distance in degrees by the haversine formula (precise at arcsec scales)."""
    r1, d1 = F.radians(_col(ra1)), F.radians(_col(dec1))
    r2, d2 = F.radians(_col(ra2)), F.radians(_col(dec2))
    h = F.pow(F.sin((d2 - d1) / 2.0), 2) + F.cos(d1) * F.cos(d2) * F.pow(F.sin((r2 - r1) / 2.0), 2)
    return F.degrees(2.0 * F.asin(F.sqrt(F.least(F.lit(1.0), h))))


def separation_arcsec(ra1, dec1, ra2, dec2) -> Column:
    return separation_deg(ra1, dec1, ra2, dec2) * ARCSEC_PER_DEG


def move_position(ra, dec, east_rad, north_rad) -> tuple[Column, Column]:
    """Move (ra, dec) along a great circle by an east and a north step, both in radians.

    The step direction is taken in the tangent plane at the start point; the
    total angle moved is sqrt(east^2 + north^2). Returns (ra, dec) in degrees
    with ra in [0, 360).
    """
    a, d = F.radians(_col(ra)), F.radians(_col(dec))
    xi, eta = _col(east_rad), _col(north_rad)
    rho = F.sqrt(xi * xi + eta * eta)
    # sin(rho)/rho, with its limit 1 at rho = 0
    sinc = F.when(rho > 1e-12, F.sin(rho) / rho).otherwise(F.lit(1.0) - rho * rho / 6.0)
    cosr = F.cos(rho)
    cos_a, sin_a, cos_d, sin_d = F.cos(a), F.sin(a), F.cos(d), F.sin(d)
    # unit vector, east and north unit vectors at the start point
    x = cos_d * cos_a * cosr + (-sin_a * xi - sin_d * cos_a * eta) * sinc
    y = cos_d * sin_a * cosr + (cos_a * xi - sin_d * sin_a * eta) * sinc
    z = sin_d * cosr + (cos_d * eta) * sinc
    new_ra = F.pmod(F.degrees(F.atan2(y, x)), F.lit(360.0))
    new_ra = F.when(new_ra >= 360.0, new_ra - 360.0).otherwise(new_ra)
    new_dec = F.degrees(F.atan2(z, F.sqrt(x * x + y * y)))
    return new_ra, new_dec


def healpix_ring(ra, dec, nside: int) -> Column:
    """HEALPix ring-scheme pixel index (Gorski et al. 2005) as a 64-bit integer.

    Uses the equatorial and polar-cap formulas of the ring scheme. In the caps
    1 - |sin(dec)| is computed as 2 sin^2(colatitude / 2) to keep precision
    near the poles.
    """
    n = F.lit(nside).cast("long")
    nd = float(nside)
    ra_c, dec_c = _col(ra), _col(dec)
    z = F.sin(F.radians(dec_c))
    za = F.abs(z)
    t = F.pmod(ra_c / 90.0, F.lit(4.0))
    # equatorial belt
    temp1 = nd * (0.5 + t)
    temp2 = nd * z * 0.75
    jp = F.floor(temp1 - temp2).cast("long")
    jm = F.floor(temp1 + temp2).cast("long")
    ring_eq = n + 1 + jp - jm
    kshift = F.lit(1) - F.pmod(ring_eq, F.lit(2))
    ip_eq = F.pmod(F.floor((jp + jm - n + kshift + 1) / 2.0).cast("long"), 4 * n)
    pix_eq = 2 * n * (n - 1) + 4 * n * (ring_eq - 1) + ip_eq
    # polar caps
    colat_half = F.radians(F.lit(90.0) - F.abs(dec_c)) / 2.0
    s = nd * math.sqrt(6.0) * F.sin(colat_half)  # nside * sqrt(3 (1 - |z|))
    f = t - F.floor(t)
    jp_c = F.floor(f * s).cast("long")
    jm_c = F.floor((F.lit(1.0) - f) * s).cast("long")
    ring_c = jp_c + jm_c + 1
    ip_c = F.pmod(F.floor(t * ring_c).cast("long"), 4 * ring_c)
    npix = 12 * n * n
    pix_north = 2 * ring_c * (ring_c - 1) + ip_c
    pix_south = npix - 2 * ring_c * (ring_c + 1) + ip_c
    pix_cap = F.when(z > 0, pix_north).otherwise(pix_south)
    return F.when(za <= 2.0 / 3.0, pix_eq).otherwise(pix_cap).cast("long")


# ---------------------------------------------------------------------------
# Zones and cells for cone joins (Gray, Nieto-Santisteban and Szalay 2006).
#
# The sky is cut into declination zones of height h and each zone into RA
# cells about h wide. A stored point has exactly one cell; a probe of radius
# r <= h is expanded to every cell its circle may touch, so an equi-join on
# the cell key followed by an exact distance filter finds every pair.
# ---------------------------------------------------------------------------

def _zone_count(height_deg: float) -> int:
    return int(math.ceil(180.0 / height_deg))


def zone_of(dec, height_deg: float) -> Column:
    nz = _zone_count(height_deg)
    z = F.floor((_col(dec) + 90.0) / height_deg).cast("int")
    return F.least(F.greatest(z, F.lit(0)), F.lit(nz - 1))


def _cells_in_zone(zone: Column, height_deg: float) -> Column:
    """Number of RA cells of a zone: floor(360 cos(d) / h) at its edge nearest a pole."""
    lo = zone.cast("double") * height_deg - 90.0
    hi = F.least(lo + height_deg, F.lit(90.0))
    edge = F.greatest(F.abs(lo), F.abs(hi))
    n = F.floor(F.lit(360.0) * F.cos(F.radians(edge)) / height_deg).cast("int")
    return F.greatest(n, F.lit(1))


def cell_key(ra, dec, height_deg: float) -> Column:
    """The single cell key of a stored point."""
    z = zone_of(dec, height_deg)
    nc = _cells_in_zone(z, height_deg)
    c = F.floor(F.pmod(_col(ra), F.lit(360.0)) / 360.0 * nc).cast("int")
    c = F.least(c, nc - 1)
    return z.cast("long") * 4294967296 + c


def probe_cell_keys(ra, dec, radius_deg: float, height_deg: float) -> Column:
    """All cell keys a circle of the given radius around (ra, dec) may touch, as an array."""
    assert radius_deg <= height_deg
    nz = _zone_count(height_deg)
    dec_c, ra_c = _col(dec), F.pmod(_col(ra), F.lit(360.0))
    z_lo = zone_of(dec_c - radius_deg, height_deg)
    z_hi = zone_of(dec_c + radius_deg, height_deg)
    zones = F.sequence(z_lo, z_hi)
    # RA half-width of the circle; the whole circle of RA near a pole
    cosd = F.cos(F.radians(dec_c))
    near_pole = (F.abs(dec_c) + radius_deg) >= 89.999999
    half = F.when(near_pole, F.lit(180.0)).otherwise(
        F.degrees(F.asin(F.least(F.lit(1.0), F.lit(math.sin(math.radians(radius_deg))) / cosd)))
    )
    full = near_pole | (half >= 180.0)

    def cells_for(zone: Column) -> Column:
        nc = _cells_in_zone(zone, height_deg)
        width = F.lit(360.0) / nc
        c_lo = F.floor((ra_c - half) / width).cast("int")
        c_hi = F.floor((ra_c + half) / width).cast("int")
        span = F.least(c_hi - c_lo, nc - 1)
        all_cells = F.sequence(F.lit(0), nc - 1)
        some = F.transform(F.sequence(F.lit(0), span), lambda k: F.pmod(c_lo + k, nc))
        cells = F.when(full | (c_hi - c_lo + 1 >= nc), all_cells).otherwise(some)
        return F.transform(F.array_distinct(cells), lambda c: zone.cast("long") * 4294967296 + c)

    del nz
    return F.flatten(F.transform(zones, cells_for))


# ---------------------------------------------------------------------------
# Staged versions. Intermediate values are added as columns, one projection
# per step, so each value is computed once per row and the expression trees
# stay small even when the inputs are themselves long expressions.
# ---------------------------------------------------------------------------

def with_moved_position(df: DataFrame, east_rad: Column, north_rad: Column,
                        ra: str = "ra", dec: str = "dec",
                        out: tuple[str, str] = ("ra", "dec")) -> DataFrame:
    """``move_position`` applied to a DataFrame, writing the result to ``out``."""
    t = df.withColumns({
        "_mv_a": F.radians(F.col(ra)), "_mv_d": F.radians(F.col(dec)),
        "_mv_xi": east_rad.cast("double"), "_mv_eta": north_rad.cast("double"),
    })
    t = t.withColumn("_mv_rho", F.sqrt(F.col("_mv_xi") ** 2 + F.col("_mv_eta") ** 2))
    rho = F.col("_mv_rho")
    t = t.withColumns({
        "_mv_sinc": F.when(rho > 1e-12, F.sin(rho) / rho).otherwise(F.lit(1.0) - rho * rho / 6.0),
        "_mv_cosr": F.cos(rho),
        "_mv_ca": F.cos("_mv_a"), "_mv_sa": F.sin("_mv_a"),
        "_mv_cd": F.cos("_mv_d"), "_mv_sd": F.sin("_mv_d"),
    })
    c = F.col
    t = t.withColumns({
        "_mv_x": c("_mv_cd") * c("_mv_ca") * c("_mv_cosr")
        + (-c("_mv_sa") * c("_mv_xi") - c("_mv_sd") * c("_mv_ca") * c("_mv_eta")) * c("_mv_sinc"),
        "_mv_y": c("_mv_cd") * c("_mv_sa") * c("_mv_cosr")
        + (c("_mv_ca") * c("_mv_xi") - c("_mv_sd") * c("_mv_sa") * c("_mv_eta")) * c("_mv_sinc"),
        "_mv_z": c("_mv_sd") * c("_mv_cosr") + c("_mv_cd") * c("_mv_eta") * c("_mv_sinc"),
    })
    t = t.withColumn("_mv_ra", F.pmod(F.degrees(F.atan2(c("_mv_y"), c("_mv_x"))), F.lit(360.0)))
    t = t.withColumns({
        out[0]: F.when(c("_mv_ra") >= 360.0, c("_mv_ra") - 360.0).otherwise(c("_mv_ra")),
        out[1]: F.degrees(F.atan2(c("_mv_z"), F.sqrt(c("_mv_x") ** 2 + c("_mv_y") ** 2))),
    })
    return t.drop(*[x for x in t.columns if x.startswith("_mv_")])


def with_healpix(df: DataFrame, nside: int, ra: str = "ra", dec: str = "dec",
                 out: str = "pixel") -> DataFrame:
    """``healpix_ring`` applied to a DataFrame, writing the pixel to ``out``."""
    t = df.withColumns({"_hp_ra": F.col(ra).cast("double"), "_hp_dec": F.col(dec).cast("double")})
    return t.withColumn(out, healpix_ring(F.col("_hp_ra"), F.col("_hp_dec"), nside)).drop("_hp_ra", "_hp_dec")
