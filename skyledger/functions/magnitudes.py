"""Magnitude handling: placeholder detection and the ten-band vector."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.schema import BAND_SOURCE_COLUMNS, MAGNITUDE_PLACEHOLDERS


def is_placeholder(c: Column) -> Column:
    """True when a magnitude equals, as a 32-bit float, one of the placeholder values."""
    as_float = c.cast("float")
    return as_float.isin([F.lit(v).cast("float") for v in MAGNITUDE_PLACEHOLDERS])


def usable(c: Column) -> Column:
    """The magnitude widened to double, or null when it is null, NaN or a placeholder."""
    bad = c.isNull() | F.isnan(c) | is_placeholder(c)
    return F.when(bad, F.lit(None).cast("double")).otherwise(c.cast("double"))


def band_vector() -> Column:
    """Ten-band magnitude array in order g, r, i, z, bp, G, rp, J, H, K; missing values null."""
    parts = [
        usable(F.col(src)) if src else F.lit(None).cast("double")
        for src in BAND_SOURCE_COLUMNS
    ]
    return F.array(*parts)


def incomplete(mags: Column) -> Column:
    """True when any band except J and K is missing."""
    idx = [i for i, src in enumerate(BAND_SOURCE_COLUMNS) if src]
    return F.exists(F.array(*[mags[i] for i in idx]), lambda m: m.isNull())
