"""Column lists and types of the target ledger.

A submitted target is a fixed row of 36 columns. Raw drop files add two
delivery columns (where the row came from and when it arrived). On load a
target is split into an identity part, which never changes once stored, and a
metadata part, which is replaced by newer submissions.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 36 submission columns, in schema order, with their Spark types.
TARGET_FIELDS: list[tuple[str, T.DataType]] = [
    ("request_id", T.LongType()),
    ("program", T.StringType()),
    ("fiber_type", T.StringType()),
    ("catalogid", T.LongType()),
    ("sky_id", T.LongType()),
    ("gaia_dr3_source_id", T.LongType()),
    ("twomass_pts_key", T.IntegerType()),
    ("sky_brightness_mode", T.StringType()),
    ("ra", T.DoubleType()),
    ("dec", T.DoubleType()),
    ("pmra", T.FloatType()),
    ("pmdec", T.FloatType()),
    ("epoch", T.FloatType()),
    ("parallax", T.FloatType()),
    ("lambda_eff", T.FloatType()),
    ("u_mag", T.FloatType()),
    ("g_mag", T.FloatType()),
    ("r_mag", T.FloatType()),
    ("i_mag", T.FloatType()),
    ("z_mag", T.FloatType()),
    ("optical_prov", T.StringType()),
    ("gaia_bp_mag", T.FloatType()),
    ("gaia_rp_mag", T.FloatType()),
    ("gaia_g_mag", T.FloatType()),
    ("h_mag", T.FloatType()),
    ("delta_ra", T.FloatType()),
    ("delta_dec", T.FloatType()),
    ("can_offset", T.BooleanType()),
    ("inertial", T.BooleanType()),
    ("n_exposures", T.ShortType()),
    ("priority", T.ShortType()),
    ("active", T.BooleanType()),
    ("observe_from_mjd", T.IntegerType()),
    ("observe_until_mjd", T.IntegerType()),
    ("observed", T.BooleanType()),
    ("added_on", T.DateType()),
]

TARGET_COLUMNS: list[str] = [name for name, _ in TARGET_FIELDS]
TARGET_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TARGET_FIELDS])

# Delivery columns carried by raw submissions: the drop file and the arrival instant.
DELIVERY_FIELDS: list[tuple[str, T.DataType]] = [
    ("source_file", T.StringType()),
    ("received_at", T.TimestampType()),
]
RAW_COLUMNS: list[str] = TARGET_COLUMNS + [n for n, _ in DELIVERY_FIELDS]
RAW_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in TARGET_FIELDS + DELIVERY_FIELDS]
)

# Identity part: the 13 columns that are fixed once a target is stored.
IDENTITY_COLUMNS: list[str] = [
    "request_id", "program", "fiber_type", "catalogid", "sky_id",
    "gaia_dr3_source_id", "twomass_pts_key", "ra", "dec", "pmra", "pmdec",
    "epoch", "parallax",
]
# Columns compared when looking for identity drift (the identity part without the key).
DRIFT_COLUMNS: list[str] = IDENTITY_COLUMNS[1:]

# Metadata part: the key plus the 23 remaining submission columns.
METADATA_COLUMNS: list[str] = ["request_id"] + [
    c for c in TARGET_COLUMNS if c not in IDENTITY_COLUMNS
]
# Stored metadata keeps everything but added_on, and a modification stamp.
STORED_METADATA_COLUMNS: list[str] = [c for c in METADATA_COLUMNS if c != "added_on"]

# The nine magnitude columns a target may carry (at least one is required).
MAGNITUDE_COLUMNS: list[str] = [
    "u_mag", "g_mag", "r_mag", "i_mag", "z_mag",
    "gaia_bp_mag", "gaia_rp_mag", "gaia_g_mag", "h_mag",
]

# Ten-band vector used for brightness limits, in band order g, r, i, z, bp, G, rp, J, H, K.
# J and K have no submission column and are always missing.
BAND_NAMES: list[str] = ["g", "r", "i", "z", "bp", "gaia_g", "rp", "j", "h", "k"]
BAND_SOURCE_COLUMNS: list[str | None] = [
    "g_mag", "r_mag", "i_mag", "z_mag", "gaia_bp_mag", "gaia_g_mag",
    "gaia_rp_mag", None, "h_mag", None,
]

# Placeholder magnitudes that mean "missing", compared as 32-bit floats.
MAGNITUDE_PLACEHOLDERS: list[float] = [-999.0, -9999.0, 999.0, 0.0, 99.9]

FIBER_TYPES: list[str] = ["APOGEE", "BOSS"]
BRIGHTNESS_MODES: list[str] = ["bright", "dark", "either"]

# Observing sites by observatory key.
SITES: dict[int, str] = {0: "APO", 1: "LCO"}

# Columns of the nightly export that come from the target, in output order.
EXPORT_TARGET_COLUMNS: list[str] = [
    "request_id", "fiber_type", "catalogid", "sky_id", "program", "ra", "dec",
    "pmra", "pmdec", "epoch", "g_mag", "r_mag", "i_mag", "z_mag", "h_mag",
    "gaia_g_mag", "gaia_bp_mag", "gaia_rp_mag", "optical_prov", "delta_ra",
    "delta_dec", "can_offset", "inertial", "sky_brightness_mode",
    "n_exposures", "observe_from_mjd", "observe_until_mjd",
]
FIELD_COLUMNS: list[str] = [
    "field_id", "field_ra", "field_dec", "observatory", "field_separation",
]

STACKED_ID_COLUMNS: list[str] = [
    "catalogid21", "catalogid25", "catalogid31", "ra_sky_id", "dec_sky_id",
    "sky_id", "last_updated",
]
STACKED_ID_SCHEMA = T.StructType([
    T.StructField("catalogid21", T.LongType()),
    T.StructField("catalogid25", T.LongType()),
    T.StructField("catalogid31", T.LongType()),
    T.StructField("ra_sky_id", T.DoubleType()),
    T.StructField("dec_sky_id", T.DoubleType()),
    T.StructField("sky_id", T.LongType()),
    T.StructField("last_updated", T.DateType()),
])
FLAT_ID_SCHEMA = T.StructType([
    T.StructField("sky_id", T.LongType()),
    T.StructField("catalogid", T.LongType()),
    T.StructField("version_id", T.ShortType()),
    T.StructField("ra_sky_id", T.DoubleType()),
    T.StructField("dec_sky_id", T.DoubleType()),
    T.StructField("n_associated", T.ShortType()),
    T.StructField("ra_catalogid", T.DoubleType()),
    T.StructField("dec_catalogid", T.DoubleType()),
    T.StructField("rank", T.IntegerType()),
])
FLAT_ID_COLUMNS: list[str] = [f.name for f in FLAT_ID_SCHEMA.fields]

CATALOG_COLUMNS: list[str] = [
    "catalogid", "iauname", "ra", "dec", "pmra", "pmdec", "parallax", "lead",
    "version_id",
]
LINK_COLUMNS: list[str] = [
    "catalogid", "target_id", "version_id", "distance", "best", "survey",
]
