"""Brightness screening: magnitude limits and bright-star masks per design mode.

A design mode sets, per instrument, lower and upper magnitude limits in ten
bands. The mode table is a fixed dimension of a dozen rows; it is turned into
one row per instrument holding an array of (mode, limits) structs and
broadcast, so each target is checked against every mode with higher-order
functions on its own row, without multiplying rows or shuffling.

Bright-star masks are HEALPix pixel sets per (mode, instrument). They grow
with the data, so they are grouped by (instrument, pixel) into the set of
masked modes and joined to targets on that key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import sky
from skyledger.functions.magnitudes import band_vector
from skyledger.schema import BAND_NAMES
from skyledger.session import staged

NO_LIMIT = -999.0
MASK_NSIDE = 2 ** 18
DEFAULT_OBSERVING_EPOCH = 2024.05
DEFAULT_CATALOG_EPOCH = 2016.0
MODE_FAMILIES = ("bright", "dark")


class MaskSourceError(FileNotFoundError):
    """The bright-star mask source is not set or does not exist."""


def mode_labels(design_modes: DataFrame) -> list[str]:
    """Design-mode labels in table order (a fixed dimension; defines the flag columns)."""
    rows = (
        design_modes.select("label", F.monotonically_increasing_id().alias("_o"))
        .orderBy("_o").collect()
    )
    return [r["label"] for r in rows]


def _instrument_limits(design_modes: DataFrame) -> DataFrame:
    """One row per (mode, instrument) with ten-element lo and hi arrays (null = no limit)."""
    def clean(c: str) -> Column:
        return F.transform(F.col(c), lambda x: F.when(x != NO_LIMIT, x))

    per = F.array(
        F.struct(F.lit("BOSS").alias("instrument"),
                 clean("boss_bright_limit_targets_min").alias("lo"),
                 clean("boss_bright_limit_targets_max").alias("hi")),
        F.struct(F.lit("APOGEE").alias("instrument"),
                 clean("apogee_bright_limit_targets_min").alias("lo"),
                 clean("apogee_bright_limit_targets_max").alias("hi")),
    )
    return design_modes.select(F.col("label").alias("mode"), F.inline(per))


def mode_limits(design_modes: DataFrame) -> DataFrame:
    """One row per (mode, instrument, band) that has a limit: (mode, instrument, band, lo, hi)."""
    bands = F.array(*[F.lit(b) for b in BAND_NAMES])
    limits = _instrument_limits(design_modes)
    return (
        limits.select("mode", "instrument", F.inline(F.arrays_zip(
            bands.alias("band"), F.col("lo").alias("lo"), F.col("hi").alias("hi"))))
        .filter(F.col("lo").isNotNull() | F.col("hi").isNotNull())
    )


def modes_by_instrument(design_modes: DataFrame) -> DataFrame:
    """(instrument, modes) where modes is the array of (mode, lo, hi) of every label, sorted by label."""
    lim = _instrument_limits(design_modes)
    return lim.groupBy("instrument").agg(
        F.array_sort(F.collect_list(F.struct("mode", "lo", "hi"))).alias("modes"))


def passes_limits(mags: Column, lo: Column, hi: Column) -> Column:
    """Every limited band has a missing magnitude or lies strictly between its limits."""
    return F.forall(F.sequence(F.lit(0), F.lit(len(BAND_NAMES) - 1)), lambda i: (
        mags[i].isNull()
        | ((lo[i].isNull() | (mags[i] > lo[i])) & (hi[i].isNull() | (mags[i] < hi[i])))
    ))


def with_mag_checks(targets: DataFrame, design_modes: DataFrame) -> DataFrame:
    """Add ``mag_checks``: array of (mode, passed) for every mode, for the target's instrument."""
    modes = F.broadcast(modes_by_instrument(design_modes))
    mags = F.col("_mags")
    return (
        targets.join(modes, targets["fiber_type"] == modes["instrument"], "left")
        .drop("instrument")
        .withColumn("_mags", band_vector())
        .withColumn("mag_checks", F.transform(
            F.coalesce(F.col("modes"), F.array().cast("array<struct<mode:string,lo:array<double>,hi:array<double>>>")),
            lambda m: F.struct(m["mode"].alias("mode"), passes_limits(mags, m["lo"], m["hi"]).alias("passed"))))
        .drop("modes", "_mags")
    )


def check_mag_limits(targets: DataFrame, design_modes: DataFrame, offsets: DataFrame | None = None) -> DataFrame:
    """One row per target and mode: (request_id, mode, passed).

    With planned ``offsets`` (see ``required_offsets``) a target passes in the
    modes in which one can be applied.
    """
    checks = with_mag_checks(targets.select("request_id", "fiber_type", *_mag_cols()), design_modes).select(
        "request_id", F.inline("mag_checks"))
    if offsets is None:
        return checks
    applied = offsets.where("flag = 0").select("request_id", "mode", F.lit(True).alias("_applied"))
    return checks.join(applied, ["request_id", "mode"], "left").select(
        "request_id", "mode", (F.col("passed") | F.coalesce("_applied", F.lit(False))).alias("passed"))


def _mag_cols() -> list[str]:
    return ["g_mag", "r_mag", "i_mag", "z_mag", "gaia_bp_mag", "gaia_g_mag", "gaia_rp_mag", "h_mag"]


# ---------------------------------------------------------------------------
# Positions: proper motion and fixed offsets
# ---------------------------------------------------------------------------

def _pm_steps(to_epoch: float, default_epoch: float, respect_inertial: bool) -> tuple[Column, Column]:
    """East and north proper-motion steps in radians from the row's epoch to ``to_epoch``."""
    has_pm = F.col("pmra").isNotNull() & F.col("pmdec").isNotNull()
    if respect_inertial:
        has_pm = has_pm & ~F.coalesce(F.col("inertial"), F.lit(False))
    years = F.lit(to_epoch) - F.coalesce(F.col("epoch").cast("double"), F.lit(default_epoch))
    scale = years / sky.MAS_PER_RAD
    east = F.when(has_pm, F.col("pmra").cast("double") * scale).otherwise(F.lit(0.0))
    north = F.when(has_pm, F.col("pmdec").cast("double") * scale).otherwise(F.lit(0.0))
    return east, north


def propagate_epoch(df: DataFrame, to_epoch: float = DEFAULT_OBSERVING_EPOCH,
                    default_epoch: float = DEFAULT_CATALOG_EPOCH,
                    respect_inertial: bool = False, out: tuple[str, str] = ("ra", "dec")) -> DataFrame:
    """Move ra, dec by proper motion (mas/yr, pmra includes cos dec) to ``to_epoch``.

    A null epoch is ``default_epoch``; if either motion is null both are 0.
    Parallax is not used. With ``respect_inertial`` inertial targets stay put.
    The moved position is written to ``out``.
    """
    east, north = _pm_steps(to_epoch, default_epoch, respect_inertial)
    return sky.with_moved_position(df, east, north, out=out)


def apply_offsets(df: DataFrame) -> DataFrame:
    """Move ra, dec by delta_ra (east) and delta_dec (north), true angles in arcsec; nulls are 0."""
    east = F.coalesce(F.col("delta_ra").cast("double"), F.lit(0.0)) / sky.ARCSEC_PER_RAD
    north = F.coalesce(F.col("delta_dec").cast("double"), F.lit(0.0)) / sky.ARCSEC_PER_RAD
    return sky.with_moved_position(df, east, north)


def healpix_index(df: DataFrame, nside: int = MASK_NSIDE, name: str = "pixel") -> DataFrame:
    return sky.with_healpix(df, nside, out=name)


# ---------------------------------------------------------------------------
# Bright-star masks
# ---------------------------------------------------------------------------

def masked_modes(masks: DataFrame) -> DataFrame:
    """(instrument, pixel, masked): the set of modes whose mask holds the pixel."""
    return masks.groupBy("instrument", "pixel").agg(F.collect_set("mode").alias("masked"))


def with_mask_hits(targets: DataFrame, masks: DataFrame, to_epoch: float = DEFAULT_OBSERVING_EPOCH,
                   nside: int = MASK_NSIDE) -> DataFrame:
    """Add ``masked``: modes whose mask for the target's instrument holds its pixel at ``to_epoch``.

    The pixel is computed from the propagated position; the stored position
    is left unchanged. One partitioned join on (instrument, pixel).
    """
    moved = propagate_epoch(targets, to_epoch, out=("_pm_ra", "_pm_dec"))
    keyed = sky.with_healpix(moved, nside, "_pm_ra", "_pm_dec", "_pixel").drop("_pm_ra", "_pm_dec")
    m = masked_modes(masks).withColumnRenamed("pixel", "_mpixel")
    joined = keyed.join(
        m, (keyed["fiber_type"] == m["instrument"]) & (keyed["_pixel"] == m["_mpixel"]), "left")
    return joined.drop("instrument", "_mpixel", "_pixel").withColumn(
        "masked", F.coalesce("masked", F.array().cast("array<string>")))


def bright_neighbour_check(targets: DataFrame, masks: DataFrame, design_modes: DataFrame,
                           to_epoch: float = DEFAULT_OBSERVING_EPOCH) -> DataFrame:
    """One row per target and mode: (request_id, mode, bn_valid); false inside a mask pixel."""
    hit = with_mask_hits(targets.select("request_id", "fiber_type", "ra", "dec", "pmra", "pmdec", "epoch"),
                         masks, to_epoch)
    return (
        hit.join(F.broadcast(modes_by_instrument(design_modes)),
                 hit["fiber_type"] == F.col("instrument"), "left")
        .select("request_id", "masked", F.explode_outer(F.col("modes.mode")).alias("mode"))
        .select("request_id", "mode", (~F.array_contains("masked", F.col("mode"))).alias("bn_valid"))
    )


def read_masks(spark, path: str | None) -> DataFrame:
    """Read the mask table (mode, instrument, pixel); an unset or absent source raises."""
    if not path:
        raise MaskSourceError("the bright-star mask source is not set")
    try:
        return spark.read.parquet(path).select("mode", "instrument", F.col("pixel").cast("long"))
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise MaskSourceError(f"bright-star mask source {path} does not exist") from exc
        raise


# ---------------------------------------------------------------------------
# Flags per design mode
# ---------------------------------------------------------------------------

def tested_in(label: str, mode: Column) -> Column:
    """A target is tested in modes whose label starts with its brightness mode; 'either' in both families."""
    family = F.lit(False)
    for fam in MODE_FAMILIES:
        family = family | F.lit(label.startswith(fam))
    return F.coalesce(F.lit(label).startswith(mode), F.lit(False)) | ((mode == "either") & family)


def flag_columns(labels: list[str]) -> list[str]:
    out = []
    for label in labels:
        out += [f"bn_{label}_valid", f"mag_lim_{label}_valid"]
    return out


def with_mode_flags(targets: DataFrame, masks: DataFrame, design_modes: DataFrame,
                    labels: list[str], to_epoch: float = DEFAULT_OBSERVING_EPOCH) -> DataFrame:
    """Add bn_<mode>_valid and mag_lim_<mode>_valid for every mode; untested modes are false."""
    df = with_mask_hits(targets, masks, to_epoch)
    df = with_mag_checks(df, design_modes)
    # mag_checks holds every label in sorted order, so a label's result is usually found by
    # position; when ``labels`` is not the full set, the lookup by name answers instead.
    position = {label: i for i, label in enumerate(sorted(labels))}
    by_name = F.map_from_entries(F.col("mag_checks"))
    mode = F.col("sky_brightness_mode")
    cols = {}
    for label in labels:
        t = tested_in(label, mode)
        check = F.get(F.col("mag_checks"), position[label])
        passed = F.coalesce(F.when(check["mode"] == F.lit(label), check["passed"]), by_name[F.lit(label)])
        cols[f"bn_{label}_valid"] = t & ~F.array_contains(F.col("masked"), F.lit(label))
        cols[f"mag_lim_{label}_valid"] = t & F.coalesce(passed, F.lit(False))
    return df.withColumns(cols).drop("masked", "mag_checks")


def enforce_limits(flagged: DataFrame, labels: list[str]) -> DataFrame:
    """(request_id, kept, failed_modes): bright or dark targets must pass every tested mode; either is kept."""
    mode = F.col("sky_brightness_mode")
    failed = F.array_sort(F.array_compact(F.array(*[
        F.when(tested_in(label, mode)
               & ~(F.col(f"bn_{label}_valid") & F.col(f"mag_lim_{label}_valid")), F.lit(label))
        for label in labels
    ])))
    return flagged.select(
        "request_id",
        ((mode == "either") | (F.size(failed) == 0)).alias("kept"),
        failed.alias("failed_modes"),
    )


def kept_targets(flagged: DataFrame, labels: list[str]) -> DataFrame:
    """request_id of the targets that ``enforce_limits`` keeps.

    The verdicts are staged before the filter. Spark would push it below the
    flags and work out every check anew for each design mode that needs it.
    """
    return staged(enforce_limits(flagged, labels).select("request_id", "kept")).filter("kept").select("request_id")


def with_planned_offsets(flagged: DataFrame, offsets: DataFrame, masks: DataFrame, labels: list[str],
                         to_epoch: float = DEFAULT_OBSERVING_EPOCH) -> DataFrame:
    """The mode flags of targets that are observed off-centre where a planned offset can be applied.

    ``flagged`` comes from ``with_mode_flags``, ``offsets`` from
    ``required_offsets``. In a mode with an applied offset the magnitude check
    passes, and the neighbour check is made where the fiber then points: the
    offset due east of the target. Adds ``offset_modes``, the tested modes with
    an applied offset.
    """
    place = flagged.select("request_id", "fiber_type", "ra", "dec", "pmra", "pmdec", "epoch")
    aimed = offsets.where("flag = 0").select("request_id", "mode", "offset").join(place, "request_id")
    aimed = sky.with_moved_position(aimed, F.col("offset") / sky.ARCSEC_PER_RAD, F.lit(0.0))
    aimed = healpix_index(propagate_epoch(aimed, to_epoch))
    masked = masks.select("mode", F.col("instrument").alias("fiber_type"), "pixel", F.lit(False).alias("clear")).distinct()
    found = aimed.join(masked, ["mode", "fiber_type", "pixel"], "left").groupBy("request_id").agg(
        F.map_from_entries(F.collect_list(F.struct("mode", F.coalesce("clear", F.lit(True))))).alias("_clear"))
    out = flagged.join(found, "request_id", "left")
    clear, flags, modes = {label: F.col("_clear")[label] for label in labels}, {}, []
    for label in sorted(labels):
        tested = tested_in(label, F.col("sky_brightness_mode"))
        flags[f"bn_{label}_valid"] = F.coalesce(tested & clear[label], F.col(f"bn_{label}_valid"))
        flags[f"mag_lim_{label}_valid"] = F.col(f"mag_lim_{label}_valid") | (tested & F.coalesce(clear[label].isNotNull(), F.lit(False)))
        modes.append(F.when(tested & clear[label].isNotNull(), F.lit(label)))
    return out.withColumns({**flags, "offset_modes": F.array_compact(F.array(*modes))}).drop("_clear")


def screen_with_offsets(flagged: DataFrame, offsets: DataFrame, masks: DataFrame, labels: list[str]) -> DataFrame:
    """(request_id, kept_centred, kept_offset, offset_modes): which rejections a planned offset cures."""
    moved = with_planned_offsets(flagged, offsets, masks, labels)
    centred = enforce_limits(flagged, labels).select("request_id", F.col("kept").alias("kept_centred"))
    return centred.join(enforce_limits(moved, labels).select("request_id", F.col("kept").alias("kept_offset")), "request_id").join(
        moved.select("request_id", "offset_modes"), "request_id")


class LimitsError(ValueError):
    """A batch holds targets that fail the brightness checks of their family."""


def discard_or_raise(flagged: DataFrame, labels: list[str], on_fail: str = "discard") -> DataFrame:
    """Drop rejected targets, or raise when ``on_fail`` is 'raise'."""
    if on_fail == "raise":
        n = staged(enforce_limits(flagged, labels).select("kept")).filter(~F.col("kept")).count()
        if n:
            raise LimitsError(f"{n} targets fail the brightness checks of their mode family")
        return flagged
    return flagged.join(kept_targets(flagged, labels), "request_id", "left_semi")


def mode_pass_rates(flagged: DataFrame, labels: list[str]) -> DataFrame:
    """Per (observatory, mode): n_tested, n_bn_pass, n_mag_pass, n_both_pass over tested targets."""
    mode = F.col("sky_brightness_mode")
    per = F.array(*[
        F.struct(F.lit(label).alias("mode"), tested_in(label, mode).alias("tested"),
                 F.col(f"bn_{label}_valid").alias("bn"), F.col(f"mag_lim_{label}_valid").alias("mag"))
        for label in labels
    ])
    return (
        flagged.select("observatory", F.inline(per))
        .filter("tested")
        .groupBy("observatory", "mode")
        .agg(F.count(F.lit(1)).alias("n_tested"), F.count_if("bn").alias("n_bn_pass"),
             F.count_if("mag").alias("n_mag_pass"), F.count_if(F.col("bn") & F.col("mag")).alias("n_both_pass"))
    )


# ---------------------------------------------------------------------------
# Pointing offsets for over-bright targets (Moffat 1969 profile inversion)
# ---------------------------------------------------------------------------

# Seeing and the largest allowed pointing offset at each site: fwhm and max in arcsec.
DEFAULT_OPTICS: dict[str, dict[str, float]] = {
    "APO": {"fwhm": 1.7, "beta": 5.0, "max_offset": 60.0},
    "LCO": {"fwhm": 1.2, "beta": 5.0, "max_offset": 60.0},
}
# Relative sky brightness by brightness mode, and the darkest sky an offset is planned for.
SKY_BRIGHTNESS: dict[str, float] = {"bright": 1.0, "dark": 0.35, "either": 1.0}
MIN_SKY_BRIGHTNESS = 0.0

# Outcome of an offset plan: applied, or why no offset is planned.
OFFSET_FLAGS: dict[str, int] = {
    "applied": 0, "not_needed": 1, "not_allowed": 2, "no_magnitude": 3,
    "sky_too_dark": 4, "too_far": 5,
}


#: Magnitudes by which a planned offset goes below a limit, which itself still fails.
OFFSET_MARGIN = 0.01


def over_bright(targets: DataFrame, design_modes: DataFrame, *keep: str) -> DataFrame:
    """Per target and mode of its instrument: ``dm``, the largest lower limit minus magnitude over
    the bands at or above a limit (null if none is), and whether the target has any magnitude."""
    df = targets.select("request_id", "fiber_type", *keep, *_mag_cols())
    modes = F.broadcast(modes_by_instrument(design_modes))
    df = df.join(modes, df["fiber_type"] == modes["instrument"], "left").withColumn("_mags", band_vector())
    excess = F.transform(F.col("modes"), lambda m: F.struct(
        m["mode"].alias("mode"),
        F.array_max(F.transform(F.sequence(F.lit(0), F.lit(len(BAND_NAMES) - 1)),
                                lambda i: F.when(F.col("_mags")[i].isNotNull() & m["lo"][i].isNotNull()
                                                 & (F.col("_mags")[i] <= m["lo"][i]),
                                                 m["lo"][i] - F.col("_mags")[i]))).alias("dm"),
        F.exists(F.col("_mags"), lambda x: x.isNotNull()).alias("has_mag"),
    ))
    return df.select("request_id", *keep, F.inline(excess))


def dimming_offset(magnitudes: Column, fwhm: Column, beta: Column) -> Column:
    """Distance (arcsec) from its centre at which a Moffat profile is fainter by so many magnitudes."""
    a = fwhm / (2.0 * F.sqrt(F.pow(F.lit(2.0), 1.0 / beta) - 1.0))
    return a * F.sqrt(F.pow(F.lit(10.0), 0.4 * magnitudes / beta) - 1.0)


def required_offsets(targets: DataFrame, design_modes: DataFrame, fwhm: float = 1.5, beta: float = 5.0,
                     max_offset: float = 10.0) -> DataFrame:
    """(request_id, mode, excess, offset, flag) of over-bright targets, under one seeing for all sites.

    Flag 0 has an offset; 1 means the target must not be offset, 2 that the offset would exceed ``max_offset``.
    """
    out = over_bright(targets, design_modes, "can_offset").where("dm is not null")
    r = dimming_offset(F.col("dm") + OFFSET_MARGIN, F.lit(fwhm), F.lit(beta))
    flag = F.when(~F.coalesce("can_offset", F.lit(False)), 1).when(r > max_offset, 2).otherwise(0)
    return out.select("request_id", "mode", F.col("dm").alias("excess"),
                      F.when(flag == 0, r).otherwise(0.0).alias("offset"), flag.alias("flag"))


def plan_offsets(targets: DataFrame, design_modes: DataFrame,
                 optics: dict[str, dict[str, float]] | None = None) -> DataFrame:
    """Per target and mode: the RA offset (arcsec) that dims the target below the mode's lower limits.

    The largest excess over the limited bands, and a small margin, must be lost
    in the site's seeing. The sky level is that of the mode's family. ``targets``
    needs an ``observatory`` column. Returns (request_id, mode, offset_ra, offset_dec, flag).
    """
    optics = optics or DEFAULT_OPTICS
    out = over_bright(targets, design_modes, "observatory", "can_offset")

    def site_value(key: str) -> Column:
        expr = F.lit(None).cast("double")
        for site, o in optics.items():
            expr = F.when(F.col("observatory") == site, F.lit(o[key])).otherwise(expr)
        return expr

    fwhm, beta, max_off = site_value("fwhm"), site_value("beta"), site_value("max_offset")
    r = dimming_offset(F.col("dm") + OFFSET_MARGIN, fwhm, beta)
    sky_level = F.lit(None).cast("double")
    for name, level in SKY_BRIGHTNESS.items():
        sky_level = F.when(F.col("mode").startswith(name), F.lit(level)).otherwise(sky_level)
    flag = (
        F.when(~F.col("has_mag"), F.lit(OFFSET_FLAGS["no_magnitude"]))
        .when(F.col("dm").isNull(), F.lit(OFFSET_FLAGS["not_needed"]))
        .when(~F.coalesce(F.col("can_offset"), F.lit(False)), F.lit(OFFSET_FLAGS["not_allowed"]))
        .when(sky_level <= MIN_SKY_BRIGHTNESS, F.lit(OFFSET_FLAGS["sky_too_dark"]))
        .when(r > max_off, F.lit(OFFSET_FLAGS["too_far"]))
        .otherwise(F.lit(OFFSET_FLAGS["applied"]))
    )
    return out.select(
        "request_id", "mode",
        F.when(flag == 0, r).otherwise(F.lit(0.0)).alias("offset_ra"),
        F.lit(0.0).alias("offset_dec"),
        flag.cast("int").alias("flag"),
    )
