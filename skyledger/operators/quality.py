"""Schema conformance, cleaning, validation rules and default values.

The target rules are written once as column expressions and reused by the
batch loader, the stand-alone file validator, the whole-table report and the
streaming quarantine, so every path applies the same checks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from skyledger.schema import (
    BRIGHTNESS_MODES, FIBER_TYPES, IDENTITY_COLUMNS, MAGNITUDE_COLUMNS,
    METADATA_COLUMNS, TARGET_COLUMNS, TARGET_FIELDS,
)


class ValidationError(ValueError):
    """A target table breaks a rule; the message starts with the rule's description."""


# ---------------------------------------------------------------------------
# Schema
# ---------------------------------------------------------------------------

def conform_schema(df: DataFrame, cast: bool = True, keep: list[str] | None = None) -> DataFrame:
    """The 36 target columns in schema order and types; extra columns are dropped.

    A missing column is a ValidationError. With ``cast`` the values are cast
    with ``try_cast`` (a non-null value that cannot be cast becomes null; see
    ``cast_failures``). ``keep`` names extra columns to carry after the 36.
    """
    missing = [c for c in TARGET_COLUMNS if c not in df.columns]
    if missing:
        raise ValidationError(f"Invalid schema: missing columns {missing}")
    cols = []
    for name, typ in TARGET_FIELDS:
        c = F.col(name)
        cols.append((c.try_cast(typ) if cast else c.cast(typ)).alias(name))
    return df.select(*cols, *[F.col(k) for k in (keep or [])])


def cast_failures(raw: DataFrame) -> Column:
    """Per row, the number of target columns whose non-null value fails to cast."""
    checks = []
    for name, typ in TARGET_FIELDS:
        if name in raw.columns:
            c = F.col(name)
            checks.append(F.when(c.isNotNull() & c.try_cast(typ).isNull(), 1).otherwise(0))
    return sum(checks, F.lit(0)) if checks else F.lit(0)


# ---------------------------------------------------------------------------
# Cleaning (rows that cannot be loaded at all)
# ---------------------------------------------------------------------------

def cleanable(df: DataFrame | None = None) -> Column:
    """Rows with a position, a brightness mode and a known upper-cased fiber type."""
    return (
        F.col("ra").isNotNull() & F.col("dec").isNotNull()
        & F.col("sky_brightness_mode").isNotNull()
        & F.coalesce(F.upper(F.col("fiber_type")).isin(FIBER_TYPES), F.lit(False))
    )


def drop_invalid(df: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Drop rows without a position or mode, or with an unknown fiber type.

    The fiber type is stored upper-cased (not trimmed). When an
    ``Observation`` is given, it reports ``n_removed`` once the result is used.
    """
    flagged = df.withColumn("_keep", cleanable())
    if observation is not None:
        flagged = flagged.observe(
            observation, F.count_if(~F.col("_keep")).alias("n_removed")
        )
    return (
        flagged.filter("_keep").drop("_keep")
        .withColumn("fiber_type", F.upper(F.col("fiber_type")))
    )


# ---------------------------------------------------------------------------
# Target rules. Numbers follow the order in which a file is checked.
# ---------------------------------------------------------------------------

def _all_null(cols: list[str]) -> Column:
    out = F.lit(True)
    for c in cols:
        out = out & F.col(c).isNull()
    return out


def bad_position() -> Column:
    ra, dec = F.col("ra"), F.col("dec")
    return ra.isNotNull() & dec.isNotNull() & (
        (ra < 0) | (ra >= 360) | (dec <= -90) | (dec >= 90)
    )


def exact_member(c: Column, values: list[str]) -> Column:
    """True only for a non-null value equal to one of ``values`` (case and spaces matter)."""
    return F.coalesce(c.isin(values), F.lit(False))


# Per-row rules 3 to 11 (rule 2, repeated ids, needs a grouping and is added by callers).
ROW_RULES: list[tuple[int, str, str]] = [
    (3, "null_request_id", "Null request_id"),
    (4, "null_mode", "Null sky_brightness_mode"),
    (5, "null_ra_dec", "Null ra/dec"),
    (6, "ra_dec_range", "Invalid ra or dec"),
    (7, "null_n_exposures_or_active", "Null 'n_exposures' or 'active'"),
    (8, "no_magnitudes", "Targets found with missing magnitudes"),
    (9, "bad_fiber", "Invalid fiber_type"),
    (10, "null_can_offset", "Null 'can_offset'"),
    (11, "bad_mode", "Invalid sky_brightness_mode"),
]


def rule_failed(rule: int) -> Column:
    """Whether a row fails one of the per-row rules 3 to 11 (exact values, no cleaning)."""
    if rule == 3:
        return F.col("request_id").isNull()
    if rule == 4:
        return F.col("sky_brightness_mode").isNull()
    if rule == 5:
        return F.col("ra").isNull() | F.col("dec").isNull()
    if rule == 6:
        return bad_position()
    if rule == 7:
        return F.col("n_exposures").isNull() | F.col("active").isNull()
    if rule == 8:
        return _all_null(MAGNITUDE_COLUMNS)
    if rule == 9:
        return ~exact_member(F.col("fiber_type"), FIBER_TYPES)
    if rule == 10:
        return F.col("can_offset").isNull()
    if rule == 11:
        return ~exact_member(F.col("sky_brightness_mode"), BRIGHTNESS_MODES)
    raise ValueError(f"no per-row rule {rule}")


def failed_row_rules() -> Column:
    """Sorted array of the per-row rule numbers (3 to 11) a row fails."""
    return F.array_compact(F.array(*[
        F.when(rule_failed(n), F.lit(n)) for n, _, _ in ROW_RULES
    ]))


def load_rejections() -> Column:
    """Reasons a cleaned, latest row is kept out of the ledger (empty when it loads)."""
    reasons = [
        ("ra_dec_range", bad_position()),
        ("null_n_exposures", F.col("n_exposures").isNull()),
        ("null_active", F.col("active").isNull()),
        ("null_can_offset", F.col("can_offset").isNull()),
        ("no_magnitudes", _all_null(MAGNITUDE_COLUMNS)),
        ("bad_mode", ~exact_member(F.col("sky_brightness_mode"), BRIGHTNESS_MODES)),
    ]
    return F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in reasons]))


def stream_reasons() -> Column:
    """Every reason a raw submitted row is quarantined, sorted ascending."""
    reasons = [
        ("null_request_id", F.col("request_id").isNull()),
        ("null_ra_dec", F.col("ra").isNull() | F.col("dec").isNull()),
        ("null_mode", F.col("sky_brightness_mode").isNull()),
        ("bad_fiber", ~F.coalesce(F.upper(F.col("fiber_type")).isin(FIBER_TYPES), F.lit(False))),
        ("ra_dec_range", bad_position()),
        ("null_n_exposures", F.col("n_exposures").isNull()),
        ("null_active", F.col("active").isNull()),
        ("null_can_offset", F.col("can_offset").isNull()),
        ("no_magnitudes", _all_null(MAGNITUDE_COLUMNS)),
        ("bad_mode", F.col("sky_brightness_mode").isNotNull()
         & ~exact_member(F.col("sky_brightness_mode"), BRIGHTNESS_MODES)),
    ]
    return F.array_sort(F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in reasons])))


def validate_targets(df: DataFrame, raise_on_failure: bool = True) -> DataFrame:
    """Check rules 2 to 11 over a whole table; one row per rule with its count.

    Returns (rule, message, n_failed). With ``raise_on_failure`` the first
    failing rule, in rule order, raises ValidationError with its message.
    Rule 1 (the schema) is checked by ``conform_schema``.
    """
    repeated = (
        df.groupBy("request_id").agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("n_failed"))
        .select(F.lit(2).alias("rule"), F.lit("Duplicate request_id").alias("message"), "n_failed")
    )
    counts = df.agg(*[F.count_if(rule_failed(n)).alias(f"r{n}") for n, _, _ in ROW_RULES])
    stack = ", ".join(f"{n}, r{n}" for n, _, _ in ROW_RULES)
    per_rule = counts.selectExpr(f"stack({len(ROW_RULES)}, {stack}) as (rule, n_failed)")
    message = F.lit(None).cast("string")
    for n, _, msg in ROW_RULES:
        message = F.when(F.col("rule") == n, F.lit(msg)).otherwise(message)
    report = repeated.unionByName(per_rule.select("rule", message.alias("message"), F.col("n_failed").cast("long")))
    if raise_on_failure:
        failing = report.filter(F.col("n_failed") > 0).orderBy("rule").limit(1).collect()
        if failing:
            row = failing[0]
            raise ValidationError(f"{row['message']}: {row['n_failed']} rows fail rule {row['rule']}")
    return report


# ---------------------------------------------------------------------------
# Defaults and splitting
# ---------------------------------------------------------------------------

def fill_defaults(df: DataFrame, night: int) -> DataFrame:
    """Fill nulls of optional columns with the ledger defaults for the given night."""
    defaults = {
        "active": F.lit(True),
        "inertial": F.lit(False),
        "observed": F.lit(False),
        "optical_prov": F.lit(""),
        "delta_ra": F.lit(0.0).cast("float"),
        "delta_dec": F.lit(0.0).cast("float"),
        "n_exposures": F.lit(1).cast("short"),
        "priority": F.lit(5).cast("short"),
        "observe_from_mjd": F.lit(night).cast("int"),
    }
    return df.withColumns({c: F.coalesce(F.col(c), v) for c, v in defaults.items()})


def loaded_defaults(df: DataFrame, night: int) -> DataFrame:
    """Defaults applied to a target as it enters the ledger; provenance becomes 'request'."""
    defaults = {
        "inertial": F.lit(False),
        "observed": F.lit(False),
        "delta_ra": F.lit(0.0).cast("float"),
        "delta_dec": F.lit(0.0).cast("float"),
        "priority": F.lit(5).cast("short"),
        "observe_from_mjd": F.lit(night).cast("int"),
    }
    out = df.withColumns({c: F.coalesce(F.col(c), v) for c, v in defaults.items()})
    return out.withColumn("optical_prov", F.lit("request"))


def split_targets(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Identity part (13 columns) and metadata part (24 columns), both keyed by request_id."""
    with_prov = df.withColumn("optical_prov", F.lit("request"))
    return with_prov.select(*IDENTITY_COLUMNS), with_prov.select(*METADATA_COLUMNS)


def complete_columns(df: DataFrame, today: dt.date, nights: tuple[int, int] = (0, 10)) -> DataFrame:
    """Widen a partial target list to the full schema with default values.

    Absent columns get: request_id 0..n-1 (dense), fiber APOGEE,
    mode bright, can_offset and observed false, one exposure, priority 5,
    active, nights from today's MJD + nights[0] to + nights[1], added today,
    everything else null. Positions are required.
    """
    from skyledger.functions.numbering import dense_numbers
    from skyledger.functions.time import mjd_of_date

    if "ra" not in df.columns or "dec" not in df.columns:
        raise ValidationError("Invalid schema: ra and dec are required")
    mjd = mjd_of_date(today)
    fill = {
        "fiber_type": F.lit("APOGEE"),
        "sky_brightness_mode": F.lit("bright"),
        "can_offset": F.lit(False),
        "observed": F.lit(False),
        "n_exposures": F.lit(1),
        "priority": F.lit(5),
        "active": F.lit(True),
        "observe_from_mjd": F.lit(mjd + nights[0]),
        "observe_until_mjd": F.lit(mjd + nights[1]),
        "added_on": F.lit(today),
    }
    out = df
    if "request_id" not in df.columns:
        order = [F.col(c) for c in df.columns]
        out = dense_numbers(out, order, 0, "request_id")
    for name, typ in TARGET_FIELDS:
        if name not in out.columns:
            out = out.withColumn(name, fill.get(name, F.lit(None)).cast(typ))
    return out.select(*[F.col(n).cast(t).alias(n) for n, t in TARGET_FIELDS])
