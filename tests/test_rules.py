"""Target rules, cleaning, deduplication and brightness checks on hand-made rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rows import frame, row
from skyledger.functions.magnitudes import band_vector
from skyledger.operators import load, quality, screening
from skyledger.plans import ledger as L
from skyledger.schema import TARGET_COLUMNS
from skyledger.sources.tables import read_targets

FAULTS = [
    ("Duplicate request_id", [row(request_id=1), row(request_id=1, ra=11.0)]),
    ("Null request_id", [row(request_id=None)]),
    ("Null sky_brightness_mode", [row(sky_brightness_mode=None)]),
    ("Null ra/dec", [row(ra=None)]),
    ("Invalid ra or dec", [row(ra=360.0)]),
    ("Invalid ra or dec", [row(dec=90.0)]),
    ("Null 'n_exposures' or 'active'", [row(n_exposures=None)]),
    ("Null 'n_exposures' or 'active'", [row(active=None)]),
    ("Targets found with missing magnitudes", [row(g_mag=None, h_mag=None)]),
    ("Invalid fiber_type", [row(fiber_type="boss")]),
    ("Null 'can_offset'", [row(can_offset=None)]),
    ("Invalid sky_brightness_mode", [row(sky_brightness_mode="grey")]),
]


@pytest.mark.parametrize("message,rows", FAULTS)
def test_single_fault_raises_with_its_message(spark, message, rows):
    df = quality.conform_schema(frame(spark, *rows))
    with pytest.raises(quality.ValidationError, match="^" + message.replace("(", r"\(").replace(")", r"\)")):
        quality.validate_targets(df)


def test_valid_batch_passes(spark):
    report = quality.validate_targets(quality.conform_schema(frame(spark, row(request_id=1), row(request_id=2))))
    assert {r["rule"]: r["n_failed"] for r in report.collect()} == {n: 0 for n in range(2, 12)}


def test_missing_column_is_a_schema_error(spark):
    with pytest.raises(quality.ValidationError, match="^Invalid schema"):
        quality.conform_schema(frame(spark, row()).drop("dec"))


def test_csv_with_bad_value_and_reordered_columns(spark, work):
    df = frame(spark, row(request_id=5), row(request_id=6))
    cols = list(reversed(df.columns)) + []
    good = f"{work}/good.csv"
    df.select(*cols).withColumn("extra", F.lit("x")).coalesce(1).write.option("header", True).csv(good)
    out = read_targets(spark, good, cast=True)
    assert out.columns == TARGET_COLUMNS
    assert sorted(r["request_id"] for r in out.collect()) == [5, 6]
    bad = f"{work}/bad.csv"
    # A deliberately corrupted magnitude, made up for the test.
    df.withColumn("g_mag", F.lit("hello")).coalesce(1).write.option("header", True).csv(bad)
    with pytest.raises(quality.ValidationError):
        read_targets(spark, bad, cast=True)
    with pytest.raises(ValueError):
        read_targets(spark, f"{work}/targets.json")


def test_drop_invalid_upper_cases_without_trimming(spark):
    df = frame(spark, row(request_id=1, fiber_type="boss"), row(request_id=2, fiber_type=" BOSS"),
               row(request_id=3, fiber_type=""), row(request_id=4, fiber_type=None),
               row(request_id=5, fiber_type="Apogee"), row(request_id=6, sky_brightness_mode=None))
    out = {r["request_id"]: r["fiber_type"] for r in quality.drop_invalid(df).collect()}
    assert out == {1: "BOSS", 5: "APOGEE"}


def test_dedup_latest_null_added_on_is_oldest(spark):
    df = frame(spark,
               row(request_id=1, added_on=None, ra=1.0),
               row(request_id=1, added_on=dt.date(2024, 1, 1), ra=2.0),
               row(request_id=1, added_on=dt.date(2024, 1, 1), ra=3.0,
                   received_at=dt.datetime(2024, 1, 11, tzinfo=dt.timezone.utc)),
               row(request_id=None, ra=4.0))
    out = load.dedup_latest(df).collect()
    assert len(out) == 1 and out[0]["ra"] == 3.0


def test_load_quarantines_latest_row_even_if_older_row_is_valid(spark):
    df = frame(spark, row(request_id=1, added_on=dt.date(2024, 1, 1)),
               row(request_id=1, added_on=dt.date(2024, 1, 2), can_offset=None),
               row(request_id=2, inertial=None, priority=None))
    out = {r["request_id"]: r for r in L.load_targets(df, 60340).collect()}
    assert set(out) == {2}
    assert out[2]["priority"] == 5 and out[2]["inertial"] is False and out[2]["optical_prov"] == "request"
    assert out[2]["observe_from_mjd"] == 60340


def test_placeholder_magnitudes_are_missing(spark):
    vals = [-999.0, -9999.0, 999.0, 0.0, 99.9, float("nan"), None, 17.5]
    df = frame(spark, *[row(request_id=i, g_mag=v) for i, v in enumerate(vals)])
    got = [r["m"][0] for r in df.select("request_id", band_vector().alias("m")).orderBy("request_id").collect()]
    assert got[:7] == [None] * 7 and got[7] == 17.5


def _modes(spark, lo_boss, hi_boss):
    none = [-999.0] * 10
    return spark.createDataFrame(
        [("bright_test", lo_boss, hi_boss, none, none), ("bright_test_eng", none, none, none, none),
         ("dark_test", none, none, none, none)],
        "label string, boss_bright_limit_targets_min array<double>, boss_bright_limit_targets_max array<double>, "
        "apogee_bright_limit_targets_min array<double>, apogee_bright_limit_targets_max array<double>")


def test_magnitude_equal_to_limit_fails_and_upper_limit_is_checked(spark):
    lo = [15.0] + [-999.0] * 9
    hi = [20.0] + [-999.0] * 9
    modes = _modes(spark, lo, hi)
    df = L.load_targets(frame(spark, row(request_id=1, g_mag=15.0), row(request_id=2, g_mag=16.0),
                              row(request_id=3, g_mag=20.0), row(request_id=4, g_mag=None, r_mag=12.0),
                              row(request_id=5, g_mag=14.0, can_offset=True)), 60340)
    got = {(r["request_id"], r["mode"]): r["passed"] for r in screening.check_mag_limits(df, modes).collect()}
    assert got[(1, "bright_test")] is False
    assert got[(2, "bright_test")] is True
    assert got[(3, "bright_test")] is False
    assert got[(4, "bright_test")] is True
    assert got[(5, "bright_test")] is False
    assert got[(1, "bright_test_eng")] is True


def test_either_targets_are_flagged_per_target_and_never_rejected(spark):
    lo = [15.0] + [-999.0] * 9
    modes = _modes(spark, lo, [-999.0] * 10)
    masks = spark.createDataFrame([], "mode string, instrument string, pixel long")
    df = L.load_targets(frame(spark, row(request_id=1, sky_brightness_mode="either", g_mag=14.0),
                              row(request_id=2, sky_brightness_mode="either", g_mag=16.0),
                              row(request_id=3, sky_brightness_mode="bright", g_mag=14.0),
                              row(request_id=4, sky_brightness_mode="dark", g_mag=14.0)), 60340)
    labels = ["bright_test", "bright_test_eng", "dark_test"]
    flagged = screening.with_mode_flags(df, masks, modes, labels)
    flags = {r["request_id"]: r for r in flagged.collect()}
    assert flags[1]["mag_lim_bright_test_valid"] is False and flags[2]["mag_lim_bright_test_valid"] is True
    assert flags[3]["mag_lim_dark_test_valid"] is False  # untested modes are false
    verdict = {r["request_id"]: (r["kept"], r["failed_modes"]) for r in screening.enforce_limits(flagged, labels).collect()}
    assert verdict[1] == (True, ["bright_test"])
    assert verdict[2] == (True, [])
    assert verdict[3] == (False, ["bright_test"])
    assert verdict[4] == (True, [])
    with pytest.raises(screening.LimitsError):
        screening.discard_or_raise(flagged, labels, on_fail="raise")
    assert {r["request_id"] for r in screening.discard_or_raise(flagged, labels).collect()} == {1, 2, 4}


def test_bright_neighbour_mask_per_instrument(spark):
    df = L.load_targets(frame(spark, row(request_id=1, fiber_type="BOSS"), row(request_id=2, fiber_type="APOGEE")), 60340)
    pixel = screening.healpix_index(screening.propagate_epoch(df)).filter("request_id = 1").first()["pixel"]
    masks = spark.createDataFrame([("bright_test", "BOSS", pixel), ("bright_test", "BOSS", pixel)],
                                  "mode string, instrument string, pixel long")
    modes = _modes(spark, [-999.0] * 10, [-999.0] * 10)
    got = {(r["request_id"], r["mode"]): r["bn_valid"] for r in
           screening.bright_neighbour_check(df, masks, modes).collect()}
    assert got[(1, "bright_test")] is False and got[(2, "bright_test")] is True
    assert got[(1, "dark_test")] is True
    with pytest.raises(screening.MaskSourceError):
        screening.read_masks(spark, "/nonexistent/mask/folder")
    with pytest.raises(screening.MaskSourceError):
        screening.read_masks(spark, None)


def test_mode_flags_agree_with_the_long_checks(spark, data_dir):
    import os
    from skyledger.plans import queries as Q

    folder = os.path.join(data_dir, "sf0.001")
    flags = {r["request_id"]: r.asDict() for r in Q.mode_flags(spark, folder).collect()}
    mags = {(r["request_id"], r["mode"]): r["passed"] for r in Q.check_mag_limits(spark, folder).collect()}
    bns = {(r["request_id"], r["mode"]): r["bn_valid"] for r in Q.bright_neighbour_check(spark, folder).collect()}
    modes = {r["request_id"]: r["sky_brightness_mode"] for r in Q.loaded(spark, folder).collect()}
    labels = sorted({m for _, m in mags})
    assert flags
    for rid, row in flags.items():
        for label in labels:
            tested = label.startswith(modes[rid]) or modes[rid] == "either"
            assert row[f"mag_lim_{label}_valid"] == (tested and mags[(rid, label)])
            assert row[f"bn_{label}_valid"] == (tested and bns[(rid, label)])
