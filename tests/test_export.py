"""The nightly list holds exactly the open targets of the site, with the values of the single queries."""

import os

from pyspark.sql import functions as F

from rows import frame, row
from skyledger.operators import screening


def by_id(df, columns):
    return {r.request_id: tuple(r[c] for c in columns) for r in df.select("request_id", *columns).collect()}


def test_planned_offsets_cure_bright_targets_unless_a_star_is_there(spark):
    limits = [-999.0] * 10
    low = [15.0, *limits[1:]]  # only g has a limit
    modes = spark.createDataFrame(
        [("bright_a", low, limits, limits, limits), ("dark_a", low, limits, limits, limits)],
        "label string, boss_bright_limit_targets_min array<double>, boss_bright_limit_targets_max array<double>, "
        "apogee_bright_limit_targets_min array<double>, apogee_bright_limit_targets_max array<double>")
    labels = ["bright_a", "dark_a"]
    targets = frame(spark, row(request_id=1, g_mag=14.0), row(request_id=2, g_mag=14.0, can_offset=False),
                    row(request_id=3, g_mag=16.0), row(request_id=4, g_mag=14.0, ra=50.0), row(request_id=5, g_mag=-10.0),
                    row(request_id=6, g_mag=14.0, sky_brightness_mode="either"))
    offsets = screening.required_offsets(targets, modes)
    aimed = targets.where("request_id = 4").join(offsets.where("mode = 'bright_a'"), "request_id").withColumn(
        "ra", F.col("ra") + F.col("offset") / 3600 / F.cos(F.radians("dec")))
    star = screening.healpix_index(aimed).select(F.lit("bright_a").alias("mode"), F.lit("BOSS").alias("instrument"), "pixel")
    flagged = screening.with_mode_flags(targets, star, modes, labels)
    out = {r.request_id: tuple(r)[1:] for r in screening.screen_with_offsets(flagged, offsets, star, labels).collect()}
    assert out == {1: (False, True, ["bright_a"]), 2: (False, False, []), 3: (True, True, []), 4: (False, False, ["bright_a"]),
                   5: (False, False, []), 6: (True, True, labels)}
    passed = {(r.request_id, r["mode"]): r.passed for r in screening.check_mag_limits(targets, modes, offsets).collect()}
    assert passed[1, "bright_a"] and not passed[2, "bright_a"] and passed[3, "dark_a"]
