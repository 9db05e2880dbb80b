"""Physical plans: no cartesian products or Python UDFs, filters and columns pushed to the scans."""

import os

import pytest

from skyledger.operators import screening
from skyledger.plans import queries as Q

BANNED = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["cone_match", "nearest_field", "crossmatch_targets_pure", "mode_flags",
                                  "load", "select_carton", "duplicate_target_groups_edges"])
def test_no_cartesian_or_python(spark, data_dir, name):
    sf = os.path.join(data_dir, "sf0.001")
    if name == "crossmatch_targets_pure":
        from skyledger.operators import match
        sources = Q._sources(spark, sf)
        df = match.match_phases(Q.loaded(spark, sf), sources.catalog, sources.links, sources.stacked, 31, 1.0)
    elif name == "load":
        df = Q.loaded(spark, sf)
    elif name == "duplicate_target_groups_edges":
        from skyledger.operators import match
        t = Q.loaded(spark, sf).select("request_id", "ra", "dec")
        df = match.cone_join(t, t.withColumnRenamed("request_id", "other"), 1.0)
    else:
        df = getattr(Q, name)(spark, sf)
    text = plan_text(df)
    for op in BANNED:
        assert op not in text, f"{name} plans {op}"


def test_catalog_scan_prunes_columns_and_pushes_version_filter(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.001")
    text = plan_text(Q.cone_match(spark, sf))
    scan = [line for line in text.splitlines() if "sky_catalog" in line][0]
    assert "PushedFilters" in scan and "version_id" in scan
    assert "iauname" not in scan and "lead" not in scan


def test_brightness_checks_are_not_repeated_by_the_filter_on_their_verdict(spark, data_dir):
    flagged, labels = Q._flagged(spark, os.path.join(data_dir, "sf0.001"))
    kept = screening.kept_targets(flagged, labels)
    assert "lambda" not in plan_text(kept)
    verdicts = screening.enforce_limits(flagged, labels).collect()
    assert {r.request_id for r in kept.collect()} == {r.request_id for r in verdicts if r.kept}
