"""Planned offsets dim targets below their limits; component sizes add up; the match model takes odd magnitudes."""

import math
from collections import Counter

import pytest

from skyledger.operators.fields import normalise_site
from skyledger.plans import queries as Q


def test_offsets_dim_below_the_limits(spark, data_dir):
    rows = Q.plan_offsets_check(spark, f"{data_dir}/sf0.001").collect()
    assert len({(r.request_id, r.mode) for r in rows}) == len(rows) > 0 and {r.flag for r in rows} <= {0, 1, 2}
    a = 1.5 / (2 * math.sqrt(2 ** 0.2 - 1))
    for r in rows:
        if r.flag:
            assert r.offset == 0
        else:
            assert 2.5 * 5 * math.log10(1 + (r.offset / a) ** 2) == pytest.approx(r.excess + 0.01)


def test_component_sizes_match_the_components(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    size_of = {r.component: r.component_size for r in Q.identity_components(spark, root).collect()}
    component = {r.catalogid: r.component for r in Q.identity_components(spark, root).collect()}
    links = {(r.survey, component[r.catalogid]) for r in spark.read.parquet(f"{root}/catalog_link.parquet").where("best").collect()}
    links |= {(None, c) for c in set(size_of) - {c for _, c in links}}
    want = Counter((survey, size_of[c]) for survey, c in links)
    got = {(r.survey, r.component_size): r.n_components for r in Q.identity_component_sizes(spark, root).collect()}
    assert got == dict(want)


def test_other_site_names_are_errors():
    with pytest.raises(ValueError):
        normalise_site(" apo ")
