"""Jobs that write tables: reruns add nothing, stops can be resumed, files are guarded."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from rows import frame, row
from skyledger.plans import ledger as L
from skyledger.plans import queries as Q
from skyledger.sources import sinks

NOW = dt.datetime(2024, 1, 20, 12, 0, 0)


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_load_twice_adds_nothing_and_updates_metadata(spark, work):
    ledger = L.Ledger(work)
    first = frame(spark, row(request_id=1), row(request_id=2, priority=3))
    r1 = L.run_load(spark, first, ledger, 60340, NOW)
    r2 = L.run_load(spark, first, ledger, 60340, NOW)
    assert (r1.n_new, r2.n_new) == (2, 0)
    # A newer submission changes metadata (a null overwrites) and position (reported, not applied).
    newer = frame(spark, row(request_id=2, priority=None, ra=10.5, added_on=dt.date(2024, 1, 11)))
    r3 = L.run_load(spark, newer, ledger, 60340, NOW)
    assert r3.n_new == 0
    assert [tuple(r["changed"]) for r in r3.drift.collect()] == [("ra",)]
    ident = {r["request_id"]: r["ra"] for r in spark.read.parquet(ledger.identity).collect()}
    assert ident == {1: 10.0, 2: 10.0}
    meta = {r["request_id"]: r["priority"] for r in sinks.read_current(spark, ledger.metadata, L.STORED_META_SCHEMA).collect()}
    assert meta == {1: 5, 2: 5}
    assert spark.read.parquet(ledger.identity).count() == 2


def test_crossmatch_links_every_target_once_and_reruns_do_nothing(spark, work, sf):
    ledger = L.Ledger(work)
    sources = L.sources_from_folder(spark, sf)
    L.run_load(spark, Q.raw_requests(spark, sf), ledger, 60340, NOW)
    n_targets = spark.read.parquet(ledger.identity).count()
    dry = L.run_crossmatch(spark, ledger, sources, dry_run=True)
    assert dry.n_pending == n_targets and not sinks.path_exists(spark, ledger.target_links)
    report = L.run_crossmatch(spark, ledger, sources, keep_temp=True)
    links = spark.read.parquet(ledger.target_links)
    assert links.count() == n_targets
    assert links.select("target_id").distinct().count() == n_targets
    added = spark.read.parquet(ledger.catalog_added)
    assert added.count() == report.n_new_entries == links.filter("added_by_phase = 6").count()
    assert added.filter(F.col("lead") != "request_target").count() == 0
    again = L.run_crossmatch(spark, ledger, sources)
    assert again.n_pending == 0 and spark.read.parquet(ledger.target_links).count() == n_targets


def test_crossmatch_staged_output_raises_unless_overwrite(spark, work, sf):
    ledger = L.Ledger(work)
    sources = L.sources_from_folder(spark, sf)
    L.run_load(spark, Q.raw_requests(spark, sf), ledger, 60340, NOW)
    L.run_crossmatch(spark, ledger, sources, dry_run=True, keep_temp=True)
    with pytest.raises(L.StagedOutputExists):
        L.run_crossmatch(spark, ledger, sources)
    L.run_crossmatch(spark, ledger, sources, overwrite=True)


def test_crossmatch_resumes_after_stop_between_entries_and_links(spark, work, sf):
    ledger = L.Ledger(work)
    sources = L.sources_from_folder(spark, sf)
    L.run_load(spark, Q.raw_requests(spark, sf), ledger, 60340, NOW)
    whole = L.Ledger(os.path.join(work, "whole"))
    L.run_load(spark, Q.raw_requests(spark, sf), whole, 60340, NOW)
    L.run_crossmatch(spark, whole, sources)
    # A stop after the catalogue append: entries and the staged output exist, links do not.
    with pytest.MonkeyPatch.context() as patch:
        append = sinks.append_new

        def stop_at_links(spark, df, path, key):
            if path == ledger.target_links:
                raise KeyboardInterrupt
            return append(spark, df, path, key)

        patch.setattr(sinks, "append_new", stop_at_links)
        with pytest.raises(KeyboardInterrupt):
            L.run_crossmatch(spark, ledger, sources)
    assert not sinks.path_exists(spark, ledger.target_links)
    L.run_crossmatch(spark, ledger, sources, overwrite=True)
    for table in ("catalog_added", "target_links"):
        assert spark_rows(spark.read.parquet(getattr(ledger, table))) == spark_rows(
            spark.read.parquet(getattr(whole, table)))


def test_export_replaces_only_its_day_and_marks_latest(spark, work, sf):
    sources = L.sources_from_folder(spark, sf)
    targets = Q.loaded(spark, sf)
    assigned = L.crossmatch(targets, sources)
    root = os.path.join(work, "exports")
    L.run_export(spark, targets, assigned, sources, "APO", 60340, dt.date(2024, 1, 20), root)
    L.run_export(spark, targets, assigned, sources, "apo", 60340, dt.date(2024, 1, 21), root)
    L.run_export(spark, targets, assigned, sources, "APO", 60340, dt.date(2024, 1, 20), root)
    days = spark.read.parquet(root).groupBy("date").count().collect()
    counts = {str(r["date"]): r["count"] for r in days}
    assert len(counts) == 2 and len(set(counts.values())) == 1
    current = sinks.current_export(spark, root, "APO")
    assert current.count() == counts["2024-01-21"]
    ids_in_order = [r["request_id"] for r in current.collect()]
    assert ids_in_order == sorted(ids_in_order)
    with pytest.raises(ValueError):
        L.run_export(spark, targets, assigned, sources, "XYZ", 60340, dt.date(2024, 1, 20), root)


def test_empty_export_keeps_full_schema(spark, sf):
    sources = L.sources_from_folder(spark, sf)
    targets = Q.loaded(spark, sf).limit(0)
    out = L.observable_targets(targets, L.crossmatch(targets, sources), sources, "LCO", 60340)
    assert out.count() == 0
    assert len([c for c in out.columns if c.endswith("_valid")]) == 2 * sources.design_modes.count()


def test_a_version_pointer_that_was_not_finished_changes_nothing(spark, work):
    sinks.replace_table(spark, spark.range(3), work)
    spark.range(5).write.parquet(os.path.join(work, "v99990101T000000000000"))  # written, but never named as current
    assert sinks.read_current(spark, work, "id long").count() == 3
    sinks.replace_table(spark, spark.range(4), work)
    assert sinks.read_current(spark, work, "id long").count() == 4


def test_new_ids_beyond_the_run_range_fail(spark):
    from skyledger.operators import match
    lo, hi = match.run_range(10)
    catalog = spark.createDataFrame([(hi - 1, 0.0, 0.0, 31)], "catalogid long, ra double, dec double, version_id int")
    one = spark.createDataFrame([(1, 1.0, 1.0)], "request_id long, ra double, dec double")
    two = spark.createDataFrame([(1, 1.0, 1.0), (2, 2.0, 2.0)], "request_id long, ra double, dec double")
    assert [r["catalogid"] for r in match.allocate_catalog_ids(one, catalog).collect()] == [hi]
    with pytest.raises(Exception, match="IdRangeError"):
        match.allocate_catalog_ids(two, catalog).collect()


def test_recall_and_match_model_beat_chance(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.01")
    recall = Q.crossmatch_recall(spark, sf).first()
    assert recall["n_blinded"] == recall["n_recovered"] + recall["n_other"] + recall["n_unmatched"]
    assert recall["recall"] > 0.5
    scored = Q.match_model(spark, sf)
    rows = scored.collect()
    pos = [r["probability"] for r in rows if r["label"] == 1.0]
    neg = [r["probability"] for r in rows if r["label"] == 0.0]
    assert pos
    if neg:
        # Held-out ranking quality: a true candidate outranks a false one more often than not.
        wins = sum(p > n for p in pos for n in neg) + 0.5 * sum(p == n for p in pos for n in neg)
        assert wins / (len(pos) * len(neg)) > 0.5
