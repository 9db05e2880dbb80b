"""Ready-to-run ledger queries over a folder of Parquet tables.

Every function takes a SparkSession and the folder holding the tables
(``target_request``, ``sky_catalog``, ``catalog_link``, ...) and returns a
DataFrame. Parameters that a daily run would pass (the night, the plan, the
site, dates) are keyword arguments with the values of a typical run.
Queries whose job writes tables do so under a fresh folder inside the
session's checkpoint folder and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.magnitudes import band_vector, incomplete
from skyledger.functions.numbering import top_k_per_group
from skyledger.functions.time import night_of
from skyledger.operators import (
    fields, graph, history, load, match, model, quality, sampling, screening,
)
from skyledger.plans import ledger as L
from skyledger.schema import RAW_COLUMNS, TARGET_COLUMNS, STACKED_ID_COLUMNS, STACKED_ID_SCHEMA
from skyledger.session import new_work_dir, staged, tune_session
from skyledger.sources import sinks
from skyledger.sources.tables import read_table, table_path

NIGHT = 60340
PLAN = L.DEFAULT_PLAN
SITE = "APO"
TODAY = dt.date(2024, 1, 20)
NOW = dt.datetime(2024, 1, 20, 12, 0, 0)
DELTA_DATE = dt.date(2023, 11, 16)
BACKUP_SUFFIX = "20240120"


def raw_requests(spark: SparkSession, root: str) -> DataFrame:
    tune_session(spark)
    return read_table(spark, root, "target_request").select(*RAW_COLUMNS)


def loaded(spark: SparkSession, root: str, night: int = NIGHT) -> DataFrame:
    return L.load_targets(raw_requests(spark, root), night)


def _sources(spark: SparkSession, root: str) -> L.Sources:
    tune_session(spark)
    return L.sources_from_folder(spark, root)


def _ledger_and_matches(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Loaded targets and their cross-match assignments, each computed once."""
    targets = staged(loaded(spark, root))
    return targets, staged(L.crossmatch(targets, _sources(spark, root)))


def _assigned(spark: SparkSession, root: str, targets: DataFrame | None = None) -> DataFrame:
    targets = targets if targets is not None else loaded(spark, root)
    return L.crossmatch(targets, _sources(spark, root))


# ---------------------------------------------------------------------------
# Schema, cleaning, validation
# ---------------------------------------------------------------------------

def conform_schema(spark, root):
    return quality.conform_schema(raw_requests(spark, root), cast=True)


def drop_invalid_rows(spark, root):
    return quality.drop_invalid(raw_requests(spark, root))


def fill_defaults(spark, root, night: int = NIGHT):
    return quality.fill_defaults(raw_requests(spark, root), night)


def split_targets(spark, root):
    ident, _meta = quality.split_targets(raw_requests(spark, root).filter(F.col("request_id").isNotNull()))
    return ident


def split_targets_metadata(spark, root):
    _ident, meta = quality.split_targets(raw_requests(spark, root).filter(F.col("request_id").isNotNull()))
    return meta


# ---------------------------------------------------------------------------
# Loading and deduplication
# ---------------------------------------------------------------------------

def dedup_latest(spark, root):
    return load.dedup_latest(raw_requests(spark, root))


def load_targets(spark, root, night: int = NIGHT):
    """Run the load job into a fresh ledger, twice (the second adds nothing); return the batch."""
    work = L.Ledger(new_work_dir(spark, "load"))
    raw = raw_requests(spark, root)
    report = L.run_load(spark, raw, work, night, NOW)
    L.run_load(spark, raw, work, night, NOW)
    return report.batch.select(*TARGET_COLUMNS)


def order_targets(spark, root):
    return load.order_targets(raw_requests(spark, root))


def late_arrivals(spark, root):
    return load.late_arrivals(raw_requests(spark, root))


def assign_night(spark, root):
    raw = raw_requests(spark, root)
    return raw.select("request_id", "received_at",
                      night_of(F.col("received_at"), "APO").alias("night_apo"),
                      night_of(F.col("received_at"), "LCO").alias("night_lco"))


# ---------------------------------------------------------------------------
# Cross-match
# ---------------------------------------------------------------------------

def crossmatch_targets(spark, root):
    """Load, then run the cross-match job (and a rerun that adds nothing); return the links made."""
    work = L.Ledger(new_work_dir(spark, "crossmatch"))
    sources = _sources(spark, root)
    L.run_load(spark, raw_requests(spark, root), work, NIGHT, NOW)
    L.run_crossmatch(spark, work, sources, PLAN)
    L.run_crossmatch(spark, work, sources, PLAN)
    links = spark.read.parquet(work.target_links)
    return links.select(F.col("target_id").alias("request_id"), "catalogid", "added_by_phase", "distance")


def resolve_known_ids(spark, root):
    return match.resolve_known_ids(loaded(spark, root), read_table(spark, root, "sky_id_stacked"))


def match_by_source_id(spark, root):
    targets = loaded(spark, root)
    resolved = match.resolve_known_ids(targets, read_table(spark, root, "sky_id_stacked"))
    pending = targets.join(resolved.select("request_id"), "request_id", "left_anti")
    return match.match_by_source_id(pending, read_table(spark, root, "catalog_link"))


def cone_match(spark, root):
    return match.cone_match(loaded(spark, root), read_table(spark, root, "sky_catalog"), 1.0)


def pick_best_match(spark, root):
    return match.pick_best(cone_match(spark, root))


def allocate_catalog_ids(spark, root):
    assigned = _assigned(spark, root).filter(F.col("added_by_phase") == 6)
    targets = loaded(spark, root).select("request_id", "ra", "dec")
    return assigned.join(targets, "request_id").select(
        "request_id", "catalogid", "ra", "dec", F.lit(match.NEW_ENTRY_LEAD).alias("lead"),
        F.lit(31).cast("int").alias("version_id"))


def crossmatch_recall(spark, root):
    catalog = read_table(spark, root, "sky_catalog")
    targets = loaded(spark, root)
    known = catalog.filter(F.col("version_id") == 31).select(F.col("catalogid").alias("true_catalogid"))
    blinded = targets.filter(F.col("catalogid").isNotNull()).select(
        "request_id", "ra", "dec", F.col("catalogid").alias("true_catalogid")).join(
        known, "true_catalogid", "left_semi")
    return match.recall_scores(blinded, catalog, 1.0)


def match_distance_histogram(spark, root):
    return match.distance_histogram(_assigned(spark, root), spark.range(10))


# ---------------------------------------------------------------------------
# Fields
# ---------------------------------------------------------------------------

def _plan_fields(spark, root, plan: str = PLAN):
    return fields.plan_fields(read_table(spark, root, "sky_field"), read_table(spark, root, "plan_version"), plan)


def plan_fields(spark, root):
    return _plan_fields(spark, root).select("pk", "field_id", "racen", "deccen", "observatory")


def nearest_field(spark, root):
    t = loaded(spark, root).select("request_id", "ra", "dec")
    return fields.nearest_field(t, _plan_fields(spark, root)).select(
        "request_id", "field_id", "field_ra", "field_dec", "observatory", "field_separation")


def site_targets(spark, root, site: str = "apo"):
    return fields.filter_site(nearest_field(spark, root), site)


def field_radius_check(spark, root):
    return fields.field_radius_report(nearest_field(spark, root))


# ---------------------------------------------------------------------------
# Brightness screening
# ---------------------------------------------------------------------------

def mode_limits(spark, root):
    return screening.mode_limits(read_table(spark, root, "design_mode"))


def band_magnitudes(spark, root):
    t = loaded(spark, root)
    return t.select("request_id", band_vector().alias("mags")).withColumn("incomplete", incomplete(F.col("mags")))


def check_mag_limits(spark, root):
    return screening.check_mag_limits(loaded(spark, root), read_table(spark, root, "design_mode"))


def propagate_epoch(spark, root):
    return screening.propagate_epoch(loaded(spark, root)).select("request_id", "ra", "dec")


def apply_offsets(spark, root):
    return screening.apply_offsets(loaded(spark, root)).select("request_id", "ra", "dec")


def healpix_index(spark, root):
    return screening.healpix_index(loaded(spark, root)).select("request_id", "pixel")


def bright_neighbour_check(spark, root):
    masks = screening.read_masks(spark, table_path(root, "bright_mask"))
    return screening.bright_neighbour_check(loaded(spark, root), masks, read_table(spark, root, "design_mode"))


def _flagged(spark, root):
    sources = _sources(spark, root)
    labels = screening.mode_labels(sources.design_modes)
    return L.flag_targets(loaded(spark, root), sources, PLAN, labels), labels


def mode_flags(spark, root):
    flagged, labels = _flagged(spark, root)
    return flagged.select("request_id", "observatory", *screening.flag_columns(labels))


def enforce_limits(spark, root):
    flagged, labels = _flagged(spark, root)
    return screening.enforce_limits(flagged, labels)


def mode_pass_rates(spark, root):
    flagged, labels = _flagged(spark, root)
    return screening.mode_pass_rates(flagged, labels)


def plan_offsets(spark, root):
    t = L.with_nearest_field(loaded(spark, root), _sources(spark, root), PLAN)
    return screening.plan_offsets(t, read_table(spark, root, "design_mode"))


# ---------------------------------------------------------------------------
# Exposures and the nightly export
# ---------------------------------------------------------------------------


def _export(spark, root, site: str, extra: list[str] | None = None, staged=None):
    sources = _sources(spark, root)
    targets, assigned = staged or _ledger_and_matches(spark, root)
    return L.observable_targets(targets, assigned, sources, site, NIGHT, PLAN, extra=extra)


def observable_targets_export(spark, root, site: str = SITE):
    """Publish the site's list for the night's date and return the current list, by request_id."""
    sources = _sources(spark, root)
    targets, assigned = _ledger_and_matches(spark, root)
    out_root = new_work_dir(spark, "export")
    L.run_export(spark, targets, assigned, sources, site, NIGHT, TODAY, out_root, PLAN)
    return sinks.current_export(spark, out_root, fields.normalise_site(site)).orderBy("request_id")


def field_load(spark, root):
    staged = _ledger_and_matches(spark, root)
    both = _export(spark, root, "APO", staged=staged).unionByName(_export(spark, root, "LCO", staged=staged))
    return both.groupBy("observatory", "field_id").agg(
        F.count(F.lit(1)).alias("n_targets"),
        F.sum(F.col("n_exposures") - F.col("n_done")).cast("long").alias("n_remaining"))


def top_priority_targets(spark, root):
    staged = _ledger_and_matches(spark, root)
    both = _export(spark, root, "APO", ["priority"], staged).unionByName(
        _export(spark, root, "LCO", ["priority"], staged))
    top = top_k_per_group(both.select("observatory", "field_id", "request_id", "priority"),
                          ["observatory", "field_id"], [F.col("priority").desc(), F.col("request_id")], 5,
                          salt_of=F.xxhash64("request_id"))
    return top.select("observatory", "field_id", F.col("rank").cast("int"), "request_id", "priority")


# ---------------------------------------------------------------------------
# Persistent ids and carton
# ---------------------------------------------------------------------------


def extend_stacked_ids(spark, root):
    return L.new_stacked_rows(_sources(spark, root), _assigned(spark, root), TODAY)


def update_sky_ids(spark, root):
    work = L.Ledger(new_work_dir(spark, "ids"))
    sources = _sources(spark, root)
    L.run_update_ids(spark, work, sources, _assigned(spark, root), TODAY)
    L.run_update_ids(spark, work, sources, _assigned(spark, root), TODAY)
    if not sinks.path_exists(spark, work.stacked_added):
        return spark.createDataFrame([], STACKED_ID_SCHEMA)
    return spark.read.parquet(work.stacked_added)


def select_carton(spark, root):
    targets = loaded(spark, root)
    return L.carton_selection(targets, _assigned(spark, root, targets))


def identity_components(spark, root):
    stacked = read_table(spark, root, "sky_id_stacked")
    links = read_table(spark, root, "catalog_link")
    ids = F.array_compact(F.array("catalogid21", "catalogid25", "catalogid31"))
    rows = stacked.select(ids.alias("ids")).filter(F.size("ids") > 0)
    star = rows.select(F.col("ids")[0].alias("src"), F.explode("ids").alias("dst"))
    best = links.filter("best").groupBy("survey", "target_id").agg(F.min("catalogid").alias("_m"))
    shared = links.filter("best").join(best, ["survey", "target_id"]).select(
        F.col("_m").alias("src"), F.col("catalogid").alias("dst"))
    nodes = star.select(F.col("dst").alias("node")).unionByName(shared.select(F.col("dst").alias("node")))
    comps = graph.with_sizes(graph.connected_components(star.unionByName(shared), nodes=nodes))
    return comps.select(F.col("node").alias("catalogid"), "component", "component_size")


def identity_component_sizes(spark, root):
    """How many identity components of each size every survey has; null stands for those without a best link."""
    comps = staged(identity_components(spark, root))
    surveys = read_table(spark, root, "catalog_link").filter("best").select("catalogid", "survey").distinct()
    return (comps.join(surveys, "catalogid", "left").groupBy("component", "component_size")
            .agg(F.collect_set("survey").alias("surveys"))
            .select("component_size", F.explode_outer("surveys").alias("survey"))
            .groupBy("survey", "component_size").agg(F.count(F.lit(1)).alias("n_components")))


def plan_offsets_check(spark, root):
    """Offsets that over-bright targets need in each design mode, under one fixed seeing."""
    return screening.required_offsets(loaded(spark, root), read_table(spark, root, "design_mode"))


def screen_with_offsets(spark, root):
    """Which targets that fail the brightness checks pass when observed off-centre."""
    modes = read_table(spark, root, "design_mode")
    masks = screening.read_masks(spark, table_path(root, "bright_mask"))
    labels = screening.mode_labels(modes)
    targets = staged(loaded(spark, root))
    flagged = staged(screening.with_mode_flags(targets, masks, modes, labels))
    return screening.screen_with_offsets(flagged, screening.required_offsets(targets, modes), masks, labels)


def duplicate_target_groups(spark, root, radius_arcsec: float = 1.0):
    return match.duplicate_groups(loaded(spark, root), radius_arcsec)


# ---------------------------------------------------------------------------
# Sampling
# ---------------------------------------------------------------------------

def sample_survey(spark, root, n: int = 500, seed: int = 42):
    return sampling.sample_survey(read_table(spark, root, "gaia_source"), "gaia_dr3_source", n, seed)


def blend_surveys(spark, root, seed: int = 42):
    return sampling.blend_surveys([
        ("gaia_dr3_source", read_table(spark, root, "gaia_source"), 600),
        ("twomass_psc", read_table(spark, root, "twomass_source"), 400),
    ], seed)


def blind_ids(spark, root, seed: int = 42):
    return sampling.blind_ids(loaded(spark, root), 0.2, seed)


# ---------------------------------------------------------------------------
# Sky statistics
# ---------------------------------------------------------------------------


# ---------------------------------------------------------------------------
# Streaming
# ---------------------------------------------------------------------------


def request_history(spark, root, night: int = NIGHT):
    """Every state that the metadata of each target went through, and when it held."""
    return history.metadata_history(raw_requests(spark, root), night)


# ---------------------------------------------------------------------------
# Jobs and models
# ---------------------------------------------------------------------------


def match_model(spark, root):
    """Held-out candidates scored by the fitted match model."""
    cands = model.candidate_features(loaded(spark, root), read_table(spark, root, "sky_catalog"),
                                     read_table(spark, root, "gaia_source"))
    return model.fit_and_score(cands)

