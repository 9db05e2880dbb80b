"""The ledger's jobs, composed from the operators.

``Sources`` are the read-only inputs: the sky catalogue, survey tables and
links, persistent ids, the plan's fields, design modes, masks and fiber
assignments. ``Ledger`` is the set of tables the jobs write under one root.
The pure functions (``prepare_load``, ``loaded_targets``, ``observable_targets``)
return lazy DataFrames; the ``run_*`` jobs write tables, in an order that lets
a rerun after a crash finish the work without duplicating rows.
"""

from __future__ import annotations

import datetime as dt
import logging
import os
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.operators import exposures, fields, identity, load, match, quality, screening
from skyledger.operators.carton import select_carton
from skyledger.schema import (
    CATALOG_COLUMNS, EXPORT_TARGET_COLUMNS, IDENTITY_COLUMNS, RAW_COLUMNS,
    STACKED_ID_COLUMNS, STORED_METADATA_COLUMNS, TARGET_COLUMNS,
)
from skyledger.session import staged
from skyledger.sources import sinks
from skyledger.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

DEFAULT_PLAN = "ledger-b2"
CURRENT_VERSION = 31
NEW_ENTRY_RUN = 10


@dataclass
class Sources:
    """Read-only input tables of the ledger jobs."""

    catalog: DataFrame
    links: DataFrame
    stacked: DataFrame
    gaia: DataFrame
    twomass: DataFrame
    sky_fields: DataFrame
    versions: DataFrame
    design_modes: DataFrame
    masks_path: str | None
    configurations: DataFrame
    assignments: DataFrame
    spark: SparkSession = field(repr=False, default=None)

    def masks(self) -> DataFrame:
        return screening.read_masks(self.spark, self.masks_path)


def sources_from_folder(spark: SparkSession, root: str) -> Sources:
    """Sources read from one folder of Parquet tables."""
    def t(name: str) -> DataFrame:
        return read_table(spark, root, name)

    return Sources(
        catalog=t("sky_catalog"), links=t("catalog_link"), stacked=t("sky_id_stacked"),
        gaia=t("gaia_source"), twomass=t("twomass_source"), sky_fields=t("sky_field"),
        versions=t("plan_version"), design_modes=t("design_mode"),
        masks_path=table_path(root, "bright_mask"), configurations=t("fiber_configuration"),
        assignments=t("fiber_assignment"), spark=spark,
    )


@dataclass
class Ledger:
    """Tables written by the jobs, under one root folder."""

    root: str

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    @property
    def identity(self) -> str:
        return self.path("target_identity")

    @property
    def metadata(self) -> str:
        return self.path("target_metadata")

    @property
    def quarantine(self) -> str:
        return self.path("quarantine")

    @property
    def catalog_added(self) -> str:
        return self.path("catalog_added")

    @property
    def target_links(self) -> str:
        return self.path("catalog_to_target")

    @property
    def stacked_added(self) -> str:
        return self.path("sky_id_stacked_added")

    @property
    def flat_added(self) -> str:
        return self.path("sky_id_flat_added")

    def stage(self, name: str) -> str:
        return self.path(os.path.join("_stage", name))


def _schema_of(cols: list[str], extra: list[tuple[str, T.DataType]] = ()) -> T.StructType:
    from skyledger.schema import TARGET_FIELDS
    types = dict(TARGET_FIELDS)
    return T.StructType([T.StructField(c, types[c]) for c in cols] + [T.StructField(n, t) for n, t in extra])


STORED_IDENTITY_SCHEMA = _schema_of(IDENTITY_COLUMNS, [("added_date", T.TimestampType())])
STORED_META_SCHEMA = _schema_of(STORED_METADATA_COLUMNS, [("last_modified_date", T.TimestampType())])
TARGET_LINK_SCHEMA = T.StructType([
    T.StructField("catalogid", T.LongType()), T.StructField("target_id", T.LongType()),
    T.StructField("version_id", T.ShortType()), T.StructField("distance", T.DoubleType()),
    T.StructField("best", T.BooleanType()), T.StructField("plan_id", T.StringType()),
    T.StructField("added_by_phase", T.ShortType()),
])


# ---------------------------------------------------------------------------
# Loading
# ---------------------------------------------------------------------------

def prepare_load(raw: DataFrame, removed: Observation | None = None) -> DataFrame:
    """Latest cleaned row of each request_id with ``reasons`` it is quarantined (empty: it loads).

    ``removed`` observes how many rows the cleaning drops (``n_removed``).
    """
    cleaned = quality.drop_invalid(raw.select(*RAW_COLUMNS), removed)
    latest = load.dedup_latest(cleaned)
    return latest.withColumn("reasons", quality.load_rejections())


def loaded_targets(latest: DataFrame, night: int, extra: list[str] = ()) -> DataFrame:
    """The loaded targets (36 columns and ``extra`` ones) from ``prepare_load`` output."""
    ok = latest.filter(F.size("reasons") == 0)
    return quality.loaded_defaults(ok, night).select(*TARGET_COLUMNS, *extra)


def load_targets(raw: DataFrame, night: int) -> DataFrame:
    """Validate, deduplicate and default submitted rows: one row per loaded request_id."""
    return loaded_targets(prepare_load(raw), night)


@dataclass
class LoadReport:
    """What a load did. ``n_removed`` rows lacked a position, mode or known fiber; ``batch`` holds the loaded
    targets with the ``source_file`` each came from."""

    n_new: int
    n_quarantined: int
    n_removed: int
    drift: DataFrame
    batch: DataFrame


class IntegrityError(RuntimeError):
    """The ledger's keys are broken: repeated or null ids, or metadata without identity."""


def run_load(spark: SparkSession, raw: DataFrame, ledger: Ledger, night: int, now: dt.datetime,
             update_existing: bool = True, check_limits: bool = False,
             sources: Sources | None = None, plan: str = DEFAULT_PLAN,
             field_radii: dict[str, float] | None = None, use_offsets: bool = False) -> LoadReport:
    """Load a batch into the ledger: quarantine, identity append, metadata upsert, checks.

    The prepared batch is written once to a stage folder and every table is
    derived from that copy. Reloading the same input adds no rows. With
    ``field_radii`` (degrees per site) the brightness checks, which place
    targets in fields, fail the load if one lies outside its field. With
    ``use_offsets`` they judge over-bright targets as observed off-centre.
    """
    stamp = F.timestamp_micros(F.lit(int(now.replace(tzinfo=dt.timezone.utc).timestamp() * 1e6)))
    stage = ledger.stage(f"load-{now.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}")
    removed = Observation()
    prepare_load(raw, removed).write.mode("overwrite").parquet(stage)
    n_removed = removed.get.get("n_removed", 0)
    log.info("removed %d rows without a position, mode or known fiber", n_removed)
    latest = spark.read.parquet(stage)
    bad = latest.filter(F.size("reasons") > 0).select(*RAW_COLUMNS, "reasons")
    n_quarantined = sinks.append_new(spark, bad, ledger.quarantine,
                                     ["request_id", "received_at", "source_file"])
    loaded = loaded_targets(latest, night, ["source_file"])
    if check_limits:
        if sources is None:
            raise ValueError("brightness checks need the sources")
        labels = screening.mode_labels(sources.design_modes)
        placed = with_nearest_field(loaded.drop("source_file"), sources, plan, field_radii)
        flagged = flag_targets(placed, sources, plan, labels)
        if use_offsets:
            offsets = screening.required_offsets(placed, sources.design_modes)
            flagged = screening.with_planned_offsets(flagged, offsets, sources.masks(), labels)
        loaded = loaded.join(screening.kept_targets(flagged, labels), "request_id", "left_semi")
    batch = loaded.select(*TARGET_COLUMNS)
    stored_identity = sinks.read_or_empty(spark, ledger.identity, STORED_IDENTITY_SCHEMA)
    drift = load.identity_drift(batch, stored_identity)
    new = load.new_targets(batch.select(*IDENTITY_COLUMNS), stored_identity, stamp)
    n_new = sinks.append_new(spark, new, ledger.identity, ["request_id"])
    stored_meta = sinks.read_current(spark, ledger.metadata, STORED_META_SCHEMA)
    merged = load.upsert_metadata(stored_meta, batch, stamp, update_existing)
    sinks.replace_table(spark, merged, ledger.metadata)
    identity_now = spark.read.parquet(ledger.identity)
    meta_now = sinks.read_current(spark, ledger.metadata, STORED_META_SCHEMA)
    violations = load.integrity_violations(identity_now, identity_now, meta_now)
    if violations.limit(1).count():
        raise IntegrityError("ledger key check failed")
    return LoadReport(n_new=n_new, n_quarantined=n_quarantined, n_removed=n_removed, drift=drift, batch=loaded)


def ledger_targets(spark: SparkSession, ledger: Ledger) -> DataFrame:
    """The stored targets: identity joined with current metadata, 36 columns."""
    ident = spark.read.parquet(ledger.identity)
    meta = sinks.read_current(spark, ledger.metadata, STORED_META_SCHEMA)
    return ident.join(meta, "request_id").withColumn("added_on", F.lit(None).cast("date")).select(*TARGET_COLUMNS)


# ---------------------------------------------------------------------------
# Cross-match
# ---------------------------------------------------------------------------

def full_catalog(spark: SparkSession, sources: Sources, ledger: Ledger | None = None) -> DataFrame:
    """The sky catalogue plus the entries the ledger has added."""
    base = sources.catalog.select(*CATALOG_COLUMNS)
    if ledger is None or not sinks.path_exists(spark, ledger.catalog_added):
        return base
    return base.unionByName(spark.read.parquet(ledger.catalog_added).select(*CATALOG_COLUMNS))


class StagedOutputExists(RuntimeError):
    """A staged cross-match output exists; pass overwrite to replace it."""


@dataclass
class CrossmatchReport:
    n_pending: int
    n_new_entries: int
    n_links: int
    stage: str | None


def run_crossmatch(spark: SparkSession, ledger: Ledger, sources: Sources, plan: str = DEFAULT_PLAN,
                   dry_run: bool = False, overwrite: bool = False, keep_temp: bool = False,
                   version: int = CURRENT_VERSION, radius_arcsec: float = 1.0,
                   run: int = NEW_ENTRY_RUN, targets: DataFrame | None = None) -> CrossmatchReport:
    """Give every pending ledger target one best link, adding catalogue entries where needed.

    The targets are those of the ledger's identity table unless given.

    Order of writes: staged assignments, then new catalogue entries (with the
    request they were made for), then links. A rerun reuses entries already
    made for a request, so a stop between writes leaves no duplicates. A dry
    run counts what it would add and writes nothing, unless ``keep_temp`` asks
    for the staged output.
    """
    targets = spark.read.parquet(ledger.identity) if targets is None else targets
    links = sinks.read_or_empty(spark, ledger.target_links, TARGET_LINK_SCHEMA).withColumnRenamed(
        "target_id", "request_id")
    pending = match.pending_targets(targets, links, version)
    n_pending = pending.count()
    if n_pending == 0:
        return CrossmatchReport(0, 0, 0, None)
    stage = ledger.stage(f"crossmatch-{plan}")
    if sinks.path_exists(spark, stage) and not overwrite:
        raise StagedOutputExists(f"staged cross-match output exists at {stage}")
    reuse = None
    if sinks.path_exists(spark, ledger.catalog_added):
        reuse = spark.read.parquet(ledger.catalog_added).select("request_id", "catalogid")
    catalog = full_catalog(spark, sources, ledger)
    assigned, new_entries = match.crossmatch_assignments(
        pending, catalog, sources.links, sources.stacked, version, radius_arcsec, run, reuse=reuse)
    if dry_run and not keep_temp:
        return CrossmatchReport(n_pending, new_entries.count(), assigned.count(), None)
    assigned.write.mode("overwrite").parquet(os.path.join(stage, "assignments"))
    new_entries.write.mode("overwrite").parquet(os.path.join(stage, "new_entries"))
    staged = spark.read.parquet(os.path.join(stage, "assignments"))
    n_new = n_links = 0
    if not dry_run:
        entries = spark.read.parquet(os.path.join(stage, "new_entries")).select(
            "catalogid", F.lit(None).cast("string").alias("iauname"), "ra", "dec",
            F.lit(None).cast("float").alias("pmra"), F.lit(None).cast("float").alias("pmdec"),
            F.lit(None).cast("float").alias("parallax"), "lead", "version_id", "request_id")
        n_new = sinks.append_new(spark, entries, ledger.catalog_added, ["catalogid"])
        link_rows = staged.select(
            "catalogid", F.col("request_id").alias("target_id"),
            F.lit(version).cast("short").alias("version_id"), "distance",
            F.lit(True).alias("best"), F.lit(plan).alias("plan_id"), "added_by_phase")
        n_links = sinks.append_new(spark, link_rows, ledger.target_links,
                                   ["target_id", "catalogid", "version_id"])
    if not keep_temp:
        sinks.remove_own(spark, stage)
        stage = None
    return CrossmatchReport(n_pending, n_new, n_links, stage)


def crossmatch(targets: DataFrame, sources: Sources, version: int = CURRENT_VERSION,
               radius_arcsec: float = 1.0, run: int = NEW_ENTRY_RUN) -> DataFrame:
    """Assignments (request_id, catalogid, added_by_phase, distance) of targets, without writing."""
    assigned, _ = match.crossmatch_assignments(
        targets, sources.catalog, sources.links, sources.stacked, version, radius_arcsec, run)
    return assigned


# ---------------------------------------------------------------------------
# Fields, flags and the nightly export
# ---------------------------------------------------------------------------

def with_nearest_field(targets: DataFrame, sources: Sources, plan: str = DEFAULT_PLAN,
                       field_radii: dict[str, float] | None = None) -> DataFrame:
    """Targets with the nearest field of the plan.

    With ``field_radii`` (degrees per site) a target further from its field's
    centre than its site allows fails the job.
    """
    plan_f, n = fields.plan_fields_checked(sources.sky_fields, sources.versions, plan)
    placed = fields.nearest_field(targets, plan_f, n_fields=n)
    if field_radii is not None:
        placed = staged(placed)
        fields.check_field_radius(fields.field_radius_report(placed, field_radii))
    return placed


def flag_targets(targets: DataFrame, sources: Sources, plan: str, labels: list[str],
                 to_epoch: float = screening.DEFAULT_OBSERVING_EPOCH) -> DataFrame:
    """Targets with nearest field and the two flags per design mode."""
    placed = targets if "observatory" in targets.columns else with_nearest_field(targets, sources, plan)
    placed = placed.filter(F.col("observatory").isNotNull())
    return screening.with_mode_flags(placed, sources.masks(), sources.design_modes, labels, to_epoch)


def observable_targets(targets: DataFrame, assignments: DataFrame, sources: Sources, site: str,
                       night: int, plan: str = DEFAULT_PLAN, labels: list[str] | None = None,
                       extra: list[str] | None = None, field_radii: dict[str, float] | None = None) -> DataFrame:
    """The site's nightly list: active targets with exposures still to take, flagged per mode.

    Targets take their catalogid from ``assignments``. Failing brightness
    checks are flagged, not dropped. ``extra`` adds target columns at the end.
    """
    site = fields.normalise_site(site)
    labels = labels if labels is not None else screening.mode_labels(sources.design_modes)
    active = exposures.filter_active(targets, night).drop("catalogid").join(
        assignments.select("request_id", "catalogid"), "request_id")
    placed = fields.filter_site(with_nearest_field(active, sources, plan, field_radii), site)
    counts = exposures.exposure_counts(sources.assignments, sources.configurations, site)
    todo = exposures.with_exposures_done(placed, counts).filter(F.col("n_exposures").cast("int") > F.col("n_done"))
    flagged = screening.with_mode_flags(todo, sources.masks(), sources.design_modes, labels)
    return flagged.select(*exposures.export_columns(labels, (extra or []) + ["n_done"]))


def run_export(spark: SparkSession, targets: DataFrame, assignments: DataFrame, sources: Sources,
               site: str, night: int, day: dt.date, root: str, plan: str = DEFAULT_PLAN,
               field_radii: dict[str, float] | None = None) -> str:
    """Write the site's list for a day (partitioned by site and date), ordered by request_id.

    ``field_radii`` is as for ``with_nearest_field``.
    """
    labels = screening.mode_labels(sources.design_modes)
    out = observable_targets(targets, assignments, sources, site, night, plan, labels, field_radii=field_radii).drop("n_done")
    # Staged once: the range partitioning of the write samples its input in a pass of its own.
    return sinks.publish_targets(staged(out), root, fields.normalise_site(site), day)


# ---------------------------------------------------------------------------
# Persistent ids and carton
# ---------------------------------------------------------------------------

def new_stacked_rows(sources: Sources, assignments: DataFrame, today: dt.date,
                     every_entry: bool = False) -> DataFrame:
    """New stacked rows for matched entries; with ``every_entry`` also for those without a link to another version."""
    matched = assignments.filter(F.col("added_by_phase").between(1, 5)).select("catalogid")
    triples = identity.link_versions(sources.links, matched)
    if every_entry:
        triples = identity.with_lone_entries(triples, assignments)
    return identity.extend_stacked_ids(triples, sources.stacked, sources.catalog, today)


def stored_links(spark: SparkSession, ledger: Ledger) -> DataFrame:
    """(request_id, catalogid, added_by_phase) of every link the cross-match has stored."""
    return sinks.read_or_empty(spark, ledger.target_links, TARGET_LINK_SCHEMA).select(
        F.col("target_id").alias("request_id"), "catalogid", "added_by_phase")


def full_stacked(spark: SparkSession, sources: Sources, ledger: Ledger) -> DataFrame:
    """The persistent ids plus those the ledger has added."""
    base = sources.stacked.select(*STACKED_ID_COLUMNS)
    if not sinks.path_exists(spark, ledger.stacked_added):
        return base
    return base.unionByName(spark.read.parquet(ledger.stacked_added))


def run_update_ids(spark: SparkSession, ledger: Ledger, sources: Sources, assignments: DataFrame,
                   today: dt.date, every_entry: bool = False) -> int:
    """Pair entries across versions, give new triples a sky_id, append stacked and flat rows.

    With ``every_entry`` each assigned entry gets an id, those that the
    ledger has created included. Flat rows follow from the stored stacked
    rows, so a rerun adds those that a stop left out.
    """
    catalog = sources.catalog
    if every_entry:  # an assigned entry counts as current, whatever version the catalogue gives it
        catalog = full_catalog(spark, sources, ledger).withColumn("version_id", F.lit(CURRENT_VERSION))
    src = Sources(**{**sources.__dict__, "stacked": full_stacked(spark, sources, ledger), "catalog": catalog})
    rows = new_stacked_rows(src, assignments, today, every_entry)
    n = sinks.append_new(spark, rows, ledger.stacked_added, ["catalogid31"])
    if sinks.path_exists(spark, ledger.stacked_added):
        added = spark.read.parquet(ledger.stacked_added)
        flat = identity.flatten_ids(full_stacked(spark, sources, ledger), catalog, only=added)
        sinks.append_new(spark, flat, ledger.flat_added, ["sky_id", "catalogid", "version_id"])
    return n


def carton_selection(targets: DataFrame, assignments: DataFrame) -> DataFrame:
    return select_carton(targets, assignments)


def export_columns() -> list[str]:
    return list(EXPORT_TARGET_COLUMNS)

