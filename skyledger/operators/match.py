"""Cross-matching targets with the sky catalogue.

Every target ends with exactly one best catalogue entry, found in phases:

1. a catalogue id the request supplies, taken as is;
2. a persistent sky id known to the stacked id table;
3. a Gaia source id with a best link of the current catalogue version;
4. a 2MASS point-source key, likewise;
5. the nearest current catalogue entry within a radius (a cone join);
6. a new catalogue entry in the reserved run range.

The cone join is an equi-join on sky cells (zones algorithm), not a distance
predicate, so Spark plans it as a partitioned hash or sort-merge join. All
candidates of phases 1 to 5 are unioned and each target keeps its lowest
phase with one grouped ``min`` (pre-aggregated on the map side).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import sky
from skyledger.functions.numbering import dense_numbers
from skyledger.session import staged

GAIA_SURVEY = "gaia_dr3_source"
TWOMASS_SURVEY = "twomass_psc"
NEW_ENTRY_LEAD = "request_target"
RUN_BITS = 53


class IdRangeError(RuntimeError):
    """The reserved catalogue id range of a run has no room for the new entries."""


def run_range(run: int) -> tuple[int, int]:
    """Inclusive catalogue id range of a run number (the top 11 bits of the id)."""
    return run << RUN_BITS, ((run + 1) << RUN_BITS) - 1


# ---------------------------------------------------------------------------
# Spatial joins
# ---------------------------------------------------------------------------

def cone_join(left: DataFrame, right: DataFrame, radius_arcsec: float,
              left_pos: tuple[str, str] = ("ra", "dec"),
              right_pos: tuple[str, str] = ("ra", "dec"),
              zone_height_arcsec: float | None = None) -> DataFrame:
    """Every (left, right) pair within ``radius_arcsec``, with ``distance`` in arcsec.

    The non-position columns of both sides must not clash. Positions keep
    their names, prefixed ``l_`` and ``r_``. Right rows get one cell key, left
    rows expand to the cells their circle touches (wrapping at RA 0, all of a
    zone near a pole); the equi-join is followed by an exact haversine filter.
    """
    radius_deg = radius_arcsec / 3600.0
    height = max(radius_deg, (zone_height_arcsec or max(radius_arcsec * 30.0, 30.0)) / 3600.0)
    lra, ldec = left_pos
    rra, rdec = right_pos
    lcols = [c for c in left.columns if c not in (lra, ldec)]
    rcols = [c for c in right.columns if c not in (rra, rdec)]
    probes = left.select(
        *lcols, F.col(lra).alias("l_ra"), F.col(ldec).alias("l_dec"),
        F.explode(sky.probe_cell_keys(F.col(lra), F.col(ldec), radius_deg, height)).alias("_cell"),
    )
    stored = right.select(
        *rcols, F.col(rra).alias("r_ra"), F.col(rdec).alias("r_dec"),
        sky.cell_key(F.col(rra), F.col(rdec), height).alias("_cell"),
    )
    dist = sky.separation_arcsec("l_ra", "l_dec", "r_ra", "r_dec")
    return (
        probes.join(stored, "_cell")
        .withColumn("distance", dist)
        .filter(F.col("distance") <= radius_arcsec)
        .drop("_cell")
    )


def cone_match(targets: DataFrame, catalog: DataFrame, radius_arcsec: float = 1.0,
               version: int = 31) -> DataFrame:
    """All catalogue entries of a version within the radius of each target: (request_id, catalogid, distance)."""
    t = targets.select("request_id", "ra", "dec").filter(F.col("ra").isNotNull() & F.col("dec").isNotNull())
    c = catalog.filter(F.col("version_id") == version).select("catalogid", "ra", "dec")
    return cone_join(t, c, radius_arcsec).select("request_id", "catalogid", "distance")


def pick_best(candidates: DataFrame, allow_multiple_bests: bool = True) -> DataFrame:
    """Each target's nearest candidate (ties to the lower catalogid): (request_id, catalogid, distance).

    Without ``allow_multiple_bests`` an entry stays best only for its closest target.
    """
    best = (
        candidates.groupBy("request_id")
        .agg(F.min(F.struct("distance", "catalogid")).alias("_b"))
        .select("request_id", F.col("_b.catalogid").alias("catalogid"),
                F.col("_b.distance").alias("distance"))
    )
    if allow_multiple_bests:
        return best
    closest = (
        best.groupBy("catalogid")
        .agg(F.min(F.struct("distance", "request_id")).alias("_c"))
        .select(F.col("_c.request_id").alias("request_id"), "catalogid")
    )
    return best.join(closest, ["request_id", "catalogid"], "left_semi")


# ---------------------------------------------------------------------------
# Id-based phases
# ---------------------------------------------------------------------------

def stacked_lookup(stacked: DataFrame) -> DataFrame:
    """sky_id -> current-version catalogid, one row per sky_id with a catalogid31."""
    return (
        stacked.filter(F.col("catalogid31").isNotNull())
        .groupBy("sky_id").agg(F.min("catalogid31").alias("catalogid"))
    )


def best_links(links: DataFrame, survey: str, version: int = 31) -> DataFrame:
    """Survey source -> lowest catalogid among its best links of a version."""
    return (
        links.filter((F.col("survey") == survey) & (F.col("version_id") == version) & F.col("best"))
        .groupBy("target_id").agg(F.min("catalogid").alias("catalogid"))
    )


def resolve_known_ids(targets: DataFrame, stacked: DataFrame) -> DataFrame:
    """Targets naming a catalogue entry or a known sky id: (request_id, catalogid, source)."""
    supplied = targets.filter(F.col("catalogid").isNotNull()).select(
        "request_id", "catalogid", F.lit("catalogid").alias("source"))
    by_sky = (
        targets.filter(F.col("catalogid").isNull() & F.col("sky_id").isNotNull())
        .select("request_id", "sky_id")
        .join(stacked_lookup(stacked), "sky_id")
        .select("request_id", "catalogid", F.lit("sky_id").alias("source"))
    )
    return supplied.unionByName(by_sky)


def match_by_source_id(pending: DataFrame, links: DataFrame, version: int = 31) -> DataFrame:
    """Targets matched through survey link tables, Gaia first, then 2MASS: (request_id, catalogid, path)."""
    gaia = (
        pending.filter(F.col("gaia_dr3_source_id").isNotNull())
        .select("request_id", F.col("gaia_dr3_source_id").alias("target_id"))
        .join(best_links(links, GAIA_SURVEY, version), "target_id")
        .select("request_id", "catalogid", F.lit(GAIA_SURVEY).alias("path"))
    )
    twomass = (
        pending.filter(F.col("twomass_pts_key").isNotNull())
        .select("request_id", F.col("twomass_pts_key").cast("long").alias("target_id"))
        .join(best_links(links, TWOMASS_SURVEY, version), "target_id")
        .select("request_id", "catalogid", F.lit(TWOMASS_SURVEY).alias("path"))
        .join(gaia.select("request_id"), "request_id", "left_anti")
    )
    return gaia.unionByName(twomass)


def _known_id_candidates(targets: DataFrame, stacked: DataFrame, links: DataFrame,
                         version: int) -> DataFrame:
    """Candidates of phases 2 to 4 with one join against a single lookup of all id kinds."""
    lookup = (
        stacked_lookup(stacked).select(F.lit(2).alias("phase"), F.col("sky_id").alias("kid"), "catalogid")
        .unionByName(best_links(links, GAIA_SURVEY, version)
                     .select(F.lit(3).alias("phase"), F.col("target_id").alias("kid"), "catalogid"))
        .unionByName(best_links(links, TWOMASS_SURVEY, version)
                     .select(F.lit(4).alias("phase"), F.col("target_id").alias("kid"), "catalogid"))
    )
    keys = F.array_compact(F.array(
        F.when(F.col("sky_id").isNotNull(), F.struct(F.lit(2).alias("phase"), F.col("sky_id").alias("kid"))),
        F.when(F.col("gaia_dr3_source_id").isNotNull(),
               F.struct(F.lit(3).alias("phase"), F.col("gaia_dr3_source_id").alias("kid"))),
        F.when(F.col("twomass_pts_key").isNotNull(),
               F.struct(F.lit(4).alias("phase"), F.col("twomass_pts_key").cast("long").alias("kid"))),
    ))
    probes = (
        targets.filter(F.col("catalogid").isNull())
        .select("request_id", F.explode(keys).alias("_k"))
        .select("request_id", F.col("_k.phase").alias("phase"), F.col("_k.kid").alias("kid"))
    )
    return probes.join(lookup, ["phase", "kid"]).select(
        "request_id", "phase", "catalogid", F.lit(None).cast("double").alias("distance"))


def match_phases(targets: DataFrame, catalog: DataFrame, links: DataFrame, stacked: DataFrame,
                 version: int = 31, radius_arcsec: float = 1.0) -> DataFrame:
    """Phases 1 to 5: (request_id, catalogid, added_by_phase, distance) for matched targets."""
    supplied = targets.filter(F.col("catalogid").isNotNull()).select(
        "request_id", F.lit(1).alias("phase"), "catalogid",
        F.lit(None).cast("double").alias("distance"))
    known = _known_id_candidates(targets, stacked, links, version)
    cone = cone_match(targets.filter(F.col("catalogid").isNull()), catalog, radius_arcsec, version)
    cone = cone.select("request_id", F.lit(5).alias("phase"), "catalogid", "distance")
    # Lowest phase wins; in phases 3 to 5 the nearest, then the lower catalogid.
    best = (
        supplied.unionByName(known).unionByName(cone)
        .groupBy("request_id")
        .agg(F.min(F.struct("phase", "distance", "catalogid")).alias("_b"))
    )
    return best.select(
        "request_id", F.col("_b.catalogid").alias("catalogid"),
        F.col("_b.phase").cast("short").alias("added_by_phase"),
        F.col("_b.distance").alias("distance"),
    )


def next_free_id(catalog: DataFrame, run: int) -> int:
    """The largest catalogid used in a run's range (or the range start when none)."""
    lo, hi = run_range(run)
    row = catalog.filter(F.col("catalogid").between(lo, hi)).agg(F.max("catalogid")).first()
    return row[0] if row[0] is not None else lo


def allocate_catalog_ids(unmatched: DataFrame, catalog: DataFrame, run: int = 10,
                         version: int = 31, reuse: DataFrame | None = None) -> DataFrame:
    """New catalogue entries for unmatched targets: ids m+1..m+k of the run's range, in request_id order.

    ``m`` is the largest id of the range already used. ``reuse`` holds
    (request_id, catalogid) allocations of an interrupted earlier run, which
    are kept instead of allocating again. Returns (request_id, catalogid, ra,
    dec, lead, version_id).
    """
    lo, hi = run_range(run)
    todo = unmatched.select("request_id", "ra", "dec")
    reused = None
    if reuse is not None:
        reused = todo.join(reuse.select("request_id", "catalogid"), "request_id")
        todo = todo.join(reuse.select("request_id"), "request_id", "left_anti")
    m = next_free_id(catalog, run)
    fresh = dense_numbers(todo, ["request_id"], m + 1, "catalogid")
    # The range check runs inside the job instead of counting the targets first.
    fresh = fresh.withColumn("catalogid", F.when(
        F.col("catalogid") > F.lit(hi),
        F.raise_error(F.lit(f"{IdRangeError.__name__}: run {run} has {hi - m} free ids left"))
    ).otherwise(F.col("catalogid")))
    out = fresh if reused is None else fresh.unionByName(reused)
    return out.select(
        "request_id", "catalogid", "ra", "dec",
        F.lit(NEW_ENTRY_LEAD).alias("lead"), F.lit(version).cast("int").alias("version_id"))


def crossmatch_assignments(targets: DataFrame, catalog: DataFrame, links: DataFrame,
                           stacked: DataFrame, version: int = 31, radius_arcsec: float = 1.0,
                           run: int = 10, reuse: DataFrame | None = None
                           ) -> tuple[DataFrame, DataFrame]:
    """Best entry of every target and the new catalogue entries phase 6 creates.

    ``reuse`` holds (request_id, catalogid) of entries that an interrupted run
    made; these targets keep them, and no target is matched against them, so
    the result is that of an uninterrupted run. Returns (assignments,
    new_entries); assignments has (request_id, catalogid, added_by_phase, distance).
    """
    searched, known = targets, catalog
    if reuse is not None:
        reuse = reuse.join(targets.select("request_id"), "request_id", "left_semi")
        searched = targets.join(reuse.select("request_id"), "request_id", "left_anti")
        known = catalog.join(reuse.select("catalogid"), "catalogid", "left_anti")
    matched = staged(match_phases(searched, known, links, stacked, version, radius_arcsec))
    unmatched = targets.join(matched.select("request_id"), "request_id", "left_anti")
    new_entries = allocate_catalog_ids(unmatched, catalog, run, version, reuse=reuse)
    phase6 = new_entries.select(
        "request_id", "catalogid", F.lit(6).cast("short").alias("added_by_phase"),
        F.lit(None).cast("double").alias("distance"))
    return matched.unionByName(phase6), new_entries


def pending_targets(targets: DataFrame, target_links: DataFrame, version: int = 31) -> DataFrame:
    """Targets with no best link to a catalogue entry of the version."""
    done = target_links.filter(F.col("best") & (F.col("version_id") == version)).select("request_id")
    return targets.join(done, "request_id", "left_anti")


def recall_scores(blinded: DataFrame, catalog: DataFrame, radius_arcsec: float = 1.0,
                  version: int = 31) -> DataFrame:
    """Score the positional match on targets whose true entry is known but hidden.

    ``blinded`` has (request_id, ra, dec, true_catalogid). One row with
    n_blinded, n_recovered, n_other, n_unmatched and recall.
    """
    best = pick_best(cone_match(blinded, catalog, radius_arcsec, version))
    scored = blinded.join(best.select("request_id", F.col("catalogid").alias("found")), "request_id", "left")
    return scored.agg(
        F.count(F.lit(1)).alias("n_blinded"),
        F.count_if(F.col("found") == F.col("true_catalogid")).alias("n_recovered"),
        F.count_if(F.col("found").isNotNull() & (F.col("found") != F.col("true_catalogid"))).alias("n_other"),
        F.count_if(F.col("found").isNull()).alias("n_unmatched"),
    ).withColumn("recall", F.when(F.col("n_blinded") > 0, F.col("n_recovered") / F.col("n_blinded")))


def distance_histogram(assignments: DataFrame, spark_range: DataFrame, bins: int = 10,
                       width_arcsec: float = 0.1) -> DataFrame:
    """Counts of phase-5 match distances in bins of ``width_arcsec``; the last bin is closed."""
    d = assignments.filter(F.col("added_by_phase") == 5).select("distance")
    b = F.least(F.floor(F.col("distance") / width_arcsec).cast("int"), F.lit(bins - 1))
    counts = d.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    return (
        spark_range.select(F.col("id").cast("int").alias("bin"))
        .join(counts, "bin", "left")
        .select(F.round(F.col("bin") * width_arcsec, 6).alias("bin_lo"),
                F.coalesce("n", F.lit(0)).cast("long").alias("n"))
    )



def duplicate_groups(targets: DataFrame, radius_arcsec: float = 1.0) -> DataFrame:
    """Targets within ``radius_arcsec`` of each other, grouped transitively (groups of two or more).

    Targets at exactly the same position are first tied to one representative
    (star edges, linear in the group), so a position submitted very many
    times does not produce all pairs; the cone join then links distinct
    positions. Returns (request_id, group_id, group_size), group_id being the
    smallest request_id of the group.
    """
    from skyledger.operators import graph

    t = targets.select("request_id", "ra", "dec").filter(F.col("ra").isNotNull() & F.col("dec").isNotNull())
    reps = t.groupBy("ra", "dec").agg(F.min("request_id").alias("rep"))
    star = t.join(reps, ["ra", "dec"]).filter(F.col("request_id") != F.col("rep")).select(
        F.col("rep").alias("src"), F.col("request_id").alias("dst"))
    left = reps.select(F.col("rep").alias("a"), "ra", "dec")
    right = reps.select(F.col("rep").alias("b"), "ra", "dec")
    near = cone_join(left, right, radius_arcsec).filter(F.col("a") < F.col("b")).select(
        F.col("a").alias("src"), F.col("b").alias("dst"))
    comps = graph.with_sizes(graph.connected_components(star.unionByName(near)))
    return comps.filter(F.col("component_size") >= 2).select(
        F.col("node").alias("request_id"), F.col("component").alias("group_id"),
        F.col("component_size").alias("group_size"))

