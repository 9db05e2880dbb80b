"""Telescope fields: the plan's field centres and each target's nearest field.

The field table of a plan is a small, fixed dimension (thousands of rows).
The nearest-field search broadcasts it as a table of sky cells, each holding
the fields that may be nearest to a point in the cell, so the (large) target
side is never shuffled: one broadcast hash join per search level and a
higher-order ``array_min`` per row. The search widens through levels of
growing radius; a target leaves at the first level that finds a field
within that level's radius, which is then provably its nearest field. When
the field table is too large to broadcast, the same levels run as
partitioned cone joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import sky
from skyledger.schema import SITES
from skyledger.session import staged

# Search radii in degrees; the last level covers the whole sphere.
NEAREST_LEVELS_DEG: tuple[float, ...] = (2.0, 8.0, 32.0, 180.0)
MAX_BROADCAST_FIELDS = 200_000
# Cell keys of different search levels are kept apart by this multiplier.
LEVEL_SHIFT = 1 << 48

# Field radius of each site in degrees: a target farther from its field centre
# than this cannot be reached by the site's focal plane.
FIELD_RADIUS_DEG: dict[str, float] = {"APO": 1.49, "LCO": 0.95}


class PlanError(ValueError):
    """The observing plan is unknown or has no fields."""


def site_label(observatory_pk) -> F.Column:
    expr = F.lit(None).cast("string")
    for pk, name in sorted(SITES.items(), reverse=True):
        expr = F.when(observatory_pk == pk, F.lit(name)).otherwise(expr)
    return expr


def normalise_site(site: str) -> str:
    """The canonical site name ('APO' or 'LCO'); other names raise ValueError."""
    name = (site or "").upper()
    if name not in SITES.values():
        raise ValueError(f"unknown site {site!r}; expected one of {sorted(SITES.values())}")
    return name


def plan_fields(fields: DataFrame, versions: DataFrame, plan: str, check: bool = True) -> DataFrame:
    """Field centres and sites of a plan with robostrategy set: (pk, field_id, racen, deccen, observatory, observatory_pk)."""
    chosen = versions.filter((F.col("plan") == plan) & F.col("robostrategy")).select(
        F.col("pk").alias("version_pk"))
    out = fields.join(F.broadcast(chosen), "version_pk").select(
        F.col("pk").cast("long").alias("pk"), F.col("field_id").cast("int").alias("field_id"),
        "racen", "deccen", site_label(F.col("observatory_pk")).alias("observatory"),
        F.col("observatory_pk").cast("int").alias("observatory_pk"),
    )
    if check and out.limit(1).count() == 0:
        raise PlanError(f"plan {plan!r} is unknown or has no fields")
    return out


def plan_fields_checked(fields: DataFrame, versions: DataFrame, plan: str) -> tuple[DataFrame, int]:
    """Plan fields and their number; an unknown plan or one without fields raises."""
    out = plan_fields(fields, versions, plan, check=False)
    n = out.count()
    if n == 0:
        raise PlanError(f"plan {plan!r} is unknown or has no fields")
    return out, n


def _candidate() -> F.Column:
    return F.struct(
        F.col("field_id"), F.col("observatory_pk"), F.col("racen"), F.col("deccen"),
        F.col("observatory"),
    )


def _cell_tables(fields: DataFrame, radius_deg: float) -> DataFrame:
    """Sky cells of one search level with the fields within the radius of any point of the cell."""
    keys = sky.probe_cell_keys(F.col("racen"), F.col("deccen"), radius_deg, radius_deg)
    return (
        fields.select(_candidate().alias("_f"), F.explode(keys).alias("_cell"))
        .groupBy("_cell").agg(F.collect_list("_f").alias("_cands"))
    )


def _nearest_in(cands: F.Column) -> F.Column:
    """The nearest candidate as a struct ordered by (separation, field_id, observatory_pk)."""
    return F.array_min(F.transform(cands, lambda f: F.struct(
        sky.separation_deg(F.col("ra"), F.col("dec"), f["racen"], f["deccen"]).alias("sep"),
        f["field_id"].alias("field_id"), f["observatory_pk"].alias("observatory_pk"),
        f["racen"].alias("racen"), f["deccen"].alias("deccen"),
        f["observatory"].alias("observatory"),
    )))


def nearest_field(targets: DataFrame, fields: DataFrame,
                  levels: tuple[float, ...] = NEAREST_LEVELS_DEG,
                  max_broadcast_fields: int = MAX_BROADCAST_FIELDS,
                  key: str = "request_id", n_fields: int | None = None) -> DataFrame:
    """Add the nearest field over both sites, with no distance cap.

    Adds field_id, field_ra, field_dec, observatory and field_separation
    (degrees). Ties go to the smaller field_id, then observatory key. Keeps
    every target row.
    """
    n_fields = fields.count() if n_fields is None else n_fields
    if n_fields > max_broadcast_fields:
        return _nearest_field_partitioned(targets, fields, levels, key)
    # The cell tables of all levels are built once and staged (a small, fixed dimension);
    # each level broadcasts its slice of that copy.
    cells = staged(_all_levels(fields, levels))
    out = targets
    found = None
    for i, radius in enumerate(levels):
        key = F.lit(i).cast("long") * LEVEL_SHIFT + sky.cell_key(F.col("ra"), F.col("dec"), radius)
        if found is not None:
            key = F.when(found.isNull(), key)
        lvl = F.broadcast(cells.filter(F.col("_level") == i)).alias(f"_lvl{i}")
        keep = [F.col(c) for c in out.columns]
        out = out.withColumn(f"_cell{i}", key)
        out = out.join(lvl, F.col(f"_cell{i}") == F.col(f"_lvl{i}._key"), "left").select(
            *keep, F.col(f"_lvl{i}._cands").alias(f"_cands{i}"))
        out = out.withColumn(f"_near{i}", _nearest_in(F.col(f"_cands{i}"))).drop(f"_cands{i}")
        near = F.col(f"_near{i}")
        out = out.withColumn(f"_best{i}", F.when(near["sep"] <= radius, near)).drop(f"_near{i}")
        found = F.col(f"_best{i}") if found is None else F.coalesce(found, F.col(f"_best{i}"))
    out = out.withColumn("_nf", found)
    out = out.drop(*[f"_best{i}" for i in range(len(levels))])
    return _with_field_columns(out)


def _all_levels(fields: DataFrame, levels: tuple[float, ...]) -> DataFrame:
    parts = None
    for i, radius in enumerate(levels):
        t = _cell_tables(fields, radius).select(
            F.lit(i).alias("_level"), (F.lit(i).cast("long") * LEVEL_SHIFT + F.col("_cell")).alias("_key"),
            "_cands")
        parts = t if parts is None else parts.unionByName(t)
    return parts


def _with_field_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "field_id": F.col("_nf.field_id"),
        "field_ra": F.col("_nf.racen"),
        "field_dec": F.col("_nf.deccen"),
        "observatory": F.col("_nf.observatory"),
        "field_separation": F.col("_nf.sep"),
    }).drop("_nf")


def _nearest_field_partitioned(targets: DataFrame, fields: DataFrame,
                               levels: tuple[float, ...], key: str) -> DataFrame:
    """The same search as partitioned cone joins, for field tables too large to broadcast."""
    from skyledger.operators.match import cone_join

    keyed = targets.withColumn("_tid", F.col(key))
    probes = keyed.select("_tid", "ra", "dec").filter(F.col("ra").isNotNull() & F.col("dec").isNotNull())
    f = fields.select("field_id", "observatory_pk", "racen", "deccen", "observatory")
    hits = None
    pending = probes
    for radius in levels:
        pairs = cone_join(pending, f, radius * 3600.0, right_pos=("racen", "deccen"),
                          zone_height_arcsec=radius * 3600.0)
        best = pairs.groupBy("_tid").agg(F.min(F.struct(
            (F.col("distance") / 3600.0).alias("sep"), "field_id", "observatory_pk",
            F.col("r_ra").alias("racen"), F.col("r_dec").alias("deccen"), "observatory")).alias("_nf"))
        hits = best if hits is None else hits.unionByName(best)
        pending = pending.join(best.select("_tid"), "_tid", "left_anti")
    return _with_field_columns(keyed.join(hits, "_tid", "left").drop("_tid"))


def filter_site(df: DataFrame, site: str) -> DataFrame:
    """Rows whose nearest field belongs to the site (name matched case-insensitively)."""
    return df.filter(F.col("observatory") == normalise_site(site))


def field_radius_report(matched: DataFrame, radii: dict[str, float] | None = None) -> DataFrame:
    """Per site: n_targets, n_outside (separation strictly above the radius), max_separation."""
    radii = radii or FIELD_RADIUS_DEG
    limit = F.lit(None).cast("double")
    for name, r in radii.items():
        limit = F.when(F.col("observatory") == name, F.lit(r)).otherwise(limit)
    return (
        matched.filter(F.col("observatory").isNotNull())
        .groupBy("observatory")
        .agg(
            F.count(F.lit(1)).alias("n_targets"),
            F.count_if(F.col("field_separation") > limit).alias("n_outside"),
            F.max("field_separation").alias("max_separation"),
        )
    )


def check_field_radius(report: DataFrame) -> None:
    """Raise when any site has a target outside its field radius."""
    bad = report.filter(F.col("n_outside") > 0).collect()
    if bad:
        detail = ", ".join(f"{r['observatory']}: {r['n_outside']}" for r in bad)
        raise ValueError(f"targets outside the field radius ({detail})")
