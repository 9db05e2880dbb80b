"""Deduplication and incremental loading of targets into the ledger.

The ledger has an identity table (fixed once stored) and a metadata table
(replaced by newer submissions). Everything here is keyed by ``request_id``;
the latest submission of an id is chosen with a grouped ``max`` over a struct,
which Spark pre-aggregates on the map side, so an id with very many
resubmissions does not land whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.schema import DRIFT_COLUMNS, IDENTITY_COLUMNS, STORED_METADATA_COLUMNS


def _latest_key() -> list[Column]:
    # Null added_on is oldest: struct ordering puts nulls first.
    return [F.col("added_on"), F.col("received_at"), F.col("source_file")]


def latest_per_key(df: DataFrame, key: str = "request_id",
                   order: list[Column] | None = None, newest: bool = True) -> DataFrame:
    """One row per non-null key: the row that is greatest (or least) by ``order``.

    Ties on the order are broken by the remaining columns, so exact repeats
    collapse to one row and the choice is deterministic.
    """
    order = order if order is not None else _latest_key()
    payload = [c for c in df.columns if c != key]
    packed = F.struct(
        F.struct(*order).alias("_k"),
        *[F.col(c) for c in payload],
    )
    pick = F.max(packed) if newest else F.min(packed)
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(pick.alias("_w"))
        .select(key, *[F.col(f"_w.{c}").alias(c) for c in payload])
        .select(*df.columns)
    )


def dedup_latest(df: DataFrame) -> DataFrame:
    """Keep the most recently added submission of each request_id (nulls dropped).

    Latest means greatest added_on (null is oldest), then latest received_at,
    then greatest source_file.
    """
    return latest_per_key(df, "request_id")


def new_targets(batch: DataFrame, stored: DataFrame, now: Column) -> DataFrame:
    """Targets of the batch whose request_id the ledger has never stored, stamped ``added_date``."""
    return (
        batch.join(stored.select("request_id"), "request_id", "left_anti")
        .withColumn("added_date", now)
    )


def identity_drift(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Known ids whose incoming identity values differ; one row with the changed column names.

    Two nulls are equal, a null and a value differ. Drift is reported only.
    """
    b = batch.select("request_id", *[F.col(c).alias(f"b_{c}") for c in DRIFT_COLUMNS])
    s = stored.select("request_id", *[F.col(c).alias(f"s_{c}") for c in DRIFT_COLUMNS])
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"b_{c}").eqNullSafe(F.col(f"s_{c}")), F.lit(c)) for c in DRIFT_COLUMNS
    ]))
    return (
        b.join(s, "request_id")
        .select("request_id", changed.alias("changed"))
        .filter(F.size("changed") > 0)
    )


def upsert_metadata(stored: DataFrame, batch: DataFrame, now: Column,
                    update_existing: bool = True) -> DataFrame:
    """Merge a batch into the stored metadata: new ids added, known ids replaced.

    Replacement takes every metadata column from the batch, nulls included,
    and stamps ``last_modified_date``. Without ``update_existing`` only new
    ids are written and known ids keep their stored rows.
    """
    cols = STORED_METADATA_COLUMNS
    incoming = batch.select(*cols).withColumn("last_modified_date", now)
    if not update_existing:
        incoming = incoming.join(stored.select("request_id"), "request_id", "left_anti")
    kept = stored.select(*cols, "last_modified_date").join(
        incoming.select("request_id"), "request_id", "left_anti")
    return kept.unionByName(incoming)


def integrity_violations(raw: DataFrame, identity: DataFrame, metadata: DataFrame) -> DataFrame:
    """Key violations: null ids, repeated raw ids and metadata rows without identity.

    Returns (kind, request_id, n_rows).
    """
    per_id = raw.groupBy("request_id").agg(F.count(F.lit(1)).alias("n_rows"))
    nulls = per_id.filter(F.col("request_id").isNull()).select(
        F.lit("null_id").alias("kind"), "request_id", "n_rows")
    repeated = per_id.filter(F.col("request_id").isNotNull() & (F.col("n_rows") > 1)).select(
        F.lit("repeated_id").alias("kind"), "request_id", "n_rows")
    orphans = (
        metadata.groupBy("request_id").agg(F.count(F.lit(1)).alias("n_rows"))
        .join(identity.select("request_id"), "request_id", "left_anti")
        .select(F.lit("orphan_metadata").alias("kind"), "request_id", "n_rows")
    )
    return nulls.unionByName(repeated).unionByName(orphans)


def earliest_identity(rows: DataFrame) -> DataFrame:
    """One identity row per request_id from its earliest-received row (ties: smaller file)."""
    return latest_per_key(
        rows, "request_id", order=[F.col("received_at"), F.col("source_file")], newest=False
    ).select(*IDENTITY_COLUMNS)


def late_arrivals(raw: DataFrame, bucket_micros: int = 86400 * 1000000) -> DataFrame:
    """Rows that arrive after a newer version of the same target was already received.

    A row is late when a row of the same id received strictly earlier has a
    strictly later added_on; ``newer_added_on`` is the greatest such date.
    The running maximum is split by arrival day: a day's maximum comes from
    the small table of per-(id, day) maxima, the rest from a window inside
    the day, so an id with very many rows is not scanned in one task.
    """
    rows = raw.filter(F.col("request_id").isNotNull() & F.col("added_on").isNotNull())
    t = F.unix_micros(F.col("received_at"))
    keyed = rows.select("request_id", "source_file", "received_at", "added_on",
                        t.alias("_t"), F.floor(t / bucket_micros).alias("_day"))
    per_day = keyed.groupBy("request_id", "_day").agg(F.max("added_on").alias("_day_max"))
    before = Window.partitionBy("request_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_day.select("request_id", "_day", F.max("_day_max").over(before).alias("_prior"))
    inside = (Window.partitionBy("request_id", "_day").orderBy("_t")
              .rangeBetween(Window.unboundedPreceding, -1))
    within = keyed.withColumn("_inside", F.max("added_on").over(inside))
    return (
        within.join(prior, ["request_id", "_day"])
        .withColumn("newer_added_on", F.greatest("_prior", "_inside"))
        .filter(F.col("newer_added_on") > F.col("added_on"))
        .select("request_id", "source_file", "received_at", "added_on", "newer_added_on")
    )


def order_targets(df: DataFrame) -> DataFrame:
    """Rows with a request_id in load order, with their 1-based ``position``.

    Order: added_on ascending with nulls first, then request_id, received_at
    and source_file.
    """
    from skyledger.functions.numbering import dense_numbers

    rows = df.filter(F.col("request_id").isNotNull()).select(
        "request_id", "added_on", "received_at", "source_file")
    order = [F.col("added_on").asc_nulls_first(), F.col("request_id"),
             F.col("received_at"), F.col("source_file")]
    return dense_numbers(rows, order, 1, "position")
