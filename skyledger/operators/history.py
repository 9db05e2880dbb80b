"""The states that targets' metadata went through, from the submissions as they were received.

A submission takes effect when it is received, unless a newer version of the
target came before it. A target with very many submissions is followed day by
day: within a day by windows over (target, day), from one day to the next by
small tables with one row per target and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators import quality
from skyledger.schema import RAW_COLUMNS, STORED_METADATA_COLUMNS
from skyledger.session import staged

STATE_COLUMNS = [c for c in STORED_METADATA_COLUMNS if c != "request_id"]
_DAY_MICROS = 86_400_000_000


def _over_earlier_days() -> Column:
    return Window.partitionBy("request_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)


def _rows_in_effect(raw: DataFrame, night: int) -> DataFrame:
    """Of the rows received at one instant the newest, if no newer one of its target was received before."""
    ok = raw.where(F.size(quality.stream_reasons()) == 0).withColumn("fiber_type", F.upper("fiber_type"))
    payload = [c for c in RAW_COLUMNS if c not in ("request_id", "received_at")]
    newest = F.max(F.struct(F.struct("added_on", "source_file").alias("_key"), *payload))
    rows = staged(ok.groupBy("request_id", "received_at").agg(newest.alias("_row")).select(
        "request_id", "received_at", F.floor(F.unix_micros("received_at") / _DAY_MICROS).alias("_day"), "_row.*"))
    days = rows.groupBy("request_id", "_day").agg(F.max("added_on").alias("_newest")).select(
        "request_id", "_day", F.max("_newest").over(_over_earlier_days()).alias("_before"))
    inside = Window.partitionBy("request_id", "_day").orderBy("received_at").rowsBetween(Window.unboundedPreceding, -1)
    newest_before = F.greatest("_before", F.max("added_on").over(inside))  # nulls don't count, as null is oldest
    current = rows.join(days, ["request_id", "_day"]).withColumn("_newest", newest_before).where(
        "_newest is null or added_on >= _newest")
    return quality.loaded_defaults(current, night).select(
        "request_id", "received_at", "_day", F.struct(*STATE_COLUMNS).alias("_state"))


def metadata_history(raw: DataFrame, night: int) -> DataFrame:
    """One row per state of each target's stored metadata.

    ``version`` counts a target's states from 1. A state holds from
    ``valid_from`` until ``valid_until`` (null for the present one), and
    ``changed`` names the columns that differ from the state before. Rows that
    break a target rule, exact repeats and submissions without a change start
    no state; two nulls are equal, and so are two NaN.
    """
    rows = staged(_rows_in_effect(raw, night))
    in_day = Window.partitionBy("request_id", "_day").orderBy("received_at")
    by_day = Window.partitionBy("request_id").orderBy("_day")
    handed_on = rows.groupBy("request_id", "_day").agg(F.max_by("_state", "received_at").alias("_last")).select(
        "request_id", "_day", F.lag("_last").over(by_day).alias("_carried"))
    previous = rows.join(handed_on, ["request_id", "_day"]).withColumn(
        "_previous", F.coalesce(F.lag("_state").over(in_day), "_carried")).drop("_carried")
    differs = F.array_compact(F.array(*[
        F.when(~F.col(f"_state.{c}").eqNullSafe(F.col(f"_previous.{c}")), F.lit(c)) for c in STATE_COLUMNS]))
    changed = F.when(F.col("_previous").isNull(), F.array().cast("array<string>")).otherwise(differs)
    states = staged(previous.withColumn("changed", changed).where(F.col("_previous").isNull() | (F.size("changed") > 0))
                    .drop("_previous"))
    days = states.groupBy("request_id", "_day").agg(
        F.count(F.lit(1)).alias("_n"), F.min("received_at").alias("_first")).select(
        "request_id", "_day", F.coalesce(F.sum("_n").over(_over_earlier_days()), F.lit(0)).alias("_versions"),
        F.lead("_first").over(by_day).alias("_next"))
    return states.join(days, ["request_id", "_day"]).select(
        "request_id", (F.col("_versions") + F.row_number().over(in_day)).cast("int").alias("version"),
        F.col("received_at").alias("valid_from"),
        F.coalesce(F.lead("received_at").over(in_day), "_next").alias("valid_until"), "changed", "_state.*")
