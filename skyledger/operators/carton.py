"""The targets-of-opportunity carton: one selected ledger target per catalogue entry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CARTON_COLUMNS = [
    "request_id", "catalogid", "fiber_type", "priority", "delta_ra", "delta_dec",
    "can_offset", "inertial", "lambda_eff", "u_mag", "g_mag", "r_mag", "i_mag", "z_mag",
    "gaia_bp_mag", "gaia_rp_mag", "gaia_g_mag", "h_mag", "optical_prov",
]
POSITION_COLUMNS = ["ra", "dec", "pmra", "pmdec", "epoch", "parallax"]


def select_carton(targets: DataFrame, assignments: DataFrame,
                  extra: list[str] | None = None) -> DataFrame:
    """Per catalogid, the target with the highest priority, then the lowest request_id.

    ``assignments`` gives each target's best catalogid. The choice is a
    grouped ``min`` over a struct, so a popular entry is reduced on the map side.
    """
    extra = extra or []
    payload = [c for c in CARTON_COLUMNS if c not in ("request_id", "catalogid")] + extra
    joined = targets.drop("catalogid").join(assignments.select("request_id", "catalogid"), "request_id")
    pick = F.min(F.struct(
        (-F.coalesce(F.col("priority").cast("int"), F.lit(-(1 << 30)))).alias("_p"),
        F.col("request_id"), *[F.col(c) for c in payload]))
    return (
        joined.groupBy("catalogid").agg(pick.alias("_w"))
        .select(F.col("_w.request_id").alias("request_id"), "catalogid",
                *[F.col(f"_w.{c}").alias(c) for c in payload])
    )
