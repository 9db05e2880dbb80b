"""A learned score for positional match candidates.

Targets that name their catalogue entry give labelled examples: every
catalogue entry within a search radius of such a target is a candidate,
labelled true when it is the named entry. Features describe the candidate
(distance, its rank by distance, how crowded the cone is, and whether a Gaia
source of similar brightness sits on it). A logistic regression from Spark
ML is fitted on a seeded share of the targets and scored on the rest, so the
held-out rows show how well it separates true from false candidates.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.magnitudes import usable
from skyledger.operators.match import cone_join
from skyledger.session import staged

FEATURES = ["distance", "rank", "log_n_candidates", "has_gaia", "gaia_dg"]


def candidate_features(targets: DataFrame, catalog: DataFrame, gaia: DataFrame,
                       radius_arcsec: float = 3.0, version: int = 31) -> DataFrame:
    """Candidates of targets with a known catalogue entry, with features and a label."""
    known = targets.filter(F.col("catalogid").isNotNull()).select(
        "request_id", "ra", "dec", F.col("catalogid").alias("true_catalogid"), usable(F.col("gaia_g_mag")).alias("gaia_g_mag"))
    cat = catalog.filter(F.col("version_id") == version).select("catalogid", "ra", "dec")
    pairs = staged(cone_join(known, cat, radius_arcsec).select(
        "request_id", "catalogid", "true_catalogid", "gaia_g_mag", "distance",
        F.col("r_ra").alias("c_ra"), F.col("r_dec").alias("c_dec")))
    g = gaia.select(F.col("source_id"), "ra", "dec", usable(F.col("phot_g_mean_mag")).alias("g"))
    near_gaia = cone_join(pairs.select("request_id", "catalogid", "c_ra", "c_dec"), g, 1.0,
                          left_pos=("c_ra", "c_dec")).groupBy("request_id", "catalogid").agg(
        F.min(F.struct("distance", "g")).alias("_n"))
    w = Window.partitionBy("request_id").orderBy("distance", "catalogid")
    wn = Window.partitionBy("request_id")
    out = (
        pairs.join(near_gaia, ["request_id", "catalogid"], "left")
        .withColumn("rank", F.row_number().over(w).cast("double"))
        .withColumn("log_n_candidates", F.log1p(F.count(F.lit(1)).over(wn).cast("double")))
        .withColumn("has_gaia", F.col("_n").isNotNull().cast("double"))
        .withColumn("gaia_dg", F.coalesce(F.abs(F.col("gaia_g_mag") - F.col("_n.g")), F.lit(5.0)))
        .withColumn("label", (F.col("catalogid") == F.col("true_catalogid")).cast("double"))
        .drop("_n", "c_ra", "c_dec")
    )
    return out


def fit_and_score(candidates: DataFrame, train_fraction: float = 0.8, seed: int = 7) -> DataFrame:
    """Fit on a seeded share of targets, score the held-out targets' candidates.

    The candidates are staged, as fitting reads them several times. Returns
    held-out rows (request_id, catalogid, distance, label, probability).
    """
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("request_id")), F.lit(1000)) / 1000.0
    split = staged(candidates.withColumn("_train", u < train_fraction))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=1e-3)
    model = lr.fit(assembler.transform(split.filter("_train")))
    # Scored by an expression: the model object keeps its session, which a session with observed writes can't send to tasks.
    margin = sum((F.col(name) * float(weight) for name, weight in zip(FEATURES, model.coefficients)), F.lit(float(model.intercept)))
    return split.filter(~F.col("_train")).select(
        "request_id", "catalogid", "distance", "label", (1 / (1 + F.exp(-margin))).alias("probability"))
