"""Fitting the match model reads the candidates once."""

from pyspark.sql import functions as F

from skyledger.operators import model


def test_candidates_are_worked_out_once(spark):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(distance):
        seen.add(1)
        return distance

    near = F.col("id") % 2 == 0
    rows = spark.range(400).select(
        F.col("id").alias("request_id"), F.col("id").alias("catalogid"),
        counted(F.when(near, 0.1).otherwise(2.0)).alias("distance"), F.when(near, 1.0).otherwise(2.0).alias("rank"),
        F.lit(0.7).alias("log_n_candidates"), F.lit(1.0).alias("has_gaia"), F.lit(0.1).alias("gaia_dg"),
        near.cast("double").alias("label"))
    scored = model.fit_and_score(rows).collect()
    assert seen.value == 400
    assert scored and all((r.probability > 0.5) == (r.label == 1.0) for r in scored)
