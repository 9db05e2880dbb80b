"""Survey samples and hold-out sets for testing the matcher at scale.

A seeded sample is the n rows with the smallest seeded hash of their key. The
n-th smallest hash is found from counts of hash ranges, each step looking into
the range that holds it; then a filter takes the sample. So no task sorts or
merges the sample, whose size is exact and which is the same for the same seed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.numbering import dense_numbers
from skyledger.session import staged

BLEND_COLUMNS: list[tuple[str, str]] = [
    ("survey", "string"), ("gaia_dr3_source_id", "bigint"), ("twomass_pts_key", "int"),
    ("ra", "double"), ("dec", "double"), ("pmra", "float"), ("pmdec", "float"),
    ("parallax", "float"), ("epoch", "float"), ("gaia_g_mag", "float"),
    ("gaia_bp_mag", "float"), ("gaia_rp_mag", "float"), ("h_mag", "float"),
]


def _nth_smallest(hashes: DataFrame, n: int) -> tuple[int, int] | None:
    """The n-th smallest value of the column ``_h`` and how many are smaller; None if there are fewer than n."""
    below, inside = 0, F.lit(True)
    for bits in (48, 32, 16, 0):
        part = F.shiftright("_h", bits)
        for value, rows in sorted(hashes.where(inside).groupBy(part).count().collect()):  # at most 65,536 ranges
            if below + rows >= n:
                break
            below += rows
        else:
            return None
        inside = part == value
    return value, below


def seeded_sample(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Exactly min(n, rows) rows with distinct keys, chosen by a seeded hash of ``key``."""
    h = F.xxhash64(F.lit(seed), F.col(key))
    found = _nth_smallest(staged(df.select(key).distinct().select(h.alias("_h"))), n)
    if found is None:
        return df.dropDuplicates([key])
    last, below = found
    at_last = df.where(h == last).dropDuplicates([key]).orderBy(key).limit(n - below)  # one row, unless hashes collide
    return df.where(h < last).dropDuplicates([key]).unionByName(at_last)


def map_gaia(df: DataFrame) -> DataFrame:
    """Gaia sources in target columns; the catalogue epoch is 2016.0."""
    return df.select(
        F.col("source_id").alias("gaia_dr3_source_id"), "ra", "dec",
        F.col("pmra").cast("float").alias("pmra"), F.col("pmdec").cast("float").alias("pmdec"),
        F.col("parallax").cast("float").alias("parallax"), F.lit(2016.0).cast("float").alias("epoch"),
        F.col("phot_g_mean_mag").cast("float").alias("gaia_g_mag"),
        F.col("phot_bp_mean_mag").cast("float").alias("gaia_bp_mag"),
        F.col("phot_rp_mean_mag").cast("float").alias("gaia_rp_mag"),
    )


def map_twomass(df: DataFrame) -> DataFrame:
    """2MASS point sources in target columns."""
    return df.select(
        F.col("pts_key").cast("int").alias("twomass_pts_key"), "ra",
        F.col("decl").alias("dec"), F.col("h_m").cast("float").alias("h_mag"),
    )


SURVEY_SAMPLERS = {
    "gaia_dr3_source": ("source_id", map_gaia),
    "twomass_psc": ("pts_key", map_twomass),
}


def sample_survey(df: DataFrame, survey: str, n: int, seed: int = 42) -> DataFrame:
    """n seeded rows of a survey table mapped to target columns."""
    key, mapper = SURVEY_SAMPLERS[survey]
    return mapper(seeded_sample(df, key, n, seed))


def blend_surveys(parts: list[tuple[str, DataFrame, int]], seed: int = 42) -> DataFrame:
    """Union the quota samples of several surveys; a column a survey lacks is null."""
    out = None
    for survey, df, n in parts:
        s = sample_survey(df, survey, n, seed).withColumn("survey", F.lit(survey))
        out = s if out is None else out.unionByName(s, allowMissingColumns=True)
    return out.select(*[F.col(c).cast(t).alias(c) for c, t in BLEND_COLUMNS])


def blind_ids(targets: DataFrame, keep_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Hide catalogid and sky_id on most rows, shuffle, and renumber request_id 1..n.

    A row keeps both ids with probability ``keep_fraction`` (a seeded hash of
    the row's request_id), otherwise both become null together.
    """
    u = (F.pmod(F.xxhash64(F.lit(seed), F.col("request_id")), F.lit(1 << 30)) / float(1 << 30))
    hidden = targets.withColumn("_keep", u < keep_fraction).withColumns({
        "catalogid": F.when(F.col("_keep"), F.col("catalogid")),
        "sky_id": F.when(F.col("_keep"), F.col("sky_id")),
    })
    shuffle_key = F.xxhash64(F.lit(seed + 1), F.col("request_id"))
    cols = targets.columns
    numbered = dense_numbers(hidden.withColumn("_s", shuffle_key), [F.col("_s"), F.col("request_id")],
                             1, "_new_id")
    return numbered.withColumn("request_id", F.col("_new_id")).select(*cols)
