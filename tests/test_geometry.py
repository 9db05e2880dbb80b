"""Sky geometry against direct NumPy computations."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.functions import sky
from skyledger.operators import fields, match, screening


def pix2ang_ring(nside: int, pix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Centre (ra, dec) in degrees of ring-scheme pixels, by the textbook formulas."""
    pix = pix.astype(np.int64)
    npix = 12 * nside * nside
    ncap = 2 * nside * (nside - 1)
    z = np.empty(len(pix))
    phi = np.empty(len(pix))
    north = pix < ncap
    south = pix >= npix - ncap
    equ = ~north & ~south
    p = pix[north]
    ring = (1 + np.floor(np.sqrt(1 + 2 * p.astype(np.float64))).astype(np.int64)) >> 1
    ring = np.where(2 * ring * (ring - 1) > p, ring - 1, ring)
    ring = np.where(2 * (ring + 1) * ring <= p, ring + 1, ring)
    iphi = p + 1 - 2 * ring * (ring - 1)
    z[north] = 1 - ring * ring / (3.0 * nside * nside)
    phi[north] = (iphi - 0.5) * math.pi / (2 * ring)
    p = pix[equ] - ncap
    ring = p // (4 * nside) + nside
    iphi = p % (4 * nside) + 1
    fodd = np.where(((ring + nside) & 1) == 1, 1.0, 0.5)
    z[equ] = (2 * nside - ring) * 2.0 / (3 * nside)
    phi[equ] = (iphi - fodd) * math.pi / (2 * nside)
    p = npix - pix[south]
    ring = (1 + np.floor(np.sqrt(2 * p.astype(np.float64) - 1)).astype(np.int64)) >> 1
    ring = np.where(2 * ring * (ring - 1) >= p, ring - 1, ring)
    ring = np.where(2 * (ring + 1) * ring < p, ring + 1, ring)
    iphi = 4 * ring + 1 - (p - 2 * ring * (ring - 1))
    z[south] = -1 + ring * ring / (3.0 * nside * nside)
    phi[south] = (iphi - 0.5) * math.pi / (2 * ring)
    return np.degrees(phi), np.degrees(np.arcsin(z))


def haversine_arcsec(ra1, dec1, ra2, dec2):
    r1, d1, r2, d2 = map(np.radians, (ra1, dec1, ra2, dec2))
    h = np.sin((d2 - d1) / 2) ** 2 + np.cos(d1) * np.cos(d2) * np.sin((r2 - r1) / 2) ** 2
    return np.degrees(2 * np.arcsin(np.sqrt(np.minimum(1, h)))) * 3600


@pytest.mark.parametrize("nside", [1, 4, 64, 262144])
def test_healpix_pixel_centres_round_trip(spark, nside):
    rng = np.random.default_rng(nside)
    npix = 12 * nside * nside
    pix = np.unique(np.concatenate([
        np.arange(min(npix, 200)), npix - 1 - np.arange(min(npix, 200)),
        rng.integers(0, npix, 2000)]))
    ra, dec = pix2ang_ring(nside, pix)
    df = spark.createDataFrame([(int(p), float(r), float(d)) for p, r, d in zip(pix, ra, dec)],
                               "pix long, ra double, dec double")
    got = sky.with_healpix(df, nside, out="pixel").filter(F.col("pixel") != F.col("pix")).count()
    assert got == 0


def test_healpix_range_and_poles(spark):
    rows = [(0.0, 89.9999999), (359.9999999, -89.9999999), (0.0, 0.0), (180.0, 41.8103149), (90.0, -41.81)]
    df = spark.createDataFrame(rows, "ra double, dec double")
    out = sky.with_healpix(df, 2 ** 18).collect()
    npix = 12 * (2 ** 18) ** 2
    assert all(0 <= r["pixel"] < npix for r in out)
    assert out[0]["pixel"] < 4 and out[1]["pixel"] >= npix - 4


def _random_points(rng, n, around=None):
    if around is None:
        ra = rng.uniform(0, 360, n)
        dec = np.degrees(np.arcsin(rng.uniform(-1, 1, n)))
    else:
        ra = (around[0] + rng.normal(0, around[2], n)) % 360
        dec = np.clip(around[1] + rng.normal(0, around[2], n), -89.999999, 89.999999)
    return ra, dec


@pytest.mark.parametrize("centre", [(0.0, 10.0, 0.001), (180.0, 89.9995, 0.0005), (10.0, -89.9997, 0.0004),
                                    (359.9999, -30.0, 0.0008), (271.25, -24.5, 0.002)])
def test_cone_join_equals_brute_force(spark, centre):
    rng = np.random.default_rng(7)
    ra1, dec1 = _random_points(rng, 300, centre)
    ra2, dec2 = _random_points(rng, 300, centre)
    left = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(zip(ra1, dec1))],
                                 "lid long, ra double, dec double")
    right = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(zip(ra2, dec2))],
                                  "rid long, ra double, dec double")
    radius = 2.0
    got = {(r["lid"], r["rid"]) for r in match.cone_join(left, right, radius).collect()}
    d = haversine_arcsec(ra1[:, None], dec1[:, None], ra2[None, :], dec2[None, :])
    want = {(int(i), int(j)) for i, j in zip(*np.nonzero(d <= radius))}
    near_edge = {(int(i), int(j)) for i, j in zip(*np.nonzero(np.abs(d - radius) < 1e-6))}
    assert got - near_edge == want - near_edge
    assert len(want) > 0


def test_moved_position_distance_and_direction(spark):
    rows = [(10.0, 20.0, 3.0, 4.0), (359.9999, 0.0, 1.0, 0.0), (0.0001, 0.0, -1.0, 0.0),
            (45.0, 89.99, 0.0, -10.0), (120.0, -60.0, 0.0, 0.0)]
    df = spark.createDataFrame(rows, "ra double, dec double, delta_ra double, delta_dec double")
    moved = screening.apply_offsets(df.withColumn("ra0", F.col("ra")).withColumn("dec0", F.col("dec"))).collect()
    for r in moved:
        want = math.hypot(r["delta_ra"], r["delta_dec"])
        got = haversine_arcsec(r["ra0"], r["dec0"], r["ra"], r["dec"])
        assert abs(got - want) < 1e-6
        assert 0 <= r["ra"] < 360
        if r["delta_dec"] > 0:
            assert r["dec"] > r["dec0"]


def test_nearest_field_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    # Fields only in the northern sky, so southern targets are far from every field.
    fra, fdec = rng.uniform(0, 360, 400), np.degrees(np.arcsin(rng.uniform(0.1, 1, 400)))
    tra, tdec = _random_points(rng, 500)
    rows = [(i + 1, 1000 + i, float(a), float(b), int(i % 2), "APO" if i % 2 == 0 else "LCO")
            for i, (a, b) in enumerate(zip(fra, fdec))]
    rows.append((9999, 1000, float(fra[0]), float(fdec[0]), 1, "LCO"))  # one centre planned at both sites
    fdf = spark.createDataFrame(rows, "pk long, field_id int, racen double, deccen double, observatory_pk int, observatory string")
    tdf = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(zip(tra, tdec))],
                                "request_id long, ra double, dec double")
    got = {r["request_id"]: (r["field_id"], r["observatory"], r["field_separation"])
           for r in fields.nearest_field(tdf, fdf).collect()}
    fr = np.array([r[2] for r in rows])
    fd = np.array([r[3] for r in rows])
    d = haversine_arcsec(tra[:, None], tdec[:, None], fr[None, :], fd[None, :]) / 3600
    assert len(got) == len(tra)
    for i in range(len(tra)):
        order = sorted(range(len(rows)), key=lambda j: (round(d[i, j], 12), rows[j][1], rows[j][4]))
        j = order[0]
        assert got[i][0] == rows[j][1] and got[i][1] == rows[j][5]
        assert abs(got[i][2] - d[i, j]) < 1e-9


def test_nearest_field_partitioned_path_agrees(spark):
    rng = np.random.default_rng(5)
    fra, fdec = _random_points(rng, 200)
    tra, tdec = _random_points(rng, 200)
    fdf = spark.createDataFrame([(i, i, float(a), float(b), 0, "APO") for i, (a, b) in enumerate(zip(fra, fdec))],
                                "pk long, field_id int, racen double, deccen double, observatory_pk int, observatory string")
    tdf = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(zip(tra, tdec))],
                                "request_id long, ra double, dec double")
    a = {r["request_id"]: r["field_id"] for r in fields.nearest_field(tdf, fdf).collect()}
    b = {r["request_id"]: r["field_id"] for r in fields.nearest_field(tdf, fdf, max_broadcast_fields=10).collect()}
    assert a == b


def test_duplicate_groups_equal_brute_force(spark):
    rng = np.random.default_rng(11)
    ra, dec = _random_points(rng, 400, (120.0, 30.0, 0.0006))
    # Many copies of one position, and a chain of points 0.9 arcsec apart.
    ra = np.concatenate([ra, np.full(50, 120.0), 200.0 + np.arange(6) * 0.9 / 3600])
    dec = np.concatenate([dec, np.full(50, 30.0), np.zeros(6)])
    ids = np.arange(len(ra)) + 1000
    df = spark.createDataFrame([(int(i), float(a), float(b)) for i, a, b in zip(ids, ra, dec)],
                               "request_id long, ra double, dec double")
    got = {r["request_id"]: (r["group_id"], r["group_size"]) for r in match.duplicate_groups(df).collect()}
    d = haversine_arcsec(ra[:, None], dec[:, None], ra[None, :], dec[None, :])
    parent = list(range(len(ids)))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, j in zip(*np.nonzero(d <= 1.0)):
        a, b = find(int(i)), find(int(j))
        if a != b:
            parent[a] = b
    groups = {}
    for i in range(len(ids)):
        groups.setdefault(find(i), []).append(int(ids[i]))
    want = {x: (min(g), len(g)) for g in groups.values() if len(g) >= 2 for x in g}
    assert got == want
    assert got[int(ids[-1])] == (int(ids[-6]), 6)


def test_field_radius_check_fails_when_a_target_is_outside(spark):
    rows = [("APO", 1.2), ("APO", 1.49), ("LCO", 0.5)]
    ok = spark.createDataFrame(rows, "observatory string, field_separation double")
    report = fields.field_radius_report(ok)
    fields.check_field_radius(report)
    bad = ok.unionByName(spark.createDataFrame([("LCO", 0.96)], "observatory string, field_separation double"))
    got = {r["observatory"]: r["n_outside"] for r in fields.field_radius_report(bad).collect()}
    assert got == {"APO": 0, "LCO": 1}
    with pytest.raises(ValueError):
        fields.check_field_radius(fields.field_radius_report(bad))


def test_pick_best_with_and_without_shared_entries(spark):
    cands = spark.createDataFrame(
        [(1, 100, 0.5), (1, 101, 0.5), (2, 100, 0.2), (3, 102, 0.9), (3, 100, 0.1)],
        "request_id long, catalogid long, distance double")
    shared = {r["request_id"]: r["catalogid"] for r in match.pick_best(cands).collect()}
    assert shared == {1: 100, 2: 100, 3: 100}
    alone = {r["request_id"]: r["catalogid"] for r in match.pick_best(cands, allow_multiple_bests=False).collect()}
    assert alone == {3: 100}
