"""Small hand-made submissions for tests (the targets are made up for the tests)."""

import datetime as dt

from skyledger.schema import RAW_SCHEMA

BASE = {
    "request_id": 1, "program": "test_program", "fiber_type": "BOSS", "catalogid": None, "sky_id": None,
    "gaia_dr3_source_id": None, "twomass_pts_key": None, "sky_brightness_mode": "bright",
    "ra": 10.0, "dec": 20.0, "pmra": None, "pmdec": None, "epoch": None, "parallax": None,
    "lambda_eff": None, "u_mag": None, "g_mag": 17.0, "r_mag": None, "i_mag": None, "z_mag": None,
    "optical_prov": None, "gaia_bp_mag": None, "gaia_rp_mag": None, "gaia_g_mag": None, "h_mag": 15.0,
    "delta_ra": None, "delta_dec": None, "can_offset": True, "inertial": None, "n_exposures": 2,
    "priority": None, "active": True, "observe_from_mjd": None, "observe_until_mjd": None,
    "observed": None, "added_on": dt.date(2024, 1, 10),
    "source_file": "drop/test_program/2024-01-10/targets_0001.csv",
    "received_at": dt.datetime(2024, 1, 10, 12, 0, 0, tzinfo=dt.timezone.utc),
}


def row(**over):
    r = dict(BASE)
    r.update(over)
    return tuple(r[f.name] for f in RAW_SCHEMA.fields)


def frame(spark, *rows):
    return spark.createDataFrame(list(rows), RAW_SCHEMA)
