"""Drop files are bound by their own columns, and a bad one is left out without harming the others."""

import datetime as dt
import os

import pytest

from rows import frame, row
from skyledger.operators.quality import ValidationError
from skyledger.plans import ledger as L


def _csv(path, columns, values):
    with open(path, "w") as f:
        f.write(",".join(columns) + "\n" + ",".join("" if values[c] is None else str(values[c]) for c in columns) + "\n")


@pytest.fixture
def drop(spark, work):
    """Two sound CSV files with different column orders, a sound Parquet file, and five bad files made up for the test."""
    folder = os.path.join(work, "drop files")
    os.makedirs(folder)
    good = frame(spark, row(request_id=1, ra=10.0, dec=20.0))
    columns = good.columns
    values = good.first().asDict() | {"received_at": "2024-01-10T12:00:00Z"}
    _csv(f"{folder}/a.csv", columns, values)
    _csv(f"{folder}/b.csv", columns[::-1], values | {"request_id": 2, "ra": 30.0, "dec": 40.0})
    frame(spark, row(request_id=3, ra=50.0, dec=60.0)).coalesce(1).write.parquet(f"{folder}/c")
    _csv(f"{folder}/bad_value.csv", columns, values | {"request_id": 4, "ra": "east"})
    _csv(f"{folder}/repeated.csv", [*columns, "ra"], values | {"request_id": 5})
    frame(spark, row(request_id=6)).drop("dec").coalesce(1).write.parquet(f"{folder}/no_dec")
    with open(f"{folder}/corrupt.parquet", "wb") as f:
        f.write(b"PAR1 this is not a footer")
    open(f"{folder}/empty.csv", "w").close()
    return folder


EXPECTED = [(1, 10.0, 20.0), (2, 30.0, 40.0), (3, 50.0, 60.0)]


def test_field_radius_fails_a_job_only_when_asked(spark, data_dir):
    sources = L.sources_from_folder(spark, os.path.join(data_dir, "sf0.001"))
    target = frame(spark, row(request_id=1))
    assert L.with_nearest_field(target, sources).count() == 1
    with pytest.raises(ValueError, match="outside the field radius"):
        L.with_nearest_field(target, sources, field_radii={"APO": 1e-6, "LCO": 1e-6})
