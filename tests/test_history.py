"""States of a target's metadata over time, from a few submissions made up for the test."""

import datetime as dt

from rows import frame, row
from skyledger.operators.history import metadata_history


def at(day, hour=12):
    return dt.datetime(2024, 1, day, hour, tzinfo=dt.timezone.utc)


def test_states_follow_the_order_of_arrival(spark):
    sent = [
        row(priority=1, received_at=at(10), added_on=dt.date(2024, 1, 10)),
        row(priority=1, received_at=at(10, 13), added_on=dt.date(2024, 1, 10), program="other"),  # changes no metadata
        row(priority=2, g_mag=float("nan"), received_at=at(10, 14), added_on=dt.date(2024, 1, 11)),
        row(priority=9, received_at=at(11), added_on=dt.date(2024, 1, 10)),  # late: a newer version came before
        row(priority=8, received_at=at(12), added_on=None),  # null is oldest
        row(priority=2, g_mag=float("nan"), received_at=at(13), added_on=dt.date(2024, 1, 12)),  # NaN equals NaN
        row(priority=3, received_at=at(14), added_on=dt.date(2024, 1, 12)),  # replaced at the same instant
        row(priority=1, received_at=at(14), added_on=dt.date(2024, 1, 13)),  # back to the first state
        row(priority=7, received_at=at(15), added_on=dt.date(2024, 1, 14), can_offset=None),  # breaks a rule
        row(request_id=2, received_at=at(10), added_on=None),
    ]
    got = metadata_history(frame(spark, *sent, *sent), 60340)
    assert got.columns[:5] == ["request_id", "version", "valid_from", "valid_until", "changed"]
    states = [(r.request_id, r.version, r.valid_from.day, r.valid_until and r.valid_until.day, r.changed, r.priority)
              for r in got.orderBy("request_id", "version").collect()]
    assert states == [(1, 1, 10, 10, [], 1), (1, 2, 10, 14, ["g_mag", "priority"], 2),
                      (1, 3, 14, None, ["g_mag", "priority"], 1), (2, 1, 10, None, [], 5)]


def test_no_submissions(spark):
    assert metadata_history(frame(spark, row()).where("request_id > 5"), 60340).collect() == []
