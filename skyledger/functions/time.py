"""Day numbers: Modified Julian Dates and observing nights."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# MJD of the Unix epoch (1970-01-01).
MJD_UNIX_EPOCH = 40587
# Julian dates above this are converted to MJD by subtracting JD_TO_MJD.
JULIAN_DATE_FLOOR = 2400000.0
JD_TO_MJD = 2400000.5

# Fraction of a day added before flooring so that a site's night does not roll
# over during local night time (the rollover falls in local daytime).
NIGHT_OFFSET: dict[str, float] = {"APO": 0.3, "LCO": 0.4}


def mjd_of_date(day: dt.date) -> int:
    return (day - dt.date(1970, 1, 1)).days + MJD_UNIX_EPOCH


def night_of(ts: Column, site: str) -> Column:
    """The MJD on which the site's night containing the instant ends."""
    seconds = F.unix_micros(ts).cast("double") / 1e6
    return F.floor(seconds / 86400.0 + MJD_UNIX_EPOCH + NIGHT_OFFSET[site.upper()]).cast("int")


def epoch_to_mjd(epoch: Column) -> Column:
    """Exposure epochs as MJD: Julian dates (above 2400000) lose 2400000.5."""
    return F.when(epoch > JULIAN_DATE_FLOOR, epoch - JD_TO_MJD).otherwise(epoch)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86400 * 1000000)).cast("int"))


def utc_instant(text: str) -> Column:
    """A timestamp literal for an ISO-8601 UTC instant such as '2024-01-01T00:00:00'."""
    moment = dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit(int(moment.timestamp() * 1_000_000)))
