"""Wall-clock times and time zones."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def local_to_utc(local: Column, zone: str) -> Column:
    """The instant a naive wall-clock time denotes in ``zone``, with the zone's real offset
    on that date. A repeated time (clocks fall back) takes the earlier instant; a skipped
    time (clocks spring forward) moves later by the gap.

    ``convert_timezone`` gives the UTC wall-clock time; the cast reads it in the session
    zone, which the jobs pin to UTC (``tablekit.session.configure_session``).
    """
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), local).cast("timestamp")


def convert_zone(local: Column, from_zone: str, to_zone: str) -> Column:
    """A naive wall-clock time in ``from_zone`` as the wall-clock time in ``to_zone``."""
    return F.convert_timezone(F.lit(from_zone), F.lit(to_zone), local)
