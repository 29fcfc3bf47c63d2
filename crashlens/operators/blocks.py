"""Comparing events with those shortly before them, without gathering a busy group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MINUTE = 60_000_000
DAY = 24 * 60 * MINUTE


def microseconds(moment: str) -> Column:
    """A wall-clock time as microseconds since 1970, free of any session time zone."""
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {moment})")


def in_blocks(events: DataFrame, at: str, reach: int, length: int = DAY) -> DataFrame:
    """Cut events into blocks of time, with those that reach into the next block in both.

    ``at`` holds microseconds, and an event reaches up to ``reach`` (at most
    ``length``) after it.  Within the ``block`` of an event stand all events
    that reach it; ``carried`` marks the copies of events from the block before.
    """
    own = F.col(at) - F.pmod(F.col(at), F.lit(length))
    crosses = F.pmod(F.col(at), F.lit(length)) + reach >= length
    places = F.array_compact(
        F.array(
            F.struct(own.alias("block"), F.lit(False).alias("carried")),
            F.when(crosses, F.struct((own + length).alias("block"), F.lit(True).alias("carried"))),
        )
    )
    return events.select("*", F.inline(places))
