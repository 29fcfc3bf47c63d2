"""One register of all incidents: the landed exports and the live feed, each incident once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.parse import CLOCK_RE, sum_counts
from crashlens.functions.text import null_token

# Day, month and year, or year, month and day; a year has two or four digits.
_DATES = (r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2})\z", r"^([0-9]{4}|[0-9]{2})-([0-9]{1,2})-([0-9]{1,2})\z")

DETAILS = ("source", "arrived_at", "occurred_at", "incident_type", "locality", "weather", "total_involved")


def moment_of(date: Column, time: Column) -> Column:
    """The moment that a raw date and a raw clock time name; null if either is not valid."""

    def part(text: Column, pattern: str, group: int) -> Column:
        return F.regexp_extract(text, pattern, group).cast("int")

    slashed = date.rlike(_DATES[0])
    year, month, day = (
        F.when(slashed, part(date, _DATES[0], 4 - i)).when(date.rlike(_DATES[1]), part(date, _DATES[1], i)) for i in (1, 2, 3)
    )
    clock = F.split(F.when(time.rlike(CLOCK_RE), time), ":")
    hour, minute = clock[0].cast("int"), clock[1].cast("int")
    second = F.coalesce(F.try_element_at(clock, F.lit(3)), F.when(clock.isNotNull(), F.lit("0")))
    full_year = F.when(year < 100, year + 2000).otherwise(year)
    return F.try_make_timestamp_ntz(full_year, month, day, hour, minute, second.cast("decimal(8,6)"))


def export_records(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Export rows, which carry their incident's code and type, as records of the register."""
    landed = rows.join(F.broadcast(files.select("file_id", "landed_at")), "file_id", "left")
    return landed.select(
        "incident_code",
        F.lit("export").alias("source"),
        F.col("landed_at").alias("arrived_at"),
        moment_of(F.col("incident_date"), F.col("incident_time")).alias("occurred_at"),
        "incident_type",
        "locality",
        "weather",
        sum_counts(F.col("quantities")).alias("total_involved"),
        F.struct("landed_at", F.lit(0).alias("feed"), "file_id", "line_no").alias("place"),
        F.lit(1).cast("bigint").alias("seen"),
    )


def feed_records(current: DataFrame) -> DataFrame:
    """Current feed incidents as records of the register."""
    return current.select(
        "incident_code",
        F.lit("feed").alias("source"),
        F.col("received_at").alias("arrived_at"),
        "occurred_at",
        *[null_token(c).alias(c) for c in ("incident_type", "locality", "weather")],
        sum_counts(F.col("parties"), lambda p: p["quantity"]).alias("total_involved"),
        F.struct(
            F.col("received_at").alias("landed_at"),
            F.lit(1).alias("feed"),
            F.lit(0).cast("bigint").alias("file_id"),
            F.lit(0).cast("bigint").alias("line_no"),
        ).alias("place"),
        F.col("versions").alias("seen"),
    )


def incident_register(exports: DataFrame, feed: DataFrame) -> DataFrame:
    """One row per incident code: its latest record, and how often exports and feed gave the incident.

    Equally late records rank by source, the feed first, then by the later
    file and line.  Records combine before the shuffle, so a code that every
    export repeats costs one row per task.
    """
    records = exports.unionByName(feed).where(F.col("incident_code").isNotNull())
    best = records.groupBy("incident_code").agg(
        F.max_by(F.struct(*DETAILS), F.col("place")).alias("record"), F.sum("seen").alias("sightings")
    )
    return best.select("incident_code", "record.*", "sightings")
