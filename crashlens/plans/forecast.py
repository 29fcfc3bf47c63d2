"""Expected incidents per locality, day and hour, from the seasons of all earlier ones.

A locality's daily rate is spread over the hours of the day by its own profile
and scaled by the weekday.  Few incidents say little about a profile, so each
locality's is shrunk towards the city's: PRIOR incidents spread like the whole
city's are added to it.  A model is a few rows per locality, whatever the
number of incidents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.text import fold_label

#: How many incidents the city's hours count as, against a locality's own.
PRIOR = 1000.0

#: Days that are forecast, and held back to prove the model.
HORIZON = 28


def hourly_counts(incidents: DataFrame) -> DataFrame:
    """Incidents per locality, day and hour; spellings that differ in case or outer white space count together."""
    known = incidents.where(F.col("occurred_at").isNotNull() & F.col("locality").isNotNull())
    return known.groupBy(
        fold_label(F.col("locality")).alias("locality"),
        F.to_date("occurred_at").alias("day"),
        F.hour("occurred_at").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("n"))


def forecast(counts: DataFrame, first_day, days: int = HORIZON) -> DataFrame:
    """Expected incidents for every hour of ``days`` days from ``first_day``, learned from the days before it.

    One row per locality with earlier incidents, day and hour.
    """
    start = F.lit(first_day).cast("date")
    past = counts.where(F.col("day") < start)
    span = F.datediff(start, F.min("day"))
    # All tables from here on have a row per locality and hour at most.
    city = past.groupBy("hour").agg(F.sum("n").alias("n"))
    total = past.agg(F.sum("n").cast("double").alias("total"), F.min("day").alias("since"), span.cast("double").alias("span"))
    by_hour = F.broadcast(city.join(total).select("hour", (F.col("n") / F.col("total")).alias("city_share")))
    by_weekday = _weekday_factors(past, total, start)
    own = past.groupBy("locality", "hour").agg(F.sum("n").alias("own"))
    rates = past.groupBy("locality").agg(F.sum("n").alias("all")).join(F.broadcast(total.select("span")))
    hours = F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")
    profile = rates.select("locality", "all", "span", hours).join(own, ["locality", "hour"], "left").join(by_hour, "hour", "left")
    share = (F.coalesce("own", F.lit(0)) + PRIOR * F.coalesce("city_share", F.lit(0.0))) / (F.col("all") + PRIOR)
    rate = profile.select("locality", "hour", (F.col("all") / F.col("span") * share).alias("rate"))
    ahead = F.explode(F.sequence(start, F.date_add(start, days - 1))).alias("day")
    return (
        rate.select("*", ahead)
        .withColumn("weekday", F.weekday("day"))
        .join(by_weekday, "weekday")
        .select("locality", "day", "hour", (F.col("rate") * F.col("factor")).alias("predicted"))
    )


def _weekday_factors(past: DataFrame, total: DataFrame, start) -> DataFrame:
    """How much busier than an average day each weekday is in the city, shrunk towards 1."""
    found = past.groupBy(F.weekday("day").alias("weekday")).agg(F.sum("n").alias("n"))
    calendar = total.where(F.col("since").isNotNull()).select(
        "total", "span", F.explode(F.sequence("since", F.date_sub(start, 1))).alias("day")
    )
    expected = calendar.groupBy(F.weekday("day").alias("weekday")).agg(
        (F.count(F.lit(1)) * F.first("total") / F.first("span")).alias("expected")
    )
    seven = past.sparkSession.range(7).select(F.col("id").cast("int").alias("weekday"))
    factor = (F.coalesce("n", F.lit(0)) + PRIOR) / (F.coalesce("expected", F.lit(0.0)) + PRIOR)
    both = seven.join(expected, "weekday", "left").join(found, "weekday", "left")
    return F.broadcast(both.select("weekday", factor.alias("factor")))


def proven_forecast(counts: DataFrame) -> DataFrame:
    """The forecast for the last HORIZON days of the data, beside what happened then; empty without incidents."""
    last = counts.agg(F.max("day")).first()[0]
    first_day = F.date_sub(F.lit(last).cast("date"), HORIZON - 1)
    predicted = forecast(counts, first_day)
    return predicted.join(counts, ["locality", "day", "hour"], "left").select(
        "locality", "day", "hour", "predicted", F.coalesce("n", F.lit(0)).cast("bigint").alias("actual")
    )


def next_forecast(counts: DataFrame) -> DataFrame:
    """The forecast for the HORIZON days after the data ends."""
    last = counts.agg(F.max("day")).first()[0]
    return forecast(counts, F.date_add(F.lit(last).cast("date"), 1))
