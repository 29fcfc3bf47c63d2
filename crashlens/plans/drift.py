"""How far scored incidents have moved away from the data that the segmentation was fitted on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.operators.kmeans import nearest
from crashlens.plans.segmentation import Segmentation

MEASURES = ("hour_drift", "total_drift", "distance_ratio")


def _total(value: Column) -> Column:
    """Totals as they are told apart; sums of decimals can differ in the last digits."""
    return F.round(value, 6)


def _distribution(counts: DataFrame, value: str) -> DataFrame:
    """The share of the training rows that has each value."""
    shares = counts.groupBy(F.col(value).alias("value")).agg(F.sum("n").alias("n"))
    return shares.join(F.broadcast(counts.agg(F.sum("n").alias("rows")))).select("value", (F.col("n") / F.col("rows")).alias("usual"))


def _drift(months: DataFrame, usual: DataFrame, value: str, name: str) -> DataFrame:
    """Half the summed difference between a month's shares and the usual ones.

    Values that a month lacks differ by their whole usual share.  So the sum
    starts at 1, which is what all usual shares add up to, and each value that
    the month has puts its own difference in place of its share.
    """
    found = months.groupBy("month", F.col(value).alias("value")).agg(F.sum("n").alias("n"))
    sizes = months.groupBy("month").agg(F.sum("n").alias("rows"))
    share, was = F.col("n") / F.col("rows"), F.coalesce("usual", F.lit(0.0))
    both = found.join(sizes, "month").join(usual, "value", "left")
    total = (F.lit(1.0) + F.sum(F.abs(share - was) - was)) / 2
    return both.groupBy("month").agg(F.greatest(F.lit(0.0), F.least(F.lit(1.0), total)).alias(name))


def segmentation_drift(seg: Segmentation, scored: DataFrame, k: int) -> DataFrame:
    """One row per month of ``scored`` (occurred_at, hour, total_involved) with its drift from the training rows.

    Incidents are first counted by month, hour and total, which leaves few rows.
    Without training rows the three measures are null.
    """
    month = F.trunc(F.to_date("occurred_at"), "month")
    months = scored.groupBy(month.alias("month"), "hour", _total(F.col("total_involved")).alias("total")).agg(
        F.count(F.lit(1)).alias("n")
    )
    counted = months.groupBy("month").agg(F.sum("n").alias("incident_count"))
    if not seg.distinct_points:
        return counted.select("*", *[F.lit(None).cast("double").alias(m) for m in MEASURES])
    s = seg.scaling
    distance = nearest(seg.fit(k).centres)[1]
    trained = seg.training_histogram()
    mean = (F.sum(distance * F.col("n")) / F.sum("n")).alias("distance")
    features = [((F.col("hour") - s.hour_mean) / s.hour_scale).alias("x"), ((F.col("total") - s.total_mean) / s.total_scale).alias("y")]
    usual_distance = trained.select("n", *features).agg(mean).first()[0]
    distances = months.select("month", "n", *features).groupBy("month").agg(mean)
    ratio = F.col("distance") / F.lit(usual_distance) if usual_distance else F.lit(None).cast("double")
    return (
        counted.join(_drift(months, _distribution(trained, "hour"), "hour", "hour_drift"), "month")
        .join(_drift(months, _distribution(trained, "total"), "total", "total_drift"), "month")
        .join(distances, "month")
        .select("month", "incident_count", "hour_drift", "total_drift", ratio.alias("distance_ratio"))
    )
