"""Derived incident features: the clean table, party slots, scaling and
weighted feature points.

The clean incident table keeps rows with a valid clock hour and a positive
total of involved parties.  Clustering works on the two standardized
features; because many incidents share the same (hour, total) pair, the
features collapse to weighted distinct points, which gives the same k-means
objective on far fewer rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.parse import hour_of, sum_quantities, to_count
from crashlens.functions.text import strip_space

CLEAN_COLUMNS = [
    "file_id",
    "line_no",
    "incident_date",
    "incident_time",
    "locality",
    "total_involved",
    "hour",
]

def clean_incidents(rows: DataFrame) -> DataFrame:
    """Incident rows with a valid hour and a positive total of involved parties."""
    derived = rows.select(
        "file_id",
        "line_no",
        "incident_date",
        "incident_time",
        "locality",
        sum_quantities(F.col("quantities")).alias("total_involved"),
        hour_of(F.col("incident_time")).alias("hour"),
    )
    return derived.where(F.col("hour").isNotNull() & (F.col("total_involved") > 0))


def party_slots(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per filled party slot: raw type, cleaned type, raw quantity and weight.

    The i-th party type pairs with the i-th quantity column; a slot without a
    quantity column weighs 1.  The cleaned type drops white space of any kind
    at both ends and keeps case.  ``keep`` names row columns to carry along.
    """
    exploded = rows.select(
        "file_id",
        "line_no",
        "quantities",
        *keep,
        F.posexplode("party_types").alias("pos0", "party_type"),
    ).where(F.col("party_type").isNotNull())
    slot = (F.col("pos0") + 1).cast("int")
    has_qty = slot <= F.size("quantities")
    quantity = F.when(has_qty, F.try_element_at("quantities", slot))
    weight = F.when(has_qty, to_count(quantity)).otherwise(F.lit(1).cast("bigint"))
    return exploded.select(
        "file_id",
        "line_no",
        slot.alias("slot"),
        "party_type",
        strip_space(F.col("party_type")).alias("vehicle_type"),
        quantity.alias("quantity"),
        weight.alias("weight"),
        *keep,
    )


@dataclass(frozen=True)
class Scaling:
    """Mean and scale of each clustering feature, with the row count."""

    hour_mean: float | None
    hour_std: float | None
    total_mean: float | None
    total_std: float | None
    rows: int

    @property
    def hour_scale(self) -> float:
        return self.hour_std if self.hour_std else 1.0

    @property
    def total_scale(self) -> float:
        return self.total_std if self.total_std else 1.0

    @property
    def non_constant(self) -> int:
        return int(bool(self.hour_std)) + int(bool(self.total_std))


def scaling_stats(clean: DataFrame) -> Scaling:
    """Mean and population standard deviation of hour and total_involved.

    One aggregate with partial results per task; only five numbers reach
    the driver.
    """
    row = clean.agg(
        F.avg("hour").alias("hm"),
        F.stddev_pop("hour").alias("hs"),
        F.avg("total_involved").alias("tm"),
        F.stddev_pop("total_involved").alias("ts"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    return Scaling(row["hm"], row["hs"], row["tm"], row["ts"], int(row["n"]))


def scaling_table(spark, s: Scaling) -> DataFrame:
    """The scaling statistics as rows (feature, mean, std, scale)."""
    data = [
        ("hour", s.hour_mean, s.hour_std, s.hour_scale),
        ("total_involved", s.total_mean, s.total_std, s.total_scale),
    ]
    return spark.createDataFrame(data, "feature string, mean double, std double, scale double")


def standardize(df: DataFrame, s: Scaling) -> DataFrame:
    """Add hour_z and total_z, the z-scores of the two features."""
    hm = s.hour_mean if s.hour_mean is not None else 0.0
    tm = s.total_mean if s.total_mean is not None else 0.0
    return df.withColumn("hour_z", (F.col("hour") - F.lit(hm)) / F.lit(s.hour_scale)).withColumn(
        "total_z", (F.col("total_involved") - F.lit(tm)) / F.lit(s.total_scale)
    )


def feature_points(clean: DataFrame, s: Scaling) -> DataFrame:
    """Distinct (hour, total_involved) pairs with their z-scores and row counts."""
    counted = clean.groupBy("hour", "total_involved").agg(F.count(F.lit(1)).alias("weight"))
    return standardize(counted, s).select("hour", "total_involved", "hour_z", "total_z", "weight")


def feature_ranges(clean: DataFrame) -> DataFrame:
    """True minimum and maximum of each feature, with the clean row count."""
    agg = clean.agg(
        F.min("hour").cast("double").alias("hour_min"),
        F.max("hour").cast("double").alias("hour_max"),
        F.min("total_involved").alias("total_min"),
        F.max("total_involved").alias("total_max"),
        F.count(F.lit(1)).alias("rows"),
    )
    return agg.select(
        F.explode(
            F.array(
                F.struct(
                    F.lit("hour").alias("feature"),
                    F.col("hour_min").alias("min_value"),
                    F.col("hour_max").alias("max_value"),
                ),
                F.struct(
                    F.lit("total_involved").alias("feature"),
                    F.col("total_min").alias("min_value"),
                    F.col("total_max").alias("max_value"),
                ),
            )
        ).alias("f"),
        "rows",
    ).select("f.feature", "f.min_value", "f.max_value", "rows")


def hourly_profile(spark, clean: DataFrame) -> DataFrame:
    """Incidents and involved parties per hour 0-23, hours without incidents included.

    The 24-row hour axis is generated, not taken from the data, and joined by
    broadcast to the per-hour aggregate.
    """
    per_hour = clean.groupBy("hour").agg(
        F.count(F.lit(1)).alias("incident_count"), F.sum("total_involved").alias("total_involved")
    )
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    total = F.sum("incident_count").over(_whole())
    joined = hours.join(F.broadcast(per_hour), "hour", "left").select(
        "hour",
        F.coalesce("incident_count", F.lit(0).cast("bigint")).alias("incident_count"),
        F.coalesce("total_involved", F.lit(0.0)).alias("total_involved"),
    )
    return joined.withColumn(
        "share", F.try_divide(F.col("incident_count"), F.nullif(total, F.lit(0)))
    )


def _whole():
    from pyspark.sql import Window

    return Window.partitionBy()


__all__ = [
    "CLEAN_COLUMNS",
    "Scaling",
    "clean_incidents",
    "feature_points",
    "feature_ranges",
    "hourly_profile",
    "party_slots",
    "scaling_stats",
    "scaling_table",
    "standardize",
]
