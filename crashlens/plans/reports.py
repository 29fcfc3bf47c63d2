"""Incident reports over every accepted row: by locality, vehicle type and
weather, their combined and top-n forms, and cross reports with the hour.

Reports aggregate with one ``groupBy`` each.  Spark computes partial
aggregates in every task before the shuffle, so a locality or vehicle type
holding a large share of the rows costs one row per task in the exchange,
and only one row per label is shuffled and sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.parse import hour_of, sum_counts, sum_whole, within_long
from crashlens.functions.text import fold_label
from crashlens.operators.features import party_slots
from crashlens.operators.relational import count_by, rank_report, sort_report, union_all

def locality_report(rows: DataFrame) -> DataFrame:
    """Incidents and whole involved-party totals per exact locality label."""
    # The per-row total is computed in a projection, so the aggregation
    # itself gets whole-stage code generation.
    per_row = rows.where(F.col("locality").isNotNull()).select(
        "locality", sum_counts(F.col("quantities")).alias("row_total")
    )
    agg = per_row.groupBy("locality").agg(
        F.count(F.lit(1)).alias("incident_count"),
        within_long(sum_whole("row_total")).alias("total_involved"),
    )
    return sort_report(agg, "incident_count", "locality")


def vehicle_report(rows: DataFrame) -> DataFrame:
    """Summed party weights per cleaned vehicle type, over all party slots."""
    slots = party_slots(rows)
    agg = slots.groupBy("vehicle_type").agg(within_long(sum_whole("weight")).alias("unit_count"))
    return sort_report(agg, "unit_count", "vehicle_type")


def weather_report(rows: DataFrame) -> DataFrame:
    """Incidents per exact weather label."""
    return sort_report(count_by(rows, "weather"), "incident_count", "weather")


def combined_reports(
    locality: DataFrame, vehicle: DataFrame, weather: DataFrame
) -> DataFrame:
    """The three reports as one table with the report name and 1-based rank."""
    loc = rank_report(locality, "incident_count", "locality").select(
        F.lit("locality").alias("report"),
        "rank",
        F.col("locality").alias("group_value"),
        "incident_count",
        F.col("total_involved").alias("amount"),
    )
    veh = rank_report(vehicle, "unit_count", "vehicle_type").select(
        F.lit("vehicle").alias("report"),
        "rank",
        F.col("vehicle_type").alias("group_value"),
        F.lit(None).cast("bigint").alias("incident_count"),
        F.col("unit_count").alias("amount"),
    )
    wea = rank_report(weather, "incident_count", "weather").select(
        F.lit("weather").alias("report"),
        "rank",
        F.col("weather").alias("group_value"),
        "incident_count",
        F.lit(None).cast("bigint").alias("amount"),
    )
    return union_all([loc, veh, wea])


def top_entries(combined: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` entries of each report, by its own order."""
    return combined.where(F.col("rank") <= n)


def _labels(locality: DataFrame, vehicle: DataFrame, weather: DataFrame) -> DataFrame:
    return union_all(
        [
            locality.select(F.lit("locality").alias("kind"), F.col("locality").alias("label")),
            vehicle.select(F.lit("vehicle").alias("kind"), F.col("vehicle_type").alias("label")),
            weather.select(F.lit("weather").alias("kind"), F.col("weather").alias("label")),
        ]
    )


def report_cardinalities(locality: DataFrame, vehicle: DataFrame, weather: DataFrame) -> DataFrame:
    """Number of rows of each report: distinct exact labels, nulls never counted."""
    labels = _labels(locality, vehicle, weather).where(F.col("label").isNotNull())
    k = F.col("kind")
    return labels.agg(
        F.count_if(k == "locality").cast("bigint").alias("localities"),
        F.count_if(k == "vehicle").cast("bigint").alias("vehicle_types"),
        F.count_if(k == "weather").cast("bigint").alias("weather_values"),
    )


def approx_report_cardinalities(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct labels per report with HyperLogLog++ sketches.

    One aggregation of mergeable sketches, with no shuffle by label, for
    exports too large to aggregate by label.
    """
    slots = party_slots(rows).select("vehicle_type")
    labels = _labels(rows.select("locality"), slots, rows.select("weather"))
    k, label = F.col("kind"), F.col("label")
    return labels.agg(
        F.approx_count_distinct(F.when(k == "locality", label), rsd).cast("bigint").alias("localities"),
        F.approx_count_distinct(F.when(k == "vehicle", label), rsd).cast("bigint").alias("vehicle_types"),
        F.approx_count_distinct(F.when(k == "weather", label), rsd).cast("bigint").alias("weather_values"),
    )


def label_variants(locality: DataFrame, vehicle: DataFrame, weather: DataFrame) -> DataFrame:
    """Labels that differ only in surrounding white space or letter case.

    The reports hold one row per distinct label, so grouping them by the
    normalized label is a small aggregation.
    """
    labels = union_all(
        [
            locality.select(
                F.lit("locality").alias("kind"),
                F.col("locality").alias("label"),
                F.col("incident_count").alias("measure"),
            ),
            vehicle.select(
                F.lit("vehicle").alias("kind"),
                F.col("vehicle_type").alias("label"),
                F.col("unit_count").alias("measure"),
            ),
            weather.select(
                F.lit("weather").alias("kind"),
                F.col("weather").alias("label"),
                F.col("incident_count").alias("measure"),
            ),
        ]
    )
    grouped = labels.groupBy("kind", fold_label(F.col("label")).alias("normalized")).agg(
        F.count(F.lit(1)).cast("int").alias("variants"),
        F.array_sort(F.collect_list("label")).alias("labels"),
        within_long(sum_whole("measure")).alias("measure"),
    )
    return grouped.where(F.col("variants") >= 2)


def weather_by_locality(rows: DataFrame) -> DataFrame:
    """Incidents per (locality, weather) pair, both labels exact and non-null."""
    return (
        rows.where(F.col("locality").isNotNull() & F.col("weather").isNotNull())
        .groupBy("locality", "weather")
        .agg(F.count(F.lit(1)).alias("incident_count"))
    )


def vehicle_by_hour(rows: DataFrame) -> DataFrame:
    """Party weights and slot counts per (vehicle type, hour) over rows with a valid hour."""
    with_hour = rows.withColumn("hour", hour_of(F.col("incident_time"))).where(
        F.col("hour").isNotNull()
    )
    slots = party_slots(with_hour, keep=["hour"])
    return slots.groupBy("vehicle_type", "hour").agg(
        within_long(sum_whole("weight")).alias("unit_count"), F.count(F.lit(1)).alias("slots")
    )


def locality_hour_matrix(clean: DataFrame) -> DataFrame:
    """Clean incidents and involved parties per (locality, hour)."""
    return (
        clean.where(F.col("locality").isNotNull())
        .groupBy("locality", "hour")
        .agg(
            F.count(F.lit(1)).alias("incident_count"),
            F.sum("total_involved").alias("total_involved"),
        )
    )


def peak_hour_by_locality(matrix: DataFrame) -> DataFrame:
    """Per locality, the hour with most clean incidents (ties to the earliest hour).

    The matrix has at most 24 rows per locality, so one aggregate with
    ``max_by`` over (count, -hour) finds the peak without a window.
    """
    return matrix.groupBy("locality").agg(
        F.max_by("hour", F.struct(F.col("incident_count"), -F.col("hour"))).alias("peak_hour"),
        F.max("incident_count").alias("peak_count"),
        F.sum("incident_count").cast("bigint").alias("incident_count"),
    )



__all__ = [
    "approx_report_cardinalities",
    "combined_reports",
    "label_variants",
    "locality_hour_matrix",
    "locality_report",
    "peak_hour_by_locality",
    "report_cardinalities",
    "top_entries",
    "vehicle_by_hour",
    "vehicle_report",
    "weather_by_locality",
    "weather_report",
]
