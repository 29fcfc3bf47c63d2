"""Dashboard requests: the number of clusters each one asks for.

A request's raw ``k`` text resolves to the number of clusters the dashboard
uses (default 5, clamped to 1..10).  Serving many requests needs only one
segmentation per distinct resolved k, and at most ten exist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.parse import resolve_k


def read_requests(spark, path: str) -> DataFrame:
    return spark.read.parquet(path).select("request_id", "requested_at", "k_param")


def resolve_request_k(requests: DataFrame) -> DataFrame:
    """Each request with its resolved k and whether it came from the default."""
    k, defaulted = resolve_k(F.col("k_param"))
    return requests.select("request_id", "k_param", k.alias("k"), defaulted.alias("defaulted"))


def request_k_distribution(requests: DataFrame) -> DataFrame:
    """Requests per resolved k, how many defaulted, and the first and last request time."""
    k, defaulted = resolve_k(F.col("k_param"))
    return (
        requests.select("requested_at", k.alias("k"), defaulted.alias("defaulted"))
        .groupBy("k")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(F.col("defaulted")).cast("bigint").alias("defaulted"),
            F.min("requested_at").alias("first_requested_at"),
            F.max("requested_at").alias("last_requested_at"),
        )
    )
