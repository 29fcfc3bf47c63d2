"""Exact-size repeatable samples, jitter and the sampled dashboard tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from crashlens import jobs
from crashlens.operators.relational import jitter, sample_exact


def test_sample_has_exact_size_and_is_repeatable(spark):
    df = spark.range(5000).select(F.col("id").alias("a"), (F.col("id") % 7).alias("b"))
    s1 = sample_exact(df, 123, ["a"], seed=42)
    s2 = sample_exact(df, 123, ["a"], seed=42)
    rows1 = sorted(r["a"] for r in s1.collect())
    assert len(rows1) == 123 == len(set(rows1))
    assert rows1 == sorted(r["a"] for r in s2.collect())
    other = sorted(r["a"] for r in sample_exact(df, 123, ["a"], seed=7).collect())
    assert other != rows1


def test_sample_larger_than_table_keeps_every_row(spark):
    df = spark.range(30).withColumnRenamed("id", "a")
    assert sorted(r["a"] for r in sample_exact(df, 100, ["a"]).collect()) == list(range(30))


def test_sample_is_uniform(spark):
    df = spark.range(20000).withColumnRenamed("id", "a")
    picked = [r["a"] for r in sample_exact(df, 2000, ["a"], seed=3).collect()]
    # Each quarter of the key range holds about a quarter of the sample.
    quarters = [sum(1 for a in picked if q * 5000 <= a < (q + 1) * 5000) for q in range(4)]
    assert all(400 < q < 600 for q in quarters)


def test_jitter_is_bounded_and_fixed(spark):
    df = spark.range(1000).withColumn("h", F.lit(5.0))
    j = df.select(jitter(F.col("h"), 0.3, 1, ["id"]).alias("x")).collect()
    vals = [r["x"] for r in j]
    assert all(4.7 <= v <= 5.3 for v in vals)
    assert vals == [r["x"] for r in df.select(jitter(F.col("h"), 0.3, 1, ["id"]).alias("x")).collect()]


def test_dashboard_samples(spark, odd):
    sample = jobs.labelled_sample(spark, odd)
    assert sample.count() == 50
    assert sample.select("file_id", "line_no").distinct().count() == 50
    points = jobs.cluster_points(spark, odd).collect()
    assert len(points) == 500
    assert all(abs(r["hour_jitter"] - r["hour"]) <= 0.3 for r in points)
    assert all(abs(r["total_jitter"] - r["total_involved"]) <= 0.1 for r in points)
    overlay = jobs.centroid_overlay(spark, odd)
    kinds = {r["kind"]: r["n"] for r in overlay.groupBy("kind").agg(F.count("*").alias("n")).collect()}
    assert kinds == {"point": 500, "centroid": 5}
    training = jobs.training_sample(spark, odd)
    clean = jobs.clean_incidents(spark, odd)
    assert training.count() == min(10_000, clean.count())
