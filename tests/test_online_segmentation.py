"""The segmentation that follows the feed, held against a plain loop over all messages."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashlens import jobs
from crashlens.streaming.feed import party_decimal_total
from crashlens.streaming.online import OnlineSegmentation, first_messages


def expected_weeks(feed, base, fade: float) -> dict:
    """(week, cluster) with its centre, weight and incidents, message by message."""
    s = base.scaling
    first: dict[str, tuple] = {}
    for r in feed.withColumn("total", party_decimal_total(F.col("parties"))).collect():
        seen = (r.received_at, r.feed_seq, r.occurred_at, r.total)
        first[r.incident_code] = min(first.get(r.incident_code, seen), seen, key=lambda m: m[:2])
    weeks: dict[dt.date, list] = {}
    for received, _, occurred, total in first.values():
        if occurred and total > 0:
            day = received.date()
            point = (round((occurred.hour - s.hour_mean) / s.hour_scale, 6), round((total - s.total_mean) / s.total_scale, 6))
            weeks.setdefault(day - dt.timedelta(days=day.weekday()), []).append(point)
    _, centres, sizes = base.fixed_start()
    centres, weights, found = np.array(centres), np.array(sizes, float), {}
    for week in sorted(weeks):
        points = np.array(weeks[week])
        nearest = ((points[:, None] - centres[None]) ** 2).sum(2).argmin(1)
        weights = weights * fade
        for i in range(len(centres)):
            mine = points[nearest == i]
            if len(mine):
                centres[i] = ((centres[i] * weights[i] + mine.sum(0)) / (weights[i] + len(mine))).round(6)
                weights[i] += len(mine)
            x, y = centres[i] * (s.hour_scale, s.total_scale) + (s.hour_mean, s.total_mean)
            found[week, i] = (x, y, weights[i], len(mine))
    return found


def check(rows, expected):
    found = {(r.week, r.cluster_id): tuple(r[2:]) for r in rows}
    assert found.keys() == expected.keys()
    for key, values in found.items():
        assert values == pytest.approx(expected[key], abs=1e-4), key


def test_weeks_by_brute_force(spark, odd):
    base = jobs._segmentation(spark, odd)
    check(jobs.online_segmentation(spark, odd).collect(), expected_weeks(spark.read.parquet(f"{odd}/incident_feed.parquet"), base, 0.9))


def test_only_totals_of_parties_are_remembered(spark, odd):
    first = first_messages(spark.read.parquet(f"{odd}/incident_feed.parquet")).schema["first"].dataType
    assert first.names == ["received_at", "occurred_at", "total", "read_at"]


def test_late_messages_and_restarts_learn_nothing_twice(spark, odd, scratch):
    base = jobs._segmentation(spark, odd)
    feed = spark.read.parquet(f"{odd}/incident_feed.parquet").where("received_at < '2024-03-01'")
    job = OnlineSegmentation(spark, f"{scratch}/feed", f"{scratch}/job", base, fade=1.0)
    # Later messages land first, so that corrections arrive before the messages they correct.
    for part in ("feed_seq % 3 = 0 AND received_at > '2024-01-20'", "feed_seq % 3 = 1", "true"):
        feed.where(part).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
        job.run()
    check(job.weeks().collect(), expected_weeks(feed, base, 1.0))
    before = job.model.versions()
    job.run()
    assert job.model.versions() == before


def test_centres_follow_a_shift(spark, odd, scratch):
    """Made-up incidents at three in the night with 30 people each draw a centre to them."""
    base = jobs._segmentation(spark, odd)
    rows = spark.range(5000).selectExpr(
        "id AS feed_seq", "concat('N-', id) AS incident_code", "timestamp_ntz'2024-05-06 03:00:00' AS occurred_at",
        "timestamp_ntz'2024-05-06 04:00:00' + make_dt_interval(7 * int(id % 20)) AS received_at", "'Norte' AS locality",
        "'Choque' AS incident_type", "array(struct('Bus' AS party_type, '30' AS quantity)) AS parties",
        "string(null) AS weather", "string(null) AS remarks",
    )
    rows.write.parquet(f"{scratch}/feed")
    job = OnlineSegmentation(spark, f"{scratch}/feed", f"{scratch}/job", base, fade=0.5)
    job.run()
    weeks = job.weeks().where("incident_count > 0").orderBy("week").collect()
    far = [abs(r.hour - 3) + abs(r.total_involved - 30) for r in weeks]
    assert len(weeks) == 20 and far == sorted(far, reverse=True) and far[-1] < 0.1
