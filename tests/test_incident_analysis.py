"""The incident register, the forecast of risky hours and the drift of the segmentation."""

from __future__ import annotations

import datetime as dt
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from crashlens import jobs
from crashlens.functions.parse import sum_counts
from crashlens.functions.text import NULL_TOKENS
from crashlens.plans import forecast as P
from crashlens.plans import ingest as I
from crashlens.plans.drift import segmentation_drift
from crashlens.plans.register import moment_of

MOMENTS = {
    ("1/2/2024", "7:05"): dt.datetime(2024, 2, 1, 7, 5),
    ("31/12/24", "23:59:58"): dt.datetime(2024, 12, 31, 23, 59, 58),
    ("2024-3-09", "0:0"): dt.datetime(2024, 3, 9),
    ("29/02/2024", "10:00"): dt.datetime(2024, 2, 29, 10),
    ("29/02/2025", "10:00"): None,
    ("2024/03/09", "10:00"): None,
    (" 1/2/2024", "10:00"): None,
    ("1/2/024", "10:00"): None,
    ("1/2/2024", "24:00"): None,
    ("1/2/2024", None): None,
    (None, "10:00"): None,
}


def test_moments_from_raw_dates_and_times(spark):
    given = spark.createDataFrame(list(MOMENTS), "d string, t string")
    found = given.select("d", "t", moment_of(F.col("d"), F.col("t")).alias("at")).collect()
    assert {(r.d, r.t): r.at for r in found} == MOMENTS


def python_moment(date: str | None, time: str | None) -> dt.datetime | None:
    day = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4}|\d{2})", date or "", re.A)
    year = re.fullmatch(r"(\d{4}|\d{2})-(\d{1,2})-(\d{1,2})", date or "", re.A)
    clock = re.fullmatch(r"(\d\d?):(\d\d?)(?::(\d\d?))?", time or "", re.A)
    if not clock or not (day or year):
        return None
    y, m, d = map(int, day.groups()[::-1] if day else year.groups())
    try:
        return dt.datetime(y + 2000 if y < 100 else y, m, d, *(int(x or 0) for x in clock.groups()))
    except ValueError:
        return None


def test_register_by_brute_force(spark, odd):
    src = I.ExportSource.in_folder(spark, odd)
    landed = {r.file_id: r.landed_at for r in src.files.collect()}
    records: dict[str, list] = {}
    rows = src.outcomes.where("reason IS NULL").withColumn("total", sum_counts(F.col("quantities"))).collect()
    for r in rows:
        value = ("export", landed[r.file_id], python_moment(r.incident_date, r.incident_time), r.incident_type, r.locality, r.weather, r.total)
        if r.incident_code is not None:
            records.setdefault(r.incident_code, []).append(((landed[r.file_id], 0, r.file_id, r.line_no), value))
    feed = spark.read.parquet(f"{odd}/incident_feed.parquet").dropDuplicates(["feed_seq"])
    feed = feed.withColumn("total", sum_counts(F.transform("parties", lambda p: p["quantity"]))).collect()
    plain = lambda text: None if text in NULL_TOKENS else text
    for r in feed:
        value = ("feed", r.received_at, r.occurred_at, plain(r.incident_type), plain(r.locality), plain(r.weather), r.total)
        records.setdefault(r.incident_code, []).append(((r.received_at, 1, r.feed_seq, 0), value))
    expected = {code: (*max(found, key=lambda f: f[0])[1], len(found)) for code, found in records.items()}
    assert {r[0]: tuple(r[1:]) for r in jobs.incident_register(spark, odd).collect()} == expected
    # Export rows without a code are kept apart.
    nameless = I.VersionedTable(spark, src.table("incidents_without_code")).read()
    assert nameless.count() == sum(r.incident_code is None for r in rows)


def test_forecast_beats_a_constant_and_ignores_the_days_it_predicts(spark, odd):
    found = jobs.risk_window_forecast(spark, odd).toPandas()
    counts = P.hourly_counts(jobs.feed_incident_upsert(spark, odd))
    table = counts.toPandas()
    first = table["day"].max() - dt.timedelta(days=27)
    past = table[table["day"] < first]
    assert past["n"].sum() >= 5000
    constant = past.groupby("locality")["n"].sum() / ((first - past["day"].min()).days * 24)
    assert len(found) == len(constant) * 28 * 24 and set(found["day"]) == {first + dt.timedelta(days=i) for i in range(28)}
    assert found["predicted"].ge(0).all()
    assert ((found["predicted"] - found["actual"]) ** 2).sum() < ((found["locality"].map(constant) - found["actual"]) ** 2).sum()
    assert found["actual"].sum() == table[(table["day"] >= first) & table["locality"].isin(constant.index)]["n"].sum()
    # Without all but the last incident of the test days nothing changes.
    less = counts.where((F.col("day") < first) | (F.col("day") == table["day"].max()))
    again = P.proven_forecast(less).toPandas()
    keys = ["locality", "day", "hour"]
    both = found.merge(again, on=keys, suffixes=("", "_again"))
    assert len(both) == len(found) and both["predicted"].sub(both["predicted_again"]).abs().max() < 1e-12
    assert P.proven_forecast(counts.limit(0)).collect() == [] and P.next_forecast(counts.limit(0)).collect() == []


def test_drift_by_brute_force_and_its_laws(spark, odd):
    seg = jobs._segmentation(spark, odd)
    same = seg.clean.select(F.expr("timestamp_ntz'2024-05-06 07:00:00'").alias("occurred_at"), "hour", "total_involved")
    row = segmentation_drift(seg, same, 5).first()
    assert (row.hour_drift, row.total_drift, row.distance_ratio) == pytest.approx((0, 0, 1), abs=1e-9)
    strange = same.limit(7).withColumn("total_involved", F.lit(12345.0))
    assert segmentation_drift(seg, strange, 5).first().total_drift == pytest.approx(1)

    found = jobs.segmentation_drift(spark, odd).toPandas().set_index("month")
    scored = jobs.stream_clean_incidents(spark, odd).toPandas()
    usual = seg.clean.select("hour", F.round("total_involved", 6).alias("total")).toPandas()
    scored["total"] = scored["total_involved"].round(6)
    for month, rows in scored.groupby(scored["occurred_at"].dt.to_period("M")):
        got = found.loc[month.start_time.date()]
        assert got["incident_count"] == len(rows)
        for column in ("hour", "total"):
            shares = [part[column].value_counts(normalize=True) for part in (rows, usual)]
            assert got[f"{column}_drift"] == pytest.approx(pd.concat(shares, axis=1).fillna(0).diff(axis=1).iloc[:, 1].abs().sum() / 2)
    assert len(found) == scored["occurred_at"].dt.to_period("M").nunique()


def test_drift_without_training_rows(spark, odd):
    seg = jobs.Segmentation(jobs._segmentation(spark, odd).clean.limit(0))
    rows = spark.sql("SELECT timestamp_ntz'2024-05-06 07:00:00' occurred_at, 7 hour, 2.0D total_involved")
    assert tuple(segmentation_drift(seg, rows, 5).first())[1:] == (1, None, None, None)
