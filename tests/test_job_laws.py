"""Jobs without an exact SQL statement, checked against brute-force
computations, round trips or the laws their results must keep."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from compare import duck_rows
from crashlens import jobs, oracles


@pytest.fixture(scope="module")
def seg_fit(spark, odd):
    seg = jobs._segmentation(spark, odd)
    return seg, seg.fit(5)


def test_model_summary_matches_the_fit(seg_fit):
    seg, fit = seg_fit
    row = seg.model_summary(fit).first()
    assert (row["algorithm"], row["init"], row["k"], row["n_init"], row["max_iter"]) == (
        "k-means", "k-means++", 5, 10, 300)
    assert row["tolerance"] == 1e-4 and row["features"] == 2
    assert row["rows"] == seg.scaling.rows
    z = seg.standardized().toPandas()[["hour_z", "total_z"]].to_numpy()
    c = np.array(fit.centres)
    assert row["inertia"] == pytest.approx(((z[:, None] - c[None]) ** 2).sum(axis=2).min(axis=1).sum())


def test_centroids_are_means_of_their_rows(seg_fit):
    seg, fit = seg_fit
    rows = seg.assigned(fit).toPandas()
    means = rows.groupby("cluster_id")[["hour", "total_involved"]].mean()
    for r in seg.centroids(fit).collect():
        assert r["hour"] == pytest.approx(means.loc[r["cluster_id"], "hour"], abs=1e-2)
        assert r["total_involved"] == pytest.approx(means.loc[r["cluster_id"], "total_involved"], rel=1e-2)
        assert r["size"] == (rows["cluster_id"] == r["cluster_id"]).sum()


def test_locality_risk_mix_by_brute_force(seg_fit):
    seg, fit = seg_fit
    rows = seg.assigned(fit).toPandas()
    tiers = seg.risk_tiers(fit).toPandas().set_index("cluster_id")
    rows = rows[rows["locality"].notna()]
    rows["tier"] = rows["cluster_id"].map(tiers["tier"])
    want = rows.groupby(["locality", "tier"]).size()
    got = seg.locality_risk_mix(fit).toPandas().set_index(["locality", "tier"])
    assert got["incident_count"].sort_index().tolist() == want.sort_index().tolist()
    assert got.groupby(level=0)["share"].sum().tolist() == pytest.approx([1.0] * got.index.levels[0].size)


@pytest.mark.parametrize("fmt", ["json", "csv", "parquet"])
def test_export_results_round_trip(spark, odd, scratch, fmt):
    out = os.path.join(scratch, "published")
    written = {r["name"]: r["rows"] for r in jobs.export_results(spark, odd, fmt=fmt, folder=out).collect()}
    assert set(written) == set(jobs.EXPORT_TABLES)
    assert written["locality_report"] == jobs.locality_report(spark, odd).count()
    assert written["labelled_sample"] == 50 and written["clean_preview"] == 10
    again = {r["name"]: r["rows"] for r in jobs.export_results(spark, odd, fmt=fmt, folder=out).collect()}
    assert again == written  # a rerun replaces the outputs


def test_approx_cardinalities_within_five_percent(spark, odd):
    exact = jobs.report_cardinalities(spark, odd).first()
    approx = jobs.approx_report_cardinalities(spark, odd).first()
    for col in ("localities", "vehicle_types", "weather_values"):
        assert abs(approx[col] - exact[col]) <= 0.05 * exact[col]


def test_delay_quantiles_by_rank(spark, odd):
    feed = pd.read_parquet(os.path.join(odd, "incident_feed.parquet"))
    msgs = feed.drop_duplicates("feed_seq")
    msgs = msgs[msgs["occurred_at"].notna() & msgs["locality"].notna()]
    delay = (msgs["received_at"] - msgs["occurred_at"]).dt.total_seconds()
    groups = dict(tuple(pd.DataFrame({"l": msgs["locality"], "d": delay}).groupby("l")["d"]))
    for r in jobs.arrival_delay_quantiles(spark, odd).collect():
        d = np.sort(groups[r["locality"]].to_numpy())
        n = len(d)
        assert r["messages"] == n
        for q, col in ((0.5, "p50_delay"), (0.95, "p95_delay")):
            # Some position holding this value lies within 1% of n from q * n.
            lo = np.searchsorted(d, r[col], side="left")
            hi = np.searchsorted(d, r[col], side="right")
            target = q * n
            assert lo <= hi and (lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1), (r["locality"], col)


def test_stream_scoring_uses_the_export_model(spark, odd):
    scored = jobs.stream_cluster_assignment(spark, odd).toPandas().set_index("incident_code")
    cols, clean = duck_rows(odd, oracles.statement("stream_clean_incidents"))
    clean = pd.DataFrame(clean, columns=cols).set_index("incident_code")
    assert set(scored.index) == set(clean.index)
    seg = jobs._segmentation(spark, odd)
    fit = seg.fit(5)
    s = seg.scaling
    hz = (clean["hour"] - s.hour_mean) / s.hour_scale
    tz = (clean["total_involved"] - s.total_mean) / s.total_scale
    c = np.array(fit.centres)
    lab = ((np.stack([hz, tz], axis=1)[:, None] - c[None]) ** 2).sum(axis=2).argmin(axis=1)
    assert (scored.loc[clean.index, "cluster_id"].to_numpy() == lab).all()
    tiers = {r["cluster_id"]: r["tier_name"] for r in seg.risk_tiers(fit).collect()}
    assert all(scored["tier_name"] == scored["cluster_id"].map(tiers))


def test_every_request_is_served(spark, odd):
    served = jobs.dashboard_per_request(spark, odd).toPandas()
    requests = jobs.resolve_request_k(spark, odd).toPandas()
    assert sorted(served["request_id"]) == sorted(requests["request_id"])
    seg = jobs._segmentation(spark, odd)
    for k, group in served.groupby("k"):
        assert group["inertia"].nunique() == 1
        assert group["clusters"].iloc[0] == min(k, seg.distinct_points)
        assert spark.read.parquet(f"{group['location'].iloc[0]}/cluster_sizes").count() == min(k, seg.distinct_points)
        assert spark.read.parquet(f"{group['common_location'].iloc[0]}/locality_report").count() > 0


def test_sampled_segmentation_covers_every_row(spark, odd):
    out = jobs.sampled_segmentation(spark, odd).toPandas()
    clean = jobs.clean_incidents(spark, odd).count()
    assert out["incident_count"].sum() == clean
    assert out["training_rows"].sum() == min(10_000, clean)


def test_dashboard_writes_every_table(spark, odd):
    done = {r["name"]: r["rows"] for r in jobs.segmentation_dashboard(spark, odd).collect()}
    assert done["elbow_curve"] == 10 and done["labelled_sample"] == 50
    assert {"locality_report", "vehicle_report", "weather_report", "risk_tiers"} <= set(done)


def test_feed_times_do_not_depend_on_the_session_time_zone(spark, odd):
    from compare import assert_same

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same(jobs.stream_hourly_counts(spark, odd), odd, oracles.statement("stream_hourly_counts"))
        shifted = sorted(map(tuple, jobs.arrival_delay_quantiles(spark, odd).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert shifted == sorted(map(tuple, jobs.arrival_delay_quantiles(spark, odd).collect()))
