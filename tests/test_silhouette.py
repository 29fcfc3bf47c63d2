"""The silhouette against a brute-force computation over all row pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashlens import jobs
from crashlens.operators import silhouette as S


def brute_silhouette(x, lab):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    out = []
    for i in range(len(x)):
        own = lab == lab[i]
        n_own = own.sum()
        if n_own == 1:
            out.append(0.0)
            continue
        a = d[i, own].sum() / (n_own - 1)
        b = min(d[i, lab == c].mean() for c in set(lab.tolist()) if c != lab[i])
        out.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    return float(np.mean(out))


def test_silhouette_matches_brute_force(spark, odd):
    seg = jobs._segmentation(spark, odd)
    fit = seg.fit(5)
    got = seg.silhouette(fit).first()
    z = seg.standardized().toPandas()
    x = z[["hour_z", "total_z"]].to_numpy()
    c = np.array(fit.centres)
    lab = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
    assert got["rows"] == len(x) and got["clusters"] == len(set(lab.tolist()))
    assert got["silhouette"] == pytest.approx(brute_silhouette(x, lab), abs=1e-9)


def block_silhouette(x, lab):
    """The same sums as above for many points, some rows at a time."""
    members = np.eye(lab.max() + 1)[lab]
    n, score = members.sum(axis=0), []
    for i in range(0, len(x), 500):
        own = lab[i : i + 500]
        sums = np.hypot(*(x[i : i + 500, None, :] - x[None, :, :]).transpose(2, 0, 1)) @ members
        row = np.arange(len(own))
        a = sums[row, own] / np.maximum(n[own] - 1, 1)
        means = sums / n
        means[row, own] = np.inf
        b = means.min(axis=1)
        score.append(np.where(n[own] > 1, (b - a) / np.maximum(a, b), 0.0))
    return float(np.concatenate(score).mean())


def test_silhouette_of_many_points_and_one_huge_total(spark):
    # Made-up totals: over 20,000 distinct points, and an outlier far beyond them.
    rng = np.random.default_rng(5)
    points = np.column_stack([rng.integers(0, 24, 21_000), np.round(rng.gamma(2.0, 1.5, 21_000) + 0.5, 5)]).astype(float)
    points[0, 1] = 1_000_000.0
    lab = (points[:, 0] // 8).astype(int)
    rows = [(int(c), float(x), float(y), 1) for c, (x, y) in zip(lab, points)]
    table = spark.createDataFrame(rows, "cid int, x double, y double, w bigint").groupBy("cid", "x", "y").agg(F.sum("w").alias("w"))
    assert table.count() > 20_000
    value, clusters, n = S.silhouette(table, 3)
    assert (clusters, n) == (3, 21_000)
    assert value == pytest.approx(block_silhouette(points, lab), abs=0.01)


def test_single_cluster_has_no_silhouette(spark, odd):
    seg = jobs._segmentation(spark, odd)
    row = seg.silhouette(seg.fit(1)).first()
    assert row["silhouette"] is None and row["clusters"] == 1
