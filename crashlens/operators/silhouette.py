"""Silhouette score of a segmentation without pairing rows.

The exact silhouette needs, for every row, its mean distance to every
cluster.  Rows first collapse to weighted distinct points.  The points of a
cluster with the same x are cut into ``BINS`` bins with equal numbers of
distinct points each, and every bin is represented by its weighted mean.
Where there are no more distinct points than bins, each is its own mean and
the score is exact; an outlier shares a bin and widens no other.  The means,
at most ``BINS`` per cluster and x (an hour of day), are broadcast and every
task scores its points against them with NumPy, so no pair of rows is ever
materialised.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bins of distinct points per cluster and x.
BINS = 64

# Points scored per block against the representatives, to bound memory.
BLOCK = 2048


def binned(points: DataFrame) -> DataFrame:
    """Points (cid, x, y, w) with the bin that each falls into among those of its cluster and x."""
    shares = [i / BINS for i in range(1, BINS + 1)]
    edges = points.groupBy("cid", "x").agg(F.percentile_approx("y", shares).alias("edges"))
    place = F.size(F.filter("edges", lambda edge: edge < F.col("y")))
    return points.join(edges, ["cid", "x"]).select("cid", "x", "y", "w", place.alias("bin"))


def silhouette(points: DataFrame, k: int) -> tuple[float | None, int, int]:
    """Mean silhouette over rows, the number of non-empty clusters and the row count.

    ``points`` holds weighted distinct points with their cluster: cid, x, y, w.
    """
    sizes_rows = points.groupBy("cid").agg(F.sum("w").alias("n")).collect()
    sizes = np.zeros(max(k, 1))
    for row in sizes_rows:
        sizes[int(row["cid"])] = float(row["n"])
    rows = int(sizes.sum())
    clusters = int((sizes > 0).sum())
    if clusters < 2:
        return None, clusters, rows
    points = binned(points)
    mean = F.sum(F.col("w") * F.col("y")) / F.sum("w")
    rep_rows = points.groupBy("cid", "x", "bin").agg(mean.alias("y"), F.sum("w").alias("w")).collect()
    # A point's own copies sit in its bin's mean; remember where, to count them at distance 0.
    bin_of = {(int(r["cid"]), float(r["x"]), int(r["bin"])): i for i, r in enumerate(rep_rows)}
    rx = np.array([r["x"] for r in rep_rows], dtype=float)
    ry = np.array([r["y"] for r in rep_rows], dtype=float)
    rw = np.array([r["w"] for r in rep_rows], dtype=float)
    rc = np.array([r["cid"] for r in rep_rows], dtype=int)
    onehot = np.zeros((len(rep_rows), len(sizes)))
    onehot[np.arange(len(rep_rows)), rc] = rw
    spark = points.sparkSession
    shared = spark.sparkContext.broadcast((rx, ry, onehot, sizes, bin_of))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bx, by, weights, n, lookup = shared.value
        total_ws = 0.0
        total_w = 0.0
        for pdf in batches:
            for start in range(0, len(pdf), BLOCK):
                part = pdf.iloc[start : start + BLOCK]
                x = part["x"].to_numpy(dtype=float)[:, None]
                y = part["y"].to_numpy(dtype=float)[:, None]
                d = np.sqrt((x - bx[None, :]) ** 2 + (y - by[None, :]) ** 2)
                sums = d @ weights
                own = part["cid"].to_numpy(dtype=int)
                w = part["w"].to_numpy(dtype=float)
                idx = np.arange(len(part))
                rep = np.array([lookup[key] for key in zip(own.tolist(), x[:, 0].tolist(), part["bin"].tolist())])
                sums[idx, own] -= w * d[idx, rep]
                n_own = n[own]
                with np.errstate(divide="ignore", invalid="ignore"):
                    a = np.where(n_own > 1, sums[idx, own] / (n_own - 1), 0.0)
                    means = np.where(n[None, :] > 0, sums / n[None, :], np.inf)
                means[idx, own] = np.inf
                b = means.min(axis=1)
                denom = np.maximum(a, b)
                with np.errstate(divide="ignore", invalid="ignore"):
                    s = np.where((n_own > 1) & (denom > 0), (b - a) / denom, 0.0)
                total_ws += float((w * s).sum())
                total_w += float(w.sum())
        yield pd.DataFrame({"ws": [total_ws], "w": [total_w]})

    partial = points.mapInPandas(score, "ws double, w double")
    agg = partial.agg(F.sum("ws").alias("ws"), F.sum("w").alias("w")).first()
    shared.unpersist()
    value = agg["ws"] / agg["w"] if agg["w"] else None
    return value, clusters, rows
