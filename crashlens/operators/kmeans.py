"""Distributed k-means over weighted feature points.

Clustering runs on the weighted distinct points of the standardized
features (``x``, ``y``, ``w``), which gives exactly the same objective as the
rows they stand for.  Many independent runs (every restart of every k) are
advanced together: each pass over the points is one Spark job that, for
every point and every active run, finds the nearest centre and aggregates
per ``(run, cluster)``.  Only those sums, at most runs x k rows, reach the
driver; the centres go back into the next pass as literals, so the plan
never grows and no point is ever collected.

Seeding is k-means++: every run draws its next centre with probability
proportional to weight times squared distance to its chosen centres, by
the exponential-key method (the point with the smallest ``-ln(u) / p``
wins), with ``u`` a hash of the run seed, the draw and the point, so the
draw is repeatable and needs one aggregation per step for all runs.
"""

from __future__ import annotations

import sys
import time
from collections.abc import Iterator
import json
from dataclasses import asdict, dataclass, field

import numpy as np
import pandas as pd

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

N_INIT = 10
MAX_ITER = 300
# Up to this many point partitions, per-task partial results are combined
# on the driver; beyond it Spark reduces them.
DIRECT_PARTIALS = 32
TOL = 1e-4
SEED = 42


@dataclass
class Run:
    """State of one k-means run."""

    run_id: int
    k: int
    seed: int
    centres: list[tuple[float, float]] = field(default_factory=list)
    start: list[tuple[float, float]] = field(default_factory=list)
    trace: list[tuple[int, float, float | None]] = field(default_factory=list)
    sizes: list[float] = field(default_factory=list)
    inertia: float | None = None
    iterations: int = 0
    done: bool = False
    finalizing: bool = False
    pending_shift: float | None = None
    group: int = 0


@dataclass
class KMeansFit:
    """The winning run of a fit: centres in z units, sizes, inertia and trace."""

    k: int
    centres: list[tuple[float, float]]
    sizes: list[int]
    inertia: float
    iterations: int
    trace: list[tuple[int, float, float | None]]
    start: list[tuple[float, float]]
    restarts: int
    elapsed_seconds: float
    requested_k: int | None = None

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "KMeansFit":
        d = json.loads(text)
        d["centres"] = [tuple(c) for c in d["centres"]]
        d["start"] = [tuple(c) for c in d["start"]]
        d["trace"] = [tuple(t) for t in d["trace"]]
        return cls(**d)


def _sq_dist(centre: tuple[float, float], x: str = "x", y: str = "y") -> Column:
    dx = F.col(x) - F.lit(float(centre[0]))
    dy = F.col(y) - F.lit(float(centre[1]))
    return dx * dx + dy * dy


def nearest(centres: list[tuple[float, float]], x: str = "x", y: str = "y") -> tuple[Column, Column]:
    """(cluster id, squared distance) of the nearest centre, ties to the lowest id.

    Plain arithmetic on literals, so it compiles into the generated code of
    the stage; the common distance terms are computed once per row.
    """
    ds = [_sq_dist(c, x, y) for c in centres]
    best = F.least(*ds) if len(ds) > 1 else ds[0]
    cid = F.when(ds[0] == best, F.lit(0))
    for i, d in enumerate(ds[1:], start=1):
        cid = cid.when(d == best, F.lit(i))
    return cid.cast("int"), best


def _ship_kernels() -> None:
    """Send this module's NumPy kernels to the Python workers by value.

    The workers then need NumPy and pandas only, not this package on their
    path.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _mix64(v: np.ndarray) -> np.ndarray:
    """SplitMix64 finaliser: a well-mixed 64-bit hash of each value."""
    with np.errstate(over="ignore"):
        z = v + np.uint64(0x9E3779B97F4A7C15)
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return z ^ (z >> np.uint64(31))


def _unit_hash(x: np.ndarray, y: np.ndarray, seed: int, step: int) -> np.ndarray:
    """Uniform values in (0, 1), fixed by the point coordinates, seed and draw."""
    with np.errstate(over="ignore"):
        bx = np.ascontiguousarray(x, dtype=np.float64).view(np.uint64)
        by = np.ascontiguousarray(y, dtype=np.float64).view(np.uint64)
        salt = _mix64(np.array([seed * 1_000_003 + step], dtype=np.uint64))[0]
        h = _mix64(_mix64(bx ^ salt) ^ by)
    return ((h >> np.uint64(11)).astype(np.float64) + 0.5) / float(2**53)


def _min_d2(x: np.ndarray, y: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centre (ties to the lowest id) and squared distance for each point."""
    d = (x[:, None] - centres[None, :, 0]) ** 2 + (y[:, None] - centres[None, :, 1]) ** 2
    cid = np.argmin(d, axis=1)
    return cid, d[np.arange(len(x)), cid]


def _seed_step(points: DataFrame, runs: list[Run], step: int) -> dict[int, tuple[float, float]]:
    """Draw the next k-means++ centre for every run in one aggregation.

    Every task keeps, per run, its point with the smallest exponential key;
    the per-task winners (one row per run and task) are reduced by Spark.
    """
    _ship_kernels()
    specs = [(r.run_id, r.seed, np.array(r.centres, dtype=float).reshape(-1, 2)) for r in runs]

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: dict[int, tuple[float, float, float]] = {}
        for pdf in batches:
            x = pdf["x"].to_numpy(dtype=float)
            y = pdf["y"].to_numpy(dtype=float)
            w = pdf["w"].to_numpy(dtype=float)
            for run_id, seed, centres in specs:
                d2 = _min_d2(x, y, centres)[1] if len(centres) else np.ones_like(x)
                prob = w * d2
                ok = prob > 0
                if not ok.any():
                    continue
                key = np.full_like(x, np.inf)
                key[ok] = -np.log(_unit_hash(x[ok], y[ok], seed, step)) / prob[ok]
                i = int(np.argmin(key))
                if run_id not in best or key[i] < best[run_id][0]:
                    best[run_id] = (float(key[i]), float(x[i]), float(y[i]))
        yield pd.DataFrame(
            {
                "run": list(best),
                "key": [v[0] for v in best.values()],
                "x": [v[1] for v in best.values()],
                "y": [v[2] for v in best.values()],
            }
        )

    cand = points.select("x", "y", "w").mapInPandas(draw, "run long, key double, x double, y double")
    if points.rdd.getNumPartitions() <= DIRECT_PARTIALS:
        best: dict[int, tuple[float, float, float]] = {}
        for row in cand.collect():
            if row["run"] not in best or row["key"] < best[row["run"]][0]:
                best[row["run"]] = (row["key"], row["x"], row["y"])
        return {run: (v[1], v[2]) for run, v in best.items()}
    rows = (
        cand.groupBy("run")
        .agg(F.min_by("x", "key").alias("px"), F.min_by("y", "key").alias("py"))
        .collect()
    )
    return {row["run"]: (row["px"], row["py"]) for row in rows}


def _lloyd_pass(points: DataFrame, runs: list[Run]) -> dict[int, dict[int, tuple]]:
    """Assign points to the nearest centre of every run and aggregate per cluster.

    Each task sums its points per (run, cluster); Spark adds up the task
    sums.  Returns per run and cluster: (weight, sum wx, sum wy, sum w d2).
    """
    _ship_kernels()
    specs = [(r.run_id, np.array(r.centres, dtype=float).reshape(-1, 2)) for r in runs]

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = {run_id: np.zeros((len(c), 4)) for run_id, c in specs}
        for pdf in batches:
            x = pdf["x"].to_numpy(dtype=float)
            y = pdf["y"].to_numpy(dtype=float)
            w = pdf["w"].to_numpy(dtype=float)
            for run_id, centres in specs:
                cid, d2 = _min_d2(x, y, centres)
                k = len(centres)
                a = acc[run_id]
                a[:, 0] += np.bincount(cid, weights=w, minlength=k)
                a[:, 1] += np.bincount(cid, weights=w * x, minlength=k)
                a[:, 2] += np.bincount(cid, weights=w * y, minlength=k)
                a[:, 3] += np.bincount(cid, weights=w * d2, minlength=k)
        out = {"run": [], "cid": [], "sw": [], "sx": [], "sy": [], "sd": []}
        for run_id, a in acc.items():
            for c in range(a.shape[0]):
                if a[c, 0] > 0:
                    out["run"].append(run_id)
                    out["cid"].append(c)
                    out["sw"].append(a[c, 0])
                    out["sx"].append(a[c, 1])
                    out["sy"].append(a[c, 2])
                    out["sd"].append(a[c, 3])
        yield pd.DataFrame(out)

    sums = points.select("x", "y", "w").mapInPandas(
        partial, "run long, cid int, sw double, sx double, sy double, sd double"
    )
    if points.rdd.getNumPartitions() <= DIRECT_PARTIALS:
        # Few tasks: their partial sums (tasks x runs x k rows) are added up
        # here, saving a shuffle stage per pass.
        rows = sums.collect()
    else:
        rows = (
            sums.groupBy("run", "cid")
            .agg(F.sum("sw").alias("sw"), F.sum("sx").alias("sx"), F.sum("sy").alias("sy"), F.sum("sd").alias("sd"))
            .collect()
        )
    out: dict[int, dict[int, list[float]]] = {}
    for row in rows:
        acc = out.setdefault(row["run"], {}).setdefault(row["cid"], [0.0, 0.0, 0.0, 0.0])
        acc[0] += float(row["sw"])
        acc[1] += float(row["sx"])
        acc[2] += float(row["sy"])
        acc[3] += float(row["sd"])
    return {run: {c: tuple(v) for c, v in per.items()} for run, per in out.items()}


def fixed_pass(
    points: DataFrame, centres: list[tuple[float, float]], previous: list[tuple[float, float]] | None
) -> tuple[dict[int, tuple[float, float, float, float]], int | None]:
    """One pass of a single Lloyd run that also counts rows changing cluster.

    Returns per cluster (weight, sum wx, sum wy, sum w d2) under ``centres``
    and the weight of points whose nearest centre differs under ``previous``.
    """
    _ship_kernels()
    cur = np.array(centres, dtype=float).reshape(-1, 2)
    prev = None if previous is None else np.array(previous, dtype=float).reshape(-1, 2)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        k = len(cur)
        acc = np.zeros((k, 4))
        changed = 0.0
        for pdf in batches:
            x = pdf["x"].to_numpy(dtype=float)
            y = pdf["y"].to_numpy(dtype=float)
            w = pdf["w"].to_numpy(dtype=float)
            cid, d2 = _min_d2(x, y, cur)
            acc[:, 0] += np.bincount(cid, weights=w, minlength=k)
            acc[:, 1] += np.bincount(cid, weights=w * x, minlength=k)
            acc[:, 2] += np.bincount(cid, weights=w * y, minlength=k)
            acc[:, 3] += np.bincount(cid, weights=w * d2, minlength=k)
            if prev is not None:
                changed += float(w[_min_d2(x, y, prev)[0] != cid].sum())
        yield pd.DataFrame(
            {
                "cid": list(range(k)) + [-1],
                "sw": list(acc[:, 0]) + [changed],
                "sx": list(acc[:, 1]) + [0.0],
                "sy": list(acc[:, 2]) + [0.0],
                "sd": list(acc[:, 3]) + [0.0],
            }
        )

    sums = points.select("x", "y", "w").mapInPandas(partial, "cid int, sw double, sx double, sy double, sd double")
    rows = sums.groupBy("cid").agg(*[F.sum(c).alias(c) for c in ("sw", "sx", "sy", "sd")]).collect()
    per = {r["cid"]: (r["sw"], r["sx"], r["sy"], r["sd"]) for r in rows if r["cid"] >= 0 and r["sw"] > 0}
    moved = next((r["sw"] for r in rows if r["cid"] == -1), 0.0)
    return per, (None if previous is None else int(round(moved)))


def _farthest(points: DataFrame, run: Run, count: int) -> list[tuple[float, float]]:
    """The ``count`` points farthest from their nearest centre, for empty clusters."""
    _, d2 = nearest(run.centres)
    ranked = points.select("x", "y", d2.alias("d2")).orderBy(F.col("d2").desc(), "x", "y")
    return [(r["x"], r["y"]) for r in ranked.limit(count).collect()]


def seed_runs(points: DataFrame, runs: list[Run]) -> None:
    """k-means++ seeding of every run, one aggregation per draw for all runs."""
    max_k = max(r.k for r in runs)
    for step in range(max_k):
        active = [r for r in runs if len(r.centres) < r.k]
        if not active:
            break
        drawn = _seed_step(points, active, step)
        for r in active:
            if r.run_id in drawn:
                r.centres.append(drawn[r.run_id])
            else:
                # No point at positive distance is left: fewer distinct points than k.
                r.k = len(r.centres)
    for r in runs:
        r.start = list(r.centres)


def lloyd(points: DataFrame, runs: list[Run], max_iter: int, tol_abs: float) -> None:
    """Advance every run with Lloyd's algorithm until it converges.

    Pass t over the points measures the inertia of a run's current centres
    (trace row t) and yields its next centres.  A run stops when the summed
    squared centre shift is at most ``tol_abs`` or after ``max_iter``
    updates; one more pass then measures the inertia and sizes of its final
    centres.  An empty cluster moves to the point farthest from its centre.
    """
    while True:
        active = [r for r in runs if not r.done]
        if not active:
            return
        stats = _lloyd_pass(points, active)
        for r in active:
            per = stats.get(r.run_id, {})
            inertia = sum(v[3] for v in per.values())
            r.trace.append((r.iterations, inertia, r.pending_shift))
            sizes = [per[c][0] if c in per else 0.0 for c in range(len(r.centres))]
            if r.finalizing:
                r.inertia, r.sizes, r.done = inertia, sizes, True
                continue
            empty = [c for c in range(len(r.centres)) if not (c in per and per[c][0] > 0)]
            far = _farthest(points, r, len(empty)) if empty else []
            new = []
            for c in range(len(r.centres)):
                if c in per and per[c][0] > 0:
                    sw, sx, sy = per[c][0], per[c][1], per[c][2]
                    new.append((sx / sw, sy / sw))
                elif far:
                    new.append(far.pop(0))
                else:
                    new.append(r.centres[c])
            shift = sum((a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2 for a, b in zip(new, r.centres))
            r.iterations += 1
            r.pending_shift = shift
            r.centres = new
            if shift == 0.0:
                # Nothing moved, so the next pass would measure the same inertia.
                r.trace.append((r.iterations, inertia, shift))
                r.inertia, r.sizes, r.done = inertia, sizes, True
            elif shift <= tol_abs or r.iterations >= max_iter:
                r.finalizing = True


def make_runs(groups: list[tuple[int, int]], seed: int) -> list[Run]:
    """Runs for every (k, restarts) group, with seeds derived from the base seed."""
    runs = []
    rid = 0
    for g, (k, restarts) in enumerate(groups):
        for r in range(restarts):
            runs.append(Run(run_id=rid, k=k, seed=seed * 1_000_003 + k * 1_009 + r, group=g))
            rid += 1
    return runs


def tolerance(non_constant: int, tol: float = TOL) -> float:
    """Absolute shift tolerance: ``tol`` times the mean variance of the z features."""
    return tol * (non_constant / 2.0)


def fit_groups(
    points: DataFrame,
    groups: list[tuple[int, int]],
    non_constant: int,
    seed: int = SEED,
    max_iter: int = MAX_ITER,
    tol: float = TOL,
) -> list[KMeansFit]:
    """Best-of-restarts k-means for every (k, restarts) group, all runs advanced together."""
    t0 = time.time()
    runs = make_runs(groups, seed)
    seed_runs(points, runs)
    lloyd(points, runs, max_iter, tolerance(non_constant, tol))
    elapsed = time.time() - t0
    fits = []
    for g, (_, restarts) in enumerate(groups):
        win = min((r for r in runs if r.group == g), key=lambda r: (r.inertia, r.run_id))
        fits.append(
            KMeansFit(
                k=win.k,
                centres=win.centres,
                sizes=[int(round(s)) for s in win.sizes],
                inertia=float(win.inertia),
                iterations=win.iterations,
                trace=list(win.trace),
                start=win.start,
                restarts=restarts,
                elapsed_seconds=elapsed,
            )
        )
    return fits


def fit_many(
    points: DataFrame,
    ks: list[int],
    restarts: int,
    non_constant: int,
    seed: int = SEED,
    max_iter: int = MAX_ITER,
    tol: float = TOL,
) -> dict[int, KMeansFit]:
    """Best-of-``restarts`` k-means for every k in ``ks``."""
    fits = fit_groups(points, [(k, restarts) for k in ks], non_constant, seed, max_iter, tol)
    return dict(zip(ks, fits))


def assign(df: DataFrame, centres: list[tuple[float, float]], x: str = "hour_z", y: str = "total_z") -> Column:
    """Nearest centre id for each row (squared Euclidean distance, ties to the lowest id)."""
    return nearest(centres, x, y)[0]


def inertia_rows_times_features(rows: int, non_constant: int) -> float:
    """Exact one-cluster inertia of z-scored data."""
    return float(rows * non_constant)


__all__ = ["KMeansFit", "Run", "assign", "fit_many", "inertia_rows_times_features"]
