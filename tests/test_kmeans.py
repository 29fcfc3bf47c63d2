"""k-means on known answers and the laws every fitted model must keep."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashlens import jobs
from crashlens.operators import kmeans as KM
from crashlens.plans.segmentation import Segmentation


def clean_table(spark, points):
    rows = [(i, i + 1, "d", "t", "L", float(t), int(h)) for i, (h, t) in enumerate(points)]
    return spark.createDataFrame(
        rows,
        "file_id bigint, line_no bigint, incident_date string, incident_time string, "
        "locality string, total_involved double, hour int",
    )


# Every pair from hour {5, 7, 17, 19} and total {1, 5}: means 12 and 3,
# population deviations sqrt(37) and 2.
GRID = list(itertools.product([5, 7, 17, 19], [1, 5]))


def test_known_answer_clusters(spark):
    seg = Segmentation(clean_table(spark, GRID))
    assert seg.scaling.hour_std == pytest.approx(math.sqrt(37))
    assert seg.scaling.total_std == pytest.approx(2.0)
    curve = dict(seg.elbow())
    assert curve[1] == 16.0
    # Splitting by total (inertia 8) beats the local optimum of splitting by hour.
    assert curve[2] == pytest.approx(8.0)
    assert curve[4] == pytest.approx(8 / 37)
    fit4 = seg.fit(4)
    cents = sorted(
        (round(r["hour"], 6), round(r["total_involved"], 6)) for r in seg.centroids(fit4).collect()
    )
    assert cents == [(6.0, 1.0), (6.0, 5.0), (18.0, 1.0), (18.0, 5.0)]
    assert sorted(fit4.sizes) == [2, 2, 2, 2]


def test_k_is_capped_at_distinct_points(spark):
    seg = Segmentation(clean_table(spark, [(5, 1.0)] * 3 + [(7, 2.0)] * 2))
    fit = seg.fit(5)
    assert len(fit.centres) == 2
    assert sorted(fit.sizes) == [2, 3]
    assert [k for k, _ in seg.elbow()] == [1, 2]


def test_constant_feature_scales_to_zero(spark):
    seg = Segmentation(clean_table(spark, [(h, 2.0) for h in range(6)]))
    assert seg.scaling.total_scale == 1.0
    z = seg.standardized().select("total_z").distinct().collect()
    assert [r["total_z"] for r in z] == [0.0]
    assert dict(seg.elbow())[1] == 6.0  # rows times one non-constant feature


@pytest.fixture(scope="module")
def fitted(spark, odd):
    seg = jobs._segmentation(spark, odd)
    return seg, seg.fit(5)


def test_fit_laws(fitted):
    seg, fit = fitted
    z = seg.standardized().toPandas()
    x = z[["hour_z", "total_z"]].to_numpy()
    c = np.array(fit.centres)
    d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
    lab = d.argmin(axis=1)
    assert fit.inertia == pytest.approx(d.min(axis=1).sum(), rel=1e-9)
    assert sorted(np.bincount(lab, minlength=len(c)).tolist()) == sorted(fit.sizes)
    assert sum(fit.sizes) == len(z) and min(fit.sizes) > 0
    for i in range(len(c)):
        assert x[lab == i].mean(axis=0) == pytest.approx(c[i], abs=1e-3)


def test_assignments_agree_with_sizes(fitted):
    seg, fit = fitted
    sizes = {r["cluster_id"]: r["incident_count"] for r in seg.cluster_sizes(fit).collect()}
    assert sizes == {i: s for i, s in enumerate(fit.sizes)}
    labels = seg.assigned(fit).select("cluster_id", "cluster_label").distinct().collect()
    assert all(r["cluster_label"] == f"Grupo {r['cluster_id']}" for r in labels)


def test_convergence_trace_laws(fitted):
    seg, fit = fitted
    rows = seg.convergence_trace(fit).orderBy("iteration").collect()
    assert [r["iteration"] for r in rows] == list(range(fit.iterations + 1))
    assert rows[0]["state"] == "initial" and rows[0]["movement"] is None
    assert rows[-1]["state"] == "finished"
    assert all(r["state"] == "converging" for r in rows[1:-1])
    inertias = [r["inertia"] for r in rows]
    assert all(b <= a + 1e-9 for a, b in zip(inertias[1:], inertias[2:]))
    assert inertias[-1] == pytest.approx(fit.inertia)
    assert 1 <= fit.iterations <= KM.MAX_ITER


def test_one_cluster_is_the_mean(fitted):
    seg, _ = fitted
    fit = seg.fit(1)
    assert fit.centres[0][0] == pytest.approx(0.0, abs=1e-9)
    assert fit.centres[0][1] == pytest.approx(0.0, abs=1e-9)
    assert fit.inertia == pytest.approx(seg.scaling.rows * seg.scaling.non_constant, rel=1e-9)


def test_fit_is_repeatable(spark, odd):
    a = jobs._segmentation(spark, odd).fit(3)
    b = jobs._segmentation(spark, odd).fit(3)
    assert a.inertia == pytest.approx(b.inertia, rel=1e-12)
    assert np.allclose(a.centres, b.centres)


def brute_lloyd(x, start, max_iter=20):
    """Lloyd's algorithm on rows, rounding as the fixed-start job does."""
    x = np.round(x, 6)
    c = np.array(start, dtype=float)
    prev = None
    trace = []
    it = 0
    while True:
        d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        lab = d.argmin(axis=1)
        changed = None if prev is None else int((lab != prev).sum())
        trace.append((it, d.min(axis=1).sum(), changed))
        if changed == 0 or it >= max_iter:
            return c, lab, trace
        new = c.copy()
        for i in range(len(c)):
            if (lab == i).any():
                new[i] = np.round(x[lab == i].mean(axis=0), 6)
        prev, c, it = lab, new, it + 1


def test_fixed_start_matches_brute_force(fitted):
    seg, _ = fitted
    x = seg.standardized().toPandas()[["hour_z", "total_z"]].to_numpy()
    c, lab, trace = brute_lloyd(x, [(-1, -1), (-1, 1), (1, -1), (1, 1)])
    got = seg.fixed_start_lloyd().orderBy("cluster_id").collect()
    assert [r["size"] for r in got] == np.bincount(lab, minlength=4).tolist()
    assert np.allclose([(r["hour_z"], r["total_z"]) for r in got], c, atol=1e-6)
    assert got[0]["iterations"] == len(trace) - 1
    assert got[0]["inertia"] == pytest.approx(trace[-1][1], rel=1e-6)
    tr = seg.fixed_start_trace().orderBy("iteration").collect()
    assert [(r["iteration"], r["changed_rows"]) for r in tr] == [(i, ch) for i, _, ch in trace]
    assert [r["inertia"] for r in tr] == pytest.approx([t[1] for t in trace], rel=1e-6)


def test_suggest_k_and_relative_inertia(spark):
    from crashlens.plans.segmentation import relative_inertia, suggest_k

    curve = spark.createDataFrame([(1, 100.0), (2, 40.0), (3, 25.0), (4, 20.0)], "k int, inertia double")
    s = suggest_k(curve).first()
    # chord from (1, 100) to (4, 20): at k=2 it is 73.33, gap 33.33; at k=3 46.67, gap 21.67
    assert s["suggested_k"] == 2 and s["gap"] == pytest.approx(100 - 80 / 3 - 40)
    rel = {r["k"]: (r["pct_of_first"], r["is_current"]) for r in relative_inertia(curve, 3).collect()}
    assert rel[2] == (pytest.approx(40.0), False) and rel[3][1] is True
    short = spark.createDataFrame([(1, 5.0), (2, 1.0)], "k int, inertia double")
    assert tuple(suggest_k(short).first()) == (2, 0.0)
    zero = spark.createDataFrame([(1, 0.0), (2, 0.0)], "k int, inertia double")
    assert relative_inertia(zero, 5).first()["pct_of_first"] is None


def test_risk_tiers_order_by_centroid(spark):
    seg = Segmentation(clean_table(spark, GRID))
    fit = seg.fit(4)
    tiers = seg.risk_tiers(fit).orderBy("tier").collect()
    assert [r["tier_name"] for r in tiers] == ["Zona Segura", "Riesgo Bajo", "Riesgo Medio", "Riesgo Alto"]
    assert [(round(r["total_involved"]), round(r["hour"])) for r in tiers] == [(1, 6), (1, 18), (5, 6), (5, 18)]
    assert all(r["incident_count"] == 2 for r in tiers)


def test_empty_table_cannot_be_segmented(spark):
    seg = Segmentation(clean_table(spark, []))
    assert seg.elbow() == []
    with pytest.raises(ValueError, match="no clean incidents"):
        seg.fit(3)
    ranges = {r["feature"]: (r["min_value"], r["rows"]) for r in seg.feature_ranges().collect()}
    assert ranges == {"hour": (None, 0), "total_involved": (None, 0)}
