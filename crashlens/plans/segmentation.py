"""The incident segmentation: scaling, k-means fits, elbow curve, traces,
risk tiers, quality score and the sampled tables behind the dashboard.

``Segmentation`` wraps one clean incident table.  It computes the scaling
statistics once, collapses the rows to weighted distinct feature points
(persisted, since every k-means pass reads them) and keeps every fit it
makes, so the jobs that describe one model (centroids, sizes, trace, tiers)
share it.  Row-level outputs (assignments, samples) are computed from the
clean table with the centres as literals: a projection, no join.
"""

from __future__ import annotations

import json
import math
import time
from decimal import ROUND_HALF_UP, Decimal
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions.parse import DEFAULT_K, clamp_k
from crashlens.operators import kmeans as KM
from crashlens.operators.features import (
    Scaling,
    feature_points,
    feature_ranges,
    scaling_stats,
    scaling_table,
    standardize,
)
from crashlens.operators.relational import jitter, sample_exact, union_all
from crashlens.operators.silhouette import silhouette
from crashlens.session import stored_table

SEED = 42
ELBOW_KS = range(1, 11)
ELBOW_RESTARTS = 3
SAMPLE_ROWS = 50
CHART_ROWS = 500
TRAINING_ROWS = 10_000
LABEL_PREFIX = "Grupo"

# Risk tier names and descriptions, in tier order from the lowest centroid
# total of involved parties; tiers past the list get the generic forms.
TIER_NAMES = ["Zona Segura", "Riesgo Bajo", "Riesgo Medio", "Riesgo Alto", "Zona Crítica"]
TIER_DESCRIPTIONS = [
    "Baja densidad de incidentes.",
    "Incidentes moderados en horas valle.",
    "Frecuencia constante en vías principales.",
    "Alta concentración en horas pico.",
    "Máximo riesgo de incidentes graves.",
]
EXTRA_TIER_PREFIX = "Clúster"
EXTRA_TIER_DESCRIPTION = "Segmento adicional de datos detectado."

# Fixed starting centres (hour_z, total_z) of the fully determined Lloyd run.
FIXED_START = [(-1.0, -1.0), (-1.0, 1.0), (1.0, -1.0), (1.0, 1.0)]
FIXED_MAX_ITER = 20
FIXED_DECIMALS = 6

KEYS = ["file_id", "line_no"]

# Feature points scanned by one task in each k-means pass.
POINTS_PER_TASK = 250_000


def cluster_label(col) -> F.Column:
    """Display label of a zero-based cluster id: 'Grupo <id>'."""
    return F.concat(F.lit(LABEL_PREFIX + " "), col.cast("string"))


class Segmentation:
    """k-means segmentation of one clean incident table."""

    def __init__(self, clean: DataFrame, seed: int = SEED, store: str | None = None):
        """``store``, when given, is a folder where fitted models of this exact
        clean table are kept, so later jobs reuse a fit instead of redoing it."""
        self.clean = clean
        self.spark: SparkSession = clean.sparkSession
        self.seed = seed
        self.store = store
        self._fits: dict[int, KM.KMeansFit] = {}

    @cached_property
    def scaling(self) -> Scaling:
        return scaling_stats(self.clean)

    @cached_property
    def points(self) -> DataFrame:
        """Weighted distinct feature points (hour, total_involved, x, y, w), persisted."""
        pts = feature_points(self.clean, self.scaling).select(
            "hour",
            "total_involved",
            F.col("hour_z").alias("x"),
            F.col("total_z").alias("y"),
            F.col("weight").alias("w"),
        )
        pts = pts.persist(StorageLevel.MEMORY_AND_DISK)
        n = pts.count()
        self.__dict__["distinct_points"] = n
        # Every k-means pass scans the points, so give them as many tasks as
        # their number needs rather than the shuffle default.
        parts = max(1, math.ceil(n / POINTS_PER_TASK))
        if parts < pts.rdd.getNumPartitions():
            sized = pts.coalesce(parts).persist(StorageLevel.MEMORY_AND_DISK)
            sized.count()
            pts.unpersist()
            return sized
        return pts

    @cached_property
    def distinct_points(self) -> int:
        return self.points.count()

    def standardized(self) -> DataFrame:
        return standardize(self.clean, self.scaling).select(
            "file_id", "line_no", "hour", "total_involved", "hour_z", "total_z"
        )

    def scaling_table(self) -> DataFrame:
        return scaling_table(self.spark, self.scaling)

    def feature_ranges(self) -> DataFrame:
        return feature_ranges(self.clean)

    def point_counts(self) -> DataFrame:
        return self.points.select(
            "hour",
            "total_involved",
            F.col("x").alias("hour_z"),
            F.col("y").alias("total_z"),
            F.col("w").alias("weight"),
        )

    def training_histogram(self) -> DataFrame:
        """Clean rows per hour and total, kept beside the fitted models as what later data is held against."""
        total = F.round("total_involved", 6).alias("total")
        counts = self.points.groupBy("hour", total).agg(F.sum("w").cast("bigint").alias("n"))
        return stored_table(self.spark, f"{self.store}/histogram", lambda: counts) if self.store else counts

    # -- fitting ---------------------------------------------------------

    def fit(self, k: int | None = DEFAULT_K) -> KM.KMeansFit:
        """The best of ten seeded restarts for ``k`` (clamped, and capped at the distinct points)."""
        k = clamp_k(k)
        if k not in self._fits:
            self._fits[k] = self._kept(k, lambda: self._fit_now(k))
        return self._fits[k]

    def _fit_now(self, k: int) -> KM.KMeansFit:
        if self.distinct_points == 0:
            raise ValueError("no clean incidents to segment: every row lacks a valid hour or parties")
        t0 = time.time()
        eff = max(1, min(k, self.distinct_points))
        result = KM.fit_many(self.points, [eff], KM.N_INIT, self.scaling.non_constant, self.seed)[eff]
        result.elapsed_seconds = time.time() - t0
        result.requested_k = k
        return result

    def _kept(self, k: int, make) -> KM.KMeansFit:
        """The stored fit for ``k`` if this table has one, else ``make()`` stored for later."""
        if self.store is None:
            return make()
        folder = f"{self.store}/k{k}-seed{self.seed}-n{KM.N_INIT}-it{KM.MAX_ITER}-tol{KM.TOL}"
        made: list[KM.KMeansFit] = []

        def build() -> DataFrame:
            made.append(make())
            return self.spark.createDataFrame([(made[0].to_json(),)], "model string")

        row = stored_table(self.spark, folder, build).first()
        return made[0] if made else KM.KMeansFit.from_json(row["model"])

    def fit_table(self, fit: KM.KMeansFit) -> DataFrame:
        data = [
            (i, float(c[0]), float(c[1]), int(fit.sizes[i])) for i, c in enumerate(fit.centres)
        ]
        return self.spark.createDataFrame(
            data, "cluster_id int, hour_z double, total_z double, size bigint"
        )

    def elbow(self, also_fit: list[int] | None = None) -> list[tuple[int, float]]:
        """Best-of-three inertia for k = 1..10, up to the number of distinct points.

        ``also_fit`` names k values whose best-of-ten fits are made in the
        same batched loop and kept for later calls to ``fit``.
        """
        top = min(max(ELBOW_KS), self.distinct_points)
        if top < 1:
            return []
        kept = self._kept_curve()
        if kept is not None:
            for k in also_fit or []:
                self.fit(k)
            self._elbow = kept
            return kept
        curve = [(1, KM.inertia_rows_times_features(self.scaling.rows, self.scaling.non_constant))]
        ks = [k for k in ELBOW_KS if 2 <= k <= top]
        wanted = [clamp_k(k) for k in (also_fit or []) if clamp_k(k) not in self._fits]
        groups = [(k, ELBOW_RESTARTS) for k in ks] + [
            (max(1, min(k, self.distinct_points)), KM.N_INIT) for k in wanted
        ]
        if groups:
            t0 = time.time()
            fits = KM.fit_groups(self.points, groups, self.scaling.non_constant, self.seed)
            curve += [(k, f.inertia) for k, f in zip(ks, fits[: len(ks)])]
            for k, f in zip(wanted, fits[len(ks):]):
                f.elapsed_seconds = time.time() - t0
                f.requested_k = k
                self._fits[k] = self._kept(k, lambda f=f: f)
        self._elbow = curve
        self._keep_curve(curve)
        return curve

    def _curve_folder(self) -> str | None:
        if self.store is None:
            return None
        return f"{self.store}/elbow-seed{self.seed}-n{ELBOW_RESTARTS}-it{KM.MAX_ITER}-tol{KM.TOL}"

    def _kept_curve(self) -> list[tuple[int, float]] | None:
        folder = self._curve_folder()
        if folder is None:
            return None
        from crashlens.session import committed_table

        table = committed_table(self.spark, folder)
        if table is None:
            return None
        return sorted((int(r["k"]), float(r["inertia"])) for r in table.collect())

    def _keep_curve(self, curve: list[tuple[int, float]]) -> None:
        folder = self._curve_folder()
        if folder is not None:
            stored_table(self.spark, folder, lambda: self.spark.createDataFrame(curve, "k int, inertia double"))

    def elbow_table(self) -> DataFrame:
        curve = getattr(self, "_elbow", None) or self.elbow()
        return self.spark.createDataFrame(curve, "k int, inertia double")

    def dashboard(self, k: int, reports: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Every table of the segmentation dashboard for ``k``, keyed by name."""
        self.elbow(also_fit=[k])
        fit = self.fit(k)
        curve = self.elbow_table()
        tables = {
            "clean_preview": self.clean.orderBy("file_id", "line_no").limit(10).select(
                "file_id", "line_no", "incident_date", "incident_time", "locality", "total_involved"
            ),
            "elbow_curve": curve,
            "relative_inertia": relative_inertia(curve, k),
            "suggest_k": suggest_k(curve),
            "fit_kmeans": self.fit_table(fit),
            "cluster_sizes": self.cluster_sizes(fit),
            "cluster_centroids": self.centroids(fit),
            "risk_tiers": self.risk_tiers(fit),
            "model_summary": self.model_summary(fit),
            "convergence_trace": self.convergence_trace(fit),
            "labelled_sample": self.labelled_sample(fit),
            "cluster_points": self.cluster_points(fit),
            "centroid_overlay": self.centroid_overlay(fit),
        }
        tables.update(reports)
        return tables

    # -- row-level outputs ------------------------------------------------

    def assigned(self, fit: KM.KMeansFit) -> DataFrame:
        """Every clean row with its nearest centre and label."""
        z = standardize(self.clean, self.scaling)
        cid = KM.assign(z, fit.centres)
        return z.select(
            "file_id",
            "line_no",
            "incident_date",
            "incident_time",
            "locality",
            "hour",
            "total_involved",
            cid.alias("cluster_id"),
        ).withColumn("cluster_label", cluster_label(F.col("cluster_id")))

    def assigned_points(self, fit: KM.KMeansFit) -> DataFrame:
        """Weighted distinct points with their nearest centre (cid, x, y, w)."""
        return self.points.select("x", "y", "w", KM.nearest(fit.centres)[0].alias("cid"))

    def centroids(self, fit: KM.KMeansFit) -> DataFrame:
        s = self.scaling
        hm = s.hour_mean or 0.0
        tm = s.total_mean or 0.0
        data = [
            (
                i,
                float(c[0]) * s.hour_scale + hm,
                float(c[1]) * s.total_scale + tm,
                int(fit.sizes[i]),
            )
            for i, c in enumerate(fit.centres)
        ]
        return self.spark.createDataFrame(
            data, "cluster_id int, hour double, total_involved double, size bigint"
        )

    def cluster_sizes(self, fit: KM.KMeansFit) -> DataFrame:
        counts = self.assigned(fit).groupBy("cluster_id").agg(F.count(F.lit(1)).alias("incident_count"))
        return counts.select(
            "cluster_id", cluster_label(F.col("cluster_id")).alias("cluster_label"), "incident_count"
        ).orderBy("cluster_id")

    def risk_tiers(self, fit: KM.KMeansFit) -> DataFrame:
        cents = self.centroids(fit)
        order = Window.orderBy("total_involved", "hour", "cluster_id")
        ranked = cents.withColumn("tier", (F.row_number().over(order) - 1).cast("int"))
        names = F.array(*[F.lit(n) for n in TIER_NAMES])
        descs = F.array(*[F.lit(d) for d in TIER_DESCRIPTIONS])
        known = F.col("tier") < len(TIER_NAMES)
        name = F.when(known, F.element_at(names, F.col("tier") + 1)).otherwise(
            F.concat(F.lit(EXTRA_TIER_PREFIX + " "), F.col("tier").cast("string"))
        )
        desc = F.when(known, F.element_at(descs, F.col("tier") + 1)).otherwise(
            F.lit(EXTRA_TIER_DESCRIPTION)
        )
        return ranked.select(
            "cluster_id",
            "tier",
            name.alias("tier_name"),
            desc.alias("description"),
            "hour",
            "total_involved",
            F.col("size").alias("incident_count"),
        )

    def model_summary(self, fit: KM.KMeansFit) -> DataFrame:
        row = (
            "k-means",
            "k-means++",
            int(fit.requested_k or fit.k),
            KM.N_INIT,
            KM.MAX_ITER,
            KM.TOL,
            float(fit.inertia),
            int(fit.iterations),
            int(self.scaling.rows),
            2,
            float(fit.elapsed_seconds),
        )
        return self.spark.createDataFrame(
            [row],
            "algorithm string, init string, k int, n_init int, max_iter int, tolerance double, "
            "inertia double, iterations int, rows bigint, features int, elapsed_seconds double",
        )

    def convergence_trace(self, fit: KM.KMeansFit) -> DataFrame:
        n = len(fit.trace) - 1
        data = [
            (i, float(inertia), movement, _state(i, n)) for i, inertia, movement in fit.trace
        ]
        return self.spark.createDataFrame(
            data, "iteration int, inertia double, movement double, state string"
        )

    def silhouette(self, fit: KM.KMeansFit) -> DataFrame:
        value, clusters, rows = silhouette(self.assigned_points(fit), len(fit.centres))
        return self.spark.createDataFrame(
            [(value, clusters, rows)], "silhouette double, clusters int, rows bigint"
        )

    def training_sample(self, n: int = TRAINING_ROWS) -> DataFrame:
        return sample_exact(self.clean, n, KEYS, self.seed)

    def labelled_sample(self, fit: KM.KMeansFit, n: int = SAMPLE_ROWS) -> DataFrame:
        picked = sample_exact(self.assigned(fit), n, KEYS, self.seed)
        return picked.select(
            "file_id",
            "line_no",
            "incident_date",
            "incident_time",
            "locality",
            "total_involved",
            "cluster_label",
        )

    def cluster_points(self, fit: KM.KMeansFit, n: int = CHART_ROWS) -> DataFrame:
        picked = sample_exact(self.assigned(fit), n, KEYS, self.seed)
        return picked.select(
            "file_id",
            "line_no",
            "hour",
            "total_involved",
            jitter(F.col("hour"), 0.3, self.seed + 1, KEYS).alias("hour_jitter"),
            jitter(F.col("total_involved"), 0.1, self.seed + 2, KEYS).alias("total_jitter"),
            "cluster_id",
            "cluster_label",
        )

    def centroid_overlay(self, fit: KM.KMeansFit, n: int = CHART_ROWS) -> DataFrame:
        pts = sample_exact(self.assigned(fit), n, KEYS, self.seed).select(
            F.lit("point").alias("kind"),
            "file_id",
            "line_no",
            "cluster_id",
            F.col("hour").cast("double").alias("hour"),
            "total_involved",
        )
        cents = self.centroids(fit).select(
            F.lit("centroid").alias("kind"),
            F.lit(None).cast("bigint").alias("file_id"),
            F.lit(None).cast("bigint").alias("line_no"),
            "cluster_id",
            "hour",
            "total_involved",
        )
        return union_all([pts, cents])

    def locality_risk_mix(self, fit: KM.KMeansFit) -> DataFrame:
        tiers = self.risk_tiers(fit).select("cluster_id", "tier", "tier_name")
        counts = (
            self.assigned(fit)
            .where(F.col("locality").isNotNull())
            .groupBy("locality", "cluster_id")
            .agg(F.count(F.lit(1)).alias("n"))
        )
        # The tier table has one row per cluster (at most ten): a bounded broadcast.
        by_tier = (
            counts.join(F.broadcast(tiers), "cluster_id")
            .groupBy("locality", "tier", "tier_name")
            .agg(F.sum("n").cast("bigint").alias("incident_count"))
        )
        per_loc = Window.partitionBy("locality")
        return by_tier.withColumn(
            "share", F.col("incident_count") / F.sum("incident_count").over(per_loc)
        )

    def scorer(self, fit: KM.KMeansFit):
        """A function scoring clean incidents (hour, total_involved) against this model.

        The scaling, centres and tier names are fixed literals, so scoring is a
        projection that streams with its input.
        """
        s = self.scaling
        hm, tm = s.hour_mean or 0.0, s.total_mean or 0.0
        hs, ts = s.hour_scale, s.total_scale
        tiers = {r["cluster_id"]: r["tier_name"] for r in self.risk_tiers(fit).collect()}
        centres = list(fit.centres)
        names = F.create_map(*[x for cid, name in sorted(tiers.items()) for x in (F.lit(cid), F.lit(name))])

        def score(clean: DataFrame) -> DataFrame:
            z = clean.select(
                "incident_code",
                "hour",
                "total_involved",
                ((F.col("hour") - F.lit(hm)) / F.lit(hs)).alias("hour_z"),
                ((F.col("total_involved") - F.lit(tm)) / F.lit(ts)).alias("total_z"),
            )
            cid = KM.assign(z, centres)
            return z.withColumn("cluster_id", cid).withColumn("tier_name", F.element_at(names, F.col("cluster_id")))

        return score

    # -- the fixed-start Lloyd run ------------------------------------------

    def fixed_start(self) -> tuple[list[dict], list[tuple[float, float]], list[float]]:
        """Lloyd's algorithm from fixed centres on features rounded to 6 decimals.

        Each pass assigns every point under the current and the previous
        centres, so the rows that changed cluster are counted in the same job.
        Returns the trace rows, the final centres and the final sizes.
        """
        if self.store is not None:
            folder = f"{self.store}/fixed-start-{FIXED_MAX_ITER}"
            made: list[tuple] = []

            def build() -> DataFrame:
                made.append(self._fixed_start_now())
                return self.spark.createDataFrame([(json.dumps(made[0]),)], "run string")

            row = stored_table(self.spark, folder, build).first()
            trace, centres, sizes = made[0] if made else json.loads(row["run"])
            return trace, [tuple(c) for c in centres], sizes
        return self._fixed_start_now()

    def _fixed_start_now(self) -> tuple[list[dict], list[tuple[float, float]], list[float]]:
        pts = (
            self.points.select(
                F.round("x", FIXED_DECIMALS).alias("x"),
                F.round("y", FIXED_DECIMALS).alias("y"),
                "w",
            )
            .groupBy("x", "y")
            .agg(F.sum("w").alias("w"))
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        centres = list(FIXED_START)
        prev: list[tuple[float, float]] | None = None
        trace: list[dict] = []
        it = 0
        while True:
            per, changed = KM.fixed_pass(pts, centres, prev)
            inertia = float(sum(v[3] for v in per.values()))
            movement = (
                sum((a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2 for a, b in zip(centres, prev))
                if prev is not None
                else None
            )
            trace.append({"iteration": it, "inertia": inertia, "movement": movement, "changed_rows": changed})
            sizes = [per[i][0] if i in per else 0.0 for i in range(len(centres))]
            if changed == 0 or it >= FIXED_MAX_ITER:
                break
            new = [
                (round_half_up(per[i][1] / per[i][0]), round_half_up(per[i][2] / per[i][0])) if i in per else centres[i]
                for i in range(len(centres))
            ]
            prev, centres = centres, new
            it += 1
        pts.unpersist()
        n = len(trace) - 1
        for row in trace:
            row["state"] = _state(row["iteration"], n)
        return trace, centres, sizes

    def fixed_start_lloyd(self) -> DataFrame:
        trace, centres, sizes = self.fixed_start()
        n = len(trace) - 1
        inertia = trace[-1]["inertia"]
        data = [
            (i, float(c[0]), float(c[1]), int(sizes[i]), n, inertia) for i, c in enumerate(centres)
        ]
        return self.spark.createDataFrame(
            data,
            "cluster_id int, hour_z double, total_z double, size bigint, iterations int, inertia double",
        )

    def fixed_start_trace(self) -> DataFrame:
        trace, _, _ = self.fixed_start()
        data = [
            (r["iteration"], r["inertia"], r["movement"], r["changed_rows"], r["state"]) for r in trace
        ]
        return self.spark.createDataFrame(
            data, "iteration int, inertia double, movement double, changed_rows bigint, state string"
        )

    def release(self) -> None:
        """Drop the persisted feature points."""
        if "points" in self.__dict__:
            self.points.unpersist()


def round_half_up(v: float) -> float:
    """Round half up at 6 decimals on the shortest decimal form, as Spark's round does."""
    return float(Decimal(repr(v)).quantize(Decimal("1e-6"), rounding=ROUND_HALF_UP))


def _state(i: int, n: int) -> str:
    if i == 0:
        return "initial"
    return "finished" if i == n else "converging"


def relative_inertia(curve: DataFrame, current_k: int) -> DataFrame:
    """Each inertia as a percentage of the one-cluster inertia, with the chosen k flagged.

    The curve has at most ten rows, so one ordered window over it is cheap.
    """
    first = F.first("inertia").over(Window.orderBy("k").rowsBetween(Window.unboundedPreceding, 0))
    return curve.select(
        "k",
        "inertia",
        (F.lit(100.0) * F.try_divide(F.col("inertia"), F.nullif(first, F.lit(0.0)))).alias("pct_of_first"),
        (F.col("k") == F.lit(clamp_k(current_k))).alias("is_current"),
    )


def suggest_k(curve: DataFrame) -> DataFrame:
    """The knee of the elbow curve: the k farthest below the chord from k = 1 to k = K."""
    whole = Window.orderBy("k").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first_i = F.first("inertia").over(whole)
    last_i = F.last("inertia").over(whole)
    top = F.max("k").over(whole)
    chord = first_i + (last_i - first_i) * (F.col("k") - 1) / F.greatest(top - 1, F.lit(1))
    gaps = curve.select("k", (chord - F.col("inertia")).alias("gap"), top.alias("top"))
    best = gaps.agg(
        F.max_by("k", F.struct(F.col("gap"), -F.col("k"))).alias("best_k"),
        F.max("gap").alias("best_gap"),
        F.max("top").alias("top"),
    )
    return best.select(
        F.when(F.col("top") < 3, F.col("top")).otherwise(F.col("best_k")).cast("int").alias("suggested_k"),
        F.when(F.col("top") < 3, F.lit(0.0)).otherwise(F.col("best_gap")).alias("gap"),
    )
