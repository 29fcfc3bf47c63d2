"""A segmentation that follows the incident feed week by week, while older incidents fade.

The stream keeps the first message of every incident.  Each micro-batch adds
the feature points of incidents that are new to a table of counts per week,
and the model learns again from the earliest week that changed.  A first
message that turns up late takes the place of the one counted before.

What a batch adds lies in a partition of its own, and the model is a function
of these partitions and of its own earlier weeks.  So a batch that is repeated
after a stop writes the same again, and no message is learned twice.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators import kmeans as KM
from crashlens.plans.segmentation import FIXED_DECIMALS, POINTS_PER_TASK, Segmentation, round_half_up
from crashlens.session import run_dir
from crashlens.sources.versions import VersionedTable
from crashlens.streaming.feed import feed_stream, party_decimal_total, write_batch

MODEL = "week date, cluster_id int, x double, y double, weight double, incident_count bigint"
INCIDENTS = "incident_code string, week date, x double, y double, replaces boolean, batch_id bigint"
POINTS = "week date, x double, y double, n bigint, batch_id bigint"


def first_messages(messages: DataFrame) -> DataFrame:
    """The first message of every incident, with the times when incident and message were first read.

    Redelivered messages change nothing, so only one message per incident is
    remembered.  On a stream the time is that of the micro-batch, also when the
    batch is repeated.  Of the parties only their total is kept, so that the
    state of an incident stays small.
    """
    read = messages.withColumns({"read_at": F.current_timestamp(), "total": party_decimal_total(F.col("parties"))})
    order = F.struct("received_at", "feed_seq")
    return read.groupBy("incident_code").agg(
        F.min_by(F.struct("received_at", "occurred_at", "total", "read_at"), order).alias("first"),
        F.min("read_at").alias("known_since"),
        F.max("read_at").alias("read_at"),
    )


@dataclass
class OnlineSegmentation:
    """Centres that are updated with every week of the feed, in ``target``.

    ``base`` gives the scaling and the starting centres; after each week the
    weight of all that was learned before is multiplied by ``fade``.
    """

    spark: SparkSession
    source: str
    target: str
    base: Segmentation
    fade: float = 0.9
    max_files_per_trigger: int | None = None

    @property
    def model(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.target}/model")

    def run(self) -> None:
        """Learn from every message available now, then stop; resumes from the checkpoint."""
        query = (
            first_messages(feed_stream(self.spark, self.source, self.max_files_per_trigger))
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.target}/checkpoint")
            .foreachBatch(self._learn)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def _learn(self, batch: DataFrame, batch_id: int) -> None:
        # An incident counts in the batch that brought its first message.
        new = batch.where(F.col("first.read_at") == F.col("read_at"))
        replaces = F.col("known_since") < F.col("read_at")
        write_batch(new.select("incident_code", *self._point(), replaces.alias("replaces")), f"{self.target}/incidents", batch_id)
        incidents = self.spark.read.schema(INCIDENTS).parquet(f"{self.target}/incidents")
        now = incidents.where(F.col("batch_id") == batch_id)
        changes = now.select("week", "x", "y", F.lit(1).alias("n"))
        late = now.where("replaces").select("incident_code")
        if not late.isEmpty():
            earlier = incidents.where(F.col("batch_id") < batch_id).join(late, "incident_code", "left_semi")
            last = earlier.groupBy("incident_code").agg(F.max_by(F.struct("week", "x", "y"), "batch_id").alias("was"))
            changes = changes.unionByName(last.select("was.*", F.lit(-1).alias("n")))
        counts = changes.where(F.col("x").isNotNull()).groupBy("week", "x", "y").agg(F.sum("n").alias("n"))
        write_batch(counts.where("n != 0"), f"{self.target}/points", batch_id)
        points = self.spark.read.schema(POINTS).parquet(f"{self.target}/points").where(F.col("batch_id") <= batch_id)
        since = points.where(F.col("batch_id") == batch_id).agg(F.min("week")).first()[0]
        if since is not None:
            self._replay(points.where(F.col("week") >= F.lit(since)), since, batch_id)

    def _point(self) -> list[Column]:
        """The week of an incident's first message and its feature point; no point if it is not clean."""
        s, first = self.base.scaling, F.col("first")
        total = first["total"]
        clean = first["occurred_at"].isNotNull() & (total > 0)
        x = (F.hour(first["occurred_at"]) - F.lit(s.hour_mean)) / F.lit(s.hour_scale)
        y = (total - F.lit(s.total_mean)) / F.lit(s.total_scale)
        return [
            F.trunc(F.to_date(first["received_at"]), "week").alias("week"),
            F.when(clean, F.round(x, FIXED_DECIMALS)).alias("x"),
            F.when(clean, F.round(y, FIXED_DECIMALS)).alias("y"),
        ]

    def _replay(self, points: DataFrame, since, batch_id: int) -> None:
        """Update the centres with every week from ``since`` on, starting from those of the week before."""
        learned = self.model.read()
        kept = [] if learned is None else [tuple(r) for r in learned.where(F.col("week") < F.lit(since)).collect()]
        if kept:
            last = max(r[0] for r in kept)
            state = [(x, y, w) for _, _, x, y, w, _ in sorted(r for r in kept if r[0] == last)]
        else:
            _, centres, sizes = self.base.fixed_start()
            state = [(x, y, float(n)) for (x, y), n in zip(centres, sizes)]
        points = points.groupBy("week", "x", "y").agg(F.sum("n").cast("double").alias("w")).where("w > 0")
        points.write.parquet(kept_points := run_dir(self.spark, "week-points"))
        points = self.spark.read.schema(points.schema).parquet(kept_points)
        # Every week is one pass, so the points get as many tasks as their number needs.
        points = points.coalesce(math.ceil(points.count() / POINTS_PER_TASK) or 1).persist()
        try:
            for (week,) in sorted(points.select("week").distinct().collect()):
                found, _ = KM.fixed_pass(points.where(F.col("week") == F.lit(week)), [(x, y) for x, y, _ in state], None)
                state = [updated(centre, found.get(i), self.fade) for i, centre in enumerate(state)]
                kept += [(week, i, *centre, int(found[i][0]) if i in found else 0) for i, centre in enumerate(state)]
        finally:
            points.unpersist()
        self.model.replace(self.spark.createDataFrame(kept, MODEL).coalesce(1), f"batch {batch_id}")

    def weeks(self) -> DataFrame:
        """Every week's centres after it, in original units, with the incidents that it gave them."""
        learned = self.model.read()
        if learned is None:
            learned = self.spark.createDataFrame([], MODEL)
        s = self.base.scaling
        return learned.select(
            "week",
            "cluster_id",
            (F.col("x") * F.lit(s.hour_scale) + F.lit(s.hour_mean or 0.0)).alias("hour"),
            (F.col("y") * F.lit(s.total_scale) + F.lit(s.total_mean or 0.0)).alias("total_involved"),
            "weight",
            "incident_count",
        )


def updated(
    centre: tuple[float, float, float], points: tuple[float, float, float, float] | None, fade: float
) -> tuple[float, float, float]:
    """A centre (x, y, weight) after its old weight fades and the sums of its new points (weight, x, y, distance) join it."""
    x, y, weight = centre[0], centre[1], centre[2] * fade
    if points is None:
        return x, y, weight
    n, sum_x, sum_y, _ = points
    return round_half_up((x * weight + sum_x) / (weight + n)), round_half_up((y * weight + sum_y) / (weight + n)), weight + n
