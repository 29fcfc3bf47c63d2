"""The incident feed as a stream: current incident versions and live reports.

The feed is delivered at least once: a redelivered message repeats its
``feed_seq``, and a later message with the same ``incident_code`` corrects
the incident.  ``FeedJob`` runs one Structured Streaming query over it:

1. ``dropDuplicates("feed_seq")`` drops redeliveries (state keyed by message).
2. A stateful aggregation keeps, per incident, the message with the latest
   ``received_at`` (ties to the largest ``feed_seq``) and the number of
   distinct messages, whatever order they arrive in.  Partial aggregation
   before the state store keeps one very busy incident code cheap.
3. ``foreachBatch`` receives the incidents that changed in the micro-batch
   and appends them to a changelog partitioned by batch id.  For every live
   report it also writes the batch's deltas: the changed incidents' report
   rows with sign +1 and the rows of their previous versions with sign -1.
   A report is the sum of its deltas, so a correction moves an incident
   from its old group to its new one.

Replaying a batch after a failure overwrites exactly that batch's
partitions, and previous versions are read from earlier batches only, so a
restart from the checkpoint neither loses nor double-counts a message.
Nothing is held per group in memory beyond the aggregation state, and no
report needs a full recomputation per batch.

``compact`` folds all finished batches into one snapshot of the current
incidents and reports.  Reads then need the snapshot and the batches after it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions.parse import sum_counts, sum_whole, to_count, to_quantity, within_long
from crashlens.functions.text import fold_label, strip_space
from crashlens.session import run_dir
from crashlens.sources.versions import VersionedTable

FEED_SCHEMA = (
    "feed_seq bigint, incident_code string, occurred_at timestamp_ntz, "
    "received_at timestamp_ntz, locality string, incident_type string, "
    "parties array<struct<party_type:string,quantity:string>>, weather string, remarks string"
)
FEED_COLUMNS = [
    "feed_seq",
    "incident_code",
    "occurred_at",
    "received_at",
    "locality",
    "incident_type",
    "parties",
    "weather",
    "remarks",
]
CURRENT_COLUMNS = ["incident_code"] + [c for c in FEED_COLUMNS if c != "incident_code"] + ["versions"]
CURRENT_SCHEMA = (
    "incident_code string, feed_seq bigint, occurred_at timestamp_ntz, received_at timestamp_ntz, "
    "locality string, incident_type string, "
    "parties array<struct<party_type:string,quantity:string>>, weather string, remarks string, "
    "versions bigint"
)

def _no_parties() -> Column:
    return F.array().cast("array<struct<party_type:string,quantity:string>>")


def party_count_total(parties: Column) -> Column:
    """Whole count of involved parties: sum of each quantity's truncated value, or the nearest number that fits 64 bits."""
    return sum_counts(parties, lambda p: p["quantity"])


def party_decimal_total(parties: Column) -> Column:
    """Decimal total of involved parties: sum of each quantity's decimal value."""
    return F.aggregate(
        F.coalesce(parties, _no_parties()), F.lit(0.0), lambda acc, p: acc + to_quantity(p["quantity"])
    )


def current_versions(messages: DataFrame) -> DataFrame:
    """The current message of every incident and its number of distinct messages.

    Works on a batch or a streaming DataFrame of feed messages.  Redeliveries
    are recognised however late they come, so the streaming state keeps every
    feed_seq seen.
    """
    distinct = messages.dropDuplicates(["feed_seq"])
    cols = [c for c in FEED_COLUMNS if c != "incident_code"]
    agg = distinct.groupBy("incident_code").agg(
        F.max_by(F.struct(*cols), F.struct("received_at", "feed_seq")).alias("cur"),
        F.count(F.lit(1)).alias("versions"),
    )
    return agg.select("incident_code", *[F.col(f"cur.{c}").alias(c) for c in cols], "versions")


# -- per-incident report rows ------------------------------------------------
# Each report maps an incident to its rows (group keys, count, measure);
# the report is the sum of these rows over the current incidents.


@dataclass(frozen=True)
class ReportSpec:
    """How one live report turns incidents into summable rows."""

    keys: tuple[str, ...]
    rows: Callable[[DataFrame], DataFrame]
    count: str
    measures: tuple[str, ...] = ()


def _locality_rows(df: DataFrame) -> DataFrame:
    return df.where(F.col("locality").isNotNull()).select(
        "locality",
        F.lit(1).cast("bigint").alias("incident_count"),
        party_count_total(F.col("parties")).alias("total_involved"),
    )


def _weather_rows(df: DataFrame) -> DataFrame:
    return df.where(F.col("weather").isNotNull()).select(
        "weather", F.lit(1).cast("bigint").alias("incident_count")
    )


def _vehicle_rows(df: DataFrame) -> DataFrame:
    parties = df.select(F.explode("parties").alias("p")).where(F.col("p.party_type").isNotNull())
    return parties.select(
        strip_space(F.col("p.party_type")).alias("vehicle_type"),
        F.lit(1).cast("bigint").alias("slots"),
        to_count(F.col("p.quantity")).alias("unit_count"),
    )


def _hourly_rows(df: DataFrame) -> DataFrame:
    t = F.col("occurred_at")
    # Truncated on the wall clock itself: no session time zone is involved.
    start = F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))
    return df.where(F.col("occurred_at").isNotNull() & F.col("locality").isNotNull()).select(
        start.alias("window_start"),
        (start + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "locality",
        F.lit(1).cast("bigint").alias("incident_count"),
        party_count_total(F.col("parties")).alias("total_involved"),
    )


REPORTS: dict[str, ReportSpec] = {
    "locality": ReportSpec(("locality",), _locality_rows, "incident_count", ("total_involved",)),
    "weather": ReportSpec(("weather",), _weather_rows, "incident_count"),
    "vehicle": ReportSpec(("vehicle_type",), _vehicle_rows, "slots", ("unit_count",)),
    "hourly": ReportSpec(
        ("window_start", "window_end", "locality"),
        _hourly_rows,
        "incident_count",
        ("total_involved",),
    ),
}


def report_from_incidents(incidents: DataFrame, name: str) -> DataFrame:
    """A live report computed directly from a table of current incidents."""
    spec = REPORTS[name]
    rows = spec.rows(incidents)
    sums = [within_long(sum_whole(c)).alias(c) for c in (spec.count, *spec.measures)]
    return rows.groupBy(*spec.keys).agg(*sums)


def clean_feed_incidents(incidents: DataFrame) -> DataFrame:
    """Current incidents with a known time and a positive decimal total of parties."""
    total = party_decimal_total(F.col("parties"))
    return incidents.select(
        "incident_code",
        "occurred_at",
        "locality",
        F.hour("occurred_at").cast("int").alias("hour"),
        total.alias("total_involved"),
    ).where(F.col("occurred_at").isNotNull() & (F.col("total_involved") > 0))


# -- the streaming job ---------------------------------------------------------


def feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The messages of a feed folder or file as a stream."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder, name = _split_file(spark, source)
    if name is not None:
        # A single file: stream its folder, restricted to that file name.
        reader = reader.option("pathGlobFilter", name)
    return reader.parquet(folder)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write the rows of a micro-batch as its own partition, replacing those of an earlier try."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


@dataclass
class FeedJob:
    """Maintains current incidents and live reports from the feed, in ``target``.

    ``source`` is a folder (or file) of feed messages in Parquet; new files
    landing there are picked up by the next run.
    """

    spark: SparkSession
    source: str
    target: str
    reports: tuple[str, ...] = tuple(REPORTS)
    max_files_per_trigger: int | None = None

    @property
    def changes_path(self) -> str:
        return f"{self.target}/incidents"

    def report_path(self, name: str) -> str:
        return f"{self.target}/reports/{name}"

    def stream(self) -> DataFrame:
        return feed_stream(self.spark, self.source, self.max_files_per_trigger)

    def run(self) -> None:
        """Process every message available now, then stop; resumes from the checkpoint."""
        query = (
            current_versions(self.stream())
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.target}/checkpoint")
            .foreachBatch(self._merge_batch)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def _merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        folded, _ = self._snapshot()
        if batch_id <= folded:
            return  # A replay of a batch whose rows the snapshot already holds.
        # Store the changed incidents first and continue from the stored
        # copy: the stateful batch is computed once, and a replay of this
        # batch id rewrites the same partition.
        write_batch(batch.select(*CURRENT_COLUMNS), self.changes_path, batch_id)
        # Each report reads only its own columns of the stored files, so no
        # task has to hold whole messages.
        stored = spark.read.parquet(self.changes_path)
        changed = stored.where(F.col("batch_id") == F.lit(batch_id)).select(*CURRENT_COLUMNS)
        previous = self._previous_versions(self._history("incidents"), changed, batch_id)
        for name in self.reports:
            spec = REPORTS[name]
            value_cols = (spec.count, *spec.measures)
            rows = spec.rows(changed)
            if previous is not None:
                minus = [(-F.col(c).cast("decimal(20,0)")).alias(c) for c in value_cols]
                old_rows = spec.rows(previous).select(*spec.keys, *minus)
                rows = rows.unionByName(old_rows)
            # Deltas keep sums of any size; only a report's final figures must fit 64 bits.
            deltas = rows.groupBy(*spec.keys).agg(*[sum_whole(c).alias(c) for c in value_cols])
            write_batch(deltas, self.report_path(name), batch_id)

    def _previous_versions(
        self, history: DataFrame, changed: DataFrame, batch_id: int
    ) -> DataFrame | None:
        """Versions of the changed incidents as of before this batch; None on the first batch.

        The changelog holds at most one row per incident and batch, so no
        incident code can be a hot key of this semi-join.
        """
        earlier = history.where(F.col("batch_id") < F.lit(batch_id))
        if earlier.limit(1).count() == 0:
            return None
        touched = earlier.join(changed.select("incident_code"), "incident_code", "left_semi")
        latest(touched, "incident_code").select(*CURRENT_COLUMNS).write.parquet(kept := run_dir(self.spark, "previous"))
        return self.spark.read.schema(CURRENT_SCHEMA).parquet(kept)

    # -- compaction ------------------------------------------------------------

    def _snapshot(self) -> tuple[int, str | None]:
        """The last batch that the newest snapshot holds, and its folder; (-1, None) without one.

        The incidents are written last, so their success marker commits the whole snapshot.
        """
        jvm = self.spark.sparkContext._jvm
        marks = jvm.org.apache.hadoop.fs.Path(f"{self.target}/snapshots/*/incidents/_SUCCESS")
        fs = marks.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        folders = [st.getPath().getParent().getParent() for st in fs.globStatus(marks) or []]
        found = [(int(f.getName().split("-")[0]), f.toString()) for f in folders]
        return max(found, default=(-1, None))

    def _history(self, table: str) -> DataFrame | None:
        """The rows of a changelog: the snapshot's, then those of the batches after it."""
        folded, folder = self._snapshot()
        batches = _read_or_none(self.spark, f"{self.target}/{table}")
        if folder is None or batches is None:
            return batches
        snapshot = self.spark.read.parquet(f"{folder}/{table}").withColumn("batch_id", F.lit(folded))
        return snapshot.unionByName(batches.where(F.col("batch_id") > folded))

    def compact(self) -> None:
        """Fold all batches into a new snapshot; does nothing if there are none after the last one.

        Call it while the job is not running.  A snapshot counts only once it is
        complete, so a stop midway leaves the last one and its batches in use.
        Folded batches are no longer read; removing them is left to the storage.
        """
        folded, _ = self._snapshot()
        batches = _read_or_none(self.spark, self.changes_path)
        last = batches.agg(F.max("batch_id")).first()[0] if batches is not None else None
        if last is None or last <= folded:
            return
        folder = f"{self.target}/snapshots/{last}-{uuid.uuid4().hex[:12]}"
        for name in self.reports:
            self._sums(name).write.parquet(f"{folder}/reports/{name}")
        self.current().write.parquet(f"{folder}/incidents")

    # -- reading the results -------------------------------------------------

    def current(self) -> DataFrame:
        """The current version of every incident."""
        history = self._history("incidents")
        if history is None:
            return self.spark.createDataFrame([], CURRENT_SCHEMA)
        if not self._has_versions():
            return history.select(*CURRENT_COLUMNS)
        return latest(history, "incident_code").select(*CURRENT_COLUMNS)

    def _has_versions(self) -> bool:
        """Whether the changelog may hold an incident more than once: it has one row per incident and batch."""
        folded, folder = self._snapshot()
        jvm = self.spark.sparkContext._jvm
        parts = jvm.org.apache.hadoop.fs.Path(f"{self.changes_path}/batch_id=*")
        found = parts.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(parts) or []
        later = sum(int(p.getPath().getName().split("=")[1]) > folded for p in found)
        return later + (folder is not None) > 1

    def _sums(self, name: str) -> DataFrame | None:
        """The sum of a report's deltas in numbers of any size, groups with no incidents left out."""
        spec = REPORTS[name]
        deltas = self._history(f"reports/{name}")
        if deltas is None:
            return None
        summed = deltas.groupBy(*spec.keys).agg(*[sum_whole(c).alias(c) for c in (spec.count, *spec.measures)])
        return summed.where(F.col(spec.count) > 0)

    def report(self, name: str) -> DataFrame:
        """A live report over the current incidents."""
        spec = REPORTS[name]
        sums = self._sums(name)
        if sums is None:
            return report_from_incidents(self.spark.createDataFrame([], CURRENT_SCHEMA), name)
        return sums.select(*spec.keys, *[within_long(F.col(c)).alias(c) for c in (spec.count, *spec.measures)])

    def entries(self) -> DataFrame:
        """The current incidents and the locality, vehicle and weather reports as one table of entries."""
        none = F.lit(None).cast("bigint")

        def section(df: DataFrame, name: str, entry: str, **columns: str) -> DataFrame:
            values = ("feed_seq", "versions", "incident_count", "amount")
            picked = [(F.col(columns[v]) if v in columns else none).alias(v) for v in values]
            return df.select(F.lit(name).alias("section"), F.col(entry).alias("entry"), *picked)

        locality, vehicle, weather = map(self.report, ("locality", "vehicle", "weather"))
        return (
            section(self.current(), "incident", "incident_code", feed_seq="feed_seq", versions="versions")
            .union(section(locality, "locality", "locality", incident_count="incident_count", amount="total_involved"))
            .union(section(vehicle, "vehicle", "vehicle_type", amount="unit_count"))
            .union(section(weather, "weather", "weather", incident_count="incident_count"))
        )


def job_folder(spark: SparkSession, source: str, root: str) -> str:
    """The folder below ``root`` for the job over the feed ``source``.

    It stays the same while files land, so the job goes on from its checkpoint.
    Only if a file seen before has been rewritten does the job start afresh.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(source)
    files = files.select("path", "modificationTime", "length")
    seen, turn = _read_or_none(spark, f"{root}/files"), 0
    if seen is not None:
        turn = seen.agg(F.max("turn")).first()[0]
        seen = seen.where(F.col("turn") == turn).select("path", F.struct("modificationTime", "length").alias("was"))
        known = files.join(seen, "path", "left")
        state = F.struct("modificationTime", "length")
        fresh, rewritten = known.agg(F.count_if(F.col("was").isNull()), F.count_if(F.col("was") != state)).first()
        if rewritten:
            turn += 1
        elif fresh:
            files = known.where(F.col("was").isNull()).drop("was")
        else:
            return f"{root}/{turn}"
    files.withColumn("turn", F.lit(turn)).write.mode("append").parquet(f"{root}/files")
    return f"{root}/{turn}"


def _split_file(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """(folder, file name) when ``path`` is a file, else (path, None)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return hpath.getParent().toString(), hpath.getName()
    return path, None


def latest(history: DataFrame, key: str) -> DataFrame:
    """The row of each key from its latest batch.

    One aggregation with ``max_by``: partial aggregation per task keeps a key
    with many versions at one row per task before the shuffle.
    """
    cols = [c for c in history.columns if c not in (key, "batch_id")]
    agg = history.groupBy(key).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("_row"))
    return agg.select(key, *[F.col(f"_row.{c}").alias(c) for c in cols])


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


# -- batch views of the feed -----------------------------------------------------


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def message_audit(feed: DataFrame) -> DataFrame:
    """One-row validation of the feed: redeliveries, corrections, timing and gaps.

    Three chained aggregations and no join: rows fold into messages (copies
    of one feed_seq), messages into incidents, incidents into the total.
    """
    late = F.col("received_at") > F.col("occurred_at") + F.expr("INTERVAL 24 HOURS")

    def flag(cond: Column) -> Column:
        return F.coalesce(cond, F.lit(False)).cast("bigint")

    per_message = feed.groupBy("feed_seq").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("incident_code").alias("incident_code"),
        F.max(flag(F.col("occurred_at").isNull())).alias("undated"),
        F.max(flag(late)).alias("late"),
        F.max(flag(F.col("received_at") < F.col("occurred_at"))).alias("early"),
        F.max(F.coalesce(F.size("parties") <= 0, F.lit(True)).cast("bigint")).alias("no_parties"),
        F.max(flag(F.col("locality").isNull())).alias("no_locality"),
    )
    measures = ("copies", "undated", "late", "early", "no_parties", "no_locality")
    per_incident = per_message.groupBy("incident_code").agg(
        F.count(F.lit(1)).alias("messages"), *[F.sum(c).alias(c) for c in measures]
    )
    total = per_incident.agg(
        F.sum("copies").alias("rows"),
        F.sum("messages").alias("messages"),
        F.count(F.lit(1)).alias("incidents"),
        F.count_if(F.col("messages") > 1).alias("corrected"),
        *[F.sum(c).alias(c) for c in measures[1:]],
    )
    zero = F.lit(0).cast("bigint")
    return total.select(
        F.coalesce(F.col("rows").cast("bigint"), zero).alias("rows"),
        F.coalesce(F.col("messages").cast("bigint"), zero).alias("messages"),
        F.coalesce((F.col("rows") - F.col("messages")).cast("bigint"), zero).alias("redelivered"),
        F.col("incidents").cast("bigint"),
        F.col("corrected").cast("bigint"),
        *[F.coalesce(F.col(c).cast("bigint"), zero).alias(c) for c in measures[1:]],
    )


def arrival_delay_quantiles(feed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per locality, the median and 95th percentile of message delay in seconds.

    ``percentile_approx`` keeps a mergeable quantile sketch per task, so a
    locality with a large share of the messages is never sorted whole; with
    this accuracy the rank error is at most 0.01% of the messages.
    """
    messages = feed.dropDuplicates(["feed_seq"]).where(
        F.col("occurred_at").isNotNull() & F.col("locality").isNotNull()
    )
    # Difference of the two wall-clock times, free of any session time zone.
    delay = F.expr("timestampdiff(MICROSECOND, occurred_at, received_at)") / F.lit(1_000_000.0)
    return (
        messages.select("locality", delay.alias("delay"))
        .groupBy("locality")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.percentile_approx("delay", 0.5, accuracy).alias("p50_delay"),
            F.percentile_approx("delay", 0.95, accuracy).alias("p95_delay"),
        )
    )


def monthly_locality_trend(incidents: DataFrame) -> DataFrame:
    """Current incidents per month of occurrence and locality, with the month's share."""
    dated = incidents.where(F.col("occurred_at").isNotNull() & F.col("locality").isNotNull())
    month = F.trunc(F.to_date("occurred_at"), "month")
    counts = dated.groupBy(month.alias("month"), "locality").agg(
        F.count(F.lit(1)).alias("incident_count")
    )
    # After the aggregation a month holds one row per locality: a small window.
    per_month = Window.partitionBy("month")
    return counts.withColumn("share", F.col("incident_count") / F.sum("incident_count").over(per_month))


VERSIONED = ("occurred_at", "locality", "incident_type", "parties", "weather", "remarks")


def incident_history(feed: DataFrame) -> DataFrame:
    """Every message as a version of its incident, with its period of validity and what it changed.

    An incident's messages are ordered day by day, and the days are then put
    in order by their first and last message, so no task needs all messages of
    an incident that has very many.  Compared columns take part as digests.
    """
    messages = feed.dropDuplicates(["feed_seq"])
    # JSON keeps nulls and empty values apart and compares lists exactly.
    digests = [F.sha2(F.to_json(F.struct(c), {"ignoreNullFields": "false"}), 256).alias(c) for c in VERSIONED]
    small = messages.select(
        "feed_seq", "incident_code", "received_at", F.to_date("received_at").alias("day"), F.struct(*digests).alias("now")
    )
    order = F.struct("received_at", "feed_seq")
    days = small.groupBy("incident_code", "day").agg(
        F.count(F.lit(1)).alias("n"), F.min("received_at").alias("first"), F.max_by("now", order).alias("last")
    )
    by_day = Window.partitionBy("incident_code").orderBy("day")
    days = days.select(
        F.col("incident_code").alias("code"),
        F.col("day").alias("of"),
        F.coalesce(F.sum("n").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"),
        F.lag("last").over(by_day).alias("last_before"),
        F.lead("first").over(by_day).alias("first_after"),
    )
    inside = Window.partitionBy("incident_code", "day").orderBy("received_at", "feed_seq")
    ranked = small.select(
        "*",
        F.row_number().over(inside).alias("place"),
        F.lag("now").over(inside).alias("before"),
        F.lead("received_at").over(inside).alias("next"),
    )
    same_day = F.col("incident_code").eqNullSafe(F.col("code")) & F.col("day").eqNullSafe(F.col("of"))
    ranked = ranked.join(days, same_day).withColumn("before", F.coalesce("before", "last_before"))
    differs = [F.when(F.col(f"now.{c}") != F.col(f"before.{c}"), F.lit(c)) for c in VERSIONED]
    versions = ranked.select(
        "feed_seq",
        (F.col("earlier") + F.col("place")).cast("int").alias("version"),
        F.coalesce("next", "first_after").alias("valid_to"),
        F.when(F.col("earlier") + F.col("place") > 1, F.array_compact(F.array(*differs))).alias("changed"),
    )
    return messages.join(versions, "feed_seq").select(
        "feed_seq", "incident_code", "version", F.col("received_at").alias("valid_from"), "valid_to", "changed", *VERSIONED
    )


def incidents_as_of(history: DataFrame, moment) -> DataFrame:
    """The versions that were current at a past wall-clock moment, ready for ``report_from_incidents``."""
    at = F.lit(str(moment)).cast("timestamp_ntz")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def surge_alerts(hourly: DataFrame, minimum: int = 2, factor: float = 3.0, days: int = 28) -> DataFrame:
    """Hours in which a locality has far more incidents than usual at that time of day.

    ``hourly`` has ``window_start``, ``locality`` and ``incident_count``.  What
    is usual is the mean of the same hour over the ``days`` days before; days
    without incidents count as zero.  Spellings of a locality that differ in
    case or outer white space count together.
    """
    counts = hourly.groupBy("window_start", fold_label(F.col("locality")).alias("locality")).agg(
        F.sum("incident_count").alias("incident_count")
    )
    day = F.to_date("window_start")
    counts = counts.withColumns({"day": F.unix_date(day), "hour": F.hour("window_start")})
    # One row per locality, hour of day and day at most.
    recent = Window.partitionBy("locality", "hour").orderBy("day").rangeBetween(-days, -1)
    usual = F.coalesce(F.sum("incident_count").over(recent), F.lit(0)) / F.lit(float(days))
    first = counts.agg(F.min("day")).first()[0] or 0
    return (
        counts.withColumn("expected", usual)
        .where(F.col("day") >= first + days)
        .where((F.col("incident_count") >= minimum) & (F.col("incident_count") > factor * F.col("expected")))
        .select("window_start", "locality", "incident_count", "expected")
    )


ALERT = ("window_start", "locality")


def record_alerts(alerts: DataFrame, log: VersionedTable) -> DataFrame:
    """Bring the stored alerts up to date: each with the time it was raised and, if it no longer holds, withdrawn.

    An alert that still holds keeps its times and takes the latest figures, so
    a reader of the log sees each alert once per time that it is raised.  The log
    changes in one step; a run that stops midway is simply repeated.
    """
    now = F.current_timestamp()
    stored = log.read()
    figures = [F.col(c) for c in ("incident_count", "expected")]
    if stored is None:
        log.replace(alerts.select(*ALERT, *figures, now.alias("raised_at"), F.lit(None).cast("timestamp").alias("withdrawn_at")))
        return log.read()
    standing = stored.where(F.col("withdrawn_at").isNull())
    was = standing.select(*ALERT, F.struct("incident_count", "expected", "raised_at").alias("was"))
    both = alerts.select(*ALERT, F.struct(*figures).alias("is")).join(was, list(ALERT), "full")
    last = F.coalesce("is", F.struct("was.incident_count", "was.expected"))
    found = both.select(
        *ALERT,
        last["incident_count"].alias("incident_count"),
        last["expected"].alias("expected"),
        F.coalesce("was.raised_at", now).alias("raised_at"),
        F.when(F.col("is").isNull(), now).alias("withdrawn_at"),
    )
    log.replace(stored.where(F.col("withdrawn_at").isNotNull()).unionByName(found))
    return log.read()
