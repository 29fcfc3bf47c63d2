"""Runnable jobs: each takes a SparkSession and the folder holding the input
tables (``export_files``, ``export_lines``, ``incident_feed``,
``dashboard_requests`` as Parquet) and returns the job's result DataFrame.

Jobs whose purpose includes leaving a table behind (the incident table, the
clean table, the published reports) write it below the session's checkpoint
folder; see ``crashlens.session``.
"""

from __future__ import annotations

import logging
import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.parse import DEFAULT_K
from crashlens.operators.features import hourly_profile as _hourly_profile
from crashlens.operators.features import party_slots as _party_slots
from crashlens.plans import ingest as I
from crashlens.plans import prevention
from crashlens.plans import reports as R
from crashlens.plans import requests as Q
from crashlens.plans.monthly_loads import figures_by_version, load_months
from crashlens.plans.segmentation import Segmentation
from crashlens.plans.segmentation import relative_inertia as _relative_inertia
from crashlens.plans.segmentation import suggest_k as _suggest_k
from crashlens.session import run_dir, table_dir
from crashlens.sources.exports import INGEST_COLUMNS
from crashlens.sources.versions import VersionedTable

log = logging.getLogger("crashlens")

# Tables published at the same time by one job.
PUBLISH_THREADS = 4


def _source(spark: SparkSession, data_dir: str) -> I.ExportSource:
    return I.ExportSource.in_folder(spark, data_dir)


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident rows of the landed files, parsed once per version of the input."""
    return I.stored_rows(_source(spark, data_dir))


def _stored_rows(src: I.ExportSource) -> DataFrame:
    return I.stored_rows(src)


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.build_clean_table(_source(spark, data_dir))


def _segmentation(spark: SparkSession, data_dir: str) -> Segmentation:
    """The segmentation of this version of the input; fitted models are kept beside it."""
    src = _source(spark, data_dir)
    return Segmentation(I.build_clean_table(src), store=src.table(f"models-{src.fingerprint}"))


# -- ingest and its checks ---------------------------------------------------


def ingest_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every landed export file into the incident table (and quarantine)."""
    return I.ingest(_source(spark, data_dir))


#: Roles of header names that some city systems use.
LANDED_ROLES = {
    "dia": "date", "momento": "time", "zona": "locality", "actor": "party_type", "unidades": "quantity", "cielo": "weather"
}


def ingest_landed_folder(
    spark: SparkSession, data_dir: str, roles: dict[str, str] | None = None, id_pattern: str | None = None
) -> DataFrame:
    """Load a folder of raw delimited files into the incident table, and publish its three reports.

    ``roles`` maps header names to roles, by default LANDED_ROLES.  ``id_pattern``
    finds a file's number in its path; without it, files are numbered by a hash.
    """
    src = I.ExportSource.from_landed_records(spark, data_dir, LANDED_ROLES if roles is None else roles, id_pattern)
    rows = I.ingest(src)
    for name, report in (("locality", R.locality_report), ("vehicle", R.vehicle_report), ("weather", R.weather_report)):
        I.write_table(report(rows), src.table(f"reports/{name}_report"))
    return rows


def ingest_new_files(spark: SparkSession, data_dir: str, cutoff=None) -> DataFrame:
    """Incrementally ingest files landed up to ``cutoff`` (default: all landed files).

    Without a cut-off the job runs twice, first up to the median landing time
    and then up to the last, the way a scheduled ingest catches up.
    """
    src = _source(spark, data_dir)
    target = src.table("incremental_incidents")
    if cutoff is not None:
        return I.ingest_new_files(src, cutoff, target)
    bounds = src.files.agg(
        F.percentile_approx("landed_at", 0.5).alias("mid"), F.max("landed_at").alias("last")
    ).first()
    I.ingest_new_files(src, bounds["mid"], target)
    return I.ingest_new_files(src, bounds["last"], target)


def incident_table_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the incident table in one version per month of landing, and compare their figures by locality."""
    src = _source(spark, data_dir)
    table = VersionedTable(spark, src.table("monthly_incidents"))
    load_months(_stored_rows(src), src.files, table)
    return figures_by_version(table)


def summarize_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the files that landed since the last run; the figures of all files, month by month.

    The training sample is put together from the summaries and written as a table.
    """
    from crashlens.plans import summaries

    src = _source(spark, data_dir)
    table = VersionedTable(spark, src.table("file_summaries"))
    summaries.summarize_new_files(src, table)
    I.write_table(summaries.sample_from_summaries(table), src.table("summary_sample"))
    return summaries.monthly_figures(table)


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role of every header column of every landed file."""
    from crashlens.sources.exports import column_roles as roles

    return roles(_source(spark, data_dir).layouts)


def file_role_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layout check per landed file: separator, width, roles present, usability."""
    src = _source(spark, data_dir)
    return I.file_role_coverage(src.files, src.layouts)


def malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The skipped export lines with the reason, as quarantined by the ingest."""
    return I.quarantine(_source(spark, data_dir))


def export_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: header width and accepted, clean and skipped row counts."""
    src = _source(spark, data_dir)
    rows = _stored_rows(src)
    clean = I.build_clean_table(src)
    return I.export_profile(src.files, src.layouts, rows, clean, I.stored_malformed(src))


def parse_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw quantity field with its decimal value and whole count."""
    return I.parse_quantities(_rows(spark, data_dir))


def parse_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour of day of every incident's raw time, null unless a valid clock time."""
    return I.parse_hours(_rows(spark, data_dir))


def party_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per filled party slot with its cleaned type and weight."""
    return _party_slots(_rows(spark, data_dir))


def clean_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the clean incident table."""
    return I.publish_clean_table(_source(spark, data_dir))


def clean_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten clean rows by (file_id, line_no), with the display columns."""
    clean = _clean(spark, data_dir)
    return clean.orderBy("file_id", "line_no").limit(10).select(
        "file_id", "line_no", "incident_date", "incident_time", "locality", "total_involved"
    )


# -- reports ---------------------------------------------------------------


def locality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents and involved parties per locality, most incidents first."""
    return R.locality_report(_rows(spark, data_dir))


def vehicle_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Involved-party quantities per vehicle type, largest first."""
    return R.vehicle_report(_rows(spark, data_dir))


def weather_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per weather condition, most first."""
    return R.weather_report(_rows(spark, data_dir))


def _three_reports(spark: SparkSession, data_dir: str):
    """The three reports from one parse of the exports, stored for this run."""
    rows = _stored_rows(_source(spark, data_dir))
    return R.locality_report(rows), R.vehicle_report(rows), R.weather_report(rows)


def incident_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Produce and publish the three reports from one ingest, as one ranked table.

    Each report is also written as its own table; the elapsed time is logged.
    """
    t0 = time.time()
    src = _source(spark, data_dir)
    loc, veh, wea = _three_reports(spark, data_dir)
    published = {}
    for name, df in (("locality_report", loc), ("vehicle_report", veh), ("weather_report", wea)):
        published[name] = I.write_table(df, src.table(f"reports/{name}"))
    combined = R.combined_reports(
        published["locality_report"], published["vehicle_report"], published["weather_report"]
    )
    log.info("incident reports published in %.2f s", time.time() - t0)
    return combined


def top_report_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten entries of each report."""
    return R.top_entries(R.combined_reports(*_three_reports(spark, data_dir)))


def report_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct localities, vehicle types and weather values in the reports."""
    return R.report_cardinalities(*_three_reports(spark, data_dir))


def approx_report_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based estimates of the report cardinalities."""
    return R.approx_report_cardinalities(_rows(spark, data_dir))


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report labels that differ only in white space or case."""
    return R.label_variants(*_three_reports(spark, data_dir))


def weather_by_locality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per locality and weather condition."""
    return R.weather_by_locality(_rows(spark, data_dir))


def vehicle_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Involved-party quantities per vehicle type and hour of day."""
    return R.vehicle_by_hour(_rows(spark, data_dir))


def locality_hour_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean incidents and involved parties per locality and hour."""
    return R.locality_hour_matrix(_clean(spark, data_dir))


def peak_hour_by_locality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest hour of each locality."""
    return R.peak_hour_by_locality(R.locality_hour_matrix(_clean(spark, data_dir)))


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean incidents per hour of day, all 24 hours."""
    return _hourly_profile(spark, _clean(spark, data_dir))


# -- features and segmentation -----------------------------------------------


def feature_scaling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, population deviation and scale of each clustering feature."""
    return _segmentation(spark, data_dir).scaling_table()


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """z-scores of hour and total involved for every clean incident."""
    return _segmentation(spark, data_dir).standardized()


def feature_point_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct feature points with their multiplicities."""
    return _segmentation(spark, data_dir).point_counts()


def feature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """True minimum and maximum of each clustering feature."""
    return _segmentation(spark, data_dir).feature_ranges()


def training_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact-size repeatable sample of 10,000 clean incidents."""
    return _segmentation(spark, data_dir).training_sample()


def fit_kmeans(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Centres (z units) and sizes of the best of ten k-means restarts."""
    seg = _segmentation(spark, data_dir)
    return seg.fit_table(seg.fit(k))


def assign_clusters(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Every clean incident with its nearest fitted centre and label."""
    seg = _segmentation(spark, data_dir)
    return seg.assigned(seg.fit(k))


def elbow_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-cluster sum of squares for k = 1..10."""
    return _segmentation(spark, data_dir).elbow_table()


def relative_inertia(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Elbow inertias as a percentage of the one-cluster inertia."""
    return _relative_inertia(_segmentation(spark, data_dir).elbow_table(), k)


def suggest_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The knee of the elbow curve."""
    return _suggest_k(_segmentation(spark, data_dir).elbow_table())


def cluster_centroids(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Fitted centres in original units, with sizes."""
    seg = _segmentation(spark, data_dir)
    return seg.centroids(seg.fit(k))


def cluster_sizes(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Incidents per fitted cluster, with its label."""
    seg = _segmentation(spark, data_dir)
    return seg.cluster_sizes(seg.fit(k))


def model_summary(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Settings, inertia, iterations and size of the fitted model."""
    seg = _segmentation(spark, data_dir)
    return seg.model_summary(seg.fit(k))


def convergence_trace(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Measured inertia and centre movement of the winning restart, per iteration."""
    seg = _segmentation(spark, data_dir)
    return seg.convergence_trace(seg.fit(k))


def fixed_start_lloyd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lloyd's algorithm from four fixed centres: a fully determined model."""
    return _segmentation(spark, data_dir).fixed_start_lloyd()


def fixed_start_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every iteration of the fixed-start Lloyd run."""
    return _segmentation(spark, data_dir).fixed_start_trace()


def risk_tiers(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Fitted clusters named as risk tiers, by centroid."""
    seg = _segmentation(spark, data_dir)
    return seg.risk_tiers(seg.fit(k))


def silhouette_score(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Silhouette of the fitted segmentation."""
    seg = _segmentation(spark, data_dir)
    return seg.silhouette(seg.fit(k))


def labelled_sample(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Fifty sampled clustered incidents with their labels."""
    seg = _segmentation(spark, data_dir)
    return seg.labelled_sample(seg.fit(k))


def cluster_points(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Five hundred sampled incidents with jittered features, for the scatter chart."""
    seg = _segmentation(spark, data_dir)
    return seg.cluster_points(seg.fit(k))


def centroid_overlay(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Sampled points and centres in original units, for the centroid chart."""
    seg = _segmentation(spark, data_dir)
    return seg.centroid_overlay(seg.fit(k))


def locality_risk_mix(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Share of each locality's clean incidents in every risk tier."""
    seg = _segmentation(spark, data_dir)
    return seg.locality_risk_mix(seg.fit(k))


# -- dashboard requests --------------------------------------------------------


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.read_requests(spark, f"{data_dir}/dashboard_requests.parquet")


def resolve_request_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of clusters each dashboard request resolves to."""
    return Q.resolve_request_k(_requests(spark, data_dir))


def request_k_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per resolved number of clusters."""
    return Q.request_k_distribution(_requests(spark, data_dir))


# -- the incident feed -----------------------------------------------------------


def _feed_path(data_dir: str) -> str:
    return f"{data_dir}/incident_feed.parquet"


def _feed_job(spark: SparkSession, data_dir: str) -> "FeedJob":
    """The feed job, run up to every message available.

    Each feed has one target: a later run, also in another application, goes
    on from its checkpoint and processes only what has landed since.
    """
    from crashlens.streaming.feed import FeedJob, job_folder

    feed = _feed_path(data_dir)
    job = FeedJob(spark, feed, job_folder(spark, feed, table_dir(spark, "feed", data_dir)))
    job.run()
    return job


def feed_incident_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of every incident, maintained by the streaming feed job."""
    return _feed_job(spark, data_dir).current()


def feed_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row validation of the feed's deliveries and timing."""
    from crashlens.streaming.feed import message_audit, read_feed

    return message_audit(read_feed(spark, _feed_path(data_dir)))


def arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 95th-percentile message delay per locality."""
    from crashlens.streaming.feed import arrival_delay_quantiles as quantiles
    from crashlens.streaming.feed import read_feed

    return quantiles(read_feed(spark, _feed_path(data_dir)))


def monthly_locality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current feed incidents per month and locality, with the month's share."""
    from crashlens.streaming.feed import monthly_locality_trend as trend

    return trend(_feed_job(spark, data_dir).current())


def stream_clean_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the clean current feed incidents with hour and decimal total of parties."""
    from crashlens.streaming.feed import clean_feed_incidents

    clean = clean_feed_incidents(_feed_job(spark, data_dir).current())
    return I.write_table(clean, table_dir(spark, "clean_feed_incidents", data_dir))


def stream_locality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live locality report over the feed's current incidents."""
    return _feed_job(spark, data_dir).report("locality")


def stream_vehicle_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live vehicle-type report over the feed's current incidents."""
    return _feed_job(spark, data_dir).report("vehicle").select("vehicle_type", "unit_count")


def stream_weather_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live weather report over the feed's current incidents."""
    return _feed_job(spark, data_dir).report("weather")


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per locality in hourly event-time windows, late messages included."""
    return _feed_job(spark, data_dir).report("hourly")


def stream_cluster_assignment(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Feed incidents scored against the segmentation fitted on the export data."""
    from crashlens.streaming.feed import clean_feed_incidents

    seg = _segmentation(spark, data_dir)
    return seg.scorer(seg.fit(k))(clean_feed_incidents(_feed_job(spark, data_dir).current()))


def compact_feed_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold the feed job's batches into one snapshot and return its entries."""
    job = _feed_job(spark, data_dir)
    job.compact()
    return job.entries()


def incident_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every version of each feed incident with its period of validity."""
    from crashlens.streaming.feed import incident_history as history
    from crashlens.streaming.feed import read_feed

    return I.write_table(history(read_feed(spark, _feed_path(data_dir))), table_dir(spark, "incident_history", data_dir))


def surge_alerts(spark: SparkSession, data_dir: str, minimum: int = 2, factor: float = 3.0) -> DataFrame:
    """Hours with far more incidents in a locality than it usually has at that time of day.

    Each run takes in the messages that have arrived and updates a log of
    alerts, which tells when each was raised and withdrawn.  Returns those in force.
    """
    from crashlens.streaming.feed import record_alerts
    from crashlens.streaming.feed import surge_alerts as alerts

    found = alerts(_feed_job(spark, data_dir).report("hourly"), minimum, factor)
    log = VersionedTable(spark, table_dir(spark, f"surge_alerts-{minimum}-{factor}", data_dir))
    in_force = record_alerts(found, log).where(F.col("withdrawn_at").isNull())
    return in_force.select("window_start", "locality", "incident_count", "expected")


def risk_window_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast incidents per locality, day and hour; returns the last 28 days beside what happened.

    The forecast for the 28 days after the data ends is written as a table.
    """
    from crashlens.plans import forecast

    counts = forecast.hourly_counts(_feed_job(spark, data_dir).current())
    counts.write.parquet(kept := run_dir(spark, "hourly-counts"))
    counts = spark.read.parquet(kept)
    I.write_table(forecast.next_forecast(counts), table_dir(spark, "risk_forecast", data_dir))
    return forecast.proven_forecast(counts)


def incident_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the register of all incidents in exports and feed, each once.

    Export rows without an incident code are set aside in a table of their own.
    """
    from crashlens.plans import register

    src = _source(spark, data_dir)
    rows = src.outcomes.where(F.col("reason").isNull())
    nameless = rows.where(F.col("incident_code").isNull()).select(*INGEST_COLUMNS)
    I.write_table(nameless, src.table("incidents_without_code"))
    found = register.incident_register(register.export_records(rows, src.files), register.feed_records(_feed_job(spark, data_dir).current()))
    return I.write_table(found, src.table("incident_register"))


def segmentation_drift(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """How far each month's feed incidents have moved away from the data behind the segmentation."""
    from crashlens.plans.drift import segmentation_drift as drift
    from crashlens.streaming.feed import clean_feed_incidents

    return drift(_segmentation(spark, data_dir), clean_feed_incidents(_feed_job(spark, data_dir).current()), k)


def online_segmentation(spark: SparkSession, data_dir: str, fade: float = 0.9) -> DataFrame:
    """The centres of the segmentation after every week of the feed, with older incidents fading."""
    from crashlens.streaming.feed import job_folder
    from crashlens.streaming.online import OnlineSegmentation

    base = _segmentation(spark, data_dir)
    if not base.distinct_points:
        return OnlineSegmentation(spark, _feed_path(data_dir), run_dir(spark, "online"), base).weeks()
    root = table_dir(spark, f"online-{_source(spark, data_dir).fingerprint}-{fade}", data_dir)
    job = OnlineSegmentation(spark, _feed_path(data_dir), job_folder(spark, _feed_path(data_dir), root), base, fade)
    job.run()
    return job.weeks()


# -- help and prevention -----------------------------------------------------------


def emergency_unit_demand(spark: SparkSession, data_dir: str, service_minutes: int = 60, coverage: int = 95) -> DataFrame:
    """Emergency units that each locality needs at each hour of the day."""
    return prevention.emergency_unit_demand(_feed_job(spark, data_dir).current(), service_minutes, coverage)


def party_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which kinds of road users meet in which kinds of incident, and how much more often than chance."""
    return prevention.party_conflicts(_feed_job(spark, data_dir).current())


def suspected_double_reports(spark: SparkSession, data_dir: str, minutes: int = 10) -> DataFrame:
    """Write and return incidents that were probably reported several times.

    The current incidents with one report of each such group are written as a table.
    """
    current = _feed_job(spark, data_dir).current()
    doubles = I.write_table(prevention.suspected_double_reports(current, minutes), table_dir(spark, "double_reports", data_dir))
    I.write_table(prevention.without_double_reports(current, doubles), table_dir(spark, "single_reports", data_dir))
    return doubles


def dangerous_road_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stretch of every road with the most incidents; rows with an unreadable address are set aside in a table."""
    src = _source(spark, data_dir)
    rows = prevention.located(src.outcomes.where(F.col("reason").isNull()))
    I.write_table(rows.where(F.col("road").isNull()).select(*INGEST_COLUMNS, "address"), src.table("unreadable_addresses"))
    return prevention.dangerous_road_stretches(rows)


# -- dashboard, publishing and serving -------------------------------------------

EXPORT_TABLES = (
    "clean_preview",
    "labelled_sample",
    "elbow_curve",
    "cluster_sizes",
    "cluster_centroids",
    "model_summary",
    "convergence_trace",
    "locality_report",
    "vehicle_report",
    "weather_report",
)


def _dashboard_tables(spark: SparkSession, data_dir: str, k: int) -> dict[str, DataFrame]:
    src = _source(spark, data_dir)
    rows = _stored_rows(src)
    seg = Segmentation(I.build_clean_table(src), store=src.table(f"models-{src.fingerprint}"))
    reports = {
        "locality_report": R.locality_report(rows),
        "vehicle_report": R.vehicle_report(rows),
        "weather_report": R.weather_report(rows),
    }
    return seg.dashboard(k, reports)


def publish(tables: dict[str, DataFrame], folder: str, fmt: str = "parquet") -> DataFrame:
    """Write each table to ``folder/<name>`` in ``fmt``, replacing the previous run's output.

    Returns one row per written table with the number of rows written, read
    back from the written files.
    """
    if fmt not in ("json", "csv", "parquet"):
        raise ValueError(f"unsupported format {fmt!r}; use json, csv or parquet")
    spark = next(iter(tables.values())).sparkSession

    def write(name: str, df: DataFrame) -> tuple[str, str, int]:
        path = f"{folder}/{name}"
        writer = df.write.mode("overwrite").format(fmt)
        if fmt == "csv":
            writer = writer.option("header", True)
        writer.save(path)
        reader = spark.read.format(fmt)
        if fmt == "csv":
            reader = reader.option("header", True)
        return name, fmt, reader.load(path).count()

    # The tables are small and independent: their jobs run side by side.
    with ThreadPoolExecutor(max_workers=PUBLISH_THREADS) as pool:
        written = list(pool.map(lambda item: write(*item), tables.items()))
    return spark.createDataFrame(written, "name string, format string, rows bigint")


def export_results(
    spark: SparkSession, data_dir: str, fmt: str = "parquet", folder: str | None = None, k: int = DEFAULT_K
) -> DataFrame:
    """Publish the dashboard's tables to one output folder in json, csv or parquet."""
    tables = _dashboard_tables(spark, data_dir, k)
    out = folder or _source(spark, data_dir).table("published")
    return publish({n: tables[n] for n in EXPORT_TABLES}, out, fmt)


def segmentation_dashboard(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Build every dashboard table for ``k`` and write them to one folder.

    Returns one row per table: its name, row count and folder.
    """
    tables = _dashboard_tables(spark, data_dir, k)
    folder = run_dir(spark, f"dashboard-k{k}")
    done = publish(tables, folder)
    return done.select("name", "rows", F.concat(F.lit(folder + "/"), F.col("name")).alias("location"))


def dashboard_per_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve every dashboard request: one published dashboard per distinct resolved k.

    All needed fits and the elbow curve run in one batched k-means loop.  The
    tables that do not depend on k are published once.  Each request is linked
    to the folders of its dashboard; there are at most ten, a bounded broadcast.
    """
    resolved = Q.resolve_request_k(_requests(spark, data_dir))
    ks = sorted(r["k"] for r in resolved.select("k").distinct().collect())
    seg = _segmentation(spark, data_dir)
    suggested = _suggest_k(spark.createDataFrame(seg.elbow(also_fit=ks), "k int, inertia double")).first()
    folder = run_dir(spark, "dashboards")
    reports = dict(zip(("locality_report", "vehicle_report", "weather_report"), _three_reports(spark, data_dir)))
    common = {"clean_preview", "elbow_curve", "suggest_k", *reports}
    served = []
    for k in ks:
        tables = seg.dashboard(k, reports)
        if not served:
            publish({n: t for n, t in tables.items() if n in common}, f"{folder}/common")
        publish({n: t for n, t in tables.items() if n not in common}, f"{folder}/k{k}")
        fit = seg.fit(k)
        served.append((k, float(fit.inertia), int(fit.iterations), len(fit.centres), f"{folder}/k{k}", f"{folder}/common"))
    seg.release()
    models = spark.createDataFrame(
        served, "k int, inertia double, iterations int, clusters int, location string, common_location string"
    )
    return (
        resolved.join(F.broadcast(models), "k", "left")
        .withColumn("suggested_k", F.lit(suggested["suggested_k"]).cast("int"))
        .select(
            "request_id", "k_param", "k", "defaulted", "clusters", "inertia", "iterations", "suggested_k",
            "location", "common_location",
        )
    )


def sampled_segmentation(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Fit on an exact 10,000-row sample of clean incidents and apply the model to all rows.

    Returns per cluster its centroid in original units, the sample rows in it
    and the clean rows assigned to it.
    """
    full = _segmentation(spark, data_dir)
    sample = I.write_table(full.training_sample(), _source(spark, data_dir).table("training_sample"))
    seg = Segmentation(sample)
    fit = seg.fit(k)
    cents = seg.centroids(fit).select(
        "cluster_id", "hour", "total_involved", F.col("size").alias("training_rows")
    )
    # Standardize every clean row with the sample's statistics and assign it.
    everyone = Segmentation(full.clean)
    everyone.__dict__["scaling"] = seg.scaling
    counts = everyone.assigned(fit).groupBy("cluster_id").agg(F.count(F.lit(1)).alias("incident_count"))
    return cents.join(F.broadcast(counts), "cluster_id", "left").select(
        "cluster_id",
        "hour",
        "total_involved",
        "training_rows",
        F.coalesce("incident_count", F.lit(0).cast("bigint")).alias("incident_count"),
    ).orderBy("cluster_id")
