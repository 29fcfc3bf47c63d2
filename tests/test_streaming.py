"""The feed job over a feed split into many files: batches, corrections,
redeliveries arriving in any order, and restarts from the checkpoint."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from compare import assert_same
from crashlens import oracles
from crashlens.plans.reports import locality_report, vehicle_report
from crashlens.sources.versions import VersionedTable
from crashlens.streaming.feed import (
    FeedJob,
    clean_feed_incidents,
    current_versions,
    incident_history,
    incidents_as_of,
    job_folder,
    read_feed,
    record_alerts,
)


def split_feed(src: str, folder: str, parts: int, reverse: bool = False) -> list[str]:
    """Copy the feed into ``parts`` files, optionally in reverse arrival order."""
    table = pq.read_table(src)
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    chunks = [table.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)]
    if reverse:
        chunks = chunks[::-1]
    paths = []
    for i, chunk in enumerate(chunks):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


@pytest.fixture()
def feed_parts(odd, scratch):
    landing = os.path.join(scratch, "landing")
    staged = os.path.join(scratch, "staged")
    os.makedirs(landing)
    os.makedirs(staged)
    paths = split_feed(os.path.join(odd, "incident_feed.parquet"), staged, 6, reverse=True)
    return landing, paths


def land(paths, landing):
    for p in paths:
        os.link(p, os.path.join(landing, os.path.basename(p)))


def check(job: FeedJob, odd: str):
    assert_same(job.current(), odd, oracles.statement("feed_incident_upsert"))
    assert_same(job.report("locality"), odd, oracles.statement("stream_locality_report"))
    assert_same(job.report("weather"), odd, oracles.statement("stream_weather_report"))
    assert_same(
        job.report("vehicle").select("vehicle_type", "unit_count"), odd, oracles.statement("stream_vehicle_report")
    )
    assert_same(job.report("hourly"), odd, oracles.statement("stream_hourly_counts"))
    assert_same(clean_feed_incidents(job.current()), odd, oracles.statement("stream_clean_incidents"))


def test_feed_job_in_batches_and_restarts(spark, odd, scratch, feed_parts):
    landing, paths = feed_parts
    target = os.path.join(scratch, "feed")
    land(paths[:2], landing)
    FeedJob(spark, landing, target, max_files_per_trigger=1).run()
    # A restarted job picks up only the files landed since, one per batch.
    land(paths[2:], landing)
    job = FeedJob(spark, landing, target, max_files_per_trigger=1)
    job.run()
    batches = {r["batch_id"] for r in spark.read.parquet(job.changes_path).select("batch_id").distinct().collect()}
    assert len(batches) == len(paths)
    check(job, odd)
    # Running again with nothing new changes nothing.
    job.run()
    check(job, odd)


def test_batches_are_not_held_in_memory(spark, scratch, feed_parts, monkeypatch):
    landing, paths = feed_parts
    land(paths[:2], landing)
    held = []
    frame = type(spark.range(1))
    monkeypatch.setattr(frame, "persist", lambda self, *_: held.append(self) or self)
    FeedJob(spark, landing, os.path.join(scratch, "feed"), max_files_per_trigger=1).run()
    assert held == []


def test_current_incidents_of_one_batch_are_read_as_they_are(spark, scratch, feed_parts):
    landing, paths = feed_parts
    land(paths[:1], landing)
    job = FeedJob(spark, landing, os.path.join(scratch, "feed"))
    job.run()
    assert "Exchange" not in job.current()._jdf.queryExecution().executedPlan().toString()
    land(paths[1:2], landing)
    job.run()
    found = job.current()
    assert found.count() == found.select("incident_code").distinct().count()


def test_replayed_batch_is_not_counted_twice(spark, odd, scratch, feed_parts):
    landing, paths = feed_parts
    land(paths, landing)
    target = os.path.join(scratch, "feed")
    job = FeedJob(spark, landing, target, max_files_per_trigger=2)
    job.run()
    # Forget the last commit, as if the job died after writing its outputs:
    # the restart replays that batch over the same partitions.
    commits = os.path.join(target, "checkpoint", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    FeedJob(spark, landing, target, max_files_per_trigger=2).run()
    check(job, odd)


def test_compaction_keeps_results_and_takes_later_batches(spark, odd, scratch, feed_parts):
    landing, paths = feed_parts
    land(paths[:3], landing)
    target = os.path.join(scratch, "feed")
    job = FeedJob(spark, landing, target, max_files_per_trigger=1)
    job.run()
    before = sorted(job.entries().collect(), key=repr)
    job.compact()
    assert sorted(job.entries().collect(), key=repr) == before
    job.compact()
    assert len(os.listdir(os.path.join(target, "snapshots"))) == 1
    # A snapshot that was never finished is not used.
    os.makedirs(os.path.join(target, "snapshots", "99-unfinished", "incidents"))
    land(paths[3:], landing)
    FeedJob(spark, landing, target, max_files_per_trigger=1).run()
    check(job, odd)
    job.compact()
    check(job, odd)


def test_feed_folder_changes_only_when_a_file_is_rewritten(spark, scratch, feed_parts):
    landing, paths = feed_parts
    root = os.path.join(scratch, "root")
    land(paths[:2], landing)
    first = job_folder(spark, landing, root)
    land(paths[2:4], landing)
    assert job_folder(spark, landing, root) == first
    os.utime(os.path.join(landing, os.path.basename(paths[0])), (1, 1))
    second = job_folder(spark, landing, root)
    assert second != first
    assert job_folder(spark, landing, root) == second


def test_history_gives_the_incidents_of_a_past_moment(spark, odd):
    feed = read_feed(spark, os.path.join(odd, "incident_feed.parquet"))
    moment = feed.selectExpr("percentile_approx(received_at, 0.5)").first()[0]
    past = incidents_as_of(incident_history(feed), moment).select("incident_code", "feed_seq")
    then = current_versions(feed.where(feed.received_at <= moment)).select("incident_code", "feed_seq")
    assert sorted(past.collect(), key=repr) == sorted(then.collect(), key=repr)


def test_totals_beyond_64_bits_stop_neither_feed_nor_reports(spark, scratch):
    """Made-up messages with absurd quantities; the feed goes on, and a correction puts the totals right."""
    landing, target = os.path.join(scratch, "huge"), os.path.join(scratch, "huge-feed")
    at = "timestamp_ntz'2025-03-01 10:00:00'"
    message = "SELECT {seq}L feed_seq, '{code}' incident_code, {at} occurred_at, {at} received_at, 'Centro' locality, "
    message += "'Choque' incident_type, transform(array({q}), q -> struct('Bus' AS party_type, q AS quantity)) parties, 'Seco' weather, '' remarks"
    batches = [[(1, "a", "'9e18', '9e18'"), (2, "b", "'9e18'")], [(3, "c", "'2'")], [(4, "a", "'1'"), (5, "b", "'1'")]]
    job = FeedJob(spark, landing, target)
    totals = []
    for batch in batches:
        for seq, code, q in batch:
            spark.sql(message.format(seq=seq, code=code, at=at, q=q)).write.mode("append").parquet(landing)
        job.run()
        totals.append((job.report("locality").first().total_involved, job.report("vehicle").first().unit_count))
        if len(totals) == 2:
            job.compact()
    assert totals[:2] == [(2**63 - 1, 2**63 - 1)] * 2
    assert totals[2][1] == 4


def test_report_totals_beyond_64_bits(spark):
    rows = spark.createDataFrame(
        [(1, i, "Centro", ["Bus"], ["9e18"]) for i in range(3)],
        "file_id bigint, line_no bigint, locality string, party_types array<string>, quantities array<string>",
    )
    assert locality_report(rows).first().total_involved == 2**63 - 1
    assert vehicle_report(rows).first().unit_count == 2**63 - 1


def test_alerts_are_raised_once_and_withdrawn(spark, scratch):
    log = VersionedTable(spark, f"{scratch}/alerts")
    schema = "window_start timestamp_ntz, locality string, incident_count bigint, expected double"
    nine, ten = dt.datetime(2024, 5, 6, 9), dt.datetime(2024, 5, 6, 10)

    def record(*rows):
        found = record_alerts(spark.createDataFrame(rows, schema), log).collect()
        return {(r.window_start.hour, r.incident_count, r.raised_at, r.withdrawn_at is None) for r in found}

    ((_, _, raised, _),) = first = record((nine, "norte", 3, 0.5))
    assert first == {(9, 3, raised, True)}
    both = record((nine, "norte", 4, 0.5), (ten, "norte", 2, 0.0))
    assert {a[:2] + a[3:] for a in both} == {(9, 4, True), (10, 2, True)} and (9, 4, raised, True) in both
    # The first is withdrawn, and later raised again as a new alert.
    assert (9, 4, raised, False) in record((ten, "norte", 2, 0.0))
    again = record((nine, "norte", 5, 0.5), (ten, "norte", 2, 0.0))
    assert len(again) == 3 and (9, 4, raised, False) in again and record((nine, "norte", 5, 0.5), (ten, "norte", 2, 0.0)) == again
