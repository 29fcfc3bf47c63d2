"""The incident table, its quarantine and the incremental, restartable ingest."""

from __future__ import annotations

import os
import subprocess
import sys

from pyspark.sql import functions as F

from compare import assert_same
from crashlens import oracles
from crashlens.plans import ingest as I


def test_every_line_is_accepted_or_quarantined(spark, odd):
    src = I.ExportSource.in_folder(spark, odd)
    rows = src.rows.select("file_id", "line_no")
    bad = src.malformed.select("file_id", "line_no")
    data = src.lines.where("line_no > 1").select("file_id", "line_no")
    assert rows.join(bad, ["file_id", "line_no"]).count() == 0
    assert rows.unionByName(bad).exceptAll(data).count() == 0
    assert data.exceptAll(rows.unionByName(bad)).count() == 0


def test_rerun_replaces_the_incident_table(spark, odd):
    src = I.ExportSource.in_folder(spark, odd)
    first = I.ingest(src).count()
    assert I.ingest(src).count() == first


def test_incremental_ingest_resumes_without_duplicates(spark, odd, scratch):
    src = I.ExportSource.in_folder(spark, odd)
    target = os.path.join(scratch, "incremental")
    times = sorted(r["landed_at"] for r in src.files.collect())
    # Nothing landed yet.
    assert I.ingest_new_files(src, times[0] - (times[1] - times[0]), target).count() == 0
    part = I.ingest_new_files(src, times[2], target)
    ids = {r["file_id"] for r in src.files.where(F.col("landed_at") <= times[2]).collect()}
    assert {r["file_id"] for r in part.select("file_id").distinct().collect()} == ids
    # A run stopped after writing data but before recording it in the ledger:
    # its files are redone whole on the next run, never duplicated.
    later = src.files.where(F.col("landed_at") > times[2]).select("file_id")
    lines = src.lines.join(later, "file_id", "left_semi")
    from crashlens.sources import exports as X

    partial = X.accepted_rows(X.parse_lines(lines, X.file_layouts(lines))).limit(5)
    (
        partial.withColumn("part_file", F.col("file_id"))
        .write.mode("append")
        .partitionBy("part_file")
        .parquet(os.path.join(target, "data"))
    )
    assert I.read_ingested(spark, target).count() == part.count()
    full = I.ingest_new_files(src, times[-1], target)
    assert_same(full, odd, oracles.statement("ingest_export_files"))
    again = I.ingest_new_files(src, times[-1], target)
    assert again.count() == full.count()


def test_cutoff_is_a_wall_clock_time(spark, odd, scratch):
    src = I.ExportSource.in_folder(spark, odd)
    times = sorted(r["landed_at"] for r in src.files.collect())
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        part = I.ingest_new_files(src, times[2], os.path.join(scratch, "incremental"))
        got = {r["file_id"] for r in part.select("file_id").distinct().collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    want = {r["file_id"] for r in src.files.collect() if r["landed_at"] <= times[2]}
    assert got == want


def test_files_with_headers_only_come_first(spark, odd, scratch):
    src = I.ExportSource.in_folder(spark, odd)
    times = sorted(r["landed_at"] for r in src.files.collect())
    first = src.files.where(F.col("landed_at") == times[0]).select("file_id")
    rest = src.lines.join(first, "file_id", "left_anti")
    src.lines = src.lines.join(first, "file_id", "left_semi").where("line_no = 1").unionByName(rest)
    target = os.path.join(scratch, "incremental")
    assert I.ingest_new_files(src, times[0], target).count() == 0
    assert I.ingest_new_files(src, times[1], target).count() > 0


APPLICATION = """
import sys
from pyspark.sql import SparkSession
from crashlens import jobs
root, data = sys.argv[1:]
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.checkpoint.dir", root)
spark = spark.config("spark.sql.shuffle.partitions", "2").getOrCreate()
last = spark.read.parquet(data + "/export_files.parquet").selectExpr("max(landed_at)").first()[0]
print("ROWS", jobs.ingest_new_files(spark, data, last).count())
"""


def test_a_later_application_ingests_only_new_files(spark, odd, scratch):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = os.environ | {"PYTHONPATH": root + os.pathsep + os.environ.get("PYTHONPATH", "")}
    found = []
    for _ in range(2):
        run = subprocess.run([sys.executable, "-c", APPLICATION, scratch, odd], env=env, capture_output=True, text=True, check=True)
        found.append(run.stdout.split("ROWS")[1])
    assert found[0] == found[1]
    ledgers = [d for d, _, _ in os.walk(scratch) if os.path.basename(d) == "ledger"]
    assert len(ledgers) == 1
    assert spark.read.parquet(ledgers[0]).count() == spark.read.parquet(f"{odd}/export_files.parquet").count()
