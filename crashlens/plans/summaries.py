"""One small summary per landed file, so that figures and samples over all files need no earlier file again.

A summary holds the file's row counts, sketches of its distinct values, which
can be united, and those of its clean rows that can be part of a training
sample.  Files are summarized once, in any order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.operators.features import clean_incidents, party_slots
from crashlens.operators.relational import join_lookup, unit_uniform
from crashlens.plans.ingest import ExportSource
from crashlens.plans.segmentation import KEYS, SEED, TRAINING_ROWS
from crashlens.sources import exports as X
from crashlens.sources.versions import VersionedTable

# Sketches of 2^13 registers are off by about 1 %.
SKETCH_SIZE = 13

DISTINCT = ("localities", "vehicle_types", "weather_values", "incidents")

# So few new files are picked by their ids while reading, which skips the other files' row groups.
PICKED_FILES = 1000


def summarize_new_files(src: ExportSource, table: VersionedTable) -> None:
    """Add a summary for every landed file that has none; only these files' lines are parsed."""
    done = table.read()
    due = src.files.select("file_id", "landed_at")
    if done is not None:
        due = due.join(done.select("file_id"), "file_id", "left_anti")
    ids = [r.file_id for r in due.select("file_id").limit(PICKED_FILES + 1).collect()]
    if not ids:
        return
    if len(ids) <= PICKED_FILES:
        lines = src.lines.where(F.col("file_id").isin(ids))
    else:
        lines = join_lookup(src.lines, due.select("file_id"), ["file_id"], salt_cols=KEYS, how="left_semi")
    outcomes = src.materialize(X.line_outcomes(X.parse_lines(lines, X.file_layouts(lines, src.roles))), "new-lines")
    table.append(file_summaries(due, outcomes.where(F.col("reason").isNull())))


def file_summaries(files: DataFrame, rows: DataFrame) -> DataFrame:
    """One summary per file from its accepted rows, which carry their incident's code."""

    def sketch(column: str, name: str) -> Column:
        return F.hll_sketch_agg(column, SKETCH_SIZE).alias(name)

    counts = rows.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("data_rows"),
        sketch("locality", "localities"),
        sketch("weather", "weather_values"),
        sketch("incident_code", "incidents"),
    )
    types = party_slots(rows).groupBy("file_id").agg(sketch("vehicle_type", "vehicle_types"))
    clean = clean_incidents(rows).withColumn("u", unit_uniform(SEED, KEYS))
    clean_counts = clean.groupBy("file_id").agg(F.count(F.lit(1)).alias("clean_rows"))
    first = F.row_number().over(Window.partitionBy("file_id").orderBy("u", *KEYS))
    candidates = clean.withColumn("n", first).where(F.col("n") <= TRAINING_ROWS).drop("n")
    sample = candidates.groupBy("file_id").agg(F.collect_list(F.struct(*candidates.columns)).alias("sample"))
    found = files
    for part in (counts, types, clean_counts, sample):
        found = found.join(part, "file_id", "left")
    return found


def monthly_figures(table: VersionedTable) -> DataFrame:
    """For each month in which files landed: row counts and distinct values of all files landed by its end."""
    month = F.trunc(F.to_date("landed_at"), "month")
    months = table.read().groupBy(month.alias("since")).agg(
        F.count(F.lit(1)).alias("files"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("data_rows", "clean_rows")],
        *[F.hll_union_agg(c).alias(c) for c in DISTINCT],
    )
    # One row per calendar month from here on; each counts for itself and all later ones.
    later = months.select(F.col("since").alias("month"))
    return (
        months.join(F.broadcast(later), F.col("since") <= F.col("month"))
        .groupBy("month")
        .agg(
            *[F.sum(c).cast("bigint").alias(c) for c in ("files", "data_rows", "clean_rows")],
            *[F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(c)), F.lit(0).cast("bigint")).alias(c) for c in DISTINCT],
        )
    )


def sample_from_summaries(table: VersionedTable, n: int = TRAINING_ROWS) -> DataFrame:
    """The training sample over all summarized files: the rows with the smallest hashes, at most TRAINING_ROWS."""
    rows = table.read().select(F.explode("sample").alias("row")).select("row.*")
    return rows.orderBy("u", *KEYS).limit(min(n, TRAINING_ROWS)).drop("u")
