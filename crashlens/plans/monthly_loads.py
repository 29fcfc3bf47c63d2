"""The incident table in monthly versions: one load for each month in which files landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.parse import sum_counts, sum_whole, within_long
from crashlens.operators.relational import join_lookup
from crashlens.sources.versions import VersionedTable


def load_months(rows: DataFrame, files: DataFrame, table: VersionedTable) -> None:
    """Publish a version for every month that has none yet, in order, each adding the month's files.

    A version is named for its month and its files.  Where files have turned up
    for a month that is published already, that month and all later ones are
    loaded again.
    """
    month = F.trunc(F.to_date("landed_at"), "month")
    files = files.select("file_id", month.alias("month"), F.xxhash64("file_id", "landed_at").alias("hash"))
    months = files.where(F.col("month").isNotNull()).groupBy("month").agg(F.hex(F.bit_xor("hash")).alias("files")).orderBy("month").collect()
    names = [f"{m.month} {m.files}" for m in months]
    published = [v.name for v in table.versions()]
    kept = next((i for i, (a, b) in enumerate(zip(names, published)) if a != b), min(len(names), len(published)))
    if kept < len(published):
        table.restore(kept)
    for name, load in list(zip(names, months))[kept:]:
        landed = files.where(F.col("month") == F.lit(load.month)).select("file_id")
        table.append(join_lookup(rows, landed, ["file_id"], salt_cols=["file_id", "line_no"], how="left_semi"), name)


def figures_by_version(table: VersionedTable) -> DataFrame:
    """Incidents and involved parties per locality in every version, and how many incidents the version added.

    Each load is read once: its counts are added up over the versions that hold it.
    """
    versions = table.versions()
    spark = table.spark
    numbered = spark.createDataFrame(
        [(v.number, v.name.split()[0], v.folders[-1].split("/")[-1]) for v in versions], "version int, month string, folder string"
    ).withColumn("load_month", F.to_date("month"))
    rows = table.read()
    if rows is None:
        rows = spark.createDataFrame([], "locality string, quantities array<string>").withColumn("folder", F.lit(""))
    else:
        rows = rows.withColumn("folder", F.regexp_extract("_metadata.file_path", r"/data/([0-9a-f]+)/", 1))
    # One row per load and locality from here on.
    counts = (
        rows.where(F.col("locality").isNotNull())
        .select("folder", "locality", sum_counts(F.col("quantities")).alias("row_total"))
        .groupBy("folder", "locality")
        .agg(F.count(F.lit(1)).alias("added"), sum_whole("row_total").alias("involved"))
        .join(F.broadcast(numbered), "folder")
    )
    since = counts.groupBy("locality").agg(F.min("version").alias("first"))
    since = since.select("locality", F.explode(F.sequence("first", F.lit(len(versions)))).alias("version"))
    so_far = Window.partitionBy("locality").orderBy("version")
    return (
        since.join(counts.select("locality", "version", "added", "involved"), ["locality", "version"], "left")
        .join(F.broadcast(numbered.select("version", "load_month")), "version")
        .select(
            "version",
            "load_month",
            "locality",
            F.sum("added").over(so_far).alias("incident_count"),
            within_long(F.sum("involved").over(so_far)).alias("total_involved"),
            F.coalesce("added", F.lit(0).cast("bigint")).alias("added"),
        )
    )
