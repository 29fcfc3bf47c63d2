"""Ingest of landed export files into the incident table, and its checks.

``ExportSource`` holds the two input tables of one landing area and builds,
lazily, the per-file layouts, the parsed lines and the accepted incident
rows.  The jobs below write the tables other jobs read: the incident table,
the quarantine of skipped lines and the clean incident table.
"""

from __future__ import annotations

import hashlib
import json
import os
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.parse import hour_of, to_count, to_quantity
from crashlens.operators.features import clean_incidents
from crashlens.operators.relational import join_lookup
from crashlens.session import input_fingerprint, run_dir, stored_table, table_dir
from crashlens.sources import exports as X
from crashlens.sources.versions import VersionedTable

INGEST_SCHEMA = (
    "file_id bigint, line_no bigint, incident_date string, incident_time string, "
    "locality string, weather string, party_types array<string>, quantities array<string>"
)


@dataclass
class ExportSource:
    """The landed files and their lines, read from two Parquet tables."""

    spark: SparkSession
    lines_path: str
    files_path: str
    key: str | None = None
    #: Roles of header names that the usual rules do not know.
    roles: dict[str, str] | None = None
    #: How files are numbered, if not by their table.
    numbering: str | None = None

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> "ExportSource":
        """Tables ``export_lines.parquet`` and ``export_files.parquet`` in ``folder``."""
        return cls(spark, f"{folder}/export_lines.parquet", f"{folder}/export_files.parquet")

    @classmethod
    def from_frames(cls, files: DataFrame, lines: DataFrame, key: str) -> "ExportSource":
        """A source over DataFrames already in the landed-file and line shapes.

        ``key`` is the path the frames were read from: it names the source's
        kept tables, and the files under it identify their version.
        """
        src = cls(files.sparkSession, key, key, key=key)
        src.__dict__["files"] = files.select("file_id", "file_name", "landed_at")
        src.__dict__["lines"] = X.spread(lines.select("file_id", "line_no", "line"), ["file_id", "line_no"])
        return src

    @classmethod
    def from_landed_files(cls, spark: SparkSession, path: str, glob: str | None = None) -> "ExportSource":
        """A source over raw delimited files below ``path``."""
        from crashlens.sources.files import read_landed_files

        files, lines = read_landed_files(spark, path, glob)
        return cls.from_frames(files, lines, path)

    @classmethod
    def from_landed_records(
        cls, spark: SparkSession, path: str, roles: dict[str, str] | None = None, id_pattern: str | None = None
    ) -> "ExportSource":
        """A source over raw delimited files below ``path``, whose quoted fields may hold line breaks.

        The records are written as a table once; everything else reads that.
        """
        from crashlens.sources.files import read_landed_records

        files, records = read_landed_records(spark, path, id_pattern=id_pattern)
        records.write.parquet(stored := run_dir(spark, "records"))
        src = cls.from_frames(files, spark.read.parquet(stored), path)
        src.roles, src.numbering = roles, id_pattern
        return src

    @property
    def folder(self) -> str:
        """The name under which the jobs keep this source's tables."""
        return self.key or os.path.dirname(self.lines_path)

    @cached_property
    def lines(self) -> DataFrame:
        return X.read_export_lines(self.spark, self.lines_path)

    @cached_property
    def files(self) -> DataFrame:
        return X.read_export_files(self.spark, self.files_path)

    @cached_property
    def layouts(self) -> DataFrame:
        return X.file_layouts(self.lines, self.roles)

    @cached_property
    def parsed(self) -> DataFrame:
        return X.parse_lines(self.lines, self.layouts)

    @cached_property
    def rows(self) -> DataFrame:
        """Accepted incident rows (the ingest result), computed from the lines."""
        return X.accepted_rows(self.parsed)

    @cached_property
    def malformed(self) -> DataFrame:
        return X.malformed_rows(self.parsed)

    @cached_property
    def outcomes(self) -> DataFrame:
        """What became of every line, parsed once per version of the input and kept for reuse."""
        rules = hashlib.sha1(json.dumps([self.roles, self.numbering], sort_keys=True).encode()).hexdigest()[:8]
        return self.stored(f"outcomes-{rules}", lambda: X.line_outcomes(self.parsed))

    def table(self, name: str) -> str:
        """Folder of a table the jobs keep for this source."""
        return table_dir(self.spark, name, self.folder)

    @cached_property
    def fingerprint(self) -> str:
        """Identity of the input files (names, sizes, modification times)."""
        return input_fingerprint(self.spark, [self.lines_path, self.files_path])

    def stored(self, name: str, build) -> DataFrame:
        """A table derived from this source, built once per version of the input.

        Jobs over the same unchanged input share it; a changed input has a
        new fingerprint and so a new table.
        """
        return stored_table(self.spark, self.table(f"{name}-{self.fingerprint}"), build)

    def materialize(self, df: DataFrame, name: str) -> DataFrame:
        """Store ``df`` for the rest of this run and read it back.

        Each run writes to its own folder below the checkpoint root, so a
        later run never replaces files an earlier result still reads.
        """
        return write_table(df, run_dir(self.spark, name))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Publish ``df`` as the new version of the table at ``path`` and read it back.

    Readers of an earlier version keep it, and a run that stops midway leaves it
    in force.  Reading the table back cuts the lineage: later jobs start from
    the stored files, not from a recomputation of the whole plan.
    """
    table = VersionedTable(df.sparkSession, path)
    table.replace(df)
    return table.read()


def ingest(src: ExportSource) -> DataFrame:
    """Write the incident table and the quarantine of skipped lines.

    A rerun replaces both tables.  Returns the incident table as stored.
    """
    quarantine(src)
    return write_table(stored_rows(src), src.table("incidents"))


def quarantine(src: ExportSource) -> DataFrame:
    """Write the skipped lines with their reasons; a rerun replaces them."""
    return write_table(stored_malformed(src), src.table("malformed_lines"))


def publish_clean_table(src: ExportSource) -> DataFrame:
    """Write the clean incident table to its published place, replacing the last one."""
    return write_table(build_clean_table(src), src.table("clean_incidents"))


def stored_rows(src: ExportSource) -> DataFrame:
    """The incident rows of this version of the input, parsed once and kept for reuse."""
    return X.accepted(src.outcomes)


def stored_malformed(src: ExportSource) -> DataFrame:
    """The skipped lines of this version of the input, from the same parse."""
    return X.skipped(src.outcomes)


def build_clean_table(src: ExportSource) -> DataFrame:
    """The clean incident table of this version of the input, kept for reuse.

    The clustering jobs scan it many times; reading the stored table keeps
    each scan short and independent of the parse that produced it.
    """
    return src.stored("clean_incidents", lambda: clean_incidents(stored_rows(src)))


def parse_quantities(rows: DataFrame) -> DataFrame:
    """Every raw quantity field with its decimal value and whole count."""
    exploded = rows.select(
        "file_id", "line_no", F.posexplode("quantities").alias("pos0", "raw")
    )
    return exploded.select(
        "file_id",
        "line_no",
        (F.col("pos0") + 1).cast("int").alias("slot"),
        "raw",
        to_quantity(F.col("raw")).alias("as_double"),
        to_count(F.col("raw")).alias("as_long"),
    )


def parse_hours(rows: DataFrame) -> DataFrame:
    """The hour of each row's raw time text, null unless a valid clock time."""
    return rows.select(
        "file_id", "line_no", "incident_time", hour_of(F.col("incident_time")).alias("hour")
    )


def file_role_coverage(files: DataFrame, layouts: DataFrame) -> DataFrame:
    """Per landed file: separator, column count, role counts and usability flags.

    A file without a header line keeps its row, with null layout values.
    """
    r = F.col("roles")
    cov = layouts.select(
        "file_id",
        "separator",
        "column_count",
        F.size("type_pos").cast("int").alias("type_columns"),
        F.size("qty_pos").cast("int").alias("quantity_columns"),
        F.coalesce(F.array_contains(r, X.TIME), F.lit(False)).alias("has_time"),
        F.coalesce(F.array_contains(r, X.LOCALITY), F.lit(False)).alias("has_locality"),
        F.coalesce(F.array_contains(r, X.WEATHER), F.lit(False)).alias("has_weather"),
    ).withColumn(
        "usable_for_clustering", F.col("has_time") & (F.col("quantity_columns") > 0)
    )
    joined = files.select("file_id", "file_name").join(cov, "file_id", "left")
    # A file without any line provides no role.
    no, zero = F.lit(False), F.lit(0)
    return joined.select(
        "file_id",
        "file_name",
        "separator",
        "column_count",
        F.coalesce("type_columns", zero).alias("type_columns"),
        F.coalesce("quantity_columns", zero).alias("quantity_columns"),
        F.coalesce("has_time", no).alias("has_time"),
        F.coalesce("has_locality", no).alias("has_locality"),
        F.coalesce("has_weather", no).alias("has_weather"),
        F.coalesce("usable_for_clustering", no).alias("usable_for_clustering"),
    )


def export_profile(
    files: DataFrame, layouts: DataFrame, rows: DataFrame, clean: DataFrame, malformed: DataFrame
) -> DataFrame:
    """Per landed file: header width, accepted, clean and skipped row counts.

    Each count is an aggregate per file with partial aggregation before the
    shuffle, so one very large file costs one row per task.
    """

    def per_file(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("file_id").agg(F.count(F.lit(1)).alias(name))

    out = (
        files.select("file_id")
        .join(layouts.select("file_id", "column_count"), "file_id", "left")
        .join(per_file(rows, "data_rows"), "file_id", "left")
        .join(per_file(clean, "clean_rows"), "file_id", "left")
        .join(per_file(malformed, "skipped_lines"), "file_id", "left")
    )
    zero = F.lit(0).cast("bigint")
    return out.select(
        "file_id",
        "column_count",
        F.coalesce("data_rows", zero).alias("data_rows"),
        F.coalesce("clean_rows", zero).alias("clean_rows"),
        F.coalesce("skipped_lines", zero).alias("skipped_lines"),
    )


def ingest_new_files(src: ExportSource, cutoff, target: str) -> DataFrame:
    """Incremental ingest of files landed at or before ``cutoff``.

    Each not yet ingested file is parsed and appended to the target table as
    its own partition, then recorded in a ledger of ingested files.  Writing
    a file's partition replaces any partial output a stopped run left
    behind, and the ledger is written only after the data, so a rerun after
    a stop redoes exactly the unfinished files and never duplicates rows.
    Readers see only files present in the ledger.
    """
    spark = src.spark
    data_path = f"{target}/data"
    ledger_path = f"{target}/ledger"
    done = _read_ledger(spark, ledger_path)
    # The cut-off is a wall-clock time like landed_at: no time zone applies.
    limit = F.lit(str(cutoff)).cast("timestamp_ntz")
    due = src.files.where(F.col("landed_at") <= limit).select("file_id")
    if done is not None:
        due = due.join(done, "file_id", "left_anti")
    # The due files are few (one row per landed file), and their ids pick
    # the partitions to rewrite.
    due_ids = due.distinct()
    if due_ids.limit(1).count() > 0:
        lines = join_lookup(src.lines, due_ids, ["file_id"], salt_cols=["file_id", "line_no"], how="left_semi")
        layouts = X.file_layouts(lines)
        rows = X.accepted_rows(X.parse_lines(lines, layouts))
        (
            rows.withColumn("part_file", F.col("file_id"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("part_file")
            .parquet(data_path)
        )
        batch = due_ids.withColumn("ingested_at", F.current_timestamp())
        batch.write.mode("append").parquet(ledger_path)
    return read_ingested(spark, target)


def _read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(ledger_path).select("file_id").distinct()
    except Exception as err:  # the ledger does not exist before the first run
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    """The incremental target table: rows of the files recorded in the ledger."""
    ledger = _read_ledger(spark, f"{target}/ledger")
    if ledger is None:
        return spark.createDataFrame([], INGEST_SCHEMA)
    data = spark.read.schema(INGEST_SCHEMA).parquet(f"{target}/data").drop("part_file")
    kept = join_lookup(data, ledger, ["file_id"], salt_cols=["file_id", "line_no"], how="left_semi")
    return kept.select(*X.INGEST_COLUMNS)

