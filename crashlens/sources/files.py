"""Raw delimited export files read straight from a folder.

``read_landed_files`` turns the files below a path into the two tables the
ingest works on: one row per file (``file_id, file_name, landed_at``) and
one row per physical line (``file_id, line_no, line``).

Spark's text reader splits a large file into several tasks at byte
offsets, so a line's number is not known inside its task.  Each task's
lines are counted per (file, split); a running sum over the splits of each
file (a handful of rows per file) gives every split its first line number,
and each line adds its position within the split.  No task ever needs a
whole file.

``read_landed_records`` also joins the lines of quoted fields.  Whether a line
starts inside quotes depends on everything before it, so each line is first
seen as a function from the state at its start to the state at its end.  Every
split composes those of its lines for both start states, a running composition
over the splits of a file gives each split its true start state, and with that
all its lines know theirs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions.text import BOM
from crashlens.operators.relational import join_lookup
from crashlens.session import run_dir
from crashlens.sources.exports import separator_of


def read_landed_files(
    spark: SparkSession, path: str, glob: str | None = None, encoding: str = "UTF-8"
) -> tuple[DataFrame, DataFrame]:
    """The landed-file table and the line table of the delimited files under ``path``.

    ``file_id`` is a 64-bit hash of the file's full path, ``landed_at`` its
    modification time.  Lines keep a trailing carriage return out (the reader
    splits on CR, LF and CRLF) and a leading byte-order mark in.
    """
    reader = spark.read.option("encoding", encoding).option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    raw = reader.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("pos"),
    )
    raw = raw.withColumn("file_id", F.xxhash64("file_path"))
    splits = raw.groupBy("file_id", "block_start").agg(
        F.count(F.lit(1)).alias("n"), F.min("pos").alias("first_pos")
    )
    # One row per split of each file: the running count is a small window.
    before = F.sum("n").over(
        Window.partitionBy("file_id").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = splits.select(
        "file_id", "block_start", "first_pos", F.coalesce(before, F.lit(0)).alias("offset")
    )
    numbered = join_lookup(raw, offsets, ["file_id", "block_start"], salt_cols=["file_id", "pos"])
    lines = numbered.select(
        "file_id",
        (F.col("offset") + F.col("pos") - F.col("first_pos") + 1).alias("line_no"),
        "line",
    )
    files = raw.groupBy("file_id").agg(
        F.first("file_name").alias("file_name"),
        F.max("landed_at").cast("timestamp_ntz").alias("landed_at"),
    )
    return files, lines


# What stands between the quotes of a field: anything, with quotes doubled.
_QUOTED = '(?:[^"]++|"")*+'

# The separators that files use, by the name of the columns that assume them.
_SEPARATORS = {"semicolon": ";", "comma": ","}


def _state(outside: Column, inside: Column) -> Column:
    """Whether text ends inside quotes, if it starts outside them and if it starts inside."""
    return F.struct(outside.alias("outside"), inside.alias("inside"))


def _line_state(line: Column, sep: str) -> Column:
    opens = f'(?:(?:"{_QUOTED}"[^{sep}]*+|(?!")[^{sep}]*+){sep})*+"{_QUOTED}'
    quoted = F.instr(line, '"') > 0
    outside = quoted & line.rlike(f"^{BOM}?+{opens}\\z")
    inside = ~quoted | line.rlike(f'^{_QUOTED}(?:"[^{sep}]*+{sep}{opens})?+\\z')
    return _state(outside, inside)


def _compose(df: DataFrame, by: list[str], order: str, names: list[str]) -> DataFrame:
    """Turn the state column of every row into that of all rows up to it, one after the other.

    A row forces a state, keeps the one before or flips it.  So the last
    forced state counts, and the flips since then.
    """
    up_to = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    for name in names:
        outside, inside = F.col(f"{name}.outside"), F.col(f"{name}.inside")
        df = df.withColumn("_flips", F.sum((outside & ~inside).cast("int")).over(up_to))
        forced = F.when(outside == inside, F.struct(outside.alias("state"), F.col("_flips").alias("flips")))
        df = df.withColumn("_forced", F.last(forced, ignorenulls=True).over(up_to))
        flipped = (F.col("_flips") - F.coalesce("_forced.flips", F.lit(0))) % 2 == 1
        ends = [F.coalesce("_forced.state", F.lit(start)) != flipped for start in (False, True)]
        df = df.withColumn(name, _state(*ends))
    return df.drop("_flips", "_forced")


def read_landed_records(
    spark: SparkSession, path: str, glob: str | None = None, id_pattern: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """The landed-file table and the record table of the delimited files under ``path``.

    A record ends at a line feed that is not inside double quotes, which open
    only at the start of a field.  ``line_no`` is the line on which it starts,
    ``line`` its text.  Quotes that never close run to the end of the file and
    are closed there.  ``file_id`` is the number that ``id_pattern`` finds in a
    file's path, or without a pattern a hash of the path.
    """
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    place = F.col("_metadata.file_path")
    file_id = F.regexp_extract(place, id_pattern, 1).cast("bigint") if id_pattern else F.xxhash64(place)
    names = list(_SEPARATORS)
    raw = reader.text(path).select(
        file_id.alias("file_id"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("pos"),
        F.col("value").alias("line"),
        *[_line_state(F.col("value"), sep).alias(name) for name, sep in _SEPARATORS.items()],
    )
    # A split is what one task reads of a file, so no window is larger than a task's input.
    split = ["file_id", "block_start"]
    in_split = Window.partitionBy(*split).orderBy("pos")
    lines = _compose(raw, split, "pos", names)
    unchanged = _state(F.lit(False), F.lit(True))
    lines = lines.withColumns({f"{n}_before": F.coalesce(F.lag(n).over(in_split), unchanged) for n in names})
    # Both the splits and the records need these states; finding them is most of the work, so it is done once.
    lines.write.parquet(kept := run_dir(spark, "lines"))
    lines = spark.read.schema(lines.schema).parquet(kept)

    # For both start states: how a split ends, and where its last record starts.
    def last_start(name: str) -> Column:
        at = [F.max(F.when(~F.col(f"{name}_before.{s}"), F.col("pos"))).alias(s) for s in ("outside", "inside")]
        return F.struct(*at).alias(f"{name}_last")

    splits = lines.groupBy(*split).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("pos").alias("first_pos"),
        F.min_by("line", "pos").alias("first_line"),
        F.first("file_name").alias("file_name"),
        F.max("landed_at").alias("landed_at"),
        *[F.max_by(name, "pos").alias(name) for name in names],
        *[last_start(name) for name in names],
    )
    in_file = Window.partitionBy("file_id").orderBy("block_start")
    earlier = in_file.rowsBetween(Window.unboundedPreceding, -1)
    semicolon = separator_of(F.first("first_line").over(in_file)) == ";"
    splits = splits.withColumn("semicolon_file", semicolon)
    by_file = F.col("semicolon_file")
    splits = splits.select(
        *split, "first_pos", "file_name", "landed_at", "semicolon_file",
        F.when(by_file, F.col("semicolon")).otherwise(F.col("comma")).alias("state"),
        F.when(by_file, F.col("semicolon_last")).otherwise(F.col("comma_last")).alias("last"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"),
    )
    splits = _compose(splits, ["file_id"], "block_start", ["state"])
    splits = splits.withColumn("continues", F.coalesce(F.lag("state.outside").over(in_file), F.lit(False)))
    last = F.when(F.col("continues"), F.col("last.inside")).otherwise(F.col("last.outside"))
    splits = splits.withColumn("record_before", F.max(F.col("offset") + last - F.col("first_pos") + 1).over(earlier))
    splits.drop("state", "last").write.parquet(kept := run_dir(spark, "splits"))
    splits = spark.read.parquet(kept)
    files = splits.groupBy("file_id").agg(
        F.first("file_name").alias("file_name"), F.max("landed_at").cast("timestamp_ntz").alias("landed_at")
    )

    def true_state(suffix: str) -> Column:
        state = F.when(by_file, F.col(f"semicolon{suffix}")).otherwise(F.col(f"comma{suffix}"))
        return F.when(F.col("continues"), state["inside"]).otherwise(state["outside"])

    facts = splits.drop("file_name", "landed_at")
    lines = join_lookup(lines.drop("file_name", "landed_at"), facts, split, salt_cols=["file_id", "pos"]).select(
        *split, "pos", "line", "record_before",
        (F.col("offset") + F.col("pos") - F.col("first_pos") + 1).alias("line_no"),
        true_state("_before").alias("starts_inside"),
        true_state("").alias("ends_inside"),
    )
    start = F.max(F.when(~F.col("starts_inside"), F.col("line_no"))).over(in_split)
    lines = lines.withColumn("record", F.coalesce(start, "record_before"))
    whole = ~F.col("starts_inside") & ~F.col("ends_inside")
    parts = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    joined = (
        lines.where(~whole)
        .groupBy("file_id", "record")
        .agg(parts.alias("parts"), F.max_by("ends_inside", "line_no").alias("open"))
        .select(
            "file_id",
            F.col("record").alias("line_no"),
            F.concat(F.array_join("parts.line", "\n"), F.when(F.col("open"), F.lit('"')).otherwise(F.lit(""))).alias("line"),
        )
    )
    return files, lines.where(whole).select("file_id", "line_no", "line").unionByName(joined)
