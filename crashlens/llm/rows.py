"""Row identities, filters by decision and small expression helpers shared by the operations."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.session import run_dir

#: The white space that separates words everywhere in this package.
SPACES = " \t\n\x0b\x0c\r"
SPACE = r"[\x20\x09-\x0D]"
WORD_CHAR = r"[^\x20\x09-\x0D]"

#: Names of the two columns that identify a row.
KEY = ("row_file__", "row_index__")

#: A decision table of at most this many rows (two longs each, 64 MB) is broadcast.
BROADCAST_KEYS = 4_000_000

#: A group is large if it holds over one in so many rows, so there are never more large groups than this.
LARGE_GROUPS = 10_000


def saved(df: DataFrame) -> DataFrame:
    """The rows written as a table of this run in the shared checkpoint folder, and read from there from now on.

    A checkpoint would keep the size estimate of the plan behind it; over the
    joins of many rounds that grows until planning does not end.
    """
    df.write.parquet(path := run_dir(df.sparkSession, "step"))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add an identity for every row, the same in every later reading of the table.

    Rows are known by their file and their position in it.  Tables that do not
    come straight from files are written to the checkpoint folder first.
    """
    try:
        place = docs.metadataColumn("_metadata")
        keyed = docs.withColumns({KEY[0]: F.xxhash64(place["file_path"]), KEY[1]: place["row_index"]})
        keyed.schema
        return keyed
    except AnalysisException:
        return with_row_key(saved(docs))


def without_rows(keyed: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of a keyed table that are not in ``dropped``, without the key columns.

    The list of dropped rows is broadcast after counting it; a longer one is shuffled.
    """
    dropped = dropped.select(*KEY)
    if dropped.count() <= BROADCAST_KEYS:
        dropped = F.broadcast(dropped)
    return keyed.join(dropped, list(KEY), "left_anti").drop(*KEY)


def join_groups(rows: DataFrame, groups: DataFrame, by: list[str], size: str) -> DataFrame:
    """Every row with the facts of its group; ``size`` names the column of ``groups`` that counts its rows.

    The facts of large groups are broadcast, so their rows stay where they
    are; only the rows of other groups are shuffled to meet theirs.  Both
    tables are read more than once, and no column of ``by`` may be null.
    """
    large = F.col(size) * LARGE_GROUPS > F.lit(rows.count())
    crowded = F.broadcast(groups.where(large))
    others = rows.join(F.broadcast(groups.where(large).select(*by)), by, "left_anti")
    return rows.join(crowded, by).unionByName(others.join(groups.where(~large), by))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value computed once however often the body uses it."""
    return F.transform(F.array(value), body).getItem(0)


def words_of(text: Column) -> Column:
    """The words of a text, in order; an empty array for null and for white space alone."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, SPACE + "+"))


def numbered(df: DataFrame, by: list[str], block: Column, order: list[Column], name: str) -> DataFrame:
    """Number the rows of every group 0, 1, 2, ... without gathering a group in one task.

    ``block`` cuts every group into pieces of bounded size.  Rows are numbered
    inside their piece, and each piece starts where the pieces before it end.
    ``df`` must give the same rows whenever it is read.
    """
    cut = df.withColumn("block__", block)
    sizes = cut.groupBy(*by, "block__").agg(F.count(F.lit(1)).alias("size__"))
    before = Window.partitionBy(*by).orderBy("block__").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*by, "block__", F.coalesce(F.sum("size__").over(before), F.lit(0)).alias("start__"))
    inside = F.row_number().over(Window.partitionBy(*by, "block__").orderBy(*order))
    return (
        cut.withColumn("inside__", inside)
        .join(starts, [*by, "block__"])
        .withColumn(name, F.col("start__") + F.col("inside__") - 1)
        .drop("block__", "inside__", "start__")
    )
