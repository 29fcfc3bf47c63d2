"""Tables that are published in versions, so that readers keep the one they opened.

A table is a folder with data folders, which are never changed, and a log.  Each
log entry is a small file that lists all versions and the data folders that
each consists of.  A new entry appears in one step, once its data is complete.
A load that stops midway leaves the last entry in force, and its rerun starts
afresh.  The library removes no data folder: old versions stay readable.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

LOG = "_versions"


@dataclass(frozen=True)
class Version:
    """One published state of a table: its number from 1, a name, and its data folders in the order of their loads."""

    number: int
    name: str
    folders: tuple[str, ...]


@dataclass(frozen=True)
class VersionedTable:
    """A table of Parquet folders below ``path``, on any store that Spark writes to."""

    spark: SparkSession
    path: str

    def versions(self) -> list[Version]:
        """All versions in force, oldest first."""
        entry = self._last_entry()
        if not entry:
            return []
        text = self.spark.read.text(f"{self.path}/{LOG}/{entry:08d}.json", wholetext=True).first()[0]
        return [Version(v["number"], v["name"], tuple(v["folders"])) for v in json.loads(text)]

    def read(self, number: int | None = None) -> DataFrame | None:
        """The table as of a version, by default the latest; None if there is none.

        The result goes on reading that version whatever is published later.
        """
        found = [v for v in self.versions() if number in (None, v.number)]
        return self.spark.read.parquet(*(f"{self.path}/{f}" for f in found[-1].folders)) if found else None

    def replace(self, rows: DataFrame, name: str = "") -> Version:
        """Publish a version that consists of ``rows`` alone."""
        return self._load(rows, name, keep=False)

    def append(self, rows: DataFrame, name: str = "") -> Version:
        """Publish a version that adds ``rows`` to the latest one; only they are written."""
        return self._load(rows, name, keep=True)

    def restore(self, number: int) -> None:
        """Make an earlier version the latest again; 0 leaves none.  Later loads number on from it."""
        entry, versions = self._last_entry(), self.versions()
        if number and number not in [v.number for v in versions]:
            raise ValueError(f"no version {number} in {self.path}")
        self._commit(entry, [v for v in versions if v.number <= number])

    def _load(self, rows: DataFrame, name: str, keep: bool) -> Version:
        entry, versions = self._last_entry(), self.versions()
        folder = f"data/{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.path}/{folder}")
        earlier = versions[-1].folders if keep and versions else ()
        new = Version(versions[-1].number + 1 if versions else 1, name, (*earlier, folder))
        self._commit(entry, [*versions, new])
        return new

    def _files(self):
        context = self.spark.sparkContext
        java = context._jvm.org.apache.hadoop.fs
        log = java.Path(f"{self.path}/{LOG}")
        return java, log, log.getFileSystem(context._jsc.hadoopConfiguration())

    def _last_entry(self) -> int:
        java, log, files = self._files()
        found = files.globStatus(java.Path(log, "*.json")) or []
        return max((int(f.getPath().getName().split(".")[0]) for f in found), default=0)

    def _commit(self, seen: int, versions: list[Version]) -> None:
        """Add the log entry after ``seen``; fails if another load has added it meanwhile."""
        java, log, files = self._files()
        draft, entry = java.Path(log, f".{uuid.uuid4().hex}"), java.Path(log, f"{seen + 1:08d}.json")
        out = files.create(draft, False)
        out.write(json.dumps([vars(v) for v in versions]).encode())
        out.close()
        context = self.spark.sparkContext
        options = context._gateway.new_array(getattr(java, "Options$Rename"), 0)
        # Without the option to overwrite, a rename onto an existing entry is refused.
        java.FileContext.getFileContext(entry.toUri(), context._jsc.hadoopConfiguration()).rename(draft, entry, options)
