"""Tables published in versions, and the monthly loads of the incident table."""

from __future__ import annotations

import os

import pytest

from crashlens.plans import ingest as I
from crashlens.plans.monthly_loads import figures_by_version, load_months
from crashlens.plans.reports import locality_report
from crashlens.sources.versions import VersionedTable


def test_readers_keep_their_version(spark, scratch):
    table = VersionedTable(spark, os.path.join(scratch, "numbers"))
    assert table.read() is None and table.versions() == []
    table.append(spark.range(3), "first")
    opened = table.read()
    table.append(spark.range(5))
    table.replace(spark.range(1))
    assert [table.read(n).count() for n in (1, 2, 3)] == [3, 8, 1]
    assert opened.count() == 3
    table.restore(1)
    assert table.read().count() == 3 and table.read(2) is None
    with pytest.raises(ValueError):
        table.restore(2)


def test_an_unfinished_load_is_never_seen(spark, scratch):
    table = VersionedTable(spark, os.path.join(scratch, "numbers"))
    table.append(spark.range(3))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.append(spark.range(9).selectExpr("1 DIV (id - 7) AS id"))
    assert table.read().count() == 3 and len(table.versions()) == 1
    # Of two loads at the same time the second one to finish is refused.
    seen = table._last_entry()
    table.append(spark.range(2))
    with pytest.raises(Exception, match="already exists"):
        table._commit(seen, [])
    assert table.read().count() == 5


def test_monthly_loads_can_be_undone_and_repeated(spark, odd, scratch):
    src = I.ExportSource.in_folder(spark, odd)
    rows = I.stored_rows(src)
    table = VersionedTable(spark, os.path.join(scratch, "incidents"))
    load_months(rows, src.files, table)
    found = sorted(map(tuple, figures_by_version(table).collect()))
    last = len(table.versions())
    assert last > 1
    by_version = {v: {(r[2], r[3], r[4]) for r in found if r[0] == v} for v in (1, last)}
    for number, figures in by_version.items():
        assert {tuple(r) for r in locality_report(table.read(number)).collect()} == figures
    table.restore(last - 1)
    load_months(rows, src.files, table)
    assert sorted(map(tuple, figures_by_version(table).collect())) == found
    # A file that turns up late for the first month changes all versions.
    late = src.files.orderBy("landed_at").limit(1).selectExpr("-1L AS file_id", "file_name", "landed_at")
    more = rows.where("locality IS NOT NULL").limit(1).selectExpr("-1L AS file_id", *rows.columns[1:])
    load_months(rows.unionByName(more), src.files.unionByName(late), table)
    assert len(table.versions()) == last
    assert figures_by_version(table).where("version = 1").selectExpr("sum(added)").first()[0] == sum(r[5] for r in found if r[0] == 1) + 1
