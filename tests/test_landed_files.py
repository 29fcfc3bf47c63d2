"""Reading raw delimited files from a folder: line numbers across splits and
the same incident rows as the line table built by hand."""

from __future__ import annotations

import os
import random

import pytest

from crashlens.plans import ingest as I
from crashlens.plans import reports as R
from crashlens.sources.files import read_landed_files, read_landed_records
from test_parsing import DIRTY, lines_df


def write_file(folder: str, name: str, lines: list[str], newline: str) -> None:
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write(newline.join(line.rstrip("\r") for line in lines) + newline)


def test_line_numbers_survive_file_splits(spark, scratch):
    # A made-up export large enough to be split into several tasks.
    header = "Fecha incidente;Hora;Localidad;Tipo implicado 1;Cant."
    body = [f"01/01/2025;{i % 24}:00;L{i % 7};Bus;{i % 3}" for i in range(5000)]
    write_file(scratch, "big.csv", [header] + body, "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        files, lines = read_landed_files(spark, scratch)
        got = {r["line_no"]: r["line"] for r in lines.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert files.count() == 1
    assert got == {i + 1: text for i, text in enumerate([header] + body)}


def test_folder_source_matches_line_table(spark, scratch):
    write_file(scratch, "a.csv", DIRTY, "\r\n")
    src = I.ExportSource.from_landed_files(spark, scratch)
    by_file = lines_df(spark, {1: [line.rstrip("\r") for line in DIRTY]})
    manual = I.ExportSource.from_frames(
        spark.createDataFrame([(1, "a.csv", None)], "file_id bigint, file_name string, landed_at timestamp_ntz"),
        by_file,
        scratch + "/manual",
    )
    got = sorted(map(tuple, R.locality_report(src.rows).collect()))
    want = sorted(map(tuple, R.locality_report(manual.rows).collect()))
    assert got == want
    assert src.files.first()["file_name"] == "a.csv"


def records_of(text: str) -> list[tuple[int, str]]:
    """The first line and the text of every record, read character by character."""
    sep = ";" if ";" in text.split("\n")[0] else ","
    found, record, line, start, at_field, quoted, i = [], "", 1, 1, True, False, 0
    while i < len(text):
        c = text[i]
        if quoted and text[i : i + 2] == '""':
            record += '""'
            i += 2
            continue
        i += 1
        line += c == "\n"
        if c == "\n" and not quoted:
            found.append((start, record))
            record, start, at_field = "", line, True
            continue
        quoted = c != '"' if quoted else c == '"' and at_field
        at_field = c == sep or (c == "\ufeff" and not record)
        record += c
    if record or quoted:
        found.append((start, record.removesuffix("\n") + '"' if quoted else record))
    return found


@pytest.mark.parametrize("split_bytes", ["40", "100000"])
def test_records_keep_quoted_line_breaks_across_splits(spark, scratch, split_bytes):
    """Made-up files of quotes, separators and line breaks in any order, cut into splits of a few characters."""
    pick = random.Random(1)
    pieces = {'"': 6, '""': 2, ";": 5, ",": 3, "\n": 6, "\r\n": 1, "x": 8, "y z": 4, "\ufeff": 0.2}
    expected = {}
    for i in range(12):
        body = "".join(pick.choices(list(pieces), list(pieces.values()), k=pick.randint(0, 200)))
        text = f"a{pick.choice(';,')}b\n{body}" + "end" * (i % 2)
        expected[i] = records_of(text)
        with open(os.path.join(scratch, f"export-{i}.csv"), "w", encoding="utf-8", newline="") as file:
            file.write(text)
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        files, records = read_landed_records(spark, scratch, id_pattern=r"export-(\d+)")
        found: dict[int, list] = {i: [] for i in expected}
        for r in records.collect():
            found[r.file_id].append((r.line_no, r.line))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert files.count() == 12
    assert {i: sorted(lines) for i, lines in found.items()} == expected


def test_given_roles_come_first(spark, scratch):
    # A made-up export with unknown names; "Hora" loses its role, because the caller names another column for it.
    lines = ["Día;Momento;Hora;Zona;Actor;Unidades;Clima", '2025-01-02;10:30;11:30;"Alto\nCerro";Bus;2;Seco', "too;many;fields;in;this;line;of;text"]
    write_file(scratch, "a.csv", lines, "\n")
    roles = {"dia": "date", "MOMENTO": "time", "zona": "locality", "actor": "party_type", "unidades": "quantity"}
    src = I.ExportSource.from_landed_records(spark, scratch, roles)
    row = src.rows.drop("file_id").first()
    assert tuple(row) == (2, "2025-01-02", "10:30", "Alto\nCerro", "Seco", ["Bus"], ["2"])
    assert [(r.line_no, r.reason) for r in src.malformed.collect()] == [(4, "too_many_fields")]


def test_records_are_made_from_one_read_of_the_text(spark, scratch):
    write_file(scratch, "a.csv", ["Hora;Localidad", '10:00;"Norte', 'alto"', "11:00;Sur"], "\n")
    _, records = read_landed_records(spark, scratch)
    assert "FileScan text" not in records._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.line_no for r in records.collect()) == [1, 2, 4]
