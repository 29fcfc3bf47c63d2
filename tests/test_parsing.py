"""Unit cases for line splitting, role matching and field parsing on small
hand-built inputs, including the awkward rows real exports carry."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crashlens.functions.parse import hour_of, resolve_k, to_count, to_quantity, unicode_digits
from crashlens.functions.text import strip_space
from crashlens.plans import reports as R
from crashlens.sources import exports as X

# A made-up export file with a padded header, a byte-order mark, a repeated
# header, a blank line, quoted fields, a short line and an over-long line.
DIRTY = [
    "\ufeffFecha incidente; Hora ;Localidad;Tipo implicado 1;Cant.;Tipo implicado 2;Cant.;Condicion climatica\r",
    "01/03/2025;07:15;Kennedy;Automovil;1;Motocicleta;1;Seco",
    "01/03/2025;18:40:05;Kennedy; Automovil ;2;;;Lluvia",
    "02/03/2025;7:05;Suba;Bus;1;Automovil;x;Seco",
    "02/03/2025;24:00;Suba;Motocicleta;1;;;Seco",
    "03/03/2025;12:00;;Bicicleta;1;;;NA",
    "03/03/2025;09:30;Bosa;Bus;0;;;Lluvia",
    "04/03/2025;23:59;Kennedy;Motocicleta;1.5;;2;Seco",
    "04/03/2025;06:10;Bosa;Peaton;1",
    "05/03/2025;10:00;Suba;Bus;1;Bus;1;Seco;extra",
    "05/03/2025;;Suba ;Automovil;3;;;Niebla",
    "",
    "Fecha incidente;Hora;Localidad;Tipo implicado 1;Cant.;Tipo implicado 2;Cant.;Condicion climatica",
    '06/03/2025;08:00;"Kennedy; sur";"Bus ""grande""";1;;;Seco',
]


def lines_df(spark, files: dict[int, list[str]]):
    rows = [(fid, i + 1, line) for fid, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, X.LINE_SCHEMA)


def parse(spark, files):
    lines = lines_df(spark, files)
    layouts = X.file_layouts(lines)
    parsed = X.parse_lines(lines, layouts)
    return layouts, X.accepted_rows(parsed), X.malformed_rows(parsed)


def test_dirty_file_rows_and_skips(spark):
    _, rows, bad = parse(spark, {1: DIRTY})
    assert rows.count() == 10
    reasons = {(r["line_no"], r["reason"]) for r in bad.collect()}
    assert reasons == {(10, "too_many_fields"), (12, "blank"), (13, "repeated_header")}
    quoted = rows.where("line_no = 14").first()
    assert quoted["locality"] == "Kennedy; sur"
    assert quoted["party_types"] == ['Bus "grande"', None]
    short = rows.where("line_no = 9").first()
    assert short["weather"] is None and short["party_types"] == ["Peaton", None]
    assert rows.where("line_no = 6").first()["weather"] is None  # 'NA' is missing


def test_dirty_file_reports(spark):
    _, rows, _ = parse(spark, {1: DIRTY})
    loc = {r["locality"]: (r["incident_count"], r["total_involved"]) for r in R.locality_report(rows).collect()}
    assert loc == {"Kennedy": (3, 7), "Bosa": (2, 1), "Suba": (2, 2), "Suba ": (1, 3), "Kennedy; sur": (1, 1)}
    veh = {r["vehicle_type"]: r["unit_count"] for r in R.vehicle_report(rows).collect()}
    assert veh == {"Automovil": 6, "Motocicleta": 3, "Bicicleta": 1, "Bus": 1, "Peaton": 1, 'Bus "grande"': 1}
    wea = [tuple(r) for r in R.weather_report(rows).collect()]
    assert wea == [("Seco", 5), ("Lluvia", 2), ("Niebla", 1)]


def test_report_order_breaks_ties_by_label(spark):
    _, rows, _ = parse(spark, {1: DIRTY})
    loc = [r["locality"] for r in R.locality_report(rows).collect()]
    assert loc == ["Kennedy", "Bosa", "Suba", "Kennedy; sur", "Suba "]


def test_role_spellings_and_comma_files(spark):
    files = {
        1: ["Codigo,HORA,Localidad,Tipo de implicado 1,CANT.,Condición climática", "A,07:00,Suba,Bus,2,Seco"],
        2: ["Hora;Localidad;Tipo implicado 1;Tipo implicado 2;Cant.", "7:00;Bosa;Bus;Taxi;3"],
        3: ["Hora;Localidad;Clima;Weather", "7:00;Bosa;Seco;Wet"],
    }
    layouts, rows, _ = parse(spark, files)
    roles = {
        (r["file_id"], r["header"]): (r["role"], r["slot"])
        for r in X.column_roles(layouts).collect()
    }
    assert roles[(1, "HORA")] == ("time", None)
    assert roles[(1, "Tipo de implicado 1")] == ("party_type", 1)
    assert roles[(1, "CANT.")] == ("quantity", 1)
    assert roles[(1, "Condición climática")] == ("weather", None)
    assert roles[(3, "Clima")] == ("weather", None)
    assert roles[(3, "Weather")] == (None, None)
    veh = {r["vehicle_type"]: r["unit_count"] for r in R.vehicle_report(rows).collect()}
    # File 2 has two type columns and one quantity column: the second slot weighs 1.
    assert veh == {"Bus": 5, "Taxi": 1}


@pytest.mark.parametrize(
    "raw, as_double, as_long",
    [
        ("2.7", 2.7, 2),
        ("-1.9", -1.9, -1),
        ("1e2", 100.0, 100),
        ("1,5", 0.0, 0),
        ("1d", 0.0, 0),
        ("inf", 0.0, 0),
        ("nan", 0.0, 0),
        (" 1", 1.0, 1),
        (" 3\t", 3.0, 3),
        (".5", 0.5, 0),
        ("x", 0.0, 0),
        (None, 0.0, 0),
        ("1e400", 0.0, 0),
    ],
)
def test_quantities(spark, raw, as_double, as_long):
    row = spark.createDataFrame([(raw,)], "q string").select(
        to_quantity(F.col("q")).alias("d"), to_count(F.col("q")).alias("n")
    ).first()
    assert row["d"] == pytest.approx(as_double)
    assert row["n"] == as_long


@pytest.mark.parametrize(
    "raw, hour",
    [
        ("7:5", 7),
        ("07:05", 7),
        ("23:59:59", 23),
        ("18:40:05", 18),
        ("0:00", 0),
        ("24:00", None),
        ("12:60", None),
        ("8:15 PM", None),
        ("8", None),
        ("07.30", None),
        (" 7:05", None),
        ("sin dato", None),
        (None, None),
    ],
)
def test_hours(spark, raw, hour):
    got = spark.createDataFrame([(raw,)], "t string").select(hour_of(F.col("t")).alias("h")).first()["h"]
    assert got == hour


def python_k(raw):
    """What int() makes of the text, clamped; the default when it is not an integer."""
    try:
        return max(1, min(10, int(raw))), False
    except (TypeError, ValueError):
        return 5, True


def test_request_k_matches_python_int(spark):
    # Made-up request parameters, including digits of other scripts.
    raws = [None, "", " 4 ", "+7", "0004", "1_0", "1__0", "_1", "٣", "５", "3.5", "1e1", "k=4",
            "NaN", "0", "-0", "-3", "99", "2147483648", "-99999999999999999999", "१०", "abc", "\t6\n"]
    df = spark.createDataFrame([(r,) for r in raws], "k_param string")
    k, defaulted = resolve_k(F.col("k_param"))
    got = [(r["k"], r["d"]) for r in df.select(k.alias("k"), defaulted.alias("d")).collect()]
    assert got == [python_k(r) for r in raws]


def test_unicode_digit_table_is_complete():
    src, dst = unicode_digits()
    assert len(src) == len(dst) > 600
    assert all(int(c) == int(d) for c, d in zip(src, dst))


def test_missing_role_gives_an_empty_typed_report(spark, scratch):
    from crashlens.plans.ingest import write_table

    _, rows, _ = parse(spark, {1: ["Hora;Tipo implicado 1;Cant.", "7:00;Bus;1"]})
    weather = R.weather_report(rows)
    assert weather.count() == 0
    stored = write_table(weather, f"{scratch}/weather_report")
    assert [(f.name, f.dataType.simpleString()) for f in stored.schema.fields] == [
        ("weather", "string"),
        ("incident_count", "bigint"),
    ]
    assert R.locality_report(rows).count() == 0
    assert [tuple(r) for r in R.vehicle_report(rows).collect()] == [("Bus", 1)]


def test_command_line_lists_every_job(capsys):
    from crashlens.__main__ import main

    assert main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "locality_report" in names and "stream_hourly_counts" in names and len(names) >= 60


def test_file_without_lines_keeps_its_coverage_row(spark):
    from crashlens.plans.ingest import file_role_coverage

    layouts, _, _ = parse(spark, {1: ["Hora;Cant.", "7:00;1"]})
    files = spark.createDataFrame(
        [(1, "a.csv", None), (2, "empty.csv", None)], "file_id bigint, file_name string, landed_at timestamp_ntz"
    )
    rows = {r["file_id"]: r for r in file_role_coverage(files, layouts).collect()}
    assert rows[1]["usable_for_clustering"] is True and rows[1]["quantity_columns"] == 1
    empty = rows[2]
    assert (empty["has_time"], empty["has_weather"], empty["type_columns"], empty["usable_for_clustering"]) == (
        False, False, 0, False)


def test_header_accents_written_as_combining_marks_are_ignored(spark):
    from crashlens.functions.text import fold_name

    names = spark.createDataFrame([("Condici\u00f3n",), ("Condicio\u0301n",)], "name string")
    assert {r[0] for r in names.select(fold_name("name")).collect()} == {"condicion"}


def test_counts_beyond_64_bits_do_not_stop_a_job(spark):
    from crashlens.functions.parse import sum_counts

    row = spark.createDataFrame([(["9e18", "9e18"],), (["2", "3"],)], "q array<string>")
    assert [r[0] for r in row.select(sum_counts(F.col("q"))).collect()] == [2**63 - 1, 5]


def test_plain_values_take_the_short_way_with_the_same_result(spark):
    texts = ["7", "007", "999999999999999", "9999999999999999", " 7", "7\n", "٧", "a b", "a ", " é", "é ", "a\nb\n", "", " ", "\x85a", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    plain = F.regexp_replace("t", r"(?U)^\s+|\s+$", "")
    found = df.select("i", "t", strip_space("t").alias("s"), plain.alias("p"), to_count(F.col("t")).alias("n")).orderBy("i").collect()
    assert [r.s for r in found] == [r.p for r in found]
    assert [r.n for r in found[:7]] == [7, 7, 999999999999999, 10**16, 7, 7, 0]
    # The search at every position is left to the values that need it.
    assert "CASE WHEN" in df.select(strip_space("t"))._jdf.queryExecution().optimizedPlan().toString()
