"""Emergency units, conflicts, double reports and road stretches, held against plain loops over the same incidents."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from crashlens import jobs
from crashlens.operators.components import connected_groups
from crashlens.plans import ingest as I
from crashlens.plans import prevention
from crashlens.session import table_dir
from crashlens.sources.versions import VersionedTable


def roots(links) -> dict:
    """Every linked node with the smallest one it is connected to."""
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in list(root)}


@pytest.mark.parametrize(
    "links",
    [
        [],
        [(i, i + 1) for i in range(200)],
        [(i * 37 % 101, (i + 1) * 37 % 101) for i in range(100)],
        [(0, i) for i in range(1, 300)] + [(500, 501), (501, 502), (500, 502), (7, 8), (7, 8), (8, 7)],
    ],
)
def test_connected_groups(spark, links):
    found = connected_groups(spark.createDataFrame(links, "a int, b int")).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.root for r in found} == roots(links)


def folded(text: str) -> str:
    return text.strip().lower()


def test_double_reports_by_brute_force(spark, odd):
    current = jobs.feed_incident_upsert(spark, odd)
    kinds = defaultdict(list)
    for r in current.where("occurred_at IS NOT NULL AND locality IS NOT NULL AND incident_type IS NOT NULL").collect():
        parties = {folded(p.party_type) for p in r.parties or [] if p.party_type and folded(p.party_type)}
        kinds[folded(r.locality), r.incident_type].append((r.occurred_at, r.incident_code, parties))
    links = [
        (a[1], b[1])
        for found in kinds.values()
        for i, a in enumerate(found)
        for b in found[:i]
        if a[2] & b[2] and abs((a[0] - b[0]).total_seconds()) <= 600
    ]
    at = {code: when for found in kinds.values() for when, code, _ in found}
    groups = defaultdict(list)
    for code, root in roots(links).items():
        groups[root].append((at[code], code))
    expected = {code: (min(g)[1], when, len(g)) for g in groups.values() for when, code in g}
    assert expected
    assert {r[0]: tuple(r[1:]) for r in jobs.suspected_double_reports(spark, odd).collect()} == expected
    single = VersionedTable(spark, table_dir(spark, "single_reports", odd)).read()
    assert single.count() == current.count() - len(expected) + len(groups)


def reports(spark, *rows):
    """Incidents of one type at (code, time, locality, party types); made up for the tests."""
    made = [(c, t, p, "Choque", [(x, "1") for x in parties]) for c, t, p, parties in rows]
    given = spark.createDataFrame(
        made, "incident_code string, at string, locality string, incident_type string, parties array<struct<party_type:string,quantity:string>>"
    )
    return given.withColumn("occurred_at", F.col("at").cast("timestamp_ntz"))


def test_double_reports_are_linked_across_midnight_and_through_others(spark):
    rows = reports(
        spark,
        ("a", "2024-05-06 23:52:00", "Norte", ["Bus"]),
        ("b", "2024-05-07 00:02:00", " norte", ["bus ", "Moto"]),
        ("c", "2024-05-07 00:11:59", "NORTE", ["moto"]),
        ("d", "2024-05-07 00:22:00", "Norte", ["Moto"]),
        ("e", "2024-05-07 00:02:00", "Sur", ["Bus"]),
        ("f", "2024-05-07 00:02:00", "Norte", ["", "Taxi"]),
    )
    found = {r.incident_code: (r.group_code, r.reports) for r in prevention.suspected_double_reports(rows).collect()}
    assert found == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3)}
    assert prevention.suspected_double_reports(rows.limit(0)).collect() == []


def test_busy_hours_need_few_links(spark, monkeypatch):
    """A thousand made-up reports within one stretch of time are two runs, linked once."""
    counted = []

    def counting(links):
        counted.append(links.where("a != b").distinct().count())
        return connected_groups(links)

    monkeypatch.setattr(prevention, "connected_groups", counting)
    rows = reports(spark, *((f"r{i:04d}", f"2024-05-06 12:{i % 60:02d}:00", "Norte", ["Bus", "Moto"][i == 0 :]) for i in range(1000)))
    found = prevention.suspected_double_reports(rows).collect()
    assert {(r.group_code, r.reports) for r in found} == {("r0000", 1000)} and len(found) == 1000
    assert counted == [1]


def test_a_party_type_named_twice_is_no_double_report(spark):
    rows = reports(spark, ("a", "2024-05-06 12:00:00", "Norte", ["Bus", "bus "]), ("b", "2024-05-06 12:00:00", "Norte", ["Taxi"]))
    assert prevention.suspected_double_reports(rows).collect() == []


def test_units_busy_over_midnight(spark):
    rows = reports(
        spark,
        ("a", "2024-05-06 23:30:00", "Norte", []),
        ("b", "2024-05-07 00:29:59", "norte ", []),
        ("c", "2024-05-07 00:29:59", "Norte", []),
        ("d", "2024-05-08 00:30:00", "Norte", []),
        ("e", "2024-05-07 00:30:00", "Norte", []),
    )
    found = {(r.locality, r.hour): tuple(r[2:]) for r in prevention.emergency_unit_demand(rows).collect()}
    assert found == {("norte", 23): (1, 1, 1), ("norte", 0): (4, 3, 3)}


ADDRESSES = {
    "kr 12 # 45-30 SUR": ("KR 12 SUR", 45),
    " Cl 007 # 0045-3 sur, frente al parque": ("CL 7 SUR", 45),
    "AK 1 # 2-3 SURESTE": ("AK 1", 2),
    "DG 9999 # 1-2  SUR": ("DG 9999", 1),
    "TV 1 # 2-3": ("TV 1", 2),
    "KR 12 #45-30": (None, None),
    "KR 12345 # 4-3": (None, None),
    "Avenida 3 # 4-5": (None, None),
    "": (None, None),
    None: (None, None),
}


def test_addresses(spark):
    found = prevention.located(spark.createDataFrame([(a,) for a in ADDRESSES], "address string")).collect()
    assert {r.address: (r.road, r.crossing) for r in found} == ADDRESSES


def test_road_stretches_by_brute_force(spark, odd):
    src = I.ExportSource.in_folder(spark, odd)
    rows = src.outcomes.where("reason IS NULL").select("incident_code", "address").collect()
    seen, unreadable = set(), 0
    for r in rows:
        m = re.match(r"(CL|KR|AV|DG|TV|AK) (\d{1,4}) # (\d{1,4})-\d{1,4}(?!\d)( SUR\b)?", (r.address or "").strip(), re.I | re.A)
        unreadable += not m
        if m and r.incident_code is not None:
            seen.add((r.incident_code, f"{m[1].upper()} {int(m[2])}{' SUR' if m[4] else ''}", int(m[3])))
    roads = defaultdict(Counter)
    for _, road, crossing in seen:
        roads[road][crossing] += 1
    expected = {}
    for road, n in roads.items():
        stretch = {c: sum(n[c + i] for i in range(10)) for c in list(n)}
        start = min(stretch, key=lambda c: (-stretch[c], c))
        expected[road] = (sum(n.values()), start, stretch[start])
    assert expected and {r[0]: tuple(r[1:]) for r in jobs.dangerous_road_stretches(spark, odd).collect()} == expected
    assert VersionedTable(spark, src.table("unreadable_addresses")).read().count() == unreadable
