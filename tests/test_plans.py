"""Physical plan checks: reports stay in the JVM, scans read only needed
columns, and results do not depend on the number of partitions."""

from __future__ import annotations

from crashlens import jobs
from crashlens.plans import ingest as I
from crashlens.plans import reports as R


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_have_no_python_in_the_plan(spark, odd):
    src = I.ExportSource.in_folder(spark, odd)
    for df in (R.locality_report(src.rows), R.vehicle_report(src.rows), R.weather_report(src.rows)):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        assert "BroadcastHashJoin" in text  # the per-file layouts are broadcast


def test_scan_prunes_columns(spark, odd):
    rows = jobs.ingest_export_files(spark, odd)
    text = plan_text(R.weather_report(rows))
    assert "ReadSchema: struct<weather:string>" in text


def test_results_do_not_depend_on_partitioning(spark, odd):
    src = I.ExportSource.in_folder(spark, odd)
    one = sorted(map(tuple, R.vehicle_report(src.rows.coalesce(1)).collect()))
    many = sorted(map(tuple, R.vehicle_report(src.rows.repartition(7)).collect()))
    assert one == many


def test_salted_layout_join_gives_the_same_rows(spark, odd, monkeypatch):
    from crashlens.operators import relational

    broadcast = sorted(map(tuple, R.vehicle_report(I.ExportSource.in_folder(spark, odd).rows).collect()))
    # Pretend the layout table is too large to broadcast: the join is salted.
    monkeypatch.setattr(relational, "BROADCAST_ROW_LIMIT", 0)
    rows = I.ExportSource.in_folder(spark, odd).rows
    assert "_salt" in rows._jdf.queryExecution().analyzed().toString()
    salted = sorted(map(tuple, R.vehicle_report(rows).collect()))
    assert salted == broadcast
