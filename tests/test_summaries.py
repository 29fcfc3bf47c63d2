"""Summaries of landed files: figures and samples without reading a file twice."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from crashlens import jobs
from crashlens.plans import ingest as I
from crashlens.plans import summaries as P
from crashlens.sources.versions import VersionedTable


def test_figures_and_sample_equal_those_of_all_files(spark, odd, scratch):
    src = I.ExportSource.in_folder(spark, odd)
    table = VersionedTable(spark, os.path.join(scratch, "summaries"))
    # The files land in two lots, the later ones first.
    files = src.files
    middle = files.selectExpr("percentile_approx(landed_at, 0.5)").first()[0]
    src.__dict__["files"] = files.where(F.col("landed_at") > middle)
    P.summarize_new_files(src, table)
    src.__dict__["files"] = files
    P.summarize_new_files(src, table)
    P.summarize_new_files(src, table)
    assert len(table.versions()) == 2 and table.read().count() == files.count()

    rows = src.outcomes.where("reason IS NULL").join(files, "file_id").toPandas()
    clean = I.build_clean_table(src).join(files, "file_id").toPandas()
    found = P.monthly_figures(table).toPandas().set_index("month")
    landed = files.toPandas()
    assert set(found.index) == {m.start_time.date() for m in landed["landed_at"].dt.to_period("M")}
    for month, got in found.iterrows():
        until = lambda t: t[t["landed_at"].dt.to_period("M").dt.start_time.dt.date <= month]
        now = until(rows)
        assert (got["files"], got["data_rows"], got["clean_rows"]) == (len(until(landed)), len(now), len(until(clean)))
        for figure, column in (("localities", "locality"), ("weather_values", "weather"), ("incidents", "incident_code")):
            assert got[figure] == pytest.approx(now[column].nunique(), rel=0.05)
    exact = jobs.report_cardinalities(spark, odd).first()
    assert found.loc[max(found.index), "vehicle_types"] == pytest.approx(exact.vehicle_types, rel=0.05)

    sample = sorted(map(tuple, P.sample_from_summaries(table).collect()))
    assert sample == sorted(map(tuple, jobs.training_sample(spark, odd).collect()))
    fewer = P.sample_from_summaries(table, 100).select("file_id", "line_no")
    expected = jobs._segmentation(spark, odd).training_sample(100).select("file_id", "line_no")
    assert sorted(fewer.collect()) == sorted(expected.collect())
