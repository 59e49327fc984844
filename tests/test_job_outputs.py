"""Side outputs of jobs: the profile's sample rows and the build's seconds per table."""

from __future__ import annotations

from tripmarts import jobs
from tripmarts.plans import pipeline


def test_profile_shows_five_sample_rows(spark, sf001, capsys):
    profile = jobs.table_profile(spark, sf001)
    out = capsys.readouterr().out
    assert "only showing top 5 rows" in out or out.count("\n|") >= 6
    rows = profile.collect()
    assert {r.row_count for r in rows} == {spark.read.parquet(f"{sf001}/rideshare_trips.parquet").count()}
    assert ("PULocationID", "bigint") in {(r.column, r.type) for r in rows}


def test_full_build_prints_seconds_beside_counts(spark, sf001, capsys):
    audit = jobs.full_build_audit(spark, sf001)
    out = capsys.readouterr().out
    for table in pipeline.BUILD_ORDER:
        assert f"{table}: " in out and " s" in out
    assert [r.table for r in audit.collect()] == list(pipeline.BUILD_ORDER)
    assert "seconds" not in audit.columns
