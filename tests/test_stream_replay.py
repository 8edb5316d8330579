"""A stream stopped between merging a batch and refreshing its statistics."""

import pytest

from seriesforge.plans.profile_jobs import COLUMNS, read_profile, series_profile_job
from seriesforge.plans.tables import raw_readings
from seriesforge.sources.readings import split_valid
from seriesforge.streaming import readings_stream
from tests.compare import assert_frames_match


def test_stop_before_refresh_leaves_no_trace(spark, sf0001, tmp_path, monkeypatch):
    source, work = str(tmp_path / "incoming"), str(tmp_path / "work")
    readings = raw_readings(spark, sf0001)
    readings.repartition(2).write.parquet(source)
    refresh = readings_stream.refresh_profile

    def stop(*args):
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(readings_stream, "refresh_profile", stop)
    with pytest.raises(Exception, match="stopped for the test"):
        readings_stream.run_ingest_stream(spark, source, work, profile=True)
    monkeypatch.setattr(readings_stream, "refresh_profile", refresh)
    readings_stream.run_ingest_stream(spark, source, work, profile=True)

    got = read_profile(spark, f"{work}/profile").select(*COLUMNS).toPandas()
    want = series_profile_job(spark, sf0001).select(*COLUMNS).toPandas()
    assert_frames_match(got, want, ["series_key"], abs_cols={"mean_second_derivative_central": 1e-6})
    assert spark.read.parquet(f"{work}/quarantine").count() == split_valid(readings)[1].count() > 0
