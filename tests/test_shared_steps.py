"""Steps that several results of a query need are computed once."""

from seriesforge.operators.statistics import profile_stats
from seriesforge.plans import site_panels
from tests.tables import write_readings, write_sensors

SERIES = "series_key string, pos bigint, n bigint, value double"


def test_statistics_come_from_one_aggregate(spark, capsys):
    series = spark.createDataFrame([("s1.temp", i, 20, float(i % 7)) for i in range(20)], SERIES)
    capsys.readouterr()
    profile_stats(series).explain()
    windows = [line for line in capsys.readouterr().out.splitlines() if "Window [" in line and "lead(" in line]
    assert len(windows) == 1


def test_candidates_are_read_from_a_stored_panel(spark, tmp_path):
    values = [float(i % 5) for i in range(12)]
    write_readings(str(tmp_path), {"s1.temp": values, "s1.flow": values[::-1]}, {"s1.temp": values})
    write_sensors(str(tmp_path), {"s1.temp": (1, "target"), "s1.flow": (1, "feature")})
    found = site_panels.expand_candidates(spark, str(tmp_path))
    assert found.count() == 2 * 10 * 12
    assert all("/expand_candidates-" in file for file in found.inputFiles())
