"""Joins by series or site leave long series and large sites spread over tasks."""

import pytest

from seriesforge.operators.layout import with_neighbors
from seriesforge.operators.panel import shared_rows


@pytest.fixture()
def no_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_blocks_are_dealt_anew(spark, no_broadcast):
    series = spark.createDataFrame([("a", 0, 1, 1.0)], "series_key string, pos long, n long, value double")
    wanted = spark.createDataFrame([("a",)], "series_key string")
    assert "hashpartitioning(series_key#" in plan(with_neighbors(series.join(wanted, "series_key"), [1]))
    assert ", blk#" in plan(with_neighbors(series.join(wanted, "series_key"), [1])).split("Exchange hashpartitioning")[1]


def test_site_rows_are_dealt_anew(spark, no_broadcast):
    rows = spark.createDataFrame([(1, "a", 5, 1.0, 0.0)], "site_id long, series_key string, ts long, value double, label double")
    targets = spark.createDataFrame([(1, "a", 1)], "site_id long, target string, width long")
    assert ", ts#" in plan(shared_rows(rows, targets)).split("Exchange hashpartitioning")[1]
