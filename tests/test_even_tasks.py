"""Rows of a series table keep the number of tasks the session sets."""

from seriesforge.operators import layout
from seriesforge.operators.layout import with_neighbors
from seriesforge.sources.storage import stored_bytes


def test_neighbour_rows_keep_the_number_of_tasks(spark):
    series = spark.createDataFrame([("s1.temp", i, 100, 1.0) for i in range(100)], "series_key string, pos bigint, n bigint, value double")
    assert with_neighbors(series, [1]).rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_large_inputs_get_more_tasks(spark, tmp_path, monkeypatch):
    spark.range(1000).repartition(6).write.parquet(f"{tmp_path}/a table")
    rows = spark.read.parquet(f"{tmp_path}/a table")
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert layout.spread(rows, "id").rdd.getNumPartitions() == least
    monkeypatch.setattr(layout, "TASK_BYTES", stored_bytes(rows) // (3 * least))
    assert layout.spread(rows, "id").rdd.getNumPartitions() >= 3 * least
