"""Selected series come straight from the stored panel."""

from seriesforge.operators.search import selected_values


def test_selected_series_take_labels_from_the_panel(spark, tmp_path):
    panel = spark.createDataFrame([(1, "a", 0, 2.0, 5.0)], "site_id bigint, feature string, pos bigint, value double, y double")
    assert [tuple(r) for r in selected_values(spark, panel, None, str(tmp_path)).collect()] == [(1, "a", 0, 0, 2.0, 5.0)]
