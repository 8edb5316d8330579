"""Daily totals, excursions, filled panels and predicted labels."""

import math

import pytest
from pyspark.sql import functions as F
from seriesforge.plans import monitoring_jobs as M
from seriesforge.plans.site_panels import _SITE_SERIES_SQL, fit_site_ridge, site_panel_coverage
from seriesforge.plans.tables import long_series
from tests.compare import assert_frames_match, duck
from tests.tables import write_readings, write_sensors

CASES = [
    (M.daily_series_rollup, M.DAILY_SERIES_ROLLUP_SQL, ["series_key", "day_start"]),
    (M.excursion_episodes, M.EXCURSION_EPISODES_SQL, ["series_key", "condition", "start_pos"]),
    (M.fill_panel_gaps, M.FILL_PANEL_GAPS_SQL, ["series_key", "ts"]),
]


@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, scale, query, sql, key):
    tables = f"{data_root}/{scale}"
    assert_frames_match(query(spark, tables).toPandas(), duck(sql, tables), key, rel=1e-8)


def test_episodes_take_any_condition(spark, tmp_path):
    write_readings(str(tmp_path), {"a": [1, 5, 6, 1, 7], "flat": [9, 9, 9], "b": [float("inf"), 8, 8]})
    above_four = M.Condition("above_four", F.col("value") > 4, F.max)
    found = M.episodes(long_series(spark, str(tmp_path)), [above_four]).collect()
    assert sorted(tuple(r) for r in found) == [
        ("a", "above_four", 1, 2, 60_000, 120_000, 6.0), ("a", "above_four", 4, 1, 240_000, 240_000, 7.0)
    ]


def test_gaps_are_filled_across_far_apart_times(spark):
    """Made-up readings, one of them near the end of the long range."""
    far = 9_223_372_036_854_775_000
    rows = [(1, "a", 0, 1.0, None), (1, "b", 5, 2.0, 7.0), (1, "a", far, 3.0, None), (2, "c", -far, 4.0, None)]
    found = M.last_known(spark.createDataFrame(rows, "site_id long, series_key string, ts long, value double, label double"))
    assert {tuple(r) for r in found.collect()} == {
        (1, 0, "a", 1.0, None, 0), (1, 5, "a", 1.0, None, 5), (1, far, "a", 3.0, None, 0),
        (1, 0, "b", None, None, None), (1, 5, "b", 2.0, 7.0, 0), (1, far, "b", 2.0, 7.0, far - 5), (2, -far, "c", 4.0, None, 0),
    }


def test_predictions_apply_the_site_model_to_unlabelled_rows(spark, data_root):
    tables = f"{data_root}/sf0.01"
    got = M.predict_missing_labels(spark, tables).toPandas()
    rows = duck(_SITE_SERIES_SQL + """
        SELECT s.site_id, s.ts, list(s.series_key) AS keys, list(s.value) AS vals, any_value(t.target) AS target
        FROM s JOIN t USING (site_id) GROUP BY s.site_id, s.ts
        HAVING count(*) = any_value(t.width) AND max(s.label) FILTER (WHERE s.series_key = t.target) IS NULL""", tables)
    models = {}
    for r in fit_site_ridge(spark, tables).collect():
        models.setdefault(r["site_id"], (r["intercept"], {}))[1][r["feature"]] = r["coefficient"]
    want = {}
    for r in rows.itertuples():
        intercept, weights = models.get(r.site_id, (None, {}))
        value = None if intercept is None else intercept + sum(weights[k] * v for k, v in zip(r.keys, r.vals))
        want[r.site_id, r.ts] = (r.target, value)
    assert len(got) == len(want) > 0
    for r in got.itertuples():
        target, value = want[r.site_id, r.ts]
        assert r.series_key == target
        assert math.isnan(r.prediction) if value is None else math.isclose(r.prediction, value, rel_tol=1e-7, abs_tol=1e-9)
    coverage = site_panel_coverage(spark, tables).toPandas()
    assert len(got) == (coverage["shared_ts"] - coverage["matrix_rows"]).sum()


def test_sites_with_too_few_labels_get_null_predictions(spark, tmp_path):
    write_readings(str(tmp_path), {"a": [1, 2, 3], "b": [4, 5, 6]}, {"b": [1.0, None, None]})
    write_sensors(str(tmp_path), {"a": (1, "feature"), "b": (1, "target")})
    got = sorted(tuple(r) for r in M.predict_missing_labels(spark, str(tmp_path)).collect())
    assert got == [(1, 60_000, "b", None), (1, 120_000, "b", None)]
