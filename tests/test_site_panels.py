"""Site matrices against reference SQL; ridge scores against a known four-row panel."""

import numpy as np
import pytest

from seriesforge.functions.ridge import fit_groups, solve
from seriesforge.plans import site_panels as SP
from tests.compare import assert_frames_match, duck

CASES = [
    (SP.site_training_matrix, SP.SITE_TRAINING_MATRIX_SQL, ["site_id", "pos"]),
    (SP.feature_matrix, SP.FEATURE_MATRIX_SQL, ["site_id", "pos"]),
    (SP.site_panel_coverage, SP.SITE_PANEL_COVERAGE_SQL, ["site_id"]),
]


@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, scale, query, sql, key):
    tables = f"{data_root}/{scale}"
    assert_frames_match(query(spark, tables).toPandas(), duck(sql, tables), key)


# A four-timestamp panel of series A, B and C with known ridge coefficients;
# slots are A, B, C and C's labels are the target.
PANEL = {
    "A": ([1.2, 1.2, 12.2, 4.2], [2.21, 3.4, 5.6, 2.3]),
    "B": ([2.2, 2.2, 3.6, 3.7], [9.2, 6.1, 2.3, 2.3]),
    "C": ([1.9, 1.4, 2.2, 1.2], [6.7, 4.3, 9.8, 4.2]),
}


def test_ridge_matches_reference_panel(spark):
    x = np.array([PANEL[k][0] for k in "ABC"]).T
    y = PANEL["C"][1]
    rows = spark.createDataFrame(
        [("p", i, [float(v) for v in row], ["A", "B", "C"], float(t)) for i, (row, t) in enumerate(zip(x, y))],
        "grp string, pos bigint, features array<double>, names array<string>, y double",
    ).repartition(3)
    got = {r["feature"]: r for r in fit_groups(rows).collect()}
    assert [round(got[k]["coefficient"], 6) for k in "ABC"] == [0.169474, 0.06425, 3.710073]
    assert round(got["A"]["intercept"], 6) == -0.948831


def test_ridge_drops_constant_columns_and_constant_label():
    x = np.array([[1.0, 5.0], [2.0, 5.0], [4.0, 5.0]])
    y = np.array([1.0, 2.0, 2.5])
    n = len(y)
    mx, my = x.mean(axis=0), y.mean()
    dx, dy = x - mx, y - my
    beta, intercept, _ = solve(n, mx, my, dx.T @ dx, dx.T @ dy, float(dy @ dy), x.min(axis=0), x.max(axis=0))
    assert beta[1] == 0.0 and beta[0] > 0
    flat = np.zeros(3)
    beta, intercept, _ = solve(n, mx, 2.0, dx.T @ dx, dx.T @ flat, 0.0, x.min(axis=0), x.max(axis=0))
    assert list(beta) == [0.0, 0.0] and intercept == 2.0


def _planted(folder):
    from tests.brute import diff
    from tests.tables import write_readings, write_sensors

    rng = np.random.default_rng(11)
    n = 90
    a = rng.normal(size=n).cumsum()
    # Made-up panel: the target's label is the lag-1 change of series a.
    write_readings(folder, {"q.a": list(a), "q.b": list(rng.normal(size=n)), "q.t": list(rng.normal(size=n))},
                   {"q.t": [float(v) for v in diff(list(a), 1)]})
    write_sensors(folder, {"q.a": (9, "feature"), "q.b": (9, "feature"), "q.t": (9, "target")})


def test_search_resumes_after_a_stop(spark, tmp_path):
    from seriesforge.operators import search as G
    from seriesforge.sources.storage import published

    tables = str(tmp_path / "tables")
    _planted(tables)
    whole = SP.site_feature_search(spark, tables, str(tmp_path / "whole")).orderBy("round").collect()
    state = str(tmp_path / "stopped")
    base, targets = SP.stored_panel(spark, tables, state)
    G.search_rounds(spark, base, targets, f"{state}/rounds", max_features=1, k=1)
    round_one = published(spark, G.round_marker(f"{state}/rounds", 1))
    first = spark.read.parquet(f"{round_one}/winners").collect()
    resumed = SP.site_feature_search(spark, tables, state).orderBy("round").collect()
    assert [tuple(r) for r in resumed] == [tuple(r) for r in whole]
    assert published(spark, G.round_marker(f"{state}/rounds", 1)) == round_one
    assert spark.read.parquet(f"{round_one}/winners").collect() == first


def test_catalog_merge_adds_each_name_once(spark, tmp_path):
    book = str(tmp_path / "catalog")
    # Made-up catalogue rows: a name registered twice (once with a leading space) and a chained name.
    spark.createDataFrame(
        [(1, " A", None, "svc"), (2, "A", None, "svc"), (3, "B$roll", None, "svc")],
        "feature_id bigint, feature string, registered_at timestamp, registered_by string",
    ).write.parquet(book)
    new = spark.createDataFrame([("A",), ("A$diff",), ("B$roll",)], "feature string")
    first = {r["feature"]: (r["feature_id"], r["is_new"]) for r in SP.merge_names(spark, book, new).collect()}
    assert first == {"A": (1, False), "A$diff": (None, True), "B$roll": (3, False)}
    second = {r["feature"]: r["is_new"] for r in SP.merge_names(spark, book, new).collect()}
    assert not any(second.values())
    assert spark.read.parquet(book).count() == 4
