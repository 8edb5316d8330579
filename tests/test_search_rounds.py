"""Three rounds of the feature search on every site against plain NumPy; scores with odd columns."""

import numpy as np
import pytest

from seriesforge.functions import ridge
from seriesforge.functions.naming import REGISTERED_OPERATORS
from seriesforge.plans import site_panels as SP
from tests.brute import expand_full
from tests.tables import write_readings, write_sensors


def ridge_scores(columns: dict[str, np.ndarray], y: np.ndarray) -> dict[str, float]:
    """Absolute coefficients of all columns; constant ones and those with a value that is not finite score 0."""
    scores = dict.fromkeys(columns, 0.0)
    used = [name for name, x in columns.items() if np.isfinite(x).all() and x.min() < x.max()]
    if used and y.min() < y.max():
        x = np.column_stack([columns[name] for name in used])
        cov = np.cov(x, rowvar=False, bias=True).reshape(len(used), len(used))
        c = ((x - x.mean(axis=0)) * (y - y.mean())[:, None]).mean(axis=0)
        beta = np.linalg.solve(cov + 0.4 / y.std() * np.diag(np.diag(cov)), c)
        scores |= dict(zip(used, np.abs(beta)))
    return scores


def plain_search(base: dict[str, np.ndarray], y: np.ndarray, rounds: int = 3) -> list[tuple[int, str, float]]:
    selected, frontier, found = dict(base), dict(base), []
    for r in range(1, rounds + 1):
        candidates = {
            f"{name}{'#' if '$' in name else '$'}{op}": np.array(expand_full(op, list(x)), dtype=float)
            for name, x in frontier.items() for op in REGISTERED_OPERATORS
        }
        if all(not np.isfinite(x).all() or x.min() == x.max() for x in candidates.values()):
            break
        scores = ridge_scores(selected | candidates, y)
        best = min(candidates, key=lambda name: (-round(scores[name], 9), name))
        found.append((r, best, scores[best]))
        frontier = {best: candidates[best]}
        selected |= frontier
    return found


def assert_search_equals_plain(spark, tables):
    panel = SP.panel(spark, tables).toPandas().sort_values(["site_id", "feature", "pos"])
    got = SP.search_features(spark, tables).toPandas().sort_values(["site_id", "round"])
    rounds = {site: list(rows[["round", "feature", "score"]].itertuples(index=False, name=None)) for site, rows in got.groupby("site_id")}
    compared = 0
    for site, rows in panel.groupby("site_id"):
        series = {name: part["value"].to_numpy() for name, part in rows.groupby("feature")}
        y = next(part["y"].to_numpy() for _, part in rows.groupby("feature"))
        want = plain_search(series, y)
        mine = rounds.pop(site, [])
        assert [(r, name) for r, name, _ in mine] == [(r, name) for r, name, _ in want], site
        assert [s for *_, s in mine] == pytest.approx([s for *_, s in want], rel=1e-6, abs=1e-9), site
        compared += len(want)
    assert compared and not rounds


def test_three_rounds_equal_numpy_on_all_sites(spark, sf001):
    assert_search_equals_plain(spark, sf001)


def test_infinite_readings_and_constant_labels(spark, tmp_path):
    rng = np.random.default_rng(5)
    a, b = rng.normal(size=(2, 40))
    labels = [float(v) for v in 2 * a + rng.normal(size=40)]
    # Made-up sites: one with an infinite reading, one with a constant label.
    write_readings(str(tmp_path), {
        "p.a": list(a), "p.b": [float("inf"), *b[1:]], "p.t": list(b), "q.a": list(a), "q.t": list(b),
    }, {"p.t": labels, "q.t": [1.0] * 40})
    write_sensors(str(tmp_path), {
        "p.a": (1, "feature"), "p.b": (1, "feature"), "p.t": (1, "target"), "q.a": (2, "feature"), "q.t": (2, "target"),
    })
    scores = SP.score_features(spark, str(tmp_path)).toPandas().set_index("feature")["score"]
    assert np.isfinite(scores).all() and scores["p.b"] == 0 and scores["p.a"] > 0.1
    top = SP.top_k_features(spark, str(tmp_path)).toPandas()
    for site, rows in top.groupby("site_id"):
        mine = scores[[name for name in scores.index if "$" in name and name.startswith("pq"[site - 1])]]
        want = sorted(mine.items(), key=lambda item: (-round(item[1], 9), item[0]))[:3]
        assert list(rows.sort_values("rank")["feature"]) == [name for name, _ in want]
    assert_search_equals_plain(spark, str(tmp_path))


def test_moments_grow_by_a_border():
    rng = np.random.default_rng(3)
    x, y = rng.normal(size=(300, 6)) * [1, 5, 1e-3, 1, 1, 1], rng.normal(size=300)
    whole = ridge.moments_of(np.empty((300, 0)), x, y)
    known = ridge.moments_of(np.empty((300, 0)), x[:, [3, 0, 1, 2]], y)
    halves = [ridge.moments_of(x[part][:, [0, 1, 2, 3]], x[part][:, 4:], y[part]) for part in (slice(0, 90), slice(90, 300))]
    grown = ridge.extended(ridge.chosen(known, [1, 2, 3, 0]), ridge.merged(*halves))
    assert np.allclose(ridge.fit(grown)[0], ridge.fit(whole)[0], rtol=1e-9)


def test_many_blocks_merge_in_levels(spark):
    rng = np.random.default_rng(4)
    x, y = rng.normal(size=(200, 2)), rng.normal(size=200)
    rows = [("g", i, i // 3, [], [float(v) for v in row], None, float(t)) for i, (row, t) in enumerate(zip(x, y))]
    schema = "grp string, pos long, blk long, known array<double>, new array<double>, names array<string>, y double"
    row = ridge.group_moments(spark.createDataFrame(rows, schema).repartition(7)).toPandas().iloc[0]
    whole = ridge.moments_of(np.empty((200, 0)), x, y)
    assert row["rows"] == 200 and np.allclose(ridge.moments_from(row).cross, whole.cross)
