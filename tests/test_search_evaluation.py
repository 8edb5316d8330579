"""Held-out evaluation and the search over the whole pool against plain NumPy."""

import numpy as np
import pandas as pd
import pytest

from seriesforge.functions.naming import REGISTERED_OPERATORS
from seriesforge.plans import search_evaluation as E
from seriesforge.plans import site_panels as SP
from seriesforge.plans.tables import long_series
from tests.brute import expand_full
from tests.tables import write_readings, write_sensors
from tests.test_search_rounds import plain_search


def ridge(x, y):
    """Coefficients and intercept; constant columns get 0."""
    used = [i for i in range(x.shape[1]) if x[:, i].min() < x[:, i].max()]
    beta = np.zeros(x.shape[1])
    if used and y.min() < y.max():
        cov = np.cov(x[:, used], rowvar=False, bias=True).reshape(len(used), len(used))
        c = ((x[:, used] - x[:, used].mean(axis=0)) * (y - y.mean())[:, None]).mean(axis=0)
        beta[used] = np.linalg.solve(cov + 0.4 / y.std() * np.diag(np.diag(cov)), c)
    return beta, y.mean() - beta @ x.mean(axis=0)


def applied(name, series):
    base, _, chain = name.partition("$")
    x = series[base]
    for op in chain.split("#") if chain else []:
        x = np.array(expand_full(op, list(x)), dtype=float)
    return x


def test_errors_on_held_out_rows_equal_numpy(spark, sf0001):
    panel = SP.panel(spark, sf0001).toPandas().sort_values(["site_id", "feature", "pos"])
    got = E.evaluate_search_holdout(spark, sf0001).toPandas().set_index("site_id")
    for site, rows in panel.groupby("site_id"):
        series = {name: part["value"].to_numpy() for name, part in rows.groupby("feature")}
        y = rows[rows["feature"] == rows["feature"].iloc[0]]["y"].to_numpy()
        held = len(y) // 5
        if not held:
            assert site not in got.index
            continue
        parts = [{name: x[part] for name, x in series.items()} for part in (slice(0, -held), slice(-held, None))]
        winners = [name for _, name, _ in plain_search(parts[0], y[:-held])]
        errors = []
        for names in (list(series), [*series, *winners]):
            train, test = (np.column_stack([applied(name, part) for name in names]) for part in parts)
            beta, intercept = ridge(train, y[:-held])
            errors.append(np.sqrt(((test @ beta + intercept - y[-held:]) ** 2).mean()))
        row = got.loc[site]
        assert (row["train_rows"], row["test_rows"], row["winners"]) == (len(y) - held, held, len(winners))
        assert [row["rmse_base"], row["rmse_selected"]] == pytest.approx(errors, rel=1e-6, abs=1e-9)
        got = got.drop(site)
    assert got.empty


def plain_pool_search(series: dict[str, np.ndarray], target: str, labels: np.ndarray, rounds: int = 3):
    """The search with one system row per column."""
    at = np.flatnonzero(np.isfinite(labels))
    y = labels[at]

    def column(x):
        reached = x[at[at < len(x)]]
        if not len(reached) or not np.isfinite(reached).all() or np.ptp(reached) <= 1e-9 * np.abs(reached).max():
            return None
        return np.append(reached, np.full(len(at) - len(reached), reached.mean()))

    selected, frontier, found = dict(series), dict(series), []
    for r in range(1, rounds + 1):
        fresh = {
            f"{name}{'#' if '$' in name else '$'}{op}": np.array(expand_full(op, list(x)), dtype=float)
            for name, x in frontier.items() for op in REGISTERED_OPERATORS
        }
        columns = {name: c for name, x in (selected | fresh).items() if (c := column(x)) is not None}
        if not columns.keys() & fresh.keys():
            break
        beta, _ = ridge(np.column_stack(list(columns.values())), y)
        scores = dict.fromkeys(fresh, 0.0) | dict(zip(columns, np.abs(beta)))
        best = min(fresh, key=lambda name: (-round(scores[name], 9), name))
        found.append((r, target, best, scores[best]))
        frontier = {best: fresh[best]}
        selected |= frontier
    return found


def assert_pool_search_equals_plain(spark, tables, target):
    rows = long_series(spark, tables).toPandas().sort_values(["series_key", "pos"])
    series = {name: part["value"].to_numpy() for name, part in rows.groupby("series_key")}
    labels = rows[rows["series_key"] == target]["label"].to_numpy(dtype=float)
    want = plain_pool_search(series, target, labels)
    got = [tuple(row) for row in E.pool_feature_search(spark, tables).orderBy("round").collect()]
    assert [row[:3] for row in got] == [row[:3] for row in want]
    assert [row[3] for row in got] == pytest.approx([row[3] for row in want], rel=1e-6, abs=1e-9)


def test_pool_search_equals_numpy(spark, sf0001):
    sensors = pd.read_parquet(f"{sf0001}/sensors.parquet")
    keys = {row["series_key"] for row in long_series(spark, sf0001).select("series_key").distinct().collect()}
    assert_pool_search_equals_plain(spark, sf0001, max(k for k in sensors[sensors["role"] == "target"]["series_key"] if k in keys))


@pytest.mark.parametrize("constant", [False, True])
def test_pool_search_with_short_and_infinite_series(spark, tmp_path, constant):
    rng = np.random.default_rng(8)
    # Made-up pool: series of unlike lengths, one with an infinite reading; some labels are missing.
    series = {f"p.{name}": list(rng.normal(size=n)) for name, n in (("a", 60), ("b", 7), ("c", 1), ("d", 90), ("t", 50))}
    series["p.a"][4] = float("inf")
    labels = [None if i % 7 == 3 else 1.0 if constant else float(v) for i, v in enumerate(rng.normal(size=50))]
    write_readings(str(tmp_path), series, {"p.t": labels})
    write_sensors(str(tmp_path), {"p.t": (1, "target"), "p.x": (1, "target")})
    assert_pool_search_equals_plain(spark, str(tmp_path), "p.t")
