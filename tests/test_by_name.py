"""Operators applied by name, checked against plain NumPy versions series by series."""

import math

import numpy as np
import pandas as pd
import pytest

from seriesforge.functions.naming import REGISTERED_OPERATORS
from seriesforge.plans import site_panels as SP
from seriesforge.plans.observation_jobs import BUILD_SERIES_SQL
from tests import brute
from tests.compare import assert_frames_match, duck
from tests.tables import write_readings, write_sensors


def series_lists(tables):
    rows = duck(BUILD_SERIES_SQL, tables).sort_values(["series_key", "pos"])
    return {k: g["value"].tolist() for k, g in rows.groupby("series_key", sort=False)}


def test_expand_candidates(spark, sf001):
    matrix = duck(SP.SITE_TRAINING_MATRIX_SQL, sf001)
    series = duck(BUILD_SERIES_SQL, sf001)
    labels = {(r.series_key, r.ts): r.label for r in series.itertuples()}
    expected = []
    for site, g in matrix.sort_values(["site_id", "pos"]).groupby("site_id"):
        names = list(g["names"].iloc[0])
        for slot, p in enumerate(names):
            x = [float(f[slot]) for f in g["features"]]
            own = [labels[(p, t)] for t in g["ts"]]
            for op in REGISTERED_OPERATORS:
                for pos, v in enumerate(brute.expand_full(op, x)):
                    expected.append((site, f"{p}${op}", p, op, pos, v, own[pos]))
    want = pd.DataFrame(expected, columns=["site_id", "feature", "parent", "op", "pos", "value", "label"])
    got = SP.expand_candidates(spark, sf001).toPandas()
    assert_frames_match(got, want, ["feature", "pos"], rel=1e-8, abs_=1e-6)


def requested(op, x, p, standard):
    """Expected ``[(idx, value)]`` of one request."""
    if op == "roll":
        return list(enumerate(brute.roll(x, p["shift"])))
    if op == "diff":
        return list(enumerate(brute.diff(x, p["derivative"], standard)))
    if op == "aggregateOnChunks":
        return list(enumerate(brute.chunks(x, p["chunk_size"], p["agg_func"])))
    if op == "cidCE":
        return [(0, brute.cid_ce(x, p["normalize"], standard))]
    if op == "meanChange":
        return [(0, brute.mean_change(x, standard))]
    if op == "meanSecondDerivativeCentral":
        return [(0, brute.msdc(x, standard))]
    if op == "absoluteSumOfChanges":
        return [(0, brute.abs_changes(x, standard))]
    if op == "longestStrikeAboveMean":
        return [(0, float(brute.longest_strike(x)))]
    if op == "timeReversalAsymmetryStatistic":
        return [(0, brute.tra(x, p["lag"], standard))]
    if op == "c3":
        return [(0, brute.c3(x, p["lag"], standard))]
    if op == "autoCorrelation":
        return [(0, brute.autocorrelation(x, p["lag"]))]
    if op == "aggAutoCorrelation":
        return [(0, brute.agg_autocorrelation(x, p["max_lag"], p["agg_func"]))]
    if op == "partialAutoCorrelation":
        return list(enumerate(brute.pacf(x, 3), start=1))
    if op == "numberPeaks":
        return [(0, float(brute.peaks(x, p["support"])))]
    if op == "estimateFriedrichCoef":
        return list(enumerate(brute.friedrich(x, p["m"], int(math.floor(p["r"])))))
    raise AssertionError(op)


def test_score_features_matches_numpy_ridge(spark, sf001):
    got = SP.score_features(spark, sf001).toPandas()
    cands = SP.expand_candidates(spark, sf001).toPandas()
    base = SP.panel(spark, sf001).toPandas()
    for site in sorted(got["site_id"].unique())[:12]:
        b = base[base.site_id == site]
        cols = {f: g.sort_values("pos")["value"].to_numpy() for f, g in b.groupby("feature")}
        c = cands[cands.site_id == site]
        cols.update({f: g.sort_values("pos")["value"].to_numpy() for f, g in c.groupby("feature")})
        y = b[b.feature == b.feature.iloc[0]].sort_values("pos")["y"].to_numpy()
        names = sorted(cols)
        x = np.column_stack([cols[k] for k in names])
        beta = np.zeros(len(names))
        vary = [i for i in range(len(names)) if x[:, i].min() < x[:, i].max()]
        if y.std() > 0 and vary:
            xv = x[:, vary]
            cov = np.cov(xv, rowvar=False, bias=True).reshape(len(vary), len(vary))
            rhs = ((xv - xv.mean(0)) * (y - y.mean())[:, None]).mean(0)
            beta[vary] = np.linalg.solve(cov + 0.4 / y.std() * np.diag(np.diag(cov)), rhs)
        mine = got[got.site_id == site].set_index("feature")["score"]
        for k, bk in zip(names, beta):
            assert math.isclose(mine[k], abs(bk), rel_tol=1e-6, abs_tol=1e-9), (site, k)


def test_search_finds_planted_feature(spark, tmp_path):
    rng = np.random.default_rng(7)
    n = 120
    a = rng.normal(size=n).cumsum()
    b = rng.normal(size=n)
    # Made-up panel: the target's label is the lag-1 change of series a.
    label = [float(v) for v in brute.diff(list(a), 1)]
    folder = str(tmp_path)
    write_readings(folder, {"p.a": list(a), "p.b": list(b), "p.t": list(rng.normal(size=n))}, {"p.t": label})
    write_sensors(folder, {"p.a": (5, "feature"), "p.b": (5, "feature"), "p.t": (5, "target")})
    rounds = SP.search_features(spark, folder).orderBy("round").collect()
    assert rounds[0]["feature"] == "p.a$diff"
    assert [r["round"] for r in rounds] == [1, 2, 3]
    assert rounds[1]["feature"].startswith("p.a$diff#") and rounds[2]["feature"].startswith(rounds[1]["feature"] + "#")
