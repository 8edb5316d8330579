"""Infinite, very large, very small and constant readings leave every other series as it is."""

import math

import pytest

from seriesforge.operators import statistics as S
from seriesforge.operators.transforms import above_mean, with_moments

SERIES = {
    "wide": [1e-200, 1e200, -1e200, 3e-200, 5e-324],
    "up": [1.0, math.inf, 2.0],
    "down": [1.0, -math.inf, 2.0],
    "both": [math.inf, 0.0, -math.inf],
    "plain": [1.0, 2.0, 6.0],
    "flat3": [0.7] * 3,
    "flat24": [0.7] * 24,
}


@pytest.fixture(scope="module")
def series(spark):
    rows = [(k, i, len(v), x) for k, v in SERIES.items() for i, x in enumerate(v)]
    return spark.createDataFrame(rows, "series_key string, pos long, n long, value double")


def test_above_mean(series):
    found: dict[str, list[bool]] = {}
    for row in with_moments(series).select("series_key", "pos", above_mean().alias("up")).orderBy("series_key", "pos").collect():
        found.setdefault(row.series_key, []).append(row.up)
    mean = math.fsum(SERIES["wide"]) / 5
    assert found["wide"] == [x > mean for x in SERIES["wide"]]
    assert found["up"] == [False] * 3 and found["down"] == [True, False, True] and found["both"] == [False] * 3
    assert found["plain"] == [False, False, True] and not any(found["flat24"])


def test_longest_strike(series):
    found = dict(S.longest_strike_above_mean(series).collect())
    assert found["plain"] == 1 and found["up"] == 0 and found["flat3"] == 0


def test_constant_series_have_no_shape(series):
    flat = series.where("series_key like 'flat%'")
    assert {r.pacf for r in S.partial_autocorrelation(flat).collect()} == {None}
    assert {r.coefficient for r in S.friedrich_coefficients(flat).collect()} == {None}
