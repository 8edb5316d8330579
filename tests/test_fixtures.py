"""Known values of every operator on short hand-checked series, on tiny tables."""

import math

import pytest

from seriesforge.plans import series_tables as Q
from seriesforge.plans import site_panels as SP
from tests.tables import write_readings, write_sensors

RAMP = [1.0, 2.0, 3.0, 4.0]
IRREGULAR = [3.0, 1.0, 4.0, 1.0, 5.0, 9.0, 2.0, 6.0]
FIVE = [1.0, 2.0, 3.0, 4.0, 5.0]


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("fixtures"))
    write_readings(folder, {
        "ramp": RAMP, "irregular": IRREGULAR, "five": FIVE, "flat": [5.0, 5.0, 5.0], "tenths": [0.7, 0.7, 0.7],
        "single": [7.0], "squares": [1.0, 4.0, 9.0, 16.0, 25.0], "signs": [1.0, -2.0, -3.0, 4.0, -5.0],
        "mask": [1.0, 0.0, 0.0, 1.0, 1.0, 1.0, 0.0, 1.0, 1.0, 1.0, 1.0],
    })
    return folder


def by_key(df, *cols):
    return {r["series_key"]: (r[cols[0]] if len(cols) == 1 else tuple(r[c] for c in cols)) for r in df.collect()}


def series_of(df, col):
    out = {}
    for r in df.orderBy("series_key", "pos").collect():
        out.setdefault(r["series_key"], []).append(r[col])
    return out


def close(a, b, tol=1e-6):
    return all(math.isclose(x, y, rel_tol=tol, abs_tol=tol) for x, y in zip(a, b)) and len(a) == len(b)


def test_roll_left_right_and_oversized(spark, tables):
    df = Q.roll(spark, tables)
    right = series_of(df, "roll_3")
    assert right["five"] == [4.0, 5.0, 1.0, 2.0, 3.0]
    assert right["irregular"] == [1.0, 5.0, 9.0, 2.0, 6.0, 3.0, 1.0, 4.0]
    assert right["ramp"] == [4.0, 1.0, 2.0, 3.0]
    assert right["single"] == [7.0]
    left = series_of(df, "roll_minus_3")
    assert left["five"] == [3.0, 4.0, 5.0, 1.0, 2.0]


def test_diff_padded_and_standard(spark, tables):
    df = Q.diff(spark, tables)
    assert series_of(df, "diff_1")["five"] == [1.0] * 5
    assert series_of(df, "diff_1")["irregular"] == [3, -2, 3, -3, 4, 4, -7, 4]
    assert series_of(df, "diff_2")["ramp"] == [1.0, 2.0, 2.0, 2.0]
    assert series_of(df, "diff_1_standard")["ramp"] == [None, 1.0, 1.0, 1.0]


def test_sum_mean_std_sqrt_abs_normalize(spark, tables):
    assert by_key(Q.series_sum(spark, tables), "series_sum")["five"] == 15.0
    assert by_key(Q.series_mean(spark, tables), "series_mean")["five"] == 3.0
    assert math.isclose(by_key(Q.series_std(spark, tables), "series_std")["five"], math.sqrt(2))
    assert series_of(Q.series_sqrt(spark, tables), "sqrt_value")["squares"] == FIVE
    assert series_of(Q.series_abs(spark, tables), "abs_value")["signs"] == FIVE
    z = series_of(Q.normalize(spark, tables), "z")
    assert close(z["five"], [v / math.sqrt(2) for v in [-2, -1, 0, 1, 2]])
    assert z["flat"] == [0.0, 0.0, 0.0]


def test_mask_and_runs(spark, tables):
    mask = series_of(Q.series_mask(spark, tables), "mask")
    assert mask["five"] == [False, False, False, True, True]
    assert mask["tenths"] == [False, False, False]
    runs = {(r["start_pos"], r["length"]) for r in Q.run_lengths(spark, tables).where("series_key = 'mask'").collect()}
    assert runs == {(0, 1), (3, 3), (7, 4)}


def test_chunks(spark, tables):
    sums = {r["chunk"]: r["result"] for r in Q.chunk_aggregate_udaf(spark, tables).where("series_key = 'ramp'").collect()}
    assert sums == {0: 3.0}
    ten = Q.chunk_aggregate(spark, tables).where("series_key = 'ramp'").collect()
    assert [(r["chunk"], r["rows"], r["chunk_sum"]) for r in ten] == [(0, 4, 10.0)]


def test_derived_statistics(spark, tables):
    cid = by_key(Q.cid_ce(spark, tables), "cid_ce_raw", "cid_ce_raw_standard", "cid_ce_norm")
    assert close(cid["ramp"], [2.0, math.sqrt(3), 2.049390])
    assert close(cid["irregular"][:2], [math.sqrt(128), math.sqrt(119)])
    assert close([cid["irregular"][2]], [4.256826])
    mc = by_key(Q.mean_change(spark, tables), "mean_change", "mean_change_standard")
    assert close(mc["irregular"], [0.75, 3 / 7]) and mc["single"] == (7.0, None)
    ms = by_key(Q.mean_second_derivative_central(spark, tables), "msdc", "msdc_standard")
    assert abs(ms["irregular"][0]) < 1e-9 and close([ms["irregular"][1]], [0.5])
    asc = by_key(Q.absolute_sum_of_changes(spark, tables), "absolute_sum_of_changes", "absolute_sum_of_changes_standard")
    assert asc["ramp"] == (4.0, 3.0) and asc["irregular"] == (30.0, 27.0) and asc["flat"][0] == 5.0
    ls = by_key(Q.longest_strike_above_mean(spark, tables), "longest_strike_above_mean")
    assert (ls["ramp"], ls["irregular"], ls["flat"], ls["tenths"]) == (2, 2, 0, 0)
    tra = {(r["series_key"], r["lag"]): (r["compat"], r["standard"]) for r in Q.time_reversal_asymmetry(spark, tables).collect()}
    assert close(tra[("ramp", 1)], [22, 26]) and close(tra[("irregular", 1)], [-341 / 6, 137 / 6])
    assert tra[("ramp", 2)][0] == 0.0 and tra[("ramp", 3)] == (0.0, 0.0)
    c3 = {(r["series_key"], r["lag"]): (r["compat"], r["standard"]) for r in Q.c3_statistic(spark, tables).collect()}
    assert close(c3[("ramp", 1)], [10, 15]) and close(c3[("irregular", 1)], [22.5, 46.5])
    assert math.isnan(c3[("ramp", 2)][0]) and c3[("ramp", 3)] == (0.0, 0.0)


def test_declared_operators(spark, tables):
    acf = {(r["series_key"], r["lag"]): r["autocorrelation"] for r in Q.autocorrelation(spark, tables).collect()}
    assert close([acf[("irregular", 1)], acf[("irregular", 2)]], [-0.200270, 0.059102])
    assert acf[("flat", 1)] is None and acf[("single", 1)] is None
    pacf = {(r["series_key"], r["lag"]): r["pacf"] for r in Q.partial_autocorrelation(spark, tables).collect()}
    assert close([pacf[("irregular", 1)], pacf[("irregular", 2)]], [-0.175236, 0.014050])
    peaks = by_key(Q.number_peaks(spark, tables), "peaks_1")
    assert peaks["irregular"] == 2


def test_change_profile_example(spark, tables):
    row = by_key(Q.change_profile(spark, tables), "changes", "mean_abs_change", "max_abs_change", "longest_rise")
    assert row["irregular"][0] == 7 and close([row["irregular"][1]], [27 / 7])
    assert row["irregular"][2:] == (7.0, 2)
    assert row["single"] == (0, None, None, 0)


def test_reference_panel_matrix(spark, tmp_path):
    folder = str(tmp_path)
    values = {"A": [1.2, 1.2, 12.2, 4.2], "B": [2.2, 2.2, 3.6, 3.7], "C": [1.9, 1.4, 2.2, 1.2]}
    labels = {"A": [2.21, 3.4, 5.6, 2.3], "B": [9.2, 6.1, 2.3, 2.3], "C": [6.7, 4.3, 9.8, 4.2]}
    write_readings(folder, values, labels)
    write_sensors(folder, {"A": (1, "feature"), "B": (1, "feature"), "C": (1, "feature")})
    rows = SP.site_training_matrix(spark, folder).orderBy("pos").collect()
    assert len(rows) == 4 and rows[0]["names"] == ["A", "B", "C"]
    assert rows[0]["features"] == [1.2, 2.2, 1.9] and rows[0]["label"] == 6.7
    fit = {r["feature"]: r for r in SP.fit_site_ridge(spark, folder).collect()}
    assert [round(fit[k]["coefficient"], 6) for k in "ABC"] == [0.169474, 0.06425, 3.710073]
    assert round(fit["A"]["intercept"], 6) == -0.948831
