"""Every per-series table against its DuckDB reference query at sf0.01."""

import pytest

from seriesforge.plans import series_tables as Q
from tests.compare import assert_frames_match, duck

CASES = [
    (Q.series_sum, Q.SERIES_SUM_SQL, ["series_key"], {}),
    (Q.series_mean, Q.SERIES_MEAN_SQL, ["series_key"], {}),
    (Q.series_std, Q.SERIES_STD_SQL, ["series_key"], {}),
    (Q.chunk_aggregate, Q.CHUNK_AGGREGATE_SQL, ["series_key", "chunk"], {"chunk_std": 1e-7}),
    (Q.chunk_aggregate_udaf, Q.CHUNK_LAST_MINUS_FIRST_SQL, ["series_key", "chunk"], {}),
    (Q.cid_ce, Q.CID_CE_SQL, ["series_key"], {}),
    (Q.mean_change, Q.MEAN_CHANGE_SQL, ["series_key"], {}),
    (Q.mean_second_derivative_central, Q.MEAN_SECOND_DERIVATIVE_CENTRAL_SQL, ["series_key"], {"msdc": 1e-6}),
    (Q.absolute_sum_of_changes, Q.ABSOLUTE_SUM_OF_CHANGES_SQL, ["series_key"], {}),
    (Q.longest_strike_above_mean, Q.LONGEST_STRIKE_ABOVE_MEAN_SQL, ["series_key"], {}),
    (Q.run_lengths, Q.RUN_LENGTHS_SQL, ["series_key", "start_pos"], {}),
    (Q.series_mask, Q.SERIES_MASK_SQL, ["series_key", "pos"], {}),
    (Q.time_reversal_asymmetry, Q.TIME_REVERSAL_ASYMMETRY_SQL, ["series_key", "lag"], {}),
    (Q.roll, Q.ROLL_SQL, ["series_key", "pos"], {}),
    (Q.diff, Q.DIFF_SQL, ["series_key", "pos"], {}),
    (Q.normalize, Q.NORMALIZE_SQL, ["series_key", "pos"], {}),
    (Q.series_abs, Q.SERIES_ABS_SQL, ["series_key", "pos"], {}),
    (Q.series_sqrt, Q.SERIES_SQRT_SQL, ["series_key", "pos"], {}),
    (Q.autocorrelation, Q.AUTOCORRELATION_SQL, ["series_key", "lag"], {}),
    (Q.agg_autocorrelation, Q.AGG_AUTOCORRELATION_SQL, ["series_key"], {"acf_std": 1e-7}),
    (Q.partial_autocorrelation, Q.PARTIAL_AUTOCORRELATION_SQL, ["series_key", "lag"], {}),
    (Q.number_peaks, Q.NUMBER_PEAKS_SQL, ["series_key"], {}),
    (Q.friedrich_coefficients, Q.FRIEDRICH_COEFFICIENTS_SQL, ["series_key", "power"], {}),
    (Q.alarm_runs, Q.ALARM_RUNS_SQL, ["series_key"], {}),
    (Q.change_profile, Q.CHANGE_PROFILE_SQL, ["series_key"], {"std_change": 1e-7}),
    (Q.downsampled_profile, Q.DOWNSAMPLED_PROFILE_SQL, ["series_key"], {}),
    (Q.most_erratic_series, Q.MOST_ERRATIC_SERIES_SQL, ["site_id", "rank"], {}),
    (Q.series_dot, Q.SERIES_DOT_SQL, ["key_a", "key_b"], {}),
    (Q.c3_statistic, Q.C3_SQL, ["series_key", "lag"], {}),
    (Q.series_gap_profile, Q.SERIES_GAP_PROFILE_SQL, ["series_key"], {}),
    (Q.series_profile, Q.SERIES_PROFILE_SQL, ["series_key"], {"mean_second_derivative_central": 1e-6}),
]


@pytest.mark.parametrize("query,sql,key,abs_cols", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, scale, query, sql, key, abs_cols):
    tables = f"{data_root}/{scale}"
    got = query(spark, tables).toPandas()
    want = duck(sql, tables)
    assert_frames_match(got, want, key, rel=1e-8, abs_=1e-9, abs_cols=abs_cols)
