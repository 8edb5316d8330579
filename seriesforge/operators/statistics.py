"""Per-series statistics as aggregate expressions.

A statistic is a set of aggregate Columns over a neighbour table (see
``with_neighbors``) followed by a projection.  Several statistics computed
together share one neighbour shuffle and one ``groupBy``; partial aggregation
runs before the shuffle on ``series_key``, so a long series costs one row per
task on the wire.  Statistics centred on the series mean get the mean joined
on ``(series_key, blk)`` first (``with_centre``).

``compat`` forms use a zero-padded difference and lag terms that wrap around
the series; ``standard`` forms are the textbook definitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesforge.operators.layout import (
    BLOCK_ROWS,
    KEY,
    attach_per_series,
    block_size,
    circular,
    in_blocks,
    inside,
    number_rows,
    true_runs,
    with_neighbors,
)
from seriesforge.operators.transforms import above_mean, moments



def neighbor_table(series: DataFrame, offsets: Sequence[int], keep: Sequence[str] = ()) -> DataFrame:
    """``with_neighbors`` with at least offsets -1 and 1."""
    return with_neighbors(series, sorted(set(offsets) | {-1, 1}), keep=keep)


def with_centre(series: DataFrame, offsets: Sequence[int], keep: Sequence[str] = ()) -> DataFrame:
    """Neighbour table with the series moments ``mu, sd, lo, hi`` attached."""
    offs = sorted(set(offsets) | {-1, 1})
    rows = with_neighbors(series, offs, keep=keep)
    return attach_per_series(rows, moments(series), block_size(offs, BLOCK_ROWS))


# Aggregate building blocks over a neighbour table.

def first_value() -> Column:
    return F.max(F.when(F.col("pos") == 0, F.col("value")))


def last_value() -> Column:
    return F.max(F.when(F.col("pos") == F.col("n") - 1, F.col("value")))


def squared_changes() -> Column:
    """Sum over i >= 1 of (x[i] - x[i-1])^2; 0 for a one-point series."""
    return F.coalesce(F.sum(F.when(F.col("pos") >= 1, F.pow(F.col("value") - circular(-1), 2))), F.lit(0.0))


def absolute_changes() -> Column:
    """Sum over i >= 1 of |x[i] - x[i-1]|; 0 for a one-point series."""
    return F.coalesce(F.sum(F.when(F.col("pos") >= 1, F.abs(F.col("value") - circular(-1)))), F.lit(0.0))


def msdc_compat() -> Column:
    """Mean of (x[i] - 2 x[(i+1) mod n] + x[(i-1) mod n]) / 2 over all i."""
    return F.avg((F.col("value") - 2 * circular(1) + circular(-1)) / 2)


def msdc_standard() -> Column:
    """Mean of (x[i+2] - 2 x[i+1] + x[i]) / 2 for i < n - 2; null when n < 3."""
    return F.avg(F.when(F.col("pos") < F.col("n") - 2, (inside(2) - 2 * inside(1) + F.col("value")) / 2))


def time_reversal(lag: int, standard: bool) -> Column:
    """Mean for i < n - 2L of b*b*a - a*x[i]^2; 0 when there is no such i.

    compat: a = x[(i-L) mod n], b = x[(i-2L) mod n]; standard: a = x[i+L],
    b = x[i+2L].
    """
    if standard and lag < 0:
        raise ValueError("standard form needs lag >= 0")
    a, b = (inside(lag), inside(2 * lag)) if standard else (circular(-lag), circular(-2 * lag))
    term = b * b * a - a * F.col("value") * F.col("value")
    return F.coalesce(F.avg(F.when(F.col("pos") < F.col("n") - 2 * lag, term)), F.lit(0.0))


def c3(lag: int, standard: bool) -> Column:
    """Mean for i < n - 2L of x[i] * a * b with a, b as in ``time_reversal``.

    compat keeps its own edge cases: NaN when 2L = n (a mean of
    nothing) and 0 when 2L > n.  standard gives 0 whenever 2L >= n.
    """
    if standard and lag < 0:
        raise ValueError("standard form needs lag >= 0")
    a, b = (inside(lag), inside(2 * lag)) if standard else (circular(-lag), circular(-2 * lag))
    mean = F.avg(F.when(F.col("pos") < F.col("n") - 2 * lag, F.col("value") * a * b))
    if standard:
        return F.coalesce(mean, F.lit(0.0))
    return F.coalesce(mean, F.when(F.max(F.col("n")) == 2 * lag, F.lit(float("nan"))).otherwise(F.lit(0.0)))


def peaks(support: int) -> Column:
    """Count of positions strictly above all neighbours within ``support``."""
    if support < 1:
        raise ValueError("support must be >= 1")
    around = [inside(o) for o in range(-support, support + 1) if o != 0]
    ok = (F.col("pos") >= support) & (F.col("pos") < F.col("n") - support) & (F.col("value") > F.greatest(*around)) if len(around) > 1 else None
    if ok is None:
        ok = (F.col("pos") >= support) & (F.col("pos") < F.col("n") - support) & (F.col("value") > around[0])
    return F.count_if(ok)


def lag_product(lag: int) -> Column:
    """Sum over i < n - L of (x[i] - mu)(x[i+L] - mu), on a centred table."""
    return F.sum(F.when(F.col("pos") < F.col("n") - lag, (F.col("value") - F.col("mu")) * (inside(lag) - F.col("mu"))))


# Whole statistics.

def basic_stats(series: DataFrame) -> DataFrame:
    """Sum, mean, deviations and the difference-based statistics of every series.

    One neighbour shuffle and one aggregate.  Columns: ``n, series_sum,
    series_mean, series_std, series_std_about_zero, cid_ce_raw,
    cid_ce_raw_standard, cid_ce_norm, cid_ce_norm_standard, mean_change,
    mean_change_standard, msdc, msdc_standard, absolute_sum_of_changes,
    absolute_sum_of_changes_standard, first_value, last_value``.
    """
    rows = neighbor_table(series, [-1, 1, 2])
    agg = rows.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("value").alias("series_sum"),
        F.avg("value").alias("series_mean"),
        F.stddev_pop("value").alias("series_std"),
        F.sqrt(F.avg(F.col("value") * F.col("value"))).alias("series_std_about_zero"),
        first_value().alias("first_value"),
        last_value().alias("last_value"),
        squared_changes().alias("_sq"),
        absolute_changes().alias("_abs"),
        msdc_compat().alias("msdc"),
        msdc_standard().alias("msdc_standard"),
    )
    return finish_basic(agg)


def finish_basic(agg: DataFrame, extra: Sequence[Column] = ()) -> DataFrame:
    """Projection from the aggregate of ``basic_stats`` to its columns, with ``extra`` ones from the same aggregate."""
    first, last, sd, mu = F.col("first_value"), F.col("last_value"), F.col("series_std"), F.col("series_mean")
    n = F.col("n")
    norm = F.when(sd == 0, F.lit(0.0))
    return agg.select(
        KEY,
        "n",
        "series_sum",
        "series_mean",
        "series_std",
        "series_std_about_zero",
        F.sqrt(first * first + F.col("_sq")).alias("cid_ce_raw"),
        F.sqrt(F.col("_sq")).alias("cid_ce_raw_standard"),
        norm.otherwise(F.sqrt(F.col("_sq") + (first - mu) * (first - mu)) / sd).alias("cid_ce_norm"),
        norm.otherwise(F.sqrt(F.col("_sq")) / sd).alias("cid_ce_norm_standard"),
        (last / n).alias("mean_change"),
        F.when(n > 1, (last - first) / (n - 1)).alias("mean_change_standard"),
        "msdc",
        "msdc_standard",
        (F.abs(first) + F.col("_abs")).alias("absolute_sum_of_changes"),
        F.col("_abs").alias("absolute_sum_of_changes_standard"),
        "first_value",
        "last_value",
        *extra,
    )


def lag_stats(series: DataFrame, lags: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """Time-reversal asymmetry and c3 per series and lag, both forms.

    Columns: ``series_key, lag, tra, tra_standard, c3, c3_standard``.
    """
    lags = list(lags)
    offs = sorted({o for L in lags for o in (L, 2 * L, -L, -2 * L)})
    rows = neighbor_table(series, offs)
    aggs = []
    for L in lags:
        aggs += [
            time_reversal(L, False).alias(f"tra_{L}"),
            time_reversal(L, True).alias(f"tras_{L}"),
            c3(L, False).alias(f"c3_{L}"),
            c3(L, True).alias(f"c3s_{L}"),
        ]
    wide = rows.groupBy(KEY).agg(*aggs)
    per_lag = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(L).alias("lag"),
                    F.col(f"tra_{L}").alias("tra"),
                    F.col(f"tras_{L}").alias("tra_standard"),
                    F.col(f"c3_{L}").alias("c3"),
                    F.col(f"c3s_{L}").alias("c3_standard"),
                )
                for L in lags
            ]
        )
    ).alias("_l")
    return wide.select(KEY, per_lag).select(KEY, "_l.*")


def autocorrelation(series: DataFrame, lags: Sequence[int] = (1, 2, 3), with_n: bool = False) -> DataFrame:
    """Autocorrelation per series and lag: mean lag product over variance.

    Null when the series is constant or ``lag >= n``.  Columns:
    ``series_key, lag, autocorrelation``.
    """
    lags = [int(L) for L in lags]
    if any(L < 0 for L in lags):
        raise ValueError("lags must be >= 0")
    rows = with_centre(series, lags)
    wide = rows.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.var_pop("value").alias("_var"),
        *[lag_product(L).alias(f"_p{L}") for L in lags],
    )
    per_lag = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(L).alias("lag"),
                    F.when(
                        (F.col("_var") > 0) & (F.lit(L) < F.col("n")),
                        F.col(f"_p{L}") / (F.col("n") - L) / F.col("_var"),
                    ).alias("autocorrelation"),
                )
                for L in lags
            ]
        )
    ).alias("_l")
    out = wide.select(KEY, "n", per_lag).select(KEY, "n", "_l.*")
    return out if with_n else out.drop("n")


def agg_autocorrelation(series: DataFrame, max_lag: int = 10, funcs: Sequence[str] = ("mean", "min", "max", "std")) -> DataFrame:
    """Aggregates of the autocorrelations at lags 1..min(max_lag, n - 1).

    Columns: ``series_key, lags`` and ``acf_<func>``; the aggregates are null
    when the series is constant or has one point.
    """
    if max_lag < 1:
        raise ValueError("max_lag must be >= 1")
    per = {"mean": F.avg, "min": F.min, "max": F.max, "std": F.stddev_pop, "sum": F.sum}
    acf = autocorrelation(series, range(1, max_lag + 1), with_n=True)
    value = F.col("autocorrelation")
    return acf.groupBy(KEY).agg(
        F.count_if(F.col("lag") < F.col("n")).cast("int").alias("lags"),
        *[per[f](value).alias(f"acf_{f}") for f in funcs],
    )


def autocovariances(series: DataFrame, max_lag: int) -> DataFrame:
    """``g_j = (1/n) sum_{i<n-j} (x[i]-mu)(x[i+j]-mu)`` for j = 0..max_lag, as ``g`` array."""
    rows = with_centre(series, range(1, max_lag + 1))
    wide = rows.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.pow(F.col("value") - F.col("mu"), 2)).alias("_p0"),
        *[lag_product(j).alias(f"_p{j}") for j in range(1, max_lag + 1)],
    )
    g = F.array(*[F.coalesce(F.col(f"_p{j}"), F.lit(0.0)) / F.col("n") for j in range(max_lag + 1)])
    return wide.select(KEY, "n", g.alias("g"))


def partial_autocorrelation(series: DataFrame, max_lag: int = 3) -> DataFrame:
    """Partial autocorrelation at lags 1..max_lag by the Durbin-Levinson recursion.

    Null when ``g_0 = 0``, ``k >= n`` or a denominator is 0.  Columns:
    ``series_key, lag, pacf``.
    """
    if max_lag < 1:
        raise ValueError("max_lag must be >= 1")
    cov = autocovariances(series, max_lag)
    g0 = F.col("g")[0]
    r = [None] + [F.try_divide(F.col("g")[j], g0) for j in range(1, max_lag + 1)]
    for j in range(1, max_lag + 1):
        cov = cov.withColumn(f"_r{j}", F.when(g0 != 0, r[j]))
    phi: dict[tuple[int, int], str] = {}
    cov = cov.withColumn("_f1_1", F.col("_r1"))
    phi[(1, 1)] = "_f1_1"
    for k in range(2, max_lag + 1):
        num = F.col(f"_r{k}")
        den = F.lit(1.0)
        for j in range(1, k):
            num = num - F.col(phi[(k - 1, j)]) * F.col(f"_r{k - j}")
            den = den - F.col(phi[(k - 1, j)]) * F.col(f"_r{j}")
        cov = cov.withColumn(f"_f{k}_{k}", F.when(den != 0, num / den))
        phi[(k, k)] = f"_f{k}_{k}"
        for j in range(1, k):
            name = f"_f{k}_{j}"
            cov = cov.withColumn(name, F.col(phi[(k - 1, j)]) - F.col(phi[(k, k)]) * F.col(phi[(k - 1, k - j)]))
            phi[(k, j)] = name
    per_lag = F.explode(
        F.array(
            *[
                F.struct(F.lit(k).alias("lag"), F.when(F.lit(k) < F.col("n"), F.col(phi[(k, k)])).alias("pacf"))
                for k in range(1, max_lag + 1)
            ]
        )
    ).alias("_l")
    return cov.select(KEY, per_lag).select(KEY, "_l.*")


def number_peaks(series: DataFrame, supports: Sequence[int] = (1, 3)) -> DataFrame:
    """Peak counts per series, one ``peaks_<s>`` column per support."""
    reach = max(supports)
    rows = neighbor_table(series, [o for o in range(-reach, reach + 1) if o])
    return rows.groupBy(KEY).agg(*[peaks(s).cast("bigint").alias(f"peaks_{s}") for s in supports])


def longest_strike_above_mean(series: DataFrame) -> DataFrame:
    """Longest run strictly above the series mean; 0 when there is none."""
    rows = attach_per_series(in_blocks(series), moments(series), BLOCK_ROWS)
    runs = true_runs(rows, above_mean())
    longest = runs.groupBy(KEY).agg(F.max("length").alias("_l"))
    keys = series.select(KEY).distinct()
    return keys.join(longest, KEY, "left").select(
        KEY, F.coalesce(F.col("_l"), F.lit(0)).cast("bigint").alias("longest_strike_above_mean")
    )


def friedrich_coefficients(series: DataFrame, m: int = 1, r: int = 10) -> DataFrame:
    """Drift polynomial of degree ``m`` fitted to binned (level, next step) pairs.

    Pairs ``(x[i], x[i+1] - x[i])`` for i < n - 1 are sorted by ``(x[i], i)``
    and cut into ``min(r, n - 1)`` bins whose sizes differ by at most one,
    larger bins first.  The bin means are fitted by least squares, every bin
    weighted equally.  Ranks within a series come from ``number_rows`` with
    buckets over the series' level range, so no series is sorted in one task.
    Degree 1 uses ``regr_slope`` / ``regr_intercept``; higher degrees solve the
    normal equations of the (at most ``r``) bin means per series.
    Columns: ``series_key, power, coefficient``; null when fewer than
    ``m + 1`` bins have distinct mean levels.
    """
    if m < 1 or r < 1:
        raise ValueError("m and r must be >= 1")
    rows = neighbor_table(series, [1])
    pairs = rows.where(F.col("pos") < F.col("n") - 1).select(
        KEY, "pos", F.col("value").alias("level"), (inside(1) - F.col("value")).alias("step")
    )
    span = pairs.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("_np"), F.min("level").alias("_lo"), F.max("level").alias("_hi")
    )
    blocked = pairs.withColumn("blk", F.floor(F.col("pos") / F.lit(BLOCK_ROWS)))
    spanned = attach_per_series(blocked.withColumn("n", F.lit(0)).drop("n"), span.withColumn("n", F.col("_np") + 1), BLOCK_ROWS)
    nbkt = F.ceil(F.col("_np") / F.lit(BLOCK_ROWS))
    width = F.col("_hi") - F.col("_lo")
    bucket = F.when(width == 0, F.lit(0)).otherwise(
        F.least(F.floor((F.col("level") - F.col("_lo")) / width * nbkt), nbkt - 1)
    )
    ranked = number_rows(spanned, [KEY], ["level", "pos"], bucket, pos="_rank", n="_cnt")
    bins = F.least(F.col("_cnt"), F.lit(int(r)))
    q = F.floor(F.col("_cnt") / bins)
    rem = F.col("_cnt") - q * bins
    big = rem * (q + 1)
    rank = F.col("_rank")
    bin_id = F.when(rank < big, F.floor(rank / (q + 1))).otherwise(rem + F.floor((rank - big) / q))
    means = ranked.groupBy(KEY, bin_id.alias("bin")).agg(F.when(F.min("level") == F.max("level"), F.min("level")).otherwise(F.avg("level")).alias("lv"), F.avg("step").alias("st"))
    if m == 1:
        fit = means.groupBy(KEY).agg(
            F.count_distinct("lv").alias("_d"),
            F.regr_intercept("st", "lv").alias("c0"),
            F.regr_slope("st", "lv").alias("c1"),
        )
        ok = F.col("_d") >= 2
        out = fit.select(
            KEY,
            F.explode(
                F.array(
                    F.struct(F.lit(0).alias("power"), F.when(ok, F.col("c0")).alias("coefficient")),
                    F.struct(F.lit(1).alias("power"), F.when(ok, F.col("c1")).alias("coefficient")),
                )
            ).alias("_c"),
        ).select(KEY, "_c.*")
    else:
        out = _poly_fit(means, m)
    keys = series.select(KEY).distinct()
    powers = F.explode(F.sequence(F.lit(0), F.lit(int(m)))).alias("power")
    return keys.select(KEY, powers).join(out, [KEY, "power"], "left").select(
        KEY, F.col("power").cast("int").alias("power"), "coefficient"
    )


def _poly_fit(means: DataFrame, m: int) -> DataFrame:
    """Least-squares polynomial of degree ``m`` per series over its bin means."""
    import numpy as np
    import pandas as pd

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        key = pdf[KEY].iloc[0]
        lv, st = pdf["lv"].to_numpy(), pdf["st"].to_numpy()
        coef = [None] * (m + 1)
        if len(np.unique(lv)) >= m + 1:
            fitted = np.polynomial.polynomial.polyfit(lv, st, m)
            coef = [float(c) for c in fitted]
        return pd.DataFrame({KEY: [key] * (m + 1), "power": list(range(m + 1)), "coefficient": coef})

    return means.groupBy(KEY).applyInPandas(fit, f"{KEY} string, power int, coefficient double")


def change_profile(series: DataFrame) -> DataFrame:
    """Step changes d[i] = x[i] - x[i-1], i >= 1: count, mean and max |d|, spread, longest rise."""
    rows = neighbor_table(series, [-1])
    d = F.when(F.col("pos") >= 1, F.col("value") - circular(-1))
    stats = rows.groupBy(KEY).agg(
        (F.count(F.lit(1)) - 1).alias("changes"),
        F.avg(F.abs(d)).alias("mean_abs_change"),
        F.stddev_pop(d).alias("std_change"),
        F.max(F.abs(d)).alias("max_abs_change"),
    )
    runs = true_runs(rows, F.coalesce(d > 0, F.lit(False)))
    longest = runs.groupBy(KEY).agg(F.max("length").alias("_l"))
    return stats.join(longest, KEY, "left").select(
        KEY,
        F.col("changes").cast("bigint").alias("changes"),
        "mean_abs_change",
        "std_change",
        "max_abs_change",
        F.coalesce(F.col("_l"), F.lit(0)).cast("bigint").alias("longest_rise"),
    )


def alarm_runs(series: DataFrame) -> DataFrame:
    """Alarm positions (label exactly 1.0), their runs and the longest run."""
    alarm = F.coalesce(F.col("label") == 1.0, F.lit(False))
    runs = true_runs(in_blocks(series), alarm)
    summary = runs.groupBy(KEY).agg(
        F.sum("length").alias("_pts"), F.count(F.lit(1)).alias("_runs"), F.max("length").alias("_max")
    )
    keys = series.select(KEY).distinct()
    return keys.join(summary, KEY, "left").select(
        KEY,
        F.coalesce(F.col("_pts"), F.lit(0)).cast("bigint").alias("alarm_points"),
        F.coalesce(F.col("_runs"), F.lit(0)).cast("bigint").alias("alarm_runs"),
        F.coalesce(F.col("_max"), F.lit(0)).cast("bigint").alias("longest_alarm"),
    )


def series_dot(series: DataFrame, pairs: DataFrame) -> DataFrame:
    """Inner product of the requested pairs ``(key_a, key_b)``, cut to the shorter.

    ``pairs`` is expanded to one row per block of the shorter series and
    joined to the first series on ``(key_a, blk)``; the second series is then
    joined on ``(key_b, pos)``.  Both joins spread a long series by position.
    """
    lengths = series.groupBy(KEY).agg(F.count(F.lit(1)).alias("n"))
    la = lengths.select(F.col(KEY).alias("key_a"), F.col("n").alias("na"))
    lb = lengths.select(F.col(KEY).alias("key_b"), F.col("n").alias("nb"))
    sized = pairs.join(la, "key_a").join(lb, "key_b").withColumn("_m", F.least("na", "nb"))
    nblk = F.floor((F.col("_m") - 1) / F.lit(BLOCK_ROWS)) + 1
    expanded = sized.select("key_a", "key_b", "_m", F.explode(F.sequence(F.lit(0), nblk - 1)).alias("blk"))
    a = series.select(
        F.col(KEY).alias("key_a"), "pos", F.col("value").alias("va"), F.floor(F.col("pos") / F.lit(BLOCK_ROWS)).alias("blk")
    )
    b = series.select(F.col(KEY).alias("key_b"), "pos", F.col("value").alias("vb"))
    left = expanded.join(a, ["key_a", "blk"]).where(F.col("pos") < F.col("_m"))
    both = left.join(b, ["key_b", "pos"])
    return both.groupBy("key_a", "key_b").agg(
        F.count(F.lit(1)).alias("pairs"), F.sum(F.col("va") * F.col("vb")).alias("dot")
    )


PROFILE_COLUMNS = [
    "n",
    "series_sum",
    "series_mean",
    "series_std",
    "cid_ce",
    "mean_change",
    "mean_change_standard",
    "mean_second_derivative_central",
    "absolute_sum_of_changes",
    "absolute_sum_of_changes_standard",
    "longest_strike_above_mean",
    "time_reversal_asymmetry",
    "c3",
    "autocorrelation",
    "number_peaks",
]


def profile_stats(series: DataFrame) -> DataFrame:
    """The per-series statistics table, compat forms with a few standard ones.

    One neighbour table (offsets -2..2, series moments attached) feeds a
    single aggregate; the longest strike above the mean reuses the same rows
    for its run detection.  Columns: ``series_key`` and ``PROFILE_COLUMNS``.
    """
    return profile_from_rows(with_centre(series, [-2, -1, 1, 2]))


def profile_from_rows(rows: DataFrame) -> DataFrame:
    """``profile_stats`` over a ``with_centre`` table that has offsets -2..2."""
    agg = rows.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("value").alias("series_sum"),
        F.avg("value").alias("series_mean"),
        F.stddev_pop("value").alias("series_std"),
        F.sqrt(F.avg(F.col("value") * F.col("value"))).alias("series_std_about_zero"),
        first_value().alias("first_value"),
        last_value().alias("last_value"),
        squared_changes().alias("_sq"),
        absolute_changes().alias("_abs"),
        msdc_compat().alias("msdc"),
        msdc_standard().alias("msdc_standard"),
        time_reversal(1, False).alias("time_reversal_asymmetry"),
        c3(1, False).alias("c3"),
        F.var_pop("value").alias("_var"),
        lag_product(1).alias("_p1"),
        peaks(1).cast("bigint").alias("number_peaks"),
    )
    scaled = F.when((F.col("_var") > 0) & (F.col("n") > 1), F.col("_p1") / (F.col("n") - 1) / F.col("_var"))
    extra = [F.col("time_reversal_asymmetry"), F.col("c3"), scaled.alias("autocorrelation"), F.col("number_peaks")]
    stats = finish_basic(agg, extra)  # one projection: joining two would aggregate all rows twice
    runs = true_runs(rows, above_mean())
    longest = runs.groupBy(KEY).agg(F.max("length").alias("_l"))
    return (
        stats.join(longest, KEY, "left")
        .select(
            KEY,
            F.col("n").cast("bigint").alias("n"),
            "series_sum",
            "series_mean",
            "series_std",
            F.col("cid_ce_norm").alias("cid_ce"),
            "mean_change",
            "mean_change_standard",
            F.col("msdc").alias("mean_second_derivative_central"),
            "absolute_sum_of_changes",
            "absolute_sum_of_changes_standard",
            F.coalesce(F.col("_l"), F.lit(0)).cast("bigint").alias("longest_strike_above_mean"),
            "time_reversal_asymmetry",
            "c3",
            "autocorrelation",
            "number_peaks",
        )
    )
