"""Per-series operator tables over the long series of a folder of tables.

Each function takes a Spark session and the folder holding the input tables
and returns one result table.  All of them start from the clean long series
(``tables.long_series``) and run as ordinary DataFrame plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesforge.operators import statistics as S
from seriesforge.operators import transforms as T
from seriesforge.operators.layout import KEY, circular, inside, with_neighbors
from seriesforge.plans.tables import LONG_SERIES_SQL, long_series, sensors, site_series


def series_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of every series, alone and with a starting value of 10 added once."""
    total = F.sum("value")
    return long_series(spark, tables_dir).groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n"),
        (F.lit(0.0) + total).alias("series_sum"),
        (F.lit(10.0) + total).alias("series_sum_init_10"),
    )


def series_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of every series: its sum over its length."""
    return long_series(spark, tables_dir).groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n"), (F.sum("value") / F.count(F.lit(1))).alias("series_mean")
    )


def series_std(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population deviation of every series about its mean and about zero."""
    return long_series(spark, tables_dir).groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.stddev_pop("value").alias("series_std"),
        F.sqrt(F.avg(F.col("value") * F.col("value"))).alias("series_std_about_zero"),
    )


def chunk_aggregate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum, mean, min, max and deviation of every block of ten rows."""
    return T.chunk_aggregate(long_series(spark, tables_dir), size=10)


def chunk_aggregate_udaf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An order-sensitive user function (last minus first) on blocks of four rows."""
    return T.chunk_apply(long_series(spark, tables_dir), 4, T.last_minus_first)


def _basic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.basic_stats(long_series(spark, tables_dir))


def cid_ce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complexity estimate, raw and normalized, compat and standard."""
    return _basic(spark, tables_dir).select(
        KEY, "cid_ce_norm", "cid_ce_raw", "cid_ce_raw_standard", "cid_ce_norm_standard"
    )


def mean_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean change, zero-padded (compat) and end-to-end (standard)."""
    return _basic(spark, tables_dir).select(KEY, "n", "mean_change", "mean_change_standard")


def mean_second_derivative_central(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean second derivative, circular (compat) and forward (standard)."""
    return _basic(spark, tables_dir).select(KEY, "msdc", "msdc_standard")


def absolute_sum_of_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of absolute changes with and without the padded first term."""
    return _basic(spark, tables_dir).select(KEY, "absolute_sum_of_changes", "absolute_sum_of_changes_standard")


def longest_strike_above_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest run strictly above the series mean."""
    return S.longest_strike_above_mean(long_series(spark, tables_dir))


def time_reversal_asymmetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time-reversal asymmetry at lags 1, 2 and 3, wrapped and standard."""
    return S.lag_stats(long_series(spark, tables_dir), [1, 2, 3]).select(
        KEY, F.col("lag").cast("int").alias("lag"), F.col("tra").alias("compat"), F.col("tra_standard").alias("standard")
    )


def c3_statistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-linearity measure c3 at lags 1, 2 and 3, wrapped and standard."""
    return S.lag_stats(long_series(spark, tables_dir), [1, 2, 3]).select(
        KEY, F.col("lag").cast("int").alias("lag"), F.col("c3").alias("compat"), F.col("c3_standard").alias("standard")
    )


def roll(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Circular shifts by 3 left and 3 right; labels stay in place."""
    rows = with_neighbors(long_series(spark, tables_dir), [3, -3], keep=["label"])
    return rows.select(KEY, "pos", circular(3).alias("roll_3"), circular(-3).alias("roll_minus_3"), "label")


def diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lag-1 and lag-2 differences, padded (compat) and null-led (standard)."""
    rows = with_neighbors(long_series(spark, tables_dir), [-1, -2], keep=[])
    return rows.select(
        KEY,
        "pos",
        T.diff_column(1, False).alias("diff_1"),
        T.diff_column(1, True).alias("diff_1_standard"),
        T.diff_column(2, False).alias("diff_2"),
        T.diff_column(2, True).alias("diff_2_standard"),
    )


def normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population z-score of every value; zeros for a constant series."""
    return T.normalize(long_series(spark, tables_dir)).select(KEY, "pos", F.col("value").alias("z"))


def run_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every maximal run strictly above the series mean."""
    return T.run_lengths(long_series(spark, tables_dir))


def series_mask(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each value lies strictly above its series mean."""
    return T.series_mask(long_series(spark, tables_dir))


def series_abs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Absolute values and absolute lag-1 changes."""
    return T.series_abs(long_series(spark, tables_dir))


def series_sqrt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Square roots; NaN for negative values."""
    return T.series_sqrt(long_series(spark, tables_dir))


def autocorrelation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Autocorrelation at lags 1, 2 and 3."""
    return S.autocorrelation(long_series(spark, tables_dir), [1, 2, 3])


def agg_autocorrelation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, min, max and deviation of the autocorrelations at lags 1..10."""
    return S.agg_autocorrelation(long_series(spark, tables_dir), 10)


def partial_autocorrelation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partial autocorrelation at lags 1, 2 and 3."""
    return S.partial_autocorrelation(long_series(spark, tables_dir), 3)


def number_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peak counts at supports 1 and 3."""
    return S.number_peaks(long_series(spark, tables_dir), [1, 3])


def friedrich_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Degree-1 drift polynomial over ten equal-count level bins."""
    return S.friedrich_coefficients(long_series(spark, tables_dir), m=1, r=10)


def alarm_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alarm positions, their runs and the longest run of every series."""
    return S.alarm_runs(long_series(spark, tables_dir))


def change_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and largest absolute change, spread of changes and longest rise."""
    return S.change_profile(long_series(spark, tables_dir))


def downsampled_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complexity and change of every series downsampled to 60-row chunk means."""
    size = 60
    down = (
        long_series(spark, tables_dir)
        .groupBy(KEY, F.floor(F.col("pos") / F.lit(size)).alias("pos"))
        .agg(F.avg("value").alias("value"), F.max("n").alias("_len"))
        .select(KEY, "pos", F.ceil(F.col("_len") / F.lit(size)).alias("n"), "value")
    )
    return S.basic_stats(down).select(
        KEY,
        F.col("n").cast("bigint").alias("points"),
        "cid_ce_norm",
        "mean_change_standard",
        "absolute_sum_of_changes_standard",
    )


def series_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-series statistics table (see ``statistics.profile_stats``)."""
    return S.profile_stats(long_series(spark, tables_dir))


def most_erratic_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three series of every site with the largest normalized complexity."""
    rows = site_series(spark, tables_dir)
    site = rows.select(KEY, "site_id").distinct()
    stats = S.basic_stats(rows.select(KEY, "pos", "n", "value")).select(KEY, "cid_ce_norm")
    ranked = stats.join(site, KEY).withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("site_id").orderBy(F.desc("cid_ce_norm"), F.asc(KEY))),
    )
    return ranked.where(F.col("rank") <= 3).select(
        "site_id", F.col("rank").cast("int").alias("rank"), KEY, F.col("cid_ce_norm").alias("cid_ce")
    )


def series_dot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inner products of every pair of series of one site, by position."""
    rows = site_series(spark, tables_dir)
    site = rows.select(KEY, "site_id").distinct()
    a = site.select(F.col(KEY).alias("key_a"), "site_id")
    b = site.select(F.col(KEY).alias("key_b"), "site_id")
    pairs = a.join(b, "site_id").where(F.col("key_a") < F.col("key_b"))
    dots = S.series_dot(rows.select(KEY, "pos", "value"), pairs.select("key_a", "key_b"))
    return pairs.join(dots, ["key_a", "key_b"]).select(
        "site_id", "key_a", "key_b", F.col("pairs").cast("bigint").alias("pairs"), "dot"
    )




def series_gap_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sampling gaps of every series against its sensor's nominal interval.

    Columns: ``series_key, n, first_ts, last_ts, max_gap_ms`` (largest step
    between consecutive readings, null for one reading), ``interval_ms``
    (null for a key the sensor list does not know or whose interval is
    unknown), ``gaps`` (steps longer than twice the interval) and
    ``coverage`` (readings over the readings the interval implies between
    the first and last one).
    """
    series = long_series(spark, tables_dir)
    times = series.select(KEY, "pos", "n", F.col("ts").cast("double").alias("value"))
    rows = with_neighbors(times, [-1], keep=[])
    steps = rows.select(KEY, "n", F.col("value").alias("ts"), (F.col("value") - inside(-1)).alias("step"))
    intervals = sensors(spark, tables_dir).select(KEY, "interval_ms")
    per = steps.join(intervals, KEY, "left").groupBy(KEY).agg(
        F.max("n").alias("n"),
        F.min("ts").cast("bigint").alias("first_ts"),
        F.max("ts").cast("bigint").alias("last_ts"),
        F.max("step").cast("bigint").alias("max_gap_ms"),
        F.max("interval_ms").alias("interval_ms"),
        F.count_if(F.col("step") > 2 * F.col("interval_ms")).alias("_gaps"),
    )
    known = F.col("interval_ms").isNotNull() & (F.col("interval_ms") > 0)
    expected = F.floor((F.col("last_ts") - F.col("first_ts")) / F.col("interval_ms")) + 1
    return per.select(
        KEY,
        F.col("n").cast("bigint").alias("n"),
        "first_ts",
        "last_ts",
        "max_gap_ms",
        "interval_ms",
        F.when(known, F.col("_gaps")).cast("bigint").alias("gaps"),
        F.when(known, F.col("n") / expected).alias("coverage"),
    )

# Reference SQL (DuckDB) for the tables above, over the clean long series.

SERIES_SUM_SQL = LONG_SERIES_SQL + """
SELECT series_key, count(*)::BIGINT AS n, sum(value) AS series_sum, 10.0 + sum(value) AS series_sum_init_10
FROM series GROUP BY series_key"""

SERIES_MEAN_SQL = LONG_SERIES_SQL + """
SELECT series_key, count(*)::BIGINT AS n, sum(value) / count(*) AS series_mean FROM series GROUP BY series_key"""

SERIES_STD_SQL = LONG_SERIES_SQL + """
SELECT series_key, count(*)::BIGINT AS n, stddev_pop(value) AS series_std,
       sqrt(avg(value * value)) AS series_std_about_zero
FROM series GROUP BY series_key"""

CHUNK_AGGREGATE_SQL = LONG_SERIES_SQL + """
SELECT series_key, pos // 10 AS chunk, count(*)::BIGINT AS rows, sum(value) AS chunk_sum, avg(value) AS chunk_mean,
       min(value) AS chunk_min, max(value) AS chunk_max, stddev_pop(value) AS chunk_std
FROM series GROUP BY series_key, pos // 10"""

CHUNK_LAST_MINUS_FIRST_SQL = LONG_SERIES_SQL + """
SELECT series_key, pos // 4 AS chunk, count(*)::BIGINT AS rows, arg_max(value, pos) - arg_min(value, pos) AS result
FROM series GROUP BY series_key, pos // 4"""

CID_CE_SQL = LONG_SERIES_SQL + """
, m AS (SELECT series_key, avg(value) AS mu, stddev_pop(value) AS sd FROM series GROUP BY series_key)
, z AS (SELECT s.series_key, s.pos, s.value, CASE WHEN m.sd = 0 THEN 0.0 ELSE (s.value - m.mu) / m.sd END AS z
        FROM series s JOIN m USING (series_key))
, d AS (SELECT series_key,
               value - coalesce(lag(value) OVER w, 0) AS dr, value - lag(value) OVER w AS ds,
               z - coalesce(lag(z) OVER w, 0) AS dz, z - lag(z) OVER w AS dzs
        FROM z WINDOW w AS (PARTITION BY series_key ORDER BY pos))
SELECT series_key, sqrt(sum(dz * dz)) AS cid_ce_norm, sqrt(sum(dr * dr)) AS cid_ce_raw,
       sqrt(coalesce(sum(ds * ds), 0)) AS cid_ce_raw_standard, sqrt(coalesce(sum(dzs * dzs), 0)) AS cid_ce_norm_standard
FROM d GROUP BY series_key"""

MEAN_CHANGE_SQL = LONG_SERIES_SQL + """
, d AS (SELECT series_key, pos, n, value, value - coalesce(lag(value) OVER w, 0) AS d
        FROM series WINDOW w AS (PARTITION BY series_key ORDER BY pos))
SELECT series_key, max(n)::BIGINT AS n, avg(d) AS mean_change,
       CASE WHEN max(n) > 1 THEN (max(value) FILTER (WHERE pos = n - 1) - max(value) FILTER (WHERE pos = 0)) / (max(n) - 1)
       END AS mean_change_standard
FROM d GROUP BY series_key"""

MEAN_SECOND_DERIVATIVE_CENTRAL_SQL = LONG_SERIES_SQL + """
, nb AS (SELECT s.series_key, s.pos, s.n, s.value AS x, p.value AS xp, q.value AS xm, p2.value AS xp2
         FROM series s
         JOIN series p ON p.series_key = s.series_key AND p.pos = (s.pos + 1) % s.n
         JOIN series q ON q.series_key = s.series_key AND q.pos = (s.pos - 1 + s.n) % s.n
         LEFT JOIN series p2 ON p2.series_key = s.series_key AND p2.pos = s.pos + 2)
SELECT series_key, avg((x - 2 * xp + xm) / 2) AS msdc,
       avg(CASE WHEN pos < n - 2 THEN (xp2 - 2 * xp + x) / 2 END) AS msdc_standard
FROM nb GROUP BY series_key"""

ABSOLUTE_SUM_OF_CHANGES_SQL = LONG_SERIES_SQL + """
, d AS (SELECT series_key, pos, value, value - lag(value) OVER (PARTITION BY series_key ORDER BY pos) AS d FROM series)
SELECT series_key, sum(CASE WHEN pos = 0 THEN abs(value) ELSE abs(d) END) AS absolute_sum_of_changes,
       coalesce(sum(abs(d)), 0) AS absolute_sum_of_changes_standard
FROM d GROUP BY series_key"""

_ABOVE_MEAN_SQL = """
, m AS (SELECT series_key, count(*) AS n, fsum(value) AS xsum, min(value) AS lo, max(value) AS hi
        FROM series GROUP BY series_key)
, f AS (SELECT s.series_key, s.pos, s.value,
               (s.value > m.xsum::DOUBLE / m.n AND m.lo < m.hi) AS up
        FROM series s JOIN m USING (series_key))
, g AS (SELECT series_key, pos, pos - row_number() OVER (PARTITION BY series_key ORDER BY pos) AS grp FROM f WHERE up)
, runs AS (SELECT series_key, min(pos) AS start_pos, count(*) AS len FROM g GROUP BY series_key, grp)"""

LONGEST_STRIKE_ABOVE_MEAN_SQL = LONG_SERIES_SQL + _ABOVE_MEAN_SQL + """
SELECT k.series_key, coalesce(max(len), 0)::BIGINT AS longest_strike_above_mean
FROM (SELECT DISTINCT series_key FROM series) k LEFT JOIN runs USING (series_key) GROUP BY k.series_key"""

RUN_LENGTHS_SQL = LONG_SERIES_SQL + _ABOVE_MEAN_SQL + """
SELECT series_key, start_pos::BIGINT AS start_pos, len::BIGINT AS length FROM runs"""

SERIES_MASK_SQL = LONG_SERIES_SQL + _ABOVE_MEAN_SQL + """
SELECT series_key, pos, value, up AS mask FROM f"""

_LAG_TERMS_SQL = """
, lags AS (SELECT unnest([1, 2, 3]) AS L)
, nb AS (SELECT s.series_key, s.pos, s.n, lags.L, s.value AS x, a.value AS a, b.value AS b, af.value AS af, bf.value AS bf
         FROM series s CROSS JOIN lags
         JOIN series a ON a.series_key = s.series_key AND a.pos = ((s.pos - lags.L) % s.n + s.n) % s.n
         JOIN series b ON b.series_key = s.series_key AND b.pos = ((s.pos - 2 * lags.L) % s.n + s.n) % s.n
         LEFT JOIN series af ON af.series_key = s.series_key AND af.pos = s.pos + lags.L
         LEFT JOIN series bf ON bf.series_key = s.series_key AND bf.pos = s.pos + 2 * lags.L)"""

TIME_REVERSAL_ASYMMETRY_SQL = LONG_SERIES_SQL + _LAG_TERMS_SQL + """
SELECT series_key, L::INT AS lag,
       coalesce(avg(CASE WHEN pos < n - 2 * L THEN b * b * a - a * x * x END), 0) AS compat,
       coalesce(avg(CASE WHEN pos < n - 2 * L THEN bf * bf * af - af * x * x END), 0) AS standard
FROM nb GROUP BY series_key, L"""

C3_SQL = LONG_SERIES_SQL + _LAG_TERMS_SQL + """
SELECT series_key, L::INT AS lag,
       coalesce(avg(CASE WHEN pos < n - 2 * L THEN x * a * b END),
                CASE WHEN max(n) = 2 * L THEN 'NaN'::DOUBLE ELSE 0 END) AS compat,
       coalesce(avg(CASE WHEN pos < n - 2 * L THEN x * af * bf END), 0) AS standard
FROM nb GROUP BY series_key, L"""

ROLL_SQL = LONG_SERIES_SQL + """
SELECT s.series_key, s.pos, a.value AS roll_3, b.value AS roll_minus_3, s.label
FROM series s
JOIN series a ON a.series_key = s.series_key AND a.pos = (s.pos + 3) % s.n
JOIN series b ON b.series_key = s.series_key AND b.pos = ((s.pos - 3) % s.n + s.n) % s.n"""

DIFF_SQL = LONG_SERIES_SQL + """
SELECT series_key, pos,
       value - coalesce(lag(value, 1) OVER w, 0) AS diff_1, value - lag(value, 1) OVER w AS diff_1_standard,
       value - coalesce(lag(value, 2) OVER w, 0) AS diff_2, value - lag(value, 2) OVER w AS diff_2_standard
FROM series WINDOW w AS (PARTITION BY series_key ORDER BY pos)"""

NORMALIZE_SQL = LONG_SERIES_SQL + """
, m AS (SELECT series_key, avg(value) AS mu, stddev_pop(value) AS sd FROM series GROUP BY series_key)
SELECT s.series_key, s.pos, CASE WHEN m.sd = 0 THEN 0.0 ELSE (s.value - m.mu) / m.sd END AS z
FROM series s JOIN m USING (series_key)"""

SERIES_ABS_SQL = LONG_SERIES_SQL + """
SELECT series_key, pos, abs(value) AS abs_value,
       abs(value - lag(value) OVER (PARTITION BY series_key ORDER BY pos)) AS abs_change
FROM series"""

SERIES_SQRT_SQL = LONG_SERIES_SQL + """
SELECT series_key, pos, sqrt(value) AS sqrt_value FROM series"""

_LAG_PRODUCTS_SQL = """
, m AS (SELECT series_key, avg(value) AS mu, var_pop(value) AS v, count(*) AS n FROM series GROUP BY series_key)
, p AS (SELECT m.series_key, lags.L, m.n, m.v, sum((s.value - m.mu) * (t.value - m.mu)) AS sp
        FROM m CROSS JOIN lags
        JOIN series s ON s.series_key = m.series_key
        LEFT JOIN series t ON t.series_key = s.series_key AND t.pos = s.pos + lags.L
        GROUP BY m.series_key, lags.L, m.n, m.v)
, ac AS (SELECT series_key, L, n, CASE WHEN v > 0 AND L < n THEN sp / (n - L) / v END AS ac FROM p)"""

AUTOCORRELATION_SQL = LONG_SERIES_SQL + """
, lags AS (SELECT unnest([1, 2, 3]) AS L)""" + _LAG_PRODUCTS_SQL + """
SELECT series_key, L::INT AS lag, ac AS autocorrelation FROM ac"""

AGG_AUTOCORRELATION_SQL = LONG_SERIES_SQL + """
, lags AS (SELECT unnest(range(1, 11)) AS L)""" + _LAG_PRODUCTS_SQL + """
SELECT series_key, (count(*) FILTER (WHERE L < n))::INT AS lags, avg(ac) AS acf_mean, min(ac) AS acf_min,
       max(ac) AS acf_max, stddev_pop(ac) AS acf_std
FROM ac GROUP BY series_key"""

PARTIAL_AUTOCORRELATION_SQL = LONG_SERIES_SQL + """
, m AS (SELECT series_key, avg(value) AS mu, count(*) AS n FROM series GROUP BY series_key)
, lags AS (SELECT unnest([0, 1, 2, 3]) AS L)
, p AS (SELECT m.series_key, lags.L, m.n, coalesce(sum((s.value - m.mu) * (t.value - m.mu)), 0) / m.n AS g
        FROM m CROSS JOIN lags
        JOIN series s ON s.series_key = m.series_key
        LEFT JOIN series t ON t.series_key = s.series_key AND t.pos = s.pos + lags.L
        GROUP BY m.series_key, lags.L, m.n)
, r AS (SELECT series_key, n, max(g) FILTER (WHERE L = 0) AS g0, max(g) FILTER (WHERE L = 1) AS g1,
               max(g) FILTER (WHERE L = 2) AS g2, max(g) FILTER (WHERE L = 3) AS g3
        FROM p GROUP BY series_key, n)
, rr AS (SELECT series_key, n, CASE WHEN g0 <> 0 THEN g1 / g0 END AS r1, CASE WHEN g0 <> 0 THEN g2 / g0 END AS r2,
                CASE WHEN g0 <> 0 THEN g3 / g0 END AS r3 FROM r)
, f AS (SELECT *, r1 AS f11, CASE WHEN 1 - r1 * r1 <> 0 THEN (r2 - r1 * r1) / (1 - r1 * r1) END AS f22 FROM rr)
, f2 AS (SELECT *, f11 - f22 * f11 AS f21 FROM f)
, f3 AS (SELECT *, CASE WHEN 1 - f21 * r1 - f22 * r2 <> 0
                        THEN (r3 - f21 * r2 - f22 * r1) / (1 - f21 * r1 - f22 * r2) END AS f33 FROM f2)
SELECT series_key, 1 AS lag, CASE WHEN 1 < n THEN f11 END AS pacf FROM f3
UNION ALL SELECT series_key, 2, CASE WHEN 2 < n THEN f22 END FROM f3
UNION ALL SELECT series_key, 3, CASE WHEN 3 < n THEN f33 END FROM f3"""

NUMBER_PEAKS_SQL = LONG_SERIES_SQL + """
, w AS (SELECT series_key, pos, n, value,
               max(value) OVER (w ROWS BETWEEN 1 PRECEDING AND 1 PRECEDING) AS l1,
               max(value) OVER (w ROWS BETWEEN 1 FOLLOWING AND 1 FOLLOWING) AS r1,
               max(value) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS l3,
               max(value) OVER (w ROWS BETWEEN 1 FOLLOWING AND 3 FOLLOWING) AS r3
        FROM series WINDOW w AS (PARTITION BY series_key ORDER BY pos))
SELECT series_key,
       (count(*) FILTER (WHERE pos >= 1 AND pos < n - 1 AND value > l1 AND value > r1))::BIGINT AS peaks_1,
       (count(*) FILTER (WHERE pos >= 3 AND pos < n - 3 AND value > l3 AND value > r3))::BIGINT AS peaks_3
FROM w GROUP BY series_key"""

FRIEDRICH_COEFFICIENTS_SQL = LONG_SERIES_SQL + """
, pr AS (SELECT series_key, pos, n, value AS lv, lead(value) OVER (PARTITION BY series_key ORDER BY pos) - value AS st
         FROM series)
, pp AS (SELECT series_key, lv, st, n - 1 AS cnt,
                row_number() OVER (PARTITION BY series_key ORDER BY lv, pos) - 1 AS rk
         FROM pr WHERE pos < n - 1)
, b AS (SELECT *, cnt // least(cnt, 10) AS q, cnt - (cnt // least(cnt, 10)) * least(cnt, 10) AS rem FROM pp)
, bb AS (SELECT series_key, lv, st,
                CASE WHEN rk < rem * (q + 1) THEN rk // (q + 1) ELSE rem + (rk - rem * (q + 1)) // q END AS bin
         FROM b)
, mm AS (SELECT series_key, bin, avg(lv) AS lv, avg(st) AS st FROM bb GROUP BY series_key, bin)
, fit AS (SELECT series_key, count(DISTINCT lv) AS d, regr_intercept(st, lv) AS c0, regr_slope(st, lv) AS c1
          FROM mm GROUP BY series_key)
, k AS (SELECT DISTINCT series_key FROM series)
SELECT k.series_key, 0 AS power, CASE WHEN d >= 2 THEN c0 END AS coefficient FROM k LEFT JOIN fit USING (series_key)
UNION ALL
SELECT k.series_key, 1, CASE WHEN d >= 2 THEN c1 END FROM k LEFT JOIN fit USING (series_key)"""

ALARM_RUNS_SQL = LONG_SERIES_SQL + """
, g AS (SELECT series_key, pos - row_number() OVER (PARTITION BY series_key ORDER BY pos) AS grp
        FROM series WHERE label = 1.0)
, r AS (SELECT series_key, grp, count(*) AS len FROM g GROUP BY series_key, grp)
SELECT k.series_key, coalesce(sum(len), 0)::BIGINT AS alarm_points, count(len)::BIGINT AS alarm_runs,
       coalesce(max(len), 0)::BIGINT AS longest_alarm
FROM (SELECT DISTINCT series_key FROM series) k LEFT JOIN r USING (series_key) GROUP BY k.series_key"""

CHANGE_PROFILE_SQL = LONG_SERIES_SQL + """
, d AS (SELECT series_key, pos, n, value - lag(value) OVER (PARTITION BY series_key ORDER BY pos) AS d FROM series)
, g AS (SELECT series_key, pos - row_number() OVER (PARTITION BY series_key ORDER BY pos) AS grp FROM d WHERE d > 0)
, r AS (SELECT series_key, max(c) AS lr FROM (SELECT series_key, grp, count(*) AS c FROM g GROUP BY series_key, grp)
        GROUP BY series_key)
, s AS (SELECT series_key, max(n) - 1 AS changes, avg(abs(d)) AS mean_abs_change, stddev_pop(d) AS std_change,
               max(abs(d)) AS max_abs_change FROM d GROUP BY series_key)
SELECT s.series_key, changes::BIGINT AS changes, mean_abs_change, std_change, max_abs_change,
       coalesce(lr, 0)::BIGINT AS longest_rise
FROM s LEFT JOIN r USING (series_key)"""

DOWNSAMPLED_PROFILE_SQL = LONG_SERIES_SQL + """
, y AS (SELECT series_key, pos // 60 AS pos, avg(value) AS value FROM series GROUP BY series_key, pos // 60)
, ys AS (SELECT series_key, pos, value, count(*) OVER (PARTITION BY series_key) AS n FROM y)
, m AS (SELECT series_key, avg(value) AS mu, stddev_pop(value) AS sd FROM ys GROUP BY series_key)
, z AS (SELECT ys.*, CASE WHEN sd = 0 THEN 0.0 ELSE (value - mu) / sd END AS z FROM ys JOIN m USING (series_key))
, d AS (SELECT *, z - coalesce(lag(z) OVER w, 0) AS dz, value - lag(value) OVER w AS dv
        FROM z WINDOW w AS (PARTITION BY series_key ORDER BY pos))
SELECT series_key, max(n)::BIGINT AS points, sqrt(sum(dz * dz)) AS cid_ce_norm,
       CASE WHEN max(n) > 1 THEN (max(value) FILTER (WHERE pos = n - 1) - max(value) FILTER (WHERE pos = 0)) / (max(n) - 1)
       END AS mean_change_standard,
       coalesce(sum(abs(dv)), 0) AS absolute_sum_of_changes_standard
FROM d GROUP BY series_key"""

MOST_ERRATIC_SERIES_SQL = LONG_SERIES_SQL + """
, s AS (SELECT series.* FROM series JOIN sensors USING (series_key))
, m AS (SELECT series_key, avg(value) AS mu, stddev_pop(value) AS sd FROM s GROUP BY series_key)
, z AS (SELECT s.series_key, s.pos, CASE WHEN m.sd = 0 THEN 0.0 ELSE (s.value - m.mu) / m.sd END AS z
        FROM s JOIN m USING (series_key))
, d AS (SELECT series_key, z - coalesce(lag(z) OVER (PARTITION BY series_key ORDER BY pos), 0) AS dz FROM z)
, c AS (SELECT series_key, sqrt(sum(dz * dz)) AS cid_ce FROM d GROUP BY series_key)
, r AS (SELECT site_id, series_key, cid_ce,
               row_number() OVER (PARTITION BY site_id ORDER BY cid_ce DESC, series_key) AS rank
        FROM c JOIN sensors USING (series_key))
SELECT site_id, rank::INT AS rank, series_key, cid_ce FROM r WHERE rank <= 3"""

SERIES_DOT_SQL = LONG_SERIES_SQL + """
, s AS (SELECT series.series_key, site_id, pos, value FROM series JOIN sensors USING (series_key))
SELECT a.site_id, a.series_key AS key_a, b.series_key AS key_b, count(*)::BIGINT AS pairs, sum(a.value * b.value) AS dot
FROM s a JOIN s b ON a.site_id = b.site_id AND a.series_key < b.series_key AND a.pos = b.pos
GROUP BY a.site_id, a.series_key, b.series_key"""

SERIES_PROFILE_SQL = f"""
SELECT s.series_key, s.n, s.series_sum, m.series_mean, d.series_std, c.cid_ce_norm AS cid_ce, mc.mean_change,
       mc.mean_change_standard, ms.msdc AS mean_second_derivative_central, a.absolute_sum_of_changes,
       a.absolute_sum_of_changes_standard, l.longest_strike_above_mean, t.compat AS time_reversal_asymmetry,
       c3.compat AS c3, ac.autocorrelation, p.peaks_1 AS number_peaks
FROM ({SERIES_SUM_SQL}) s
JOIN ({SERIES_MEAN_SQL}) m USING (series_key)
JOIN ({SERIES_STD_SQL}) d USING (series_key)
JOIN ({CID_CE_SQL}) c USING (series_key)
JOIN ({MEAN_CHANGE_SQL}) mc USING (series_key)
JOIN ({MEAN_SECOND_DERIVATIVE_CENTRAL_SQL}) ms USING (series_key)
JOIN ({ABSOLUTE_SUM_OF_CHANGES_SQL}) a USING (series_key)
JOIN ({LONGEST_STRIKE_ABOVE_MEAN_SQL}) l USING (series_key)
JOIN (SELECT * FROM ({TIME_REVERSAL_ASYMMETRY_SQL}) WHERE lag = 1) t USING (series_key)
JOIN (SELECT * FROM ({C3_SQL}) WHERE lag = 1) c3 USING (series_key)
JOIN (SELECT * FROM ({AUTOCORRELATION_SQL}) WHERE lag = 1) ac USING (series_key)
JOIN ({NUMBER_PEAKS_SQL}) p USING (series_key)"""


SERIES_GAP_PROFILE_SQL = LONG_SERIES_SQL + """
, d AS (SELECT series_key, n, ts, ts - lag(ts) OVER (PARTITION BY series_key ORDER BY pos) AS step FROM series)
, g AS (SELECT d.series_key, max(n) AS n, min(ts) AS first_ts, max(ts) AS last_ts, max(step) AS max_gap_ms,
               max(s.interval_ms) AS interval_ms, count(*) FILTER (WHERE step > 2 * s.interval_ms) AS gaps
        FROM d LEFT JOIN sensors s USING (series_key) GROUP BY d.series_key)
SELECT series_key, n::BIGINT AS n, first_ts, last_ts, max_gap_ms, interval_ms,
       CASE WHEN interval_ms > 0 THEN gaps END::BIGINT AS gaps,
       CASE WHEN interval_ms > 0 THEN n / (floor((last_ts - first_ts) / interval_ms) + 1) END AS coverage
FROM g"""
