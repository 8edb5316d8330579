"""Jobs that watch series over time: daily totals, excursions, dropouts and missing labels."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesforge.operators import panel as P
from seriesforge.operators.layout import BLOCK_ROWS, KEY, attach_per_series, true_runs
from seriesforge.plans.site_panels import site_models
from seriesforge.plans.tables import LONG_SERIES_SQL, long_series, site_series
from seriesforge.sources.storage import run_dir

DAY_MS = 86_400_000
INFINITY = float("inf")


def daily_series_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of every series and UTC day, and each day's spread about the mean of all earlier days.

    Readings are reduced to one row per day first; only those rows are carried forward.
    """
    day = (F.col("ts") - F.pmod("ts", F.lit(DAY_MS))).alias("day_start")
    days = long_series(spark, tables_dir).groupBy(KEY, day).agg(
        F.count("*").alias("row_count"), F.sum("value").alias("day_sum"), F.avg("value").alias("day_mean"),
        F.var_pop("value").alias("_var"), F.min("value").alias("_lo"), F.max("value").alias("_hi"),
    )
    upto = Window.partitionBy(KEY).orderBy("day_start").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(KEY).orderBy("day_start").rowsBetween(Window.unboundedPreceding, -1)
    prior = F.sum("day_sum").over(before) / F.sum("row_count").over(before)
    constant = F.min("_lo").over(upto) == F.max("_hi").over(upto)
    spread = F.sqrt(F.col("_var") + F.pow(F.col("day_mean") - prior, 2))
    return days.select(
        KEY, "day_start", "row_count", "day_sum", "day_mean",
        F.sum("day_sum").over(upto).alias("running_total"),
        prior.alias("prior_mean"),
        F.when(prior.isNotNull(), F.when(constant, 0.0).otherwise(spread)).alias("std_about_prior"),
    )


class Condition(NamedTuple):
    """A named test of one reading; it may use ``value`` and the series' ``mean`` and ``std``."""

    name: str
    holds: Column
    extreme: Callable[[str], Column]


def far_from_mean(deviations: float = 3.0) -> list[Condition]:
    """Values more than so many deviations above or below the series mean; rounding at the limit does not count."""
    limit = deviations * (1 + 1e-9) * F.col("std")
    return [
        Condition("high", F.col("value") - F.col("mean") > limit, F.max),
        Condition("low", F.col("mean") - F.col("value") > limit, F.min),
    ]


def episodes(series: DataFrame, conditions: list[Condition]) -> DataFrame:
    """Maximal runs of consecutive positions that meet a condition, with their times and extreme value.

    Constant series and series without a finite mean and deviation have none.
    """
    stats = series.groupBy(KEY).agg(
        F.count("*").alias("n"), F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"),
        F.min("value").alias("_lo"), F.max("value").alias("_hi"),
    )
    stats = stats.where((F.col("_lo") < F.col("_hi")) & (F.abs("mean") < INFINITY) & (F.col("std") < INFINITY))
    blocked = series.withColumn("blk", F.floor(F.col("pos") / F.lit(BLOCK_ROWS)))
    rows = attach_per_series(blocked, stats.drop("_lo", "_hi"), BLOCK_ROWS)
    found = None
    for name, holds, extreme in conditions:
        runs = true_runs(rows, F.coalesce(holds, F.lit(False)), carry=("ts", "value"), measures=(
            F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), extreme("value").alias("extreme"),
        ))
        runs = runs.select(KEY, F.lit(name).alias("condition"), "start_pos", "length", "start_ts", "end_ts", "extreme")
        found = runs if found is None else found.union(runs)
    return found


def excursion_episodes(spark: SparkSession, tables_dir: str, conditions: list[Condition] | None = None) -> DataFrame:
    """Episodes of every series under ``conditions``, by default values over three deviations from the mean."""
    return episodes(long_series(spark, tables_dir), conditions or far_from_mean())


def last_known(site_rows: DataFrame) -> DataFrame:
    """Every series of a site at each timestamp of the site, with its latest reading and that reading's age.

    Days are filled separately.  Each starts from the last reading of the days
    before, which comes from a small table of one row per series and day on which
    the site has readings.
    """
    day = F.floor(F.col("ts") / F.lit(DAY_MS))
    reading = F.struct("ts", "value", "label")
    readings = site_rows.select("site_id", KEY, "ts", day.alias("_day"), reading.alias("_reading"))
    stamps = readings.select("site_id", "ts", "_day").distinct()
    members = readings.groupBy("site_id").agg(F.collect_set(KEY).alias("_keys"))
    grid = stamps.join(members, "site_id").select("site_id", "ts", "_day", F.explode("_keys").alias(KEY))

    latest = readings.groupBy("site_id", KEY, "_day").agg(F.max_by("_reading", "ts").alias("_latest"))
    days = stamps.select("site_id", "_day").distinct().join(members, "site_id").select("site_id", "_day", F.explode("_keys").alias(KEY))
    earlier = Window.partitionBy("site_id", KEY).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.join(latest, ["site_id", KEY, "_day"], "left").select(
        KEY, "_day", F.last("_latest", ignorenulls=True).over(earlier).alias("_before")
    )
    filled = grid.join(readings.select(KEY, "ts", "_reading"), [KEY, "ts"], "left").join(carried, [KEY, "_day"], "left")
    upto = Window.partitionBy(KEY, "_day").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    known = F.coalesce(F.last("_reading", ignorenulls=True).over(upto), "_before")
    return filled.withColumn("_known", known).select(
        "site_id", "ts", KEY, F.col("_known.value").alias("value"), F.col("_known.label").alias("label"),
        (F.col("ts") - F.col("_known.ts")).alias("age_ms"),
    )


def fill_panel_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every site's panel with dropouts filled by the last known reading; return it."""
    out = f"{run_dir(spark, 'fill_panel_gaps')}/panel"
    last_known(site_series(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out)


def predict_missing_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a predicted label for every complete row of a site whose target has none; return them.

    The model is the ridge fit on the site's labelled rows.  A site with fewer
    than two of them gets null predictions, and so does a result that is not finite.
    """
    out = run_dir(spark, "predict_missing_labels")
    rows = site_series(spark, tables_dir)
    targets = P.site_targets(rows)
    P.shared_rows(rows, targets).write.parquet(f"{out}/rows")
    shared = spark.read.parquet(f"{out}/rows")
    models = site_models(P.labelled_matrix(shared)).groupBy("site_id").agg(
        F.map_from_entries(F.collect_list(F.struct("feature", "coefficient"))).alias("_weights"),
        F.first("intercept").alias("_intercept"),
    )
    terms = F.transform("_cells", lambda cell: cell["value"] * F.col("_weights")[cell[KEY]])
    total = F.aggregate(terms, F.col("_intercept"), lambda total, term: total + term)
    predicted = shared.where("label IS NULL").join(models, "site_id", "left").withColumn("_total", total)
    predicted.join(targets, "site_id").select(
        "site_id", "ts", F.col("target").alias(KEY), F.when(F.abs("_total") < INFINITY, F.col("_total")).alias("prediction")
    ).write.parquet(f"{out}/predictions")
    return spark.read.parquet(f"{out}/predictions")


# Reference SQL (DuckDB) for the tables above.

DAILY_SERIES_ROLLUP_SQL = LONG_SERIES_SQL + """
, d AS (SELECT *, ts - ((ts % 86400000) + 86400000) % 86400000 AS day_start FROM series)
, p AS (SELECT a.series_key, a.day_start, avg(b.value) AS prior_mean
        FROM (SELECT DISTINCT series_key, day_start FROM d) a
        JOIN d b ON a.series_key = b.series_key AND b.day_start < a.day_start GROUP BY ALL)
, u AS (SELECT a.series_key, a.day_start, sum(b.value) AS running_total, min(b.value) = max(b.value) AS same
        FROM (SELECT DISTINCT series_key, day_start FROM d) a
        JOIN d b ON a.series_key = b.series_key AND b.day_start <= a.day_start GROUP BY ALL)
SELECT d.series_key, d.day_start, count(*)::BIGINT AS row_count, sum(value) AS day_sum, avg(value) AS day_mean,
       any_value(running_total) AS running_total, any_value(prior_mean) AS prior_mean,
       CASE WHEN any_value(prior_mean) IS NULL THEN NULL WHEN any_value(same) THEN 0
            ELSE sqrt(avg((value - prior_mean) ** 2)) END AS std_about_prior
FROM d JOIN u USING (series_key, day_start) LEFT JOIN p USING (series_key, day_start) GROUP BY d.series_key, d.day_start"""

EXCURSION_EPISODES_SQL = LONG_SERIES_SQL + """
, m AS (SELECT series_key, avg(value) AS mean, 3 * (1 + 1e-9) * stddev_pop(value) AS lim FROM series
        GROUP BY series_key HAVING min(value) < max(value))
, hits AS (SELECT series.*, CASE WHEN value > mean THEN 'high' ELSE 'low' END AS condition
           FROM series JOIN m USING (series_key) WHERE abs(value - mean) > lim)
, runs AS (SELECT *, pos - row_number() OVER (PARTITION BY series_key, condition ORDER BY pos) AS run FROM hits)
SELECT series_key, condition, min(pos) AS start_pos, count(*)::BIGINT AS length, min(ts) AS start_ts, max(ts) AS end_ts,
       CASE condition WHEN 'high' THEN max(value) ELSE min(value) END AS extreme
FROM runs GROUP BY series_key, condition, run"""

FILL_PANEL_GAPS_SQL = LONG_SERIES_SQL + """
, s AS (SELECT series.*, site_id FROM series JOIN sensors USING (series_key))
, g AS (SELECT * FROM (SELECT DISTINCT site_id, ts FROM s) JOIN (SELECT DISTINCT site_id, series_key FROM s) USING (site_id))
SELECT g.site_id, g.ts, g.series_key, s.value, s.label, g.ts - s.ts AS age_ms
FROM g ASOF LEFT JOIN s ON g.series_key = s.series_key AND g.ts >= s.ts"""
