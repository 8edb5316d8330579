"""Tables over the packed-series pool, the feature catalogue and operator requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesforge.functions.naming import KNOWN_OPERATORS, base_of, feature_name, ops_of
from seriesforge.operators import frame
from seriesforge.operators import statistics as S
from seriesforge.operators.layout import KEY
from seriesforge.plans.observation_jobs import PACK_SERIES_JOB_SQL, _USABLE_PACKS_SQL, pack_series_job, unpack_usable, usable_packs
from seriesforge.plans.tables import LONG_SERIES_SQL, catalog, catalog_names, long_series, packs, requests, trimmed
from seriesforge.sources.storage import run_dir


def series_unpack(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export unpacked to one row per position."""
    return frame.unpack(packs(spark, tables_dir)).select("pack_id", "feature", "pos", "value", "label")


def feature_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct names in the pool with their export counts."""
    return frame.feature_names(packs(spark, tables_dir))


def series_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered values of every catalogue name; the latest export of a name wins."""
    return frame.series_lookup(packs(spark, tables_dir), catalog_names(spark, tables_dir))


def select_feature(spark: SparkSession, tables_dir: str, name: str = "s00000000.feeder_hz") -> DataFrame:
    """One named series with its labels, in time order."""
    return frame.select_feature(long_series(spark, tables_dir), name).select(KEY, "pos", "ts", "value", "label")


def select_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exports whose name is registered in the catalogue, exactly as stored."""
    names = catalog(spark, tables_dir).where(F.col("feature").isNotNull()).select("feature")
    chosen = frame.select_features(packs(spark, tables_dir), names)
    size = lambda c: F.when(F.col(c).isNotNull(), F.size(c)).cast("int")
    return chosen.select("pack_id", "feature", size("value").alias("value_len"), size("label").alias("label_len"))


def append_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exported pool followed by the packs built from readings, duplicates kept."""
    exported = packs(spark, tables_dir).select("feature", "value", "label", F.lit("export").alias("source"))
    built = pack_series_job(spark, tables_dir).select("feature", "value", "label", F.lit("readings").alias("source"))
    return frame.append_series(exported, built)


def imported_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable, deduplicated exports as long series keyed by feature name."""
    latest = usable_packs(spark, packs(spark, tables_dir), run_dir(spark, "pack_profile"))
    return unpack_usable(latest)


def pack_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Core statistics of every imported packed series."""
    rows = imported_series(spark, tables_dir).select(F.col("feature").alias(KEY), "pos", "n", "value")
    basic = S.basic_stats(rows)
    strike = S.longest_strike_above_mean(rows)
    return basic.join(strike, KEY).select(
        F.col(KEY).alias("feature"),
        F.col("n").cast("bigint").alias("n"),
        "series_mean",
        "series_std",
        "cid_ce_norm",
        "absolute_sum_of_changes",
        "longest_strike_above_mean",
    )


def lineage(catalog_df: DataFrame) -> DataFrame:
    """Base series and operator chain of every non-null registered name."""
    named = catalog_df.where(F.col("feature").isNotNull())
    ops = ops_of(F.col("feature"))
    return named.select(
        "feature_id", "feature", base_of(F.col("feature")).alias("base"), ops.alias("ops"),
        F.size(ops).cast("int").alias("depth"),
    )


def feature_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base and chain of every catalogue name, read exactly as stored."""
    return lineage(catalog(spark, tables_dir))


def catalog_op_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each operator name occurs in registered chains."""
    steps = feature_lineage(spark, tables_dir).select("feature_id", F.explode("ops").alias("op"))
    return steps.groupBy("op").agg(
        F.count_distinct("feature_id").alias("features"), F.count(F.lit(1)).alias("steps")
    ).select("op", "features", "steps", F.col("op").isin(KNOWN_OPERATORS).alias("known"))


def catalog_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per trimmed name: its first registration and how often it was registered."""
    named = catalog(spark, tables_dir).where(F.col("feature").isNotNull())
    first = F.min(F.struct("registered_at", "feature_id", "registered_by")).alias("_first")
    return named.groupBy(trimmed(F.col("feature")).alias("feature")).agg(first, F.count(F.lit(1)).alias("registrations")).select(
        "feature",
        F.col("_first.feature_id").alias("first_id"),
        F.col("_first.registered_at").alias("first_registered_at"),
        F.col("_first.registered_by").alias("first_registered_by"),
        "registrations",
    )


def name_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature name each operator request produces."""
    req = requests(spark, tables_dir).where(F.col("series_key").isNotNull())
    return req.select("request_id", feature_name(F.col("series_key"), F.array(F.col("op"))).alias("feature"))


# Reference SQL (DuckDB) for the tables above.

_TRIM_SQL = "regexp_replace(feature, '^\\s+|\\s+$', '', 'g')"

SERIES_UNPACK_SQL = """
SELECT pack_id, feature, i::BIGINT AS pos, value[i + 1] AS value, label[i + 1] AS label
FROM series_packs, range(coalesce(len(value), 0)) t(i)"""

FEATURE_NAMES_SQL = """
SELECT feature, count(*)::BIGINT AS exports FROM series_packs GROUP BY feature"""

SERIES_LOOKUP_SQL = f"""
WITH names AS (SELECT DISTINCT {_TRIM_SQL} AS feature FROM feature_catalog WHERE feature IS NOT NULL)
, win AS (SELECT p.* FROM series_packs p JOIN names USING (feature)
          QUALIFY row_number() OVER (PARTITION BY p.feature ORDER BY exported_at DESC, pack_id DESC) = 1)
SELECT feature, i::BIGINT AS pos, value[i + 1] AS value, pack_id FROM win, range(coalesce(len(value), 0)) t(i)"""

SELECT_FEATURE_SQL = LONG_SERIES_SQL + """
SELECT series_key, pos, ts, value, label FROM series WHERE series_key = 's00000000.feeder_hz'"""

SELECT_FEATURES_SQL = """
SELECT pack_id, feature, len(value)::INT AS value_len, len(label)::INT AS label_len FROM series_packs
WHERE feature IN (SELECT feature FROM feature_catalog WHERE feature IS NOT NULL)"""

APPEND_SERIES_SQL = """
SELECT feature, value, label, 'export' AS source FROM series_packs
UNION ALL
SELECT feature, value, label, 'readings' AS source FROM (""" + PACK_SERIES_JOB_SQL + """)"""

PACK_PROFILE_SQL = _USABLE_PACKS_SQL + """
, series AS (SELECT feature AS series_key, i::BIGINT AS pos, len(value) AS n, value[i + 1] AS value
             FROM usable, range(len(value)) t(i))
, m AS (SELECT series_key, count(*) AS n, avg(value) AS mu, stddev_pop(value) AS sd, min(value) AS lo, max(value) AS hi,
               fsum(value) AS xsum FROM series GROUP BY series_key)
, z AS (SELECT s.series_key, s.pos, s.value, CASE WHEN m.sd = 0 THEN 0.0 ELSE (s.value - m.mu) / m.sd END AS z,
               (s.value > m.xsum::DOUBLE / m.n AND m.lo < m.hi) AS up
        FROM series s JOIN m USING (series_key))
, d AS (SELECT *, z - coalesce(lag(z) OVER w, 0) AS dz, value - coalesce(lag(value) OVER w, 0) AS dv
        FROM z WINDOW w AS (PARTITION BY series_key ORDER BY pos))
, g AS (SELECT series_key, pos - row_number() OVER (PARTITION BY series_key ORDER BY pos) AS grp FROM z WHERE up)
, runs AS (SELECT series_key, max(c) AS ls FROM (SELECT series_key, grp, count(*) AS c FROM g GROUP BY series_key, grp)
           GROUP BY series_key)
, st AS (SELECT series_key, sqrt(sum(dz * dz)) AS cid_ce_norm, sum(abs(dv)) AS absolute_sum_of_changes
         FROM d GROUP BY series_key)
SELECT m.series_key AS feature, m.n::BIGINT AS n, m.mu AS series_mean, m.sd AS series_std, st.cid_ce_norm,
       st.absolute_sum_of_changes, coalesce(runs.ls, 0)::BIGINT AS longest_strike_above_mean
FROM m JOIN st USING (series_key) LEFT JOIN runs USING (series_key)"""

FEATURE_LINEAGE_SQL = """
SELECT feature_id, feature, split_part(feature, '$', 1) AS base,
       list_filter(regexp_split_to_array(
           CASE WHEN strpos(feature, '$') > 0 THEN substr(feature, strpos(feature, '$') + 1) ELSE '' END, '[$#]'),
           lambda x: x <> '') AS ops,
       len(list_filter(regexp_split_to_array(
           CASE WHEN strpos(feature, '$') > 0 THEN substr(feature, strpos(feature, '$') + 1) ELSE '' END, '[$#]'),
           lambda x: x <> ''))::INT AS depth
FROM feature_catalog WHERE feature IS NOT NULL"""

CATALOG_OP_USAGE_SQL = """
WITH l AS (""" + FEATURE_LINEAGE_SQL + """)
, s AS (SELECT feature_id, unnest(ops) AS op FROM l)
SELECT op, count(DISTINCT feature_id)::BIGINT AS features, count(*)::BIGINT AS steps,
       op IN ('roll', 'aggregateOnChunks', 'cidCE', 'meanChange', 'meanSecondDerivativeCentral',
              'absoluteSumOfChanges', 'longestStrikeAboveMean', 'timeReversalAsymmetryStatistic', 'c3', 'diff',
              'autoCorrelation', 'aggAutoCorrelation', 'partialAutoCorrelation', 'numberPeaks',
              'estimateFriedrichCoef') AS known
FROM s GROUP BY op"""

CATALOG_DEDUPE_SQL = f"""
SELECT {_TRIM_SQL} AS feature,
       arg_min(feature_id, (registered_at, feature_id)) AS first_id,
       min(registered_at) AS first_registered_at,
       arg_min(registered_by, (registered_at, feature_id)) AS first_registered_by,
       count(*)::BIGINT AS registrations
FROM feature_catalog WHERE feature IS NOT NULL GROUP BY {_TRIM_SQL}"""

NAME_FEATURES_SQL = """
SELECT request_id, series_key || '$' || op AS feature FROM op_requests WHERE series_key IS NOT NULL"""
