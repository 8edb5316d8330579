"""Jobs that turn the raw observation log into stored series tables.

Each job writes its tables into a fresh run folder inside the session's shared
folder (``storage.run_dir``) and returns what it wrote, read back.

* ``ingest_readings``: validate, quarantine, collapse, write the clean table.
* ``reading_quality_report``: rows per first failed rule, superseded and kept.
* ``build_series_job``: the long series table, clustered by series.
* ``pack_series_job``: one packed row per clean series.
* ``import_packed_series``: validate exported packs, keep the latest usable
  export of each name and unpack it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesforge.operators.frame import build_series, latest_per_name, pack, series_index as index_rows
from seriesforge.operators.layout import BLOCK_ROWS
from seriesforge.sources.observation_store import bucket_of, placed, write_bucketed, write_clean, write_quarantine
from seriesforge.sources.readings import CLEAN_COLUMNS, RULES, failed_rule, split_valid
from seriesforge.sources.storage import run_dir
from seriesforge.plans.tables import LONG_SERIES_SQL, long_series, packs, raw_readings

SERIES_COLUMNS = ["series_key", "pos", "n", "ts", "value", "label"]


def ingest_into(spark: SparkSession, readings: DataFrame, out: str) -> DataFrame:
    """Validate and collapse ``readings``; write ``out/clean`` and ``out/quarantine``."""
    valid, bad = split_valid(readings)
    write_quarantine(bad, f"{out}/quarantine")
    write_clean(valid, f"{out}/clean")
    return spark.read.parquet(f"{out}/clean").select(*CLEAN_COLUMNS)


def ingest_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean observation table: one valid row per (series_key, ts)."""
    return ingest_into(spark, raw_readings(spark, tables_dir), run_dir(spark, "ingest_readings"))


def quality_counts(readings: DataFrame) -> DataFrame:
    """Rows per first failed rule, plus superseded and kept valid rows."""
    tagged = readings.select("series_key", "ts", failed_rule(readings).alias("reason"))
    per_pair = tagged.where(F.col("reason").isNull()).groupBy("series_key", "ts").agg(F.count(F.lit(1)).alias("c"))
    valid = per_pair.agg(
        F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).alias("superseded"), F.count(F.lit(1)).alias("kept")
    ).select(F.explode(F.array(
        F.struct(F.lit("superseded").alias("reason"), F.col("superseded").alias("rows")),
        F.struct(F.lit("kept").alias("reason"), F.col("kept").alias("rows")),
    )).alias("r")).select("r.*")
    invalid = tagged.where(F.col("reason").isNotNull()).groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
    spark = readings.sparkSession
    reasons = spark.createDataFrame([(r,) for r in RULES + ["superseded", "kept"]], "reason string")
    counts = invalid.unionByName(valid)
    return reasons.join(counts, "reason", "left").select(
        "reason", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    )


def reading_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data quality of one ingest run over the observation log."""
    return quality_counts(raw_readings(spark, tables_dir))


def reading_quality_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings rows of every series key by first failed rule, superseded and kept.

    Rows without a key cannot be attributed and are left out (the overall
    report counts them).  Columns: ``series_key, rows, null_ts, bad_value,
    bad_key, superseded, kept``; the last five sum to ``rows``.
    """
    readings = raw_readings(spark, tables_dir).where(F.col("series_key").isNotNull())
    tagged = readings.select("series_key", "ts", failed_rule(readings).alias("reason"))
    per_pair = tagged.groupBy("series_key", "ts", "reason").agg(F.count(F.lit(1)).alias("c"))
    valid = F.col("reason").isNull()
    return per_pair.groupBy("series_key").agg(
        F.sum("c").alias("rows"),
        *[F.coalesce(F.sum(F.when(F.col("reason") == r, F.col("c"))), F.lit(0)).alias(r) for r in RULES[1:]],
        F.coalesce(F.sum(F.when(valid, F.col("c") - 1)), F.lit(0)).alias("superseded"),
        F.count_if(valid).alias("kept"),
    ).select("series_key", *[F.col(c).cast("bigint").alias(c) for c in ["rows", *RULES[1:], "superseded", "kept"]])


def build_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the long series table, clustered by series; return it."""
    out = run_dir(spark, "build_series")
    rows = placed(long_series(spark, tables_dir), bucket_of(F.col("series_key")), F.floor(F.col("pos") / F.lit(BLOCK_ROWS)))
    write_bucketed(rows.drop("_slot"), f"{out}/series", ["series_key", "pos"])
    return spark.read.parquet(f"{out}/series").select(*SERIES_COLUMNS)


def series_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw reading numbered within its key, repeats and corrections kept."""
    return index_rows(raw_readings(spark, tables_dir))


def series_pack(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per raw indexed series with time-ordered value and label arrays."""
    return pack(series_index(spark, tables_dir))


def pack_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one packed row per clean series; return it."""
    out = run_dir(spark, "pack_series")
    pack(long_series(spark, tables_dir)).write.parquet(f"{out}/packed")
    return spark.read.parquet(f"{out}/packed")


def pack_problem(packs_df: DataFrame) -> F.Column:
    """Why an exported pack is unusable, null when it is usable."""
    value, label = F.col("value"), F.col("label")
    bad_element = F.exists(value, lambda v: v.isNull() | F.isnan(v))
    return (
        F.when(value.isNull(), F.lit("null_value"))
        .when(label.isNull(), F.lit("null_label"))
        .when(F.size(value) == 0, F.lit("empty_value"))
        .when(F.size(value) != F.size(label), F.lit("length_mismatch"))
        .when(bad_element, F.lit("bad_element"))
    )


def usable_packs(spark: SparkSession, packs_df: DataFrame, out: str) -> DataFrame:
    """Quarantine unusable packs to ``out/quarantine``; return the latest usable per name."""
    tagged = packs_df.withColumn("reason", pack_problem(packs_df))
    write_quarantine(tagged.where(F.col("reason").isNotNull()), f"{out}/quarantine")
    return latest_per_name(tagged.where(F.col("reason").isNull()).drop("reason"))


def unpack_usable(latest: DataFrame) -> DataFrame:
    """One row per position of each kept pack."""
    return latest.select(
        "feature", "pack_id", F.size("value").cast("bigint").alias("n"), "label",
        F.posexplode("value").alias("pos", "value"),
    ).select(
        "feature", F.col("pos").cast("bigint").alias("pos"), "n", "value",
        F.get(F.col("label"), F.col("pos")).alias("label"), "pack_id",
    )


def import_packed_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated, deduplicated packed series unpacked to long rows; written and returned."""
    out = run_dir(spark, "import_packed_series")
    unpack_usable(usable_packs(spark, packs(spark, tables_dir), out)).write.parquet(f"{out}/series")
    return spark.read.parquet(f"{out}/series")


# Reference SQL (DuckDB) for the tables above.

INGEST_READINGS_SQL = LONG_SERIES_SQL + """
SELECT series_key, ts, value, label, reading_id, arrived_at FROM clean"""

READING_QUALITY_REPORT_SQL = """
WITH tagged AS (
  SELECT series_key, ts,
         CASE WHEN series_key IS NULL THEN 'null_key'
              WHEN ts IS NULL THEN 'null_ts'
              WHEN value IS NULL OR isnan(value) THEN 'bad_value'
              WHEN strpos(series_key, '$') > 0 OR strpos(series_key, '#') > 0 THEN 'bad_key' END AS reason
  FROM readings
), pairs AS (SELECT series_key, ts, count(*) AS c FROM tagged WHERE reason IS NULL GROUP BY series_key, ts)
, counts AS (
  SELECT reason, count(*) AS rows FROM tagged WHERE reason IS NOT NULL GROUP BY reason
  UNION ALL SELECT 'superseded', coalesce(sum(c - 1), 0) FROM pairs
  UNION ALL SELECT 'kept', count(*) FROM pairs
), reasons AS (SELECT unnest(['null_key', 'null_ts', 'bad_value', 'bad_key', 'superseded', 'kept']) AS reason)
SELECT reasons.reason, coalesce(counts.rows, 0)::BIGINT AS rows FROM reasons LEFT JOIN counts USING (reason)"""

BUILD_SERIES_SQL = LONG_SERIES_SQL + """
SELECT series_key, pos, n::BIGINT AS n, ts, value, label FROM series"""

SERIES_INDEX_SQL = """
SELECT series_key,
       (row_number() OVER (PARTITION BY series_key ORDER BY ts, reading_id, arrived_at, value, label) - 1)::BIGINT AS pos,
       count(*) OVER (PARTITION BY series_key) AS n, ts, value, label, reading_id
FROM readings WHERE series_key IS NOT NULL AND ts IS NOT NULL AND value IS NOT NULL"""

SERIES_PACK_SQL = """
WITH s AS (""" + SERIES_INDEX_SQL + """)
SELECT series_key AS feature, count(*)::BIGINT AS n, list(value ORDER BY pos) AS value, list(label ORDER BY pos) AS label
FROM s GROUP BY series_key"""

PACK_SERIES_JOB_SQL = LONG_SERIES_SQL + """
SELECT series_key AS feature, count(*)::BIGINT AS n, list(value ORDER BY pos) AS value, list(label ORDER BY pos) AS label
FROM series GROUP BY series_key"""

_USABLE_PACKS_SQL = """
WITH usable AS (
  SELECT * FROM series_packs
  WHERE value IS NOT NULL AND label IS NOT NULL AND len(value) > 0 AND len(value) = len(label)
    AND len(list_filter(value, lambda x: x IS NULL OR isnan(x))) = 0
  QUALIFY row_number() OVER (PARTITION BY feature ORDER BY exported_at DESC, pack_id DESC) = 1
)"""

IMPORT_PACKED_SERIES_SQL = _USABLE_PACKS_SQL + """
SELECT feature, i::BIGINT AS pos, len(value)::BIGINT AS n, value[i + 1] AS value, label[i + 1] AS label, pack_id
FROM usable, range(len(value)) t(i)"""

READING_QUALITY_BY_KEY_SQL = """
WITH tagged AS (
  SELECT series_key, ts,
         CASE WHEN ts IS NULL THEN 'null_ts'
              WHEN value IS NULL OR isnan(value) THEN 'bad_value'
              WHEN strpos(series_key, '$') > 0 OR strpos(series_key, '#') > 0 THEN 'bad_key' END AS reason
  FROM readings WHERE series_key IS NOT NULL
), pairs AS (SELECT series_key, ts, reason, count(*) AS c FROM tagged GROUP BY series_key, ts, reason)
SELECT series_key, sum(c)::BIGINT AS rows,
       coalesce(sum(c) FILTER (WHERE reason = 'null_ts'), 0)::BIGINT AS null_ts,
       coalesce(sum(c) FILTER (WHERE reason = 'bad_value'), 0)::BIGINT AS bad_value,
       coalesce(sum(c) FILTER (WHERE reason = 'bad_key'), 0)::BIGINT AS bad_key,
       coalesce(sum(c - 1) FILTER (WHERE reason IS NULL), 0)::BIGINT AS superseded,
       (count(*) FILTER (WHERE reason IS NULL))::BIGINT AS kept
FROM pairs GROUP BY series_key"""
