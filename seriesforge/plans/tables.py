"""The standard inputs every job starts from, read from a folder of tables.

``clean_observations`` is the validated, collapsed observation log and
``long_series`` the long series table built from it: one row per
``(series_key, pos)`` with the series length ``n``.  Both are lazy plans; jobs
that reuse them several times write them once (see ``observation_jobs``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesforge.operators.frame import build_series_from_valid
from seriesforge.sources.readings import clean_readings, read_readings, split_valid
from seriesforge.sources.storage import materialized, read_table, table_path


def raw_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_readings(spark, table_path(tables_dir, "readings"))


def clean_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_readings(raw_readings(spark, tables_dir))


def long_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The long series table, written once per version of the readings."""

    def build() -> DataFrame:
        valid, _ = split_valid(raw_readings(spark, tables_dir))
        return build_series_from_valid(valid)

    return materialized(spark, "long_series", tables_dir, ["readings"], build)


def sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sensors")


def site_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long series whose key is a known sensor, with the sensor's site and role."""
    known = sensors(spark, tables_dir).select("series_key", "site_id", "role")
    return long_series(spark, tables_dir).join(known, "series_key")


def packs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "series_packs")


def catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feature_catalog")


def requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "op_requests")


def trimmed(col: Column) -> Column:
    """The text without surrounding white space."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def catalog_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-null catalog names, trimmed, as column ``feature``."""
    names = catalog(spark, tables_dir).where(F.col("feature").isNotNull())
    return names.select(trimmed(F.col("feature")).alias("feature")).distinct()


# Reference SQL (DuckDB) for the clean long series; query checks append to it.
LONG_SERIES_SQL = """
WITH clean AS (
  SELECT series_key, ts, value, label, reading_id, arrived_at
  FROM readings
  WHERE series_key IS NOT NULL AND ts IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
    AND strpos(series_key, '$') = 0 AND strpos(series_key, '#') = 0
  QUALIFY row_number() OVER (
    PARTITION BY series_key, ts ORDER BY arrived_at DESC, reading_id DESC, value DESC) = 1
), series AS (
  SELECT series_key,
         (row_number() OVER (PARTITION BY series_key ORDER BY ts) - 1)::BIGINT AS pos,
         count(*) OVER (PARTITION BY series_key) AS n,
         ts, value, label
  FROM clean
)"""
