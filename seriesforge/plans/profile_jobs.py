"""The per-series statistics table on storage, refreshed series by series.

The table is partitioned by a ``bucket`` of ``series_key``.  After a merge,
only the touched series are recomputed from their merged rows; the other rows
of the touched buckets are copied unchanged, and untouched buckets are not
rewritten at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seriesforge.operators.frame import build_series
from seriesforge.operators.statistics import PROFILE_COLUMNS, profile_stats
from seriesforge.plans.tables import long_series
from seriesforge.sources.observation_store import bucket_of, read_store, write_bucketed
from seriesforge.sources.storage import run_dir

PROFILE_SCHEMA = T.StructType(
    [T.StructField("series_key", T.StringType())]
    + [
        T.StructField(c, T.LongType() if c in ("n", "longest_strike_above_mean", "number_peaks") else T.DoubleType())
        for c in PROFILE_COLUMNS
    ]
)
STORED_SCHEMA = T.StructType(PROFILE_SCHEMA.fields + [T.StructField("bucket", T.IntegerType())])
COLUMNS = ["series_key", *PROFILE_COLUMNS]


def write_profile(profile: DataFrame, path: str, replace: bool = False) -> None:
    """Write the statistics table at ``path``; with ``replace``, swap in its buckets present in ``profile``."""
    rows = profile.select(*COLUMNS, bucket_of(F.col("series_key")).alias("bucket")).repartition("bucket")
    write_bucketed(rows, path, ["series_key"], replace=replace)


def read_profile(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STORED_SCHEMA).parquet(path)


def create_profile(spark: SparkSession, path: str) -> None:
    """Create an empty statistics table at ``path`` unless one exists."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    if not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        spark.createDataFrame([], STORED_SCHEMA).write.partitionBy("bucket").parquet(path)


def refresh_profile(spark: SparkSession, store_path: str, profile_path: str, touched: DataFrame, staging: str) -> None:
    """Recompute the statistics of the ``touched`` series (column ``series_key``).

    Rows of other series in the same buckets are copied unchanged; the result
    is staged under ``staging`` and swapped in bucket by bucket.
    """
    keys = touched.select("series_key").distinct()
    rows = read_store(spark, store_path).join(keys, "series_key", "left_semi")
    build_series(rows.select("series_key", "ts", "value", "label")).write.parquet(f"{staging}/series")
    fresh = profile_stats(spark.read.parquet(f"{staging}/series"))
    buckets = keys.select(bucket_of(F.col("series_key")).alias("bucket")).distinct()
    kept = read_profile(spark, profile_path).join(buckets, "bucket", "left_semi").join(keys, "series_key", "left_anti")
    write_profile(kept.select(*COLUMNS).unionByName(fresh.select(*COLUMNS)), f"{staging}/profile")
    write_profile(read_profile(spark, f"{staging}/profile"), profile_path, replace=True)


def series_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the statistics table of every series; return it as written."""
    out = run_dir(spark, "series_profile")
    write_profile(profile_stats(long_series(spark, tables_dir)), f"{out}/profile")
    return read_profile(spark, f"{out}/profile").select(*COLUMNS)
