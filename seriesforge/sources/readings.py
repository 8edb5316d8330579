"""Raw readings: declared schema, validation, collapsing and merging.

The observation log may repeat rows, re-deliver a reading with a later
arrival, or correct a ``(series_key, ts)`` with a new id and value.  The clean
observation table keeps exactly one row per ``(series_key, ts)``: the one with
the latest ``arrived_at``, then the greatest ``reading_id``, then the greatest
``value``.  Picking that row is an ordinary grouped ``max`` over a struct, so
it aggregates partially on the map side and is independent of row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("series_key", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("label", T.DoubleType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

CLEAN_COLUMNS = ["series_key", "ts", "value", "label", "reading_id", "arrived_at"]

# Validation rules in the order they are checked; a row fails under the first.
RULES = ["null_key", "null_ts", "bad_value", "bad_key"]


def read_readings(spark: SparkSession, path: str) -> DataFrame:
    """Read the observation log with its declared schema."""
    return spark.read.schema(READINGS_SCHEMA).parquet(path)


def failed_rule(df: DataFrame) -> Column:
    """Name of the first validation rule a row fails, null for a valid row."""
    key, value = F.col("series_key"), F.col("value")
    return (
        F.when(key.isNull(), F.lit("null_key"))
        .when(F.col("ts").isNull(), F.lit("null_ts"))
        .when(value.isNull() | F.isnan(value), F.lit("bad_value"))
        .when(key.contains("$") | key.contains("#"), F.lit("bad_key"))
    )


def split_valid(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid rows and quarantined rows (with their ``reason``)."""
    tagged = readings.withColumn("reason", failed_rule(readings))
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantine = tagged.where(F.col("reason").isNotNull())
    return valid, quarantine


def reading() -> Column:
    """A row's reading as a struct; of one ``(series_key, ts)`` the greatest counts."""
    return F.struct("arrived_at", "reading_id", "value", "label")


def collapse(valid: DataFrame) -> DataFrame:
    """One row per ``(series_key, ts)``: latest arrival, then id, then value."""
    best = valid.groupBy("series_key", "ts").agg(F.max(reading()).alias("_best"))
    return best.select("series_key", "ts", *[F.col(f"_best.{c}").alias(c) for c in CLEAN_COLUMNS[2:]])


def clean_readings(readings: DataFrame) -> DataFrame:
    """The clean observation table of a readings DataFrame, lazily."""
    valid, _ = split_valid(readings)
    return collapse(valid)
