"""Series tables: indexing, packing, unpacking, lookup and union.

The working form is the long series table ``(series_key, pos, n, ts, value,
label)``.  Packed arrays (``feature, value[], label[]``) are only an import and
export form: a packed row holds a whole series, so it must fit in one row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesforge.operators.layout import TIME_BLOCK_MS, number_rows, number_staged, spread


def series_index(readings: DataFrame, block_ms: int = TIME_BLOCK_MS) -> DataFrame:
    """Number every raw reading within its key by time, keeping repeats.

    Rows need a key, a time and a value (NaN is kept).  Order is ``ts``, then
    ``reading_id``, then ``arrived_at``.
    """
    rows = readings.where(
        F.col("series_key").isNotNull() & F.col("ts").isNotNull() & F.col("value").isNotNull()
    )
    indexed = number_rows(
        rows,
        ["series_key"],
        ["ts", "reading_id", "arrived_at", "value", "label"],
        F.floor(F.col("ts") / F.lit(block_ms)),
    )
    return indexed.select("series_key", "pos", "n", "ts", "value", "label", "reading_id")


def build_series(clean: DataFrame, block_ms: int = TIME_BLOCK_MS) -> DataFrame:
    """Long series table of clean readings (one row per key and time)."""
    indexed = number_rows(
        clean.select("series_key", "ts", "value", "label"),
        ["series_key"],
        ["ts"],
        F.floor(F.col("ts") / F.lit(block_ms)),
    )
    return indexed.select("series_key", "pos", "n", "ts", "value", "label")


def build_series_from_valid(valid: DataFrame, block_ms: int = TIME_BLOCK_MS) -> DataFrame:
    """Long series table straight from valid raw readings, with one shuffle.

    Rows are partitioned once on ``(series_key, day of ts)``.  Repeats,
    re-deliveries and corrections collapse inside that partitioning (the
    latest arrival, then greatest id, then greatest value wins) and the rows
    are numbered there too.
    """
    best = F.max(F.struct("arrived_at", "reading_id", "value", "label")).alias("_best")
    staged = spread(valid.withColumn("_bkt", F.floor(F.col("ts") / F.lit(block_ms))), "series_key", "_bkt")
    collapsed = staged.groupBy("series_key", "_bkt", "ts").agg(best).select(
        "series_key", "_bkt", "ts", F.col("_best.value").alias("value"), F.col("_best.label").alias("label")
    )
    numbered = number_staged(collapsed, ["series_key"], ["ts"], counted=F.col("value"))
    return numbered.select("series_key", "pos", "n", "ts", "value", "label")


def pack(series: DataFrame) -> DataFrame:
    """One row per series with its values and labels as parallel arrays.

    A null label stays a null element.  The arrays are ordered by sorting the
    collected ``(pos, value, label)`` structs, so the result does not depend
    on the order in which rows reach the aggregate.
    """
    items = F.sort_array(F.collect_list(F.struct("pos", "value", "label")))
    return (
        series.groupBy("series_key")
        .agg(items.alias("_items"))
        .select(
            F.col("series_key").alias("feature"),
            F.size("_items").cast("bigint").alias("n"),
            F.col("_items.value").alias("value"),
            F.col("_items.label").alias("label"),
        )
    )


def unpack(packs: DataFrame, extra: Iterable[str] = ("pack_id",)) -> DataFrame:
    """One row per element of ``value``, with the label at the same position.

    A null or short label array gives null labels; label elements past the end
    of ``value`` are dropped; a null or empty ``value`` gives no rows.
    """
    extra = [c for c in extra if c in packs.columns]
    return packs.select(*extra, "feature", "label", F.posexplode("value").alias("pos", "value")).select(
        *extra,
        "feature",
        F.col("pos").cast("bigint").alias("pos"),
        "value",
        F.get(F.col("label"), F.col("pos")).alias("label"),
    )


def feature_names(packs: DataFrame) -> DataFrame:
    """Distinct feature names of a packed pool, with their export counts."""
    return packs.groupBy("feature").agg(F.count(F.lit(1)).alias("exports"))


def latest_per_name(packs: DataFrame) -> DataFrame:
    """The latest export of each name: greatest ``exported_at``, then ``pack_id``."""
    best = F.max(F.struct("exported_at", "pack_id", "value", "label")).alias("_best")
    return packs.groupBy("feature").agg(best).select(
        "feature",
        F.col("_best.pack_id").alias("pack_id"),
        F.col("_best.exported_at").alias("exported_at"),
        F.col("_best.value").alias("value"),
        F.col("_best.label").alias("label"),
    )


def series_lookup(packs: DataFrame, names: DataFrame) -> DataFrame:
    """Ordered values of every name in ``names`` (column ``feature``).

    The latest export of a name wins, even when its arrays are empty.
    Unknown names give no rows.  ``names`` is one row per distinct name, a
    table that grows with the catalogue, so it is joined, not broadcast
    blindly; Spark's adaptive planner broadcasts it when it is small.
    """
    wanted = packs.join(names.select("feature").distinct(), "feature", "left_semi")
    latest = latest_per_name(wanted)
    return latest.select("feature", "pack_id", F.posexplode("value").alias("pos", "value")).select(
        "feature", F.col("pos").cast("bigint").alias("pos"), "value", "pack_id"
    )


def select_feature(series: DataFrame, name: str) -> DataFrame:
    """Rows of one series; an unknown name gives no rows."""
    return series.where(F.col("series_key") == F.lit(name))


def select_features(packs: DataFrame, names: DataFrame) -> DataFrame:
    """Packs whose name is in ``names``; each matching export once."""
    return packs.join(names.select("feature").distinct(), "feature", "left_semi")


def append_series(pool: DataFrame, extra: DataFrame) -> DataFrame:
    """Union by column name, keeping duplicates."""
    return pool.unionByName(extra)
