"""Shards from a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points on a hash ring, and a document belongs to the
first point clockwise from its key's hash.  No shard takes more than its even
share of rows: what overflows a full shard continues clockwise to the next
shard with room.  Rows of one arc are placed by their rank in the arc, so only
the row counts of arcs, whose number is fixed, meet in one place.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from seriesforge.llm.numbering import numbered
from seriesforge.sources.storage import run_dir

SHARDS = 16
VIRTUAL_NODES = 64
#: Rows that one step expands from a repeated row.
EXPANSION = 65_536


def ring(shards: int, virtual_nodes: int) -> tuple[np.ndarray, np.ndarray]:
    """Ring points in order, and the shard that owns each."""
    points = [(xxhash.xxh64_intdigest(f"{s}/{v}") >> 1, s) for s in range(shards) for v in range(virtual_nodes)]
    points.sort()
    return np.array([p for p, _ in points], dtype=np.int64), np.array([s for _, s in points], dtype=np.int64)


def flows(counts: list[int], owners: np.ndarray, capacity: list[int]) -> list[tuple[int, int, int, int]]:
    """Where the rows of every arc go, as (arc, first rank, shard, first slot).

    All arcs first fill the shard of their own point; then each arc's overflow
    continues clockwise to the next shards with room.
    """
    used, placed, overflow = [0] * len(capacity), [], []
    for arc, count in enumerate(counts):
        shard = int(owners[arc])
        taken = min(count, capacity[shard] - used[shard])
        if taken:
            placed.append((arc, 0, shard, used[shard]))
            used[shard] += taken
        if taken < count:
            overflow.append((arc, taken, count))
    for arc, rank, count in overflow:
        point = arc
        while rank < count:
            point = (point + 1) % len(owners)
            shard = int(owners[point])
            taken = min(count - rank, capacity[shard] - used[shard])
            if taken:
                placed.append((arc, rank, shard, used[shard]))
                used[shard], rank = used[shard] + taken, rank + taken
    return sorted(placed)


def shard_documents(
    spark: SparkSession, docs: DataFrame, shards: int = SHARDS, virtual_nodes: int = VIRTUAL_NODES
) -> DataFrame:
    """Assign every document a ``shard`` and a gapless ``slot`` in it; row counts differ by at most one.

    Returns one row per document with its size (UTF-8 bytes plus 1) and the
    CRC-32 of its text; a null text counts as empty.  Rows that agree in id and
    text are interchangeable.  A key that many rows share overflows its shard
    and spreads clockwise.  An empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    stored = f"{run_dir(spark, 'shards')}/keys"
    points, owners = ring(shards, virtual_nodes)

    @pandas_udf("int")
    def arc_of(position: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(points, position.to_numpy()) % len(points)).astype("int32")

    keys = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64("doc_id", text).alias("_content"),
    )
    keys.groupBy(*keys.columns).agg(F.count("*").alias("_rows")).withColumn(
        "_arc", arc_of(F.shiftrightunsigned(F.xxhash64("doc_id"), 1))
    ).withColumn("_spread", F.shiftrightunsigned("_content", 11) / F.lit(float(1 << 53))).write.parquet(stored)
    keys = spark.read.parquet(stored)

    found = dict(keys.groupBy("_arc").agg(F.sum("_rows")).collect())  # one row per point of the ring
    counts = [found.get(arc, 0) for arc in range(len(points))]
    total = sum(counts)
    parts = flows(counts, owners, [total // shards + (s < total % shards) for s in range(shards)])
    before = np.cumsum([0, *counts])
    first = np.array([before[arc] + rank for arc, rank, _, _ in parts], dtype=np.int64)
    shard, slot = (np.array([part[k] for part in parts], dtype=np.int64) for k in (2, 3))

    @pandas_udf("shard int, slot long")
    def place(arc: pd.Series, rank: pd.Series) -> pd.DataFrame:
        number = before[arc.to_numpy()] + rank.to_numpy()
        part = np.searchsorted(first, number, side="right") - 1
        return pd.DataFrame({"shard": shard[part].astype(np.int32), "slot": slot[part] + number - first[part]})

    last = F.col("_rows") - 1
    each = (
        numbered(keys, "_arc", "_spread", ["_content", "doc_id"], weight="_rows")
        .withColumn("_block", F.explode(F.sequence(F.lit(0), F.floor(last / EXPANSION))))
        .withColumn("_first", F.col("_block") * EXPANSION)
        .withColumn("_copy", F.explode(F.sequence("_first", F.least(last, F.col("_first") + EXPANSION - 1))))
        .withColumn("_place", place("_arc", F.col("rank") + F.col("_copy")))
    )
    return each.select("doc_id", "size", "text_crc32", "_place.shard", "_place.slot")


def shard_report(spark: SparkSession, docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The assignment with the law it keeps; under equal row counts no shard is fixed for a larger number of shards."""
    return shard_documents(spark, docs, shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
