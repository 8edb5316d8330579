"""Row layout primitives that keep every series splittable across tasks.

A series lives in long form: one row per ``(series_key, pos)``.  A window over
a whole series would put that series in one task, so a series holding a large
share of the table would serialize the job.  The helpers here work on blocks:

* ``number_rows`` numbers rows within a key block by block: a small table of
  per-block counts gives every block its offset, and each block is numbered in
  its own window.
* ``with_neighbors`` reads the values a fixed number of positions away,
  circularly.  Every block window is padded with copies of the rows it needs
  from the adjacent blocks (a halo), so a block never waits on another.
* ``attach_per_series`` joins one-row-per-series results back onto blocked
  rows on ``(series_key, blk)``, so the join is spread like the rows.
* ``true_runs`` finds maximal runs of a boolean mask across block edges.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesforge.sources.storage import stored_bytes

KEY = "series_key"

# Rows per block of a series for neighbour windows.
BLOCK_ROWS = 1 << 16

# Width of a time block when rows are numbered by time (one day).  Most series have
# few readings an hour, so that a count per hour would be as large as the table.
TIME_BLOCK_MS = 86_400_000

# Stored bytes of input per task; readings take 10 to 30 bytes each on disk.
TASK_BYTES = 8 << 20


def spread(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Rows partitioned by ``keys`` into ``spark.sql.shuffle.partitions`` tasks, more for large inputs.

    The number is given, so that adaptive execution keeps it: readings
    compress so well that it would gather many millions of them in one task.
    It grows with the files that ``rows`` are read from, so that the memory of
    a task does not.
    """
    least = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(least, stored_bytes(rows) // TASK_BYTES), *keys)


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    bucket: Column,
    pos: str = "pos",
    n: str = "n",
) -> DataFrame:
    """Add ``pos`` (0-based, gap-free) and ``n`` within ``keys`` in ``order``.

    ``bucket`` must never decrease along ``order`` (for example the day of
    the timestamp).  Rows are shuffled once on ``(keys, bucket)``; see
    ``number_staged``.
    """
    keys = list(keys)
    staged = spread(df.withColumn("_bkt", bucket), *keys, "_bkt")
    return number_staged(staged, keys, order, pos, n)


def number_staged(
    staged: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    pos: str = "pos",
    n: str = "n",
    counted: Column | None = None,
) -> DataFrame:
    """``number_rows`` for rows that already carry ``_bkt`` and are partitioned by ``(keys, _bkt)``.

    The per-bucket counts and the numbering windows reuse that partitioning;
    only the small count table is windowed by key to give every bucket its
    offset, and it is joined back on ``(keys, _bkt)``.  ``counted`` is a column
    that is never null; counting it lets the counts read the same shuffle as
    the rows where a count of rows alone would shuffle fewer columns again.
    """
    keys = list(keys)
    counts = staged.groupBy(*keys, "_bkt").agg(F.count(F.lit(1) if counted is None else counted).alias("_cnt"))
    per_key = Window.partitionBy(*keys)
    before = per_key.orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = spread(counts, *keys).select(
        *keys,
        "_bkt",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"),
        F.sum("_cnt").over(per_key).alias(n),
    )
    in_bucket = Window.partitionBy(*keys, "_bkt").orderBy(*order)
    numbered = staged.withColumn(pos, F.row_number().over(in_bucket))  # before the join, which keeps the order of its rows
    return (
        numbered.join(offsets, [*keys, "_bkt"])
        .withColumn(pos, F.col("_off") + F.col(pos) - 1)
        .drop("_bkt", "_off")
    )


def block_size(offsets: Iterable[int], block_rows: int = BLOCK_ROWS) -> int:
    """Block length used by ``with_neighbors`` for these offsets."""
    reach = max([abs(o) for o in offsets] + [1])
    return max(block_rows, reach)


def neighbor_name(offset: int) -> str:
    """Column name of the value ``offset`` positions away."""
    return f"x_p{offset}" if offset >= 0 else f"x_m{-offset}"


def with_neighbors(
    series: DataFrame,
    offsets: Iterable[int],
    keep: Sequence[str] = ("ts", "label"),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add ``x[(pos + o) mod n]`` for every offset ``o`` as ``neighbor_name(o)``.

    Input: long series with ``series_key, pos, n, value`` and the ``keep``
    columns.  Output: the same rows plus ``blk`` (``pos div block``) and the
    neighbour columns.  Use ``inside`` for the non-circular reading.

    Each row is copied to every block window that needs it: its own block,
    the adjacent block when it lies within reach of the edge, and, for the
    wrap-around, the first and last blocks.  A series shorter than the reach
    is copied once per wrap.  Only the core rows are returned.
    """
    offs = sorted({int(o) for o in offsets} - {0})
    b = block_size(offs, block_rows)
    h = max([abs(o) for o in offs] + [1])
    pos, n = F.col("pos"), F.col("n")
    nblk = F.floor((n - 1) / F.lit(b)) + 1
    jlo = F.ceil((-F.lit(h) - pos) / n)
    jhi = F.floor((n + F.lit(h - 1) - pos) / n)

    def targets(v: Column) -> Column:
        b0 = F.floor(v / F.lit(b))
        near = F.filter(
            F.array(b0 - 1, b0, b0 + 1),
            lambda k: (k >= 0) & (k < nblk) & (k * b - h <= v) & (v < (k + 1) * b + h),
        )
        return F.transform(near, lambda k: F.struct(k.alias("blk"), v.alias("vpos")))

    in_block = F.pmod(pos, F.lit(b))
    near_edge = (pos < h) | (pos >= n - h) | (in_block < h) | (in_block >= b - h)
    own = F.array(F.struct(F.floor(pos / F.lit(b)).alias("blk"), pos.cast("bigint").alias("vpos")))
    copies = F.when(near_edge, F.flatten(F.transform(F.sequence(jlo, jhi), lambda j: targets(pos + j * n)))).otherwise(own)
    keep = [c for c in keep if c in series.columns]
    exploded = series.select(KEY, "n", "value", *keep, F.explode(copies).alias("_c")).select(
        KEY, "n", "value", *keep, F.col("_c.blk").alias("blk"), F.col("_c.vpos").alias("pos")
    )
    exploded = spread(exploded, KEY, "blk")  # rows joined by series would else stay one task per series
    w = Window.partitionBy(KEY, "blk").orderBy("pos")
    shifted = [
        (F.lead("value", o) if o > 0 else F.lag("value", -o)).over(w).alias(neighbor_name(o))
        for o in offs
    ]
    core = (F.col("pos") >= 0) & (F.col("pos") < F.col("n")) & (F.floor(F.col("pos") / F.lit(b)) == F.col("blk"))
    return exploded.select(KEY, "pos", "n", "blk", "value", *keep, *shifted).where(core)


def circular(offset: int) -> Column:
    """``x[(pos + offset) mod n]`` on a ``with_neighbors`` result."""
    return F.col("value") if offset == 0 else F.col(neighbor_name(offset))


def inside(offset: int) -> Column:
    """``x[pos + offset]``, null outside the series, on a ``with_neighbors`` result."""
    target = F.col("pos") + offset
    return F.when((target >= 0) & (target < F.col("n")), circular(offset))


def in_blocks(series: DataFrame, block: int = BLOCK_ROWS) -> DataFrame:
    """Series rows with ``blk``, partitioned by ``(series_key, blk)``."""
    return spread(series.withColumn("blk", F.floor(F.col("pos") / F.lit(block))), KEY, "blk")


def attach_per_series(blocked: DataFrame, per_series: DataFrame, block: int) -> DataFrame:
    """Join one-row-per-series columns onto rows carrying ``blk``.

    ``per_series`` holds ``series_key``, ``n`` and the columns to attach.  It
    is expanded to one row per block so that the join key is
    ``(series_key, blk)``: a long series is then spread over many tasks
    instead of landing in one.
    """
    nblk = F.floor((F.col("n") - 1) / F.lit(block)) + 1
    expanded = per_series.withColumn("blk", F.explode(F.sequence(F.lit(0), nblk - 1))).drop("n")
    return blocked.join(expanded, [KEY, "blk"])


def true_runs(
    blocked: DataFrame, mask: Column, keys: Sequence[str] = (KEY,), carry: Sequence[str] = (), measures: Sequence[Column] = ()
) -> DataFrame:
    """Maximal runs of consecutive positions where ``mask`` holds.

    Input rows carry ``keys``, ``blk`` and ``pos``.  Output: ``keys``,
    ``start_pos`` and ``length`` per run, and the aggregates ``measures`` over
    the columns ``carry`` of its rows.  The last false position before each
    row is found inside its block; rows before a block's first false position
    take it from a prefix maximum over the small per-block table.
    """
    keys = list(keys)
    marked = blocked.select(*keys, "blk", "pos", *carry, mask.alias("_m"))
    false_pos = F.when(~F.col("_m"), F.col("pos"))
    per_block = marked.groupBy(*keys, "blk").agg(F.max(false_pos).alias("_lf"))
    before = Window.partitionBy(*keys).orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_block.select(*keys, "blk", F.max("_lf").over(before).alias("_pf"))
    upto = Window.partitionBy(*keys, "blk").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    inside_runs = (
        marked.withColumn("_in", F.max(false_pos).over(upto))
        .where(F.col("_m"))
        .join(carried, [*keys, "blk"])
        .withColumn("start_pos", F.coalesce("_in", "_pf", F.lit(-1)) + 1)
    )
    if measures:
        return inside_runs.groupBy(*keys, "start_pos").agg(F.count(F.lit(1)).alias("length"), *measures)
    parts = inside_runs.groupBy(*keys, "blk", "start_pos").agg(F.count(F.lit(1)).alias("_part"))
    return spread(parts, *keys, "start_pos").groupBy(*keys, "start_pos").agg(F.sum("_part").alias("length"))
