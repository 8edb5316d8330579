"""Order-dependent transforms of long series.

Every function takes the long series table (``series_key, pos, n, value`` and
usually ``ts, label``) and returns long rows.  Neighbour reads go through
``with_neighbors`` (block windows with halos), so no function needs a whole
series in one task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from seriesforge.operators.layout import (
    BLOCK_ROWS,
    KEY,
    attach_per_series,
    inside,
    true_runs,
    with_neighbors,
)


def diff_column(lag: int, standard: bool) -> Column:
    """``x[pos] - x[pos - lag]`` on a neighbour table.

    In the compat form the first ``lag`` values pass through unchanged (the
    missing earlier values count as zero); in the standard form they are null.
    """
    if lag < 0:
        raise ValueError("diff lag must be >= 0")
    if lag == 0:
        return F.col("value") - F.col("value")
    prev = inside(-lag)
    if standard:
        return F.col("value") - prev
    return F.col("value") - F.coalesce(prev, F.lit(0.0))


def exact_sums(series: DataFrame) -> DataFrame:
    """``series_key, xsum``: the exact sum of each series' finite values, rounded once to a double.

    Every value is split as an integer times a power of two: within one
    binary exponent ``e``, ``value * 2**(54 - e)`` is an exact 64-bit integer.
    Integers are summed per ``(series, e)`` in ``decimal(38,0)`` (partial
    aggregation, so a long series is summed in parallel).  The sums of a
    series, at most one per exponent of a double, are then added as whole
    numbers of any length, so values may differ in size as far as doubles can.
    A sum beyond the range of doubles is infinite.
    """
    v = F.col("value")
    half = F.floor((F.lit(54) - F.col("_e")) / 2)  # in two steps, as 2**(54 - e) alone can leave the range of doubles
    scaled = v * F.pow(F.lit(2.0), half) * F.pow(F.lit(2.0), F.lit(54) - F.col("_e") - half)
    parts = (
        series.where((v != 0) & (F.abs(v) < float("inf")))
        .select(KEY, v, F.floor(F.log2(F.abs(v))).cast("int").alias("_e"))
        .groupBy(KEY, "_e")
        .agg(F.sum(scaled.cast("long").cast("decimal(38,0)")).alias("_s"))
    )

    @pandas_udf("double")
    def added(exponents: pd.Series, sums: pd.Series) -> pd.Series:
        return pd.Series([_scaled_sum(e, s) for e, s in zip(exponents, sums)], dtype=float)

    per_key = parts.groupBy(KEY).agg(F.collect_list(F.struct("_e", "_s")).alias("_p"))
    return per_key.select(KEY, added(F.col("_p._e"), F.col("_p._s")).alias("xsum"))


def _scaled_sum(exponents: Sequence[int], sums: Sequence[Decimal]) -> float:
    """The sum of ``sums[i] * 2**(exponents[i] - 54)``, rounded once."""
    least = int(min(exponents))
    total = sum(int(s) << (int(e) - least) for e, s in zip(exponents, sums))
    shift = least - 54
    try:
        return float(total << shift) if shift >= 0 else total / (1 << -shift)
    except OverflowError:
        return math.copysign(math.inf, total)


def moments(series: DataFrame) -> DataFrame:
    """Per-series ``n``, mean, population deviation, minimum, maximum and exact sum.

    ``xsum`` (see ``exact_sums``) is independent of row order, so the mean
    ``xsum / n`` that ``above_mean`` uses is rounded once, not once per
    partial sum.
    """
    basic = series.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.when(F.min("value") == F.max("value"), F.min("value")).otherwise(F.avg("value")).alias("mu"),
        F.stddev_pop("value").alias("sd"),
        F.min("value").alias("lo"),
        F.max("value").alias("hi"),
    )
    return basic.join(exact_sums(series), KEY, "left")


def with_moments(series: DataFrame, block: int = BLOCK_ROWS) -> DataFrame:
    """Series rows with ``blk``, ``mu``, ``sd``, ``lo`` and ``hi`` attached."""
    blocked = series.withColumn("blk", F.floor(F.col("pos") / F.lit(block)))
    return attach_per_series(blocked, moments(series), block)


def above_mean(lo: str = "lo", hi: str = "hi") -> Column:
    """Strictly above the series mean; never true for a constant series.

    The mean is the exact sum rounded to a double, divided by ``n``, so the
    test does not depend on the order in which partial sums were added.  A
    series with infinite values has an infinite mean, and with values of both
    signs infinite it has none; no value lies above it then.
    """
    infinite = (F.col(hi) == float("inf")) | (F.col(lo) == float("-inf"))
    mean = F.when(infinite, F.col(lo) + F.col(hi)).otherwise(F.coalesce(F.col("xsum"), F.lit(0.0)) / F.col("n"))
    return (F.col("value") > mean) & (F.col(lo) < F.col(hi))


def zscore(mu: str = "mu", sd: str = "sd") -> Column:
    """Population z-score, 0 for a constant series."""
    return F.when(F.col(sd) == 0, F.lit(0.0)).otherwise((F.col("value") - F.col(mu)) / F.col(sd))


def normalize(series: DataFrame) -> DataFrame:
    """Z-score every series with its population deviation."""
    rows = with_moments(series)
    return rows.select(KEY, "pos", "n", zscore().alias("value"), *[c for c in ("ts", "label") if c in series.columns])


def series_mask(series: DataFrame) -> DataFrame:
    """``mask`` = value strictly above the series mean, for every position."""
    rows = with_moments(series)
    return rows.select(KEY, "pos", "value", above_mean().alias("mask"))


def run_lengths(series: DataFrame) -> DataFrame:
    """Maximal runs strictly above the series mean: ``start_pos`` and ``length``."""
    return true_runs(with_moments(series), above_mean())


def series_abs(series: DataFrame) -> DataFrame:
    """``|value|`` and ``|x[pos] - x[pos - 1]|`` (null at position 0)."""
    rows = with_neighbors(series, [-1], keep=[])
    return rows.select(
        KEY, "pos", F.abs("value").alias("abs_value"), F.abs(F.col("value") - inside(-1)).alias("abs_change")
    )


def series_sqrt(series: DataFrame) -> DataFrame:
    """Square root of every value; NaN for negative values."""
    return series.select(KEY, "pos", F.sqrt("value").alias("sqrt_value"))


CHUNK_AGGREGATES: dict[str, Callable[[Column], Column]] = {
    "sum": F.sum,
    "mean": F.avg,
    "min": F.min,
    "max": F.max,
    "std": F.stddev_pop,
}


def chunk_aggregate(series: DataFrame, size: int = 10, funcs: Sequence[str] = ("sum", "mean", "min", "max", "std")) -> DataFrame:
    """Aggregate consecutive blocks of ``size`` rows; the last may be short.

    Output: ``series_key, chunk, rows`` and one ``chunk_<func>`` column each.
    """
    if size < 1:
        raise ValueError("chunk size must be >= 1")
    chunk = F.floor(F.col("pos") / F.lit(int(size))).alias("chunk")
    aggs = [CHUNK_AGGREGATES[f](F.col("value")).alias(f"chunk_{f}") for f in funcs]
    return series.groupBy(KEY, chunk).agg(F.count(F.lit(1)).alias("rows"), *aggs)


def chunk_apply(series: DataFrame, size: int, fn: Callable[[np.ndarray], float], span: int = 1024) -> DataFrame:
    """Apply a user function to each chunk's values in time order.

    ``fn`` receives a NumPy array of one chunk's values sorted by position and
    returns one number.  Rows are partitioned by ``(series_key, chunk div
    span)``, so a chunk never straddles partitions while a long series still
    spreads over many, and sorted by ``(series_key, chunk, pos)`` inside each
    partition.  ``mapInPandas`` then walks each partition's Arrow batches once,
    carrying an unfinished chunk over to the next batch.
    """
    if size < 1:
        raise ValueError("chunk size must be >= 1")
    chunk = F.floor(F.col("pos") / F.lit(int(size)))
    chunked = series.select(KEY, "pos", "value", chunk.alias("chunk"))
    staged = chunked.repartition(F.col(KEY), F.floor(F.col("chunk") / F.lit(int(span)))).sortWithinPartitions(
        KEY, "chunk", "pos"
    )

    def summarize(pdf: pd.DataFrame) -> pd.DataFrame:
        groups = pdf.groupby([KEY, "chunk"], sort=False)["value"]
        out = groups.agg(["size", lambda v: float(fn(v.to_numpy()))]).reset_index()
        out.columns = [KEY, "chunk", "rows", "result"]
        return out

    def run(batches):
        carry = None
        for pdf in batches:
            if carry is not None:
                pdf = pd.concat([carry, pdf], ignore_index=True)
            last = (pdf[KEY].iloc[-1], pdf["chunk"].iloc[-1])
            tail = (pdf[KEY] == last[0]) & (pdf["chunk"] == last[1])
            carry = pdf[tail]
            if (~tail).any():
                yield summarize(pdf[~tail])
        if carry is not None and len(carry):
            yield summarize(carry)

    return staged.mapInPandas(run, f"{KEY} string, chunk bigint, rows bigint, result double")


def last_minus_first(values: np.ndarray) -> float:
    """Last value minus first value of a chunk."""
    return float(values[-1] - values[0])
