"""Ridge fits of many small models at once, one per group.

The score of a feature is its coefficient in the search's ridge model.  With
population covariances ``C`` of the columns, ``c`` with the label and ``s_y``
the label's population deviation, the model solves

    (C + (0.4 / s_y) * diag(C)) * beta = c,   intercept = mean(y) - beta . mean(x)

which is what ``LinearRegression(regParam=0.4)`` solves on standardized
columns with an intercept.  Columns whose minimum equals their maximum get
coefficient 0 and stay out of the system.

Rows are reduced to sufficient statistics in levels: every block of
``BLOCK_ROWS`` consecutive positions of a group yields centred moments over
its rows sorted by position, up to ``BLOCKS_MERGED`` neighbouring blocks are
merged with the pairwise update of Chan, Golub and LeVeque, and their results
once more.  No task receives all blocks of a large group, and the result does
not depend on partitioning or row order.

A model that grows needs no second pass over the columns it has: moments are
taken of ``new`` columns with all columns, and ``extended`` adds them to the
known ones as a border.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REG_PARAM = 0.4

BLOCK_ROWS = 4096

BLOCKS_MERGED = 64

# Groups whose results are handed on together.
ROWS_PER_FRAME = 64


class Moments(NamedTuple):
    """Centred moments of some rows; ``cross`` has a row per new column and a column per known and new one.

    A new column with a value that is not finite has no ``lo`` and ``hi``.
    """

    rows: int
    mx: np.ndarray
    my: float
    syy: float
    cross: np.ndarray
    cxy: np.ndarray
    lo: np.ndarray
    hi: np.ndarray


MOMENTS = (
    "names array<string>, rows bigint, mx array<double>, my double, syy double, cross array<double>, "
    "cxy array<double>, lo array<double>, hi array<double>"
)


def moments_of(known: np.ndarray, new: np.ndarray, y: np.ndarray) -> Moments:
    """Moments of the ``new`` columns with all columns and with ``y``."""
    usable = np.isfinite(new).all(axis=0)
    lo, hi = (np.where(usable, edge, np.nan) for edge in (new.min(axis=0), new.max(axis=0)))
    x = np.hstack([known, np.where(usable, new, 0.0)])
    x[~np.isfinite(x)] = 0.0  # known columns that were not usable are not used
    mx, my = x.mean(axis=0), y.mean()
    dx, dy = x - mx, y - my
    fresh = dx[:, known.shape[1] :]
    return Moments(len(y), mx, my, float(dy @ dy), fresh.T @ dx, fresh.T @ dy, lo, hi)


def merged(a: Moments, b: Moments) -> Moments:
    """Pairwise merge of centred sums of squares and cross products."""
    rows = a.rows + b.rows
    dx, dy, w = b.mx - a.mx, b.my - a.my, a.rows * b.rows / rows
    fresh = dx[len(dx) - len(a.cxy) :]
    return Moments(
        rows,
        a.mx + dx * b.rows / rows,
        a.my + dy * b.rows / rows,
        a.syy + b.syy + w * dy * dy,
        a.cross + b.cross + w * np.outer(fresh, dx),
        a.cxy + b.cxy + w * fresh * dy,
        np.minimum(a.lo, b.lo),
        np.maximum(a.hi, b.hi),
    )


def moments_from(row) -> Moments:
    """Moments from a row with the columns ``MOMENTS``."""
    mx, cross, cxy, lo, hi = (np.asarray(v, dtype=float) for v in (row.mx, row.cross, row.cxy, row.lo, row.hi))
    return Moments(int(row.rows), mx, float(row.my), float(row.syy), cross.reshape(len(cxy), len(mx)), cxy, lo, hi)


def _rows_of_each(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The rows of every group, from batches in which rows with equal ``keys`` follow each other."""
    held = None
    for batch in batches:
        batch = batch if held is None else pd.concat([held, batch], ignore_index=True)
        starts = np.flatnonzero((batch[keys] != batch[keys].shift()).any(axis=1))
        for start, end in zip(starts, starts[1:]):
            yield batch.iloc[start:end]
        held = batch.iloc[starts[-1] :] if len(starts) else held
    if held is not None:
        yield held


def _block(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    for part in _rows_of_each(batches, ["grp", "blk"]):
        first = part.iloc[0]
        known, new = (np.vstack(part[name].to_numpy()).astype(float) for name in ("known", "new"))
        yield first["grp"], first["blk"], first["names"], moments_of(known, new, part["y"].to_numpy(dtype=float))


def _merge_blocks(keys: list[str]) -> Callable[[Iterator[pd.DataFrame]], Iterator[tuple]]:
    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        key = total = first = None
        for row in (row for batch in batches for row in batch.itertuples(index=False)):
            if (new_key := [getattr(row, k) for k in keys]) != key:
                if total:
                    yield first.grp, first.blk, first.names, total
                key, first, total = new_key, row, moments_from(row)
            else:
                total = merged(total, moments_from(row))
        if total:
            yield first.grp, first.blk, first.names, total

    return merge


def in_frames(rows: Iterator[tuple], columns: list[str]) -> Iterator[pd.DataFrame]:
    """The rows as frames of moderate size."""
    while part := list(islice(rows, ROWS_PER_FRAME)):
        yield pd.DataFrame(part, columns=columns)


def group_moments(blocked: DataFrame) -> DataFrame:
    """One row per ``grp`` with the columns ``MOMENTS``.

    Input: ``grp`` (string), ``blk`` and ``pos``, the arrays ``known`` and
    ``new`` of equal widths within a group, ``y`` and ``names``, which are
    passed on.  Blocks are read in order and merged one by one, so a task
    holds the rows of one block or two sets of moments at a time.
    """

    def reduced(rows: DataFrame, keys: list[str], order: str, reduce: Callable) -> DataFrame:
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            flat = ((grp, blk, names, *m._replace(cross=m.cross.ravel())) for grp, blk, names, m in reduce(batches))
            return in_frames(flat, ["grp", "blk", "names", *Moments._fields])

        ordered = rows.repartition(*keys).sortWithinPartitions(*keys, order)
        return ordered.mapInPandas(run, f"grp string, blk bigint, {MOMENTS}")

    blocks = reduced(blocked.select("grp", "blk", "pos", "known", "new", "names", "y"), ["grp", "blk"], "pos", _block)
    blocks = blocks.withColumn("span", F.floor(F.col("blk") / BLOCKS_MERGED))
    spans = reduced(blocks, ["grp", "span"], "blk", _merge_blocks(["grp", "span"]))
    return reduced(spans, ["grp"], "blk", _merge_blocks(["grp"])).drop("blk")


def extended(known: Moments, border: Moments) -> Moments:
    """Moments of all columns, from those of the known columns and the border of new ones."""
    first = len(known.cxy)
    cross = np.vstack([np.hstack([known.cross, border.cross[:, :first].T]), border.cross])
    joined = (np.concatenate([getattr(known, name), getattr(border, name)]) for name in ("cxy", "lo", "hi"))
    return Moments(border.rows, border.mx, border.my, border.syy, cross, *joined)


def chosen(all_columns: Moments, at: list[int]) -> Moments:
    """Moments of some columns, in the order of their places ``at``; -1 stands for a constant column."""
    m = all_columns._replace(
        mx=np.append(all_columns.mx, 0.0),
        cross=np.pad(all_columns.cross, (0, 1)),
        cxy=np.append(all_columns.cxy, 0.0),
        lo=np.append(all_columns.lo, np.nan),
        hi=np.append(all_columns.hi, np.nan),
    )
    return m._replace(mx=m.mx[at], cross=m.cross[np.ix_(at, at)], cxy=m.cxy[at], lo=m.lo[at], hi=m.hi[at])


def solve(n: int, mx, my, cxx, cxy, syy, lo, hi, reg: float = REG_PARAM) -> tuple[np.ndarray, float, np.ndarray]:
    """Coefficients, intercept and column deviations from merged moments."""
    p = len(mx)
    cov = cxx / n
    c = cxy / n
    sd_x = np.sqrt(np.clip(np.diag(cov), 0.0, None))
    sd_y = np.sqrt(max(syy / n, 0.0))
    beta = np.zeros(p)
    varying = np.flatnonzero(lo < hi)
    if sd_y > 0 and len(varying):
        sub = cov[np.ix_(varying, varying)]
        lhs = sub + (reg / sd_y) * np.diag(np.diag(sub))
        beta[varying] = np.linalg.solve(lhs, c[varying])
    intercept = float(my - beta @ mx)
    return beta, intercept, sd_x


def fit(m: Moments, reg: float = REG_PARAM) -> tuple[np.ndarray, float, np.ndarray]:
    """Coefficients, intercept and column deviations from the moments of all columns."""
    return solve(m.rows, m.mx, m.my, m.cross, m.cxy, m.syy, m.lo, m.hi, reg)


def fit_groups(rows: DataFrame, reg: float = REG_PARAM) -> DataFrame:
    """Fit one ridge model per group.

    Input columns: ``grp`` (string), ``pos`` (row position within the group),
    ``features`` (array<double>, equal width within a group), ``names``
    (array<string>, the column names, equal within a group) and ``y``.  Output: ``grp, feature, coefficient,
    intercept, deviation, constant, rows`` with one row per group and column.
    Columns with a value that is not finite count as constant.
    """
    blocked = rows.select(
        "grp", "pos", F.floor(F.col("pos") / BLOCK_ROWS).alias("blk"), F.array().cast("array<double>").alias("known"),
        F.col("features").alias("new"), "names", "y",
    )

    def solved(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return in_frames(_fitted(batches, reg), ["grp", "names", "beta", "intercept", "deviation", "constant", "rows"])

    fitted = group_moments(blocked).mapInPandas(
        solved,
        "grp string, names array<string>, beta array<double>, intercept double, deviation array<double>, "
        "constant array<boolean>, rows bigint",
    )
    columns = F.posexplode(F.arrays_zip("names", "beta", "deviation", "constant")).alias("slot", "c")
    return fitted.select("grp", "intercept", "rows", columns).select(
        "grp", F.col("c.names").alias("feature"), "slot", F.col("c.beta").alias("coefficient"), "intercept",
        "c.deviation", "c.constant", "rows",
    )


def _fitted(batches: Iterator[pd.DataFrame], reg: float) -> Iterator[tuple]:
    for row in (row for batch in batches for row in batch.itertuples(index=False)):
        m = moments_from(row)
        beta, intercept, deviation = fit(m, reg)
        yield row.grp, row.names, beta, intercept, deviation, ~(m.lo < m.hi), m.rows
