"""Site panels: the series of one site aligned into training rows.

A site's series are the long series whose key is one of its sensors.  Its
target is its greatest key with role ``target``, else its greatest key.  The
training matrix has one row per timestamp at which every series of the site
has a reading and the target's label is known; ``pos`` numbers those rows in
time order.  Rows are assembled by grouping on ``(site_id, ts)``, so a site
with a very long history is spread over many tasks, and positions are numbered
block by block (``number_rows``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesforge.operators.layout import KEY, TIME_BLOCK_MS, number_rows, spread


def site_targets(site_rows: DataFrame) -> DataFrame:
    """``site_id, target, width``: each site's target key and its number of series."""
    keys = site_rows.select("site_id", KEY, "role").distinct()
    return keys.groupBy("site_id").agg(
        F.coalesce(F.max(F.when(F.col("role") == "target", F.col(KEY))), F.max(KEY)).alias("target"),
        F.count(F.lit(1)).alias("width"),
    )


def shared_rows(site_rows: DataFrame, targets: DataFrame, align: str = "ts") -> DataFrame:
    """One row per site and ``align`` value present in every series of the site.

    Columns: ``site_id``, ``align``, ``_cells`` (sorted ``(series_key, value,
    label)`` structs, one per series) and ``label`` (the target's label, which
    may be null).
    """
    with_target = spread(site_rows.join(targets, "site_id"), "site_id", align)  # else a site stays in one task
    cells = F.sort_array(F.collect_list(F.struct(KEY, "value", "label"))).alias("_cells")
    grouped = with_target.groupBy("site_id", align).agg(
        cells,
        F.count(F.lit(1)).alias("_have"),
        F.max("width").alias("width"),
        F.max(F.when(F.col(KEY) == F.col("target"), F.col("label"))).alias("label"),
    )
    return grouped.where(F.col("_have") == F.col("width")).drop("_have", "width")


def training_matrix(site_rows: DataFrame, targets: DataFrame, block_ms: int = TIME_BLOCK_MS) -> DataFrame:
    """Rows at shared timestamps with a known target label.

    Columns: ``site_id, pos, ts, features, label, names, _cells``.
    """
    return labelled_matrix(shared_rows(site_rows, targets, "ts"), block_ms)


def labelled_matrix(shared: DataFrame, block_ms: int = TIME_BLOCK_MS) -> DataFrame:
    """The training matrix from its ``shared_rows``."""
    rows = shared.where(F.col("label").isNotNull())
    numbered = number_rows(rows, ["site_id"], ["ts"], F.floor(F.col("ts") / F.lit(block_ms)), n="rows")
    return numbered.select(
        "site_id",
        "pos",
        "ts",
        F.col(f"_cells.value").alias("features"),
        "label",
        F.col(f"_cells.{KEY}").alias("names"),
        "_cells",
    )


def position_matrix(site_rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Rows by position up to the shortest series, where the target's label is known."""
    rows = shared_rows(site_rows.select("site_id", KEY, "role", "pos", "value", "label"), targets, "pos")
    return rows.where(F.col("label").isNotNull()).select(
        "site_id",
        "pos",
        F.col("_cells.value").alias("features"),
        "label",
        F.col(f"_cells.{KEY}").alias("names"),
    )


def panel_series(matrix: DataFrame) -> DataFrame:
    """The site's series restricted to the matrix rows, re-indexed ``0..m-1``.

    Columns: ``site_id, series_key, pos, n, ts, value, label`` (each series'
    own label) and ``y`` (the target's label at that row).
    """
    cells = matrix.select("site_id", "pos", "ts", F.col("label").alias("y"), F.explode("_cells").alias("_c"))
    counts = matrix.groupBy("site_id").agg(F.count(F.lit(1)).alias("n"))
    return cells.join(counts, "site_id").select(
        "site_id",
        F.col(f"_c.{KEY}").alias(KEY),
        "pos",
        "n",
        "ts",
        F.col("_c.value").alias("value"),
        F.col("_c.label").alias("label"),
        "y",
    )
