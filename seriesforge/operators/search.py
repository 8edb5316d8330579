"""Greedy search for useful operator chains, for many panels at once.

A panel is a group of aligned series (one site) with a label ``y`` per
position.  Each round expands the frontier series by the ten registered
operators at full length, fits one ridge model per panel on the selected and
candidate columns, and keeps the best candidates.  Every step is a DataFrame
job over all panels together; only the loop over rounds runs on the driver.

``expand`` writes candidates as long rows ``(site_id, feature, pos, n, value,
label)``.  The search itself holds a panel as one row per position, with the
selected series in the array ``x`` and the frontier in ``frontier``.  Seven of
the ten operators give one number per series: a constant column, which always
scores 0.  The search keeps only their names, and computes such a number only
if its column wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesforge.functions import ridge
from seriesforge.functions.naming import REGISTERED_OPERATORS, STATISTIC_OPERATORS, extend_name
from seriesforge.operators import statistics as S
from seriesforge.operators.layout import KEY, attach_per_series, block_size, circular, inside, with_neighbors
from seriesforge.operators.transforms import diff_column
from seriesforge.sources.storage import build_once, published

ROLL_SHIFT = 3
SERIES = ["site_id", "feature", "pos", "n", "value", "label"]
ROWS = ["site_id", "pos", "n", "y", "x", "frontier"]

# Operators whose output varies along a series, in the order of their columns.
VARYING_OPERATORS = [op for op in REGISTERED_OPERATORS if op not in STATISTIC_OPERATORS]

# Candidate value of each registered operator over a neighbour table that
# carries the per-series statistics of ``statistics.profile_stats``.
STATISTIC_COLUMNS = {
    "cidCE": "cid_ce",
    "meanChange": "mean_change",
    "meanSecondDerivativeCentral": "mean_second_derivative_central",
    "absoluteSumOfChanges": "absolute_sum_of_changes",
    "longestStrikeAboveMean": "longest_strike_above_mean",
    "timeReversalAsymmetryStatistic": "time_reversal_asymmetry",
    "c3": "c3",
}


def pair_mean() -> Column:
    """Mean of the two-row chunk holding this position (a short last chunk is itself)."""
    even = F.col("pos") % 2 == 0
    return F.when(even, F.when(inside(1).isNotNull(), (F.col("value") + inside(1)) / 2).otherwise(F.col("value"))).otherwise(
        (inside(-1) + F.col("value")) / 2
    )


def operator_value(op: str) -> Column:
    if op == "roll":
        return circular(ROLL_SHIFT)
    if op == "diff":
        return diff_column(1, False)
    if op == "aggregateOnChunks":
        return pair_mean()
    return F.col(STATISTIC_COLUMNS[op]).cast("double")


def expand(frontier: DataFrame) -> DataFrame:
    """Every frontier series times the ten registered operators, at full length.

    Output: ``site_id, feature, parent, op, pos, n, value, label``; statistics
    are repeated at every position and chunk means fill both rows of a chunk.
    """
    series = frontier.select(F.col("feature").alias(KEY), "site_id", "pos", "n", "value", "label")
    offsets = [ROLL_SHIFT, -2, -1, 1, 2]
    rows = S.with_centre(series, offsets, keep=["site_id", "label"])
    stats = S.profile_from_rows(rows).select(KEY, "n", *STATISTIC_COLUMNS.values())
    rows = attach_per_series(rows, stats, block_size(offsets))
    per_op = F.explode(
        F.array(*[F.struct(F.lit(op).alias("op"), operator_value(op).alias("v")) for op in REGISTERED_OPERATORS])
    ).alias("_o")
    return rows.select("site_id", KEY, "pos", "n", "label", per_op).select(
        "site_id",
        extend_name(F.col(KEY), F.col("_o.op")).alias("feature"),
        F.col(KEY).alias("parent"),
        F.col("_o.op").alias("op"),
        "pos",
        "n",
        F.col("_o.v").alias("value"),
        "label",
    )


def panel_rows(panel: DataFrame, targets: DataFrame) -> DataFrame:
    """The panel as ``ROWS``: all base series, sorted by name, are selected and form the frontier."""
    cells = F.sort_array(F.collect_list(F.struct("feature", "value"))).alias("_cells")
    wide = panel.groupBy("site_id", "pos").agg(cells, F.max("n").alias("n")).join(targets, ["site_id", "pos"])
    return wide.select("site_id", "pos", "n", "y", F.col("_cells.value").alias("x"), F.col("_cells").alias("frontier"))


def candidate_rows(rows: DataFrame) -> DataFrame:
    """``rows`` in blocks (``series_key``, ``blk``) with ``candidates``: the frontier's series by each varying operator."""
    series = rows.select(F.col("site_id").cast("string").alias(KEY), *ROWS, F.col("frontier.value").alias("value"))
    near = with_neighbors(series, [ROLL_SHIFT, -1, 1], keep=["site_id", "y", "x"], block_rows=ridge.BLOCK_ROWS)
    value, before, after = F.col("value"), inside(-1), inside(1)
    neighbour = F.when(F.col("pos") % 2 == 0, after).otherwise(before)
    columns = {
        "roll": circular(ROLL_SHIFT),
        "diff": F.when(before.isNull(), value).otherwise(F.zip_with(value, before, lambda v, b: v - b)),
        "aggregateOnChunks": F.when(neighbour.isNull(), value).otherwise(
            F.zip_with(value, neighbour, lambda v, o: (v + o) / 2)
        ),
    }
    return near.withColumn("candidates", F.concat(*(columns[op] for op in VARYING_OPERATORS)))


def expansions(frontier: Column, operators: list[str]) -> Column:
    """Names of the frontier's series after each of the operators, in the order of their columns."""
    by_series = F.transform(F.array(*map(F.lit, operators)), lambda op: F.transform(frontier, lambda f: extend_name(f, op)))
    return F.flatten(by_series)


MODEL = (
    "site_id {}, names array<string>, candidates int, intercept double, coefficient array<double>, "
    "deviation array<double>, rows bigint, mx array<double>, my double, syy double, cross array<double>, "
    "cxy array<double>, lo array<double>, hi array<double>"
)


def fit_round(rows: DataFrame, names: DataFrame, models: DataFrame | None) -> DataFrame:
    """One joint ridge fit per panel of its selected series and the candidates from its frontier.

    ``names`` lists per site the ``selected`` and ``frontier`` series.  With
    the ``models`` of the round before, only the moments of new columns are
    taken; those among selected series come from the earlier model.  Output:
    ``MODEL``, with the moments of all columns for the next round.
    """
    first = models is None
    blocked = candidate_rows(rows).select(
        F.col(KEY).alias("grp"), "blk", "pos", "y", F.lit(None).cast("array<string>").alias("names"),
        (F.array().cast("array<double>") if first else F.col("x")).alias("known"),
        (F.concat("x", "candidates") if first else F.col("candidates")).alias("new"),
    )
    site = rows.schema["site_id"].dataType.simpleString()
    border = ridge.group_moments(blocked).drop("names").withColumn("site_id", F.col("grp").cast(site)).drop("grp")
    fresh = expansions(F.col("frontier"), VARYING_OPERATORS).alias("fresh")
    border = border.join(names.select("site_id", "selected", fresh), "site_id")
    if not first:
        earlier = models.select("site_id", F.struct(*[c for c in models.columns if c != "site_id"]).alias("earlier"))
        border = border.join(earlier, "site_id")

    def fitted(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for row in (row for batch in batches for row in batch.itertuples(index=False)):
            moments = ridge.moments_from(row)
            selected, fresh = list(row.selected), list(row.fresh)
            if not first:
                place = {name: i for i, name in enumerate(row.earlier["names"])}
                known = ridge.moments_from(pd.Series(row.earlier))
                moments = ridge.extended(ridge.chosen(known, [place.get(name, -1) for name in selected]), moments)
            beta, intercept, deviation = ridge.fit(moments)
            kept = moments._replace(cross=moments.cross.ravel())
            yield row.site_id, selected + fresh, len(fresh), intercept, beta, deviation, *kept

    columns = ["site_id", "names", "candidates", "intercept", "coefficient", "deviation", *ridge.Moments._fields]
    return border.mapInPandas(lambda batches: ridge.in_frames(fitted(batches), columns), MODEL.format(site))


def round_scores(models: DataFrame, names: DataFrame) -> DataFrame:
    """``site_id, feature, is_candidate, score, scaled_score, constant`` for every column of a round's models."""
    columns = F.explode(F.arrays_zip("names", "coefficient", "deviation", "lo", "hi", F.sequence(F.lit(1), F.size("names")).alias("at")))
    varying = models.select("site_id", F.size("names").alias("width"), "candidates", columns.alias("c"))
    at_least = F.coalesce(F.col("c.lo") < F.col("c.hi"), F.lit(False)) & ~F.isnan("c.lo") & ~F.isnan("c.hi")
    varying = varying.select(
        "site_id", F.col("c.names").alias("feature"), (F.col("c.at") > F.col("width") - F.col("candidates")).alias("is_candidate"),
        F.abs("c.coefficient").alias("score"), (F.abs("c.coefficient") * F.col("c.deviation")).alias("scaled_score"),
        (~at_least).alias("constant"),
    )
    constant = names.select("site_id", F.explode(expansions(F.col("frontier"), STATISTIC_OPERATORS)).alias("feature"))
    return varying.unionByName(
        constant.select("*", F.lit(True).alias("is_candidate"), F.lit(0.0).alias("score"), F.lit(0.0).alias("scaled_score"), F.lit(True).alias("constant"))
    )


def base_names(panel: DataFrame) -> DataFrame:
    """``site_id, selected, frontier`` of the first round: all base series."""
    names = F.sort_array(F.collect_set("feature"))
    return panel.groupBy("site_id").agg(names.alias("selected")).withColumn("frontier", F.col("selected"))


def rank_candidates(scores: DataFrame, k: int) -> DataFrame:
    """Best ``k`` candidates per panel by score rounded to 9 decimals, then name."""
    order = Window.partitionBy("site_id").orderBy(F.desc(F.round("score", 9)), F.asc("feature"))
    ranked = scores.where(F.col("is_candidate")).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("site_id", F.col("rank").cast("int").alias("rank"), "feature", "score")


def constant_values(rows: DataFrame, names: DataFrame, winners: DataFrame) -> DataFrame:
    """``site_id, feature, value`` of winners whose operator gives one number per series."""
    cells = rows.join(winners.select("site_id").distinct(), "site_id", "left_semi").select(
        "site_id", "pos", "n", F.posexplode("frontier.value").alias("at", "value")
    )
    series = names.select("site_id", F.posexplode("frontier").alias("at", "feature"))
    parents = cells.join(series, ["site_id", "at"]).withColumn("label", F.lit(None).cast("double"))
    found = expand(parents.select(*SERIES)).where("pos = 0")
    return found.select("site_id", "feature", "value").join(winners.select("site_id", "feature"), ["site_id", "feature"])


def next_rows(rows: DataFrame, names: DataFrame, winners: DataFrame) -> DataFrame:
    """``rows`` of the panels that have winners: these join the selected series and become the frontier."""
    fresh = expansions(F.col("frontier"), VARYING_OPERATORS)
    placed = winners.join(names.select("site_id", fresh.alias("_fresh")), "site_id").withColumn(
        "at", F.array_position("_fresh", F.col("feature")).cast("int")
    )
    numbers = placed.where("at = 0")
    values = numbers.select("site_id", "feature", F.lit(None).cast("double").alias("value"))
    if not numbers.isEmpty():
        values = constant_values(rows, names, numbers)
    placed = placed.join(values, ["site_id", "feature"], "left").groupBy("site_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "feature", "at", "value"))).alias("_won")
    )
    sizes = rows.groupBy("site_id").agg(F.max("n").alias("n"))
    per_site = placed.join(sizes, "site_id").select(F.col("site_id").cast("string").alias(KEY), "n", "_won")
    blocked = attach_per_series(candidate_rows(rows), per_site, block_size([ROLL_SHIFT], ridge.BLOCK_ROWS))

    def winner(won: Column) -> Column:
        value = F.when(won["at"] > 0, F.get("candidates", won["at"] - 1)).otherwise(won["value"])
        return F.struct(won["feature"].alias("feature"), value.alias("value"))

    frontier = F.transform("_won", winner)
    blocked = blocked.withColumn("frontier", frontier)
    return blocked.withColumn("x", F.concat("x", "frontier.value")).select(*ROWS)


def search_rounds(
    spark: SparkSession,
    panel: DataFrame,
    targets: DataFrame,
    state_dir: str,
    max_features: int = 3,
    k: int = 1,
) -> DataFrame:
    """Run the greedy search on every panel; each finished round is stored.

    ``panel``: base series ``SERIES``; ``targets``: ``site_id, pos, y``.
    Round ``r`` writes its models, winners and the panel rows that the next
    round starts from into a new folder and then publishes it under
    ``round_marker(state_dir, r)``, so a stopped run
    resumes at the first unfinished round and never repeats one.
    Returns ``site_id, round, rank, feature, score``.
    """
    if max_features < 1 or k < 1:
        raise ValueError("max_features and k must be >= 1")

    def write_panel(folder: str) -> None:
        panel_rows(panel, targets).write.parquet(f"{folder}/rows")
        base_names(panel).write.parquet(f"{folder}/names")

    last = build_once(spark, round_marker(state_dir, 0), write_panel)
    models = None
    done: dict[int, str] = {}
    for r in range(1, max_features + 1):
        rows, names = (spark.read.parquet(f"{last}/{table}") for table in ("rows", "names"))

        def run_round(att: str, rows: DataFrame = rows, names: DataFrame = names, models: DataFrame | None = models) -> None:
            fit_round(rows, names, models).write.parquet(f"{att}/models")
            scores = round_scores(spark.read.parquet(f"{att}/models"), names)
            varying = scores.where(F.col("is_candidate") & ~F.col("constant")).select("site_id").distinct()
            rank_candidates(scores.join(varying, "site_id", "left_semi"), k).write.parquet(f"{att}/winners")
            winners = spark.read.parquet(f"{att}/winners")
            won = winners.groupBy("site_id").agg(F.sort_array(F.collect_list(F.struct("rank", "feature")))["feature"].alias("frontier"))
            chosen = names.select("site_id", "selected").join(won, "site_id")
            chosen.select("site_id", F.concat("selected", "frontier").alias("selected"), "frontier").write.parquet(f"{att}/names")
            next_rows(rows, names, winners).write.parquet(f"{att}/rows")

        last = done[r] = build_once(spark, round_marker(state_dir, r), run_round)
        models = spark.read.parquet(f"{last}/models")
        if spark.read.parquet(f"{last}/winners").isEmpty():
            break
    rounds = [spark.read.parquet(f"{att}/winners").withColumn("round", F.lit(r)) for r, att in done.items()]
    result = rounds[0]
    for extra in rounds[1:]:
        result = result.unionByName(extra)
    return result.select("site_id", "round", "rank", "feature", "score")


def round_marker(state_dir: str, r: int) -> str:
    return f"{state_dir}/round-{r}"


def selected_values(spark: SparkSession, panel: DataFrame, targets: DataFrame, state_dir: str, max_features: int = 3) -> DataFrame:
    """Base series (round 0) and each stored round's winners at the panel positions."""
    base = panel.join(targets, ["site_id", "pos"]) if "y" not in panel.columns else panel
    parts = [base.select("site_id", "feature", "pos", "value", "y").withColumn("round", F.lit(0))]
    for r in range(1, max_features + 1):
        att = published(spark, round_marker(state_dir, r))
        if att is not None:
            won = spark.read.parquet(f"{att}/rows").select("site_id", "pos", "y", F.inline("frontier"))
            parts.append(won.withColumn("round", F.lit(r)))
    rows = parts[0]
    for extra in parts[1:]:
        rows = rows.unionByName(extra)
    return rows.select(
        "site_id", "feature", F.col("round").cast("int").alias("round"), "pos", "value", F.col("y").alias("label")
    )
