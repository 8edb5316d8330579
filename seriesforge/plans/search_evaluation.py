"""Does the feature search help?  Its winners on held-out rows of every site, and one search over all series."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesforge.functions.naming import REGISTERED_OPERATORS, extend_name
from seriesforge.functions.ridge import REG_PARAM, fit_groups
from seriesforge.operators import search as G
from seriesforge.operators.layout import KEY, with_neighbors
from seriesforge.plans.site_panels import stored_panel
from seriesforge.plans.tables import long_series, sensors
from seriesforge.sources.storage import published, run_dir

#: One of so many rows, the latest ones, is held out.
TEST_SHARE = 5
#: Spread below which a column of the whole pool counts as constant, relative to its largest magnitude.
LEAST_SPREAD = 1e-9
#: Rows of the kernel that are added up together.
KERNEL_ROWS = 256


def finite(value: str) -> Column:
    return F.when(F.abs(value) < float("inf"), F.col(value))


def held_out_errors(train: DataFrame, test: DataFrame, name: str) -> DataFrame:
    """``site_id`` and the root mean squared error on ``test`` of the ridge model fitted on ``train``."""
    places = F.transform("x", lambda _, at: at.cast("string")).alias("names")
    rows = train.select(F.col("site_id").cast("string").alias("grp"), "pos", F.col("x").alias("features"), places, "y")
    weights = fit_groups(rows).groupBy("grp").agg(
        F.sort_array(F.collect_list(F.struct("slot", "coefficient")))["coefficient"].alias("_weights"),
        F.first("intercept").alias("_intercept"),
    )
    terms = F.zip_with("x", "_weights", lambda x, weight: x * weight)
    predicted = F.aggregate(terms, F.col("_intercept"), lambda total, term: total + term)
    squares = test.withColumn("grp", F.col("site_id").cast("string")).join(weights, "grp").select(
        "site_id", F.pow(predicted - F.col("y"), 2).alias("_square")
    )
    return squares.groupBy("site_id").agg(F.sqrt(F.avg("_square")).alias(name)).select("site_id", finite(name).alias(name))


def evaluate_search_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors on each site's latest fifth of rows, with its base series alone and with the search's winners.

    Search and models see the earlier rows only, and every winner's operators
    run on the earlier and the later rows apart, so no value crosses the
    split.  Sites with fewer than five rows are left out.
    """
    out = run_dir(spark, "evaluate_search_holdout")
    base, _ = stored_panel(spark, tables_dir, out)
    later = F.floor(F.col("n") / TEST_SHARE)
    base = base.where(F.col("n") >= TEST_SHARE).withColumn("_later", later).withColumn("_first", F.col("n") - later)
    train = base.where("pos < _first").withColumn("n", F.col("_first"))
    test = base.where("pos >= _first").withColumn("n", F.col("_later")).withColumn("pos", F.col("pos") - F.col("_first"))
    labels = [panel.groupBy("site_id", "pos").agg(F.max("y").alias("y")) for panel in (train, test)]
    G.search_rounds(spark, train, labels[0], f"{out}/rounds")
    G.panel_rows(test, labels[1]).write.parquet(f"{out}/test/0")

    rounds = [published(spark, G.round_marker(f"{out}/rounds", 0))]
    while folder := published(spark, G.round_marker(f"{out}/rounds", len(rounds))):
        names, winners = spark.read.parquet(f"{rounds[-1]}/names"), spark.read.parquet(f"{folder}/winners")
        rows = spark.read.parquet(f"{out}/test/{len(rounds) - 1}")
        G.next_rows(rows, names, winners).write.parquet(f"{out}/test/{len(rounds)}")
        rounds.append(folder)

    def last_rows(tables: list[str]) -> DataFrame:
        """Every site's rows from its last round."""
        last = spark.read.parquet(tables[-1])
        for table, after in zip(tables, rounds[1:]):
            ended = spark.read.parquet(f"{after}/winners").select("site_id")
            last = last.unionByName(spark.read.parquet(table).join(ended, "site_id", "left_anti"))
        return last.select("site_id", "pos", "y", "x")

    tables = [f"{folder}/rows" for folder in rounds], [f"{out}/test/{r}" for r in range(len(rounds))]
    before = held_out_errors(spark.read.parquet(tables[0][0]), spark.read.parquet(tables[1][0]), "rmse_base")
    after = held_out_errors(*map(last_rows, tables), "rmse_selected")
    winners = spark.read.parquet(*[f"{folder}/winners" for folder in rounds[1:]])
    sites = base.groupBy("site_id").agg(F.max("_first").alias("train_rows"), F.max("_later").alias("test_rows"))
    counts = winners.groupBy("site_id").agg(F.count("*").cast("int").alias("winners"))
    return sites.join(counts, "site_id", "left").join(before, "site_id", "left").join(after, "site_id", "left").select(
        "site_id", "train_rows", "test_rows", F.coalesce("winners", F.lit(0)).alias("winners"), "rmse_base", "rmse_selected"
    )


def pool_columns(values: DataFrame, fit_rows: DataFrame, rows: int) -> DataFrame:
    """Standardized columns over the fit rows: ``feature, is_candidate, z, deviation``; constant columns are left out.

    Positions behind the end of a series take its mean, which is 0 here.
    """

    def standardized(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for column in batch.itertuples(index=False):
                x = np.asarray(column.values_, dtype=float)
                if not np.isfinite(x).all() or x.max() - x.min() <= LEAST_SPREAD * np.abs(x).max():
                    continue
                z = np.zeros(rows)
                z[np.asarray(column.places)] = x - x.mean()
                deviation = z.std()
                found.append((column.feature, column.is_candidate, z / deviation, deviation))
            yield pd.DataFrame(found, columns=["feature", "is_candidate", "z", "deviation"])

    placed = values.join(fit_rows.select("pos", "place"), "pos")
    cells = placed.groupBy("feature", "is_candidate").agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("_c"))
    columns = cells.select("feature", "is_candidate", F.col("_c.place").alias("places"), F.col("_c.value").alias("values_"))
    return columns.mapInPandas(standardized, "feature string, is_candidate boolean, z array<double>, deviation double")


def kernels(columns: DataFrame, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """The sum of ``z z'`` over the base series and over the candidates, added up by ranges of rows."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {False: np.zeros((rows, rows)), True: np.zeros((rows, rows))}
        for batch in batches:
            for kind, part in batch.groupby("is_candidate"):
                z = np.vstack(part["z"].to_numpy())
                sums[kind] += z.T @ z
        for kind, total in sums.items():
            for start in range(0, rows, KERNEL_ROWS):
                yield pd.DataFrame([(kind, start, total[start : start + KERNEL_ROWS].tobytes())], columns=["kind", "start", "part"])

    def added(parts: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(part) for part in sorted(parts["part"]))
        return pd.DataFrame([(parts["kind"].iloc[0], parts["start"].iloc[0], total.tobytes())], columns=["kind", "start", "part"])

    schema = "kind boolean, start int, part binary"
    parts = columns.select("is_candidate", "z").mapInPandas(partial, schema).groupBy("kind", "start").applyInPandas(added, schema)
    result = np.zeros((2, rows, rows))
    for part in parts.collect():
        block = np.frombuffer(part["part"]).reshape(-1, rows)
        result[int(part["kind"]), part["start"] : part["start"] + len(block)] = block
    return result[0], result[1]


def dual_weights(kernel: np.ndarray, y: np.ndarray) -> np.ndarray:
    """One weight per row: a column's ridge coefficient is ``z`` times the weights, over its deviation.

    The ridge system has a row per column; this one, with the same solution,
    has a row per fit row, however many columns there are.
    """
    rows, centred = len(y), y - y.mean()
    if not centred.std() > 0:
        return np.zeros(rows)
    return np.linalg.solve(kernel / rows + REG_PARAM / centred.std() * np.eye(rows), centred / rows)


def pool_feature_search(spark: SparkSession, tables_dir: str, max_features: int = 3) -> DataFrame:
    """The greedy search with all series as one panel, aligned by position: one row per round.

    The target is the greatest series key with role ``target``, else the
    greatest key, and rows are its positions with a finite label.  The kernel
    over these rows is solved on the driver: 24 bytes for every pair of rows.
    Its size does not depend on the number or length of other series.
    """
    out = run_dir(spark, "pool_feature_search")
    series = long_series(spark, tables_dir).select(F.lit(0).alias("site_id"), F.col(KEY).alias("feature"), "pos", "n", "value", "label")
    roles = sensors(spark, tables_dir).where("role = 'target'").select(F.col(KEY).alias("feature"), F.lit(True).alias("_target"))
    keys = series.select("feature").distinct().join(roles, "feature", "left")
    target = keys.agg(F.coalesce(F.max(F.when(F.col("_target"), F.col("feature"))), F.max("feature"))).first()[0]
    labels = series.where((F.col("feature") == target) & (F.abs("label") < float("inf"))).select("pos", "label").toPandas().sort_values("pos")
    schema = "round int, target string, feature string, score double"
    if labels.empty:
        return spark.createDataFrame([], schema)
    y, rows = labels["label"].to_numpy(), len(labels)
    fit_rows = spark.createDataFrame(pd.DataFrame({"pos": labels["pos"].to_numpy(), "place": np.arange(rows)}))

    near = with_neighbors(series.withColumnRenamed("feature", KEY), [G.ROLL_SHIFT, -1, 1], keep=[])
    operators = [F.struct(F.lit(op).alias("op"), G.operator_value(op).alias("value")) for op in G.VARYING_OPERATORS]
    base = F.struct(F.lit(None).cast("string").alias("op"), F.col("value"))
    cells = near.join(F.broadcast(fit_rows.select("pos")), "pos", "left_semi").select(KEY, "pos", F.inline(F.array(base, *operators)))
    names = F.when(F.col("op").isNull(), F.col(KEY)).otherwise(extend_name(F.col(KEY), F.col("op")))
    cells = cells.select(names.alias("feature"), F.col("op").isNotNull().alias("is_candidate"), "pos", "value")
    pool_columns(cells, fit_rows, rows).write.parquet(f"{out}/columns")
    columns = spark.read.parquet(f"{out}/columns")
    selected, candidates = kernels(columns, rows)
    weights = dual_weights(selected + candidates, y)

    def scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            score = [abs(float(z @ weights)) / deviation for z, deviation in zip(batch["z"], batch["deviation"])]
            yield pd.DataFrame({"feature": batch["feature"], "score": np.array(score, dtype=float)})

    varying = columns.where("is_candidate").select("feature", "z", "deviation").mapInPandas(scores, "feature string, score double")
    statistics = F.explode(G.expansions(F.array("feature"), REGISTERED_OPERATORS)).alias("feature")
    scored = series.select("feature").distinct().select(statistics).join(varying, "feature", "left").fillna(0.0, ["score"])
    best = scored.orderBy(F.desc(F.round("score", 9)), "feature").first() if not columns.where("is_candidate").isEmpty() else None

    found = []
    frontier = series
    while best:
        found.append((len(found) + 1, target, best["feature"], best["score"]))
        if len(found) == max_features:
            break
        parent = best["feature"].rpartition("#" if "#" in best["feature"] else "$")[0]
        G.expand(frontier.where(F.col("feature") == parent)).where(F.col("feature") == best["feature"]).select(*G.SERIES).write.parquet(f"{out}/{len(found)}")
        frontier = spark.read.parquet(f"{out}/{len(found)}")
        fresh = G.expand(frontier).select("feature", F.lit(True).alias("is_candidate"), "pos", "value")
        both = frontier.select("feature", F.lit(False).alias("is_candidate"), "pos", "value").unionByName(fresh)
        new = pool_columns(both, fit_rows, rows).toPandas()  # the winner and its ten candidates
        z = np.vstack([np.zeros((0, rows)), *new["z"]])
        kept = ~new["is_candidate"].to_numpy(dtype=bool)
        weights = dual_weights(selected + z.T @ z, y)
        selected = selected + z[kept].T @ z[kept]
        if kept.all():
            break
        names = [f"{best['feature']}#{op}" for op in REGISTERED_OPERATORS]
        score = dict.fromkeys(names, 0.0) | dict(zip(new["feature"][~kept], np.abs(z[~kept] @ weights) / new["deviation"][~kept]))
        name = min(names, key=lambda name: (-round(score[name], 9), name))
        best = {"feature": name, "score": float(score[name])}
    return spark.createDataFrame(found, schema)
