"""Site training matrices, candidate features and the feature search, per site.

The panel of a site is its series restricted to the timestamps of its
training matrix (every series has a reading and the target's label is known),
re-indexed ``0..m-1`` in time order.  Search jobs materialize the panel once
in their run folder and reuse it every round.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesforge.functions.ridge import fit_groups
from seriesforge.operators import panel as P
from seriesforge.operators import search as G
from seriesforge.operators.layout import KEY
from seriesforge.plans.tables import LONG_SERIES_SQL, catalog, sensors, site_series, trimmed
from seriesforge.sources.storage import build_once, fingerprint, published, run_dir, shared_dir

SITE_BUCKETS = 64


def _site_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    rows = site_series(spark, tables_dir)
    return rows, P.site_targets(rows)


def training_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows, targets = _site_inputs(spark, tables_dir)
    return P.training_matrix(rows, targets)


def site_training_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One training matrix per site, written clustered by site; returned as written."""
    out = run_dir(spark, "site_training_matrix")
    matrix = training_matrix(spark, tables_dir).drop("_cells")
    bucket = F.pmod(F.xxhash64("site_id"), F.lit(SITE_BUCKETS)).cast("int")
    (
        matrix.withColumn("bucket", bucket)
        .repartition("bucket", "site_id")
        .sortWithinPartitions("site_id", "pos")
        .write.partitionBy("bucket")
        .parquet(f"{out}/matrix")
    )
    return spark.read.parquet(f"{out}/matrix").select("site_id", "pos", "ts", "features", "label", "names")


def feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows by position, up to each site's shortest series."""
    rows, targets = _site_inputs(spark, tables_dir)
    return P.position_matrix(rows, targets)


def site_panel_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensors, series, target, shared timestamps and matrix rows of every site."""
    sensor_rows = sensors(spark, tables_dir)
    per_site = sensor_rows.groupBy("site_id").agg(F.count(F.lit(1)).alias("sensors"))
    rows, targets = _site_inputs(spark, tables_dir)
    shared = P.shared_rows(rows.select("site_id", KEY, "role", "ts", "value", "label"), targets, "ts")
    counts = shared.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("shared_ts"), F.count_if(F.col("label").isNotNull()).alias("matrix_rows")
    )
    return (
        per_site.join(targets, "site_id", "left")
        .join(counts, "site_id", "left")
        .select(
            "site_id",
            "sensors",
            F.coalesce(F.col("width"), F.lit(0)).cast("bigint").alias("series"),
            "target",
            F.coalesce(F.col("shared_ts"), F.lit(0)).cast("bigint").alias("shared_ts"),
            F.coalesce(F.col("matrix_rows"), F.lit(0)).cast("bigint").alias("matrix_rows"),
        )
    )


def panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel series of every site: ``site_id, feature, pos, n, ts, value, label, y``."""
    return P.panel_series(training_matrix(spark, tables_dir)).withColumnRenamed(KEY, "feature")


def stored_panel(spark: SparkSession, tables_dir: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Write the panel under ``out`` once; return it and its ``(site_id, pos, y)`` rows."""
    path = build_once(spark, f"{out}/panel", lambda folder: panel(spark, tables_dir).write.parquet(folder))
    stored = spark.read.parquet(path)
    targets = stored.groupBy("site_id", "pos").agg(F.max("y").alias("y"))
    return stored, targets


def expand_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every panel series of every site expanded by the ten registered operators."""
    base, _ = stored_panel(spark, tables_dir, run_dir(spark, "expand_candidates"))  # read several times
    return G.expand(base).select("site_id", "feature", "parent", "op", "pos", "value", "label")


def score_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-round candidates and base series scored by one joint ridge fit per site."""
    out = run_dir(spark, "score_features")
    base, targets = stored_panel(spark, tables_dir, out)
    names = G.base_names(base)
    scores = G.round_scores(G.fit_round(G.panel_rows(base, targets), names, None), names)
    return scores.select("site_id", "feature", "is_candidate", "score", "scaled_score")


def top_k_features(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The best three first-round candidates of every site."""
    return G.rank_candidates(score_features(spark, tables_dir), k).select("site_id", "rank", "feature", "score")


def search_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greedy chain search on every site's panel: three rounds, one winner each."""
    out = run_dir(spark, "search_features")
    base, targets = stored_panel(spark, tables_dir, out)
    return G.search_rounds(spark, base, targets, f"{out}/rounds", max_features=3, k=1)


def fit_site_ridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed ridge coefficients and intercept per site over its training matrix."""
    return site_models(training_matrix(spark, tables_dir))


def site_models(matrix: DataFrame) -> DataFrame:
    """One row per site and column of its training matrix; sites with fewer than two rows have no model."""
    rows = matrix.select(
        F.col("site_id").cast("string").alias("grp"), "pos", "features", "names", F.col("label").alias("y")
    )
    fitted = fit_groups(rows).where(F.col("rows") >= 2)
    return fitted.select(
        F.col("grp").cast("bigint").alias("site_id"), "feature", "coefficient", "intercept"
    )


def search_state(spark: SparkSession, tables_dir: str) -> str:
    """Stable state folder of the site search over these exact input tables."""
    return f"{shared_dir(spark)}/site_feature_search-{fingerprint(spark, tables_dir, ['readings', 'sensors'])}"


def site_feature_search(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The site search as a resumable job.

    State lives in ``state_dir`` (by default a folder named after the input
    tables): the panel, each finished round, and the results and selected
    series tables.  Starting again after a stop resumes at the first
    unfinished round; a finished search is read back, not repeated.
    """
    state = state_dir or search_state(spark, tables_dir)
    base, targets = stored_panel(spark, tables_dir, state)
    results = G.search_rounds(spark, base, targets, f"{state}/rounds", max_features=3, k=1)

    def write_tables(folder: str) -> None:
        results.write.parquet(f"{folder}/results")
        G.selected_values(spark, base, targets, f"{state}/rounds").write.parquet(f"{folder}/selected")

    return spark.read.parquet(f"{build_once(spark, f'{state}/tables', write_tables)}/results")


def selected_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base series and each round's winner of every site, at the panel positions."""
    state = search_state(spark, tables_dir)
    site_feature_search(spark, tables_dir, state)
    return spark.read.parquet(f"{published(spark, f'{state}/tables')}/selected")


def register_selected_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the searched features into a catalogue table, each new name once.

    The catalogue is copied into this run's folder and the merge is applied
    to the copy; the returned table describes the merge (``is_new`` for names
    not yet registered).  Applying it again to the same copy adds nothing.
    """
    state = search_state(spark, tables_dir)
    found = site_feature_search(spark, tables_dir, state).select("feature")
    book = f"{run_dir(spark, 'register_selected_features')}/catalog"
    catalog(spark, tables_dir).write.parquet(book)
    return merge_names(spark, book, found)


def merge_names(spark: SparkSession, book: str, new: DataFrame) -> DataFrame:
    """Append names of ``new`` missing from the catalogue at ``book``; describe the merge.

    Names compare after trimming white space.  Returns one row per distinct
    name of either side: ``feature``, its smallest registered ``feature_id``
    (null for a name not yet registered) and ``is_new``.
    """
    registered = spark.read.parquet(book)
    known = registered.where(F.col("feature").isNotNull()).groupBy(trimmed(F.col("feature")).alias("feature")).agg(
        F.min("feature_id").alias("feature_id")
    )
    names = new.where(F.col("feature").isNotNull()).select("feature").distinct()
    merged = known.join(names, "feature", "full_outer").select(
        "feature", "feature_id", F.col("feature_id").isNull().alias("is_new")
    )
    described = f"{book}-merge-{uuid.uuid4().hex[:8]}"
    merged.write.parquet(described)
    merged = spark.read.parquet(described)
    top = registered.agg(F.max("feature_id")).first()[0] or 0
    additions = merged.where(F.col("is_new")).select(
        (F.lit(top + 1) + F.monotonically_increasing_id()).alias("feature_id"),
        "feature",
        F.current_timestamp().alias("registered_at"),
        F.lit("feature_search").alias("registered_by"),
    )
    additions.select(*registered.columns).write.mode("append").parquet(book)
    return merged


# Reference SQL (DuckDB) for the matrices and coverage above.

_SITE_SERIES_SQL = LONG_SERIES_SQL + """
, s AS (SELECT series.*, site_id, role FROM series JOIN sensors USING (series_key))
, t AS (SELECT site_id, coalesce(max(series_key) FILTER (WHERE role = 'target'), max(series_key)) AS target,
               count(DISTINCT series_key) AS width FROM s GROUP BY site_id)"""

SITE_TRAINING_MATRIX_SQL = _SITE_SERIES_SQL + """
, g AS (SELECT s.site_id, s.ts, list(s.value ORDER BY s.series_key) AS features,
               list(s.series_key ORDER BY s.series_key) AS names, count(*) AS have, max(t.width) AS width,
               max(s.label) FILTER (WHERE s.series_key = t.target) AS label
        FROM s JOIN t USING (site_id) GROUP BY s.site_id, s.ts)
SELECT site_id, (row_number() OVER (PARTITION BY site_id ORDER BY ts) - 1)::BIGINT AS pos, ts, features, label, names
FROM g WHERE have = width AND label IS NOT NULL"""

FEATURE_MATRIX_SQL = _SITE_SERIES_SQL + """
, g AS (SELECT s.site_id, s.pos, list(s.value ORDER BY s.series_key) AS features,
               list(s.series_key ORDER BY s.series_key) AS names, count(*) AS have, max(t.width) AS width,
               max(s.label) FILTER (WHERE s.series_key = t.target) AS label
        FROM s JOIN t USING (site_id) GROUP BY s.site_id, s.pos)
SELECT site_id, pos, features, label, names FROM g WHERE have = width AND label IS NOT NULL"""

SITE_PANEL_COVERAGE_SQL = _SITE_SERIES_SQL + """
, g AS (SELECT s.site_id, s.ts, count(*) AS have, max(t.width) AS width,
               max(s.label) FILTER (WHERE s.series_key = t.target) AS label
        FROM s JOIN t USING (site_id) GROUP BY s.site_id, s.ts)
, c AS (SELECT site_id, count(*) FILTER (WHERE have = width) AS shared_ts,
               count(*) FILTER (WHERE have = width AND label IS NOT NULL) AS matrix_rows FROM g GROUP BY site_id)
SELECT site_id, count(*)::BIGINT AS sensors, coalesce(max(t.width), 0)::BIGINT AS series, max(t.target) AS target,
       coalesce(max(c.shared_ts), 0)::BIGINT AS shared_ts, coalesce(max(c.matrix_rows), 0)::BIGINT AS matrix_rows
FROM sensors LEFT JOIN t USING (site_id) LEFT JOIN c USING (site_id) GROUP BY site_id"""
