"""Near-duplicate documents by Order MinHash.

Every sketch samples the word 5-grams with the smallest hashes and keeps them
in text order.  5-grams are labelled with their occurrence number, so that a
repeated one counts as often as it stands.  Equal sketches point to texts with
a small edit distance; a banded alignment of the words in equal 5-grams then
decides.

Documents that share a sketch are first compared with representatives of the
sketch, which joins most classes with few comparisons.  Where a sketch still
holds several classes, texts that share a rare 5-gram are compared across
classes.  Texts with four fifths of their 5-grams in common always share one of
their rarest fifth, so a passage that many different texts have in common hides
no such pair.  Texts with more changed words are found by their sketches.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from seriesforge.llm.components import connected_components
from seriesforge.llm.text import per_text, plain_words, scattered
from seriesforge.sources.storage import run_dir

NGRAM = 5
MIN_SIMILARITY = 0.8
SKETCHES = 12
#: 5-grams per sketch.
SAMPLED = 2
#: Turns of comparisons with representatives before the remaining classes are compared by rare 5-grams.
TURNS = 2
#: Counters that tell rare 5-grams from common ones; several 5-grams share one.
COUNTERS = 1 << 18
#: Texts, or pairs of texts, that a task holds in Python at once.
TEXTS_AT_ONCE = 500
BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Hash values computed at once for a long text.
HASHES_AT_ONCE = 2_000_000

_ODD = np.uint64(0x9E3779B97F4A7C15)
_SEEDS = np.arange(1, SKETCHES + 1, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)


def labelled_ngrams(text: str) -> np.ndarray:
    """Hashes of the text's word 5-grams with their occurrence numbers, in text order.

    A text of fewer words is one n-gram; a text without words has none.
    """
    words = plain_words(text)
    if not words:
        return np.zeros(0, dtype=np.uint64)
    hashes = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    length = min(NGRAM, len(words))
    n = len(words) - length + 1
    ngrams = np.zeros(n, dtype=np.uint64)
    for k in range(length):
        ngrams = ngrams * _ODD + hashes[k : k + n]
    ngrams = scattered(ngrams)
    order = np.argsort(ngrams, kind="stable")
    again = np.append(False, ngrams[order[1:]] == ngrams[order[:-1]])
    if again.any():
        place = np.arange(n)
        first = np.maximum.accumulate(np.where(again, 0, place))
        ngrams[order] += scattered((place - first).astype(np.uint64) * _ODD)
    return ngrams


def order_sketches(ngrams: np.ndarray) -> np.ndarray:
    """One value per sketch: the sampled n-grams in text order."""
    sketches = []
    for seeds in np.array_split(_SEEDS, min(SKETCHES, 1 + len(ngrams) * SKETCHES // HASHES_AT_ONCE)):
        hashes = scattered(ngrams ^ seeds[:, None])
        if len(ngrams) > SAMPLED:
            picked = np.sort(np.argpartition(hashes, SAMPLED - 1, axis=1)[:, :SAMPLED], axis=1)
        else:
            picked = np.tile(np.arange(len(ngrams)), (len(seeds), 1))
        value = seeds.copy()
        for k in range(picked.shape[1]):
            value = scattered(value * _ODD + ngrams[picked[:, k]])
        sketches.append(value)
    return np.concatenate(sketches)


def bucket_keys(text: str | None) -> tuple[int, list[int]]:
    """Number of 5-grams, and keys of the text's buckets: one per sketch and one per pair of neighbouring sketches."""
    ngrams = labelled_ngrams(text or "")
    if not len(ngrams):
        return 0, []
    single = order_sketches(ngrams)
    return len(ngrams), np.append(single, scattered(single * _ODD + np.roll(single, 1))).view(np.int64).tolist()


def increasing(places: list[int]) -> list[int]:
    """Indices of a longest strictly increasing subsequence."""
    tails: list[int] = []
    ends: list[int] = []
    before = []
    for i, place in enumerate(places):
        k = bisect_left(tails, place)
        tails[k : k + 1] = [place]
        ends[k : k + 1] = [i]
        before.append(ends[k - 1] if k else -1)
    found = []
    at = ends[-1] if ends else -1
    while at >= 0:
        found.append(at)
        at = before[at]
    return found[::-1]


def aligned_words(a: np.ndarray, b: np.ndarray) -> int:
    """Words of both texts that stand in the same order in equal 5-grams, aligned within the similarity band."""
    _, at, to = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    band = (len(a) + len(b) + 2 * (NGRAM - 1)) * (1 - MIN_SIMILARITY) / (1 + MIN_SIMILARITY)
    near = np.abs(at - to) <= band
    at, to = at[near], to[near]
    order = np.argsort(at)
    at, to = at[order], to[order]
    if not (to[1:] > to[:-1]).all():
        kept = increasing(to.tolist())
        at, to = at[kept], to[kept]
    if not len(at):
        return 0
    steps = np.minimum(np.diff(at), np.diff(to))
    return int(np.minimum(steps, NGRAM).sum()) + NGRAM


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether aligned words make up ``MIN_SIMILARITY`` of all words of both texts.

    A replaced word costs one word, though it breaks five 5-grams.  Texts of
    fewer than five words are one n-gram, which must be equal.
    """
    if not len(a) or not len(b):
        return False
    words = len(a) + NGRAM - 1, len(b) + NGRAM - 1
    if min(words) < MIN_SIMILARITY * max(words):
        return False
    common = aligned_words(a, b)
    return common >= MIN_SIMILARITY * (sum(words) - common) - 1e-9


def content_of(text: Column) -> Column:
    """A 16-byte digest that stands for all documents with this text."""
    return F.unhex(F.md5(text))


def shared_buckets(contents: DataFrame) -> DataFrame:
    """``key``, ``content``, ``first_id`` and ``size`` for every bucket that holds more than one content."""
    members = contents.select("content", "first_id", "buckets.size", F.explode("buckets.keys").alias("key"))
    return members.join(members.groupBy("key").count().where("count > 1").select("key"), "key")


def representative_pairs(members: DataFrame, leaders: DataFrame | None, turn: int) -> DataFrame:
    """Pairs of each content with two representatives of each of its buckets.

    The first turn takes the earliest document, from which copies are often
    made, and one chosen by hash; later turns take two others by hash and leave
    out pairs that ``leaders`` already joins.  Texts whose sizes alone rule out
    similarity make no pair.  ``class`` and ``other_class`` are the classes that
    a pair would join.
    """
    text = F.struct("content", "size").alias("text")
    hashed = F.struct(F.xxhash64("content", "key", F.lit(turn)).alias("order"), text)
    second = F.min(F.struct("first_id", text)) if leaders is None else F.max(hashed)
    chosen = members.groupBy("key").agg(F.array(F.min(hashed)["text"], second["text"]).alias("others"))
    pairs = members.join(chosen, "key").select("content", "size", F.explode("others").alias("_other"))
    words, other_words = F.col("size") + NGRAM - 1, F.col("_other.size") + NGRAM - 1
    near = F.least(words, other_words) >= F.lit(MIN_SIMILARITY) * F.greatest(words, other_words)
    pairs = pairs.where(near).select("content", F.col("_other.content").alias("other")).where("content != other")
    pairs = pairs.select(F.greatest("content", "other").alias("content"), F.least("content", "other").alias("other")).distinct()
    if leaders is None:
        return pairs.select("content", "other", F.col("content").alias("class"), F.col("other").alias("other_class"))
    for side, name in (("content", "class"), ("other", "other_class")):
        own = leaders.select(F.col("node").alias(side), F.col("component").alias("_leader"))
        pairs = pairs.join(own, side, "left").withColumn(name, F.coalesce("_leader", side)).drop("_leader")
    return pairs.where("class != other_class")


def ngram_uses(texts: DataFrame) -> np.ndarray:
    """How often 5-grams of each counter occur in the texts."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        uses = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(uses, labelled_ngrams(text) % np.uint64(COUNTERS), 1)
        yield pd.DataFrame({"uses": [uses.tobytes()]})

    parts = texts.select("text").mapInPandas(count, "uses binary").rdd.map(lambda row: np.frombuffer(row.uses, dtype=np.int64))
    return np.zeros(COUNTERS, dtype=np.int64) + parts.treeAggregate(0, np.add, np.add)


def rarest(ngrams: np.ndarray, uses: np.ndarray) -> np.ndarray:
    """The n-grams of which a text with enough equal n-grams must have one, rarest first.

    Such a text has at least ``MIN_SIMILARITY`` of the n-grams, so it cannot
    miss more than the others.  All texts rank n-grams alike.
    """
    order = np.lexsort((ngrams, uses[ngrams % np.uint64(COUNTERS)]))
    return ngrams[order[: len(ngrams) - ceil(MIN_SIMILARITY * len(ngrams) - 1e-9) + 1]]


def unsettled_contents(members: DataFrame, leaders: DataFrame) -> DataFrame:
    """``content``, ``size`` and ``class`` of the texts in buckets that hold several classes."""
    own = leaders.select(F.col("node").alias("content"), "component")
    known = members.join(own, "content", "left").withColumn("class", F.coalesce("component", "content"))
    several = known.groupBy("key").agg(F.min("class").alias("a"), F.max("class").alias("b")).where("a != b").select("key")
    return known.join(several, "key").select("content", "size", "class").distinct()


def shared_rare_ngrams(texts: DataFrame, unsettled: DataFrame) -> DataFrame:
    """``ngram``, its ``place`` and the text for rare n-grams that stand in several classes.

    ``main`` is the class with most of the n-gram's texts.
    """
    uses = ngram_uses(texts)

    @pandas_udf("array<long>")
    def rare(text: pd.Series) -> pd.Series:
        return pd.Series([rarest(labelled_ngrams(t), uses).view(np.int64) for t in text], dtype=object)

    rows = texts.select("content", rare("text").alias("ngrams")).join(unsettled, "content")
    rows = rows.select("content", "size", "class", F.posexplode("ngrams").alias("place", "ngram"))
    same = Window.partitionBy("ngram")
    rows = rows.withColumn("_least", F.min("class").over(same)).withColumn("_most", F.max("class").over(same))
    return rows.where("_least != _most").drop("_least", "_most").withColumn("main", F.mode("class").over(same))


def pairs_across_classes(shared: DataFrame) -> DataFrame:
    """All pairs of texts from different classes that share a rare n-gram and can be similar.

    Of the n-grams two texts share, the first has all others behind it in both,
    which bounds their number.
    """
    one = shared.where("class != main").drop("main")
    two = shared.select("ngram", *(F.col(c).alias(f"other_{c}") for c in ("content", "size", "class", "place")))
    common = F.least(F.col("size") - F.col("place"), F.col("other_size") - F.col("other_place"))
    enough = common * (1 + MIN_SIMILARITY) >= MIN_SIMILARITY * (F.col("size") + F.col("other_size")) - 1e-6
    pairs = one.join(two, (one["ngram"] == two["ngram"]) & (F.col("class") != F.col("other_class")) & enough)
    first = F.col("content") > F.col("other_content")
    here, there = F.struct("content", "class"), F.struct(F.col("other_content").alias("content"), F.col("other_class").alias("class"))
    pairs = pairs.select(F.when(first, here).otherwise(there).alias("a"), F.when(first, there).otherwise(here).alias("b"))
    return pairs.distinct().select(
        "a.content", F.col("b.content").alias("other"), "a.class", F.col("b.class").alias("other_class")
    )


def verified_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose texts are similar."""
    @pandas_udf("boolean")
    def alike(text: pd.Series, other: pd.Series) -> pd.Series:
        ngrams_of = lru_cache(maxsize=4)(labelled_ngrams)  # neighbouring rows often share a representative
        return pd.Series([similar(labelled_ngrams(a), ngrams_of(b)) for a, b in zip(text, other)], dtype=bool)

    others = texts.select(F.col("content").alias("other"), F.col("text").alias("other_text"))
    both = pairs.join(texts, "content").join(others, "other")
    return both.where(alike("text", "other_text")).select(pairs.columns)


def joined_classes(leaders: DataFrame, merged: DataFrame) -> DataFrame:
    """``leaders`` after the classes in ``merged`` (``node``, ``component``) have become one."""
    new = merged.select(F.col("node").alias("component"), F.col("component").alias("_least"))
    moved = leaders.join(new, "component", "left").select("node", F.coalesce("_least", "component").alias("component"))
    return moved.union(merged.join(leaders, "node", "left_anti").select("node", "component"))


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Hand texts to Python ``TEXTS_AT_ONCE`` at a time within this block, to bound a task's memory."""
    before = spark.conf.get(BATCH_CONF)
    spark.conf.set(BATCH_CONF, str(min(int(before), TEXTS_AT_ONCE) if int(before) > 0 else TEXTS_AT_ONCE))
    try:
        yield
    finally:
        spark.conf.set(BATCH_CONF, before)


def similar_contents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``content`` and ``leader`` of every text that is linked to a different text.

    After the turns with representatives, all texts that share a bucket with
    another class are compared across classes wherever they can be similar, so
    a member that resembles another member but no representative is not lost.
    """
    folder = run_dir(spark, "near-duplicates")

    def stored(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    buckets = per_text(F.col("text"), "size long, keys array<long>", bucket_keys)
    texts = docs.where("text is not null").select(content_of(F.col("text")).alias("content"), "doc_id", "text")
    contents = stored("contents", texts.withColumn("buckets", buckets).groupBy("content").agg(
        F.min("doc_id").alias("first_id"), F.first("buckets").alias("buckets")
    ))
    members = stored("members", shared_buckets(contents))
    involved = members.select("content").distinct()
    needed = stored("texts", texts.join(involved, "content", "left_semi").groupBy("content").agg(F.first("text").alias("text")))
    leaders = None
    for turn in range(TURNS + 1):
        if turn < TURNS:
            found = representative_pairs(members, leaders, turn)
        else:
            found = pairs_across_classes(stored("rare", shared_rare_ngrams(needed, unsettled_contents(members, leaders))))
        links = stored(f"links-{turn}", verified_pairs(stored(f"pairs-{turn}", found), needed))
        merged = connected_components(spark, links, "class", "other_class", f"{folder}/components-{turn}")
        leaders = merged if leaders is None else stored(f"leaders-{turn}", joined_classes(leaders, merged))
    return leaders.select(F.col("node").alias("content"), F.col("component").alias("leader"))


def duplicate_classes(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``content`` and the ``leader`` of its class.

    Documents are in one class if their texts are equal or linked by similar
    texts.  Empty texts equal each other; a null text is in no class and has a
    null ``content`` and ``leader``.
    """
    with small_batches(spark):  # all comparisons of texts are written in here
        leaders = similar_contents(spark, docs)
    own = docs.select("doc_id", content_of(F.col("text")).alias("content"))
    return own.join(leaders, "content", "left").select("doc_id", "content", F.coalesce("leader", "content").alias("leader"))


def duplicate_report(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row per document: its ``class_id``, the smallest ``doc_id`` of its class, and the class size."""
    classes = duplicate_classes(spark, docs)
    sizes = classes.where("leader is not null").groupBy("leader").agg(
        F.min("doc_id").alias("class_id"), F.count("*").alias("class_size")
    )
    return classes.join(sizes, "leader", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("class_size", F.lit(1)).alias("class_size")
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with one document per class, the one with the smallest ``doc_id``, and unchanged columns.

    Documents with a null text stay.
    """
    classes = duplicate_classes(spark, docs).where("leader is not null")
    rows = classes.groupBy("leader", "doc_id", "content").count()
    first = rows.groupBy("leader").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "content", "count")).alias("_first"))
    first = first.select(F.struct("_first.doc_id", "_first.content").alias("_key"), F.col("_first.count").alias("_count"))
    packed = docs.select(F.struct("*").alias("_row"), F.struct("doc_id", content_of(F.col("text")).alias("content")).alias("_key"))
    single = packed.join(first.where("_count = 1"), "_key", "left_semi")
    repeated = packed.join(first.where("_count > 1"), "_key", "left_semi").groupBy("_key").agg(F.first("_row").alias("_row"))
    return single.select("_row").union(repeated.select("_row")).select("_row.*").union(docs.where("text is null"))
