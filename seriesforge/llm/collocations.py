"""Collocations: word sequences that stand together more often than their parts would by chance.

Tasks write texts as rows of word numbers and count short word windows in
whole blocks of such rows.  Pairs are counted first: a longer window only
reaches as far as each of its pairs is frequent, since no phrase is more
frequent than a pair in it.  A trie over word numbers, whose leaves are hash
containers, adds up the longer windows of several blocks.  A container that
grows too large bursts into one per next word, and a full trie hands on its
largest subtrees as sorted runs.  Spark deals the runs out by ranges of
windows, so that windows with a common beginning meet in order, and one pass
over them counts every beginning.
"""

from __future__ import annotations

import zlib
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, repeat, zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesforge.sources.storage import run_dir

#: Occurrences from which a phrase counts, and its most words.
LEAST_COUNT = 100
MOST_WORDS = 5
#: A phrase is dropped if a longer one holds at least this many of its occurrences, in percent.
HELD_PERCENT = 100
#: Phrases reported for each language.
TOP = 2000

#: Entries of one hash container, and of all containers and word lists of a task.
CONTAINER_ENTRIES = 20_000
TASK_ENTRIES = 400_000
#: Characters of texts whose windows are counted at once.
BLOCK_CHARS = 1 << 23
#: Bits of the table that tells frequent words or pairs; a rare one on a frequent one's bit costs time, not accuracy.
WORD_BITS = 1 << 26
BYTES_PER_ROW = 4096  # of Spark's bitmap functions
#: Factor between the checksums of two words in the place of their pair.
PAIR_FACTOR = 1_000_003

#: Byte map that lower-cases A-Z and turns the marks that end a piece into line feeds.
_PIECES = bytes(10 if b in b".,;:!?\n\x0b\x0c\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))

WordWindow = tuple[int, ...]


def pieces_of(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(_PIECES).split(b"\n") if text else []


def _strings(values: list[bytes]) -> pa.Array:
    return pa.array(values, pa.binary()).cast(pa.string())


def word_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``phrase`` and ``f`` for every word; a null language is ``und``."""

    def rows(counts: dict[str, Counter]) -> pa.RecordBatch:
        langs = [lang for lang, words in counts.items() for _ in words]
        words, numbers = ([x for words in counts.values() for x in part(words)] for part in (dict.keys, dict.values))
        return pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), _strings(words), pa.array(numbers, pa.int64())], ["lang", "phrase", "f"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                counts[lang].update(b"\n".join(pieces_of(text.as_py())).split())
                if sum(map(len, counts.values())) > TASK_ENTRIES:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    counted = _texts(docs).mapInArrow(count, "lang string, phrase string, f long")
    return counted.groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")


class PhraseTable:
    """A bit for every frequent word or pair of a language, in a table of fixed size."""

    def __init__(self, frequent: DataFrame) -> None:
        codes = F.transform(F.split("phrase", " "), lambda word: F.crc32(F.concat_ws("\n", "lang", word)))
        slot = F.aggregate(codes, F.lit(0).cast("bigint"), lambda slot, code: (slot * PAIR_FACTOR + code) % WORD_BITS) + 1
        rows = frequent.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("row"))
        bits = bytearray(WORD_BITS // 8)
        for row in rows.agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect():  # WORD_BITS in all
            start = (row["row"] - 1) * BYTES_PER_ROW
            bits[start : start + BYTES_PER_ROW] = row["bits"]
        self.bits = bytes(bits)

    def _has(self, slots: np.ndarray) -> np.ndarray:
        return (np.frombuffer(self.bits, np.uint8)[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)

    def has_words(self, codes: np.ndarray) -> np.ndarray:
        return self._has(codes % WORD_BITS)

    def has_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._has((left % WORD_BITS * PAIR_FACTOR + right) % WORD_BITS)


class WordNumbers(dict):
    """Numbers of the frequent words of one language; 0 for all else."""

    def __init__(self, lang: str, frequent: PhraseTable) -> None:
        super().__init__({b"": 0, b".": 0})  # a full stop stands between pieces, and in no word
        self.start, self.frequent = zlib.crc32(lang.encode() + b"\n"), frequent
        self.words, self.codes = [b""], array("q", [0])

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.words)
        self.words.append(word)
        self.codes.append(zlib.crc32(word, self.start))
        return number

    def row(self, texts: list[str | None]) -> np.ndarray:
        """The numbers of all words of the texts, with 0 between pieces."""
        marked = b" . ".join(chain([b""], chain.from_iterable(map(pieces_of, texts)), [b""]))
        words = pc.ascii_split_whitespace(_strings([marked])).flatten().dictionary_encode()
        distinct = words.dictionary.cast(pa.binary()).to_pylist()
        codes = np.fromiter(map(zlib.crc32, distinct, repeat(self.start)), np.int64, len(distinct))
        numbers = np.zeros(len(distinct), np.int32)
        for place in np.flatnonzero(self.frequent.has_words(codes)).tolist():
            numbers[place] = self[distinct[place]]
        return numbers[words.indices.to_numpy()]


class WindowTrie:
    """Counts of word windows, in hash containers below the first word, or the first two once a container burst."""

    def __init__(self) -> None:
        self.containers: dict[int | WordWindow, dict[WordWindow, int]] = defaultdict(dict)
        self.burst: set[int] = set()
        self.entries = 0

    def add(self, windows: Iterable[WordWindow], counts: Iterable[int] = repeat(1)) -> None:
        for window, n in zip(windows, counts):
            head = window[0]
            if head in self.burst:
                head = window[:2]
            container = self.containers[head]
            if window in container:
                container[window] += n
                continue
            container[window] = n
            self.entries += 1
            if len(container) > CONTAINER_ENTRIES and len(window) > 2 and head == window[0]:
                self.burst.add(head)
                for held, count in self.containers.pop(head).items():
                    self.containers[held[:2]][held] = count

    def take_largest(self, entries: int) -> Iterator[dict[WordWindow, int]]:
        """Remove the largest containers until at most ``entries`` windows are left."""
        for head in sorted(self.containers, key=lambda h: len(self.containers[h]), reverse=True):
            if self.entries <= entries:
                break
            container = self.containers.pop(head)
            self.entries -= len(container)
            yield container


def frequent_pairs(row: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """First and second words of all pairs of frequent words that stand next to each other, and their counts."""
    both = (row[:-1] > 0) & (row[1:] > 0)
    pairs, counts = np.unique(row[:-1][both].astype(np.int64) << 32 | row[1:][both], return_counts=True)
    return [pairs >> 32, pairs & 0xFFFFFFFF], counts


def linked_windows(
    row: np.ndarray, codes: np.ndarray, pairs: PhraseTable, most_words: int
) -> Iterator[tuple[Iterable[WordWindow], list[int]]]:
    """For every word, it and the words behind it while each pair is frequent: three to ``most_words``, with counts."""
    words = codes[row]
    linked = (row[:-1] > 0) & (row[1:] > 0) & pairs.has_pairs(words[:-1], words[1:])
    linked = np.append(linked, np.zeros(most_words, bool))
    sizes, going = np.ones(len(row), np.int64), np.ones(len(row), bool)
    for step in range(most_words - 1):
        going &= linked[step : step + len(row)]
        sizes += going
    for size in range(3, most_words + 1):
        starts = np.flatnonzero(sizes == size)
        names = [str(place) for place in range(size)]
        windows = pa.table([row[starts + place] for place in range(size)], names)
        counted = windows.group_by(names, use_threads=False).aggregate([([], "count_all")])
        yield zip(*(counted[name].to_pylist() for name in names)), counted["count_all"].to_pylist()


def _some(subtrees: Iterator[dict[WordWindow, int]], least: int) -> Iterator[tuple[WordWindow, int]]:
    """The windows of the next whole subtrees, until there are at least ``least``."""
    given = 0
    while given < least and (subtree := next(subtrees, None)):
        yield from subtree.items()
        given += len(subtree)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, list[str | None]]]:
    """The texts of some rows at a time, by language."""
    texts: dict[str, list[str | None]] = defaultdict(list)
    size = 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            texts[lang].append(text.as_py())
            size += len(texts[lang][-1] or "")
            if size > BLOCK_CHARS:
                yield texts
                texts.clear()
                size = 0
    yield texts


def _phrase_batch(lang: str, names: pa.Array, places: Iterable[Iterable[int]], counts: Iterable[int], end: bytes) -> pa.RecordBatch:
    """Windows, given by the numbers of their first words, second words and so on, as texts."""
    parts = [names.take(pa.array(numbers, pa.int64())) for numbers in places]
    texts = pc.binary_join_element_wise(*parts, *[pa.scalar(b"", pa.binary())] * bool(end), b" ", null_handling="skip")
    return pa.RecordBatch.from_arrays(
        [pa.repeat(lang, len(texts)), texts.cast(pa.string()), pa.array(counts, pa.int64())], ["lang", "words", "n"]
    )


def pair_counts(docs: DataFrame, frequent: PhraseTable, least: int) -> DataFrame:
    """``lang``, ``phrase`` and ``f`` of all pairs of words with at least ``least`` occurrences."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            for lang, texts in block.items():
                numbers = WordNumbers(lang, frequent)
                places, counts = frequent_pairs(numbers.row(texts))
                names = pa.array(numbers.words, pa.binary())
                for start in range(0, len(counts), CONTAINER_ENTRIES):
                    part = slice(start, start + CONTAINER_ENTRIES)
                    yield _phrase_batch(lang, names, [place[part] for place in places], counts[part], b"")

    pairs = _texts(docs).mapInArrow(count, "lang string, words string, n long")
    return pairs.groupBy("lang", F.col("words").alias("phrase")).agg(F.sum("n").alias("f")).where(F.col("f") >= least)


def window_runs(docs: DataFrame, frequent: PhraseTable, pairs: PhraseTable, most_words: int) -> DataFrame:
    """Sorted runs of windows of frequent pairs with their counts: ``lang``, ``words`` (each with a space behind it) and ``n``."""

    def runs(lang: str, words: list[bytes], subtrees: Iterator[dict[WordWindow, int]]) -> Iterator[pa.RecordBatch]:
        names = pa.array(words, pa.binary())
        while windows := list(_some(subtrees, CONTAINER_ENTRIES)):
            places, counts = zip(*windows)
            run = _phrase_batch(lang, names, zip_longest(*places), counts, b" ")
            yield run.take(pc.sort_indices(run["words"]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, tuple[WordNumbers, WindowTrie]] = {}
        for block in _blocks(batches):
            for lang, texts in block.items():
                if lang not in held:
                    held[lang] = WordNumbers(lang, frequent), WindowTrie()
                numbers, trie = held[lang]
                row = numbers.row(texts)
                for windows, counts in linked_windows(row, np.array(numbers.codes), pairs, most_words):
                    trie.add(windows, counts)
            if sum(trie.entries for _, trie in held.values()) > TASK_ENTRIES:
                for lang, (numbers, trie) in held.items():
                    yield from runs(lang, numbers.words, trie.take_largest(trie.entries // 2))
            if sum(len(numbers) for numbers, _ in held.values()) > TASK_ENTRIES:
                yield from rest(held)
                held.clear()
        yield from rest(held)

    def rest(held: dict[str, tuple[WordNumbers, WindowTrie]]) -> Iterator[pa.RecordBatch]:
        for lang, (numbers, trie) in held.items():
            yield from runs(lang, numbers.words, trie.take_largest(0))

    return _texts(docs).mapInArrow(count, "lang string, words string, n long")


def count_beginnings(
    rows: Iterable[tuple[str, str, int]], least: int, least_words: int = 3
) -> Iterator[tuple[str, str, int]]:
    """Count every beginning of ``least_words`` or more words of sorted windows.

    Beginnings of the first and last window may go on in a neighbouring
    range, so these are given whatever their count; of the others, those with
    at least ``least`` occurrences.
    """
    path: list[str] = []  # the language, then the words of the latest window
    counts: list[int] = []
    first = 0  # entries of the path that the first window shares

    def closed(depth: int, least: int) -> Iterator[tuple[str, str, int]]:
        for end in range(len(path), max(depth, least_words), -1):
            if counts[end - 1] >= least or end <= first:
                yield path[0], " ".join(path[1:end]), counts[end - 1]

    for lang, words, n in rows:
        window = [lang, *words[:-1].split(" ")]
        depth = 0
        for old, new in zip(path, window):
            if old != new:
                break
            depth += 1
        if path:
            yield from closed(depth, least)
            first = min(first, depth)
        else:
            first = len(window)
        path, counts = window, [c + n for c in counts[:depth]] + [n] * (len(window) - depth)
    yield from closed(0, 0)


def phrase_counts(runs: DataFrame, least: int) -> DataFrame:
    """``lang``, ``phrase`` and ``f`` of all phrases of three or more words with at least ``least`` occurrences."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        found = list(count_beginnings(rows, least))  # few: one for ``least`` rows
        columns = zip(*found) if found else ([], [], [])
        types = pa.string(), pa.string(), pa.int64()
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["lang", "phrase", "f"])

    ranges = runs.repartitionByRange("lang", "words").sortWithinPartitions("lang", "words")
    merged = ranges.mapInArrow(merge, "lang string, phrase string, f long")
    return merged.groupBy("lang", "phrase").agg(F.sum("f").alias("f")).where(F.col("f") >= least)


def _joined(words: Column, first: Column | int, count: Column) -> Column:
    return F.array_join(F.slice(words, first, count), " ")


def weakest_cuts(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """Every phrase of two or more words with its lowest-scoring cut: ``l``, ``r``, ``n`` and ``score``.

    Products of counts are decimals of 38 digits, so the whole score is exact.
    """
    words = F.split("phrase", " ")
    cut = F.explode(F.sequence(F.lit(1), F.size(words) - 1))
    parts = phrases.where(F.size(words) > 1).select("lang", "phrase", F.col("f").alias("a"), cut.alias("k"))
    parts = parts.select(
        "*", _joined(words, 1, F.col("k")).alias("left"), _joined(words, F.col("k") + 1, F.size(words) - F.col("k")).alias("right")
    )
    for side, count in (("left", "l"), ("right", "r")):
        parts = parts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("f").alias(count)), ["lang", side])
    a, n, l, r = (f"cast({name} as decimal(19,0))" for name in "anlr")
    scored = parts.join(totals, "lang").withColumn("score", F.expr(f"({a} * {n} * 1000) div ({l} * {r})"))
    weakest = F.min_by(F.struct("l", "r", "n", "score"), F.struct("score", "k"))
    return scored.groupBy("lang", "phrase", "a").agg(weakest.alias("_cut")).select("lang", "phrase", "a", "_cut.*")


def independent(scored: DataFrame, held_percent: int) -> DataFrame:
    """``scored`` without phrases that nearly always stand inside one longer phrase."""
    words = F.split("phrase", " ")
    starts = F.sequence(F.lit(1), F.size(words) - 1)
    parts = F.flatten(F.transform(starts, lambda s: F.transform(
        F.sequence(F.lit(2), F.size(words) - s + 1), lambda n: _joined(words, s, n)
    )))
    inner = scored.select("lang", "a", F.explode(parts).alias("part"), "phrase").where("part != phrase")
    held = inner.groupBy("lang", F.col("part").alias("phrase")).agg(F.max("a").alias("_held"))
    kept = F.col("_held").isNull() | (F.col("_held") * 100 < F.col("a") * held_percent)
    return scored.join(held, ["lang", "phrase"], "left").where(kept).drop("_held")


def best_of_each(scored: DataFrame, top: int) -> DataFrame:
    """The first ``top`` phrases of every language with their ``rank``, chosen in parts of a language first."""
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    first = Window.partitionBy("lang", "_part").orderBy(*order)
    parts = scored.withColumn("_part", part).withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= top)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")
    return parts.withColumn("rank", rank).where(F.col("rank") <= top).drop("_part")


def collocations(
    spark: SparkSession, docs: DataFrame, least: int = LEAST_COUNT, most_words: int = MOST_WORDS,
    held_percent: int = HELD_PERCENT, top: int = TOP,
) -> DataFrame:
    """The ``top`` phrases of every language whose words keep together most.

    Phrases do not reach over punctuation or line ends; A-Z count as a-z.  A
    phrase of two to ``most_words`` words with ``a >= least`` occurrences is
    cut where that gives the lowest score ``1000 * a * n / (l * r)``: ``l``
    and ``r`` count the occurrences of its two parts and ``n`` all words of
    the language.  Null and empty texts have no words, a null language is
    ``und``, repeated rows count each time, and a table without phrases gives
    no rows.
    """
    folder = run_dir(spark, "collocations")
    word_counts(docs).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    frequent = words.where(F.col("f") >= least)
    known = PhraseTable(frequent)
    pair_counts(docs, known, least).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    phrases = frequent.unionByName(pairs)
    if most_words > 2:
        window_runs(docs, known, PhraseTable(pairs), most_words).write.parquet(f"{folder}/runs")
        phrases = phrases.unionByName(phrase_counts(spark.read.parquet(f"{folder}/runs"), least))
    phrases.write.parquet(f"{folder}/phrases")
    weakest_cuts(spark.read.parquet(f"{folder}/phrases"), totals).write.parquet(f"{folder}/scored")
    best = best_of_each(independent(spark.read.parquet(f"{folder}/scored"), held_percent), top)
    return best.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
