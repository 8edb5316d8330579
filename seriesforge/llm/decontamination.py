"""Benchmark decontamination with suffix arrays over the training texts.

Tasks build a suffix array over the words of each shard of documents and
binary-search every benchmark suffix in it.  Neighbouring hits join into the
longest verbatim matches, with their places in document and item.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from seriesforge.llm.text import in_blocks, plain_words

#: Shortest match in words; a shorter item must occur whole.
MIN_MATCH = 10
#: Benchmark text that is sent to the tasks at once, in bytes.
BLOCK_BYTES = 4 << 20
#: Words of documents under one suffix array.
SHARD_WORDS = 200_000

MATCH = "struct<item_id:string,item_word:int,word:int,words:int>"


class TestSuffixes:
    """The suffixes of benchmark items, cut to the length that decides a match."""

    def __init__(self, items: Iterable[tuple[str | None, str | None]]) -> None:
        self.numbers: dict[bytes, int] = {}
        self.ids: list[str | None] = []
        suffixes, owners, places, lengths = [], [], [], []
        for item_id, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in plain_words(text)]
            length = min(len(words), MIN_MATCH)
            for start in range(len(words) - length + 1 if words else 0):
                suffixes.append(words[start : start + length] + [0] * (MIN_MATCH - length))
                owners.append(len(self.ids))
                places.append(start)
                lengths.append(length)
            self.ids.append(item_id)
        self.suffixes = np.array(suffixes, dtype=np.int64).reshape(-1, MIN_MATCH)
        self.owners, self.places, self.lengths = (np.array(x, dtype=np.int64) for x in (owners, places, lengths))
        self.openings = np.unique(self._opening(self.suffixes[:, 0], self.suffixes[:, 1]))
        self.single = np.unique(self.suffixes[self.lengths == 1, 0])

    def _opening(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return first * (len(self.numbers) + 1) + second

    def candidates(self, words: np.ndarray) -> np.ndarray:
        """Places of a shard whose first two words open some benchmark suffix."""
        at = np.flatnonzero(words[:-1])
        known = np.isin(self._opening(words[at], words[at + 1]), self.openings)
        if self.single.size:
            known |= np.isin(words[at], self.single)
        return at[known]

    def search(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All (suffix number, place) pairs where a suffix stands in the shard."""
        padded = np.append(words, np.zeros(MIN_MATCH, dtype=np.int64))
        at = self.candidates(padded[: len(words) + 1])
        suffix_array = _sortable(padded[at[:, None] + np.arange(MIN_MATCH)])
        order = np.argsort(suffix_array)
        suffix_array, at = suffix_array[order], at[order]
        beyond = np.where(np.arange(MIN_MATCH) < self.lengths[:, None], self.suffixes, 0xFFFFFFFF)
        low = np.searchsorted(suffix_array, _sortable(self.suffixes), side="left")
        high = np.searchsorted(suffix_array, _sortable(beyond), side="right")
        found = np.maximum(high - low, 0)
        suffix = np.repeat(np.arange(len(found)), found)
        step = np.arange(len(suffix)) - np.repeat(np.cumsum(found) - found, found)
        return suffix, at[np.repeat(low, found) + step]


def _sortable(rows: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings with the same order."""
    return np.ascontiguousarray(rows.astype(">u4")).view(f"S{4 * MIN_MATCH}").ravel()


def longest_matches(tests: TestSuffixes, texts: list[list[int]]) -> list[list[tuple]]:
    """For every document of a shard, its longest verbatim matches as fields of ``MATCH``."""
    matches: list[list[tuple]] = [[] for _ in texts]
    starts = np.cumsum([0, *(len(t) + 1 for t in texts)])  # a word number 0 ends every document
    words = np.zeros(starts[-1], dtype=np.int64)
    for start, text in zip(starts, texts):
        words[start : start + len(text)] = text
    if not len(tests.suffixes) or not words.any():
        return matches
    suffix, at = tests.search(words)
    owner, place = tests.owners[suffix], tests.places[suffix]
    order = np.lexsort((at, at - place, owner))
    suffix, at, owner, place = suffix[order], at[order], owner[order], place[order]
    joined = (np.diff(at) == 1) & (np.diff(place) == 1) & (np.diff(owner) == 0)
    first = np.flatnonzero(np.append(True, ~joined)[: len(at)])
    last = np.append(first[1:], len(at)) - 1
    length = at[last] - at[first] + tests.lengths[suffix[last]] if len(at) else first
    document = np.searchsorted(starts, at[first], side="right") - 1
    for d, o, p, a, n in zip(*(x.tolist() for x in (document, owner[first], place[first], at[first], length))):
        matches[d].append((tests.ids[o], p, a - int(starts[d]), n))
    return matches


def shards(tests: TestSuffixes, texts: Iterable[str | None]) -> Iterator[list[list[int]]]:
    """The texts' word numbers, in groups of about ``SHARD_WORDS`` words."""
    shard, held = [], 0
    for text in texts:
        shard.append([tests.numbers.get(word, 0) for word in plain_words(text)])
        held += len(shard[-1])
        if held >= SHARD_WORDS:
            yield shard
            shard, held = [], 0
    yield shard


def _match_column(items: list[tuple[str | None, str | None]], text: Column) -> Column:
    @pandas_udf(f"n_words long, matches array<{MATCH}>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tests = TestSuffixes(items)
        for texts in batches:
            found: list[tuple[int, list[tuple]]] = []
            for shard in shards(tests, texts):
                found += zip(map(len, shard), longest_matches(tests, shard))
            yield pd.DataFrame(found, columns=["n_words", "matches"])

    return find(text)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with ``n_words`` and ``matches``, the longest verbatim matches with benchmark items.

    A match has at least ``MIN_MATCH`` words, or is a whole shorter item.  Case
    and punctuation do not count.  Null and empty texts have no words and match
    nothing; so do items without words.  A benchmark larger than
    ``BLOCK_BYTES`` is searched in several blocks.
    """
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    found = docs.withColumn("matches", F.array().cast(f"array<{MATCH}>"))
    for block in in_blocks(items, F.octet_length("text"), BLOCK_BYTES):
        found = (
            found.withColumn("_found", _match_column([tuple(item) for item in block], F.col("text")))
            .withColumn("n_words", F.col("_found.n_words"))
            .withColumn("matches", F.concat("matches", "_found.matches"))
            .drop("_found")
        )
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` without any benchmark match, with unchanged columns."""
    found = benchmark_matches(docs.select(F.struct("*").alias("_row"), "text"), benchmark)
    return found.where(F.size("matches") == 0).select("_row.*")


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: words, words inside matches, matched items with their digest, and the verdict."""
    inside = F.transform("matches", lambda m: F.sequence(m["word"], m["word"] + m["words"] - 1))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: F.coalesce(m["item_id"], F.lit("")))))
    return benchmark_matches(docs.select("doc_id", "text"), benchmark).select(
        "doc_id", "n_words",
        F.size(F.array_distinct(F.flatten(inside))).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size("matches") > 0).alias("contaminated"),
    )
