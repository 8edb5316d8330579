"""Quality rules by repetition coverage.

A document's n-grams of several lengths are hashed with a rolling hash over
its words; n-grams found twice or more mark the words they span.  The share of
characters inside marked words, and the share inside repeated lines, decide
whether the document is kept.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesforge.llm.text import per_text, scattered

SPACE = " \t\n\r\x0b\f"
WORD = re.compile(r"[^ \t-\r]+")
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

#: Largest share of characters inside repeated n-grams of each length, longest allowance for the shortest n-grams.
MAX_NGRAM_COVERAGE = {5: 0.40, 8: 0.30, 12: 0.25}
#: Largest share of characters inside lines that repeat an earlier line.
MAX_LINE_COVERAGE = 0.30

RESULT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "line_coverage double, ngram_coverage array<double>, base_failed boolean, kept boolean"
)

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def repeated_words(words: list[str], lengths: list[int]) -> dict[int, np.ndarray]:
    """For every n-gram length (ascending), which words lie in an n-gram found twice or more."""
    n = len(words)
    marks = {length: np.zeros(n, dtype=bool) for length in lengths}
    numbers = {w: i for i, w in enumerate(words)}
    if len(numbers) == n:
        return marks
    values = scattered(np.fromiter(map(numbers.__getitem__, words), np.uint64, n) + np.uint64(1))
    rolling = values.copy()
    for length in range(2, min(n, lengths[-1]) + 1):
        rolling = rolling[:-1] * _MULTIPLIER + values[length - 1 :]
        if length not in marks:
            continue
        hashes = scattered(rolling)
        ordered = np.sort(hashes)
        again = ordered[1:][ordered[1:] == ordered[:-1]]
        if not again.size:
            break
        starts = np.flatnonzero(np.isin(hashes, again))
        edges = np.zeros(n + 1, dtype=np.int64)
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + length, -1)
        marks[length] = np.cumsum(edges[:-1]) > 0
    return marks


def measure(text: str | None) -> tuple:
    """The fields of ``RESULT`` for one text."""
    text = text or ""
    words = WORD.findall(text)
    n = len(words)
    word_chars = len(text) - sum(map(text.count, SPACE))
    lines = [line for line in text.split("\n") if line.strip(SPACE)]
    seen: set[str] = set()
    repeated_lines = [line for line in lines if line in seen or seen.add(line)]
    lengths = sorted({REPEAT_WINDOW, *MAX_NGRAM_COVERAGE})
    marks = repeated_words(words, lengths)
    sizes = np.fromiter(map(len, words), np.int64, n)
    coverage = [float(sizes[marks[k]].sum()) / max(word_chars, 1) for k in MAX_NGRAM_COVERAGE]
    line_chars = sum(len(line) - sum(map(line.count, SPACE)) for line in repeated_lines)
    line_coverage = line_chars / max(word_chars, 1)
    n_repeat = int(marks[REPEAT_WINDOW].sum())
    failed = n < MIN_WORDS or 100 * n_repeat > MAX_REPEATED_PERCENT * n
    kept = not failed and line_coverage <= MAX_LINE_COVERAGE and all(
        share <= most for share, most in zip(coverage, MAX_NGRAM_COVERAGE.values())
    )
    symbols = sum(map(text.count, SYMBOLS))
    return n, word_chars, symbols, len(repeated_lines), n_repeat, line_coverage, coverage, failed, kept


def repetition(text: Column) -> Column:
    """Repetition measures and verdict of a text column, as a struct with the fields of ``RESULT``.

    Words are runs of characters other than ASCII white space.  A null or
    empty text has no words and is not kept.  Texts of any length are measured
    whole; every row is judged by itself, so repeated rows get equal results.
    """
    return per_text(text, RESULT, measure)


def keep_varied(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``text`` passes the quality rules, with unchanged columns."""
    return docs.where(repetition(F.col("text"))["kept"])


def repetition_report(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, the repetition measures and the verdict."""
    return docs.select("doc_id", repetition(F.col("text")).alias("m")).select("doc_id", "m.*")
