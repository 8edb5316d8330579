"""Best-fit decreasing packing of documents into fixed-length token sequences.

Documents are tokenized once; their pieces are placed longest first, each in
the open sequence with the least room that still holds it.  A segment tree
over remaining capacities finds that sequence in logarithmic time.  Pieces of
one length and sequences with equal room are interchangeable, so the tree
places runs of them at once from the histogram of lengths, and the result is
that of best-fit decreasing over all documents.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from seriesforge.llm.numbering import numbered
from seriesforge.llm.vocabulary import END_OF_TEXT, encoding
from seriesforge.sources.storage import run_dir

CAPACITY = 1024
PIECES = "doc_id {}, piece int, start long, length long, ids_crc32 long"


class RoomTree:
    """Segment tree over remaining capacities; a leaf counts the open sequences with that much room."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)

    def add(self, room: int, count: int) -> None:
        node = room + self.leaves
        while node:
            self.counts[node] += count
            node //= 2

    def tightest(self, least: int) -> int | None:
        """The smallest room of at least ``least`` that an open sequence has."""
        node = least + self.leaves
        if self.counts[node]:
            return least
        while node > 1 and (node % 2 or not self.counts[node + 1]):
            node //= 2
        if node <= 1:
            return None
        node += 1
        while node < self.leaves:
            node = 2 * node if self.counts[2 * node] else 2 * node + 1
        return node - self.leaves


class Run(NamedTuple):
    """Pieces of one length with consecutive ranks, placed in consecutive sequences at one offset."""

    length: int
    first_rank: int
    first_sequence: int
    offset: int


def best_fit_runs(histogram: dict[int, int], capacity: int = CAPACITY) -> list[Run]:
    """Best-fit decreasing placement of ``histogram[length]`` pieces of every length."""
    tree, opened, runs = RoomTree(capacity), 0, []
    open_by_room: dict[int, list[tuple[int, int]]] = {}  # room: (first sequence, how many)

    def put(first: int, count: int, room: int) -> None:
        if count and room:
            open_by_room.setdefault(room, []).append((first, count))
            tree.add(room, count)

    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                room, first, count = capacity, opened, -(-left // (capacity // length))
                opened += count
            else:
                first, count = open_by_room[room].pop()
                tree.add(room, -count)
            each = room // length
            full = min(count, left // each)
            part = left - full * each if full < count else 0
            for k, number, held in ((first, full, each), (first + full, 1, part)):
                for slot in range(held if number else 0):
                    runs.append(Run(length, rank, k, capacity - room + slot * length))
                    rank, left = rank + number, left - number
            put(first, full, room - each * length)
            put(first + full, int(part > 0), room - part * length)
            put(first + full + int(part > 0), count - full - int(part > 0), room)
    return runs


def pieces_of(text: str | None, capacity: int, tokens) -> Iterator[tuple[int, int, int, int]]:
    """Piece number, start, length and CRC-32 of the ids of every piece of one document.

    Only a document longer than ``capacity`` is cut; its first piece takes the
    remainder, so all later pieces are full.
    """
    ids = np.append(tokens.encode_to_numpy(text or "", allowed_special="all"), END_OF_TEXT).astype("<u4")
    start, end = 0, len(ids) % capacity or min(capacity, len(ids))
    piece = 0
    while start < len(ids):
        yield piece, start, end - start, zlib.crc32(ids[start:end].tobytes())
        piece, start, end = piece + 1, end, end + capacity


def tokenized_pieces(docs: DataFrame, capacity: int, tokenizer_dir: str) -> DataFrame:
    """One row per piece of every document, without the token ids themselves."""
    docs = docs.select("doc_id", "text")
    types = [pa.int32(), pa.int64(), pa.int64(), pa.int64()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoding(tokenizer_dir)
        for batch in batches:
            texts = enumerate(batch["text"])
            rows = [(i, *p) for i, text in texts for p in pieces_of(text.as_py(), capacity, tokens)]
            row, *values = zip(*rows) if rows else [()] * 5
            columns = [batch["doc_id"].take(pa.array(row, pa.int64())), *map(pa.array, values, types)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.mapInArrow(cut, PIECES.format(docs.schema["doc_id"].dataType.simpleString()))


def pack_documents(
    spark: SparkSession, docs: DataFrame, capacity: int = CAPACITY, tokenizer_dir: str | None = None
) -> DataFrame:
    """Place every document's tokens (with an end token) in sequences of at most ``capacity`` tokens.

    Returns one row per piece: its document, number, start in the document,
    length and checksum of ids, and the ``sequence_id`` and ``offset`` where it
    stands.  Offsets of a sequence are gapless from 0.  A null or empty text is
    a document of one end token.  Repeated rows are packed like any others; an
    empty table gives no rows.
    """
    stored = f"{run_dir(spark, 'packing')}/pieces"
    pieces = tokenized_pieces(docs, capacity, tokenizer_dir or os.environ["TOKENIZER_DIR"])
    pieces.withColumn("_spread", F.rand(17)).write.parquet(stored)
    pieces = spark.read.parquet(stored)

    histogram = {int(n): c for n, c in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    runs = best_fit_runs(histogram, capacity)
    before = dict(zip(sorted(histogram), np.cumsum([0, *(histogram[n] for n in sorted(histogram))]).tolist()))
    runs.sort(key=lambda run: (run.length, run.first_rank))
    first = np.array([before[run.length] + run.first_rank for run in runs], dtype=np.int64)
    offsets = np.array([before.get(n, 0) for n in range(capacity + 1)], dtype=np.int64)
    sequence, offset = (np.array([run[k] for run in runs], dtype=np.int64) for k in (2, 3))

    @pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        number = offsets[length.to_numpy()] + rank.to_numpy()
        run = np.searchsorted(first, number, side="right") - 1
        return pd.DataFrame({"sequence_id": sequence[run] + number - first[run], "offset": offset[run]})

    ranked = numbered(pieces, "length", "_spread", ["doc_id", "piece", "ids_crc32"])
    return ranked.withColumn("_place", place("length", "rank")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "_place.sequence_id", "_place.offset"
    )
