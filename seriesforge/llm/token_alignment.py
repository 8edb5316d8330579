"""Alignment of two tokenizers over the same texts.

Every text is encoded by a byte-level vocabulary (A) and by a piece vocabulary
(B).  Tables from byte offset to token replace dictionaries.  Byte offsets at which tokens of both end cut the two id lists into
groups, and within a group every A token is linked to the B tokens it
overlaps.  Counting in how many documents two ids are linked shows which B ids
stand for an A id, as needed to carry embeddings or scores from one
vocabulary to the other.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesforge.llm.vocabulary import encoding
from seriesforge.sources.storage import run_dir

PIECES_FILE = "piece_bpe_32k.model"
SPACE = "▁"
#: Most id pairs that are sent to every task; the counts of all others are joined.
SENT_PAIRS = 1 << 20
#: Documents that a task aligns at once.
BATCH_DOCS = 200

LINKS = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("times", pa.int32())]))
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


class Aligned(NamedTuple):
    """Groups and links of a batch of texts whose tokens stand one after another."""

    a_group: np.ndarray  # group number of every A token
    b_group: np.ndarray
    a_linked: np.ndarray  # places of the two tokens of every link
    b_linked: np.ndarray


def align_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> Aligned:
    """Groups and links of two token lists over the same bytes, from the offsets where their tokens end.

    Two tables lead from an end to the token that ends there.  Ends in both
    tables cut the lists into groups.  Tokens overlap if they meet in a stretch
    without an end inside it, so every end in either table gives one link.
    """
    size = a_ends[-1] + 1 if len(a_ends) else 0
    a_at, b_at = np.zeros(size, dtype=bool), np.zeros(size, dtype=bool)
    a_at[a_ends], b_at[b_ends] = True, True
    common = np.cumsum(a_at & b_at)
    ends = np.flatnonzero(a_at | b_at)
    a_before, b_before = (np.cumsum(at)[ends] - at[ends] for at in (a_at, b_at))
    return Aligned(common[a_ends - 1], common[b_ends - 1], a_before, b_before)


class Tokenizers:
    """Both vocabularies, with the length in bytes of every token, and its number as text before each mark."""

    def __init__(self, tokenizer_dir: str) -> None:
        self.a = encoding(tokenizer_dir)
        self.b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(tokenizer_dir, PIECES_FILE))
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)
        ]
        self.a_length = np.zeros(self.a.n_vocab, dtype=np.int64)
        for token in self.a.token_byte_values():
            self.a_length[self.a.encode_single_token(token)] = len(token)
        self.b_length = np.array([len(b) for b in self.b_bytes], dtype=np.int64)
        ids = range(max(len(self.a_length), len(pieces)))
        self.marked = {mark: np.array([f"{i}{mark}" for i in ids], dtype=object) for mark in ",|;"}

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """A and B ids of a text behind a space; none for a null or empty text or if the tokens' bytes differ."""
        if text:
            b = self.b.encode(text)
            if b"".join([self.b_bytes[i] for i in b]) == f" {text}".encode():
                return self.a.encode_to_numpy(f" {text}", disallowed_special=()), np.array(b)
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)


@functools.cache
def tokenizers(tokenizer_dir: str) -> Tokenizers:
    """The vocabularies in ``tokenizer_dir``, read once per Python process."""
    return Tokenizers(tokenizer_dir)


def _group_texts(marked: dict[str, np.ndarray], a: np.ndarray, b: np.ndarray, found: Aligned) -> np.ndarray:
    """The ids of all groups in order, each with the mark that follows it in ``a1,a2|b1;a3|b2,b3``."""
    parts = np.empty(len(a) + len(b), dtype=object)
    groups = np.arange(found.a_group[-1] + 1 if len(a) else 0)
    b_before, a_before = np.searchsorted(found.b_group, groups), np.searchsorted(found.a_group, groups, side="right")
    for ids, group, before, end in ((a, found.a_group, b_before, "|"), (b, found.b_group, a_before, ";")):
        texts = marked[","][ids]
        last = np.flatnonzero(np.diff(group, append=len(groups)))
        texts[last] = marked[end][ids[last]]
        parts[np.arange(len(ids)) + before[group]] = texts
    return parts


def align_batch(tokens: Tokenizers, texts: Iterable[str | None]) -> list[pa.Array]:
    """Columns ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups`` and ``links`` of the texts."""
    a_ids, b_ids = zip(*(tokens.encode(text) for text in texts))
    a_starts, b_starts = (np.cumsum([0, *map(len, ids)]) for ids in (a_ids, b_ids))
    a, b = np.concatenate(a_ids).astype(np.int64), np.concatenate(b_ids).astype(np.int64)
    found = align_ends(np.cumsum(tokens.a_length[a]), np.cumsum(tokens.b_length[b]))
    owner = np.searchsorted(a_starts, np.arange(len(a)), side="right") - 1  # the text of every A token
    n_groups = np.diff(np.searchsorted(owner[np.flatnonzero(np.diff(found.a_group, prepend=-1))], np.arange(len(a_ids) + 1)))
    n_links = np.bincount(owner[found.a_linked], minlength=len(a_ids))

    parts = _group_texts(tokens.marked, a, b, found).tolist()
    cuts = a_starts + b_starts
    groups = ["".join(parts[s:e])[:-1] for s, e in zip(cuts, cuts[1:])]

    sizes = len(tokens.a_length), len(tokens.b_length)
    linked = (owner[found.a_linked] * sizes[0] + a[found.a_linked]) * sizes[1] + b[found.b_linked]
    linked, times = np.unique(linked, return_counts=True)
    offsets = np.searchsorted(linked, np.arange(len(a_ids) + 1) * (sizes[0] * sizes[1]))
    ids = [linked // sizes[1] % sizes[0], linked % sizes[1], times]
    pairs = pa.StructArray.from_arrays([pa.array(values.astype(np.int32)) for values in ids], fields=list(LINKS.value_type))
    return [
        *(pa.array(counts, pa.int64()) for counts in (np.diff(a_starts), np.diff(b_starts), n_groups, n_links)),
        pa.array(groups, pa.string()),
        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pairs),
    ]


def align_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups`` and ``links`` of every document.

    ``groups`` lists the ids of every group as ``a1,a2|b1;a3|b2,b3``, and
    ``links`` the distinct linked id pairs ``(a, b)`` with how many ``times``
    they are linked.  Null and empty texts, and texts whose bytes one of the
    tokenizers changes, have no tokens: zeros, '' and no links.  Repeated rows
    are aligned like any others; an empty table gives no rows.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    names = ["doc_id", *COUNTS, "groups", "links"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_DOCS):
                part = batch.slice(start, BATCH_DOCS)
                yield pa.RecordBatch.from_arrays([part["doc_id"], *align_batch(tokenizers(folder), part["text"].to_pylist())], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"{name} long" for name in COUNTS)
    return docs.select("doc_id", "text").mapInArrow(
        align, f"doc_id {kind}, {counts}, groups string, links array<struct<a:int,b:int,times:int>>"
    )


def linked_documents(links: DataFrame) -> DataFrame:
    """In how many documents every id pair is linked (``docs``), and whether no other pair of its A id is in more (``best``)."""
    pairs = links.groupBy("a", "b").agg(F.count(F.lit(1)).alias("docs"))
    most = pairs.groupBy("a").agg(F.max("docs").alias("most"))
    return pairs.join(most, "a").select("a", "b", "docs", (F.col("docs") == F.col("most")).alias("best"))


def _least_sent(pairs: DataFrame, sent_pairs: int) -> int:
    """The least power of two so that at most ``sent_pairs`` pairs are in so many documents."""
    sizes = pairs.groupBy(F.length(F.bin("docs")).alias("digits")).count().collect()  # at most 63 rows
    sent, digits = 0, 63
    for size in sorted(sizes, reverse=True):
        sent += size["count"]
        if sent > sent_pairs:
            break
        digits = size["digits"]
    return 1 << (digits - 1)


def alignment_report(
    spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None, sent_pairs: int = SENT_PAIRS
) -> DataFrame:
    """How every document's tokens align, and how usual its links are over all documents.

    Adds to the counts of ``align_tokens`` a digest of the groups, ``n_best``
    (links with the B id that their A id is linked to in most documents, ties
    included) and ``count_sum`` (over all links, the documents that hold the
    same pair).  The counts of at most ``sent_pairs`` frequent pairs are sent to all tasks;
    those of the others are joined.
    """
    folder = run_dir(spark, "token-alignment")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    aligned = align_tokens(docs, tokenizer_dir).select("doc_id", *COUNTS, digest, "links")
    aligned.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/aligned")
    aligned = spark.read.parquet(f"{folder}/aligned")

    links = aligned.select("row", F.inline("links"))
    linked_documents(links).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    least = _least_sent(pairs, sent_pairs)
    frequent, others = pairs.where(F.col("docs") >= least), pairs.where(F.col("docs") < least)
    counted = links.join(F.broadcast(frequent), ["a", "b"])
    if not others.isEmpty():
        rest = links.join(F.broadcast(frequent.select("a", "b")), ["a", "b"], "left_anti")
        counted = counted.unionByName(rest.join(others, ["a", "b"]))
    sums = counted.groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("docs")).alias("count_sum"),
    )
    return aligned.drop("links").join(sums, "row", "left").select(
        "doc_id", *COUNTS, *(F.coalesce(name, F.lit(0)).alias(name) for name in ("n_best", "count_sum")), "groups_sha256"
    )
