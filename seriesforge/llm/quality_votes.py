"""Quality scores by votes of the most similar labelled documents.

Terms of a bounded sample of labelled documents span a latent-semantic space.
The sample's vectors and labels go to every task, which compares each of its
documents with all of them and lets the nearest vote, weighted by similarity.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

#: Labelled documents that are compared, at most.
MOST_LABELLED = 4096
#: Slots that terms are hashed to; one more counts repetition.
SLOTS = 1 << 13
#: Dimensions of the latent space, and neighbours that vote.
DIMENSIONS = 32
NEIGHBOURS = 10
#: Power of the similarity that weighs a vote.
SHARPNESS = 4
#: Documents that a task compares at once.
BLOCK = 512

#: Words, and runs of other visible characters.
TERM = re.compile(rb"[a-z0-9\x80-\xff]+|[^a-z0-9\x80-\xff\s]+")

LEARNING_SHARES, HELD_OUT_SHARE = 3, 1


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for measuring: one of three, by a checksum of the id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % LEARNING_SHARES == HELD_OUT_SHARE


def term_counts(text: str | None) -> np.ndarray:
    """How often the terms of every slot stand in a text; the last slot counts terms repeated three times in a
    row, alone or with one other term between."""
    terms = np.array([zlib.crc32(t) % SLOTS for t in TERM.findall((text or "").encode("utf-8", "replace").lower())], dtype=np.int64)
    counts = np.bincount(terms, minlength=SLOTS + 1).astype(np.float32)
    counts[SLOTS] = np.count_nonzero((terms[4:] == terms[2:-2]) & (terms[2:-2] == terms[:-4]))
    return counts


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


class Voters:
    """Labelled documents in their latent-semantic space."""

    def __init__(self, counts: np.ndarray, labels: np.ndarray) -> None:
        """``counts`` has a row of ``term_counts`` for every label."""
        self.labels = labels.astype(np.float32)
        self.usual = float(self.labels.mean()) if len(labels) else 0.5
        self.rarity = np.log((len(counts) + 1) / (np.count_nonzero(counts, axis=0) + 1)).astype(np.float32)
        self.axes = self._axes(self._weighted(counts))
        self.vectors = self.place(counts)

    def _weighted(self, counts: np.ndarray) -> np.ndarray:
        return _unit(np.log1p(counts) * self.rarity)

    @staticmethod
    def _axes(terms: np.ndarray) -> np.ndarray:
        """The leading right singular vectors, by power iterations from a fixed start."""
        axes = np.random.default_rng(0).standard_normal((terms.shape[1], DIMENSIONS + 8)).astype(np.float32)
        for _ in range(6):
            axes = np.linalg.qr(terms.T @ (terms @ axes))[0]
        turned = np.linalg.svd(terms @ axes, full_matrices=False)[2]
        return (axes @ turned.T)[:, :DIMENSIONS]

    def place(self, counts: np.ndarray) -> np.ndarray:
        """Unit vectors in the latent space; zero for documents without known terms."""
        return _unit(self._weighted(counts) @ self.axes)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """The share of label 1 among the votes of the nearest labelled documents.

        Documents like none of them get the share among all labels.
        """
        similar = self.place(counts) @ self.vectors.T
        votes = min(NEIGHBOURS, len(self.labels))
        if not votes:
            return np.full(len(counts), self.usual)
        nearest = np.argpartition(-similar, votes - 1, axis=1)[:, :votes]
        weight = np.clip(np.take_along_axis(similar, nearest, axis=1), 0, 1) ** SHARPNESS
        total = weight.sum(axis=1) + 1e-6
        return np.clip(((weight * self.labels[nearest]).sum(axis=1) + 1e-6 * self.usual) / total, 0, 1)


def learn_voters(docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = MOST_LABELLED) -> Voters:
    """Voters from at most ``most`` labelled documents that are not held out, chosen by a hash of their ids."""
    usable = labels.where(F.col(label).isNotNull() & ~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max(label).alias("_label"))
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)

    @pandas_udf("struct<slots:array<int>,counts:array<float>>")
    def sparse(texts: pd.Series) -> pd.DataFrame:
        rows = [term_counts(text) for text in texts]
        slots = [np.flatnonzero(row).astype(np.int32) for row in rows]
        return pd.DataFrame({"slots": slots, "counts": [row[s] for row, s in zip(rows, slots)]})

    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    texts = texts.groupBy("doc_id").agg(F.max("_label").alias("_label"), F.max("text").alias("text"))
    sample = texts.select("doc_id", "_label", sparse("text").alias("terms")).orderBy("doc_id").collect()  # at most ``most`` rows
    counts = np.zeros((len(sample), SLOTS + 1), dtype=np.float32)
    for row, terms in zip(counts, (row["terms"] for row in sample)):
        row[terms["slots"]] = terms["counts"]
    return Voters(counts, np.array([row["_label"] for row in sample]))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for every document.

    ``score`` runs from 0 to 1; higher means that label 1 is likelier.  Only
    the text decides it.  Null and empty texts get the share of label 1 among
    the labelled sample, and so does every document if nothing is labelled
    (then 0.5).  Repeated rows get equal scores; an empty table gives no rows.
    """
    voters = learn_voters(docs, labels)

    @pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            parts = [texts.iloc[i : i + BLOCK] for i in range(0, len(texts), BLOCK)]
            scores = [voters.score(np.array([term_counts(text) for text in part])) for part in parts]
            yield pd.Series(np.concatenate(scores) if scores else [], dtype=float)

    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
