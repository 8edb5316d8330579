"""Quality votes: accuracy on labels kept back, and the votes against a plain nearest-neighbour search."""

import zlib

import numpy as np
from pyspark.sql import functions as F

from seriesforge.llm.quality_votes import NEIGHBOURS, SHARPNESS, Voters, quality_scores, term_counts
from tests.llm.made_up import prose, table


def labelled(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


def test_accuracy_on_held_out_labels(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    scores = quality_scores(docs, labels).join(labels, "doc_id").where("held_out").toPandas()
    good, poor = (scores[scores["quality"] == label] for label in (1, 0))
    assert (good["predicted"] == 1).mean() > 0.99 and (poor["predicted"] == 0).mean() > 0.9
    ranks = scores["score"].rank()
    above = ranks[good.index].sum() - len(good) * (len(good) + 1) / 2
    assert above / (len(good) * len(poor)) > 0.99


def test_votes_equal_plain_search():
    texts = [prose(seed, 30) + (" #### $$$$" if seed % 3 == 0 else "") for seed in range(60)]
    counts = np.array([term_counts(text) for text in texts])
    labels = np.array([int(seed % 3 > 0) for seed in range(60)])
    voters = Voters(counts[:40], labels[:40])
    vectors = voters.place(counts).astype(float)
    for vector, score in zip(vectors[40:], voters.score(counts[40:])):
        votes = sorted(((float(vector @ other), label) for other, label in zip(vectors[:40], labels[:40])), reverse=True)[:NEIGHBOURS]
        weights = [max(similar, 0) ** SHARPNESS for similar, _ in votes]
        want = (sum(w * label for w, (_, label) in zip(weights, votes)) + 1e-6 * voters.usual) / (sum(weights) + 1e-6)
        assert abs(score - want) < 1e-3


def test_odd_rows_and_held_out_labels(spark):
    texts = [(i, prose(i, 40)) for i in range(30)] + [(30, None), (31, ""), (32, " \n"), (33, "#" * 100_000), (3, prose(3, 40))]
    docs = table(spark, texts)
    held = {i for i, _ in texts if zlib.crc32(str(i).encode()) % 3 == 1}
    labels = [(i, i % 2, None) for i in range(30)] + [(99, 1, 0), (5, None, 0)]
    first = sorted(quality_scores(docs, labelled(spark, labels)).collect())
    assert [row["doc_id"] for row in first] == sorted(i for i, _ in texts)
    assert {row["doc_id"] for row in first if row["held_out"]} == held
    assert all(0 <= row["score"] <= 1 and row["predicted"] == int(row["score"] >= 0.5) for row in first)
    turned = [(i, 1 - q if i in held and q is not None else q, t) for i, q, t in labels]
    assert sorted(quality_scores(docs, labelled(spark, turned)).collect()) == first


def test_nothing_labelled_and_empty_table(spark):
    none = labelled(spark, [])
    assert {row["score"] for row in quality_scores(table(spark, [(1, "a"), (2, None)]), none).collect()} == {0.5}
    assert quality_scores(table(spark, []), none).select(F.count("*")).first()[0] == 0
