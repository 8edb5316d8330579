"""Near-duplicate classes against all pairs, and the sketches' recall."""

import random

import numpy as np
import pytest

from seriesforge.llm import near_duplicates as N
from seriesforge.llm.components import connected_components
from seriesforge.sources.storage import read_table
from tests.llm.made_up import prose, table


def edited(text: str, edits: int, seed: int) -> str:
    rng = random.Random(seed)
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def classes_by_all_pairs(texts: dict) -> dict:
    """Smallest id of each class, by comparing every pair of texts."""
    ngrams = {i: N.labelled_ngrams(t) for i, t in texts.items() if t is not None}
    leader = {i: i for i in texts}

    def find(i):
        while leader[i] != i:
            i = leader[i]
        return i

    ids = sorted(ngrams)
    for n, a in enumerate(ids):
        for b in ids[:n]:
            if texts[a] == texts[b] or N.similar(ngrams[a], ngrams[b]):
                leader[max(find(a), find(b))] = min(find(a), find(b))
    return {i: find(i) for i in texts}


@pytest.fixture(scope="module")
def texts():
    found = {i: prose(i, 150) for i in range(20)}
    passage = prose(999, 60)
    found |= {100 + i: f"{prose(500 + i, 70)} {passage}" for i in range(40)}  # a shared passage alone is no copy
    found |= {200 + i: edited(found[3], i % 4, i) for i in range(60)}
    chain = found[5]
    for i in range(12):  # each text resembles the one before, not the first
        chain = edited(chain, 2, 70 + i)
        found[300 + i] = chain
    return found | {400: found[7], 401: "", 402: "", 403: None, 404: None, 405: "two words", 406: "Two, words!"}


def test_classes_equal_all_pairs(spark, texts):
    found = {r.doc_id: (r.class_id, r.class_size) for r in N.duplicate_report(spark, table(spark, [*texts.items()])).collect()}
    want = classes_by_all_pairs(texts)
    assert {i: c for i, (c, _) in found.items()} == want
    assert all(size == sum(c == want[i] for c in want.values()) for i, (_, size) in found.items())


def test_pairs_in_a_bucket_of_many_classes(spark, monkeypatch):
    """Similar texts whose only common bucket is that of a passage in many other texts."""
    passage = prose(999, 60)
    texts = {i: f"{prose(500 + i, 70)} {passage}" for i in range(150)}
    texts |= {1000 + i: edited(texts[i], 1, i) for i in range(0, 150, 3)}
    monkeypatch.setattr(N, "bucket_keys", lambda text: (len(N.labelled_ngrams(text)), [1]))
    found = {r.doc_id: r.class_id for r in N.duplicate_report(spark, table(spark, [*texts.items()])).collect()}
    assert found == classes_by_all_pairs(texts)


def test_one_of_each_class_stays(spark, texts):
    docs = table(spark, [*texts.items(), (7, texts[7]), (7, texts[7]), (None, texts[8])])
    kept = N.keep_one_of_each(spark, docs)
    assert kept.columns == docs.columns
    want = sorted(set(classes_by_all_pairs(texts).values()))
    assert sorted(r.doc_id for r in kept.collect()) == want


def test_sample_of_documents_equals_all_pairs(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    texts = dict(docs.select("doc_id", "text").collect())
    found = {r.doc_id: r.class_id for r in N.duplicate_report(spark, docs).collect()}
    assert found == classes_by_all_pairs(texts)


def word_similarity(a: list[str], b: list[str]) -> float:
    """Longest common subsequence of words, as a share of all words of both texts."""
    row = [0] * (len(b) + 1)
    for word in a:
        left = row[:]
        for j, other in enumerate(b, 1):
            row[j] = left[j - 1] + 1 if word == other else max(left[j], row[j - 1])
    return row[-1] / (len(a) + len(b) - row[-1])


def test_recall_of_copies_with_changed_words(spark):
    """Copies with up to one word in sixteen replaced, dropped or added, and unlike texts."""
    rng = random.Random(6)
    texts = {}
    for i in range(120):
        source = prose(3000 + i, rng.randint(40, 300))
        words = source.split()
        for _ in range(rng.randint(1, max(1, len(words) // 16))):
            at = rng.randrange(len(words))
            words[at : at + rng.randint(0, 1)] = [f"new{rng.randrange(10**6)}"] * rng.randint(0, 1)
        texts |= {2 * i: source, 2 * i + 1: " ".join(words)}
    found = {r.doc_id: r.class_id for r in N.duplicate_report(spark, table(spark, [*texts.items()])).collect()}
    pairs = [i for i in range(0, 240, 2) if word_similarity(texts[i].split(), texts[i + 1].split()) >= N.MIN_SIMILARITY]
    caught = sum(found[i + 1] == i for i in pairs)
    assert len(pairs) > 100 and caught >= 0.95 * len(pairs)
    assert all(class_id in (i, i - i % 2) for i, class_id in found.items())


def test_alignment_respects_order():
    halves = prose(1, 60), prose(2, 60)
    a, b = N.labelled_ngrams(" ".join(halves)), N.labelled_ngrams(" ".join(reversed(halves)))
    assert N.similar(a, a) and not N.similar(a, b)
    repeated = N.labelled_ngrams("a b c d e " * 50)
    assert len(np.unique(repeated)) == len(repeated)


def test_empty_table(spark):
    assert N.duplicate_report(spark, table(spark, [])).count() == 0
    assert N.keep_one_of_each(spark, table(spark, [])).count() == 0


def test_components_of_a_long_path(spark, tmp_path):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(200, 100)], "a long, b long")
    found = dict(connected_components(spark, links, "a", "b", str(tmp_path / "rounds")).collect())
    assert found == {i: 0 for i in range(61)} | {100: 100, 200: 100}
