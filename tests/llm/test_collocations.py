"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from seriesforge.llm import collocations as C

WORDS = ["new", "york", "city", "the", "of", "Ärger", "a\x01", "a", "x\x00y", "漢字"]
COLUMNS = "lang string, rank long, phrase string, a long, l long, r long, n long, score long"


def made_up_texts(seed: int, documents: int) -> list[tuple[str | None, str | None]]:
    """Random texts from few words, with fixed phrases and odd rows."""
    rng = random.Random(seed)
    rows = [(None, None), ("en", ""), ("en", " \t\n. "), ("en", "Lone"), (None, "the the the the the the"), ("und", "the The THE")]
    for _ in range(documents):
        words = []
        for _ in range(rng.randint(1, 60)):
            words.append(rng.choice(["New York City", "of the", *WORDS, f"rare{rng.randint(0, 500)}"]))
            words.append(rng.choice([" ", " ", " ", "\t", "  ", ", ", ".\n", "\r", "\x0b"]))
        rows.append((rng.choice(["en", "de", None]), "".join(words)))
    return rows + rows[-3:]


def plain_collocations(rows, least, most_words, top):
    counts, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, most_words + 1):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        held = set()
        for phrase, a in candidates.items():
            parts = {phrase[i:j] for i in range(len(phrase)) for j in range(i + 2, len(phrase) + 1)} - {phrase}
            held |= {part for part in parts if a >= candidates[part]}
        scored = []
        for phrase, a in candidates.items():
            if phrase in held:
                continue
            cuts = [(1000 * a * n[lang] // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            scored.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, l, r, n[lang], -score))
    return sorted(result)


@pytest.mark.parametrize("least,most_words,top", [(5, 5, 2000), (8, 3, 10), (1, 4, 50)])
def test_equals_plain_count(spark, least, most_words, top):
    rows = made_up_texts(least, 120)
    docs = spark.createDataFrame([(lang, text, 7, 1) for lang, text in rows], "lang string, text string, n int, rank int")
    got = C.collocations(spark, docs.repartition(5), least=least, most_words=most_words, top=top)
    assert got.schema.simpleString() == spark.createDataFrame([], COLUMNS).schema.simpleString()
    assert sorted(tuple(row) for row in got.collect()) == plain_collocations(rows, least, most_words, top)


def test_blocks_of_texts_give_all_windows(spark):
    words, pairs = ["a", "b", "c", "ärger"], {"a b", "b c", "c a", "a ärger"}
    known, linked = (
        C.PhraseTable(spark.createDataFrame([("en", phrase) for phrase in phrases], "lang string, phrase string"))
        for phrases in (words, sorted(pairs))
    )
    texts = ["A b c a b", "x a b", None, " b c. a b c\n", "c a ärger b", "a b c a b c a b", "", "a", "b c a"]
    numbers, got, want = C.WordNumbers("en", known), Counter(), Counter()
    for block in (texts[:4], texts[4:7], texts[7:]):
        for windows, counts in C.linked_windows(numbers.row(block), np.array(numbers.codes), linked, 4):
            for window, n in zip(windows, counts):
                got[" ".join(numbers.words[number].decode() for number in window)] += n
        for piece in re.split("[.\n]", "\n".join(text or "" for text in block).lower()):
            row = piece.split()
            for start in range(len(row)):
                end = start + 1
                while end < min(len(row), start + 4) and f"{row[end - 1]} {row[end]}" in pairs:
                    end += 1
                want.update([" ".join(row[start:end])] if end - start > 2 else [])
    assert len(want) > 5 and got == want


def test_full_trie_hands_on_subtrees(monkeypatch):
    monkeypatch.setattr(C, "CONTAINER_ENTRIES", 10)
    rng = random.Random(1)
    windows = [tuple(rng.choices(range(1, 6), k=rng.randint(2, 5))) for _ in range(3000)]
    trie, total, taken = C.WindowTrie(), Counter(), 0
    for start in range(0, len(windows), 100):
        trie.add(windows[start : start + 100])
        for container in trie.take_largest(60):
            assert len({window[0] for window in container}) == 1
            total.update(container)
            taken += 1
        assert trie.entries <= 60
    for container in trie.take_largest(0):
        total.update(container)
    assert taken and trie.burst and total == Counter(windows)


def test_beginnings_are_whole_over_any_ranges():
    rng = random.Random(2)
    windows = Counter(" ".join(rng.choices(["a", "b", "a\x01"], k=rng.randint(2, 4))) + " " for _ in range(500))
    rows = [("en", words, n) for words, n in sorted(windows.items())]
    want = Counter()
    for _, words, n in rows:
        parts = words.split()
        want.update({" ".join(parts[:k]): n for k in range(2, len(parts) + 1)})
    for ranges in (1, 4, len(rows)):
        got = Counter()
        for i in range(ranges):
            part = rows[i * len(rows) // ranges : (i + 1) * len(rows) // ranges]
            got.update({phrase: n for _, phrase, n in C.count_beginnings(part, 20, least_words=2)})
        assert {p: n for p, n in got.items() if n >= 20} == {p: n for p, n in want.items() if n >= 20}


def test_scores_beyond_64_bits_are_exact(spark):
    a, l, r, n = 999_999_999_989, 1_000_000_000_039, 1_000_000_000_061, 97_000_000_000_007
    phrases = spark.createDataFrame([("en", "x y", a), ("en", "x", l), ("en", "y", r)], "lang string, phrase string, f long")
    row = C.weakest_cuts(phrases, spark.createDataFrame([("en", n)], "lang string, n long")).first()
    assert row["score"] == 1000 * a * n // (l * r)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "lang string, text string").withColumn("f", F.lit(1))
    assert C.collocations(spark, docs).collect() == []
