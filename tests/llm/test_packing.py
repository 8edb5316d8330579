"""Packing places every token once, as tightly as document-by-document best-fit decreasing."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from seriesforge.llm import packing as P
from seriesforge.llm.vocabulary import encoding
from tests.llm.made_up import prose, table


def sequential_best_fit(lengths: list[int], capacity: int) -> Counter:
    """Remaining rooms after placing one length at a time in the tightest open sequence."""
    rooms: list[int] = []
    for length in sorted(lengths, reverse=True):
        fits = [i for i, room in enumerate(rooms) if room >= length]
        if fits:
            rooms[min(fits, key=rooms.__getitem__)] -= length
        else:
            rooms.append(capacity - length)
    return Counter(rooms)


@pytest.mark.parametrize("seed", range(30))
def test_runs_equal_sequential_best_fit(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 7, 20, 64])
    lengths = [rng.randint(1, rng.choice([capacity, max(1, capacity // 3)])) for _ in range(rng.randint(0, 300))]
    histogram = Counter(lengths)
    runs = P.best_fit_runs(histogram, capacity)
    used: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for length, count in histogram.items():
        own = sorted(r for r in runs if r.length == length)
        ends = [r.first_rank for r in own[1:]] + [count]
        assert own[0].first_rank == 0
        for run, end in zip(own, ends):
            for k in range(end - run.first_rank):
                used[run.first_sequence + k].append((run.offset, length))
    rooms = Counter()
    for parts in used.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        rooms[capacity - at] += 1
    assert rooms == sequential_best_fit(lengths, capacity)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.just("<|endoftext|>") | st.text(alphabet=st.characters(exclude_categories=["Cs"]), max_size=40)).map("".join))
def test_ids_equal_the_reference_tokenizer(text):
    folder = os.environ["TOKENIZER_DIR"]
    reference = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    assert encoding(folder).encode(text, allowed_special="all") == reference.encode(text, add_special_tokens=False).ids


def test_every_token_stands_once(spark):
    tokens = encoding(os.environ["TOKENIZER_DIR"])
    texts = [(1, prose(1, 3000)), (2, ""), (3, None), (None, prose(2, 40)), (5, "one two"), (5, "one two"), (6, "a<|endoftext|> b")]
    texts += [(100 + i, prose(i, 5 + i * 7)) for i in range(60)] + [(9, "copy of a text")] * 40
    found = P.pack_documents(spark, table(spark, texts)).collect()
    sequences = defaultdict(list)
    for row in found:
        sequences[row.sequence_id].append((row.offset, row.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= P.CAPACITY
    want = []
    for doc, text in texts:
        ids = [*tokens.encode(text or "", allowed_special="all"), 2]
        cut = [0, *range(len(ids) % 1024 or 1024, len(ids), 1024), len(ids)]
        want += [
            (doc, k, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())) for k, (a, b) in enumerate(zip(cut, cut[1:]))
        ]
    assert Counter(tuple(r)[:5] for r in found) == Counter(want)
    assert len(sequences) == sum(sequential_best_fit([w[3] for w in want], 1024).values())


def test_empty_table(spark):
    assert P.pack_documents(spark, table(spark, [])).count() == 0
