"""Shards are even, gapless and mostly stable when rows are added."""

from collections import Counter, defaultdict

import zlib

from seriesforge.llm import sharding as S
from tests.llm.made_up import prose, table


def test_even_and_gapless(spark):
    texts = [(i, prose(i, 5)) for i in range(400)] + [(7, "same row")] * 300 + [(8, f"{i}") for i in range(200)]
    texts += [(None, None), (None, ""), (900, "é" * 50)]
    found = S.shard_documents(spark, table(spark, texts)).collect()
    want = Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in texts)
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in found) == want
    slots = defaultdict(list)
    for row in found:
        slots[row.shard].append(row.slot)
    assert len(slots) == S.SHARDS
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_few_rows_move(spark):
    texts = [(i, f"text {i}") for i in range(4000)]
    first = {r.doc_id: r.shard for r in S.shard_documents(spark, table(spark, texts)).collect()}
    grown = texts + [(5000 + i, f"new {i}") for i in range(40)]
    second = {r.doc_id: r.shard for r in S.shard_documents(spark, table(spark, grown)).collect()}
    assert sum(first[i] != second[i] for i in first) < 0.1 * len(first)


def test_empty_table(spark):
    assert S.shard_documents(spark, table(spark, [])).count() == 0
