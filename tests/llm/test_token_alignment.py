"""Token alignment against a plain version with other tokenizer bindings."""

import hashlib
import os
import re
from collections import Counter

import pytest
import sentencepiece
import tokenizers

from seriesforge.llm.token_alignment import align_tokens, alignment_report
from tests.llm.made_up import prose, table

#: Made up for the test: repeated and empty texts, strings of special tokens, white space and changed bytes.
TEXTS = [
    None, "", " ", "a", "The cat sat.", "The cat sat.", "  two  spaces \n\n and lines\t", "<|endoftext|> and <s>", "ü 漢字 🙂🙂",
    "x" * 3000, "a ▁ b", "\x00\x01 z", prose(3, 400), prose(4, 3000), "The the the cat",
]


def byte_of() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def brute_force(texts: list[str | None]) -> list[tuple]:
    folder = os.environ["TOKENIZER_DIR"]
    first = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True  # their strings in a text are ordinary text here
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    decode = byte_of()
    documents = []
    for text in texts:
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [bytes(decode[c] for c in first.id_to_token(i)) for i in a]
        names = [second.id_to_piece(i) for i in b]
        b_bytes = [bytes([int(n[3:5], 16)]) if re.fullmatch("<0x..>", n) else n.replace("▁", " ").encode() for n in names]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
            documents.append(((0, 0, 0), "", []))
            continue
        groups, links, i, j, a_end, b_end = [([], [])], [], 0, 0, len(a_bytes[0]), len(b_bytes[0])
        groups[-1][0].append(a[0])
        groups[-1][1].append(b[0])
        while True:
            links.append((a[i], b[j]))
            ends = a_end, b_end
            if ends[0] == ends[1]:
                if i + 1 == len(a):
                    break
                groups.append(([], []))
            if ends[0] <= ends[1]:
                i += 1
                a_end += len(a_bytes[i])
                groups[-1][0].append(a[i])
            if ends[1] <= ends[0]:
                j += 1
                b_end += len(b_bytes[j])
                groups[-1][1].append(b[j])
        joined = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)
        documents.append(((len(a), len(b), len(groups)), joined, links))
    count = Counter(pair for *_, links in documents for pair in set(links))
    most = {}
    for (a, _), documents_held in count.items():
        most[a] = max(most.get(a, 0), documents_held)
    return [
        (*sizes, len(links), sum(count[p] == most[p[0]] for p in links), sum(count[p] for p in links),
         hashlib.sha256(joined.encode()).hexdigest() if joined else "")
        for sizes, joined, links in documents
    ]


@pytest.mark.parametrize("sent_pairs", [1 << 20, 40, 0])
def test_equals_plain_version(spark, sent_pairs):
    got = alignment_report(spark, table(spark, list(enumerate(TEXTS))), sent_pairs=sent_pairs).orderBy("doc_id").collect()
    assert [tuple(row)[1:] for row in got] == brute_force(TEXTS)


def test_groups_are_readable(spark):
    row = align_tokens(table(spark, [(1, "The cat")])).first()
    assert re.fullmatch(r"[\d,]+\|[\d,]+(;[\d,]+\|[\d,]+)*", row["groups"])
    assert sum(link["times"] for link in row["links"]) == row["n_links"]


def test_empty_table(spark):
    assert alignment_report(spark, table(spark, [])).collect() == []
