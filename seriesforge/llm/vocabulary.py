"""The byte-level subword vocabulary used to count and number tokens."""

from __future__ import annotations

import base64
import functools
import os

import tiktoken

RANKS_FILE = "byte_bpe_50k.tiktoken"
END_OF_TEXT = 2
#: Strings that the vocabulary numbers as a whole where special tokens are allowed.
SPECIAL = {"<|endoftext|>": 50256}
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.cache
def encoding(tokenizer_dir: str) -> tiktoken.Encoding:
    """The vocabulary in ``tokenizer_dir``, read once per Python process.

    ``encode_ordinary`` takes the strings of special tokens as plain text.
    """
    with open(os.path.join(tokenizer_dir, RANKS_FILE), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)
