"""Words, spans and document tables shared by the corpus operators."""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

#: Byte map that lower-cases A-Z and turns every other ASCII byte that is no letter or digit into a space.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)

Span = tuple[str, int, int]


def plain_words(text: str | None) -> list[bytes]:
    """Lower-cased words (letters, digits and all non-ASCII characters) as UTF-8; none for a null text."""
    return text.encode("utf-8", "replace").translate(_WORD_BYTES).split() if text else []


def scattered(x: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values mapped one to one to values without visible order."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_list(spans: Iterable[Span]) -> str:
    """``kind:start:end`` of every span, comma-joined in the given order."""
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "replace")).hexdigest()


class Covered:
    """The characters that any of some spans covers, as intervals that are found by bisection."""

    def __init__(self, spans: Iterable[Span]) -> None:
        self.starts: list[int] = []
        self.ends: list[int] = []
        for start, end in sorted((start, end) for _, start, end in spans):
            if self.ends and start <= self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], end)
            else:
                self.starts.append(start)
                self.ends.append(end)

    def free(self, start: int, end: int) -> Iterator[tuple[int, int]]:
        """The parts of an interval that no span covers, in order."""
        at = bisect_right(self.ends, start)
        while at < len(self.starts) and self.starts[at] < end:
            if start < self.starts[at]:
                yield start, self.starts[at]
            start = self.ends[at]
            at += 1
        if start < end:
            yield start, end

    def touches(self, start: int, end: int) -> bool:
        """Whether a span covers any character of an interval."""
        at = bisect_right(self.ends, start)
        return at < len(self.starts) and self.starts[at] < end


def per_text(text: Column, fields: str, result: Callable[[str | None], tuple]) -> Column:
    """A struct column with the DDL ``fields``, filled by ``result`` for every text."""
    names = [field.split()[0] for field in fields.split(", ")]

    @pandas_udf(fields)
    def apply(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([result(t) for t in texts], columns=names)

    return apply(text)


def in_blocks(rows: DataFrame, size: Column, most: int) -> Iterator[list[Row]]:
    """Distinct ``rows`` in blocks whose summed ``size`` is about ``most``, at least one block.

    Each block is small enough to send to every task; a table of any size is
    worked through block by block.
    """
    rows = rows.distinct()
    total = rows.agg(F.sum(size)).first()[0] or 0
    blocks = int(total // most) + 1
    for block in range(blocks):
        yield rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(blocks)) == block).collect()
