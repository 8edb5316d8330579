"""Small document tables whose texts are made up for the tests."""

from __future__ import annotations

import random

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, length long, rank long, key string"


def prose(seed: int, words: int) -> str:
    """Invented words, most of them rare."""
    rng = random.Random(seed)
    parts = ["ba", "ko", "ri", "ten", "mul", "sa", "vor", "pe", "lin", "dru", "gos", "wy"]
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(words))


def table(spark, texts: list[tuple[int | None, str | None]]):
    """Documents with these ids and texts, null source, and extra columns that clash with common working names."""
    rows = [(i, t, "en", None, None if t is None else len(t), 7, -1, "k") for i, t in texts]
    return spark.createDataFrame(rows, DOCUMENT)
