"""Secret scan: known key formats, and random strings found by token efficiency.

A subword vocabulary packs ordinary words into few tokens.  Random keys have
no frequent parts, so they need about one token for every one or two
characters.  Runs of key characters with few characters per token are
reported, after digests of known lengths and identifiers are set aside.  Where
a run also holds ordinary words, its costly parts are judged by themselves.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesforge.llm.text import Covered, Span, per_text, sha256_hex, span_list
from seriesforge.llm.vocabulary import encoding

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "random")

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
MIN_LENGTH = 16
#: Hexadecimal digests (MD5, SHA-1, SHA-2 family) and UUIDs: identifiers, not keys.
KNOWN = re.compile(
    r"(?<![0-9A-Za-z])(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
    r"|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})(?![0-9A-Za-z])"
)
PART = re.compile(r"[A-Za-z0-9]+")
#: Strings with fewer characters per token than this count as random.
MAX_CHARS_PER_TOKEN = 2.0

RESULT = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string"


def _order(span: Span) -> tuple[int, int]:
    return span[1], KINDS.index(span[0])


def known_formats(text: str) -> list[Span]:
    """Spans of key assignments, access key ids and long hexadecimal runs, by start and then kind."""
    found = [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [("access", m.start(), m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    return sorted(found, key=_order)


def is_costly(part: str, tokens) -> bool:
    """Whether a string has few characters per token; capitals are also judged in lower case, as words are cheap there."""
    if not re.search("[A-Za-z]", part):
        return False
    forms = {part, part.lower()} if part.isupper() and part.isalpha() else {part}
    return all(len(form) < MAX_CHARS_PER_TOKEN * len(tokens.encode_ordinary(form)) for form in forms)


def random_strings(text: str, base: list[Span], tokens) -> list[Span]:
    """Random strings outside the spans of known formats: whole runs, else neighbouring costly parts of a run."""
    found, formats = [], Covered(base)
    for run in CANDIDATE.finditer(text):
        digests = Covered(("digest", run.start() + m.start(), run.start() + m.end()) for m in KNOWN.finditer(run[0]))
        for start, end in (part for free in digests.free(*run.span()) for part in formats.free(*free)):
            if end - start < MIN_LENGTH:
                continue
            if is_costly(text[start:end], tokens):
                found.append(("random", start, end))
                continue
            groups: list[list[int]] = [[start, start]]
            for part in PART.finditer(text, start, end):
                if not is_costly(part[0], tokens):
                    groups.append([part.end(), part.end()])
                elif groups[-1][0] == groups[-1][1]:
                    groups[-1] = [part.start(), part.end()]
                else:
                    groups[-1][1] = part.end()
            found += [("random", s, e) for s, e in groups if e - s >= MIN_LENGTH and is_costly(text[s:e], tokens)]
    return found


def secrets(text: Column, tokenizer_dir: str | None = None) -> Column:
    """Secrets of a text column, as a struct with the fields of ``RESULT``.

    ``spans`` lists every finding as ``kind:start:end`` in code points, end
    exclusive, by start and then kind; ``base_sha256`` digests the known
    formats alone.  A null or empty text has no findings.  Whole texts are
    scanned, in time that grows with their length.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    def scan(text: str | None) -> tuple:
        base = known_formats(text or "")
        found = sorted(base + random_strings(text or "", base, encoding(folder)), key=_order)
        counts = [sum(kind == s[0] for s in base) for kind in KINDS[:3]]
        return *counts, sha256_hex(span_list(base)), span_list(found)

    return per_text(text, RESULT, scan)


def secret_report(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """One row per document: ``doc_id``, counts of known formats, and all spans.

    Repeated rows each give a row; an empty table gives none.
    """
    return docs.select("doc_id", secrets(F.col("text"), tokenizer_dir).alias("s")).select("doc_id", "s.*")
