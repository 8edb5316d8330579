"""Personal data: known formats, and terms that give a protected value away.

Emails, IP addresses, card and phone numbers are found by their formats.  The
corpus then shows which other terms reveal them: if a term hardly occurs
anywhere but beside one protected value, whoever reads the term knows the
value.  Pointwise mutual information between term and value, relative to the
value's own information content, measures that disclosure.  Terms above one
threshold are generalised, above a higher one removed.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from seriesforge.llm.text import Covered, Span, in_blocks, per_text, plain_words
from seriesforge.sources.storage import run_dir

#: Each pattern consumes whole runs of its characters, also where no match follows, so that scans stay linear.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
IP = re.compile(r"[0-9]+(\.[0-9]+\.[0-9]+\.[0-9]+)?")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
PROTECTED = ("email", "ip", "card", "phone")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

#: Characters on each side of a protected value that count as its context.
CONTEXT = 80
#: A term is judged once it stands beside the value in this many different contexts.
MIN_CONTEXTS = 3
#: Words that stand for a context; two contexts with half of them in common are copies.
CONTEXT_WORDS = 8
#: Parts into which the contexts of one value and term are dealt; each keeps at most ``MIN_CONTEXTS`` different ones.
CONTEXT_PARTS = 64
#: Disclosure from which a term is generalised, and from which it is removed.
GENERALISE, REMOVE = 0.95, 0.99
#: Disclosing terms sent to the tasks at once, in bytes.
BLOCK_BYTES = 8 << 20
#: Bits of the filter that keeps words without a chance out of the count.
FILTER_BITS = 1 << 23

SPAN = "struct<kind:string,start:int,end:int>"


def _folded(word: str) -> str:
    """The word with A-Z in lower case, as ``plain_words`` has it."""
    return word.encode("utf-8", "replace").lower().decode("utf-8", "replace")


def _luhn(digits: str) -> bool:
    doubled = "0246813579"
    return (sum(map(int, digits[-1::-2])) + sum(int(doubled[int(d)]) for d in digits[-2::-2])) % 10 == 0


def _is_card(found: str) -> bool:
    digits = found.replace(" ", "").replace("-", "")
    return 16 <= len(digits) <= 19 and _luhn(digits)


def _is_ip(found: str) -> bool:
    parts = [part.lstrip("0") for part in found.split(".")]  # a part may have any number of leading zeros
    return all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)


def protected_values(text: str) -> list[Span]:
    """Spans of emails, IP addresses, card and phone numbers, by kind and then start."""
    found: list[Span] = []
    if "@" in text:
        found += [("email", m.start(), m.end()) for m in EMAIL.finditer(text) if m[1]]
    if "." in text:
        found += [("ip", m.start(), m.end()) for m in IP.finditer(text) if m[1] and _is_ip(m[0])]
    found += [("card", m.start(), m.end()) for m in CARD.finditer(text) if m.end() - m.start() >= 16 and _is_card(m[0])]
    if "+" in text:
        phones = ((m, sum(map(str.isdigit, m[0]))) for m in PHONE.finditer(text))
        found += [("phone", m.start(), m.end()) for m, digits in phones if 8 <= digits <= 15]
    return found


def context_terms(text: str) -> Iterator[tuple[str, str, int, list[int]]]:
    """(value, term, occurrences, context) for every term beside a protected value.

    ``context`` has the smallest hashes of the other words around the value, so
    near copies of one passage have most of them in common.
    """
    spans = protected_values(text)
    known = Covered(spans)
    places: dict[str, dict[int, str]] = {}
    contexts: dict[str, list[int]] = {}
    for kind, start, end in spans:
        value = f"{kind}:{text[start:end].lower()}"
        low, high = max(0, start - CONTEXT), end + CONTEXT
        words = [
            (low + m.start(), _folded(m[0])) for m in TERM.finditer(text[low : high])
            if not known.touches(low + m.start(), low + m.end())
        ][low > 0 : None if high >= len(text) else -1]  # words cut by the edge are left out
        places.setdefault(value, {}).update(words)
        contexts.setdefault(value, []).extend(xxhash.xxh64_intdigest(word) >> 1 for _, word in words)
    for value, words in places.items():
        low = sorted(set(contexts[value]))
        for term, count in Counter(words.values()).items():
            own = xxhash.xxh64_intdigest(term) >> 1
            yield value, term, count, [h for h in low[: CONTEXT_WORDS + 1] if h != own][:CONTEXT_WORDS]


def add_different(found: list[set[int]], context: Iterable[int]) -> bool:
    """Add a context unless there are ``MIN_CONTEXTS`` already or it is a copy of one of them."""
    new = set(context)
    if len(found) >= MIN_CONTEXTS or any(2 * len(new & old) >= min(len(new), len(old)) for old in found):
        return False
    found.append(new)
    return True


def different_contexts(rows: DataFrame, *parts: str) -> DataFrame:
    """``value``, ``term`` and ``context`` of up to ``MIN_CONTEXTS`` contexts that are no copies of each other.

    Contexts of one value and term are compared where all ``parts`` agree.
    They pass in order, so a task holds no more than the few that it keeps.
    """
    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, found = None, []
        for batch in batches:
            new = []
            for *own, context in batch.itertuples(index=False, name=None):
                if own != key:
                    key, found = own, []
                new.append(add_different(found, context))
            yield batch.loc[new, ["value", "term", "context"]]

    keys = ["value", "term", *parts]
    dealt = rows.select(*keys, "context").repartition(*keys).sortWithinPartitions(*keys, "context")
    return dealt.mapInPandas(keep, "value string, term string, context array<long>")


def beside_values(docs: DataFrame, folder: str) -> DataFrame:
    """Terms with ``MIN_CONTEXTS`` different contexts beside a protected value, and their occurrences there.

    Every context is either kept or a copy of one that is kept.
    """
    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [row for text in batch["text"] if text for row in context_terms(text)]
            yield pd.DataFrame(rows, columns=["value", "term", "near", "context"])

    found = docs.select("text").mapInPandas(pairs, "value string, term string, near long, context array<long>")
    found = found.groupBy("value", "term", "context").agg(F.sum("near").alias("near"))
    found.write.parquet(f"{folder}/contexts")
    found = docs.sparkSession.read.parquet(f"{folder}/contexts")
    part = F.pmod(F.xxhash64("context"), F.lit(CONTEXT_PARTS))
    different = different_contexts(different_contexts(found.withColumn("part", part), "part"))
    known = different.groupBy("value", "term").agg(F.count("*").alias("contexts")).where(f"contexts >= {MIN_CONTEXTS}")
    near = found.groupBy("value", "term").agg(F.sum("near").alias("near"))
    return near.join(known, ["value", "term"])


def term_totals(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Occurrences in all documents of the given terms; the null ``term`` counts all words.

    A filter of fixed size keeps nearly all other words out of the shuffle.
    """
    position = F.pmod(F.xxhash64("term"), F.lit(FILTER_BITS))
    bits = terms.select(position.alias("p")).groupBy(F.bitmap_bucket_number("p").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("p")).alias("bits")
    )
    bitmaps = {row.bucket: bytes(row.bits) for row in bits.collect()}  # at most FILTER_BITS bits

    def possible(word: bytes) -> bool:
        p = xxhash.xxh64_intdigest(word, seed=42)
        p = (p - (1 << 64) if p >> 63 else p) % FILTER_BITS
        bucket, bit = (1 + (p - 1) // 32768, (p - 1) % 32768) if p > 0 else (0, -p)
        return bucket in bitmaps and bitmaps[bucket][bit // 8] >> bit % 8 & 1 == 1

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            totals: Counter[str | None] = Counter()
            for text in batch["text"]:
                words = Counter(plain_words(text))
                totals[None] += words.total()
                for word in filter(possible, words):
                    totals[word.decode("utf-8", "replace")] += words[word]
            yield pd.DataFrame(totals.items(), columns=["term", "total"])

    return docs.select("text").mapInPandas(count, "term string, total long").groupBy("term").agg(F.sum("total").alias("total"))


def disclosing_terms(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Terms that disclose a protected value, with their ``disclosure`` from ``GENERALISE`` to 1.

    Disclosure is the mutual information of term and value divided by the
    information content of the value: 1 for a term that only occurs beside it.
    """
    folder = run_dir(spark, "personal-data")
    beside_values(docs, folder).write.parquet(f"{folder}/beside")
    beside = spark.read.parquet(f"{folder}/beside")
    term_totals(docs, beside).write.parquet(f"{folder}/totals")
    totals = spark.read.parquet(f"{folder}/totals")
    words = totals.where("term is null").agg(F.sum("total")).first()[0] or 1
    of_value = beside.groupBy("value").agg(F.max("near").alias("value_count"))
    information = math.log2(words + 1) - F.log2("value_count")
    disclosure = 1 + F.log2(F.least(F.col("near") / F.col("total"), F.lit(1.0))) / information
    judged = beside.join(totals, "term").join(of_value, "value").select("term", disclosure.alias("disclosure"))
    return judged.groupBy("term").agg(F.max("disclosure").alias("disclosure")).where(f"disclosure >= {GENERALISE}")


def personal_spans(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with ``spans``: protected values by kind and start, then terms that disclose one, by kind and start.

    A span is (kind, start, end) in code points, end exclusive.  A null or
    empty text has none.  Terms are sent to the tasks in blocks.
    """
    terms = f"{run_dir(spark, 'personal-data')}/terms"
    disclosing_terms(spark, docs).write.parquet(terms)
    known = per_text(F.col("text"), f"base array<{SPAN}>", lambda text: (protected_values(text or ""),))
    found = docs.withColumn("spans", known["base"]).withColumn("_terms", F.array().cast(f"array<{SPAN}>"))
    for block in in_blocks(spark.read.parquet(terms), F.octet_length("term"), BLOCK_BYTES):
        if block:
            kinds = {row.term: "reveal" if row.disclosure >= REMOVE else "hint" for row in block}
            found = found.withColumn("_terms", F.concat("_terms", _term_spans(kinds, F.col("text"))))
    return found.withColumn("spans", F.concat("spans", F.array_sort("_terms"))).drop("_terms")


def _term_spans(kinds: dict[str, str], text: Column) -> Column:
    def spans(text: str | None) -> tuple[list[Span]]:
        if not text or kinds.keys().isdisjoint(w.decode("utf-8", "replace") for w in set(plain_words(text))):
            return ([],)
        base = Covered(protected_values(text))
        words = ((kinds.get(_folded(m[0])), m.start(), m.end()) for m in TERM.finditer(text))
        return ([word for word in words if word[0] and not base.touches(word[1], word[2])],)

    return per_text(text, f"found array<{SPAN}>", spans)["found"]


def redacted(text: str | None, spans: list[Span]) -> str | None:
    """The text with protected values replaced by their kind, hints generalised and revealing terms removed."""
    if text is None or not len(spans):
        return text
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            general = "number" if text[start:end].isdigit() else "word"
            parts += [text[at:start], "" if kind == "reveal" else f"[{general if kind == 'hint' else kind}]"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def sanitise(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """All rows and columns of ``docs``, with personal data taken out of ``text`` and ``n_chars`` brought up to date."""
    @pandas_udf("string")
    def redact(texts: pd.Series, spans: pd.Series) -> pd.Series:
        found = ([(s["kind"], s["start"], s["end"]) for s in row] for row in spans)
        return pd.Series([redacted(text, own) for text, own in zip(texts, found)], dtype=object)

    row = docs.select(F.struct("*").alias("_row"), "text")
    clean = personal_spans(spark, row).withColumn("text", redact("text", "spans"))
    new = {"text": F.col("text"), "n_chars": F.when(F.col("_row.n_chars").isNotNull(), F.length("text"))
           .cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {"text": F.col("text")}
    return clean.select(*(new.get(c, F.col("_row")[c]).alias(c) for c in docs.columns))


def personal_report(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row per document: counts of protected values, a digest of their spans, and all spans as text.

    Repeated rows each give a row; an empty table gives none.
    """
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kinds(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    found = personal_spans(spark, docs.select("doc_id", "text"))
    counts = (F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in PROTECTED)
    return found.select(
        "doc_id", *counts, F.sha2(listed(of_kinds(*PROTECTED)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )
