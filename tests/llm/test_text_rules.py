"""Row-wise corpus operators against plain versions; all personal data, keys and pages are made up."""

import hashlib
import html
import os
import random
import re
import time
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from seriesforge.llm import license_scan, main_text, personal_data, repetition, secret_scan
from seriesforge.llm.text import Covered
from seriesforge.sources.storage import read_table
from tests.llm.made_up import prose, table

ODD_TEXTS = [
    None, "", " \n\t ", "one", "a b c d e f g h " * 9, "same line here\n" * 6 + prose(1, 40), prose(2, 4000),
    "\x0b\x0c mixed\u00a0space\u2003words \u0085 x", "9" * 6000, "+" * 500, "a@" * 300, "1." * 400, "é" * 300,
]


@pytest.fixture(scope="module")
def texts(spark, sf0001):
    return ODD_TEXTS + [r.text for r in read_table(spark, sf0001, "documents").select("text").collect()]


def rows_by_id(frame):
    return {r.doc_id: r for r in frame.collect()}


def test_repetition_counts(spark, texts):
    found = rows_by_id(repetition.repetition_report(table(spark, [*enumerate(texts)])))
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        inside = {k + j for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for j in range(8)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(inside)), i
        assert row.base_failed == (len(words) < 20 or 100 * len(inside) > 30 * len(words))
        assert not (row.base_failed and row.kept)
    docs = table(spark, [*enumerate(texts)])
    kept = repetition.keep_varied(docs)
    assert kept.columns == docs.columns and kept.count() == sum(r.kept for r in found.values())


def test_secret_formats(spark, texts):
    own = ['API_KEY : "abcdefghijkl"', "token=short", "AKIA" + "A1" * 7, "AKIA1", "x" + "0f" * 8 + "g", "key Zq8Rw2Lx9Tn4Vb7Kc1Pd6"]
    own += [hashlib.md5(b"a").hexdigest(), "123e4567-e89b-12d3-a456-426614174000", "paſſword=abcdefghijklmn"]
    found = rows_by_id(secret_scan.secret_report(table(spark, [*enumerate(own + texts)])))
    assign = r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))"""
    for i, text in enumerate(own + texts):
        base = [("assign", *m.span()) for m in re.finditer(assign, text or "") if len(m[2]) >= 12]
        base += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 18]
        base += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 16]
        base.sort(key=lambda s: s[1])
        joined = ",".join(f"{k}:{a}:{b}" for k, a, b in base)
        assert found[i].base_sha256 == hashlib.sha256(joined.encode()).hexdigest(), i
    assert found[5].spans == "random:4:25" and found[7].spans == ""


def test_random_parts_of_a_run():
    """Made-up keys after ordinary words, beside a digest, and of letters only."""
    tokens = secret_scan.encoding(os.environ["TOKENIZER_DIR"])
    key, digest = "Zq8Rw2Lx9Tn4Vb7Kc1Pd6", hashlib.md5(b"a").hexdigest()

    def found(text: str) -> list[str]:
        return [text[s:e] for _, s, e in secret_scan.random_strings(text, secret_scan.known_formats(text), tokens)]

    words = "com/reset-password/confirm-your-account/"
    assert [key in f for f in found(words + key)] == [True] and found(words) == []
    assert [key in f for f in found(f"/{digest}/{key}")] == [True] and found(f"/{digest.upper()}/") == []
    assert found("mail qzxkvwjhfpbtgxqd now") == ["qzxkvwjhfpbtgxqd"]
    assert found("INTERNATIONALIZATION responsibilities 2024-01-02-03-04-05") == []


def test_protected_values(texts):
    own = ["a@b.com_x@y.org", "1.2.3.4.5.6.7.8 300.1.1.1", "4111 1111-1111 1111", "+1 (222) 555-0100.", "+12", "a@b@c.de"]
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind: str, value: str) -> bool:
        digits = [int(d) for d in re.findall("[0-9]", value)]
        if kind == "card":
            luhn = sum(sum(divmod(2 * d, 10)) if k % 2 else d for k, d in enumerate(reversed(digits)))
            return 16 <= len(digits) <= 19 and luhn % 10 == 0
        return kind == "email" or (8 <= len(digits) <= 15 if kind == "phone" else all(int(p) < 256 for p in value.split(".")))

    for text in own + [t for t in texts if t]:
        want = [(k, *m.span()) for k, p in patterns.items() for m in re.finditer(p, text) if valid(k, m[0])]
        assert personal_data.protected_values(text) == want, text[:80]


def test_disclosing_terms_are_removed(spark):
    mail = "ada@mail.example"
    texts = [f"{prose(i, 30)} {prose(90 + i, 12)} lovelacia {mail} {prose(50 + i, 12)} {prose(i + 200, 30)}" for i in range(8)]
    docs = table(spark, [*enumerate(texts + [prose(700, 80), None, "", "lovelacia alone"])])
    clean = {r.doc_id: r for r in personal_data.sanitise(spark, docs).collect()}
    assert all(mail not in clean[i].text and "lovelacia" not in clean[i].text for i in range(8))
    assert clean[8].text == prose(700, 80) and clean[9].text is None and clean[10].text == ""
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in clean.values())
    assert personal_data.sanitise(spark, docs).columns == docs.columns


def test_disclosing_terms_despite_repeats_and_copies(spark):
    """Terms that stand beside a made-up address several times per text, or in many copies of one text."""
    def beside(i: int, term: str, mail: str, times: int) -> str:
        return f"{prose(i, 30)} " + " ".join(f"{prose(90 + i + 40 * k, 12)} {term} {mail} {prose(950 + i + k, 12)}" for k in range(times))

    texts = [beside(i, "lovelacia", "ada@mail.example", 3) for i in range(10)]
    texts += [beside(300 + i, "hopperia", "grace@mail.example", 1) for i in range(10)]
    texts += [texts[-1]] * 100 + [prose(5000 + i, 500) for i in range(20)]
    found = {r.term for r in personal_data.disclosing_terms(spark, table(spark, [*enumerate(texts)])).collect()}
    assert {"lovelacia", "hopperia"} <= found


def test_license_names_without_the_word_license():
    texts = {
        "distributed under the GPLv3": "gpl-3.0", "available under CC BY-SA 4.0": "cc-by-sa", "published under MPL 2.0": "mpl-2.0",
        "see the WTFPL": "wtfpl", "released under Expat": "mit", "Der See mit dem Boot": "",
        "This software is provided 'as-is', without any express or implied warranty. In no event will": "zlib",
    }
    assert {text: license_scan.scan(text)[5] for text in texts} == texts


def test_license_labels(spark):
    texts = ["Under the MIT license, mit license.", "Licensed under the Apache License, Version 2.0", None, "", "no terms",
             "GNU General Public License, version 3", "Licensed under CC BY-NC 4.0."]
    found = rows_by_id(license_scan.license_report(table(spark, [*enumerate(texts)])))
    assert (found[0].n_base, found[0].first_word, found[0].last_word, found[0].labels) == (2, 2, 4, "mit")
    assert (found[1].base_labels, found[1].labels) == ("apache", "apache,apache-2.0")
    assert all((found[i].n_base, found[i].first_word, found[i].labels, found[i].score) == (0, None, "", 0.0) for i in (2, 3, 4))
    assert found[5].base_labels == "gpl" and "gpl-3.0" in found[5].labels and found[6].labels == "cc-by-nc"


def test_article_text(spark, sf001):
    pages = read_table(spark, sf001, "pages")
    found = {r.page_id: r for r in main_text.page_texts(pages).collect()}
    for page in pages.collect():
        article = page.html[page.html.index("<article>") : page.html.index("</article>")]
        blocks = (" ".join(html.unescape(re.sub("<[^>]*>", "", b)).split()) for b in re.split("<p>|</p>|</h1>|<br>", article))
        assert found[page.page_id].text == "\n".join(filter(None, blocks))
        unmarked = page.html.replace("<article>", "<div>").replace("</article>", "</div>")
        assert main_text.extract(unmarked)[0] == found[page.page_id].text


def test_page_without_article_element():
    page = """<body><div id=top-menu><a href=/>Home</a></div><div class="text"><h1>A &amp; B</h1><p>First <b>bold</b>
    words<script>var p = "</p>";</script> here.<p>Second paragraph.</div><div class="reader-comments">Nice!</div>
    <form>Mail</form><footer>Imprint</footer>"""
    assert main_text.extract(page)[0] == "A & B\nFirst bold words here.\nSecond paragraph."
    assert main_text.extract(None) == main_text.extract("<nav>x</nav>") == ("", 0)


def test_names_that_only_mention_furniture():
    page = """<div class="site has-sidebar"><h2 id="related-work">Related work</h2><section id="search-methods"><p>Methods.</p>
    </section><div class="menu-items">Home</div><div id=sidebar>Links</div></div>"""
    assert main_text.extract(page)[0] == "Related work\nMethods."
    assert main_text.extract('<div class="sidebar"><p>Links</p><article><p>Text.</p></article></div>')[0] == "Text."


def test_many_cells_without_end_tags():
    for cells in ("<table>" + "<tr><td>x" * 100 + "</table>", "<dl>" + "<dt>x<dd>y" * 100 + "</dl>", "<div>" * 100):
        assert main_text.extract(f"<nav>{cells}</nav><article><p>Text.</p></article>")[0] == "Text."


def test_sections_around_a_long_paragraph_and_links():
    sources = "".join(f"<p><a href=/{i}>Source {i}</a></p>" for i in range(4))
    page = f"<h1><a href=/>Title</a></h1><p>{prose(1, 2000)}</p>{sources}<h2>Later</h2><p>{prose(2, 30)}</p><p>{prose(3, 30)}</p>"
    want = ["Title", prose(1, 2000), *(f"Source {i}" for i in range(4)), "Later", prose(2, 30), prose(3, 30)]
    assert main_text.extract(page)[0].split("\n") == want


def test_address_parts_with_many_leading_zeros():
    text = f"10.0.000.{'0' * 5000}1 and 10.0.0.{'0' * 5000}256"  # made up for the test
    assert personal_data.protected_values(text) == [("ip", 0, 5010)]


def test_long_texts_take_time_in_proportion():
    """Texts made up of thousands of addresses and keys; comparing all pairs of spans would take minutes."""
    addresses = " ".join(f"{prose(i, 2)} a{i}@mail.example" for i in range(30_000))
    keys = " ".join(f"password=Zq8Rw2Lx9Tn4{i:06d} plainwordsandmorewords" for i in range(20_000))
    start = time.process_time()
    assert sum(1 for _ in personal_data.context_terms(addresses)) > 30_000
    known = secret_scan.known_formats(keys)
    assert len(known) == 20_000
    assert not secret_scan.random_strings(keys, known, secret_scan.encoding(os.environ["TOKENIZER_DIR"]))
    assert time.process_time() - start < 60


def test_covered_characters():
    rng = random.Random(5)
    for _ in range(300):
        spans = [("x", s, s + rng.randint(1, 6)) for s in rng.choices(range(40), k=rng.randint(0, 6))]
        taken = {i for _, s, e in spans for i in range(s, e)}
        start = rng.randrange(40)
        end = start + rng.randint(1, 12)
        covered = Covered(spans)
        assert covered.touches(start, end) == bool(taken & set(range(start, end)))
        assert [i for s, e in covered.free(start, end) for i in range(s, e)] == [i for i in range(start, end) if i not in taken]


def test_terms_beside_values_equal_a_plain_count(spark, tmp_path):
    """Made-up addresses in three, two and many contexts, some of them copies."""
    texts = [f"{prose(i, 9)} kept{i % 3} ada{i % 5}@mail.example {prose(500 + i % 7, 9)}" for i in range(60)] * 2
    found = personal_data.beside_values(table(spark, [*enumerate(texts)]), str(tmp_path)).collect()
    near, contexts = Counter(), defaultdict(set)
    for text in texts:
        for value, term, count, context in personal_data.context_terms(text):
            near[value, term] += count
            contexts[value, term].add(tuple(context))

    def different(rows: set) -> bool:
        """Whether three of the contexts are pairwise no copies."""
        apart = lambda a, b: 2 * len({*a} & {*b}) < min(len({*a}), len({*b}))
        return any(apart(a, b) and apart(a, c) and apart(b, c) for a, b, c in combinations(rows, 3))

    want = {(*key, near[key]) for key, rows in contexts.items() if different(rows)}
    assert {(r.value, r.term, r.near) for r in found} == want and len(want) > 10


def test_license_bodies_outweigh_reserved_rights():
    bsd = """Copyright (c) 2020, A. Writer. All rights reserved. Redistribution and use in source and binary forms, with or
    without modification, are permitted. Redistributions of source code must retain the above copyright notice."""
    assert license_scan.scan(bsd)[5] == "bsd"
    assert license_scan.scan("Copyright 2020 A. Writer. All rights reserved.")[5] == "proprietary"
    apache = "you may not use this file except in compliance with the License."
    assert license_scan.scan(apache)[5] == "apache-2.0"


def test_license_keywords_stand_in_their_patterns():
    for keyword, _, pattern in license_scan.BODIES:
        assert keyword in pattern.replace("(?:", "").replace(")", ""), keyword


def test_empty_tables(spark):
    docs = table(spark, [])
    reports = [repetition.repetition_report(docs), secret_scan.secret_report(docs), license_scan.license_report(docs)]
    reports += [personal_data.personal_report(spark, docs), personal_data.sanitise(spark, docs)]
    assert [report.count() for report in reports] == [0] * 5


def test_line_blocks_find_the_text_between_short_lines():
    paragraphs = [prose(i, 40) for i in range(5)]
    body = "<div><h2>Heading</h2></div><div>" + "".join(f"<p>{p}</p>" for p in paragraphs) + "<p>End.</p></div>"
    page = f"<body><div>Welcome to this site</div>{body}<div>Copyright 2020 A. Writer</div></body>"
    assert main_text.extract(page)[0].split("\n") == ["Heading", *paragraphs, "End."]


def test_elements_inside_sentences_and_titles():
    assert main_text.extract("<p>One</p><svg/><p>Two</p><svg><text>no</text></svg><p>Three</p>")[0] == "One\nTwo\nThree"
    assert main_text.extract("<p>Let <math><mi>x</mi><annotation>x</annotation></math> be.</p>")[0] == "Let x be."
    for header in ("<header>", '<header class="entry-header">', '<div class="entry-header">'):
        end = header.split()[0].strip("<>")
        assert main_text.extract(f"<article>{header}<h1>Title</h1></{end}><p>Text.</p></article>")[0] == "Title\nText."
    start = time.process_time()
    assert main_text.extract("<p>a</p>" + "<iframe/>" * 100_000)[0] == "a"
    assert time.process_time() - start < 20
