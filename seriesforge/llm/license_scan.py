"""License scan with ordered signature rules.

Each license family has a name pattern; a few phrase templates turn every name
into signatures of different strength (an SPDX tag, a grant, a reference, a
bare title), and full-text signatures recognise license bodies.  Rules run
only on texts that hold their keyword.  Where detections overlap, one that
lies inside the interval of a stronger or longer detection is dropped.
"""

from __future__ import annotations

import functools
import re
from bisect import bisect_right
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesforge.llm.text import per_text, plain_words

#: Phrases that always count, with their labels.
PHRASES = {
    (b"mit", b"license"): "mit",
    (b"apache", b"license"): "apache",
    (b"general", b"public", b"license"): "gpl",
}

#: Keyword, label and name pattern of each license family, over lower-cased words joined by one space.
#: A keyword stands in every match of its pattern; one with outer spaces is a whole word.
NAMES = [
    ("apache", "apache-2.0", r"apache(?: software)?(?: license)?(?: version)? 2(?: 0)?"),
    ("apache", "apache-1.1", r"apache(?: software)?(?: license)?(?: version)? 1 1"),
    ("apache", "apache-1.0", r"apache(?: software)?(?: license)?(?: version)? 1 0"),
    (" mit ", "mit-0", r"mit(?: no attribution| 0)"),
    (" mit ", "mit", r"mit"),
    (" expat ", "mit", r"expat"),
    ("bsd", "bsd-2-clause", r"(?:bsd 2 clause|simplified bsd|freebsd|2 clause bsd)"),
    ("bsd", "bsd-3-clause", r"(?:bsd 3 clause|new bsd|modified bsd|revised bsd|3 clause bsd)"),
    ("bsd", "bsd-4-clause", r"(?:bsd 4 clause|original bsd|4 clause bsd)"),
    ("bsd", "0bsd", r"(?:0bsd|zero clause bsd|bsd zero clause)"),
    ("affero", "agpl-3.0", r"(?:gnu )?affero general public license(?: version| v)?(?: 3(?: 0)?)?"),
    ("agpl", "agpl-3.0", r"(?:gnu )?agpl ?v?3(?: 0)?"),
    ("lesser", "lgpl-2.1", r"(?:gnu )?lesser general public license(?: version| v)? 2 1"),
    ("lesser", "lgpl-3.0", r"(?:gnu )?lesser general public license(?: version| v)? 3(?: 0)?"),
    ("library general", "lgpl-2.0", r"(?:gnu )?library general public license(?: version| v)?(?: 2(?: 0)?)?"),
    ("lgpl", "lgpl-2.1", r"(?:gnu )?lgpl ?v?2 1"),
    ("lgpl", "lgpl-3.0", r"(?:gnu )?lgpl ?v?3(?: 0)?"),
    ("general public", "gpl-2.0", r"(?:gnu )?general public license(?: version| v)? 2(?: 0)?"),
    ("general public", "gpl-3.0", r"(?:gnu )?general public license(?: version| v)? 3(?: 0)?"),
    ("gpl", "gpl-2.0", r"(?:gnu )?gpl ?v?2(?: 0)?"),
    ("gpl", "gpl-3.0", r"(?:gnu )?gpl ?v?3(?: 0)?"),
    ("free documentation", "gfdl-1.3", r"(?:gnu )?free documentation license(?: version)?(?: 1 [123])?"),
    ("mozilla", "mpl-1.1", r"mozilla public license(?: version)? 1 1"),
    ("mozilla", "mpl-2.0", r"mozilla public license(?: version)? 2(?: 0)?"),
    ("mpl", "mpl-2.0", r"mpl 2(?: 0)?"),
    ("eclipse", "epl-1.0", r"eclipse public license(?: version| v)? 1(?: 0)?"),
    ("eclipse", "epl-2.0", r"eclipse public license(?: version| v)? 2(?: 0)?"),
    ("eclipse", "edl-1.0", r"eclipse distribution license(?: version| v)?(?: 1(?: 0)?)?"),
    ("common development", "cddl-1.0", r"common development and distribution license(?: version)?(?: 1 [01])?"),
    ("common public", "cpl-1.0", r"common public license(?: version)?(?: 1 0)?"),
    ("common public attribution", "cpal-1.0", r"common public attribution license(?: version)?(?: 1 0)?"),
    ("boost", "bsl-1.0", r"boost software license(?: version)?(?: 1 0)?"),
    ("business source", "busl-1.1", r"business source license(?: version)?(?: 1 1)?"),
    ("server side", "sspl-1.0", r"server side public license(?: version)?(?: 1)?"),
    ("elastic", "elastic-2.0", r"elastic license(?: version)?(?: 2(?: 0)?)?"),
    (" isc ", "isc", r"isc"),
    ("internet systems consortium", "isc", r"internet systems consortium"),
    ("zlib", "zlib", r"zlib(?: libpng)?"),
    ("libpng", "libpng-2.0", r"libpng(?: license)?(?: version)? 2(?: 0)?"),
    ("artistic", "artistic-1.0", r"(?:perl )?artistic license(?: version)? 1(?: 0)?"),
    ("artistic", "artistic-2.0", r"(?:perl )?artistic license(?: version)? 2(?: 0)?"),
    ("academic", "afl-3.0", r"academic free license(?: version| v)?(?: 3 0)?"),
    ("open software", "osl-3.0", r"open software license(?: version| v)?(?: 3 0)?"),
    ("microsoft public", "ms-pl", r"microsoft public license"),
    ("microsoft reciprocal", "ms-rl", r"microsoft reciprocal license"),
    ("python software", "python-2.0", r"python software foundation(?: license)?(?: version)?(?: 2)?"),
    ("ruby", "ruby", r"ruby license"),
    ("php", "php-3.01", r"php license(?: version)?(?: 3 01)?"),
    ("open font", "ofl-1.1", r"(?:sil )?open font license(?: version)?(?: 1 1)?"),
    ("unlicense", "unlicense", r"unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl(?: version)?(?: 2)?"),
    ("european union", "eupl-1.2", r"european union public licen[cs]e(?: version| v)?(?: 1 [12])?"),
    ("universal permissive", "upl-1.0", r"universal permissive license(?: version| v)?(?: 1 0)?"),
    ("postgresql", "postgresql", r"postgresql license"),
    ("ncsa", "ncsa", r"(?:university of illinois )?ncsa(?: open source)?"),
    ("open database", "odbl-1.0", r"open database license(?: version| v)?(?: 1 0)?"),
    ("cc0", "cc0-1.0", r"(?:creative commons )?cc0(?: 1 0)?(?: universal)?"),
    ("by nc nd", "cc-by-nc-nd", r"(?:creative commons |cc )by nc nd(?: [1-4] [05])?"),
    ("by nc sa", "cc-by-nc-sa", r"(?:creative commons |cc )by nc sa(?: [1-4] [05])?"),
    ("by nc", "cc-by-nc", r"(?:creative commons |cc )by nc(?! nd| sa)(?: [1-4] [05])?"),
    ("by nd", "cc-by-nd", r"(?:creative commons |cc )by nd(?: [1-4] [05])?"),
    ("by sa", "cc-by-sa", r"(?:creative commons |cc )by sa(?: [1-4] [05])?"),
    ("cc by", "cc-by", r"cc by(?! nc| nd| sa)(?: [1-4] [05])?"),
    ("creative commons", "cc-by", r"creative commons attribution(?! non| no | share)(?: [1-4] [05])?"),
    ("creative commons", "cc-by-sa", r"creative commons attribution share ?alike(?: [1-4] [05])?"),
    ("creative commons", "cc-by-nc", r"creative commons attribution non ?commercial(?! share| no )(?: [1-4] [05])?"),
    ("creative commons", "cc-by-nc-sa", r"creative commons attribution non ?commercial share ?alike(?: [1-4] [05])?"),
    ("creative commons", "cc-by-nd", r"creative commons attribution no ?deriv(?:atives|s)(?: [1-4] [05])?"),
]

#: Strength from which a mention grants a license.
GRANT = 0.9
#: Strength of a bare reference such as "see the ...".
REFERENCE = 0.5

#: Strength and phrase around a name, strongest first.
TEMPLATES = [
    (1.0, r"spdx license identifier {name}(?: only| or later)?"),
    (0.9, r"(?:licensed|released|distributed|published|available|redistribute it and or modify it|provided)"
          r" (?:under|using|subject to) (?:the )?(?:terms (?:and conditions )?of )?(?:the )?{name}(?: licen[cs]e)?"),
    (0.7, r"(?:the )?{name} licen[cs]e"),
    (0.7, r"licen[cs]e (?:is )?(?:the )?{name}"),
    (REFERENCE, r"(?:see|read|refer to|copy of) (?:the )?{name}"),
]

#: Strength of a license's full name by itself.
TITLE = 0.6

#: Label of texts that reserve all rights; a license granted beside it takes its place.
RESERVED = "proprietary"

#: Keyword, label and telling words of license bodies.
BODIES = [
    ("permission is hereby granted", "mit", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("permission to use", "isc", r"permission to use copy modify and or distribute this software for any purpose"),
    ("redistribution and use", "bsd", r"redistribution and use in source and binary forms with or without modification"),
    ("neither the name", "bsd-3-clause", r"neither the name of .{1,120}? nor the names of its contributors"),
    ("unencumbered", "unlicense", r"this is free and unencumbered software released into the public domain"),
    ("this software is provided as is", "zlib", r"this software is provided as is without any express or implied warranty in no event"),
    ("public domain", "public-domain", r"(?:released|dedicated|placed) (?:in|in to|into|to) the public domain"),
    ("all rights reserved", RESERVED, r"copyright .{1,120}? all rights reserved"),
    ("deal in the software", "mit", r"deal in the software without restriction including without limitation the rights to use"),
    ("must retain the above copyright notice", "bsd", r"redistributions of source code must retain the above copyright notice"),
    ("all advertising materials", "bsd-4-clause", r"all advertising materials mentioning features or use of this software must display"),
    ("must not be misrepresented", "zlib", r"the origin of this software must not be misrepresented"),
    ("contributor hereby grants", "apache-2.0", r"subject to the terms and conditions of this license each contributor hereby grants to you a perpetual worldwide"),
    ("except in compliance with the license", "apache-2.0", r"you may not use this file except in compliance with the license"),
    ("free software foundation", "gpl", r"terms of the gnu general public license as published by the free software foundation"),
    ("free software foundation", "lgpl", r"terms of the gnu (?:lesser|library) general public license as published by the free software foundation"),
    ("free software foundation", "agpl", r"terms of the gnu affero general public license as published by the free software foundation"),
    ("take away your freedom", "gpl", r"licenses for most software are designed to take away your freedom to share and change it"),
    ("copyleft license for software", "gpl-3.0", r"gnu general public license is a free copyleft license for software and other kinds of works"),
    ("remote network interaction", "agpl-3.0", r"remote network interaction use with the gnu general public license"),
    ("source code form is subject", "mpl-2.0", r"this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("accompanying materials", "epl", r"accompanying materials are made available under the terms of the eclipse public license"),
    ("person or organization", "bsl-1.0", r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("font software", "ofl-1.1", r"any person obtaining a copy of the font software to use study copy merge embed modify"),
    ("waives", "cc0-1.0", r"affirmer hereby overtly fully permanently irrevocably and unconditionally waives"),
    ("do what the fuck you want to", "wtfpl", r"you just do what the fuck you want to"),
]

#: Keywords that are also everyday words ("See mit" is German for "lake with"): a bare reference to them
#: counts only in a text that speaks of licenses.
EVERYDAY = {" mit "}

RESULT = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
    "detections array<struct<label:string,first_word:long,end_word:long,strength:double>>"
)


class Rule(NamedTuple):
    priority: int
    strength: float
    keyword: str
    label: str
    pattern: re.Pattern


class Detection(NamedTuple):
    label: str
    start: int
    end: int
    strength: float


@functools.cache
def rules() -> list[Rule]:
    """All signature rules, strongest first; within one strength in the order of ``NAMES``."""
    listed = [(1.0, keyword, label, body) for keyword, label, body in BODIES]
    listed += [(s, keyword, label, t.format(name=name)) for s, t in TEMPLATES for keyword, label, name in NAMES]
    listed += [(TITLE, keyword, label, name) for keyword, label, name in NAMES if "license" in name and "(?: license)" not in name]
    listed.sort(key=lambda rule: -rule[0])
    return [Rule(i, s, k, label, re.compile(rf"(?<!\S){p}(?!\S)")) for i, (s, k, label, p) in enumerate(listed)]


def phrase_places(words: list[bytes]) -> list[tuple[int, str]]:
    """Start word and label of every place where a phrase of ``PHRASES`` stands."""
    found, at = [], -1
    for _ in range(words.count(b"license")):
        at = words.index(b"license", at + 1)
        for phrase, label in PHRASES.items():
            start = at + 1 - len(phrase)
            if start >= 0 and tuple(words[start : at + 1]) == phrase:
                found.append((start, label))
    return found


def detect(words: list[bytes]) -> list[Detection]:
    """Signature detections that no stronger or longer detection contains, by position."""
    text = b" ".join(words).decode("utf-8", "replace")
    padded = f" {text} "
    present = {keyword for keyword in {rule.keyword for rule in rules()} if keyword in padded}
    unclear = set() if "licen" in text else EVERYDAY
    hits = [
        (rule.priority, m.start(), m.end(), rule)
        for rule in rules() if rule.keyword in present and not (rule.strength == REFERENCE and rule.keyword in unclear)
        for m in rule.pattern.finditer(text)
    ]
    if any(rule.strength >= GRANT and rule.label != RESERVED for *_, rule in hits):
        hits = [hit for hit in hits if hit[3].label != RESERVED]
    if not hits:
        return []
    starts = [0, *accumulate(len(word) + 1 for word in text.split(" "))]
    reach, kept = -1, []
    for _, start, end, rule in sorted(hits, key=lambda h: (h[1], -h[2], h[0])):
        if end > reach:  # else an earlier start already reaches as far
            reach = end
            kept.append(Detection(rule.label, bisect_right(starts, start) - 1, bisect_right(starts, end), rule.strength))
    return kept


def scan(text: str | None) -> tuple:
    """The fields of ``RESULT`` for one text."""
    words = plain_words(text)
    places = phrase_places(words)
    found = detect(words)
    base = {label for _, label in places}
    strengths = [d.strength for d in found] + [0.7] * bool(places)
    return (
        len(words), len(places), places[0][0] if places else None, places[-1][0] if places else None,
        ",".join(sorted(base)), ",".join(sorted(base | {d.label for d in found})), max(strengths, default=0.0),
        [tuple(d) for d in found],
    )


def licenses(text: Column) -> Column:
    """License mentions of a text column, as a struct with the fields of ``RESULT``.

    Positions count words from 0.  ``score`` is the strength of the strongest
    mention, 0 without any.  A null or empty text has no words and no mentions;
    without a phrase ``first_word`` and ``last_word`` are null.
    """
    return per_text(text, RESULT, scan)


def license_report(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, phrase counts and places, labels and score.

    Repeated rows each give a row; an empty table gives none.
    """
    return docs.select("doc_id", licenses(F.col("text")).alias("s")).select("doc_id", "s.*").drop("detections")
