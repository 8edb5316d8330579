"""URL verdicts on held-out URLs, and benchmark matches against a window-by-window search."""

import hashlib

from pyspark.sql import functions as F

from seriesforge.llm import decontamination as D
from seriesforge.llm import url_filter as U
from seriesforge.llm.text import plain_words
from seriesforge.sources.storage import read_table
from tests.llm.made_up import prose, table


def test_rules_and_parts(spark):
    urls = ["HTTP://A.Example.ORG/es/x?y", "https://example.org/en/12#z", "x://b.com/fr/", "x://com/de/1", "x://notorg/", None,
            "no scheme", "x://org", "x://w.net/p://q"]
    pages = spark.createDataFrame([*enumerate(urls)], "page_id long, url string")
    found = {r.page_id: tuple(r)[1:] for r in U.filter_urls(pages).collect()}
    assert found[0] == ("a.example.org", "/es/x", "example.org/es/", "block")
    assert found[1] == ("example.org", "/en/12", "example.org/en/1", "block")
    assert found[2][2:] == ("com/fr/", "allow") and found[3][2:] == ("com/de/", "block")
    assert all(found[i][2] is None and found[i][3] in ("allow", "block") for i in (4, 5, 6, 7, 8))
    assert found[5][:2] == found[6][:2] == ("", "") and found[8][:2] == ("w.net", "/p://q")
    assert U.filter_urls(pages.limit(0)).count() == 0


def test_held_out_accuracy(spark, data_root):
    host, path = U.host_and_path(F.col("url"))
    urls = read_table(spark, f"{data_root}/sf0.1", "pages").select(host.alias("host"), path.alias("path"))
    rule = U.matching_rule(F.col("host"), F.col("path"), U.SITE_RULES)
    known = urls.withColumn("verdict", rule["verdict"]).where("verdict is not null").distinct()
    held_out = F.pmod(F.xxhash64("path"), F.lit(5)) == 0
    judged = U.judge_urls(known.where(held_out), U.fit_verdicts(known.where(~held_out)))
    assert judged.agg(F.avg((F.col("verdict") == F.col("learned")).cast("double"))).first()[0] > 0.95


def test_accuracy_on_held_out_labelled_urls(spark):
    """Each fifth of the URLs labelled by hand is judged by what the others teach; no rule is involved."""
    urls = U.labelled_urls(spark).withColumn("_fold", F.pmod(F.xxhash64("host"), F.lit(5)))
    right = 0
    for fold in range(5):
        judged = U.judge_urls(urls.where(F.col("_fold") == fold), U.fit_verdicts(urls.where(F.col("_fold") != fold)))
        right += judged.where("verdict = learned").count()
    assert right >= 0.9 * urls.count()


def test_ngrams_equal_plain_slices(spark):
    hosts = ["a.example.com", "", "x", "é.net"]
    rows = spark.createDataFrame([(h, f"/{h}/1") for h in hosts], "host string, path string")
    for row in rows.select("host", "path", U.character_ngrams(F.col("host"), F.col("path")).alias("grams")).collect():
        want = []
        for prefix, value in (("h", f"^{row.host}$"), ("p", f"^{row.path}$")):
            for n in U.NGRAM_LENGTHS:
                want += [prefix + value[i : i + n] for i in range(max(len(value) - n + 1, 1))]
        assert row.grams == want


def windows_found(text: str | None, items: list[tuple]) -> tuple[int, set[int], set[str]]:
    words, hit, found = plain_words(text), set(), set()
    for item_id, item in items:
        own = plain_words(item)
        n = min(len(own), 10)
        wanted = {tuple(own[k : k + n]) for k in range(len(own) - n + 1)} if own else set()
        places = [k for k in range(len(words) - n + 1) if tuple(words[k : k + n]) in wanted] if own else []
        hit |= {k + j for k in places for j in range(n)}
        found |= {str(item_id)} if places else set()
    return len(words), hit, found


def test_matches_equal_window_search(spark, sf0001, monkeypatch):
    items = [(1, prose(1, 30)), (2, prose(2, 10)), (3, "Rare-word here"), (4, None), (5, " ,"), (6, "solo"), (1, prose(1, 30))]
    texts = [None, "", prose(3, 50), f"{prose(4, 20)} {prose(1, 30).upper()} x {prose(1, 30)}", prose(1, 9), prose(1, 10),
             f"{prose(2, 9)} {prose(2, 10)}", "a rare word, here", "rare word", "solo solo", "b solo"]
    real = read_table(spark, sf0001, "benchmark").select("item_id", "text").collect()
    docs = [r.text for r in read_table(spark, sf0001, "documents").select("text").collect()]
    monkeypatch.setattr(D, "BLOCK_BYTES", 9000)  # several blocks
    for own, listed in ((texts, items), (docs, [tuple(r) for r in real])):
        benchmark = spark.createDataFrame(listed, "item_id long, text string")
        found = {r.doc_id: r for r in D.contamination_report(table(spark, [*enumerate(own)]), benchmark).collect()}
        for i, text in enumerate(own):
            n, hit, ids = windows_found(text, listed)
            digest = hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest()
            assert tuple(found[i])[1:] == (n, len(hit), len(ids), digest, bool(hit)), i
    kept = D.drop_contaminated(table(spark, [*enumerate(texts)]), spark.createDataFrame(items, "item_id long, text string"))
    assert "_row" not in kept.columns and {r.doc_id for r in kept.collect()} == {0, 1, 2, 4, 8}
