"""Quality rules, URL filter, mixing and private data on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from marketstar import jobs
from marketstar.llm import mixing, pii, quality, queries, url_filter

DOCS = "doc_id long, text string, source string, kept string"  # `kept` clashes with a result column
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(3, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    rows = [(i, prose(rng, 80), "a" if i % 3 else "b", "x") for i in range(30)]
    rows += [(30, None, "a", None), (31, "", None, None), (32, "one two three " * 40, "a", None),
             (33, "# " * 60 + prose(rng, 60), "a", None), (34, "same line\n" * 3 + "\x0b\n" + prose(rng, 9000), None, None),
             (0, rows[0][1], "b", "x"), (None, prose(rng, 70), "c", None)]
    return spark.createDataFrame(rows, DOCS)


def test_quality_measures_equal_a_plain_count(docs):
    got = {r.doc_id: r for r in quality.judge(docs).collect()}
    for row in docs.collect():
        words = WORD.findall(row.text or "")
        grams = Counter(zip(words, words[1:], words[2:]))
        covered = {k + j for k in range(len(words) - 2) if grams[tuple(words[k:k + 3])] > 1 for j in range(3)}
        lines = [x for x in (row.text or "").split("\n") if WORD.search(x)]
        r = got[row.doc_id]
        assert (r.n_words, r.n_repeat_words, r.n_dup_lines) == (len(words), len(covered), len(lines) - len(set(lines)))
        assert r.word_chars == sum(map(len, words))
    assert [i for i, r in got.items() if not r.kept] == [i for i in got if i in (30, 31, 32, 33)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert quality.judge(none).count() == 0
    assert mixing.mix(none).count() == 0
    assert pii.find_private_data(none).count() == 0


def test_mix_meets_its_budgets(docs):
    rows = mixing.mix(docs).collect()
    total, by_source = sum(r["size"] for r in rows), {}
    for r in rows:
        assert 0 <= r.taken <= 3 * r["size"]
        by_source.setdefault(r.source, [r.target, 0, r.source_size])[1] += r.taken
    assert abs(sum(t for t, *_ in by_source.values()) - total) < 1e-6 * total
    for target, taken, size in by_source.values():
        assert target <= 3 * size + 1e-6 and abs(target - taken) <= 1
    again = mixing.mix(docs.repartition(5)).collect()
    key = lambda r: (str(r.doc_id), str(r.source), r.taken)
    assert sorted(map(key, rows)) == sorted(map(key, again))


def test_rules_come_before_the_classifier(spark):
    urls = ["http://WWW.Good.example.com/en/1?x", "https://m.casino-bonus.example.org/a", "https://poker.example.com/x",
            "no scheme", None, "x://", "https://library.example.org/en/#a", "ftp://evil.net/es/1", "ftp://evil.net/es"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [("allow", "com/"), ("block", "net/es/")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict)
           for r in url_filter.judge(pages, rules, url_filter.train(url_filter.labelled_urls(spark))).collect()}
    assert got == {0: ("www.good.example.com", "/en/1", "com/", "allow"), 1: ("m.casino-bonus.example.org", "/a", None, "block"),
                   2: ("poker.example.com", "/x", "com/", "allow"), 3: ("", "", None, "allow"), 4: ("", "", None, "allow"),
                   5: ("", "", None, "allow"), 6: ("library.example.org", "/en/", None, "allow"),
                   7: ("evil.net", "/es/1", "net/es/", "block"), 8: ("evil.net", "/es", None, got[8][3])}


# Invented for the test: none of these addresses, numbers or keys is real.
PRIVATE = {
    "a é mail@a.example.com, b": [("email", "mail@a.example.com")],
    "x@y x@a.b%c@d.e": [("email", "x@a.b"), ("email", "%c@d.e")],
    "at 10.0.0.255 not 10.0.0.256 but 1.2.3.4.5.6.7.8": [("ip", "10.0.0.255"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8")],
    "card 4111 1111 1111 1111 or 4111111111111112": [("card", "4111 1111 1111 1111")],
    "call +1 (202) 555-0100 now": [("phone", "+1 (202) 555-0100")],
    'token = "8f40a6af40009d6a464f8895924c39cf8cf69077" x': [("secret", "8f40a6af40009d6a464f8895924c39cf8cf69077")],
    "the chapter2 of windows11 and covid-19 notes": [],
}


def test_private_data_is_found_in_place_and_redacted(spark):
    rows = [(i, t) for i, t in enumerate([*PRIVATE, None, "", "1 " * 50_000 + "a" * 50_000])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in pii.find_private_data(docs).collect()}
    for i, text in rows:
        assert [(k, text[a:b]) for k, a, b in found[i]] == PRIVATE.get(text, [])
    clean = {r.doc_id: r.text for r in pii.redact(docs).collect()}
    assert clean[0] == "a é [EMAIL], b" and clean[4] == "call [PHONE] now" and clean[6] == rows[6][1]
    assert clean[7] is None and clean[8] == ""


def test_url_classifier_on_unseen_names_in_a_used_session(spark, data_root):
    jobs.raw_load(spark, f"{data_root}/sf0.001").collect()
    bad = ("gambling-tips big-lotteries megajackpots casinoroyal viagras adtracking betting24 sportwetten24 torrentz "
           "onlinepoker freeslots pharmacies").split()
    good = ("betterhomes sexton-school essex-council gardeners libraries tractor-parts pilsner accounting historians "
            "scientist musicians mountain-bikes bakery zoo tionthe therward").split()
    assert not set(bad + good) & {*url_filter.UNWANTED, *url_filter.ORDINARY}
    pages = spark.createDataFrame([(i, f"https://{h}.example.org/fr/55", "x") for i, h in enumerate(bad + good)],
                                  "page_id long, url string, verdict string")
    model = url_filter.train(url_filter.labelled_urls(spark))
    got = {r.page_id: r.verdict for r in url_filter.judge(pages, (), model).collect()}
    right = sum((got[i] == "block") == (i < len(bad)) for i in got)
    assert right >= 0.9 * len(got)
    assert url_filter.judge(pages.limit(0), queries.URL_RULES, model).count() == 0


def test_hosts_far_better_than_the_corpus_have_soft_failures_pardoned(spark):
    # Made-up documents; those with many signs fail a soft rule, the short ones a hard rule.
    fine = " ".join(f"word{i}" for i in range(60))
    signs, short = fine + " #" * 20, "too short"
    texts = {"good": [fine] * 299 + [signs, short], "bad": [fine] * 60 + [signs] * 40, None: [fine] * 9 + [signs]}
    rows = [(i, host, text) for i, (host, text) in enumerate((h, t) for h, own in texts.items() for t in own)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    kept = {r.doc_id for r in quality.judge(docs).filter("kept").collect()}
    assert kept == {i for i, host, text in rows if text == fine or (host == "good" and text == signs)}
    assert {r.doc_id for r in quality.judge(docs, tolerated_share=0).filter("kept").collect()} == {
        i for i, _, text in rows if text == fine}
