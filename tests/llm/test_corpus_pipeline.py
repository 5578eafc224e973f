"""The corpus steps on documents without ids and with repeated ones; all texts are made up."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from marketstar.llm import mixing

DOCS = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    return [" ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(3, 8))) for _ in range(60 + 10 * i))
            for i in range(8)]


def left(step, spark, rows, folder=""):
    docs = spark.createDataFrame([(*r, "a") for r in rows], DOCS)
    out = step(spark, docs, folder)
    assert out.columns == docs.columns
    return Counter((r.doc_id, r.text) for r in out.collect())


def test_a_rejected_document_takes_no_other_with_it(spark, texts, tmp_path):
    good = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[2])]
    assert left(corpus_pipeline.drop_low_quality, spark, [*good, (None, "short"), (7, "short")]) == Counter(good)
    spark.createDataFrame([(1, texts[3])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert left(corpus_pipeline.drop_benchmark_text, spark, [*good, (None, texts[3]), (7, texts[3])],
                str(tmp_path)) == Counter(good)


def test_one_near_duplicate_stays_whatever_the_ids(spark, texts):
    rows = [(None, texts[0]), (None, texts[0]), (7, texts[1]), (7, texts[1]), (7, texts[2]),
            (None, texts[3]), (9, texts[3] + " end"), (8, texts[3]), (None, None), (None, None)]
    assert left(corpus_pipeline.drop_near_duplicates, spark, rows) == Counter(
        [(None, texts[0]), (7, texts[1]), (7, texts[2]), (8, texts[3]), (None, None), (None, None)])


def test_documents_without_ids_meet_the_budgets(spark, texts):
    docs = spark.createDataFrame([(None, t, "ab"[i % 2]) for i, t in enumerate(texts)], DOCS)
    want = {r.source: int(r.target) for r in mixing.mix(docs).collect()}
    got = Counter()
    for r in corpus_pipeline.mix_sources(spark, docs, "").collect():
        got[r.source] += len(r.text.split())
    assert got == want
