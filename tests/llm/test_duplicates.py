"""Near duplicates, repeated passages and benchmark text against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest

from marketstar.llm import decontamination, near_dedup, repeats
from marketstar.llm.components import connected_components


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    texts = [words(rng, rng.randint(20, 200)) for _ in range(40)]
    for _ in range(80):  # copies with some words changed
        copy = list(rng.choice(texts[:15]))
        for _ in range(rng.choice([0, 1, 2, 6])):
            copy[rng.randrange(len(copy))] = "changed"
        texts.append(copy)
    shared = words(rng, 60)
    for t in texts[20:40:3]:
        t[5:5] = shared
    out = [(i, " ".join(t)) for i, t in enumerate(texts)]
    rng.shuffle(out)
    return out + [(500, None), (501, ""), (502, " \n"), (503, "two words"), (504, "Two  WORDS"), (None, out[0][1]), out[1]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # component_id clashes with a result column.
    return spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, component_id int")


@pytest.mark.parametrize("at_once", [near_dedup.SLICE_SHINGLES, 100])
def test_groups_equal_all_pairs(docs, rows, monkeypatch, at_once):
    monkeypatch.setattr(near_dedup, "SLICE_SHINGLES", at_once)
    sets = {}
    for i, t in rows:
        w = (t or "").lower().split()
        if i is not None:
            sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    least = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    got = near_dedup.near_duplicates(docs).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == least
    assert all(r.kept == (r.doc_id == r.component_id) for r in got if r.doc_id is not None)


def test_documents_like_one_member_of_a_large_group(spark):
    """Each of the last 60 documents is close enough to very few of the 3,000 copies."""
    rng = random.Random(5)
    base = [f"w{i}" for i in range(200)]
    copies = []
    for i in range(3000):
        copy = list(base)
        for place in rng.sample(range(5, 195), 2):
            copy[place] = f"c{i}"
        copies.append(copy)
    for i in range(60):
        near = list(rng.choice(copies))
        for place in (20 + i, 90 + i, 199 - i // 2):
            near[place] = f"n{i}"
        copies.append(near)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(copies)], "doc_id long, text string")
    got = near_dedup.near_duplicates(docs.repartition(8)).groupBy("component_id").count().collect()
    assert [tuple(r) for r in got] == [(0, len(copies))]


def test_near_copies_of_very_long_texts(spark):
    """Two texts of over a million words each share nine tenths of their shingles."""
    text = lambda start, changed: " ".join(map(str, [*range(start, start + 1_000_000), *range(changed, changed + 60_000)]))
    texts = [text(0, 2_000_000), text(0, 3_000_000), text(5_000_000, 4_000_000)]
    got = near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {0: 0, 1: 0, 2: 2}


def test_large_regions_are_cut_between_distant_neighbours(monkeypatch):
    monkeypatch.setattr(near_dedup, "REGION_DOCS", 4)
    common = np.array([9, 9, 3, 9, 9, 9, 9, 4, 9])
    cut = list(near_dedup._regions_of(common, np.ones(10, int), 3))
    assert cut[0] == (0, 3) and cut[-1][1] == 10
    assert all(b - a <= 4 for a, b in cut) and [a for a, _ in cut[1:]] == [b for _, b in cut[:-1]]


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (5, 5), (None, 3)], "a long, b long")
    got = {r.node: r.root for r in connected_components(edges, "a", "b").collect()}
    assert got == {**{i: 0 for i in range(1, 61)}, 101: 100}


@pytest.mark.parametrize("chunk", [1 << 21, 1 << 10])
def test_repeated_passages_equal_a_scan(docs, rows, monkeypatch, chunk):
    monkeypatch.setattr(repeats, "_CHUNK", chunk)
    starts: dict[bytes, int] = {}
    for i, t in rows:
        b = (t or "").encode()
        for p in range(len(b) - 49):
            if i is not None:
                starts[b[p:p + 50]] = min(i, starts.get(b[p:p + 50], i))
    want = []
    for i, t in rows:
        b = (t or "").encode()
        gone = [False] * len(b)
        for p in range(len(b) - 49):
            if i is not None and starts[b[p:p + 50]] < i:
                gone[p:p + 50] = [True] * 50
        want.append((str(i), len(b), sum(gone), bytes(x for x, g in zip(b, gone) if not g)))
    got = [(str(r.doc_id), r.n_bytes, r.n_removed, bytes(r.kept)) for r in repeats.remove_repeats(docs).collect()]
    assert sorted(got) == sorted(want)


def test_benchmark_phrases_and_moved_words(spark):
    rng = random.Random(3)
    item, other = words(rng, 20), ["short", "item"]
    moved = item[:6] + ["inserted"] + item[6:]
    docs = [(1, " ".join(words(rng, 30) + item + words(rng, 5))), (2, "a SHORT, item b"), (3, None), (4, " ".join(moved)),
            (5, " ".join(words(rng, 50))), (5, ""), (6, " ".join(item[:12]))]
    found = decontamination.find_benchmark_text(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame([(10, " ".join(item)), (9, " ".join(other)), (None, "a b"), (8, None)], "item_id long, text string"))
    got = {(r.doc_id, r.n_words): (r.n_hit, r["items"], r.near_items, r.contaminated) for r in found.collect()}
    assert got[1, 55] == (20, ["10"], ["10"], True)
    assert got[2, 4][:2] == (2, ["9"])
    assert got[4, 21] == (14, ["10"], ["10"], True)
    assert got[3, 0] == got[5, 0] == (0, [], [], False) and got[5, 50][0] == got[6, 12][0] == 0
