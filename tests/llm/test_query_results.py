"""The corpus queries against plain Python over small tables; all texts are made up."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter
from itertools import accumulate, product

import pytest
import sentencepiece
from tokenizers import Tokenizer

from marketstar.llm import queries

DOCS = "doc_id long, text string, source string, kept string"


def prose(rng: random.Random, n: int, letters: str = "abcd") -> str:
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(1, 4))) for _ in range(n))


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def folder_of(spark, root, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return str(root)


@pytest.fixture(scope="module")
def benchmark_folder(spark, tmp_path_factory):
    rng = random.Random(3)
    items = [(f"q{i}", prose(rng, n)) for i, n in enumerate((40, 13, 14, 5, 1, 30))]
    items += [("empty", ""), ("none", None), (None, prose(rng, 20)), ("q0", prose(rng, 15))]
    texts = [t for _, t in items if t]
    docs = [(i, prose(rng, 60) + " " + " ".join(rng.choice(texts).upper().split()[:rng.randint(1, 30)]), "a", "x")
            for i in range(120)]
    docs += [(900, None, None, None), (901, "", "a", None), (902, " -- ", "a", None),
             (903, prose(rng, 40_000) + ". " + texts[0], "a", None), (904, texts[0], "b", None), (904, texts[0], "b", None)]
    return folder_of(spark, tmp_path_factory.mktemp("benchmark"), documents=(docs, DOCS),
                     benchmark=(items, "item_id string, text string")), docs, items


def test_benchmark_hits(spark, benchmark_folder):
    folder, docs, items = benchmark_folder
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")
    windows: dict[tuple, set] = {}
    for item, text in items:
        w = word.findall(lower(text))
        for k in range(max(len(w) - 12, 1) if w else 0):
            windows.setdefault(tuple(w[k:k + 13]), set()).add(item)
    want = []
    for doc_id, text, *_ in docs:
        w, hit, found = word.findall(lower(text)), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if (names := windows.get(tuple(w[k:k + n]))) is not None:
                    hit |= set(range(k, k + n))
                    found |= names - {None}
        want.append((doc_id, len(w), len(hit), len(found), sha(",".join(sorted(found))),
                     bool(hit) and 20 * len(hit) >= len(w)))
    got = queries.benchmark_hits(spark, folder).select(
        "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated").collect()
    assert sorted(map(tuple, got)) == sorted(want)


ODD_TEXTS = [None, "", " ", "\n\n  x", "café café ́x", "<|endoftext|>a</s> <s>[INST]", "▁ piece", "=-" * 3000,
             "a" * 5000, " " * 3000 + "end", "Ångström \U0001f469‍\U0001f4bb\U0001f600 漢字かな", "it's we'll DON'T 12345 1e-5",
             "tab\tand\x0bvt\x1c\x85\xa0　wide", "ΣΑΣ İstanbul", "0\x00zero"]


@pytest.fixture(scope="module")
def text_folder(spark, tmp_path_factory):
    rng = random.Random(11)
    words = "the station of weather and Engine cheese 42 letter's windows, freedom! country; Adresse für".split()
    texts = ODD_TEXTS + [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(40)]
    texts += texts[20:30] * 3 + [" ".join(rng.choices(words, k=30_000))]
    docs = [(i, t, "a", "x") for i, t in enumerate(texts)] + [(3, texts[25], None, None), (None, texts[25], None, None)]
    items = [("i", "the Weather and the engine"), (None, None), ("j", "letter windows")]
    return folder_of(spark, tmp_path_factory.mktemp("texts"), documents=(docs, DOCS),
                     benchmark=(items, "item_id string, text string")), docs, items


def test_chunked_encoding_equals_the_library(spark, text_folder):
    folder, docs, _ = text_folder
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = []
    for doc_id, text, *_ in docs:
        ids = whole.encode(text or "", add_special_tokens=False).ids
        want.append((doc_id, len(ids), sha(" ".join(map(str, ids))), sha(whole.decode(ids, skip_special_tokens=False))))
    got = queries.encoded_documents(spark, folder).collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_alignment_equals_plain_counting(spark, text_folder):
    folder, docs, _ = text_folder
    d = os.environ["TOKENIZER_DIR"]
    a_of = Tokenizer.from_file(os.path.join(d, "byte_bpe_50k.json"))
    a_of.encode_special_tokens = True
    b_of = sentencepiece.SentencePieceProcessor(model_file=os.path.join(d, "piece_bpe_32k.model"))
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(shown)))}
    cut, counts = [], Counter()
    for _, text, *_ in docs:
        groups = []
        if text:
            a = a_of.encode(" " + text, add_special_tokens=False)
            a = [(i, bytes(byte[c] for c in t)) for i, t in zip(a.ids, a.tokens)]
            b = [(i, b_of.id_to_piece(i)) for i in b_of.encode(text)]
            b = [(i, bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode()) for i, p in b]
            if b"".join(t for _, t in a) == b"".join(t for _, t in b) == (" " + text).encode():
                ends = [set(accumulate(len(t) for _, t in x)) for x in (a, b)]
                groups = [([], []) for _ in ends[0] & ends[1]]
                for side, x in enumerate((a, b)):
                    at = k = 0
                    for i, t in x:
                        groups[k][side].append(i)
                        at += len(t)
                        k += at in ends[0] & ends[1]
        cut.append(groups)
        counts.update({(i, j) for a, b in groups for i in set(a) for j in set(b)})
    most = {}
    for (i, _), n in counts.items():
        most[i] = max(most.get(i, 0), n)
    want = []
    for (doc_id, *_), groups in zip(docs, cut):
        links = Counter()
        for a, b in groups:
            for (i, n), (j, m) in product(Counter(a).items(), Counter(b).items()):
                links[i, j] += n * m
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        want.append((doc_id, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups),
                     sum(links.values()), sum(n for p, n in links.items() if counts[p] == most[p[0]]),
                     sum(n * counts[p] for p, n in links.items()), sha(written) if groups else ""))
    got = queries.tokenizer_alignment(spark, folder).collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_sample_equals_plain_scoring(spark, text_folder):
    folder, docs, items = text_folder
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    words = lambda t: word.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in t or ""))
    bucket = lambda w: zlib.crc32(w.encode()) % 10_000
    s, t = (Counter(bucket(w) for row in rows for w in words(row[1])) for rows in (docs, items))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    scored = []
    for doc_id, text, *_ in docs:
        w = words(text)
        weight = sum(gain(bucket(x)) for x in w) // len(w) if w else 0
        h = int(sha(f"2024:{'' if doc_id is None else doc_id}")[:8], 16)
        scored.append((doc_id, len(w), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))))
    able = sorted((r for r in scored if r[1] >= 20), key=lambda r: (-r[3], r[0] is None, r[0]))
    drawn = Counter((*r, k + 1) for k, r in enumerate(able[:len(able) // 10]))
    got = Counter(map(tuple, queries.benchmark_like_sample(spark, folder).collect()))
    assert drawn and not drawn - got
    assert Counter(r[:4] for r in got.elements()) == Counter(scored)
    assert sum(r[4] is not None for r in got) == len(able) // 10


def test_new_queries_on_empty_tables(spark, tmp_path):
    folder = folder_of(spark, tmp_path, documents=([], DOCS), benchmark=([], "item_id string, text string"))
    for query in (queries.encoded_documents, queries.tokenizer_alignment, queries.benchmark_like_sample,
                  queries.benchmark_hits, queries.near_duplicate_groups):
        assert query(spark, folder).collect() == []
