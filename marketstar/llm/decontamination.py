"""Benchmark decontamination with a distributed positional inverted index.

`index_documents` indexes the corpus once, block by block: for every word, the positions at
which it stands in the block's documents. The stored index serves any number of benchmarks. A
phrase is looked up from its rarest term in the block: its positions are the candidates, and
each further term keeps those that its own positions, moved by the terms' distance, confirm.
With a tolerance, the same intersection also finds phrases whose words were moved apart a little.

The benchmark is packed into files of bounded size in the shared folder, which the tasks that
hold the index read one after the other; it may be larger than any single machine's memory.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.llm.blocks import dealt_by_block, read_block, write_block
from marketstar.llm.scratch import new_folder, stored
from marketstar.llm.warc import open_fs
from marketstar.llm.words import NOT_ALPHANUMERIC, hashed_words, pieces

INDEX_BLOCK = 4 << 20  # bytes of text in a block of the index
PACK = 4 << 20  # bytes of benchmark text that a task holds at once
MOST_SLACK = 16  # how far `slack` may go: unused positions on either side of a document
_POSTINGS = pa.schema([("first", pa.list_(pa.int64())), ("terms", pa.binary()), ("counts", pa.binary()),
                       ("positions", pa.binary())])
_HITS_DDL = ("block long, row int, spans array<struct<start:long,end:long>>, items array<string>, "
             "near_items array<string>")


def phrases(texts: pa.Array, width: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Each text's windows of `width` words, or the whole text if shorter: by number of words,
    a matrix of word hashes and the texts' numbers."""
    words, bounds = hashed_words(texts, NOT_ALPHANUMERIC)
    found: dict[int, list] = {}
    for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
        n = min(width, b - a)
        if n:
            rows = np.lib.stride_tricks.sliding_window_view(words[a:b], n)
            found.setdefault(int(n), []).append((rows, np.full(len(rows), i)))
    return {n: tuple(np.concatenate(x) for x in zip(*parts)) for n, parts in found.items()}


def _packed(values: np.ndarray) -> bytes:
    """Ascending runs of 32-bit numbers as compressed differences, high bytes apart from low ones."""
    gaps = np.diff(values.astype(np.uint32), prepend=np.uint32(0))
    return pa.compress(gaps.view(np.uint8).reshape(-1, 4).T.tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 4 * n, codec="zstd", asbytes=True), np.uint8)
    return np.cumsum(np.ascontiguousarray(planes.reshape(4, n).T).view(np.uint32).ravel(), dtype=np.uint32)


def _postings(folder: str):
    """Write the positions of all words for each block of documents; give the documents' places
    and numbers of words. Positions run on through the block, with unused ones between documents."""
    def run(batches):
        where, root = open_fs(folder)
        block = TaskContext.get().partitionId() << 32
        for batch in pieces(batches, 1, INDEX_BLOCK):
            words, bounds = hashed_words(batch.column(1), NOT_ALPHANUMERIC)
            n_words = np.diff(bounds)
            gaps = (2 * MOST_SLACK + 1) * np.arange(len(batch))
            places = (np.arange(len(words)) + np.repeat(gaps, n_words)).astype(np.uint32)
            order = np.argsort(words, kind="stable")
            terms, counts = np.unique(words[order], return_counts=True)
            write_block(where, root, block, pa.RecordBatch.from_pylist([{
                "first": (bounds[:-1] + gaps).tolist(), "terms": terms.tobytes(),
                "counts": counts.astype(np.uint32).tobytes(), "positions": _packed(places[order])}], _POSTINGS))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(batch), block)), pa.array(np.arange(len(batch), dtype=np.int32)),
                 batch.column(0), pa.array(n_words)], ["block", "row", "doc_id", "n_words"])
            block += 1
    return run


class Index(NamedTuple):
    """A positional index: the indexed documents (block, row, doc_id, n_words) and the folder
    with the postings of each block."""
    docs: DataFrame
    folder: str


def index_documents(docs: DataFrame) -> Index:
    """Index every text's words. doc_id may be of any type; null and empty texts have no words."""
    folder = new_folder(docs.sparkSession, "postings")
    where, root = open_fs(folder)
    where.create_dir(root)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return Index(stored(docs.select("doc_id", "text").mapInArrow(
        _postings(folder), f"block long, row int, doc_id {kind}, n_words long"), "indexed"), folder)


def phrase_positions(windows: np.ndarray, terms: np.ndarray, counts: np.ndarray, positions: np.ndarray,
                     slack: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the phrases (rows of word hashes) stand: phrase numbers, start positions, and
    whether every word is exactly in its place; others may be up to `slack` words off it."""
    at = np.searchsorted(terms, windows)
    at = np.minimum(at, max(len(terms) - 1, 0))
    possible = np.flatnonzero((terms[at] == windows).all(axis=1)) if len(terms) else np.empty(0, int)
    ends = np.cumsum(counts)
    keys = np.repeat(np.arange(len(terms)), counts).astype(np.int64) << 33 | positions
    out = []
    for a in range(0, len(possible), 512):
        own = possible[a:a + 512]
        ids = at[own]
        by_rarity = np.argsort(counts[ids], axis=1, kind="stable")
        pivot = by_rarity[:, 0]
        rare = ids[np.arange(len(own)), pivot]
        n = counts[rare]
        phrase = np.repeat(np.arange(len(own)), n)
        start = positions[np.arange(n.sum()) + np.repeat(ends[rare] - np.cumsum(n), n)] - pivot[phrase]
        exact = np.ones(len(phrase), bool)
        for k in range(1, windows.shape[1]):
            place = by_rarity[phrase, k]
            wanted = (ids[phrase, place].astype(np.int64) << 33) + start + place
            found = np.searchsorted(keys, wanted - slack)
            near = keys[np.minimum(found, len(keys) - 1)] <= wanted + slack
            near &= found < len(keys)
            if slack:
                hit = np.searchsorted(keys, wanted)
                exact &= keys[np.minimum(hit, len(keys) - 1)] == wanted
            phrase, start, exact = phrase[near], start[near], exact[near]
        out.append((own[phrase], start, exact))
    return tuple(np.concatenate(x) for x in zip(*out)) if out else (possible, possible, possible > 0)


def _merged(starts: np.ndarray, width: np.ndarray) -> list[dict]:
    spans: list[dict] = []
    for s, w in sorted(zip(starts.tolist(), width.tolist())):
        if spans and s <= spans[-1]["end"]:
            spans[-1]["end"] = max(spans[-1]["end"], s + w)
        else:
            spans.append({"start": s, "end": s + w})
    return spans


def _pack_items(folder: str):
    def run(batches):
        where, root = open_fs(folder)
        pack = TaskContext.get().partitionId() << 32
        for batch in pieces(batches, 1, PACK):
            write_block(where, root, pack, batch)
            yield pa.RecordBatch.from_arrays([pa.array([pack])], ["pack"])
            pack += 1
    return run


def _lookup(postings: str, benchmark: str, packs: list[int], width: int, slack: int):
    """For blocks of the index: what their documents hold of the packed benchmark."""
    schema = pa.schema([("block", pa.int64()), ("row", pa.int32()),
                        ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                        ("items", pa.list_(pa.string())), ("near_items", pa.list_(pa.string()))])

    def found_in(block: int, first, terms, counts, positions, wanted, names):
        parts = []
        for n, (windows, items) in wanted.items():
            w, start, exact = phrase_positions(windows, terms, counts, positions, slack)
            parts.append((items[w], start, np.full(len(w), n), exact))
        item, start, n, exact = (np.concatenate(x) for x in zip(*parts))
        row = np.searchsorted(first, start, side="right") - 1
        # A moved phrase may begin just before its document's first word.
        row = np.where(exact, row, np.searchsorted(first, start + slack, side="right") - 1)
        order = np.argsort(row, kind="stable")
        cut = np.flatnonzero(np.diff(row[order], prepend=-1, append=-1)) if len(row) else []
        for x, y in zip(cut[:-1], cut[1:]):
            own = order[x:y]
            whole = own[exact[own]]
            named = lambda at: sorted({names[i] for i in item[at].tolist()} - {None})
            yield {"block": block, "row": int(row[own[0]]),
                   "spans": _merged(start[whole] - first[row[own[0]]], n[whole]),
                   "items": named(whole), "near_items": named(own)}

    def run(batches):
        where, items_at = open_fs(benchmark)
        _, postings_at = open_fs(postings)

        @lru_cache(maxsize=2)
        def pack_of(pack: int):
            items = read_block(where, items_at, pack)
            wanted = phrases(items.column(1), width)
            known = np.unique(np.concatenate([w.ravel() for w, _ in wanted.values()])) if wanted else None
            return wanted, known, items.column(0).to_pylist()

        for block in (b for batch in batches for b in batch.column(0).to_pylist()):
            first, terms, counts, positions = (c[0] for c in read_block(where, postings_at, block).columns)
            first = first.values.to_numpy()
            terms, counts = np.frombuffer(terms.as_py(), np.uint64), np.frombuffer(counts.as_py(), np.uint32)
            ends = np.cumsum(counts, dtype=np.int64)
            if not len(terms):
                continue
            positions = _unpacked(positions.as_py(), int(ends[-1]))
            for pack in packs:
                wanted, known, names = pack_of(pack)
                if not wanted:
                    continue
                own = np.flatnonzero(known[np.minimum(np.searchsorted(known, terms), len(known) - 1)] == terms)
                n = counts[own].astype(np.int64)
                at = np.arange(n.sum()) + np.repeat(ends[own] - np.cumsum(n), n)
                found = list(found_in(block, first, terms[own], n, positions[at].astype(np.int64), wanted, names))
                if found:
                    yield pa.RecordBatch.from_pylist(found, schema)
    return run


def look_up(index: Index, benchmark: DataFrame, width: int = 13, slack: int = 2,
            contaminated_share: float = 0.05) -> DataFrame:
    """What the indexed documents hold of a benchmark; see `find_benchmark_text`."""
    if slack > MOST_SLACK:
        raise ValueError(f"slack may be {MOST_SLACK} at most")
    folder = new_folder(index.docs.sparkSession, "benchmark")
    where, root = open_fs(folder)
    where.create_dir(root)
    items = benchmark.select(F.col("item_id").cast("string"), "text").filter("text is not null")
    packs = sorted({r.pack for r in items.mapInArrow(_pack_items(folder), "pack long").collect()})
    blocks = index.docs.groupBy("block").agg(F.min("row").alias("row"))
    hits = (dealt_by_block(blocks, blocks.count())
            .mapInArrow(_lookup(index.folder, folder, packs, width, slack), _HITS_DDL))
    together = lambda c: F.sort_array(F.array_distinct(F.flatten(F.collect_list(c))))
    hits = (hits.groupBy(F.col("block").alias("b"), F.col("row").alias("r"))
            .agg(F.sort_array(F.flatten(F.collect_list("spans"))).alias("spans"),
                 together("items").alias("items"), together("near_items").alias("near_items")))
    zero = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
    n_hit = F.aggregate("spans", zero, lambda acc, s: F.struct(
        F.greatest(acc["end"], s["end"]).alias("end"),
        (acc["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(acc["end"], s["start"]))).alias("n")),
        lambda acc: acc["n"])
    none = F.array().cast("array<string>")
    return (index.docs.join(hits, (F.col("block") == F.col("b")) & (F.col("row") == F.col("r")), "left")
            .select("doc_id", "n_words", F.coalesce(n_hit, F.lit(0)).alias("n_hit"),
                    F.coalesce("items", none).alias("items"), F.coalesce("near_items", none).alias("near_items"))
            .withColumn("contaminated", F.coalesce(
                F.try_divide("n_hit", "n_words") >= contaminated_share, F.lit(False)) & (F.col("n_hit") > 0)))


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, **rules) -> DataFrame:
    """Per document: doc_id, n_words, n_hit (words inside an occurrence of a benchmark phrase),
    items (ids of the items that occur, sorted as strings), near_items (also those that occur
    with words up to `slack` places off) and contaminated (at least `contaminated_share` is hit).

    Phrases are `width` consecutive words of an item, or the whole of a shorter one. Null and
    empty texts have no words and are clean. Items without id hit words but are not listed.
    Every row of `docs` gives a row, repeated and null doc_ids included; an empty table gives
    none, and an empty benchmark no hits. `rules` are those of `look_up`.
    """
    return look_up(index_documents(docs), benchmark, **rules)


def without_benchmark_text(docs: DataFrame, benchmark: DataFrame, **rules) -> DataFrame:
    """`docs` without contaminated documents, as `find_benchmark_text` with these `rules` finds
    them. A text's digest stands for the row, so missing and repeated ids are safe; null and
    empty texts stay. The digests to drop are stored first: Spark then knows how many they are,
    and sends them to the documents if they are few, instead of shuffling texts."""
    digest = F.unhex(F.md5(F.col("text").cast("binary")))
    found = find_benchmark_text(docs.select(digest.alias("doc_id"), "text"), benchmark, **rules)
    dropped = stored(found.filter("contaminated").select(F.col("doc_id").alias("_dropped")).distinct(), "contaminated")
    return docs.join(dropped, digest == dropped["_dropped"], "left_anti")
