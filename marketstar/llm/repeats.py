"""Removing repeated passages: every byte covered by a string of fixed length that also
starts in a document with a smaller id.

This is suffix sorting by bucket pointers, on a sparse set of suffixes. Each string of
`length` bytes is represented by the smallest hash among its shorter substrings, its anchor,
so equal strings have equal anchors, and neighbouring strings mostly share one. Only anchors
found in several documents can start repeats; about a sixth of a typical corpus is left.
Within an anchor's bucket the strings are told apart exactly: positions get buckets by their
first bytes, and buckets are refined by sorting on the bucket identifiers at later offsets,
reusing the refined ones, until they stand for whole strings.

Texts are packed once into block files in the shared folder. Later steps shuffle positions
and read the blocks they need, so no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.llm.blocks import BLOCK, by_block, read_block, write_block
from marketstar.llm.scratch import new_folder, stored
from marketstar.llm.warc import open_fs
from marketstar.llm.words import SLICE, mixed, pieces, powers, text_bytes

_RUN_BITS = 24  # a position's low bits: the run's number in its block
_CHUNK = 2 << 20


def anchored_runs(data: np.ndarray, bounds: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of neighbouring strings with the same anchor: anchors, first and last + 1 start,
    and the texts' numbers. Strings stay within one text."""
    gram = length // 3 + 1  # shorter ones are shared by chance, longer ones make more runs
    width = length - gram + 1
    for a in range(0, len(data), SLICE):
        part = data[a:a + SLICE + length - 1]
        n = len(part) - length + 1
        if n <= 0:
            continue
        up, down = powers(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * up[:len(part)], out=sums[1:])
        least = mixed((sums[gram:] - sums[:-gram]) * down[:len(part) - gram + 1])
        reach = 1
        while reach < width:
            step = min(reach, width - reach)
            least = np.minimum(least[:-step], least[step:])
            reach += step
        text = np.searchsorted(bounds, np.arange(a, a + n), side="right") - 1
        inside = np.arange(a, a + n) + length <= bounds[text + 1]
        edge = np.ones(n + 1, bool)
        edge[1:-1] = (least[1:n] != least[:n - 1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
        edge = np.flatnonzero(edge)
        first, last = edge[:-1], edge[1:]
        keep = inside[first]
        first, last = first[keep], last[keep]
        yield least[first], a + first, a + last, text[first]


def _runs(column: pa.Array, length: int) -> tuple[np.ndarray, ...]:
    data, bounds = text_bytes(column)
    runs = list(anchored_runs(data, bounds, length))
    none = np.empty(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*runs)) if runs else (none.astype(np.uint64), none, none, none)


def _pack(folder: str, length: int):
    """Write the texts as blocks; give each document's distinct anchors with their places, and
    a row without anchor for the block."""
    def run(batches):
        where, root = open_fs(folder)
        block = TaskContext.get().partitionId() << 16
        for batch in pieces(batches, 1, BLOCK):
            write_block(where, root, block, batch)
            anchors, _, _, text = _runs(batch.column(1), length)
            number = np.arange(len(anchors))
            known = ~np.asarray(batch.column(0).is_null())[text] if len(text) else text > 0
            order = np.lexsort((number, anchors, text))
            order = order[known[order]]
            a, t = anchors[order], text[order]
            first = np.ones(len(order), bool)
            first[1:] = (a[1:] != a[:-1]) | (t[1:] != t[:-1])
            own = np.sort(order[first])
            place = (block << _RUN_BITS) + own
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(anchors[own].view(np.int64), 0), mask=np.arange(len(own) + 1) == len(own)),
                 pa.array(np.append(place, block << _RUN_BITS))], ["anchor", "place"])
            block += 1
    return run


def _shared(batches):
    """The places of anchors that several documents have, and of rows without anchor."""
    held: tuple[int, int, bool] | None = None  # the last row: anchor, place, already given
    for batch in batches:
        anchor, place = batch.column(0), batch.column(1).to_numpy()
        missing = np.asarray(anchor.is_null())
        a = anchor.fill_null(0).to_numpy()
        same = np.zeros(len(a) + 1, bool)
        same[1:-1] = (a[1:] == a[:-1]) & ~missing[1:] & ~missing[:-1]
        out = []
        if len(a) and held is not None and not missing[0] and a[0] == held[0]:
            same[0] = True
            if not held[2]:
                out.append(np.array([held[1]]))
        keep = same[:-1] | same[1:] | missing
        out.append(place[keep])
        if len(a):
            held = None if missing[-1] else (int(a[-1]), int(place[-1]), bool(keep[-1]))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(out) >> _RUN_BITS),
                                          pa.array(np.concatenate(out) & ((1 << _RUN_BITS) - 1))], ["block", "run"])


def _contexts(folder: str, length: int):
    """For every run with a shared anchor, the bytes that its strings cover."""
    def run(batches):
        where, root = open_fs(folder)
        for block, (wanted,) in by_block(batches):
            batch = read_block(where, root, block)
            data, _ = text_bytes(batch.column(1))
            anchors, first, last, text = _runs(batch.column(1), length)
            # A document's other runs with the same anchor belong to it too.
            wanted = wanted[wanted < len(anchors)]
            key = mixed(anchors + mixed(text.astype(np.uint64)))
            own = np.flatnonzero(np.isin(key, key[wanted]))
            ids = batch.column(0).fill_null(0).to_numpy()
            raw = data.tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array([None], pa.int64()), pa.array([0]), pa.array([block]), pa.array([0]), pa.array([b""])],
                ["anchor", "doc_id", "block", "start", "bytes"])
            for a in range(0, len(own), 50_000):
                o = own[a:a + 50_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchors[o].view(np.int64)), pa.array(ids[text[o]]), pa.array(np.full(len(o), block)),
                     pa.array(first[o]), pa.array([raw[x:y + length - 1] for x, y in zip(first[o].tolist(), last[o].tolist())])],
                    ["anchor", "doc_id", "block", "start", "bytes"])
    return run


def string_buckets(data: np.ndarray, length: int, gram: int = 25) -> np.ndarray:
    """An identifier for the string of `length` bytes at each position, equal for equal strings.

    Buckets start from hashes of the first `gram` bytes. Each round sorts positions by their
    own bucket and the bucket `step` further on, which gives identifiers for longer strings.
    """
    width = min(gram, length)
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=sums[1:])
    ids = mixed((sums[width:] - sums[:-width]) * down[:len(data) - width + 1])
    while width < length:
        step = min(width, length - width)
        ids = np.unique(ids, return_inverse=True)[1].astype(np.uint64)
        ids = ids[:-step] << np.uint64(32) | ids[step:]
        width += step
    return ids


def repeated_strings(doc: np.ndarray, texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """For all strings of the texts, in order: the text's number, the start in it, and whether
    a text of a smaller document has the string too."""
    size = np.array([len(t) for t in texts])
    begin = np.cumsum(size) - size
    ids = string_buckets(np.frombuffer(b"".join(texts), np.uint8), length)
    n = size - length + 1
    row = np.repeat(np.arange(len(texts)), n)
    start = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    bucket = np.unique(ids[begin[row] + start], return_inverse=True)[1]
    least = np.full(bucket.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, bucket, doc[row])
    return row, start, least[bucket] < doc[row]


def _repeats(length: int):
    """The stretches of strings that documents with smaller ids have too."""
    schema = pa.schema([("block", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])

    def found(columns, texts, last_anchor):
        # A text that a smaller document has as a whole needs no closer look.
        seen: dict[bytes, int] = {}
        same = np.array([seen.setdefault(t, i) for i, t in enumerate(texts)])
        copy = columns[1][same] < columns[1]
        whole = np.flatnonzero(copy)
        own = np.flatnonzero(~copy)
        anchor, doc, block, start = (x[own] for x in columns)
        row, at, repeated = repeated_strings(doc, [texts[i] for i in own.tolist()], length)
        edge = np.diff(np.concatenate(([0], repeated.astype(np.int8), [0])))
        new_row = np.flatnonzero(np.diff(row, prepend=-1))
        begins = np.union1d(np.flatnonzero(edge == 1), new_row[repeated[new_row]])
        ends = np.union1d(np.flatnonzero(edge == -1), new_row[1:][repeated[new_row[1:] - 1]])
        r = row[begins]
        rows = pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(x)) for x in (
                (block[r], columns[2][whole]), (start[r] + at[begins], columns[3][whole]),
                (start[r] + at[ends - 1] + length,
                 columns[3][whole] + np.array([len(texts[i]) for i in whole.tolist()], np.int64)))], schema=schema)
        # Of an anchor that goes on, later rows need only texts with a string seen first there.
        news = np.zeros(len(own), bool)
        news[row[~repeated]] = True
        return rows, own[news & (anchor == last_anchor)]

    def run(batches):
        held, texts, size = None, [], 0
        for batch in batches:
            missing = np.asarray(batch.column(0).is_null())
            if missing.any():
                blocks = pa.array(batch.column(2).to_numpy()[missing])
                zero = pa.array(np.zeros(len(blocks), np.int64))
                yield pa.RecordBatch.from_arrays([blocks, zero, zero], schema=schema)
                batch = batch.filter(pa.array(~missing))
            if not len(batch):
                continue
            now = [batch.column(k).to_numpy() for k in range(4)]
            held = now if held is None else [np.concatenate(x) for x in zip(held, now)]
            own = batch.column(4).to_pylist()
            texts += own
            size += sum(map(len, own))
            if size > _CHUNK:
                rows, keep = found(held, texts, held[0][-1])
                yield rows
                held, texts = [x[keep] for x in held], [texts[k] for k in keep]
                size = 0
        if texts:
            yield found(held, texts, None)[0]
    return run


def _kept(folder: str):
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                        ("n_spans", pa.int64()), ("kept", pa.large_binary())])

    def run(batches):
        where, root = open_fs(folder)
        for block, (start, end) in by_block(batches):
            batch = read_block(where, root, block)
            data, bounds = text_bytes(batch.column(1))
            change = np.zeros(len(data) + 1, np.int32)
            np.add.at(change, start, 1)
            np.add.at(change, end, -1)
            gone = np.cumsum(change)[:-1] > 0
            rows = []
            for doc, a, b in zip(batch.column(0).to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                g = gone[a:b]
                rows.append({"doc_id": doc, "n_bytes": b - a, "n_removed": int(g.sum()),
                             "n_spans": int(np.count_nonzero(g[1:] & ~g[:-1]) + (b > a and g[0])),
                             "kept": data[a:b][~g].tobytes()})
            yield pa.RecordBatch.from_pylist(rows, schema)
    return run


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans (runs of removed bytes) and kept, the
    UTF-8 bytes that are left.

    A byte goes if a string of `length` bytes covers it that also starts in a document with a
    smaller doc_id; what counts is the text as given. Null texts are empty. Rows with the same
    doc_id don't remove from each other; rows without one remove nothing and stay whole.
    Other columns of `docs` are not read.
    """
    folder = new_folder(docs.sparkSession, "blocks")
    where, root = open_fs(folder)
    where.create_dir(root)
    anchors = docs.select("doc_id", "text").mapInArrow(_pack(folder, length), "anchor long, place long")
    shared = stored(anchors.repartition("anchor").sortWithinPartitions("anchor")
                    .mapInArrow(_shared, "block long, run long"), "shared-anchors")
    contexts = (shared.repartition("block").sortWithinPartitions("block", "run")
                .mapInArrow(_contexts(folder, length), "anchor long, doc_id long, block long, start long, bytes binary"))
    spans = stored(contexts.repartition("anchor").sortWithinPartitions("anchor", "doc_id")
                   .mapInArrow(_repeats(length), "block long, start long, end long"), "repeats")
    return (spans.repartition("block").sortWithinPartitions("block")
            .mapInArrow(_kept(folder), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
