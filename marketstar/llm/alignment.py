"""Aligning two tokenizers over a corpus: which of their tokens stand for the same text.

Documents are shuffled by their full text first, so that each distinct text is encoded and
aligned once, however many copies it has; counts over documents weigh it by its copies. A text
is cut wherever tokens of both tokenizers end, and tokens of one stretch are linked. The counts
of linked pairs are kept as sorted slices in the shared folder. Tasks look their own pairs up in
one slice after another, so links are never joined or shuffled, and no task holds all pairs.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.llm.blocks import read_block, write_block
from marketstar.llm.scratch import new_folder, stored
from marketstar.llm.warc import open_fs
from marketstar.llm.words import pieces

#: How the byte-level vocabulary splits text before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPACE = "▁"
_B_BITS = 32  # a pair's low bits: the second tokenizer's id
_TEXT = 2 << 20
_SLICE = 2_000_000  # pairs in a slice of the counts
_LARGE = 64  # links of a stretch from which equal ones are counted together

Encoder = Callable[[list[str]], list[list[int]]]


def byte_level_encoder(path: str) -> tuple[Encoder, list[bytes]]:
    """Encoder and token bytes of a byte-level BPE vocabulary file, whose ids are in merge order.
    Strings of special tokens are plain text to it."""
    with open(path, encoding="utf-8") as f:
        vocabulary = json.load(f)["model"]["vocab"]
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    ranks = {bytes(byte[c] for c in t): i for t, i in vocabulary.items() if all(c in byte for c in t)}
    special = [t for t in vocabulary if t.startswith("<|") and t.endswith("|>")]
    ranks = {t: i for t, i in ranks.items() if i not in {vocabulary[s] for s in special}}
    of_id = [b""] * (max(vocabulary.values()) + 1)
    for t, i in ranks.items():
        of_id[i] = t
    encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return lambda texts: [encoding.encode_ordinary(" " + t) for t in texts], of_id


def piece_encoder(path: str) -> tuple[Encoder, list[bytes]]:
    """Encoder and token bytes of a SentencePiece model; it puts the space before a text itself."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    of_id = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace(SPACE, " ").encode()
             for i, p in ((i, model.id_to_piece(i)) for i in range(model.get_piece_size()))]
    return lambda texts: model.encode(texts, num_threads=1), of_id


@lru_cache(maxsize=2)
def _tokenizers(first: str, second: str):
    """Both tokenizers, the bytes and byte counts of their tokens, and every id as text before
    each of the separators."""
    (encode_a, a), (encode_b, b) = byte_level_encoder(first), piece_encoder(second)
    written = [f"{i}{c}" for i in range(max(len(a), len(b))) for c in ",|;"]
    return encode_a, a, encode_b, b, np.array([len(t) for t in a]), np.array([len(t) for t in b]), written


def linked_pairs(a: np.ndarray, group_a: np.ndarray, b: np.ndarray, group_b: np.ndarray,
                 text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every text's distinct pairs of linked ids in order: text, pair, number of links.

    `group_a` and `group_b` number the stretches of the tokens, ascending from 0; `text` has the
    text of each stretch. In stretches with many links, equal tokens are counted first, so a
    long stretch costs what its different tokens cost.
    """
    n_a, n_b = np.bincount(group_a, minlength=len(text)), np.bincount(group_b, minlength=len(text))
    large = n_a * n_b > _LARGE

    def counted(ids, group):
        """Tokens with their numbers: single ones in small stretches, merged ones in large."""
        big = large[group]
        key, n = np.unique((group[big] << _B_BITS) | ids[big], return_counts=True)
        at = np.concatenate((group[~big], key >> _B_BITS))
        order = np.argsort(at, kind="stable")
        return (np.concatenate((ids[~big], key & ((1 << _B_BITS) - 1)))[order], at[order],
                np.concatenate((np.ones((~big).sum(), np.int64), n))[order])

    a, group_a, times_a = counted(a, group_a)
    b, group_b, times_b = counted(b, group_b)
    n_b = np.bincount(group_b, minlength=len(text))
    start = np.cumsum(n_b) - n_b
    each = n_b[group_a]
    i = np.repeat(np.arange(len(a)), each)
    j = np.arange(len(i)) - np.repeat(np.cumsum(each) - each, each) + start[group_a[i]]
    pair, links, of = (a[i] << _B_BITS) | b[j], times_a[i] * times_b[j], text[group_a[i]]
    order = np.lexsort((pair, of))
    pair, links, of = pair[order], links[order], of[order]
    new = np.flatnonzero(np.concatenate(([True], (pair[1:] != pair[:-1]) | (of[1:] != of[:-1]))))[:len(pair)]
    return of[new], pair[new], np.add.reduceat(links, new) if len(new) else links


_ALIGNED = pa.schema([("digest", pa.binary()), ("copies", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()),
                      ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups", pa.string()),
                      ("pairs", pa.list_(pa.int64())), ("links", pa.list_(pa.int64()))])
_ALIGNED_DDL = ("digest binary, copies long, n_a long, n_b long, n_groups long, n_links long, groups string, "
                "pairs array<long>, links array<long>")


def _align(first: str, second: str):
    def run(batches):
        encode_a, bytes_a, encode_b, bytes_b, size_a, size_b, written = _tokenizers(first, second)
        for batch in pieces(batches, 0, _TEXT):
            texts = batch.column(0).to_pylist()
            kept, ids = [], ([], [])
            for k, (text, *own) in enumerate(zip(texts, encode_a(texts), encode_b(texts))):
                want = b" " + text.encode()
                if all(b"".join(map(of.__getitem__, x)) == want for of, x in zip((bytes_a, bytes_b), own)):
                    kept.append(k)
                    ids[0].append(own[0])
                    ids[1].append(own[1])
            if not kept:
                continue
            n = np.array([[len(x) for x in side] for side in ids])
            a, b = (np.fromiter(chain.from_iterable(side), np.int64, int(m)) for side, m in zip(ids, n.sum(axis=1)))
            end_a, end_b = np.cumsum(size_a[a]), np.cumsum(size_b[b])
            both = np.intersect1d(end_a, end_b, assume_unique=True)
            group_a, group_b = np.searchsorted(both, end_a), np.searchsorted(both, end_b)
            last_a = np.cumsum(n[0])
            text = np.searchsorted(end_a[last_a - 1], both)
            of, pair, links = linked_pairs(a, group_a, b, group_b, text)
            # The tokens of both in the order in which they are written, and what follows each.
            order = np.lexsort((np.repeat([0, 1], [len(a), len(b)]), np.concatenate((group_a, group_b))))
            closes = [np.append(g[1:] != g[:-1], True) for g in (group_a, group_b)]
            follows = np.concatenate((closes[0] * 1, closes[1] * 2))
            token = (np.concatenate((a, b)) * 3 + follows)[order].tolist()
            ends = np.cumsum(n.sum(axis=0)).tolist()
            groups = [hashlib.sha256("".join(map(written.__getitem__, token[x:y]))[:-1].encode()).hexdigest()
                      for x, y in zip([0, *ends], ends)]
            cut = np.searchsorted(of, np.arange(len(kept) + 1)).astype(np.int32)
            own = batch.take(pa.array(kept))
            yield pa.RecordBatch.from_arrays(
                [own.column(1), own.column(2), pa.array(n[0]), pa.array(n[1]),
                 pa.array(np.bincount(text, minlength=len(kept))),
                 pa.array(np.add.reduceat(links, cut[:-1])), pa.array(groups),
                 pa.ListArray.from_arrays(pa.array(cut), pa.array(pair)),
                 pa.ListArray.from_arrays(pa.array(cut), pa.array(links))], schema=_ALIGNED)
    return run


def _write_counts(folder: str):
    """Write sorted pairs (pair, count, best) as slices; give each slice's number."""
    def run(batches):
        where, root = open_fs(folder)
        number = TaskContext.get().partitionId() << 32
        held: list[pa.RecordBatch] = []

        def written():
            whole = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            write_block(where, root, number, whole)
            return pa.RecordBatch.from_arrays([pa.array([number])], ["slice"])

        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= _SLICE:
                yield written()
                held, number = [], number + 1
        if sum(map(len, held)):
            yield written()
    return run


def _look_up(folder: str, slices: list[int]):
    """For texts (digest, pairs, links): how many links are the best of their first id, and the
    sum of the counts over all links."""
    def run(batches):
        where, root = open_fs(folder)

        @lru_cache(maxsize=2)
        def counts(number: int):
            return [c.to_numpy(zero_copy_only=False) for c in read_block(where, root, number).columns]

        for whole in batches:
            ends = np.append(0, np.cumsum(pc.list_value_length(whole.column(1)).to_numpy()))
            at = 0
            while at < len(whole):
                end = max(at + 1, int(np.searchsorted(ends, ends[at] + _SLICE, side="right")) - 1)
                batch, bounds = whole.slice(at, end - at), ends[at:end] - ends[at]
                at = end
                pair, links = (c.flatten().to_numpy() for c in batch.columns[1:3])
                wanted, back = np.unique(pair, return_inverse=True)
                count, best = np.zeros(len(wanted), np.int64), np.zeros(len(wanted), np.int64)
                for number in slices:
                    known, n, is_best = counts(number)
                    a, b = np.searchsorted(wanted, (known[0], known[-1] + 1))
                    place = np.minimum(np.searchsorted(known, wanted[a:b]), len(known) - 1)
                    hit = known[place] == wanted[a:b]
                    count[a:b] += n[place] * hit
                    best[a:b] += is_best[place] * hit
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *[pa.array(np.add.reduceat(links * x[back], bounds)) for x in (best, count)]],
                    ["of", "n_best", "count_sum"])
    return run


def _paths(first: str | None, second: str | None) -> tuple[str, str]:
    return (first or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
            second or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def align_texts(docs: DataFrame, first: str | None = None, second: str | None = None) -> DataFrame:
    """The stored alignment of every distinct text that has one: its digest and `copies`, its
    measures (see `align`), and its distinct pairs of linked tokens with their numbers of links."""
    texts = (docs.select("text").filter("text <> ''").groupBy("text").agg(F.count(F.lit(1)).alias("copies"))
             .select("text", F.unhex(F.sha2("text", 256)).alias("digest"), "copies"))
    return stored(texts.mapInArrow(_align(*_paths(first, second)), _ALIGNED_DDL), "aligned", compression="zstd")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How the vocabularies correspond: a and b (linked ids), documents (that link them, copies
    included) and best (1 if no other partner of `a` is linked in more documents)."""
    counted = stored(aligned.select("copies", F.explode("pairs").alias("pair")).groupBy("pair")
                     .agg(F.sum("copies").alias("documents")), "pairs")
    a = F.shiftright("pair", _B_BITS)
    most = counted.groupBy(a.alias("a")).agg(F.max("documents").alias("most"))
    return (counted.join(most, a == F.col("a"))
            .select("a", F.col("pair").bitwiseAND((1 << _B_BITS) - 1).alias("b"), "documents",
                    (F.col("documents") == F.col("most")).cast("long").alias("best")))


def align(docs: DataFrame, first: str | None = None, second: str | None = None) -> DataFrame:
    """Per document: doc_id, n_a and n_b (tokens), n_groups (stretches between common token ends),
    n_links (pairs of tokens in one stretch), n_best (links whose pair is linked in more documents
    than any other pair of the first id, or in as many), count_sum (those documents, summed over
    links) and groups_sha256 (digest of all stretches: `a1,a2|b1;a3|b2`).

    `first` is a byte-level BPE vocabulary and `second` a SentencePiece model; both default to
    files of TOKENIZER_DIR, which every worker must be able to read. Null and empty texts have no
    tokens, nor do texts that either tokenizer cannot give back byte for byte: their measures are
    0 and their digest is ''. Repeated rows and repeated or missing ids each give a row; an empty
    table gives none. Other columns of `docs` are not read.
    """
    aligned = align_texts(docs, first, second)
    pair = F.shiftleft("a", _B_BITS).bitwiseOR(F.col("b")).alias("pair")
    table = (pair_counts(aligned).select(pair, "documents", "best")
             .repartitionByRange("pair").sortWithinPartitions("pair"))
    folder = new_folder(docs.sparkSession, "pair-counts")
    where, root = open_fs(folder)
    where.create_dir(root)
    slices = sorted({r.slice for r in table.mapInArrow(_write_counts(folder), "slice long").collect()})
    weighed = (aligned.select("digest", "pairs", "links")
               .mapInArrow(_look_up(folder, slices), "of binary, n_best long, count_sum long"))
    measured = stored(aligned.drop("pairs", "links", "copies").join(weighed, F.col("digest") == F.col("of")), "measures")
    # Documents without text find no partner; their own ids spread them over the tasks.
    key = F.when(F.col("text") != "", F.unhex(F.sha2("text", 256))).otherwise(F.col("doc_id").cast("string").cast("binary"))
    long = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    return (docs.select("doc_id", key.alias("key")).join(measured.drop("of"), F.col("key") == F.col("digest"), "left")
            .select("doc_id", *[long(c) for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")],
                    F.coalesce("groups", F.lit("")).alias("groups_sha256")))
