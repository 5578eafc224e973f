"""BPE encoding that reuses chunks shared between documents.

Texts are cut where a rolling hash of the last bytes says so, so equal passages are cut alike
wherever they stand. A cut inside a word would change its tokens; the word at such a join is
therefore taken out of both chunks and encoded anew as a whole, from the white space before it
to that behind it, which is where the tokens on both sides agree with those of the whole text.
Each task encodes a distinct chunk or join once and keeps its tokens for later documents.

This holds for tokenizers that drop white space and normalise and merge nothing across it.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from marketstar.llm.words import WHITE_SPACE, mixed, pieces, powers, text_bytes

WINDOW = 6       # bytes that decide whether a chunk ends
MEAN_BITS = 1    # chunks have 2^1 bytes on average, before joins are repaired
KEPT = 128 << 20  # bytes of chunks and tokens that a task remembers
_TEXT = 1 << 20


def chunk_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where the chunks of texts laid end to end begin, joins repaired.

    Every chunk begins at a text's start or at white space, so no word is in two chunks.
    """
    n = len(data)
    up, down = powers(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:n], out=sums[1:])
    cuts = np.empty(0, np.int64)
    if n > WINDOW:
        hashes = mixed((sums[WINDOW:] - sums[:-WINDOW]) * down[:n - WINDOW + 1])
        cuts = np.flatnonzero(hashes[:-1] >> np.uint64(64 - MEAN_BITS) == 0) + WINDOW
    # A join grows to the white space (or end of text) on its either side.
    space = np.append(WHITE_SPACE[data], True)
    space[bounds] = True
    edges = np.flatnonzero(space)
    after = np.searchsorted(edges, cuts)
    begins = np.zeros(n + 1, bool)
    begins[edges[after]] = True
    begins[edges[np.maximum(after - (edges[after] != cuts), 0)]] = True
    begins[bounds[:-1]] = True
    return np.flatnonzero(begins[:n])


class ChunkEncoder:
    """Encodes texts chunk by chunk, each distinct chunk once while it is remembered."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        special = [(t.content, i) for i, t in tokenizer.get_added_tokens_decoder().items()
                   if t.special and not (t.lstrip or t.rstrip or t.normalized or t.single_word)]
        self.mark, self.mark_id = special[0] if special else (None, None)
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.size = 0
        self.tokens = np.empty(0, np.int32)    # of all known chunks, end to end
        self.bounds = np.zeros(1, np.int64)

    def _learn(self, chunks: list[bytes]) -> None:
        """Encode new chunks: many in one call, parted by a special token that none of them has."""
        found: list[np.ndarray] = []
        for a in range(0, len(chunks), 2000):
            part = [c.decode() for c in chunks[a:a + 2000]]
            if self.mark is None or any(self.mark in c for c in part):
                ids = [np.array(e.ids, np.int32) for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]
            else:
                together = self.tokenizer.encode_batch_fast([self.mark.join(part)], add_special_tokens=False)[0]
                flat = np.array(together.ids, np.int32)
                marks = np.flatnonzero(flat == self.mark_id)
                ids = [flat[x:y] for x, y in zip([0, *(marks + 1).tolist()], [*marks.tolist(), len(flat)])]
            found += ids
        self.tokens = np.concatenate((self.tokens, *found))
        self.bounds = np.append(self.bounds, self.bounds[-1] + np.cumsum([len(x) for x in found]))
        self.size += sum(map(len, chunks)) + 150 * len(chunks)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts end to end, and each text's bounds in them; null is empty."""
        data, bounds = text_bytes(column)
        if not len(data):
            return np.empty(0, np.int32), np.zeros(len(column) + 1, np.int64)
        if self.size > KEPT:
            self.forget()
        starts = chunk_starts(data, bounds)
        whole, at = data.tobytes(), starts.tolist()
        known, before = self.known, len(self.known)
        number = np.array([known.setdefault(whole[a:b], len(known)) for a, b in zip(at, [*at[1:], len(whole)])])
        if len(known) > before:
            self._learn(list(islice(known, before, None)))
        n = self.bounds[number + 1] - self.bounds[number]
        ends = np.append(0, np.cumsum(n))
        ids = self.tokens[np.arange(ends[-1]) + np.repeat(self.bounds[number] - ends[:-1], n)]
        return ids, ends[np.searchsorted(starts, bounds)]


@lru_cache(maxsize=2)
def chunk_encoder(path: str) -> ChunkEncoder:
    """The process's encoder for a tokenizer file. Truncation and padding are off."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already share the machine's cores
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return ChunkEncoder(tokenizer)


def _tokenizer_path(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode(docs: DataFrame, path: str | None = None, decoded: bool = False) -> DataFrame:
    """Per document: doc_id and the ids of its tokens, as the tokenizer at `path` gives them for
    the whole text without adding special tokens (default: a file of TOKENIZER_DIR, which every
    worker must be able to read). With `decoded`, also the text that the ids decode to, special
    tokens included. Null and empty texts have no tokens. Each row gives a row, an empty table
    none; other columns of `docs` are not read."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def run(batches):
        encoder = chunk_encoder(path)
        for batch in pieces(batches, 1, _TEXT):
            ids, bounds = encoder.encode(batch.column(1))
            found = [batch.column(0), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))]
            if decoded:
                flat, cut = ids.tolist(), bounds.tolist()
                found.append(pa.array(encoder.tokenizer.decode_batch(
                    [flat[a:b] for a, b in zip(cut, cut[1:])], skip_special_tokens=False), pa.string()))
            yield pa.RecordBatch.from_arrays(found, ["doc_id", "ids", "text"][:len(found)])

    columns = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>"
    return docs.select("doc_id", "text").mapInArrow(run, columns + (", text string" if decoded else ""))
