"""Drawing the documents that resemble a target corpus, by importance resampling.

Texts become bags of hashed word runs. A bucket's gain is the logarithm of how much more often
the target has it than the corpus, and a document weighs the mean gain of its features. Random
Gumbel terms added to the weights turn the highest scores into a sample without replacement.

CRCs are computed for distinct features only: those of equal length form a matrix of bytes, and
all CRCs of a matrix are updated column by column.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketstar.llm.scratch import stored
from marketstar.llm.words import LOWER, NOT_ALPHANUMERIC, pieces, text_bytes

_TEXT = 2 << 20


def _crc_table() -> np.ndarray:
    c = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        c = np.where(c & 1, (c >> 1) ^ np.uint32(0xEDB88320), c >> 1)
    return c


_CRC = _crc_table()


def crc32s(features: list[bytes]) -> np.ndarray:
    """The CRC-32 of every feature."""
    length = np.fromiter(map(len, features), np.int64, len(features))
    order = np.argsort(length, kind="stable")
    data = np.frombuffer(b"".join(features[i] for i in order.tolist()), np.uint8)
    found = np.zeros(len(features), np.uint32)
    start, at = 0, 0
    for width, n in zip(*np.unique(length, return_counts=True)):
        matrix = data[start:start + width * n].reshape(n, width)
        crc = np.full(n, 0xFFFFFFFF, np.uint32)
        for column in matrix.T:
            crc = _CRC[(crc ^ column) & np.uint32(0xFF)] ^ (crc >> np.uint32(8))
        found[order[at:at + n]] = ~crc
        start, at = start + width * n, at + n
    return found


def _buckets(longest: int, n_buckets: int):
    """Each text's number of words and the buckets of its features, as packed 32-bit numbers."""
    def run(batches):
        number: dict[bytes, int] = {}  # a batch's distinct features
        blank = bytes(b if not s else 0x20 for b, s in zip(LOWER.tolist(), NOT_ALPHANUMERIC[LOWER].tolist()))
        for batch in pieces(batches, 1, _TEXT):
            data, bounds = text_bytes(batch.column(1))
            data, bounds = data.tobytes().translate(blank), bounds.tolist()
            number.clear()
            n_words, own = [], []
            for a, b in zip(bounds, bounds[1:]):
                words = data[a:b].split()
                n_words.append(len(words))
                runs = words
                for n in range(2, longest + 1):
                    runs = runs + [b" ".join(words[i:i + n]) for i in range(len(words) - n + 1)]
                own.append(np.fromiter((number.setdefault(f, len(number)) for f in runs), np.int64, len(runs)))
            of = (crc32s(list(number)) % np.uint32(n_buckets)).astype(np.uint32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array([len(x) for x in own], pa.int64()),
                 pa.array([of[x].tobytes() for x in own], pa.binary())], ["doc_id", "n_words", "n_features", "buckets"])
    return run


def _featured(texts: DataFrame, longest: int, n_buckets: int) -> DataFrame:
    """Stored per text: doc_id (the first column), n_words, n_features and its buckets."""
    return stored(texts.mapInArrow(_buckets(longest, n_buckets),
                                   f"doc_id {texts.schema[0].dataType.simpleString()}, n_words long, n_features long, "
                                   "buckets binary"), "features", compression="zstd")


def _bucket_counts(featured: DataFrame, n_buckets: int) -> np.ndarray:
    """How often each bucket occurs. Tasks count first, so `n_buckets` rows reach the driver."""
    def count(batches):
        n = np.zeros(n_buckets, np.int64)
        for batch in batches:
            n += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint32), minlength=n_buckets)
        found = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n[found])], ["bucket", "n"])

    total = np.zeros(n_buckets, np.int64)
    for r in (featured.select("buckets").mapInArrow(count, "bucket long, n long")
              .groupBy("bucket").agg(F.sum("n").alias("n")).collect()):
        total[r["bucket"]] = r["n"]
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's gain in thousandths, rounded down, with one imagined feature in every bucket."""
    s, t = corpus.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t))))).astype(np.int64)


def _weights(gains: np.ndarray):
    def run(batches):
        for batch in batches:
            packed = batch.column(3)
            weight = [int(gains[np.frombuffer(p.as_buffer(), np.uint32)].sum()) // max(n, 1)
                      for p, n in zip(packed, batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(weight, pa.int64())],
                                             ["doc_id", "n_words", "n_features", "weight"])
    return run


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
             n_buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """Per document: doc_id, n_features, weight, score, and its rank if it is drawn (else null).

    `target` holds texts (column text) of the wanted kind. Of the documents with `least_words` or
    more, `percent` in a hundred are drawn, rounded down: the highest scores, ties by doc_id.
    Features are runs of 1 to `longest` words of lower-cased (A-Z) text. Null and empty texts have
    no features and weigh 0. The random terms depend on seed and doc_id alone, so reruns agree;
    documents without id share one. Repeated rows each count; empty tables give no rows.
    """
    corpus = _featured(docs.select("doc_id", "text"), longest, n_buckets)
    wanted = _featured(target.select(F.lit(0).alias("doc_id"), "text"), longest, n_buckets)
    gains = bucket_gains(_bucket_counts(corpus, n_buckets), _bucket_counts(wanted, n_buckets))
    kind = docs.schema["doc_id"].dataType.simpleString()
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8)
    chance = (F.conv(digits, 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    scored = stored(corpus.mapInArrow(_weights(gains), f"doc_id {kind}, n_words long, n_features long, weight long")
                    .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))), "scores")
    # Scores are whole numbers of a narrow range: few rows tell how many documents stand above each.
    able = F.col("n_words") >= least_words
    levels = scored.filter(able).groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    down = Window.orderBy(F.desc("score"))
    places = F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100)
    above = stored(levels.withColumn("above", F.sum("n").over(down) - F.col("n")).withColumn("places", places)
                   .filter("above < places").select(F.col("score").alias("of"), "above", "places"), "levels")
    found = scored.join(above, able & (F.col("score") == F.col("of")), "left")
    out = ["doc_id", "n_features", "weight", "score"]
    rank = F.col("above") + F.row_number().over(Window.partitionBy("score").orderBy(F.col("doc_id").asc_nulls_last()))
    drawn = found.filter("of is not null").select(*out, F.when(rank <= F.col("places"), rank).cast("long").alias("rank"))
    return drawn.unionByName(found.filter("of is null").select(*out, F.lit(None).cast("long").alias("rank")))
