"""Near-duplicate documents with a MinHash LSH forest.

A document is its set of distinct word shingles. Documents with equal sets are merged
first. Every remaining set gets one MinHash signature, and the signatures are sorted in
several orders, each starting at another position. Documents next to each other in an order
that share their longest common prefixes form a region; where many share a prefix, the
region is taken deeper, until it is small enough to compare. Every pair within a region is
then confirmed on the full sets, so a region costs one bounded task however many copies a
text has, and links are exact. Where a region's sets are too large for one task, each task
compares a slice of the shingles' range, and the counts are added up; how long texts are never
decides what is compared. Regions met again in another order are compared once.

A region taken deeper parts some similar documents. All documents of such crowded places are
therefore sorted in further orders, and regions that hold more than one group found so far
are compared. A document that resembles only a few members of a very large group is then less
likely to be missed, but it still can be.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from marketstar.llm.blocks import BLOCK, by_block, dealt_by_block, read_block, write_block
from marketstar.llm.components import connected_components
from marketstar.llm.scratch import new_folder, stored
from marketstar.llm.warc import open_fs
from marketstar.llm.words import WHITE_SPACE, hashed_words, mixed, pieces

N_HASHES = 64
STARTS = np.arange(0, N_HASHES, 4)       # where each order starts in the signature
MORE_STARTS = np.arange(1, N_HASHES, 2)  # further orders for crowded places
DEPTH = 12          # signature positions in an order's sort key
LEAST_DEPTH = 3     # shared positions that make two documents candidates
REGION_DOCS = 1000
SLICE_SHINGLES = 2_000_000  # what one task compares at once
_ROW_BITS = 24  # a place's low bits: the row in its block

_rng = np.random.default_rng(20240501)
_FACTORS = _rng.integers(1, 2 ** 63, N_HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _rng.integers(0, 2 ** 63, N_HASHES, dtype=np.uint64)
_PLACES = _rng.integers(1, 2 ** 63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(text: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's shingles of `width` words. A text of fewer
    words is one shingle; one without words has none."""
    words, bounds = hashed_words(text, WHITE_SPACE)
    for a, b in zip(bounds[:-1], bounds[1:]):
        w = words[a:b]
        n = min(width, len(w))
        if not n:
            yield w
            continue
        h = np.full(len(w) - n + 1, n, np.uint64)
        for k in range(n):
            h += w[k:len(w) - n + 1 + k] * _PLACES[k]
        yield np.unique(mixed(h))


def signature(shingles: np.ndarray) -> np.ndarray:
    least = np.full(N_HASHES, np.iinfo(np.uint64).max, np.uint64)
    for a in range(0, len(shingles), 4096):
        part = shingles[a:a + 4096, None] * _FACTORS + _SHIFTS
        np.minimum(least, part.min(axis=0), out=least)
    return (mixed(least) >> np.uint64(48)).astype(">u2")


def _features(width: int, folder: str):
    """Pack the texts as blocks; give each document's place, set size and hash, and signature."""
    def run(batches):
        where, root = open_fs(folder)
        block = (TaskContext.get().partitionId() << 16) - 1
        for batch in pieces(batches, 1, BLOCK):
            block += 1
            write_block(where, root, block, batch)
            n, lo, hi, signatures = [], [], [], []
            for s in shingle_sets(batch.column(1), width):
                n.append(len(s))
                lo.append(int(s.sum().view(np.int64)) if len(s) else 0)
                hi.append(int(mixed(s).sum().view(np.int64)) if len(s) else 0)
                signatures.append(signature(s).tobytes() if len(s) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(lo, pa.int64()),
                 pa.array(hi, pa.int64()), pa.array(signatures, pa.binary()),
                 pa.array((block << _ROW_BITS) + np.arange(len(batch)))],
                ["doc_id", "n_shingles", "lo", "hi", "signature", "place"])
    return run


def _orders(starts: np.ndarray):
    """Every signature in each of the orders: its hashes from another start on."""
    def run(batches):
        for batch in batches:
            if not len(batch):
                continue
            s = np.frombuffer(b"".join(batch.column(1).to_pylist()), ">u2").reshape(-1, N_HASHES)
            for start in starts:
                keys = np.ascontiguousarray(s[:, (start + np.arange(DEPTH)) % N_HASHES])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(s), start, np.int32)), pa.array([k.tobytes() for k in keys], pa.binary()),
                     batch.column(0), batch.column(2), batch.column(3)],
                    ["order", "key", "doc_id", "n_shingles", "place"])
    return run


def _regions_of(common: np.ndarray, ids: np.ndarray, depth: int) -> Iterator[tuple[int, int]]:
    """Bounds of regions in a run of neighbours; common[i] is the prefix that rows i and
    i + 1 share. A run of too many is cut where neighbours share least, and short pieces stay
    with the piece before them."""
    if len(ids) <= REGION_DOCS:
        yield 0, len(ids)
        return
    if depth >= DEPTH:
        pieces = [(i, i + 1) for i in range(len(ids))]
    else:
        cut = [0, *(np.flatnonzero(common <= depth) + 1), len(ids)]
        pieces = [(a + x, a + y) for a, b in zip(cut[:-1], cut[1:])
                  for x, y in _regions_of(common[a:b - 1], ids[a:b], depth + 1)]
    start, end = 0, 0
    for a, b in pieces:
        if end > start and b - start > REGION_DOCS:
            yield start, end
            start = a
        end = b
    yield start, end


def _regions(batches):
    """Regions of two or more documents in one sorted stretch of the orders. A region is
    named by its members, so that it has the same name in every order; one that touches the
    stretch's ends, by its prefix, so that both parts of a region cut there meet again.
    Where a run is cut, the last document before the cut is in both regions. Rows are `parted`
    if documents with the same least prefix may be in another region."""
    key_type = np.dtype((">u2", DEPTH))

    def run_regions(orders, keys, ids, sizes, places, border, parted):
        common = np.cumprod(keys[1:] == keys[:-1], axis=1).sum(axis=1)
        for a, b in _regions_of(common, ids, LEAST_DEPTH):
            whole = b - a == len(ids)
            parted = parted or border or not whole
            a = max(a - 1, 0)
            if border:
                head = np.concatenate(([orders[0]], keys[a, :LEAST_DEPTH if whole else DEPTH]))
                name = mixed(head.astype(np.uint64) * _PLACES[:len(head)]).sum()
            elif b - a > 1 or parted:
                name = mixed(ids[a:b].astype(np.uint64)).sum()
            else:
                continue
            yield np.full(b - a, name.view(np.int64)), ids[a:b], sizes[a:b], places[a:b], np.full(b - a, parted)

    def packed(found):
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([f[k] for f in found])) for k in range(5)],
            ["region", "doc_id", "n_shingles", "place", "parted"])

    held, first, rest = None, True, False
    for batch in batches:
        if not len(batch):
            continue
        now = [batch.column(0).to_numpy(), np.frombuffer(b"".join(batch.column(1).to_pylist()), key_type.base)
               .reshape(-1, DEPTH), *[batch.column(k).to_numpy() for k in (2, 3, 4)]]
        if held is not None:
            now = [np.concatenate(x) for x in zip(held, now)]
        orders, keys = now[0], now[1]
        new = np.flatnonzero((orders[1:] != orders[:-1])
                             | (keys[1:, :LEAST_DEPTH] != keys[:-1, :LEAST_DEPTH]).any(axis=1)) + 1
        cut = [0, *new]
        found = []
        for a, b in zip(cut[:-1], cut[1:]):
            found += run_regions(*[x[a:b] for x in now], border=first, parted=rest)
            first = rest = False
        held = [x[cut[-1]:] for x in now]
        if len(held[0]) > 20 * REGION_DOCS:  # a prefix shared by very many: compare what is here
            found += run_regions(*held, border=first, parted=True)
            held, first, rest = [x[-1:] for x in held], False, True
        if found:
            yield packed(found)
    if held is not None and (found := list(run_regions(*held, border=True, parted=rest))):
        yield packed(found)


def _sets(width: int, folder: str):
    """For rows of (block, row, region, slices, doc_id, place): the document's shingles, in as
    many slices of their range as its region has."""
    names = ["region", "slice", "slices", "doc_id", "place", "n_shingles", "shingles"]

    def run(batches):
        where, root = open_fs(folder)
        for block, (row, *columns) in by_block(batches):
            needed, at = np.unique(row, return_inverse=True)
            texts = read_block(where, root, block).column(1).take(pa.array(needed))
            sets = list(shingle_sets(texts, width))
            data = [s.tobytes() for s in sets]
            rows, size = [], 0
            for i, region, slices, doc_id, place in zip(at.tolist(), *[c.tolist() for c in columns]):
                n = len(sets[i])
                ends = np.arange(1, slices, dtype=np.uint64) * np.uint64((1 << 64) // slices) if slices > 1 else ()
                cut = [0, *np.searchsorted(sets[i], ends).tolist(), n] if slices > 1 else [0, n]
                for k, (a, b) in enumerate(zip(cut[:-1], cut[1:])):
                    rows.append((region, k, slices, doc_id, place, n, data[i][8 * a:8 * b]))
                    size += b - a
                    if len(rows) == 500 or size > SLICE_SHINGLES:
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)
                        rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)
    return run


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many hashes each two of the sets share, as a matrix."""
    n = np.array([len(s) for s in sets], np.int64)
    hashes = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), n)
    order = np.argsort(hashes, kind="stable")
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    shared = ~(new & np.concatenate((new[1:], [True])))
    column = np.cumsum(new)[shared]
    owner = owner[shared]
    column = np.unique(column, return_inverse=True)[1] if len(column) else column
    both = np.zeros((len(sets), len(sets)), np.float32)
    at = np.searchsorted(column, np.arange(0, (column[-1] if len(column) else 0) + 2048, 2048))
    for k, (a, b) in enumerate(zip(at[:-1], at[1:])):
        has = np.zeros((len(sets), 2048), np.float32)
        has[owner[a:b], column[a:b] - 2048 * k] = 1
        both += has @ has.T
    return both


def linked_groups(ids: np.ndarray, sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Each document's smallest id reachable over links among the given ones. Two are linked
    if their sets' intersection is at least `similarity` times their union."""
    n = np.array([len(s) for s in sets], np.int64)
    both = shared_counts(sets)
    union = n[:, None] + n[None, :] - both.astype(np.float64)
    linked = (both.astype(np.float64) >= similarity * union - 1e-6) & (n[:, None] > 0) & (n[None, :] > 0)
    np.fill_diagonal(linked, True)
    least = ids.copy()
    while True:
        now = np.where(linked, least[None, :], np.iinfo(np.int64).max).min(axis=1)
        if (now == least).all():
            return least
        least = now


def _links(similarity: float):
    """Links within regions. Of a region in slices: what each two documents share in a slice,
    if their sizes allow a link, and the sum of their sizes; of others, which count as
    confirmed, zeros."""
    most = 2 * (REGION_DOCS + 1)

    def compared(region, slices, rows):
        for a in range(0, len(rows), most):
            ids, places, n = (np.array(c, np.int64) for c in list(zip(*rows[a:a + most]))[:3])
            sets = [np.frombuffer(r[3], np.uint64) for r in rows[a:a + most]]
            if slices == 1:
                roots = linked_groups(ids, sets, similarity)
                x = np.flatnonzero(ids != roots)
                none = np.zeros(len(x), np.int64)
                yield np.full(len(x), region), ids[x], roots[x], none, none, none, none
            else:
                both = np.triu(shared_counts(sets), 1)
                both[np.minimum(n[:, None], n) < similarity * np.maximum(n[:, None], n) - 1e-6] = 0
                x, y = np.nonzero(both)
                yield (np.full(len(x), region), ids[x], ids[y], places[x], places[y], n[x] + n[y],
                       both[x, y].astype(np.int64))

    def packed(found):
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)],
                                          ["region", "a", "b", "place_a", "place_b", "sizes", "shared"])

    def run(batches):
        now, rows = None, []
        for batch in batches:
            found = []
            for region, k, slices, *row in zip(*[c.to_pylist() for c in batch.columns]):
                if (region, k, slices) != now:
                    if rows:
                        found += compared(now[0], now[2], rows)
                    now, rows = (region, k, slices), []
                rows.append(row)
            if found:
                yield packed(found)
        if rows:
            yield packed(list(compared(now[0], now[2], rows)))
    return run


def _neighbours(classes: DataFrame, starts: np.ndarray) -> DataFrame:
    """The regions of the orders with these starts: region, doc_id, n_shingles, place, parted."""
    orders = (classes.select("first", "signature", "n_shingles", "place")
              .mapInArrow(_orders(starts), "order int, key binary, doc_id long, n_shingles long, place long"))
    return stored(orders.repartitionByRange("order", "key", "doc_id")
                  .sortWithinPartitions("order", "key", "doc_id")
                  .mapInArrow(_regions, "region long, doc_id long, n_shingles long, place long, parted boolean")
                  .groupBy("region", "doc_id", "n_shingles", "place").agg(F.max("parted").alias("parted")), "regions")


def _slices() -> Column:
    """Into how many slices a region's shingles go."""
    return F.ceil(F.sum("n_shingles") / SLICE_SHINGLES).alias("slices")


def _n_blocks(features: DataFrame) -> int:
    return features.select(F.shiftright("place", _ROW_BITS)).distinct().count()


def _confirmed(regions: DataFrame, width: int, folder: str, n_blocks: int, similarity: float) -> DataFrame:
    """Links (a, b) between documents of a region: to the smallest one they reach within it or,
    where it has several `slices`, all."""
    places = regions.select(F.shiftright("place", _ROW_BITS).alias("block"),
                            F.col("place").bitwiseAND((1 << _ROW_BITS) - 1).alias("row"),
                            "region", "slices", "doc_id", "place")
    sets = (dealt_by_block(places, n_blocks)
            .mapInArrow(_sets(width, folder), "region long, slice long, slices long, doc_id long, place long, "
                                              "n_shingles long, shingles binary"))
    shared = F.col("shared")
    return (sets.repartition("region", "slice").sortWithinPartitions("region", "slice", "doc_id", "place")
            .mapInArrow(_links(similarity), "region long, a long, b long, place_a long, place_b long, sizes long, "
                                            "shared long")
            .groupBy("region", "a", "b", "place_a", "place_b", "sizes").agg(F.sum("shared").alias("shared"))
            .filter(shared >= similarity * (F.col("sizes") - shared) - 1e-6).select("a", "b"))


def _features_of(docs: DataFrame, width: int) -> tuple[DataFrame, str]:
    """The stored features of every row, and the folder with its block files."""
    folder = new_folder(docs.sparkSession, "texts")
    where, root = open_fs(folder)
    where.create_dir(root)
    return stored(docs.mapInArrow(
        _features(width, folder),
        "doc_id long, n_shingles long, lo long, hi long, signature binary, place long"), "features"), folder


def _with_components(features: DataFrame, width: int, folder: str, similarity: float) -> DataFrame:
    """`features` with component_id, the smallest doc_id reachable over near-duplicate links."""
    alike = ["n_shingles", "lo", "hi"]
    n_blocks = _n_blocks(features)
    # One document stands for all with the same set.
    classes = stored(features.filter("n_shingles > 0 and doc_id is not null").groupBy(*alike)
                     .agg(F.min(F.struct("doc_id", "place")).alias("one"), F.min("signature").alias("signature"))
                     .select(*alike, "one.*", "signature").withColumnRenamed("doc_id", "first"), "classes")
    regions = _neighbours(classes, STARTS)
    several = regions.groupBy("region").agg(F.count(F.lit(1)).alias("n"), _slices()).filter("n > 1")
    roots = connected_components(_confirmed(regions.join(several, "region"), width, folder, n_blocks, similarity), "a", "b")
    crowded = regions.filter("parted").select(F.col("doc_id").alias("first")).distinct()
    regions = _neighbours(classes.join(crowded, "first", "left_semi"), MORE_STARTS)
    root = F.coalesce("root", "doc_id")
    apart = (regions.join(roots, F.col("doc_id") == F.col("node"), "left").groupBy("region")
             .agg(F.min(root).alias("least"), F.max(root).alias("most"), _slices()).filter("least < most"))
    links = _confirmed(regions.join(apart, "region"), width, folder, n_blocks, similarity)
    roots = connected_components(roots.toDF("a", "b").unionByName(links), "a", "b")
    groups = stored(classes.join(roots, F.col("first") == F.col("node"), "left")
                    .select(*[F.col(c).alias(f"of_{c}") for c in alike],
                            F.coalesce("root", "first").alias("least")), "groups")
    same = [F.col(c) == F.col(f"of_{c}") for c in alike]
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("least", "doc_id"))
    return features.join(groups, same, "left").withColumn("component_id", component)


def near_duplicates(docs: DataFrame, width: int = 5, similarity: float = 0.8) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id (the smallest doc_id reachable over
    near-duplicate links, its own included) and kept (whether it is that one).

    Null and empty texts have no shingles and are linked with nothing. Rows that share a
    doc_id count as one node. A row without doc_id is linked with nothing, has a null
    component and is kept. An empty table gives no rows. Other columns of `docs` are not read.
    """
    features, folder = _features_of(docs.select("doc_id", "text"), width)
    return (_with_components(features, width, folder, similarity).select("doc_id", "n_shingles", "component_id")
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def _rows_at(folder: str, schema: pa.Schema):
    """For places (block, row) sorted by block: the rows packed there."""
    def run(batches):
        where, root = open_fs(folder)
        for block, (row,) in by_block(batches):
            found = read_block(where, root, block).take(pa.array(np.sort(row)))
            yield pa.RecordBatch.from_arrays(found.columns, schema.names)
    return run


def without_near_duplicates(docs: DataFrame, width: int = 5, similarity: float = 0.8) -> DataFrame:
    """`docs` with one document of each group of near duplicates, all columns kept.

    The one with the smallest doc_id stays; one without doc_id only if none has an id. Rows are
    told apart by their places, so missing and repeated ids are safe: of rows with the same id,
    the content and then the place decides. Null and empty texts all stay. Texts are packed
    once; only the places of the documents that stay are shuffled, and these are then read.
    """
    packed = docs.select("doc_id", "text", *[f"`{c}`" for c in docs.columns if c not in ("doc_id", "text")])
    features, folder = _features_of(packed, width)
    by_place = features.withColumn("id", F.col("doc_id")).withColumn("doc_id", F.col("place"))
    rank = F.struct(F.col("id").isNull().alias("without_id"), "id", "lo", "hi", "place")
    first = (_with_components(by_place, width, folder, similarity)
             .groupBy("component_id").agg(F.min(rank)["place"].alias("place")))
    rows = first.select(F.shiftright("place", _ROW_BITS).alias("block"),
                        F.col("place").bitwiseAND((1 << _ROW_BITS) - 1).alias("row"))
    return dealt_by_block(rows, _n_blocks(features)).mapInArrow(_rows_at(folder, to_arrow_schema(packed.schema)), packed.schema).select(
        *[f"`{c}`" for c in docs.columns])
