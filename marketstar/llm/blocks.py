"""Block files: a table's texts, packed once into the shared folder.

Steps that need some texts again shuffle only their places (block and row) and read the
blocks, so texts themselves are not shuffled, whatever share of them is needed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK = 2 << 20  # bytes of text


def write_block(where, root: str, block: int, batch: pa.RecordBatch) -> None:
    """Write a block whole or not at all; a repeated task writes the same again."""
    name = f"{root}/{uuid.uuid4().hex}"
    with where.open_output_stream(name, compression=None) as f, pa.ipc.new_stream(
            f, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    where.move(name, f"{root}/{block}")


def read_block(where, root: str, block: int) -> pa.RecordBatch:
    with where.open_input_stream(f"{root}/{block}", compression=None) as f:
        return pa.ipc.open_stream(f).read_next_batch()


def dealt_by_block(places: DataFrame, n_blocks: int, per_task: int = 8) -> DataFrame:
    """`places` sorted by block and row, with the blocks spread over tasks. Places are small and
    what they stand for is not, so their number must not be left to the size of the shuffle."""
    return places.repartition(-(-n_blocks // per_task) or 1, "block").sortWithinPartitions("block", "row")


def by_block(batches) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The rows of each block, from batches sorted by block (the first column)."""
    held: list[list[np.ndarray]] = []
    now = None
    for batch in batches:
        columns = [c.to_numpy() for c in batch.columns]
        cut = np.flatnonzero(np.diff(columns[0], prepend=-1, append=-1))
        for a, b in zip(cut[:-1], cut[1:]):
            block = int(columns[0][a])
            if block != now and held:
                yield now, [np.concatenate(x) for x in zip(*held)]
                held = []
            now = block
            held.append([c[a:b] for c in columns[1:]])
    if held:
        yield now, [np.concatenate(x) for x in zip(*held)]
