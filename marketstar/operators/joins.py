"""Join helpers: size-checked broadcast and lookups that keep every left row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup broadcast to every task; beyond it the join shuffles both sides.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, rows: int | None, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only when the row count is known and within `limit`.

    An unknown or larger size leaves the choice to the planner and adaptive execution,
    which switch to a broadcast at run time only when the measured size is small.
    """
    return F.broadcast(df) if rows is not None and rows <= limit else df


def lookup(left: DataFrame, right: DataFrame, left_on: list[str], right_on: list[str],
           take: list[str], rows: int | None = None) -> DataFrame:
    """Left join that adds `take` columns of `right`; NULL keys match nothing.

    Several matching right rows multiply the left row, as a relational left join does.
    """
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") for c in right_on],
                           *[F.col(c) for c in take if c not in right_on])
    renamed = broadcast_if_small(renamed, rows)
    cond = None
    for lc, rc in zip(left_on, right_on):
        c = left[lc] == renamed[f"_r_{rc}"]
        cond = c if cond is None else cond & c
    joined = left.join(renamed, cond, "left")
    return joined.drop(*[f"_r_{c}" for c in right_on])
