"""Surrogate keys and the distributed rank against direct computation."""

from __future__ import annotations

import random
from decimal import Decimal

from marketstar.operators.keys import with_dense_key, with_global_rank, with_unique_key


def test_dense_keys_are_consecutive(spark):
    df = spark.range(0, 1000, numPartitions=7).withColumnRenamed("id", "x")
    keys = sorted(r.k for r in with_dense_key(df, "k", start=101).collect())
    assert keys == list(range(101, 1101))


def test_unique_keys(spark):
    df = spark.range(0, 500, numPartitions=5)
    keys = [r.k for r in with_unique_key(df, "k").collect()]
    assert len(set(keys)) == 500


def test_global_rank_matches_sql_rank_with_nulls_first(spark):
    rng = random.Random(7)
    values = [None] * 40 + [Decimal(rng.randint(0, 30)) for _ in range(300)]
    rows = [(i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "id int, v decimal(10,0)").repartition(5)
    got = {r.id: r.rk for r in with_global_rank(df, "v", "rk", descending=True, nulls_first=True).collect()}

    def sort_key(v):
        return (0, 0) if v is None else (1, -v)
    for i, v in rows:
        want = 1 + sum(1 for _, w in rows if sort_key(w) < sort_key(v))
        assert got[i] == want
    assert got[0] == 1  # NULL ranks first, as in the source model
