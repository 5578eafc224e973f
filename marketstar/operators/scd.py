"""Slowly changing dimensions: apply a dated snapshot, and look up the version valid on a date.

A dimension row carries `valid_from`, `valid_to` (exclusive), `is_current` and a
`record_hash` of its tracked attributes. Applying a snapshot dated d:

* a key whose tracked values changed gets its current row closed at d and a new current
  row, with a new surrogate key, valid from d (type 2);
* a key whose tracked values are unchanged gets its other attributes overwritten on all
  of its versions, keys unchanged (type 1);
* a current row that starts on d takes the snapshot's values itself and keeps its surrogate
  key, so facts that hold the key stay right; the key's other rows stay as they are;
* an unknown key gets a current row valid from d; keys absent from the snapshot stay;
* a key with differing snapshot rows on d is rejected and left unchanged, and so is a
  key whose current row starts after d (the snapshot is older than what is known).

Reapplying the same snapshot changes nothing. The work is joins on the natural key
plus one aggregation; no row passes through the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketstar.functions.expressions import record_hash
from marketstar.operators.keys import with_unique_key

OPEN_END = dt.date(9999, 12, 31)


class Applied(NamedTuple):
    """What a snapshot left: the new dimension, the rejected snapshot rows, and for every key of
    the snapshot (`snapshot_key`) its `outcome`: rejected, added, changed or unchanged."""
    dimension: DataFrame
    rejected: DataFrame
    outcomes: DataFrame


def scd2_apply(dim: DataFrame, snapshot: DataFrame, key: str, sk: str, tracked: Sequence[str],
               untracked: Sequence[str], change_date: dt.date,
               carry_current: dict[str, str] | None = None, first_new_key: int | None = None) -> Applied:
    """Apply one dated snapshot.

    `snapshot` holds the key and the attributes, already cleaned like the dimension's
    source. Tracked attributes named in `carry_current` are not in the snapshot: they
    keep the key's current value, or the given default for a new key. New surrogate keys
    start at `first_new_key`, by default above the highest one in `dim`.

    Only versions of the snapshot's keys are worked on; all other rows pass straight to
    the result. Those versions and the distinct snapshot rows are unioned and every decision
    is taken by one window partitioned by the natural key, so a key's rows (its few versions
    and snapshot rows) meet in one task.
    """
    d = F.lit(change_date)
    carry_current = carry_current or {}
    attrs = [key, *tracked, *untracked]
    from_snapshot = [c for c in attrs if c not in carry_current]
    snap = snapshot.select(*from_snapshot).distinct().withColumn("_is_snap", F.lit(True))
    keys = snapshot.select(F.col(key).alias("_touched")).distinct()
    is_touched = F.col(key).eqNullSafe(F.col("_touched"))
    touched = dim.join(keys, is_touched, "left_semi")
    u = touched.withColumn("_is_snap", F.lit(False)).unionByName(snap, allowMissingColumns=True)

    w = Window.partitionBy(key)
    is_snap = F.col("_is_snap")
    current_row = ~is_snap & F.coalesce(F.col("is_current"), F.lit(False))
    for c, default in carry_current.items():
        kept_value = F.coalesce(F.max(F.when(current_row, F.col(c))).over(w), F.lit(default))
        u = u.withColumn(c, F.when(is_snap, kept_value).otherwise(F.col(c)))
    u = u.withColumn("_s_hash", F.when(is_snap, record_hash(*tracked)))
    u = u.withColumns({
        "_n_snap": F.count_if(is_snap).over(w),
        "_n_known": F.count_if(~is_snap).over(w),
        "_snap_hash": F.max("_s_hash").over(w),
        "_cur_from": F.max(F.when(current_row, F.col("valid_from"))).over(w),
        **{f"_s_{c}": F.max(F.when(is_snap, F.col(c))).over(w) for c in (*tracked, *untracked)},
    })
    any_current = lambda condition: F.coalesce(F.max(F.when(current_row, condition)).over(w), F.lit(False))
    same_hash = F.col("record_hash") == F.col("_snap_hash")
    applies = (F.col("_n_snap") == 1) & F.coalesce(F.col("_cur_from") <= d, F.lit(True))
    u = u.withColumns({"_applies": applies, "_has_equal": any_current(same_hash), "_differs": any_current(~same_hash),
                       "_starts_now": F.coalesce(F.col("_cur_from") == d, F.lit(False))}).checkpoint(eager=True)

    rejected = u.where(is_snap & ~F.col("_applies")).select(*attrs)
    outcome = (F.when(~F.col("_applies"), "rejected").when(F.col("_n_known") == 0, "added")
               .when(F.col("_differs"), "changed").otherwise("unchanged"))
    outcomes = u.where(is_snap).select(F.col(key).alias("snapshot_key"), outcome.alias("outcome")).distinct()

    current = F.col("_applies") & F.coalesce(F.col("is_current"), F.lit(False))
    in_place = current & (F.col("valid_from") == d)
    closed = current & ~F.col("_starts_now") & ~same_hash
    everywhere = F.col("_applies") & ~F.col("_starts_now") & F.col("_has_equal")
    taken = lambda c, when: F.when(when, F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c)
    kept = u.where(~is_snap).select(
        sk, key, *[taken(c, in_place) for c in tracked], *[taken(c, in_place | everywhere) for c in untracked],
        "valid_from",
        F.when(closed, d).otherwise(F.col("valid_to")).alias("valid_to"),
        F.when(closed, F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
        F.when(in_place, F.col("_snap_hash")).otherwise(F.col("record_hash")).alias("record_hash"),
    )
    fresh = (u.where(is_snap & F.col("_applies") & ~F.col("_has_equal") & ~F.col("_starts_now"))
             .select(key, *tracked, *untracked,
                     d.alias("valid_from"), F.lit(OPEN_END).alias("valid_to"),
                     F.lit(True).alias("is_current"), F.col("_s_hash").alias("record_hash")))
    if first_new_key is None:
        first_new_key = (dim.agg(F.max(sk)).first()[0] or 0) + 1
    fresh = with_unique_key(fresh, sk, start=first_new_key)
    untouched = dim.join(keys, is_touched, "left_anti").select(*kept.columns)
    return Applied(untouched.unionByName(kept).unionByName(fresh.select(*kept.columns)), rejected, outcomes)


def scd1_overwrite(dim: DataFrame, snapshot: DataFrame, key: str, attrs: Sequence[str]) -> DataFrame:
    """Correct `attrs` in place on every version of the keys in `snapshot` (type 1).

    Keys, validity and hashes are unchanged; keys absent from the snapshot keep their
    values. `snapshot` must hold one row per key (see `scd2_apply` for rejection).
    """
    s = snapshot.select(F.col(key).alias("_s_key"), *[F.col(c).alias(f"_s_{c}") for c in attrs])
    j = dim.join(s, F.col(key) == F.col("_s_key"), "left")
    matched = F.col("_s_key").isNotNull()
    return j.select(*[F.when(matched, F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c) if c in attrs
                      else F.col(c) for c in dim.columns])


def as_of_lookup(facts: DataFrame, fact_key: str, fact_date: str, dim: DataFrame, dim_key: str,
                 take: Sequence[str]) -> DataFrame:
    """Attach the dimension version valid on each fact's date.

    valid_from <= date < valid_to; a date before the first version takes the first
    version; a NULL date takes the current version; an unknown key gives NULLs. The
    join is an equi-join on the key with the interval as a residual condition, so it
    shuffles on the key and never pairs a fact with versions of other keys.
    """
    first = dim.groupBy(dim_key).agg(F.min("valid_from").alias("_first_from"))
    v = (dim.join(first, dim_key, "left")
         .select(F.col(dim_key).alias("_v_key"), "valid_from", "valid_to", "is_current",
                 (F.col("valid_from") == F.col("_first_from")).alias("_is_first"), *take))
    date = F.col(fact_date)
    in_range = (v["valid_from"] <= date) & (date < v["valid_to"])
    before_first = v["_is_first"] & (date < v["valid_from"])
    null_date = date.isNull() & v["is_current"]
    cond = (F.col(fact_key) == v["_v_key"]) & (in_range | before_first | null_date)
    return facts.join(v, cond, "left").drop("_v_key", "valid_from", "valid_to", "is_current", "_is_first")
