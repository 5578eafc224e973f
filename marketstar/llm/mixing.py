"""Mixing sources to target weights, in built-in Spark expressions.

Documents get hash-random keys; within each source they are put in key order, running sums
of their sizes give each one its stretch of the source, and the source is cut exactly at
its budget. A budget beyond the source's size repeats the source in whole epochs first. The
key range is dealt into slices, so a source that holds most of the corpus is summed by
many tasks: first within slices, then over the slices' totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketstar.llm.scratch import stored

NOT_SPACE = r"[^\x20\x09-\x0D]+"
DOCS_PER_SLICE = 250_000


def budgets(sources: DataFrame, weights: Sequence[float], max_epochs: float) -> DataFrame:
    """Per source (source, source_size): its target, sharing the total size by weight.

    Weights repeat over the sources in code point order, null last. A target stops at
    `max_epochs` times its source's size; the excess is shared by weight among the others.
    That is a common level L with target = min(cap, L * weight): sources sorted by
    cap / weight fill up first, and L follows from what they leave.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int"))
    s = (sources.withColumn("weight", weight)
         .withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
         .withColumn("fills_at", F.col("cap") / F.col("weight")))
    by_level = Window.orderBy("fills_at", F.col("source").isNull(), "source")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing)))
    s = s.withColumn("level", level)
    # The level is set by the first source that does not fill up.
    common = F.min(F.when(F.col("level") < F.col("fills_at"),
                          F.struct("fills_at", "level"))).over(everything)["level"]
    target = F.least(F.col("cap"), F.coalesce(common * F.col("weight"), F.col("cap")))
    return s.select("source", "source_size", target.alias("target"))


def _sized(docs: DataFrame, size: Column | None, seed: int, keep: Sequence[str]) -> DataFrame:
    size = F.regexp_count("text", F.lit(NOT_SPACE)) if size is None else size
    return docs.select(*keep, "doc_id", "source", F.coalesce(size, F.lit(0)).cast("long").alias("size"),
                       F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 1).alias("key"))


def source_cuts(sized: DataFrame, weights: Sequence[float], max_epochs: float) -> DataFrame:
    """Per source: source_size, target, the whole `epochs` that its budget holds, and where the
    rest of the budget ends: documents up to `cut_key` in key order are taken once more, and
    each document at that key gives only `cut_words` of its own.

    Sizes are summed by ranges of keys first; only the range in which a budget ends is looked
    at key by key. Rows with one key are copies of one row and share what is left evenly.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    budget = F.floor("target")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    plan = stored(budgets(sources.drop("n"), weights, max_epochs)
                  .join(sources.select(F.col("source").alias("s"), "n"), F.col("source").eqNullSafe(F.col("s")))
                  .select("source", "source_size", "target", epochs.cast("long").alias("epochs"),
                          (budget - epochs * F.col("source_size")).cast("long").alias("rest"),
                          F.ceil(F.col("n") / DOCS_PER_SLICE + 8).alias("slices")), "budgets")
    of = plan.select(F.col("source").alias("of"), "rest", "slices")
    # Slices are equal ranges of the random keys, in order.
    keyed = (sized.join(of, F.col("source").eqNullSafe(F.col("of"))).drop("of")
             .withColumn("slice", F.floor(F.col("key") / F.lit(float(2 ** 63)) * F.col("slices"))))
    earlier = lambda order: (Window.partitionBy("source").orderBy(order)
                             .rowsBetween(Window.unboundedPreceding, -1))
    before = lambda size, order: F.coalesce(F.sum(size).over(earlier(order)), F.lit(0))
    ends_here = (F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("sum"))
    last = stored(keyed.groupBy("source", "slice", "rest").agg(F.sum("size").alias("sum"))
                  .withColumn("before", before("sum", "slice")).filter(ends_here)
                  .select(F.col("source").alias("of"), F.col("slice").alias("at"), F.col("before").alias("offset")),
                  "last-slices")
    cuts = (keyed.join(last, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("at")))
            .groupBy("source", "key", "rest", "offset").agg(F.sum("size").alias("sum"), F.count(F.lit(1)).alias("copies"))
            .withColumn("before", F.col("offset") + before("sum", "key")).filter(ends_here)
            .select(F.col("source").alias("of"), F.col("key").alias("cut_key"),
                    F.floor((F.col("rest") - F.col("before")) / F.col("copies")).alias("cut_words")))
    return (plan.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left")
            .select("source", "source_size", "target", "epochs", "cut_key", "cut_words"))


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_epochs: float = 3.0,
        size: Column | None = None, seed: int = 17, keep: Sequence[str] = ()) -> DataFrame:
    """How much of each document the mix takes: doc_id, source, size, source_size, target, taken,
    and the columns of `docs` to `keep`.

    `size` counts a document's tokens; by default its words. `taken` counts repeats: with a
    budget of 2.3 times the source, every document is taken twice and those in the first 30%
    of the key order once more; the document at the cut gives only its first tokens. The
    order depends on doc_id, the text and the seed alone, so reruns agree. Empty and null
    texts have size 0 and give nothing; null sources form one source; an empty table gives no
    rows. Each row is decided by its source's cut, so documents are neither joined nor shuffled.
    """
    sized = stored(_sized(docs, size, seed, ()), "sizes")
    cuts = stored(source_cuts(sized, weights, max_epochs).withColumnRenamed("source", "_of"), "cuts")
    rows = _sized(docs, size, seed, [f"`{c}`" for c in keep]) if keep else sized
    more = (F.when(F.col("key") < F.col("cut_key"), F.col("size")).when(F.col("key") == F.col("cut_key"), F.col("cut_words"))
            .otherwise(0))
    return (rows.join(cuts, F.col("source").eqNullSafe(F.col("_of")))
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.col("epochs") * F.col("size") + more).cast("long").alias("taken"), *[f"`{c}`" for c in keep]))
