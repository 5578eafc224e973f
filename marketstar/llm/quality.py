"""Host-level quality rules, in built-in Spark expressions only.

Each document is measured once over its whole text. Hard rules (too short, mostly repeated
text) reject a document by themselves. Soft rules (symbols, repeated lines, odd word
lengths) can misfire, so their failures are judged by host: failures are counted per host,
each host's failure rate is shrunk towards the corpus by a beta prior fitted to all hosts.
A soft failure rejects a document, except on hosts whose shrunk rate lies far below the
prior's mean: failures there are taken for misfires. A document that fails no rule is always kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstar.llm.scratch import stored

SPACES = "\t\n\x0b\x0c\r "
SYMBOLS = "#*$%&|<>"


def words(text: Column) -> Column:
    """The runs of characters other than white space (space, tab to carriage return)."""
    return F.filter(F.split(F.translate(text, SPACES, " " * len(SPACES)), " "), lambda w: w != "")


def let(value: Column, body) -> Column:
    """`body(value)` with `value` computed once, however often `body` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _covered(starts: Column, width: int) -> Column:
    """How many positions the windows of `width` starting at `starts` (ascending) cover."""
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))

    def add(acc, p):
        end = p + width
        return F.struct(end.alias("end"),
                        (acc["n"] + end - F.greatest(acc["end"], p)).alias("n"))

    return F.aggregate(starts, zero, add, lambda acc: acc["n"])


def repeated_words(w: Column, width: int = 3) -> Column:
    """Words of array `w` that lie in a window of `width` words found twice or more."""

    def covered_by_repeats(grams):
        ordered = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))

        def repeats(s):
            same = lambda e, k: ((k > 0) & (F.get(s, k - 1)["g"] == e["g"])) | F.coalesce(
                F.get(s, k + 1)["g"] == e["g"], F.lit(False))
            return F.transform(F.filter(s, same), lambda e: e["i"])

        return F.when(F.size(F.array_distinct(grams)) == F.size(grams), 0).otherwise(
            _covered(F.sort_array(let(ordered, repeats)), width))

    grams = F.transform(F.sequence(F.lit(0), F.size(w) - width),
                        lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(width)]))
    return F.when(F.size(w) <= width, 0).otherwise(let(grams, covered_by_repeats))


def measure(docs: DataFrame, host: str = "source", keep: Sequence[str] = ()) -> DataFrame:
    """Text measures per document: doc_id, host, n_words, word_chars, n_symbols, n_lines,
    n_dup_lines, n_repeat_words, and the columns to `keep`. A null text has no words and no lines."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.translate(x, SPACES, "") != "")
    of_words = let(words(text), lambda w: F.struct(
        F.size(w).alias("n_words"), repeated_words(w).alias("n_repeat_words")))
    of_lines = let(lines, lambda x: F.struct(
        F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
    n = lambda c: c.cast("long")
    return (docs.select("doc_id", F.col(host).alias("host"), text.alias("text"), *keep)
            .select(*keep, "doc_id", "host", of_words.alias("w"), of_lines.alias("l"),
                    F.length(F.translate("text", SPACES, "")).alias("chars"),
                    (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).alias("symbols"))
            .select(*keep, "doc_id", "host", n(F.col("w.n_words")).alias("n_words"),
                    n(F.col("chars")).alias("word_chars"), n(F.col("symbols")).alias("n_symbols"),
                    n(F.col("l.n_lines")).alias("n_lines"), n(F.col("l.n_dup_lines")).alias("n_dup_lines"),
                    n(F.col("w.n_repeat_words")).alias("n_repeat_words")))


def host_verdicts(measured: DataFrame, tolerated_share: float = 0.5) -> DataFrame:
    """One row per host: documents, soft failures, the rate shrunk by an empirical beta
    prior, and `trusted`: whether that is below `tolerated_share` of the prior's mean, so that
    soft failures are taken for misfires.

    The prior's strength comes from the spread of the hosts' rates (method of moments); with
    a single host, or no spread, it weighs as much as one document.
    """
    hosts = stored(measured.groupBy("host").agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum(F.col("soft_failed").cast("long")).alias("n_failed")),
        "host-failures")
    prior = hosts.agg((F.sum("n_failed") / F.sum("n_docs")).alias("mean"),
                      F.var_samp(F.col("n_failed") / F.col("n_docs")).alias("spread")).first()
    mean, spread = prior["mean"] or 0.0, prior["spread"] or 0.0
    strength = max(1.0, mean * (1 - mean) / spread - 1) if spread > 0 else 1.0
    rate = (F.col("n_failed") + mean * strength) / (F.col("n_docs") + strength)
    return (hosts.select("host", "n_docs", "n_failed", rate.alias("failure_rate"))
            .withColumn("trusted", F.col("failure_rate") < tolerated_share * mean))


def judge(docs: DataFrame, host: str = "source", min_words: int = 50, max_repeated: float = 0.5,
          max_symbols_per_word: float = 0.1, max_duplicate_lines: float = 0.5,
          word_length: tuple[float, float] = (2.0, 20.0), tolerated_share: float = 0.5,
          keep: Sequence[str] = ()) -> DataFrame:
    """Judge every document: its measures, `base_failed`, `soft_failed`, its host's
    `failure_rate`, `kept`, and the columns of `docs` to `keep`.

    Documents with a null host form one host. Empty and null texts fail as too short.
    Repeated rows are judged alike; other columns of `docs` are not read.
    """
    n = F.greatest(F.col("n_words"), F.lit(1))
    mean_length = F.col("word_chars") / n
    measured = stored(
        measure(docs, host, keep)
        .withColumn("base_failed", (F.col("n_words") < min_words)
                    | (F.col("n_repeat_words") > max_repeated * F.col("n_words")))
        .withColumn("soft_failed", (F.col("n_symbols") > max_symbols_per_word * n)
                    | (F.col("n_dup_lines") > max_duplicate_lines * F.col("n_lines"))
                    | ~mean_length.between(*word_length)), "quality")
    hosts = stored(host_verdicts(measured, tolerated_share)
                   .select(F.col("host").alias("of"), "failure_rate", "trusted"), "hosts")
    return (measured.join(hosts, F.col("host").eqNullSafe(F.col("of")), "left").drop("of")
            .withColumn("kept", ~F.col("base_failed") & (~F.col("soft_failed") | F.col("trusted"))))


def without_rejected(docs: DataFrame, **rules) -> DataFrame:
    """`docs` without the documents that `judge` rejects. Each row is judged by itself and
    carried along, so nothing is joined back, and rows without doc_id or with a repeated one are
    safe. `rules` are those of `judge`."""
    whole = docs.withColumn("_doc", F.struct(*[F.col(f"`{c}`") for c in docs.columns]))
    return judge(whole, keep=["_doc"], **rules).filter("kept").select("_doc.*")
