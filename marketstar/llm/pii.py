"""Personal data and credentials, in built-in Spark expressions only.

Emails, IP addresses, card and phone numbers have a form that decides by itself, with a
check of ranges, digit counts or the check digit. Credentials have none, so every token
that mixes letters and digits is a candidate, and several weak labelers vote on it: known
key formats, a gazetteer of cue words, the context of an assignment, and the token's shape.
Expectation-maximisation estimates from the whole corpus how reliable each labeler is. The
resulting probabilities train a small logistic classifier on features of the token and its
context, and that classifier decides.

Spark counts the votes and features of the corpus; what reaches the driver is one row per
combination that occurs, of which there can be no more than a few hundred.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from marketstar.llm.quality import let
from marketstar.llm.scratch import stored

# Possessive repeats and the guards before the first character keep matching linear in the
# text; they find what the plain patterns find, leftmost and without overlap.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = (*PATTERNS, "secret")
#: Tokens of eight or more characters with a letter and a digit.
CANDIDATE = (r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]*+[0-9])(?=[0-9_/+-]*+[A-Za-z])[A-Za-z0-9_/+-]{8,}+=*+")

KEY_FORMAT = (r"^(?:AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36,}|sk-[A-Za-z0-9_-]{20,}|xox[abp]-[A-Za-z0-9-]{10,}"
              r"|AIza[A-Za-z0-9_-]{35}|[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64})$")
CUE = r"(?i)(?:passw(?:or)?d|passwd|pwd|secret|token|api[ _-]?key|access[ _-]?key|credentials?|bearer|auth)\W{0,6}$"
HARMLESS_CUE = r"(?i)(?:commit|revision|checksum|isbn|issn|version|serial|model|order|page|chapter)\W{0,6}$"
ASSIGNED = r"[=:]\s{0,2}[\"']?$"
CONTEXT = 40  # characters kept before a match


def _found(text: Column, kind: str, pattern: str) -> Column:
    """The matches of `pattern`: their number, the characters since the match before, the
    characters right before, and the match."""
    def with_gaps(matches):
        def zipped(gaps):
            return F.transform(matches, lambda m, i: F.struct(
                F.lit(kind).alias("kind"), i.alias("i"), F.length(F.get(gaps, i)).alias("gap"),
                F.right(F.get(gaps, i), F.lit(CONTEXT)).alias("before"), m.alias("match")))
        return F.when(F.size(matches) > 0, let(F.split(text, pattern, -1), zipped))
    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), with_gaps)


def passes_check_digit(digits: Column) -> Column:
    """Whether a string of digits satisfies the Luhn formula."""
    n = F.length(digits)

    def worth(i):
        d = F.substring(digits, i, F.lit(1)).cast("int")
        twice = d * 2
        return F.when((n - i) % 2 == 1, F.when(twice > 9, twice - 9).otherwise(twice)).otherwise(d)

    total = F.aggregate(F.sequence(F.lit(1), n), F.lit(0), lambda acc, i: acc + worth(i))
    return F.when(n > 0, total % 10 == 0).otherwise(False)


def _valid(kind: Column, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    n = F.length(digits)
    # Parts of any length: without leading zeros, at most three digits and at most 255.
    in_range = F.forall(F.split(match, r"\."), lambda p: let(
        F.regexp_replace(p, "^0+", ""), lambda q: (F.length(q) <= 3) & (F.lpad(q, 3, "0") <= "255")))
    return (F.when(kind == "ip", in_range)
            .when(kind == "card", F.when(n.between(14, 19), passes_check_digit(digits)).otherwise(False))
            .when(kind == "phone", n.between(10, 15)).otherwise(True))


def votes(value: Column, before: Column) -> dict[str, Column]:
    """What each labeler says of a candidate: 1 for a credential, -1 against, 0 nothing."""
    digits = F.length(F.regexp_replace(value, "[^0-9]", "")) / F.length(value)
    return {
        "format": F.when(value.rlike(KEY_FORMAT), 1).otherwise(0),
        "gazetteer": F.when(before.rlike(CUE), 1).when(before.rlike(HARMLESS_CUE), -1).otherwise(0),
        "context": F.when(before.rlike(ASSIGNED), 1).otherwise(-1),
        "shape": F.when((F.length(value) >= 16) & digits.between(0.1, 0.9), 1)
                  .when((F.length(value) < 12) | (digits < 0.1), -1).otherwise(0),
    }


def features(value: Column, before: Column) -> dict[str, Column]:
    """Yes-or-no features of a candidate for the final classifier."""
    digits = F.length(F.regexp_replace(value, "[^0-9]", "")) / F.length(value)
    return {
        "known_format": value.rlike(KEY_FORMAT), "cue": before.rlike(CUE),
        "harmless_cue": before.rlike(HARMLESS_CUE), "assigned": before.rlike(ASSIGNED),
        "long": F.length(value) >= 16, "very_long": F.length(value) >= 32,
        "many_digits": digits >= 0.2, "word_like": value.rlike("^[A-Za-z]?[a-z]+[0-9]{1,4}$"),
        "hyphenated": value.rlike("^[A-Za-z0-9]{1,9}(?:[-/_][A-Za-z0-9]{1,9})+$"),
    }


def labeler_reliability(patterns: list[Row], labelers: list[str], rounds: int = 50) -> list[float]:
    """The probability of a credential for each vote pattern (a row of votes and its count n).

    Expectation-maximisation over the labelers' vote rates in both classes. It starts from
    labelers that are mostly right, and a few imagined votes keep rates off 0 and 1, so an
    empty or one-sided corpus gives sensible values too.
    """
    said = (-1, 0, 1)
    usual = {True: {-1: 0.1, 0: 0.3, 1: 0.6}, False: {-1: 0.6, 0: 0.35, 1: 0.05}}
    rates = {c: {l: dict(usual[c]) for l in labelers} for c in usual}
    share, chances = 0.3, []
    for _ in range(rounds):
        chances = []
        for p in patterns:
            yes, no = (math.log(prior) + sum(math.log(rates[c][l][p[l]]) for l in labelers)
                       for c, prior in ((True, share), (False, 1 - share)))
            chances.append(1 / (1 + math.exp(min(700.0, no - yes))))
        total = sum(p["n"] for p in patterns)
        share = (3 + sum(q * p["n"] for q, p in zip(chances, patterns))) / (10 + total)
        for c in usual:
            of = [p["n"] * (q if c else 1 - q) for q, p in zip(chances, patterns)]
            for l in labelers:
                for v in said:
                    votes_for = sum(w for w, p in zip(of, patterns) if p[l] == v)
                    rates[c][l][v] = (votes_for + 10 * usual[c][v]) / (sum(of) + 10)
    return chances


def logistic_weights(rows: list[tuple[list[float], float, float]], steps: int = 400) -> list[float]:
    """Weights (the last is the intercept) fitted to rows of (features, probability, count)."""
    n = len(rows[0][0]) + 1 if rows else 1
    w = [0.0] * n
    total = sum(c for *_, c in rows) or 1.0
    for _ in range(steps):
        slope = [1e-3 * x for x in w]
        for x, y, c in rows:
            x = [*x, 1.0]
            error = 1 / (1 + math.exp(-max(-30.0, min(30.0, sum(a * b for a, b in zip(w, x)))))) - y
            for k in range(n):
                slope[k] += error * x[k] * c / total
        w = [a - 2.0 * s for a, s in zip(w, slope)]
    return w


def is_credential(candidates: DataFrame) -> Column:
    """The classifier trained on these candidates (columns match and before), as a condition."""
    value, before = F.col("match"), F.col("before")
    vote, feature = votes(value, before), features(value, before)
    seen = (candidates.select(*[c.alias(k) for k, c in vote.items()],
                              *[c.cast("double").alias(f"is_{k}") for k, c in feature.items()])
            .groupBy(*vote, *[f"is_{k}" for k in feature]).agg(F.count(F.lit(1)).alias("n")).collect())
    seen.sort()
    chances = labeler_reliability(seen, list(vote))
    # Every combination weighs by the logarithm of its count, so that common ones don't drown the rest.
    weights = logistic_weights([([r[f"is_{k}"] for k in feature], q, math.log1p(r["n"]))
                                for r, q in zip(seen, chances)])
    if len(weights) == 1:
        return F.lit(False)
    score = reduce(lambda a, b: a + b, [c.cast("double") * w for c, w in zip(feature.values(), weights)])
    return score + weights[-1] > 0


def find_private_data(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, text_key, and its spans as an array of (start, rank of the kind, end,
    kind), ordered so; start and end count characters, end exclusive.

    A credential that overlaps one of the other kinds is left out; other overlaps stay. Null
    and empty texts have no spans. Equal rows get equal spans. Other columns are not read.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = [F.coalesce(_found(text, k, p), F.array()) for k, p in (*PATTERNS.items(), ("secret", CANDIDATE))]
    scanned = stored(docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.concat(*found).alias("found")),
                     "matches")
    one_text = (scanned.filter(F.size("found") > 0).groupBy("doc_id", "text_key")
                .agg(F.first("found").alias("found")))
    of_text = ["doc_id", "text_key"]
    so_far = Window.partitionBy(*of_text, "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    placed = stored(
        one_text.select(*of_text, F.explode("found").alias("f")).select(*of_text, "f.*")
        .withColumn("end", F.sum(F.col("gap") + F.length("match")).over(so_far))
        .withColumn("start", F.col("end") - F.length("match"))
        .filter(_valid(F.col("kind"), F.col("match"))), "places")
    secret = F.col("kind") == "secret"
    # Going up by start, then down: the furthest end before, and the nearest start behind.
    by_start = Window.partitionBy(*of_text).orderBy("start", F.col("end").desc(), "kind")
    base_end = F.max(F.when(~secret, F.col("end"))).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    next_base = F.min(F.when(~secret, F.col("start"))).over(by_start.rowsBetween(1, Window.unboundedFollowing))
    alone = F.coalesce(base_end <= F.col("start"), F.lit(True)) & F.coalesce(next_base >= F.col("end"), F.lit(True))
    candidates = stored(placed.withColumn("alone", alone).filter(~secret | F.col("alone")), "candidates")
    rank = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind")).cast("int")
    spans = (candidates.filter(~secret | is_credential(candidates.filter(secret)))
             .groupBy(F.col("doc_id").alias("d"), F.col("text_key").alias("t"))
             .agg(F.sort_array(F.collect_list(F.struct("start", rank.alias("rank"), "end", "kind"))).alias("spans")))
    spans = stored(spans, "spans")
    none = F.array().cast(spans.schema["spans"].dataType)
    return (scanned.select(*of_text)
            .join(spans, F.col("doc_id").eqNullSafe(F.col("d")) & F.col("text_key").eqNullSafe(F.col("t")), "left")
            .select(*of_text, F.coalesce("spans", none).alias("spans")))


#: Spans that may be sent to all tasks at once (about 50 MB); with more, documents are shuffled to them.
SENT_SPANS = 500_000


def redact(docs: DataFrame) -> DataFrame:
    """`docs` with every span of its texts replaced by its kind, as in [EMAIL]; overlapping
    spans become one. All columns stay; texts without spans, null ones too, are unchanged, and
    an empty table stays empty."""
    spans = find_private_data(docs).filter(F.size("spans") > 0).dropDuplicates(["doc_id", "text_key"])
    spans = stored(spans.select(F.struct("doc_id", "text_key").alias("_of"), F.col("spans").alias("_spans")),
                   "redactions")
    if (spans.agg(F.sum(F.size("_spans"))).first()[0] or 0) <= SENT_SPANS:
        spans = F.broadcast(spans)

    def replaced(ends):
        """`ends`: for each span, how far the spans before it reach."""
        cut = F.transform("_spans", lambda s, i: F.when(s["start"] >= F.get(ends, i), F.concat(
            F.substring("text", (F.get(ends, i) + 1).cast("int"), (s["start"] - F.get(ends, i)).cast("int")),
            F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise(""))
        last = F.greatest(F.element_at(ends, -1), F.array_max(F.transform("_spans", lambda s: s["end"])))
        return F.concat(F.array_join(cut, ""), F.substring("text", (last + 1).cast("int"), F.length("text")))

    reach = F.transform("_spans", lambda s, i: F.coalesce(F.array_max(F.transform(
        F.slice("_spans", F.lit(1), i), lambda p: p["end"])), F.lit(0).cast("long")))
    key = F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_key"))
    whole = docs.select("text", key.alias("_key"), F.struct(*[f"`{c}`" for c in docs.columns]).alias("_doc"))
    joined = whole.join(spans, F.col("_key").eqNullSafe(F.col("_of")), "left")
    text = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(let(reach, replaced))
    return joined.select(*[text.alias("text") if c == "text" else F.col(f"_doc.`{c}`") for c in docs.columns])
