"""URL filtering by policy rules and, where no rule applies, by a learned classifier.

The classifier is a logistic regression on hashed character n-grams of the host and the
path, trained from a small labelled table. Parsing, rules, features and scoring all run in
the JVM; pages are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.llm.quality import let
from marketstar.llm.scratch import new_folder, stored

SURROUNDINGS = (("", "com", "en", 12), ("www.", "net", "de", 345), ("m.", "org", "fr", 6789), ("blog.", "net", "es", 40))

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
N_FEATURES = 1 << 18

UNWANTED = ("casino casinos poker pokerstar bets betting gambling gamble wager slots jackpot lottery lotto roulette "
            "blackjack bingo bookmaker sportwetten apuestas paris-sportifs adult xxx porn porno pornos sex sexy escort "
            "erotik erotic nude nudes webcam hookup pills viagra cialis pharmacy pharma apotheke steroids diet-pills "
            "ads adserver adclick advert tracker tracking popunder popups banner clicks clickbait spam spammer farm "
            "warez cracked keygen serials torrent torrents phishing malware payday loans kredit replica fakes").split()
COMPANIONS = "free cheap win best top online x 24 buy hot easy big".split()
ORDINARY = ("news newspaper library school schule university museum science health recipes garden gardening weather "
            "travel music sports city council research journal docs history art books kitchen forum support theatre "
            "nation thing other winter freedom station engine cheese traffic address window letter country adventure "
            "sussex analysis border sextant package credits loaner farmhouse crackers trackside market museo ville "
            "escola wetter zeitung medicine hospital football cinema camping planet railway harbour").split()


def parsed(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without `://`."""
    start = F.locate("://", url)
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return (F.translate(F.regexp_extract(rest, r"^[^/?#]*+", 0), CAPITALS, SMALL),
            F.regexp_extract(rest, r"^[^/?#]*+([^?#]*+)", 1))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule (verdict, host and path start) that fits, as a struct; null if none
    does. A rule fits its host and all subdomains. For policies of up to some hundred rules."""
    def fits(rule):
        own_host, slash, start = rule.partition("/")
        return ((host == own_host) | host.endswith(f".{own_host}")) & path.startswith(slash + start)

    longest_first = sorted(rules, key=lambda r: (-len(r[1]), r))
    return F.coalesce(*[F.when(fits(rule), F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")))
                        for verdict, rule in longest_first])


def _grams(text: Column, mark: str, widths: Sequence[int]) -> Column:
    """Character n-grams of each width, with the text's ends marked."""
    def of(chars):
        one = lambda n: F.when(F.size(chars) >= n, F.transform(
            F.sequence(F.lit(0), F.size(chars) - n),
            lambda i: F.concat(F.lit(mark), *[F.get(chars, i + k) for k in range(n)]))).otherwise(F.array())
        return F.concat(*[one(n) for n in widths])
    return let(F.split(F.concat(F.lit("^"), text, F.lit("$")), ""), of)


def with_features(urls: DataFrame, widths: Sequence[int] = (3, 4, 5)) -> DataFrame:
    """`urls` with its host and path as a vector of hashed n-grams in the column `grams`."""
    host, path = parsed(F.col("url"))
    words = F.concat(_grams(host, "host:", widths), _grams(F.translate(path, CAPITALS, SMALL), "path:", widths))
    hashed = HashingTF(numFeatures=N_FEATURES, binary=True, inputCol="_words", outputCol="grams")
    return hashed.transform(urls.withColumn("_words", words)).drop("_words")


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The default training table (url, unwanted): invented addresses, made by
    joining topic words with companions; prefixes, endings and language paths carry no label."""
    rows = []
    for unwanted, topics in ((1.0, UNWANTED), (0.0, ORDINARY)):
        for i, topic in enumerate(topics):
            # Companions go with topics of both kinds; ordinary topics also with each other.
            others = [COMPANIONS[(i + k) % len(COMPANIONS)] for k in (1, 4, 6)]
            others += [] if unwanted else [ORDINARY[(i + k) % len(ORDINARY)] for k in (2, 5)]
            names = [topic, *[f"{topic}-{o}" for o in others], *[f"{o}-{topic}" for o in others],
                     *[f"{topic}{o}" for o in others]]
            for name in names:
                # The same surroundings for every name, so that they carry no label.
                rows += [(f"https://{prefix}{name}.example.{ending}/{language}/{number}", unwanted)
                         for prefix, ending, language, number in SURROUNDINGS]
            rows += [(f"https://{prefix}pages.example.{ending}/{topic}/{number}", unwanted)
                     for prefix, ending, _, number in SURROUNDINGS]
    return spark.createDataFrame(rows, "url string, unwanted double")


def train(labelled: DataFrame) -> LogisticRegressionModel:
    """Fit the classifier to a table of url and unwanted (1.0 or 0.0).

    The model is written to the shared folder and read back: a model as fitted holds on to its
    training run, which cannot be sent to tasks.
    """
    rows = stored(with_features(labelled).select("grams", "unwanted").coalesce(1), "labelled-urls")
    fitted = LogisticRegression(featuresCol="grams", labelCol="unwanted", regParam=0.002, maxIter=30,
                                standardization=False).fit(rows)
    path = new_folder(labelled.sparkSession, "url-model")
    fitted.save(path)
    return LogisticRegressionModel.load(path)


def judge(pages: DataFrame, rules: Sequence[tuple[str, str]], model: LogisticRegressionModel,
          least_odds: float = 4.0) -> DataFrame:
    """`pages` with host, path, rule and verdict (allow or block) in place of url.

    The longest matching rule decides; without one, the classifier does, which blocks at odds
    of `least_odds` to one or more: a host unlike anything labelled is allowed. A URL that is null
    or has no `://` has an empty host and path, which say nothing against it: it is allowed.
    Only `page_id` and `url` are read, so other columns cannot clash.
    """
    host, path = parsed(F.col("url"))
    scored = model.transform(with_features(pages.select("page_id", "url")))
    learned = F.when((F.element_at(vector_to_array("rawPrediction"), 2) > math.log(least_odds)) & (host != ""), "block").otherwise("allow")
    rule = matching_rule(F.col("host"), F.col("path"), rules) if rules else F.lit(None).cast("struct<rule:string,verdict:string>")
    return (scored.select("page_id", host.alias("host"), path.alias("path"), learned.alias("learned"))
            .withColumn("found", rule)
            .select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                    F.coalesce("found.verdict", "learned").alias("verdict")))
