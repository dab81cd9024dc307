"""Allow or block URLs: host and path rules first, a classifier on character n-grams for the rest.

Rules decide what they match.  For all other URLs a logistic regression on
hashed character n-grams of host and path gives the verdict; it is trained on
a small table of labelled URLs, so it carries the rules' intent over to hosts
and paths that no rule names.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NGRAM = 4
HASHED_FEATURES = 1 << 16
#: Labelled URLs that the classifier is fitted on, at most.
TRAINING_ROWS = 20_000


class Rule(NamedTuple):
    """``text`` is a host, matched with all its subdomains, and the start of a path, such as ``example.com/en/``."""

    text: str
    verdict: str


#: The rules in force.
RULES = (
    Rule("com/", "allow"),
    Rule("example.com/en/", "block"),
    Rule("www.example.com/en/", "allow"),
    Rule("net/es/", "block"),
    Rule("net/fr/", "block"),
)


def host_of(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without ``://``."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """From the host's end to the next ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def matched_rule(host: Column, path: Column, rules: Sequence[Rule] = RULES) -> Column:
    """The longest rule that fits, as a struct of its text and verdict; null without one."""

    def fits(rule: Rule) -> Column:
        domain, slash, start = rule.text.partition("/")
        return ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)

    longest_first = sorted(rules, key=lambda rule: -len(rule.text))
    return F.coalesce(*(F.when(fits(rule), F.struct(F.lit(rule.text).alias("text"), F.lit(rule.verdict).alias("verdict"))) for rule in longest_first))


def _ngrams(part: Column, name: str) -> Column:
    """All n-grams of a text between marks for its start and end, prefixed with the part's name."""
    marked = F.concat(F.lit("^"), part, F.lit("$"))
    return F.transform(F.sequence(F.lit(1), F.greatest(F.length(marked) - NGRAM + 1, F.lit(1))), lambda at: F.concat(F.lit(f"{name}:"), F.substring(marked, at, F.lit(NGRAM))))


def _with_features(urls: DataFrame) -> DataFrame:
    grams = urls.withColumn("url_grams", F.concat(_ngrams(F.col("host"), "host"), _ngrams(F.col("path"), "path")))
    return HashingTF(numFeatures=HASHED_FEATURES, binary=True, inputCol="url_grams", outputCol="url_features").transform(grams)


def fit_url_classifier(labelled: DataFrame, most_rows: int = TRAINING_ROWS):
    """Fit on ``host``, ``path`` and ``verdict``; of a larger table, on the rows with the smallest hashes.

    None if the table names fewer than two verdicts, as there is nothing to learn.
    """
    sample = labelled.select("host", "path", (F.col("verdict") == "block").cast("double").alias("label")).orderBy(F.xxhash64("host", "path"), "host", "path").limit(most_rows)
    sample = _with_features(sample).select("url_features", "label").cache()
    try:
        if sample.select("label").distinct().count() < 2:
            return None
        return LogisticRegression(featuresCol="url_features", labelCol="label", regParam=1e-3, maxIter=50).fit(sample)
    finally:
        sample.unpersist()


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES, labelled: DataFrame | None = None) -> DataFrame:
    """Verdict for each page's URL.

    Returns one row per input row: ``page_id``, ``host``, ``path``, ``rule``
    (the longest that fits, else null) and ``verdict``.  Without a table of
    labelled URLs (``host``, ``path``, ``verdict``), the URLs that rules
    decide are the examples.  Where the examples hold one verdict only or
    none, URLs without a rule are allowed.  Null URLs and those without
    ``://`` have an empty host and path; other columns are ignored.
    """
    url = F.col("url").cast("string")
    found = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path")).withColumn("found", matched_rule(F.col("host"), F.col("path"), rules))
    if labelled is None:
        labelled = found.filter("found is not null").select("host", "path", "found.verdict")
    model = fit_url_classifier(labelled)
    judged = model.transform(_with_features(found)).withColumn("learned", F.when(F.col("prediction") == 1, "block").otherwise("allow")) if model else found.withColumn("learned", F.lit("allow"))
    return judged.select("page_id", "host", "path", F.col("found.text").alias("rule"), F.coalesce("found.verdict", "learned").alias("verdict"))


def page_verdicts(spark, sf_dir: str) -> DataFrame:
    """Allow or block for the URL of every page."""
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"))
