"""URL filtering: rules for hosts and paths first, then a classifier of the characters of a URL.

The classifier is a logistic regression on hashed character n-grams of host and
path.  Spark fits it on a small table of labelled URLs and applies it inside the
JVM, so a page's text is never read.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
LABELLED = Path(__file__).with_name("labelled_urls.csv")
GRAMS, BUCKETS = (3, 4, 5), 1 << 16
CUTOFF = 0.6  # Above one half, since losing a good page costs more than keeping a bad one.


class Rule(NamedTuple):
    """A verdict for the URLs of ``host`` and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str


def _lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z in lower case) and the path of ``url``; both empty if it is null or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, url.substr(F.instr(url, "://") + 3, F.length(url)))
    part = lambda i: F.coalesce(F.regexp_extract(rest, "^([^/?#]*)([^?#]*)", i), F.lit(""))
    return _lower(part(1)), part(2)


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """``rule`` and ``verdict`` of the longest rule that fits; null if none does.

    Of two equally long ones the one with the longer host counts, of two equal ones ``block``.
    """
    order = sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host), r.verdict == BLOCK), reverse=True)
    fits = lambda r: ((host == r.host.lower()) | host.endswith("." + r.host.lower())) & path.startswith(r.path)
    return F.coalesce(F.lit(None), *[F.when(fits(r), F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
                                     for r in order])


def character_grams(host: Column, path: Column) -> Column:
    """Every run of 3, 4 and 5 characters of host and path, in lower case."""
    def runs(chars: Column, n: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(chars) - n + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.array_join(F.slice(chars, i, n), ""))

    # As the only element of an array, the characters are split off once, not once a run.
    whole = F.array(F.split(F.concat(F.lit("."), host, F.lower(path)), ""))
    return F.flatten(F.transform(whole, lambda chars: F.concat(*[runs(chars, n) for n in GRAMS])))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The table of ``url`` and ``verdict`` that comes with the library; all its URLs are made up."""
    with LABELLED.open(newline="") as file:
        return spark.createDataFrame([(r["url"], r["verdict"]) for r in csv.DictReader(file)], "url string, verdict string")


def fit_urls(labelled: DataFrame) -> PipelineModel:
    """A classifier fitted on ``url`` and ``verdict``, which must hold both verdicts; rows without one are left out."""
    rows = (labelled.filter(F.col("verdict").isin(ALLOW, BLOCK))
            .select(character_grams(*host_and_path(F.col("url"))).alias("grams"), (F.col("verdict") == BLOCK).cast("int").alias("label")))
    return Pipeline(stages=[HashingTF(numFeatures=BUCKETS, binary=True, inputCol="grams", outputCol="features"),
                            LogisticRegression(regParam=0.02, standardization=False, maxIter=30)]).fit(rows.coalesce(1).cache())


def judge_urls(pages: DataFrame, rules: Sequence[Rule], model: PipelineModel, cutoff: float = CUTOFF) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` of every row of ``pages`` (``page_id``, ``url``).

    ``score`` is the classifier's chance that the URL is unwanted.  It decides,
    from ``cutoff`` on, where no rule fits; ``rule`` is null there.  A URL that
    is null or has no ``://`` has an empty host and path, which no rule with a
    host fits.  Repeated rows give equal rows.  ``rules`` become part of the
    plan: pass some hundred at most.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    rows = rows.withColumn("fitting", fitting_rule(F.col("host"), F.col("path"), rules)) if rules else rows.withColumn(
        "fitting", F.lit(None).cast("struct<rule:string,verdict:string>"))
    scored = model.transform(rows.withColumn("grams", character_grams(F.col("host"), F.col("path"))))
    score = vector_to_array("probability")[1]
    return scored.select("page_id", "host", "path", F.col("fitting.rule").alias("rule"),
                         F.coalesce("fitting.verdict", F.when(score >= cutoff, BLOCK).otherwise(ALLOW)).alias("verdict"), score.alias("score"))
