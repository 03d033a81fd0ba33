"""Rules on URLs against a plain version, and the classifier on labelled URLs that it was not fitted on."""

import re

import pytest
from pyspark.sql import functions as F

from recordweave.llm import url_filter
from recordweave.llm.url_filter import Rule

# Made-up rules and URLs.
RULES = [Rule("com", "/", "allow"), Rule("Shop.com", "/en/", "block"), Rule("www.shop.com", "/en/", "allow"), Rule("net", "/es/", "block"),
         Rule("net", "/es/", "allow"), Rule("a.net", "/e", "allow")]
URLS = [None, "", "shop.com/en/", "http://SHOP.com/en/1", "https://www.shop.com/en/?x=/de/", "https://www.shop.com/EN/", "http://myshop.com/en/",
        "ftp://x.net/es/a#b", "ftp://a.net/es/", "http://x.com", "http://x.com?u=http://y.net/es/", "a\nb://c.com/\nd#", "http://É.com/", "://",
        "http://" + "a." * 30_000 + "com/" + "en/" * 30_000]
SCHEMA = "page_id long, url string, host int, path int, rule int, verdict int, score int, label int"


@pytest.fixture(scope="module")
def model(spark):
    return url_filter.fit_urls(url_filter.labelled_urls(spark))


def plain_version(url):
    if "://" not in (url or ""):
        return "", "", None, None
    host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in RULES if ("." + host).endswith("." + r.host.lower()) and path.startswith(r.path)]
    best = max(fits, key=lambda r: (len(r.host + r.path), len(r.host), r.verdict), default=None)
    return host, path, best and best.host + best.path, best and best.verdict


def test_longest_fitting_rule_decides(spark, model):
    pages = spark.createDataFrame([(i, u, *[0] * 6) for i, u in [*enumerate(URLS), (1, "")]], SCHEMA)
    found = url_filter.judge_urls(pages, RULES, model).collect()
    assert len(found) == len(URLS) + 1
    for r in found:
        host, path, rule, verdict = plain_version(URLS[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == (verdict or ("block" if r.score >= url_filter.CUTOFF else "allow"))
    assert url_filter.judge_urls(pages.limit(0), RULES, model).count() == 0
    assert {r.rule for r in url_filter.judge_urls(pages, [], model).collect()} == {None}


def test_classifier_on_urls_held_out(spark):
    labelled = url_filter.labelled_urls(spark).withColumn("part", F.pmod(F.xxhash64("url"), F.lit(3)))
    scores = {"allow": [], "block": []}
    for part in range(3):
        fitted = url_filter.fit_urls(labelled.filter(F.col("part") != part))
        held = labelled.filter(F.col("part") == part).select(F.col("verdict").alias("page_id"), "url")
        for r in url_filter.judge_urls(held, [], fitted).collect():
            scores[r.page_id].append(r.score)
    # The chance that an unwanted URL scores above a wanted one.
    assert sum(b > a for b in scores["block"] for a in scores["allow"]) / len(scores["block"]) / len(scores["allow"]) > 0.8


def test_classifier_on_unseen_hosts(spark, model):
    # Made-up hosts that are not in the labelled table.
    bad = ["https://www.mega-casino.example.org/en/5", "http://best-pills.example.net/x", "https://porn-site.example.com/", "https://ads-hub.example.com/de/7"]
    good = ["https://www.city-theatre.example.org/en/5", "http://rowing-club.example.net/x", "https://oldmaps.example.com/"]
    found = url_filter.judge_urls(spark.createDataFrame([(u, u) for u in bad + good], "page_id string, url string"), [], model)
    assert {r.page_id for r in found.collect() if r.verdict == "block"} == set(bad)
