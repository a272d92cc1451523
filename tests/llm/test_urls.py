"""Mined address rules against every combination counted by hand; all addresses are made up."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

from pyspark.sql import functions as F

from learnlog.llm import url_filter


def mined(spark, rows, **limits):
    decided = spark.createDataFrame(rows, "parts array<string>, verdict string")
    found = url_filter.mine_rules(decided, **limits).collect()
    return {(tuple(r["rule_parts"]), r["verdict"]): (round(r["confidence"], 6), round(r["support"], 6)) for r in found}


def test_mined_rules_equal_counted_combinations(spark):
    rows = [(["a", "b"], "block")] * 9 + [(["a"], "allow")] * 8 + [(["b", "c"], "allow")] * 7 + [(["c", "d"], "block")]
    support, confidence = 0.1, 0.8
    together, with_verdict = Counter(), Counter()
    for parts, verdict in rows:
        for n in range(1, len(parts) + 1):
            for chosen in combinations(parts, n):
                together[chosen] += 1
                with_verdict[chosen, verdict] += 1
    rules = {
        (chosen, verdict): (round(n / together[chosen], 6), round(n / len(rows), 6))
        for (chosen, verdict), n in with_verdict.items()
        if n >= support * len(rows) and n >= confidence * together[chosen]
    }
    # A combination with a part that decides as surely alone is not needed.
    needed = {
        (chosen, verdict): sure
        for (chosen, verdict), sure in rules.items()
        if len(chosen) == 1 or all(rules.get(((part,), verdict), (0,))[0] < sure[0] for part in chosen)
    }
    assert needed and mined(spark, rows, support=support, confidence=confidence) == needed


def test_long_addresses_have_few_combinations(spark):
    constant = [f"path:{i}" for i in range(30)]
    rows = [([*constant, "host:bad"], "block"), ([*constant, "host:good"], "allow")] * 20
    rules = mined(spark, rows, support=0.01, confidence=0.9)
    assert rules == {(("host:bad",), "block"): (1.0, 0.5), (("host:good",), "allow"): (1.0, 0.5)}


def test_parts_beyond_the_tenth_make_rules(spark):
    # Only "x" and "y" together decide; either alone tells nothing, and each of ten other parts a little.
    telling = [f"t{i}" for i in range(10)]
    rows = [([*telling, "x", "y"], "block"), ([*telling, "x"], "allow"), ([*telling, "y"], "allow"), (["other"], "block")] * 6
    assert mined(spark, rows, support=0.1, confidence=0.9)[("x", "y"), "block"] == (1.0, 0.25)


def test_growing_finds_what_counting_finds(spark):
    random = Random(4)
    rows = []
    for _ in range(400):
        parts = [p for p in "abcdefg" if random.random() < 0.6]
        rows.append((parts, "block" if {"a", "c"} <= set(parts) or random.random() < 0.3 else "allow"))
    limits = {"support": 0.03, "confidence": 0.75}
    counted, grown = mined(spark, rows, **limits), mined(spark, rows, **limits, counted_parts=0)
    needed = {
        (parts, verdict): sure
        for (parts, verdict), sure in counted.items()
        if not any(
            other == verdict and set(fewer) < set(parts) and counted[fewer, other][0] >= sure[0] for fewer, other in counted
        )
    }
    assert any(len(parts) > 2 for parts, _ in needed) and grown == needed


def test_host_labels_are_parts_once(spark):
    url = spark.createDataFrame([("cheap-pills.example.com", "/en/buy/en")], "host string, path string")
    parts = url.select(url_filter.url_parts(F.col("host"), F.col("path")).alias("parts")).first()["parts"]
    assert sorted(parts) == [
        "host:cheap-pills", "host:com", "host:example", "path:buy", "path:en", "word:cheap", "word:pills"
    ]


def test_no_addresses(spark):
    none = spark.createDataFrame([], "page_id long, url string")
    assert url_filter.judge_urls(none, [url_filter.UrlRule("block", "net", "/")]).count() == 0
