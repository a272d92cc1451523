"""Filter web addresses by listed rules, and by rules learned from them.

Listed rules decide the addresses they fit.  For all others, frequent
combinations of address parts are mined from the addresses decided already
(FP-growth; where addresses have very many frequent parts, by growing only
combinations that can still say more than their own parts), and those that
nearly always come with a block or an allow become rules of their own.  They are matched by an inverted index: each part
leads to the rules that contain it, and a rule fires when all its parts are
there.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnlog.llm import urls
from learnlog.llm.storage import stored

VERDICT = "verdict="

# Frequent parts of one address up to which all their combinations are counted.
COUNTED_PARTS = 10


class UrlRule(NamedTuple):
    """Decides a host, all its subdomains, and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def listed_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits; NULL if none does."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        name, verdict = F.when(fits, rule.name).otherwise(name), F.when(fits, rule.verdict).otherwise(verdict)
    return name, verdict


def url_parts(host: Column, path: Column) -> Column:
    """Distinct parts of an address: labels of the host, words of hyphenated labels, and pieces of the path."""
    labels = F.filter(F.split(host, r"\."), lambda x: x != "")
    hyphenated = F.filter(labels, lambda x: x.contains("-"))
    words = F.filter(F.flatten(F.transform(hyphenated, lambda x: F.split(x, "-"))), lambda x: x != "")
    pieces = F.filter(F.split(path, "/"), lambda x: x != "")
    return F.array_distinct(
        F.concat(
            F.transform(labels, lambda x: F.concat(F.lit("host:"), x)),
            F.transform(words, lambda x: F.concat(F.lit("word:"), x)),
            F.transform(pieces, lambda x: F.concat(F.lit("path:"), x)),
        )
    )


def frequent_parts(decided: DataFrame, least: float) -> list[str]:
    """Parts that ``least`` addresses have; at most all addresses' parts divided by ``least``."""
    parts = decided.select(F.explode("parts").alias("part")).groupBy("part").count()
    return sorted(row["part"] for row in parts.where(F.col("count") >= least).collect())


def mine_rules(
    decided: DataFrame, support: float, confidence: float, counted_parts: int = COUNTED_PARTS
) -> DataFrame:
    """Combinations of ``parts`` that come with a ``verdict`` ("block" or "allow").

    Returns ``rule_parts, verdict, confidence, support``.  A combination is
    dropped if a part of it already decides as surely.  Addresses with up to
    ``counted_parts`` frequent parts have few combinations, and all are
    counted.  If one has more, ``grown_rules`` finds the rules.
    """
    total = decided.count()
    frequent = F.array(*map(F.lit, frequent_parts(decided, support * total))).cast("array<string>")
    items = stored(decided.select(F.array_intersect(frequent, "parts").alias("parts"), "verdict"), "url-parts")
    if (items.agg(F.max(F.size("parts"))).first()[0] or 0) > counted_parts:
        return grown_rules(items, total, support, confidence)
    items = items.select(F.concat("parts", F.array(F.concat(F.lit(VERDICT), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(items)
    found = model.associationRules.where(F.col("consequent")[0].startswith(VERDICT)).select(
        F.array_sort("antecedent").alias("rule_parts"),
        F.substring(F.col("consequent")[0], len(VERDICT) + 1, 100).alias("verdict"),
        "confidence",
        "support",
    )
    single = found.where(F.size("rule_parts") == 1).select(
        F.col("rule_parts")[0].alias("_part"), F.col("verdict").alias("_verdict"), F.col("confidence").alias("_sure")
    )
    implied = (
        found.where(F.size("rule_parts") > 1)
        .withColumn("_part", F.explode("rule_parts"))
        .join(single, "_part")
        .where((F.col("verdict") == F.col("_verdict")) & (F.col("_sure") >= F.col("confidence")))
        .select("rule_parts")
        .distinct()
    )
    return found.join(implied, "rule_parts", "left_anti")


def grown_rules(items: DataFrame, total: int, support: float, confidence: float) -> DataFrame:
    """The rules of ``mine_rules`` less those that a smaller combination makes needless.

    Such a rule never changes a verdict: the smaller one fires wherever it
    does, as surely and as well supported.  So combinations grow part by part,
    and only from those that are frequent, rarer than all they contain, and not
    yet certain.  Parts that always come together thus add no combinations,
    however many an address has.
    """
    blocked = F.count_if(F.col("verdict") == "block")
    alike = items.groupBy("parts").agg(F.count("*").alias("rows"), blocked.alias("blocked"))
    held = stored(
        alike.select("parts", "rows", "blocked", F.posexplode("parts").alias("at", "part")).select(
            "parts", "rows", "blocked", "at", F.array("part").alias("rule_parts")
        ),
        "url-combinations",
    )
    sure = {"block": F.col("blocked") / F.col("rows"), "allow": (F.col("rows") - F.col("blocked")) / F.col("rows")}
    found, smaller, size = [], None, 1
    while True:
        counts = held.groupBy("rule_parts").agg(F.sum("rows").alias("rows"), F.sum("blocked").alias("blocked"))
        if smaller is None:
            none = {"fewest": F.lit(total), "block_before": F.lit(0.0), "allow_before": F.lit(0.0)}
            counts = counts.withColumns(none)
        else:
            without = F.transform(F.sequence(F.lit(1), F.lit(size)), lambda i: F.concat(
                F.slice("rule_parts", F.lit(1), i - 1), F.slice("rule_parts", i + 1, F.lit(size))
            ))
            within = (
                counts.select("rule_parts", F.explode(without).alias("part_of"))
                .join(smaller, "part_of")
                .groupBy("rule_parts")
                .agg(
                    F.count("*").alias("known"), F.min("part_rows").alias("fewest"),
                    F.max("block_sure").alias("block_before"), F.max("allow_sure").alias("allow_before"),
                )
            )
            counts = counts.join(within.where(F.col("known") == size), "rule_parts").where("rows < fewest")
        frequent = F.greatest(F.col("blocked"), F.col("rows") - F.col("blocked")) >= support * total
        counts = stored(counts.where(frequent), "url-combinations")
        for verdict, of_verdict in (("block", F.col("blocked")), ("allow", F.col("rows") - F.col("blocked"))):
            enough = (of_verdict >= support * total) & (sure[verdict] >= confidence)
            found.append(
                counts.where(enough & (sure[verdict] > F.col(f"{verdict}_before"))).select(
                    "rule_parts", F.lit(verdict).alias("verdict"), sure[verdict].alias("confidence"),
                    (of_verdict / total).alias("support"),
                )
            )
        growing = counts.where("rows < fewest AND blocked > 0 AND blocked < rows")
        if growing.isEmpty():
            return reduce(DataFrame.unionByName, found)
        smaller = growing.select(
            F.col("rule_parts").alias("part_of"), F.col("rows").alias("part_rows"),
            *[F.greatest(sure[v], F.col(f"{v}_before")).alias(f"{v}_sure") for v in sure],
        )
        longer = held.join(growing.select("rule_parts"), "rule_parts", "left_semi").select(
            "*", F.posexplode("parts").alias("next", "part")
        )
        longer = longer.where(F.col("next") > F.col("at")).select(
            "parts", "rows", "blocked", F.col("next").alias("at"), F.array_append("rule_parts", F.col("part")).alias("rule_parts")
        )
        held, size = stored(longer, "url-combinations"), size + 1


def judge_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    support: float = 0.01,
    confidence: float = 0.9,
    default: str = "allow",
) -> DataFrame:
    """Judge every ``url``; returns ``page_id, host, path, rule, verdict, learned``.

    ``rule`` names the listed rule that decides, ``learned`` the parts of the
    mined one if none does.  Of several mined rules the surest decides, then
    the better supported, then ``block``.  Addresses that no rule fits, NULL
    and text without "://" among them, get ``default``.  Rows that repeat a
    ``page_id`` are judged each by their own address.
    """
    host, path = urls.host(F.col("url")), urls.path(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    name, verdict = listed_rule(F.col("host"), F.col("path"), rules)
    split = split.withColumns({"rule": name, "listed": verdict, "parts": url_parts(F.col("host"), F.col("path"))})

    mined = mine_rules(
        split.where("listed is not null").select("parts", F.col("listed").alias("verdict")), support, confidence
    )
    # The written rules are small enough for Spark to broadcast them.
    index = stored(mined, "url-rules").withColumn("part", F.explode("rule_parts"))
    strength = F.struct("confidence", "support", (F.col("verdict") == "block").alias("block"), "rule_parts", "verdict")
    open_urls = split.where("rule is null").select("host", "path", "parts").distinct()
    learned = (
        open_urls.withColumn("part", F.explode("parts"))
        .join(index, "part")
        .groupBy("host", "path", "rule_parts", "verdict", "confidence", "support")
        .agg(F.count("*").alias("found"))
        .where(F.col("found") == F.size("rule_parts"))
        .groupBy("host", "path")
        .agg(F.max(strength).alias("best"))
    )
    return (
        split.join(learned, ["host", "path"], "left")
        .withColumn("best", F.when(F.col("rule").isNull(), F.col("best")))
        .select(
            "page_id",
            "host",
            "path",
            "rule",
            F.coalesce("listed", "best.verdict", F.lit(default)).alias("verdict"),
            F.col("best.rule_parts").alias("learned"),
        )
    )
