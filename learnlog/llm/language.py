"""Language identification by Bayesian fusion of evidence.

Four witnesses speak for a text's language: its characters, the language its
markup declares, the suffix of its address, and its host.  Characters give a
likelihood per language.  What hosts and suffixes usually publish, and how far
declarations can be trusted, is counted over all texts by grouped aggregation.
A host's habits are smoothed with its suffix's, and those with the whole
collection's, so that a host with a single text says little.

``UNKNOWN`` competes as one more language in which all character sequences are
equally likely.
"""

from __future__ import annotations

from functools import reduce
from operator import add
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnlog.llm.storage import stored
from learnlog.llm.workers import map_rows

UNKNOWN = "und"

# Labelled texts the character model is fitted on, at most; all languages share them.
TRAINING_TEXTS = 5_000

# Hashed sequences of three bytes.
GRAM_BITS = 16

# Neighbouring sequences repeat each other; each counts this much of a fact.
GRAM_WEIGHT = 0.3

# Texts that a wider group's habits count as, when they smooth a narrower one's.
PRIOR_TEXTS = 20.0

_LETTERS = bytes(c if chr(c).isalpha() or c >= 0x80 else 0x20 for c in range(256))


class LanguageModel(NamedTuple):
    """Languages, and the log-probability of each hashed byte sequence in each."""

    languages: list[str]
    grams: np.ndarray


def grams(text: bytes | None) -> np.ndarray:
    """Hashed three-byte sequences of a UTF-8 text's words."""
    words = b" ".join((text or b"").lower().translate(_LETTERS).split())
    if not words:
        return np.zeros(0, np.uint32)
    codes = np.frombuffer(b" " + words + b" ", np.uint8).astype(np.uint32)
    joined = (codes[:-2] << np.uint32(16)) | (codes[1:-1] << np.uint32(8)) | codes[2:]
    return (joined * np.uint32(0x9E3779B1)) >> np.uint32(32 - GRAM_BITS)


def training_sample(texts: DataFrame, limit: int) -> DataFrame:
    """``lang, text`` of at most ``limit`` different labelled rows, the same ones in every run.

    Every language has a first text before any has a second one, and so on:
    rare languages give all they have, and the others share the rest evenly.
    """
    order = F.xxhash64(F.col("doc_id").cast("string"), "text", F.lit("sample"))
    labelled = texts.where("lang is not null").select("lang", "text", order.alias("_order"))
    rows = stored(labelled.select("lang", "_order").distinct(), "labelled-rows")
    rows = rows.withColumn("_range", F.shiftright("_order", 52))
    # Only the first ranges of a language are ranked, not all rows of a frequent one.
    before = Window.partitionBy("lang").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy("lang", "_range").agg(F.count("*").alias("_rows"))
    first = ranges.withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0))).where(F.col("_before") < limit)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("_order"))
    chosen = (
        rows.join(first.select("lang", "_range"), ["lang", "_range"])
        .withColumn("_rank", rank)
        .orderBy("_rank", "_order", "lang")
        .limit(limit)
        .select("lang", "_order")
    )
    return labelled.join(F.broadcast(chosen), ["lang", "_order"]).dropDuplicates(["lang", "_order"]).select("lang", "text")


def fit_languages(texts: DataFrame, limit: int = TRAINING_TEXTS) -> LanguageModel:
    """Count byte sequences per language over at most ``limit`` labelled texts.

    ``texts`` has ``doc_id, text, lang``; rows without a language are left
    out, and every language is learned as long as there are no more than
    ``limit``.  The counts are summed by Spark; at most ``2**GRAM_BITS`` per language
    come back.
    """

    def make():
        def each(columns):
            for lang, text in zip(*columns):
                found, count = np.unique(grams(text), return_counts=True)
                yield from zip([lang.decode()] * len(found), found.tolist(), count.tolist())

        return each

    counts = map_rows(training_sample(texts, limit), make, "lang string, gram int, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    found = counts.toArrow()
    languages = sorted(set(found["lang"].to_pylist()))
    table = np.full((2**GRAM_BITS, len(languages)), 0.5)
    place = {lang: i for i, lang in enumerate(languages)}
    table[found["gram"].to_numpy(), [place[x] for x in found["lang"].to_pylist()]] += found["n"].to_numpy()
    table = np.log(table / table.sum(axis=0))
    unknown = np.full((2**GRAM_BITS, 1), -GRAM_BITS * np.log(2))
    return LanguageModel([*languages, UNKNOWN], np.hstack([table, unknown]))


def _total(values: list[Column]) -> Column:
    return reduce(add, values)


def identify_languages(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Find the language of every text.

    ``texts`` has ``id, text`` and the evidence ``declared`` (a language code),
    ``suffix`` and ``host``, each of which may be NULL; NULL is then a value of
    its own.  Returns one row per row with ``id, lang, confidence, text_lang``
    (by characters alone) and ``accepted``: false if the language is
    ``UNKNOWN``, as it is for texts without letters.  Rows that repeat an id are
    judged each on their own.
    """
    names = range(len(model.languages))
    id_type = texts.schema["id"].dataType.simpleString()
    shared = texts.sparkSession.sparkContext.broadcast(model.grams)

    def make():
        table = shared.value

        def each(columns):
            for row_id, declared, suffix, host, text in zip(*columns):
                found = grams(text)
                score = table[found].sum(axis=0) * GRAM_WEIGHT if len(found) else np.append(np.full(len(names) - 1, -40.0), 0)
                yield row_id, declared, suffix, host, (score - score.max()).tolist()

        return each

    # A missing value is told apart from every text by its first character.
    mark = lambda c: F.coalesce(F.concat(F.lit("="), F.lower(c)), F.lit("-")).alias(c)
    schema = f"id {id_type}, declared binary, suffix binary, host binary, score array<double>"
    judged = stored(
        map_rows(texts.select("id", mark("declared"), mark("suffix"), mark("host"), "text"), make, schema), "language-scores"
    )
    odds = [F.exp(F.col("score")[i]) for i in names]
    judged = judged.withColumns({f"p{i}": odds[i] / _total(odds) for i in names})

    def habits(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
        return rows.groupBy(*keys).agg(*(F.sum(f"p{i}" if rows is judged else f"host{i}").alias(f"{name}{i}") for i in names))

    hosts = stored(habits(judged, ["suffix", "host"], "host"), "language-hosts")
    suffixes = habits(hosts, ["suffix"], "suffix")
    whole = habits(hosts, [], "all").first()
    total = sum(x or 0.0 for x in whole)
    general = [((x or 0.0) + 1) / (total + len(names)) for x in whole]
    sums = {n: _total([F.col(f"{n}{i}") for i in names]) for n in ("host", "suffix")}
    by_suffix = suffixes.select(
        "suffix", *((F.col(f"suffix{i}") + PRIOR_TEXTS * general[i]).alias(f"_s{i}") for i in names), sums["suffix"].alias("_n")
    ).select("suffix", *((F.col(f"_s{i}") / (F.col("_n") + PRIOR_TEXTS)).alias(f"s{i}") for i in names))
    by_host = hosts.join(by_suffix, "suffix").withColumn("n", sums["host"])
    by_declared = judged.groupBy("declared").agg(*(F.sum(f"p{i}").alias(f"d{i}") for i in names), F.count("*").alias("_rows"))

    # The text itself is taken out of its host's habits: it has spoken already.
    prior = [
        (F.greatest(F.col(f"host{i}") - F.col(f"p{i}"), F.lit(0.0)) + PRIOR_TEXTS * F.col(f"s{i}")) / (F.col("n") - 1 + PRIOR_TEXTS)
        for i in names
    ]
    # How often texts of a language carry this declaration.
    trust = [
        (F.col(f"d{i}") + PRIOR_TEXTS * F.col("_rows") / max(total, 1.0)) / (whole[i] + PRIOR_TEXTS if total else 1.0)
        for i in names
    ]
    weight = [F.col("score")[i] + F.log(prior[i]) + F.log(trust[i]) for i in names]
    fused = judged.join(by_host, ["suffix", "host"]).join(by_declared, "declared").select(
        "id", "score", F.array(*weight).alias("weight")
    )
    labels = F.array(*map(F.lit, model.languages))
    best = F.array_max("weight")
    return fused.select(
        "id",
        F.get(labels, F.array_position("weight", best).cast("int") - 1).alias("lang"),
        (1 / F.aggregate("weight", F.lit(0.0), lambda s, w: s + F.exp(w - best))).alias("confidence"),
        F.get(labels, F.array_position("score", F.array_max("score")).cast("int") - 1).alias("text_lang"),
    ).withColumn("accepted", F.col("lang") != UNKNOWN)
