"""Runs against a plain search through all periods; all texts are made up."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from learnlog.llm import periodic


def plain_runs(words: list, min_length: int) -> list[tuple[int, int, int]]:
    """(start, period, length) of every run."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(q, len(words) + 1):
            if i == len(words) or words[i] != words[i - q]:
                if i - start >= max(min_length, 2 * q):
                    found.setdefault((start, i), q)
                start = i - q + 1
    return sorted((a, q, b - a) for (a, b), q in found.items())


def made_texts(seed: int, count: int) -> list[list[str]]:
    random, texts = Random(seed), []
    for _ in range(count):
        words = [random.choice("ab" if random.random() < 0.5 else "abcdefgh") for _ in range(random.randint(0, 60))]
        for _ in range(random.randint(0, 3)):
            at, period = random.randint(0, len(words)), random.choices("abcde", k=random.randint(1, 25))
            words[at:at] = (period * 9)[: random.randint(1, 5 * len(period))]
        texts.append(words)
    return [*texts, ["a"] * 300, [], list("abc") * 50 + ["x"] + list("abc") * 50]


@pytest.mark.parametrize("min_length", [1, 2, 5, 12, 30])
def test_all_runs_are_found(min_length):
    for words in made_texts(min_length, 150):
        coded = np.array([1000, *map(ord, words), 1001])
        runs = periodic.find_runs(coded, len(words), min_length).tolist()
        assert sorted((a - 1, q, b - a) for a, b, q in runs) == plain_runs(words, min_length)


def test_texts_are_collapsed(spark):
    texts = [" \n".join(words) for words in made_texts(0, 300)] + [None, "", "  ", "é é " * 8]
    rows = list(enumerate(texts)) + [(None, "la " * 20), (3, "la " * 20), (3, "la " * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("runs", F.lit("own"))
    found = periodic.collapse_runs(docs.coalesce(1)).collect()
    assert len(found) == len(rows)
    for (doc_id, text), r in zip(rows, found):
        words = (text or "").split()
        runs = plain_runs(words, 12)
        gone = {i for a, q, n in runs for i in range(a + q, a + n)}
        assert (r["doc_id"], r["n_words"]) == (doc_id, len(words))
        assert [(x["start"], x["period"], x["length"]) for x in r["runs"]] == runs
        assert r["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert periodic.collapse_runs(docs.limit(0)).count() == 0


def test_a_long_text_of_one_word(spark):
    text = spark.range(1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("so "), 400_000).alias("text"))
    found = periodic.collapse_runs(text).first()
    assert found["collapsed"] == "so" and [tuple(r) for r in found["runs"]] == [(0, 400_000, 1)]
