"""Pipeline stages on documents whose ids are missing or repeated.

All texts are made up for the tests.
"""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from learnlog.llm.storage import stored

SCHEMA = "doc_id long, text string, lang string, source string"


def texts_after(stage, spark, rows) -> Counter:
    """How often each text comes out of a stage, the same for a table of files and for any other."""
    docs = spark.createDataFrame(rows, SCHEMA)
    found = []
    for given in (docs, stored(docs, "documents")):
        result = stage(spark, given, "")
        assert result.columns == docs.columns
        found.append(Counter(r["text"] for r in result.collect()))
    assert found[0] == found[1]
    return found[0]


def test_mix_takes_rows_not_ids(spark):
    # One source: the mix takes every row once and half of them twice.
    rows = [(i, f"one {i}", "en", "a") for i in range(20)]
    rows += [(None, f"none {i}", "en", "a") for i in range(20)] + [(99, f"same {i}", "en", "a") for i in range(20)]
    found = texts_after(corpus_pipeline.mixed, spark, rows)
    assert set(found) == {text for _, text, *_ in rows}
    assert set(found.values()) == {1, 2} and found.total() == 90


def test_rows_in_no_language_go_whatever_their_id(spark):
    rows = [(i, f"the cat and the hat {i}", "en", "a") for i in range(20)]
    rows += [(None, "123", "en", "a"), (3, "456 !", "en", "a"), (None, "the hat and the cat", "en", "a")]
    found = texts_after(corpus_pipeline.known_language, spark, rows)
    assert found == Counter(text for _, text, *_ in rows if "cat" in text)


# Id 5 stands on a copy and on a text of its own; one row comes three times, one text has no id at all.
REPEATED = [(3, "one text that comes twice"), (5, "one text that comes twice"), (5, "an entirely different story about something else")]
REPEATED += [(8, "the same row again and again")] * 3 + [(None, "nobody gave this passage any number")] * 2
REPEATED += [(None, "one text that comes twice")]


@pytest.mark.parametrize("stage", [corpus_pipeline.one_of_equal, corpus_pipeline.one_of_similar])
def test_one_row_of_each_group_stays(spark, stage):
    found = texts_after(stage, spark, [(*row, "en", "a") for row in REPEATED])
    assert found == Counter({text for _, text in REPEATED})


@pytest.mark.parametrize("stage", [corpus_pipeline.one_of_equal, corpus_pipeline.one_of_similar])
def test_the_smallest_id_stays(spark, stage):
    rows = [(None, "a b c", "en", "a"), (9, "a b c", "en", "a"), (4, "a b c", "en", "a"), (6, "a b c", "en", "a")]
    assert [r["doc_id"] for r in stage(spark, spark.createDataFrame(rows, SCHEMA), "").collect()] == [4]


OWN = {"_row": "int", "_copies": "string", "_doc": "int", "_text": "string", "Size": "int", "id": "string"}


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:4]])
def test_own_columns_and_empty_tables(spark, stage):
    schema = ", ".join([SCHEMA, *(f"{name} {kind}" for name, kind in OWN.items())])
    rows = [(i, f"the cat and the hat number {i} of {i * i}", "en", "a", i, f"c{i}", i + 1, f"t{i}", i + 2, f"i{i}") for i in range(6)]
    docs = stored(spark.createDataFrame(rows, schema), "documents")
    found = stage(spark, docs, "")
    assert found.columns == docs.columns
    found = {tuple(r) for r in found.collect()}
    assert found and found <= set(rows)
    assert stage(spark, stored(docs.limit(0), "documents"), "").count() == 0
