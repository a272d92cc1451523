"""From raw documents to an encoded training mix, in five stages.

Each stage takes (spark, docs, data_dir) and returns the documents that go on,
with all their columns; the last one returns their tokens.  Every result is
written before the next stage reads it.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlog.llm import bpe, exact_dedup, language, mixing, queries, simhash
from learnlog.llm.storage import stored, table, unused_name, with_row_key


def keyed_rows(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a key for each row, and the key's name, which no column of theirs has."""
    key = unused_name(docs, "_row")
    return with_row_key(docs, key), key


def without(keyed: DataFrame, key: str, dropped: DataFrame) -> DataFrame:
    """``keyed`` without the rows whose ``key`` is a ``_row`` of ``dropped``, and without that column.

    The keys are written first: Spark then knows their size, and leaves the
    texts where they are if the keys can go to all tasks.
    """
    return keyed.join(stored(dropped, "dropped").withColumnRenamed("_row", key), key, "left_anti").drop(key)


def ranked(keyed: DataFrame, key: str) -> DataFrame:
    """The texts with a ``doc_id`` that is unique: the given one, then the row's key; missing ids come last."""
    rank = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", F.col(key).alias("_row"))
    return keyed.select(rank.alias("doc_id"), "text")


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no known language, those without letters among them."""
    none = F.lit(None).cast("string")
    keyed, key = keyed_rows(docs)
    evidence = keyed.select(
        F.col(key).alias("id"), "text", F.col("lang").alias("declared"), none.alias("suffix"), F.col("source").alias("host")
    )
    found = language.identify_languages(evidence, language.fit_languages(docs))
    return without(keyed, key, found.where(~F.col("accepted")).select(F.col("id").alias("_row")))


def one_of_equal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    keyed, key = keyed_rows(docs)
    return without(keyed, key, exact_dedup.duplicate_texts(ranked(keyed, key)).where(~F.col("kept")).select("doc_id._row"))


def one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    keyed, key = keyed_rows(docs)
    groups = simhash.near_duplicates(ranked(keyed, key), shingle_words=3, max_distance=3)
    return without(keyed, key, groups.where(~F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id._row"))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mix the sources; a document that the mix takes twice comes twice."""
    keyed, key = keyed_rows(docs)
    size = mixing.word_count(F.col("text")).alias("size")
    sizes = keyed.select("doc_id", "source", size, F.xxhash64("text").alias("_text"), F.col(key).alias("_row"))
    # The key of a row differs between runs, so it only tells equal rows apart.
    keys = {"carried": ["_text", "_row"], "shuffled_by": ["doc_id", "_text"]}
    mix = mixing.mix_sources(sizes, queries.source_weights(docs), share=1.5, max_repeats=2, **keys)
    # Written first, like the dropped keys above, and repeated only once the texts are there.
    copies = stored(mix.where("copies > 0").select("_row", F.col("copies").cast("int").alias("_copies")), "copies")
    taken = keyed.select(F.struct(*docs.columns).alias("_doc"), F.col(key).alias("_row")).join(copies, "_row")
    return taken.select("_doc", F.explode(F.sequence(F.lit(1), "_copies"))).select("_doc.*")


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The tokens of every document of the mix."""
    definition = (Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text(encoding="utf-8")
    return bpe.encode_texts(docs, definition, ("token_ids", "n_tokens"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language identification", known_language),
    ("exact de-duplication", one_of_equal),
    ("near de-duplication", one_of_similar),
    ("source mixing", mixed),
    ("token encoding", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
