"""Exact de-duplication by chunk recipes.

Every text is cut into content-defined chunks.  A chunk is known by a 64-bit
identifier, and the ordered list of identifiers - the recipe - stands for the
text: texts are compared by their recipes, about eight bytes for every two
thousand.  Identifiers are verified by their bytes: chunks are brought
together once, after repeats within a task have been merged, and an
identifier that stands for two different chunks is named.  Texts that contain
such a chunk are compared by a full digest as well.
"""

from __future__ import annotations

import hashlib
import re

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlog.llm.chunking import ChunkSizes, chunk_ends
from learnlog.llm.storage import stored
from learnlog.llm.workers import map_rows

CHUNKS = ChunkSizes(least=512, usual=2048, most=16384)

_SPACE = re.compile(rb"[\x20\x09-\x0D]+")


def normalise(text: bytes | None) -> bytes:
    """The text with every run of white space replaced by one space; empty for None."""
    return _SPACE.sub(b" ", text or b"")


def _chunks(text: bytes, bits: int) -> list[tuple[int, bytes]]:
    """Identifier and bytes of each chunk."""
    found, start = [], 0
    for end in chunk_ends(text, CHUNKS):
        chunk = text[start:end]
        # Spark's long is signed.
        found.append((((xxhash.xxh3_64_intdigest(chunk) >> (64 - bits)) ^ (1 << 63)) - (1 << 63), chunk))
        start = end
    return found


def duplicate_texts(docs: DataFrame, id_bits: int = 64) -> DataFrame:
    """Group equal texts and choose the one with the smallest ``doc_id``.

    Takes ``doc_id, text``; returns one row per row with ``doc_id, keep_id,
    group_size, kept, text_sha256``.  Texts are equal when they are identical
    after every run of white space became one space; NULL counts as empty, and
    empty texts are equal to each other.  Rows that repeat a ``doc_id`` with
    the same text are all marked alike.  A row without ``doc_id`` is kept only
    if no equal text has one; ``keep_id`` is then NULL.  ``id_bits`` shortens
    the chunk identifiers, so that tests meet collisions.
    """
    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def recipes():
        def each(columns):
            for doc_id, text in zip(*columns):
                text = normalise(text)
                yield doc_id, [i for i, _ in _chunks(text, id_bits)], hashlib.sha256(text).hexdigest()

        return each

    def chunks():
        def each(columns):
            # Repeats within a slice are merged here already.
            yield from {x for text in columns[0] for x in _chunks(normalise(text), id_bits)}

        return each

    texts = stored(
        map_rows(docs, recipes, f"doc_id {id_type}, recipe array<bigint>, text_sha256 string"), "recipes"
    )
    contents = map_rows(docs.select("text"), chunks, "chunk_id bigint, chunk binary")
    shared_ids = stored(
        contents.groupBy("chunk_id")
        .agg(F.min("chunk").alias("_first"), F.max("chunk").alias("_last"))
        .where(F.col("_first") != F.col("_last"))
        .select("chunk_id"),
        "unverified-chunks",
    )
    if shared_ids.isEmpty():
        texts = texts.withColumn("_digest", F.lit(None).cast("string"))
    else:
        doubtful = (
            texts.select("recipe", F.explode(F.array_distinct("recipe")).alias("chunk_id"))
            .join(shared_ids, "chunk_id", "left_semi")
            .select("recipe")
            .distinct()
            .withColumn("_doubtful", F.lit(True))
        )
        texts = texts.join(doubtful, "recipe", "left").withColumn(
            "_digest", F.when(F.col("_doubtful"), F.col("text_sha256"))
        )
    # One row per different text; the long recipes are compared here once,
    # and a group of many copies is summed up before it is moved.
    groups = texts.groupBy("recipe", "_digest").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"), F.first("text_sha256").alias("_sha")
    )
    named = groups.select(F.col("_sha").alias("text_sha256"), "keep_id", "group_size")
    return (
        texts.select("doc_id", "text_sha256")
        .join(named, "text_sha256")
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))
        .select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    )
