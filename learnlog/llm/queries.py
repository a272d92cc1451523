"""The text jobs applied to whole tables with production parameters.

Every function takes (spark, data_dir) and returns a DataFrame.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnlog.llm import bpe, exact_dedup, language, mixing, repeats, simhash, token_files, toxicity, url_filter, urls
from learnlog.llm.storage import table
from learnlog.session import new_work_dir

# Weights given to the sources in turn, in code point order.
SOURCE_WEIGHTS = (3, 1, 2)


def source_weights(docs: DataFrame) -> DataFrame:
    """One row per source with its weight; a missing source comes last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*map(F.lit, SOURCE_WEIGHTS))
    return docs.select("source").distinct().withColumn("weight", F.get(cycle, place % len(SOURCE_WEIGHTS)))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words the training mix takes of each document, with sources weighing 3, 1, 2 in turn.

    The mix is half as large again as all documents; no document is taken
    more than twice.
    """
    docs = table(spark, data_dir, "documents")
    size = mixing.word_count(F.col("text")).alias("size")
    sizes = docs.select("doc_id", "source", size, F.xxhash64("text").alias("_text"))
    by = ["doc_id", "_text"]
    mix = mixing.mix_sources(sizes, source_weights(docs), share=1.5, max_repeats=2, carried=["_text"], shuffled_by=by)
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_dedup.duplicate_texts(table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and its group of near copies."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"), shingle_words=3, max_distance=3)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's tokens and of the text decoded from them.

    The tokenizer file lies in the folder that TOKENIZER_DIR names.
    """
    definition = (Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text(encoding="utf-8")
    outputs = ("n_tokens", "ids_sha256", "decoded_sha256")
    return bpe.encode_texts(table(spark, data_dir, "documents"), definition, outputs)


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, number and checksum of every document's tokens, as read back from written token files.

    Every document ends with id 0.  The tokenizer file lies in the folder
    that TOKENIZER_DIR names.
    """
    definition = (Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json").read_text(encoding="utf-8")
    path = new_work_dir(spark, "token-files")
    token_files.write_tokens(table(spark, data_dir, "documents"), definition, path, end_id=0)
    return token_files.read_documents(spark, path, ("n_tokens", "ids_crc32"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere (35 words or more), and a digest of the rest."""
    cleaned = repeats.remove_repeats(table(spark, data_dir, "documents"), window=35)
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, from a model that never saw the labels of a fifth of them."""
    docs = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit_toxicity(docs, table(spark, data_dir, "labels").where(~held_out))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending"
    )


# Listed decisions on whole domains and their language sections.
URL_RULES = (
    url_filter.UrlRule("block", "net", "/"),
    url_filter.UrlRule("allow", "example.net", "/en/"),
    url_filter.UrlRule("block", "example.com", "/de/"),
    url_filter.UrlRule("allow", "org", "/fr/"),
)


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed, by the listed rules or by what they teach."""
    return url_filter.judge_urls(table(spark, data_dir, "pages"), URL_RULES)


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every web page, from its text, markup, address and host."""
    html, address = F.col("html"), urls.host(F.col("url"))
    hidden = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>"
    pages = table(spark, data_dir, "pages").select(
        F.col("page_id").alias("id"),
        F.regexp_replace(html, hidden, " ").alias("text"),
        F.nullif(F.regexp_extract(html, r"""(?i)<html\b[^>]*\blang\s*=\s*["']?([a-z]+)""", 1), F.lit("")).alias("declared"),
        F.substring_index(address, ".", -1).alias("suffix"),
        address.alias("host"),
    )
    model = language.fit_languages(table(spark, data_dir, "documents"))
    return language.identify_languages(pages, model).withColumnRenamed("id", "page_id")
