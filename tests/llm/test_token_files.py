"""Token files: exact round trips against the tokenizer library; all texts are made up."""

from __future__ import annotations

import os
import zlib
from pathlib import Path
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from learnlog.llm import token_files

TEXTS = [
    None, "", " ", "  two  spaces ", "a \n b\t \tc\n\n d", "don't  stop 's 12 34", "ÀÉ日本語 👩‍👧 　 x  y\x1c z\x85 q",
    "ends in blanks   ", " <|endoftext|> a<|endoftext|>b <|endoftext", "word " * 3000, "x" * 700,
]


@pytest.mark.parametrize("top", [2, 200, 256, 70_000, 2**32])
def test_every_id_can_be_read_alone(top):
    ids = np.random.default_rng(top).integers(0, top, 3001).astype(np.uint32)
    levels = token_files.write_code(ids)
    assert len(levels) == max(1, -(-int(ids.max()).bit_length() // 8))
    places = np.random.default_rng(1).integers(0, len(ids), 500)
    assert token_files.read_code(levels, places).tolist() == ids[places].tolist()
    assert token_files.read_whole_code(levels).tolist() == ids.tolist()
    assert token_files.write_code(ids[:0]) == []


def test_files_hold_what_the_library_encodes(spark, tmp_path):
    from tokenizers import Tokenizer

    definition = (Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json").read_text(encoding="utf-8")
    library = Tokenizer.from_str(definition)
    random = Random(2)
    marks = ["a", "the", "'", "s", " ", " ", "  ", "\n", "\t", "1", "é", " ", ".", "'ll"]
    texts = TEXTS + ["".join(random.choices(marks, k=40)) for _ in range(200)]
    rows = [(3 * i if i % 50 else None, text) for i, text in enumerate(texts, 1)] + [(6, "again"), (6, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"part": F.lit(1), "start": F.lit("x")})
    path = f"{tmp_path}/tokens"
    token_files.write_tokens(docs.repartition(7), definition, path, end_id=0)
    found = token_files.read_documents(spark, path, ("token_ids", "n_tokens", "ids_crc32")).orderBy("start").collect()
    encoded = {}
    for doc_id, text in rows:
        encoded.setdefault(doc_id, []).append(library.encode(text or "", add_special_tokens=False).ids + [0])
    stream = []
    for r in found:
        assert r["start"] == len(stream) and r["n_tokens"] == len(r["token_ids"])
        assert r["ids_crc32"] == zlib.crc32(np.array(r["token_ids"], "<u4").tobytes())
        encoded[r["doc_id"]].remove(r["token_ids"])
        stream += r["token_ids"]
    assert not any(encoded.values())
    ids = [r["doc_id"] for r in found]
    assert ids == sorted(ids, key=lambda i: (i is None, i or 0))

    places = [0, len(stream) - 1, len(stream), None, *random.sample(range(len(stream)), 50)]
    wanted = spark.createDataFrame([(p,) for p in places], "place long")
    tokens = {r["place"]: r["token_id"] for r in token_files.read_tokens(spark, path, wanted).collect()}
    assert tokens == {p: stream[p] for p in places if p is not None and p < len(stream)}


def test_no_documents(spark, tmp_path):
    definition = (Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json").read_text(encoding="utf-8")
    none = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_tokens(none, definition, f"{tmp_path}/none")
    assert token_files.read_documents(spark, f"{tmp_path}/none").count() == 0
