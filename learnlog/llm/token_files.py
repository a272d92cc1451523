"""Token files in which every token can be read on its own.

Texts are encoded, ordered by id and written as a table of segments.  A
segment keeps the token ids of some documents in directly addressable codes:
an id is cut into chunks of eight bits, the lowest first.  Level 0 holds the
first chunk of every id, level 1 the second chunk of those ids that have one,
and so on.  On each level a bitmap tells which ids go on, and a directory of
counts finds their place on the next level without reading what lies before.
Small ids take one byte, and no block has to be decoded to reach a token.

A token's number in the whole collection is the number of tokens in earlier
partitions, in earlier segments of its partition, and before it in its
segment; each of these is stored or one small sum.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnlog.llm.bpe import Remembered, packed
from learnlog.llm.workers import map_rows

# Pieces of words, and whole words, remembered by a task.
REMEMBERED_PIECES = 400_000
REMEMBERED_WORDS = 100_000

# Documents of one segment; its text also has a bounded size.
SEGMENT_ROWS = 4096

CHUNK_BITS = 8

# Bits of a bitmap for which the directory holds one count.
RANK_BITS = 256

# Places are looked up by stretches of 2**20 tokens, about as many as a segment has.
STRETCH_BITS = 20

# A space between two other characters that are no white space begins a new
# piece in byte-level tokenizers, whatever stands before and after.
_CUT = re.compile(r"(?<=\S) (?=\S)")

# The pieces that byte-level tokenizers of this family encode one by one, for
# texts of Latin characters: ending after an apostrophe, letters, numbers,
# other signs, and white space.
_LETTERS, _NUMBERS = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼½¾"
_PIECES = re.compile(
    rf"'(?:[stmd]|re|ve|ll)| ?[{_LETTERS}]+| ?[{_NUMBERS}]+| ?[^\s{_LETTERS}{_NUMBERS}]+|\s+(?!\S)|\s+"
)
_LATIN = re.compile(r"[\t-\r -~\u00a1-\u024f]*")

OUTPUTS = {"token_ids": "array<bigint>", "n_tokens": "bigint", "ids_crc32": "bigint"}


class ByteLevelCharacters(dict):
    """What a byte-level tokenizer writes for a character, by its code point; asked once for each."""

    def __init__(self, split):
        super().__init__()
        self.split = split

    def __missing__(self, code: int) -> str:
        self[code] = "".join(piece for piece, _ in self.split(chr(code)))
        return self[code]


class TextEncoder:
    """Encodes whole texts with a byte-level tokenizer file.

    Truncation and padding settings of the file are left out, and no special
    tokens are added.  Texts in Latin letters are split into pieces here, and
    the pieces' tokens are remembered; other texts go through the whole
    tokenizer word by word.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenize = tokenizer.model.tokenize
        self.special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        characters = ByteLevelCharacters(tokenizer.pre_tokenizer.pre_tokenize_str)
        space = characters[ord(" ")]

        def encoded_piece(piece: str) -> bytes:
            plain = piece.isascii() and piece.isprintable()
            return packed([t.id for t in tokenize(piece.replace(" ", space) if plain else piece.translate(characters))])

        def encoded_word(word: str) -> bytes:
            return packed(tokenizer.encode(word, add_special_tokens=False).ids)

        self.pieces = Remembered(encoded_piece, REMEMBERED_PIECES)
        self.words = Remembered(encoded_word, REMEMBERED_WORDS)

    def encode(self, text: str) -> np.ndarray:
        if _LATIN.fullmatch(text) and not any(token in text for token in self.special):
            parts = map(self.pieces.__getitem__, _PIECES.findall(text))
        else:
            first, *rest = _CUT.split(text)
            parts = [self.words[first], *(self.words[" " + word] for word in rest)]
        return np.frombuffer(b"".join(parts), np.uint32)


def write_code(ids: np.ndarray) -> list[tuple[bytes, bytes, bytes]]:
    """Levels of (chunks, bitmap, directory) for unsigned 32-bit ids."""
    levels = []
    while len(ids):
        rest = ids >> np.uint32(CHUNK_BITS)
        more = rest > 0
        bits = np.zeros(-(-len(ids) // RANK_BITS) * RANK_BITS, bool)
        bits[: len(ids)] = more
        counts = bits.reshape(-1, RANK_BITS).sum(axis=1)
        directory = (np.cumsum(counts) - counts).astype("<u4")
        bitmap = np.packbits(bits, bitorder="little")
        levels.append(((ids & np.uint32(2**CHUNK_BITS - 1)).astype(np.uint8).tobytes(), bitmap.tobytes(), directory.tobytes()))
        ids = rest[more]
    return levels


def read_code(levels: Iterable[Sequence[bytes]], places: np.ndarray) -> np.ndarray:
    """The ids at ``places``, in any order; nothing else is decoded."""
    ids, going, shift = np.zeros(len(places), np.uint32), np.arange(len(places)), 0
    for chunks, bitmap, directory in levels:
        ids[going] |= np.frombuffer(chunks, np.uint8)[places].astype(np.uint32) << np.uint32(shift)
        words = np.frombuffer(bitmap, "<u8")
        word, bit = places >> 6, (places & 63).astype(np.uint64)
        more = (words[word] >> bit & np.uint64(1)).astype(bool)
        going, places, word, bit = going[more], places[more], word[more], bit[more]
        # Ones before the bit: those before its block, in earlier words of the block, and in its own word.
        before = np.bitwise_count(words[word] & ((np.uint64(1) << bit) - np.uint64(1))).astype(np.int64)
        before += np.frombuffer(directory, "<u4")[places // RANK_BITS]
        start = places // RANK_BITS * (RANK_BITS // 64)
        for k in range(RANK_BITS // 64 - 1):
            before += np.where(start + k < word, np.bitwise_count(words[start + k]), 0)
        places, shift = before, shift + CHUNK_BITS
    return ids


def read_whole_code(levels: Sequence[Sequence[bytes]]) -> np.ndarray:
    """All ids in order."""
    ids = np.zeros(0, np.uint32)
    for chunks, bitmap, _ in reversed(levels):
        more = np.unpackbits(np.frombuffer(bitmap, np.uint8), count=len(chunks), bitorder="little").astype(bool)
        rest, ids = ids, np.frombuffer(chunks, np.uint8).astype(np.uint32)
        ids[more] |= rest << np.uint32(CHUNK_BITS)
    return ids


def write_tokens(docs: DataFrame, definition: str, path: str, end_id: int | None = None) -> None:
    """Encode the ``text`` of every row and write the ids to ``path``, ordered by ``doc_id``.

    ``definition`` is the content of a tokenizer file; ``end_id`` is appended
    to every document.  NULL texts count as empty.  Rows without an id come
    last, and rows that share one are ordered by a hash of their text, so the
    order is the same in every run.  Documents are dealt to files by ranges of
    that order: an id that stands on many rows doesn't fill one task.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("_text"))
    order = [F.col("doc_id").asc_nulls_last(), F.col("_text")]
    end = np.array([] if end_id is None else [end_id], np.uint32)

    def make():
        encoder, part, written = TextEncoder(definition), TaskContext.get().partitionId(), 0

        def each(columns):
            nonlocal written
            ids = [np.append(encoder.encode((text or b"").decode("utf-8", "replace")), end) for text in columns[1]]
            sizes, first = [len(i) for i in ids], written
            written += sum(sizes)
            levels = [dict(zip(("chunks", "bitmap", "directory"), level)) for level in write_code(np.concatenate(ids))]
            yield part, first, written - first, columns[0], sizes, levels

        return each

    schema = (
        f"part int, first bigint, n_tokens bigint, doc_ids array<{id_type}>, sizes array<bigint>, "
        "levels array<struct<chunks: binary, bitmap: binary, directory: binary>>"
    )
    ordered = docs.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
    map_rows(ordered, make, schema, SEGMENT_ROWS).write.parquet(path)


def _segments(spark: SparkSession, path: str) -> DataFrame:
    """The segments with ``start``, the number of tokens before each."""
    segments = spark.read.parquet(path)
    # One row per written partition.
    sizes = segments.groupBy("part").agg(F.sum("n_tokens").alias("_size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    return segments.join(F.broadcast(starts), "part").withColumn("start", F.col("_before") + F.col("first")).drop("_before")


def read_documents(spark: SparkSession, path: str, outputs: tuple[str, ...] = ("token_ids",)) -> DataFrame:
    """Every document of the files at ``path``, in one row each.

    Returns ``doc_id``, ``start`` (the number of tokens of all documents
    before it) and the ``outputs``: ``token_ids``, ``n_tokens``, and
    ``ids_crc32``, the checksum of the ids as little-endian 32-bit integers.
    """
    segments = _segments(spark, path).select("start", "doc_ids", "sizes", "levels")
    id_type = segments.schema["doc_ids"].dataType.elementType.simpleString()

    def make():
        def written(name: str, ids: np.ndarray):
            if name == "token_ids":
                return ids
            return len(ids) if name == "n_tokens" else zlib.crc32(ids.astype("<u4").tobytes())

        def each(columns):
            for start, doc_ids, sizes, levels in zip(*columns):
                ids, at = read_whole_code([list(level.values()) for level in levels]), 0
                for doc_id, size in zip(doc_ids, sizes):
                    yield doc_id, start + at, *(written(name, ids[at : at + size]) for name in outputs)
                    at += size

        return each

    schema = ", ".join([f"doc_id {id_type}, start bigint", *(f"{name} {OUTPUTS[name]}" for name in outputs)])
    return map_rows(segments, make, schema, rows=1)


def read_tokens(spark: SparkSession, path: str, places: DataFrame) -> DataFrame:
    """The token at every ``place`` (0-based, over the whole collection): ``place, token_id``.

    Only the segments that hold a wanted token are read, and only the wanted
    tokens decoded.  Places beyond the end, and NULL, give no row.
    """
    segments = _segments(spark, path)
    # Segments are found by the stretches of places that they reach into.
    end = F.col("start") + F.col("n_tokens")
    stretches = F.sequence(F.shiftright("start", STRETCH_BITS), F.shiftright(end - 1, STRETCH_BITS))
    index = segments.select(F.col("start").alias("_start"), end.alias("_end"), F.explode(stretches).alias("_stretch"))
    wanted = (
        places.select("place", F.shiftright("place", STRETCH_BITS).alias("_stretch"))
        .join(index, "_stretch")
        .where((F.col("place") >= F.col("_start")) & (F.col("place") < F.col("_end")))
        .groupBy("_start")
        .agg(F.collect_set("place").alias("places"))
    )
    held = segments.join(wanted, F.col("start") == F.col("_start")).select("start", "places", "levels")

    def make():
        def each(columns):
            for start, wanted, levels in zip(*columns):
                ids = read_code([level.values() for level in levels], np.array(wanted, np.int64) - start)
                yield from zip(wanted, ids)

        return each

    return map_rows(held, make, "place bigint, token_id bigint", rows=1)
