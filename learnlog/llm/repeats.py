"""Remove passages that occur more than once in a collection of texts.

Every run of ``window`` words is compared with every other one, by two
independent hashes (95 bits, one of them modulo a prime) that are computed for
all positions of a text at once.  Among 10**13 runs, the chance that any two
different ones meet is below one in a hundred.  To compare few of them, a window is known by its anchor, the phrase in it with the smallest
hash: equal windows have equal anchors, and neighbouring windows mostly share
theirs.  Anchors are counted first.  Where an anchor occurs only once, so does
every window around it; only the others are brought together by their hash.

The anchors that repeat are marked in a bitmap of fixed size.  Anchors that
share a bit by chance cost extra comparisons, never a wrong result.
"""

from __future__ import annotations

from itertools import chain
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnlog.llm.chunking import mix
from learnlog.llm.workers import map_columns, map_rows

# Words of the phrases that serve as anchors.
ANCHOR_WORDS = 8

# Size of the bitmap of repeated anchors, which every task gets: 16 MB.
BITMAP_BITS = 2**27

# Bits by which anchors are counted.
ANCHOR_BITS = 40

_BASE = 0x9E3779B97F4A7C15
_PRIME = 2**31 - 1


class Powers:
    """Powers of a base and of its inverse, as many as were asked for, modulo 2**64 or a prime below 2**32."""

    def __init__(self, prime: int = 0):
        self.prime = np.uint64(prime)
        self.up = self.down = np.ones(1, np.uint64)

    def reduced(self, values: np.ndarray) -> np.ndarray:
        return values % self.prime if self.prime else values

    def grow(self, n: int) -> None:
        modulus = int(self.prime) or 2**64
        while len(self.up) < n:
            step = len(self.up)
            self.up = np.concatenate([self.up, self.reduced(self.up * np.uint64(pow(_BASE, step, modulus)))])
            self.down = np.concatenate([self.down, self.reduced(self.down * np.uint64(pow(_BASE, -step, modulus)))])


class Words(NamedTuple):
    """The words of several texts in a row: the number of their text and two independent hashes."""

    text: np.ndarray
    hash: np.ndarray
    check: np.ndarray


def run_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray, powers: Powers) -> np.ndarray:
    """Hash of ``values[start:end]`` for all pairs of offsets, independent of where the run stands."""
    powers.grow(len(values) + 1)
    terms = powers.reduced(values * powers.up[: len(values)])
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
    return powers.reduced(powers.reduced(sums[end] - sums[start]) * powers.down[start])


def split_words(texts: list[bytes | None]) -> Words:
    """Words between ASCII white space."""
    words = [(t or b"").split() for t in texts]
    text = np.repeat(np.arange(len(texts)), [len(w) for w in words])
    digests = b"".join(map(xxhash.xxh3_128_digest, chain.from_iterable(words)))
    values = np.frombuffer(digests, np.uint64).reshape(-1, 2)
    return Words(text, values[:, 0].copy(), values[:, 1] % np.uint64(_PRIME))


def windows(words: Words, window: int, powers: Powers) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, hash and anchor position of every window that lies within one text."""
    n = len(words.hash) - window + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    at = np.flatnonzero(words.text[:n] == words.text[window - 1 :])
    hashes = mix(run_hashes(words.hash, at, at + window, powers))
    phrase = min(ANCHOR_WORDS, window)
    first = np.arange(len(words.hash) - phrase + 1)
    low = np.uint64(2**32 - 1)
    # The smallest hash in front, its position behind: the leftmost wins a tie.
    best = (mix(run_hashes(words.hash, first, first + phrase, powers)) & ~low) | first.astype(np.uint64)
    length, width = 1, window - phrase + 1
    while length < width:
        step = min(length, width - length)
        best = np.minimum(best[:-step], best[step:])
        length += step
    return at, hashes, (best[at] & low).astype(np.int64)


def anchors_at(words: Words, places: np.ndarray, window: int, powers: Powers) -> np.ndarray:
    """What the phrases at ``places`` are counted by."""
    found = mix(run_hashes(words.hash, places, places + min(ANCHOR_WORDS, window), powers))
    return found & np.uint64(2**ANCHOR_BITS - 1)


def _signed(values: np.ndarray) -> np.ndarray:
    return values.astype(np.uint64).view(np.int64)


def _repeated_anchors(docs: DataFrame, window: int, bits: int) -> np.ndarray:
    """Bitmap (as 64-bit words) of the anchors that stand at more than one place."""

    def make():
        powers = Powers()

        def each(columns):
            words = split_words(columns[0])
            return [_signed(anchors_at(words, np.unique(windows(words, window, powers)[2]), window, powers))]

        return each

    anchors = map_columns(docs.select("text"), make, "anchor bigint").groupBy("anchor").count().where("count > 1")
    slot = F.col("anchor").bitwiseAND(F.lit(bits - 1))
    # At most bits / 64 rows, whatever the number of texts.
    marked = (
        anchors.select(F.shiftright(slot, 6).alias("word"), F.expr("shiftleft(1L, int(anchor & 63L))").alias("bit"))
        .groupBy("word")
        .agg(F.bit_or("bit").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(max(1, bits // 64), np.int64)
    bitmap[marked["word"].to_numpy()] = marked["bits"].to_numpy()
    return bitmap.view(np.uint64)


def remove_repeats(docs: DataFrame, window: int = 35, bitmap_bits: int = BITMAP_BITS) -> DataFrame:
    """Remove each word covered by a run of ``window`` words that also starts anywhere else.

    Takes ``doc_id, text``; returns one row per row with ``doc_id, n_words,
    n_removed`` and ``kept``, the kept words joined by one space.  All
    occurrences of a repeated run go, also overlapping ones within a text, and
    runs are judged on the input.  NULL and blank texts have no words; a text
    shorter than a window stays as it is.  Repeated rows are repeated texts.
    """
    docs = docs.select("doc_id", "text")
    spark, id_type = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()
    bitmap = spark.sparkContext.broadcast(_repeated_anchors(docs, window, bitmap_bits))

    def candidates():
        powers, checks, marks = Powers(), Powers(_PRIME), bitmap.value

        def each(columns):
            ids, keys, texts = columns
            words = split_words(texts)
            at, hashes, anchor = windows(words, window, powers)
            places, back = np.unique(anchor, return_inverse=True)
            slots = anchors_at(words, places, window, powers) & np.uint64(bitmap_bits - 1)
            seen = ((marks[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1)).astype(bool)[back]
            at, hashes = at[seen], hashes[seen]
            check = run_hashes(words.check, at, at + window, checks)
            text = words.text[at]
            first = np.searchsorted(words.text, np.arange(len(texts)))
            # Runs meet by 48 bits, which is all that has to be counted, and are told apart by the others.
            rest = (hashes >> np.uint64(48) << np.uint64(31)) | check
            return [_signed(hashes & np.uint64(2**48 - 1)), _signed(rest), [ids[i] for i in text], np.array(keys, np.int32)[text], at - first[text]]

        return each

    # The key tells apart rows that repeat an id with another text.
    keyed = docs.select("doc_id", F.hash("text").alias("text_key"), "text")
    found = map_columns(keyed, candidates, f"hash bigint, check bigint, doc_id {id_type}, text_key int, start int")
    repeated = found.groupBy("hash").count().where("count > 1").select("hash")
    equal = F.count("*").over(Window.partitionBy("hash", "check"))
    starts = (
        found.join(repeated, "hash", "left_semi")
        .withColumn("equal", equal)
        .where("equal > 1")
        .groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
        .agg(F.collect_list("start").alias("starts"))
    )

    def cut():
        def each(columns):
            for doc_id, text, starts in zip(*columns):
                words = (text or b"").split()
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, np.array(starts or [], np.int64), 1)
                np.add.at(change, np.array(starts or [], np.int64) + window, -1)
                covered = np.cumsum(change[:-1]) > 0
                kept = b" ".join([w for w, c in zip(words, covered.tolist()) if not c])
                yield doc_id, len(words), int(covered.sum()), kept

        return each

    marked = keyed.join(starts, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left")
    result = map_rows(
        marked.select("doc_id", "text", "starts"), cut, f"doc_id {id_type}, n_words bigint, n_removed bigint, kept binary"
    )
    return result.withColumn("kept", F.col("kept").cast("string"))
