"""Near-duplicate detection with SimHash fingerprints and pigeonring filtering.

A text's 64-bit fingerprint takes each bit from the majority of its shingles'
hashes; near copies differ in few bits.  The fingerprint is seen as a ring of
four 16-bit segments.  If two fingerprints differ in at most ``d`` bits, then
from some segment on, every chain of the next 1, 2, 3 and 4 segments differs
in at most 1/4, 2/4, 3/4 and 4/4 of ``d`` bits.  For three bits that means: no
difference in the first segment, one at most in the first two.  Only
fingerprints that agree so far are brought together - on the first segment and
three of the second one's four quarters, 28 bits in all - and the longer
chains are checked before the whole distance is.

Equal fingerprints are merged first, and a group of similar ones yields a
spanning forest of its links rather than all pairs.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnlog.llm.components import connected_components
from learnlog.llm.storage import stored
from learnlog.llm.workers import map_rows

SEED = 42

# Fingerprints compared with one another in one piece; larger groups are cut
# into parts of this size, and every pair of parts is compared.
PART_SIZE = 2_000


def simhash(text: bytes | None, shingle_words: int) -> int:
    """The fingerprint of a UTF-8 text; 0 without any word.

    Words are separated by ASCII white space and compared without regard to
    the case of A-Z.  A text with fewer words than a shingle has one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    runs = [words[i:] for i in range(shingle_words)] if len(words) >= shingle_words else [[w] for w in words]
    shingles = map(b" ".join, zip(*runs))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bits = np.unpackbits(hashes.byteswap().view(np.uint8).reshape(-1, 8), axis=1)
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int.from_bytes(np.packbits(majority).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a long) of every row of ``docs``."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def make():
        def each(columns):
            for doc_id, text in zip(*columns):
                h = simhash(text, shingle_words)
                yield doc_id, h - (h >> 63 << 64)

        return each

    return map_rows(docs.select("doc_id", "text"), make, f"doc_id {id_type}, fingerprint bigint")


def _ring_keys(fingerprint: Column) -> Column:
    """The 16 keys of a fingerprint: four first segments, four quarters of the second left out."""
    keys = []
    for start in range(4):
        turned = fingerprint
        if start:
            turned = F.shiftleft(fingerprint, 16 * start).bitwiseOR(F.shiftrightunsigned(fingerprint, 64 - 16 * start))
        for quarter in range(4):
            mask = 0xFFFFFFFF ^ (0xF << 4 * quarter)
            key = F.shiftrightunsigned(turned, 32).bitwiseAND(F.lit(mask).cast("long"))
            keys.append(key.bitwiseOR(F.lit((start * 4 + quarter) << 32).cast("long")))
    return F.array(*keys)


def forest(values: np.ndarray, start: int, max_distance: int) -> list[tuple[int, int]]:
    """Links (as positions) that connect whatever ``values`` are linked with each other.

    Walks from value to value and compares each only with those not reached
    yet.  Chains of segments from ``start`` on are checked before the whole
    distance; pairs that fail there pass from another start.
    """
    shift = np.uint64(16 * start)
    ring = (values << shift) | (values >> (np.uint64(64) - shift)) if start else values
    left, links = np.arange(len(values)), []
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            differing, near = ring[left] ^ ring[at], np.arange(len(left))
            for segments in (2, 3, 4):
                cut = differing[near] >> np.uint64(64 - 16 * segments)
                near = near[np.bitwise_count(cut) <= segments * max_distance // 4]
            links += [(int(at), int(i)) for i in left[near]]
            reached += left[near].tolist()
            left = np.delete(left, near)
    return links


def near_links(prints: DataFrame, max_distance: int, part_size: int = PART_SIZE) -> DataFrame:
    """Links ``a, b`` connecting all fingerprints of ``prints`` within ``max_distance`` bits.

    ``prints`` has every fingerprint once.
    """
    keys = prints.select("fingerprint", F.explode(_ring_keys(F.col("fingerprint"))).alias("key"))
    sizes = keys.groupBy("key").count().where("count > 1")
    parts = F.ceil(F.col("count") / part_size)
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    groups = (
        keys.join(sizes, "key")
        .withColumn("parts", parts)
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .groupBy("key", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
        .agg(F.collect_list("fingerprint").alias("members"))
    )

    def make():
        def each(columns):
            for key, members in zip(*columns):
                values = np.array(members, np.int64)
                for a, b in forest(values.view(np.uint64), key >> 34, max_distance):
                    yield int(values[a]), int(values[b])

        return each

    return map_rows(groups.select("key", "members"), make, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """Put texts into groups whose fingerprints are linked, directly or through others.

    Takes ``doc_id, text``; returns one row per row with ``doc_id, fingerprint``
    (16 hex digits) and ``component_id``, the smallest ``doc_id`` of the group.
    Two fingerprints are linked when they differ in at most ``max_distance``
    bits (3 at most).  NULL, empty and blank texts have the fingerprint 0 and
    are linked like any other.  ``component_id`` is NULL only if no row of the
    group has an id.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("the filter is complete for distances from 0 to 3 bits")
    texts = stored(fingerprints(docs, shingle_words), "fingerprints")
    prints = stored(texts.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    members = connected_components(near_links(prints.select("fingerprint"), max_distance))
    grouped = prints.join(members.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    named = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return (
        texts.join(grouped.join(named, "component").select("fingerprint", "component_id"), "fingerprint")
        .withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
        .select("doc_id", "fingerprint", "component_id")
    )
