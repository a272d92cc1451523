"""Document fingerprints from content-defined chunks.

A text is cut at normalised gear-hash boundaries, and its fingerprint is the
set of its chunks' digests with their lengths.  An insertion or deletion moves
only the boundaries beside it, so two texts share the chunks of whatever
passages they share, wherever those stand.  The share of one text's length
that lies in chunks of the other measures how far it is contained in it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import xxhash
from pyspark.sql import DataFrame

from learnlog.llm.chunking import ChunkSizes, chunk_ends
from learnlog.llm.workers import map_rows

# Short chunks, so that a text of a few sentences still has several.
CHUNKS = ChunkSizes(least=12, usual=32, most=256)

LENGTH_BITS = 12


def fingerprint(text: bytes | None) -> np.ndarray:
    """Sorted entries of a UTF-8 text's chunks: a 52-bit digest and the length in bytes."""
    text, start, entries = text or b"", 0, set()
    for end in chunk_ends(text, CHUNKS):
        digest = xxhash.xxh3_64_intdigest(text[start:end])
        entries.add(digest >> LENGTH_BITS << LENGTH_BITS | (end - start))
        start = end
    return np.array(sorted(entries), np.uint64)


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the length of ``a``'s chunks that ``b`` has too; an empty text is contained in an empty one only."""
    if not len(a):
        return float(not len(b))
    lengths = (a & np.uint64(2**LENGTH_BITS - 1)).astype(np.int64)
    return float(lengths[np.isin(a, b, assume_unique=True)].sum() / lengths.sum())


def fingerprint_texts(texts: DataFrame, others: Sequence[str] = (), carried: Sequence[str] = ()) -> DataFrame:
    """Fingerprint the ``text`` of every row, and compare it with other texts of the row.

    Returns ``doc_id``, the columns in ``carried``, ``fingerprint`` and for each column in ``others``
    ``fingerprint_<name>`` and ``near_<name>``, the share of ``text`` contained
    in it (0 to 1).  A fingerprint is written as 16 hex digits per chunk, empty
    for NULL and empty texts.  One row comes back per row.
    """
    carried = ["doc_id", *carried]

    def make():
        # A text often comes again in the next row.
        known = lru_cache(8)(fingerprint)

        def written(entries: np.ndarray) -> str:
            return entries.astype(">u8").tobytes().hex()

        def each(columns):
            for text, *rest in zip(*columns):
                own = known(text)
                row = [*rest[len(others) :], written(own)]
                for other in map(known, rest[: len(others)]):
                    row += [written(other), containment(own, other)]
                yield row

        return each

    schema = [f"`{c}` {texts.schema[c].dataType.simpleString()}" for c in carried]
    schema += ["fingerprint string", *(f"fingerprint_{n} string, near_{n} double" for n in others)]
    return map_rows(texts.select("text", *others, *carried), make, ", ".join(schema))
