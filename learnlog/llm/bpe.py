"""Byte-pair encoding of whole texts with certain cuts, and decoding.

Merges only ever build tokens of the vocabulary.  A pair of neighbouring bytes
that stands in no token can therefore never end up inside one: between the two
lies a certain cut.  Words are split at these cuts, every fragment is encoded
on its own, and the results are joined.  Text repeats its words, and different
words share their fragments, so each task remembers the tokens of both.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from collections.abc import Callable
from weakref import WeakMethod

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlog.llm.workers import map_rows

# Words, pieces and fragments remembered by a task, each with its token ids as
# packed bytes: about 200 bytes an entry, and up to twice as many entries.
# Longer ones are encoded each time.
REMEMBERED_WORDS = 150_000
REMEMBERED_PARTS = 100_000
LONGEST_REMEMBERED = 64
# Pieces up to this many characters are encoded whole; looking for cuts pays only in longer ones.
LONGEST_UNCUT = 32
# Visible Latin characters.  None of them combines with its neighbours, so text
# rules hold for each on its own, and all Unicode versions sort them alike.
LATIN = (*range(0x21, 0x7F), *range(0xA1, 0x250))

OUTPUTS = {
    "token_ids": "array<int>",
    "decoded": "binary",
    "n_tokens": "bigint",
    "ids_sha256": "string",
    "decoded_sha256": "string",
}


class Remembered(dict):
    """Results of ``function`` by its argument.

    When ``limit`` of them are kept, they become the older ones.  Those used
    again are taken over, the others go the next time.
    """

    def __init__(self, function: Callable[..., bytes], limit: int):
        super().__init__()
        self.function, self.limit, self.older = function, limit, {}

    def __missing__(self, text) -> bytes:
        found = self.older.get(text)
        if found is None:
            found = self.function(text)
        if len(text) <= LONGEST_REMEMBERED:
            if len(self) >= self.limit:
                self.older = dict(self)
                self.clear()
            self[text] = found
        return found


def weakly(method: Callable[..., bytes]) -> Callable[..., bytes]:
    """Call ``method`` without keeping its object alive."""
    reference = WeakMethod(method)
    return lambda text: reference()(text)


def packed(ids: list[int]) -> bytes:
    """Token ids as consecutive 32-bit integers."""
    return array("i", ids).tobytes()


class WordEncoder:
    """Encodes words with the vocabulary, merges and text rules of a tokenizer file.

    The file must describe a BPE model over byte-level characters whose rules
    treat white space only as a separator and keep the matches of a pattern.
    ``words`` maps a word in UTF-8, without ASCII white space, to its packed
    token ids.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer, models, pre_tokenizers

        spec, tokenizer = json.loads(definition), Tokenizer.from_str(definition)
        model = spec["model"]
        suffix = model["end_of_word_suffix"] or ""
        # Only the last fragment of a piece carries the word end.
        ending = tokenizer.model
        inner = models.BPE(vocab=model["vocab"], merges=[tuple(pair) for pair in model["merges"]])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_texts = {i: t.encode() for t, i in (model["vocab"] | self.special).items()}
        self.token_numbers = {i: b"%d" % i for i in self.token_texts}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.normalise = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        # Latin characters are normalised one by one; words of them need no
        # general Unicode rules.
        self.latin = {c: self.normalise(chr(c)) for c in LATIN}
        self.is_latin = re.compile("[" + re.escape("".join(map(chr, LATIN))) + "]+").fullmatch
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.byte_characters = {ord(c): as_bytes(c)[0][0] for c in set("".join(self.latin.values()))}
        rules = spec["pre_tokenizer"].get("pretokenizers", [spec["pre_tokenizer"]])
        self.latin_pieces = regex.compile(rules[0]["pattern"]["Regex"]).findall
        bodies = (t.removesuffix(suffix) for t in model["vocab"])
        self.pairs = {t[i : i + 2] for t in bodies for i in range(len(t) - 1)}
        self.inner = Remembered(lambda part: packed([t.id for t in inner.tokenize(part)]), REMEMBERED_PARTS)
        self.ending = Remembered(lambda part: packed([t.id for t in ending.tokenize(part)]), REMEMBERED_PARTS)
        # Weak references, so that the encoder and all it remembers go with their task.
        self.pieces = Remembered(weakly(self.encode_piece), REMEMBERED_PARTS)
        self.words = Remembered(weakly(self.encode_word), REMEMBERED_WORDS)

    def encode_piece(self, piece: str) -> bytes:
        """Token ids of a piece (in byte-level characters); a long one is split at its certain cuts."""
        if len(piece) <= LONGEST_UNCUT:
            return self.ending.function(piece)
        pairs, start, parts = self.pairs, 0, []
        for cut in [i for i in range(1, len(piece)) if piece[i - 1 : i + 1] not in pairs]:
            parts.append(self.inner[piece[start:cut]])
            start = cut
        # A piece without cuts is remembered as a piece already.
        return b"".join([*parts, self.ending[piece[start:]]]) if parts else self.ending.function(piece)

    def encode_word(self, word: bytes) -> bytes:
        text, parts = word.decode("utf-8", "replace"), []
        special = any(token in text for token in self.special)
        for part in self.special_pattern.split(text) if special else [text]:
            if part in self.special:
                parts.append(packed([self.special[part]]))
            elif part.isascii() and part.isprintable():
                parts += [self.pieces[piece] for piece in self.latin_pieces(part.translate(self.latin))]
            elif self.is_latin(part):
                found = self.latin_pieces(part.translate(self.latin))
                parts += [self.pieces[piece.translate(self.byte_characters)] for piece in found]
            elif part:
                parts += [self.pieces[piece] for piece, _ in self.split(self.normalise(part))]
        return b"".join(parts)


def encode_texts(docs: DataFrame, definition: str, outputs: tuple[str, ...] = ("token_ids",)) -> DataFrame:
    """Encode the ``text`` of every row and, if asked for, decode the tokens again.

    ``definition`` is the content of a tokenizer file.  Returns ``doc_id`` and
    the ``outputs``: ``token_ids``, ``decoded`` (tokens as they stand in the
    vocabulary, separated by spaces), ``n_tokens``, ``ids_sha256`` (of the
    decimal ids joined by spaces) and ``decoded_sha256``.  NULL and blank texts
    have no tokens.  One row comes back per row, also for repeated or missing
    ids.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def make():
        encoder = WordEncoder(definition)

        def written(name: str, ids: np.ndarray):
            if name == "token_ids":
                return ids
            if name == "n_tokens":
                return len(ids)
            if name == "ids_sha256":
                return hashlib.sha256(b" ".join(map(encoder.token_numbers.__getitem__, ids.tolist()))).hexdigest()
            text = b" ".join(map(encoder.token_texts.__getitem__, ids.tolist()))
            return text if name == "decoded" else hashlib.sha256(text).hexdigest()

        def each(columns):
            for doc_id, text in zip(*columns):
                ids = np.frombuffer(b"".join(map(encoder.words.__getitem__, (text or b"").split())), np.int32)
                yield doc_id, *(written(name, ids) for name in outputs)

        return each

    schema = ", ".join([f"doc_id {id_type}", *(f"{name} {OUTPUTS[name]}" for name in outputs)])
    coded = map_rows(docs.select("doc_id", "text"), make, schema)
    return coded.withColumn("decoded", F.col("decoded").cast("string")) if "decoded" in outputs else coded
