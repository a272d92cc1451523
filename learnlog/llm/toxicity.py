"""Toxicity from document labels by multiple-instance learning.

Only whole documents are labelled, but it takes one offending sentence to make
a document toxic.  Every sentence gets a score from its words, and the
document's score is their leaky noisy-or: the chance that at least one sentence
offends, or that the document is toxic for a reason that words don't show.
The weights of words and of their beginnings are trained through that formula
from document labels alone, and then show which sentences offend.
"""

from __future__ import annotations

from array import array
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlog.llm.storage import labelled_sample
from learnlog.llm.workers import map_rows

# Labelled documents the model is fitted on, at most.
TRAINING_DOCUMENTS = 8_000

# A word or stem is weighed if toxic documents have it more often than chance
# explains: by this many standard deviations.
SIGNIFICANT = 4.0

# Bytes of a stem; inflected and compound forms of a word share theirs.
STEM = 4

ROUNDS = 150
STEP = 0.1
SHRINK = 2e-4

_END = b"."
# ASCII punctuation and digits separate words; sentence ends become words of their own.
_CLEAN = bytes(
    c if chr(c).isalpha() or c >= 0x80 else ord(".") if c in b".!?\n\r" else 0x20 for c in range(256)
)


class ToxicityModel(NamedTuple):
    """Weights of words and of stems, and log-odds.

    ``bias`` is that of a sentence before its words are weighed, ``leak`` that
    of a document without any such sentence.
    """

    words: dict[bytes, float]
    stems: dict[bytes, float]
    bias: float
    leak: float


def sentence_words(text: bytes | None) -> list[bytes]:
    """Lower-case words of a UTF-8 text; every sentence is followed by ``b"."``."""
    return (text or b"").lower().translate(_CLEAN).replace(_END, b" . ").split() + [_END]


def _chance(log_odds: np.ndarray | float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -40, 40)))


def _fit(texts: list[bytes | None], labels: np.ndarray) -> list[tuple[str, bytes | None, float]]:
    """Fit by gradient descent on the likelihood of the labels; returns (kind, feature, weight)."""
    codes: dict[tuple[bool, bytes], int] = {}
    sentences, features, owner, n = array("q"), array("q"), array("q"), 0
    for i, text in enumerate(texts):
        for sentence in b" ".join(sentence_words(text)).split(_END)[:-1]:
            words = set(sentence.split())
            found = [(False, w) for w in words] + [(True, w) for w in {w[:STEM] for w in words}]
            features.extend([codes.setdefault(f, len(codes)) for f in found])
            sentences.extend([n] * len(found))
            owner.append(i)
            n += 1
    sentence, feature, owner = (np.array(x, np.int64) for x in (sentences, features, owner))
    toxic = labels.astype(bool)

    having = np.unique(owner[sentence] * len(codes) + feature)
    documents = np.bincount(having % len(codes), minlength=len(codes))
    offending = np.bincount(having[toxic[having // len(codes)]] % len(codes), minlength=len(codes))
    share = np.clip(toxic.mean(), 1e-3, 1 - 1e-3)
    deviation = (offending - documents * share) / np.sqrt(np.maximum(documents, 1) * share * (1 - share))
    usable = np.flatnonzero((deviation >= SIGNIFICANT) & (documents >= 3))
    position = np.full(len(codes), -1)
    position[usable] = np.arange(len(usable))
    feature = position[feature]
    sentence, feature = sentence[feature >= 0], feature[feature >= 0]
    # Only sentences with such a feature can offend.
    told, sentence = np.unique(sentence, return_inverse=True)
    owner = owner[told]

    # The last two parameters are the sentences' bias and the leak.
    k = len(usable)
    at = np.append(np.zeros(k), [0.0, np.log(share / (1 - share)) - 1])
    first, second = np.zeros(k + 2), np.zeros(k + 2)
    for step in range(1, ROUNDS + 1):
        chance = _chance(np.bincount(sentence, at[feature], len(told)) + at[k])
        leak = _chance(at[k + 1])
        clean = np.bincount(owner, np.log1p(-np.minimum(chance, 1 - 1e-9)), len(texts)) + np.log1p(-leak)
        # Derivative by a sentence's log-odds: its chance in clean documents;
        # in toxic ones minus its part of the blame.
        blame = np.where(toxic, -1 / np.expm1(np.maximum(-clean, 1e-6)), 1.0)
        slope = chance * blame[owner]
        gradient = np.append(np.bincount(feature, slope[sentence], k), [slope.sum(), leak * blame.sum()]) / len(texts)
        gradient[:k] += SHRINK * at[:k]
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        at -= STEP * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    names = list(codes)
    found = [("stem" if names[i][0] else "word", names[i][1], float(w)) for i, w in zip(usable, at)]
    return [*found, ("bias", None, float(at[k])), ("leak", None, float(at[k + 1]))]


def fit_toxicity(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Train on the texts of at most ``limit`` labelled documents.

    ``labels`` has ``doc_id, toxic`` (0 or 1); rows without either are left
    out.  The sample is the same in every run, and it is fitted in one task;
    only the word weights come back.  Without any usable label every text
    scores the same.
    """
    sample = labelled_sample(labels.select("doc_id", "toxic").where("toxic is not null"), limit)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic")
    # The sample is bounded, so it fits into one group and one row.
    bag = texts.agg(F.collect_list(F.struct(F.coalesce("text", F.lit("")).cast("binary").alias("text"), "toxic")).alias("rows"))

    def make():
        def each(columns):
            rows = sorted((r["text"], r["toxic"]) for r in columns[0][0])
            if rows:
                yield from _fit([t for t, _ in rows], np.array([y for _, y in rows]))

        return each

    fitted = map_rows(bag, make, "kind string, feature binary, weight double").collect()
    words, stems = ({bytes(r["feature"]): r["weight"] for r in fitted if r["kind"] == k} for k in ("word", "stem"))
    rest = {r["kind"]: r["weight"] for r in fitted if r["feature"] is None}
    return ToxicityModel(words, stems, rest.get("bias", 0.0), rest.get("leak", -3.0))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """Score every text and locate its offending sentences.

    Returns one row per row with ``doc_id, score`` (0 to 1) and ``offending``,
    the sentences that alone reach ``threshold``: their number in the text
    (from 0) and score.  NULL and empty texts score like any text without a
    telling word.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def make():
        by_word, by_stem, bias, leak = shared.value
        by_word, by_stem = {**by_word, _END: np.nan}.get, by_stem.get
        never = 1 - _chance(leak)

        def each(columns):
            for doc_id, text in zip(*columns):
                words = sentence_words(text)
                values = np.array([by_word(w, 0.0) + by_stem(w[:STEM], 0.0) for w in words])
                ends = np.isnan(values)
                values[ends] = 0.0
                told = np.flatnonzero(values)
                place, start = np.unique((np.cumsum(ends))[told], return_index=True)
                logit = np.add.reduceat(values[told], start) + bias if len(told) else np.zeros(0)
                chance = _chance(logit)
                score = 1 - never * np.prod(1 - chance)
                worst = chance >= threshold
                found = zip(place[worst].tolist(), chance[worst].tolist())
                yield doc_id, float(score), [{"sentence": i, "score": p} for i, p in found]

        return each

    schema = f"doc_id {id_type}, score double, offending array<struct<sentence: int, score: double>>"
    return map_rows(docs.select("doc_id", "text"), make, schema)
