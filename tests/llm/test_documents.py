"""Text jobs on small tables built here, against plain brute-force versions.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter
from pathlib import Path
from random import Random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from learnlog.llm import bpe, exact_dedup, fingerprints, language, mixing, repeats, simhash, toxicity
from learnlog.llm.chunking import GEAR, ChunkSizes, chunk_ends, gear_hash

WORD = re.compile("[^\x20\x09-\x0d]+")


def sentence(random: Random, n: int) -> str:
    return " ".join(random.choice("abcdefghij") * random.randint(1, 3) + random.choice("xyzuvw") for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None]]:
    random = Random(5)
    long = sentence(random, 900)
    passage = sentence(random, 40)
    rows = [None, "", " \n", "one", "One", "two words", "É a\u00a0b", "w " * 90, long, long.replace(" ", "\n\t"), long + " end"]
    rows += [f"{sentence(random, 30)} {passage} {sentence(random, 20)}" for _ in range(4)]
    rows += [sentence(random, n) for n in (34, 35, 36, 200)]
    return list(enumerate(rows + rows[8:9], 3))


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Extra columns bear the names of results.
    return spark.createDataFrame(texts, "doc_id long, text string").withColumns(
        {"fingerprint": F.lit(1), "size": F.lit(2), "kept": F.lit(None).cast("string")}
    )


def by_id(df):
    rows = df.collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_exact_duplicates(docs, texts):
    groups = {}
    for i, text in texts:
        groups.setdefault(re.sub("[\x20\x09-\x0d]+", " ", text or ""), []).append(i)
    want = {i: (ids[0], len(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
    # Two-bit identifiers collide, which must not change the result.
    for bits in (64, 2):
        found = by_id(exact_dedup.duplicate_texts(docs, id_bits=bits))
        assert {i: (r["keep_id"], r["group_size"], r["text_sha256"]) for i, r in found.items()} == want
        assert all(r["kept"] == (i == r["keep_id"]) for i, r in found.items())


def plain_simhash(text: str | None) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_follow_the_majority(docs, texts):
    found = by_id(simhash.near_duplicates(docs))
    assert {i: r["fingerprint"] for i, r in found.items()} == {i: f"{plain_simhash(t):016x}" for i, t in texts}
    assert found[3]["component_id"] == found[4]["component_id"] == found[5]["component_id"] == 3


@pytest.mark.parametrize("part_size", [2000, 7])
def test_near_links_connect_what_all_pairs_connect(spark, part_size):
    random = Random(1)
    values = [random.getrandbits(64) for _ in range(30)]
    for _ in range(250):
        value = random.choice(values)
        for _ in range(random.randint(1, 4)):
            value ^= 1 << random.randrange(64)
        values.append(value)
    values = sorted(set(values))
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for i, a in enumerate(values):
        for b in values[:i]:
            if (a ^ b).bit_count() <= 3:
                root[find(a)] = find(b)
    signed = lambda v: v - (v >> 63 << 64)
    prints = spark.createDataFrame([(signed(v),) for v in values], "fingerprint long")
    links = simhash.near_links(prints, 3, part_size).collect()
    assert all(((a ^ b) & (2**64 - 1)).bit_count() <= 3 for a, b in links)
    joined = {signed(v): signed(v) for v in values}

    def follow(v):
        while joined[v] != v:
            v = joined[v]
        return v

    for a, b in links:
        joined[follow(a)] = follow(b)
    same = lambda of: {frozenset(v for v in values if of(v) == r) for r in {of(v) for v in values}}
    assert same(find) == same(lambda v: follow(signed(v)))


def test_repeated_passages(docs, texts):
    for window, bits in ((35, repeats.BITMAP_BITS), (5, 64)):
        words = {i: WORD.findall(t or "") for i, t in texts}
        seen = Counter(tuple(w[s : s + window]) for w in words.values() for s in range(len(w) - window + 1))
        found = by_id(repeats.remove_repeats(docs, window, bits))
        assert len(found) == len(texts)
        for i, w in words.items():
            gone = {s + k for s in range(len(w) - window + 1) if seen[tuple(w[s : s + window])] > 1 for k in range(window)}
            kept = " ".join(x for k, x in enumerate(w) if k not in gone)
            assert (found[i]["n_words"], found[i]["n_removed"], found[i]["kept"]) == (len(w), len(gone), kept)


def test_different_texts_with_patterns_of_two_words_stay(spark):
    # These two sequences of letters have equal polynomial hashes modulo 2**64.
    pattern = "".join("ab"[i.bit_count() % 2] for i in range(1024))
    other = pattern.translate(str.maketrans("ab", "ba"))
    shared = " ".join(f"w{i}" for i in range(34))
    rows = [(1, f"{shared} {pattern}"), (2, f"{shared} {other}"), (3, " ".join(pattern)), (4, " ".join(other))]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    found = by_id(repeats.remove_repeats(texts.where("doc_id < 3"), 35))
    assert found[1]["n_removed"] == found[2]["n_removed"] == 0
    found = by_id(repeats.remove_repeats(texts.where("doc_id > 2"), 1024))
    assert found[3]["n_removed"] == found[4]["n_removed"] == 0


def test_gear_hash_and_chunks():
    data = np.random.default_rng(0).integers(0, 256, 5000).astype(np.uint8)
    h, want = 0, []
    for byte in data.tolist():
        h = ((h << 1) + int(GEAR[byte])) % 2**32
        want.append(h)
    assert gear_hash(data).tolist() == want
    sizes = ChunkSizes(16, 64, 256)
    ends = chunk_ends(data.tobytes(), sizes)
    lengths = np.diff([0, *ends])
    assert ends[-1] == 5000 and lengths.max() <= 256 and lengths[:-1].min() >= 16
    assert chunk_ends(b"", sizes) == [] and chunk_ends(b"ab", sizes) == [2]


def test_containment(spark):
    a, b = sentence(Random(1), 400), sentence(Random(2), 400)
    rows = [(1, a, a), (2, a, b), (3, a, b + a), (4, None, ""), (5, "", a), (6, a, None)]
    found = by_id(fingerprints.fingerprint_texts(spark.createDataFrame(rows, "doc_id long, text string, other string"), ["other"]))
    near = {i: r["near_other"] for i, r in found.items()}
    assert near[1] == near[4] == 1 and near[2] < 0.05 and near[3] > 0.9 and near[5] == near[6] == 0
    assert found[1]["fingerprint"] == found[1]["fingerprint_other"] == found[2]["fingerprint"]


def test_encoding_equals_the_library(spark):
    from tokenizers import Tokenizer

    path = Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json"
    library = Tokenizer.from_file(str(path))
    rows = ["The cat's 12 hats!", "ÀÉ ΑΣ İ ½ ²3 日本語 👩‍👧", "a<|endoftext|>B's \x1cx\x85y\u3000z", "x" * 500, "", None, " \n "]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    outputs = ("token_ids", "decoded", "n_tokens", "ids_sha256", "decoded_sha256")
    found = by_id(bpe.encode_texts(docs, path.read_text(encoding="utf-8"), outputs))
    for i, text in enumerate(rows):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (" ".join(map(str, ids)), decoded)]
        assert list(found[i])[1:] == [ids, decoded, len(ids), *digests]


def test_latin_words_are_encoded_like_the_library():
    from tokenizers import Tokenizer

    path = Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json"
    library, encoder = Tokenizer.from_file(str(path)), bpe.WordEncoder(path.read_text(encoding="utf-8"))
    for c in map(chr, bpe.LATIN):
        for word in (c, f"A{c}b's", f"{c}\u0301", f"{c * 40}1Ω"):
            ids = np.frombuffer(encoder.encode_word(word.encode()), np.int32).tolist()
            assert ids == library.encode(word, add_special_tokens=False).ids, word


def test_words_in_use_stay_remembered():
    asked = []
    known = bpe.Remembered(lambda word: asked.append(word) or word.encode(), limit=3)
    for k in range(20):
        assert known["the"] == b"the" and known[f"rare{k}"] == b"rare%d" % k
    assert asked.count("the") == 1 and len(asked) == 21 and len(known) + len(known.older) <= 6


def test_mix_meets_its_targets(spark):
    random = Random(3)
    rows = [(i, random.choice(["a", "a", "a", "b", "c", None]), random.randint(0, 40)) for i in range(3000)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long")
    weights = spark.createDataFrame([("a", 1.0), ("b", 6.0), ("c", 2.0), (None, 2.0)], "source string, weight double")
    mix = mixing.mix_sources(sizes, weights, share=1.5, max_repeats=2).collect()
    total, own, taken = sum(s for *_, s in rows), Counter(), Counter()
    targets = {r["source"]: r["target"] for r in mix}
    for r in mix:
        own[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        assert r["taken"] in (0, r["size"], 2 * r["size"])
    assert len(mix) == len(rows) and sum(targets.values()) == pytest.approx(1.5 * total)
    assert targets["b"] == 2 * own["b"] and all(targets[s] <= 2 * own[s] + 1e-6 for s in own)
    assert all(abs(taken[s] - targets[s]) <= 80 for s in own)
    again = mixing.mix_sources(sizes.repartition(5), weights, share=1.5, max_repeats=2).collect()
    assert sorted(mix, key=lambda r: r["doc_id"]) == sorted(again, key=lambda r: r["doc_id"])


def test_mix_takes_texts_of_all_lengths_without_ids(spark):
    rows = [(None, "a", i % 100 + 1, i) for i in range(2000)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long, key long")
    weights = spark.createDataFrame([("a", 1.0)], "source string, weight double")
    mix = mixing.mix_sources(sizes, weights, 0.5, 1, carried=["key"], shuffled_by=["doc_id", "key"]).collect()
    taken = Counter(r["size"] > 50 for r in mix if r["taken"])
    assert len(mix) == 2000 and all(400 < n < 600 for n in (taken[True], taken[False]))


def test_toxicity_is_learned_from_document_labels(spark):
    random = Random(4)
    rows = []
    for i in range(600):
        parts = [sentence(random, 8) for _ in range(random.randint(1, 30))]
        toxic = i % 5 == 0
        if toxic:
            parts[random.randrange(len(parts))] += " vilest"
        rows.append((i, ". ".join(parts), int(toxic)))
    rows += [(600, None, 0), (601, "", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table.select("doc_id", "text"), table.where("doc_id < 400"))
    found = by_id(toxicity.score_toxicity(table, model))
    assert all((found[i]["score"] >= 0.5) == bool(t) for i, _, t in rows[400:600])
    assert 0 <= found[600]["score"] == found[601]["score"] < 0.5
    i, text, _ = next(r for r in rows[400:] if r[2])
    assert [s["sentence"] for s in found[i]["offending"]] == [k for k, s in enumerate(text.split(".")) if "vilest" in s]


def test_languages(spark):
    train = [(i, *(("the cat and the hat", "en") if i % 2 else ("der hund und die maus", "de"))) for i in range(60)]
    model = language.fit_languages(spark.createDataFrame(train, "doc_id long, text string, lang string"))
    rows = [(1, "the hat and the cat", "en", "x"), (2, "die maus und der hund", "en", "x"), (3, None, None, None), (4, "123 !", "en", "x")]
    rows += [(5, "die maus", None, "y")]
    table = spark.createDataFrame(rows, "id long, text string, declared string, host string").withColumn("suffix", F.lit("org"))
    found = {r["id"]: r for r in language.identify_languages(table, model).collect()}
    assert [found[i]["lang"] for i in range(1, 6)] == ["en", "de", language.UNKNOWN, language.UNKNOWN, "de"]
    assert not found[3]["accepted"] and all(0 < r["confidence"] <= 1 for r in found.values())


def test_rare_languages_are_learned(spark):
    rows = [(i, f"the cat and the hat {i}", "en") for i in range(400)] + [(None, "der hund", "de"), (7, "кот и пёс", "ru")]
    # One row comes many times; it is one text to learn from.
    rows += [(500, "le chat", "fr")] * 50
    texts = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    sample = Counter(r["lang"] for r in language.training_sample(texts, 10).collect())
    assert sample == {"en": 7, "de": 1, "ru": 1, "fr": 1}
    assert language.fit_languages(texts, 10).languages == ["de", "en", "fr", "ru", language.UNKNOWN]


def test_empty_tables(docs, spark):
    none = docs.limit(0)
    for result in (
        exact_dedup.duplicate_texts(none),
        simhash.near_duplicates(none),
        repeats.remove_repeats(none),
        fingerprints.fingerprint_texts(none),
        toxicity.score_toxicity(none, toxicity.fit_toxicity(none, none.withColumn("toxic", F.lit(1)))),
        bpe.encode_texts(none, (Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text(encoding="utf-8")),
        mixing.mix_sources(
            none.withColumn("source", F.lit("a")), spark.createDataFrame([("a", 1.0)], "source string, weight double")
        ),
    ):
        assert result.count() == 0
