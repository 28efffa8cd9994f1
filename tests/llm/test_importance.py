"""Importance resampling against word n-grams hashed one by one; all texts are made up."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from propensia.llm import importance

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
CAPITALS = {letter: letter + 32 for letter in range(ord("A"), ord("Z") + 1)}
COLUMNS = "doc_id long, text string, rank string, n_words string"  # the last two clash with results


def hashed(text: str | None, buckets: int) -> tuple[int, list[int]]:
    words = WORD.findall((text or "").translate(CAPITALS))
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), sorted(zlib.crc32(run.encode()) % buckets for run in runs)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(3)
    pieces = ["a", "B", "É", " ", "  ", "9", ".", "ß", "漢", " _ ", "\n", "zz", "x" * 300]
    made = ["".join(rng.choices(pieces, k=rng.randint(0, 90))) for _ in range(120)]
    return [None, "", " .", "one", *made, "".join(rng.choices(pieces, k=4000)), made[5], made[5]]


@pytest.mark.parametrize("size", [1 << 18, 400, 37])
def test_features_of_batches_and_slices(texts, size, monkeypatch):
    monkeypatch.setattr(importance, "SLICE", size)
    for batch in (pa.array(texts), pa.array(texts).slice(2)):
        found, n_words = [[] for _ in batch], Counter()
        for rows, buckets, n in importance.features(batch, 10_000):
            n_words.update(rows[:n].tolist())
            for row, bucket in zip(rows.tolist(), buckets.tolist()):
                found[row].append(bucket)
        assert [(n_words[i], sorted(f)) for i, f in enumerate(found)] == [hashed(t.as_py(), 10_000) for t in batch]


def test_scores_and_draw(spark, texts):
    docs = spark.createDataFrame([(i if i else None, text, "r", "w") for i, text in enumerate(texts)], COLUMNS)
    target = spark.createDataFrame([(text,) for text in texts[10:20]] + [(None,)], "text string")
    buckets = 500
    corpus, wanted = Counter(), Counter()
    for text in texts:
        corpus.update(hashed(text, buckets)[1])
    for text in texts[10:20]:
        wanted.update(hashed(text, buckets)[1])
    s, t = corpus.total() + buckets, wanted.total() + buckets
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * s / ((corpus[b] + 1) * t))) for b in range(buckets)]
    want = {}
    for i, text in enumerate(texts):
        n, found = hashed(text, buckets)
        digest = hashlib.sha256(f"42:{i or ''}".encode()).hexdigest()
        score = sum(gain[b] for b in found) + math.floor(-1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32)))
        want[i or None] = (n, len(found), sum(gain[b] for b in found), score)
    scored = importance.scored(docs, target, buckets=buckets)
    assert {r.doc_id: tuple(r.importance) for r in scored.collect()} == want

    drawn = importance.draw(scored.drop("rank"), percent=30, least_words=5)
    fit = sorted((i for i, row in want.items() if row[0] >= 5), key=lambda i: (-want[i][3], i or math.inf))
    ranks = {i: n + 1 for n, i in enumerate(fit[: 30 * len(fit) // 100])}
    assert {r.doc_id: r["rank"] for r in drawn.collect()} == {i: ranks.get(i) for i in want}


def test_resampling_prefers_texts_like_the_target(spark):
    rng = random.Random(4)
    words = {kind: [kind + str(n) for n in range(40)] for kind in "ab"}
    docs = [(i, " ".join(rng.choices(words["ab"[i % 4 == 0]], k=60)), "r", "w") for i in range(400)]
    target = spark.createDataFrame([(" ".join(rng.choices(words["b"], k=200)),)], "text string")
    drawn = importance.resample(spark.createDataFrame(docs, COLUMNS), target, percent=20)
    rows = drawn.collect()
    assert drawn.columns == ["doc_id", "text", "rank", "n_words"] and len(rows) == 80
    assert sum(r.doc_id % 4 == 0 for r in rows) == 80


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], COLUMNS)
    some = spark.createDataFrame([(1, "a b", "r", "w")], COLUMNS)
    assert importance.resample(nothing, some).count() == 0
    assert importance.scored(some, nothing).first().importance.n_features == 3
