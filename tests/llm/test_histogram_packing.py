"""Packing into full sequences: nothing lost, nothing padded, long texts whole."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from propensia.llm import histogram_packing as hp
from pyspark.sql import functions as F


def test_plan_fills_sequences_and_cuts_few_pieces():
    rng = random.Random(1)
    counts = Counter(min(2048, int(rng.lognormvariate(6, 1))) or 1 for _ in range(5000))
    total, filled, given = sum(n * count for n, count in counts.items()), Counter(), Counter()
    places = hp.plan(counts, 2048)
    for length, rank, n, start, ids, first, offset in places:
        given[length] += n * ids
        for at in range(n):
            filled[first + at] += ids
    assert given == {length: length * n for length, n in counts.items()}
    sizes = sorted(filled.values(), reverse=True)
    assert sizes[: total // 2048] == [2048] * (total // 2048)
    assert all(size & (size - 1) == 0 for size in sizes)
    assert sum(place[2] for place in places) - sum(counts.values()) < total / 2048
    assert hp.plan({}, 2048) == []


def test_every_id_stands_in_one_place(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(2)
    texts = [None, "", "one", "same text", "same text", *("word " * rng.randint(1, 900) for _ in range(40))]
    rows = [(i or None, text, "x", "y") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pieces_ string, whole string")
    packed = hp.pack(hp.encoded(docs, model, end_id=1), room=256)
    digests = packed.select("doc_id", "whole", "pieces", hp.checksums(F.col("ids"), F.col("pieces")).alias("digests")).collect()
    whole = {r.sequence_id: r for r in hp.sequences(packed).collect()}
    encoded = {i or None: Tokenizer.from_file(model).encode(t or "", add_special_tokens=False).ids + [1] for i, t, *_ in rows}
    assert len(digests) == len(rows)
    for r in digests:
        at = 0
        for piece, digest in zip(r.pieces, r.digests):
            part = np.array(encoded[r.doc_id][at : at + piece.length])
            there = np.frombuffer(whole[piece.sequence_id].ids, "<u2")[piece.offset : piece.offset + piece.length]
            assert piece.start == at and (there == part).all() and zlib.crc32(part.astype("<u4")) == digest
            at += piece.length
        assert at == len(encoded[r.doc_id]) and r.whole == "y"
    assert sum(r.n_tokens for r in whole.values()) == sum(map(len, encoded.values()))
    assert all(r.n_tokens == 256 or r.n_tokens & (r.n_tokens - 1) == 0 for r in whole.values())
    assert hp.pack(hp.encoded(docs.limit(0), model, end_id=1)).count() == 0
