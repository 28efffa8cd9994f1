"""The training-data operators on small made-up rows, against brute force and exact round trips."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from propensia.llm import (
    embedding_dedup,
    encoding,
    language_model,
    mixing,
    packing,
    quality_rules,
    simhash,
    substring_dedup,
    token_counts,
    token_files,
    warc,
)
from propensia.llm.encoding import Encoder
from pyspark.sql import functions as F

DOCS = "doc_id long, text string, source string, n_words string"  # the last name clashes with a measurement


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: null, empty, blank, copied, near-copied and long texts, and shared passages."""
    rng = random.Random(5)
    shared, long = prose(rng, 70), prose(rng, 6000)
    texts = [None, "", " \t\n", "one", prose(rng, 120), long, prose(rng, 30) + " " + shared, shared + "\n" + prose(rng, 40)]
    texts += [texts[4], long + " end", "same words again " * 40, "Ünï <|endoftext|>  çode \x1c x"]
    return [(i, text, "ab"[i % 2] if i % 5 else None, "x") for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_by_word_equals_encoding_whole_texts(rows, name, monkeypatch):
    monkeypatch.setattr(encoding, "KNOWN_WORDS", 40)  # forgets words between texts
    texts = [row[1] or "" for row in rows]
    texts += ["a \nb", "a\n b", "a  b", " a", "a b ", "a b\n", "\n", "a\nb c", "a\n\nb c", "a\u3000 b", "a\0b c \0 d", "it's 's Ġ ĠG", "a b c"]
    whole = [e.ids for e in Tokenizer.from_file(tokenizer(name)).encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in Encoder(tokenizer(name)).encode(texts)] == whole


def test_quality_rules(docs, empty):
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {4, 5, 6, 7, 8, 9}
    judged = docs.select(quality_rules.ledger(F.col("text")).alias("l")).select("l.failures")
    costs = {r.rule: (r.n_failed, r.n_failed_alone, r.n_kept) for r in quality_rules.ablation(judged, quality_rules.BASE).collect()}
    assert costs == {"too_few_words": (5, 5, 6), "repeated_passages": (1, 1, 6)}
    assert quality_rules.keep_good(empty).count() == 0


def test_token_counts_use_the_cache(docs, rows, empty, spark, tmp_path):
    model, cache = tokenizer("byte_bpe_50k.json"), str(tmp_path / "cache")
    want = {i: len(Tokenizer.from_file(model).encode(t or "", add_special_tokens=False).ids) for i, t, *_ in rows}
    for _ in range(2):
        counted = token_counts.count_tokens(docs, model, cache)
        assert {r.doc_id: r.n_tokens for r in counted.collect()} == want
    assert spark.read.parquet(f"{cache}/*").count() == len({row[1] or "" for row in rows})
    assert token_counts.count_tokens(empty, model, str(tmp_path / "none")).count() == 0


def test_token_files_round_trip(docs, rows, empty, tmp_path):
    model = tokenizer("byte_bpe_50k.json")
    index = token_files.read_index(token_files.write_token_files(docs, f"file://{tmp_path}/ids", model, end_id=2))
    ids = token_files.read_ids(*(F.col(c) for c in ("file", "frame_at", "frame_bytes", "checksum", "id_bytes")))
    found = {r.doc_id: r for r in index.select("doc_id", "start", ids.alias("ids")).collect()}
    at = 0
    for i, text, *_ in rows:
        want = Tokenizer.from_file(model).encode(text or "", add_special_tokens=False).ids + [2]
        assert (found[i].start, np.frombuffer(found[i].ids, "<u4").tolist()) == (at, want)
        at += len(want)
    frames = [f for path in (tmp_path / "ids").iterdir() for f in token_files.seek_table(path.read_bytes())]
    assert len(frames) == len(rows)
    assert token_files.read_index(token_files.write_token_files(empty, f"file://{tmp_path}/none", model, end_id=2)).count() == 0


def test_token_files_keep_large_and_missing_ids(spark, tmp_path):
    large = (1 << 62) + 1
    docs = spark.createDataFrame([(large, "a b", "s", "x"), (None, "a", "s", "x"), (large, None, "s", "x")], DOCS)
    index = token_files.read_index(token_files.write_token_files(docs, f"file://{tmp_path}/ids", tokenizer("byte_bpe_50k.json"), end_id=2))
    found = index.orderBy("start").collect()
    assert [r.doc_id for r in found] == [None, large, large] and found[0].start == 0
    assert sorted(r.n_tokens for r in found[1:]) == [1, 3]


def _components(ids, linked):
    parent = {i: i for i in ids}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in linked:
        a, b = sorted((top(a), top(b)))
        parent[b] = a
    return {i: top(i) for i in ids}


@pytest.mark.parametrize("block", [4096, 30])
def test_near_fingerprints_are_all_linked(spark, monkeypatch, block):
    """Families around random fingerprints; with small blocks, every crowded key is compared block by block."""
    monkeypatch.setattr(simhash, "BLOCK", block)
    rng, prints = random.Random(3), set()
    for _ in range(5):
        base = rng.getrandbits(64)
        prints |= {base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 6))) for _ in range(60)}
    members = list(enumerate(p - (1 << 64) if p >> 63 else p for p in prints))
    plain = list(prints)
    near = [(i, j) for i in range(len(plain)) for j in range(i) if (plain[i] ^ plain[j]).bit_count() <= 4]
    links = simhash.near_links(spark.createDataFrame(members, "id long, print long"), 4)
    found = [(r.a, r.b) for r in links.collect()]
    assert set(map(frozenset, found)) <= set(map(frozenset, near))
    assert _components(range(len(plain)), found) == _components(range(len(plain)), near)


def test_one_of_each_group_of_near_copies_stays(docs, empty):
    kept = simhash.drop_near_duplicates(docs, shingle=4, distance=4)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert {0, 3, 4, 5, 6, 7} <= ids and not ids & {1, 2, 8, 9}
    assert simhash.drop_near_duplicates(empty, shingle=4, distance=4).count() == 0


def test_repeated_passages_are_cut(docs, rows, empty):
    found = {r.doc_id: r for r in substring_dedup.drop_duplicate_passages(docs, counts="counts").collect()}
    first, split = {}, {i: (t or "").split() if i != 11 else [] for i, t, *_ in rows}
    for i, w in split.items():
        for at in range(len(w) - 49):
            first.setdefault(tuple(w[at : at + 50]), i)
    for i, w in split.items():
        gone = {at + k for at in range(len(w) - 49) if first[tuple(w[at : at + 50])] < i for k in range(50)}
        assert found[i].counts.n_removed == len(gone)
        assert (found[i].text or "").split() == [word for at, word in enumerate(w) if at not in gone] or i == 11
    assert found[4].text == rows[4][1] and found[0].text is None
    assert substring_dedup.drop_duplicate_passages(empty).count() == 0


def test_targets_and_permutation():
    assert mixing.targets([100, 100, 10], [5, 2, 1]) == pytest.approx([210 * 5 / 8, 210 * 2 / 8, 210 / 8])
    assert mixing.targets([10, 1000], [5, 1]) == pytest.approx([30, 980])
    for n in (1, 2, 7, 1000):
        index = np.arange(n)
        assert sorted(mixing.permute(index, np.full(n, n), np.full(n, 9))) == index.tolist()


def test_mix_meets_its_targets(docs, empty):
    measured, taken = mixing.mix(docs)
    sizes = {r.row: r for r in measured.collect()}
    words = Counter()
    for r in taken.collect():
        words[r.row] += r.n
    assert all(n <= 3 * sizes[i]["size"] for i, n in words.items())
    for target in {r.target for r in sizes.values()}:
        assert sum(words[i] for i, r in sizes.items() if r.target == target) == pytest.approx(target, abs=mixing.BLOCK_WORDS)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(substring_dedup.WORD.findall(r.text)) for r in mixed.collect()) == sum(words.values())
    assert mixing.mixed_documents(empty).count() == 0


def test_each_shard_of_the_mix_holds_its_drawn_counts(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_BLOCKS", 8)
    docs = spark.createDataFrame([(i, "w " * mixing.BLOCK_WORDS, "ab"[i % 2], "x") for i in range(40)], DOCS)
    sizes = spark.createDataFrame([(s, 20 * mixing.BLOCK_WORDS) for s in "ab"], "source string, source_size long")
    drawn = {(r.shard, "ab"[r.source_no]): r.n for r in mixing.source_plan(sizes)[1].collect()}
    mixed = mixing.mixed_documents(docs).collect()
    assert Counter((at // 8, r.source) for at, r in enumerate(mixed)) == drawn


def test_mix_takes_documents_without_an_id(spark):
    rows = [(None if i % 2 else i, f"w{i} " * 300, "s", "x") for i in range(10)]
    docs = spark.createDataFrame(rows, DOCS)
    assert [r.size for r in mixing.mix(docs)[0].collect()] == [300] * 10
    mixed = mixing.mixed_documents(docs).collect()
    assert Counter(word for r in mixed for word in r.text.split()) == {f"w{i}": 300 for i in range(10)}
    assert all(r.doc_id == (None if int(r.text.split()[0][1:]) % 2 else int(r.text.split()[0][1:])) for r in mixed)


def test_packed_sequences_hold_every_document(docs, rows, empty):
    model = tokenizer("word_bpe_49k.json")
    packed = packing.pack(packing.pieces(docs, model, end_id=0, length=256), room=256)
    pieces, whole = packed.collect(), {r.sequence_id: r.ids for r in packing.sequences(packed).collect()}
    want = [Tokenizer.from_file(model).encode(t or "", add_special_tokens=False).ids + [0] for _, t, *_ in rows]
    assert max(map(len, whole.values())) <= 2 * 256 and sum(map(len, whole.values())) == 2 * sum(map(len, want))
    for r in pieces:
        part = np.array(want[r.doc_id][r.start : r.start + r.length], "<u4").tobytes()
        kept = np.frombuffer(part, "<u4").astype("<u2").tobytes()
        assert whole[r.sequence_id][2 * r.offset : 2 * (r.offset + r.length)] == kept and zlib.crc32(part) == r.ids_crc32
    assert packing.pack(packing.pieces(empty, model, end_id=0)).count() == 0


def test_archives_round_trip(spark, tmp_path):
    page = "<html>" + "many words " * 20
    rows = [(3, "http://a/", page), (1, None, page), (2, "http://b/", None), (4, "http://c/", "é\r\n\r\nx"), (5, "u", "é\r\n\r\nx"), (None, "u", page)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = [(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in warc.read_archives(warc.write_archives(pages, f"file://{tmp_path}")).collect()]
    n = len(page)
    assert sorted(found, key=str) == sorted(
        [(1, n, "response", None), (3, n, "revisit", 1), (2, 0, "response", None), (4, 7, "response", None), (5, 7, "response", None), (None, n, "response", None)],
        key=str,
    )


def test_archives_keep_large_ids_beside_missing_ones(spark, tmp_path):
    page, first = "<html>" + "many words " * 20, 2**60 + 1
    pages = spark.createDataFrame([(first + 2, "u", page), (first, "u", page), (None, "u", "x")], "page_id long, url string, html string").coalesce(1)
    found = {r.page_id: (r.record_type, r.refers_to) for r in warc.read_archives(warc.write_archives(pages, f"file://{tmp_path}")).collect()}
    assert found == {first: ("response", None), first + 2: ("revisit", first), None: ("response", None)}
    assert warc.read_archives(warc.write_archives(pages.limit(0), f"file://{tmp_path}")).count() == 0


def test_vectors_of_several_lengths(spark):
    draw = np.random.default_rng(3)
    rows = [(n * 100 + i, draw.normal(size=n).tolist(), 1) for n in (8, 64) for i in range(20)]
    rows += [(i + 50, vector, label) for i, vector, label in rows]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = embedding_dedup.near_vectors(table).collect()
    assert all(r.n_links == 1 and r.component_id == r.vec_id - 50 * (r.vec_id % 100 >= 50) for r in found) and len(found) == 80
    assert embedding_dedup.near_vectors(table.limit(0)).count() == 0


def test_near_vectors_match_brute_force(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(40, 64))
    values = np.concatenate([centres + 0.08 * draw.normal(size=centres.shape) for _ in range(5)] + [centres[:5]] * 2)
    rows = [(i, v.astype("f4").tolist(), int(i % 2)) for i, v in enumerate(values)]
    odd = [(900, None, 1), (901, [0.0] * 64, 1), (902, [float("nan")] * 64, 1), (903, rows[0][1], None), (904, [1.0], 0)]
    found = {r.vec_id: r for r in embedding_dedup.near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")).collect()}
    unit = np.array([r[1] for r in rows]) / np.linalg.norm([r[1] for r in rows], axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (np.arange(len(rows))[:, None] % 2 == np.arange(len(rows)) % 2)
    np.fill_diagonal(linked, False)
    counts = linked.sum(axis=1)
    assert all(found[i].n_links <= n for i, n in enumerate(counts))
    assert sum(found[i].n_links for i in range(len(rows))) >= 0.9 * counts.sum() > 0
    assert all((found[i].n_links, found[i].component_id) == (0, i) for i, *_ in odd)


def test_mix_does_not_depend_on_the_number_of_partitions(spark):
    docs = spark.createDataFrame([(i, "w " * (i % 700), "abc"[i % 3], "x") for i in range(90)], DOCS)
    found, before = [], spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions in ("3", "8"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            measured, taken = mixing.mix(docs)
            found.append(sorted(measured.join(taken, "row").select("doc_id", "shard", "place", "pass", "at", "n").collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] and found[0] == found[1]


def test_language_model_beats_word_frequencies_on_held_out_texts(spark):
    """Made-up texts in two vocabularies, so that the word before tells much about the next."""
    rng = random.Random(8)
    texts = [(i, " ".join(rng.choices([f"{'xy'[i % 2]}{k}" for k in range(60)], k=80)), "s", "x") for i in range(200)] + [(900, None, "s", "x")] * 2
    found = language_model.score(spark.createDataFrame(texts, DOCS), F.col("doc_id") % 5 != 1).collect()
    held = [r for r in found if r.doc_id % 5 == 1]
    assert len(found) == 202 and all(r.score < 0 for r in found)
    assert [(r.n_tokens, r.n_known) for r in found if r.doc_id == 900] == [(1, 1)] * 2
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_language_model_learns_what_follows_every_word(spark, monkeypatch):
    """Made-up texts over 1,500 equally frequent words, each of which has one successor."""
    texts = [(i, " ".join(f"w{(i * 37 + k) % 1500}" for k in range(60)), "s", "x") for i in range(400)]
    docs = spark.createDataFrame(texts, DOCS)
    found = {r.doc_id: r for r in language_model.score(docs, F.col("doc_id") % 5 != 1).collect()}
    held = [r for r in found.values() if r.doc_id % 5 == 1]
    assert sum(r.score for r in held) > 0.5 * sum(r.base_score for r in held)
    # What every task knows and what is joined give the same scores.
    monkeypatch.setattr(language_model, "COMMON_WORDS", 0)
    monkeypatch.setattr(language_model, "COMMON_PAIRS", 0)
    for r in language_model.score(docs, F.col("doc_id") % 5 != 1).collect():
        assert r.n_known == found[r.doc_id].n_known and r.base_score == pytest.approx(found[r.doc_id].base_score)
        assert r.score == pytest.approx(found[r.doc_id].score, rel=0.01)


def test_language_model_without_training_texts(docs, empty):
    assert language_model.score(empty, F.lit(True)).count() == 0
    assert {(r.n_known, r.train_tokens) for r in language_model.score(docs, F.lit(False)).collect()} == {(0, 0)}
