"""The audit of sources against plain counting; all texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from propensia.llm import divergence

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
CAPITALS = {letter: letter + 32 for letter in range(ord("A"), ord("Z") + 1)}
COLUMNS = "text string, lang string, source string, rank string"  # the last one clashes with a result


def audited(rows: list[tuple], least_docs: int, most: int) -> list[tuple]:
    counts, docs, found = defaultdict(Counter), defaultdict(Counter), []
    for text, lang, source, _ in rows:
        terms = TERM.findall((text or "").translate(CAPITALS))
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    for lang, n_docs in docs.items():
        kept = [term for term, n in n_docs.items() if n >= least_docs]
        sources = [source for name, source in counts if name == lang]

        def shares(count: Counter) -> dict[str, int]:
            total = sum(count[term] for term in kept) + 2 * len(kept)
            return {term: 1 + 10**9 * (count[term] + 2) // total for term in kept}

        own = {source: shares(counts[lang, source]) for source in sources}
        common = shares(sum((counts[lang, source] for source in sources), Counter()))
        for a in sources:
            pairs = [(-sum((own[a][t] - own[b][t]) ** 2 // (own[a][t] + own[b][t]) for t in kept), b) for b in sources if b != a]
            more = [t for t in kept if counts[lang, a][t] and own[a][t] > common[t]]
            terms = [(-((own[a][t] - common[t]) ** 2 // (own[a][t] + common[t])), t) for t in more]
            for part, values in (("pair", sorted(pairs)), ("term", sorted(terms)[:most])):
                found += [(lang, a, part, item, -value, n + 1) for n, (value, item) in enumerate(values)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(6)
    terms = ["the", "The", "É", "étude", "漢字", "a1b", "x-y", "zz", "_", *("t" + chr(97 + n) for n in range(20))]
    made = []
    for n in range(300):
        source = rng.choice(["s", "t", "u", None, ""])
        some = terms if source != "u" else terms[:9]
        made.append((" ".join(rng.choices(some, k=rng.randint(0, 30))), rng.choice(["en", "en", "de", None]), source, "x"))
    return [*made, (None, "en", "silent", "x"), (None, "fr", "a", "x"), ("rare", "fr", "b", "x"), made[0], made[0]]


def test_audit_equals_plain_counting(spark, rows):
    found = divergence.audit(spark.createDataFrame(rows, COLUMNS), least_docs=10, most_terms=4)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == audited(rows, 10, 4)


def test_many_small_runs_merge_to_the_same_counts(spark, rows):
    docs = spark.createDataFrame(rows, COLUMNS).fillna("", ["text", "lang", "source"]).coalesce(1)
    assert divergence.index(docs, 2, most_postings=7).count() > 20 * divergence.index(docs, 2).count()
    few, many = (
        {(r.lang, r.term, tuple(sorted(zip(r.sources, r.counts)))) for r in divergence.frequencies(docs, 3, most).collect()} for most in (7, 10_000)
    )
    assert few == many and few


def test_merging_chunks_keeps_order():
    chunks = [("de", "a", ["a", "c"], ["s", "s"], [1, 2], [1, 1]), ("de", "b", ["b", "c"], ["s", "s"], [3, 4], [1, 1]), ("en", "a", ["a"], ["t"], [5], [1])]
    merged = list(divergence._merged(iter(chunks)))
    assert [row[:2] + row[3:4] for row in merged] == [("de", "a", 1), ("de", "b", 3), ("de", "c", 2), ("de", "c", 4), ("en", "a", 5)]


def test_empty_table(spark):
    assert divergence.audit(spark.createDataFrame([], COLUMNS)).count() == 0
