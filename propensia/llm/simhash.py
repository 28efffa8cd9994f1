"""Near-duplicate documents by SimHash fingerprints within a Hamming distance.

A fingerprint has 64 bits.  For a maximum distance of d it is cut into so few segments
that two near fingerprints agree, up to one bit, in at least one of them.  Each segment
is indexed once for every bit left out, so near fingerprints meet under an equal key;
their distance is then counted over all 64 bits.  No pair within the distance is missed.

Rows with equal fingerprints are one member of the index.  Members under one key are
compared in blocks of bounded size, and only links that join something are passed on, so
large families of near copies cost no table of pairs.

Texts without words have fingerprint zero and are compared like others.  A row without
an id gets a fingerprint but links nothing; its component is null.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from propensia.llm.columns import free_name
from propensia.llm.components import components
from propensia.llm.scratch import stored

SEED = 42
#: Members under one key that a task compares at once.
BLOCK = 4096
#: Up to this size, groups are compared together by shifting the sorted table against itself.
SMALL = 24


def fingerprint_bits(text: str | None, shingle: int) -> bytes:
    """The fingerprint of a text as eight bytes, most significant first."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return bytes(8)
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    n = max(1, len(words) - shingle + 1)
    starts = np.concatenate([[0], ends[: n - 1] + 1]).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends[len(words) - n :].tolist())], ">u8")
    ones = np.unpackbits(hashes.view("u1").reshape(n, 8), axis=1).sum(axis=0, dtype=np.int64)
    return np.packbits(2 * ones > n).tobytes()


def fingerprint(text: Column, shingle: int = 5) -> Column:
    """SimHash of a text's lower-cased ``shingle``-word shingles, as a signed long."""

    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        raw = b"".join(fingerprint_bits(text, shingle) for text in texts)
        return pd.Series(np.frombuffer(raw, ">i8").astype("<i8"))

    return compute(text)


def segments(distance: int) -> list[tuple[int, int]]:
    """Lowest bit and width of so few segments that one of them differs in at most one bit."""
    n = max(2, distance // 2 + 1)
    edges = [64 * i // n for i in range(n + 1)]
    return [(low, high - low) for low, high in zip(edges, edges[1:])]


def _keys(value: Column, distance: int) -> Column:
    """One key for each bit: the bit's number, then its segment without that bit."""
    keys = []
    for low, width in segments(distance):
        piece = F.shiftrightunsigned(value, low).bitwiseAND(F.lit((1 << width) - 1))
        keys += [piece.bitwiseAND(F.lit(~(1 << bit))).bitwiseOR(F.lit((low + bit) << 32)) for bit in range(width)]
    return F.array(*keys)


def _first_common_key(different: np.ndarray, distance: int) -> np.ndarray:
    """Number of the first left-out bit under which two fingerprints meet, given the bits in which they differ."""
    first = np.full(len(different), -1)
    for low, width in segments(distance):
        piece = (different >> np.uint64(low)) & np.uint64((1 << width) - 1)
        meets = (first < 0) & (np.bitwise_count(piece) <= 1)
        first[meets] = low + np.where(piece == 0, 0, np.bitwise_count(piece - np.uint64(1)))[meets]
    return first


def _forest(prints: np.ndarray, ids: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all members which are near each other, directly or through others."""
    queue: list[tuple[np.uint64, int]] = []
    a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    while len(ids) or queue:
        if not queue:
            queue.append((prints[0], ids[0]))
            prints, ids = prints[1:], ids[1:]
        value, node = queue.pop()
        near = np.bitwise_count(prints ^ value) <= distance
        if near.any():
            a.append(np.full(near.sum(), node))
            b.append(ids[near])
            queue += zip(prints[near], ids[near])
            prints, ids = prints[~near], ids[~near]
    return np.concatenate(a), np.concatenate(b)


def _links(key: np.ndarray, ids: np.ndarray, prints: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links within groups of equal keys; the arrays are sorted by key and hold whole groups."""
    starts = np.concatenate([[0], np.flatnonzero(np.diff(key)) + 1])
    sizes = np.diff(np.append(starts, len(key)))
    small = np.repeat(sizes <= SMALL, sizes)
    for step in range(1, min(SMALL, len(key))):
        met = np.flatnonzero(small[:-step] & (key[:-step] == key[step:]))
        different = prints[met] ^ prints[met + step]
        near = np.bitwise_count(different) <= distance
        near[near] = _first_common_key(different[near], distance) == key[met[near]] >> 32
        yield ids[met[near]], ids[met[near] + step]
    for at, size in zip(starts[sizes > SMALL], sizes[sizes > SMALL]):
        yield _forest(prints[at : at + size], ids[at : at + size], distance)


def _compare(distance: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare the members (key, id, print) of each key in a table sorted by key.

    Yields links ``a, b`` with block -1.  The members of a key with more than ``BLOCK`` of
    them are passed on instead, as ``a`` and their fingerprint ``b``, numbered by block.
    """

    def passed_on(part: pd.DataFrame, block: int) -> pd.DataFrame:
        return pd.DataFrame({"a": part["id"], "b": part["print"], "key": part["key"], "block": block + np.arange(len(part)) // BLOCK})

    held, block = None, 0  # the unfinished group of the last key, and how many of its blocks were passed on
    for batch in chain(batches, [None]):
        table = pd.concat([part for part in (held, batch) if part is not None] or [pd.DataFrame()], ignore_index=True)
        if table.empty:
            continue
        key = table["key"].to_numpy()
        done = len(key) if batch is None else int(np.searchsorted(key, key[-1]))
        if block and done:
            rest = int(np.searchsorted(key, key[0], "right"))
            yield passed_on(table[:rest], block)
            table, key, done, block = table[rest:], key[rest:], done - rest, 0
        held = table[done:]
        full = len(held) // BLOCK * BLOCK
        if full and (block or len(held) > BLOCK):
            yield passed_on(held[:full], block)
            held, block = held[full:], block + full // BLOCK
        whole, key = table[:done], key[:done]
        _, index, sizes = np.unique(key, return_index=True, return_counts=True)
        for at, size in zip(index[sizes > BLOCK], sizes[sizes > BLOCK]):
            yield passed_on(whole[at : at + size], 0)
        fits = np.repeat(sizes <= BLOCK, sizes)
        ids, prints = whole["id"].to_numpy()[fits], whole["print"].to_numpy()[fits].view(np.uint64)
        for a, b in _links(key[fits], ids, prints, distance):
            if len(a):
                yield pd.DataFrame({"a": a, "b": b, "key": 0, "block": -1})


def near_links(members: DataFrame, distance: int) -> DataFrame:
    """Links ``a, b`` that join all ids of ``members`` (id, print) whose fingerprints are near.

    Ids and fingerprints are unique longs.  Two ids within the distance are linked
    directly or through others that are.
    """
    indexed = members.select(F.explode(_keys(F.col("print"), distance)).alias("key"), "id", "print")
    compared = stored(
        indexed.repartition("key").sortWithinPartitions("key").mapInPandas(
            lambda batches: _compare(distance, batches), "a long, b long, key long, block int"
        ),
        "near-links",
    )
    # Keys with many members: every pair of their blocks is compared in a task of its own.
    blocks = compared.filter("block >= 0")
    counts = blocks.groupBy("key").agg((F.max("block")).alias("last"))
    other = F.explode(F.sequence(F.lit(0), F.col("last"))).alias("other")
    paired = blocks.join(counts, "key").select("key", "a", "b", "block", other)
    large = paired.groupBy("key", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")).applyInPandas(
        lambda group: pd.DataFrame(
            dict(zip("ab", _forest(group["b"].to_numpy().view(np.uint64), group["a"].to_numpy(), distance)))
        ),
        "a long, b long",
    )
    return compared.filter("block < 0").select("a", "b").union(large)


def near_duplicates(docs: DataFrame, shingle: int, distance: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: its id, ``fingerprint`` and ``component_id``, the smallest id reachable by links.

    Documents are linked when their fingerprints differ in at most ``distance`` bits.
    """
    prints = stored(docs.select(F.col(key).cast("long").alias("id"), fingerprint(F.col(text), shingle).alias("print")), "fingerprints")
    members = prints.filter("id IS NOT NULL").groupBy("print").agg(F.min("id").alias("id"))
    found = components(near_links(members, distance)).withColumnsRenamed({"node": "id", "component": "component_id"})
    classes = members.join(found, "id", "left").select("print", F.coalesce("component_id", "id").alias("component_id"))
    return prints.join(classes, "print", "left").select(
        F.col("id").alias(key),
        F.col("print").alias("fingerprint"),
        F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"),
    )


def drop_near_duplicates(docs: DataFrame, shingle: int, distance: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The document with the smallest id of each group of near duplicates, its columns unchanged.

    Of repeated rows with that id one stays.  Rows without an id all stay.
    """
    name = free_name("kept_id", docs.columns)
    kept = near_duplicates(docs, shingle, distance, text, key).filter(F.col(key) == F.col("component_id"))
    kept = kept.select(F.col(key).alias(name)).distinct()
    with_id = docs.join(kept, docs[key] == kept[name], "left_semi").dropDuplicates([key])
    return with_id.unionByName(docs.filter(docs[key].isNull()))
