"""Scoring texts with a hierarchical Pitman-Yor language model.

Words are customers of Chinese restaurants.  Each word that stands before another has a
restaurant for the words after it.  All of these share one parent, whose own parent gives
every known word and one unknown word the same probability.  Each table of a restaurant
sends one customer to the parent.

The number of tables per pair of words is sampled by Gibbs: in each sweep every restaurant
seats its customers anew, given the parent's probabilities and all table totals of the sweep
before.  After a burn-in, each sweep is a sample, and a word's probability is the mean of what
the samples predict.  A pair or a word that occurs once always takes one table, so sweeps read
only those that occur more often; what the others add follows from the words' counts.

Common words, a bounded number of them, are numbered from 0, and every task knows their
probabilities and table totals.  All other words are negative numbers and are joined, so
nothing on the driver grows with the number of words.

A text's words are scored as if each pair of words were new, or, in a training text, as if
it occurred once there.  The pairs for which that is wrong add a correction.

Texts are lower-cased (A-Z), cut at ASCII white space and closed by an end token; a null
text has only that.  Words are compared by 63-bit hashes, pairs by hashes or numbers.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from propensia.llm.scratch import stored

#: Most words, and most pairs, whose probabilities are sent to every task; the rest is joined.
COMMON_WORDS, COMMON_PAIRS = 1 << 19, 1 << 20
STRENGTH = 10.0
BURN_IN, SAMPLES = 2, 3
END = 1
#: Tokens that are counted at once.
SLICE = 1_000_000
#: From this size on, a group of customers is seated by one draw.
MANY_TRIALS = 1 << 16


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Each wanted value's place in the sorted ``keys``; -1: none."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


def _numbered(hashes: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The places of common words; the hashes of others, as negative numbers."""
    at = _find(common, hashes)
    return np.where(at >= 0, at, hashes | np.iinfo(np.int64).min)


def _parsed(batches: Iterable[pa.RecordBatch], common: np.ndarray | None = None) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of rows with a column ``text``: the rows, all tokens, the token before each, and each row's number of tokens.

    Tokens are hashes, or numbers if the hashes of ``common`` words are given.
    """
    for batch in batches:
        hashes, sizes, first, total = [np.array([END], np.uint64)], [], 0, 0
        for row, text in enumerate(batch.column("text"), 1):
            found = (text.as_py() or b"").lower().split()
            hashes += [np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found)), np.array([END], np.uint64)]
            sizes.append(len(found) + 1)
            total += len(found) + 1
            if row == len(batch) or total > SLICE:
                tokens = np.concatenate(hashes).view(np.int64)  # a text's begin counts as an end
                if common is not None:
                    tokens = _numbered(tokens, common)
                yield batch.slice(first, row - first), tokens[1:], tokens[:-1], np.array(sizes)
                hashes, sizes, first, total = hashes[:1], [], row, 0


def _pair(word: np.ndarray, context: np.ndarray) -> np.ndarray:
    mixed = word ^ (context.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)
    return np.where((word >= 0) & (context >= 0), context << 32 | word, mixed | np.iinfo(np.int64).min)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, word, _, _ in _parsed(batches):
        yield pa.RecordBatch.from_arrays([pa.array(part) for part in np.unique(word, return_counts=True)], ["word", "c"])


def _count_pairs(batches: Iterator[pa.RecordBatch], common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Pairs of words with their number in training texts (``n``) and in others (``others``)."""
    for rows, word, context, sizes in _parsed(batches, common):
        training = np.repeat(rows.column("training").to_numpy(zero_copy_only=False), sizes)
        _, first, at = np.unique(_pair(word, context), return_index=True, return_inverse=True)
        n = [np.bincount(at[part], minlength=len(first)) for part in (training, ~training)]
        yield pa.RecordBatch.from_arrays([pa.array(part) for part in (word[first], context[first], *n)], ["word", "context", "n", "others"])


def _mixed(value: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit numbers from any others."""
    value = (value ^ (value >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    value = (value ^ (value >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return value ^ (value >> np.uint64(31))


def _binomial(size: np.ndarray, chance: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Successes in ``size`` trials each.  The same key draws the same, whatever stands beside it."""
    many = size > MANY_TRIALS
    row = np.repeat(np.arange(len(size)), np.where(many, 0, size))
    trial = np.arange(len(row)) - np.searchsorted(row, row)
    hit = _mixed(key[row] + trial.astype(np.uint64)) / 2.0**64 < chance[row]
    drawn = np.bincount(row[hit], minlength=len(size))
    for i in np.flatnonzero(many):
        drawn[i] = np.random.default_rng(key[i]).binomial(size[i], chance[i])
    return drawn


def _seat(customers: np.ndarray, base: np.ndarray, tables: np.ndarray, discount: float, key: np.ndarray) -> np.ndarray:
    """Tables taken by each word's customers: ``base`` is its parent probability, ``tables`` the restaurant's total.

    Customers are seated one by one at first, then in groups of an eighth of those seated.
    """
    taken, seated = np.minimum(customers, 1).astype(float), 1
    new = (STRENGTH + discount * tables) * base
    active = np.flatnonzero(customers > 1)
    while len(active):
        step = max(1, seated // 8)
        chance = new[active] / (new[active] + seated - discount * taken[active])
        taken[active] += _binomial(np.minimum(step, customers[active] - seated), chance, _mixed(key[active] ^ np.uint64(seated)))
        seated += step
        active = active[customers[active] > seated]
    return taken


def _discount(once: int, twice: int) -> float:
    return (once + 1) / (once + 2 * twice + 2)


def _per_word(pairs: DataFrame, **sums: tuple[Column, Column]) -> DataFrame:
    """For each word, sums of one column over the pairs that end with it and of another over those that begin with it."""
    sides = [F.struct(F.col(side).alias("word"), *(part[i].alias(name) for name, part in sums.items())) for i, side in enumerate(("word", "context"))]
    return pairs.select(F.inline(F.array(*sides))).groupBy("word").agg(*(F.sum(name).alias(name) for name in sums))


def _beside(pairs: DataFrame, words: DataFrame, of_word: list[str], of_context: list[str]) -> DataFrame:
    """``pairs`` with columns of both words' rows."""
    return pairs.join(words.select("word", *of_word), "word").join(words.select(F.col("word").alias("context"), *of_context), "context")


def _common(table: DataFrame, key: str, count: str, most: int) -> tuple[pa.Table, int]:
    """The rows with the highest counts, at most ``most``, sorted by ``key``, and a count that no other row reaches."""
    least, total = 1 << 62, 0
    for n, rows in table.groupBy(F.least(count, F.lit(10_000)).alias("n")).count().orderBy(F.desc("n")).collect():
        total += rows
        if total > most:
            break
        least = n
    return table.filter(F.col(count) >= least).toArrow().sort_by(key), least


def _columns(rows: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    """The columns ``name``0, ``name``1, ... side by side, one for each sample."""
    return np.stack([rows.column(f"{name}{i}").to_numpy() for i in range(SAMPLES)], axis=1)


def fit(pairs: DataFrame, counts: DataFrame, common: np.ndarray, n_train: int, n_words: int) -> tuple[DataFrame, DataFrame, float, list[float]]:
    """Sample the seating of ``pairs`` (word, context, n), whose words have ``counts`` (word, c).

    ``common`` has the common words' hashes.  ``pairs`` may lack those that occur once.  The
    discounts follow from how many pairs, and how many words in the parent, occur once and
    twice.  Returns

    * for each word its count (``c``) and, for each sample, its probability in the parent
      (``p0``, ...) and the tables of its own restaurant (``tables0``, ...);
    * for each pair its number, n, and what it adds to the log10 probability in a training text
      (``inside``) and in others (``outside``);
    * the restaurants' discount;
    * for each sample the parent's probability of an unknown word.
    """
    floor, n_common = 1 / (n_words + 1), len(common)
    often = pairs.filter("n > 1").select("word", "context", "n")
    n_often, twice = often.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") == 2)).first()
    discount = _discount(n_train - n_often, twice)
    joined = often.filter("word < 0 OR context < 0")
    any_joined = not joined.isEmpty()

    # Pairs that occur once: those that end with the word (``ends``) and begin with it (``begins``).
    n, none = F.col("n"), F.lit(0).cast("long")
    found = _per_word(often, ended=(n, none), begun=(none, n), kinds=(F.lit(1).cast("long"), none))
    filled = {name: F.coalesce(name, F.lit(0)) for name in ("ended", "begun", "kinds")}
    lone = stored(
        counts.filter("c > 1").join(found, "word", "left").select(
            "word", "c", (F.col("c") - filled["ended"]).alias("ends"), (F.col("c") - filled["begun"]).alias("begins"), filled["kinds"].alias("kinds")
        ),
        "word-seats",
    )
    once, twice, n_more = lone.agg(F.count_if(F.expr("ends + kinds = 1")), F.count_if(F.expr("ends + kinds = 2")), F.count("*")).first()
    n_single = n_words - n_more  # words that occur once
    root_discount = _discount(once + n_single, twice)

    def keys(sweep: int, *words: np.ndarray) -> np.ndarray:
        """Random keys of words or pairs, which don't depend on the words that are common."""
        key = np.full(len(words[0]), sweep, np.uint64)
        for word in words:
            hashed = word.copy()
            hashed[word >= 0] = common[word[word >= 0]]
            key = _mixed(key * np.uint64(0x9E3779B97F4A7C15) + (hashed | np.iinfo(np.int64).min).view(np.uint64))
        return key

    def seat_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ended, begun = np.zeros(n_common), np.zeros(n_common)
        for batch in batches:
            if len(batch):
                word, context, n = (batch.column(name).to_numpy() for name in ("word", "context", "n"))
                taken = _seat(n, common_p[word], common_tables[context], discount, keys(sweep, word, context))
                np.add.at(ended, word, taken)
                np.add.at(begun, context, taken)
        used = np.flatnonzero(ended + begun)
        yield pa.RecordBatch.from_arrays([pa.array(part) for part in (used, ended[used], begun[used])], ["word", "ended", "begun"])

    def seat_joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                word, context, n, p, tables = (batch.column(name).to_numpy() for name in ("word", "context", "n", "p", "tables"))
                taken = _seat(n, p, tables, discount, keys(sweep, word, context))
                yield pa.RecordBatch.from_arrays([pa.array(part) for part in (word, context, taken)], ["word", "context", "taken"])

    def seat_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                customers = batch.column("customers").to_numpy()
                key = keys(sweep, batch.column("word").to_numpy())
                seats = _seat(customers, np.full(len(batch), floor), np.full(len(batch), root_tables), root_discount, key)
                yield batch.append_column("seats", pa.array(seats))

    words = lone.drop("kinds").withColumns({"p": F.lit(floor), "tables": F.lit(0.0)})
    root_tables, unseen, single, kept = 0.0, [], [], []
    for sweep in range(BURN_IN + SAMPLES):
        known = words.filter("word >= 0").select("word", "p", "tables").toArrow()
        common_p, common_tables = np.zeros(n_common), np.zeros(n_common)
        common_p[known["word"].to_numpy()], common_tables[known["word"].to_numpy()] = known["p"].to_numpy(), known["tables"].to_numpy()
        sums = often.filter("word >= 0 AND context >= 0").mapInArrow(seat_common, "word long, ended double, begun double")
        if any_joined:
            taken = _beside(joined, words, ["p"], ["tables"]).mapInArrow(seat_joined, "word long, context long, taken double")
            sums = sums.unionByName(_per_word(taken, ended=(F.col("taken"), F.lit(0.0)), begun=(F.lit(0.0), F.col("taken"))))
        sums = sums.groupBy("word").agg(F.sum("ended").alias("ended"), F.sum("begun").alias("begun"))
        new = words.drop("p", "tables").join(sums, "word", "left").select(
            "word", "c", "ends", "begins", *kept,
            (F.col("ends") + F.coalesce("ended", F.lit(0.0))).cast("long").alias("customers"),
            (F.col("begins") + F.coalesce("begun", F.lit(0.0))).alias("tables"),
        )
        schema = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in new.schema) + ", seats double"
        new = stored(new.mapInArrow(seat_words, schema), "sweep")
        customers, root_tables = new.agg(F.coalesce(F.sum("customers"), F.lit(0)), F.coalesce(F.sum("seats"), F.lit(0.0))).first()
        people, root_tables = STRENGTH + customers + n_single, root_tables + n_single
        unknown = (STRENGTH + root_discount * root_tables) * floor / people
        own = F.greatest(F.col("customers") - root_discount * F.col("seats"), F.lit(0.0)) / people
        words = new.withColumn("p", own + unknown).drop("customers", "seats")
        if sweep >= BURN_IN:
            i = len(unseen)
            words = words.withColumns({f"p{i}": F.col("p"), f"tables{i}": F.col("tables")})
            kept += [f"p{i}", f"tables{i}"]
            unseen.append(unknown)
            single += [F.lit((1 - root_discount) / people + unknown).alias(f"p{i}"), F.lit(1.0).alias(f"tables{i}")]
    words = words.select("word", "c", *kept).unionByName(counts.filter("c = 1").select("word", "c", *single))

    def correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            word, context, n, c = (batch.column(name).to_numpy() for name in ("word", "context", "n", "c"))
            p, tables, people = _columns(batch, "p"), _columns(batch, "tables"), STRENGTH + c
            taken = np.mean([_seat(n, p[:, i], tables[:, i], discount, keys(BURN_IN + SAMPLES + i, word, context)) for i in range(SAMPLES)], axis=0)
            new = ((STRENGTH + discount * tables) * p).mean(axis=1) / people
            log_p = np.log10((n - discount * taken) / people + new)
            parts = _pair(word, context), n, log_p - np.log10((1 - discount) / people + new), log_p - np.log10(new)
            yield pa.RecordBatch.from_arrays([pa.array(part) for part in parts], ["pair", "n", "inside", "outside"])

    of_word, of_context = kept[::2], ["c", *kept[1::2]]
    both = _beside(pairs.select("word", "context", "n"), words, of_word, of_context)
    corrections = stored(both.mapInArrow(correct, "pair long, n long, inside double, outside double"), "pair-corrections")
    return words, corrections, discount, unseen


def score(docs: DataFrame, training: Column, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Score every document with a model of those where ``training`` holds.

    Returns a row for each row of ``docs``: doc_id, n_tokens, n_known (tokens seen in
    training), train_tokens, base_score (log10, from smoothed word frequencies) and score
    (log10, from the model).
    """
    every = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(key).cast("long").alias("doc_id"),
        F.coalesce(training, F.lit(False)).alias("training"),
        F.col(text).cast("binary").alias("text"),
    )
    counts = stored(every.filter("training").select("text").mapInArrow(_count_words, "word long, c long").groupBy("word").agg(F.sum("c").alias("c")), "word-counts")
    n_train, n_words = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    known, least = _common(counts, "word", "c", COMMON_WORDS)
    hashes = known["word"].to_numpy()
    numbered = F.pandas_udf(lambda word: pd.Series(_numbered(word.to_numpy(), hashes)), "long")
    counts = counts.select(numbered("word").alias("word"), "c")
    # A pair that occurs once in training matters only to other texts that hold it.
    pairs = every.select("training", "text").mapInArrow(partial(_count_pairs, common=hashes), "word long, context long, n long, others long").groupBy("word", "context").agg(
        F.sum("n").alias("n"), F.sum("others").alias("others")
    )
    pairs = stored(pairs.filter("n > 1 OR n = 1 AND others > 0").drop("others"), "pairs")
    words, corrections, discount, unseen = fit(pairs, counts, hashes, n_train, n_words)
    smooth = n_train + 0.5 * (n_words + 1)
    known = words.filter("word >= 0").toArrow().sort_by("word")
    often = _common(corrections, "pair", "n", COMMON_PAIRS)[0]
    met_pairs, added = often["pair"].to_numpy(), [often[name].to_numpy() for name in ("outside", "inside")]
    c, p = known["c"].to_numpy(), _columns(known, "p")
    people = STRENGTH + c
    weight, once = (STRENGTH + discount * _columns(known, "tables")) / people[:, None] / SAMPLES, (1 - discount) / people
    most = np.append(c, least - 1)  # the last is for words that aren't common

    def add_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums over each text's common words and pairs, and lists of the others."""
        for rows, word, context, sizes in _parsed(batches, hashes):
            doc, inside = np.repeat(np.arange(len(sizes)), sizes), np.repeat(rows.column("training").to_numpy(zero_copy_only=False), sizes)
            pair, near = _pair(word, context), (word >= 0) & (context >= 0)
            w, u = word[near], context[near]
            log_p = np.log10(np.einsum("ij,ij->i", weight[u], p[w]) + np.where(inside[near], once[u], 0))
            sums = [np.bincount(doc[near], part, len(sizes)).astype(float) for part in (np.ones(len(w)), np.log10((c[w] + 0.5) / smooth), log_p)]
            place = _find(met_pairs, pair)
            met = place >= 0
            sums[2] += np.bincount(doc[met], np.where(inside[met], added[1][place[met]], added[0][place[met]]), len(sizes))
            # A training text's pair occurs once if one of its words does.
            single = (most[np.maximum(word, -1)] < 2) | (most[np.maximum(context, -1)] < 2)
            columns = [rows.column("row"), rows.column("doc_id"), pa.array(sizes), *map(pa.array, sums)]
            for rest, parts in ((~near, {"word": word, "context": context, "training": inside}), (~met & ~(inside & single), {"pair": pair, "training": inside})):
                ends = np.concatenate([[0], np.cumsum(np.bincount(doc[rest], minlength=len(sizes)))]).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([pa.array(part[rest]) for part in parts.values()], list(parts))))
            yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "n_tokens", "known", "base", "log_p", "words", "pairs"])

    schema = (
        "row long, doc_id long, n_tokens long, known double, base double, log_p double, "
        "words array<struct<word:long,context:long,training:boolean>>, pairs array<struct<pair:long,training:boolean>>"
    )
    parts = stored(every.mapInArrow(add_common, schema), "common-word-scores")
    room = STRENGTH + F.col("people")
    before = words.select(F.col("word").alias("context"), F.col("c").alias("people"), *(f"tables{i}" for i in range(SAMPLES)))
    new = sum(
        F.coalesce((STRENGTH + discount * F.col(f"tables{i}")) / room, F.lit(1.0)) * F.coalesce(f"p{i}", F.lit(unseen[i])) for i in range(SAMPLES)
    ) / SAMPLES
    rare_words = parts.select("row", F.inline("words")).join(words.select("word", "c", *(f"p{i}" for i in range(SAMPLES))), "word", "left").join(before, "context", "left").select(
        "row",
        F.col("c").isNotNull().cast("double").alias("known"),
        F.log10((F.coalesce("c", F.lit(0)) + 0.5) / smooth).alias("base"),
        F.log10(new + F.when(F.col("training"), (1 - discount) / room).otherwise(0.0)).alias("log_p"),
    )
    rare_pairs = parts.select("row", F.inline("pairs")).join(corrections, "pair").select(
        "row", F.lit(0.0).alias("known"), F.lit(0.0).alias("base"), F.when(F.col("training"), F.col("inside")).otherwise(F.col("outside")).alias("log_p")
    )
    rest = rare_words.unionByName(rare_pairs).groupBy("row").agg(*(F.sum(name).alias(f"rare_{name}") for name in ("known", "base", "log_p")))
    total = {name: F.col(name) + F.coalesce(f"rare_{name}", F.lit(0.0)) for name in ("known", "base", "log_p")}
    return parts.drop("words", "pairs").join(rest, "row", "left").select(
        "doc_id",
        "n_tokens",
        total["known"].cast("long").alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"),
        total["base"].alias("base_score"),
        total["log_p"].alias("score"),
    )
