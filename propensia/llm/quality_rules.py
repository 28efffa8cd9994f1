"""Quality rules as a bitmask ledger.

Every rule is evaluated once per document.  The ledger keeps the measurements and
one bit per failed rule, so that a policy (a named, versioned set of rules) is a
bitwise test, and changing a policy or asking what one rule costs needs no second
look at the texts.  Everything runs as Spark column expressions.

Null and empty texts have no words; they fail ``too_few_words`` only.  Repeated rows
get one ledger row each, an empty table gives an empty ledger, and columns of the
input never clash with the ledger, which is a single struct column.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from propensia.llm.columns import free_name, let, words

WINDOW = 5


@dataclass(frozen=True)
class Rule:
    """A test on the measurements that is true for a bad document. ``bit`` never changes once used."""

    bit: int
    name: str
    fails: Callable[[Column], Column]


@dataclass(frozen=True)
class Policy:
    """The rules whose failure rejects a document, under a name and a version."""

    name: str
    version: int
    rules: tuple[str, ...]


RULES = (
    Rule(0, "too_few_words", lambda m: m.n_words < 10),
    Rule(1, "repeated_passages", lambda m: 100 * m.n_repeat_words > 20 * m.n_words),
    Rule(2, "symbols", lambda m: 10 * m.n_symbols > m.n_words),
    Rule(3, "repeated_lines", lambda m: 2 * m.n_dup_lines > m.n_lines),
    Rule(4, "shouting", lambda m: 100 * m.n_capitals > 30 * m.word_chars),
    Rule(5, "long_words", lambda m: m.word_chars > 20 * m.n_words),
)
BASE = Policy("base", 1, ("too_few_words", "repeated_passages"))
PROSE = Policy("prose", 1, tuple(rule.name for rule in RULES))


def _repeat_words(hashes: Column, n: int = WINDOW) -> Column:
    """Words inside ``n``-word windows that occur twice or more; windows are compared by 64-bit hash."""

    def window(i: Column) -> Column:
        return F.xxhash64(*(F.get(hashes, i + k) for k in range(n)))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda at, i: F.least(F.lit(n), F.coalesce(F.get(starts, i + 1) - at, F.lit(n))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    def repeated(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        starts = let(
            placed,
            lambda s: F.filter(
                s,
                lambda x, i: F.coalesce(F.get(s, i + 1).h == x.h, F.lit(False))
                | F.coalesce((i > 0) & (F.get(s, i - 1).h == x.h), F.lit(False)),
            ),
        )
        return let(F.sort_array(F.transform(starts, lambda x: x["at"])), covered)

    windows = F.transform(F.sequence(F.lit(0), F.size(hashes) - n), window)
    return F.when(F.size(hashes) < n, F.lit(0).cast("long")).otherwise(
        let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("long")).otherwise(repeated(w)))
    )


def measurements(text: Column) -> Column:
    """All measurements of one text, as a struct of longs."""

    def measure(text: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
        return let(
            F.struct(words(text).alias("words"), lines.alias("lines")),
            lambda s: F.struct(
                F.size(s.words).cast("long").alias("n_words"),
                F.length(F.array_join(s.words, "")).cast("long").alias("word_chars"),
                F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
                F.size(s.lines).cast("long").alias("n_lines"),
                (F.size(s.lines) - F.size(F.array_distinct(s.lines))).cast("long").alias("n_dup_lines"),
                let(F.transform(s.words, lambda w: F.xxhash64(w)), _repeat_words).alias("n_repeat_words"),
                F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")).cast("long").alias("n_capitals"),
            ),
        )

    return let(F.coalesce(text, F.lit("")), measure)


def mask(policy: Policy) -> int:
    bits = {rule.name: 1 << rule.bit for rule in RULES}
    return sum(bits[name] for name in policy.rules)


def ledger(text: Column) -> Column:
    """Struct of ``measured`` (the measurements) and ``failures`` (a bit for each failed rule)."""

    def judge(m: Column) -> Column:
        bits = [F.when(rule.fails(m), F.lit(1 << rule.bit)).otherwise(F.lit(0)).cast("long") for rule in RULES]
        failures = bits[0]
        for bit in bits[1:]:
            failures = failures.bitwiseOR(bit)
        return F.struct(m.alias("measured"), failures.alias("failures"))

    return let(measurements(text), judge)


def passes(failures: Column, policy: Policy) -> Column:
    """Whether a document with these failure bits is kept by ``policy``."""
    return failures.bitwiseAND(F.lit(mask(policy)).cast("long")) == 0


def keep_good(docs: DataFrame, policy: Policy = PROSE, text: str = "text") -> DataFrame:
    """The rows that ``policy`` keeps, with their columns unchanged."""
    name = free_name("ledger", docs.columns)
    return docs.withColumn(name, ledger(F.col(text))).filter(passes(F.col(name).failures, policy)).drop(name)


def ablation(failures: DataFrame, policy: Policy, column: str = "failures") -> DataFrame:
    """What each rule of ``policy`` costs: rows it fails, and rows only it rejects.

    Rows are first counted by their failure pattern, of which there are at most two to
    the number of rules; all figures come from those counts.
    """
    wanted = [rule for rule in RULES if rule.name in policy.rules]
    patterns = failures.groupBy(F.col(column).bitwiseAND(F.lit(mask(policy)).cast("long")).alias("pattern")).agg(F.count("*").alias("n"))
    rules = F.explode(F.array(*(F.struct(F.lit(rule.name).alias("rule"), F.lit(1 << rule.bit).cast("long").alias("bit")) for rule in wanted)))
    return (
        patterns.select("pattern", "n", rules.alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("pattern").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("pattern") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_failed_alone"),
            F.sum(F.when(F.col("pattern") == 0, F.col("n")).otherwise(0)).alias("n_kept"),
        )
    )
