"""Seeded, partition-independent pseudo-random numbers.

``rand(seed)`` depends on how rows are laid out in partitions, so a rerun after
a lost executor or a repartition could change a split.  Here every draw is a
pure function of a seed, a salt naming the purpose, and the row key:

    u(seed, salt, key) = (first 8 hex digits of md5("seed:salt:key") + 0.5) / 2**32

which lies strictly inside (0, 1), is the same on every engine that has md5,
and is evaluated inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_32 = float(2**32)


def uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """A uniform draw in (0, 1) determined by ``seed``, ``salt`` and ``keys``."""
    parts = [F.lit(str(seed)), F.lit(salt)] + [
        (F.col(k) if isinstance(k, str) else k).cast("string") for k in keys
    ]
    digest = F.md5(F.concat_ws(":", *parts))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + F.lit(0.5)) / F.lit(TWO_32)


def uniform_sql(seed: int, salt: str, key_sql: str) -> str:
    """The same draw written as DuckDB SQL, for cross-checking results."""
    inner = f"md5('{seed}:{salt}:' || CAST({key_sql} AS VARCHAR))"
    return f"((CAST(('0x' || substr({inner}, 1, 8)) AS BIGINT) + 0.5) / 4294967296.0)"


def uniform_int(seed: int, salt: str, lo: int, hi: int, *keys: Column | str) -> Column:
    """An integer drawn uniformly from ``lo`` to ``hi``, both included."""
    return (F.lit(lo) + F.floor(uniform(seed, salt, *keys) * F.lit(hi - lo + 1))).cast("int")


def normal(seed: int, salt: str, mean: float, sd: float, *keys: Column | str) -> Column:
    """A normal draw by the Box-Muller transform of two keyed uniforms."""
    u1 = uniform(seed, salt + ":n1", *keys)
    u2 = uniform(seed, salt + ":n2", *keys)
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
    return F.lit(mean) + F.lit(sd) * z


def weighted_choice(u: Column, values: list, weights: list[float]) -> Column:
    """Map a uniform draw to ``values`` with the given probabilities."""
    total = float(sum(weights))
    expr = None
    acc = 0.0
    for value, weight in zip(values[:-1], weights[:-1]):
        acc += weight / total
        cond = u < F.lit(acc)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    last = F.lit(values[-1])
    return last if expr is None else expr.otherwise(last)
