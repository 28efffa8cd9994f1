"""Column helpers shared by the operators: words, bound values, free names."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F

BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), lambda bound: body(bound)), F.lit(0))


def words(text: Column) -> Column:
    """The maximal runs of characters other than ASCII white space; none for a null text."""
    return let(
        F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS)),
        lambda core: F.when(core == "", F.array().cast("array<string>")).otherwise(F.split(core, BLANK_RUN)),
    )


def free_name(wanted: str, taken: list[str]) -> str:
    """``wanted``, with underscores added until no column in ``taken`` has that name."""
    used = {name.lower() for name in taken}
    while wanted.lower() in used:
        wanted += "_"
    return wanted
