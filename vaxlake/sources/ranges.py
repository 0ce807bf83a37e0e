"""Key ranges of about equal size, found by asking the table itself.

A database serves one connection per range, so a table is read in parallel
without hand-written bounds. Keys are counted by their first characters, and
only where one beginning holds too many rows is the next character looked at.
The driver sees one row for each beginning, never the keys.
"""

from __future__ import annotations

import os.path
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Keys(NamedTuple):
    """The keys with one beginning: their rows, and the smallest and largest of them (None: rows without a key)."""

    rows: int
    first: str | None
    last: str | None


class KeyRange(NamedTuple):
    """Rows whose key is ``first`` or more and below ``until``; None leaves a side open.

    The range that is open below also has the rows without a key.
    """

    first: str | None
    until: str | None

    def condition(self, key: Column) -> Column:
        """The range as a filter of a DataFrame."""
        inside = F.lit(True)
        if self.first is not None:
            inside = key >= self.first
        if self.until is not None:
            inside &= key < self.until
        return inside if self.first is not None else inside | key.isNull()

    def sql(self, key: str) -> str:
        """The range as a condition for a database."""
        parts = [f"{key} {sign} {sql_text(bound)}" for sign, bound in ((">=", self.first), ("<", self.until)) if bound is not None]
        if self.first is None:
            return " or ".join([*parts, f"{key} is null"]) if parts else "1 = 1"
        return " and ".join(parts)


def sql_text(value: str) -> str:
    """``value`` as a standard SQL literal."""
    return "'" + value.replace("'", "''") + "'"


# Counts the keys from one to another (None: all) by their first so many characters.
Count = Callable[[int, Keys | None], Iterable[Keys]]


def text_ranges(count: Count, parts: int) -> list[KeyRange]:
    """Up to ``parts`` ranges of text keys, in code-point order, that together hold every row once.

    None has more than twice its even share of the rows, unless one key has.
    """
    cells = list(count(2, None))
    share = sum(cell.rows for cell in cells) / parts
    while heavy := [cell for cell in cells if cell.rows > share and cell.first != cell.last]:
        cells = [cell for cell in cells if cell not in heavy]
        for cell in heavy:
            cells += count(len(os.path.commonprefix([cell.first, cell.last])) + 2, cell)
    cells.sort(key=lambda cell: (cell.first is not None, cell.first or ""))
    cuts: list[str] = []
    held = 0
    for cell in cells:
        if held and (held >= share or held + cell.rows > 2 * share):
            cuts.append(cell.first)
            held = 0
        held += cell.rows
    return [KeyRange(first, until) for first, until in zip([None, *cuts], [*cuts, None])]


def count_keys(rows: DataFrame, key: str) -> Count:
    """Counts the keys of a DataFrame."""

    def count(length: int, within: Keys | None) -> list[Keys]:
        some = rows if within is None else rows.where(F.col(key).between(within.first, within.last))
        found = some.groupBy(F.substring(key, 1, length)).agg(F.count("*"), F.min(key), F.max(key))
        return [Keys(*row[1:]) for row in found.collect()]

    return count
