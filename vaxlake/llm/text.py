"""Column expressions that several text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII white space: space, tab, newline, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]"


def words(text: Column) -> Column:
    """The runs of characters other than ASCII white space, in order; no text has none."""
    return F.array_remove(F.split(F.coalesce(text.cast("string"), F.lit("")), f"{SPACE}+"), "")


def fresh(df: DataFrame, *names: str) -> list[str]:
    """``names``, each lengthened by underscores until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        out.append(name)
        taken.add(name.lower())
    return out
