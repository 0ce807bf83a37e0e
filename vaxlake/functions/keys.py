"""Stable surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vaxlake.functions.text import _col

# Separator between key parts and the marker that stands for a NULL part,
# so that ("a", NULL) and ("a", "") hash differently.
KEY_SEPARATOR = "\u001f"
NULL_MARKER = "\u0000"


def surrogate_id(*cols) -> Column:
    """A BIGINT derived only from the natural key: the first 15 hex digits of md5.

    The value is identical between runs and engines, needs no global sort and
    leaves room for collisions to be reported by the integrity check.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit(NULL_MARKER)) for c in cols]
    digest = F.md5(F.concat_ws(KEY_SEPARATOR, *parts))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
