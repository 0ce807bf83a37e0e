"""National ID repair and check-digit validation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vaxlake.functions.text import _col

# The normalised ID type that marks a national identity card; the accent matters.
NATIONAL_ID_TYPE = "CÉDULA DE IDENTIDAD"
NATIONAL_ID_LENGTH = 10


def is_national(tipo_norm) -> Column:
    """True when the (already normalised) ID type is the national card; NULL-safe false."""
    return F.coalesce(_col(tipo_norm) == F.lit(NATIONAL_ID_TYPE), F.lit(False))


def pad_if_national(id_col, tipo_norm) -> Column:
    """Left-pad national IDs shorter than ten characters with zeros.

    Longer values are left alone (``lpad`` would truncate them).
    """
    c = _col(id_col)
    return F.when(
        is_national(tipo_norm) & (F.length(c) < NATIONAL_ID_LENGTH),
        F.lpad(c, NATIONAL_ID_LENGTH, "0"),
    ).otherwise(c)


def pad_if_digits(id_col) -> Column:
    """Left-pad all-digit IDs shorter than ten characters with zeros."""
    c = _col(id_col)
    return F.when(
        c.rlike(r"\A[0-9]+\z") & (F.length(c) < NATIONAL_ID_LENGTH),
        F.lpad(c, NATIONAL_ID_LENGTH, "0"),
    ).otherwise(c)


def luhn_valid10(id_col) -> Column:
    """Exactly ten ASCII digits whose last digit is the Luhn check digit of the first nine.

    Spark's ``luhn_check`` computes the same weighted sum (weights 2, 1, 2, ...
    from the right of the payload, products above 9 reduced by 9) without
    casting characters to numbers, so letters cannot raise under ANSI mode.
    NULL input gives NULL.
    """
    c = _col(id_col)
    return c.rlike(r"\A[0-9]{10}\z") & F.call_function("luhn_check", c)
