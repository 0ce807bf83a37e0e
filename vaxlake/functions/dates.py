"""Date, age and dose-number expressions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from vaxlake.functions.text import _col, norm

# Placeholder date that source systems write when the real date is unknown.
SENTINEL_DATE = _dt.date(1900, 1, 1)

# Age bands by whole years: (lowest age, label), in ascending order. Ages below
# the first bound (negative ages included) fall in the first band.
AGE_BANDS = [
    (1, "DE 1 A 4 AÑOS"),
    (5, "DE 5 A 9 AÑOS"),
    (10, "DE 10 A 14 AÑOS"),
    (15, "DE 15 A 19 AÑOS"),
    (20, "DE 20 A 64 AÑOS"),
    (65, "DE 65 AÑOS Y MÁS"),
]
BAND_INFANT = "MENOR DE 1 AÑO"
BAND_UNKNOWN = "NO DEFINIDO"

# Dose labels read as dose numbers 1 to 4, after trimming and upper-casing.
DOSE_WORDS = {"1": 1, "2": 2, "3": 3, "4": 4, "PRIMERA": 1, "SEGUNDA": 2, "TERCERA": 3, "CUARTA": 4}


def calendar_date(c) -> Column:
    """Calendar date of a timestamp (or date) column."""
    return F.to_date(_col(c))


def real_date(c) -> Column:
    """Calendar date, NULL when it is NULL or the sentinel."""
    d = calendar_date(c)
    return F.when(d != F.lit(SENTINEL_DATE), d)


def whole_years(born, given) -> Column:
    """Whole calendar years from ``born`` to ``given``; negative when given < born.

    A month only counts once its day of month is reached, and years are the
    floor of months / 12, so 2020-02-29 to 2021-02-28 is 0 years.
    """
    return F.floor(_months(born, given) / F.lit(12)).cast("int")


def _months(born, given) -> Column:
    b, a = _col(born), _col(given)
    borrow = F.when(F.dayofmonth(a) < F.dayofmonth(b), 1).otherwise(0)
    return 12 * (F.year(a) - F.year(b)) + F.month(a) - F.month(b) - borrow


def age_parts(born, given) -> dict[str, Column]:
    """Calendar age as total days, years, months and days.

    ``borrow`` is 1 when the day of month of ``given`` is before that of
    ``born``; the borrowed month adds the length of the month before
    ``given``'s month to the days, which may still be negative (31 Jan to
    1 Mar gives 1 month and -2 days). NULL on either side gives NULLs.
    """
    b, a = _col(born), _col(given)
    borrow = F.when(F.dayofmonth(a) < F.dayofmonth(b), 1).otherwise(0)
    m = _months(b, a)
    prev_month_len = F.dayofmonth(F.date_sub(F.trunc(a, "month"), 1))
    return {
        "edad_total_dias": F.datediff(a, b).cast("long"),
        "edad_anios": F.floor(m / F.lit(12)).cast("int"),
        "edad_meses": F.pmod(m, F.lit(12)).cast("int"),
        "edad_dias": (F.dayofmonth(a) - F.dayofmonth(b) + borrow * prev_month_len).cast("int"),
    }


def age_band(years) -> Column:
    """Age-band label for whole years; NULL years give ``NO DEFINIDO``."""
    y = _col(years)
    expr = F.when(y.isNull(), F.lit(BAND_UNKNOWN))
    expr = expr.when(y < AGE_BANDS[0][0], F.lit(BAND_INFANT))
    for (lo, label), nxt in zip(AGE_BANDS, AGE_BANDS[1:] + [(None, None)]):
        cond = y >= lo if nxt[0] is None else y < nxt[0]
        expr = expr.when(cond, F.lit(label))
    return expr


def dose_number(c) -> Column:
    """Dose number 1-4 from a dose label; other labels give NULL."""
    m = F.create_map(*[x for k, v in DOSE_WORDS.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(m, norm(c)).cast("int")
