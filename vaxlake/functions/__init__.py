"""Column expressions shared by the operators. Every helper returns a ``Column``
built from Spark built-ins, so it stays inside whole-stage code generation."""

from vaxlake.functions.text import (
    WHITE_SPACE,
    norm,
    sanitize_id,
    strip_special,
    strip_ws,
)
from vaxlake.functions.identity import (
    NATIONAL_ID_TYPE,
    is_national,
    luhn_valid10,
    pad_if_national,
    pad_if_digits,
)
from vaxlake.functions.dates import (
    SENTINEL_DATE,
    age_band,
    age_parts,
    calendar_date,
    dose_number,
    real_date,
    whole_years,
)
from vaxlake.functions.keys import surrogate_id

__all__ = [
    "WHITE_SPACE", "norm", "sanitize_id", "strip_special", "strip_ws",
    "NATIONAL_ID_TYPE", "is_national", "luhn_valid10", "pad_if_national", "pad_if_digits",
    "SENTINEL_DATE", "age_band", "age_parts", "calendar_date", "dose_number", "real_date",
    "whole_years", "surrogate_id",
]
