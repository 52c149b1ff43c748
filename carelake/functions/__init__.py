"""Column expressions shared by the cleaning jobs and the reports.

All are compositions of built-in Spark functions, so they stay inside
whole-stage code generation and never call into Python per row.
"""

from carelake.functions.codes import (
    GENDER_CODES,
    MARITAL_CODES,
    NOT_AVAILABLE,
    decode,
    id_key,
    sentence_case_or_na,
)
from carelake.functions.dates import age_band, calendar_years, month_label, wall_clock_minutes
from carelake.functions.money import cents, from_cents, mean_from_cents

__all__ = [
    "GENDER_CODES", "MARITAL_CODES", "NOT_AVAILABLE", "decode", "id_key", "sentence_case_or_na",
    "age_band", "calendar_years", "month_label", "wall_clock_minutes", "cents", "from_cents", "mean_from_cents",
]
