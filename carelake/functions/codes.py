"""Text rules: id folding, code decoding and sentence case."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_AVAILABLE = "n/a"

# Marital status codes of the source system and their labels.
MARITAL_CODES = {"M": "Married", "D": "Divorced", "S": "Single", "W": "Widowed"}
# Gender codes of the source system and their labels.
GENDER_CODES = {"F": "Female", "M": "Male"}


def id_key(c: Column | str) -> Column:
    """Join and distinct-count key of an id: lower case, trailing spaces removed.

    Ids compare equal when they differ only in case or trailing spaces, as on
    a case-insensitive server; leading spaces still count.
    """
    return F.lower(F.rtrim(F.col(c) if isinstance(c, str) else c))


def decode(c: Column | str, mapping: dict[str, str], default: str = NOT_AVAILABLE) -> Column:
    """Map a code (trimmed, upper-cased) to its label; anything else, NULL included, to default."""
    code = F.upper(F.trim(F.col(c) if isinstance(c, str) else c))
    out = None
    for raw, label in mapping.items():
        out = F.when(code == raw, label) if out is None else out.when(code == raw, label)
    return out.otherwise(default)


def sentence_case_or_na(c: Column | str) -> Column:
    """Trimmed value with only its first character upper-cased; NULL or blank gives 'n/a'.

    'urgent CARE' becomes 'Urgent care' (not 'Urgent Care' as initcap would give).
    """
    t = F.trim(F.col(c) if isinstance(c, str) else c)
    return (F.when(t.isNull() | (t == ""), F.lit(NOT_AVAILABLE))
            .otherwise(F.concat(F.upper(F.substr(t, F.lit(1), F.lit(1))),
                                F.lower(F.substr(t, F.lit(2))))))
