"""Two-character part codes: validation and published form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid code is exactly two ASCII letters or digits; \z rejects a trailing newline.
VALID_CODE_PATTERN = r"\A[A-Za-z0-9]{2}\z"
_ALL_DIGITS = r"\A[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_code(c: Column | str) -> Column:
    """True for exactly two ASCII letters or digits; false otherwise, null included."""
    return F.coalesce(_col(c).rlike(VALID_CODE_PATTERN), F.lit(False))


def normalize_code(c: Column | str) -> Column:
    """Published form of a code: an all-digit code loses its leading zeros ('07' -> '7', '00' -> '0').

    Any other value, null included, is returned unchanged.
    """
    col = _col(c)
    stripped = F.regexp_replace(col, r"\A0+", "")
    return F.when(col.rlike(_ALL_DIGITS), F.when(stripped == "", F.lit("0")).otherwise(stripped)).otherwise(col)
