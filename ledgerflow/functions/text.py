"""Text cleaning as spreadsheet cells are read: missing tokens, then stripping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.config import MISSING_TOKENS, WHITESPACE


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing_token(c: Column | str) -> Column:
    """True when the value is null or exactly one of the missing tokens."""
    c = _col(c)
    return c.isNull() | c.isin(*MISSING_TOKENS)


def normalize_missing(c: Column | str) -> Column:
    """Null and exact missing tokens become ''; other text is kept as is."""
    c = _col(c)
    return F.when(is_missing_token(c), F.lit("")).otherwise(c)


def strip_text(c: Column | str) -> Column:
    """Strip Unicode white space at both ends (inner text untouched)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def clean_text(c: Column | str) -> Column:
    """Clean text of a cell: missing tokens to '', then stripped."""
    return strip_text(normalize_missing(c))
