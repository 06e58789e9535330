"""Scalar column expressions: text cleaning, amount parsing and rounding."""

from ledgerflow.functions.amounts import (
    coerce_amount,
    is_parsable_amount,
    round_binary_cents,
    round_half_up_cents,
)
from ledgerflow.functions.text import clean_text, is_missing_token, normalize_missing, strip_text

__all__ = [
    "clean_text",
    "coerce_amount",
    "is_missing_token",
    "is_parsable_amount",
    "normalize_missing",
    "round_binary_cents",
    "round_half_up_cents",
    "strip_text",
]
