"""Amount parsing and the two rounding rules.

Amounts stay doubles until rounding and decimals afterwards, so voucher
totals are exact sums of the posted cents.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.config import NUMBER_PATTERN
from ledgerflow.functions.text import _col

CENTS = "decimal(18,2)"


def is_parsable_amount(clean: Column | str) -> Column:
    """True when clean text is a plain finite number (no hex, suffix or sign words)."""
    clean = _col(clean)
    value = clean.try_cast("double")
    return (
        clean.rlike(NUMBER_PATTERN)
        & value.isNotNull()
        & ~F.isnan(value)
        & (F.abs(value) < F.lit(float("inf")))
    )


def coerce_amount(clean: Column | str) -> Column:
    """Clean amount text to the nearest double; anything unparsable is 0.0."""
    clean = _col(clean)
    return F.when(is_parsable_amount(clean), clean.try_cast("double")).otherwise(F.lit(0.0))


def round_half_up_cents(amount: Column | str) -> Column:
    """Minus |amount| in cents, from its shortest decimal form, ties away from zero; 0.00 if too large to post."""
    return -F.coalesce(F.abs(_col(amount)).try_cast(CENTS), F.lit(0).cast(CENTS))


def round_binary_cents(amount: Column | str) -> Column:
    """Minus |amount| in cents, by the exact binary value, exact ties to even; 0.00 if too large to post."""
    text = F.call_function("format_number", F.abs(_col(amount)), F.lit("0.00"))
    return -F.coalesce(text.try_cast(CENTS), F.lit(0).cast(CENTS))


def total_cents(total: Column) -> Column:
    """A sum of cents as a posted amount; null if no posted amount can hold it."""
    return total.try_cast(CENTS)


def is_too_large(amount: Column | str) -> Column:
    """True when an amount has more digits than a posted amount can hold."""
    return F.abs(_col(amount)).try_cast(CENTS).isNull() & _col(amount).isNotNull()
