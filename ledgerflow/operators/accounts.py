"""The GL account list that drives the unpivot of amounts into lines."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgerflow.config import BILLING_VALUE_COLUMNS, GL_ACCOUNTS


@dataclass(frozen=True)
class Account:
    gl_pos: int
    amount_column: str
    gl_code: int
    meaning: str
    direct_pos: int
    derived_from: tuple[int, ...]


DEFAULT_ACCOUNTS: tuple[Account, ...] = tuple(Account(*a) for a in GL_ACCOUNTS)


def accounts_from_table(gl_accounts: DataFrame | None) -> tuple[Account, ...]:
    """Accounts in emission order from a ``gl_accounts`` table (or the defaults)."""
    if gl_accounts is None:
        return DEFAULT_ACCOUNTS
    # One row per amount column of the billing table, so the list is as short as that table is narrow.
    listed = gl_accounts.select("gl_pos", "amount_column", "gl_code", "meaning", "direct_pos", "derived_from").distinct()
    known = listed["amount_column"].isin(*BILLING_VALUE_COLUMNS)
    stray = listed.where(~known | listed["amount_column"].isNull()).first()
    if stray:
        raise ValueError(f"account {stray.gl_code} names {stray.amount_column!r}, which is no column of the billing table")
    rows = listed.where(known).orderBy("gl_pos").collect()
    if not rows or len({r.amount_column for r in rows}) < len(rows):
        raise ValueError("an account list needs one row for each amount column")
    return tuple(
        Account(int(r.gl_pos), r.amount_column, int(r.gl_code), r.meaning, int(r.direct_pos),
                tuple(int(p) for p in r.derived_from))
        for r in rows
    )
