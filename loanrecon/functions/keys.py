"""Lookup keys derived from the formatted loan number.

A formatted loan number looks like ``PP-SSSSSSSS``. When its fourth
character is ``7`` the number is "7-series" and two lookups know it under a
rewritten key. Slicing is literal: no padding, no format check, characters
counted from 1 on the stored value (trailing spaces included), and a NULL
number gives a NULL key. ``concat`` yields NULL when any part is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanrecon.functions.text import match_in_sql


def is_seven_series_sql(n: str) -> str:
    return f"substring({n}, 4, 1) = '7'"


def customer_key_sql(n: str) -> str:
    return (
        f"CASE WHEN {is_seven_series_sql(n)} "
        f"THEN concat('0', substring({n}, 4, 6), right({n}, 1)) ELSE right({n}, 8) END"
    )


def loan_key_sql(n: str) -> str:
    return (
        f"CASE WHEN {is_seven_series_sql(n)} "
        f"THEN concat(left({n}, 2), '-0', substring({n}, 4, 6), right({n}, 1)) ELSE {n} END"
    )


def short_number_sql(n: str) -> str:
    return f"right({n}, 8)"


def review_key_sql(src_type_cd: str, acct_nbr: str, loan_nbr_fmt: str, account_keyed_sources=("AFS",)) -> str:
    return (
        f"CASE WHEN {match_in_sql(src_type_cd, account_keyed_sources)} "
        f"THEN {acct_nbr} ELSE {loan_nbr_fmt} END"
    )


def is_seven_series(n: str) -> Column:
    """Fourth character is '7' (NULL for a NULL number)."""
    return F.expr(is_seven_series_sql(n))


def customer_key(n: str) -> Column:
    """Origination / employee-loan key.

    7-series: '0', characters 4-9, then the last character. Otherwise the
    last 8 characters (the whole value when shorter).
    """
    return F.expr(customer_key_sql(n))


def loan_key(n: str) -> Column:
    """Loan-facts key.

    7-series: the first 2 characters, '-0', characters 4-9, the last
    character. Otherwise the number itself.
    """
    return F.expr(loan_key_sql(n))


def short_number(n: str) -> Column:
    """Collateral key: the last 8 characters, with no 7-series rule."""
    return F.expr(short_number_sql(n))


def review_key(src_type_cd: str, acct_nbr: str, loan_nbr_fmt: str, account_keyed_sources=("AFS",)) -> Column:
    """Key matched against the review lists.

    Sources in ``account_keyed_sources`` are reviewed by account number, all
    others by formatted loan number. A NULL source uses the loan number.
    """
    return F.expr(review_key_sql(src_type_cd, acct_nbr, loan_nbr_fmt, account_keyed_sources))
