"""Precedence rules for the original credit score and loan-to-value ratio.

Every rule branches with CASE WHEN ... ELSE, so a NULL test (NULL category,
NULL lien position) takes the ELSE branch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanrecon.config import COMMERCIAL_CATEGORIES
from loanrecon.functions.text import match_in_sql


def is_commercial_sql(category: str, categories=COMMERCIAL_CATEGORIES) -> str:
    return match_in_sql(category, categories)


def is_commercial(category: str, categories=COMMERCIAL_CATEGORIES) -> Column:
    """True for a commercial category, false for others, NULL for a NULL category."""
    return F.expr(is_commercial_sql(category, categories))


def resolve_orig_fico_sql(commercial: str, guarantor_fico: str, min_fico: str) -> str:
    return f"CASE WHEN {commercial} THEN coalesce({guarantor_fico}, {min_fico}) ELSE {min_fico} END"


def resolve_orig_fico(commercial: str, guarantor_fico: str, min_fico: str) -> Column:
    """Commercial: guarantor score, else the origination score. Others: origination score."""
    return F.expr(resolve_orig_fico_sql(commercial, guarantor_fico, min_fico))


def resolve_orig_ltv_sql(
    commercial: str,
    lien_position: str,
    employee_matched: str,
    ltv_final: str,
    employee_eltv: str,
    employee_ecltv: str,
    facts_eltv: str,
    facts_ecltv: str,
) -> str:
    return (
        f"CASE WHEN {commercial} THEN {ltv_final} "
        f"WHEN {lien_position} = 1 THEN CASE WHEN {employee_matched} THEN {employee_eltv} ELSE {facts_eltv} END "
        f"ELSE CASE WHEN {employee_matched} THEN {employee_ecltv} ELSE {facts_ecltv} END END"
    )


def resolve_orig_ltv(
    commercial: str,
    lien_position: str,
    employee_matched: str,
    ltv_final: str,
    employee_eltv: str,
    employee_ecltv: str,
    facts_eltv: str,
    facts_ecltv: str,
) -> Column:
    """First rule that applies:

    1. commercial: collateral ``ltv_final`` (NULL without collateral);
    2. first lien: employee ``eltv`` when an employee row matched, else loan-facts ``eltv``;
    3. otherwise (other or NULL lien): the combined ratios, employee first.

    The employee row wins by presence: its NULL ratio does not fall back.
    """
    return F.expr(
        resolve_orig_ltv_sql(
            commercial, lien_position, employee_matched, ltv_final,
            employee_eltv, employee_ecltv, facts_eltv, facts_ecltv,
        )
    )


def included_flag_sql(review_matched: str) -> str:
    return f"CASE WHEN {review_matched} THEN 'Y' ELSE 'N' END"


def included_flag(review_matched: str) -> Column:
    """'Y' when a review matched (whatever its status), else 'N'."""
    return F.expr(included_flag_sql(review_matched))
