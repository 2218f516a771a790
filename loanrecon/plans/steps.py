"""Single steps of the reconciliation, each shown on the open loans.

These expose one join or one rule at a time, with the columns needed to
check it, for auditing key derivation and precedence rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from loanrecon.config import DEFAULT_CONFIG, ReconConfig
from loanrecon.functions.keys import customer_key_sql, loan_key_sql, short_number_sql
from loanrecon.functions.rules import (
    included_flag_sql,
    is_commercial_sql,
    resolve_orig_fico_sql,
    resolve_orig_ltv_sql,
)
from loanrecon.functions.text import match_key_sql
from loanrecon.operators.joins import keyed_left_join
from loanrecon.plans.portfolio import REVIEW_CARRIED, loan_review_key_sql, open_loans
from loanrecon.plans.reviews import consolidate_reviews
from loanrecon.sources.readers import LoanTables

LOAN_ID = ["date_key", "src_type_cd", "acct_nbr", "loan_nbr_fmt"]


def _open(tables: LoanTables, cfg: ReconConfig) -> DataFrame:
    return open_loans(tables.ledger, cfg)


def join_origination(tables: LoanTables, cfg: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """Open loans with the origination row(s) of their customer key."""
    j = keyed_left_join(
        _open(tables, cfg), customer_key_sql("loan_nbr_fmt"), tables.origination, "customer_key",
        {"origination_key": "customer_key", "min_fico": "min_fico"},
    )
    return j.select(*LOAN_ID, "origination_key", "min_fico")


def join_loan_facts(tables: LoanTables, cfg: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """Open loans with the loan-facts row(s) of their loan key."""
    j = keyed_left_join(
        _open(tables, cfg), loan_key_sql("loan_nbr_fmt"), tables.loan_facts, "loan_key",
        {"facts_key": "loan_key", "eltv": "eltv", "ecltv": "ecltv"},
    )
    return j.select(*LOAN_ID, "facts_key", "eltv", "ecltv")


def join_employee_loans(tables: LoanTables, cfg: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """Open loans with the employee-loan row(s) of their customer key; the key shows presence."""
    j = keyed_left_join(
        _open(tables, cfg), customer_key_sql("loan_nbr_fmt"), tables.employee_loans, "customer_key",
        {"employee_key": "customer_key", "employee_eltv": "eltv", "employee_ecltv": "ecltv"},
    )
    return j.select(*LOAN_ID, "employee_key", "employee_eltv", "employee_ecltv")


def join_collateral(tables: LoanTables, cfg: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """Open loans with the collateral row(s) of their short number, for every category."""
    j = keyed_left_join(
        _open(tables, cfg), short_number_sql("loan_nbr_fmt"), tables.collateral, "short_nbr",
        {"collateral_key": "short_nbr", "guarantor_fico": "guarantor_fico", "ltv_final": "ltv_final"},
    )
    return j.select(*LOAN_ID, "collateral_key", "guarantor_fico", "ltv_final")


def join_reviews(
    tables: LoanTables, cfg: ReconConfig = DEFAULT_CONFIG, reviews: DataFrame | None = None
) -> DataFrame:
    """Open loans with every consolidated review of their review key, any list."""
    if reviews is None:
        reviews = consolidate_reviews(tables, cfg)
    j = keyed_left_join(
        _open(tables, cfg), loan_review_key_sql(cfg), reviews, "acct_nbr",
        {dst: src for dst, src in REVIEW_CARRIED.items()},
    )
    return j.select(
        *LOAN_ID,
        "review_acct_nbr",
        "review_src_type_cd",
        "review_status",
        "review_orig_ltv",
        "review_orig_fico",
        "review_fico_curr",
    )


def review_flags(tables: LoanTables, cfg: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """Review status and included flag of each open-loan row (listed, not passed)."""
    return join_reviews(tables, cfg).selectExpr(
        *LOAN_ID,
        "review_status AS check_status",
        f"{included_flag_sql('review_acct_nbr IS NOT NULL')} AS included",
    )


def commercial_flag(tables: LoanTables, cfg: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """Open loans marked commercial (false for other and NULL categories)."""
    commercial = is_commercial_sql("balance_sheet_category", cfg.commercial_categories)
    return _open(tables, cfg).selectExpr(
        "date_key",
        "acct_nbr",
        "loan_nbr_fmt",
        "balance_sheet_category",
        f"coalesce({commercial}, false) AS commercial",
    )


def _with_lookup(df: DataFrame, key_expr, lookup: DataFrame, lookup_key: str, columns: dict) -> DataFrame:
    return keyed_left_join(df, key_expr, lookup, lookup_key, columns)


def resolve_orig_fico_rows(tables: LoanTables, cfg: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """Original FICO of each open loan and lookup combination, with its inputs."""
    df = _with_lookup(_open(tables, cfg), customer_key_sql("loan_nbr_fmt"), tables.origination, "customer_key",
                      {"min_fico": "min_fico"})
    df = _with_lookup(df, short_number_sql("loan_nbr_fmt"), tables.collateral, "short_nbr",
                      {"guarantor_fico": "guarantor_fico"})
    commercial = is_commercial_sql("balance_sheet_category", cfg.commercial_categories)
    return df.selectExpr(
        "date_key", "acct_nbr", "loan_nbr_fmt", "balance_sheet_category", "min_fico", "guarantor_fico",
        f"{resolve_orig_fico_sql(commercial, 'guarantor_fico', 'min_fico')} AS orig_fico",
    )


def resolve_orig_ltv_rows(tables: LoanTables, cfg: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """Original LTV of each open loan and lookup combination, with the employee presence flag."""
    df = _with_lookup(_open(tables, cfg), loan_key_sql("loan_nbr_fmt"), tables.loan_facts, "loan_key",
                      {"eltv": "eltv", "ecltv": "ecltv"})
    df = _with_lookup(df, customer_key_sql("loan_nbr_fmt"), tables.employee_loans, "customer_key",
                      {"employee_key": "customer_key", "employee_eltv": "eltv", "employee_ecltv": "ecltv"})
    df = _with_lookup(df, short_number_sql("loan_nbr_fmt"), tables.collateral, "short_nbr",
                      {"ltv_final": "ltv_final"})
    commercial = is_commercial_sql("balance_sheet_category", cfg.commercial_categories)
    ltv = resolve_orig_ltv_sql(commercial, "lien_position", "employee_key IS NOT NULL", "ltv_final",
                               "employee_eltv", "employee_ecltv", "eltv", "ecltv")
    return df.selectExpr(
        "date_key", "acct_nbr", "loan_nbr_fmt", "balance_sheet_category", "lien_position",
        "employee_key IS NOT NULL AS employee_matched",
        f"{ltv} AS orig_ltv",
    )


def derived_keys(tables: LoanTables, kind: str) -> DataFrame:
    """Each distinct stored loan number of the ledger (all month-ends, NULL too) with one derived key."""
    derive = {"customer_key": customer_key_sql, "loan_key": loan_key_sql, "short_number": short_number_sql}[kind]
    return tables.ledger.select("loan_nbr_fmt").distinct().selectExpr(
        "loan_nbr_fmt", f"{derive('loan_nbr_fmt')} AS {kind}"
    )


def review_keys(tables: LoanTables, cfg: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each distinct (source, account, loan number) of the open loans with its review key."""
    return (
        _open(tables, cfg)
        .select("src_type_cd", "acct_nbr", "loan_nbr_fmt")
        .distinct()
        .selectExpr("*", f"{loan_review_key_sql(cfg)} AS review_key")
    )


MATCH_KEY_COLUMNS = ("src_type_cd", "balance_sheet_category", "status_description")


def match_key_values(tables: LoanTables, columns=MATCH_KEY_COLUMNS) -> DataFrame:
    """Distinct stored values of the ledger's text columns with their match form."""
    pairs = ", ".join(f"struct('{c}' AS column_name, {c} AS stored)" for c in columns)
    return (
        tables.ledger.selectExpr(f"inline(array({pairs}))")
        .where("stored IS NOT NULL")
        .distinct()
        .selectExpr("column_name", "stored", f"{match_key_sql('stored')} AS match")
    )
