"""The month-end portfolio: open loans, lookups, reviews, rules and backfill.

Plan shape (what Catalyst receives):

* The ledger is filtered on the bare ``date_key`` (partition pruning and
  Parquet pushdown), then on source and status in match form.
* All four lookup keys are functions of the loan number alone, so the
  lookups are joined to the *distinct* loan numbers of the open loans, not to
  every ledger row. The distinct step has a map-side partial aggregate, which
  collapses a placeholder number held by a large share of rows into one key
  before any shuffle, and the lookup joins never see that hot key.
* The review key is a function of (source, account, loan number), so the
  reviews are joined to the distinct loan identities, which also take their
  numbers' lookup matches. Across month-ends an identity repeats every
  month, so this table is far smaller than the ledger.
* The open-loan rows cross one shuffle: a null-safe join to their
  identity's matches. Small sides are broadcast by the planner under its
  size threshold; large sides are sort-merge joined, and AQE splits a skewed
  partition (for example the identities sharing the placeholder number in
  the review join) across tasks.
* The backfill reads the review columns that the review join already
  brought, so no second review join is made and rows never multiply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrecon.config import DEFAULT_CONFIG, ReconConfig
from loanrecon.functions.keys import customer_key_sql, loan_key_sql, review_key_sql, short_number_sql
from loanrecon.functions.rules import (
    included_flag_sql,
    is_commercial_sql,
    resolve_orig_fico_sql,
    resolve_orig_ltv_sql,
)
from loanrecon.functions.text import match_in_sql, match_key_sql, sql_string
from loanrecon.plans.reviews import consolidate_reviews
from loanrecon.schemas import PORTFOLIO_COLUMNS
from loanrecon.sources.readers import LoanTables

REVIEW_CARRIED = {
    "review_acct_nbr": "acct_nbr",
    "review_src_type_cd": "src_type_cd",
    "review_status": "status",
    "review_orig_ltv": "orig_ltv",
    "review_orig_fico": "orig_fico",
    "review_fico_curr": "fico_curr",
}

LOOKUP_CARRIED = [
    "origination_key",
    "min_fico",
    "employee_key",
    "employee_eltv",
    "employee_ecltv",
    "facts_key",
    "eltv",
    "ecltv",
    "collateral_key",
    "guarantor_fico",
    "ltv_final",
]

# Match-form key of each lookup, and the column of the loan numbers it joins.
LOOKUP_SIDES = {
    "origination": ("customer_key", "__ck", {"origination_key": "customer_key", "min_fico": "min_fico"}),
    "employee_loans": (
        "customer_key",
        "__ck",
        {"employee_key": "customer_key", "employee_eltv": "eltv", "employee_ecltv": "ecltv"},
    ),
    "loan_facts": ("loan_key", "__lk", {"facts_key": "loan_key", "eltv": "eltv", "ecltv": "ecltv"}),
    "collateral": (
        "short_nbr",
        "__sk",
        {"collateral_key": "short_nbr", "guarantor_fico": "guarantor_fico", "ltv_final": "ltv_final"},
    ),
}
LOOKUP_JOIN_KEY = {name: side[1] for name, side in LOOKUP_SIDES.items()}
# Join order: the two customer-key joins run back to back on one partitioning.
LOOKUP_ORDER = ("origination", "employee_loans", "loan_facts", "collateral")


def open_loans_filter(cfg: ReconConfig = DEFAULT_CONFIG, all_dates: bool = False) -> str:
    """SQL predicate of the open loans of the reconciled sources."""
    cond = (
        f"{match_in_sql('src_type_cd', cfg.sources)} AND "
        f"{match_key_sql('status_description')} = {sql_string(cfg.open_status.upper())}"
    )
    if all_dates:
        return cond
    return f"date_key = {int(cfg.date_key)} AND {cond}"


def open_loans(ledger: DataFrame, cfg: ReconConfig = DEFAULT_CONFIG, all_dates: bool = False) -> DataFrame:
    """Ledger rows of the month-end that are open loans of the reconciled sources.

    ``date_key`` is compared unwrapped so the predicate reaches the scan;
    source and status compare in match form ('Open ' and 'open' are open,
    ' OPEN' and NULL are not). With ``all_dates`` every month-end is kept.
    """
    return ledger.where(open_loans_filter(cfg, all_dates))


def loan_review_key_sql(cfg: ReconConfig = DEFAULT_CONFIG) -> str:
    """Review key of a ledger row: account number for account-keyed sources, else loan number."""
    return review_key_sql("src_type_cd", "acct_nbr", "loan_nbr_fmt", cfg.account_keyed_sources)


def lookup_key_sql(n: str = "loan_nbr_fmt") -> list[str]:
    """Match forms of the three derived lookup keys of a loan number."""
    return [
        f"{match_key_sql(customer_key_sql(n))} AS __ck",
        f"{match_key_sql(loan_key_sql(n))} AS __lk",
        f"{match_key_sql(short_number_sql(n))} AS __sk",
    ]


def lookup_side(tables: LoanTables, name: str) -> DataFrame:
    """One lookup projected to its match key and prefixed columns."""
    key, alias, carried = LOOKUP_SIDES[name]
    return (
        tables.table(name)
        .selectExpr(f"{match_key_sql(key)} AS {alias}", *[f"{src} AS {dst}" for dst, src in carried.items()])
        .where(f"{alias} IS NOT NULL")
    )


def distinct_loan_numbers(loans: DataFrame) -> DataFrame:
    """Distinct non-NULL stored loan numbers with their derived lookup keys."""
    return (
        loans.select("loan_nbr_fmt")
        .where("loan_nbr_fmt IS NOT NULL")
        .distinct()
        .selectExpr("loan_nbr_fmt", *lookup_key_sql())
    )


def lookup_matches(loans: DataFrame, tables: LoanTables) -> DataFrame:
    """One row per distinct loan number and combination of matching lookup rows.

    A number without a match in a lookup keeps NULLs for that lookup's
    columns; a lookup key held twice gives two rows.
    """
    m = distinct_loan_numbers(loans)
    for name in LOOKUP_ORDER:
        m = m.join(lookup_side(tables, name), LOOKUP_JOIN_KEY[name], "left")
    return m.select("loan_nbr_fmt", *LOOKUP_CARRIED)


def review_side(reviews: DataFrame) -> DataFrame:
    """Consolidated reviews keyed by the match form of their account column."""
    return reviews.selectExpr(
        f"{match_key_sql('acct_nbr')} AS __rk",
        *[f"{src} AS {dst}" for dst, src in REVIEW_CARRIED.items()],
    ).where("__rk IS NOT NULL")


LOAN_IDENTITY = ("src_type_cd", "acct_nbr", "loan_nbr_fmt")


def loan_matches(
    loans: DataFrame,
    reviews: DataFrame,
    tables: LoanTables,
    cfg: ReconConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Review matches and lookup combinations of each distinct loan identity.

    Every join key of the reconciliation is a function of (source, account,
    loan number), so the joins run on the distinct identities of ``loans``:
    one row per identity, review match and lookup combination. Across
    month-ends an identity repeats every month, so this table is far smaller
    than the ledger rows.
    """
    ids = loans.select(*LOAN_IDENTITY).distinct()
    with_reviews = (
        ids.selectExpr("*", f"{match_key_sql(loan_review_key_sql(cfg))} AS __rk")
        .join(review_side(reviews), "__rk", "left")
        .drop("__rk")
    )
    return with_reviews.join(lookup_matches(ids, tables), "loan_nbr_fmt", "left")


def joined_rows(
    loans: DataFrame,
    reviews: DataFrame,
    tables: LoanTables,
    cfg: ReconConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Open-loan rows with every review match and lookup combination attached.

    One row per ledger row, review match and lookup combination; the review
    source is not compared. The ledger rows cross one shuffle only: the join
    to their identity's matches, a null-safe equi-join on the three identity
    columns. A placeholder loan number shared by many loans does not make
    that key hot, since the account is part of it.
    """
    matches = loan_matches(loans, reviews, tables, cfg)
    renamed = matches.selectExpr(
        *[f"{c} AS __id_{c}" for c in LOAN_IDENTITY],
        *[c for c in matches.columns if c not in LOAN_IDENTITY],
    )
    cond = " AND ".join(f"{c} <=> __id_{c}" for c in LOAN_IDENTITY)
    joined = loans.join(renamed, F.expr(cond), "left")
    return joined.drop(*[f"__id_{c}" for c in LOAN_IDENTITY])


def resolved_columns(cfg: ReconConfig = DEFAULT_CONFIG) -> list[str]:
    """Projection applying the precedence rules to joined rows."""
    commercial = is_commercial_sql("balance_sheet_category", cfg.commercial_categories)
    return [
        "date_key",
        "src_type_cd",
        "acct_nbr",
        "loan_nbr_fmt",
        "balance_sheet_category",
        "orig_balance",
        "fico_curr",
        "lien_position",
        "orig_dt",
        f"{resolve_orig_fico_sql(commercial, 'guarantor_fico', 'min_fico')} AS orig_fico",
        resolve_orig_ltv_sql(
            commercial,
            "lien_position",
            "employee_key IS NOT NULL",
            "ltv_final",
            "employee_eltv",
            "employee_ecltv",
            "eltv",
            "ecltv",
        )
        + " AS orig_ltv",
        "review_status AS check_status",
        f"{included_flag_sql('review_acct_nbr IS NOT NULL')} AS included",
        *REVIEW_CARRIED,
    ]


def resolved_rows(rows: DataFrame, cfg: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """Apply the precedence rules to joined rows (keeps the review columns)."""
    return rows.selectExpr(*resolved_columns(cfg))


FILL_FROM_REVIEW = {
    "fico_curr": "coalesce(fico_curr, review_fico_curr)",
    "orig_fico": "coalesce(orig_fico, review_orig_fico)",
    "orig_ltv": "coalesce(orig_ltv, review_orig_ltv)",
}


def fill_from_matched_review(rows: DataFrame) -> DataFrame:
    """Fill NULL current FICO, original FICO and LTV from the row's own review."""
    return rows.selectExpr(*[f"{FILL_FROM_REVIEW[c]} AS {c}" if c in FILL_FROM_REVIEW else c for c in rows.columns])


def output_columns(cfg: ReconConfig = DEFAULT_CONFIG) -> list[str]:
    """The portfolio's columns, with the optional original balance after the category."""
    cols = list(PORTFOLIO_COLUMNS)
    if cfg.with_orig_balance:
        cols.insert(cols.index("balance_sheet_category") + 1, "orig_balance")
    return cols


def apply_options(df: DataFrame, cfg: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """Optional variants: category filter and a fixed status for unmatched loans."""
    if cfg.only_categories is not None:
        df = df.where(match_in_sql("balance_sheet_category", cfg.only_categories))
    cols = output_columns(cfg)
    if cfg.unmatched_status is not None:
        status = f"CASE WHEN included = 'N' THEN {sql_string(cfg.unmatched_status)} ELSE check_status END"
        cols = [f"{status} AS check_status" if c == "check_status" else c for c in cols]
    return df.selectExpr(*cols)


def enriched_with_reviews(
    tables: LoanTables,
    cfg: ReconConfig = DEFAULT_CONFIG,
    reviews: DataFrame | None = None,
    all_dates: bool = False,
) -> DataFrame:
    """Resolved rows before the backfill, still carrying the matched review's values."""
    if reviews is None:
        reviews = consolidate_reviews(tables, cfg)
    loans = open_loans(tables.ledger, cfg, all_dates=all_dates)
    return resolved_rows(joined_rows(loans, reviews, tables, cfg), cfg)


def enrich_portfolio(
    tables: LoanTables,
    cfg: ReconConfig = DEFAULT_CONFIG,
    reviews: DataFrame | None = None,
) -> DataFrame:
    """Open loans with original FICO, LTV, review status and flag, before the backfill."""
    return apply_options(enriched_with_reviews(tables, cfg, reviews), cfg)


def reconcile(
    tables: LoanTables,
    cfg: ReconConfig = DEFAULT_CONFIG,
    reviews: DataFrame | None = None,
    all_dates: bool = False,
) -> DataFrame:
    """The reconciled portfolio: enriched rows filled from their own review.

    A loan matched by two different reviews gives two rows, each filled from
    its own review. With ``all_dates`` every month-end of the ledger is
    reconciled in the same job; the per-row logic does not depend on other
    dates, so this equals one reconciliation per month-end.
    """
    rows = fill_from_matched_review(enriched_with_reviews(tables, cfg, reviews, all_dates))
    return apply_options(rows, cfg)


def reconcile_loans(
    loans: DataFrame,
    reviews: DataFrame,
    tables: LoanTables,
    cfg: ReconConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Reconciled rows of the given open-loan rows only.

    A loan's rows depend only on its own lookup matches and on the reviews
    of its own review key, so reconciling a subset of loans gives exactly
    their rows of the full portfolio.
    """
    rows = fill_from_matched_review(resolved_rows(joined_rows(loans, reviews, tables, cfg), cfg))
    return apply_options(rows, cfg)


def report_filter(source: str | None = None) -> str:
    cond = "included = 'Y'"
    if source is not None:
        cond += f" AND {match_key_sql('src_type_cd')} = {sql_string(source.upper())}"
    return cond


def reviewed_loans(portfolio: DataFrame, source: str | None = None) -> DataFrame:
    """Reconciled rows with a review match, for one source (match form) or all."""
    return portfolio.where(report_filter(source))


def split_reports(portfolio: DataFrame, cfg: ReconConfig = DEFAULT_CONFIG) -> dict[str, DataFrame]:
    """One result per reconciled source. Persist or store ``portfolio`` first
    so that the three results share one computation."""
    return {s: reviewed_loans(portfolio, s) for s in cfg.sources}



