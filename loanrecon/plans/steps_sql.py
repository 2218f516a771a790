"""DuckDB statements of the single-step queries' results (see ``sql_common``)."""

from loanrecon.plans.sql_common import (
    COMMERCIAL,
    CONFORMED_CTE,
    CONSOLIDATED_CTE,
    customer_key,
    loan_key,
    m,
    open_loans_cte,
    review_key,
    short_number,
    with_ctes,
)

N = "o.loan_nbr_fmt"
RK = review_key("o.src_type_cd", "o.acct_nbr", N)
LOAN_ID = "o.date_key, o.src_type_cd, o.acct_nbr, o.loan_nbr_fmt"

OPEN_LOANS_SQL = with_ctes(open_loans_cte()) + "SELECT * FROM open_loans"

COMMERCIAL_FLAG_SQL = with_ctes(open_loans_cte()) + (
    f"SELECT date_key, acct_nbr, loan_nbr_fmt, balance_sheet_category, coalesce({COMMERCIAL}, false) AS commercial "
    "FROM open_loans"
)

JOIN_ORIGINATION_SQL = with_ctes(open_loans_cte()) + (
    f"SELECT {LOAN_ID}, pl.customer_key AS origination_key, pl.min_fico FROM open_loans o "
    f"LEFT JOIN origination pl ON {m('pl.customer_key')} = {m(customer_key(N))}"
)

JOIN_LOAN_FACTS_SQL = with_ctes(open_loans_cte()) + (
    f"SELECT {LOAN_ID}, plf.loan_key AS facts_key, plf.eltv, plf.ecltv FROM open_loans o "
    f"LEFT JOIN loan_facts plf ON {m('plf.loan_key')} = {m(loan_key(N))}"
)

JOIN_EMPLOYEE_LOANS_SQL = with_ctes(open_loans_cte()) + (
    f"SELECT {LOAN_ID}, emp.customer_key AS employee_key, emp.eltv AS employee_eltv, emp.ecltv AS employee_ecltv "
    f"FROM open_loans o LEFT JOIN employee_loans emp ON {m('emp.customer_key')} = {m(customer_key(N))}"
)

JOIN_COLLATERAL_SQL = with_ctes(open_loans_cte()) + (
    f"SELECT {LOAN_ID}, ip.short_nbr AS collateral_key, ip.guarantor_fico, ip.ltv_final FROM open_loans o "
    f"LEFT JOIN collateral ip ON {m('ip.short_nbr')} = {m(short_number(N))}"
)

JOINED_REVIEWS_CTE = f"""joined_reviews AS (
  SELECT {LOAN_ID}, r.acct_nbr AS review_acct_nbr, r.src_type_cd AS review_src_type_cd,
         r.status AS review_status, r.orig_ltv AS review_orig_ltv, r.orig_fico AS review_orig_fico,
         r.fico_curr AS review_fico_curr
  FROM open_loans o LEFT JOIN consolidated r ON {m('r.acct_nbr')} = {m(RK)}
)"""

REVIEWS_CTES = with_ctes(CONFORMED_CTE, CONSOLIDATED_CTE, open_loans_cte(), JOINED_REVIEWS_CTE)

JOIN_REVIEWS_SQL = REVIEWS_CTES + "SELECT * FROM joined_reviews"

REVIEW_FLAGS_SQL = REVIEWS_CTES + (
    "SELECT date_key, src_type_cd, acct_nbr, loan_nbr_fmt, review_status AS check_status, "
    "CASE WHEN review_acct_nbr IS NOT NULL THEN 'Y' ELSE 'N' END AS included FROM joined_reviews"
)

RESOLVE_ORIG_FICO_SQL = with_ctes(open_loans_cte()) + f"""
SELECT date_key, acct_nbr, loan_nbr_fmt, balance_sheet_category, min_fico, guarantor_fico,
       CASE WHEN {COMMERCIAL} THEN coalesce(guarantor_fico, min_fico) ELSE min_fico END AS orig_fico
FROM (
  SELECT o.*, pl.min_fico, ip.guarantor_fico FROM open_loans o
  LEFT JOIN origination pl ON {m('pl.customer_key')} = {m(customer_key(N))}
  LEFT JOIN collateral ip ON {m('ip.short_nbr')} = {m(short_number(N))}
)
"""

RESOLVE_ORIG_LTV_SQL = with_ctes(open_loans_cte()) + f"""
SELECT date_key, acct_nbr, loan_nbr_fmt, balance_sheet_category, lien_position,
       employee_key IS NOT NULL AS employee_matched,
       CASE WHEN {COMMERCIAL} THEN ltv_final
            WHEN lien_position = 1 THEN CASE WHEN employee_key IS NOT NULL THEN employee_eltv ELSE eltv END
            ELSE CASE WHEN employee_key IS NOT NULL THEN employee_ecltv ELSE ecltv END END AS orig_ltv
FROM (
  SELECT o.*, plf.eltv, plf.ecltv, emp.customer_key AS employee_key, emp.eltv AS employee_eltv,
         emp.ecltv AS employee_ecltv, ip.ltv_final
  FROM open_loans o
  LEFT JOIN loan_facts plf ON {m('plf.loan_key')} = {m(loan_key(N))}
  LEFT JOIN employee_loans emp ON {m('emp.customer_key')} = {m(customer_key(N))}
  LEFT JOIN collateral ip ON {m('ip.short_nbr')} = {m(short_number(N))}
)
"""

CUSTOMER_KEY_SQL = f"SELECT DISTINCT loan_nbr_fmt, {customer_key('loan_nbr_fmt')} AS customer_key FROM ledger"
LOAN_KEY_SQL = f"SELECT DISTINCT loan_nbr_fmt, {loan_key('loan_nbr_fmt')} AS loan_key FROM ledger"
SHORT_NUMBER_SQL = f"SELECT DISTINCT loan_nbr_fmt, {short_number('loan_nbr_fmt')} AS short_number FROM ledger"

REVIEW_KEY_SQL = with_ctes(open_loans_cte()) + (
    f"SELECT DISTINCT src_type_cd, acct_nbr, loan_nbr_fmt, {review_key('src_type_cd', 'acct_nbr', 'loan_nbr_fmt')} "
    "AS review_key FROM open_loans"
)

MATCH_KEY_SQL = " UNION ALL ".join(
    f"SELECT DISTINCT '{c}' AS column_name, {c} AS stored, {m(c)} AS match FROM ledger WHERE {c} IS NOT NULL"
    for c in ("src_type_cd", "balance_sheet_category", "status_description")
)
