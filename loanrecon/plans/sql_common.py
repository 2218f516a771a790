"""Shared DuckDB SQL fragments that state the reconciliation's results.

The query modules' ``*_SQL`` constants are written with these fragments over
the eight input tables registered as views under their own names. They are
an independent statement of what each query returns, used by the tests to
check the Spark plans. ``||`` is used for concatenation because it yields
NULL when a part is NULL.
"""

# Month-end and sources of the default configuration.
DATE_KEY = 20171231


def m(expr: str) -> str:
    """Match form: trailing spaces removed, upper-cased."""
    return f"upper(rtrim({expr}))"


def customer_key(n: str) -> str:
    return (
        f"CASE WHEN substring({n}, 4, 1) = '7' "
        f"THEN '0' || substring({n}, 4, 6) || right({n}, 1) ELSE right({n}, 8) END"
    )


def loan_key(n: str) -> str:
    return (
        f"CASE WHEN substring({n}, 4, 1) = '7' "
        f"THEN left({n}, 2) || '-0' || substring({n}, 4, 6) || right({n}, 1) ELSE {n} END"
    )


def short_number(n: str) -> str:
    return f"right({n}, 8)"


def review_key(src: str, acct: str, n: str) -> str:
    return f"CASE WHEN {m(src)} = 'AFS' THEN {acct} ELSE {n} END"


COMMERCIAL = f"{m('balance_sheet_category')} IN ('COMMERCIAL REAL ESTATE MTGS', 'MULTIFAMILY MTGS 5+ UNITS')"

OPEN_FILTER = (
    f"{m('src_type_cd')} IN ('AFS', 'ML', 'IL') AND {m('status_description')} = 'OPEN'"
)


def open_loans_cte(date_key: int | None = DATE_KEY) -> str:
    date_cond = f"date_key = {date_key} AND " if date_key is not None else ""
    return f"open_loans AS (SELECT * FROM ledger WHERE {date_cond}{OPEN_FILTER})"


CONFORMED_CTE = """conformed AS (
  SELECT account_nbr AS acct_nbr, bisys_nbr AS loan_nbr_fmt, orig_ltv, original_fico AS orig_fico,
         current_fico AS fico_curr, check_flag AS status, 'AFS' AS src_type_cd FROM review_afs
  UNION ALL
  SELECT account_nbr, account_nbr, original_ltv_used, original_fico, current_fico, checked, 'ML' FROM review_ml
  UNION ALL
  SELECT account_nbr_0002, account_nbr_0002, final_ltv, original_fico, current_fico, manually_checked, 'IL'
  FROM review_il
)"""

CONSOLIDATED_CTE = f"""consolidated AS (
  SELECT min(acct_nbr) AS acct_nbr, min(loan_nbr_fmt) AS loan_nbr_fmt, orig_ltv, orig_fico, fico_curr,
         min(status) AS status, src_type_cd
  FROM conformed
  GROUP BY {m('acct_nbr')}, {m('loan_nbr_fmt')}, {m('status')}, orig_ltv, orig_fico, fico_curr, src_type_cd
)"""


def joined_cte(source: str = "open_loans") -> str:
    n = "o.loan_nbr_fmt"
    return f"""joined AS (
  SELECT o.*, pl.customer_key AS origination_key, pl.min_fico,
         emp.customer_key AS employee_key, emp.eltv AS employee_eltv, emp.ecltv AS employee_ecltv,
         plf.loan_key AS facts_key, plf.eltv, plf.ecltv,
         ip.short_nbr AS collateral_key, ip.guarantor_fico, ip.ltv_final,
         r.acct_nbr AS review_acct_nbr, r.src_type_cd AS review_src_type_cd, r.status AS review_status,
         r.orig_ltv AS review_orig_ltv, r.orig_fico AS review_orig_fico, r.fico_curr AS review_fico_curr
  FROM {source} o
  LEFT JOIN origination pl ON {m('pl.customer_key')} = {m(customer_key(n))}
  LEFT JOIN employee_loans emp ON {m('emp.customer_key')} = {m(customer_key(n))}
  LEFT JOIN loan_facts plf ON {m('plf.loan_key')} = {m(loan_key(n))}
  LEFT JOIN collateral ip ON {m('ip.short_nbr')} = {m(short_number(n))}
  LEFT JOIN consolidated r ON {m('r.acct_nbr')} = {m(review_key('o.src_type_cd', 'o.acct_nbr', n))}
)"""


RESOLVED_CTE = f"""resolved AS (
  SELECT date_key, src_type_cd, acct_nbr, loan_nbr_fmt, balance_sheet_category, orig_balance,
         fico_curr, lien_position, orig_dt,
         CASE WHEN {COMMERCIAL} THEN coalesce(guarantor_fico, min_fico) ELSE min_fico END AS orig_fico,
         CASE WHEN {COMMERCIAL} THEN ltv_final
              WHEN lien_position = 1 THEN CASE WHEN employee_key IS NOT NULL THEN employee_eltv ELSE eltv END
              ELSE CASE WHEN employee_key IS NOT NULL THEN employee_ecltv ELSE ecltv END END AS orig_ltv,
         review_status AS check_status,
         CASE WHEN review_acct_nbr IS NOT NULL THEN 'Y' ELSE 'N' END AS included,
         review_acct_nbr, review_src_type_cd, review_orig_ltv, review_orig_fico, review_fico_curr
  FROM joined
)"""

RECONCILED_CTE = """reconciled AS (
  SELECT date_key, src_type_cd, acct_nbr, loan_nbr_fmt, balance_sheet_category, orig_balance,
         coalesce(fico_curr, review_fico_curr) AS fico_curr, lien_position, orig_dt,
         coalesce(orig_fico, review_orig_fico) AS orig_fico,
         coalesce(orig_ltv, review_orig_ltv) AS orig_ltv,
         check_status, included
  FROM resolved
)"""

PORTFOLIO_SELECT = (
    "date_key, src_type_cd, acct_nbr, loan_nbr_fmt, balance_sheet_category, fico_curr, "
    "lien_position, orig_dt, orig_fico, orig_ltv, check_status, included"
)


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


def portfolio_ctes(date_key: int | None = DATE_KEY) -> str:
    """All CTEs up to ``reconciled`` for one month-end (or every month-end for None)."""
    return with_ctes(
        CONFORMED_CTE,
        CONSOLIDATED_CTE,
        open_loans_cte(date_key),
        joined_cte(),
        RESOLVED_CTE,
        RECONCILED_CTE,
    )
