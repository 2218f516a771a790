"""DuckDB statements of the checks' results (see ``sql_common``)."""

from loanrecon.plans.reviews_sql import REVIEW_SELECT
from loanrecon.plans.sql_common import (
    CONFORMED_CTE,
    CONSOLIDATED_CTE,
    PORTFOLIO_SELECT,
    customer_key,
    joined_cte,
    loan_key,
    m,
    open_loans_cte,
    portfolio_ctes,
    review_key,
    short_number,
    with_ctes,
    RESOLVED_CTE,
)
from loanrecon.plans.steps_sql import JOINED_REVIEWS_CTE

LEDGER_ALL = (
    "date_key, src_type_cd, acct_nbr, loan_nbr_fmt, balance_sheet_category, fico_curr, lien_position, "
    "orig_dt, status_description, orig_balance"
)
OPEN_RK = m(review_key("o.src_type_cd", "o.acct_nbr", "o.loan_nbr_fmt"))

ORPHAN_REVIEWS_SQL = with_ctes(CONFORMED_CTE, CONSOLIDATED_CTE, open_loans_cte()) + f"""
SELECT {REVIEW_SELECT} FROM consolidated c
WHERE NOT EXISTS (SELECT 1 FROM open_loans o WHERE {OPEN_RK} = {m('c.acct_nbr')})
"""

REVIEW_CONFLICTS_SQL = with_ctes(CONFORMED_CTE, CONSOLIDATED_CTE, open_loans_cte()) + f"""
SELECT p.review_key, p.reviews, p.statuses, coalesce(o.n, 0) AS open_rows
FROM (
  SELECT {m('acct_nbr')} AS review_key, count(*) AS reviews,
         count(DISTINCT {m('status')}) + max(CASE WHEN status IS NULL THEN 1 ELSE 0 END) AS statuses
  FROM consolidated WHERE acct_nbr IS NOT NULL GROUP BY 1
) p
LEFT JOIN (SELECT {OPEN_RK} AS k, count(*) AS n FROM open_loans o GROUP BY 1) o ON o.k = p.review_key
WHERE p.reviews >= 2
"""

CROSS_SOURCE_REVIEWS_SQL = with_ctes(CONFORMED_CTE, CONSOLIDATED_CTE, open_loans_cte(), JOINED_REVIEWS_CTE) + f"""
SELECT date_key, acct_nbr, loan_nbr_fmt, src_type_cd AS loan_source, review_src_type_cd AS review_source,
       review_status
FROM joined_reviews
WHERE review_acct_nbr IS NOT NULL AND {m('src_type_cd')} IS DISTINCT FROM review_src_type_cd
"""

KEY_COLLISIONS_SQL = with_ctes(
    open_loans_cte(),
    "nums AS (SELECT DISTINCT loan_nbr_fmt FROM open_loans WHERE loan_nbr_fmt IS NOT NULL)",
    "pairs AS ("
    + " UNION ALL ".join(
        f"SELECT '{kind}' AS key_kind, {m(fn('loan_nbr_fmt'))} AS derived_key, {m('loan_nbr_fmt')} AS mn FROM nums"
        for kind, fn in (("customer_key", customer_key), ("loan_key", loan_key), ("short_number", short_number))
    )
    + ")",
) + """
SELECT key_kind, derived_key, count(DISTINCT mn) AS loan_numbers FROM pairs
GROUP BY key_kind, derived_key HAVING count(DISTINCT mn) >= 2
"""

LEDGER_DUPLICATES_SQL = f"SELECT {LEDGER_ALL}, count(*) AS copies FROM ledger GROUP BY ALL HAVING count(*) >= 2"

LEDGER_RESTATEMENTS_SQL = f"""
SELECT date_key, acct_nbr, count(*) AS versions, CAST(sum(copies) AS BIGINT) AS rows
FROM (SELECT {LEDGER_ALL}, count(*) AS copies FROM ledger GROUP BY ALL)
GROUP BY date_key, acct_nbr HAVING count(*) >= 2
"""

COUNTS_CTES = [
    f"orig_n AS (SELECT {m('customer_key')} AS k, count(*) AS n FROM origination GROUP BY 1)",
    f"facts_n AS (SELECT {m('loan_key')} AS k, count(*) AS n FROM loan_facts GROUP BY 1)",
    f"emp_n AS (SELECT {m('customer_key')} AS k, count(*) AS n FROM employee_loans GROUP BY 1)",
    f"coll_n AS (SELECT {m('short_nbr')} AS k, count(*) AS n FROM collateral GROUP BY 1)",
    f"rev_n AS (SELECT {m('acct_nbr')} AS k, count(*) AS n FROM consolidated WHERE acct_nbr IS NOT NULL GROUP BY 1)",
]


def _keyed(source: str) -> str:
    n = "loan_nbr_fmt"
    return (
        f"SELECT *, {m(customer_key(n))} AS ck, {m(loan_key(n))} AS lk, {m(short_number(n))} AS sk, "
        f"{m(review_key('src_type_cd', 'acct_nbr', n))} AS rk FROM {source}"
    )


COUNTED_JOINS = """
LEFT JOIN orig_n a ON a.k = g.ck LEFT JOIN facts_n b ON b.k = g.lk LEFT JOIN emp_n c ON c.k = g.ck
LEFT JOIN coll_n d ON d.k = g.sk LEFT JOIN rev_n e ON e.k = g.rk
"""

LOOKUP_FANOUT_SQL = with_ctes(
    CONFORMED_CTE,
    CONSOLIDATED_CTE,
    open_loans_cte(),
    *COUNTS_CTES,
    "grp AS (SELECT src_type_cd, acct_nbr, loan_nbr_fmt, count(*) AS ledger_rows FROM open_loans GROUP BY ALL)",
    f"g AS ({_keyed('grp')})",
) + f"""
SELECT * FROM (
  SELECT src_type_cd, acct_nbr, loan_nbr_fmt, ledger_rows,
         coalesce(a.n, 0) AS origination_matches, coalesce(b.n, 0) AS facts_matches,
         coalesce(c.n, 0) AS employee_matches, coalesce(d.n, 0) AS collateral_matches,
         coalesce(e.n, 0) AS review_matches,
         ledger_rows * greatest(coalesce(a.n, 0), 1) * greatest(coalesce(b.n, 0), 1)
           * greatest(coalesce(c.n, 0), 1) * greatest(coalesce(d.n, 0), 1)
           * greatest(coalesce(e.n, 0), 1) AS result_rows
  FROM g {COUNTED_JOINS}
) WHERE result_rows > 1
"""

LOOKUP_COVERAGE_SQL = with_ctes(
    CONFORMED_CTE,
    CONSOLIDATED_CTE,
    open_loans_cte(),
    *COUNTS_CTES,
    f"g AS ({_keyed('open_loans')})",
    f"""per_row AS (
  SELECT {m('src_type_cd')} AS source, ck, lk, sk, rk, coalesce(a.n, 0) AS n_orig, coalesce(b.n, 0) AS n_facts,
         coalesce(c.n, 0) AS n_emp, coalesce(d.n, 0) AS n_coll, coalesce(e.n, 0) AS n_rev
  FROM g {COUNTED_JOINS}
)""",
    """long AS (
  SELECT source, 'origination' AS lookup, n_orig > 0 AS hit, ck IS NULL AS nullk FROM per_row UNION ALL
  SELECT source, 'loan_facts', n_facts > 0, lk IS NULL FROM per_row UNION ALL
  SELECT source, 'employee_loans', n_emp > 0, ck IS NULL FROM per_row UNION ALL
  SELECT source, 'collateral', n_coll > 0, sk IS NULL FROM per_row UNION ALL
  SELECT source, 'reviews', n_rev > 0, rk IS NULL FROM per_row
)""",
    """grid AS (
  SELECT s.source, l.lookup FROM (VALUES ('AFS'), ('ML'), ('IL')) s(source),
  (VALUES ('origination'), ('loan_facts'), ('employee_loans'), ('collateral'), ('reviews')) l(lookup)
)""",
) + """
SELECT grid.source, grid.lookup, count(long.lookup) AS open_rows,
       CAST(coalesce(sum(CASE WHEN long.hit THEN 1 ELSE 0 END), 0) AS BIGINT) AS matched_rows,
       CAST(coalesce(sum(CASE WHEN long.nullk THEN 1 ELSE 0 END), 0) AS BIGINT) AS null_key_rows
FROM grid LEFT JOIN long ON long.source = grid.source AND long.lookup = grid.lookup
GROUP BY grid.source, grid.lookup
"""

REVIEW_DISCREPANCIES_SQL = with_ctes(
    CONFORMED_CTE, CONSOLIDATED_CTE, open_loans_cte(), joined_cte(), RESOLVED_CTE
) + " UNION ALL ".join(
    f"""SELECT date_key, src_type_cd, acct_nbr, loan_nbr_fmt, check_status, '{attr}' AS attribute,
       CAST({attr} AS DECIMAL(9,4)) AS system_value, CAST({rev} AS DECIMAL(9,4)) AS review_value
FROM resolved WHERE included = 'Y' AND {attr} IS NOT NULL AND {rev} IS NOT NULL
  AND CAST({attr} AS DECIMAL(9,4)) <> CAST({rev} AS DECIMAL(9,4))"""
    for attr, rev in (("fico_curr", "review_fico_curr"), ("orig_fico", "review_orig_fico"), ("orig_ltv", "review_orig_ltv"))
)

REPORT_SUMMARY_SQL = portfolio_ctes() + f"""
, rep AS (SELECT {m('src_type_cd')} AS report, {PORTFOLIO_SELECT} FROM reconciled WHERE included = 'Y')
SELECT g.report,
       (SELECT count(*) FROM rep WHERE rep.report = g.report) AS rows,
       (SELECT count(DISTINCT acct_nbr) FROM rep WHERE rep.report = g.report) AS accounts,
       (SELECT count(*) FROM open_loans o WHERE {m('o.src_type_cd')} = g.report) AS open_loans,
       (SELECT count(*) FROM rep WHERE rep.report = g.report
          AND (fico_curr IS NULL OR orig_fico IS NULL OR orig_ltv IS NULL)) AS gaps
FROM (VALUES ('AFS'), ('ML'), ('IL')) g(report)
"""

PLACEHOLDER_LOANS_SQL = with_ctes(open_loans_cte(None)) + f"""
SELECT date_key, source, CAST(sum(n) AS BIGINT) AS placeholder_rows,
       count(DISTINCT acct_nbr) AS accounts, sum(orig_balance) AS balance
FROM (
  SELECT date_key, {m('src_type_cd')} AS source, acct_nbr, orig_balance, count(*) AS n
  FROM open_loans WHERE {m('loan_nbr_fmt')} = '00-00000000' GROUP BY ALL
)
GROUP BY 1, 2
"""

_STATUS_CLASS = (
    "CASE WHEN status IS NULL OR trim(status) = '' THEN 'missing' "
    f"WHEN {m('status')} IN ('OK', 'CHECKED', 'YES', 'Y') THEN 'passed' "
    f"WHEN {m('status')} IN ('NO', 'N', 'EXCEPTION') THEN 'failed' "
    f"WHEN {m('status')} IN ('RECHECK') THEN 'pending' ELSE 'other' END"
)

REVIEW_STATUS_CLASSES_SQL = with_ctes(CONFORMED_CTE, CONSOLIDATED_CTE) + f"""
SELECT src_type_cd AS list, {_STATUS_CLASS} AS status_class, count(*) AS reviews,
       count(DISTINCT status) AS spellings
FROM consolidated GROUP BY 1, 2
"""

REVIEW_COVERAGE_BY_CATEGORY_SQL = with_ctes(CONFORMED_CTE, CONSOLIDATED_CTE, open_loans_cte()) + f"""
SELECT {m('src_type_cd')} AS source, {m('balance_sheet_category')} AS category, count(*) AS open_rows,
       CAST(sum(CASE WHEN EXISTS (SELECT 1 FROM consolidated c WHERE {m('c.acct_nbr')} = {OPEN_RK})
                THEN 1 ELSE 0 END) AS BIGINT) AS reviewed_rows
FROM open_loans o GROUP BY 1, 2
"""

ATTRIBUTE_CHANGES_SQL = portfolio_ctes(None) + f"""
SELECT * FROM (
  SELECT source, acct_nbr, count(*) AS month_ends, count(DISTINCT ficos) AS fico_values,
         count(DISTINCT ltvs) AS ltv_values, min(date_key) AS first_date_key, max(date_key) AS last_date_key
  FROM (
    SELECT {m('src_type_cd')} AS source, acct_nbr, date_key,
           list(DISTINCT orig_fico ORDER BY orig_fico) FILTER (orig_fico IS NOT NULL) AS ficos,
           list(DISTINCT orig_ltv ORDER BY orig_ltv) FILTER (orig_ltv IS NOT NULL) AS ltvs
    FROM reconciled GROUP BY 1, 2, 3
  ) GROUP BY 1, 2
) WHERE fico_values > 1 OR ltv_values > 1
"""

CREDIT_PROFILE_SQL = portfolio_ctes() + f"""
SELECT {m('src_type_cd')} AS source,
       CASE WHEN orig_ltv IS NULL THEN 'missing' WHEN orig_ltv <= 60 THEN '<=60' WHEN orig_ltv <= 80 THEN '60-80'
            WHEN orig_ltv <= 90 THEN '80-90' WHEN orig_ltv <= 100 THEN '90-100' ELSE '>100' END AS ltv_band,
       CASE WHEN orig_fico IS NULL THEN 'missing' WHEN orig_fico >= 740 THEN '>=740'
            WHEN orig_fico >= 680 THEN '680-739' WHEN orig_fico >= 620 THEN '620-679' ELSE '<620' END AS fico_band,
       count(*) AS rows, count(DISTINCT acct_nbr) AS accounts,
       CAST(sum(CASE WHEN included = 'Y' THEN 1 ELSE 0 END) AS BIGINT) AS reviewed_rows
FROM reconciled GROUP BY 1, 2, 3
"""

_MONTH = "((date_key // 10000) * 12 + (date_key // 100) % 100)"

MONTH_END_MOVEMENT_SQL = portfolio_ctes(None) + f""",
rev AS (SELECT DISTINCT {m('src_type_cd')} AS source, acct_nbr, date_key FROM reconciled WHERE included = 'Y'),
opn AS (SELECT DISTINCT {m('src_type_cd')} AS source, acct_nbr, date_key FROM open_loans),
snap AS (SELECT DISTINCT date_key, {_MONTH} AS month FROM ledger),
pairs AS (
  SELECT s.date_key, p.date_key AS previous_date_key FROM snap s LEFT JOIN snap p ON p.month = s.month - 1
),
cur AS (
  SELECT r.source, r.date_key,
         EXISTS (SELECT 1 FROM pairs pp JOIN rev q ON q.date_key = pp.previous_date_key
                 WHERE pp.date_key = r.date_key AND q.source = r.source AND q.acct_nbr = r.acct_nbr) AS was
  FROM rev r
),
gone AS (
  SELECT q.source, pp.date_key,
         EXISTS (SELECT 1 FROM opn o
                 WHERE o.source = q.source AND o.acct_nbr = q.acct_nbr AND o.date_key = pp.date_key) AS still_open
  FROM rev q JOIN pairs pp ON q.date_key = pp.previous_date_key
  WHERE NOT EXISTS (SELECT 1 FROM rev r
                    WHERE r.source = q.source AND r.acct_nbr = q.acct_nbr AND r.date_key = pp.date_key)
),
counts AS (
  SELECT source, date_key, count(*) AS reviewed_accounts, count(*) FILTER (WHERE NOT was) AS entered,
         count(*) FILTER (WHERE was) AS stayed, 0 AS exited, 0 AS exited_still_open
  FROM cur GROUP BY 1, 2
  UNION ALL
  SELECT source, date_key, 0, 0, 0, count(*), count(*) FILTER (WHERE still_open) FROM gone GROUP BY 1, 2
)
SELECT c.source, c.date_key, p.previous_date_key,
       CAST(sum(reviewed_accounts) AS BIGINT) AS reviewed_accounts, CAST(sum(entered) AS BIGINT) AS entered,
       CAST(sum(stayed) AS BIGINT) AS stayed, CAST(sum(exited) AS BIGINT) AS exited,
       CAST(sum(exited_still_open) AS BIGINT) AS exited_still_open
FROM counts c LEFT JOIN pairs p ON p.date_key = c.date_key
GROUP BY 1, 2, 3
"""
