"""DuckDB statements of the results of ``follow_up`` (see ``sql_common``)."""

from loanrecon.plans.diagnostics_sql import OPEN_RK
from loanrecon.plans.reviews_sql import REVIEW_SELECT
from loanrecon.plans.sql_common import CONFORMED_CTE, CONSOLIDATED_CTE, m, open_loans_cte, review_key, with_ctes

NONE = "'00-00000000'"

REVIEW_AGE_SQL = with_ctes(
    CONFORMED_CTE,
    CONSOLIDATED_CTE,
    f"""loans AS (
  SELECT {m(review_key('src_type_cd', 'acct_nbr', 'loan_nbr_fmt'))} AS rk, min(orig_dt) AS orig_dt,
         max(date_key) FILTER ({m('status_description')} = 'OPEN') AS last_open
  FROM ledger WHERE date_key <= 20171231 AND {m('src_type_cd')} IN ('AFS', 'ML', 'IL') GROUP BY 1)""",
) + f"""
SELECT c.*, l.orig_dt,
       CASE WHEN l.orig_dt IS NOT NULL THEN
         (SELECT count(*) FROM range(DATE '1900-01-01', DATE '2018-01-01', INTERVAL 1 MONTH) r(first)
          WHERE last_day(first) > l.orig_dt) END AS month_ends,
       l.last_open, coalesce(l.last_open = 20171231, false) AS still_open
FROM (SELECT {REVIEW_SELECT} FROM consolidated c) c LEFT JOIN loans l ON l.rk = {m('c.acct_nbr')}
"""

RECOVER_ORPHAN_REVIEWS_SQL = with_ctes(
    CONFORMED_CTE,
    CONSOLIDATED_CTE,
    open_loans_cte(),
    f"loans AS (SELECT {OPEN_RK} AS rk, {m('o.loan_nbr_fmt')} AS number FROM open_loans o)",
    f"""orphans AS (SELECT row_number() OVER () AS id, {REVIEW_SELECT} FROM consolidated c
  WHERE NOT EXISTS (SELECT 1 FROM loans WHERE rk = {m('c.acct_nbr')}))""",
    f"""traces AS (
  SELECT id, 1 AS rule, rk FROM orphans JOIN loans ON ltrim({m('acct_nbr')}, '0') = ltrim(rk, '0')
  WHERE {m('acct_nbr')} <> {NONE} AND rk <> {NONE}
  UNION ALL
  SELECT id, 2, rk FROM orphans JOIN loans ON {m('loan_nbr_fmt')} = number WHERE number <> {NONE} AND rk IS NOT NULL)""",
    """best AS (SELECT id, rule, count(DISTINCT rk) AS n, min(rk) AS rk FROM traces GROUP BY id, rule
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY rule) = 1)""",
) + """
SELECT o.* EXCLUDE (id), CASE WHEN n = 1 THEN rk END AS repaired_key,
       CASE rule WHEN 1 THEN 'zeros' WHEN 2 THEN 'loan number' END AS traced_by, coalesce(n, 0) AS candidates
FROM orphans o LEFT JOIN best USING (id)
"""

REVIEW_SAMPLE_SQL = with_ctes(
    CONFORMED_CTE,
    CONSOLIDATED_CTE,
    open_loans_cte(),
    f"""pool AS (
  SELECT {m('o.src_type_cd')} AS source, {OPEN_RK} AS review_key, min({m('o.balance_sheet_category')}) AS category
  FROM open_loans o GROUP BY 1, 2)""",
    f"""ranked AS (
  SELECT *, count(*) OVER (PARTITION BY source, category) AS candidates,
         row_number() OVER (PARTITION BY source, category ORDER BY sha256('20171231|' || source || '|' || review_key)) AS place
  FROM pool p WHERE review_key <> {NONE} AND NOT EXISTS (SELECT 1 FROM consolidated c WHERE {m('c.acct_nbr')} = p.review_key))""",
) + """
SELECT source, review_key, category AS balance_sheet_category, candidates, (candidates * 3 + 9) // 10 AS drawn
FROM ranked WHERE place <= (candidates * 3 + 9) // 10
"""

_TEXTS = ("src_type_cd", "acct_nbr", "loan_nbr_fmt", "balance_sheet_category", "status_description")
_STATE = "a, b, c, d, lien_position, orig_dt, e, orig_balance"
LOAN_HISTORY_SQL = f"""
WITH rows_of AS (
  SELECT *, {', '.join(f'{m(t)} AS {k}' for t, k in zip(_TEXTS, 'abcde'))}, dense_rank() OVER (ORDER BY date_key) AS nth
  FROM ledger WHERE date_key IS NOT NULL
), runs AS (
  SELECT *, nth - dense_rank() OVER (PARTITION BY {_STATE} ORDER BY nth) AS run FROM rows_of
)
SELECT min(src_type_cd) AS src_type_cd, min(acct_nbr) AS acct_nbr, min(loan_nbr_fmt) AS loan_nbr_fmt,
       min(balance_sheet_category) AS balance_sheet_category, lien_position, orig_dt,
       min(status_description) AS status_description, orig_balance, min(date_key) AS valid_from, max(date_key) AS valid_to
FROM runs GROUP BY {_STATE}, run
"""
