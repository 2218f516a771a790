"""DuckDB statements of the storing jobs' returned rows (see ``sql_common``)."""

from loanrecon.plans.reviews_sql import DONORS_CTE
from loanrecon.plans.sql_common import PORTFOLIO_SELECT, m, portfolio_ctes, review_key

# The month-end job, the round trip and the streamed maintenance all return
# the reconciled portfolio of the month-end.
MONTH_END_RECONCILIATION_SQL = portfolio_ctes() + f"SELECT {PORTFOLIO_SELECT} FROM reconciled"
MATERIALIZE_ROUNDTRIP_SQL = MONTH_END_RECONCILIATION_SQL
REVIEW_STREAM_RECONCILIATION_SQL = MONTH_END_RECONCILIATION_SQL

RERUN_OVERWRITE_SQL = portfolio_ctes(None) + (
    f"SELECT {PORTFOLIO_SELECT} FROM reconciled WHERE date_key IN (20171130, 20171231)"
)

BACKFILL_NULLS_SQL = portfolio_ctes() + f""", {DONORS_CTE}
SELECT r.date_key, r.src_type_cd, r.acct_nbr, r.loan_nbr_fmt, r.balance_sheet_category,
       coalesce(r.fico_curr, d.fico_curr) AS fico_curr, r.lien_position, r.orig_dt,
       coalesce(r.orig_fico, d.orig_fico) AS orig_fico, coalesce(r.orig_ltv, d.orig_ltv) AS orig_ltv,
       r.check_status, r.included
FROM resolved r LEFT JOIN donors d
  ON d.review_key = {m(review_key('r.src_type_cd', 'r.acct_nbr', 'r.loan_nbr_fmt'))}
"""

MERGE_REVIEW_BACKFILL_SQL = BACKFILL_NULLS_SQL
