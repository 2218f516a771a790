"""DuckDB statements of the review queries' results (see ``sql_common``)."""

from loanrecon.plans.sql_common import CONFORMED_CTE, CONSOLIDATED_CTE, m, with_ctes

REVIEW_SELECT = "acct_nbr, loan_nbr_fmt, orig_ltv, orig_fico, fico_curr, status, src_type_cd"

CONFORM_REVIEWS_SQL = with_ctes(CONFORMED_CTE) + f"SELECT {REVIEW_SELECT} FROM conformed"

UNION_REVIEWS_SQL = with_ctes(CONFORMED_CTE) + f"SELECT DISTINCT {REVIEW_SELECT} FROM conformed"

CONSOLIDATE_REVIEWS_SQL = with_ctes(CONFORMED_CTE, CONSOLIDATED_CTE) + f"SELECT {REVIEW_SELECT} FROM consolidated"

DONORS_CTE = f"""donors AS (
  SELECT review_key, orig_ltv, orig_fico, fico_curr FROM (
    SELECT {m('acct_nbr')} AS review_key, orig_ltv, orig_fico, fico_curr,
           row_number() OVER (PARTITION BY {m('acct_nbr')}
                              ORDER BY orig_ltv ASC NULLS LAST, orig_fico ASC NULLS LAST,
                                       fico_curr ASC NULLS LAST) AS rn
    FROM consolidated WHERE acct_nbr IS NOT NULL
  ) WHERE rn = 1
)"""

REVIEW_DONORS_SQL = with_ctes(CONFORMED_CTE, CONSOLIDATED_CTE, DONORS_CTE) + (
    "SELECT review_key, orig_ltv, orig_fico, fico_curr FROM donors"
)

# Streams of the review lists end in the same consolidated list.
REVIEW_STREAM_CONSOLIDATION_SQL = CONSOLIDATE_REVIEWS_SQL
