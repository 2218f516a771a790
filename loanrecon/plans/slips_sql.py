"""DuckDB statement of the results of ``slips`` (see ``sql_common``), which compares every pair."""

from loanrecon.plans.follow_up_sql import RECOVER_ORPHAN_REVIEWS_SQL
from loanrecon.plans.sql_common import CONFORMED_CTE, CONSOLIDATED_CTE, m, open_loans_cte, review_key, with_ctes

_KEY = m(review_key("src_type_cd", "acct_nbr", "loan_nbr_fmt"))
# The typed text t and the loan's key k agree up to character i - 1; what follows tells the slip.
_SLIP = """CASE
    WHEN length(t) = length(k) + 1 AND substring(t, i + 1) = substring(k, i) THEN 'added'
    WHEN length(t) = length(k) - 1 AND substring(t, i) = substring(k, i + 1) THEN 'dropped'
    WHEN length(t) <> length(k) THEN NULL
    WHEN substring(t, i + 1) = substring(k, i + 1) THEN 'replaced'
    WHEN substring(t, i, 2) = reverse(substring(k, i, 2)) AND substring(t, i + 2) = substring(k, i + 2) THEN 'swapped' END"""

MISTYPED_REVIEWS_SQL = with_ctes(
    CONFORMED_CTE,
    CONSOLIDATED_CTE,
    open_loans_cte(),
    f"lost AS (SELECT * FROM ({RECOVER_ORPHAN_REVIEWS_SQL}) WHERE candidates = 0 AND acct_nbr IS NOT NULL)",
    f"""typed AS (SELECT DISTINCT {m('acct_nbr')} AS t FROM lost WHERE t NOT IN (
  SELECT {_KEY} FROM ledger WHERE {m('src_type_cd')} IN ('AFS', 'ML', 'IL') AND {_KEY} IS NOT NULL))""",
    f"loans AS (SELECT DISTINCT {_KEY} AS k FROM open_loans WHERE {_KEY} <> '00-00000000')",
    """pairs AS (SELECT t, k, 1 + length(list_aggregate(list_transform(range(1, least(length(t), length(k)) + 1),
    lambda n: CASE WHEN substring(t, 1, n) = substring(k, 1, n) THEN 'x' ELSE '' END), 'string_agg', '')) AS i
  FROM typed, loans WHERE abs(length(t) - length(k)) <= 1)""",
    f"found AS (SELECT t, k, {_SLIP} AS slip FROM pairs)",
) + f"""
SELECT l.* EXCLUDE (repaired_key, traced_by, candidates), k AS candidate_key, slip,
       EXISTS (SELECT 1 FROM consolidated c WHERE {m('c.acct_nbr')} = k) AS already_reviewed,
       (SELECT count(*) FROM found g WHERE g.t = f.t AND g.slip IS NOT NULL) AS candidates
FROM lost l JOIN found f ON f.t = {m('l.acct_nbr')} WHERE slip IS NOT NULL
"""
