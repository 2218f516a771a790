"""DuckDB statement of the results of ``shared_keys`` (see ``sql_common``)."""

from loanrecon.plans.sql_common import customer_key, loan_key, m, open_loans_cte, short_number

_SIDES = (("origination", customer_key, "customer_key"), ("employee_loans", customer_key, "customer_key"),
          ("loan_facts", loan_key, "loan_key"), ("collateral", short_number, "short_nbr"))
_USES = " UNION ".join(
    f"SELECT {m('loan_nbr_fmt')} AS n, '{table}' AS lookup, {m(key('loan_nbr_fmt'))} AS k FROM open_loans "
    f"WHERE {m(key('loan_nbr_fmt'))} IN (SELECT {m(stored)} FROM {table})"
    for table, key, stored in _SIDES
)

SHARED_KEY_GROUPS_SQL = f"""
WITH RECURSIVE {open_loans_cte()}, uses AS ({_USES}),
pairs AS (SELECT DISTINCT a.n AS x, b.n AS y, lookup FROM uses a JOIN uses b USING (lookup, k) WHERE a.n <> b.n),
reached AS (SELECT DISTINCT x, x AS y FROM pairs UNION SELECT r.x, p.y FROM reached r JOIN pairs p ON p.x = r.y),
members AS (SELECT x AS loan_number, min(y) AS group_number, count(*) AS loan_numbers FROM reached GROUP BY x)
SELECT group_number, loan_number, loan_numbers,
       (SELECT count(DISTINCT lookup) FROM pairs WHERE x = loan_number) AS shared_lookups,
       (SELECT count(*) FROM open_loans WHERE {m('loan_nbr_fmt')} = loan_number) AS open_rows
FROM members
"""
