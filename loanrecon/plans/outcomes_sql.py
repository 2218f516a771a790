"""DuckDB statements of the results of ``outcomes`` (see ``sql_common``)."""

from loanrecon.plans.sql_common import m, portfolio_ctes

_MONTH = "({0} // 10000 * 12 + {0} // 100 % 100)"

CREDIT_OUTCOMES_SQL = portfolio_ctes(None) + f""", endings AS (
  SELECT {m('src_type_cd')} AS s, {m('acct_nbr')} AS a, date_key AS d, min({m('status_description')}) AS status
  FROM ledger WHERE {m('status_description')} <> 'OPEN' GROUP BY ALL
), pairs AS (
  SELECT s, a, l.date_key, arg_min(status, d) AS outcome, min(d) AS outcome_date_key
  FROM (SELECT DISTINCT {m('src_type_cd')} AS s, {m('acct_nbr')} AS a, date_key FROM ledger) l JOIN endings USING (s, a)
  WHERE {_MONTH.format('d')} - {_MONTH.format('l.date_key')} BETWEEN 1 AND 12 GROUP BY ALL
), dates AS (SELECT DISTINCT date_key AS d FROM ledger)
SELECT r.date_key, src_type_cd, acct_nbr, loan_nbr_fmt, balance_sheet_category, fico_curr, lien_position, orig_dt,
       coalesce(orig_fico, review_orig_fico) AS orig_fico, coalesce(orig_ltv, review_orig_ltv) AS orig_ltv, outcome, outcome_date_key,
       (SELECT count(*) FROM dates WHERE {_MONTH.format('d')} - {_MONTH.format('r.date_key')} BETWEEN 1 AND 12) AS months_followed
FROM resolved r LEFT JOIN pairs p ON p.s = {m('src_type_cd')} AND p.a = {m('acct_nbr')} AND p.date_key = r.date_key
"""

LOSS_CURVES_SQL = f"""
WITH used AS (
  SELECT {m('src_type_cd')} AS s, {m('acct_nbr')} AS a, {m('status_description')} AS status, date_key, orig_dt FROM ledger
  WHERE {m('src_type_cd')} IN ('AFS', 'ML', 'IL') AND status_description IS NOT NULL
), loans AS (SELECT s, a, min(orig_dt) AS o FROM used GROUP BY s, a HAVING o IS NOT NULL),
aged AS (
  SELECT s, a, year(o) AS orig_year, {_MONTH.format('date_key')} - year(o) * 12 - month(o) AS age,
         bool_or(status <> 'OPEN') AS ends, bool_or(status = 'CHARGED OFF') AS charged
  FROM used JOIN loans USING (s, a) GROUP BY ALL HAVING age >= 0
), kept AS (
  SELECT * FROM aged x WHERE NOT EXISTS (SELECT 1 FROM aged y WHERE y.s = x.s AND y.a = x.a AND y.ends AND y.age < x.age)
), ages AS (
  SELECT orig_year, age, count(*) AS at_risk, count(*) FILTER (ends) AS ended, count(*) FILTER (charged) AS charged_off
  FROM kept GROUP BY ALL
), open_share AS (
  SELECT *, (SELECT product(1 - y.ended / y.at_risk) FROM ages y WHERE y.orig_year = x.orig_year AND y.age <= x.age) AS still_open FROM ages x
)
SELECT orig_year, CAST(age AS INT) AS age, at_risk, ended, charged_off, still_open,
       sum(charged_off / at_risk * coalesce(before, 1)) OVER (PARTITION BY orig_year ORDER BY age) AS charged_off_share
FROM (SELECT *, lag(still_open) OVER (PARTITION BY orig_year ORDER BY age) AS before FROM open_share)
"""
