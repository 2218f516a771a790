"""DuckDB statements of the scan queries' results (see ``sql_common``)."""

from loanrecon.plans.sql_common import DATE_KEY

SCAN_LEDGER_SQL = f"SELECT * FROM ledger WHERE date_key = {DATE_KEY}"

_S = "CAST(NULL AS VARCHAR)"
_D = "CAST(NULL AS DECIMAL(9,4))"
_I = "CAST(NULL AS INTEGER)"

SCAN_REVIEW_LISTS_SQL = f"""
SELECT 'AFS' AS list, account_nbr, bisys_nbr, {_S} AS account_nbr_0002, orig_ltv, {_D} AS original_ltv_used,
       {_D} AS final_ltv, original_fico, current_fico, check_flag, {_S} AS checked, {_S} AS manually_checked,
       comments
FROM review_afs
UNION ALL
SELECT 'ML', account_nbr, {_S}, {_S}, {_D}, original_ltv_used, {_D}, original_fico, current_fico, {_S}, checked,
       {_S}, comments
FROM review_ml
UNION ALL
SELECT 'IL', {_S}, {_S}, account_nbr_0002, {_D}, {_D}, final_ltv, original_fico, current_fico, {_S}, {_S},
       manually_checked, comments
FROM review_il
"""

SCAN_LOOKUPS_SQL = f"""
SELECT 'origination' AS lookup, customer_key AS lookup_key, min_fico, {_D} AS eltv, {_D} AS ecltv,
       {_I} AS guarantor_fico, {_D} AS ltv_final FROM origination
UNION ALL
SELECT 'loan_facts', loan_key, {_I}, eltv, ecltv, {_I}, {_D} FROM loan_facts
UNION ALL
SELECT 'employee_loans', customer_key, {_I}, eltv, ecltv, {_I}, {_D} FROM employee_loans
UNION ALL
SELECT 'collateral', short_nbr, {_I}, {_D}, {_D}, guarantor_fico, ltv_final FROM collateral
"""
