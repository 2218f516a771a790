"""DuckDB statements of the portfolio queries' results (see ``sql_common``)."""

from loanrecon.plans.sql_common import PORTFOLIO_SELECT, m, portfolio_ctes

PORTFOLIO_ENRICHED_SQL = portfolio_ctes() + f"SELECT {PORTFOLIO_SELECT} FROM resolved"

PORTFOLIO_RECONCILED_SQL = portfolio_ctes() + f"SELECT {PORTFOLIO_SELECT} FROM reconciled"

REVIEWED_LOANS_SQL = portfolio_ctes() + f"SELECT {PORTFOLIO_SELECT} FROM reconciled WHERE included = 'Y'"


def _report(source: str) -> str:
    return (
        portfolio_ctes()
        + f"SELECT {PORTFOLIO_SELECT} FROM reconciled WHERE included = 'Y' AND {m('src_type_cd')} = '{source}'"
    )


REPORT_AFS_SQL = _report("AFS")
REPORT_ML_SQL = _report("ML")
REPORT_IL_SQL = _report("IL")

SPLIT_REPORTS_SQL = (
    portfolio_ctes()
    + f"SELECT {m('src_type_cd')} AS report, {PORTFOLIO_SELECT} FROM reconciled WHERE included = 'Y'"
)

WITH_ORIG_BALANCE_SQL = portfolio_ctes() + (
    "SELECT date_key, src_type_cd, acct_nbr, loan_nbr_fmt, balance_sheet_category, orig_balance, fico_curr, "
    "lien_position, orig_dt, orig_fico, orig_ltv, check_status, included FROM reconciled"
)

CATEGORY_FILTER_SQL = portfolio_ctes() + (
    f"SELECT {PORTFOLIO_SELECT} FROM reconciled WHERE {m('balance_sheet_category')} IN ("
    "'COMMERCIAL REAL ESTATE MTGS', 'CONSTRUCTION LOANS', 'HOME EQUITY LINES OF CREDIT', 'INVESTOR', "
    "'LOANS HELD FOR SALE', 'MF / COMM''L CONSTRUCTION', 'MULTIFAMILY MTGS 5+ UNITS', "
    "'SFR CONSTRUCTION LOANS', 'SINGLE FAMILY MTGS 1-4 UNITS')"
)

UNMATCHED_STATUS_SQL = portfolio_ctes() + (
    "SELECT date_key, src_type_cd, acct_nbr, loan_nbr_fmt, balance_sheet_category, fico_curr, lien_position, "
    "orig_dt, orig_fico, orig_ltv, CASE WHEN included = 'N' THEN 'NA' ELSE check_status END AS check_status, "
    "included FROM reconciled"
)

ATTRIBUTE_GAPS_SQL = portfolio_ctes() + (
    f"SELECT {PORTFOLIO_SELECT} FROM reconciled "
    "WHERE fico_curr IS NULL OR orig_fico IS NULL OR orig_ltv IS NULL"
)

ORDER_PORTFOLIO_SQL = portfolio_ctes() + (
    f"SELECT {PORTFOLIO_SELECT}, rank() OVER (ORDER BY {m('src_type_cd')} ASC NULLS FIRST, "
    f"{m('balance_sheet_category')} ASC NULLS FIRST, orig_ltv DESC NULLS LAST) AS sort_rank "
    "FROM reconciled ORDER BY sort_rank"
)

RECONCILE_ALL_MONTH_ENDS_SQL = portfolio_ctes(None) + f"SELECT {PORTFOLIO_SELECT} FROM reconciled"
