"""A small hand-made month-end whose reconciled result was worked out by hand.

All rows are invented for the tests. CRE, MF and SF stand for the
commercial real estate, multifamily and single-family categories.
"""

from datetime import date
from decimal import Decimal as D

from loanrecon.schemas import INPUT_SCHEMAS
from loanrecon.sources.readers import tables_from_frames

CRE, MF, SF = "Commercial Real Estate Mtgs", "Multifamily Mtgs 5+ Units", "Single Family Mtgs 1-4 Units"
OPENED = date(2015, 6, 1)
BAL = D("100000.00")


def _ledger(acct, src, n, cat, fico, lien, date_key=20171231, status="OPEN"):
    return (date_key, src, acct, n, cat, fico, lien, OPENED, status, BAL)


LEDGER = [
    _ledger("A01", "AFS", "01-10000001", CRE, 700, 1),
    _ledger("A02", "AFS", "01-10000002", MF, None, 1),
    _ledger("A03", "ML", "01-71234598", SF, 710, 1),
    _ledger("A04", "ML", "01-10000004", SF, 720, 1),
    _ledger("A05", "IL", "02-10000005", SF, 730, 2),
    _ledger("A06", "IL", "02-10000006", None, 740, None),
    _ledger("A07", "ML", "01-10000007", SF, None, 1),
    _ledger("A08", "AFS", None, SF, 750, 1),
    _ledger("A09", "ML", "01-10000009", SF, 760, 1, status="CLOSED"),
    _ledger("A10", "ML", "01-10000010", SF, 760, 1, date_key=20171130),
    _ledger("A11", "OTH", "01-10000011", SF, 760, 1),
    _ledger("A12", "ML", "01-10000012", SF, 770, 1, status="Open "),
]

ORIGINATION = [
    ("10000001", 650), ("10000002", 660), ("07123458", 670), ("71234598", 111),
    ("10000004", 680), ("10000005", 690), ("10000012", 601), ("10000012", 602),
]

LOAN_FACTS = [
    ("01-10000001", D(11), D(12)), ("01-10000002", D(21), D(22)), ("01-07123458", D(80), D(85)),
    ("01-10000004", D(41), D(42)), ("02-10000005", D(51), D(52)), ("02-10000006", D(61), D(62)),
    ("01-10000012", D(70), D(75)),
]

EMPLOYEE_LOANS = [("10000004", None, D(44)), ("10000005", D(55), D(56))]

COLLATERAL = [("10000001", 780, D(65)), ("10000002", None, None), ("71234598", 799, D(99))]

REVIEW_AFS = [
    ("A01", "01-10000001", D(90), 600, 610, "OK", None),
    ("A01", "01-10000001", D(90), 600, 610, "OK", "entered twice"),
    ("A02", "01-10000002", D(72), 620, 630, "OK", None),
    ("A08", None, D(88), 640, 645, "OK", None),
    ("Z99", None, D(1), 1, 1, "OK", None),
]

REVIEW_ML = [
    ("01-71234598", None, None, None, "OK", None),
    ("02-10000006", D(66), 606, 616, "OK", None),
    ("01-10000007", D(77), None, 707, "FIRST", None),
    ("01-10000007", D(78), 708, 718, "SECOND", None),
    ("01-10000009", D(9), 9, 9, "OK", None),
]

REVIEW_IL = [("02-10000005", D(5), 505, 515, None, None)]

ROWS = {
    "ledger": LEDGER,
    "origination": ORIGINATION,
    "loan_facts": LOAN_FACTS,
    "employee_loans": EMPLOYEE_LOANS,
    "collateral": COLLATERAL,
    "review_afs": REVIEW_AFS,
    "review_ml": REVIEW_ML,
    "review_il": REVIEW_IL,
}

# acct_nbr, fico_curr, orig_fico, orig_ltv, check_status, included
RECONCILED = [
    ("A01", 700, 780, D(65), "OK", "Y"),
    ("A02", 630, 660, D(72), "OK", "Y"),
    ("A03", 710, 670, D(80), "OK", "Y"),
    ("A04", 720, 680, None, None, "N"),
    ("A05", 730, 690, D(56), None, "Y"),
    ("A06", 740, 606, D(62), "OK", "Y"),
    ("A07", 707, None, D(77), "FIRST", "Y"),
    ("A07", 718, 708, D(78), "SECOND", "Y"),
    ("A08", 750, 640, D(88), "OK", "Y"),
    ("A12", 770, 601, D(70), None, "N"),
    ("A12", 770, 602, D(70), None, "N"),
]

# The same rows before the backfill from reviews.
ENRICHED = [
    ("A01", 700, 780, D(65), "OK", "Y"),
    ("A02", None, 660, None, "OK", "Y"),
    ("A03", 710, 670, D(80), "OK", "Y"),
    ("A04", 720, 680, None, None, "N"),
    ("A05", 730, 690, D(56), None, "Y"),
    ("A06", 740, None, D(62), "OK", "Y"),
    ("A07", None, None, None, "FIRST", "Y"),
    ("A07", None, None, None, "SECOND", "Y"),
    ("A08", 750, None, None, "OK", "Y"),
    ("A12", 770, 601, D(70), None, "N"),
    ("A12", 770, 602, D(70), None, "N"),
]


def frames(spark, overrides=None):
    rows = {**ROWS, **(overrides or {})}
    return {name: spark.createDataFrame(r, INPUT_SCHEMAS[name]) for name, r in rows.items()}


def golden_tables(spark, overrides=None):
    return tables_from_frames(spark, frames(spark, overrides))


def write_golden(spark, folder, overrides=None):
    """Store the golden inputs as ``<name>.parquet`` under ``folder``."""
    for name, df in frames(spark, overrides).items():
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
