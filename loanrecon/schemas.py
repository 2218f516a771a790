"""Declared schemas of the inputs and of the derived tables.

Identifiers are strings everywhere: leading zeros and trailing spaces carry
meaning. LTVs are percentages held as decimal(9,4).
"""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

LTV = DecimalType(9, 4)
MONEY = DecimalType(15, 2)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


LEDGER = _struct(
    ("date_key", IntegerType()),
    ("src_type_cd", StringType()),
    ("acct_nbr", StringType()),
    ("loan_nbr_fmt", StringType()),
    ("balance_sheet_category", StringType()),
    ("fico_curr", IntegerType()),
    ("lien_position", IntegerType()),
    ("orig_dt", DateType()),
    ("status_description", StringType()),
    ("orig_balance", MONEY),
)

ORIGINATION = _struct(("customer_key", StringType()), ("min_fico", IntegerType()))

LOAN_FACTS = _struct(("loan_key", StringType()), ("eltv", LTV), ("ecltv", LTV))

EMPLOYEE_LOANS = _struct(("customer_key", StringType()), ("eltv", LTV), ("ecltv", LTV))

COLLATERAL = _struct(
    ("short_nbr", StringType()),
    ("guarantor_fico", IntegerType()),
    ("ltv_final", LTV),
)

REVIEW_AFS = _struct(
    ("account_nbr", StringType()),
    ("bisys_nbr", StringType()),
    ("orig_ltv", LTV),
    ("original_fico", IntegerType()),
    ("current_fico", IntegerType()),
    ("check_flag", StringType()),
    ("comments", StringType()),
)

REVIEW_ML = _struct(
    ("account_nbr", StringType()),
    ("original_ltv_used", LTV),
    ("original_fico", IntegerType()),
    ("current_fico", IntegerType()),
    ("checked", StringType()),
    ("comments", StringType()),
)

REVIEW_IL = _struct(
    ("account_nbr_0002", StringType()),
    ("final_ltv", LTV),
    ("original_fico", IntegerType()),
    ("current_fico", IntegerType()),
    ("manually_checked", StringType()),
    ("comments", StringType()),
)

INPUT_SCHEMAS = {
    "ledger": LEDGER,
    "origination": ORIGINATION,
    "loan_facts": LOAN_FACTS,
    "employee_loans": EMPLOYEE_LOANS,
    "collateral": COLLATERAL,
    "review_afs": REVIEW_AFS,
    "review_ml": REVIEW_ML,
    "review_il": REVIEW_IL,
}

REVIEWS = _struct(
    ("acct_nbr", StringType()),
    ("loan_nbr_fmt", StringType()),
    ("orig_ltv", LTV),
    ("orig_fico", IntegerType()),
    ("fico_curr", IntegerType()),
    ("status", StringType()),
    ("src_type_cd", StringType()),
)

PORTFOLIO = _struct(
    ("date_key", IntegerType()),
    ("src_type_cd", StringType()),
    ("acct_nbr", StringType()),
    ("loan_nbr_fmt", StringType()),
    ("balance_sheet_category", StringType()),
    ("fico_curr", IntegerType()),
    ("lien_position", IntegerType()),
    ("orig_dt", DateType()),
    ("orig_fico", IntegerType()),
    ("orig_ltv", LTV),
    ("check_status", StringType()),
    ("included", StringType()),
)

PORTFOLIO_COLUMNS = [f.name for f in PORTFOLIO]
REVIEW_COLUMNS = [f.name for f in REVIEWS]
LEDGER_COLUMNS = [f.name for f in LEDGER]
