"""Tagged views of the raw inputs, read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrecon.config import DEFAULT_CONFIG, ReconConfig
from loanrecon.sources.readers import LoanTables

REVIEW_LIST_COLUMNS = [
    "account_nbr", "bisys_nbr", "account_nbr_0002", "orig_ltv", "original_ltv_used", "final_ltv",
    "original_fico", "current_fico", "check_flag", "checked", "manually_checked", "comments",
]

LOOKUP_KEYS = {
    "origination": "customer_key",
    "loan_facts": "loan_key",
    "employee_loans": "customer_key",
    "collateral": "short_nbr",
}

LOOKUP_VALUE_COLUMNS = ["min_fico", "eltv", "ecltv", "guarantor_fico", "ltv_final"]


def scan_ledger(tables: LoanTables, cfg: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """One month-end of the ledger; the date predicate is pushed to the scan."""
    return tables.ledger.where(F.col("date_key") == F.lit(cfg.date_key))


def scan_review_lists(tables: LoanTables, cfg: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """All review-list rows, tagged with their list, each in its own columns."""
    parts = []
    for spec in cfg.review_lists:
        df = tables.table(spec.table)
        parts.append(df.select(F.lit(spec.source).alias("list"), *df.columns))
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p, allowMissingColumns=True)
    return merged.select("list", *REVIEW_LIST_COLUMNS)


def scan_lookups(tables: LoanTables) -> DataFrame:
    """All lookup rows, tagged with their lookup, key under one name, absent values NULL."""
    parts = []
    for name, key in LOOKUP_KEYS.items():
        df = tables.table(name)
        parts.append(
            df.select(
                F.lit(name).alias("lookup"),
                F.col(key).alias("lookup_key"),
                *[c for c in df.columns if c in LOOKUP_VALUE_COLUMNS],
            )
        )
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p, allowMissingColumns=True)
    return merged.select("lookup", "lookup_key", *LOOKUP_VALUE_COLUMNS)

