"""Bag comparison of Spark results with DuckDB statements over the same tables."""

from __future__ import annotations

import importlib
from collections import Counter
from decimal import Decimal

import duckdb

INPUTS = (
    "ledger", "origination", "loan_facts", "employee_loans", "collateral",
    "review_afs", "review_ml", "review_il",
)

SQL_MODULES = (
    "loanrecon.plans.scans_sql",
    "loanrecon.plans.reviews_sql",
    "loanrecon.plans.steps_sql",
    "loanrecon.plans.portfolio_sql",
    "loanrecon.plans.diagnostics_sql",
    "loanrecon.plans.jobs_sql",
    "loanrecon.plans.follow_up_sql",
    "loanrecon.plans.outcomes_sql",
    "loanrecon.plans.shared_keys_sql",
    "loanrecon.plans.slips_sql",
)


def statements() -> dict[str, str]:
    """Query name -> DuckDB statement, from the ``<NAME>_SQL`` constants."""
    found = {}
    for mod_name in SQL_MODULES:
        mod = importlib.import_module(mod_name)
        for attr, value in vars(mod).items():
            if attr.endswith("_SQL") and isinstance(value, str):
                found[attr[: -len("_SQL")].lower()] = value
    return found


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in INPUTS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, float):
        return round(v, 9)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    a, b = bag(spark_rows), bag(duck_rows)
    extra = list((a - b).elements())[:limit]
    missing = list((b - a).elements())[:limit]
    return f"only in spark: {extra}\nonly in duckdb: {missing}"
