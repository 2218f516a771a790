"""Column expressions used by the reconciliation (all JVM built-ins)."""

from loanrecon.functions.text import match_key
from loanrecon.functions.keys import customer_key, loan_key, short_number, review_key, is_seven_series
from loanrecon.functions.rules import (
    is_commercial,
    resolve_orig_fico,
    resolve_orig_ltv,
    included_flag,
)

__all__ = [
    "match_key",
    "customer_key",
    "loan_key",
    "short_number",
    "review_key",
    "is_seven_series",
    "is_commercial",
    "resolve_orig_fico",
    "resolve_orig_ltv",
    "included_flag",
]
