"""Parameters of the reconciliation.

Every value the month-end job used to hard-code lives here, with that job's
values as defaults, so that another month-end, another source set or an
optional output shape is a configuration change rather than a code change.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

# Balance sheet categories treated as commercial property (collateral wins).
COMMERCIAL_CATEGORIES = (
    "Commercial Real Estate Mtgs",
    "Multifamily Mtgs 5+ Units",
)

# The nine real-estate and construction categories of the optional filter.
REAL_ESTATE_CATEGORIES = (
    "Commercial Real Estate Mtgs",
    "Construction Loans",
    "Home Equity Lines of Credit",
    "Investor",
    "Loans Held for Sale",
    "MF / Comm'l Construction",
    "Multifamily Mtgs 5+ Units",
    "SFR Construction Loans",
    "Single Family Mtgs 1-4 Units",
)


# Placeholder loan number of loans not yet boarded onto a loan system.
PLACEHOLDER_LOAN_NUMBER = "00-00000000"

# Review statuses (match form) read as a pass, a fail or a pending recheck;
# NULL or blank is "missing" and anything else "other".
REVIEW_STATUS_CLASSES = {
    "passed": ("OK", "CHECKED", "YES", "Y"),
    "failed": ("NO", "N", "EXCEPTION"),
    "pending": ("RECHECK",),
}


# Upper bounds (inclusive) and labels of the LTV bands of the credit profile;
# values above the last bound fall in the last label.
LTV_BANDS = ((60, "<=60"), (80, "60-80"), (90, "80-90"), (100, "90-100"), (None, ">100"))

# Lower bounds (inclusive) and labels of the FICO bands of the credit profile.
FICO_BANDS = ((740, ">=740"), (680, "680-739"), (620, "620-679"), (None, "<620"))


@dataclass(frozen=True)
class ReviewList:
    """How one manually kept review list maps onto the common review shape."""

    table: str
    source: str
    acct_nbr: str
    loan_nbr_fmt: str
    orig_ltv: str
    orig_fico: str
    fico_curr: str
    status: str


# The three review lists of the close and the columns each one uses.
REVIEW_LISTS = (
    ReviewList("review_afs", "AFS", "account_nbr", "bisys_nbr", "orig_ltv",
               "original_fico", "current_fico", "check_flag"),
    ReviewList("review_ml", "ML", "account_nbr", "account_nbr", "original_ltv_used",
               "original_fico", "current_fico", "checked"),
    ReviewList("review_il", "IL", "account_nbr_0002", "account_nbr_0002", "final_ltv",
               "original_fico", "current_fico", "manually_checked"),
)


@dataclass(frozen=True)
class ReconConfig:
    """Month-end, sources and options of one reconciliation run.

    ``date_key`` is the month-end as yyyyMMdd. ``sources`` are the source
    systems reconciled; ``account_keyed_sources`` are matched to reviews by
    account number, all others by formatted loan number. The three ``with_*``
    / ``only_*`` / ``unmatched_*`` fields are optional output variants that are
    off by default.
    """

    date_key: int = 20171231
    sources: tuple[str, ...] = ("AFS", "ML", "IL")
    open_status: str = "OPEN"
    account_keyed_sources: tuple[str, ...] = ("AFS",)
    commercial_categories: tuple[str, ...] = COMMERCIAL_CATEGORIES
    review_lists: tuple[ReviewList, ...] = REVIEW_LISTS
    with_orig_balance: bool = False
    only_categories: tuple[str, ...] | None = None
    unmatched_status: str | None = None

    def for_date(self, date_key: int) -> "ReconConfig":
        return replace(self, date_key=date_key)


DEFAULT_CONFIG = ReconConfig()
