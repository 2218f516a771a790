"""Consolidating the manually kept review lists.

Three lists, each shaped differently, are renamed onto one seven-column
shape, tagged with their list, and merged. The merge removes rows that are
the same under the text match form (case and trailing spaces ignored), so
re-entered and double-loaded reviews count once while two genuinely
different reviews of one loan both survive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrecon.config import DEFAULT_CONFIG, ReconConfig, ReviewList
from loanrecon.functions.text import match_key_sql
from loanrecon.operators.backfill import first_per_key
from loanrecon.operators.conform import conform
from loanrecon.operators.setops import distinct_by_match_form, union_all, union_distinct
from loanrecon.schemas import REVIEWS
from loanrecon.sources.readers import LoanTables

REVIEW_TEXT_COLUMNS = ["acct_nbr", "loan_nbr_fmt", "status"]
REVIEW_VALUE_COLUMNS = ["orig_ltv", "orig_fico", "fico_curr", "src_type_cd"]


def conform_review_list(df: DataFrame, spec: ReviewList) -> DataFrame:
    """One review list in the common shape, tagged with its list's source code."""
    mapping = {
        "acct_nbr": spec.acct_nbr,
        "loan_nbr_fmt": spec.loan_nbr_fmt,
        "orig_ltv": spec.orig_ltv,
        "orig_fico": spec.orig_fico,
        "fico_curr": spec.fico_curr,
        "status": spec.status,
        "src_type_cd": F.lit(spec.source),
    }
    return conform(df, mapping, REVIEWS)


def conform_reviews(tables: LoanTables, cfg: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """All rows of all review lists in the common shape, repeats kept."""
    return union_all(*[conform_review_list(tables.table(s.table), s) for s in cfg.review_lists])


def union_reviews(tables: LoanTables, cfg: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct conformed reviews under exact comparison of all seven columns."""
    return union_distinct(*[conform_review_list(tables.table(s.table), s) for s in cfg.review_lists])


def consolidate(conformed: DataFrame) -> DataFrame:
    """Merge conformed reviews: one row per group equal under the match form.

    Text columns compare by match form and keep the group's smallest stored
    spelling; numbers and the list tag compare exactly. Since the list tag is
    part of the group, rows of different lists never collapse.
    """
    return distinct_by_match_form(conformed, REVIEW_TEXT_COLUMNS, REVIEW_VALUE_COLUMNS)


def consolidate_reviews(tables: LoanTables, cfg: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """The consolidated review list of the close."""
    return consolidate(conform_reviews(tables, cfg))


def review_donors(reviews: DataFrame) -> DataFrame:
    """One donor review per review key (match form of ``acct_nbr``).

    The donor is the key's review that comes first by ``orig_ltv``,
    ``orig_fico``, ``fico_curr``, ascending with NULLs last, so a backfill from
    donors never multiplies rows. Reviews of every list compete.
    """
    cols = ["orig_ltv", "orig_fico", "fico_curr"]
    return first_per_key(reviews, match_key_sql("acct_nbr"), cols, cols, key_name="review_key")
