"""Domain-free DataFrame operators used to build the reconciliation."""

from loanrecon.operators.conform import conform, tag_source
from loanrecon.operators.setops import union_distinct, distinct_by_match_form
from loanrecon.operators.joins import keyed_left_join
from loanrecon.operators.backfill import backfill_nulls, first_per_key
from loanrecon.operators.ranking import collapse_copies, ordered_copies, sort_rank

__all__ = [
    "conform",
    "tag_source",
    "union_distinct",
    "distinct_by_match_form",
    "keyed_left_join",
    "backfill_nulls",
    "first_per_key",
    "sort_rank",
    "collapse_copies",
    "ordered_copies",
]
