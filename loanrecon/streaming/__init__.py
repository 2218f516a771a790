"""Structured Streaming versions of the review consolidation and of the
portfolio maintenance during the close."""

from loanrecon.streaming.reviews import (
    read_consolidated,
    reconcile_review_stream,
    review_stream_consolidation,
    review_stream_reconciliation,
    review_streams,
    start_consolidation,
)

__all__ = [
    "read_consolidated",
    "reconcile_review_stream",
    "review_stream_consolidation",
    "review_stream_reconciliation",
    "review_streams",
    "start_consolidation",
]
