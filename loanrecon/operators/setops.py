"""Set operations with bag semantics made explicit."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrecon.functions.text import match_key_sql


def union_all(*frames: DataFrame) -> DataFrame:
    """Bag union aligned by column name."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def union_distinct(*frames: DataFrame) -> DataFrame:
    """SQL ``UNION``: bag union, then one row per distinct tuple (NULL equals NULL).

    Deduplication runs once after all unions, as a partial (map-side) and a
    final aggregate, so repeated rows collapse before the shuffle.
    """
    return union_all(*frames).distinct()


def distinct_by_match_form(df: DataFrame, text_columns: list[str], other_columns: list[str]) -> DataFrame:
    """One row per group of rows equal under the text match form.

    Rows are grouped on the match form of ``text_columns`` and on the exact
    values of ``other_columns``, NULL equal to NULL. Each text column keeps
    the group's smallest stored spelling (binary order), which does not depend
    on row order, so the result is deterministic and can be maintained
    incrementally. Columns keep ``df``'s order.
    """
    keys = [F.expr(f"{match_key_sql(c)} AS __m_{c}") for c in text_columns] + list(other_columns)
    aggs = [F.expr(f"min({c}) AS {c}") for c in text_columns]
    return df.groupBy(*keys).agg(*aggs).select(*df.columns)
