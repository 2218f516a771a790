"""Reviews whose number was mistyped, traced to the open loans one typing slip away.

Comparing every review with every loan would be quadratic. Instead both sides
are posted under keys that meet exactly if one slip parts them: a number with
one character left out meets the number that lacks it, and two numbers that
differ in one character meet once that character is left out of both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanrecon.config import DEFAULT_CONFIG, PLACEHOLDER_LOAN_NUMBER, ReconConfig
from loanrecon.functions.text import match_in, match_key
from loanrecon.plans.follow_up import recover_orphan_reviews
from loanrecon.plans.portfolio import loan_review_key_sql, open_loans
from loanrecon.plans.reviews import consolidate_reviews
from loanrecon.schemas import REVIEW_COLUMNS
from loanrecon.sources.readers import LoanTables


def _postings(key: str, typed: bool) -> str:
    """Keys to post a text under, as ``(slip, at, rest)``; ``typed`` for the side on which the slip happened."""
    without = f"substring({key}, 1, i - 1) || substring({key}, i + 1)"
    swapped = f"substring({key}, 1, i - 1) || substring({key}, i + 1, 1) || substring({key}, i, 1) || substring({key}, i + 2)"
    places = lambda last: f"slice(sequence(1, length({key}) + 1), 1, greatest({last}, 0))"
    each = lambda slip, at, text, last=f"length({key})": (
        f"transform({places(last)}, i -> struct('{slip}' AS slip, {at} AS at, {text} AS rest))"
    )
    whole = lambda slip: f"array(struct('{slip}' AS slip, 0 AS at, {key} AS rest))"
    parts = [each("replaced", "i", without)]
    if typed:
        parts += [each("added", "0", without), whole("dropped"), each("swapped", "0", swapped, f"length({key}) - 1")]
    else:
        parts += [whole("added"), each("dropped", "0", without), whole("swapped")]
    return f"array_distinct(concat({', '.join(parts)}))"


def one_slip_apart(typed: DataFrame, known: DataFrame) -> DataFrame:
    """``(typed, known, slip)`` for all pairs of distinct texts that one slip parts.

    Both inputs have one column. ``slip`` says what happened to the typed text: a
    character was ``added``, ``dropped`` or ``replaced``, or two neighbours were ``swapped``.
    """
    side = lambda df, name: (
        df.toDF(name).where(F.col(name).isNotNull()).distinct()
        .select(name, F.explode(F.expr(_postings(name, name == "typed"))).alias("p")).select(name, "p.*")
    )
    met = side(typed, "typed").join(side(known, "known"), ["slip", "at", "rest"]).where("typed <> known")
    return met.select("typed", "known", "slip").distinct()


def mistyped_reviews(tables: LoanTables, cfg: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """Reviews whose number no loan ever had, with the open loans that one typing slip leads to.

    A review that lost zeros or whose loan number leads to its loan is not
    mistyped. ``candidates`` counts the loans found for the review, and
    ``already_reviewed`` tells whether a candidate has a review of its own.
    """
    review_key = match_key(loan_review_key_sql(cfg))
    ever = tables.ledger.where(match_in("src_type_cd", cfg.sources)).select(review_key.alias("typed")).distinct()
    lost = (
        recover_orphan_reviews(tables, cfg).where("candidates = 0 and acct_nbr is not null")
        .select(*REVIEW_COLUMNS, match_key("acct_nbr").alias("typed")).join(ever, "typed", "left_anti")
    )
    loans = open_loans(tables.ledger, cfg).select(review_key.alias("known")).where(F.col("known") != PLACEHOLDER_LOAN_NUMBER)
    reviewed = consolidate_reviews(tables, cfg).select(match_key("acct_nbr").alias("known"), F.lit(True).alias("reviewed")).distinct()
    found = one_slip_apart(lost.select("typed"), loans).join(reviewed, "known", "left")
    found = found.withColumn("candidates", F.count(F.lit(1)).over(Window.partitionBy("typed")))
    return lost.join(found, "typed").select(
        *REVIEW_COLUMNS, F.col("known").alias("candidate_key"), "slip", F.coalesce("reviewed", F.lit(False)).alias("already_reviewed"), "candidates"
    )
