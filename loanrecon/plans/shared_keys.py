"""Groups of loans that can pick up each other's lookup rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrecon.config import DEFAULT_CONFIG, ReconConfig
from loanrecon.functions.text import match_key
from loanrecon.operators.components import connected_components
from loanrecon.plans.portfolio import LOOKUP_SIDES, lookup_key_sql, lookup_side, open_loans
from loanrecon.sources.readers import LoanTables
from loanrecon.sources.store import materialize, new_run_folder


def shared_key_groups(tables: LoanTables, cfg: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """Loan numbers that share lookup rows with other loan numbers, directly or over others.

    Derived keys drop parts of the loan number, so different loans can lead to one
    lookup row. A correction of that row then changes all loans of the group, which
    have to be reviewed together. One row per loan number (match form) of a group of
    two or more: the group's smallest number, how many numbers it has, in how many
    lookups this number shares a row, and the number's open ledger rows.
    """
    number = match_key("loan_nbr_fmt").alias("loan_number")
    loans = open_loans(tables.ledger, cfg).where("loan_nbr_fmt is not null")
    rows = loans.groupBy(number).agg(F.count(F.lit(1)).alias("open_rows"))
    keyed = loans.select("loan_nbr_fmt").distinct().selectExpr("upper(rtrim(loan_nbr_fmt)) AS loan_number", *lookup_key_sql())
    shared = []
    for name, (_, alias, _) in LOOKUP_SIDES.items():
        held = keyed.select("loan_number", F.col(alias).alias("key")).distinct()
        with_rows = held.join(lookup_side(tables, name).select(F.col(alias).alias("key")), "key", "left_semi")
        shared.append(with_rows.select("loan_number", F.concat(F.lit(f"{name} "), "key").alias("key")))
    uses = shared[0]
    for more in shared[1:]:
        uses = uses.union(more)
    folder = new_run_folder(uses.sparkSession, "shared-keys")
    uses = materialize(uses, f"{folder}/uses")
    # A key is linked to its smallest number only, so a key that very many numbers share gives no more links than numbers.
    keys = uses.groupBy("key").agg(F.min("loan_number").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    links = materialize(uses.join(keys, "key").select("loan_number", "first"), f"{folder}/links")
    members = connected_components(links).toDF("loan_number", "group_number")
    sizes = members.groupBy("group_number").agg(F.count(F.lit(1)).alias("loan_numbers"))
    lookups = links.groupBy("loan_number").agg(F.count(F.lit(1)).alias("shared_lookups"))
    return members.join(sizes, "group_number").join(lookups, "loan_number").join(rows, "loan_number").select(
        "group_number", "loan_number", "loan_numbers", "shared_lookups", "open_rows"
    )
