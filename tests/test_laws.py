"""Laws of the reconciliation on the odd tables (nulls, repeats, repeated keys)."""

from collections import Counter

import pytest

from loanrecon.config import DEFAULT_CONFIG
from loanrecon.plans import jobs, portfolio, reviews
from loanrecon.sources.readers import load_tables


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return load_tables(spark, f"{data_root}/odd")


def test_backfill_keeps_rows_and_reviewed_flags(tables):
    enriched = portfolio.enrich_portfolio(tables)
    reconciled = portfolio.reconcile(tables)
    assert enriched.count() == reconciled.count()
    key = ["date_key", "src_type_cd", "acct_nbr", "loan_nbr_fmt", "check_status", "included"]
    assert rows(enriched.select(key)) == rows(reconciled.select(key))


def test_reports_are_disjoint_and_add_up(tables):
    reconciled = portfolio.reconcile(tables).persist()
    reviewed = rows(portfolio.reviewed_loans(reconciled))
    parts = [rows(portfolio.reviewed_loans(reconciled, s)) for s in DEFAULT_CONFIG.sources]
    assert sum(parts, Counter()) == reviewed
    reconciled.unpersist()


def test_every_open_loan_row_survives_the_joins(tables):
    opened = portfolio.open_loans(tables.ledger)
    reconciled = portfolio.reconcile(tables)
    ids = ["date_key", "src_type_cd", "acct_nbr", "loan_nbr_fmt"]
    assert set(rows(opened.select(ids))) == set(rows(reconciled.select(ids)))


def test_donor_backfill_is_idempotent_and_never_overwrites(tables):
    revs = reviews.consolidate_reviews(tables)
    enriched = portfolio.enrich_portfolio(tables)
    once = jobs.backfill_from_donors(enriched, revs)
    assert rows(jobs.backfill_from_donors(once, revs)) == rows(once)
    assert once.count() == enriched.count()
    kept = enriched.where("orig_ltv IS NOT NULL").count()
    assert once.where("orig_ltv IS NOT NULL").count() >= kept


def test_case_and_trailing_spaces_do_not_change_consolidation(spark, tables):
    from pyspark.sql import functions as F

    base = reviews.consolidate_reviews(tables).count()
    shouted = tables.with_table(
        "review_ml",
        tables.table("review_ml").withColumn("checked", F.concat(F.upper("checked"), F.lit("  "))),
    )
    assert reviews.consolidate_reviews(shouted).count() == base
