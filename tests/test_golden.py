"""The hand-worked month-end: every precedence rule and hazard in a few rows."""

from collections import Counter
from dataclasses import replace
from decimal import Decimal as D

from pyspark.sql import functions as F

import golden
from golden import ENRICHED, RECONCILED, golden_tables
from loanrecon.config import DEFAULT_CONFIG, REAL_ESTATE_CATEGORIES
from loanrecon.plans import jobs, portfolio, reviews, steps

SHOWN = ["acct_nbr", "fico_curr", "orig_fico", "orig_ltv", "check_status", "included"]


def shown(df):
    return Counter(tuple(r) for r in df.select(SHOWN).collect())


def test_consolidated_reviews_drop_the_exact_repeat(spark):
    tables = golden_tables(spark)
    assert reviews.conform_reviews(tables).count() == 11
    assert reviews.consolidate_reviews(tables).count() == 10


def test_enriched_portfolio(spark):
    assert shown(portfolio.enrich_portfolio(golden_tables(spark))) == Counter(ENRICHED)


def test_reconciled_portfolio(spark):
    p = portfolio.reconcile(golden_tables(spark))
    assert shown(p) == Counter(RECONCILED)
    assert p.columns == [
        "date_key", "src_type_cd", "acct_nbr", "loan_nbr_fmt", "balance_sheet_category", "fico_curr",
        "lien_position", "orig_dt", "orig_fico", "orig_ltv", "check_status", "included",
    ]


def test_reports_per_source(spark):
    p = portfolio.reconcile(golden_tables(spark))
    accts = {s: sorted(r[0] for r in portfolio.reviewed_loans(p, s).select("acct_nbr").collect())
             for s in ("AFS", "ML", "IL")}
    assert accts == {"AFS": ["A01", "A02", "A08"], "ML": ["A03", "A07", "A07"], "IL": ["A05", "A06"]}


def test_standalone_backfill_uses_one_donor_per_key(spark):
    tables = golden_tables(spark)
    enriched = portfolio.enrich_portfolio(tables)
    filled = jobs.backfill_from_donors(enriched, reviews.consolidate_reviews(tables))
    a07 = sorted(tuple(r) for r in filled.where("acct_nbr = 'A07'").select(SHOWN).collect())
    assert a07 == [("A07", 707, None, 77, "FIRST", "Y"), ("A07", 707, None, 77, "SECOND", "Y")]
    assert filled.count() == enriched.count()


def test_backfill_is_idempotent_and_never_overwrites(spark):
    tables = golden_tables(spark)
    revs = reviews.consolidate_reviews(tables)
    once = jobs.backfill_from_donors(portfolio.enrich_portfolio(tables), revs)
    twice = jobs.backfill_from_donors(once, revs)
    assert Counter(map(tuple, once.collect())) == Counter(map(tuple, twice.collect()))
    before = {r.acct_nbr: r for r in portfolio.enrich_portfolio(tables).where("acct_nbr = 'A01'").collect()}
    assert once.where("acct_nbr = 'A01'").first().orig_ltv == before["A01"].orig_ltv


def test_cross_source_review_is_kept_under_the_loan_source(spark):
    flags = steps.join_reviews(golden_tables(spark)).where("acct_nbr = 'A06'").collect()
    assert [(r.src_type_cd, r.review_src_type_cd) for r in flags] == [("IL", "ML")]


def test_lookup_fanout_multiplies_rows(spark):
    p = portfolio.reconcile(golden_tables(spark))
    assert p.where(F.col("acct_nbr") == "A12").count() == 2


def test_month_end_movement_equals_brute_force_over_snapshots(spark):
    from golden import CRE, MF, SF, _ledger
    from loanrecon.config import DEFAULT_CONFIG
    from loanrecon.plans import diagnostics

    nov, dec, feb = 20171130, 20171231, 20180228  # January is missing
    ledger = [
        _ledger("A01", "AFS", "01-10000001", CRE, 700, 1, date_key=nov),
        _ledger("A01", "AFS", "01-10000001", CRE, 700, 1, date_key=dec),
        _ledger("A01", "AFS", "01-10000001", CRE, 700, 1, date_key=dec),  # loaded twice
        _ledger("A01", "afs ", "01-10000001", CRE, 700, 1, date_key=feb),
        _ledger("A02", "AFS", "01-10000002", MF, None, 1, date_key=nov),
        _ledger("A02", "AFS", "01-10000002", MF, None, 1, date_key=dec, status="CLOSED"),
        _ledger("A07", "ML", "01-10000007", SF, None, 1, date_key=nov),
        _ledger("A07", "ML", "01-99999997", SF, None, 1, date_key=dec),  # renumbered, no review
        _ledger("A04", "ML", "01-10000004", SF, 720, 1, date_key=nov),
        _ledger("A04", "ML", "01-10000004", SF, 720, 1, date_key=dec),
        _ledger("A12", "ML", "01-10000012", SF, 770, 1, date_key=dec, status="Open "),
        _ledger("A05", "IL", "02-10000005", SF, 730, 2, date_key=feb),
        _ledger("A11", "OTH", "01-10000011", SF, 760, 1, date_key=nov),
    ]
    tables = golden_tables(spark, {"ledger": ledger})
    got = {
        (r.source, r.date_key): tuple(r)[2:]
        for r in diagnostics.month_end_movement(tables, DEFAULT_CONFIG).collect()
    }

    # Brute force: sets of (source, account, month-end) and month numbers.
    reconciled = portfolio.reconcile(tables, DEFAULT_CONFIG, all_dates=True)
    reviewed = {
        (r.s, r.acct_nbr, r.date_key)
        for r in reconciled.where("included = 'Y'").selectExpr("upper(rtrim(src_type_cd)) AS s", "*").collect()
    }
    open_now = {
        (r.s, r.acct_nbr, r.date_key)
        for r in portfolio.open_loans(tables.ledger, DEFAULT_CONFIG, all_dates=True)
        .selectExpr("upper(rtrim(src_type_cd)) AS s", "*")
        .collect()
    }
    dates = sorted({row[0] for row in ledger})
    month = {d: (d // 10000) * 12 + (d // 100) % 100 for d in dates}
    previous = {d: next((p for p in dates if month[p] == month[d] - 1), None) for d in dates}
    want = {}
    for source in {s for s, _, _ in reviewed}:
        for d in dates:
            now = {a for s, a, x in reviewed if s == source and x == d}
            before = {a for s, a, x in reviewed if s == source and x == previous[d]}
            if not now and not before:
                continue
            gone = before - now
            still_open = {a for a in gone if (source, a, d) in open_now}
            want[(source, d)] = (
                previous[d], len(now), len(now - before), len(now & before), len(gone), len(still_open)
            )
    assert got == want
    # The cases this month-end set is built to cover.
    assert want[("AFS", feb)][0] is None
    assert want[("AFS", dec)][4] >= 1
    assert want[("ML", dec)][5] >= 1


def test_original_balance_and_category_filter_by_hand(spark):
    """Invented balances; the loan without a category and the consumer loan are left out by the filter."""
    row = lambda acct, category, balance: (*golden._ledger(acct, "ML", None, category, 700, 1)[:-1], balance)
    ledger = [row("B1", "investor ", D("10.50")), row("B2", None, D("20.00")), row("B3", "Consumer", None), row("B4", golden.CRE, D("7"))]
    tables = golden.golden_tables(spark, {"ledger": ledger})
    with_balance = portfolio.reconcile(tables, replace(DEFAULT_CONFIG, with_orig_balance=True))
    assert with_balance.columns[4:6] == ["balance_sheet_category", "orig_balance"]
    assert {(r.acct_nbr, r.orig_balance) for r in with_balance.collect()} == {("B1", D("10.50")), ("B2", D(20)), ("B3", None), ("B4", D(7))}
    kept = portfolio.reconcile(tables, replace(DEFAULT_CONFIG, only_categories=REAL_ESTATE_CATEGORIES)).collect()
    assert sorted(r.acct_nbr for r in kept) == ["B1", "B4"]
