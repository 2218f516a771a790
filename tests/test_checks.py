"""Checks and options with results worked out by hand on the small month-end of ``golden``."""

from dataclasses import replace
from decimal import Decimal

import golden
from loanrecon.config import DEFAULT_CONFIG
from loanrecon.plans import diagnostics, portfolio


def test_balance_of_a_double_loaded_placeholder_loan_counts_once(spark):
    row = golden._ledger("P01", "ML", "00-00000000", golden.SF, 700, 1)
    found = diagnostics.placeholder_loans(golden.golden_tables(spark, {"ledger": [row, row]})).collect()
    assert [tuple(r) for r in found] == [(20171231, "ML", 2, 1, golden.BAL)]


def test_attribute_changes_need_another_set_of_values(spark):
    columns = "src_type_cd string, acct_nbr string, date_key int, orig_fico int, orig_ltv decimal(9,4)"
    ltv = Decimal(70)
    rows = [("ML", "same", d, f, ltv) for d in (20171130, 20171231) for f in (601, 602)]
    rows += [("ML", "moved", 20171130, 700, ltv), ("ML", "moved", 20171231, 700, Decimal(75))]
    rows += [("ML", "late", 20171130, None, ltv), ("ML", "late", 20171231, 700, ltv)]
    found = diagnostics.attribute_changes(None, portfolio=spark.createDataFrame(rows, columns)).collect()
    assert [(r.acct_nbr, r.month_ends, r.fico_values, r.ltv_values) for r in found] == [("moved", 2, 1, 2)]


def test_attribute_changes_shuffle_each_row_once(spark):
    portfolio_rows = spark.createDataFrame([], "src_type_cd string, acct_nbr string, date_key int, orig_fico int, orig_ltv decimal(9,4)")
    plan = diagnostics.attribute_changes(None, portfolio=portfolio_rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning") == 1 and "Expand" not in plan


def test_duplicates_compare_only_rows_whose_hash_repeats(spark):
    row = lambda acct, date=20171231: golden._ledger(acct, "ML", None, golden.SF, None, 1, date)
    found = diagnostics.ledger_duplicates(golden.golden_tables(spark, {"ledger": [row("D1"), row("D2"), row("D1"), row("D1", 20171130)]}))
    assert [(r.date_key, r.acct_nbr, r.copies) for r in found.collect()] == [(20171231, "D1", 2)]
    assert "LeftSemi" in found._jdf.queryExecution().executedPlan().toString()


def test_unmatched_status_marks_exactly_the_unreviewed_loans(spark):
    cfg = replace(DEFAULT_CONFIG, unmatched_status="NA")
    found = sorted((r.acct_nbr, r.check_status) for r in portfolio.reconcile(golden.golden_tables(spark), cfg).collect()
                   if r.included == "N")
    assert found == [("A04", "NA"), ("A12", "NA"), ("A12", "NA")]


def test_orphans_conflicts_and_coverage(spark):
    tables = golden.golden_tables(spark)
    assert {r.acct_nbr for r in diagnostics.orphan_reviews(tables).collect()} == {"Z99", "01-10000009"}
    conflicts = [r.asDict() for r in diagnostics.review_conflicts(tables).collect()]
    assert len(conflicts) == 1 and "01-10000007" in conflicts[0].values()
    reviewed = {r.source: (r.open_rows, r.matched_rows) for r in diagnostics.lookup_coverage(tables).collect()
                if r.lookup == "reviews"}
    assert reviewed == {"AFS": (3, 3), "ML": (4, 2), "IL": (2, 2)}
