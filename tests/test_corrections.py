"""Late corrections end where a full reconciliation of the changed inputs ends."""

from collections import Counter

import golden
from loanrecon.plans import corrections, portfolio

COPY = golden.LEDGER[3]
#: Changed inputs: a loan closed, one added, one restated and one double-loaded, and late rows of each lookup and review list.
LATE = {
    "ledger": [*golden.LEDGER[1:], golden._ledger("N1", "IL", "02-20000001", golden.SF, 1, 1), COPY, golden._ledger("A08", "AFS", None, golden.CRE, 1, 2)],
    "origination": golden.ORIGINATION[1:],
    "loan_facts": golden.LOAN_FACTS + [("01-10000004", None, None)],
    "employee_loans": [],
    "collateral": golden.COLLATERAL + [("10000001", 5, None)],
    "review_ml": golden.REVIEW_ML[:-2],
}


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_corrections_equal_a_full_run_and_list_every_change(spark, scratch):
    before, after = golden.golden_tables(spark), golden.golden_tables(spark, LATE)
    old, new = rows(portfolio.reconcile(before)), rows(portfolio.reconcile(after))
    first = corrections.correct_month_end(before, scratch).collect()
    assert Counter({tuple(r)[:-2]: r.copies_after for r in first}) == old and not any(r.copies_before for r in first)
    for want, tables in ((new, after), (old, before)):
        had = rows(corrections.corrected_portfolio(tables, scratch))
        changes = corrections.correct_month_end(tables, scratch).collect()
        assert rows(corrections.corrected_portfolio(tables, scratch)) == want
        assert {tuple(r)[:-2]: (r.copies_before, r.copies_after) for r in changes} == {
            r: (had[r], want[r]) for r in had | want if had[r] != want[r]
        }
    assert corrections.correct_month_end(before, scratch).collect() == []


def test_only_touched_loans_are_rebuilt(spark):
    loans = portfolio.open_loans(golden.golden_tables(spark).ledger)
    changed = spark.createDataFrame([("collateral", "10000002"), ("reviews", "A01"), ("reviews", "nobody")], "input string, key string")
    found = corrections.touched_loans(loans, changed).collect()
    assert sorted(r.identity.split('"')[7] for r in found) == ["A01", "A02"]


def test_a_month_end_can_lose_all_loans(spark, scratch):
    corrections.correct_month_end(golden.golden_tables(spark), scratch)
    empty = golden.golden_tables(spark, {"ledger": []})
    assert len(corrections.correct_month_end(empty, scratch).collect()) == len(golden.RECONCILED)
    assert corrections.corrected_portfolio(empty, scratch).count() == 0
