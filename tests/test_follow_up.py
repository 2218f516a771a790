"""Follow-up of reviews and loans: results worked out by hand and laws on the small month-end of ``golden``."""

import golden
from loanrecon.plans import diagnostics, follow_up


def test_history_has_a_row_for_each_unbroken_run(spark):
    loan = lambda date, status="OPEN": golden._ledger("H1", "ML", "01-10000001", golden.SF, 700, 1, date, status)
    other = lambda date: golden._ledger("H2", "IL", None, None, 700, None, date)
    # No snapshot at all in October; the loan is closed in November and open again in December.
    ledger = [loan(20170831), loan(20170930, "open "), loan(20170930), loan(20171130, "CLOSED"), loan(20171231)]
    ledger += [other(d) for d in (20170831, 20170930, 20171130)]
    found = follow_up.loan_history(golden.golden_tables(spark, {"ledger": ledger})).collect()
    assert sorted((r.acct_nbr, r.status_description, r.valid_from, r.valid_to) for r in found) == [
        ("H1", "CLOSED", 20171130, 20171130),
        ("H1", "OPEN", 20170831, 20170930),
        ("H1", "OPEN", 20171231, 20171231),
        ("H2", "OPEN", 20170831, 20171130),
    ]


def test_history_over_many_snapshots(spark):
    """Runs of two spellings that overlap or go on, over more snapshots than one number has bits."""
    months = [(1990 + n // 12) * 10000 + (n % 12 + 1) * 100 + 28 for n in range(150)]
    held = {"open": range(0, 70), "OPEN ": range(60, 126), "Open": range(127, 150)}
    loan = lambda n, status: golden._ledger("H1", "ML", "01-10000001", golden.SF, 700, 1, months[n], status)
    other = [golden._ledger("H2", "IL", None, None, 700, None, m) for m in months]
    tables = golden.golden_tables(spark, {"ledger": other + [loan(n, status) for status, places in held.items() for n in places]})
    history = follow_up.loan_history(tables)
    assert sorted((r.acct_nbr, r.status_description, r.valid_from, r.valid_to) for r in history.collect()) == [
        ("H1", "OPEN ", months[0], months[125]), ("H1", "Open", months[127], months[149]), ("H2", "OPEN", months[0], months[149])
    ]
    # States are reduced over the month-ends before they are shuffled.
    shuffles = [line for line in history._jdf.queryExecution().executedPlan().toString().split("\n") if "hashpartitioning" in line]
    assert shuffles and not any("orig_balance" in line and "date_key" in line for line in shuffles)


def test_sample_draws_a_rounded_up_share_and_ignores_repeated_rows(spark):
    ledger = [golden._ledger(f"S{n}", "AFS", None, golden.SF, 700, 1) for n in range(11)]
    ledger += [golden._ledger("P1", "ML", "00-00000000", golden.SF, 700, 1)]
    once, twice = (
        {tuple(r) for r in follow_up.review_sample(golden.golden_tables(spark, {"ledger": rows})).collect()}
        for rows in (ledger, ledger + ledger)
    )
    assert once == twice and len(once) == 4
    assert {(r[0], r[3], r[4]) for r in once} == {("AFS", 11, 4)}


def test_reviews_of_loans_not_open_are_the_orphans(spark):
    tables = golden.golden_tables(spark)
    closed = {r.acct_nbr for r in follow_up.review_age(tables).collect() if not r.still_open}
    assert closed == {r.acct_nbr for r in diagnostics.orphan_reviews(tables).collect()} == {"Z99", "01-10000009"}


def test_lost_zeros_lead_back_to_the_loan(spark):
    ledger = [golden._ledger("Z99", "AFS", None, golden.SF, 700, 1), golden._ledger("00Z99", "AFS", None, golden.SF, 700, 1)]
    one = follow_up.recover_orphan_reviews(golden.golden_tables(spark, {"ledger": ledger[1:]})).collect()
    assert [(r.repaired_key, r.traced_by, r.candidates) for r in one if r.acct_nbr == "Z99"] == [("00Z99", "zeros", 1)]
    exact = follow_up.recover_orphan_reviews(golden.golden_tables(spark, {"ledger": ledger})).collect()
    assert "Z99" not in {r.acct_nbr for r in exact}
