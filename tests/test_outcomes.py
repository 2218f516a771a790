"""Loan outcomes, loss curves and typing slips, worked out by hand or by brute force on small invented rows."""

from itertools import product

import pytest

import golden
from loanrecon.plans import outcomes, slips


def ledger(*rows):
    return [golden._ledger(acct, "ML", None, golden.SF, 700, 1, date, status) for acct, date, status in rows]


def test_outcome_is_the_first_ending_within_twelve_months(spark):
    rows = ledger(
        ("L1", 20160131, "OPEN"), ("L1", 20160229, "open "), ("L1", 20170131, "Paid Off"), ("L1", 20170228, "CLOSED"),
        ("L2", 20160131, "OPEN"), ("L2", 20170228, "CLOSED"), ("l2 ", 20170131, None), ("L3", 20170228, "OPEN"),
    )
    found = outcomes.credit_outcomes(golden.golden_tables(spark, {"ledger": rows})).collect()
    assert sorted((r.acct_nbr, r.date_key, r.outcome, r.outcome_date_key, r.months_followed) for r in found) == [
        ("L1", 20160131, "PAID OFF", 20170131, 2), ("L1", 20160229, "PAID OFF", 20170131, 2),
        ("L2", 20160131, None, None, 2), ("L3", 20170228, None, None, 0),
    ]
    repeated = outcomes.credit_outcomes(golden.golden_tables(spark, {"ledger": rows + rows[2:4] * 5})).collect()
    assert sorted(map(str, found)) == sorted(map(str, repeated))


def test_loss_curve_counts_running_loans_only_up_to_their_last_age(spark):
    # All loans begin in June 2015. L3 still runs at age 1 and is not followed further.
    rows = ledger(
        ("L1", 20150630, "OPEN"), ("L1", 20150731, "CHARGED OFF"), ("L1", 20150831, "OPEN"), ("L2", 20150630, "OPEN"),
        ("L2", 20150731, "OPEN"), ("L2", 20150831, "PAID OFF"), ("L3", 20150731, "OPEN"), ("L3", 20150531, "CLOSED"),
        ("L4", 20150831, "open"), ("L4", 20150731, "OPEN"),
    )
    found = outcomes.loss_curves(golden.golden_tables(spark, {"ledger": rows + rows})).orderBy("age").collect()
    assert [tuple(r)[:5] for r in found] == [(2015, 0, 2, 0, 0), (2015, 1, 4, 1, 1), (2015, 2, 2, 1, 0)]
    assert [(r.still_open, r.charged_off_share) for r in found] == [pytest.approx(p) for p in ((1, 0), (0.75, 0.25), (0.375, 0.25))]


def slip(typed, known):
    """What parts two texts, by trying every change."""
    without = lambda s: {s[:i] + s[i + 1 :] for i in range(len(s))}
    if typed in {known[:i] + known[i + 1] + known[i] + known[i + 2 :] for i in range(len(known) - 1)}:
        return "swapped"
    if len(typed) == len(known):
        return "replaced" if sum(a != b for a, b in zip(typed, known)) == 1 else None
    return "added" if known in without(typed) else "dropped" if typed in without(known) else None


def test_slips_equal_brute_force(spark):
    texts = ["", *("".join(p) for n in range(1, 5) for p in product("ab-", repeat=n))]
    want = {(t, k, slip(t, k)) for t in texts[::3] for k in texts if t != k and slip(t, k)}
    frame = lambda part: spark.createDataFrame([(t,) for t in part] + [(None,), (part[0],)], "text string")
    found = slips.one_slip_apart(frame(texts[::3]), frame(texts)).collect()
    assert len(found) == len(want) and {tuple(r) for r in found} == want
