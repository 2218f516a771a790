"""Drift from stored summaries against exact percentiles and distances."""

import random
from collections import defaultdict
from decimal import Decimal

import numpy as np

import golden
from loanrecon.config import DEFAULT_CONFIG
from loanrecon.plans import drift, portfolio
from loanrecon.sources.readers import load_tables


def share(values, x):
    """Share of ``values`` at or below each of ``x``."""
    return np.searchsorted(np.sort(values), x, "right") / len(values)


def check(found, values):
    """``values``: by source and attribute, then by month-end; every allowed error is that of the sketches."""
    for r in found:
        series = values[r.source, r.attribute]
        own = [v for v in series[r.date_key] if v is not None]
        assert (r.filled, r.missing) == (len(own), len(series[r.date_key]) - len(own))
        if not own:
            assert r.p10 is r.p50 is r.p90 is r.drift is None
            continue
        for p in (10, 50, 90):
            value = r[f"p{p}"]
            assert sum(v < value for v in own) <= (p + 1) / 100 * len(own) and share(own, value) >= (p - 1) / 100
        before = [[v for v in vs if v is not None] for d, vs in sorted(series.items()) if d < r.date_key]
        before = next((b for b in reversed(before) if b), None)
        exact = before and abs(share(own, own + before) - share(before, own + before)).max()
        assert (r.drift is None) == (exact is None) and (exact is None or abs(r.drift - exact) <= 0.02)


def test_drift_equals_exact_distances(spark, data_root, scratch):
    tables = load_tables(spark, f"{data_root}/sf0.001")
    values = defaultdict(lambda: defaultdict(list))
    for r in portfolio.enriched_with_reviews(tables, all_dates=True).collect():
        for a in drift.ATTRIBUTES:
            values[r.src_type_cd.rstrip(" ").upper(), a][r.date_key].append(r[a] if r[a] is None else float(r[a]))
    found = drift.attribute_drift(tables, scratch).collect()
    assert len(found) == sum(len(v) for v in values.values())
    check(found, values)


def test_large_distributions_stay_within_the_allowed_error(spark):
    draw = random.Random(3)
    months = {1: [draw.gauss(700, 50) for _ in range(20_000)], 2: [None] * 5, 3: [round(draw.gauss(690, 60), -1) for _ in range(20_000)]}
    rows = [(d, "ml ", 1, None, Decimal(round(v)) if v and d == 3 else v and Decimal(str(round(v, 4)))) for d, vs in months.items() for v in vs]
    enriched = spark.createDataFrame(rows, "date_key int, src_type_cd string, fico_curr int, orig_fico int, orig_ltv decimal(9,4)")
    values = defaultdict(lambda: defaultdict(list))
    for r in rows:
        for a, v in zip(drift.ATTRIBUTES, r[2:]):
            values["ML", a][r[0]].append(v if v is None else float(v))
    found = drift.drift(drift.summarize(enriched)).collect()
    assert len(found) == 9
    check(found, values)


def test_a_new_month_end_needs_no_earlier_loans(spark, scratch):
    row = lambda acct, fico, date: golden._ledger(acct, "ML", None, golden.SF, fico, 1, date)
    november = golden.golden_tables(spark, {"ledger": [row("1", 600, 20171130), row("2", 700, 20171130)]})
    drift.store_summaries(november, scratch, DEFAULT_CONFIG.for_date(20171130))
    december = golden.golden_tables(spark, {"ledger": [row("1", 700, 20171231)]})
    drift.store_summaries(december, scratch)
    drift.store_summaries(december, scratch)
    found = drift.drift(drift.summary_table(december, scratch).read()).where("attribute = 'fico_curr'").orderBy("date_key").collect()
    assert [(r.date_key, r.filled, r.p50, r.drift) for r in found] == [(20171130, 2, 600.0, None), (20171231, 1, 700.0, 0.5)]
