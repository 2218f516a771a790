"""Physical plans: no nested loops, no Python, predicates reach the scan."""

from loanrecon import queries


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reconciled_plan_has_no_nested_loop_or_python(spark, data_root):
    plan = plan_text(queries.portfolio_reconciled(spark, f"{data_root}/sf0.001"))
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_month_end_predicate_reaches_the_scan(spark, data_root):
    df = queries.open_loans(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(date_key,20171231)" in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    df = queries.review_key(spark, f"{data_root}/sf0.001")
    plan = plan_text(df)
    assert "orig_balance" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_result_does_not_depend_on_partitioning(spark, data_root):
    folder = f"{data_root}/odd"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(map(tuple, queries.portfolio_reconciled(spark, folder).collect()), key=repr)
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(map(tuple, queries.portfolio_reconciled(spark, folder).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_hot_loan_number_is_split_across_tasks(spark):
    """A placeholder number on most ledger rows: the lookup joins see it once
    (distinct numbers), the row join is keyed by the whole loan identity, and
    AQE splits the one join where it stays hot (reviews by loan number)."""
    import golden
    from loanrecon.plans import portfolio

    # Invented rows: 3,000 open loans not yet boarded, all on the placeholder number.
    hot = [golden._ledger(f"H{i:04d}", "ML", "00-00000000", golden.SF, 700, 1) for i in range(3000)]
    overrides = {
        "ledger": golden.LEDGER + hot,
        "origination": golden.ORIGINATION + [("00000000", None)],
        "loan_facts": golden.LOAN_FACTS + [("00-00000000", None, None)],
    }
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        df = portfolio.reconcile(golden.golden_tables(spark, overrides))
        rows = df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert len(rows) == len(golden.RECONCILED) + len(hot)
    hot_rows = [r for r in rows if r.loan_nbr_fmt == "00-00000000"]
    assert all(r.included == "N" and r.orig_fico is None for r in hot_rows)
    skewed = [line for line in plan.split("\n") if "SortMergeJoin(skew=true)" in line]
    assert len(skewed) >= 1


def test_ledger_partitioned_by_month_end_is_pruned(spark, scratch):
    from collections import Counter

    import golden
    from loanrecon.plans import portfolio
    from loanrecon.sources.readers import load_tables

    folder = golden.write_golden(spark, f"{scratch}/flat")
    by_month = f"{scratch}/by_month"
    spark.read.parquet(f"{folder}/ledger.parquet").write.partitionBy("date_key").parquet(f"{by_month}/ledger")
    locations = {name: f"{folder}/{name}.parquet" for name in golden.ROWS}
    locations["ledger"] = f"{by_month}/ledger"
    tables = load_tables(spark, locations)
    loans = portfolio.open_loans(tables.ledger)
    plan = loans._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date_key" in plan and "(date_key#" in plan
    got = Counter(map(tuple, portfolio.reconcile(tables).collect()))
    assert got == Counter(map(tuple, portfolio.reconcile(golden.golden_tables(spark)).collect()))


LAZY_QUERIES = [
    "scan_ledger", "scan_review_lists", "scan_lookups", "conform_reviews", "union_reviews",
    "consolidate_reviews", "review_donors", "open_loans", "match_key", "commercial_flag", "customer_key",
    "loan_key", "short_number", "review_key", "join_origination", "join_loan_facts", "join_employee_loans",
    "join_collateral", "join_reviews", "resolve_orig_fico", "resolve_orig_ltv", "review_flags",
    "portfolio_enriched", "portfolio_reconciled", "reviewed_loans", "report_afs", "report_ml", "report_il",
    "order_portfolio", "with_orig_balance", "category_filter", "unmatched_status", "orphan_reviews",
    "review_conflicts", "cross_source_reviews", "key_collisions", "lookup_fanout", "ledger_duplicates",
    "ledger_restatements", "attribute_gaps", "review_discrepancies", "report_summary", "lookup_coverage",
    "placeholder_loans", "review_status_classes", "review_coverage_by_category", "attribute_changes",
    "month_end_movement",
    "credit_profile",
]


def test_no_query_plans_a_nested_loop_or_python(spark, data_root):
    folder = f"{data_root}/sf0.001"
    for name in LAZY_QUERIES:
        plan = plan_text(getattr(queries, name)(spark, folder))
        for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
            assert bad not in plan, (name, bad)


def test_group_of_copies_is_split_in_the_row_join(spark):
    """One ledger row loaded thousands of times: the row join's partition for
    that loan identity is split by AQE, and every copy keeps its fan-out."""
    import golden
    from loanrecon.plans import portfolio

    # Invented rows: the A12 row double-loaded 3,000 times.
    copies = [golden.LEDGER[-1]] * 3000
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        df = portfolio.reconcile(golden.golden_tables(spark, {"ledger": golden.LEDGER + copies}))
        rows = df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    # A12 matches two origination rows, so each copy gives two rows.
    assert sum(1 for r in rows if r.acct_nbr == "A12") == 2 * (len(copies) + 1)
    assert any("SortMergeJoin(skew=true)" in line for line in plan.split("\n"))
