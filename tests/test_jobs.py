"""Storing jobs: schema checks, reruns, in-place merge, split reports, ranking."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

import compare
import golden
from golden import golden_tables, write_golden
from loanrecon.config import DEFAULT_CONFIG
from loanrecon.plans import jobs, portfolio, reviews
from loanrecon.plans.portfolio_sql import ORDER_PORTFOLIO_SQL
from loanrecon.schemas import LEDGER
from loanrecon.sources.readers import SchemaMismatch, load_tables, read_table, table_paths
from loanrecon.streaming.reviews import review_streams


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_missing_column_fails_the_read(spark, scratch):
    path = f"{scratch}/ledger.parquet"
    spark.createDataFrame([(20171231, "AFS")], "date_key int, src_type_cd string").write.parquet(path)
    with pytest.raises(SchemaMismatch, match="missing column 'acct_nbr'"):
        read_table(spark, path, LEDGER, "ledger")


def test_wrong_type_fails_the_read(spark, scratch):
    folder = write_golden(spark, scratch)
    bad = f"{scratch}/bad_ledger.parquet"
    spark.read.parquet(f"{folder}/ledger.parquet").withColumn("fico_curr", F.col("fico_curr").cast("string")) \
        .write.parquet(bad)
    with pytest.raises(SchemaMismatch, match="fico_curr"):
        read_table(spark, bad, LEDGER, "ledger")


@pytest.mark.parametrize("table", ["ledger", "collateral", "review_il"])
def test_one_incomplete_file_fails_the_run_before_it_writes(spark, scratch, table):
    folder = write_golden(spark, f"{scratch}/in")
    stored = spark.read.parquet(f"{folder}/{table}.parquet")
    dropped = stored.columns[-2]
    stored.drop(dropped).coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")
    with pytest.raises(SchemaMismatch, match=f"{table}.*missing column '{dropped}'"):
        jobs.month_end_reconciliation(load_tables(spark, folder), f"{scratch}/store", DEFAULT_CONFIG)
    assert not os.path.exists(f"{scratch}/store")
    if table == "review_il":
        with pytest.raises(SchemaMismatch, match=f"missing column '{dropped}'"):
            review_streams(spark, table_paths(folder))


def test_folders_may_give_a_column_and_files_may_hold_more(spark, scratch):
    ledger = spark.read.parquet(f"{write_golden(spark, scratch)}/ledger.parquet")
    path = f"{scratch}/by_month.parquet"
    ledger.where("date_key = 20171231").write.partitionBy("date_key").parquet(path)
    ledger.where("date_key < 20171231").withColumn("note", F.lit("x")).write.partitionBy("date_key").mode("append").parquet(path)
    assert rows(read_table(spark, path, LEDGER)) == rows(ledger)


def test_month_end_job_stores_portfolio_reviews_and_reports(spark, scratch):
    tables = load_tables(spark, write_golden(spark, f"{scratch}/in"))
    store = f"{scratch}/store"
    first = rows(jobs.month_end_reconciliation(tables, store, DEFAULT_CONFIG))
    again = rows(jobs.month_end_reconciliation(tables, store, DEFAULT_CONFIG))
    assert first == again == rows(portfolio.reconcile(tables))
    reports = spark.read.parquet(f"{store}/reports")
    assert sorted(r[0] for r in reports.select("report").distinct().collect()) == ["AFS", "IL", "ML"]
    assert reports.count() == portfolio.reviewed_loans(portfolio.reconcile(tables)).count()
    stored_reviews = spark.read.parquet(f"{store}/reviews").drop("date_key")
    assert rows(stored_reviews.select(*reviews.consolidate_reviews(tables).columns)) == rows(
        reviews.consolidate_reviews(tables)
    )


def test_rerun_replaces_only_its_month_end(spark, scratch):
    tables = golden_tables(spark)
    stored = jobs.rerun_overwrite(tables, f"{scratch}/store", DEFAULT_CONFIG)
    nov = portfolio.reconcile(tables, DEFAULT_CONFIG.for_date(20171130))
    dec = portfolio.reconcile(tables)
    assert rows(stored) == rows(nov.unionByName(dec))


def test_empty_rebuild_empties_its_month_end(spark, scratch):
    tables = golden_tables(spark)
    store = f"{scratch}/store"
    jobs.rerun_overwrite(tables, store, DEFAULT_CONFIG, runs=(20171130, 20171231))
    no_december = golden_tables(
        spark, {"ledger": [r for r in __import__("golden").LEDGER if r[0] != 20171231]}
    )
    stored = jobs.rerun_overwrite(no_december, store, DEFAULT_CONFIG, runs=(20171231,))
    assert stored.where("date_key = 20171231").count() == 0
    assert stored.where("date_key = 20171130").count() == portfolio.reconcile(
        tables, DEFAULT_CONFIG.for_date(20171130)
    ).count()


def test_merge_updates_in_place_and_a_second_merge_changes_nothing(spark, scratch):
    tables = golden_tables(spark)
    store = f"{scratch}/store"
    merged = rows(jobs.merge_review_backfill(tables, store, DEFAULT_CONFIG))
    expected = jobs.backfill_from_donors(portfolio.enrich_portfolio(tables), reviews.consolidate_reviews(tables))
    assert merged == rows(expected)
    table = jobs.portfolio_table(tables, store, "portfolio_enriched")
    jobs.merge_backfill(table, reviews.consolidate_reviews(tables), DEFAULT_CONFIG)
    assert rows(table.read()) == merged


def test_split_reports_are_disjoint_and_complete(spark, scratch):
    tables = golden_tables(spark)
    out = jobs.split_reports(tables, f"{scratch}/store", DEFAULT_CONFIG)
    reviewed = portfolio.reviewed_loans(portfolio.reconcile(tables))
    assert rows(out.drop("report")) == rows(reviewed)
    for src in ("AFS", "ML", "IL"):
        part = spark.read.parquet(f"{scratch}/store/reports/report={src}")
        assert rows(part.select(*reviewed.columns)) == rows(portfolio.reviewed_loans(reviewed, src))


def test_materialize_roundtrip_keeps_types(spark, scratch):
    tables = golden_tables(spark)
    stored = jobs.materialize_roundtrip(tables, f"{scratch}/store", DEFAULT_CONFIG)
    expected = portfolio.reconcile(tables)
    assert stored.schema.simpleString() == expected.schema.simpleString()
    assert rows(stored) == rows(expected)


def test_order_portfolio_ranks_like_sql_rank(spark, data_root):
    folder = f"{data_root}/odd"
    ranked = jobs.order_portfolio(load_tables(spark, folder), DEFAULT_CONFIG)
    got = ranked.collect()
    ranks = [r.sort_rank for r in got]
    assert ranks == sorted(ranks)
    want = compare.duck(folder).sql(ORDER_PORTFOLIO_SQL).fetchall()
    assert compare.bag(got) == compare.bag(want)


def test_all_month_ends_equal_one_run_per_month_end(spark, scratch):
    tables = golden_tables(spark)
    stored = jobs.reconcile_all_month_ends(tables, f"{scratch}/store", DEFAULT_CONFIG)
    per_month = portfolio.reconcile(tables, DEFAULT_CONFIG.for_date(20171130)).unionByName(
        portfolio.reconcile(tables)
    )
    assert rows(stored) == rows(per_month)
    assert os.path.isdir(f"{scratch}/store/portfolio/date_key=20171130")


def test_stored_job_keeps_the_optional_balance_column(spark, scratch):
    from dataclasses import replace

    tables = golden_tables(spark)
    cfg = replace(DEFAULT_CONFIG, with_orig_balance=True)
    stored = jobs.month_end_reconciliation(tables, f"{scratch}/store", cfg)
    expected = portfolio.reconcile(tables, cfg)
    assert stored.columns == expected.columns
    assert "orig_balance" in stored.columns
    assert rows(stored) == rows(expected)


def test_closed_month_end_is_emptied_and_foreign_ones_are_not_returned(spark, scratch):
    store = f"{scratch}/store"
    jobs.reconcile_all_month_ends(golden_tables(spark), store, DEFAULT_CONFIG)
    corrected = [tuple("CLOSED" if r[0] == 20171130 and v == "OPEN" else v for v in r) for r in golden.LEDGER]
    again = jobs.reconcile_all_month_ends(golden_tables(spark, {"ledger": corrected}), store, DEFAULT_CONFIG)
    assert {r.date_key for r in again.collect()} == {20171231}
    only_november = [r for r in golden.LEDGER if r[0] == 20171130]
    rest = jobs.reconcile_all_month_ends(golden_tables(spark, {"ledger": only_november}), store, DEFAULT_CONFIG)
    assert {(r.date_key, r.acct_nbr) for r in rest.collect()} == {(20171130, "A10")}


def test_source_without_reviewed_loans_has_an_empty_report(spark, scratch):
    tables = golden_tables(spark, {"ledger": [r for r in golden.LEDGER if r[1] != "IL"]})
    stored = jobs.split_reports(tables, f"{scratch}/store", DEFAULT_CONFIG)
    assert {r.report for r in stored.collect()} == {"AFS", "ML"}
    assert spark.read.parquet(f"{scratch}/store/reports/report=IL").count() == 0
