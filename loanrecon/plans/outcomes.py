"""How loans end: outcomes within a year of each month-end, and loss curves per origination year."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanrecon.config import DEFAULT_CONFIG, ReconConfig
from loanrecon.functions.text import match_in, match_key, sql_string
from loanrecon.plans.portfolio import FILL_FROM_REVIEW, enriched_with_reviews
from loanrecon.schemas import PORTFOLIO_COLUMNS
from loanrecon.sources.readers import LoanTables

CHARGED_OFF = "CHARGED OFF"


def month_number(date_key: str) -> str:
    """Calendar months of a yyyyMMdd number, counted through the years."""
    return f"({date_key} div 10000 * 12 + {date_key} div 100 % 100)"


def loan_outcomes(ledger: DataFrame, cfg: ReconConfig = DEFAULT_CONFIG, months: int = 12) -> DataFrame:
    """``(source, account, date_key, outcome, outcome_date_key)``: how each loan ended in the months after each month-end.

    Loans are told apart by source and account in match form. The outcome is the
    first status other than open; it is NULL for loans that stay open or are not
    followed. A loan has one row per month-end, so its window stays small.
    """
    status = match_key("status_description")
    ending = F.when(status != cfg.open_status.upper(), status)
    loan = [match_key("src_type_cd").alias("source"), match_key("acct_nbr").alias("account")]
    monthly = ledger.groupBy(*loan, "date_key").agg(F.min(ending).alias("ending"))
    ahead = Window.partitionBy("source", "account").orderBy(F.expr(month_number("date_key"))).rangeBetween(1, months)
    first = F.min(F.when(F.col("ending").isNotNull(), F.struct("date_key", "ending"))).over(ahead)
    return monthly.withColumn("first", first).select(
        "source", "account", "date_key", F.col("first.ending").alias("outcome"), F.col("first.date_key").alias("outcome_date_key")
    )


def credit_outcomes(tables: LoanTables, cfg: ReconConfig = DEFAULT_CONFIG, months: int = 12) -> DataFrame:
    """Open loans of every month-end with their original credit attributes and how they ended within ``months``.

    The current score is the ledger's own, since reviews are later than most
    month-ends. ``months_followed`` counts the snapshots there are in the months
    ahead, so that survivors differ from loans that nobody could follow yet.
    """
    # One row per month-end, so this window without partitions stays small.
    ahead = Window.orderBy(F.expr(month_number("date_key"))).rangeBetween(1, months)
    followed = tables.ledger.select("date_key").distinct().withColumn("months_followed", F.count(F.lit(1)).over(ahead))
    outcomes = loan_outcomes(tables.ledger, cfg, months).join(followed, "date_key")
    filled = {c: f"{FILL_FROM_REVIEW[c]} AS {c}" for c in ("orig_fico", "orig_ltv")}
    loans = enriched_with_reviews(tables, cfg, all_dates=True).selectExpr(
        *[filled.get(c, c) for c in PORTFOLIO_COLUMNS[:10]], "upper(rtrim(src_type_cd)) AS source", "upper(rtrim(acct_nbr)) AS account"
    )
    return loans.join(outcomes, ["source", "account", "date_key"]).select(
        *PORTFOLIO_COLUMNS[:10], "outcome", "outcome_date_key", "months_followed"
    )


def loss_curves(tables: LoanTables, cfg: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """Share of loans still open and share charged off by age in months, per origination year.

    Loans still on the books count as at risk up to their last age only (the
    product-limit estimate for ``still_open``; charge-offs accumulate at the rate
    of each age among the loans that got there).
    """
    ends, charged = match_key("status_description") != cfg.open_status.upper(), match_in("status_description", [CHARGED_OFF])
    monthly = (
        tables.ledger.where(match_in("src_type_cd", cfg.sources) & F.col("status_description").isNotNull())
        .groupBy(match_key("src_type_cd").alias("source"), match_key("acct_nbr").alias("account"), F.expr(month_number("date_key")).alias("month"))
        .agg(F.min("orig_dt").alias("orig_dt"), F.max(ends).alias("ends"), F.max(charged).alias("charged"))
    )
    loan = Window.partitionBy("source", "account")
    aged = (
        monthly.withColumn("orig_dt", F.min("orig_dt").over(loan))
        .withColumn("age", F.col("month") - F.year("orig_dt") * 12 - F.month("orig_dt")).where("age >= 0")
        .withColumn("last", F.min(F.when(F.col("ends"), F.col("age"))).over(loan)).where("last is null or age <= last")
    )
    ages = aged.groupBy(F.year("orig_dt").alias("orig_year"), F.col("age").cast("int").alias("age")).agg(
        F.count(F.lit(1)).alias("at_risk"), F.count_if("ends").alias("ended"), F.count_if(F.col("ends") & F.col("charged")).alias("charged_off")
    )
    until = Window.partitionBy("orig_year").orderBy("age")
    open_before = F.coalesce(F.lag("still_open").over(until), F.lit(1.0))
    return (
        ages.withColumn("still_open", F.product(1 - F.col("ended") / F.col("at_risk")).over(until))
        .withColumn("lost", F.col("charged_off") / F.col("at_risk") * open_before)
        .withColumn("charged_off_share", F.sum("lost").over(until)).drop("lost")
    )
