"""Month-end loan portfolio reconciliation on Spark.

The package rebuilds a month-end credit-attribute reconciliation as
DataFrame jobs: it merges manually kept review lists, joins the ledger
snapshot to four lookups on keys derived from the loan number, chooses each
loan's original credit score and loan-to-value ratio by precedence rules,
fills the remaining gaps from the reviews and reports the reviewed loans per
source system.

Layout:

* ``functions`` - Column expressions: text match form, key derivation, rules.
* ``operators`` - domain-free DataFrame operators (conform, distinct union,
  keyed left joins, backfill, distributed ranking).
* ``sources``   - readers with declared schemas and table writers.
* ``plans``     - the reconciliation itself and its diagnostic queries.
* ``streaming`` - Structured Streaming versions of the review consolidation
  and of the portfolio maintenance.
* ``queries``   - one ``(spark, tables_dir)`` function per named query.
"""

from loanrecon.config import ReconConfig, DEFAULT_CONFIG

__all__ = ["ReconConfig", "DEFAULT_CONFIG"]
