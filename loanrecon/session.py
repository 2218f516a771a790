"""Spark settings the reconciliation's plans rely on.

Adaptive execution re-plans joins once the real sizes of their inputs are
known (broadcasting a side that turned out small), coalesces small shuffle
partitions and splits skewed ones, which is how a loan number or review key
held by a large share of the rows is spread over several tasks. ANSI mode
makes a value that does not fit its declared type fail instead of turning
into NULL.
"""

from __future__ import annotations

import warnings

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def with_recommended_settings(builder: SparkSession.Builder, overrides: dict | None = None) -> SparkSession.Builder:
    """Apply ``RECOMMENDED_SETTINGS`` (and ``overrides``) to a session builder."""
    for key, value in {**RECOMMENDED_SETTINGS, **(overrides or {})}.items():
        builder = builder.config(key, value)
    return builder


def warn_on_missing_settings(spark: SparkSession) -> None:
    """Warn when adaptive execution or its skew split is switched off.

    Without them a key held by a large share of the rows (the placeholder
    loan number, a group of double-loaded rows) is joined in a single task.
    """
    for key in ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled"):
        if spark.conf.get(key, "true").lower() != "true":
            warnings.warn(f"{key} is off: skewed join keys will not be split across tasks", stacklevel=3)
