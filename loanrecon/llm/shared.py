"""Small helpers that several of the text operators use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrecon.sources.store import ensure_checkpoint_dir


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def cut(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to ``spark.checkpoint.dir``, the folder that all executors share."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def lowered(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it was; null counts as empty."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(F.coalesce(text, F.lit("")), upper, lower)
