"""Bring differently shaped tables onto one schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def conform(df: DataFrame, mapping: Mapping[str, str | Column], schema: StructType) -> DataFrame:
    """Select ``schema``'s columns in order, each taken from ``mapping[name]``.

    A mapping value is a source column name or a Column. One source column may
    feed several targets. Each value is cast to the target type; with ANSI
    mode a value that does not fit fails instead of turning into NULL.
    """
    out = []
    for field in schema.fields:
        src = mapping[field.name]
        col = F.col(f"`{src}`") if isinstance(src, str) else src
        out.append(col.cast(field.dataType).alias(field.name))
    return df.select(out)


def tag_source(df: DataFrame, code: str, column: str = "src_type_cd") -> DataFrame:
    """Add (or replace) a constant column naming where the rows came from."""
    return df.withColumn(column, F.lit(code))
