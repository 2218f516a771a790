"""Readers that hold every input to its declared schema.

A missing column or a column of another type fails the read with
``SchemaMismatch`` instead of being guessed or silently filled with NULLs.
Columns are returned in declared order; extra stored columns are ignored and
never read (Parquet column pruning).

Spark takes a folder's schema from one of its files and fills what other files
lack with NULLs. So the footers of all files are read, in parallel, and every
different file schema is checked.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanrecon.schemas import INPUT_SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table does not carry the declared columns and types."""


def check_schema(actual: StructType, declared: StructType, name: str = "table") -> None:
    stored = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name!r}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name!r} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def distinct_file_schemas(spark: SparkSession, path: str) -> dict[str, str]:
    """Every different Parquet schema among the files at ``path``, as text, with one file that has it."""
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    reader = spark.sparkContext._jvm.org.apache.parquet.hadoop.ParquetFileReader
    found = {}
    for status in location.getFileSystem(hadoop).globStatus(location) or []:
        for footer in reader.readAllFootersInParallel(hadoop, status, True):
            found[footer.getParquetMetadata().getFileMetaData().getSchema().toString()] = footer.getFile().toString()
    return found


def check_files(spark: SparkSession, path: str, schema: StructType, name: str | None = None) -> StructType:
    """Hold every file at ``path`` to ``schema``; return the table's schema.

    Columns that folder names give (``date_key=...``) need not be stored in the files.
    """
    table = spark.read.parquet(path).schema
    check_schema(table, schema, name or path)
    files = distinct_file_schemas(spark, path)
    for file in files.values() if len(files) > 1 else ():
        stored = spark.read.parquet(file).schema
        in_folders = {step.partition("=")[0] for step in file.split("/")[:-1] if "=" in step}
        expected = [f for f in schema.fields if f.name in stored.names or f.name not in in_folders]
        check_schema(stored, StructType(expected), f"{name or path}, file {file}")
    return table


def read_table(spark: SparkSession, path: str, schema: StructType, name: str | None = None) -> DataFrame:
    """Read a Parquet table (file or partitioned folder) whose files all hold ``schema``."""
    stored = check_files(spark, path, schema, name)
    return spark.read.schema(stored).parquet(path).selectExpr(*[f"`{f.name}`" for f in schema.fields])


def table_paths(base_dir: str, names=tuple(INPUT_SCHEMAS)) -> dict[str, str]:
    """Conventional layout: one ``<name>.parquet`` per input under ``base_dir``."""
    base = base_dir.rstrip("/")
    return {name: f"{base}/{name}.parquet" for name in names}


class LoanTables:
    """The eight inputs of the reconciliation, read lazily on first use.

    ``locations`` maps each input name to its path. Every table is read with
    its declared schema the first time it is used, so a query that needs only
    the ledger never touches the other inputs.
    """

    def __init__(self, spark: SparkSession, locations: Mapping[str, str]):
        self.spark = spark
        self.locations = dict(locations)
        self._frames: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name not in self.locations:
                raise KeyError(f"no location given for input {name!r}")
            self._frames[name] = read_table(self.spark, self.locations[name], INPUT_SCHEMAS[name], name)
        return self._frames[name]

    @property
    def ledger(self) -> DataFrame:
        return self.table("ledger")

    @property
    def origination(self) -> DataFrame:
        return self.table("origination")

    @property
    def loan_facts(self) -> DataFrame:
        return self.table("loan_facts")

    @property
    def employee_loans(self) -> DataFrame:
        return self.table("employee_loans")

    @property
    def collateral(self) -> DataFrame:
        return self.table("collateral")

    def with_table(self, name: str, df: DataFrame) -> "LoanTables":
        """A copy whose ``name`` input is ``df`` (e.g. a stream or a test frame)."""
        other = LoanTables(self.spark, self.locations)
        other._frames = {**self._frames, name: df}
        return other


def load_tables(spark: SparkSession, locations: Mapping[str, str] | str) -> LoanTables:
    """Inputs from a mapping of name to path, or from a folder of ``<name>.parquet`` files."""
    from loanrecon.session import warn_on_missing_settings

    warn_on_missing_settings(spark)
    if isinstance(locations, str):
        locations = table_paths(locations)
    return LoanTables(spark, locations)


def tables_from_frames(spark: SparkSession, frames: Mapping[str, DataFrame]) -> LoanTables:
    """Inputs given as DataFrames (already conforming to the declared schemas)."""
    tables = LoanTables(spark, {})
    for name, df in frames.items():
        check_schema(df.schema, INPUT_SCHEMAS[name], name)
        tables._frames[name] = df.select([F.col(f"`{f.name}`") for f in INPUT_SCHEMAS[name].fields])
    return tables
