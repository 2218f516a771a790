"""Storing results as tables in the cluster's shared folder.

Stored tables live under the folder the session names in
``spark.checkpoint.dir`` (a location every executor can reach). Each job
run takes a fresh sub-folder, so a run never touches files it did not write.
Month-end results are kept in tables partitioned by ``date_key``; a rebuild
replaces exactly its own month-end with ``INSERT OVERWRITE ... PARTITION``,
which also empties the month-end when the rebuild has no rows.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def shared_folder(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder all executors share"
        )
    return folder.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the configured shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_folder(spark)}/loanrecon/{job}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the stored table.

    The returned frame reads the written files, so later steps reuse the
    result instead of recomputing its lineage, and column names, order and
    types are those of ``df``.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored.select(df.columns)


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


class PartitionedTable:
    """A Parquet table in the session catalog, partitioned by some columns.

    ``overwrite_partition`` replaces one partition (static spec); rows of
    other partitions stay. ``overwrite_partitions`` replaces exactly the
    partitions present in the new rows (dynamic overwrite).
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        path: str,
        schema: StructType,
        partition_by: list[str],
    ):
        self.spark = spark
        self.name = name
        self.path = path
        self.schema = schema
        self.partition_by = list(partition_by)
        self.columns = [f.name for f in schema.fields]
        self.data_columns = [c for c in self.columns if c not in self.partition_by]
        existed = path_exists(spark, path)
        if not existed:
            make_folder(spark, path)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema)}) USING parquet "
            f"OPTIONS ('partitionOverwriteMode' 'dynamic') "
            f"PARTITIONED BY ({', '.join(self.partition_by)}) LOCATION '{path}'"
        )
        if existed:
            # Register partitions already stored by an earlier session.
            spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")

    def _stage(self, df: DataFrame) -> str:
        view = f"{self.name}_incoming_{uuid.uuid4().hex[:8]}"
        df.select(self.columns).createOrReplaceTempView(view)
        return view

    def overwrite_partition(self, df: DataFrame, spec: dict) -> None:
        """Replace the partition ``spec`` (e.g. ``{'date_key': 20171231}``) by ``df``'s rows.

        Rows of ``df`` outside ``spec`` are not written.
        """
        view = self._stage(df)
        spec_sql = ", ".join(f"{k} = {_literal(v)}" for k, v in spec.items())
        where = " AND ".join(f"{k} = {_literal(v)}" for k, v in spec.items())
        rest = self.data_columns + [c for c in self.partition_by if c not in spec]
        self.spark.sql(
            f"INSERT OVERWRITE TABLE {self.name} PARTITION ({spec_sql}) "
            f"SELECT {', '.join(f'`{c}`' for c in rest)} FROM {view} WHERE {where}"
        )
        self.spark.catalog.dropTempView(view)

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Replace every partition that ``df`` has rows for; leave the others."""
        view = self._stage(df)
        self.spark.sql(
            f"INSERT OVERWRITE TABLE {self.name} "
            f"SELECT {', '.join(f'`{c}`' for c in self.data_columns + self.partition_by)} FROM {view}"
        )
        self.spark.catalog.dropTempView(view)

    def stored(self, column: str) -> set[int]:
        """Values of an integer partition column that the table has folders for; no data is read."""
        folders = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        steps = [step.split("=") for r in folders for step in r["partition"].split("/")]
        return {int(value) for name, value in steps if name == column and value.isdigit()}

    def read(self) -> DataFrame:
        return self.spark.table(self.name).select(self.columns)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly remote) file system."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jvm_path))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder ``path`` (and its parents) for a table this run starts."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(jvm_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jvm_path) and fs.getFileStatus(jvm_path).isDirectory())


def table_name(store_dir: str, table: str) -> str:
    """Catalog name of ``table`` stored under ``store_dir`` (stable per folder)."""
    digest = hashlib.sha1(store_dir.encode("utf-8")).hexdigest()[:12]
    return f"loanrecon_{digest}_{table}"


def _literal(v) -> str:
    if isinstance(v, str):
        return "'" + v.replace("'", "''") + "'"
    return str(v)
