"""Partitioned Silver and Gold tables on shared storage.

Tables are plain Parquet folders partitioned by day or month.  Writes use
dynamic partition overwrite, so a job replaces exactly the partitions its
output touches and leaves all others alone; a rerun with the same input
rewrites the same partitions with the same rows.

There is no multi-partition transaction: one writer per table is assumed, and
an interrupted write is repaired by rerunning the job.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storeledger.session import checkpoint_root


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path in its form."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def _holds_data(fs, path) -> bool:
    """Whether a folder holds any data file; stops at the first."""
    files = fs.listFiles(path, True)
    while files.hasNext():
        if not files.next().getPath().getName().startswith(("_", ".")):
            return True
    return False


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table with ``schema``; only a missing path counts as an empty table.

    Any other failure (corrupt files, permissions, schema mismatch) is raised,
    so a broken history can never be mistaken for a first run.  That includes a
    folder without data files: tables are never written so, hence it lost them.
    """
    fs, folder = _file_system(spark, path)
    if not fs.exists(folder):
        return spark.createDataFrame([], schema)
    if not _holds_data(fs, folder):
        raise FileNotFoundError(f"{path} exists but its data files are gone")
    return spark.read.schema(schema).parquet(path)


def on_load_days(table: DataFrame, days: DataFrame) -> DataFrame:
    """Rows of ``table`` on the load days of ``days``, read from the partitions of these days only.

    The list of days is bounded by the calendar.
    """
    found = [row["load_date"] for row in days.select("load_date").distinct().collect()]
    of_days = F.col("load_date").isin([day for day in found if day is not None])
    if None in found:
        of_days = of_days | F.col("load_date").isNull()
    return table.where(of_days)


def write_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Replace the partitions present in ``df`` and keep all others.

    Rows are gathered by partition, so a small partition is one file; adaptive
    execution splits large partitions over several writers and merges small ones.
    Without rows nothing changes, and a missing table stays missing.
    """
    fs, folder = _file_system(df.sparkSession, path)
    is_new = not fs.exists(folder)
    (
        df.hint("rebalance", *[F.col(c) for c in partition_cols])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )
    if is_new and fs.exists(folder) and not _holds_data(fs, folder):
        fs.delete(folder, True)  # made by this write, which had no rows


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint root for intermediate tables."""
    return f"{checkpoint_root(spark).rstrip('/')}/storeledger/{name}-{uuid.uuid4().hex}"


def written_once(df: DataFrame, name: str) -> DataFrame:
    """Write rows that a query reads several times to shared storage, and read them back.

    For queries that return a lazy DataFrame, which may be read after they end;
    the folder stays until the platform clears the checkpoint root.
    """
    path = work_path(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class ScratchTables:
    """Intermediate tables written to shared storage and removed when the block ends.

    ``materialize(df)`` writes ``df`` once as Parquet under the checkpoint
    root and returns a DataFrame reading it: the lineage is cut (a job may
    then overwrite partitions of a table the rows were computed from) and the
    rows survive the loss of executors.  Only folders created here are
    removed on exit; with ``keep_failed`` they stay if the block fails.
    """

    def __init__(self, spark: SparkSession, name: str = "scratch", keep_failed: bool = False):
        self.spark = spark
        self.keep_failed = keep_failed
        self.root = work_path(spark, name)
        self.count = 0

    def materialize(self, df: DataFrame) -> DataFrame:
        self.count += 1
        path = f"{self.root}/t{self.count}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> ScratchTables:
        return self

    def __exit__(self, *exc) -> None:
        if self.keep_failed and exc[0] is not None:
            return
        fs, path = _file_system(self.spark, self.root)
        if fs.exists(path):
            fs.delete(path, True)
