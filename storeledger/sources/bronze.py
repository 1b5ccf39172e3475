"""Bronze landing of delivered files.

Report files arrive in a drop folder under their dated object keys
(``venda_vendedores/<branch>/venda_vendedores_<yyyy-MM-dd>.pdf``,
``venda_detalhado/<branch>/venda_detalhada_<yyyy-MM-dd>.xlsx``; the default
branch has no folder).  Landing reads them with Spark's ``binaryFile``
source, recovers dataset, branch and load day from the key, and appends the
bytes unchanged to a Bronze Parquet table: every arrival is kept, so later
reloads of a day never overwrite an earlier delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.functions.branches import DEFAULT_BRANCH
from storeledger.sources.lake import ScratchTables, read_or_empty

# Object key of a delivered report: dataset folder, optional branch folder,
# file stem, load day and extension.
OBJECT_KEY_PATTERN = (
    r"(venda_vendedores|venda_detalhado)/(?:([^/]+)/)?(?:venda_vendedores|venda_detalhada)_"
    r"([0-9]{4}-[0-9]{2}-[0-9]{2})\.(pdf|xlsx|xls)$"
)
BRONZE_PARTITIONS = ["dataset", "load_date"]


def read_drop_folder(spark: SparkSession, drop_dir: str) -> DataFrame:
    """Delivered files under ``drop_dir`` with dataset, branch and load day from their keys.

    Files whose path does not follow the object-key layout are left out
    (they are listed by :func:`unrecognised_files`).
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(drop_dir)
    return _keyed(files).where(F.col("dataset") != "")


def _keyed(files: DataFrame) -> DataFrame:
    path = F.col("path")
    branch = F.regexp_extract(path, OBJECT_KEY_PATTERN, 2)
    return files.select(
        F.sha2(F.concat_ws("|", path, F.col("modificationTime").cast("string")), 256).alias("doc_id"),
        path.alias("path"),
        F.regexp_extract(path, OBJECT_KEY_PATTERN, 1).alias("dataset"),
        F.when(branch == "", F.lit(DEFAULT_BRANCH)).otherwise(branch).alias("filial"),
        F.to_date(F.regexp_extract(path, OBJECT_KEY_PATTERN, 3)).alias("load_date"),
        F.col("modificationTime").cast("timestamp_ntz").alias("arrival_ts"),
        F.col("length").alias("bytes"),
        F.col("content"),
    )


def unrecognised_files(spark: SparkSession, drop_dir: str) -> DataFrame:
    """Files in the drop folder whose path is not a report object key."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(drop_dir)
    return _keyed(files).where(F.col("dataset") == "").select("path", "bytes", "arrival_ts")


def land_files(spark: SparkSession, drop_dir: str, bronze_dir: str) -> DataFrame:
    """Append the delivered files to Bronze; return the Bronze rows of the drop folder's files.

    Files already in Bronze (same path and modification time) are not
    landed again, so rerunning the landing over the same drop folder is safe.
    """
    incoming = read_drop_folder(spark, drop_dir)
    landed = read_or_empty(spark, bronze_dir, bronze_schema(incoming)).select("doc_id")
    with ScratchTables(spark, "bronze-landing") as scratch:
        # Staged first: the write must not re-read the Bronze it appends to.
        staged = scratch.materialize(incoming.join(landed, "doc_id", "left_anti"))
        staged.write.mode("append").partitionBy(*BRONZE_PARTITIONS).parquet(bronze_dir)
    bronze = spark.read.schema(bronze_schema(incoming)).parquet(bronze_dir)
    return bronze.join(read_drop_folder(spark, drop_dir).select("doc_id"), "doc_id", "left_semi")


def bronze_schema(files: DataFrame):
    """Schema of the Bronze table: the landed columns, partition columns last."""
    from pyspark.sql.types import StructType

    fields = [f for f in files.schema.fields if f.name not in BRONZE_PARTITIONS]
    parts = [files.schema[p] for p in BRONZE_PARTITIONS]
    return StructType(fields + parts)


def read_bronze(spark: SparkSession, bronze_dir: str, dataset: str) -> DataFrame:
    """Bronze rows of one dataset (partition-pruned on ``dataset``)."""
    from pyspark.sql.types import BinaryType, DateType, LongType, StringType, StructField, StructType, TimestampNTZType

    schema = StructType([
        StructField("doc_id", StringType()), StructField("path", StringType()), StructField("filial", StringType()),
        StructField("arrival_ts", TimestampNTZType()), StructField("bytes", LongType()),
        StructField("content", BinaryType()), StructField("dataset", StringType()),
        StructField("load_date", DateType()),
    ])
    return spark.read.schema(schema).parquet(bronze_dir).where(F.col("dataset") == dataset)
