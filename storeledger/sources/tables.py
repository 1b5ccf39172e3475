"""Landing tables and their schemas.

Every job reads its inputs through :func:`read_table`, which applies an
explicit schema so that Parquet files written by other tools never change
column types under the jobs (a branch folder ``001`` must stay text, a money
column must stay text, ...).  Timestamps carry no zone.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SELLER_COLUMNS = [
    "vendedor",
    "cliente",
    "tipo_venda",
    "data_venda",
    "numero_venda",
    "valor_total",
    "comissao_vendedor",
    "comissao_supervisor",
    "filial",
]

SALE_FIELDS = SELLER_COLUMNS[1:8]

CELL = StructType(
    [
        StructField("text", StringType()),
        StructField("num", DoubleType()),
        StructField("at", TimestampNTZType()),
    ]
)

SCHEMAS: dict[str, StructType] = {
    # Decoded pages of delivered seller reports, one row per page.
    "report_pages": StructType(
        [
            StructField("doc_id", StringType()),
            StructField("profile", StringType()),
            StructField("load_date", DateType()),
            StructField("arrival_ts", TimestampNTZType()),
            StructField("page_no", IntegerType()),
            StructField("text", StringType()),
        ]
    ),
    # Decoded first sheet of delivered detail workbooks, one row per sheet row.
    "sheet_rows": StructType(
        [
            StructField("doc_id", StringType()),
            StructField("profile", StringType()),
            StructField("load_date", DateType()),
            StructField("arrival_ts", TimestampNTZType()),
            StructField("row_no", IntegerType()),
            StructField("cells", ArrayType(CELL)),
        ]
    ),
    # Responses intercepted while fetching reports.
    "captures": StructType(
        [
            StructField("capture_id", StringType()),
            StructField("profile", StringType()),
            StructField("captured_at", TimestampNTZType()),
            StructField("seq", IntegerType()),
            StructField("url", StringType()),
            StructField("content_type", StringType()),
            StructField("content", BinaryType()),
        ]
    ),
    # Silver seller rows of past extraction runs.
    "seller_batches": StructType(
        [
            StructField("batch_id", StringType()),
            StructField("filial", StringType()),
            StructField("load_date", DateType()),
            StructField("loaded_at", TimestampNTZType()),
        ]
        + [StructField(c, StringType()) for c in SELLER_COLUMNS if c != "filial"]
    ),
    # Gold seller history, all text.
    "seller_history": StructType([StructField(c, StringType()) for c in SELLER_COLUMNS]),
    # Requested refresh runs.
    "run_requests": StructType(
        [
            StructField("run_id", LongType()),
            StructField("requested_at", TimestampNTZType()),
            StructField("run_date", DateType()),
            StructField("profiles", StringType()),
            StructField("scope", StringType()),
        ]
    ),
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of a landing table inside a tables folder."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a landing table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
