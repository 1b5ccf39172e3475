"""What the corpus operators share: reading tables, work tables, and texts as byte arrays."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.session import checkpoint_root

# White space that separates words: space and the control characters tab to carriage return.
SPACES = b" \t\n\x0b\x0c\r"

# Lets Spark delete a query's shuffle files as soon as the query ends.
END_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# How many rows Spark hands to Python at once.
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"

# Stands for a missing document id where ids are ordered; nulls come first.
NO_ID = -(2**63)


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def work_table(df: DataFrame, name: str, batch_rows: int | None = None) -> DataFrame:
    """Write a DataFrame to the shared checkpoint folder and read it back.

    Cuts the lineage: what follows survives lost executors without redoing the
    work, and several readers share one computation.  Nothing reads the shuffles
    behind the table again, so their files go as soon as it is written.
    ``batch_rows`` limits the rows that Python code in the plan gets at once, for
    rows that are large.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
    settings = {END_SHUFFLES: "true"} | ({BATCH_ROWS: str(batch_rows)} if batch_rows else {})
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        df.write.parquet(path)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    return spark.read.schema(df.schema).parquet(path)


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the held-out fold, by the checksum of its id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds == fold


def text_slices(column: pa.Array, max_bytes: int = 1 << 19) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``max_bytes``.

    Yields the first row, the row after the last, the UTF-8 bytes of the run
    and where each text starts in them (with the end as last entry).  Null
    texts are empty; a longer text is a run of its own.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + max_bytes, "right")) - 1)
        yield first, last, data[starts[first] : starts[last]], starts[first : last + 1] - starts[first]
        first = last
