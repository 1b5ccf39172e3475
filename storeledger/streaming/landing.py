"""Reading whole deliveries from a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from storeledger.sources.lake import on_load_days


def whole_deliveries(batch: DataFrame, landing_dir: str) -> DataFrame:
    """All landed rows of the deliveries that a micro-batch holds rows of.

    A delivery can be spread over several files, and so over several
    micro-batches; the last of them sees it complete.  Only the load days of
    these deliveries are read: from their own folders if the landing is
    partitioned by ``load_date``, else from files whose statistics match.
    """
    landed = batch.sparkSession.read.schema(batch.schema).parquet(landing_dir)
    return on_load_days(landed, batch).join(batch.select("doc_id").distinct(), "doc_id", "left_semi")
