"""Log-structured tables written by micro-batches: one folder per batch id, merged on read."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

BATCH = "batch_id"

# Batch id of the folder that holds a table's starting rows (or none): it sorts before
# every micro-batch, and its presence lets an empty log be read with its schema.
BASE_BATCH = -1


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write ``df`` as the rows of batch ``batch_id`` under ``root``. Writing the same batch
    again replaces its folder, so a replay after a restart leaves no duplicates."""
    df.write.mode("overwrite").parquet(os.path.join(root, f"{BATCH}={int(batch_id)}"))


def read_log(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All batches written under ``root``, with a ``batch_id`` column. The schema is given so
    that no file listing is spent inferring it."""
    return spark.read.schema(f"{schema}, {BATCH} BIGINT").parquet(root)
