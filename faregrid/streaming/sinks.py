"""Restart-safe sinks for streaming aggregates.

A running aggregate in update mode emits, per micro-batch, the groups whose value changed. The
changelog sink writes each micro-batch to its own folder named by batch id, replacing that folder
if the batch is replayed after a failure, so a replay never duplicates rows. Reading takes, per
key, the row of the latest batch: the current value of the aggregate. Storage grows with updates,
not with input rows, and a reader never scans the input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.session import folder_exists

BATCH_COLUMN = "_batch"


def changelog_writer(out_dir: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing batch ``n`` to ``out_dir/_batch=n``, idempotently."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/{BATCH_COLUMN}={batch_id}")

    return write


def read_latest(
    spark: SparkSession, out_dir: str, keys: list[str], schema: str
) -> DataFrame:
    """Current value per key of a changelog folder: the row from the latest batch holding it.

    ``schema`` is the DDL of the aggregate's columns (without the batch column).
    """
    full_schema = f"{schema}, {BATCH_COLUMN} bigint"
    if not folder_exists(spark, out_dir):
        return spark.createDataFrame([], schema)
    changes = spark.read.schema(full_schema).parquet(out_dir)
    value_cols = [c for c in changes.columns if c not in keys and c != BATCH_COLUMN]
    latest = changes.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.col(BATCH_COLUMN)).alias("_v")
    )
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def read_appended(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """Rows committed by a file sink (its metadata log lists the committed files)."""
    if not folder_exists(spark, out_dir):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(out_dir)
