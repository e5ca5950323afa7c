"""Shared steps of the corpus operators: stored intermediate tables and batches for Python tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from barstats.sources.tables import new_work_dir


#: Bytes of the rows that a Python task gets at once.  Spark and the task each hold copies of them outside the JVM's heap.
BATCH_BYTES = 8_000_000
ARROW_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def limit_batches(spark: SparkSession) -> None:
    """From now on the session's Python tasks get about `BATCH_BYTES` of rows at once; a limit of its own stays.

    The limit counts when a query runs, which may be long after the operator returned it, so it is not taken back.
    """
    spark.conf.set(ARROW_BYTES, spark.conf.get(ARROW_BYTES, str(BATCH_BYTES)))


@contextmanager
def shuffle_files_removed(spark: SparkSession) -> Iterator[None]:
    """Spark removes the shuffle files of each query run within as soon as it ends, not when the JVM collects garbage."""
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write the rows to a new folder under the shared checkpoint folder and read them back.

    Later steps start from the stored rows, also when the executors that made them are lost.
    """
    path = new_work_dir(df.sparkSession, purpose)
    with shuffle_files_removed(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_by_key(df: DataFrame, key: str, purpose: str) -> DataFrame:
    """Like `stored`, in buckets of `key`: a later join on it reads the rows in place instead of shuffling them."""
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    name = f"{purpose}_{path.rsplit('/', 1)[1]}"
    with shuffle_files_removed(spark):
        (df.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), key)
         .option("path", path).option("compression", "zstd").saveAsTable(name))
    table = spark.table(name)
    table.schema  # resolved here, as only the files stay
    spark.sql(f"DROP TABLE {name}")
    return table


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def by_size(batches: Iterator[pa.RecordBatch], column: str, limit: int) -> Iterator[pa.RecordBatch]:
    """The same rows in slices whose `column` holds about `limit` bytes, one longer value at the least."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str,
                column: str, limit: int = 2_000_000) -> DataFrame:
    """Apply `function` to slices of about `limit` characters of `column`."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, column, limit):
            made = function(batch)
            if made is not None:
                yield made

    return df.mapInArrow(each, schema)
