"""Named tables and views in the Spark catalog, and the job's shared working folder.

Tables are external Parquet tables whose folder lies under the session's
``spark.sql.warehouse.dir`` as ``<layer>.db/<name>``, so a later session can overwrite them
even though an in-memory catalog has forgotten them.  Working files (stream checkpoints,
lineage cuts) go under the session's checkpoint folder (``spark.checkpoint.dir``), which on
a cluster is shared storage; a folder is chosen only when the session has none.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CHECKPOINT_SUBDIR = "_checkpoints"


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def warehouse_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def table_location(spark: SparkSession, layer: str, name: str) -> str:
    return f"{warehouse_dir(spark)}/{layer}.db/{name}"


def qualified(layer: str, name: str) -> str:
    return f"{_quote(layer)}.{_quote(name)}"


def ensure_layer(spark: SparkSession, layer: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(layer)}")


def publish_table(df: DataFrame, layer: str, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as table ``layer.name``, replacing earlier contents, and return the stored rows."""
    spark = df.sparkSession
    ensure_layer(spark, layer)
    writer = df.write.mode("overwrite").format("parquet").option("path", table_location(spark, layer, name))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(qualified(layer, name))
    return spark.table(qualified(layer, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether the file or folder is there, on any storage that Spark reads; other faults are raised."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found)


def table_exists(spark: SparkSession, layer: str, name: str) -> bool:
    """Whether the table is in the catalog or was completely written by an earlier session, which is then added to it."""
    if spark.catalog.tableExists(qualified(layer, name)):
        return True
    location = table_location(spark, layer, name)
    if not path_exists(spark, f"{location}/_SUCCESS"):
        return False
    ensure_layer(spark, layer)
    spark.catalog.createTable(qualified(layer, name), path=location, source="parquet")
    if any(column.isPartition for column in spark.catalog.listColumns(qualified(layer, name))):
        spark.catalog.recoverPartitions(qualified(layer, name))
    return True


def read_table(spark: SparkSession, layer: str, name: str) -> DataFrame:
    return spark.table(qualified(layer, name))


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` under ``name`` without copying it; the view stays a lazy plan."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set to one under the warehouse only when unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    root = configured or f"{warehouse_dir(spark)}/{DEFAULT_CHECKPOINT_SUBDIR}"
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name for one run's working files, under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/barstats/{purpose}/{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet under the checkpoint folder and read back: later steps read only the columns they need."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the checkpoint folder so later steps start from stored rows."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
