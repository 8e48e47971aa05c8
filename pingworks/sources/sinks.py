"""Sinks: result tables, partitioned tables and the shared work folder.

Jobs that must survive a lost executor or driver write their intermediate and
final tables under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never to a machine-local temporary folder.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for ``name`` under the session's ``spark.checkpoint.dir``."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set: name a folder every executor can reach")
    return f"{base.rstrip('/')}/pingworks/{name}-{uuid.uuid4().hex[:12]}"


def write_result(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite") -> DataFrame:
    """Write a result table and return it read back from storage.

    A globally sorted result keeps its order across the written part files.
    """
    df.write.format(fmt).mode(mode).save(path)
    return df.sparkSession.read.format(fmt).schema(df.schema).load(path)


def write_partitioned(df: DataFrame, path: str, by, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` partitioned by ``by``, replacing only the partitions present in ``df``.

    Dynamic partition overwrite makes a rerun over the same input replace its
    partitions instead of appending duplicates, and leaves other partitions
    alone.  Rows are first gathered by partition, so that one has few files and
    a large one is written by several tasks.  Returns the whole table read back.
    """
    (
        df.hint("rebalance", *by).write.format(fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .save(path)
    )
    return df.sparkSession.read.format(fmt).schema(df.schema).load(path).select(*df.columns)


def materialize(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as Parquet to ``folder`` and return it read back.

    Cuts the lineage completely: the returned plan is a plain file scan, so
    iterative jobs keep a constant-size plan and a lost executor recomputes
    from the written files, not from the start of the loop.
    """
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
