"""Table readers with declared schemas.

Readers return lazy DataFrames: the Parquet scan only materialises the
columns and row groups that the downstream plan asks for.
"""

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pingworks.schema import (
    FEED_SCHEMA,
    LINE_SCHEMA,
    PATTERN_STOP_SCHEMA,
    PING_SCHEMA,
    RAW_LINE_SCHEMA,
    STOP_SCHEMA,
    VEHICLE_SCHEMA,
)


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a data folder holding ``<name>.parquet``."""
    return os.path.join(root, f"{name}.parquet")


def read_pings(spark: SparkSession, path: str) -> DataFrame:
    """The loaded pings table (ten feed columns plus ``received_at``)."""
    return spark.read.schema(PING_SCHEMA).parquet(path)


def read_ping_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw feed lines not yet loaded: ``file_name, line_no, value``."""
    return spark.read.schema(RAW_LINE_SCHEMA).parquet(path)


def read_vehicles(spark: SparkSession, path: str) -> DataFrame:
    """The fleet register."""
    return spark.read.schema(VEHICLE_SCHEMA).parquet(path)


def read_bus_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the network."""
    return spark.read.schema(LINE_SCHEMA).parquet(path)


def read_bus_stops(spark: SparkSession, path: str) -> DataFrame:
    """Stops of the network."""
    return spark.read.schema(STOP_SCHEMA).parquet(path)


def read_pattern_stops(spark: SparkSession, path: str) -> DataFrame:
    """Stop sequence of each pattern."""
    return spark.read.schema(PATTERN_STOP_SCHEMA).parquet(path)


def read_pings_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Scan a folder of headerless, comma-separated, unquoted feed files with the declared schema.

    Spark's CSV reader in permissive mode: a field that does not parse becomes
    NULL and fields after the tenth are ignored.  Use ``rawlines.ingest_lines``
    when rejected lines must be flagged rather than nulled.
    """
    return (
        spark.read.schema(FEED_SCHEMA)
        .option("header", "false")
        .option("quote", "")
        .option("mode", "PERMISSIVE")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .option("ignoreLeadingWhiteSpace", "true")
        .option("ignoreTrailingWhiteSpace", "true")
        .csv(path)
    )


def read_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw feed files as lines: ``file_name, line_no, value``, ready for ``rawlines`` and the loader.

    Large files are read in blocks by several tasks.  A line's number is its
    place in its block plus the lines of the blocks before, which a first scan
    counts.  Only a line feed ends a line; carriage returns stay in ``value``
    for the parser to strip.  Files must not change while they are read.
    """
    rows = spark.read.text(path, lineSep="\n").select(
        F.input_file_name().alias("file_name"), F.expr("input_file_block_start()").alias("_block"),
        F.monotonically_increasing_id().alias("_row"), "value")
    # Rows of a block are consecutive, so its first row's number gives every other row's place.
    blocks = rows.groupBy("file_name", "_block").agg(F.count(F.lit(1)).alias("_lines"), F.min("_row").alias("_first"))
    before = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_lines").over(before), F.lit(0)))
    return rows.join(blocks, ["file_name", "_block"]).select(
        "file_name", (F.col("_row") - F.col("_first") + F.col("_before") + 1).alias("line_no"), "value")
