"""Incremental loading of raw feed files into the pings table, each file exactly once.

Table layout under ``table``:

* ``data/``: the pings, partitioned by ``source_file`` (NULL for rows that
  were loaded by other means, e.g. the initial bulk load);
* ``quarantine/``: rejected lines with their reason, partitioned by file;
* ``loaded_files/``: the ledger of files already loaded.

A load writes a file's valid rows and rejected lines with dynamic partition
overwrite, so each file's partition is replaced as a whole, and records the
file in the ledger only afterwards.  A rerun skips ledgered files; a run
stopped between the data write and the ledger append simply rewrites the
same partitions.  Either way no file is added twice or in part.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from pingworks.functions.timecols import day_of
from pingworks.operators.filters import date_literal, lines_containing
from pingworks.schema import FEED_COLUMNS, PING_SCHEMA
from pingworks.sources.rawlines import parse_lines, rejected_lines, rejection_reason, valid_pings
from pingworks.sources.sinks import write_partitioned, write_result

TABLE_SCHEMA = T.StructType(PING_SCHEMA.fields + [T.StructField("source_file", T.StringType())])
LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("lines", T.LongType()),
        T.StructField("valid_lines", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)


def _write_files(df: DataFrame, path: str, by: str) -> None:
    df.hint("rebalance", by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(path)


def read_pings_table(spark: SparkSession, table: str) -> DataFrame:
    """The pings table (feed columns, ``received_at``, ``source_file``)."""
    return spark.read.schema(TABLE_SCHEMA).parquet(f"{table}/data").select(*[f.name for f in TABLE_SCHEMA.fields])


def loaded_files(spark: SparkSession, table: str) -> DataFrame:
    """The ledger of files already loaded (empty before the first load)."""
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(f"{table}/loaded_files")
    except AnalysisException:
        return spark.createDataFrame([], LEDGER_SCHEMA)


def init_pings_table(pings: DataFrame, table: str) -> DataFrame:
    """Start a pings table from an already loaded feed; its rows carry ``source_file`` NULL.

    Rewriting replaces the NULL partition only, so it is safe to repeat.
    """
    rows = pings.select(*[F.col(c) for c in PING_SCHEMA.fieldNames()], F.lit(None).cast("string").alias("source_file"))
    _write_files(rows, f"{table}/data", "source_file")
    return read_pings_table(pings.sparkSession, table)


def append_new_ping_files(lines: DataFrame, table: str) -> DataFrame:
    """Load the valid lines of files not yet in the ledger; return the whole pings table.

    ``lines`` holds ``file_name, line_no, value``.  Rejected lines go to the
    quarantine with their first failure reason.
    """
    spark = lines.sparkSession
    new = lines.join(loaded_files(spark, table).select("file_name"), "file_name", "left_anti")
    parsed = parse_lines(new)
    valid = parsed.where(F.col("is_valid")).select(
        *FEED_COLUMNS, F.lit(None).cast("timestamp_ntz").alias("received_at"), F.col("file_name").alias("source_file")
    )
    _write_files(valid, f"{table}/data", "source_file")
    rejected = parsed.where(~F.col("is_valid")).select(
        "line_no", F.col("value").alias("raw"), "n_fields", rejection_reason().alias("reason"), "file_name"
    )
    _write_files(rejected, f"{table}/quarantine", "file_name")
    ledger = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("is_valid").alias("valid_lines"),
    ).withColumn("loaded_at", F.current_timestamp())
    ledger.select(*LEDGER_SCHEMA.fieldNames()).write.mode("append").parquet(f"{table}/loaded_files")
    return read_pings_table(spark, table)


def load_feed_days(lines: DataFrame, table: str) -> DataFrame:
    """Write the valid lines of raw files to ``table``, partitioned by the day they report on."""
    rows = valid_pings(lines).withColumn("day", day_of("ts"))
    return write_partitioned(rows, f"{table}/data", ["day"])


def load_lines(lines: DataFrame, table: str) -> DataFrame:
    """Write valid lines as ``load_feed_days`` does and the others, with their reasons, to the table's quarantine.

    Loading the same lines again replaces both.
    """
    write_result(rejected_lines(lines), f"{table}/quarantine")
    return load_feed_days(lines, table)


def reload_feed_day(lines: DataFrame, table: str, day: str) -> DataFrame:
    """Load one ``day`` of a table made by ``load_feed_days`` again and return that day.

    Late reports lie in the files of later days, so all files are searched for
    lines naming the day before any is parsed.  Only the day's partition is
    replaced, and it ends up empty if no file holds the day any more.  Lines that name the day but don't parse go to the table's
    quarantine of that day.
    """
    taken = lines_containing(lines, day)
    rows = valid_pings(taken).where(day_of("ts") == date_literal(day))
    write_result(rejected_lines(taken), f"{table}/quarantine/day={day}")
    return write_result(rows.hint("rebalance"), f"{table}/data/day={day}")
