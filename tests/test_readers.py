"""Raw feed files on disk read back as numbered lines and as typed pings."""

import os

from pyspark.sql import functions as F

from pingworks.sources.rawlines import ingest_lines
from pingworks.sources.readers import read_feed_files, read_pings_csv_files


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as fh:
        fh.write(text)


def test_feed_files_keep_line_numbers(spark, scratch):
    # Made-up feed files: one with Windows line ends and an empty line, one with a junk line.
    folder = os.path.join(scratch, "incoming")
    _write(folder, "a.csv", "2013-02-01 06:00:00,21,,0,-6.25,53.30,5,33150,4417,1\r\n\r\n"
                            "2013-02-01 06:00:20,21,,0,-6.25,53.30,5,33150,4417,0\r\n")
    _write(folder, "b.csv", "#junk\n2013-02-01 07:00:00,46,046A0001,1,-6.20,53.31,-20,33141,1,1\n")
    lines = read_feed_files(spark, folder)
    got = sorted((os.path.basename(r.file_name), r.line_no, r.value) for r in lines.collect())
    assert [(f, n) for f, n, _ in got] == [("a.csv", 1), ("a.csv", 2), ("a.csv", 3), ("b.csv", 1), ("b.csv", 2)]
    parsed = ingest_lines(lines)
    assert parsed.where("is_valid").count() == 3
    assert parsed.where(F.col("line_no") == 2).where(~F.col("is_valid")).count() == 1


def test_large_feed_file_is_split_over_tasks(spark, scratch):
    folder = os.path.join(scratch, "large")
    made = {"a.csv": [f"line {i} " + "x" * (i % 50) for i in range(20_000)], "b.csv": ["", "one", ""]}
    for name, lines in made.items():
        _write(folder, name, "\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        lines = read_feed_files(spark, folder)
        assert spark.read.text(folder, lineSep="\n").rdd.getNumPartitions() > 5
        got = {(os.path.basename(r.file_name), r.line_no): r.value for r in lines.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == {(name, i): line for name, lines in made.items() for i, line in enumerate(lines, 1)}


def test_csv_reader_is_permissive(spark, scratch):
    folder = os.path.join(scratch, "csv")
    _write(folder, "x.csv", "2013-02-01 06:00:00,21,,0,-6.25,53.30,late,33150,4417,1\n"
                            "2013-02-01 06:00:20,21,P,0,-6.25,53.30,5,33150,4417,0,extra\n")
    rows = read_pings_csv_files(spark, folder).orderBy("ts").collect()
    assert len(rows) == 2
    assert rows[0].delay_s is None and rows[0].pattern_id is None and rows[1].pattern_id == "P"


def test_loader_from_raw_files(spark, scratch):
    """Files on disk -> numbered lines -> pings table, loaded once even when run twice."""
    from pingworks.schema import PING_SCHEMA
    from pingworks.sources import loader

    folder = os.path.join(scratch, "incoming")
    # Made-up feed file with one rejected line.
    _write(folder, "h06.csv", "2013-02-01 06:00:00,21,,0,-6.25,53.30,5,33150,4417,1\n"
                              "2013-02-01 06:00:20,21,,0,-6.25,53.30,x,33150,4417,0\n")
    table = os.path.join(scratch, "table")
    loader.init_pings_table(spark.createDataFrame([], PING_SCHEMA), table)
    lines = read_feed_files(spark, folder)
    loader.append_new_ping_files(lines, table)
    out = loader.append_new_ping_files(read_feed_files(spark, folder), table)
    assert out.count() == 1
    quarantine = spark.read.parquet(os.path.join(table, "quarantine")).collect()
    assert [(r.line_no, r.reason) for r in quarantine] == [(2, "bad_number")]
