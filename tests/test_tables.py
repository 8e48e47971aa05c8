"""Written tables: day partitions, the incremental loader and its restart safety."""

import os

from pyspark.sql import functions as F

from pingworks import jobs
from pingworks.plans.tables import partition_pings_by_day
from pingworks.sources import loader, rawlines
from pingworks.sources.loader import load_feed_days, reload_feed_day
from pingworks.sources.readers import read_ping_lines, read_pings, table_path
from tests.fixtures import ARRIVALS, lines_frame
from tests.plan_text import plan_text


def test_day_partitions_rewrite_without_duplicates(spark, sf001, scratch):
    pings = read_pings(spark, table_path(sf001, "bus_pings"))
    path = os.path.join(scratch, "by_day")
    assert partition_pings_by_day(pings, path).count() == pings.count()
    again = partition_pings_by_day(pings, path)
    assert again.count() == pings.count()
    assert again.where(F.col("ts").isNull()).count() == pings.where(F.col("ts").isNull()).count()
    one_day = again.where(F.col("day") == "2013-01-07")
    assert "PartitionFilters: [isnotnull(day" in plan_text(one_day)


def test_lines_go_to_pings_by_day_or_quarantine(spark, sf001, scratch):
    lines = read_ping_lines(spark, table_path(sf001, "ping_lines"))
    table = os.path.join(scratch, "ingested")
    for _ in range(2):
        loader.load_lines(lines, table)
    flags = rawlines.ingest_lines(lines).groupBy("is_valid").count().collect()
    assert {r.is_valid: r["count"] for r in flags} == {
        True: spark.read.parquet(f"{table}/data").count(), False: spark.read.parquet(f"{table}/quarantine").count()}
    days = [f"{table}/data/{day}" for day in os.listdir(f"{table}/data") if day.startswith("day=")]
    assert days and all(len([f for f in os.listdir(day) if f.endswith(".parquet")]) == 1 for day in days)


def test_loader_adds_each_file_once(spark, sf001, scratch):
    table = os.path.join(scratch, "pings")
    pings = read_pings(spark, table_path(sf001, "bus_pings"))
    lines = read_ping_lines(spark, table_path(sf001, "ping_lines"))
    valid = jobs.ingest_ping_lines(spark, sf001).where("is_valid").count()
    loader.init_pings_table(pings, table)
    files = [r.file_name for r in lines.select("file_name").distinct().orderBy("file_name").collect()]
    half = lines.where(F.col("file_name").isin(files[: len(files) // 2]))
    loader.append_new_ping_files(half, table)
    out = loader.append_new_ping_files(lines, table)
    assert out.count() == pings.count() + valid
    assert loader.append_new_ping_files(lines, table).count() == pings.count() + valid
    assert out.where(F.col("source_file").isNull()).count() == pings.count()


def test_loader_restart_after_data_before_ledger(spark, sf001, scratch):
    """A load stopped after writing data but before the ledger is simply redone."""
    table = os.path.join(scratch, "pings")
    pings = read_pings(spark, table_path(sf001, "bus_pings")).limit(10)
    lines = read_ping_lines(spark, table_path(sf001, "ping_lines"))
    loader.init_pings_table(pings, table)
    loader.append_new_ping_files(lines, table)
    # Simulate the crash: a fresh ledger folder elsewhere means no file counts as loaded.
    ledgerless = os.path.join(scratch, "copy")
    loader.read_pings_table(spark, table).write.partitionBy("source_file").parquet(f"{ledgerless}/data")
    again = loader.append_new_ping_files(lines, ledgerless)
    assert again.count() == loader.read_pings_table(spark, table).count()


def test_day_filters_prune_day_folders(spark, sf001, scratch):
    from pingworks.operators.filters import on_day, within_horizon
    from pingworks.plans import arrivals, stops

    pings = read_pings(spark, table_path(sf001, "bus_pings"))
    table = partition_pings_by_day(pings, os.path.join(scratch, "by_day"))
    text = plan_text(on_day(table, "2013-01-07"))
    assert "PartitionFilters: [isnotnull(day" in text and "(day#" in text
    text = plan_text(within_horizon(table, "2013-01-07 23:50:00", 1200))
    assert "PartitionFilters: [isnotnull(day" in text
    same = arrivals.stop_arrivals(table.drop("day"), 33145, "2013-01-02").collect()
    assert arrivals.stop_arrivals(table, 33145, "2013-01-02").collect() == same
    assert stops.busiest_stops(table, "2013-01-07 23:50:00", 1200).collect() == \
        stops.busiest_stops(table.drop("day"), "2013-01-07 23:50:00", 1200).collect()


def test_reloading_a_day_that_no_file_holds_any_more_empties_it(spark, scratch):
    lines = lines_frame(spark, ARRIVALS)  # two days
    load_feed_days(lines, scratch)
    left = lines.where(~F.col("value").startswith("2013-01-03"))
    assert reload_feed_day(left, scratch, "2013-01-03").count() == 0
    days = spark.read.parquet(f"{scratch}/data").groupBy(F.to_date("ts").alias("day")).count().collect()
    assert [(str(r.day), r["count"]) for r in days] == [("2013-01-02", 9)]
