"""Tables replaced as a whole: readers find the old or the new version, never part of one."""

import os

import pytest
from pyspark.sql import functions as F

from pingworks.sources.versions import KEPT, VersionedTable


def test_a_write_is_seen_at_once_or_not_at_all(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/table")
    assert table.read() is None
    table.replace(spark.range(10), 0)
    before = table.read()
    # This write fails in its last task, when the others have written their files.
    half = spark.range(0, 8, 1, 4).select(F.when(F.col("id") < 7, F.col("id")).otherwise(F.raise_error(F.lit("made up"))).alias("id"))
    with pytest.raises(Exception, match="made up"):
        table.replace(half, 1)
    assert table.read().count() == 10
    table.replace(spark.range(3), 1)
    assert (before.count(), table.read().count()) == (10, 3)  # a reader that began earlier isn't disturbed
    table.replace(spark.range(99), 1)
    assert table.read().count() == 3  # repeated after a restart: already complete
    for version in range(2, 6):
        table.replace(spark.range(version), version)
    assert table.read().count() == 5
    assert len([f for f in os.listdir(f"{scratch}/table/data") if f.startswith("version=")]) == KEPT
    table = VersionedTable(spark, f"{scratch}/table")
    table.replace(spark.range(6), 6)
    assert table.read().count() == 6
