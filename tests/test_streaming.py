"""Streaming jobs: a late report re-derives its hour, and a restart changes nothing."""

import datetime as dt
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from pingworks.plans import arrivals, distance
from pingworks.schema import PING_SCHEMA
from pingworks.streaming import jobs as streams

T0 = dt.datetime(2013, 1, 7, 8, 0, 0)


def _ping(sec, stop, lat, received_sec, vehicle=7, line=40, delay=0):
    ts = T0 + dt.timedelta(seconds=sec)
    return (ts, line, None, 0, -6.25, lat, delay, vehicle, stop, 1, T0 + dt.timedelta(seconds=received_sec))


def _write_batch(spark, folder, k, rows):
    spark.createDataFrame(rows, PING_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"chunk={k}"))


def _stream(spark, folder):
    schema = T.StructType(PING_SCHEMA.fields + [T.StructField("chunk", T.IntegerType())])
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def _rows(df):
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_late_row_moves_arrivals_and_distance(spark, scratch):
    # Made-up reports: stops A A B, then a late report that lands between the two A reports.
    first = [_ping(0, 100, 53.30, 1), _ping(60, 100, 53.301, 61), _ping(120, 200, 53.302, 121)]
    first += [_ping(-7200, 100, 53.30, 1), _ping(0, 100, 53.30, 1, vehicle=8)]
    late = [_ping(30, 300, 53.3005, 5000)]
    src, state_a, state_d = (os.path.join(scratch, n) for n in ("src", "arr", "dist"))
    _write_batch(spark, src, 0, first)
    streams.stream_stop_arrivals(_stream(spark, src), state_a)
    streams.stream_vehicle_daily_distance(_stream(spark, src), state_d)
    _write_batch(spark, src, 1, late)
    got_arr = streams.stream_stop_arrivals(_stream(spark, src), state_a)
    got_km = streams.stream_vehicle_daily_distance(_stream(spark, src), state_d)
    everything = spark.createDataFrame(first + late, PING_SCHEMA)
    assert _rows(got_arr) == _rows(arrivals.stop_arrivals_fleet(everything))
    assert [r.stop_id for r in got_arr.where("vehicle_id = 7").orderBy("arrival_ts").collect()] == [100, 300, 100, 200]
    assert _rows(got_km) == _rows(distance.vehicle_daily_distance(everything).select("vehicle_id", "day", "km"))
    # The late report's hour alone was derived again.
    assert spark.read.parquet(f"{state_a}/derived/batch=1").count() == 1
    # A restart with no new input leaves the results as they are.
    again = streams.stream_stop_arrivals(_stream(spark, src), state_a)
    assert _rows(again) == _rows(got_arr)


def test_dedupe_keeps_first_arrival(spark, scratch):
    # Made-up copies: the same report delivered twice, the second time much later.
    report = _ping(0, 100, 53.30, 1)
    copy = report[:-1] + (T0 + dt.timedelta(seconds=900),)
    src, state = os.path.join(scratch, "src"), os.path.join(scratch, "state")
    _write_batch(spark, src, 0, [report])
    _write_batch(spark, src, 1, [copy, _ping(5, 101, 53.31, 901)])
    out = streams.stream_dedupe_pings(_stream(spark, src), state)
    rows = out.orderBy("ts").collect()
    assert len(rows) == 2 and rows[0].received_at == report[-1]
    assert out.where(F.col("stop_id") == 100).count() == 1
