"""Structured Streaming versions of the live analyses.

Each job takes a streaming DataFrame (for example
``spark.readStream.schema(PING_SCHEMA).parquet(folder)``) and a state folder
on shared storage, runs micro-batches until the available input is consumed
(or forever with another trigger), and returns its result table read back.

Exactly once across restarts comes from the stream checkpoint plus
idempotent sinks: a micro-batch writes only into folders named by its batch
id (``batch=<id>``), overwriting them, so a batch replayed after a crash
rewrites the same files.  Late rows count however late they are: keyed
state either lives in Spark's state store (small per-key aggregates) or is
recomputed for exactly the (vehicle, day) groups a batch touches.
"""

from pingworks.streaming.jobs import (
    stream_busiest_stops_windows,
    stream_congestion_by_hour,
    stream_dedupe_pings,
    stream_ingest_ping_lines,
    stream_latest_vehicle_position,
    stream_stop_arrivals,
    stream_vehicle_daily_distance,
)

__all__ = [
    "stream_busiest_stops_windows",
    "stream_congestion_by_hour",
    "stream_dedupe_pings",
    "stream_ingest_ping_lines",
    "stream_latest_vehicle_position",
    "stream_stop_arrivals",
    "stream_vehicle_daily_distance",
]
