"""Declared schemas of the ping feed and the network tables.

The feed is never schema-inferred: a reader always declares the ten feed
columns (plus ``received_at`` for the loaded table) so that a malformed or
drifting file cannot silently change a column type.
"""

from pyspark.sql import types as T

# The ten columns of one position report, in the order the feed writes them.
FEED_COLUMNS = [
    "ts",
    "line_id",
    "pattern_id",
    "congestion",
    "lon",
    "lat",
    "delay_s",
    "vehicle_id",
    "stop_id",
    "at_stop",
]

FEED_SCHEMA = T.StructType(
    [
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("line_id", T.LongType()),
        T.StructField("pattern_id", T.StringType()),
        T.StructField("congestion", T.IntegerType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("delay_s", T.IntegerType()),
        T.StructField("vehicle_id", T.LongType()),
        T.StructField("stop_id", T.LongType()),
        T.StructField("at_stop", T.IntegerType()),
    ]
)

# The loaded pings table: the feed columns plus the delivery time.
PING_SCHEMA = T.StructType(
    FEED_SCHEMA.fields + [T.StructField("received_at", T.TimestampNTZType())]
)
PING_COLUMNS = [f.name for f in PING_SCHEMA.fields]

RAW_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

VEHICLE_SCHEMA = T.StructType(
    [
        T.StructField("vehicle_id", T.LongType()),
        T.StructField("fleet_no", T.StringType()),
        T.StructField("depot", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("seats", T.IntegerType()),
        T.StructField("in_service", T.DateType()),
        T.StructField("notes", T.StringType()),
    ]
)

LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("line_code", T.StringType()),
        T.StructField("operator", T.StringType()),
        T.StructField("route_name", T.StringType()),
        T.StructField("night_service", T.BooleanType()),
    ]
)

STOP_SCHEMA = T.StructType(
    [
        T.StructField("stop_id", T.LongType()),
        T.StructField("stop_code", T.StringType()),
        T.StructField("stop_name", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("zone", T.StringType()),
    ]
)

PATTERN_STOP_SCHEMA = T.StructType(
    [
        T.StructField("pattern_id", T.StringType()),
        T.StructField("line_id", T.LongType()),
        T.StructField("direction", T.IntegerType()),
        T.StructField("seq", T.IntegerType()),
        T.StructField("stop_id", T.LongType()),
    ]
)

TABLE_SCHEMAS = {
    "bus_pings": PING_SCHEMA,
    "ping_lines": RAW_LINE_SCHEMA,
    "vehicles": VEHICLE_SCHEMA,
    "bus_lines": LINE_SCHEMA,
    "bus_stops": STOP_SCHEMA,
    "pattern_stops": PATTERN_STOP_SCHEMA,
}
