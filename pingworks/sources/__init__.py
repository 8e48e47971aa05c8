"""Readers, raw-line parsing, sinks and the incremental file loader."""

from pingworks.sources.readers import (
    read_bus_lines,
    read_bus_stops,
    read_feed_files,
    read_pattern_stops,
    read_ping_lines,
    read_pings,
    read_pings_csv_files,
    read_vehicles,
    table_path,
)
from pingworks.sources.rawlines import (
    file_report,
    ingest_lines,
    parse_lines,
    permissive_pings,
    rejected_lines,
)
from pingworks.sources.sinks import shared_dir, write_partitioned, write_result

__all__ = [
    "read_bus_lines",
    "read_bus_stops",
    "read_feed_files",
    "read_pattern_stops",
    "read_ping_lines",
    "read_pings",
    "read_pings_csv_files",
    "read_vehicles",
    "table_path",
    "file_report",
    "ingest_lines",
    "parse_lines",
    "permissive_pings",
    "rejected_lines",
    "shared_dir",
    "write_partitioned",
    "write_result",
]
