"""pingworks: vehicle GPS telemetry analytics on Spark.

Every analysis is a lazy ``DataFrame -> DataFrame`` function built from
built-in Spark expressions, so Catalyst can push filters into the scan,
prune columns and plan the shuffles.  Sub-packages:

* ``functions``  column expressions (time labels, great-circle distance, flags)
* ``operators``  reusable table operators (filters, aggregates, windows, joins)
* ``sources``    readers, raw-line parsing, sinks and the incremental loader
* ``plans``      the end-to-end analyses over the ping feed and network tables
* ``streaming``  Structured Streaming versions of the live analyses
"""

from pingworks.schema import FEED_COLUMNS, PING_COLUMNS, PING_SCHEMA

__all__ = ["FEED_COLUMNS", "PING_COLUMNS", "PING_SCHEMA"]
