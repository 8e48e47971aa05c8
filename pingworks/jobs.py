"""Ready-to-run jobs: each reads the tables under a data folder and runs one analysis.

Every function takes ``(spark, root)`` where ``root`` holds the tables as
``<root>/<name>.parquet``, applies the analysis's standard parameters and
returns a lazy DataFrame.  Jobs whose purpose is to produce a table (loads,
partitioned copies, models) write under the session's shared
``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingworks.plans import (
    arrivals,
    changes,
    conflicts,
    congestion,
    delays,
    distance,
    hotspots,
    journeys,
    models,
    network,
    nextstop,
    patterns,
    quality,
    reach,
    stops,
    tables,
    trips,
    vehicles,
)
from pingworks.sources import loader, rawlines
from pingworks.sources.readers import (
    read_bus_lines,
    read_bus_stops,
    read_pattern_stops,
    read_ping_lines,
    read_pings,
    read_vehicles,
    table_path,
)
from pingworks.sources.sinks import shared_dir, write_partitioned, write_result

# Standard parameters of the one-vehicle and one-day reports.
REPORT_VEHICLE = 33145
REPORT_DAY = "2013-01-02"
DELAY_LIMIT_S = 60
REACH_START, REACH_S = "2013-01-07 06:30:00", 1800
BUSIEST_START = "2013-01-07 06:30:00"
BUSIEST_HORIZON_S = 1800
DISTANCE_DAY = "2013-01-07"
MAX_SPEED_MPS = 28.0
RELOAD_DAY = "2013-02-02"
PERIODS = [("2013-01-01", "2013-01-31"), ("2013-01-07", "2013-01-13"), ("2013-01-05", "2013-01-20")]
SPECIAL_DAYS = ["2013-01-01", "2013-01-07"]


def _written(spark, name, df, order=None, partition_by=None):
    """Write a job's result as a table under the shared folder and return it read back (in ``order``)."""
    path = shared_dir(spark, name)
    out = write_partitioned(df, path, partition_by) if partition_by else write_result(df, path)
    return out.orderBy(*order) if order else out


def _pings(spark, root):
    return read_pings(spark, table_path(root, "bus_pings"))


def _lines(spark, root):
    return read_ping_lines(spark, table_path(root, "ping_lines"))


# Congestion -----------------------------------------------------------------

def congestion_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Share of congested pings per listed hour, Monday to Friday, inside a box (edges included)."""
    return _written(spark, "congestion_by_hour", congestion.congestion_by_hour(
        _pings(spark, root), **congestion.DEFAULT_BOX, hours=congestion.DEFAULT_HOURS),
        order=[F.col("percentage").desc(), "hour"])


def congestion_by_line_hour(spark: SparkSession, root: str) -> DataFrame:
    """Congestion share per line and hour of day over all days (NULL line is a value)."""
    return congestion.congestion_by_line_hour(_pings(spark, root))


def congestion_by_weekday_hour(spark: SparkSession, root: str) -> DataFrame:
    """City-wide congestion share per weekday (1 Monday to 7 Sunday) and hour."""
    return congestion.congestion_by_weekday_hour(_pings(spark, root))


def congestion_grid_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Congestion share per grid cell (``floor(deg / cell)``) and hour: hot spots on a map."""
    return congestion.congestion_grid_hourly(_pings(spark, root))


def congestion_by_stop_hour(spark: SparkSession, root: str) -> DataFrame:
    """Weekday congestion share near each stop (closest stop, not -1) by hour."""
    return congestion.congestion_by_stop_hour(_pings(spark, root))


def sliding_congestion_by_line(spark: SparkSession, root: str) -> DataFrame:
    """Congestion share per line in windows ``[w, w + window)`` starting every ``slide`` seconds."""
    return congestion.sliding_congestion_by_line(_pings(spark, root))


def line_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per line and day: pings, distinct vehicles, congestion share and mean delay."""
    return congestion.line_daily_summary(_pings(spark, root))


# Delays -----------------------------------------------------------------------

def delay_histogram_by_line(spark: SparkSession, root: str) -> DataFrame:
    """Pings per line and delay bucket ``floor(delay / width)``; negative buckets are early."""
    return delays.delay_histogram_by_line(_pings(spark, root))


def delay_percentiles_by_line(spark: SparkSession, root: str) -> DataFrame:
    """Exact count and approximate 50th, 90th and 99th percentile of delay per line."""
    return delays.delay_percentiles_by_line(_pings(spark, root))


# Arrivals ---------------------------------------------------------------------

def stop_first_visits(spark: SparkSession, root: str) -> DataFrame:
    """One vehicle's first arrival per (line, stop) on a day, ordered by arrival time."""
    result = arrivals.stop_first_visits(_pings(spark, root), REPORT_VEHICLE, REPORT_DAY, DELAY_LIMIT_S)
    return _written(spark, "stop_first_visits", result, order=["arrival_time", "line_id", "stop_id"])


def stop_arrivals_by_line(spark: SparkSession, root: str) -> DataFrame:
    """One vehicle's arrivals on a day, a new one at each change of stop within a line."""
    result = arrivals.stop_arrivals_by_line(_pings(spark, root), REPORT_VEHICLE, REPORT_DAY, DELAY_LIMIT_S)
    return _written(spark, "stop_arrivals_by_line", result, order=["arrival_time", "line_id", "stop_id"])


def stop_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """One vehicle's arrivals on a day, a new one at each change of (line, stop) in time order."""
    result = arrivals.stop_arrivals(_pings(spark, root), REPORT_VEHICLE, REPORT_DAY, DELAY_LIMIT_S)
    return _written(spark, "stop_arrivals", result, order=["arrival_time", "line_id", "stop_id"])


def stop_first_visits_fleet(spark: SparkSession, root: str) -> DataFrame:
    """Every vehicle's first arrival per day at each (line, stop); on time when ``|delay| <= limit``."""
    return arrivals.stop_first_visits_fleet(_pings(spark, root), DELAY_LIMIT_S)


def stop_arrivals_by_line_fleet(spark: SparkSession, root: str) -> DataFrame:
    """Every vehicle's arrivals per day and line; on time when ``|delay| <= limit``."""
    return arrivals.stop_arrivals_by_line_fleet(_pings(spark, root), DELAY_LIMIT_S)


def stop_arrivals_fleet(spark: SparkSession, root: str) -> DataFrame:
    """Every vehicle's arrivals per day in time order; on time when ``|delay| < limit`` strictly."""
    result = arrivals.stop_arrivals_fleet(_pings(spark, root), DELAY_LIMIT_S)
    return _written(spark, "stop_arrivals_fleet", result, partition_by=['day'])


def on_time_rate_by_line(spark: SparkSession, root: str) -> DataFrame:
    """Share of arrivals on time (``|delay| < limit``) per line and day, over arrivals with a delay."""
    return arrivals.on_time_rate_by_line(_pings(spark, root), DELAY_LIMIT_S)


def on_time_rate_by_stop(spark: SparkSession, root: str) -> DataFrame:
    """Share of arrivals on time per stop over the whole period."""
    return arrivals.on_time_rate_by_stop(_pings(spark, root), DELAY_LIMIT_S)


def stop_dwell_times(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival, the last ping of its run (departure), the dwell in seconds and the run's pings."""
    return arrivals.stop_dwell_times(_pings(spark, root))


def stop_headways(spark: SparkSession, root: str) -> DataFrame:
    """Seconds between consecutive arrivals at a stop of one line and day (any vehicles)."""
    return arrivals.stop_headways(_pings(spark, root))


def bunching_events(spark: SparkSession, root: str) -> DataFrame:
    """Bus bunching: a vehicle reaching a stop of its line within ``max_gap_s`` of another vehicle."""
    return arrivals.bunching_events(_pings(spark, root), 60)


def headway_stats_by_line(spark: SparkSession, root: str) -> DataFrame:
    """Per line and day: number, mean and maximum of stop headways."""
    return arrivals.headway_stats_by_line(_pings(spark, root))


def arrivals_with_stop_details(spark: SparkSession, root: str) -> DataFrame:
    """Readable arrivals: line code, stop code and cleaned stop name beside each arrival."""
    return arrivals.arrivals_with_stop_details(
        _pings(spark, root),
        read_bus_stops(spark, table_path(root, "bus_stops")),
        read_bus_lines(spark, table_path(root, "bus_lines")),
    )


def stop_visit_counts_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals and distinct vehicles per stop and hour of day, all days together."""
    return arrivals.stop_visit_counts_by_hour(_pings(spark, root))


def vehicle_stop_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Each vehicle's ordered list of (arrival_ts, line_id, stop_id) per day, with its length."""
    return arrivals.vehicle_stop_sequences(_pings(spark, root))


def expand_stop_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Flatten stop sequences back to one row per arrival with its 1-based position."""
    return arrivals.expand_stop_sequences(arrivals.vehicle_stop_sequences(_pings(spark, root)))


def stop_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Observed stop-to-stop moves per line: count and mean travel seconds."""
    return arrivals.stop_transitions(_pings(spark, root))


def travel_time_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of travel seconds between consecutive stops of a line."""
    return arrivals.travel_time_percentiles(_pings(spark, root))


# Stops ------------------------------------------------------------------------

def busiest_stops(spark: SparkSession, root: str) -> DataFrame:
    """Stops with the most distinct vehicles in ``[start, start + horizon]``, ties kept, by stop."""
    result = stops.busiest_stops(_pings(spark, root), BUSIEST_START, BUSIEST_HORIZON_S)
    return _written(spark, "busiest_stops", result, order=['stop_id'])


def stop_vehicle_sets(spark: SparkSession, root: str) -> DataFrame:
    """Per stop and day, the distinct vehicles seen at the stop (ascending) and their number."""
    return stops.stop_vehicle_sets(_pings(spark, root))


def approx_distinct_vehicles_per_stop_day(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct vehicles per stop and day (HyperLogLog++, mergeable and fixed-size state)."""
    return stops.approx_distinct_vehicles_per_stop_day(_pings(spark, root))


def distinct_vehicles_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Write daily vehicle summaries per stop, then estimate each period's distinct vehicles from them alone."""
    summaries = _written(spark, "daily_stop_vehicles", stops.daily_vehicle_summaries(_pings(spark, root)))
    return stops.distinct_vehicles_by_period(summaries, PERIODS)


def busiest_stops_by_window(spark: SparkSession, root: str) -> DataFrame:
    """For every window with at-stop pings, the stops with the most distinct vehicles, ties kept."""
    return stops.busiest_stops_by_window(_pings(spark, root))


def top_stops_by_vehicles(spark: SparkSession, root: str) -> DataFrame:
    """The ``k`` stops with the most distinct vehicles over the whole period, ties at the cut kept."""
    return stops.top_stops_by_vehicles(_pings(spark, root))


# Distance ---------------------------------------------------------------------

def distance_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles per distance bucket for one day; empty buckets are omitted; ordered by bucket."""
    result = distance.distance_histogram(_pings(spark, root), 50, MAX_SPEED_MPS, DISTANCE_DAY)
    return _written(spark, "distance_histogram", result, order=['bucket_id'])


def vehicle_distance_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Each vehicle's distance bucket for a day (vehicles with at least one segment), count 1 each."""
    result = distance.vehicle_distance_buckets(_pings(spark, root), 1, MAX_SPEED_MPS, DISTANCE_DAY)
    return _written(spark, "vehicle_distance_buckets", result, order=['bucket_id', 'vehicle_id'])


def trajectory_segments(spark: SparkSession, root: str) -> DataFrame:
    """Every consecutive pair of a vehicle's positioned pings in a day, with distance, gap, speed and km."""
    return distance.trajectory_segments(_pings(spark, root), MAX_SPEED_MPS)


def vehicle_daily_distance(spark: SparkSession, root: str) -> DataFrame:
    """Kilometres per vehicle and day, with the number of segments and rejected segments."""
    return distance.vehicle_daily_distance(_pings(spark, root), MAX_SPEED_MPS)


def distance_histogram_by_day(spark: SparkSession, root: str) -> DataFrame:
    """For every day, vehicles per distance bucket."""
    return distance.distance_histogram_by_day(_pings(spark, root), 50, MAX_SPEED_MPS)


def gps_fault_report(spark: SparkSession, root: str) -> DataFrame:
    """Per vehicle and day: missing and zero positions, over-speed and zero-gap segments."""
    return distance.gps_fault_report(_pings(spark, root), MAX_SPEED_MPS)


def speed_profile_by_line_hour(spark: SparkSession, root: str) -> DataFrame:
    """Mean speed of accepted segments per line and hour, taken from each segment's start ping."""
    return distance.speed_profile_by_line_hour(_pings(spark, root), MAX_SPEED_MPS)


def vehicle_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per vehicle and day: first and last report, reports, lines served (ascending) and kilometres."""
    return distance.vehicle_activity_summary(_pings(spark, root), MAX_SPEED_MPS)


def distance_by_depot_day(spark: SparkSession, root: str) -> DataFrame:
    """Kilometres and active vehicles per cleaned depot and day; unregistered vehicles apart."""
    return distance.distance_by_depot_day(
        _pings(spark, root), read_vehicles(spark, table_path(root, "vehicles")), MAX_SPEED_MPS
    )


def fleet_utilisation(spark: SparkSession, root: str) -> DataFrame:
    """For every registered vehicle, idle ones included: active days, reports, km, first and last report."""
    return distance.fleet_utilisation(
        _pings(spark, root), read_vehicles(spark, table_path(root, "vehicles")), MAX_SPEED_MPS
    )


# Vehicle sequences ------------------------------------------------------------

def number_vehicle_pings(spark: SparkSession, root: str) -> DataFrame:
    """Number each vehicle's pings of a day from 1 in time order (then line, stop, delay, lat, lon)."""
    return vehicles.number_vehicle_pings(_pings(spark, root))


def next_ping(spark: SparkSession, root: str) -> DataFrame:
    """Each positioned report with the same vehicle's next one (order ts, lat, lon, across days)."""
    return vehicles.next_ping(_pings(spark, root))


def later_ping_pairs(spark: SparkSession, root: str) -> DataFrame:
    """All pairs (a, b) of a vehicle's positioned reports with ``a.ts < b.ts <= a.ts + max_gap``."""
    return vehicles.later_ping_pairs(_pings(spark, root), 120)


def vehicle_service_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Split each vehicle's reports into sessions separated by silences longer than ``gap_s``."""
    return vehicles.vehicle_service_sessions(_pings(spark, root), 1800)


def vehicle_line_changes(spark: SparkSession, root: str) -> DataFrame:
    """The sequence of lines each vehicle served per day (runs collapsed) and how often it switched."""
    return vehicles.vehicle_line_changes(_pings(spark, root))


# Feed quality -----------------------------------------------------------------

def dedupe_pings(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct report (ten feed columns), earliest ``received_at`` and number of copies."""
    return _written(spark, "dedupe_pings", quality.dedupe_pings(_pings(spark, root)))


def resolve_conflicting_reports(spark: SparkSession, root: str) -> DataFrame:
    """All rival reports of one vehicle and second, the one that fits its track marked; writes the pings without the others."""
    pings = _pings(spark, root)
    rivals = _written(spark, "conflicting_reports",
                      conflicts.resolve_conflicting_reports(pings, shared_dir(spark, "distinct_reports")))
    _written(spark, "pings_without_conflicts", conflicts.without_losers(pings, rivals))
    return rivals


def latest_vehicle_position(spark: SparkSession, root: str) -> DataFrame:
    """Each vehicle's most recent positioned report; ties go to the latest delivery, then larger values."""
    return _written(spark, "latest_vehicle_position", quality.latest_vehicle_position(_pings(spark, root)))


def ping_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per vehicle and day (NULL day for NULL ts): repeats, conflicts, missing/zero positions, late rows."""
    return _written(spark, "ping_quality_report", quality.ping_quality_report(_pings(spark, root)))


def orphan_pings(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles reporting positions that the fleet register does not know, with their activity."""
    return quality.orphan_pings(_pings(spark, root), read_vehicles(spark, table_path(root, "vehicles")))


def unknown_reference_ids(spark: SparkSession, root: str) -> DataFrame:
    """Lines, stops and patterns named in pings that the network tables do not know."""
    return quality.unknown_reference_ids(
        _pings(spark, root),
        read_bus_lines(spark, table_path(root, "bus_lines")),
        read_bus_stops(spark, table_path(root, "bus_stops")),
        read_pattern_stops(spark, table_path(root, "pattern_stops")),
    )


def stop_position_check(spark: SparkSession, root: str) -> DataFrame:
    """Distance of at-stop pings from their stop's registered position, per stop."""
    return quality.stop_position_check(_pings(spark, root), read_bus_stops(spark, table_path(root, "bus_stops")))


def pattern_conformance(spark: SparkSession, root: str) -> DataFrame:
    """Per line and pattern: at-stop pings, those naming a stop on the reported pattern, and the rest."""
    return quality.pattern_conformance(
        _pings(spark, root), read_pattern_stops(spark, table_path(root, "pattern_stops"))
    )


# Raw feed lines ---------------------------------------------------------------

def read_pings_csv(spark: SparkSession, root: str) -> DataFrame:
    """Every non-empty line as a typed ping; unparsable or missing fields become NULL."""
    return rawlines.permissive_pings(_lines(spark, root))


def ingest_ping_lines(spark: SparkSession, root: str) -> DataFrame:
    """Write the valid lines as typed pings by day and the others to a quarantine; returns every line with its flag."""
    lines = _lines(spark, root)
    loader.load_lines(lines, shared_dir(spark, "ingested_lines"))
    return rawlines.ingest_lines(lines)


def quarantine_rejected_lines(spark: SparkSession, root: str) -> DataFrame:
    """The invalid lines, each with its field count and first failure reason."""
    return _written(spark, "quarantine_rejected_lines", rawlines.rejected_lines(_lines(spark, root)))


def ingest_file_report(spark: SparkSession, root: str) -> DataFrame:
    """Per file: lines read, valid, rejected and empty, the valid time span and distinct vehicles."""
    return _written(spark, "ingest_file_report", rawlines.file_report(_lines(spark, root)))


# Network and hot spots ----------------------------------------------------------

def stop_network_components(spark: SparkSession, root: str) -> DataFrame:
    """Per stop: its component (smallest stop id reachable through links) and the component's size."""
    return network.stop_network_components(read_pattern_stops(spark, table_path(root, "pattern_stops")))


def congestion_hotspot_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of dense congested cells: id, cells, congested reports, centre and bounding box."""
    return hotspots.congestion_hotspot_clusters(_pings(spark, root))


# Tables written by a job ----------------------------------------------------------

def partition_pings_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Write the pings partitioned by calendar day and return the table read back."""
    return tables.partition_pings_by_day(_pings(spark, root), shared_dir(spark, "pings_by_day"))


# Models ---------------------------------------------------------------------------

def congestion_model(spark: SparkSession, root: str) -> DataFrame:
    """Learn P(congested) before ``cutoff_day`` and score every report from it on."""
    scored = models.congestion_model(_pings(spark, root), shared_dir(spark, "congestion_model"))
    return _written(spark, "congestion_scores", scored)


def arrival_delay_model(spark: SparkSession, root: str) -> DataFrame:
    """Learn the delay at stop arrivals before ``cutoff_day`` and predict it for arrivals from it on."""
    predicted = models.arrival_delay_model(_pings(spark, root), shared_dir(spark, "arrival_delay_model"))
    return _written(spark, "delay_predictions", predicted)


def next_stop_time_model(spark: SparkSession, root: str) -> DataFrame:
    """Learn how long buses take to their next stop and predict it for later hops as of their departure."""
    predicted = nextstop.next_stop_time_model(_pings(spark, root), shared_dir(spark, "next_stop_model"))
    return _written(spark, "next_stop_predictions", predicted)


def append_new_ping_files(spark: SparkSession, root: str) -> DataFrame:
    """Start a pings table from ``bus_pings``, load the raw files, then load again: nothing is added twice."""
    table = shared_dir(spark, "pings_table")
    loader.init_pings_table(_pings(spark, root), table)
    loader.append_new_ping_files(_lines(spark, root), table)
    return loader.append_new_ping_files(_lines(spark, root), table)


def reload_feed_day(spark: SparkSession, root: str) -> DataFrame:
    """Load all raw files into a table by day, then load one day again, late reports included."""
    table = shared_dir(spark, "feed_by_day")
    loader.load_feed_days(_lines(spark, root), table)
    return loader.reload_feed_day(_lines(spark, root), table, RELOAD_DAY)


# Trips and journeys -------------------------------------------------------------------

def vehicle_delay_trend(spark: SparkSession, root: str) -> DataFrame:
    """How delay grows or shrinks along each trip, to tell late starts from slow running."""
    return trips.vehicle_delay_trend(_pings(spark, root))


def skipped_stops_by_trip(spark: SparkSession, root: str) -> DataFrame:
    """The stops of its pattern that each trip served, and those it passed by."""
    return trips.skipped_stops_by_trip(_pings(spark, root), read_pattern_stops(spark, table_path(root, "pattern_stops")))


def peak_vehicles_by_line(spark: SparkSession, root: str) -> DataFrame:
    """How many buses each line needs at its busiest moment of a day, and when that is."""
    return trips.peak_vehicles_by_line(_pings(spark, root))


def stop_pair_reliability(spark: SparkSession, root: str) -> DataFrame:
    """The spread of travel times per line, stop pair and hour, with unreliable sections marked."""
    return journeys.stop_pair_reliability(_pings(spark, root))


def traffic_time_lost(spark: SparkSession, root: str) -> DataFrame:
    """Seconds lost to traffic jams between each pair of consecutive stops, for planning bus lanes."""
    return journeys.traffic_time_lost(_pings(spark, root))


def traffic_incidents(spark: SparkSession, root: str) -> DataFrame:
    """When and where several buses in a row were held up between two stops."""
    return journeys.traffic_incidents(_pings(spark, root))


def travel_time_changes(spark: SparkSession, root: str) -> DataFrame:
    """Lasting changes in the travel time between two stops, with the means before and after."""
    return changes.travel_time_changes(_pings(spark, root))


def transfer_waits(spark: SparkSession, root: str) -> DataFrame:
    """How long passengers changing lines wait at each shared stop."""
    return journeys.transfer_waits(_pings(spark, root))


def stops_reachable_in_time(spark: SparkSession, root: str) -> DataFrame:
    """From every stop, the stops within half an hour by bus on a Monday morning, and how soon."""
    return reach.stops_reachable_in_time(_pings(spark, root), REACH_START, REACH_S, shared_dir(spark, "reach"))


def special_day_impact(spark: SparkSession, root: str) -> DataFrame:
    """Each line's service, congestion and delay on special days against usual days of the same weekday."""
    return congestion.special_day_impact(_pings(spark, root), SPECIAL_DAYS)


# Patterns ---------------------------------------------------------------------------

def infer_missing_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Every report with a pattern: reported, or inferred when it carried none."""
    return patterns.infer_missing_patterns(
        _pings(spark, root), read_pattern_stops(spark, table_path(root, "pattern_stops")),
        folder=shared_dir(spark, "patterns"),
    )


def map_match_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Snap each positioned report onto its pattern's route, following the vehicle's way along it."""
    return patterns.map_match_tracks(
        _pings(spark, root),
        read_pattern_stops(spark, table_path(root, "pattern_stops")),
        read_bus_stops(spark, table_path(root, "bus_stops")),
        folder=shared_dir(spark, "tracks"),
    )
