"""Stop patterns of reports: inferring missing ones and snapping positions onto routes.

Both choose for a whole track rather than for each report: which pattern
explains the order in which a vehicle came by stops, and which way along the
route explains its positions.  Candidates come from joins with the network's
tables, whose size the network bounds; reports are never paired with each other.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pingworks.functions.geo import great_circle_m
from pingworks.functions.timecols import day_of
from pingworks.operators.sequences import collapse_runs, fill_forward, with_previous
from pingworks.operators.tracks import best_paths, changed, group_tracks, with_context
from pingworks.schema import PING_COLUMNS
from pingworks.sources.sinks import materialize

DAY_US = 86_400_000_000

# What a move between two stops says about a pattern, and what leaving one pattern for another costs.
FORWARD, BACKWARD, ELSEWHERE, REPORTED, SWITCH = 1.0, -1.0, -0.3, 3.0, 4.0


def _pattern_steps(patterns: DataFrame, reach=4) -> DataFrame:
    """Moves between stops at most ``reach`` places apart in a pattern, with a score for their direction."""
    a = patterns.select("pattern_id", F.col("stop_id").alias("_from"), F.col("seq").alias("_a"))
    b = patterns.select("pattern_id", F.col("stop_id").alias("_to"), F.col("seq").alias("_b"))
    steps = a.join(b, "pattern_id").where((F.col("_a") != F.col("_b")) & (F.abs(F.col("_a") - F.col("_b")) <= reach))
    return steps.groupBy("pattern_id", "_from", "_to").agg(
        F.max(F.when(F.col("_a") < F.col("_b"), FORWARD).otherwise(BACKWARD)).alias("_step"))


def _ranks(column) -> np.ndarray:
    """Numbers that order like the strings of an Arrow column, NULL last."""
    return pc.rank(column, "ascending", null_placement="at_end", tiebreaker="dense").to_numpy()


def _choose_patterns(rows: pa.Table) -> pa.Table:
    """The pattern of each visited stop in one slice of many vehicles (options with their scores)."""
    vehicle, line, ts, stop = (rows[c].cast("int64").to_numpy() for c in ("vehicle_id", "line_id", "ts", "stop_id"))
    track = vehicle, ts // DAY_US, line
    visit = ts, stop, _ranks(rows["_reported"])
    order = np.lexsort([_ranks(rows["pattern_id"]), *visit[::-1], *track])
    first = changed(*(c[order] for c in track))
    starts = np.flatnonzero(first | changed(*(c[order] for c in visit)))
    chosen = order[best_paths(starts, first[starts], rows["_score"].to_numpy()[order],
                              lambda _, before, now: SWITCH * ((now - now[..., :1] == before - before[:, :1]) - 1.0))]
    core = rows["_core"].to_numpy()
    return rows.select(["vehicle_id", "_day", "line_id", "ts", "pattern_id"]).take(chosen[core[chosen]])


def visited_patterns(pings: DataFrame, patterns: DataFrame) -> DataFrame:
    """For each stop a vehicle came by, the pattern it most likely served: ``vehicle_id, _day, line_id, ts, pattern_id``.

    Each move to the next stop speaks for patterns that have both stops in this
    order and against those that have them in reverse; a reported pattern
    speaks for itself.  The choice is the best for the whole sequence, with a
    cost for each change, so a stretch that several patterns share is told by
    where the vehicle went before and afterwards.
    """
    keys = ["vehicle_id", "_day", "line_id"]
    rows = pings.where(F.col("ts").isNotNull() & F.col("line_id").isNotNull() & (F.col("stop_id") != -1)).select(
        "vehicle_id", day_of("ts").alias("_day"), "line_id", "ts", "stop_id", F.col("pattern_id").alias("_reported"))
    order = ["ts", "stop_id", "_reported"]
    visits = with_previous(collapse_runs(rows, keys, order, ["stop_id", "_reported"]), keys, order, ["stop_id"])
    step = (F.col("_from") == F.col("prev.stop_id")) & (F.col("_to") == F.col("stop_id"))
    steps = _pattern_steps(patterns).withColumnRenamed("pattern_id", "_p")
    options = visits.join(patterns.select("line_id", "pattern_id").distinct(), "line_id")
    scored = options.join(steps, (F.col("pattern_id") == F.col("_p")) & step, "left").withColumn(
        "_score", F.coalesce("_step", F.when(F.col("prev.stop_id") == F.col("stop_id"), 0.0).otherwise(ELSEWHERE))
        + F.when(F.col("_reported") == F.col("pattern_id"), REPORTED).otherwise(0.0))
    sliced = with_context(scored.select(*keys, "ts", "stop_id", "_reported", "pattern_id", "_score"))
    return group_tracks(sliced, pings).groupBy("_group", "_slice").applyInArrow(
        _choose_patterns, "vehicle_id long, _day date, line_id long, ts timestamp_ntz, pattern_id string")


def infer_missing_patterns(pings: DataFrame, patterns: DataFrame, folder=None) -> DataFrame:
    """Every report with a pattern: reported, or inferred from the stops the vehicle visited.

    Adds ``pattern_source``: ``reported``; ``stops`` for the pattern chosen by
    ``visited_patterns`` for the latest stop up to the report, or the day's
    first stop on the line where none came before; NULL (pattern NULL) where
    the line has no known pattern, the vehicle came by no stop that day, or the
    report has no time or line.  With a ``folder``, the chosen patterns are
    written there once instead of being derived for each use.
    """
    keys = ["vehicle_id", "_day", "line_id"]
    chosen = visited_patterns(pings, patterns)
    if folder is not None:
        chosen = materialize(chosen, f"{folder}/visited_patterns")
    missing = pings.where(F.col("pattern_id").isNull()).drop("pattern_id").withColumn("_day", day_of("ts"))
    decided = chosen.select(*keys, "ts", F.col("pattern_id").alias("_p"), F.lit(0).alias("_ask"))
    asked = missing.where(F.col("ts").isNotNull() & F.col("line_id").isNotNull()).withColumn("_ask", F.lit(1))
    told = fill_forward(asked.unionByName(decided, allowMissingColumns=True), keys, ["ts", "_ask", "_p"], "_p", "_before")
    first = chosen.groupBy(*keys).agg(F.min_by("pattern_id", F.struct("ts", "pattern_id")).alias("_first"))
    inferred = told.where("_ask = 1").join(first, keys, "left").withColumn("pattern_id", F.coalesce("_before", "_first"))
    cols = [*PING_COLUMNS, "pattern_source"]
    source = F.when(F.col("pattern_id").isNotNull(), F.lit("stops"))
    reported = pings.where(F.col("pattern_id").isNotNull()).withColumn("pattern_source", F.lit("reported"))
    unknown = missing.where(F.col("ts").isNull() | F.col("line_id").isNull()).withColumns(
        {"pattern_id": F.lit(None).cast("string"), "pattern_source": F.lit(None).cast("string")})
    return inferred.withColumn("pattern_source", source).select(*cols).unionByName(
        reported.select(*cols)).unionByName(unknown.select(*cols))


def pattern_segments(patterns: DataFrame, stops: DataFrame) -> DataFrame:
    """Each pattern's stop-to-stop segments with their start offset along the route.

    ``pattern_id, seq, from_stop_id, to_stop_id, a_lat, a_lon, b_lat, b_lon,
    start_m, length_m``; bounded by the fixed network.
    """
    pos = patterns.select("pattern_id", "seq", "stop_id").distinct().join(
        stops.select("stop_id", "lat", "lon"), "stop_id")
    a = pos.select("pattern_id", "seq", F.col("stop_id").alias("from_stop_id"),
                   F.col("lat").alias("a_lat"), F.col("lon").alias("a_lon"))
    b = pos.select("pattern_id", (F.col("seq") - 1).alias("seq"), F.col("stop_id").alias("to_stop_id"),
                   F.col("lat").alias("b_lat"), F.col("lon").alias("b_lon"))
    seg = a.join(b, ["pattern_id", "seq"]).withColumn(
        "length_m", great_circle_m(F.col("a_lat"), F.col("a_lon"), F.col("b_lat"), F.col("b_lon")))
    return seg.withColumn(
        "start_m",
        F.coalesce(F.sum("length_m").over(
            Window.partitionBy("pattern_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)),
    )


REPORT_KEY = ["vehicle_id", "ts", "line_id", "pattern_id", "lat", "lon"]
PLACE = ["seq", "from_stop_id", "to_stop_id", "fraction", "snapped_lat", "snapped_lon", "offset_m", "route_m"]
DEGREE_M = 111_195.0
CELL = 0.005

# How far reports usually lie off the route, how far distances along it and between reports
# usually differ, and the most that one odd step can count (a new trip begins at the route's start).
OFFSET_M, STEP_M, ODD_STEP = 25.0, 60.0, 12.0


def _segment_cells(segments: DataFrame, near_m) -> DataFrame:
    """Each segment under every grid cell that holds a point within ``near_m`` of it."""
    def cells(a, b, margin):
        return F.sequence(F.floor((F.least(a, b) - margin) / CELL), F.floor((F.greatest(a, b) + margin) / CELL))
    lat_margin = F.lit(near_m / DEGREE_M)
    lon_margin = lat_margin / F.cos(F.radians(F.greatest(F.abs("a_lat"), F.abs("b_lat")) + lat_margin))
    rows = segments.withColumn("_row", F.explode(cells(F.col("a_lat"), F.col("b_lat"), lat_margin)))
    return rows.withColumn("_column", F.explode(cells(F.col("a_lon"), F.col("b_lon"), lon_margin)))


def _place_on_segment(reports: DataFrame) -> DataFrame:
    """Add the columns of ``PLACE``: the nearest point of the segment beside each report.

    Projected in a local equirectangular plane (longitude scaled by the cosine
    of latitude), accurate at city scale.
    """
    k = F.cos(F.radians(F.col("lat")))
    dx = (F.col("b_lon") - F.col("a_lon")) * k
    dy = F.col("b_lat") - F.col("a_lat")
    px = (F.col("lon") - F.col("a_lon")) * k
    py = F.col("lat") - F.col("a_lat")
    len2 = dx * dx + dy * dy
    t = F.when(len2 > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), (px * dx + py * dy) / len2))).when(len2 == 0, 0.0)
    placed = reports.withColumn("fraction", t).withColumns({
        "snapped_lat": F.col("a_lat") + F.col("fraction") * (F.col("b_lat") - F.col("a_lat")),
        "snapped_lon": F.col("a_lon") + F.col("fraction") * (F.col("b_lon") - F.col("a_lon")),
        "route_m": F.col("start_m") + F.col("fraction") * F.col("length_m")})
    return placed.withColumn("offset_m", great_circle_m("lat", "lon", "snapped_lat", "snapped_lon"))


def _follow_route(rows: pa.Table, near_m) -> pa.Table:
    """The segment of each report in one slice of many vehicles (candidates); NULL where none lies within ``near_m``."""
    vehicle, ts = (rows[c].cast("int64").to_numpy() for c in ("vehicle_id", "ts"))
    lat, lon, along, offset = (rows[c].to_numpy() for c in ("lat", "lon", "route_m", "offset_m"))
    line, no_line = rows["line_id"].fill_null(0).to_numpy(), rows["line_id"].is_null().to_numpy()
    track = vehicle, ts // DAY_US, _ranks(rows["pattern_id"])
    report = ts, lat, lon, no_line, line
    order = np.lexsort([rows["seq"].fill_null(0).to_numpy(), *report[::-1], *track])
    starts = np.flatnonzero(changed(*(c[order] for c in (*track, *report))))
    near = offset[order] <= near_m
    lost = order[starts[~np.logical_or.reduceat(near, starts)]]
    order = order[near]
    chosen = order
    if len(order):
        first = changed(*(c[order] for c in track))
        starts = np.flatnonzero(first | changed(*(c[order] for c in report)))
        lat, lon, along = lat[order], lon[order], along[order]
        moved = np.zeros(len(starts))
        moved[1:] = DEGREE_M * np.hypot(np.diff(lat[starts]), np.diff(lon[starts]) * np.cos(np.radians(lat[starts][1:])))

        def changes(reports, before, now):
            return -np.minimum(np.abs(along[now] - along[before] - moved[reports][:, None, None]) / STEP_M, ODD_STEP)

        chosen = order[best_paths(starts, first[starts], -0.5 * (offset[order] / OFFSET_M) ** 2, changes)]
    core = rows["_core"].to_numpy()
    chosen, lost = chosen[core[chosen]], lost[core[lost]]
    picked = rows.select([*REPORT_KEY, "copies"]).take(np.concatenate([chosen, lost]))
    seqs = pa.concat_arrays([rows["seq"].take(chosen).combine_chunks(), pa.nulls(len(lost), rows["seq"].type)])
    return picked.append_column("seq", seqs)


def map_match_tracks(pings: DataFrame, patterns: DataFrame, stops: DataFrame, max_offset_m=1000.0, near_m=250.0,
                     folder=None) -> DataFrame:
    """Snap each report onto its pattern's route, following the vehicle's way along it.

    Reports without a pattern get one from ``infer_missing_patterns`` first.  A
    grid finds the segments of the pattern within ``near_m`` of a report.
    Among them, the choice for a whole track is the one that keeps reports near
    the route while the distance along it agrees with the distance between
    reports, so a noisy track doesn't jump between two legs on one street.
    Reports with no segment near, or no time, take the nearest of the whole
    pattern.  With a ``folder``, intermediate tables are written there once.

    One row per distinct report (copies counted in ``copies``): ``vehicle_id,
    ts, line_id, pattern_id, lat, lon, seq, from_stop_id, to_stop_id, fraction,
    snapped_lat, snapped_lon, offset_m, route_m, on_route`` where ``offset_m`` is
    the distance to the route and ``route_m`` the distance along it from the
    first stop.  ``on_route`` is false for positions more than ``max_offset_m``
    away, such as GPS faults.  Reports without a position or a known pattern
    stay, with NULL in all columns from ``seq`` on.
    """
    kept = (lambda df, name: df) if folder is None else (lambda df, name: materialize(df, f"{folder}/{name}"))
    reports = kept(infer_missing_patterns(pings, patterns, folder).groupBy(*REPORT_KEY).agg(
        F.count(F.lit(1)).alias("copies")), "reports")
    segments = kept(pattern_segments(patterns, stops).withColumnRenamed("pattern_id", "_route"), "segments")
    cells = kept(_segment_cells(segments, near_m), "segment_cells")
    cell = (F.floor(F.col("lat") / CELL) == F.col("_row")) & (F.floor(F.col("lon") / CELL) == F.col("_column"))
    on_track = F.col("ts").isNotNull() & F.col("pattern_id").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    sliced = group_tracks(with_context(reports.where(on_track)), reports)
    beside = _place_on_segment(sliced.join(cells, (F.col("pattern_id") == F.col("_route")) & cell, "left"))
    out = [*REPORT_KEY, "copies", "seq"]
    followed = kept(beside.select(*out, "route_m", "offset_m", "_core", "_group", "_slice").groupBy("_group", "_slice").applyInArrow(
        lambda rows: _follow_route(rows, near_m), beside.select(*out).schema), "followed")
    rest = reports.where(~on_track).unionByName(followed.where(F.col("seq").isNull()).select(*reports.columns))
    anywhere = (F.col("pattern_id") == F.col("_route")) & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    nearest = _place_on_segment(rest.join(segments, anywhere, "left")).groupBy(*REPORT_KEY, "copies").agg(
        F.min_by(F.struct(*PLACE), F.struct("offset_m", "seq")).alias("_m")).select(*REPORT_KEY, "copies", "_m.*")
    chosen = followed.withColumnRenamed("seq", "_seq").join(
        segments, (F.col("pattern_id") == F.col("_route")) & (F.col("_seq") == F.col("seq")))
    followed = _place_on_segment(chosen).select(*REPORT_KEY, "copies", *PLACE)
    return followed.unionByName(nearest).withColumn("on_route", F.col("offset_m") <= max_offset_m)


__all__ = ["infer_missing_patterns", "pattern_segments", "map_match_tracks"]
