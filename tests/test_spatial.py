"""Hot-spot clusters, pattern inference and map matching, checked against brute force or held-out truth."""

import math

from pyspark.sql import functions as F

from pingworks.functions.geo import EARTH_RADIUS_M
from pingworks.plans import hotspots, patterns
from pingworks.schema import PING_SCHEMA
from pingworks.sources.readers import read_bus_stops, read_pattern_stops, read_pings, table_path


def _pings(spark, rows):
    """Made-up congested reports: (vehicle, lat, lon) at one time."""
    full = [("2013-01-07 08:00:00", 1, None, 1, lon, lat, 0, v, -1, 0, "2013-01-07 08:00:00") for v, lat, lon in rows]
    df = spark.createDataFrame(full, "ts string, line_id long, pattern_id string, congestion int, lon double, "
                                     "lat double, delay_s int, vehicle_id long, stop_id long, at_stop int, "
                                     "received_at string")
    return df.select(*[F.col(f.name).cast(f.dataType) for f in PING_SCHEMA.fields])


def test_hotspots_join_touching_dense_cells_only(spark):
    cell = 0.002
    dense_a = [(1, 53.3001 + 0.0001 * i, -6.2999) for i in range(6)]            # cell (26650, -3150)
    dense_b = [(2, 53.3021 + 0.0001 * i, -6.2999) for i in range(6)]            # next cell north: same cluster
    far = [(3, 53.4001 + 0.0001 * i, -6.1001) for i in range(6)]               # separate cluster
    sparse = [(4, 53.5001, -6.5001), (4, 53.5002, -6.5002)]                   # noise
    zero = [(5, 0.0, 0.0)] * 10                                                 # GPS fault
    for times in (1, 10):  # ten times the same reports give the same clusters
        rows = (dense_a + dense_b + far + sparse + zero) * times
        out = hotspots.congestion_hotspot_clusters(_pings(spark, rows), cell)
        assert sorted((r.cells, r.congested_pings) for r in out.collect()) == [(1, 6 * times), (2, 12 * times)]


def test_pattern_inference_held_out_accuracy(spark, sf001):
    pings = read_pings(spark, table_path(sf001, "bus_pings"))
    pats = read_pattern_stops(spark, table_path(sf001, "pattern_stops"))
    truth = pings.where(F.col("pattern_id").isNotNull() & F.col("ts").isNotNull())
    # Hide a tenth of the known patterns, chosen by a hash of the row.
    hide = (F.pmod(F.xxhash64("ts", "vehicle_id", "lat", "lon", "delay_s"), F.lit(10)) == 0)
    blinded = pings.withColumn("pattern_id", F.when(F.col("pattern_id").isNotNull() & hide, None)
                               .otherwise(F.col("pattern_id")))
    inferred = patterns.infer_missing_patterns(blinded, pats).where(F.col("pattern_source") != "reported")
    keys = ["ts", "vehicle_id", "lat", "lon", "delay_s", "stop_id", "received_at"]
    pairs = inferred.select(*keys, F.col("pattern_id").alias("guess")).join(
        truth.where(hide).select(*keys, "pattern_id"), keys)
    total = pairs.count()
    right = pairs.where(F.col("guess") == F.col("pattern_id")).count()
    assert total > 100 and right / total >= 0.9
    assert inferred.count() + pings.where(F.col("pattern_id").isNotNull() & F.col("ts").isNotNull()).count() \
        - truth.where(hide).count() + pings.where(F.col("ts").isNull()).count() == pings.count()


def test_patterns_of_hidden_vehicle_days(spark, sf001):
    """A quarter of all vehicle-days lose every pattern; the stops alone tell at least nine tenths of them."""
    pings = read_pings(spark, table_path(sf001, "bus_pings"))
    pats = read_pattern_stops(spark, table_path(sf001, "pattern_stops"))
    hide = F.coalesce(F.pmod(F.xxhash64("vehicle_id", F.to_date("ts")), F.lit(4)) == 0, F.lit(False))
    blinded = pings.withColumn("pattern_id", F.when(~hide, F.col("pattern_id")))
    keys = ["ts", "vehicle_id", "lat", "lon", "delay_s", "stop_id", "received_at"]
    truth = pings.where(hide & F.col("pattern_id").isNotNull()).select(*keys, "pattern_id")
    guesses = patterns.infer_missing_patterns(blinded, pats).where(hide).select(*keys, F.col("pattern_id").alias("guess"))
    total, right = truth.join(guesses, keys).agg(
        F.count(F.lit(1)), F.count_if(F.col("guess") == F.col("pattern_id"))).first()
    assert total > 5000 and right / total >= 0.9


def _equirect_project(lat, lon, a, b):
    k = math.cos(math.radians(lat))
    dx, dy = (b[1] - a[1]) * k, b[0] - a[0]
    px, py = (lon - a[1]) * k, lat - a[0]
    l2 = dx * dx + dy * dy
    t = 0.0 if l2 == 0 else max(0.0, min(1.0, (px * dx + py * dy) / l2))
    slat, slon = a[0] + t * (b[0] - a[0]), a[1] + t * (b[1] - a[1])
    p1, p2 = math.radians(lat), math.radians(slat)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(slon - lon) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(min(1.0, math.sqrt(h)))


def test_map_match_places_reports_on_their_segment(spark, sf001):
    pings = read_pings(spark, table_path(sf001, "bus_pings")).where(F.col("vehicle_id") == 33145)
    pats = read_pattern_stops(spark, table_path(sf001, "pattern_stops"))
    stops = read_bus_stops(spark, table_path(sf001, "bus_stops"))
    tracks = patterns.map_match_tracks(pings, pats, stops)
    assert tracks.agg(F.sum("copies")).first()[0] == pings.count()  # no report is lost
    matched = tracks.where(F.col("seq").isNotNull()).limit(300).collect()
    pos = {(r.stop_id): (r.lat, r.lon) for r in stops.collect()}
    seqs = {}
    for r in pats.collect():
        seqs.setdefault(r.pattern_id, {})[r.seq] = r.stop_id
    assert matched
    nearest = 0
    for m in matched:
        s = seqs[m.pattern_id]
        offsets = {i: _equirect_project(m.lat, m.lon, pos[s[i]], pos[s[i + 1]]) for i in s if i + 1 in s}
        assert abs(m.offset_m - offsets[m.seq]) < 1e-6
        assert 0.0 <= m.fraction <= 1.0
        nearest += m.offset_m < min(offsets.values()) + 1e-6
        # Where the vehicle's way leads to another segment than the nearest, that one is near as well.
        assert m.offset_m < min(offsets.values()) + 1e-6 or m.offset_m <= 250
    assert nearest >= 0.9 * len(matched)


def test_noisy_track_keeps_to_one_leg_of_a_street(spark):
    """A made-up route leads 2 km along a street and back on its other side, 15 m away; positions are up to 20 m off."""
    lat, north = 53.3, 15 / 111195
    stops = spark.createDataFrame([(1, lat, -6.30), (2, lat, -6.27), (3, lat + north, -6.27), (4, lat + north, -6.30)],
                                  "stop_id long, lat double, lon double")
    pats = spark.createDataFrame([("P", 7, i, i) for i in range(1, 5)],
                                 "pattern_id string, line_id long, seq int, stop_id long")
    rows = []
    for i in range(120):
        out = i < 60
        along = (i if out else 119 - i) * 0.03 / 59
        off = ((i * 37) % 41 - 20) / 111195
        rows.append((f"2013-01-07 {8 + i // 60:02d}:{i % 60:02d}:00", -6.30 + along, lat + off + (0 if out else north)))
    pings = spark.createDataFrame(rows, "ts string, lon double, lat double").select(
        *[F.col(c).cast(PING_SCHEMA[c].dataType) if c in ("ts", "lon", "lat")
          else F.lit({"vehicle_id": 1, "line_id": 7, "pattern_id": "P", "stop_id": -1}.get(c)).cast(PING_SCHEMA[c].dataType).alias(c)
          for c in PING_SCHEMA.names])
    track = [r.seq for r in patterns.map_match_tracks(pings, pats, stops).orderBy("ts").collect()]
    legs = [1 if s == 1 else 3 for s in track if s != 2]
    assert len(track) == 120 and legs == sorted(legs)
    assert abs(legs.count(1) - 60) <= 3


def test_map_match_keeps_and_flags_reports_off_the_route(spark, sf001):
    pats = read_pattern_stops(spark, table_path(sf001, "pattern_stops"))
    stops = read_bus_stops(spark, table_path(sf001, "bus_stops"))
    known = pats.join(stops, "stop_id").orderBy("pattern_id", "seq").first()
    # Made-up reports: at a stop of the pattern, a GPS fault, and one without a position.
    pings = _pings(spark, [(1, known.lat, known.lon), (2, 0.0, 0.0), (3, None, None)]).withColumn(
        "pattern_id", F.lit(known.pattern_id))
    out = {r.vehicle_id: r for r in patterns.map_match_tracks(pings, pats, stops).collect()}
    assert {v: r.on_route for v, r in out.items()} == {1: True, 2: False, 3: None}
    assert out[3].seq is None and out[3].offset_m is None
