"""Exact search for the vectors with the highest inner products, in buckets of similar length.

A product is the two vectors' lengths times the cosine between them.  So once a
query has enough results, its lowest one sets a least cosine for every bucket,
from the longest vector in it.  A cosine above 1 rules out the bucket, and with
it all later ones.  A high one leaves only vectors whose strongest coordinates
lie close to the query's; a low one only rules out the shortest vectors.  What is
left is multiplied out.

Queries and vectors are dealt to a grid of tasks, so that each pair meets once
and no task holds more than a block of either.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pingworks.llm.exchange import deal, gather, schema, send
from pingworks.llm.words import mix
from pingworks.sources.sinks import materialize, shared_dir

QUERIES, VECTORS = 1 << 14, 1 << 16  # most of each that one task is meant to hold
BUCKET, AT_ONCE, FOCUS = 1024, 2048, 3
COORDINATES_FROM = 0.9  # least cosine from which coordinates rule out more than they cost
LAST = np.iinfo(np.int64).max


class Best:
    """The ``k`` best results of each query so far: highest score first, then smallest id."""

    def __init__(self, queries: int, k: int):
        self.score = np.full((queries, k), -np.inf)
        self.id, self.key = (np.full((queries, k), LAST) for _ in range(2))

    def least(self, queries):
        """Score and id that a further result must reach."""
        return self.score[queries, -1], self.id[queries, -1]

    def add(self, query, score, ids, keys):
        """Merge results, given as arrays of equal length."""
        hit = np.unique(query)
        k = self.score.shape[1]
        query = np.r_[np.repeat(hit, k), query]
        score, ids, keys = (np.r_[old[hit].ravel(), new] for old, new in ((self.score, score), (self.id, ids), (self.key, keys)))
        order = np.lexsort((keys, ids, -score, query))
        place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        order = order[place < k].reshape(len(hit), k)
        self.score[hit], self.id[hit], self.key[hit] = score[order], ids[order], keys[order]


def _near_in_coordinates(unit, ordered, query, cosine):
    """Rows of ``unit`` whose cosine with ``query`` can be ``cosine``, by the query's strongest coordinates.

    ``ordered`` holds each coordinate's order and sorted values.
    """
    strongest = np.argsort(-np.abs(query))[:FOCUS]
    middle = query[strongest] * cosine
    reach = np.sqrt(max(0.0, 1 - cosine**2) * np.maximum(0, 1 - query[strongest] ** 2)) + 1e-9
    spans = [np.searchsorted(ordered[1][:, f], (m - r, m + r)) for f, m, r in zip(strongest, middle, reach, strict=True)]
    start, stop = spans[best := int(np.argmin([b - a for a, b in spans]))]
    rows = ordered[0][start:stop, strongest[best]]
    return rows[(np.abs(unit[np.ix_(rows, strongest)] - middle) <= reach).all(1)]


def search(queries: np.ndarray, query_keys: np.ndarray, vectors: np.ndarray, ids: np.ndarray, keys: np.ndarray, k: int,
           coordinates_from: float = COORDINATES_FROM) -> Best:
    """The ``k`` best of ``vectors`` for each of ``queries``; equal keys never meet."""
    best = Best(len(queries), k)
    lengths, asked = (np.linalg.norm(x, axis=1) for x in (vectors, queries))
    order = np.lexsort((ids, -lengths))
    vectors, ids, keys, lengths = vectors[order], ids[order], keys[order], lengths[order]
    for start in range(0, len(vectors), BUCKET):
        part = slice(start, start + BUCKET)
        bucket, own_ids, own_keys, own = vectors[part], ids[part], keys[part], lengths[part]
        with np.errstate(divide="ignore", invalid="ignore"):
            cosine = np.nan_to_num(best.least(slice(None))[0] / (asked * own[0]) - 1e-9, nan=0.0, posinf=2.0, neginf=-1.0)
        cosine[(asked == 0) | (own[0] == 0)] = -1
        if (cosine > 1).all():
            break
        found = []
        close = np.flatnonzero((cosine >= coordinates_from) & (cosine <= 1))
        if len(close):
            unit = bucket / np.maximum(own, np.finfo(float).tiny)[:, None]
            places = np.argsort(unit, axis=0)
            ordered = places, np.take_along_axis(unit, places, axis=0)
            for q in close:
                rows = _near_in_coordinates(unit, ordered, queries[q] / asked[q], cosine[q])
                found.append((np.full(len(rows), q), rows, bucket[rows] @ queries[q]))
        wide = np.flatnonzero(cosine < coordinates_from)
        for some in (wide[i:i + AT_ONCE] for i in range(0, len(wide), AT_ONCE)):
            long_enough = int(np.searchsorted(-own, -own[0] * max(0.0, cosine[some].min()), "right"))
            scores = queries[some] @ bucket[:long_enough].T
            least, last = best.least(some)
            # One place is left for the query itself, which doesn't count.
            if long_enough > k + 1:
                least = np.maximum(least, -np.partition(-scores, k, axis=1)[:, k])
            at, rows = np.nonzero(scores >= least[:, None])
            found.append((some[at], rows, scores[at, rows]))
        query, rows, score = (np.concatenate(x) for x in zip(*found, strict=True))
        least, last = best.least(query)
        good = ((score > least) | ((score == least) & (own_ids[rows] <= last))) & (own_keys[rows] != query_keys[query])
        if good.any():
            best.add(query[good], score[good], own_ids[rows[good]], own_keys[rows[good]])
    return best


def _top_of_width(rows: DataFrame, width: int, vectors: int, queries: int, k: int) -> DataFrame:
    """``query, id, key, score``: of rows with ``width`` components, each query's best in each part of the vectors."""
    down = -(-queries // QUERIES)
    across = max(-(-vectors // VECTORS), -(-int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) // down))
    sent = {"key": "<i8", "id": "<i8", "asks": "?", "point": "<f8"}

    def spread(batches):
        for batch in batches:
            key, ids = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            asks = batch.column(2).to_numpy(zero_copy_only=False)
            points = batch.column(3).flatten().to_numpy(zero_copy_only=False).astype("<f8").reshape(-1, width)
            as_query = np.repeat(np.flatnonzero(asks), across)
            as_vector = np.repeat(np.arange(len(key)), down)
            at = np.r_[as_query, as_vector]
            own = (mix(key.astype(np.uint64)) >> np.uint64(1)).astype(np.int64)
            target = np.r_[own[as_query] % down * across + np.arange(len(as_query)) % across,
                           np.arange(len(as_vector)) % down * across + own[as_vector] % across]
            yield from deal(target, {"key": key[at], "id": ids[at], "asks": np.arange(len(at)) < len(as_query),
                                     "point": points[at].view(f"V{8 * width}").ravel()})

    def compare(batches):
        own = gather(batches, sent)
        asks, points = own["asks"], own["point"].reshape(-1, width)
        query_keys = own["key"][asks]
        if not len(query_keys) or asks.all():
            return
        best = search(points[asks], query_keys, points[~asks], own["id"][~asks], own["key"][~asks], k)
        query, place = np.nonzero(best.score > -np.inf)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
            query_keys[query], best.id[query, place], best.key[query, place],
            np.clip(best.score[query, place], -2.0**62, 2.0**62).astype(np.int64))], ["query", "id", "key", "score"])

    dealt = rows.where(F.size("v") == width).select("key", "id", "asks", "v").mapInArrow(spread, schema(sent))
    return send(dealt, down * across).mapInArrow(compare, "query long, id long, key long, score long")


def top_products(vectors: DataFrame, is_query, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, id, score``: for each row where ``is_query`` holds, the ``k`` others with the highest inner products.

    Components are whole numbers; products are exact below 2**53.  Equal scores
    go by ascending id, NULL last.  Vectors that are NULL or hold NULL or
    non-finite components take no part; all others meet those of their own
    length.  A query never finds itself, but finds other rows with its id.
    """
    work = shared_dir(vectors.sparkSession, "top-products")
    rows = vectors.select(F.col(id_col).cast("long").alias("own_id"), F.coalesce(is_query, F.lit(False)).alias("asks"),
                          F.col(vector_col).cast("array<double>").alias("v"))
    sound = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size("v") > 0)
    keyed = materialize(rows.where(sound).select(
        F.monotonically_increasing_id().alias("key"), "own_id", F.coalesce("own_id", F.lit(int(LAST))).alias("id"), "asks", "v"), f"{work}/rows")
    widths = keyed.groupBy(F.size("v").alias("width")).agg(F.count("*").alias("vectors"), F.count_if("asks").alias("queries"))
    parts = [_top_of_width(keyed, r.width, r.vectors, r.queries, k) for r in widths.where("queries > 0").orderBy("width").collect()]
    none = vectors.sparkSession.createDataFrame([], "query long, id long, key long, score long")
    found = materialize(reduce(DataFrame.unionByName, parts, none), f"{work}/found")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id", "key")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = keyed.where("asks").select(F.col("key").alias("query"), F.col("own_id").alias("query_id"))
    return best.join(names, "query").select("query_id", "rank", F.when(F.col("id") < int(LAST), F.col("id")).alias("id"), "score")
