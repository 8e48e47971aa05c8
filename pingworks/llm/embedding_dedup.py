"""Near-duplicate vectors by an inverted index with product quantisation.

Centroids learned from a bounded sample cut the space into cells, and every
vector is kept in its cell with a short code: for each part of the vector, the
nearest of 256 typical residuals.  A vector probes each cell whose border lies
near enough for a neighbour within the wanted distance to stand behind it.
Distances to the codes of a probed cell come from one matrix product; with each
code's own error as slack no neighbour is lost, and what remains is compared in full.

Equal vectors are one entry from the start, and a cell with many vectors is
split into blocks.  Blocks are dealt to groups and each pair of groups is one
task, so two vectors meet once and a vector is sent to one task per group that it
probes, not to every task.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingworks.llm.exchange import deal, gather, schema, send
from pingworks.llm.skew import join_group_values
from pingworks.operators.graph import connected_components
from pingworks.sources.sinks import materialize, shared_dir

SAMPLE, MOST_CELLS, PER_CELL, CODES, BLOCK, AT_ONCE = 20_000, 4096, 1024, 256, 1024, 1024
# Most vectors of a group, which bounds the memory of a task.
PER_GROUP = 16_384


def _near(points, centres):
    """Index of the nearest centre, in parts to bound memory."""
    half = (centres**2).sum(1) / 2
    return np.concatenate([np.argmax(points[i:i + 4096] @ centres.T - half, 1) for i in range(0, len(points), 4096)] or [np.zeros(0, int)])


def _unit(raw):
    """Vectors of length 1 in double precision; the first step keeps squares from overflowing."""
    points = raw.astype(float)
    points /= np.abs(points).max(1, keepdims=True)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def _squares(a, b):
    """Squared distances between all rows of ``a`` and all of ``b``."""
    return np.maximum((a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * (a @ b.T), 0)


def _means(points, count, rng, rounds=12):
    """Lloyd's k-means; empty clusters keep their centre."""
    centres = points[rng.choice(len(points), min(count, len(points)), replace=False)].copy()
    for _ in range(rounds):
        own = _near(points, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, points)
        sizes = np.bincount(own, minlength=len(centres))
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


@dataclass
class Index:
    """Cell centres and typical residuals of each part of a vector."""

    centres: np.ndarray
    parts: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, cells: int, parts: int = 8) -> "Index":
        rng = np.random.default_rng(0)
        centres = _means(sample, cells, rng)
        rest = sample - centres[_near(sample, centres)]
        return cls(centres, [_means(p, CODES, rng) for p in np.array_split(rest, min(parts, sample.shape[1]), axis=1)])

    def _split(self, rest):
        return np.split(rest, np.cumsum([p.shape[1] for p in self.parts])[:-1], axis=-1)

    def decoded(self, points, cells):
        """What the codes of ``points`` stand for, and how far each vector lies from that."""
        rest = self._split(points - self.centres[cells])
        coded = self.centres[cells] + np.concatenate([p[_near(r, p)] for r, p in zip(rest, self.parts, strict=True)], 1)
        return coded, np.linalg.norm(points - coded, axis=1)

    def probes(self, points, cells, radius, reach, among):
        """Whether each cell of ``among`` (columns) may hold a neighbour of each vector (rows) within ``radius``.

        ``reach`` is how far each cell's vectors lie from its centre.
        """
        out = np.empty((len(points), len(among)), bool)
        for at in (slice(i, i + AT_ONCE) for i in range(0, len(points), AT_ONCE)):
            own, centres = self.centres[cells[at]], self.centres[among]
            far = _squares(points[at], centres)
            beyond = far - ((points[at] - own) ** 2).sum(1)[:, None]
            out[at] = ((beyond <= 2 * radius * np.sqrt(_squares(own, centres)) + 1e-9)
                       & (np.sqrt(far) <= radius + reach[among] + 1e-6))
        return out


def _join_up(label, a, b):
    """Give linked entries, and all that were linked with them before, the smallest label that links reach."""
    while (label[a] != label[b]).any():
        low = np.minimum(label[a], label[b])
        tops = label[a], label[b]
        for top in tops:
            np.minimum.at(label, top, low)
        while (label[label] != label).any():
            label[:] = label[label]


def _similar_of_width(keyed: DataFrame, width: int, single: bool, least: float, sample: int, work: str) -> DataFrame:
    """``id, n_links, component`` for the rows of ``keyed`` whose vectors have ``width`` components."""
    spark, dtype = keyed.sparkSession, "<f4" if single else "<f8"
    rows = keyed.where(F.size("v") == width)
    equal = materialize(rows.groupBy("v").agg(F.min("id").alias("first"), F.count("*").alias("copies")), f"{work}/equal")
    size = equal.count()
    drawn = _unit(np.array([r.v for r in equal.select("v", "first").orderBy(F.xxhash64("first"), "first").limit(sample).collect()]))
    index = spark.sparkContext.broadcast(Index.fit(drawn, min(MOST_CELLS, max(1, size // PER_CELL))))
    radius = float(np.sqrt(max(0.0, 2 - 2 * least))) + 1e-6

    def place(batches):
        own = index.value
        for batch in batches:
            raw = batch.column(0).flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(-1, width)
            points = _unit(raw)
            cells = _near(points, own.centres)
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), batch.column(2), pa.array([p.tobytes() for p in raw], pa.binary()),
                 pa.array(cells.astype(np.int32)), pa.array(np.linalg.norm(points - own.centres[cells], axis=1))],
                ["id", "copies", "point", "cell", "off"])

    placed = materialize(equal.select("v", "first", "copies").mapInArrow(place, "id long, copies long, point binary, cell int, off double"), f"{work}/placed")
    held = {r.cell: r for r in placed.groupBy("cell").agg(F.count("*").alias("size"), F.max("off").alias("reach")).collect()}
    every = np.arange(len(index.value.centres))
    first_block = np.cumsum([0, *(-(-held[c].size // BLOCK) if c in held else 0 for c in every)])
    reach = np.array([held[c].reach if c in held else -np.inf for c in every])
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = max(1, int((np.sqrt(8 * tasks + 1) - 1) / 2), -(-size // PER_GROUP))
    # The groups that hold blocks of each cell.
    holds = np.zeros((len(every), groups), bool)
    holds[np.repeat(every, np.diff(first_block)), np.arange(first_block[-1]) % groups] = True

    def spread(batches):
        own = index.value
        for whole in batches:
            for start in range(0, whole.num_rows, AT_ONCE):
                batch = whole.slice(start, AT_ONCE)
                ids, copies, cells = (batch.column(i).to_numpy() for i in (0, 1, 3))
                raw = np.frombuffer(b"".join(batch.column(2).to_pylist()), dtype).reshape(-1, width)
                block = first_block[cells] + ids % (first_block[cells + 1] - first_block[cells])
                wanted = own.probes(_unit(raw), cells, radius, reach, every).astype(np.float32) @ holds.astype(np.float32) > 0
                wanted[np.arange(len(ids)), block % groups] = True
                at, other = np.nonzero(wanted)
                low, high = np.minimum(block[at] % groups, other), np.maximum(block[at] % groups, other)
                yield from deal(high * (high + 1) // 2 + low, {
                    "id": ids[at], "copies": copies[at], "block": block[at], "other": other,
                    "point": raw[at].view(f"V{raw.itemsize * width}").ravel()})

    def compare(batches):
        own = index.value
        all_of = gather(batches, sent)
        raw = all_of["point"].reshape(-1, width)
        ids, copies, block = all_of["id"], all_of["copies"], all_of["block"]
        if not len(ids):
            return
        points = _unit(raw)
        everyone, label = np.unique(ids, return_inverse=True)
        joined, links = np.arange(len(everyone)), np.zeros(len(everyone), np.int64)
        cells = np.searchsorted(first_block, block, "right") - 1
        here = np.unique(cells)
        near, column = own.probes(points, cells, radius, reach, here), np.searchsorted(here, cells)
        coded, error = own.decoded(points, cells)
        # A neighbour's product with a coded vector is no less than this; the last term covers single precision.
        least_product = ((1 + (coded**2).sum(1) - (radius + error) ** 2) / 2 - 1e-5).astype(np.float32)
        coded, short = coded.astype(np.float32), points.astype(np.float32)
        order = np.argsort(block, kind="stable")
        numbers, firsts = np.unique(block[order], return_index=True)
        held_at = dict(zip(numbers.tolist(), np.split(order, firsts[1:]), strict=True))
        within = all_of["other"][0] == block[0] % groups
        for one, two in combinations_with_replacement(held_at, 2):
            if not within and one % groups == two % groups:
                continue
            a, b = held_at[one], held_at[two]
            a, b = a[near[a, column[b[0]]]], b[near[b, column[a[0]]]]
            if not len(a) or not len(b):
                continue
            x, y = np.nonzero(short[a] @ coded[b].T >= least_product[b])
            x, y = a[x], b[y]
            new = (ids[x] != ids[y]) & ((one != two) | (x < y))
            x, y = x[new], y[new]
            for cut in range(0, len(x), 1 << 16):
                p, q = x[cut:cut + (1 << 16)], y[cut:cut + (1 << 16)]
                same = np.einsum("ij,ij->i", points[p], points[q]) >= least
                p, q = p[same], q[same]
                np.add.at(links, label[p], copies[q])
                np.add.at(links, label[q], copies[p])
                if len(p):
                    _join_up(joined, label[p], label[q])
        told = np.flatnonzero((links > 0) | (joined != np.arange(len(everyone))))
        yield pa.RecordBatch.from_arrays([pa.array(everyone[told]), pa.array(links[told]), pa.array(everyone[joined[told]])],
                                         ["id", "links", "other"])

    sent = {"id": "<i8", "copies": "<i8", "block": "<i8", "other": "<i8", "point": dtype}
    dealt = placed.mapInArrow(spread, schema(sent))
    pairs = groups * (groups + 1) // 2
    found = materialize(send(dealt, pairs).mapInArrow(compare, "id long, links long, other long"), f"{work}/found")
    reached = connected_components(found, "id", "other")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    by_first = equal.select("first", "copies", "v").join(counts.withColumnRenamed("id", "first"), "first", "left").join(
        reached.withColumnRenamed("node", "first"), "first", "left").select(
        F.col("v").alias("key"), "copies", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "first").alias("component"))
    joined = join_group_values(rows.select("id", F.col("v").alias("key")), by_first, "key", "copies")
    return joined.select("id", "n_links", "component")


def similar_vectors(vectors: DataFrame, least: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding",
                    sample: int = SAMPLE) -> DataFrame:
    """``id, n_links, component`` for every row: linked vectors and the smallest id that links reach.

    Vectors link when their cosine, in double precision, is ``least`` or more.
    NULL or zero vectors and those with NULL or non-finite components link with
    nothing, all others with those of their own length.  Each length has its own
    index, which learns from at most ``sample`` vectors, chosen by a hash of their
    ids, holds all and finds every link.  Identifiers must be unique and not NULL.
    """
    work = shared_dir(vectors.sparkSession, "embedding-dedup")
    single = vectors.schema[vector_col].dataType.simpleString() == "array<float>"
    v = F.col(vector_col).cast("array<float>" if single else "array<double>")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), v.alias("v"))
    sound = F.coalesce(F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0), F.lit(False))
    keyed = materialize(rows.select("id", F.when(sound, F.col("v")).alias("v")), f"{work}/rows")
    widths = sorted(r.width for r in keyed.where("v IS NOT NULL").select(F.size("v").alias("width")).distinct().collect())
    alone = keyed.where("v IS NULL").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"))
    return reduce(DataFrame.unionByName, [
        _similar_of_width(keyed, width, single, least, sample, f"{work}/{width}") for width in widths], alone)
