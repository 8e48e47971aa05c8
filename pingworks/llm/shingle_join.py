"""Near duplicates by the Jaccard similarity of word n-gram sets: a join on rare n-grams.

Every text orders its n-grams from rare to frequent.  Two similar texts must
share one of the first few in that order, so only that prefix is dealt out by
n-gram.  Where texts meet on an n-gram, their lengths, its places in both orders
and the make-up of what follows bound their overlap, and most pairs end there.

Groups of copies would still meet in all pairs.  So on each n-gram every text
first meets only the hub, the text with the fewest n-grams of its own, which is
what others were copied from, and picks the hub it meets most.  Texts that links
to hubs connect needn't be compared; all other pairs that pass the filters are.  Every pair is verified
once on its whole sets.  Texts with equal sets are one class from the start.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingworks.llm.exchange import deal, gather, schema, send, targets
from pingworks.llm.row_keys import with_keys
from pingworks.llm.skew import join_group_values
from pingworks.llm.words import mix, slices, window_hashes, words_of
from pingworks.operators.graph import connected_components
from pingworks.sources.sinks import materialize, shared_dir

CELLS, CELL_SLICES = 1 << 20, 64
KEY_BYTES = 5  # of an n-gram's hash in a set that is sent for verification

POSTING = {"id": "<i8", "odd": "<u4", "size": "<u4", "place": "<u4", "low": "<u4", "gram": "<u4"}
MET = POSTING | {"hub": "<i8"}
LABELLED = POSTING | {"old": "<i8", "new": "<i8"}
PAIR = {"a": "<i8", "b": "<i8"}
NONE = -(1 << 62)
BITS = 1 << 25  # of the bitmap that tells which texts are compared in full
TRIED = 64  # texts on one n-gram of which all pairs are tried before postings are sent on


@dataclass(frozen=True)
class Similarity:
    """Two sets are similar when ``parts`` * common >= ``least`` * all their elements."""

    least: int = 4
    parts: int = 5

    def overlap(self, a, b):
        """The smallest number of common elements that similar sets of these sizes have."""
        return -((-self.least * (a + b)) // (self.parts + self.least))

    def prefix(self, size):
        return size - (-((-self.least * size) // self.parts)) + 1

    def possible(self, a: dict, b: dict):
        """Length, positional and suffix filter for texts whose first common n-gram is this one."""
        sizes = [x["size"].astype(np.int64) for x in (a, b)]
        after = [n - x["place"] - 1 for n, x in zip(sizes, (a, b), strict=True)]
        low = [x["low"].astype(np.int64) for x in (a, b)]
        need = self.overlap(*sizes)
        suffix = np.minimum(*low) + np.minimum(after[0] - low[0], after[1] - low[1])
        return (self.parts * np.minimum(*sizes) >= self.least * np.maximum(*sizes)) & (1 + suffix >= need)


def _grams(texts, words):
    """``(text, gram)`` of every n-gram occurrence; a text with fewer words has its whole sequence as one."""
    own = words_of(texts, lower=True)
    grams, text_of = window_hashes(own.hashes, words), own.text_of
    inside = text_of[:len(grams)] == text_of[words - 1:]
    parts = [(text_of[:len(grams)][inside], grams[inside])]
    lengths = own.ends - own.begins
    for n in range(1, words):
        few = np.flatnonzero(lengths == n)
        if len(few):
            parts.append((few, window_hashes(own.hashes, n, salt=n)[own.begins[few]]))
    return np.concatenate([t for t, _ in parts]), np.concatenate([g for _, g in parts])


def _sets(ids, texts, words, cells=None):
    """Distinct n-grams of each text, rare ones first by ``cells``: ``(text, gram, starts, sizes)``."""
    text, gram = _grams(texts, words)
    order = np.lexsort((gram, text) if cells is None else (gram, cells[gram % np.uint64(CELLS)], text))
    text, gram = text[order], gram[order]
    first = np.r_[True, (text[1:] != text[:-1]) | (gram[1:] != gram[:-1])][:len(text)]
    text, gram = text[first], gram[first]
    sizes = np.bincount(text, minlength=len(ids))
    return text, gram, np.cumsum(sizes) - sizes, sizes


def _sums(values, starts, sizes):
    total = np.r_[np.uint64(0), np.cumsum(values, dtype=np.uint64)]
    return total[starts + sizes] - total[starts]


def _ids(part):
    return part.column(0).to_numpy(zero_copy_only=False)


def _gram_counts(texts, words):
    """Occurrences of n-grams over all texts, folded into a table of fixed size."""
    def count(batches):
        cells = np.zeros(CELLS, "<i8")
        for batch in batches:
            for part in slices(batch, 1):
                cells += np.bincount((_grams(part.column(1), words)[1] % np.uint64(CELLS)).astype(np.int64), minlength=CELLS)
        yield from deal(np.arange(CELLS) * CELL_SLICES // CELLS, {"cells": cells.astype("<u4")})

    def add(batches):
        total, target = np.zeros(CELLS // CELL_SLICES, "<i8"), 0
        for batch in batches:
            for at, raw in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                total, target = total + np.frombuffer(raw, "<u4"), at
        yield pa.RecordBatch.from_arrays([pa.array([target], pa.int32()), pa.array([total.tobytes()])], ["target", "cells"])

    parts = send(texts.mapInArrow(count, "target int, cells binary"), CELL_SLICES).mapInArrow(add, "target int, cells binary")
    return np.frombuffer(b"".join(bytes(r.cells) for r in sorted(parts.collect())), "<i8")


def _classes(texts, words, path):
    """``id, size, set_a, set_b``: each text's number of n-grams and two hashes of their set."""
    def digest(batches):
        for batch in batches:
            for part in slices(batch, 1):
                ids = _ids(part)
                _, gram, starts, sizes = _sets(ids, part.column(1), words)
                sums = [_sums(mix(gram ^ np.uint64(salt)), starts, sizes).view(np.int64) for salt in (0, 1)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids, sizes, *sums)], ["id", "size", "set_a", "set_b"])

    return materialize(texts.mapInArrow(digest, "id long, size long, set_a long, set_b long"), path)


def _postings(texts, words, like, cells, count):
    """Prefix n-grams of all texts, dealt by n-gram; of equal sets in one part, one text speaks for all."""
    counts = texts.sparkSession.sparkContext.broadcast(cells)

    def emit(batches):
        for batch in batches:
            for part in slices(batch, 1):
                ids = _ids(part)
                text, gram, starts, sizes = _sets(ids, part.column(1), words, counts.value)
                order = np.lexsort((ids, _sums(mix(gram), starts, sizes)))
                digest = _sums(mix(gram), starts, sizes)[order]
                speaks = np.zeros(len(ids), bool)
                speaks[order[np.r_[True, digest[1:] != digest[:-1]][:len(order)]]] = True
                place = np.arange(len(gram)) - starts[text]
                low = np.r_[0, np.cumsum(gram >> np.uint64(63))]
                # An edit makes n-grams of its own; a text that others were copied from has none far rarer than the rest.
                seen = counts.value[gram % np.uint64(CELLS)]
                middle = np.r_[seen, 0][starts + sizes // 2]
                odd = _sums((2 * seen < middle[text]).astype(np.uint64), starts, sizes)
                sent = np.flatnonzero((place < like.prefix(sizes)[text]) & speaks[text])
                own, text = gram[sent], text[sent]
                yield from deal((own % np.uint64(count)).astype(np.int64), {
                    "id": ids[text], "odd": odd[text].astype("<u4"), "size": sizes[text].astype("<u4"), "place": place[sent].astype("<u4"),
                    "low": (low[(starts + sizes)[text]] - low[sent + 1]).astype("<u4"),
                    "gram": (own >> np.uint64(32)).astype("<u4")})

    return send(texts.mapInArrow(emit, schema(POSTING)), count)


def _later(first, end, most=1 << 21):
    """Places ``(i, j)`` of each entry ``i`` with the entries from ``first[i]`` to ``end[i]``, in blocks."""
    todo = end - first
    total, begin = np.cumsum(todo), 0
    while begin < len(todo):
        stop = max(begin + 1, int(np.searchsorted(total, (total[begin - 1] if begin else 0) + most, "right")))
        n = todo[begin:stop]
        left = np.repeat(np.arange(begin, stop), n)
        yield left, first[left] + np.arange(len(left)) - np.repeat(np.cumsum(n) - n, n)
        begin = stop


def _with_partner(own, group, like):
    """Which postings can belong to a text similar to another on the same n-gram.

    In groups too large to try all pairs, every posting may have one.
    """
    sizes = np.bincount(group, minlength=1)
    keep = sizes[group] > TRIED
    places = np.arange(len(group)) + 1
    for left, right in _later(places, np.where(keep, places, np.cumsum(sizes)[group])):
        possible = like.possible({k: v[left] for k, v in own.items()}, {k: v[right] for k, v in own.items()})
        keep[left[possible]] = keep[right[possible]] = True
    return keep


def _meet_hubs(postings, like, count, path):
    """Postings whose text can be similar to another on the n-gram, each with the n-gram's hub if it can be that one."""
    def meet(batches):
        own = gather(batches, POSTING)
        order = np.lexsort((own["id"], own["odd"], own["gram"]))
        own = {k: v[order] for k, v in own.items()}
        opens = np.r_[True, own["gram"][1:] != own["gram"][:-1]][:len(order)]
        group = np.cumsum(opens) - 1
        useful = _with_partner(own, group, like)
        hub = {k: v[np.flatnonzero(opens)[group]] for k, v in own.items()}
        met = like.possible(own, hub) & ~opens
        own["hub"] = np.where(met, hub["id"], NONE)
        yield from deal(_home(own["id"][useful], count), {k: v[useful] for k, v in own.items()})

    return materialize(postings.mapInArrow(meet, schema(MET)), path)


def _home(ids, count):
    return (mix(ids.astype(np.uint64)) % np.uint64(count)).astype(np.int64)


def _best_hubs(met, count, path):
    """``a, b``: for each text that met any, the hub ``b`` it met most often."""
    def choose(batches):
        own = gather(batches, MET)
        met_one = own["hub"] != NONE
        pairs, times = np.unique(np.stack([own["id"][met_one], own["hub"][met_one]]), axis=1, return_counts=True)
        order = np.lexsort((pairs[1], -times, pairs[0]))
        a, b = pairs[0][order], pairs[1][order]
        first = np.r_[True, a[1:] != a[:-1]][:len(a)]
        yield pa.RecordBatch.from_arrays([pa.array(a[first]), pa.array(b[first])], ["a", "b"])

    return materialize(send(met, count).mapInArrow(choose, "a long, b long"), path)


def _labelled(met, labels, count, others):
    """Postings with both labels of their texts (``id, old, new``), dealt by n-gram again.

    With ``others``, texts without labels take themselves as both; else their postings go.
    """
    names = list(dict.fromkeys([*MET, "old", "new"]))

    def label_rows(batches):
        for batch in batches:
            ids, old, new = (batch.column(i).to_numpy() for i in range(3))
            yield from deal(_home(ids, count), {"id": ids, "old": old, "new": new})

    def attach(batches):
        kinds = [[], []]
        for batch in batches:
            is_label = batch.column(batch.schema.get_field_index("new")).is_valid()
            kinds[0].append(batch.filter(pc.invert(is_label)))
            kinds[1].append(batch.filter(is_label))
        own, label = gather(kinds[0], POSTING), gather(kinds[1], {"id": "<i8", "old": "<i8", "new": "<i8"})
        order = np.argsort(label["id"])
        at = np.searchsorted(label["id"][order], own["id"])
        found = np.r_[label["id"][order], NONE][at] == own["id"]
        for name in ("old", "new"):
            own[name] = np.where(found, np.r_[label[name][order], NONE][at], own["id"])
        if not others:
            own = {k: v[found] for k, v in own.items()}
        yield from deal((mix(own["gram"].astype(np.uint64)) % np.uint64(count)).astype(np.int64), own)

    rows = labels.select("id", "old", "new").mapInArrow(label_rows, "target int, id binary, old binary, new binary")
    both = met.unionByName(rows, allowMissingColumns=True).select("target", *names)
    return send(send(both, count).mapInArrow(attach, schema(LABELLED)), count)


def _open_pairs(labelled, like, apart, path):
    """``a, b``: pairs that can be similar and that ``apart`` (of their labels) leaves open."""
    def pairs(batches):
        own = gather(batches, LABELLED)
        order = np.lexsort((own["new"], own["old"], own["gram"]))
        own = {k: v[order] for k, v in own.items()}
        starts = np.flatnonzero(np.r_[True, own["gram"][1:] != own["gram"][:-1]][:len(order)])
        sizes = np.diff(np.r_[starts, len(order)])
        group = np.repeat(np.arange(len(starts)), sizes)
        # An entry meets all that follow in its group after the run of its own labels.
        differs = [own[name][1:] != own[name][:-1] for name in ("gram", "old", "new")]
        runs = np.r_[True, np.logical_or.reduce(differs)][:len(order)]
        run_end = np.r_[np.flatnonzero(runs), len(order)][np.cumsum(runs)]
        seen = []
        for left, right in _later(run_end, (starts + sizes)[group]):
            a, b = ({k: v[i] for k, v in own.items()} for i in (left, right))
            use = apart(a, b) & like.possible(a, b)
            ids = np.stack([np.minimum(a["id"], b["id"])[use], np.maximum(a["id"], b["id"])[use]])
            seen.append(np.unique(ids, axis=1))
        ids = np.unique(np.concatenate(seen, axis=1), axis=1) if seen else np.zeros((2, 0), "<i8")
        yield pa.RecordBatch.from_arrays([pa.array(ids[0]), pa.array(ids[1])], ["a", "b"])

    return materialize(labelled.mapInArrow(pairs, "a long, b long").distinct(), path)


def _place(ids):
    """The bit that stands for an identifier in ``_marked``, from 1."""
    return F.pmod(F.xxhash64(ids), F.lit(BITS)) + 1


def _marked(ids) -> np.ndarray:
    """``ids`` as a bitmap of ``BITS`` bits; others may share a bit with them."""
    place = _place("id")
    found = ids.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    bits = np.zeros(BITS // 8, np.uint8)
    for bucket, part in found:
        bits[(bucket - 1) * len(part):bucket * len(part)] = np.frombuffer(part, np.uint8)
    return bits


def _whole_sets(texts, ids, words, path):
    """``id, grams``: the sorted set of each text in ``ids`` and perhaps a few others, some bytes an n-gram.

    The texts stay where they are: a bitmap of fixed size tells which are wanted.
    """
    marked = texts.sparkSession.sparkContext.broadcast(_marked(ids))

    def build(batches):
        for batch in batches:
            place = batch.column(2).to_numpy() - 1
            wanted = batch.filter(pa.array((marked.value[place >> 3] >> (place & 7)) & 1 == 1))
            for part in slices(wanted, 1):
                _, gram, starts, sizes = _sets(_ids(part), part.column(1), words)
                raw = np.ascontiguousarray(gram.view(np.uint8).reshape(-1, 8)[:, -KEY_BYTES:])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([raw[a:a + n].tobytes() for a, n in zip(starts, sizes, strict=True)], pa.binary())],
                    ["id", "grams"])

    return materialize(texts.withColumn("place", _place("id")).mapInArrow(build, "id long, grams binary"), path)


def _verified(pairs, sets, like, path):
    """The ``pairs`` whose whole sets are similar."""
    def read(raw):
        out = np.zeros((len(raw) // KEY_BYTES, 8), np.uint8)
        out[:, :KEY_BYTES] = np.frombuffer(raw, np.uint8).reshape(-1, KEY_BYTES)
        return out.view("<u8").ravel()

    def verify(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = read(x.as_py()), read(y.as_py())
                common = len(x) + len(y) - len(np.unique(np.concatenate([x, y])))
                keep.append(like.parts * common >= like.least * (len(x) + len(y) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    one = pairs.join(sets.select(F.col("id").alias("a"), F.col("grams").alias("x")), "a")
    both = one.join(sets.select(F.col("id").alias("b"), F.col("grams").alias("y")), "b")
    return materialize(both.select("a", "b", "x", "y").mapInArrow(verify, "a long, b long"), path)


def similar_links(docs: DataFrame, words: int = 5, like: Similarity = Similarity(),
                  id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """``(texts, links)``: ``id, size, set_a, set_b`` per text, and links ``a, b`` that connect all similar texts.

    Equal sets (``set_a, set_b``) aren't linked; a link between two texts is
    left out only where both are linked to a third.
    """
    work = shared_dir(docs.sparkSession, "shingle-join")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    count = targets(docs)
    classes = _classes(texts, words, f"{work}/classes")
    met = _meet_hubs(_postings(texts, words, like, _gram_counts(texts, words), count), like, count, f"{work}/met")
    hubs = _best_hubs(met, count, f"{work}/hubs")

    # Texts that hubs hold together are taken as connected for now; all other pairs are compared.
    guess = connected_components(hubs, "a", "b").select(F.col("node").alias("id"), F.col("component").alias("old"))
    other = _open_pairs(_labelled(met, guess.withColumn("new", F.col("old")), count, True), like,
                        lambda a, b: a["old"] != b["old"], f"{work}/other")
    pairs = hubs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).union(other).distinct()
    pairs = materialize(pairs, f"{work}/pairs")
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    sets = _whole_sets(texts, ids, words, f"{work}/sets")
    links = _verified(pairs, sets, like, f"{work}/links")

    # Where a guess turned out wrong, the parts it held together meet each other.
    sure = connected_components(links, "a", "b").select(F.col("node").alias("id"), F.col("component").alias("new"))
    labels = materialize(guess.join(sure, "id", "left").select("id", "old", F.coalesce("new", "id").alias("new")),
                         f"{work}/labels")
    broken = labels.groupBy("old").agg(F.min("new").alias("_a"), F.max("new").alias("_b")).where("_a != _b").select("old")
    missed = _open_pairs(_labelled(met, labels.join(broken, "old", "left_semi"), count, False), like,
                         lambda a, b: (a["old"] == b["old"]) & (a["new"] != b["new"]), f"{work}/missed")
    return classes, links.union(_verified(missed.join(pairs, ["a", "b"], "left_anti"), sets, like, f"{work}/more-links"))


def similar_groups(docs: DataFrame, words: int = 5, like: Similarity = Similarity(),
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, size, component`` for every row: its distinct n-grams and the smallest id reachable by similar texts.

    Words are runs of characters other than space and ASCII control white
    space, with A to Z lower-cased; a text of fewer than ``words`` words has its
    whole sequence as its one n-gram.  NULL, empty and blank texts have none
    and stay alone.  Rows with a repeated or missing identifier are compared
    like any others; a group whose rows all lack one has NULL as ``component``.
    """
    keyed, key_col = with_keys(docs, id_col)
    if key_col != id_col:
        found = similar_groups(keyed, words, like, key_col, text_col)
        own = found.join(keyed.select(F.col(key_col).alias("id"), F.col(id_col).cast("long").alias("_id")), "id")
        least = own.groupBy("component").agg(F.min("_id").alias("_least"))
        return own.join(least, "component").select(F.col("_id").alias("id"), "size", F.col("_least").alias("component"))
    classes, links = similar_links(docs, words, like, id_col, text_col)
    key = F.struct("set_a", "set_b", "size")
    keyed = materialize(classes.select("id", "size", key.alias("set")), shared_dir(docs.sparkSession, "shingle-sets"))
    copies = keyed.where("size > 0").groupBy("set").agg(F.min("id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    located = materialize(join_group_values(keyed, copies, "set", "copies").select(
        "id", "size", F.coalesce("first", "id").alias("first")), shared_dir(docs.sparkSession, "shingle-firsts"))
    first = located.where("id != first").select("id", "first")
    edges = links
    for end in ("a", "b"):
        edges = edges.join(first.select(F.col("id").alias(end), F.col("first").alias("_first")), end, "left").withColumn(
            end, F.coalesce("_first", end)).drop("_first")
    found = connected_components(edges.where("a != b"), "a", "b").where("node != component")
    return located.join(found.withColumnRenamed("node", "first"), "first", "left").select(
        "id", "size", F.coalesce("component", "first").alias("component"))


def drop_similar(docs: DataFrame, words: int = 5, like: Similarity = Similarity(),
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one text of each group connected by similarity: that of the smallest id, or of the first
    row as stored where ids are missing or repeated.
    """
    keyed, key = with_keys(docs, id_col)
    gone = similar_groups(keyed, words, like, key, text_col).where("id != component").select(F.col("id").alias(key))
    return keyed.join(gone, key, "left_anti").select(*docs.columns)
