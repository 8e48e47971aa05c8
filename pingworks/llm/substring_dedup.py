"""Passages that repeat anywhere in a corpus, found by doubling the length of repeated windows.

A window is a run of ``length`` consecutive words of one text.  The search
climbs from a quarter of that length to half and to the whole:

1. Of the short windows inside each whole window, the one with the lowest hash
   stands for it.  Equal whole windows choose equal short ones at the same
   place, so these few anchors find every repeat.
2. Anchors that repeat are extended to half the length, to the left and to the
   right; each whole window around an anchor holds one of the two.
3. Around extensions that repeat, every whole window is compared.

Each step deals hashes to tasks by value.  A task first folds what it holds
itself, so a passage found in a third of all texts is sent once per task and
not once per text.
"""

import math
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from pingworks.llm.exchange import deal, gather, schema, send, targets
from pingworks.llm.row_keys import with_keys
from pingworks.llm.words import mix, slices, window_hashes, words_of
from pingworks.sources.sinks import materialize, shared_dir

# What is sent of an anchor, of a whole window, and of a place found to repeat.
ANCHOR = {"id": "<i8", "place": "<i4", "short": "<u8", "left": "<u4", "right": "<u4"}
WINDOW = {"id": "<i8", "place": "<i4", "whole": "<u8"}
PLACE = {"id": "<i8", "place": "<i4", "sides": "u1"}
LEFT, RIGHT = 1, 2
WITNESS = -1  # place of an entry whose own texts know already that it repeats


def _lowest(values: np.ndarray, span: int) -> np.ndarray:
    """For each run of ``span`` values, the position of the lowest; the first of equal ones."""
    best, size = np.arange(len(values)), 1
    while size < span:
        step = min(size, span - size)
        a, b = best[:-step], best[step:]
        best = np.where(values[b] < values[a], b, a)
        size += step
    return best


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    _, which, count = np.unique(keys, return_inverse=True, return_counts=True)
    return count[which] > 1


def _fold(keys: np.ndarray):
    """``(repeated, first)``: keys that repeat within this task, and one entry for each of those."""
    _, first, which, count = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    return count[which] > 1, first[count > 1]


def _send_folded(keys, target, columns):
    """``(known, rows)``: entries that repeat here, and rows with all others and one witness of each repeated one."""
    repeated, first = _fold(keys)
    known = {name: values[repeated] for name, values in columns.items()}
    sent = {name: np.concatenate([values[~repeated], values[first]]) for name, values in columns.items()}
    sent["place"][np.count_nonzero(~repeated):] = WITNESS
    return known, deal(np.concatenate([target[~repeated], target[first]]), sent)


def _home(ids: np.ndarray, count: int) -> np.ndarray:
    """The task that collects the findings of a text."""
    return (mix(ids.astype(np.uint64)) % np.uint64(count)).astype(np.int64)


def _anchor_entries(ids, words, length):
    """Anchors of all whole windows with the hashes of their extensions."""
    short, half = math.ceil(length / 4), math.ceil(length / 2)
    text_of, hashes = words.text_of, words.hashes
    if len(hashes) < length:
        return {name: np.zeros(0, dtype) for name, dtype in ANCHOR.items()}
    shorts, halves = window_hashes(hashes, short), window_hashes(hashes, half).astype(np.uint32)
    inside = text_of[:len(text_of) - length + 1] == text_of[length - 1:]
    at = np.unique(_lowest(shorts, length - short + 1)[inside])
    text = text_of[at]
    before, after = at + short - half, at
    sides = []
    for side, start, number in ((LEFT, before, 1), (RIGHT, after, 2)):
        fits = (start >= words.begins[text]) & (start + half <= words.ends[text])
        # An extension beyond the text's ends gets a value that no other place has.
        alone = mix(ids[text].astype(np.uint64) * np.uint64(2) + np.uint64(number) + (at.astype(np.uint64) << np.uint64(40)))
        sides.append(np.where(fits, halves[np.where(fits, start, 0)], alone.astype(np.uint32)))
    return {"id": ids[text], "place": (at - words.begins[text]).astype("<i4"), "short": shorts[at],
            "left": sides[0], "right": sides[1]}


def _extended(found: dict) -> np.ndarray:
    """Sides on which an anchor's extension repeats, for anchors that repeat themselves."""
    sides, alive = np.zeros(len(found["id"]), np.uint8), np.flatnonzero(_repeats(found["short"]))
    for name, side in (("left", LEFT), ("right", RIGHT)):
        sides[alive] |= np.where(_repeats(mix(found["short"][alive] + found[name][alive])), np.uint8(side), np.uint8(0))
    return sides


def _whole_entries(ids, words, spots, length):
    """Whole windows around the extended anchors in ``spots`` (for each text, its anchors and their sides)."""
    short, half = math.ceil(length / 4), math.ceil(length / 2)
    text_of, marks = words.text_of, np.zeros(len(words.hashes) + 1, np.int64)
    for begin, end, raw in zip(words.begins, words.ends, spots, strict=True):
        last = end - begin - length
        both = np.frombuffer(raw, "<i8")
        place, sides = both >> 2, both & 3
        for side, first, stop in ((LEFT, short - length, short - half), (RIGHT, half - length, 0)):
            own = place[(sides & side) > 0]
            a, b = np.clip(own + first, 0, last), np.clip(own + stop, -1, last) + 1
            use = a < b
            np.add.at(marks, begin + a[use], 1)
            np.add.at(marks, begin + b[use], -1)
    at = np.flatnonzero(np.cumsum(marks[:-1]) > 0)
    text = text_of[at]
    return ({"id": ids[text], "place": (at - words.begins[text]).astype("<i4"),
             "whole": window_hashes(words.hashes, length)[at] if len(at) else np.zeros(0, np.uint64)},
            window_hashes(words.hashes, length, salt=1)[at] if len(at) else np.zeros(0, np.uint64))


def _by_text(found: DataFrame, count: int, path: str) -> DataFrame:
    """``_id, _spots``: each text's findings, from rows dealt to the texts' homes."""
    def collect(batches):
        own = gather(batches, PLACE)
        code = own["place"].astype(np.int64) << 2 | own["sides"]
        order = np.lexsort((code, own["id"]))
        ids, code = own["id"][order], code[order].astype("<i8")
        starts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]]) if len(ids) else np.zeros(0, int)
        for first in range(0, len(starts), 10_000):
            cuts = [*starts[first:first + 10_001]]
            cuts = cuts if len(cuts) == 10_001 else [*cuts, len(ids)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[cuts[:-1]]), pa.array([code[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())],
                ["_id", "_spots"])

    return materialize(send(found, count).mapInArrow(collect, "_id long, _spots binary"), path)


def _compare(texts, entries, sent, judge, count, path):
    """One level: ``entries`` makes them from texts, ``judge`` tells which repeat; the findings go to their texts' homes.

    Findings that a task makes by itself take the same way; their targets are
    raised by ``count`` and the comparing task only hands them on.
    """
    names = list(dict.fromkeys([*sent, *PLACE]))

    def home_rows(found, sides):
        return deal(_home(found["id"], count), {"id": found["id"], "place": found["place"], "sides": sides})

    def padded(batches, raised=0):
        for batch in batches:
            have = dict(zip(batch.schema.names, batch.columns, strict=True))
            nothing = pa.nulls(batch.num_rows, pa.binary())
            target = pa.array(have["target"].to_numpy() + np.int32(raised))
            yield pa.RecordBatch.from_arrays([target, *(have.get(n, nothing) for n in names)], ["target", *names])

    def emit(batches):
        for batch in batches:
            for part in slices(batch, 1):
                keys, target, columns = entries(part)
                known, rows = _send_folded(keys, target, columns)
                yield from padded(rows)
                yield from padded(home_rows(known, np.full(len(known["id"]), LEFT | RIGHT, np.uint8)), count)

    def compare(batches):
        open_rows = []
        for batch in batches:
            target = batch.column(0).to_numpy()
            done = batch.filter(pa.array(target >= count)).select(["target", *PLACE])
            if done.num_rows:
                homes = pa.array(done.column(0).to_numpy() - np.int32(count))
                yield pa.RecordBatch.from_arrays([homes, *done.columns[1:]], done.schema.names)
            open_rows.append(batch.filter(pa.array(target < count)))
        found = gather(open_rows, sent)
        sides = judge(found)
        hit = (sides > 0) & (found["place"] != WITNESS)
        yield from home_rows({n: v[hit] for n, v in found.items()}, sides[hit])

    dealt = texts.mapInArrow(emit, "target int, " + ", ".join(f"{n} binary" for n in names))
    judged = dealt.repartitionById(count, F.pmod("target", F.lit(count))).mapInArrow(compare, schema(PLACE))
    return _by_text(judged, count, path)


def _repeated_windows(docs: DataFrame, id_col: str, text_col: str, length: int) -> DataFrame:
    """``_id, _spots``: for each text with repeated windows, where they start."""
    work = shared_dir(docs.sparkSession, "substring-dedup")
    texts = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text")).where("_text IS NOT NULL")
    count = targets(docs)

    def anchors(part):
        ids = part.column(0).to_numpy(zero_copy_only=False)
        found = _anchor_entries(ids, words_of(part.column(1)), length)
        key = mix(found["short"] + mix(found["left"].astype(np.uint64) << np.uint64(32) | found["right"]))
        return key, (found["short"] % np.uint64(count)).astype(np.int64), found

    def windows(part):
        ids = part.column(0).to_numpy(zero_copy_only=False)
        found, second = _whole_entries(ids, words_of(part.column(1)), part.column(2).to_pylist(), length)
        # Dealing by a second hash makes windows meet only if both agree.
        return found["whole"], (second % np.uint64(count)).astype(np.int64), found

    extended = _compare(texts, anchors, ANCHOR, _extended, count, f"{work}/half")
    around = texts.join(extended, "_id").select("_id", "_text", "_spots")
    return _compare(around, windows, WINDOW, lambda f: _repeats(f["whole"]).astype(np.uint8), count, f"{work}/whole")


def _rewritten(docs, columns, id_col, text_col, length, rejoin):
    """``columns`` of ``docs`` as ``c0, c1, ...`` with the text's kept words, its words and how many went.

    Without ``rejoin``, texts that lose nothing stay as they are.
    """
    spots = _repeated_windows(docs, id_col, text_col, length)
    names = [f"c{i}" for i in range(len(columns))]
    at = columns.index(text_col)
    rows = docs.select(*(F.col(c).alias(n) for c, n in zip(columns, names, strict=True)),
                       F.col(id_col).cast("long").alias("_id")).join(spots, "_id", "left").select(*names, "_spots")

    def rewrite(batches):
        for batch in batches:
            for part in slices(batch, at):
                texts, totals, gone = [], [], []
                for text, raw in zip(part.column(at).to_pylist(), part.column(len(names)).to_pylist(), strict=True):
                    words = (text or "").encode().split()
                    removed = 0
                    if raw:
                        starts = np.frombuffer(raw, "<i8") >> 2
                        cover = np.zeros(len(words) + 1, np.int64)
                        cover[starts] += 1
                        np.subtract.at(cover, starts + length, 1)
                        keep = np.cumsum(cover[:-1]) == 0
                        removed = len(words) - int(np.count_nonzero(keep))
                        words_kept = list(compress(words, keep.tolist()))
                    else:
                        words_kept = words
                    totals.append(len(words))
                    gone.append(removed)
                    texts.append(b" ".join(words_kept).decode() if rejoin or removed else text)
                arrays = [pa.array(texts, pa.string()) if i == at else part.column(i) for i in range(len(names))]
                yield pa.RecordBatch.from_arrays([*arrays, pa.array(totals, pa.int64()), pa.array(gone, pa.int64())],
                                                 [*names, "n_words", "n_removed"])

    fields = [StructField(n, docs.schema[c].dataType) for c, n in zip(columns, names, strict=True)]
    return rows.mapInArrow(rewrite, StructType([*fields, StructField("n_words", LongType()), StructField("n_removed", LongType())]))


def repeated_passages(docs: DataFrame, length: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_words, n_removed, text`` for every row: its words outside repeated windows, joined by one space.

    Words are runs of characters other than space and ASCII control white
    space, compared as stored.  A word goes if a window of ``length`` words
    that covers it also starts anywhere else, in the same text too.  Windows
    are judged on the input.  A NULL text has no words; texts shorter than a
    window keep all of theirs.  Rows with a repeated or missing identifier are
    texts like any others.
    """
    keyed, key = with_keys(docs, id_col)
    return _rewritten(keyed, [id_col, text_col], key, text_col, length, True).select(
        F.col("c0").alias("id"), "n_words", "n_removed", F.col("c1").alias("text"))


def drop_repeated_passages(docs: DataFrame, length: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the words of repeated windows; every row and column stays, and so does a text that loses nothing."""
    keyed, key = with_keys(docs, id_col)
    out = _rewritten(keyed, docs.columns, key, text_col, length, False)
    return out.select(*(F.col(f"c{i}").alias(c) for i, c in enumerate(docs.columns)))
