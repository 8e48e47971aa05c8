"""Ranked search: for each of many query texts, the documents that match its terms best.

Each part of the documents keeps a posting list per query term, with what the
term adds to each document's score, and tables that give the highest such value
between any two documents.  Summed over a query's terms, these bound the score of
every document in an interval.  The search takes the most promising interval
first, scores the document where a term is strongest and goes on with the
documents before and after it, until no interval can beat the results it has.

Parts of the documents never grow with the corpus; their best results are merged.
"""

import heapq
import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pingworks.llm.words import TERMS, slices, words_of
from pingworks.sources.sinks import materialize, shared_dir

QUERIES_AT_ONCE, TERMS_AT_ONCE = 4096, 1 << 18  # a longer query text still goes as one
TAKEN = 8  # intervals that a query splits in one step
NO_ID = np.iinfo(np.int64).max

POSTINGS = "documents long, length long, ids binary, lengths binary, terms binary, sizes binary, docs binary, times binary"


def _postings(docs: DataFrame, terms: np.ndarray, path: str) -> DataFrame:
    """A row for each part of the documents: the posting lists of ``terms`` (sorted hashes), and all documents' counts."""
    wanted = docs.sparkSession.sparkContext.broadcast(terms)

    def index(batches):
        terms = wanted.value
        for batch in batches:
            for part in slices(batch, 1):
                own = words_of(part.column(1), letters=TERMS)
                lengths, ids = own.ends - own.begins, part.column(0).to_numpy()
                order = np.argsort(ids, kind="stable")
                place = np.argsort(order)
                term = np.minimum(np.searchsorted(terms, own.hashes), len(terms) - 1)
                hit = terms[term] == own.hashes
                pairs, times = np.unique(term[hit] * len(ids) + place[own.text_of[hit]], return_counts=True)
                present, sizes = np.unique(pairs // len(ids), return_counts=True)
                arrays = (ids[order], lengths[order], present, sizes, pairs % len(ids), times)
                yield pa.RecordBatch.from_pylist([{
                    "documents": int(np.count_nonzero(lengths)), "length": int(lengths.sum()),
                    **{name: a.astype(kind).tobytes() for name, a, kind in zip(
                        ("ids", "lengths", "terms", "sizes", "docs", "times"), arrays, ("<i8", *["<i4"] * 5), strict=True)}}])

    return materialize(docs.mapInArrow(index, POSTINGS), path)


def _weights(postings: DataFrame, documents: int, terms: int) -> np.ndarray:
    """Each term's weight, from the number of documents that hold it."""
    def count(batches):
        total = np.zeros(terms, np.int64)
        for batch in batches:
            for present, sizes in zip(batch.column(0), batch.column(1), strict=True):
                total[np.frombuffer(present.as_py(), "<i4")] += np.frombuffer(sizes.as_py(), "<i4")
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "held"])

    counts = postings.select("terms", "sizes").mapInArrow(count, "term long, held long").groupBy("term").agg(F.sum("held").alias("held"))
    weights = np.zeros(terms, np.int64)
    for row in counts.toLocalIterator():
        weights[row.term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * row.held + 1)))
    return weights


class Postings:
    """Posting lists side by side: ``keys`` are term * documents + document, ``values`` what the term adds there."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, documents: int, longest: int):
        self.keys, self.values, self.documents = np.r_[keys, NO_ID], np.r_[values, 0], documents
        # Row j tells where the highest of 2**j values from each place stands, the first of equal ones.
        self.highest = [np.arange(len(keys), dtype=np.int32)]
        while 2 << len(self.highest) - 1 <= longest:
            last, step = self.highest[-1], 1 << len(self.highest) - 1
            a, b = last[:-step], last[step:]
            self.highest.append(np.r_[np.where(values[b] > values[a], b, a), last[-step:]])
        self.highest = np.stack(self.highest)

    def top(self, start, stop):
        """Where the highest value from ``start`` to before ``stop`` stands; intervals hold one posting at least."""
        level = np.frexp(stop - start)[1] - 1
        a, b = self.highest[level, start], self.highest[level, stop - (1 << level)]
        return np.where(self.values[b] > self.values[a], b, a)

    def bounds(self, start, stop, times, first):
        """For intervals that each have postings from ``start`` to ``stop`` for every term of their query (the
        first at ``first``): a bound of all scores, and the document where one term adds most."""
        at, value = np.zeros(len(start), np.int64), np.zeros(len(start), np.int64)
        some = np.flatnonzero(stop > start)
        at[some] = self.top(start[some], stop[some])
        value[some] = self.values[at[some]] * times[some]
        owner = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(start)]))
        best = np.flatnonzero(value == np.maximum.reduceat(value, first)[owner])
        best = best[np.searchsorted(owner[best], np.arange(len(first)))]
        return np.add.reduceat(value, first), self.keys[at[best]] % self.documents


def search(lists: Postings, ids: np.ndarray, queries: list[tuple[np.ndarray, np.ndarray]], best: list[list], k: int) -> None:
    """Add this part's documents to ``best``, a heap of ``(score, -id)`` for each of ``queries`` (terms and how often)."""
    open_spans = [[] for _ in queries]

    def keep(query, first, start, stop, times, offsets):
        bound, split = lists.bounds(start, stop, times, offsets)
        for q, doc, high, at, a, b in zip(query, first, bound.tolist(), split.tolist(), offsets, [*offsets[1:], len(start)], strict=True):
            if high > 0:
                heapq.heappush(open_spans[q], (-high, doc, at, start[a:b], stop[a:b]))

    every = [q for q, (terms, _) in enumerate(queries) if len(terms)]
    if not every or not lists.documents:
        return
    terms = np.concatenate([queries[q][0] for q in every])
    sizes = [len(queries[q][0]) for q in every]
    keep(every, [0] * len(every), np.searchsorted(lists.keys, terms * lists.documents),
         np.searchsorted(lists.keys, (terms + 1) * lists.documents), np.concatenate([queries[q][1] for q in every]), np.cumsum(sizes) - sizes)
    active = every
    while active:
        taken, still = [], []
        for q in active:
            spans, own, before = open_spans[q], best[q], len(taken)
            while spans and len(taken) < before + TAKEN and (len(own) < k or (-spans[0][0], -ids[spans[0][1]]) > own[0]):
                taken.append((q, *heapq.heappop(spans)[1:]))
            if len(taken) > before:
                still.append(q)
        active = still
        if not taken:
            break
        query, first, split, starts, stops = zip(*taken, strict=True)
        sizes = [len(a) for a in starts]
        start, stop, doc = np.concatenate(starts), np.concatenate(stops), np.repeat(split, sizes)
        terms, times = (np.concatenate([queries[q][i] for q in query]) for i in (0, 1))
        offsets = np.cumsum(sizes) - sizes
        wanted = terms * lists.documents + doc
        at = np.searchsorted(lists.keys, wanted)
        holds = lists.keys[at] == wanted
        scores = np.add.reduceat(np.where(holds, lists.values[at], 0) * times, offsets)
        for q, d, score in zip(query, split, scores.tolist(), strict=True):
            if len(best[q]) < k:
                heapq.heappush(best[q], (score, -int(ids[d])))
            else:
                heapq.heappushpop(best[q], (score, -int(ids[d])))
        keep(query, first, start, at, times, offsets)
        keep(query, [d + 1 for d in split], at + holds, stop, times, offsets)


def _best_documents(docs: DataFrame, texts: list[str], k: int, saturation: int, by_length: int, work: str) -> DataFrame:
    """``query, doc, score``: for each of ``texts``, by its number, the best documents of every task."""
    own = words_of(pa.array(texts, pa.string()), letters=TERMS)
    terms, which = np.unique(own.hashes, return_inverse=True)
    if not len(terms):
        return docs.sparkSession.createDataFrame([], "query long, doc long, score long")
    queries = [np.unique(which[a:b], return_counts=True) for a, b in zip(own.begins, own.ends, strict=True)]
    postings = _postings(docs, terms, f"{work}/postings")
    total = postings.agg(F.coalesce(F.sum("documents"), F.lit(0)).alias("n"), F.sum("length").alias("length")).first()
    shared = docs.sparkSession.sparkContext.broadcast((queries, _weights(postings, total.n, len(terms))))

    def rank(batches):
        queries, weights = shared.value
        best = [[] for _ in queries]
        for batch in batches:
            for row in batch.to_pylist():
                ids, present = np.frombuffer(row["ids"], "<i8"), np.frombuffer(row["terms"], "<i4")
                lengths, sizes, docs, times = (np.frombuffer(row[c], "<i4").astype(np.int64) for c in ("lengths", "sizes", "docs", "times"))
                if not len(docs):
                    continue
                # Python's own numbers where 64 bits could overflow.
                exact = lengths if by_length * total.n * int(lengths.max()) < 1 << 62 else lengths.astype(object)
                size = (100 - by_length + by_length * exact * total.n // total.length).astype(np.int64)
                term = np.repeat(present.astype(np.int64), sizes)
                values = weights[term] * (1_000_000_000 * times // (1000 * times + saturation * size[docs]))
                search(Postings(term * len(ids) + docs, values, len(ids), int(sizes.max())), ids, queries, best, k)
        rows = [(q, -doc, score) for q, own in enumerate(best) for score, doc in own if score > 0]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows, strict=True)] if rows else
                                         [pa.array([], pa.int64())] * 3, ["query", "doc", "score"])

    return materialize(postings.drop("documents", "length").mapInArrow(rank, "query long, doc long, score long"), f"{work}/found")


def ranked_search(docs: DataFrame, queries: DataFrame, k: int = 10, saturation: int = 8, by_length: int = 75,
                  id_col: str = "doc_id", text_col: str = "text", query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """``query_id, rank, id, score``: for each row of ``queries``, the ``k`` documents that match its text best.

    Terms are runs of ASCII letters and digits and of all characters beyond
    ASCII, with A to Z lower-cased.  A term that occurs ``t`` times in a document
    adds its weight, 1000 * ln((2N + 2) / (2h + 1)) for ``h`` of ``N`` documents,
    times 10**9 t / (1000 t + ``saturation`` * m), once for each time that it
    stands in the query.  ``m`` is the document's length in percent of the mean,
    of which ``by_length`` percent count.  All is rounded down to whole numbers.

    Only scores above 0 count; equal ones go by ascending id, NULL last.  NULL
    and empty texts match nothing.  Repeated documents and queries each count
    as rows of their own.
    """
    spark = docs.sparkSession
    work = shared_dir(spark, "ranked-search")
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(int(NO_ID))).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    asked = ((r[0], r[1] or "") for r in queries.select(F.col(query_id_col), F.col(query_text_col)).toLocalIterator())
    names = f"query long, query_id {queries.schema[query_id_col].dataType.simpleString()}"
    parts, left = [], next(asked, None)
    while left is not None:
        block, length = [], 0
        while left is not None and (not block or (len(block) < QUERIES_AT_ONCE and length + len(left[1]) // 2 < TERMS_AT_ONCE)):
            block.append(left)
            length, left = length + len(left[1]) // 2, next(asked, None)
        found = _best_documents(rows, [text for _, text in block], k, saturation, by_length, f"{work}/{len(parts)}")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc")
        best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        parts.append(best.join(spark.createDataFrame([(i, name) for i, (name, _) in enumerate(block)], names), "query").select(
            "query_id", "rank", F.when(F.col("doc") < int(NO_ID), F.col("doc")).alias("id"), "score"))
    none = spark.createDataFrame([], f"{names}, rank int, id long, score long").drop("query")
    return reduce(DataFrame.unionByName, parts, none)
