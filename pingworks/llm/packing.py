"""Packing documents into fixed-length training sequences by concatenating and cutting.

All documents form one long row of token ids, cut every ``length`` ids; only
the last sequence can need padding.  Nothing is moved to do so: each task notes
how many ids precede a document within its own partition, a running sum over
the partitions' totals gives every partition its global offset, and the two
together say which sequences a document crosses.  Each crossing is one boundary
record.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pingworks.llm.bpe import codec
from pingworks.sources.sinks import shared_dir

ROWS_AT_ONCE = 1000
BYTES_PER_ID = 4
TOKENS = "part int, before long, id long, doc_tokens long, ids binary"


def _token_table(docs, ranks, end_id, id_col, text_col, path):
    """Write each document's ids, closed by ``end_id``, with the count of ids before it in its partition."""
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches):
        own, before = codec(ranks), 0
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                ids = [x + end for x in own.encode(part.column(2).to_pylist())]
                counts = np.array([len(x) // BYTES_PER_ID for x in ids], np.int64)
                ends = before + np.cumsum(counts)
                before = int(ends[-1])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ends - counts), part.column(1), pa.array(counts),
                     pa.array(ids, pa.binary())], ["part", "before", "id", "doc_tokens", "ids"])

    rows = docs.select(
        F.spark_partition_id().alias("part"), F.col(id_col).cast("long").alias("id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows.mapInArrow(encode, TOKENS).write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.schema(TOKENS).parquet(path)


def pack(docs: DataFrame, ranks: str, length: int = 2048, end_id: int = 1,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document that lies in one sequence.

    Columns: ``id``, ``start`` (the document's ids before the piece),
    ``length``, ``ids`` (the piece's token ids, little-endian unsigned 32-bit),
    ``doc_tokens`` (with the closing ``end_id``), ``sequence_id`` and ``offset``
    within the sequence.  Sequences are full and gapless from 0; the last may be
    short.  A NULL or empty text is its ``end_id`` alone; repeated rows are
    packed each; an empty table packs into nothing.  ``ranks`` is a rank file
    that every executor can open.
    """
    tokens = _token_table(docs, ranks, end_id, id_col, text_col, shared_dir(docs.sparkSession, "packing"))
    totals = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    so_far = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("total").over(so_far), F.lit(0)).alias("base"))
    # One row per partition of the input: small however long the documents are.
    placed = tokens.join(F.broadcast(offsets), "part").withColumn("first", F.col("base") + F.col("before"))
    last = F.col("first") + F.col("doc_tokens") - 1
    pieces = placed.select(
        "id", "doc_tokens", "ids", "first",
        F.explode(F.sequence(F.expr(f"first div {length}"), F.floor(last / length))).alias("sequence_id"))
    begin = F.greatest(F.col("first"), F.col("sequence_id") * length)
    stop = F.least(F.col("first") + F.col("doc_tokens"), (F.col("sequence_id") + 1) * length)
    start = begin - F.col("first")
    return pieces.select(
        "id", start.alias("start"), (stop - begin).alias("length"),
        F.substring("ids", (start * BYTES_PER_ID + 1).cast("int"), ((stop - begin) * BYTES_PER_ID).cast("int")).alias("ids"),
        "doc_tokens", "sequence_id", (begin - F.col("sequence_id") * length).alias("offset"))
