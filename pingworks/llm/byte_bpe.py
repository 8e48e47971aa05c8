"""Token ids of whole texts by a byte-level BPE rank file, and the bytes back from the ids."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingworks.llm.bpe import codec

ROWS_AT_ONCE = 1000


def encode_texts(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, ids`` (array of int) for every row of ``docs``; a NULL or empty text has no ids.

    ``ranks`` is the path of a rank file that every executor can open.  No
    special token is recognised or added.  Repeated rows are encoded each.
    """
    def encode(batches):
        own = codec(ranks)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                ids = own.encode(part.column(1).to_pylist())
                ends = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
                values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(pa.array(ends), values)], ["id", "ids"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInArrow(encode, "id long, ids array<int>")


def decode_ids(encoded: DataFrame, ranks: str) -> DataFrame:
    """``encoded`` (``id, ids``) with the column ``decoded``: the raw bytes, which need not be valid UTF-8."""
    def decode(batches):
        own = codec(ranks)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                texts = [own.decode(ids or []) for ids in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(texts, pa.binary())], ["id", "ids", "decoded"])

    return encoded.select("id", "ids").mapInArrow(decode, "id long, ids array<int>, decoded binary")
