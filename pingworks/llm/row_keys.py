"""Keys for rows whose identifiers may be missing or repeated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingworks.sources.sinks import materialize, shared_dir

KEY = "_row_key"


def has_keys(docs: DataFrame, id_col: str) -> bool:
    """Whether every row of ``docs`` has an identifier of its own."""
    rows, ids = docs.agg(F.count(F.lit(1)), F.count_distinct(F.col(id_col).cast("long"))).first()
    return rows == ids


def with_keys(docs: DataFrame, id_col: str) -> tuple[DataFrame, str]:
    """``docs`` and the column that tells its rows apart: ``id_col`` if it does, else ``_row_key`` in a written copy.

    Only a written copy keeps such keys the same each time it is read.
    """
    if has_keys(docs, id_col):
        return docs, id_col
    numbered = docs.withColumn(KEY, F.monotonically_increasing_id())
    return materialize(numbered, shared_dir(docs.sparkSession, "row-keys")), KEY
