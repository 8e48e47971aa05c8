"""Exchanging numpy columns between tasks through a Spark shuffle.

A task deals its entries out to numbered targets and sends each target one row
holding the entries' columns as bytes, far smaller than a row per entry.  The
target task joins what it gets back into arrays.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def targets(df: DataFrame) -> int:
    """How many tasks to deal to: as many as shuffles use, and no fewer than ``df`` has partitions."""
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), df.rdd.getNumPartitions())


def schema(dtypes: dict) -> str:
    return ", ".join(["target int", *(f"{name} binary" for name in dtypes)])


def deal(target: np.ndarray, columns: dict, most: int = 1 << 20):
    """Batches with a row for each target that has entries; ``columns`` are arrays as long as ``target``."""
    order = np.argsort(target, kind="stable")
    target = target[order]
    starts = np.flatnonzero(np.r_[True, target[1:] != target[:-1]]) if len(target) else np.zeros(0, int)
    raw = {name: (np.ascontiguousarray(values[order]), values.dtype.itemsize) for name, values in columns.items()}
    ends = [*starts[1:], len(target)]
    for first in range(0, len(starts), most):
        rows = list(zip(starts[first:first + most], ends[first:first + most], strict=True))
        yield pa.RecordBatch.from_arrays(
            [pa.array(target[[a for a, _ in rows]].astype(np.int32)),
             *(pa.array([values[a:b].tobytes() for a, b in rows], pa.binary()) for values, _ in raw.values())],
            ["target", *raw])


def gather(batches, dtypes: dict) -> dict:
    """All entries that a task received, as one array per column."""
    parts = {name: [] for name in dtypes}
    for batch in batches:
        for name, found in parts.items():
            found.extend(batch.column(batch.schema.get_field_index(name)).to_pylist())
    return {name: np.frombuffer(b"".join(parts.pop(name)), dtype) for name, dtype in dtypes.items()}


def send(rows: DataFrame, count: int) -> DataFrame:
    """Deal out ``rows`` so that each of ``count`` tasks holds the rows that name it as target."""
    return rows.repartitionById(count, rows["target"])
