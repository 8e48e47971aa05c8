"""Exact duplicates by a tree merge of sorted digest runs.

Every partition sorts the digests of its texts and folds them into a run with
one row per distinct text.  The partitions then exchange runs in rounds.  Their
numbers are written with ``rounds`` digits; in round *r* those that differ only
in digit *r* form a team, and each sends every member the part of its run whose
digests carry that member's digit.  A member merges what it gets into one
sorted run and keeps one identifier per text.  After the last round each
partition holds all that is known of its own range of digests.

A text repeated in a third of all rows is one row of every run from the first
fold on, so no task ever sees more rows of it than the team has members.
"""

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingworks.llm.row_keys import with_keys
from pingworks.llm.skew import join_group_values
from pingworks.sources.sinks import materialize, shared_dir

TEAM = 8
RUN = "digest string, bytes long, keep_id long, copies long, home int"


def tree_shape(partitions: int, team: int = TEAM) -> tuple[int, int]:
    """``(members, rounds)``: the smallest even tree with at least ``partitions`` leaves."""
    rounds = max(1, math.ceil(math.log(max(partitions, 2), team) - 1e-9))
    members = max(2, math.ceil(max(partitions, 2) ** (1 / rounds) - 1e-9))
    return members, rounds


def _fold(keep: str):
    """Merge equal digests of a sorted run; the last one waits for the next batch."""
    schema = pa.schema([("digest", pa.string()), ("bytes", pa.int64()), ("keep_id", pa.int64()),
                        ("copies", pa.int64()), ("home", pa.int32())])

    def fold(batches):
        rest = schema.empty_table()
        for batch in batches:
            table = pa.concat_tables([rest, pa.Table.from_batches([batch]).cast(schema)])
            merged = table.group_by(["digest", "bytes"], use_threads=False).aggregate(
                [("keep_id", keep), ("copies", "sum"), ("home", "min")]
            ).rename_columns(schema.names).cast(schema)
            whole = max(merged.num_rows - 1, 0)
            yield from merged.slice(0, whole).to_batches()
            rest = merged.slice(whole)
        yield from rest.to_batches()
    return fold


def merge_runs(digests: DataFrame, keep: str = "smallest", partitions: int = None) -> DataFrame:
    """One row per distinct ``(digest, bytes)`` of ``digests``: the identifier kept and the number of copies."""
    spark = digests.sparkSession
    members, rounds = tree_shape(partitions or int(spark.conf.get("spark.sql.shuffle.partitions")))
    nodes = members**rounds
    fold = _fold({"smallest": "min", "largest": "max"}[keep])

    def folded(runs):
        return runs.sortWithinPartitions("digest", "bytes").mapInArrow(fold, RUN)

    runs = folded(digests.select(
        "digest", "bytes", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("copies"),
        F.pmod(F.xxhash64("digest"), F.lit(nodes)).cast("int").alias("home")))
    for r in range(rounds):
        weight = members**r
        here = runs.withColumn("_node", F.pmod(F.spark_partition_id(), F.lit(nodes)))
        digit = [(F.floor(F.col(c) / weight) % members) for c in ("home", "_node")]
        target = (F.col("_node") + (digit[0] - digit[1]) * weight).cast("int")
        runs = folded(here.withColumn("_node", target).repartitionById(nodes, F.col("_node")).drop("_node"))
    return runs.drop("home")


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """``id, keep_id, group_size, kept, digest`` for every row of ``docs``.

    Texts are equal when their SHA-256 and their length in bytes agree; a NULL
    text counts as empty.  ``keep`` says whether the ``smallest`` or the
    ``largest`` identifier of equal texts stays.  Repeated identifiers give
    repeated rows.  An empty table gives an empty result; other columns of
    ``docs`` are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    work = shared_dir(docs.sparkSession, "exact-dedup")
    digests = materialize(docs.select(
        F.col(id_col).alias("id"), F.sha2(text, 256).alias("digest"),
        F.octet_length(text).cast("long").alias("bytes")), f"{work}/digests")
    repeated = materialize(merge_runs(digests, keep).where("copies > 1"), f"{work}/repeated")
    found = join_group_values(
        digests.select("id", "digest"), repeated.select("digest", "keep_id", "copies"), "digest", "copies")
    keep_id = F.coalesce("keep_id", "id")
    return found.select(
        "id", keep_id.alias("keep_id"), F.coalesce("copies", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("id")).alias("kept"), "digest")


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      keep: str = "smallest") -> DataFrame:
    """``docs`` with one row of each group of equal texts, also where identifiers are missing or repeated."""
    keyed, key = with_keys(docs, id_col)
    gone = exact_groups(keyed, key, text_col, keep).where("NOT kept").select(F.col("id").alias(key))
    return keyed.join(gone, key, "left_anti").select(*docs.columns)
