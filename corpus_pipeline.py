"""A training corpus from raw documents, in stages that each write a table for the next.

``run(spark, root)`` reads ``documents`` (and ``labels`` for the toxicity
model) and returns every kept document's place in packed training sequences.
The tokenizer's files lie in the folder that ``TOKENIZER_DIR`` names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingworks.llm import jobs
from pingworks.llm.exact_dedup import drop_exact_copies
from pingworks.llm.shingle_join import drop_similar
from pingworks.llm.substring_dedup import drop_repeated_passages
from pingworks.sources.readers import table_path
from pingworks.sources.sinks import materialize, shared_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    rejected = jobs.toxicity_scores(spark, root, docs).where("predicted = 1").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_copies(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group that similar texts connect."""
    return drop_similar(docs)


def drop_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages of 35 words or more that also stand elsewhere."""
    cut = drop_repeated_passages(docs)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' pieces in sequences of 2048 tokens."""
    return jobs.packed_sequences(spark, root, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(table_path(root, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), shared_dir(spark, name.replace(" ", "-")))
    return docs
