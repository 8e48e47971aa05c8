"""Corpus jobs with standard parameters: each takes ``(spark, root)``, the folder of the tables, and returns a DataFrame."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingworks.llm import toxicity
from pingworks.llm.bpe import ENGLISH_RANKS, MULTILINGUAL_RANKS, rank_file
from pingworks.llm.byte_bpe import decode_ids, encode_texts
from pingworks.llm.embedding_dedup import similar_vectors
from pingworks.llm.exact_dedup import exact_groups
from pingworks.llm.license_scan import scan_licenses
from pingworks.llm.packing import pack
from pingworks.llm.page_text import extract_text
from pingworks.llm.periodic_runs import periodic_runs
from pingworks.llm.ranked_search import ranked_search
from pingworks.llm.shingle_join import similar_groups
from pingworks.llm.substring_dedup import repeated_passages
from pingworks.llm.top_products import top_products
from pingworks.sources.readers import table_path


def _table(spark, root, name):
    return spark.read.parquet(table_path(root, name))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Each document with the equal text that stays for it, the one with the largest id."""
    groups = exact_groups(_table(spark, root, "documents"), keep="largest")
    return groups.select(F.col("id").alias("doc_id"), "keep_id", F.col("group_size").cast("long").alias("group_size"),
                         "kept", F.col("digest").alias("text_sha256"))


def repeated_windows(spark: SparkSession, root: str) -> DataFrame:
    """Each document's words, those in passages of 35 words or more that repeat, and a digest of the rest."""
    return repeated_passages(_table(spark, root, "documents"), length=35).select(
        F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Each document's token count, a digest of its ids and one of the bytes decoded from them."""
    ranks = rank_file(MULTILINGUAL_RANKS)
    coded = decode_ids(encode_texts(_table(spark, root, "documents"), ranks), ranks)
    return coded.select(
        F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(_table(spark, root, "pages")).select(
        F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))


def packed_sequences(spark: SparkSession, root: str, docs: DataFrame = None) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens, one row per piece."""
    pieces = pack(_table(spark, root, "documents") if docs is None else docs, rank_file(ENGLISH_RANKS))
    return pieces.select(F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Each document's number of word 5-grams and the smallest id reachable by texts of similarity 0.8 or more."""
    return similar_groups(_table(spark, root, "documents")).select(
        F.col("id").alias("doc_id"), F.col("size").cast("long").alias("n_shingles"), F.col("component").alias("component_id"))


def _held_out(doc_id):
    """A fifth of all documents, by their ids, never teaches a model."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, root: str, docs: DataFrame = None) -> DataFrame:
    """Each document's toxicity score and verdict, learned from labelled documents that aren't held out."""
    docs = _table(spark, root, "documents") if docs is None else docs
    labels = _table(spark, root, "labels").where(~_held_out(F.col("doc_id")))
    scored = toxicity.score(docs, toxicity.fit(docs, labels))
    return scored.select(F.col("id").alias("doc_id"), _held_out(F.col("id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def license_phrases(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and labels of every document."""
    return scan_licenses(_table(spark, root, "documents")).withColumnRenamed("id", "doc_id")


def similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Each vector's number of others with a cosine of 0.9 or more, and the smallest id that such links reach."""
    found = similar_vectors(_table(spark, root, "embeddings"), least=0.9)
    return found.select(F.col("id").alias("vec_id"), F.col("n_links").cast("long").alias("n_links"),
                        F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Each document's runs of six words or more that repeat four times or more: how many, the longest, and digests of all and of the text without repeats."""
    found = periodic_runs(docs, shortest=6, exponent=4).withColumn("_longest", F.expr(
        "array_max(transform(runs, r -> struct(r.length AS length, -r.start AS start, -r.period AS period)))"))
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return found.select(
        F.col("id").alias("doc_id"), F.size("runs").cast("long").alias("n_runs"), (-F.col("_longest.start")).alias("start"),
        F.col("_longest.length").alias("length"), (-F.col("_longest.period")).alias("period"),
        F.expr("1000 * _longest.length div -_longest.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))


def closest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """For every twentieth vector, in steps of 1/64, the 20 others with the highest inner products."""
    scaled = F.transform("embedding", lambda x: F.floor(F.lit(64) * x.cast("double")).cast("double"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = _table(spark, root, "embeddings").select("vec_id", F.when(sound, scaled).alias("embedding"))
    return top_products(vectors, F.col("vec_id") % 20 == 0, k=20).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score")


def documents_for_items(spark: SparkSession, root: str) -> DataFrame:
    """For every benchmark item, the ten documents that match its words best."""
    return ranked_search(_table(spark, root, "documents"), _table(spark, root, "benchmark"), k=10).select(
        F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
