"""From crawled documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder) and returns a table that is written as
Parquet and read again as the next one's documents, so a run can resume after any
stage. All but the last return the columns of `docs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailiq.llm import decontamination, packing, quality, secret_scan, similarity_join
from retailiq.llm.queries import SEQUENCE_TOKENS, tokenizer_path
from retailiq.llm.storage import Workspace
from retailiq.operators.joins import bounded_broadcast


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects, null and empty texts among them if it does."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return quality.keep_good(docs, quality.learn_quality(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of similar ones: that with the smallest doc_id.

    Where ids repeat, a document is an id with its text: rows that repeat both are one, and
    of a group any one stays. Rows without an id stay.
    """
    if docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty():
        key, keyed = "doc_id", docs
    else:
        key = "_document"
        keyed = docs.withColumn(key, F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", "text")))
        keyed = keyed.where(F.col(key).isNotNull()).dropDuplicates([key]).unionByName(keyed.where(F.col(key).isNull()))
    found = similarity_join.similar_components(keyed, id_column=key)
    copies = bounded_broadcast(found.where(F.col(key) != F.col("component_id")).select(key))
    return keyed.join(copies, key, "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    leaks = decontamination.contaminated_documents(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(bounded_broadcast(leaks.select("doc_id")), "doc_id", "left_anti").select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    masked = secret_scan.mask_secrets(docs, secret_scan.learn_secrets(secret_scan.labelled_findings(docs)))
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of all documents' tokens in training sequences."""
    return packing.pack(packing.token_pieces(docs, tokenizer_path(), SEQUENCE_TOKENS), SEQUENCE_TOKENS)


STAGES = [
    ("quality", keep_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; returns the last one's table."""
    work = Workspace(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = work.save(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
