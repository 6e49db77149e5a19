"""The operators applied to the tables of a data folder, with results that are easy to compare.

Each function takes (spark, folder) and returns one row per document, page,
vector, conversation or piece; texts, spans and token ids come back as counts and
hashes. Models learn from part of the rows, chosen by a checksum of the id, so the
rest can test them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailiq.llm import collocations, conversations, decontamination, extraction, language, license_scan, packing, quality, secret_scan, sharding, similarity_join, vector_join

SHARDS = 16
SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "word_bpe_49k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path() -> str:
    """The tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _remainder(divisor: int) -> Column:
    """Which part of the documents a row belongs to."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor, F.lit(0))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the number of its words that they cover."""
    return decontamination.contaminated_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard, of nearly equal size in bytes, and its place there."""
    found = sharding.shard_documents(_table(spark, folder, "documents"), SHARDS)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score; a quarter of the labels isn't learned from."""
    docs, known = _table(spark, folder, "documents"), _remainder(4) != 2
    model = quality.learn_quality(docs.where(known), _table(spark, folder, "labels").where(known))
    scores = quality.score_quality(docs, model)
    return scores.select("doc_id", (~known).alias("held_out"), "score", (F.col("score") >= quality.ACCEPT).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language; a third of the documents isn't learned from."""
    docs, known = _table(spark, folder, "documents"), _remainder(3) != 1
    found = language.predict_language(docs, language.learn_language(docs.where(known)))
    return found.select("doc_id", (~known).alias("held_out"), "lang_pred", "score", "accepted")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extraction.extract_pages(_table(spark, folder, "pages"))


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings at cosine 0.93."""
    return vector_join.near_vectors(_table(spark, folder, "embeddings"), 0.93)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) and hash what is read back from the result."""
    found = conversations.best_conversations(conversations.linear_trees(turns))
    found = found.select(F.col("tree").alias("conv_id"), conversations.formatted(F.col("segments")).alias("formatted"), conversations.learned_text(F.col("segments")).alias("learned"))
    found = found.withColumn("turns", conversations.read_turns(F.col("formatted")))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return found.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces of token ids and their places in training sequences."""
    pieces = packing.token_pieces(_table(spark, folder, "documents"), tokenizer_path(), SEQUENCE_TOKENS)
    return packing.pack(pieces, SEQUENCE_TOKENS)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's credentials: how many of each kind, and where."""
    docs = _table(spark, folder, "documents")
    found = secret_scan.scan_secrets(docs, secret_scan.learn_secrets(secret_scan.labelled_findings(docs)))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    counts = [F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in secret_scan.KINDS[:3]]
    base = F.filter("spans", lambda s: s["kind"] != secret_scan.KINDS[3])
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's licences, where their names stand, and how freely the text may be used."""
    found = license_scan.scan_licenses(_table(spark, folder, "documents"))
    named = F.filter("findings", lambda f: f["kind"] == "name")

    def joined(findings: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.flatten(F.transform(findings, lambda f: f["labels"])))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(named).cast("long").alias("n_base"),
        F.array_min(F.transform(named, lambda f: f["word"])).alias("first_word"),
        F.array_max(F.transform(named, lambda f: f["word"])).alias("last_word"),
        joined(named).alias("base_labels"),
        joined(F.col("findings")).alias("labels"),
        F.col("freedom").alias("score"),
    )


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2,000 phrases of two or three words that stand together most."""
    return collocations.collocations(_table(spark, folder, "documents"), longest=3, least=10, covered=50, top=2000)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of five-word shingles and its component at Jaccard similarity 0.75."""
    return similarity_join.similar_components(_table(spark, folder, "documents"), width=5, percent=75)
