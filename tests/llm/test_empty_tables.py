"""Every query and the whole pipeline over tables without rows, and over rows without values."""

import pytest

import corpus_pipeline
from retailiq.llm import queries

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "conversations": "conv_id long, turn long, role string, text string",
}


@pytest.mark.parametrize("rows", [0, 2])
def test_queries_and_pipeline_without_values(spark, scratch_dir, rows):
    for name, schema in TABLES.items():
        spark.createDataFrame([(None,) * len(schema.split(", "))] * rows, schema).write.parquet(f"{scratch_dir}/{name}.parquet")
    for query in (queries.document_shards, queries.quality_scores, queries.document_languages, queries.page_texts, queries.near_embeddings, queries.packed_documents, queries.document_secrets, queries.similar_documents, queries.document_licenses):
        assert query(spark, scratch_dir).count() == rows, query.__name__
    assert queries.benchmark_leaks(spark, scratch_dir).count() == queries.document_collocations(spark, scratch_dir).count() == 0
    assert queries.conversation_digests(spark.read.parquet(f"{scratch_dir}/conversations.parquet")).count() == min(rows, 1)
    assert corpus_pipeline.run(spark, scratch_dir).count() == rows
