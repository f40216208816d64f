import pytest

from cinelake.llm import queries, queries_sql
from tests.llm.corpus import DOCUMENTS
from tests.support import assert_rows_equal, append_parquet_file, query_duckdb

QUERIES = [
    queries.retrieval_packing,
    queries.training_shards,
    queries.hidden_markov_scores,
    queries.source_mixture,
    queries.repeated_bytes,
    queries.repeated_words,
    queries.quality_report,
    queries.embedding_duplicates,
    queries.simhash_duplicates,
    queries.chat_perspectives,
]


@pytest.mark.parametrize("query", [queries.repeated_words, queries.quality_report])
def test_query_matches_reference_sql(spark, sample_dir, query):
    expected = query_duckdb(sample_dir, getattr(queries_sql, query.__name__.upper()))
    assert_rows_equal(query(spark, sample_dir), expected)


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    append_parquet_file(tmp_path / "documents.parquet", [], DOCUMENTS)
    append_parquet_file(
        tmp_path / "embeddings.parquet",
        [],
        "vec_id bigint, embedding array<float>, label int",
    )
    append_parquet_file(
        tmp_path / "conversations.parquet",
        [],
        "conv_id long, turn int, role string, text string",
    )
    assert query(spark, str(tmp_path)).collect() == []
