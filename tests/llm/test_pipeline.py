from collections import Counter

import pytest

import corpus_pipeline
from cinelake.llm.packing import assemble_sequences
from cinelake.session import materialize
from tests.llm.corpus import (
    DOCUMENTS,
    document_token_ids,
    document_rows,
    documents,
    edge_case_texts,
    random_text,
    count_rows,
    with_clashing_columns,
)
from tests.support import append_parquet_file


def test_each_stage_takes_effect_and_preserves_clean_documents(spark):
    passage = random_text(50, 60)
    clean = [(100 + n, random_text(100 + n, 80), "clean") for n in range(20)]
    dirty = [
        (200 + n, f"{random_text(200 + n, 80)}\nAll rights reserved", "site")
        for n in range(8)
    ]
    dirty += [
        (300, random_text(51, 3000), "a"),
        (301, f"{random_text(51, 3000)} more", "b"),
    ]
    dirty += [(400, f"{random_text(52, 200)}.{passage}", "a")]
    dirty += [(401, f"{random_text(53, 200)}!{passage}", "b")]
    docs = input_docs = with_clashing_columns(
        documents(spark, edge_case_texts() + clean + dirty)
    )
    texts_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, ""))
        rows = docs.collect()
        assert docs.dtypes == input_docs.dtypes
        assert all(
            row.n_chars == len(row.text) and set(row[5:]) == {"extra"} for row in rows
        )
        texts_by_stage[name] = {row.doc_id: row.text for row in rows}

    filtered, deduped, trimmed, mixed = texts_by_stage.values()
    assert not {0, 1, 2, 3, 8, 9} & filtered.keys() and filtered[200] == random_text(
        200, 80
    )
    assert {6, 301} <= filtered.keys() - deduped.keys() and {-5, 300} <= deduped.keys()
    assert trimmed[400].endswith(passage) and trimmed[401] == f"{random_text(53, 200)}!"
    assert all(trimmed[doc_id] == text for doc_id, text, _ in clean)
    assert mixed.keys() < trimmed.keys() and len(rows) > len(mixed)

    packed, expected = Counter(), Counter()
    for piece in corpus_pipeline.pack(spark, docs, "").collect():
        packed[piece.doc_id] += piece.length
    for row in rows:
        expected[row.doc_id] += len(document_token_ids(row.text))
    assert packed == expected


@pytest.mark.parametrize(
    "stage, gone",
    [
        (corpus_pipeline.filter_by_quality, [0, 1, 2, 3, 8, 9, 11, 13, None]),
        (corpus_pipeline.drop_near_duplicates, [1, 2, 6, 6, 12, None, None]),
        (corpus_pipeline.remove_repeated_passages, [6, 6, 2**62]),
    ],
)
def test_filtering_stage_handles_raw_edge_case_rows(spark, stage, gone):
    docs = with_clashing_columns(documents(spark, edge_case_texts()))
    result = stage(spark, docs, "")
    assert result.dtypes == docs.dtypes
    assert count_rows(result, "doc_id") + Counter(zip(gone)) == count_rows(
        docs, "doc_id"
    )


def test_mixing_and_packing_handle_raw_edge_case_rows(spark):
    docs = with_clashing_columns(documents(spark, edge_case_texts()))
    assert (
        set()
        < count_rows(corpus_pipeline.mix(spark, docs, "")).keys()
        <= count_rows(docs).keys()
    )
    first_pieces = corpus_pipeline.pack(spark, docs, "").filter("start = 0")
    assert count_rows(first_pieces, "doc_id") == count_rows(docs, "doc_id")


def test_output_contains_tokens_of_cleaned_texts(spark, tmp_path):
    bodies = [random_text(n, 300) for n in range(8)]
    texts = [(n, f"{body}\nfooter", "site") for n, body in enumerate(bodies)]
    append_parquet_file(tmp_path / "documents.parquet", document_rows(texts), DOCUMENTS)
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    first_pieces = pieces.filter("start = 0").orderBy("sequence_id", "offset").collect()
    sequences = assemble_sequences(pieces).orderBy("sequence_id").collect()
    assert len(sequences) > 1 and all(
        len(sequence.ids) == 2048 for sequence in sequences[:-1]
    )
    assert [token for sequence in sequences for token in sequence.ids] == [
        token
        for piece in first_pieces
        for token in document_token_ids(bodies[piece.doc_id])
    ]


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    append_parquet_file(tmp_path / "documents.parquet", [], DOCUMENTS)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
