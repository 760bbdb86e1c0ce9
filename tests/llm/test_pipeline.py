"""Corpus pipeline tests. All email addresses in the test data are fictional."""

from __future__ import annotations

import pytest

from cardwarden.llm.corpus import read_table
from cardwarden.llm.tasks import settle
from corpus_pipeline import STAGES, run
from tests.llm.support import EDGE_CASE_ROWS, create_documents_df, generate_text
from tests.llm.test_packing import (
    PIECE_COLUMNS,
    expected_pieces,
    validate_and_count_sequences,
)
from tests.support import to_multiset

METADATA_SCHEMA = "lang string, source string, n_chars bigint"


def add_metadata(rows: list[tuple]) -> list[tuple]:
    return [
        (doc_id, text, "xx" if doc_id else None, None, text and len(text) or 0)
        for doc_id, text in rows
    ]


def test_each_stage_produces_expected_output(spark):
    def make_text(seed: int) -> str:
        return generate_text(400, seed, "aabcdeef")

    rows = [
        *[
            (0, make_text(0)),
            (1, "12345"),
            (2, None),
            (None, generate_text(30, 1, "αβγδ")),
        ],
        *[
            (3, make_text(3)),
            (4, make_text(3)),
            (4, make_text(3)),
            (5, f"{make_text(3)} abc"),
        ],
        (6, f"{make_text(6)} fab@example.com"),
    ]
    docs = input_docs = create_documents_df(spark, add_metadata(rows), METADATA_SCHEMA)
    doc_ids_by_stage = []
    for _, stage in STAGES[:-1]:
        docs = settle(stage(spark, docs, ""))
        assert docs.dtypes == input_docs.dtypes
        doc_ids_by_stage.append(sorted(row.doc_id for row in docs.collect()))
    assert doc_ids_by_stage == [[0, 3, 4, 4, 5, 6], [0, 4, 5, 6], [0, 4, 6], [0, 4, 6]]
    assert to_multiset(docs.exceptAll(input_docs).select("doc_id")) == {(6,): 1}
    assert docs.filter(
        "contains(text, 'fab@example.com') OR n_chars <> length(text)"
    ).isEmpty()
    packed = STAGES[-1][1](spark, docs, "")
    assert to_multiset(packed.select(PIECE_COLUMNS)) == to_multiset(
        expected_pieces(docs.select("doc_id", "text").collect())
    )


@pytest.mark.parametrize(
    ("stage", "rows"), [*zip(dict(STAGES).values(), [6, 6, 7, 9, 9])]
)
def test_each_stage_handles_unlabelled_edge_case_rows(spark, stage, rows):
    docs = create_documents_df(
        spark,
        [(*row, None, None, None) for row in EDGE_CASE_ROWS[:-1]],
        METADATA_SCHEMA,
    )
    assert len(stage(spark, docs, "").collect()) == rows


def test_empty_input_returns_no_sequences(spark, tmp_path):
    create_documents_df(spark, [], METADATA_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert run(spark, str(tmp_path)).isEmpty()


def test_pipeline_retains_and_packs_most_sample_documents(spark, small_dir):
    packed = run(spark, small_dir)
    input_count = read_table(spark, small_dir).count()
    assert 0.8 * input_count < packed.filter("piece = 0").count() < input_count
    assert validate_and_count_sequences(packed) < packed.count()
