from __future__ import annotations

from hashlib import sha256

from hypothesis import given
from hypothesis import strategies as st

from cardwarden.llm.corpus import filter_documents
from cardwarden.llm.exact_dedup import (
    Chunker,
    build_chunk_store,
    drop_exact_duplicates,
    exact_copy_groups,
    find_exact_duplicates,
    resolve_chunk_id_collisions,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    run_definition_on_documents,
    create_documents_df,
    generate_text,
)
from tests.support import to_multiset

FINE_GRAINED_CHUNKER = Chunker(min_bytes=4, spacing=8, max_bytes=32)


@given(st.binary(max_size=400))
def test_chunks_reconstruct_text_and_respect_size_limits(text):
    chunks = FINE_GRAINED_CHUNKER.cut(text)
    assert b"".join(chunks) == text
    assert all(
        FINE_GRAINED_CHUNKER.min_bytes <= len(chunk) <= FINE_GRAINED_CHUNKER.max_bytes
        for chunk in chunks[:-1]
    )


def test_insertion_changes_only_nearby_chunks():
    text = LONG_TEXT.encode()
    before = Chunker().cut(text)
    after = Chunker().cut(text[:5000] + b"new" + text[5000:])
    assert len(before) > 300
    assert len(set(after) - set(before)) <= 3


def test_chunk_store_deduplicates_shared_passages(spark):
    passage = generate_text(4000)
    docs = create_documents_df(
        spark, [(n, generate_text(20, seed=n + 1) + passage) for n in range(10)]
    )
    (stored_bytes,) = (
        build_chunk_store(docs).selectExpr("sum(length(contents[0]))").first()
    )
    assert stored_bytes < 3 * len(passage)


def test_colliding_chunk_ids_are_widened_without_false_duplicates(spark):
    docs = create_documents_df(spark, [(n, f"text {n % 400}") for n in range(500)])
    assert resolve_chunk_id_collisions(docs, Chunker(id_bytes=1)).id_bytes > 1
    retained_ids = (
        find_exact_duplicates(docs, Chunker(id_bytes=1)).filter("kept").select("doc_id")
    )
    assert to_multiset(retained_ids) == to_multiset((n,) for n in range(100, 500))


def test_duplicates_require_identical_bytes_and_chunk_order(spark):
    fixed_size_chunker = Chunker(min_bytes=4, max_bytes=4)
    texts = [
        "aaaabbbb",
        "bbbbaaaa",
        "aaaabbbbbbbb",
        "aaaabbbb ",
        "AAAAbbbb",
        "aaaabbbb",
    ]
    result = find_exact_duplicates(
        create_documents_df(spark, enumerate(texts)), fixed_size_chunker
    )
    assert dict(result.select("doc_id", "keep_id").collect()) == {
        0: 5,
        1: 1,
        2: 2,
        3: 3,
        4: 4,
        5: 5,
    }


def test_exact_dedup_handles_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (7, LONG_TEXT), (8, LONG_TEXT[:-1] + "!")]
    docs = create_documents_df(spark, rows)
    result = find_exact_duplicates(docs)
    assert to_multiset(result.drop("text_sha256")) == to_multiset(
        [
            *[(1, 2, 2, False), (2, 2, 2, True), (3, 3, 1, True), (-5, -5, 1, True)],
            *[(4, 4, 3, True), (4, 4, 3, False), (None, 4, 3, False), (4, 4, 1, True)],
            *[
                (None, None, 1, True),
                (7, 2**62, 2, False),
                (2**62, 2**62, 2, True),
                (8, 8, 1, True),
            ],
        ]
    )
    digests = [
        (doc_id, sha256((text or "").encode()).hexdigest()) for doc_id, text in rows
    ]
    assert to_multiset(result.select("doc_id", "text_sha256")) == to_multiset(digests)
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    dropped = {(1, None), (None, "one"), (7, LONG_TEXT)}
    assert to_multiset(deduplicated) == to_multiset(
        row for row in to_multiset(docs) if row[:2] not in dropped
    )


def test_shuffle_and_broadcast_joins_retain_same_rows(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs = create_documents_df(session, EDGE_CASE_ROWS)
    dedup_results = find_exact_duplicates(docs)
    shuffle_result = filter_documents(docs, dedup_results, broadcast_verdicts=0)
    assert to_multiset(shuffle_result) == to_multiset(
        filter_documents(docs, dedup_results)
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(create_documents_df(spark, [])).isEmpty()


def test_sample_results_match_sql_definition(spark, medium_dir):
    expected = run_definition_on_documents("exact_copy_groups", medium_dir)
    assert to_multiset(exact_copy_groups(spark, medium_dir)) == to_multiset(expected)
