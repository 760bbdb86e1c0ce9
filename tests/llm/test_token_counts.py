from __future__ import annotations

from random import Random

import pytest

from cardwarden.llm.token_counts import (
    SECTIONS_SCHEMA,
    count_tokens,
    section_token_counts,
    with_field_sections,
    with_prose_sections,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    plain_tokenizer,
    generate_text,
    read_sample_rows,
)
from tests.support import to_multiset, create_df


def get_token_offsets(text: str | None) -> list[tuple[int, int]]:
    return plain_tokenizer().encode(text or "", add_special_tokens=False).offsets


def brute_force_token_counts(
    text: str, sections: list[tuple], rule: str
) -> list[tuple]:
    section_stats, end = [], 0
    for name, length in sections:
        start, end = end, min(end + max(length or 0, 0), len(text))
        section_stats.append([name, start, end, 0, 0])
    if end < len(text):
        section_stats.append([None, end, len(text), 0, 0])
    for start, end in get_token_offsets(text):
        char_sections = [
            section
            for offset in range(start, end)
            for section in section_stats
            if section[1] <= offset < section[2]
        ]
        assigned_section = {
            "first": char_sections[0],
            "last": char_sections[-1],
            "most": max(char_sections, key=char_sections.count),
        }[rule]
        assigned_section[3] += 1
        assigned_section[4] += char_sections[0] is not char_sections[-1]
    return list(map(tuple, section_stats))


@pytest.mark.parametrize("rule", ["first", "last", "most"])
def test_each_rule_matches_brute_force_counts(spark, rule):
    rng = Random(0)
    lengths = [None, -3, 0, 1, 1, 2, 3, 5, 8, 13, 2**62]
    rows = [
        (
            doc_id,
            rng.choice(["", "internationally 🙂 я ", "understanding\n\n"])
            + generate_text(doc_id % 9, doc_id),
            [(f"part{n}", rng.choice(lengths)) for n in range(rng.randrange(9))],
        )
        for doc_id in range(150)
    ]
    rows += [(150, None, None), (151, "no sections", None)]
    docs_df = spark.createDataFrame(
        rows, f"doc_id long, text string, sections {SECTIONS_SCHEMA}"
    )
    result_rows = sorted(count_tokens(docs_df, rule=rule).collect())
    assert sum(row.n_crossing for row in result_rows) > 100
    for (_, text, sections), row in zip(rows, result_rows, strict=True):
        assert list(map(tuple, row.sections)) == brute_force_token_counts(
            text or "", sections or [], rule
        )
        assert row.n_tokens == len(get_token_offsets(text))
        assert row.n_crossing == sum(section.n_crossing for section in row.sections)


@pytest.mark.parametrize(("rule", "counts"), [("first", [2, 0]), ("most", [1, 1])])
def test_token_after_field_includes_separator(spark, rule, counts):
    df = create_df(
        spark, "doc_id bigint, title string, body string", [(1, "Hello", "world")]
    )
    (row,) = count_tokens(
        with_field_sections(df, ["title", "body"], " "), rule=rule
    ).collect()
    assert [(section.name, section.n_tokens) for section in row.sections] == list(
        zip(["title", "body"], counts)
    )


def test_handles_edge_case_rows(spark):
    counts_df = count_tokens(
        with_prose_sections(create_documents_df(spark, EDGE_CASE_ROWS))
    )
    totals_df = counts_df.selectExpr(
        "doc_id", "n_tokens", "aggregate(sections.n_tokens, 0L, (a, b) -> a + b)"
    )
    assert to_multiset(totals_df) == to_multiset(
        (doc_id, *[len(get_token_offsets(text))] * 2) for doc_id, text in EDGE_CASE_ROWS
    )


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(with_prose_sections(create_documents_df(spark, []))).isEmpty()


def test_sample_sections_match_brute_force_counts(spark, small_dir):
    texts = dict(read_sample_rows(small_dir, "doc_id", "text"))
    result_rows = section_token_counts(spark, small_dir).collect()
    for row in result_rows:
        text = texts.pop(row.doc_id)
        lead_length = min(
            len("".join(text.partition(delimiter)[:2]))
            for delimiter in (". ", "! ", "? ", "\n")
        )
        sections = [
            ("lead", lead_length),
            *(("body", len(line) + 1) for line in text[lead_length:].split("\n")),
        ]
        assert list(map(tuple, row.sections)) == brute_force_token_counts(
            text, sections, "most"
        )
    assert not texts and any(row.n_crossing for row in result_rows)
