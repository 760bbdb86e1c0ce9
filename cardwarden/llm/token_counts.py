"""Count tokens per field or section from a single encoding of the whole document.

Encoding sections separately would miscount, because a token can cross a section boundary. Instead,
the document is encoded as a model would see it, each token's character span is joined to the
section intervals, and an explicit rule assigns each crossing token to exactly one section.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal, get_args

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    regexp_extract,
    split,
    struct,
    substr,
    transform,
)

from cardwarden.llm.arrays import lengths_to_offsets, concat_ranges
from cardwarden.llm.corpus import document_id, read_table, valid_text
from cardwarden.llm.encoding import Tokens, encoder_for, read_tokenizer
from cardwarden.llm.tasks import Columns, map_texts

# A token that crosses a boundary is assigned to the section containing its first character, its
# last character, or most of its characters (ties go to the earliest section).
Rule = Literal["first", "last", "most"]

FIRST_SENTENCE_PATTERN = r"\A[^\n]*?(?:[.!?] |\n|\z)"

SECTIONS_SCHEMA = "array<struct<name: string, length: long>>"
TOKEN_COUNTS_SCHEMA = """doc_id long, n_tokens long, n_crossing long, sections
    array<struct<name: string, start: long, end: long, n_tokens: long, n_crossing: long>>"""


def with_prose_sections(docs: DataFrame) -> DataFrame:
    """Set ``sections`` to the first sentence (``lead``) and each remaining line (``body``).

    Each section includes its trailing space or line break.
    """
    lead = regexp_extract(valid_text(), FIRST_SENTENCE_PATTERN, 0)
    lines = split(substr(valid_text(), F.length(lead) + 1), "\n")
    body = transform(lines, lambda line: _section_struct("body", F.length(line) + 1))
    return docs.withColumn(
        "sections", concat(array(_section_struct("lead", F.length(lead))), body)
    )


def with_field_sections(
    df: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Set ``text`` to ``fields`` joined by ``separator``, and ``sections`` to one entry per field.

    Each separator counts towards the preceding field. Null fields are treated as empty.
    """
    values = [coalesce(col(field).cast("string"), lit("")) for field in fields]
    sections = [
        _section_struct(field, F.length(value) + len(separator))
        for field, value in zip(fields, values)
    ]
    return df.withColumns(
        {"text": concat_ws(separator, *values), "sections": array(sections)}
    )


def count_tokens(
    docs: DataFrame, tokenizer_path: str | None = None, rule: Rule = "most"
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_crossing`` and per-section counts for each input row.

    The input ``sections`` column lists consecutive parts of the text as ``(name, length)``, in
    characters. Each is returned with its ``start``, ``end``, ``n_tokens`` and ``n_crossing`` (the
    boundary-crossing tokens assigned to it by ``rule``). Section counts sum to the document total.

    Sections are truncated at the end of the text, and any remaining text becomes an extra unnamed
    section. Null texts and lists are treated as empty, and null or negative lengths as 0. Null ids
    and duplicate rows are preserved and other columns ignored. Empty input produces empty output.
    """
    if rule not in get_args(Rule):
        raise ValueError(f"the rule must be one of {get_args(Rule)}")
    tokenizer_definition = read_tokenizer(tokenizer_path)

    def count_batch_tokens(batch: pa.RecordBatch) -> Columns:
        tokens = encoder_for(tokenizer_definition, with_spans=True).encode(
            batch["text"]
        )
        return _count_section_tokens(batch, tokens, rule)

    # Append a remainder section for any text that the input sections do not cover.
    input_sections = coalesce(
        col("sections").cast(SECTIONS_SCHEMA), array().cast(SECTIONS_SCHEMA)
    )
    remainder = expr(
        "named_struct('name', string(NULL), 'length', bigint(octet_length(text)))"
    )
    prepared = docs.select(
        document_id(), valid_text(), input_sections.alias("sections")
    )
    return map_texts(
        prepared.withColumn("sections", array_append("sections", remainder)),
        count_batch_tokens,
        TOKEN_COUNTS_SCHEMA,
    )


def section_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens in each document, in its first sentence and in each line of its body."""
    return count_tokens(with_prose_sections(read_table(spark, folder)))


def _section_struct(name: str, length: Column) -> Column:
    return struct(lit(name).alias("name"), length.alias("length"))


def _count_section_tokens(batch: pa.RecordBatch, tokens: Tokens, rule: Rule) -> Columns:
    """Count tokens per section, using character offsets into the batch's concatenated texts."""
    text_offsets = lengths_to_offsets(pc.utf8_length(batch["text"]).to_numpy())
    names, lengths = batch["sections"].flatten().flatten()
    section_offsets = lengths_to_offsets(batch["sections"].value_lengths().to_numpy())
    doc_indices = np.repeat(np.arange(len(batch)), np.diff(section_offsets))
    doc_starts = text_offsets[doc_indices]
    doc_ends = text_offsets[doc_indices + 1]
    char_offsets = lengths_to_offsets(
        lengths.fill_null(0).to_numpy().clip(0, doc_ends - doc_starts)
    )
    shifts = doc_starts - char_offsets[section_offsets[doc_indices]]
    starts = np.minimum(char_offsets[:-1] + shifts, doc_ends)
    ends = np.minimum(char_offsets[1:] + shifts, doc_ends)

    spans = tokens.spans + np.repeat(text_offsets[:-1], np.diff(tokens.bounds))[:, None]
    section_indices, is_crossing = _assign_tokens_to_sections(spans, starts, ends, rule)
    n_tokens = np.bincount(section_indices, minlength=len(doc_indices))
    n_crossing = np.bincount(section_indices[is_crossing], minlength=len(doc_indices))

    output_mask = np.ones(len(doc_indices), bool)
    remainder_indices = section_offsets[1:] - 1
    output_mask[remainder_indices] = ends[remainder_indices] > starts[remainder_indices]
    sections = pa.StructArray.from_arrays(
        [names, starts - doc_starts, ends - doc_starts, n_tokens, n_crossing],
        ["name", "start", "end", "n_tokens", "n_crossing"],
    )
    return (
        batch["doc_id"],
        np.diff(tokens.bounds),
        np.diff(lengths_to_offsets(n_crossing)[section_offsets]),
        pa.LargeListArray.from_arrays(
            lengths_to_offsets(output_mask)[section_offsets],
            sections.filter(output_mask),
        ),
    )


def _assign_tokens_to_sections(
    spans: np.ndarray, starts: np.ndarray, ends: np.ndarray, rule: Rule
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's assigned section index and whether it crosses a section boundary."""
    section_indices = ends[:-1].searchsorted(spans[:, 0], "right")
    is_crossing = spans[:, 1] > ends[section_indices]
    crossing_spans = spans[is_crossing]
    last_sections = ends.searchsorted(crossing_spans[:, 1])
    if rule == "last":
        section_indices[is_crossing] = last_sections
    elif rule == "most":
        n_candidates = last_sections - section_indices[is_crossing] + 1
        token_indices = np.repeat(np.arange(len(last_sections)), n_candidates)
        candidates = concat_ranges(section_indices[is_crossing], n_candidates)
        overlap = np.minimum(ends[candidates], crossing_spans[token_indices, 1])
        overlap -= np.maximum(starts[candidates], crossing_spans[token_indices, 0])
        section_indices[is_crossing] = candidates[
            np.lexsort([-overlap, token_indices])[lengths_to_offsets(n_candidates)[:-1]]
        ]
    return section_indices, is_crossing
