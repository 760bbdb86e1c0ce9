"""Parse rows from the INSERT statements in SQL dumps without executing them.

Dumps are read in blocks and split at every semicolon. A semicolon in a string literal or comment
does not end a statement, but detecting that requires the lexer state from the start of the file.
Each segment therefore gets a transition table mapping every start state to an end state. These
transitions are composed within each block, then across the few blocks of a file, and the rare
statements that span multiple segments are reassembled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    explode_outer,
    expr,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rpad,
    substring_index,
    translate,
    when,
)

from cardwarden.operators.joins import lookup_join
from cardwarden.sources.text_files import read_segments
from cardwarden.storage.scratch import materialize

# Opening delimiter per lexer state, indexed from 0: code, string, block comment, line comment.
OPENING_DELIMITERS = ("", "'", "/*", "--")
CODE_STATE = "0"
BLOCK_KEYS = ["location", "block"]

QUOTED_PATTERN = r"'[^']*+'"
COMMENT_PATTERN = r"/\*.*?\*/|--[^\n]*+\n"
CLOSED_PREFIX_PATTERN = (
    rf"(?s)\A(?:[^'/-]++|{QUOTED_PATTERN}|{COMMENT_PATTERN}|/(?!\*)|-(?!-))*+"
)

VALUE_PATTERN = rf"\s*+((?:{QUOTED_PATTERN})++|[^\s,'()]++)\s*+"
TUPLE_PATTERN = rf"\((?:{VALUE_PATTERN},)*+{VALUE_PATTERN}\)"
INSERT_PATTERN = r"(?is)\A\s*+insert\s++into\s++(?:\w++\.)?(\w++)\s*+\(([^)]*+)\)\s*+values\s*+(.*)\z"


def parse_inserts(files: DataFrame) -> DataFrame:
    """Return one row per inserted tuple, with its ``table``, ``columns`` and string ``values``.

    Each row also has its file, its ``statement`` and a rejection ``reason``, which is null unless
    the INSERT is malformed or truncated. Other statements are skipped.
    """
    without_comments = regexp_replace(
        "statement", f"(?s)({QUOTED_PATTERN})|{COMMENT_PATTERN}", "$1"
    )
    cleaned_statement = when(
        _has_comment_delimiter("statement"), without_comments
    ).otherwise(col("statement"))
    inserts = (
        _split_statements(files)
        .withColumn("bare", cleaned_statement)
        .where(col("bare").rlike(r"(?i)\A\s*+insert\b") | col("is_open"))
        .select(
            "*",
            *[
                regexp_extract("bare", INSERT_PATTERN, i).alias(f"part_{i}")
                for i in (1, 2, 3)
            ],
        )
    )
    is_well_formed = col("part_3").rlike(
        rf"\A{TUPLE_PATTERN}(?:\s*+,\s*+{TUPLE_PATTERN})*+\s*+\z"
    )
    tuples = when(is_well_formed, regexp_extract_all("part_3", lit(TUPLE_PATTERN), 0))
    raw_values = regexp_extract_all("tuple", lit(f"[(,]{VALUE_PATTERN}"))
    unquote_sql = """CASE WHEN startswith(v, chr(39))
            THEN replace(substr(v, 2, length(v) - 2), repeat(chr(39), 2), chr(39))
        WHEN lower(v) <> 'null' THEN v END"""
    return (
        inserts.withColumn("tuple", explode_outer(tuples))
        .withColumn("written", raw_values)
        .selectExpr(
            "file_path",
            "feed_date",
            "coalesce(tuple, statement) AS statement",
            "lower(part_1) AS table",
            r"regexp_extract_all(lower(part_2), r'\w+', 0) AS columns",
            f"transform(written, v -> {unquote_sql}) AS values",
            """CASE WHEN tuple IS NULL THEN 'unreadable_statement'
                WHEN size(columns) <> size(written) THEN 'wrong_value_count' END AS reason""",
        )
    )


def _split_statements(files: DataFrame) -> DataFrame:
    """Split files into statements; ``is_open`` flags a string or comment unterminated at EOF."""
    segments = materialize(_with_lexer_states(read_segments(files, ";")))
    block_transitions = segments.groupBy(BLOCK_KEYS).agg(
        expr("max_by(after, place) AS effect")
    )
    preceding_window = """PARTITION BY location ORDER BY block
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"""
    next_state_sql = "(state, each) -> substr(each, int(state) + 1, 1)"
    block_states = (
        block_transitions.selectExpr(
            "*", f"collect_list(effect) OVER ({preceding_window}) AS effects"
        )
        .selectExpr(
            *BLOCK_KEYS,
            f"int(aggregate(effects, '{CODE_STATE}', {next_state_sql})) AS entered",
        )
        .join(files.select("location", "file_path", "feed_date"), "location")
    )
    with_boundaries = lookup_join(
        segments, materialize(block_states), BLOCK_KEYS, "inner"
    ).selectExpr(
        "*",
        f"substr(before, entered + 1, 1) = '{CODE_STATE}' AS begins",
        f"substr(after, entered + 1, 1) = '{CODE_STATE}' AS ends",
    )
    single_segment_df = with_boundaries.where("begins AND ends").selectExpr(
        "file_path", "feed_date", "piece AS statement", "false AS is_open"
    )
    reassembled_df = (
        with_boundaries.where("NOT (begins AND ends)")
        .selectExpr(
            "*",
            "count_if(begins) OVER (PARTITION BY file_path ORDER BY block, place) AS n",
        )
        .groupBy("file_path", "feed_date", "n")
        .agg(
            expr("array_sort(collect_list(struct(block, place, piece))) AS pieces"),
            expr("NOT bool_or(ends) AS is_open"),
        )
        .selectExpr(
            "file_path",
            "feed_date",
            "array_join(pieces.piece, ';') AS statement",
            "is_open",
        )
    )
    return single_segment_df.unionByName(reassembled_df)


def _with_lexer_states(segments: DataFrame) -> DataFrame:
    """Add lexer states ``before`` and ``after`` each segment, one digit per block start state."""

    def propagate_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        advance = cache(
            lambda states, transitions: "".join(transitions[int(s)] for s in states)
        )
        current_block, states = None, ""
        for batch in batches:
            before, after = [], []
            columns = [
                batch[name].to_pandas().tolist() for name in (*BLOCK_KEYS, "effect")
            ]
            for *block, transitions in zip(*columns):
                before.append(states if block == current_block else initial_states)
                current_block, states = block, advance(before[-1], transitions)
                after.append(states)
            batch = batch.append_column("before", pa.array(before))
            yield batch.append_column("after", pa.array(after))

    initial_states = "".join(map(str, range(len(OPENING_DELIMITERS))))
    transitions = when(
        _has_comment_delimiter("piece"), _transitions_by_scan()
    ).otherwise(_transitions_by_quote_count())
    transitions_df = segments.withColumn("effect", transitions)
    return transitions_df.mapInArrow(
        propagate_states,
        f"{transitions_df.schema.toDDL()}, before string, after string",
    )


def _has_comment_delimiter(column: str) -> Column:
    text = col(column)
    return text.contains("/*") | text.contains("*/") | text.contains("--")


def _transitions_by_scan() -> Column:
    """Compute the end state of ``piece`` for each possible start state using a regex scan."""
    first_chars = "".join(delimiter[:1] for delimiter in OPENING_DELIMITERS)
    state_digits = "".join(map(str, range(1, len(OPENING_DELIMITERS))))
    unclosed_suffixes = [
        regexp_replace(concat(lit(delimiter), "piece"), CLOSED_PREFIX_PATTERN, "")
        for delimiter in OPENING_DELIMITERS
    ]
    return concat(
        *[
            translate(rpad(suffix, 1, CODE_STATE), first_chars, state_digits)
            for suffix in unclosed_suffixes
        ]
    )


def _transitions_by_quote_count() -> Column:
    """Compute state transitions from quote parity, for segments without comment delimiters."""

    def count_quotes(text: Column) -> Column:
        return octet_length(text) - octet_length(replace(text, lit("'")))

    segment = col("piece")
    quotes_after_newline = count_quotes(segment) - count_quotes(
        substring_index(segment, "\n", 1)
    )
    end_states = [
        count_quotes(segment) % 2,
        (count_quotes(segment) + 1) % 2,
        lit(OPENING_DELIMITERS.index("/*")),
        when(segment.contains("\n"), quotes_after_newline % 2).otherwise(
            OPENING_DELIMITERS.index("--")
        ),
    ]
    return concat(*[state.cast("string") for state in end_states])
