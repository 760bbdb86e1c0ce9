"""Parse semicolon-delimited files, resolving columns from each file's own header.

Spark's CSV reader applies one column order to all files, but the order varies between offices,
so lines are parsed here with built-in expressions instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from cardwarden.operators.joins import lookup_join
from cardwarden.sources.text_files import read_segments
from cardwarden.storage.scratch import materialize

# A field and its delimiter. Quoted fields may contain semicolons and escape quotes by doubling.
FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^";]*+);'
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# File and header metadata attached to every line.
LAYOUT_COLUMNS = ("file_path", "feed_date", "reason", "positions", "width")


def delimited_records(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse each line into a row with file metadata, the ``line``, its columns and a ``reason``.

    ``reason`` is null for a well-formed line, and empty fields are null. A file without a header
    that lists each column exactly once yields a single row with the rejection reason. ``files``
    must have either a ``location`` column, which supports files of any size, or ``file_text``.
    """
    read_lines = _read_file_lines if "location" in files.columns else _split_text_lines
    parsed_df = read_lines(files, columns).selectExpr(
        "*", f"{_fields('line')} AS fields"
    )
    return parsed_df.selectExpr(
        "file_path",
        "feed_date",
        "make_valid_utf8(line) AS line",
        *[
            f"nullif(get(fields, positions[{i}]), '') AS {name}"
            for i, name in enumerate(columns)
        ],
        """coalesce(reason, CASE WHEN NOT is_valid_utf8(line) THEN 'bad_encoding'
            WHEN fields IS NULL THEN 'stray_quote'
            WHEN size(fields) <> width THEN 'wrong_field_count' END) AS reason""",
    )


def _split_text_lines(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Split ``file_text`` into lines and rebalance them before their fields are parsed."""
    prefix_pattern = rf"\A{BYTE_ORDER_MARK}?+(?:\r?\n)*+"
    header_sql = rf"nullif(regexp_extract(file_text, r'{prefix_pattern}([^\n]*?)(?:\r?\n|\z)'), '')"
    body_sql = (
        rf"split(regexp_replace(file_text, r'{prefix_pattern}[^\n]*+', ''), r'\r?\n')"
    )
    layouts = _with_layout(files.selectExpr("*", f"{header_sql} AS header"), columns)
    lines = layouts.selectExpr(
        *LAYOUT_COLUMNS,
        f"explode(IF(reason IS NULL, {body_sql}, array(header))) AS line",
    )
    return lines.filter("line <> '' OR reason IS NOT NULL").hint("rebalance")


def _read_file_lines(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Read each file's lines, using a first pass to find its header and count header repeats."""
    line_sql = (
        r"IF(endswith(piece, '\r'), left(piece, length(piece) - 1), piece) AS line"
    )
    lines = read_segments(files, "\n").selectExpr("*", line_sql).filter("line <> ''")
    header_candidate = when(col("line").contains(columns[0]), col("line"))
    first_lines = (
        lines.groupBy("location", header_candidate)
        .agg(
            expr("min(struct(block, place, line)) AS first"), expr("count(*) AS copies")
        )
        .groupBy("location")
        .agg(expr("min(struct(first, copies)) AS top"))
        .join(files.select("location", "file_path", "feed_date"), "location", "right")
    )
    layouts = materialize(
        _with_layout(first_lines.selectExpr("*", "top.first.line AS header"), columns)
    )
    lines_with_layout = lookup_join(
        lines, layouts.filter("reason IS NULL"), "location", "inner"
    )
    header_rows_sql = "explode(array_repeat(header, IF(reason IS NULL, int(top.copies) - 1, 1))) AS line"
    header_rows = layouts.selectExpr(*LAYOUT_COLUMNS, header_rows_sql)
    return (
        lines_with_layout.filter("line <> header")
        .select(header_rows.columns)
        .union(header_rows)
    )


def _with_layout(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    has_each_column_once = " AND ".join(
        f"size(array_remove(names, '{column}')) = size(names) - 1" for column in columns
    )
    positions_sql = ", ".join(
        f"int(array_position(names, '{column}')) - 1" for column in columns
    )
    return files.selectExpr("*", f"{_fields('header')} AS names").selectExpr(
        "*",
        f"""CASE WHEN header IS NULL THEN 'empty_file'
            WHEN names IS NOT NULL AND {has_each_column_once} THEN NULL ELSE 'bad_header' END AS reason""",
        f"array({positions_sql}) AS positions",
        "size(names) AS width",
    )


def _fields(line_column: str) -> str:
    """Build SQL that splits a line into fields, or yields null if its quoting is malformed."""
    terminated_sql = f"concat({line_column}, ';')"
    unquote_sql = (
        """IF(startswith(f, '"'), replace(substr(f, 2, length(f) - 2), '""', '"'), f)"""
    )
    return rf"""CASE WHEN NOT contains({line_column}, '"') THEN split({line_column}, ';')
        WHEN {terminated_sql} RLIKE r'\A(?:{FIELD_PATTERN})++\z'
        THEN transform(regexp_extract_all({terminated_sql}, r'{FIELD_PATTERN}'), f -> {unquote_sql}) END"""
