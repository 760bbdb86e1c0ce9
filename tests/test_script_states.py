"""Test that quote counting matches a full scan for SQL chunks without comment delimiters."""

from __future__ import annotations

from itertools import product

from cardwarden.sources.sql_dumps import (
    _transitions_by_quote_count,
    _has_comment_delimiter,
    _transitions_by_scan,
)
from tests.support import create_df


def test_quote_count_transitions_match_scan(spark):
    rows = [
        ("".join(chars),)
        for length in range(6)
        for chars in product("'/*-\nя", repeat=length)
    ]
    chunks_df = create_df(spark, "piece string", rows).filter(
        ~_has_comment_delimiter("piece")
    )
    assert chunks_df.count() > len(rows) / 2
    assert (
        chunks_df.filter(
            ~_transitions_by_quote_count().eqNullSafe(_transitions_by_scan())
        ).collect()
        == []
    )
