"""Tests that each estimate matches the exact result within its stated error bound."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from cardwarden.analytics import estimates
from cardwarden.operators import bloom
from tests.support import connect_duckdb, run_definition


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_active_cards_within_error_bound(spark, folder):
    cards = defaultdict(list)
    for _, event_time, card, *_, city in run_definition("located_operations", folder):
        if card is not None and city is not None:
            cards[city, event_time.date()].append(card)
    rows = estimates.approx_active_cards(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(cards)
    for city, day, transaction_count, *approx_counts in rows:
        assert transaction_count == len(cards[city, day])
        for window_days, estimate in zip((1, 3), approx_counts):
            distinct_cards = {
                card
                for days_ago in range(window_days)
                for card in cards[city, day - timedelta(days_ago)]
            }
            assert estimate == pytest.approx(len(distinct_cards), rel=0.03, abs=1)


def test_approx_amount_quantiles_within_error_bound(spark, folder):
    amounts = defaultdict(list)
    for _, _, _, transaction_type, amount, result, *_ in run_definition(
        "load_transaction_fact", folder
    ):
        amounts[transaction_type, result].append(amount)
    rows = estimates.approx_amount_quantiles(spark, folder).collect()
    assert len(rows) == len(amounts)
    for transaction_type, result, transaction_count, *approx_quantiles in rows:
        sorted_amounts = sorted(amounts[transaction_type, result])
        assert transaction_count == len(sorted_amounts)
        for quantile, estimate in zip((0.5, 0.9, 0.99), approx_quantiles):
            min_rank = bisect_left(sorted_amounts, estimate) + 1
            max_rank = bisect_right(sorted_amounts, estimate)
            tolerance = 0.002 * transaction_count + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= quantile * transaction_count
                <= max_rank + tolerance
            )


def test_approx_heavy_keys_within_error_bound(spark, awkward_dir, large_dir):
    for folder in (awkward_dir, large_dir):
        counts = defaultdict(Counter)
        for key_type, column in (("card", "card_num"), ("terminal", "terminal")):
            sql = f"SELECT feed_date, {column}, count({column}) FROM transaction_feed GROUP BY ALL"
            for day, key, count in connect_duckdb(folder).execute(sql).fetchall():
                counts[day, key_type][key] = count
        rows = estimates.approx_heavy_keys(spark, folder).collect()
        for day, key_type, key, estimate, total in rows:
            assert total == counts[day, key_type].total()
            assert counts[day, key_type][key] >= 0.001 * total
            assert estimate == pytest.approx(
                counts[day, key_type][key], abs=0.001 * total
            )
        for group, key_counts in counts.items():
            threshold = 0.002 * key_counts.total()
            reported_keys = {row.key_value for row in rows if row[:2] == group}
            assert reported_keys >= {
                key for key, count in key_counts.items() if count >= threshold
            }


def test_approx_blacklist_screen_within_error_bound(spark, folder):
    blacklisted = {
        passport for passport, *_ in run_definition("load_blacklist_fact", folder)
    }
    client_counts = connect_duckdb(folder).execute(
        """SELECT passport_num, count(DISTINCT client_id) FROM client_snapshots
        WHERE passport_num IS NOT NULL GROUP BY ALL"""
    )
    rows = estimates.approx_blacklist_screen(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(client_counts.fetchall())
    assert all(row.maybe_listed for row in rows if row.passport_num in blacklisted)
    false_positive_flags = [
        row.maybe_listed for row in rows if row.passport_num not in blacklisted
    ]
    assert sum(false_positive_flags) <= 0.01 * len(false_positive_flags) + 1


def test_large_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    values_df = spark.range(200_000).selectExpr(
        "string(id) AS value", "id < 50000 AS present"
    )
    bloom_filter = bloom.build_bloom_filter(
        values_df.filter("present"), "value", 50_000
    )
    matched_df = bloom.with_membership(
        values_df, "value", bloom_filter, "passes"
    ).filter("passes")
    counts = dict(matched_df.groupBy("present").count().collect())
    assert counts[True] == 50_000
    assert counts[False] < 0.002 * 150_000
