"""Test that the legacy job replay scans each day for probing chains only once."""

from __future__ import annotations

from cardwarden.legacy import rules
from cardwarden.legacy.daily import daily_run_as_written
from tests.support import (
    DAY_1,
    DAY_2,
    to_multiset,
    make_transaction,
    make_single_client_feeds,
    write_feeds,
)


def test_unchanged_hours_are_not_rescanned(spark, tmp_path, monkeypatch):
    scanned_ids = []
    with_card_context = rules.with_card_context

    def spy(transactions_df, *args):
        scanned_ids.extend(row.trans_id for row in transactions_df.collect())
        return with_card_context(transactions_df, *args)

    monkeypatch.setattr(rules, "with_card_context", spy)
    results = ["REJECT", "REJECT", "REJECT", "SUCCESS"]
    transactions = [
        make_transaction(
            f"{hour}-{n}",
            f"2024-02-28 {hour}:0{n}:00",
            str(9 - n),
            result,
            card="unknown",
        )
        for hour in (10, 20)
        for n, result in enumerate(results)
    ]
    transactions.append(
        make_transaction("late", "2024-02-28 20:01:30", card="unknown", delivered=DAY_2)
    )
    folder = write_feeds(
        tmp_path,
        transaction_feed=transactions,
        **make_single_client_feeds([DAY_1, DAY_2]),
    )
    report_df = daily_run_as_written(spark, folder).selectExpr(
        "hour(event_dt)", "report_dt"
    )
    assert to_multiset(report_df) == to_multiset(
        [(10, DAY_1), (20, DAY_1), (10, DAY_2)]
    )
    assert scanned_ids.count("10-0") == 1
