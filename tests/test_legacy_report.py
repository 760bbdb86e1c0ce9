"""Test that the report with legacy deduplication reuses findings from previous days."""

from __future__ import annotations

from cardwarden.legacy.daily import report_append_as_written
from cardwarden.plans import star
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    to_multiset,
    run_definition,
    make_transaction,
    make_single_client_feeds,
    write_feeds,
)


def test_transaction_is_reevaluated_only_after_a_change(spark, tmp_path, monkeypatch):
    evaluated_ids = []
    flag_operations = star.flag_operations

    def spy(transactions_df, *args):
        evaluated_ids.append({row.trans_id for row in transactions_df.collect()})
        return flag_operations(transactions_df, *args)

    monkeypatch.setattr(star, "flag_operations", spy)
    days = [DAY_1, DAY_2, DAY_3]
    feeds = make_single_client_feeds(days)
    feeds["blacklist_feed"].append(("0000 000001", "01.02.24", DAY_3))
    transactions = [
        make_transaction(trans_id, f"{day} 10:00:00", delivered=day)
        for trans_id, day in zip("abc", days)
    ]
    folder = write_feeds(tmp_path, transaction_feed=transactions, **feeds)
    report = to_multiset(report_append_as_written(spark, folder))
    assert report == to_multiset(run_definition("report_append_as_written", folder))
    assert report.total() == 3
    assert evaluated_ids == [{"a"}, {"b"}, {"a", "b", "c"}]
