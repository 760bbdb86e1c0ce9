"""Boundary tests for the fraud rules, compared with the legacy SQL on the same transactions."""

from __future__ import annotations

from datetime import datetime, timedelta

from cardwarden.legacy import rules as older
from cardwarden.operators.rules import city_rule
from cardwarden.plans import detection
from cardwarden.plans.star import open_star
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    to_multiset,
    make_transaction,
    make_single_client_feeds,
    write_feeds,
)

AROUND_MIDNIGHT = [
    make_transaction("eve", "2024-02-28 23:59:59"),
    make_transaction("day", "2024-02-29 00:00:00"),
]
LATER_DELIVERY = make_transaction("unreadable", "", delivered=DAY_3)


def ids(findings_df) -> list[str]:
    return sorted(row.trans_id for row in findings_df.collect())


def make_transaction_chain(
    trans_id: str,
    hour: int,
    amounts: str,
    seconds: int = 1200,
    second: str = "REJECT",
    **fields,
):
    start = datetime(2024, 2, 28, hour)
    attempts = zip(
        (0, 1, 2, seconds), amounts.split(), ("REJECT", second, "REJECT", "SUCCESS")
    )
    return [
        make_transaction(
            trans_id, str(start + timedelta(seconds=offset)), *rest, **fields
        )
        for offset, *rest in attempts
    ]


def test_passport_is_invalid_from_its_expiry_date(spark, tmp_path):
    feeds = make_single_client_feeds(passport=DAY_2)
    feed_dir = write_feeds(
        tmp_path, transaction_feed=[*AROUND_MIDNIGHT, LATER_DELIVERY], **feeds
    )
    assert to_multiset(detection.detect_passport_fraud(spark, feed_dir)) == to_multiset(
        [
            (
                "day",
                "card",
                datetime(2024, 2, 29),
                "0000 000001",
                "Last First Middle",
                "phone",
                "1",
            )
        ]
    )
    assert ids(older.detect_passport_as_written(spark, feed_dir)) == ["day", "eve"]


def test_blacklist_applies_from_entry_date_without_duplicates(spark, tmp_path):
    feeds = make_single_client_feeds()
    feeds["blacklist_feed"] = [
        ("0000 000001", day, DAY_3) for day in ("29.02.24", "01.03.24")
    ]
    feed_dir = write_feeds(tmp_path, transaction_feed=AROUND_MIDNIGHT, **feeds)
    assert ids(detection.detect_passport_fraud(spark, feed_dir)) == ["day"]
    assert ids(older.detect_passport_as_written(spark, feed_dir)) == ["day", "eve"]


def test_account_renewal_does_not_clear_earlier_findings(spark, tmp_path):
    feeds = make_single_client_feeds(contract=DAY_2)
    feeds["account_snapshots"] += [
        ("account", None, "1", None, None, DAY_3),
        ("without cards", DAY_1, "1", None, None, DAY_3),
    ]
    transactions = [
        *AROUND_MIDNIGHT,
        make_transaction("renewed", "2024-03-01 00:00:00", delivered=DAY_3),
    ]
    feed_dir = write_feeds(tmp_path, transaction_feed=transactions, **feeds)
    assert ids(detection.detect_account_fraud(spark, feed_dir)) == ["day"]
    legacy_df = older.detect_account_as_written(spark, feed_dir).select("trans_id")
    assert to_multiset(legacy_df) == to_multiset(
        [("eve",), ("day",), ("renewed",), (None,)]
    )


def test_city_change_within_one_hour_is_flagged(spark, tmp_path):
    transactions = [
        make_transaction("first", "2024-02-28 09:50:00"),
        make_transaction("same city", "2024-02-28 10:00:00"),
        make_transaction("no city", "2024-02-28 10:30:00", terminal="web"),
        make_transaction("on the hour", "2024-02-28 11:00:00", terminal="south"),
        make_transaction("a second over", "2024-02-28 12:00:01"),
    ]
    feed_dir = write_feeds(
        tmp_path, transaction_feed=transactions, **make_single_client_feeds()
    )
    assert ids(detection.detect_city_fraud(spark, feed_dir)) == ["on the hour"]
    assert ids(open_star(spark, feed_dir).findings([city_rule(3599)])) == []
    legacy_df = older.detect_city_as_written(spark, feed_dir).select("event_dt")
    assert to_multiset(legacy_df) == to_multiset([(datetime(2024, 2, 28, 10),)])


def test_probing_requires_decreasing_declined_amounts_within_twenty_minutes(
    spark, tmp_path
):
    transactions = [
        *make_transaction_chain("falling", 1, "400 300 200 100"),
        *make_transaction_chain("a second over", 2, "400 300 200 100", seconds=1201),
        *make_transaction_chain("rising", 3, "100 200 300 400"),
        *make_transaction_chain("level", 4, "400 300 300 100"),
        *make_transaction_chain("interrupted", 5, "400 300 200 100", second="reject"),
        *make_transaction_chain("tiny", 6, "0,4 0,3 0,2 0,1"),
        *make_transaction_chain("just above one", 7, "3 2 1 0,5"),
        *make_transaction_chain("unknown card", 8, "400 300 200 100", card="other"),
        *make_transaction_chain("no card", 9, "400 300 200 100", card=None),
    ]
    feed_dir = write_feeds(
        tmp_path, transaction_feed=transactions, **make_single_client_feeds()
    )
    expected_ids = ["falling", "just above one", "tiny", "unknown card"]
    expected_legacy_ids = [
        "falling",
        "level",
        "no card",
        "rising",
        "tiny",
        "unknown card",
    ]
    assert ids(detection.detect_amount_probing(spark, feed_dir)) == expected_ids
    assert ids(older.detect_probing_as_written(spark, feed_dir)) == expected_legacy_ids
