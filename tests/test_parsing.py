from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from cardwarden.functions.times import parse_business_date
from cardwarden.operators import staging
from cardwarden.schemas import BLACKLIST_FEED, TRANSACTION_FEED
from tests.support import DAY_1, to_multiset, create_df, make_transaction

NOON = "2024-02-29 12:00:00"

# The malformed values below are synthetic test data.
BAD_TIMES = [
    "2023-02-29 12:00:00",
    "2024-02-29 24:00:00",
    "2024-02-29 23:59:60",
    "0000-01-01 00:00:00",
    "2024-2-29 12:00:00",
    "2024-02-29T12:00:00",
    "2024-02-29 12:00:00.0",
    "2024-02-29 12:00:00\n",
    " 2024-02-29 12:00:00",
    "２024-02-29 12:00:00",
]
BAD_AMOUNTS = [
    "123456789",
    "1,234",
    "1.",
    ",5",
    "+1",
    "1e3",
    "1 000",
    "5\n",
    "٥",
    "--1",
    "1.250,75",
]


def test_amounts_are_parsed_exactly(spark):
    amounts = {
        "12,50": "12.50",
        "12.5": "12.50",
        "012": "12",
        "-0,01": "-0.01",
        "-0": "0",
    }
    amounts["99999999,99"] = "99999999.99"
    raw_df = create_df(
        spark,
        TRANSACTION_FEED,
        [make_transaction(text, NOON, text) for text in amounts],
    )
    parsed_df = staging.valid_transactions(raw_df).select("trans_id", "amt")
    assert to_multiset(parsed_df) == to_multiset(
        (text, Decimal(value)) for text, value in amounts.items()
    )


def test_timestamp_in_session_timezone_dst_gap_is_preserved(harsh_spark):
    raw_df = create_df(
        harsh_spark, TRANSACTION_FEED, [make_transaction("1", "2024-03-10 02:30:00")]
    )
    parsed_df = staging.valid_transactions(raw_df).select("trans_date")
    assert to_multiset(parsed_df) == to_multiset([(datetime(2024, 3, 10, 2, 30),)])


def test_invalid_rows_are_rejected_with_first_validation_error(spark):
    cases = [(time, "x", "bad_time") for time in BAD_TIMES]
    cases += [(NOON, amount, "bad_amount") for amount in BAD_AMOUNTS]
    cases += [(None, None, "missing_time"), ("", "1", "missing_time")]
    cases += [(NOON, None, "missing_amount"), (NOON, "", "missing_amount")]
    raw_df = create_df(
        spark,
        TRANSACTION_FEED,
        [make_transaction("1", time, amount) for time, amount, _ in cases],
    )
    rejected_df = staging.refused_transactions(raw_df).select(
        "transaction_date", "amount", "reason"
    )
    assert to_multiset(rejected_df) == to_multiset(cases)
    assert staging.valid_transactions(raw_df).isEmpty()


def test_blacklist_dates_have_two_digit_years(spark):
    valid_dates = {
        "1.1.69": date(1969, 1, 1),
        "31.12.68": date(2068, 12, 31),
        "29.2.00": date(2000, 2, 29),
    }
    invalid_dates = [
        "29.02.23",
        "01.03.2024",
        "01/03/24",
        "0.1.24",
        "1.13.24",
        "1.1.24 ",
        "2024-01-01",
    ]
    entries = [(text, text) for text in [*valid_dates, *invalid_dates]] + [
        ("", "1.1.24"),
        ("p", None),
    ]
    raw_df = create_df(spark, BLACKLIST_FEED, [(*entry, DAY_1) for entry in entries])
    assert to_multiset(
        staging.valid_blacklist_entries(raw_df).drop("feed_date")
    ) == to_multiset(valid_dates.items())
    assert to_multiset(
        staging.refused_blacklist_entries(raw_df).select("passport", "reason")
    ) == to_multiset(
        [
            ("", "missing_passport"),
            ("p", "missing_date"),
            *[(text, "bad_date") for text in invalid_dates],
        ]
    )


@pytest.mark.parametrize("text", ["01032024", "01.03.2024", "01/03/2024"])
def test_supported_business_date_formats_are_parsed(text):
    assert parse_business_date(text) == date(2024, 3, 1)


@pytest.mark.parametrize(
    "text", ["30.02.2024", "2024-03-01", "1.3.2024", "01.03/2024", ""]
)
def test_invalid_business_dates_are_rejected(text):
    with pytest.raises(ValueError):
        parse_business_date(text)
