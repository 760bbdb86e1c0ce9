"""Synthetic, mostly benign transactions and a spy to record which rows reach an expensive step."""

from __future__ import annotations

from pathlib import Path
from types import ModuleType

import pytest

from tests.support import DAY_1, make_transaction, make_single_client_feeds, write_feeds

CITY_CHANGE_TRANSACTIONS = [
    make_transaction("left", "2024-02-26 23:00:00"),
    make_transaction("came", "2024-02-27 00:00:00", terminal="south"),
]
PROBING_TRANSACTIONS = [
    *(
        make_transaction(
            f"try {n}", f"2024-02-27 23:5{n}:00", str(9 - n), "REJECT", card="x"
        )
        for n in range(3)
    ),
    make_transaction("got through", "2024-02-28 00:01:00", "1", card="x"),
]
BENIGN_TRANSACTIONS = [
    make_transaction(
        f"{result} {hour}", f"2024-02-28 {hour}:00:00", result=result, card="quiet"
    )
    for hour in (10, 12, 14)
    for result in ("SUCCESS", "REJECT")
]


def write_bank_feeds(
    feed_dir: Path, *extra_transactions: tuple, listed: bool = False
) -> str:
    feeds = make_single_client_feeds()
    feeds["terminal_snapshots"] += make_single_client_feeds([DAY_1.replace(day=1)])[
        "terminal_snapshots"
    ]
    feeds["blacklist_feed"].append(("0000 999999", "01.02.24", DAY_1.replace(day=1)))
    if listed:
        feeds["blacklist_feed"].append(("0000 000001", "01.02.24", DAY_1))
    initial_transaction = make_transaction(
        "opening", "2024-02-01 10:00:00", card="quiet", delivered=DAY_1.replace(day=1)
    )
    transactions = [
        initial_transaction,
        *CITY_CHANGE_TRANSACTIONS,
        *PROBING_TRANSACTIONS,
        *BENIGN_TRANSACTIONS,
        *extra_transactions,
    ]
    return write_feeds(feed_dir, transaction_feed=transactions, **feeds)


def ids(transactions: list[tuple]) -> set[str]:
    return {row[0] for row in transactions}


def spy_on_step(
    monkeypatch: pytest.MonkeyPatch, module: ModuleType, step_name: str, column: str
) -> list[set]:
    """Patch a step to record the distinct values of `column` in its first argument on each call."""
    calls = []
    original_fn = getattr(module, step_name)

    def spy(df, *args):
        calls.append({value for (value,) in df.select(column).collect()})
        return original_fn(df, *args)

    monkeypatch.setattr(module, step_name, spy)
    return calls
