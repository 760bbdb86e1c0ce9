"""Generate small random feeds with many edge cases.

All data is synthetic, including the people, passports, phones and deliberately malformed lines.
Keys are inserted, deleted and reinserted; feeds skip days; transactions share timestamps, fall
exactly on rule thresholds, cross midnight and a DST change, and arrive late, early or duplicated.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from random import Random

from cardwarden.schemas import TERMINAL_SNAPSHOTS, TRANSACTION_FEED
from tests.support import FAR_FUTURE_TIMESTAMP, build_workbook

DAYS = [date(2024, 2, 26), date(2024, 2, 28), date(2024, 2, 29), date(2024, 3, 1)]
DAYS += [date(2024, 3, 3), date(2024, 3, 4), date(2024, 3, 10)]
CARDS = [f"card {n}" for n in range(14)] + ["", "same"]
ACCOUNTS = [f"0{n}" for n in range(8)]
CLIENTS = ["1", "2", "10", "VIP-3", "4", "5"]
TERMINALS = ["t1", "t2", "t3", "t4", "t5", "same"]
CITIES = ["Ёлкин", "ЁЛКИН", "Ёлкин ", "Дубов"]
PASSPORTS = [f"0000 00000{n}" for n in range(7)]
NAMES = ["Иванов", "ИВАНОВА", "Ива нов", "Иван😀в", "Петров", ""]
GAPS = [0, 0, 1, 30, 60, 299, 400, 400, 1200, 1201, 3600, 3601]
BAD_TIMES = [
    None,
    "",
    "2024-02-30 10:00:00",
    "2024-02-28 24:00:00",
    "2024-02-28 10:00:00\n",
]
BAD_AMOUNTS = [None, "", "1,234", "123456789", " 5", "5.", "٥", "+5"]


def generate_edge_case_feeds(seed: int) -> dict[str, list[tuple]]:
    """Return generated rows for every input table, keyed by table name."""
    rng = Random(seed)
    transactions = _generate_transactions(rng)
    expiry_dates = [*DAYS, date(2024, 4, 9), date(2024, 4, 10), *[date(2030, 1, 1)] * 6]
    audit_domains = [DAYS[:2], DAYS[:2]]
    client_domains = [
        NAMES,
        ["Ян", "Яна"],
        ["И", ""],
        DAYS[:1],
        PASSPORTS,
        expiry_dates,
        ["+7 000 000-00-00", "x"],
    ]
    return {
        "transaction_feed": transactions,
        "blacklist_feed": _generate_blacklist(rng),
        "terminal_snapshots": _generate_snapshots(
            rng,
            TERMINALS,
            [["POS", "ATM"], CITIES, ["a;b", "x" * 200]],
            DAYS[1:4] + DAYS[5:],
        ),
        "card_snapshots": _generate_snapshots(
            rng, CARDS, [[*ACCOUNTS, "unknown"], *audit_domains], DAYS
        ),
        "account_snapshots": _generate_snapshots(
            rng,
            ACCOUNTS,
            [expiry_dates, [*CLIENTS, "unknown"], *audit_domains],
            DAYS[:2] + DAYS[3:],
        ),
        "client_snapshots": _generate_snapshots(
            rng, CLIENTS, client_domains + audit_domains, DAYS[1:]
        )
        + _generate_client_chains(rng),
        "legacy_card_history": _generate_legacy_history(rng),
        "inbox_files": _generate_inbox(rng, transactions),
        "fraud_reviews": [
            (
                rng.choice(transactions)[0],
                rng.choice([0, 1, 1, None, 2]),
                rng.choice(DAYS[:2]),
            )
            for _ in range(600)
        ],
    }


def _random_choice_or_null(rng: Random, values: list):
    return None if rng.random() < 0.08 else rng.choice(values)


def _generate_snapshots(
    rng: Random, keys: list[str], domains: list[list], days: list[date]
) -> list[tuple]:
    rows = []
    for key in [*keys, None]:
        values = [_random_choice_or_null(rng, domain) for domain in domains]
        for day in days[rng.choice([0, 0, 0, 1, 2, 3]) :]:
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2, 3])):
                if rng.random() < 0.4:
                    col_idx = rng.randrange(len(domains))
                    values[col_idx] = _random_choice_or_null(rng, domains[col_idx])
                rows.append((key, *values, day))
    return rows


def _generate_client_chains(rng: Random) -> list[tuple]:
    """Generate chains of clients linked alternately by a shared passport and a shared phone."""
    rows, null_fields = [], (None, None, None, None)
    for n, client_id in enumerate(map(str, rng.sample(range(100, 200), 30))):
        passport = f"p{n // 2}"
        phone = rng.choice([f"p{(n + 1) // 2}"] * 12 + [""])
        rows.append(
            (
                client_id,
                *null_fields,
                passport,
                None,
                phone,
                None,
                None,
                rng.choice(DAYS[1:]),
            )
        )
    return rows


def _generate_blacklist(rng: Random) -> list[tuple]:
    passports = [*PASSPORTS[:4], "p2", "p6", " p9", "", None]
    dates = [
        "29.02.24",
        "1.3.24",
        "03.03.24",
        "10.3.24",
        "31.12.68",
        "1.1.69",
        "30.02.24",
        None,
    ]
    random_entries = [
        (rng.choice(passports), rng.choice(dates), day)
        for day in DAYS[:-1]
        for _ in range(4)
    ]
    backdated_entries = [
        (passport, f"{entry_date:%d.%m.%y}", feed_date)
        for passport in rng.sample(PASSPORTS, 3)
        for entry_date, feed_date in zip(reversed(DAYS[:-1]), DAYS[1:-1])
    ]
    return random_entries + backdated_entries


def _generate_transactions(rng: Random) -> list[tuple]:
    start_times = [datetime(day.year, day.month, day.day) for day in DAYS]
    start_times += [
        datetime(2023, 2, 28),
        datetime(2024, 3, 2),
        datetime(2024, 3, 10, 2, 30),
    ]
    rows = []
    for _ in range(170):
        card = _random_choice_or_null(rng, [*CARDS, *[CARDS[0]] * 8, "unknown"])
        event_time = rng.choice(start_times) + timedelta(
            minutes=rng.choice([-200, -130, -61, -10, 0, 70, 700])
        )
        cents = rng.choice([250, 900, 70_000, 9_000_000])
        gaps = rng.choice([GAPS, GAPS[:8]])
        for remaining in reversed(range(rng.randint(1, 9))):
            event_time += timedelta(seconds=rng.choice(gaps))
            cents -= rng.choice([100] * 8 + [0, 1, -150])
            result = _random_choice_or_null(
                rng, ["REJECT" if remaining else "SUCCESS"] * 12 + ["SUCCESS", "reject"]
            )
            trans_id = _random_choice_or_null(rng, [f"{len(rows):04d}"] * 20 + ["0007"])
            txn_type = _random_choice_or_null(rng, ["PAYMENT", "REFUND"])
            fields = (
                card,
                txn_type,
                result,
                _random_choice_or_null(rng, [*TERMINALS, "t?"]),
            )
            on_time_date = min(
                (day for day in DAYS if day >= event_time.date()), default=DAYS[-1]
            )
            for decimal_separator in rng.choice([",", ",", ",", ".", ",.", ",,"]):
                amount = f"{cents / 100:.2f}".replace(".", decimal_separator)
                feed_date = rng.choice(DAYS) if rng.random() < 0.2 else on_time_date
                rows.append((trans_id, str(event_time), amount, *fields, feed_date))
    rows += [(rows[0][0], event_time, *rows[0][2:]) for event_time in BAD_TIMES]
    rows += [(*rows[1][:2], amount, *rows[1][3:]) for amount in BAD_AMOUNTS]
    return rows


def _generate_legacy_history(rng: Random) -> list[tuple]:
    start_times = [
        datetime(2024, 1, 31, 23, 59, 57) + timedelta(seconds=n) for n in range(9)
    ]
    rows = []
    for card in [*CARDS[:12], *map(str, range(150)), None]:
        for _ in range(rng.randint(1, 4)):
            start = rng.choice(start_times)
            end = rng.choice(
                [start + timedelta(seconds=n) for n in (-1, 0, 0, 1, 2, 5)]
                + [FAR_FUTURE_TIMESTAMP]
            )
            row = (
                card,
                _random_choice_or_null(rng, ACCOUNTS[:3]),
                rng.choice([0, 0, 1]),
                start,
                end,
            )
            rows += [row] * rng.choice([1] * 9 + [2])
    return rows


def _generate_inbox(rng: Random, transactions: list[tuple]) -> list[tuple]:
    def generate_transaction_file() -> str:
        col_order = rng.sample(range(7), 7)
        rows = [TRANSACTION_FEED.columns, *rng.choices(transactions, k=25)]
        lines = [
            ";".join(rng.choice(["{}", '"{}"']).format(row[n] or "") for n in col_order)
            for row in rows
        ]
        return rng.choice(["\n", "\r\n"]).join(
            [*lines, "", lines[0], lines[1] + ";", 'a"b', lines[2]]
        )

    def generate_content(feed: str) -> tuple[str | None, bytes | None]:
        if feed == "transactions":
            return generate_transaction_file(), None
        if feed == "terminals":
            rows = [
                (
                    _random_choice_or_null(rng, TERMINALS),
                    "POS",
                    _random_choice_or_null(rng, CITIES),
                    None,
                )
                for _ in range(5)
            ]
            return None, build_workbook([TERMINAL_SNAPSHOTS.columns[:-1], *rows])
        return None, build_workbook(
            [("date", "passport"), ("1.3.24", rng.choice(PASSPORTS))]
        )

    feed_extensions = {
        "transactions": ".txt",
        "terminals": ".xlsx",
        "passport_blacklist": ".xlsx",
    }
    rows = []
    for office in ("east", "west", "юг"):
        for day in DAYS[1:5]:
            archive_probability = rng.choice([0.2, 0.2, 0.2, 1.0])
            for feed, extension in feed_extensions.items():
                name = f"{feed}_{day:%d%m%Y}"
                path_probabilities = {
                    f"inbox/{name}{extension}": 0.93,
                    f"inbox/{name}_copy{extension}": 0.2,
                    f"inbox/{name}{extension}.tmp": 0.1,
                    f"inbox/old/{name}{extension}": 0.1,
                    f"inbox/{feed}_3002{day:%Y%d}{extension}": 0.1,
                    f"archive/{name}.backup": archive_probability,
                    f"archive/{name}(2).backup": 0.2,
                }
                arrived_at = datetime(2024, 3, rng.randint(1, 9))
                paths = [
                    path
                    for path, prob in path_probabilities.items()
                    if rng.random() < prob
                ]
                rows += [
                    (f"{office}/{path}", arrived_at, *generate_content(feed))
                    for path in paths
                ]
    return rows
