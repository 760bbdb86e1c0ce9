"""Date and timestamp helpers that are independent of the session time zone.

Helpers that return strings build SQL fragments for ``selectExpr``, ``where`` and ``expr``.
"""

from __future__ import annotations

import re
from datetime import date

HOUR = 3600
DAY = 24 * HOUR

# Accepted business date formats: ddMMyyyy, dd.MM.yyyy and dd/MM/yyyy.
BUSINESS_DATE_PATTERN = re.compile(r"([0-9]{2})([./]?)([0-9]{2})\2([0-9]{4})")


def parse_business_date(text: str) -> date:
    """Parse a business date, raising ``ValueError`` for an unsupported format or invalid date."""
    match = BUSINESS_DATE_PATTERN.fullmatch(text)
    if match is None:
        raise ValueError(f"{text!r} is not written ddMMyyyy, dd.MM.yyyy or dd/MM/yyyy")
    day, _, month, year = match.groups()
    try:
        return date(int(year), int(month), int(day))
    except ValueError as error:
        raise ValueError(f"{text!r} is not a real date: {error}") from None


def date_literal(day: date | None) -> str:
    return f"DATE '{day}'" if day else "CAST(NULL AS date)"


def start_of_day(day: date | str) -> str:
    """Return a SQL timestamp literal for 00:00:00 on ``day``."""
    return f"TIMESTAMP_NTZ '{day} 00:00:00'"


def seconds_between(start: str, end: str) -> str:
    return f"(unix_timestamp({end}) - unix_timestamp({start}))"


def time_bucket(timestamp: str, bucket_seconds: int) -> str:
    """Return SQL for the index of the fixed-width time bucket containing ``timestamp``."""
    return f"floor(unix_timestamp({timestamp}) / {bucket_seconds})"
