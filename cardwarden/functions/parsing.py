"""Strict parsers for feed string columns. Invalid values never raise, and input is not trimmed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Accepted formats: yyyy-MM-dd HH:mm:ss, amounts with a decimal comma or point, d.M.yy, ddMMyyyy.
TIME_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
AMOUNT_PATTERN = r"\A-?[0-9]{1,8}(?:[.,][0-9]{1,2})?\z"
SHORT_DATE_PATTERN = r"\A([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{2})\z"
COMPACT_DATE_PATTERN = r"\A([0-9]{2})([0-9]{2})((?!0000)[0-9]{4})\z"

# Two-digit years at or above this value are parsed as 19xx.
TWO_DIGIT_YEAR_PIVOT = "69"


def is_valid_timestamp(column: str) -> Column:
    """Check whether the string is a valid timestamp in the accepted format."""
    return expr(
        f"IF({column} RLIKE r'{TIME_PATTERN}', "
        f"try_cast({column} AS timestamp_ntz) IS NOT NULL, false)"
    )


def is_valid_amount(column: str) -> Column:
    """Whether the text is an amount that ``decimal(10,2)`` holds exactly."""
    return expr(f"coalesce({column} RLIKE r'{AMOUNT_PATTERN}', false)")


def parse_timestamp(column: str) -> Column:
    """Parse a string that passed ``is_valid_timestamp``, ignoring the session time zone."""
    return expr(f"try_cast({column} AS timestamp_ntz)")


def parse_amount(column: str) -> Column:
    """Parse a string that passed ``is_valid_amount`` into an exact decimal."""
    return expr(f"try_cast(replace({column}, ',', '.') AS decimal(10,2))")


def parse_short_date(column: str) -> Column:
    """Parse a ``d.M.yy`` date, returning null for other formats and invalid dates."""
    century = f"IF(right({column}, 2) >= '{TWO_DIGIT_YEAR_PIVOT}', '19', '20')"
    return _parse_day_month_year(column, SHORT_DATE_PATTERN, century)


def parse_compact_date(column: str) -> Column:
    """Parse a ``ddMMyyyy`` date, returning null for other formats and invalid dates."""
    return _parse_day_month_year(column, COMPACT_DATE_PATTERN, "''")


def _parse_day_month_year(column: str, pattern: str, century: str) -> Column:
    iso_date = f"concat({century}, regexp_replace({column}, r'{pattern}', '$3-$2-$1'))"
    return expr(f"IF({column} RLIKE r'{pattern}', try_cast({iso_date} AS date), NULL)")
