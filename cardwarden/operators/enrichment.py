"""Point-in-time enrichment of operations with account, client and terminal attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardwarden.functions.people import PERSON_COLUMNS
from cardwarden.operators.joins import (
    as_of_join,
    join_overlapping_versions,
    lookup_join,
)
from cardwarden.operators.skew import HotKeys


def card_owners(
    cards: DataFrame,
    accounts: DataFrame,
    clients: DataFrame,
    blacklist: DataFrame | None = None,
) -> DataFrame:
    """Join the card, account and client histories into validity periods per card.

    The dimensions are joined first, so the much larger fact table needs one join instead of three.
    Where an account or client has no active version, the columns that depend on it are null.
    ``known_since`` is the latest snapshot date contributing to the period. Passing ``blacklist``
    adds the ``with_blacklist_dates`` columns, which are looked up per client rather than per card.
    """
    period_columns = ("effective_from", "effective_to")
    active_cards = cards.filter("deleted_flg = 0").selectExpr(
        "card_num", "account_num", "feed_date AS card_feed", *period_columns
    )
    account_versions = accounts.selectExpr(
        "account_num",
        "IF(deleted_flg = 0, valid_to, NULL) AS valid_to",
        "IF(deleted_flg = 0, client, NULL) AS client",
        "feed_date AS account_feed",
        *period_columns,
    )
    owner_columns = ["client_id", "passport_valid_to", *PERSON_COLUMNS]
    if blacklist is not None:
        clients = with_blacklist_dates(
            clients.selectExpr("*", "passport_num AS passport"), blacklist
        )
        owner_columns += ["listed_from", "last_listing"]
    owner_sql = f"struct({', '.join(owner_columns)})"
    client_versions = clients.selectExpr(
        "client_id",
        f"IF(deleted_flg = 0, {owner_sql}, NULL) AS owner",
        "feed_date AS client_feed",
        *period_columns,
    )
    card_accounts = join_overlapping_versions(
        active_cards, account_versions, "account_num", "account_num"
    )
    return join_overlapping_versions(
        card_accounts, client_versions, "client", "client_id"
    ).selectExpr(
        "card_num",
        "account_num",
        "valid_to",
        "owner.*",
        "greatest(card_feed, account_feed, client_feed) AS known_since",
        *period_columns,
    )


def summarize_blacklist(blacklist: DataFrame) -> DataFrame:
    """Return the earliest entry date and latest feed date for each blacklisted passport."""
    return blacklist.groupBy(expr("passport_num AS passport")).agg(
        expr("min(entry_dt) AS listed_from"), expr("max(feed_date) AS last_listing")
    )


def with_blacklist_dates(df: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Add the ``summarize_blacklist`` columns, null where ``passport`` is not blacklisted."""
    return lookup_join(df, summarize_blacklist(blacklist), "passport")


def with_owner(operations: DataFrame, owners: DataFrame, hot: HotKeys) -> DataFrame:
    """Add the ``card_owners`` columns as of each operation's timestamp."""
    return as_of_join(operations, owners, "card_num", hot)


def with_terminal(
    operations: DataFrame, terminals: DataFrame, hot: HotKeys
) -> DataFrame:
    """Add the terminal's type and city as of each operation's timestamp."""
    active_terminals = terminals.filter("deleted_flg = 0").selectExpr(
        "terminal_id AS terminal",
        "terminal_type",
        "terminal_city",
        "effective_from",
        "effective_to",
    )
    return as_of_join(operations, active_terminals, "terminal", hot)
