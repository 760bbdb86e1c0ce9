"""The four fraud rules exactly as implemented in the legacy SQL, for reproducing its reports.

The legacy rules ignore effective dates: they join every version of a card, account or terminal,
including tombstones, so the joins fan out and duplicate findings. Each function documents any
other differences from the intended rule in ``operators.rules``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cardwarden.functions.measures import IS_SUCCESS
from cardwarden.functions.people import PERSON_COLUMNS
from cardwarden.functions.times import date_literal, seconds_between
from cardwarden.operators.enrichment import with_blacklist_dates
from cardwarden.operators.history import live_now
from cardwarden.operators.joins import (
    join_operations,
    lookup_join,
    union_all,
    add_unmatched_parents,
)
from cardwarden.operators.rules import (
    ALL_RULES,
    PROBING_LOOKBACK,
    FINDING_COLUMNS,
    PROBING_LIMIT_SECONDS,
    with_card_context,
)
from cardwarden.operators.sieve import thinned_to
from cardwarden.operators.skew import HotKeys
from cardwarden.plans.star import StarSchema, open_star, open_stored_star
from cardwarden.schemas import DIMENSIONS, MASTER_DIMENSIONS
from cardwarden.storage.scratch import materialize


def detect_passport_fraud(star: StarSchema, clients_df: DataFrame) -> DataFrame:
    """Flag transactions where the passport is expired on the report date or was ever blacklisted.

    Transactions that predate the expiry or blacklisting are included.
    """
    cards_df, accounts_df, _ = star.histories(MASTER_DIMENSIONS)
    client_details_df = clients_df.selectExpr(
        "client_id AS client", "passport_valid_to", *PERSON_COLUMNS
    )
    flagged_clients_df = with_blacklist_dates(
        client_details_df, star.blacklist()
    ).filter(
        f"passport_valid_to <= {date_literal(star.today())} OR listed_from IS NOT NULL"
    )
    flagged_accounts_df = lookup_join(
        accounts_df.select("account_num", "client"),
        flagged_clients_df,
        "client",
        "inner",
    )
    flagged_cards_df = lookup_join(
        _select_card_account_keys(cards_df), flagged_accounts_df, "account_num", "inner"
    )
    findings_df = _join_operations(flagged_cards_df, star)
    return findings_df.selectExpr(*FINDING_COLUMNS, "'1' AS event_type")


def detect_account_fraud(star: StarSchema, clients_df: DataFrame) -> DataFrame:
    """Flag all transactions on accounts whose contract has expired as of the report date.

    Accounts without cards and cards without transactions produce findings with a null event time.
    """
    cards_df, accounts_df, _ = star.histories(MASTER_DIMENSIONS)
    expired_accounts_df = accounts_df.filter(
        f"valid_to <= {date_literal(star.today())}"
    )
    client_details_df = clients_df.selectExpr("client_id AS client", *PERSON_COLUMNS)
    flagged_accounts_df = lookup_join(
        expired_accounts_df.select("account_num", "client"),
        client_details_df,
        "client",
        "inner",
    )
    card_keys_df = _select_card_account_keys(cards_df)
    transactions_df = star.operations()
    flagged_cards_df = lookup_join(
        card_keys_df, flagged_accounts_df, "account_num", "inner"
    )
    account_cards_df = add_unmatched_parents(
        flagged_cards_df, flagged_accounts_df, card_keys_df, "account_num"
    )
    flagged_transactions_df = _join_operations(flagged_cards_df, star)
    findings_df = add_unmatched_parents(
        flagged_transactions_df, account_cards_df, transactions_df, "card_num"
    )
    return findings_df.selectExpr(*FINDING_COLUMNS, "'2' AS event_type")


def detect_city_fraud(star: StarSchema) -> DataFrame:
    """Return one finding per card used in multiple cities, with no time limit.

    The event is the card's second row after joining each transaction to every version of its
    terminal, so the first transaction is reported if its terminal has multiple versions.
    """
    *_, terminal_history_df = star.histories(DIMENSIONS)
    terminals_df = terminal_history_df.groupBy(expr("terminal_id AS terminal")).agg(
        expr("count(*) AS versions"),
        expr("min(terminal_city) AS lowest_city"),
        expr("max(terminal_city) AS highest_city"),
    )
    card_transactions_df = star.operations().filter("card_num IS NOT NULL")
    # Spark also applies the row_number limit before the shuffle, which keeps hot keys cheap.
    earliest_transactions_df = (
        join_operations(card_transactions_df, terminals_df, "terminal", star.hot())
        .selectExpr(
            "*",
            """row_number() OVER (PARTITION BY card_num, lowest_city, highest_city
                ORDER BY trans_date) AS visit""",
        )
        .filter("visit <= 2")
    )
    timestamps_sql = (
        "flatten(collect_list(array_repeat(trans_date, int(least(versions, 2)))))"
    )
    multi_city_cards_df = (
        earliest_transactions_df.groupBy("card_num")
        .agg(
            expr("min(lowest_city) <> max(highest_city) AS travelled"),
            expr(f"get(sort_array({timestamps_sql}), 1) AS event_dt"),
        )
        .filter("travelled")
    )
    cardholders_df = (
        _join_card_dimensions(star, "inner")
        .groupBy("card_num")
        .agg(expr("max(struct(passport, fio, phone)) AS person"))
    )
    return multi_city_cards_df.join(cardholders_df, "card_num").selectExpr(
        "card_num", "event_dt", "person.*", "'3' AS event_type"
    )


def find_probing_successes(transactions_df: DataFrame, hot: HotKeys) -> DataFrame:
    """Find successes after three rejections within 20 minutes, using the legacy amount check.

    The chained comparison compares each 0 or 1 result with the next amount, so it does not verify
    that amounts decrease. Transactions with a null card number form a single sequence.
    """
    context_df = with_card_context(transactions_df, PROBING_LOOKBACK, hot)
    return context_df.filter(
        f"""{IS_SUCCESS}
        AND int(int(amt < attempt_3.refused_amt) < attempt_2.refused_amt) < attempt_1.refused_amt
        AND {seconds_between("attempt_3.trans_date", "trans_date")} <= {PROBING_LIMIT_SECONDS}"""
    )


def detect_probing_fraud(
    star: StarSchema, successes_df: DataFrame | None = None
) -> DataFrame:
    """Join probing successes, optionally precomputed, to all owners of each card."""
    if successes_df is None:
        successes_df = find_probing_successes(star.operations(), star.hot())
    findings_df = lookup_join(
        successes_df, _join_card_dimensions(star, "left"), "card_num"
    )
    return findings_df.selectExpr(*FINDING_COLUMNS, "'4' AS event_type")


def apply_legacy_rules(
    star: StarSchema, clients_df: DataFrame, successes_df: DataFrame | None = None
) -> DataFrame:
    """Union the four legacy rules' findings; ``clients_df`` is the current client dimension."""
    findings_dfs = [
        detect_passport_fraud(star, clients_df),
        detect_account_fraud(star, clients_df),
        detect_city_fraud(star),
        detect_probing_fraud(star, successes_df),
    ]
    return union_all(df.drop("trans_id") for df in findings_dfs)


def detect_passport_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run legacy rule 1: all transactions of clients with expired or ever-blacklisted passports."""
    star = open_star(spark, data_dir)
    return detect_passport_fraud(star, _get_current_clients(star))


def detect_account_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run legacy rule 2: expired contracts, including accounts without transactions."""
    star = open_star(spark, data_dir)
    return detect_account_fraud(star, _get_current_clients(star))


def detect_city_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run legacy rule 3: one finding per card ever used in multiple cities."""
    return detect_city_fraud(open_star(spark, data_dir))


def detect_probing_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run legacy rule 4: three rejections then a success, whether or not amounts decrease."""
    return detect_probing_fraud(open_star(spark, data_dir))


def compare_rule_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shared, intended-only and legacy-only event times per rule and card."""
    star = open_stored_star(spark, data_dir)
    event_key = ("event_type", "card_num", "event_dt")
    prefiltered_star = star.screened()
    intended_df = prefiltered_star.findings(ALL_RULES).selectExpr(
        *event_key, "true AS intended"
    )
    # Legacy probing also requires three rejections in 20 minutes, so the prefilter keeps its cards.
    successes_df = find_probing_successes(
        prefiltered_star.operations(), prefiltered_star.hot()
    )
    legacy_df = apply_legacy_rules(star, _get_current_clients(star), successes_df)
    events_df = (
        intended_df.unionByName(legacy_df.selectExpr(*event_key, "false AS intended"))
        .filter("card_num IS NOT NULL AND event_dt IS NOT NULL")
        .groupBy(*event_key)
        .agg(expr("max(intended) AS intended"), expr("NOT min(intended) AS older"))
    )
    return events_df.groupBy("event_type", "card_num").agg(
        expr("count_if(intended AND older) AS in_both"),
        expr("count_if(NOT older) AS only_intended"),
        expr("count_if(NOT intended) AS only_as_written"),
    )


def _join_operations(cards_df: DataFrame, star: StarSchema) -> DataFrame:
    """Join cards to their transactions, prefiltering to avoid shuffling rows for other cards."""
    cards_df = materialize(cards_df)
    transactions_df = thinned_to(star.operations(), cards_df, "card_num", materialize)
    return join_operations(transactions_df, cards_df, "card_num", star.hot())


def _get_current_clients(star: StarSchema) -> DataFrame:
    *_, clients_df = star.histories(MASTER_DIMENSIONS)
    return live_now(clients_df)


def _select_card_account_keys(cards_df: DataFrame) -> DataFrame:
    return cards_df.select("card_num", "account_num")


def _join_card_dimensions(star: StarSchema, how: str) -> DataFrame:
    """Join all card, account and client versions, ignoring effective dates."""
    cards_df, accounts_df, clients_df = star.histories(MASTER_DIMENSIONS)
    card_accounts_df = lookup_join(
        _select_card_account_keys(cards_df),
        accounts_df.select("account_num", "client"),
        "account_num",
        how,
    )
    return lookup_join(
        card_accounts_df,
        clients_df.selectExpr("client_id AS client", *PERSON_COLUMNS),
        "client",
        how,
    )
