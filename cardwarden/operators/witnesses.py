"""Find a client's recent transactions with a different card and city, without a pairwise join.

An event is a distinct ``client_id``, ``card_num``, ``terminal_city`` and ``event_dt`` with its
transaction ``count``. Its witnesses are the client's transactions, up to and including that
second, that differ from it in both card and city.

Rows are partitioned by client and hourly slot, and every window sees at most five rows per second.
The slot length therefore bounds the work per task, even for a company with a million cards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from cardwarden.functions.times import HOUR
from cardwarden.operators.joins import lookup_join
from cardwarden.operators.sequences import rolling_sum_sql, with_overlapping_slots
from cardwarden.operators.skew import get_hot_key_threshold
from cardwarden.storage.scratch import materialize

CARD, CITY = "card_num", "terminal_city"
OPPOSITE = {CARD: CITY, CITY: CARD}
SLOT_KEYS = ["client_id", "slot"]
SECOND_KEYS = [*SLOT_KEYS, "second"]
PARTITION_BY_CLIENT_SLOT = "PARTITION BY client_id, slot"
WINDOW_ORDER = "ORDER BY second, card_num, terminal_city"


def filter_witness_candidates(
    transactions: DataFrame, window_seconds: int
) -> DataFrame:
    """Prefilter materialized ``transactions``, dropping most that neither have nor are a witness.

    A candidate needs a different card and a different city within ``window_seconds``, both before
    it or both after it. A single window partitioned by client checks this. Hot clients, which have
    too many rows for one task, bypass the filter.
    """
    client_counts = transactions.groupBy("client_id").count()
    hot_clients = broadcast(
        client_counts.filter(f"count >= {get_hot_key_threshold(transactions)}").select(
            "client_id"
        )
    )
    window = f"OVER (PARTITION BY client_id {WINDOW_ORDER})"
    rows = transactions.join(hot_clients, "client_id", "left_anti")
    rows = rows.selectExpr("*", "unix_timestamp(event_dt) AS second").selectExpr(
        "*",
        f"lag(second) {window} AS previous",
        *[f"lag({column}) {window} <> {column} AS new_{column}" for column in OPPOSITE],
    )
    before_sql = ", ".join(
        f"max(IF(new_{column}, previous, NULL)) {window}" for column in OPPOSITE
    )
    after_sql = ", ".join(
        f"lead(IF(new_{column}, second, NULL)) IGNORE NULLS {window}"
        for column in OPPOSITE
    )
    with_neighbors = rows.selectExpr(
        "*", f"array({before_sql}) AS before", f"array({after_sql}) AS after"
    )
    is_within_window = " OR ".join(
        " AND ".join(
            f"abs({direction}[{i}] - second) <= {window_seconds}"
            for i in range(len(OPPOSITE))
        )
        for direction in ("before", "after")
    )
    candidates = with_neighbors.filter(is_within_window).select(transactions.columns)
    return candidates.unionByName(
        transactions.join(hot_clients, "client_id", "left_semi")
    )


def count_witnesses(events: DataFrame, window_seconds: int) -> DataFrame:
    """Return events that have ``witnesses`` in the window, with ``gap_seconds`` since the latest.

    The count uses inclusion-exclusion: all transactions, minus those with the same card, minus
    those with the same city, plus those with the same card and city.
    """
    slotted_events = with_overlapping_slots(
        events, "event_dt", window_seconds, slot_seconds=HOUR
    )
    has_multiple_values = " AND ".join(
        f"min({column}) < max({column})" for column in OPPOSITE
    )
    candidate_slots = (
        slotted_events.groupBy(SLOT_KEYS)
        .agg(expr(f"{has_multiple_values} AS varied"))
        .filter("varied")
    )
    candidates = materialize(
        lookup_join(slotted_events, candidate_slots, SLOT_KEYS, "left_semi")
    )

    rows = candidates.filter("NOT is_copy")
    for suffix, group_keys in {
        "any": [],
        "card": [CARD],
        "city": [CITY],
        "both": [CARD, CITY],
    }.items():
        counts_per_second = candidates.groupBy(*SECOND_KEYS, *group_keys).agg(
            expr("sum(count) AS count")
        )
        rolling_count_sql = rolling_sum_sql(
            "count", [*SLOT_KEYS, *group_keys], window_seconds
        )
        totals = counts_per_second.selectExpr(
            *SECOND_KEYS, *group_keys, f"{rolling_count_sql} AS same_{suffix}"
        )
        rows = lookup_join(rows, totals, [*SECOND_KEYS, *group_keys], "inner")

    latest_witness_cases = " ".join(
        f"""WHEN {column} = last_{column} THEN IF(other_{column}.{opposite} <> {opposite},
            other_{column}.second, beyond_{column})"""
        for column, opposite in OPPOSITE.items()
    )
    witness_counts = rows.selectExpr(
        "*", "same_any - same_card - same_city + same_both AS witnesses"
    )
    return lookup_join(
        witness_counts.filter("witnesses > 0"),
        _build_witness_state(candidates),
        SECOND_KEYS,
        "inner",
    ).selectExpr(
        *events.drop("count").columns,
        "witnesses",
        f"second - CASE {latest_witness_cases} ELSE second END AS gap_seconds",
    )


def _build_witness_state(rows: DataFrame) -> DataFrame:
    """Build the per-second state needed to look up the latest witness for any card and city.

    For card C and city Y, the latest witness is the last row of that second, unless it has card C.
    Then it is the nearest earlier row with a different card, unless that row has city Y. Then it
    is the nearest row with neither C nor Y: a second hop (to a different city) and a third (to a
    different card) each either find it or reach C or Y again. If both fail, the search reduces to
    the same search from the row at the second hop, so that row's result is forward-filled. If the
    last row has city Y instead, the same logic applies with card and city swapped.
    """
    linked_rows = _select_representative_rows(rows).selectExpr(
        "*", *[f"0 AS other_{column}" for column in OPPOSITE]
    )
    for _ in range(3):
        linked_rows = _with_predecessor_pointers(linked_rows)

    def fallback_witness_sql(column: str, opposite: str) -> str:
        pointer = f"other_{column}"
        witness_time_sql = f"""CASE WHEN {pointer}.next.{column} <> {column} THEN {pointer}.next.second
            WHEN {pointer}.next.next.{opposite} <> {pointer}.{opposite} THEN {pointer}.next.next.second END"""
        return f"max({witness_time_sql}) OVER ({PARTITION_BY_CLIENT_SLOT}, {column}, {pointer}.{opposite} {WINDOW_ORDER})"

    state = linked_rows.selectExpr(
        "*",
        f"lead(second) OVER ({PARTITION_BY_CLIENT_SLOT} {WINDOW_ORDER}) <=> second AS is_followed",
        *[
            f"{fallback_witness_sql(column, opposite)} AS beyond_{column}"
            for column, opposite in OPPOSITE.items()
        ],
    )
    renames = {column: f"last_{column}" for column in OPPOSITE}
    return state.filter("NOT is_followed").withColumnsRenamed(renames)


def _select_representative_rows(rows: DataFrame) -> DataFrame:
    """Reduce each second to at most five rows that contain a witness whenever the full set does.

    Keeping two cities per card and then two cities' worth of cards (two per city) is sufficient.
    Any given card and city exclude at most four of the remaining rows.
    """
    for column, opposite in OPPOSITE.items():
        min_max_values = expr(
            f"explode(array_distinct(array(min({opposite}), max({opposite}))))"
        )
        rows = rows.groupBy(*SECOND_KEYS, column).agg(min_max_values.alias(opposite))
    row_number_sql = f"row_number() OVER ({PARTITION_BY_CLIENT_SLOT}, second ORDER BY {CARD}, {CITY}) AS place"
    return rows.selectExpr("*", row_number_sql).filter("place <= 5").drop("place")


def _with_predecessor_pointers(rows: DataFrame) -> DataFrame:
    """Add pointers to the nearest earlier rows with a different card and with a different city.

    Each pointer nests the target row's pointer for the opposite column as ``next``.
    """
    window = f"OVER ({PARTITION_BY_CLIENT_SLOT} {WINDOW_ORDER})"
    change_point_exprs = [f"""IF(lag({column}) {window} <> {column},
            lag(struct(second, {opposite}, other_{opposite} AS next)) {window}, NULL)
        AS other_{column}""" for column, opposite in OPPOSITE.items()]
    forward_fill_exprs = [
        f"last(other_{column}, true) {window} AS other_{column}" for column in OPPOSITE
    ]
    return rows.selectExpr(*SECOND_KEYS, CARD, CITY, *change_point_exprs).selectExpr(
        *SECOND_KEYS, CARD, CITY, *forward_fill_exprs
    )
