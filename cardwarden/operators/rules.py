"""The four fraud rules.

1. An operation made with an expired or blacklisted passport.
2. An operation made under an expired account contract.
3. An operation in a different city from the card's previous one, within an hour of it.
4. A successful operation after three declines with decreasing amounts, within twenty minutes.

A passport or contract is already expired on its ``valid_to`` date. Rules 1 to 3 require a known
owner; amount probing (rule 4) is reported even if the owner is unknown.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from cardwarden.functions.measures import IS_REJECT, IS_SUCCESS
from cardwarden.functions.times import seconds_between
from cardwarden.operators.enrichment import with_owner
from cardwarden.operators.sequences import (
    Neighbour,
    neighbours_by_key,
    neighbours_by_slot,
    choose_slot_seconds,
    with_neighbours,
)
from cardwarden.operators.skew import HotKeys

CITY_LIMIT_SECONDS = 3600
PROBING_LIMIT_SECONDS = 1200

# Total ordering of a card's operations, so that those in the same second sort deterministically.
OPERATION_ORDER = (
    "trans_date",
    "trans_id",
    "amt",
    "oper_result",
    "oper_type",
    "terminal",
)

FINDING_COLUMNS = (
    "trans_id",
    "card_num",
    "trans_date AS event_dt",
    "passport",
    "fio",
    "phone",
)


@dataclass(frozen=True)
class Lookback:
    """The lag features that a rule needs from a card's earlier operations.

    ``value`` is the SQL expression to lag, aliased to the column that ``neighbours`` reference.
    ``measures`` are the SQL expressions derived from the lagged values.
    """

    value: str
    neighbours: Mapping[str, Neighbour]
    measures: tuple[str, ...]


# Adds ``previous_city`` and, if the city changed, ``move_seconds``. Requires ``terminal_city``
# and skips operations where it is null.
CITY_LOOKBACK = Lookback(
    "IF(terminal_city IS NULL, NULL, struct(terminal_city, trans_date)) AS visit",
    {"last_visit": Neighbour("visit", -1)},
    (
        "last_visit.terminal_city AS previous_city",
        f"""IF(card_num IS NOT NULL AND last_visit.terminal_city <> terminal_city,
            {seconds_between("last_visit.trans_date", "trans_date")}, NULL) AS move_seconds""",
    ),
)

# Adds the previous three operations as ``attempt_1`` (most recent) to ``attempt_3``. If they are
# declines with decreasing amounts that end in this success, ``probing_seconds`` is the duration.
PROBING_LOOKBACK = Lookback(
    f"struct(IF({IS_REJECT}, amt, NULL) AS refused_amt, trans_date) AS attempt",
    {f"attempt_{n}": Neighbour("attempt", -n) for n in (1, 2, 3)},
    (
        f"""IF(card_num IS NOT NULL AND {IS_SUCCESS}
            AND amt < attempt_1.refused_amt
            AND attempt_1.refused_amt < attempt_2.refused_amt
            AND attempt_2.refused_amt < attempt_3.refused_amt,
            {seconds_between("attempt_3.trans_date", "trans_date")}, NULL) AS probing_seconds""",
    ),
)


@dataclass(frozen=True)
class Rule:
    """A fraud rule: its reported event type, boolean flag column and SQL condition."""

    event_type: str
    flag: str
    condition: str
    lookback: Lookback | None = None


PASSPORT_RULE = Rule(
    "1",
    "passport_fraud",
    "to_date(trans_date) >= least(passport_valid_to, listed_from)",
)
ACCOUNT_RULE = Rule(
    "2", "account_fraud", "client_id IS NOT NULL AND to_date(trans_date) >= valid_to"
)


def city_rule(limit_seconds: int) -> Rule:
    condition = f"client_id IS NOT NULL AND move_seconds <= {limit_seconds}"
    return Rule("3", "city_fraud", condition, CITY_LOOKBACK)


def probing_rule(limit_seconds: int) -> Rule:
    return Rule(
        "4", "amount_probing", f"probing_seconds <= {limit_seconds}", PROBING_LOOKBACK
    )


CITY_RULE = city_rule(CITY_LIMIT_SECONDS)
PROBING_RULE = probing_rule(PROBING_LIMIT_SECONDS)
ALL_RULES = (PASSPORT_RULE, ACCOUNT_RULE, CITY_RULE, PROBING_RULE)


def with_card_context(
    operations: DataFrame, lookback: Lookback, hot: HotKeys
) -> DataFrame:
    """Add lookback columns derived from earlier operations on the same card."""
    return _with_lookback_measures(
        operations, [lookback], partial(with_neighbours, hot=hot)
    )


def flag_operations(
    operations: DataFrame, owners: DataFrame, rules: Collection[Rule], hot: HotKeys
) -> DataFrame:
    """Enrich each operation with its owner and one violation flag per rule.

    A flag is true for a violation and false or null otherwise. The city rule requires
    ``terminal_city`` on the operations, and the passport rule requires ``listed_from`` on the
    owners. For non-hot cards, both sequence rule windows and the owner join share one shuffle.
    """
    lookbacks = [rule.lookback for rule in rules if rule.lookback]

    def enrich_regular_cards(df: DataFrame) -> DataFrame:
        return with_owner(
            _with_lookback_measures(df, lookbacks, neighbours_by_key), owners, HotKeys()
        )

    def enrich_hot_cards(df: DataFrame) -> DataFrame:
        find_neighbours = partial(
            neighbours_by_slot, slot_seconds=choose_slot_seconds(hot), has_ties=False
        )
        with_measures = _with_lookback_measures(df, lookbacks, find_neighbours)
        if "card_num" in hot.crowded:
            return with_owner(with_measures, owners, hot)
        # Safe to broadcast: all hot cards are listed, and each has at most one period per snapshot.
        return with_owner(
            with_measures, broadcast(owners.filter(hot.is_hot("card_num"))), HotKeys()
        )

    if lookbacks:
        enriched = hot.apart(
            operations, "card_num", enrich_regular_cards, enrich_hot_cards
        )
    else:
        enriched = with_owner(operations, owners, hot)
    return enriched.selectExpr(
        "*", *[f"{rule.condition} AS {rule.flag}" for rule in rules]
    )


def any_violation_sql(rules: Collection[Rule]) -> str:
    """Build a SQL predicate matching operations that violate at least one of the rules."""
    return f"({' OR '.join(rule.flag for rule in rules)})"


def violated_rules_sql(rules: Collection[Rule]) -> str:
    """Build SQL for the array of event types of the rules that an operation violates."""
    event_types = ", ".join(
        f"IF({rule.flag}, '{rule.event_type}', NULL)" for rule in rules
    )
    return f"array_compact(array({event_types}))"


def findings(flagged: DataFrame, rules: Collection[Rule]) -> DataFrame:
    """Return one row per operation and violated rule."""
    event_type = f"explode({violated_rules_sql(rules)}) AS event_type"
    return flagged.filter(any_violation_sql(rules)).selectExpr(
        *FINDING_COLUMNS, event_type
    )


def _with_lookback_measures(
    operations: DataFrame,
    lookbacks: Collection[Lookback],
    find_neighbours: Callable[..., DataFrame],
) -> DataFrame:
    neighbours = {
        name: neighbour
        for lookback in lookbacks
        for name, neighbour in lookback.neighbours.items()
    }
    prepared = operations.selectExpr("*", *[lookback.value for lookback in lookbacks])
    lagged = find_neighbours(prepared, "card_num", OPERATION_ORDER, neighbours)
    return lagged.selectExpr(
        "*", *[sql for lookback in lookbacks for sql in lookback.measures]
    )
