"""Load additional transactions for already processed dates, such as repaired quarantine rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cardwarden.operators import staging
from cardwarden.operators.joins import lookup_join
from cardwarden.operators.rules import ALL_RULES, any_violation_sql, violated_rules_sql
from cardwarden.operators.spans import active_hours
from cardwarden.plans.daily import run_pending_days
from cardwarden.plans.recheck import star_around
from cardwarden.plans.report import update_report
from cardwarden.plans.star import StoredStar
from cardwarden.plans.steps import append_operations, read_duplicate_candidates
from cardwarden.schemas import (
    FRAUD_REPORT,
    OPERATION_KEY,
    TRANSACTION_FEED,
    quarantine_table,
)
from cardwarden.sources.feeds import Feeds
from cardwarden.storage.scratch import materialize
from cardwarden.storage.warehouse import Load, Warehouse

QUARANTINE = quarantine_table(TRANSACTION_FEED)

# Unambiguous format errors: day-first dates, a "T" separator, a rouble suffix, spaces in amounts.
DAY_FIRST_DATE_PATTERN = r"\A([0-9]{2})\.([0-9]{2})\.([0-9]{4})"
ROUBLE_SUFFIX_PATTERN = r"р\.\z"
REPAIR_EXPRESSIONS = {
    "transaction_date": f"""regexp_replace(replace(transaction_date, 'T', ' '),
        r'{DAY_FIRST_DATE_PATTERN}', '$3-$2-$1')""",
    "amount": f"replace(regexp_replace(amount, r'{ROUBLE_SUFFIX_PATTERN}', ''), ' ', '')",
}


def load_redelivery(warehouse: Warehouse, raw: DataFrame) -> None:
    """Load raw transaction rows for any date and add the resulting findings to the report.

    The load is idempotent and never modifies existing rows.
    """
    with warehouse.load() as load:
        load.append(
            QUARANTINE,
            staging.refused_transactions(raw).exceptAll(load.read(QUARANTINE)),
        )
        _load_and_report(load, raw)


def mend_quarantine(warehouse: Warehouse) -> DataFrame:
    """Repair and load quarantined rows, leaving only the unrepairable ones in quarantine.

    Returns one row per quarantined row with its ``outcome`` (``refused``, ``known`` or ``loaded``)
    and the ``event_types`` of the rules that its operation now violates.
    """
    with warehouse.load() as load:
        quarantined_rows = load.read(QUARANTINE).selectExpr(
            "struct(*) AS original", *TRANSACTION_FEED.columns
        )
        repaired_rows = quarantined_rows.withColumns(
            {column: expr(sql) for column, sql in REPAIR_EXPRESSIONS.items()}
        )
        rejected_rows = staging.refused_transactions(repaired_rows).select("original.*")
        load.replace(QUARANTINE, rejected_rows)
        _load_and_report(load, repaired_rows)

    rejected_outcomes = rejected_rows.selectExpr(
        "transaction_id AS trans_id", "card_num", "feed_date", "'refused' AS outcome"
    )
    valid_outcomes = _classify_outcomes(load, staging.valid_transactions(repaired_rows))
    return valid_outcomes.unionByName(rejected_outcomes, allowMissingColumns=True)


def reprocess_quarantine(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the pending days, then repair and load quarantined rows; return each row's outcome."""
    warehouse = Warehouse(spark, warehouse_dir)
    run_pending_days(warehouse, Feeds(spark, data_dir))
    return mend_quarantine(warehouse)


def _load_and_report(load: Load, raw: DataFrame) -> None:
    append_operations(load, staging.valid_transactions(raw))
    update_report(load, None, max(load.loaded_dates(FRAUD_REPORT), default=None))


def _classify_outcomes(load: Load, operations: DataFrame) -> DataFrame:
    join_key_sql = f"struct({', '.join(OPERATION_KEY)}) AS operation"
    existing_keys = read_duplicate_candidates(load.before, operations).selectExpr(
        join_key_sql, "'known' AS outcome"
    )
    card_hours = materialize(active_hours(operations, "card_num"))
    star, _ = star_around(
        load, card_hours, owners=StoredStar(load).owners_of(card_hours)
    )
    flagged = star.flagged(ALL_RULES).filter(any_violation_sql(ALL_RULES))
    violations = flagged.selectExpr(
        join_key_sql, f"{violated_rules_sql(ALL_RULES)} AS broken"
    )
    keyed_rows = operations.selectExpr("*", join_key_sql)
    return lookup_join(
        lookup_join(keyed_rows, existing_keys, "operation"), violations, "operation"
    ).selectExpr(
        "trans_id",
        "card_num",
        "feed_date",
        "coalesce(outcome, 'loaded') AS outcome",
        "trans_date",
        "amt",
        "nullif(array_join(broken, ','), '') AS event_types",
    )
