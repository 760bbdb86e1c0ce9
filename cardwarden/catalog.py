"""Registry of jobs and streams. A job takes a session and a directory and returns a DataFrame."""

from cardwarden.analytics.activity import card_velocity, probing_chain_details
from cardwarden.analytics.clients import (
    card_ownership_timeline,
    client_attribute_changes,
    client_portfolio_as_of,
    expiry_watchlist,
)
from cardwarden.analytics.estimates import (
    approx_active_cards,
    approx_amount_quantiles,
    approx_blacklist_screen,
    approx_heavy_keys,
)
from cardwarden.analytics.findings import (
    client_fraud_cases,
    fraud_daily_summary,
    rule_threshold_sweep,
    top_fraud_terminals,
    turnover_by_city,
)
from cardwarden.analytics.networks import (
    blacklist_distance,
    fraud_card_terminal_groups,
    identity_rings,
    propagate_fraud_risk,
)
from cardwarden.analytics.travel import (
    city_transitions,
    client_city_conflicts,
    multi_city_cards,
)
from cardwarden.learning.classifier import fraud_classifier
from cardwarden.learning.labels import rule_precision_recall
from cardwarden.learning.outliers import amount_outliers
from cardwarden.learning.segments import card_behaviour_segments
from cardwarden.learning.sequences import unusual_sequence_scores
from cardwarden.legacy.daily import daily_run_as_written, report_append_as_written
from cardwarden.legacy.loads import (
    compare_history_versions,
    fact_append_as_written,
    scd1_matches_as_written,
    scd2_clients_as_written,
)
from cardwarden.legacy.rules import (
    compare_rule_versions,
    detect_account_as_written,
    detect_city_as_written,
    detect_passport_as_written,
    detect_probing_as_written,
)
from cardwarden.legacy.stored_history import (
    active_card_view,
    audit_history_integrity,
    merge_into_stored_history,
    repair_history_periods,
)
from cardwarden.plans.daily import (
    daily_fraud_run,
    daily_run_restart,
    run_for_given_date,
    warehouse_backfill,
)
from cardwarden.plans.detection import (
    detect_account_fraud,
    detect_amount_probing,
    detect_city_fraud,
    detect_passport_fraud,
    enrich_transactions,
)
from cardwarden.plans.ingest import (
    ingest_blacklist_workbooks,
    ingest_terminal_workbooks,
    ingest_transaction_files,
)
from cardwarden.plans.loads import (
    dimension_change_feed,
    load_blacklist_fact,
    load_transaction_fact,
    scd1_merge_accounts,
    scd1_merge_cards,
    scd1_merge_clients,
    scd2_accounts,
    scd2_cards,
    scd2_clients,
    scd2_late_snapshot,
    scd2_terminals,
)
from cardwarden.plans.office_terminals import office_terminal_history
from cardwarden.plans.offices import (
    inbox_archive_plan,
    inbox_fraud_report,
    inbox_late_deliveries,
    inbox_pending_batches,
)
from cardwarden.plans.redelivery import reprocess_quarantine
from cardwarden.plans.report import build_fraud_report
from cardwarden.plans.staging import (
    quarantine_transactions,
    stage_blacklist,
    stage_snapshots,
    stage_transactions,
)
from cardwarden.quality.corrections import report_corrections
from cardwarden.quality.deliveries import (
    blacklist_dropped_entries,
    profile_feed_columns,
    reconcile_transaction_load,
)
from cardwarden.quality.duplicates import duplicate_client_pairs
from cardwarden.quality.facts import (
    conflicting_resends,
    late_arrival_profile,
    orphan_references,
)
from cardwarden.streaming.alerts import (
    BURST_STREAM,
    CITY_STREAM,
    PROBING_STREAM,
    REPORT_STREAM,
    stream_amount_probing,
    stream_city_fraud,
    stream_fraud_report,
    stream_terminal_reject_bursts,
)
from cardwarden.streaming.blacklist import BLACKLIST_STREAM, stream_blacklist_hits
from cardwarden.streaming.facts import FACT_STREAM, stream_transaction_fact
from cardwarden.streaming.inbox import INBOX_STREAM, stream_inbox_files
from cardwarden.streaming.live import LIVE_STREAM, stream_live_warehouse
from cardwarden.streaming.sessions import SESSION_STREAM, stream_card_sessions
from cardwarden.streaming.snapshots import TERMINAL_STREAM, stream_terminal_history

_JOBS = (
    # Warehouse loads, fraud rules and the fraud report.
    daily_fraud_run,
    daily_run_restart,
    run_for_given_date,
    warehouse_backfill,
    build_fraud_report,
    enrich_transactions,
    detect_passport_fraud,
    detect_account_fraud,
    detect_city_fraud,
    detect_amount_probing,
    inbox_pending_batches,
    inbox_fraud_report,
    inbox_archive_plan,
    inbox_late_deliveries,
    office_terminal_history,
    reprocess_quarantine,
    ingest_transaction_files,
    ingest_terminal_workbooks,
    ingest_blacklist_workbooks,
    stage_transactions,
    quarantine_transactions,
    stage_blacklist,
    stage_snapshots,
    load_transaction_fact,
    load_blacklist_fact,
    scd1_merge_cards,
    scd1_merge_accounts,
    scd1_merge_clients,
    scd2_cards,
    scd2_accounts,
    scd2_clients,
    scd2_terminals,
    dimension_change_feed,
    scd2_late_snapshot,
    # Migration from the legacy loader.
    daily_run_as_written,
    report_append_as_written,
    detect_passport_as_written,
    detect_account_as_written,
    detect_city_as_written,
    detect_probing_as_written,
    compare_rule_versions,
    fact_append_as_written,
    scd2_clients_as_written,
    scd1_matches_as_written,
    compare_history_versions,
    active_card_view,
    merge_into_stored_history,
    audit_history_integrity,
    repair_history_periods,
    # Data quality.
    reconcile_transaction_load,
    blacklist_dropped_entries,
    profile_feed_columns,
    late_arrival_profile,
    conflicting_resends,
    orphan_references,
    report_corrections,
    duplicate_client_pairs,
    # Fraud investigation analytics.
    client_attribute_changes,
    card_ownership_timeline,
    client_portfolio_as_of,
    expiry_watchlist,
    multi_city_cards,
    city_transitions,
    client_city_conflicts,
    probing_chain_details,
    card_velocity,
    rule_threshold_sweep,
    fraud_daily_summary,
    client_fraud_cases,
    top_fraud_terminals,
    turnover_by_city,
    identity_rings,
    blacklist_distance,
    fraud_card_terminal_groups,
    propagate_fraud_risk,
    approx_active_cards,
    approx_amount_quantiles,
    approx_heavy_keys,
    approx_blacklist_screen,
    # Machine learning.
    fraud_classifier,
    rule_precision_recall,
    amount_outliers,
    card_behaviour_segments,
    unusual_sequence_scores,
    # Streaming.
    stream_inbox_files,
    stream_transaction_fact,
    stream_fraud_report,
    stream_amount_probing,
    stream_city_fraud,
    stream_terminal_reject_bursts,
    stream_blacklist_hits,
    stream_terminal_history,
    stream_card_sessions,
    stream_live_warehouse,
)

JOBS = {job.__name__: job for job in _JOBS}

STREAMS = {
    "fact": FACT_STREAM,
    "report": REPORT_STREAM,
    "probing": PROBING_STREAM,
    "city": CITY_STREAM,
    "bursts": BURST_STREAM,
    "blacklist": BLACKLIST_STREAM,
    "sessions": SESSION_STREAM,
    "terminals": TERMINAL_STREAM,
    "inbox": INBOX_STREAM,
    "live": LIVE_STREAM,
}
