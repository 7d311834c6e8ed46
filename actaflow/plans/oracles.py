"""Reference SQL of the jobs whose result plain SQL can state, keyed by job
name.  Each statement runs in DuckDB over the input tables registered as
views under their names; tests compare it with the Spark job.  Jobs whose
rules need regex features DuckDB lacks (lookarounds, Java flags) are checked
by worked cases in the tests instead."""

from __future__ import annotations

from actaflow.plans import archive as AR
from actaflow.plans import articles as A
from actaflow.plans import digest as D
from actaflow.plans import funnel as FN
from actaflow.plans import posts as P
from actaflow.plans import research as RS

ORACLE_SQL: dict[str, str] = {
    "select_relevant": A.RELEVANT_ARTICLES_SQL,
    "select_history": A.HISTORY_ARTICLES_SQL,
    "select_day": A.DAY_ARTICLES_SQL,
    "phrase_search": A.VETO_ARTICLES_SQL,
    "route_articles": A.ROUTED_ARTICLES_SQL,
    "truncate_text": A.TRUNCATED_TEXT_SQL,
    "score_importance": A.IMPORTANCE_SCORE_SQL,
    "classify_first_match": A.FIRST_MATCH_LABEL_SQL,
    "derive_rules": A.MINISTER_RULES_SQL,
    "publication_day": A.CAPTURE_DAYS_SQL,
    "format_dates": A.DATE_LABELS_SQL,
    "count_routes": D.ROUTE_COUNTS_SQL,
    "unlabelled_agencies": D.UNLABELLED_AGENCIES_SQL,
    "count_editions": FN.EDITION_COUNTS_SQL,
    "weekly_editions": FN.WEEKLY_EDITION_COUNTS_SQL,
    "unusual_days": FN.UNUSUAL_DAYS_SQL,
    "cited_acts": RS.CITED_ACTS_SQL,
    "search_articles": RS.BEST_MATCHES_SQL,
    "sort_editions": FN.SORTED_EDITION_COUNTS_SQL,
    "pivot_buckets": FN.WAREHOUSE_BUCKETS_SQL,
    "count_log": FN.LOG_COUNTS_SQL,
    "count_files": FN.STORE_COUNTS_SQL,
    "list_files": FN.LISTED_KEYS_SQL,
    "scan_capture_log": FN.CAPTURE_ITEMS_SQL,
    "total_excluding": FN.TOTALS_WITHOUT_SECTION_3_SQL,
    "count_listing": FN.LISTED_COUNTS_SQL,
    "union_stages": FN.FUNNEL_STAGE_ROWS_SQL,
    "stage_grid": FN.FUNNEL_GRID_SQL,
    "capture_funnel": FN.CAPTURE_FUNNEL_SQL,
    "failed_stage_rows": FN.FAILED_SITE_ROWS_SQL,
    "flag_counts": FN.FUNNEL_FLAGS_SQL,
    "stage_losses": FN.STAGE_LOSSES_SQL,
    "thread_headers": P.THREAD_HEADERS_SQL,
    "assign_link": P.FOOTER_LINKS_SQL,
    "scan_articles": AR.VALIDATED_ARTICLES_SQL,
    "overdue_captures": AR.OVERDUE_CAPTURES_SQL,
    "load_rules": AR.LOADED_RULES_SQL,
    "csv_roundtrip": AR.ROUNDTRIP_ARTICLES_SQL,
    "upsert_articles": AR.CURRENT_ARTICLES_SQL,
    "stream_capture_counts": AR.CAPTURE_STREAM_COUNTS_SQL,
    "snapshot_or_load": A.RELEVANT_ARTICLES_SQL,
}
