"""Every query with a DuckDB statement of its result agrees with it, row for row."""

from __future__ import annotations

import json
import os

import pytest

from cohortlens import api
from cohortlens.jobs import erasure
from cohortlens.operators import (
    activity,
    cohort,
    curriculum,
    funnel,
    history,
    logs,
    metrics,
    progress,
    report_history,
    scores,
    series,
    stats,
    structure,
    survival,
)
from cohortlens.plans import report

from .conftest import assert_same_rows, duckdb_rows, folder

CHECKED = {
    "clean_cohort": (api.clean_cohort, cohort.CLEAN_COHORT_SQL),
    "coerce_learner_fields": (api.coerce_learner_fields, cohort.COERCE_LEARNER_FIELDS_SQL),
    "duplicate_learner_keys": (api.duplicate_learner_keys, cohort.DUPLICATE_LEARNER_KEYS_SQL),
    "group_size": (api.group_size, cohort.GROUP_SIZE_SQL),
    "sample_ratio_check": (api.sample_ratio_check, cohort.SAMPLE_RATIO_CHECK_SQL),
    "clean_logs": (api.clean_logs, logs.CLEAN_LOGS_SQL),
    "valid_scores": (api.valid_scores, logs.VALID_SCORES_SQL),
    "log_dedup": (api.log_dedup, logs.LOG_DEDUP_SQL),
    "unknown_learner_logs": (api.unknown_learner_logs, logs.UNKNOWN_LEARNER_LOGS_SQL),
    "score_validity_summary": (api.score_validity_summary, logs.SCORE_VALIDITY_SUMMARY_SQL),
    "learner_event_counts": (api.learner_event_counts, logs.LEARNER_EVENT_COUNTS_SQL),
    "late_log_rows": (api.late_log_rows, logs.LATE_LOG_ROWS_SQL),
    "learner_activity_span": (api.learner_activity_span, logs.LEARNER_ACTIVITY_SPAN_SQL),
    "top_active_learners": (api.top_active_learners, logs.TOP_ACTIVE_LEARNERS_SQL),
    "learner_sessions": (api.learner_sessions, logs.LEARNER_SESSIONS_SQL),
    "best_scores": (api.best_scores, scores.BEST_SCORES_SQL),
    "mastered_outcomes": (api.mastered_outcomes, scores.MASTERED_OUTCOMES_SQL),
    "learner_mastery": (api.learner_mastery, scores.LEARNER_MASTERY_SQL),
    "unmapped_scored_activities": (api.unmapped_scored_activities, scores.UNMAPPED_SCORED_ACTIVITIES_SQL),
    "outcome_activities": (api.outcome_activities, curriculum.OUTCOME_ACTIVITIES_SQL),
    "outcome_map": (api.outcome_map, curriculum.OUTCOME_MAP_SQL),
    "unassessed_outcomes": (api.unassessed_outcomes, curriculum.UNASSESSED_OUTCOMES_SQL),
    "orphan_outcomes": (api.orphan_outcomes, curriculum.ORPHAN_OUTCOMES_SQL),
    "outcome_ancestors": (api.outcome_ancestors, curriculum.OUTCOME_ANCESTORS_SQL),
    "outcome_depth": (api.outcome_depth, curriculum.OUTCOME_DEPTH_SQL),
    "retention": (api.retention, metrics.RETENTION_SQL),
    "engagement": (api.engagement, metrics.ENGAGEMENT_SQL),
    "click_totals": (api.click_totals, metrics.CLICK_TOTALS_SQL),
    "click_through": (api.click_through, metrics.CLICK_THROUGH_SQL),
    "mastery_rate": (api.mastery_rate, metrics.MASTERY_RATE_SQL),
    "launch_count_check": (api.launch_count_check, metrics.LAUNCH_COUNT_CHECK_SQL),
    "group_report": (api.group_report, report.GROUP_REPORT_SQL),
    "group_report_by_platform": (api.group_report_by_platform, report.GROUP_REPORT_BY_PLATFORM_SQL),
    "group_report_by_signup_week": (api.group_report_by_signup_week, report.GROUP_REPORT_BY_SIGNUP_WEEK_SQL),
    "group_report_without_scores": (api.group_report_without_scores, report.GROUP_REPORT_WITHOUT_SCORES_SQL),
    "group_labels": (api.group_labels, series.group_labels_sql(report.GROUP_REPORT_SQL)),
    "metric_series": (api.metric_series, series.metric_series_sql(report.GROUP_REPORT_SQL)),
    "daily_active_learners": (api.daily_active_learners, activity.DAILY_ACTIVE_LEARNERS_SQL),
    "weekly_retention_curve": (api.weekly_retention_curve, activity.WEEKLY_RETENTION_CURVE_SQL),
    "weekly_retention_by_signup_week": (
        api.weekly_retention_by_signup_week,
        activity.WEEKLY_RETENTION_BY_SIGNUP_WEEK_SQL,
    ),
    "top_clicked_items": (api.top_clicked_items, activity.TOP_CLICKED_ITEMS_SQL),
    "click_to_attempt_conversion": (api.click_to_attempt_conversion, activity.CLICK_TO_ATTEMPT_CONVERSION_SQL),
    "activity_scores_by_method": (api.activity_scores_by_method, activity.ACTIVITY_SCORES_BY_METHOD_SQL),
    "outcome_mastery_by_method": (api.outcome_mastery_by_method, activity.OUTCOME_MASTERY_BY_METHOD_SQL),
    "next_outcomes": (api.next_outcomes, activity.NEXT_OUTCOMES_SQL),
    "engagement_confidence_intervals": (api.engagement_confidence_intervals, stats.ENGAGEMENT_CONFIDENCE_INTERVALS_SQL),
    "engagement_welch_test": (api.engagement_welch_test, stats.ENGAGEMENT_WELCH_TEST_SQL),
    "learner_upsert": (api.learner_upsert, history.LEARNER_UPSERT_SQL),
    "learner_history": (api.learner_history, history.LEARNER_HISTORY_SQL),
    "method_switches": (api.method_switches, history.METHOD_SWITCHES_SQL),
    "method_exposure_days": (api.method_exposure_days, history.METHOD_EXPOSURE_DAYS_SQL),
    "method_at_event_time": (api.method_at_event_time, history.METHOD_AT_EVENT_TIME_SQL),
    "mastery_trajectory": (api.mastery_trajectory, progress.MASTERY_TRAJECTORY_SQL),
    "lesson_effect": (api.lesson_effect, progress.LESSON_EFFECT_SQL),
    "activity_reconciliation": (api.activity_reconciliation, structure.ACTIVITY_RECONCILIATION_SQL),
    "latest_structure_versions": (api.latest_structure_versions, structure.LATEST_STRUCTURE_VERSIONS_SQL),
    "dropout_curve": (api.dropout_curve, survival.DROPOUT_CURVE_SQL),
    "dropout_logrank_test": (api.dropout_logrank_test, survival.DROPOUT_LOGRANK_TEST_SQL),
    "report_history": (api.report_history, report_history.REPORT_HISTORY_SQL),
    "recommendation_funnel": (api.recommendation_funnel, funnel.RECOMMENDATION_FUNNEL_SQL),
    "erase_deleted_learners": (api.erase_deleted_learners, erasure.ERASE_DELETED_LEARNERS_SQL),
    "activity_catalog": (api.activity_catalog, structure.ACTIVITY_CATALOG_SQL),
}

FOLDERS = [f for f in ("sf0.01", "odd") if os.path.isdir(folder(f))]


@pytest.mark.parametrize("table_folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CHECKED))
def test_matches_reference_sql(spark, name, table_folder):
    run, sql = CHECKED[name]
    path = folder(table_folder)
    assert_same_rows(run(spark, path), sql, path)


@pytest.mark.parametrize("table_folder", FOLDERS)
def test_structure_documents_match_as_json(spark, table_folder):
    path = folder(table_folder)
    df = api.structure_documents(spark, path)
    cols, expected = duckdb_rows(structure.STRUCTURE_DOCUMENTS_SQL, path)
    assert df.columns == cols

    def canon(rows):
        return sorted(
            (r[0], r[1], r[2], json.dumps(json.loads(r[3]), sort_keys=True)) for r in rows
        )

    assert canon(df.collect()) == canon(expected)
