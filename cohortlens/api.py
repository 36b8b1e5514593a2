"""Named reports over a folder of stored tables.

Each function takes a SparkSession and the folder holding the app's Parquet
tables (``learners``, ``activity_logs``, ``learner_updates``, ``outcomes``,
``app_structure``) and returns a lazy DataFrame.  Jobs that write tables put
them under ``cohortlens.jobs.storage.output_root(spark)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators import activity as _activity
from cohortlens.operators import audience as _audience
from cohortlens.operators import cohort as _cohort
from cohortlens.operators import curriculum as _curriculum
from cohortlens.operators import difficulty as _difficulty
from cohortlens.operators import funnel as _funnel
from cohortlens.operators import history as _history
from cohortlens.operators import logs as _logs
from cohortlens.operators import metrics as _metrics
from cohortlens.operators import paths as _paths
from cohortlens.operators import prediction as _prediction
from cohortlens.operators import progress as _progress
from cohortlens.operators import recommend as _recommend
from cohortlens.operators import regression as _regression
from cohortlens.operators import report_history as _report_history
from cohortlens.operators import scores as _scores
from cohortlens.operators import series as _series
from cohortlens.operators import stats as _stats
from cohortlens.operators import structure as _structure
from cohortlens.operators import survival as _survival
from cohortlens.operators import tracing as _tracing
from cohortlens.jobs import anonymise as _anonymise
from cohortlens.jobs import erasure as _erasure
from cohortlens.jobs import ingest as _ingest
from cohortlens.jobs import snapshots as _snapshots
from cohortlens.jobs.storage import read_current, replace_table, replace_tables, table_location
from cohortlens.operators.joins import shuffle_partitions
from cohortlens.plans import report as _report
from cohortlens.sources import clustered as _clustered
from cohortlens.sources.tables import Tables, read_table, table_path
from cohortlens.streaming import live_report as _live_report
from cohortlens.streaming import logs as _streaming


def _cohort_of(t: Tables) -> DataFrame:
    return _cohort.clean_cohort(t.learners)


# Learners ---------------------------------------------------------------

def clean_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """The experiment cohort: consistent learners whose coerced ``selected`` is 0."""
    return _cohort.clean_cohort(Tables(spark, folder).learners)


def coerce_learner_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Every learner row with its raw flag texts and their lenient integer values."""
    return _cohort.coerce_learner_fields(Tables(spark, folder).learners)


def duplicate_learner_keys(spark: SparkSession, folder: str) -> DataFrame:
    """``_id``s found in two or more rows: row count, distinct rows, and whether they conflict."""
    return _cohort.duplicate_learner_keys(Tables(spark, folder).learners)


def group_size(spark: SparkSession, folder: str) -> DataFrame:
    """Number of cohort learners per non-null recommendation method."""
    return _cohort.group_size(_cohort_of(Tables(spark, folder)))


def sample_ratio_check(spark: SparkSession, folder: str) -> DataFrame:
    """Chi-square contributions of each method against an even split of the cohort."""
    return _cohort.sample_ratio_check(_cohort_of(Tables(spark, folder)))


# Logs -------------------------------------------------------------------

def clean_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Every log row with the JSON kind of its value and its valid score (else NULL)."""
    return _logs.clean_logs(Tables(spark, folder).logs)


def valid_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log rows holding a valid score, with non-null learner and activity; repeats stay."""
    return _logs.valid_scores(Tables(spark, folder).logs)


def log_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per event_id: a redelivered event repeats its id with identical contents."""
    return _logs.log_dedup(Tables(spark, folder).logs)


def unknown_learner_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Log learner ids that match no learner ``_id`` exactly, with row counts and arrival span."""
    t = Tables(spark, folder)
    return _logs.unknown_learner_logs(t.logs, t.learners)


def score_validity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per value kind and validity: log rows and distinct learners."""
    return _logs.score_validity_summary(Tables(spark, folder).logs)


def learner_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per non-null learner id: all rows, exact 'launch' rows and exact click rows."""
    return _logs.learner_event_counts(Tables(spark, folder).logs)


def late_log_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival day: rows, rows more than a day late, rows without ts, greatest delay."""
    return _logs.late_log_rows(Tables(spark, folder).logs)


def learner_activity_span(spark: SparkSession, folder: str) -> DataFrame:
    """Per non-null learner id: rows, first and last event time, distinct active days."""
    return _logs.learner_activity_span(Tables(spark, folder).logs)


def top_active_learners(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty learner ids with the most log rows (ties kept) and their share of all rows."""
    return _logs.top_active_learners(Tables(spark, folder).logs)


def learner_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions per learner: a new one starts after more than 30 minutes without events."""
    return _logs.learner_sessions(Tables(spark, folder).logs)


# Scores and curriculum --------------------------------------------------

def best_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Best valid score and number of valid-score rows per (learner_id, activity_id)."""
    return _scores.best_scores(Tables(spark, folder).logs)


def score_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Wide learner by activity matrix of best scores, missing cells 0."""
    return _scores.score_matrix(Tables(spark, folder).logs)


def outcome_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Bridge from outcome key to each distinct activity that assesses it."""
    return _curriculum.outcome_activities(Tables(spark, folder).outcomes)


def outcome_map(spark: SparkSession, folder: str) -> DataFrame:
    """Per key, the sorted list of assessing activities with repeats as listed."""
    return _curriculum.outcome_map(Tables(spark, folder).outcomes)


def unassessed_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome keys that no activity assesses, with their number of rows."""
    return _curriculum.unassessed_outcomes(Tables(spark, folder).outcomes)


def orphan_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome links whose parent is not an outcome key of the curriculum."""
    return _curriculum.orphan_outcomes(Tables(spark, folder).outcomes)


def outcome_ancestors(spark: SparkSession, folder: str) -> DataFrame:
    """Transitive closure of the parent links with the least distance to each ancestor."""
    return _curriculum.outcome_ancestors(Tables(spark, folder).outcomes)


def outcome_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Per outcome key: ancestor count, depth, and whether its chain is circular or broken."""
    return _curriculum.outcome_depth(Tables(spark, folder).outcomes)


def unmapped_scored_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Scored activities that assess no outcome, with their score rows and learners."""
    t = Tables(spark, folder)
    return _scores.unmapped_scored_activities(t.logs, t.outcomes)


def mastered_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """(learner_id, outcome_key) pairs where an assessing activity has a best score above 0."""
    t = Tables(spark, folder)
    return _scores.mastered_outcomes(t.logs, t.outcomes)


def learner_mastery(spark: SparkSession, folder: str) -> DataFrame:
    """Outcomes mastered per learner with any valid score on a non-null activity (0 allowed)."""
    t = Tables(spark, folder)
    return _scores.learner_mastery(t.logs, t.outcomes)


# Per-method metrics -----------------------------------------------------

def retention(spark: SparkSession, folder: str) -> DataFrame:
    """Mean number of exact 'launch' rows per launching learner, per method."""
    t = Tables(spark, folder)
    return _metrics.retention(_cohort_of(t), t.logs)


def engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Mean number of log rows per learner with at least one row, per method."""
    t = Tables(spark, folder)
    return _metrics.engagement(_cohort_of(t), t.logs)


def click_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total recommended-item clicks per method with at least one clicking learner."""
    t = Tables(spark, folder)
    return _metrics.click_totals(_cohort_of(t), t.logs)


def click_through(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per cohort learner: click total divided by the whole group size."""
    t = Tables(spark, folder)
    return _metrics.click_through(_cohort_of(t), t.logs)


def mastery_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Mean outcomes mastered per scored learner, per method (not divided by outcomes)."""
    t = Tables(spark, folder)
    return _metrics.mastery_rate(_cohort_of(t), t.logs, t.outcomes)


def launch_count_check(spark: SparkSession, folder: str) -> DataFrame:
    """Stored launch counter against launches counted from the logs, per cohort learner."""
    t = Tables(spark, folder)
    return _metrics.launch_count_check(_cohort_of(t), t.logs)


# The report and its views -----------------------------------------------

def group_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per method: group size, retention, engagement, click-through and outcome mastery."""
    t = Tables(spark, folder)
    return _report.group_report(_cohort_of(t), t.logs, t.outcomes)


def group_report_without_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The report for logs without a value field: mastery is 0 for every method."""
    t = Tables(spark, folder)
    return _report.group_report_without_scores(_cohort_of(t), t.logs, t.outcomes)


def group_report_by_platform(spark: SparkSession, folder: str) -> DataFrame:
    """The group report per method and learner platform, to see whether differences hold per device."""
    t = Tables(spark, folder)
    return _report.group_report(_cohort_of(t), t.logs, t.outcomes, by=["platform"])


def group_report_by_signup_week(spark: SparkSession, folder: str) -> DataFrame:
    """The report per method and week in which the learner first appeared."""
    t = Tables(spark, folder)
    return _report.group_report_by_signup_week(_cohort_of(t), t.logs, t.outcomes)


def group_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each report method with its display label and whether it supplies that label."""
    return _series.group_labels(group_report(spark, folder))


def metric_series(spark: SparkSession, folder: str) -> DataFrame:
    """Long table (group_label, metric, point, value) for the charted labels."""
    return _series.metric_series(group_report(spark, folder))


# Activity over time and per-method breakdowns ---------------------------

def daily_active_learners(spark: SparkSession, folder: str) -> DataFrame:
    """Per method and UTC day: distinct active cohort learners and their log rows."""
    t = Tables(spark, folder)
    return _activity.daily_active_learners(_cohort_of(t), t.logs)


def approx_distinct_learners_by_method(spark: SparkSession, folder: str) -> DataFrame:
    """Per method and day: HyperLogLog++ estimate of distinct active learners."""
    t = Tables(spark, folder)
    return _activity.approx_distinct_learners_by_method(_cohort_of(t), t.logs)


def weekly_retention_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Share of launching learners active k weeks after their first launch, per method."""
    t = Tables(spark, folder)
    return _activity.weekly_retention_curve(_cohort_of(t), t.logs)


def weekly_retention_by_signup_week(spark: SparkSession, folder: str) -> DataFrame:
    """The weekly retention curve per method and signup week, with the learners whose week is over."""
    t = Tables(spark, folder)
    return _activity.weekly_retention_by_signup_week(_cohort_of(t), t.logs)


def top_clicked_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most clicked recommended items per method, ties at the cut kept."""
    t = Tables(spark, folder)
    return _activity.top_clicked_items(_cohort_of(t), t.logs)


def click_to_attempt_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Per method: share of clicks followed within a day by activity on the clicked item."""
    t = Tables(spark, folder)
    return _activity.click_to_attempt_conversion(_cohort_of(t), t.logs)


def activity_scores_by_method(spark: SparkSession, folder: str) -> DataFrame:
    """Per method and activity: learners scored, their mean best score, valid-score rows."""
    t = Tables(spark, folder)
    return _activity.activity_scores_by_method(_cohort_of(t), t.logs)


def outcome_mastery_by_method(spark: SparkSession, folder: str) -> DataFrame:
    """Per method and outcome: learners scored on it, learners who mastered it, and the rate."""
    t = Tables(spark, folder)
    return _activity.outcome_mastery_by_method(_cohort_of(t), t.logs, t.outcomes)


def mastery_trajectory(spark: SparkSession, folder: str) -> DataFrame:
    """Mean outcomes mastered per scored learner, by method and week since their first score."""
    t = Tables(spark, folder)
    return _progress.mastery_trajectory(_cohort_of(t), t.logs, t.outcomes)


def lesson_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Per outcome: how often first attempts pass, with and without a promoting lesson before."""
    t = Tables(spark, folder)
    return _progress.lesson_effect(t.logs, t.outcomes)


def next_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Knowledge-based next steps for each scored cohort learner."""
    t = Tables(spark, folder)
    return _activity.next_outcomes(_cohort_of(t), t.logs, t.outcomes)


# Statistics -------------------------------------------------------------

def engagement_confidence_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Mean engagement per method with a 95% normal-approximation interval (n >= 2)."""
    t = Tables(spark, folder)
    return _stats.engagement_confidence_intervals(_cohort_of(t), t.logs)


def engagement_welch_test(spark: SparkSession, folder: str) -> DataFrame:
    """Welch's t statistic and degrees of freedom for every pair of methods a < b."""
    t = Tables(spark, folder)
    return _stats.engagement_welch_test(_cohort_of(t), t.logs)


def approx_engagement_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of log rows per active learner, per method."""
    t = Tables(spark, folder)
    return _stats.approx_engagement_quantiles(_cohort_of(t), t.logs)


def metric_bootstrap_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Bootstrap percentile intervals for every report metric per method, resampling learners."""
    t = Tables(spark, folder)
    return _stats.metric_bootstrap_intervals(_cohort_of(t), t.logs, t.outcomes)


# Change feed ------------------------------------------------------------

def learner_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Write the learners table with the latest change of the change feed per _id, and read it back."""
    t = Tables(spark, folder)
    path = table_location(spark, "merged_learners")
    replace_table(_history.learner_upsert(t.learners, t.learner_updates), path)
    return read_current(spark, path)


def learner_history(spark: SparkSession, folder: str) -> DataFrame:
    """Versions of each learner's method and flags from the export and the change feed."""
    t = Tables(spark, folder)
    return _history.learner_history(t.learners, t.learner_updates)


def method_switches(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of moves between methods: consecutive versions whose methods differ."""
    t = Tables(spark, folder)
    return _history.method_switches(t.learners, t.learner_updates)


def method_exposure_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days learners spent under each method, with the number of learners and versions."""
    t = Tables(spark, folder)
    return _history.method_exposure_days(t.learners, t.learner_updates)


def method_at_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Every log row with the method that its learner had when the event happened."""
    t = Tables(spark, folder)
    return _history.method_at_event_time(t.logs, t.learners, t.learner_updates)


# App structure ----------------------------------------------------------

def structure_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write app structure rows, one per object or list element, and the documents rejected."""
    accepted, rejected = _structure.structure_documents(Tables(spark, folder).app_structure)
    structure = table_location(spark, "structure")
    replace_tables({table_location(spark, "structure_rejected"): rejected, structure: accepted})
    return read_current(spark, structure)


def latest_structure_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Greatest version of each document whose text is valid JSON, with its publish time."""
    return _structure.latest_structure_versions(Tables(spark, folder).app_structure)


def activity_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """One row per activity of the current module documents, with its lesson and type."""
    return _structure.activity_catalog(Tables(spark, folder).app_structure)


def activity_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Where each activity id is known: curriculum, published app, logs."""
    t = Tables(spark, folder)
    return _structure.activity_reconciliation(t.outcomes, t.app_structure, t.logs)


# Jobs that write tables -------------------------------------------------

def cohort_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the cohort snapshot table with the cleaned cohort and return it as read back."""
    t = Tables(spark, folder)
    return _snapshots.write_cohort_snapshot(_cohort_of(t), table_location(spark, "cohort_snapshot"))


def report_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the report snapshot table with the group report and return it as read back."""
    return _snapshots.write_report_snapshot(
        group_report(spark, folder), table_location(spark, "report_snapshot")
    )


def report_json(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the group report as JSON records for the chart page and return them read back."""
    return _snapshots.publish_report_json(group_report(spark, folder), table_location(spark, "report_json"))


def refresh_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Clean learners, compute the report, replace both snapshots; return the report read back."""
    t = Tables(spark, folder)
    result = _snapshots.refresh_snapshots(
        t.learners,
        t.logs,
        t.outcomes,
        table_location(spark, "cohort_snapshot"),
        table_location(spark, "report_snapshot"),
    )
    return result.report


def ingest_learner_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Load schemaless learner documents into a learners table and return it."""
    places = [table_location(spark, f"learner_documents_{part}") for part in ("loaded", "quarantine", "rejected")]
    return _ingest.ingest_learner_documents(read_table(spark, folder, "learner_documents"), *places).table


def anonymised_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Write learner and log exports under pseudonyms, without free text; return the log export."""
    t = Tables(spark, folder)
    return _anonymise.write_anonymised_exports(
        t.learners, t.logs, table_location(spark, "anonymised_learners"), table_location(spark, "anonymised_logs")
    )


def log_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write quarantined rows (with reasons) and passing rows; return the quarantine."""
    t = Tables(spark, folder)
    quarantined, passing = _logs.log_quarantine(t.logs, t.learners)
    quarantine = table_location(spark, "logs_quarantine")
    replace_tables({quarantine: quarantined, table_location(spark, "clean_logs"): passing})
    return read_current(spark, quarantine)


# Streaming --------------------------------------------------------------

def _log_source(spark: SparkSession, folder: str):
    return _streaming.log_stream(spark, table_path(folder, "activity_logs"))


def log_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the logs into a deduplicated table (resuming if run before) and read it back."""
    base = _streaming.stream_location(spark, "log_stream_ingest", folder)
    _streaming.stream_logs_to_table(_log_source(spark, folder), f"{base}/table", f"{base}/checkpoint")
    return _streaming.stored_events(spark, f"{base}/table", Tables(spark, folder).logs.schema)


def streaming_group_report(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the group report from the log stream and return its current rows."""
    t = Tables(spark, folder)
    base = _streaming.stream_location(spark, "streaming_group_report", folder, _live_report.LAYOUT)
    _live_report.live_group_report(
        spark, table_path(folder, "activity_logs"), None, t.learners, t.outcomes,
        f"{base}/report", f"{base}/state", f"{base}/checkpoint",
    )
    return read_current(spark, f"{base}/report").orderBy("recommendation_method")


def streaming_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain daily activity per method from the log stream and return its current rows."""
    t = Tables(spark, folder)
    base = _streaming.stream_location(spark, "streaming_daily_activity", folder)
    _streaming.stream_daily_activity(
        _log_source(spark, folder), _cohort_of(t),
        f"{base}/daily", f"{base}/state", f"{base}/checkpoint",
    )
    return read_current(spark, f"{base}/daily")


def report_history(spark: SparkSession, folder: str) -> DataFrame:
    """The group report as it stood at the end of every week, from what had arrived by then."""
    t = Tables(spark, folder)
    return _report_history.report_history(_cohort_of(t), t.logs, t.outcomes)


def dropout_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Survival curve per method: the share of learners still using the app after each day."""
    t = Tables(spark, folder)
    return _survival.dropout_curve(_cohort_of(t), t.logs)


def dropout_logrank_test(spark: SparkSession, folder: str) -> DataFrame:
    """Log-rank test for each pair of methods: do learners of one drop out sooner?"""
    t = Tables(spark, folder)
    return _survival.dropout_logrank_test(_cohort_of(t), t.logs)


def recommendation_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per method: learners who launch the app, then click a recommended item, attempt it, and pass it."""
    t = Tables(spark, folder)
    return _funnel.recommendation_funnel(_cohort_of(t), t.logs)


def adjusted_method_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Difference of each method from the fixed order, adjusted for learner traits."""
    t = Tables(spark, folder)
    return _regression.adjusted_method_effect(_cohort_of(t), t.logs, t.outcomes)


def audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Store daily audience summaries, and estimate from them who was active in both of two weeks."""
    t = Tables(spark, folder)
    path = table_location(spark, "daily_audiences")
    replace_table(_audience.daily_audiences(_cohort_of(t), t.logs), path)
    return _audience.audience_overlap(read_current(spark, path))


def clustered_group_report(spark: SparkSession, folder: str) -> DataFrame:
    """Store the logs clustered by learner, and compute the group report without shuffling log rows."""
    t = Tables(spark, folder)
    path = table_location(spark, "clustered_logs")
    _clustered.store_clustered_logs(t.logs, path, shuffle_partitions(spark))
    return _clustered.clustered_group_report(_cohort_of(t), _clustered.read_clustered_logs(spark, path), t.outcomes)


def erase_deleted_learners(spark: SparkSession, folder: str) -> DataFrame:
    """Write the stored tables without the learners that the change feed deleted; return rows erased and kept."""
    t = Tables(spark, folder)
    return _erasure.erase_deleted_learners(
        t.learners, t.learner_updates, t.logs, read_table(spark, folder, "learner_documents"), t.outcomes,
        lambda name: table_location(spark, f"erased_{name}"),
    )


def live_group_report(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the group report from streams of log rows and learner changes; return its current rows."""
    t = Tables(spark, folder)
    base = _streaming.stream_location(spark, "live_group_report", folder, _live_report.LAYOUT)
    _live_report.live_group_report(
        spark, table_path(folder, "activity_logs"), table_path(folder, "learner_updates"), t.learners, t.outcomes,
        f"{base}/report", f"{base}/state", f"{base}/checkpoint",
    )
    return read_current(spark, f"{base}/report").orderBy("recommendation_method")


# Models -----------------------------------------------------------------

def cf_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten unattempted activities per cohort learner from an ALS model of best scores; popular ones without scores."""
    t = Tables(spark, folder)
    return _recommend.cf_recommendations(_cohort_of(t), t.logs)


def activity_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Cosine similarity of activities over learners whose best score on both is above 0."""
    return _recommend.activity_similarity(Tables(spark, folder).logs)


def mastery_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each cohort learner masters an outcome, from their first days' activity."""
    t = Tables(spark, folder)
    return _prediction.mastery_prediction(_cohort_of(t), t.logs, t.outcomes).scored


def quiz_difficulty(spark: SparkSession, folder: str) -> DataFrame:
    """Difficulty of each quiz, told apart from the ability of its learners; writes every learner's ability."""
    fit = _difficulty.quiz_difficulty(Tables(spark, folder).logs)
    replace_table(fit.abilities, table_location(spark, "learner_abilities"))
    return fit.quizzes.drop("difficulty")


def knowledge_tracing(spark: SparkSession, folder: str) -> DataFrame:
    """Per outcome: how likely learners know it, learn it, guess or slip; writes what each learner knows."""
    t = Tables(spark, folder)
    fit = _tracing.knowledge_tracing(t.logs, t.outcomes)
    replace_table(fit.learners, table_location(spark, "learner_knowledge"))
    return fit.outcomes


def frequent_learning_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Lessons and quizzes that many learners take in the same order."""
    t = Tables(spark, folder)
    return _paths.frequent_learning_paths(t.logs, t.outcomes)
