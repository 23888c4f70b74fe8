"""Check that every job expressible in SQL matches its reference query on edge-case data."""

import random

import pytest

from tests.support import assert_matches_sql, physical_plan, session_settings
from ticketloom.plans import (
    chat,
    chat_sql,
    classifiers,
    classifiers_sql,
    intake,
    intake_sql,
    streams,
    streams_sql,
    subtopics,
    subtopics_sql,
    summaries,
    summaries_sql,
    workload,
    workload_sql,
)

SQL_BY_JOB = {
    intake.ingest_ticket_export: intake_sql.PARSED_EXPORT,
    intake.csv_round_trip: intake_sql.SUMMARIES_READ_FROM_CSV,
    intake.null_profile: intake_sql.NULL_COUNTS,
    intake.incomplete_tickets: intake_sql.INCOMPLETE_TICKETS,
    intake.distinct_categories_and_causes: intake_sql.CATEGORY_AND_CAUSE_COUNTS,
    intake.repeated_descriptions: intake_sql.DUPLICATE_DESCRIPTIONS,
    intake.count_automatic_notices: intake_sql.AUTOMATIC_NOTICES,
    summaries.summarize_tickets: summaries_sql.TICKET_SUMMARIES,
    summaries.summarize_long_threads: summaries_sql.THREAD_SUMMARIES,
    summaries.clean_model_summaries: summaries_sql.CLEANED_SUMMARIES,
    summaries.resume_summaries: summaries_sql.COMPLETED_SUMMARY_STORE,
    summaries.enrich_summaries: summaries_sql.ENRICHED_SUMMARIES,
    summaries.enrichment_losses: summaries_sql.ENRICHMENT_OUTCOMES,
    workload.build_calendar_table: workload_sql.CALENDAR_TABLE,
    workload.workload_reports: workload_sql.ALL_REPORTS,
    workload.monthly_volume: workload_sql.MONTHLY_VOLUME,
    workload.weekday_volume: workload_sql.WEEKDAY_VOLUME,
    workload.hourly_volume: workload_sql.HOURLY_VOLUME,
    workload.weekday_hour_matrix: workload_sql.WEEKDAY_HOUR_MATRIX,
    workload.top_category_trend: workload_sql.TOP_CATEGORY_TREND,
    workload.change_request_trend: workload_sql.CHANGE_REQUEST_TREND,
    workload.summary_word_frequency: workload_sql.TOP_SUMMARY_WORDS,
    workload.token_frequency: workload_sql.TOP_DESCRIPTION_WORDS,
    classifiers.tfidf_features: classifiers_sql.TFIDF_FEATURES,
    classifiers.prepare_classifier_dataset: classifiers_sql.TOKENIZED_DATASET,
    classifiers.score_with_model: classifiers_sql.PUNCTUATION_SCORES,
    classifiers.classification_report: classifiers_sql.CLASSIFICATION_REPORT,
    classifiers.confusion_matrix: classifiers_sql.CONFUSION_MATRIX,
    subtopics.generate_subtopics: subtopics_sql.NAMED_SUBTOPICS,
    subtopics.match_subtopics: subtopics_sql.MATCHED_SUBTOPICS,
    subtopics.subtopic_examples: subtopics_sql.SUBTOPIC_EXAMPLES,
    subtopics.induce_field_schemas: subtopics_sql.DERIVED_FIELDS,
    subtopics.parse_subtopic_replies: subtopics_sql.PARSED_SUBTOPIC_REPLIES,
    subtopics.parse_field_replies: subtopics_sql.PARSED_FIELD_REPLIES,
    subtopics.generate_with_retries: subtopics_sql.RETRIED_ANSWERS,
    chat.assign_topics: chat_sql.ASSIGNED_TOPICS,
    chat.evaluate_topic_router: chat_sql.LEAVE_ONE_OUT_ROUTING,
    chat.calibrate_topic_router: chat_sql.CALIBRATED_REQUESTS,
    chat.outlier_pool_density: chat_sql.POOL_NEIGHBOURS,
    chat.rank_subtopics: chat_sql.RANKED_SUBTOPICS,
    chat.route_messages: chat_sql.ROUTED_MESSAGES,
    chat.parse_chat_replies: chat_sql.PARSED_CHAT_REPLIES,
    chat.session_keys: chat_sql.SESSION_KEYS,
    chat.running_transcript: chat_sql.CUMULATIVE_TRANSCRIPTS,
    chat.draft_replies: chat_sql.DRAFTED_REPLIES,
    chat.extract_fields: chat_sql.COLLECTED_FIELDS,
    chat.triage_conversations: chat_sql.TRIAGED_TURNS,
    chat.triage_outcomes: chat_sql.CASE_OUTCOMES,
    streams.stream_priority_volume: streams_sql.DAILY_PRIORITY_VOLUME,
    streams.stream_enrich_tickets: streams_sql.DEDUPLICATED_TICKETS,
    streams.stream_outlier_pool: streams_sql.OUTLIER_POOL,
    streams.stream_idle_conversations: streams_sql.IDLE_REQUESTS,
    streams.triage_stream: streams_sql.TRIAGED_ARRIVALS,
    streams.triage_expiring_stream: streams_sql.TRIAGED_WITH_EXPIRY,
}

# Together, these jobs cover every step that has a separate code path for large tables.
JOBS_WITH_LARGE_PATHS = [
    summaries.summarize_tickets,
    chat.session_keys,
    chat.extract_fields,
    chat.triage_outcomes,
    streams.triage_stream,
]


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_sql_with_scalable_plan(spark, awkward_dir, job):
    result = job(spark, awkward_dir)
    assert_matches_sql(result, SQL_BY_JOB[job], awkward_dir)
    plan = physical_plan(result)
    assert not [
        node
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
        if node in plan
    ]


@pytest.mark.parametrize("job", JOBS_WITH_LARGE_PATHS)
def test_job_matches_sql_with_broadcast_disabled(
    spark, awkward_dir, nothing_is_small, job
):
    assert_matches_sql(job(spark, awkward_dir), SQL_BY_JOB[job], awkward_dir)


@pytest.mark.parametrize(
    "job",
    [workload.build_calendar_table, workload.workload_reports, workload.hourly_volume],
)
def test_timestamps_ignore_session_time_zone_even_in_dst_gap(spark, awkward_dir, job):
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert_matches_sql(job(spark, awkward_dir), SQL_BY_JOB[job], awkward_dir)


@pytest.mark.parametrize(
    "job",
    [
        summaries.enrichment_losses,
        workload.approx_top_words,
        chat.parse_chat_replies,
    ],
)
def test_job_without_model_uses_no_python_udfs(spark, awkward_dir, job):
    plan = physical_plan(job(spark, awkward_dir))
    assert "Python" not in plan and "InArrow" not in plan
