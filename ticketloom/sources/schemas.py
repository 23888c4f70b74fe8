"""Schemas of all input tables. The first column of each is its row key or grouping key."""

SCHEMAS = {
    "tickets": """
        ticket_id bigint, created timestamp_ntz, description string, cause string, category string,
        comments array<string>""",
    "summaries": "summary_id bigint, description string, summary string",
    "export_records": "record_id bigint, export_name string, payload string",
    "topic_tickets": """
        ticket_id bigint, created timestamp_ntz, description string, summary string, cause string,
        category string, comments string, topic bigint, topic_probability double, embedding array<float>""",
    "report_tickets": """
        row_no bigint, summary string, cause string, category string, comments string,
        cluster_label string""",
    "workbook_rows": "row_no bigint, workbook string, created string",
    "chat_requests": """
        request_id bigint, conv_id bigint, turn int, sent_at timestamp_ntz, message string,
        history array<struct<speaker: string, message: string>>, reply string, embedding array<float>""",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "model_replies": """
        prompt_id bigint, attempt int, task string, topic bigint, subtopic string, ticket_id bigint,
        reply string""",
    "subtopic_catalog": """
        entry_no bigint, topic bigint, subtopics array<struct<phrase: string, embedding: array<float>>>""",
    "field_schemas": """
        entry_no bigint, topic bigint, subtopic string,
        required_fields array<struct<field_name: string, supplied_by: string>>""",
    "priority_rules": "rule_id bigint, profile string, keyword string, topic bigint, points int",
    "lexicon": "token string, token_no bigint, lemma string, pos string, is_stop boolean",
    "token_vectors": "token_no bigint, vector array<float>",
}
