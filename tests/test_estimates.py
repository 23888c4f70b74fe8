"""Tests that sketch-based jobs stay within their error bounds of the exact results."""

from collections import defaultdict

from tests.support import records, run_sql
from ticketloom.operators.profiling import estimate_distinct_descriptions
from ticketloom.plans import chat, chat_sql, intake, shared_sql, workload
from ticketloom.sources.tables import read_table


def test_distinct_descriptions(spark, medium_dir):
    sql = f"""
    SELECT period, count(*) AS tickets, count(DISTINCT text) AS different
    FROM (SELECT {shared_sql.trim_whitespace("description")} AS text,
        unnest([coalesce(strftime(created, '%Y-%m'), 'undated'), 'all']) AS period FROM tickets)
    WHERE text <> '' GROUP BY period ORDER BY period"""
    estimates = records(
        intake.approx_distinct_descriptions(spark, medium_dir), "period"
    )
    for row, exact in zip(estimates, run_sql(sql, medium_dir).to_pylist(), strict=True):
        assert (row["period"], row["tickets"]) == (exact["period"], exact["tickets"])
        assert abs(row["distinct_estimate"] - exact["different"]) <= max(
            2, 0.05 * exact["different"]
        )

    tickets_df = read_table(spark, medium_dir, "tickets")
    with_duplicates = records(
        estimate_distinct_descriptions(tickets_df.union(tickets_df).repartition(5)),
        "period",
    )
    assert [row["distinct_estimate"] for row in with_duplicates] == [
        row["distinct_estimate"] for row in estimates
    ]


def test_top_words(spark, medium_dir):
    sql = f"""
    SELECT category, word, count(*) AS uses, sum(uses) OVER (PARTITION BY category)::BIGINT AS total
    FROM (
        SELECT coalesce(category, 'Unknown') AS category, unnest({shared_sql.words("description")}) AS word
        FROM tickets)
    GROUP BY category, word"""
    estimates = {
        (row["category"], row["word"]): row
        for row in records(workload.approx_top_words(spark, medium_dir))
    }
    for exact in run_sql(sql, medium_dir).to_pylist():
        if row := estimates.pop((exact["category"], exact["word"]), None):
            assert (
                row["total"] == exact["total"]
                and exact["uses"] >= 0.005 * exact["total"]
            )
            assert abs(row["estimate"] - exact["uses"]) <= 0.005 * exact["total"]
        else:
            assert exact["uses"] < 0.01 * exact["total"]
    assert not estimates


def test_confidence_quantiles(spark, medium_dir):
    confidences = defaultdict(list)
    for row in (
        run_sql(chat_sql.ASSIGNED_TOPICS, medium_dir).sort_by("confidence").to_pylist()
    ):
        confidences[row["topic"]].append(row["confidence"])

    rows = records(chat.approx_confidence_quantiles(spark, medium_dir))
    assert len(rows) == 5 * len(confidences)
    for row in rows:
        sorted_values = confidences[row["topic"]]
        ranks = [
            rank
            for rank, value in enumerate(sorted_values, 1)
            if abs(value - row["confidence"]) < 1e-9
        ]
        assert row["requests"] == len(sorted_values)
        assert (
            min(abs(rank - len(sorted_values) * row["percent"] / 100) for rank in ranks)
            <= len(sorted_values) / 100 + 1
        )
