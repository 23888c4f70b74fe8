"""Tests that duplicate texts are tokenized once but fully counted in topic descriptions. All texts are synthetic."""

from tests.support import frame, records
from ticketloom.operators import topic_terms


def test_duplicate_texts_are_tokenized_once_and_remain_eligible_as_representatives(
    spark, monkeypatch
):
    texts = (
        [(1, "oats")]
        + [(1, "late van")] * 40
        + [(2, "rice"), (2, "Rice"), (2, "rice"), (2, "Rice")]
    )
    texts += [(3, None), (3, ""), (3, None)]
    df = frame(
        spark,
        [(n, *pair) for n, pair in enumerate(texts)],
        "ticket_id bigint, topic bigint, text string",
    )
    ngram_inputs = []
    with_ngrams = topic_terms.with_ngrams
    monkeypatch.setattr(
        topic_terms,
        "with_ngrams",
        lambda *args: ngram_inputs.append(args[0]) or with_ngrams(*args),
    )
    descriptions = topic_terms.TopicDescriptions(
        df, frame(spark, [("the",)], "token string")
    )

    assert [input_df.count() for input_df in ngram_inputs] == [6]
    representatives = records(descriptions.representatives(), "topic", "rank")
    assert [row["ticket_id"] for row in representatives] == [
        1,
        2,
        3,
        41,
        42,
        43,
        45,
        46,
        47,
    ]
    overview = records(descriptions.overview(), "topic")
    assert [row["tickets"] for row in overview] == [41, 4, 3]
    assert overview[0]["representation"] == ["late", "late van", "van", "oats"]
