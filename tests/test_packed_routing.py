"""Check that packed and array embeddings produce the same candidate ranking. All messages are synthetic."""

import pytest

from tests.support import frame, records
from ticketloom.models.baselines import topic_encoder
from ticketloom.operators.candidates import with_ranked_candidates
from ticketloom.operators.inference import embed, embed_packed


@pytest.mark.parametrize("max_shipped", [0, 10], ids=["joined", "shipped"])
def test_packed_embeddings_rank_same_candidates_with_fewer_bytes(spark, max_shipped):
    phrases = [(1, 0, "late van"), (1, 1, "cancel order"), (2, 0, "password")]
    subtopics = embed(
        frame(spark, phrases, "topic bigint, position int, phrase string"),
        "phrase",
        topic_encoder(),
    )
    texts = [
        (0, 1, "Please cancel the order"),
        (1, 1, "123"),
        (2, 2, None),
        (3, 9, "late"),
        (4, None, "van"),
    ]
    messages = frame(spark, texts, "n int, topic bigint, message string")
    unpacked, packed = (
        records(
            with_ranked_candidates(
                embed_fn(messages, "message", topic_encoder()), subtopics, max_shipped
            ),
            "n",
        )
        for embed_fn in (embed, embed_packed)
    )
    assert [row["ranked"] for row in packed] == [row["ranked"] for row in unpacked]
    assert (
        packed[0]["ranked"][0]["phrase"] == "cancel order"
        and len(packed[0]["embedding"]) < 100
    )
