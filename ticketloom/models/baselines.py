"""Deterministic baseline models that need no weights. They run jobs end to end but do not match real model quality."""

import json
import re
import zlib
from collections.abc import Mapping

import numpy as np
import pyarrow as pa

from ticketloom.functions.replies import MAX_SUBTOPICS
from ticketloom.functions.text import WHITE_SPACE
from ticketloom.functions.vectors import list_lengths, normalize_rows
from ticketloom.models.interfaces import Call, Encoder, LanguageModel

_SENTENCE_END_PATTERN = re.compile(f"[.?!](?=[{WHITE_SPACE}])")
_WORD_PATTERN = re.compile(f"[^{WHITE_SPACE}]+")


def hashing_encoder(
    num_features: int = 64, word_pattern: str = r"\w+", count_repeats: bool = True
) -> Encoder:
    """Return a feature-hashing encoder that counts lowercased words in CRC-32 buckets and L2-normalizes the counts."""
    find_words = re.compile(word_pattern).findall

    def encode(texts: list[str]) -> np.ndarray:
        words = pa.array(
            [find_words(text.lower()) for text in texts], pa.list_(pa.string())
        )
        encoded = words.flatten().dictionary_encode()
        buckets = np.array(
            [
                zlib.crc32(word.encode()) % num_features
                for word in encoded.dictionary.to_pylist()
            ],
            int,
        )
        flat_indices = (
            np.repeat(np.arange(len(texts)) * num_features, list_lengths(words))
            + buckets[encoded.indices]
        )
        counts = np.bincount(flat_indices, minlength=len(texts) * num_features).reshape(
            -1, num_features
        )
        return normalize_rows((counts if count_repeats else counts > 0).astype(float))

    return encode


def topic_encoder() -> Encoder:
    """Return a hashing encoder suited to clustering: high-dimensional, ignoring numbers and word repetitions."""
    return hashing_encoder(512, r"[^\W\d_]{2,}", count_repeats=False)


def punctuation_logits(texts: list[str]) -> np.ndarray:
    """Return logits for High (exclamation mark count), Low (constant) and Medium (question mark count)."""
    return np.array([(text.count("!"), 0.5, text.count("?")) for text in texts])


def first_sentence(call: Call) -> str:
    """Return the first sentence of the description as its summary."""
    description = call.context["description"]
    match = _SENTENCE_END_PATTERN.search(description)
    return description[: match.end()] if match else description


def opening_words(call: Call, count: int = 12) -> str:
    """Return the first `count` words of the description as its summary."""
    return " ".join(_WORD_PATTERN.findall(call.context["description"])[:count])


def longest_words(call: Call, count: int = 3) -> str:
    """Return the description's `count` longest words in their original order, truncated to `max_tokens` characters."""
    words = _WORD_PATTERN.findall(call.context["description"])
    top_indices = sorted(
        sorted(range(len(words)), key=lambda i: -len(words[i]))[:count]
    )
    return " ".join(words[i] for i in top_indices)[: call.settings.max_tokens]


def rate_by_keywords(call: Call) -> str:
    """Rate a ticket with simple rules. Like real model output, replies may have extra whitespace or invalid labels."""
    description = call.context["description"]
    if "urgent" in description.lower():
        return " High"
    if call.context["shown_category"] == "None":
        return "Unsure"
    return " Medium" if "?" in description else "Low"


def replay_recorded(call: Call) -> str:
    """Return the reply for this attempt from the context's `recorded` list, or raise `LookupError` if it is missing."""
    recorded = call.context["recorded"] or ()
    if call.attempt > len(recorded) or recorded[call.attempt - 1] is None:
        raise LookupError(f"No reply was recorded for attempt {call.attempt}.")
    return recorded[call.attempt - 1]


def replay_or_blank(call: Call) -> str:
    """Like `replay_recorded`, but return "" for a missing reply, so it counts as an invalid reply, not a failed call."""
    try:
        return replay_recorded(call)
    except LookupError:
        return ""


def leading_keywords(call: Call) -> str:
    """Return the topic's first keywords as its subtopic names."""
    keywords = [keyword for keyword in call.context["keywords"].split(", ") if keyword]
    return json.dumps(
        {"id": call.context["topic"], "subtopics": keywords[:MAX_SUBTOPICS]}
    )


def ask_for_details(call: Call) -> str:
    """Return a single required user field: details about the subtopic."""
    return json.dumps({"fields": {f"{call.context['subtopic']} details": "user"}})


def subtopics_from_keywords(call: Call) -> str:
    """Return the topic's keywords as its subtopic names, with bigrams before unigrams."""
    keywords = [
        keyword for keyword in call.context["keywords"].split(", ") if keyword
    ] or ["other requests"]
    phrases = sorted(keywords, key=lambda keyword: " " not in keyword)[:MAX_SUBTOPICS]
    return json.dumps({"id": call.context["topic"], "subtopics": phrases})


def fields_from_patterns(patterns: Mapping[str, str]) -> LanguageModel:
    """Return a model that requires each field whose pattern matches the examples.

    A field is a user field if its pattern matches a description, and a system field otherwise.
    """

    def extract_fields(call: Call) -> str:
        examples = call.context["examples"]
        descriptions = "\n".join(
            line for line in examples.split("\n") if line.startswith("- ")
        )
        matched = {
            name: pattern
            for name, pattern in patterns.items()
            if re.search(pattern, examples)
        }
        fields = {
            name: "user" if re.search(p, descriptions) else "system"
            for name, p in matched.items()
        }
        return json.dumps({"fields": fields})

    return extract_fields


def ask_field_by_field(call: Call) -> str:
    """Ask for one required field per turn, and mark the case as solved once all have been answered."""
    remaining_fields = call.context["user_fields"][call.context["user_turns"] - 1 :]
    response = (
        f"Could you tell me the {remaining_fields[0]}?"
        if remaining_fields
        else "Thank you, that is all we need."
    )
    # Reply parsers stop at the first closing brace, so any inside the response must be escaped.
    escaped = json.dumps(response).replace("}", r"\u007d")
    return f'{{"response": {escaped}, "solved": {json.dumps(not remaining_fields)}}}'
