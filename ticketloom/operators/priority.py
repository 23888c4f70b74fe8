"""Rule-based priority scoring from keywords and topics, with reports for tuning the rules."""

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_intersect,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    get,
    inline,
    lit,
    map_from_arrays,
    sha2,
    struct,
    transform,
    try_element_at,
    when,
)

from ticketloom.functions.arrays import typed_literal, let, coalesce_empty
from ticketloom.functions.prompts import RATING_INSTRUCTION, rating_prompt
from ticketloom.functions.text import strip, words
from ticketloom.models.interfaces import LanguageModel, SamplingSettings
from ticketloom.operators.budget import BudgetedModel, Question, TokenBudget
from ticketloom.operators.generation import AnswerStore, generate
from ticketloom.scaling.lookups import (
    MAX_INLINED_WORDS,
    join_lookup,
    lookup_array_items,
    explode_non_null,
)
from ticketloom.scaling.sizing import collect_bounded

PRIORITIES = ("Low", "Medium", "High")
RATING_SETTINGS = SamplingSettings(max_tokens=1, stop=("\n",))
RATING_QUESTION = Question(
    partial(rating_prompt, category="shown_category"), RATING_SETTINGS
)

_RATING_SCHEMA = "question string, answer string, error string, error_detail string"


@dataclass(frozen=True)
class ScoringProfile:
    """A named rule set with its keyword and topic weights and the score threshold for each priority."""

    name: str
    medium_from: float
    high_from: float = 3
    keyword_weight: float = 1.0
    topic_weight: float = 1.0


BATCH_PROFILE = ScoringProfile("batch", medium_from=1)
SERVING_PROFILE = ScoringProfile("serving", medium_from=2)


def priority_label(score: Column, profile: ScoringProfile) -> Column:
    """Map a score to a priority label using the profile's thresholds."""
    high = profile.high_from
    medium = profile.medium_from
    return let(
        score,
        lambda s: when(s >= high, "High").when(s >= medium, "Medium").otherwise("Low"),
    )


def with_topic_points(
    rules: DataFrame, points: Mapping[int, int], profile: ScoringProfile
) -> DataFrame:
    """Keep the keyword rules and replace all topic rules with one model's per-topic `points` for `profile`."""
    keyword_rules = rules.select("profile", "keyword", "points").filter(
        col("keyword").isNotNull()
    )
    records = [
        {"profile": profile.name, "topic": topic, "points": value}
        for topic, value in points.items()
    ]
    entries = typed_literal(
        records, "array<struct<profile: string, topic: bigint, points: int>>"
    )
    topic_rules = rules.sparkSession.range(0, 1, 1, 1).select(inline(entries))
    return keyword_rules.unionByName(topic_rules, allowMissingColumns=True)


def get_topic_points(
    rules: DataFrame, profile: ScoringProfile = BATCH_PROFILE
) -> DataFrame:
    """Return the `topic` and `points` of a profile's topic rules."""
    return rules.filter(
        (col("profile") == profile.name) & col("topic").isNotNull()
    ).select("topic", "points")


def score(
    rows: DataFrame,
    rules: DataFrame,
    profile: ScoringProfile = BATCH_PROFILE,
    text: str = "description",
    row_id: str = "ticket_id",
) -> DataFrame:
    """Add `keyword_hits`, `keyword_score`, `topic_score`, `hybrid_score` and `priority`.

    Keyword points are added for every whole-word match in `text`; `topic` points are added once.
    Rule sets of typical size are inlined as literals to avoid a join.
    """
    profile_rules = rules.filter(col("profile") == profile.name).select(
        "keyword", "topic", "points"
    )
    collected_rules = collect_bounded(profile_rules, MAX_INLINED_WORDS)
    if collected_rules is None:
        matched = _match_by_join(rows, profile_rules, text, row_id)
    else:
        matched = _match_in_row(rows, collected_rules.to_pylist(), text)

    zero = lit(0).cast("bigint")
    keyword_score = aggregate(
        coalesce_empty("keyword_hits"), zero, lambda acc, hit: acc + hit["points"]
    )
    hybrid_score = profile.keyword_weight * col(
        "keyword_score"
    ) + profile.topic_weight * col("topic_score")
    return (
        matched.withColumns(
            {
                "keyword_score": keyword_score,
                "topic_score": coalesce("topic_score", zero),
            }
        )
        .withColumn("hybrid_score", hybrid_score.cast("double"))
        .withColumn("priority", priority_label(col("hybrid_score"), profile))
    )


def _match_in_row(rows: DataFrame, rules: list[dict], text: str) -> DataFrame:
    def sum_points_by(field: str) -> Counter:
        points = Counter()
        for rule in rules:
            points[rule[field]] += rule["points"]
        del points[None]
        return points

    def to_map_literal(points: Mapping, key_type: str) -> Column:
        keys = typed_literal(list(points), f"array<{key_type}>")
        return map_from_arrays(
            keys, typed_literal(list(points.values()), "array<bigint>")
        )

    keywords = sum_points_by("keyword")
    keyword_points = to_map_literal(keywords, "string")
    topic_points = to_map_literal(sum_points_by("topic"), "bigint")
    matched_words = F.filter(words(text), lambda word: word.isin(list(keywords)))
    hits = transform(
        matched_words,
        lambda word: struct(
            word.alias("keyword"), keyword_points[word].alias("points")
        ),
    )
    return rows.withColumns(
        {"keyword_hits": hits, "topic_score": try_element_at(topic_points, "topic")}
    )


def _match_by_join(
    rows: DataFrame, rules: DataFrame, text: str, row_id: str
) -> DataFrame:
    hit = struct("keyword", F.sum("points").alias("points")).alias("value")
    keyword_lookup = (
        rules.groupBy("keyword").agg(hit).withColumnRenamed("keyword", "key")
    )
    topic_lookup = rules.groupBy("topic").agg(F.sum("points").alias("topic_score"))
    with_topics = join_lookup(rows.drop("topic_score"), topic_lookup, ["topic"])
    with_hits = lookup_array_items(
        with_topics, words(text), keyword_lookup, "keyword_hits", row_id
    )
    return with_hits.withColumn("keyword_hits", array_compact("keyword_hits"))


def priority_distribution(scored: DataFrame) -> DataFrame:
    """Return the ticket count and share of the total for each priority present in the data."""
    counts = scored.groupBy("priority").agg(count("*").alias("tickets"))
    summary = counts.agg(
        collect_list(struct("*")).alias("counts"), F.sum("tickets").alias("total")
    )
    with_total = summary.select(inline("counts"), "total")
    return with_total.select(
        "priority", "tickets", (col("tickets") / col("total")).alias("share")
    )


def priority_crosstab(scored: DataFrame, key: str) -> DataFrame:
    """Count the rows of each priority as `low`, `medium` and `high` for each non-null value of `key`."""
    counts = [
        count_if(col("priority") == name).alias(name.lower()) for name in PRIORITIES
    ]
    return scored.filter(col(key).isNotNull()).groupBy(key).agg(*counts)


def keyword_crosstab(
    scored: DataFrame, rules: DataFrame, profile: ScoringProfile = BATCH_PROFILE
) -> DataFrame:
    """Count the occurrences of each of the profile's keywords by priority, including keywords with no hits."""
    hits = explode_non_null(
        scored, col("keyword_hits")["keyword"], "keyword", "priority"
    )
    all_keywords = rules.filter(col("profile") == profile.name).select("keyword")
    return priority_crosstab(
        hits.unionByName(all_keywords, allowMissingColumns=True), "keyword"
    )


def build_training_pairs(
    scored: DataFrame, instruction: str = RATING_INSTRUCTION
) -> DataFrame:
    """Build a `prompt` and `completion` for each ticket with a description, to fine-tune a model on the rules."""
    return scored.filter(col("description").isNotNull()).select(
        "ticket_id",
        rating_prompt("description", "category", instruction).alias("prompt"),
        concat(lit(" "), "priority").alias("completion"),
    )


def rate_with_language_model(
    tickets: DataFrame,
    model: LanguageModel,
    cache_dir: str,
    budget: TokenBudget | None = None,
) -> DataFrame:
    """Rate tickets that have a description, adding `shown_category`, the model's one-word `answer` and `valid`.

    A failed call leaves the answer null and sets `error`. Answers are cached in `cache_dir`, so reruns only request
    the missing ones. A description that exceeds `budget` is rated in chunks and gets the highest chunk priority.
    """

    def generate_ratings(questions: DataFrame) -> DataFrame:
        if not budget:
            return generate(
                questions,
                RATING_QUESTION.prompt("description"),
                model,
                RATING_QUESTION.settings,
            )
        rated = BudgetedModel(model, budget, f"{cache_dir}/parts").ask_each_part(
            questions, "description", RATING_QUESTION
        )
        valid_answers = array_intersect(
            lit(list(PRIORITIES)), transform("answers", strip)
        )
        return rated.withColumn(
            "answer",
            coalesce(try_element_at(valid_answers, lit(-1)), get("answers", 0)),
        )

    shown_category = when(col("category") != "", col("category")).otherwise("None")
    with_description = tickets.filter(col("description").isNotNull()).withColumn(
        "shown_category", shown_category
    )
    keyed = with_description.withColumn(
        "question", sha2(RATING_QUESTION.prompt("description"), 256)
    )
    store = AnswerStore(tickets.sparkSession, cache_dir, _RATING_SCHEMA, ["question"])
    failed = store.complete(
        keyed.select("question", "description", "shown_category").dropDuplicates(
            ["question"]
        ),
        generate_ratings,
    )
    rated = join_lookup(
        keyed,
        store.read().union(failed).withColumn("answer", strip("answer")),
        ["question"],
    )
    return rated.drop("question").withColumn(
        "valid", coalesce(col("answer").isin(*PRIORITIES), lit(False))
    )
