"""Generate subtopics, match tickets to them, and derive their required-field schemas."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    col,
    concat,
    count,
    get,
    lit,
    nanvl,
    posexplode,
    struct,
    transform,
    when,
)

from ticketloom.functions.arrays import coalesce_empty
from ticketloom.functions.prompts import field_prompt, render_template, subtopic_prompt
from ticketloom.functions.replies import (
    parse_field_reply,
    get_fields_by_provider,
    read_field_reply,
    read_subtopic_reply,
    parse_subtopic_reply,
)
from ticketloom.functions.text import (
    trim_and_lower,
    has_text,
    or_default,
    strip,
    truncate_words,
)
from ticketloom.models.interfaces import Encoder, LanguageModel, SamplingSettings
from ticketloom.operators.candidates import with_ranked_candidates
from ticketloom.operators.generation import (
    RetryPolicy,
    generate,
    compute_per_distinct_value,
)
from ticketloom.operators.inference import embed, embed_packed
from ticketloom.scaling.ranking import (
    first_per_key,
    collect_in_rank_order,
    last_per_key,
    top_k_per_group,
)
from ticketloom.scaling.sizing import repartition_by_cores
from ticketloom.scaling.storage import materialize

NO_MATCH = "None"
UNMATCHED_GROUP = "unknown"
SUBTOPIC_SETTINGS = SamplingSettings(max_tokens=256, temperature=0.4)
FIELD_SETTINGS = SamplingSettings(max_tokens=512, temperature=0.4)


def get_current_subtopics(catalog_df: DataFrame) -> DataFrame:
    """Explode each topic's latest catalog entry into one row per `phrase`, with its `position` in the list.

    The catalog holds either plain `phrases` or `subtopics` structs of phrase and embedding. Embeddings are preserved.
    """
    if "phrases" in catalog_df.columns:
        catalog_df = catalog_df.withColumn(
            "subtopics", transform("phrases", lambda p: struct(p.alias("phrase")))
        )
    latest_df = last_per_key(
        catalog_df.select("topic", "entry_no", "subtopics"), ["topic"], "entry_no"
    )
    exploded_df = latest_df.select(
        "topic", posexplode("subtopics").alias("position", "subtopic")
    )
    return exploded_df.select("topic", "position", "subtopic.*").filter(
        col("phrase").isNotNull()
    )


def embed_subtopics(catalog_df: DataFrame, encoder: Encoder) -> DataFrame:
    """Embed the current subtopics and materialize the result for reuse across all tickets."""
    return materialize(embed(get_current_subtopics(catalog_df), "phrase", encoder))


def split_fields(df: DataFrame) -> DataFrame:
    """Replace `required_fields` with its field names, split by provider into `user_fields` and `system_fields`."""
    field_columns = {
        f"{provider}_fields": get_fields_by_provider("required_fields", provider)
        for provider in ("user", "system")
    }
    return df.withColumns(field_columns).drop("required_fields")


def with_schemas(subtopics_df: DataFrame, schemas_df: DataFrame) -> DataFrame:
    """Add `has_schema`, `user_fields` and `system_fields` from the first schema for each topic and phrase.

    The join ignores case and surrounding whitespace. A schema with no fields still sets `has_schema`.
    """
    keyed_df = schemas_df.select(
        "topic",
        trim_and_lower("subtopic").alias("_phrase"),
        "entry_no",
        "required_fields",
    )
    deduplicated_df = first_per_key(keyed_df, ["topic", "_phrase"], "entry_no")
    joined_df = subtopics_df.withColumn("_phrase", trim_and_lower("phrase")).join(
        deduplicated_df, ["topic", "_phrase"], "left"
    )
    schema_columns = {
        "has_schema": col("entry_no").isNotNull(),
        "required_fields": coalesce_empty("required_fields"),
    }
    return split_fields(joined_df.withColumns(schema_columns)).drop(
        "_phrase", "entry_no"
    )


def match(
    tickets_df: DataFrame,
    subtopics_df: DataFrame,
    tolerance: float = 0.0,
    decimals: int | None = None,
) -> DataFrame:
    """Add each ticket's closest `matched_subtopic` and its `similarity`; 'None' if it has no summary or candidates.

    Similarities are rounded to `decimals`, if given. Candidates within `tolerance` of the best similarity are
    treated as tied, and the one with the lowest position is selected.
    """
    tied_candidates = F.filter(
        "ranked",
        lambda entry: entry["similarity"] >= get("ranked", 0)["similarity"] - tolerance,
    )
    by_position = transform(
        tied_candidates,
        lambda entry: struct(entry["position"].alias("position"), entry.alias("entry")),
    )
    best_match = when(has_text("summary"), array_min(by_position)["entry"])
    ranked_df = with_ranked_candidates(tickets_df, subtopics_df, decimals=decimals)
    phrase = or_default("best.phrase", NO_MATCH).alias("matched_subtopic")
    return ranked_df.select(*tickets_df.columns, best_match.alias("best")).select(
        *tickets_df.columns, phrase, "best.similarity"
    )


def match_summaries(
    tickets_df: DataFrame, catalog_df: DataFrame, encoder: Encoder
) -> DataFrame:
    """Run `match` on the `summary` text, embedding each distinct (topic, summary) pair once.

    Similarities that differ only by floating-point error are treated as ties.
    """
    candidates_df = embed_subtopics(catalog_df, encoder)

    def embed_and_match(distinct_df: DataFrame) -> DataFrame:
        return match(
            embed_packed(distinct_df, "summary", encoder), candidates_df, tolerance=1e-6
        )

    return compute_per_distinct_value(
        tickets_df,
        [col("topic"), col("summary")],
        embed_and_match,
        ["matched_subtopic", "similarity"],
    )


def group_name(subtopic_col: str = "matched_subtopic") -> Column:
    """Return the grouping key for example tickets: the matched subtopic, or 'unknown' if there is no match."""
    return when(col(subtopic_col) != NO_MATCH, col(subtopic_col)).otherwise(
        UNMATCHED_GROUP
    )


def examples(matched_df: DataFrame, n: int = 3, max_words: int = 100) -> DataFrame:
    """Return the ids and truncated prompt text of the top `n` tickets by topic probability per topic and subtopic."""
    assigned_df = matched_df.filter(col("topic").isNotNull()).withColumn(
        "subtopic", group_name()
    )
    probability = nanvl("topic_probability", lit(None).cast("double"))
    top_tickets_df = top_k_per_group(
        assigned_df,
        ["topic", "subtopic"],
        [probability.desc_nulls_last(), "ticket_id"],
        n,
    )
    truncated_texts = {
        name: truncate_words(or_default(name, ""), max_words)
        for name in ("description", "comments")
    }
    example = render_template(
        "- Ticket Description: $description\nTicket Comment: $comments",
        **truncated_texts,
    )
    return top_tickets_df.groupBy("topic", "subtopic").agg(
        collect_in_rank_order("ticket_id").alias("ticket_ids"),
        array_join(collect_in_rank_order(example), "\n\n").alias("examples"),
    )


def count_group_tickets(matched_df: DataFrame) -> DataFrame:
    """Count tickets per topic and subtopic, using the same grouping keys as `examples`."""
    return matched_df.groupBy("topic", group_name().alias("subtopic")).agg(
        count("*").alias("tickets")
    )


def _is_valid_subtopic_reply(answer: str, context: Mapping) -> bool:
    return read_subtopic_reply(answer)[0] == "ok"


def _is_valid_field_reply(answer: str, context: Mapping) -> bool:
    return read_field_reply(answer)[0] == "ok"


def name_subtopics(
    samples_df: DataFrame,
    model: LanguageModel,
    retry_policy: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Generate `subtopics` (empty on failure) from each topic's samples, with the prompt's `digest` and `attempts`.

    Invalid responses are retried, but calls that raise an exception are not.
    """
    bullets = transform("docs", lambda text: concat(lit("\n- "), strip(text)))
    topics_df = (
        repartition_by_cores(samples_df, "topic")
        .withColumn("digest", array_join(bullets, ""))
        .drop("docs")
    )
    prompt = subtopic_prompt(col("topic"), "keywords", "digest")
    responses_df = generate(
        topics_df,
        prompt,
        model,
        SUBTOPIC_SETTINGS,
        retry_policy._replace(after=("invalid",)),
        _is_valid_subtopic_reply,
    )
    phrases = coalesce_empty(parse_subtopic_reply("answer")["subtopics"]).alias(
        "subtopics"
    )
    return materialize(responses_df).select("topic", "digest", phrases, "attempts")


def derive_fields(
    groups_df: DataFrame,
    model: LanguageModel,
    retry_policy: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Add the `required_fields` the model extracts from each group's `examples` (empty on failure), and `attempts`."""
    prompt = field_prompt("subtopic", "examples")
    responses_df = generate(
        repartition_by_cores(groups_df, "topic", "subtopic"),
        prompt,
        model,
        FIELD_SETTINGS,
        retry_policy,
        _is_valid_field_reply,
    )
    fields = coalesce_empty(parse_field_reply("answer")["required_fields"]).alias(
        "required_fields"
    )
    return materialize(responses_df).select(*groups_df.columns, fields, "attempts")


def to_subtopic_catalog(subtopics_df: DataFrame) -> DataFrame:
    """Convert the output of `name_subtopics` to catalog entries, with `entry_no` ordered by topic."""
    return subtopics_df.selectExpr("topic AS entry_no", "topic", "subtopics AS phrases")


def to_field_catalog(schemas_df: DataFrame) -> DataFrame:
    """Convert the output of `derive_fields` to catalog entries, with `entry_no` ordered by topic and subtopic."""
    return schemas_df.select(
        struct("topic", "subtopic").alias("entry_no"),
        "topic",
        "subtopic",
        "required_fields",
    )
