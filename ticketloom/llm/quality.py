"""Quality filtering: drop low-quality lines, then reject documents that lose too much text. Uses no Python UDFs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    lit,
    regexp_count,
    regexp_instr,
    regexp_replace,
    reverse,
    right,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from ticketloom.functions.arrays import let
from ticketloom.llm.words import WORD_PATTERN, words

SYMBOL_PATTERN = "[#*$%&|<>]"

# Characters that end a sentence, may follow a sentence terminator, or separate navigation menu entries.
SENTENCE_TERMINATORS = ".!?…。！？؟।"
CLOSING_PUNCTUATION = "\"'’”»)\\]」』"
MENU_SEPARATORS = "|»›•·>"

# Phrases common in legal notices, consent banners and placeholder text.
BOILERPLATE_PATTERNS = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "uses? cookies",
)

_POSITION_MASK = 2**31 - 1


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level thresholds. `boilerplate` holds case-insensitive regex patterns."""

    max_unfinished_share: float = 0.5
    max_mark_share: float = 0.15
    max_menu_entry_chars: int = 25
    max_notice_chars: int = 200
    boilerplate: tuple[str, ...] = BOILERPLATE_PATTERNS
    max_lost_share: float = 0.4
    min_words: int = 50
    max_repeated_percent: int = 50

    def line_fault(self, line: Column) -> Column:
        """Return the first rule that the line fails, or null if it passes or contains no words.

        - `navigation`: two or more separators split the line into short entries.
        - `boilerplate`: the line is short and contains a boilerplate phrase.
        - `punctuation`: most of the line is an unterminated sentence, or too much of it is runs of symbols.
        """

        def get_first_failed_rule(length: Column) -> Column:
            def is_menu(n_separators: Column) -> Column:
                return (n_separators >= 2) & (
                    length <= (n_separators + 1) * self.max_menu_entry_chars
                )

            boilerplate_regex = "(?i)" + ("|".join(self.boilerplate) or "(?!)")
            terminator_from_end = regexp_instr(
                reverse(line), lit(f"[{SENTENCE_TERMINATORS}]")
            )
            is_unterminated = ~right(line, lit(8)).rlike(
                f"[{SENTENCE_TERMINATORS}][{CLOSING_PUNCTUATION}\\s]*$"
            ) & (
                (terminator_from_end == 0)
                | (terminator_from_end > length * self.max_unfinished_share)
            )
            symbol_run_chars = length - F.length(
                regexp_replace(line, "[!?#*$%&]{2,}+", "")
            )
            return (
                when(
                    let(regexp_count(line, lit(f"[{MENU_SEPARATORS}]")), is_menu),
                    "navigation",
                )
                .when(
                    (length <= self.max_notice_chars) & line.rlike(boilerplate_regex),
                    "boilerplate",
                )
                .when(
                    is_unterminated | (symbol_run_chars > length * self.max_mark_share),
                    "punctuation",
                )
            )

        return when(
            line.rlike(WORD_PATTERN), let(F.length(line), get_first_failed_rule)
        )


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add a `quality` struct column with metrics for each `text` and whether to keep it. Requires no shuffle.

    - Input metrics: `n_words`; `word_chars`; `n_symbols`; `n_dup_lines`, the number of lines that contain a word and
      duplicate an earlier line; `n_repeat_words`, the number of words in trigrams that occur more than once; and
      `base_failed`, true if the text is too short or too repetitive.
    - Cleaning results: `line_faults`, the failed rule or null for each line; `clean_text`, the lines that pass;
      `lost_share`, the fraction of characters removed; and `kept`, true if `lost_share` is within the limit and
      `base_failed` is false.

    Null text is treated as empty and is not kept. Rows are evaluated independently, so ids, ties and duplicates have
    no effect. Long texts are not truncated. An existing `quality` column is replaced, and no other column name can
    collide. Empty input produces empty output.
    """
    text = coalesce(col("text").cast("string"), lit(""))

    def compute_metrics(tokens: Column) -> Column:
        lines_with_words = F.filter(
            split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
        )
        metric_columns = {
            "n_words": size(tokens),
            "word_chars": F.length(concat_ws("", tokens)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(
                lines_with_words,
                lambda lines: size(lines) - size(array_distinct(lines)),
            ),
            "n_repeat_words": _count_words_in_repeated_trigrams(tokens),
        }
        return struct(
            *(
                column.cast("bigint").alias(name)
                for name, column in metric_columns.items()
            )
        )

    def clean_lines(lines: Column) -> Column:
        def drop_failed_lines(failed_rules: Column) -> Column:
            valid_lines = F.filter(
                lines, lambda _, index: get(failed_rules, index).isNull()
            )
            return struct(
                failed_rules.alias("line_faults"),
                concat_ws("\n", valid_lines).alias("clean_text"),
            )

        return let(transform(lines, rules.line_fault), drop_failed_lines)

    def build_quality_struct(metrics: Column, cleaned: Column) -> Column:
        n_words = metrics["n_words"]
        base_failed = (n_words < rules.min_words) | (
            100 * metrics["n_repeat_words"] > rules.max_repeated_percent * n_words
        )
        lost_share = 1 - coalesce(
            try_divide(F.length(cleaned["clean_text"]), F.length(text)), lit(1.0)
        )
        return (
            metrics.withField("base_failed", base_failed)
            .withField("kept", ~base_failed & (lost_share <= rules.max_lost_share))
            .withField("lost_share", lost_share)
            .withField("line_faults", cleaned["line_faults"])
            .withField("clean_text", cleaned["clean_text"])
        )

    metrics = let(words(text), compute_metrics)
    cleaned = let(split(text, "\n"), clean_lines)
    return docs.withColumn(
        "quality",
        let(metrics, lambda m: let(cleaned, lambda c: build_quality_struct(m, c))),
    )


def _count_words_in_repeated_trigrams(tokens: Column) -> Column:
    """Count words in repeated trigrams. A numeric sort by hash finds the few candidates; a sort by text verifies them."""

    def get_trigram(position: Column) -> list[Column]:
        return [
            get(tokens, position),
            get(tokens, position + 1),
            get(tokens, position + 2),
        ]

    def pack_hash_and_position(position: Column) -> Column:
        return (
            xxhash64(*get_trigram(position))
            .bitwiseAND(~_POSITION_MASK)
            .bitwiseOR(position)
        )

    def resolve_trigram(key: Column) -> Column:
        position = key.bitwiseAND(_POSITION_MASK).cast("int")
        return struct(
            concat_ws(" ", *get_trigram(position)).alias("words"),
            position.alias("place"),
        )

    def count_covered_words(starts: Column) -> Column:
        return size(
            array_distinct(
                flatten(transform(starts, lambda start: sequence(start, start + 2)))
            )
        )

    keys = transform(sequence(lit(0), size(tokens) - 3), pack_hash_and_position)
    candidates = _filter_duplicates_by_key(
        keys, lambda key: shiftright(key, _POSITION_MASK.bit_length())
    )
    repeated = _filter_duplicates_by_key(
        transform(candidates, resolve_trigram), lambda entry: entry["words"]
    )
    return when(size(tokens) > 3, count_covered_words(repeated["place"])).otherwise(0)


def _filter_duplicates_by_key(
    items: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return the items whose key occurs more than once. `key_fn` must extract the leading part of the sort key."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def matches_neighbour(item: Column, index: Column) -> Column:
            return key_fn(item).isin(
                key_fn(get(sorted_items, index - 1)),
                key_fn(get(sorted_items, index + 1)),
            )

        return F.filter(sorted_items, matches_neighbour)

    return let(sort_array(items), keep_duplicates)
