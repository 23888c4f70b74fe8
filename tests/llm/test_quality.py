"""Tests for quality counts against a brute-force reference, and for line rules on synthetic pages."""

import random
import re
from collections import Counter

from pyspark.sql.functions import col

from tests.llm.corpora import (
    documents,
    make_overlapping_texts,
    random_text,
    split_words,
)
from tests.support import (
    assert_same_rows,
    data_dir,
    evaluate_expression,
    physical_plan,
    records,
    read_table_records,
)
from ticketloom.llm import quality, queries
from ticketloom.llm.quality import QualityRules, assess_quality

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def expected_base_counts(doc_id: int | None, text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            pos + offset
            for pos, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 2 * n_repeated > len(words)
    values = (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )
    return {"doc_id": doc_id, **dict(zip(BASE_COLUMNS, values))}


def test_counts_match_brute_force(spark):
    texts = [
        *make_overlapping_texts(0),
        "a a a",
        "a a a a",
        "x\n\nx\n \n \nx\r\nx",
        "#*$ %&|<>",
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "no id")]
    assessed = assess_quality(documents(spark, rows, "quality", "kept")).select(
        "doc_id", "quality.*"
    )
    assert_same_rows(
        records(assessed.select("doc_id", *BASE_COLUMNS)),
        [expected_base_counts(*row) for row in rows],
    )
    assert assessed.filter("kept is null or (kept and base_failed)").isEmpty()


def passes(line: str) -> bool:
    n_separators = sum(map(line.count, quality.MENU_SEPARATORS))
    is_menu = n_separators >= 2 and len(line) <= 25 * (n_separators + 1)
    is_boilerplate = len(line) <= 200 and any(
        re.search(pattern, line.lower()) for pattern in quality.BOILERPLATE_PATTERNS
    )
    terminator_pos = max(map(line.rfind, quality.SENTENCE_TERMINATORS))
    is_terminated = terminator_pos >= max(0, len(line) - 8) and re.fullmatch(
        f"[{quality.CLOSING_PUNCTUATION}\\s]*", line[terminator_pos + 1 :]
    )
    is_mostly_unterminated = not is_terminated and 2 * (
        len(line) - terminator_pos
    ) > len(line)
    has_excess_symbols = sum(map(len, re.findall("[!?#*$%&]{2,}", line))) > 0.15 * len(
        line
    )
    return not (
        split_words(line)
        and (is_menu or is_boilerplate or is_mostly_unterminated or has_excess_symbols)
    )


def test_clean_text_and_kept_flag_match_brute_force_on_corpus(spark):
    expected = []
    for row in read_table_records(data_dir("sf0.01"), "documents"):
        cleaned = "\n".join(filter(passes, row["text"].split("\n")))
        is_kept = not expected_base_counts(None, row["text"])["base_failed"] and len(
            cleaned
        ) >= 0.6 * len(row["text"])
        expected.append(
            {"doc_id": row["doc_id"], "clean_text": cleaned, "kept": is_kept}
        )
    assert_same_rows(
        records(queries.quality_rules(spark, data_dir("sf0.01")).select(*expected[0])),
        expected,
    )


def test_each_line_rule(spark):
    expected_faults = {
        "The depot opens at nine.": None,
        'She said: "Come in!" \r': None,
        "今日は晴れです。": None,
        "A long first sentence ends in the usual way. Then a tag": None,
        "   ": None,
        "Read more": "punctuation",
        "Hi. and then it just goes on and on": "punctuation",
        "BUY!! NOW!! CHEAP!!": "punctuation",
        "Home | About | Contact.": "navigation",
        "Copyright 2020. ALL RIGHTS RESERVED.": "boilerplate",
        "They argued about the privacy policy "
        + "for a long time " * 15
        + "that day.": None,
    }
    assert evaluate_expression(
        spark, QualityRules().line_fault(col("value")), list(expected_faults)
    ) == list(expected_faults.values())


def test_document_is_rejected_when_too_much_text_is_removed(spark):
    rng = random.Random(0)
    body = random_text(rng, 80) + "."
    menu = " | ".join(random_text(rng, 70).split())
    rows = [
        (1, f"Home | News | Shop\n{body}\n\nAll rights reserved."),
        (2, f"{body}\n{menu}"),
        (3, None),
    ]
    low_loss, high_loss, null_text = (
        row["quality"]
        for row in records(assess_quality(documents(spark, rows)), "doc_id")
    )
    assert low_loss["kept"] and low_loss["clean_text"] == f"{body}\n"
    assert low_loss["line_faults"] == ["navigation", None, None, "boilerplate"]
    assert (
        not high_loss["kept"]
        and not high_loss["base_failed"]
        and high_loss["clean_text"] == body
    )
    assert not null_text["kept"] and (
        null_text["clean_text"],
        null_text["lost_share"],
    ) == ("", 0)


def test_empty_table(spark):
    assert records(assess_quality(documents(spark, []))) == []


def test_query_matches_brute_force_counts_without_python_udfs(spark):
    result = queries.quality_rules(spark, data_dir("sf0.001"))
    expected = [
        expected_base_counts(row["doc_id"], row["text"])
        for row in read_table_records(data_dir("sf0.001"), "documents")
    ]
    assert_same_rows(records(result.select("doc_id", *BASE_COLUMNS)), expected)
    assert (
        result.filter("kept").count() > 0.9 * result.filter("not base_failed").count()
    )
    assert not re.search("Python|Arrow", physical_plan(result))
