"""Small test corpora. All text is synthetic."""

import random
import re

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import assert_same_rows, data_dir, frame, records

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One",
    "a b   c",
    "漢字 😀 ñ\x00x",
    "12 34 !!",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(rng: random.Random, num_words: int, alphabet: str = "abcdeéfgh") -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, 7))) for _ in range(num_words)
    )


def perturb_words(rng: random.Random, text: str, num_changes: int) -> str:
    words = text.split(" ")
    for _ in range(num_changes):
        words[rng.randrange(len(words))] = random_text(rng, 1)
    return " ".join(words)


def make_overlapping_texts(seed: int) -> list[str | None]:
    """Return edge cases, exact and near duplicates, shared passages, periodic text and one long document, shuffled."""
    rng = random.Random(seed)
    passage = random_text(rng, 60)
    base_text = random_text(rng, 150)
    long_text = random_text(rng, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[70_000:71_000],
        "ab " * 400,
        "ab " * 90 + "c",
        "x" * 3000,
    ]
    texts += [base_text] * 5 + [
        base_text.upper(),
        base_text.replace(" ", "\n\t"),
        f"{random_text(rng, 50)} " * 2,
        "x" * 50,
        "x" * 49,
    ]
    texts += [
        f"{random_text(rng, period)} " * (num_words // period)
        for period in (1, 2, 5)
        for num_words in (36, 41, 47, 70)
    ]
    texts += [perturb_words(rng, base_text, rng.randint(1, 6)) for _ in range(40)]
    texts += [
        f"{random_text(rng, rng.randint(0, 20))} {passage} {random_text(rng, 3)}"
        for _ in range(30)
    ]
    texts += [random_text(rng, rng.randint(1, 120), "ab") for _ in range(20)]
    return rng.sample(texts, len(texts))


def documents(
    spark: SparkSession, rows: list[tuple], *conflicting_columns: str, schema: str = ""
) -> DataFrame:
    """Build a (doc_id, text, ...) DataFrame, adding `conflicting_columns` to test for column name collisions."""
    df = frame(spark, rows, f"doc_id bigint, text string{schema}")
    return df.withColumns({name: lit("extra") for name in conflicting_columns})


def assert_query_matches_sql(spark: SparkSession, query, sql: str) -> None:
    sf_dir = data_dir("sf0.001")
    with duckdb.connect() as connection:
        for table_name in ("documents", "embeddings", "pages"):
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{sf_dir}/{table_name}.parquet'"
            )
        expected = connection.sql(sql).to_arrow_table()
    result_df = query(spark, sf_dir)
    assert result_df.columns == expected.column_names
    assert_same_rows(records(result_df), expected.to_pylist())
