"""Turn raw documents into training tokens: filter by language, deduplicate lines and documents, mix sources, tokenize.

Every stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. Stages read the five
columns of `documents` and ignore any others, and all but the last return those five. Texts are never truncated, ties
are broken by the smaller id, and empty input produces empty output.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    col,
    explode,
    length,
    monotonically_increasing_id,
    regexp_extract,
    size,
    split,
    struct,
    zeroifnull,
)

from ticketloom.functions.text import LETTERS
from ticketloom.llm import mixing, piece_codec
from ticketloom.llm.jaccard_join import near_duplicate_groups
from ticketloom.llm.language_id import (
    UNDETERMINED,
    fit_language_model,
    identify_language,
)
from ticketloom.llm.line_dedup import remove_repeated_lines
from ticketloom.llm.queries import read_corpus_table, build_round_robin_targets
from ticketloom.llm.scratch import frees_shuffles
from ticketloom.llm.words import WORD_PATTERN
from ticketloom.scaling.ranking import first_per_key
from ticketloom.scaling.sizing import (
    REPARTITION_THRESHOLD_BYTES,
    estimate_size_bytes,
    repartition_if_small,
)
from ticketloom.scaling.storage import materialize_and_clean_up, exists, materialize

OUTPUT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MIN_LANGUAGE_SCORE = 0.6


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    min_score: float = MIN_LANGUAGE_SCORE,
    **fit_options: int,
) -> DataFrame:
    """Drop documents that have no letters or whose dominant language covers less than about `min_score` of the text.

    Null and empty texts are dropped. Filtering depends only on the text: a null `lang` just excludes the row from
    training, and duplicate rows are kept. If no document is labelled, there is no training data and every text that
    contains a letter is kept.
    """
    docs = docs.select(OUTPUT_COLUMNS)
    model = fit_language_model(docs, **fit_options)
    if model.languages == [UNDETERMINED]:
        return docs.filter(col("text").rlike(LETTERS))
    scored_df = identify_language(repartition_if_small(docs, "doc_id"), model)
    return scored_df.filter(
        (col("score") >= min_score) & (col("lang_pred") != UNDETERMINED)
    ).select(OUTPUT_COLUMNS)


@frees_shuffles
def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line, then drop documents with no words left.

    Null and empty texts are dropped. Rows with a null id pass through unchanged. Duplicate rows are cleaned
    identically and kept.
    """
    cleaned_df = remove_repeated_lines(docs.select(OUTPUT_COLUMNS)).filter(
        col("text").rlike(WORD_PATTERN)
    )
    return cleaned_df.withColumn("n_chars", length("text").cast("bigint")).select(
        OUTPUT_COLUMNS
    )


@frees_shuffles
def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group.

    Line dedup removes exactly the lines that a near duplicate shares with its original. Documents are therefore
    deduplicated twice: first by their groups in the original `documents` table in `sf_dir`, then by the groups of the
    current texts. Both similarity joins read their table directly from storage and only ids are combined, so no extra
    copy of the texts is stored while a join runs.

    Rows with no words or a null id belong to no group and are kept. If several rows share an id, only one is kept.
    """
    docs = docs.select(OUTPUT_COLUMNS)
    texts_df = docs.select("doc_id", "text")

    def find_duplicate_ids() -> DataFrame:
        if not exists(spark, f"{sf_dir}/documents.parquet"):
            return _duplicate_ids_to_drop(_near_duplicate_members(texts_df))
        first_pass_ids_df = materialize_and_clean_up(
            spark,
            lambda: _duplicate_ids_to_drop(
                _members_from_originals(texts_df, read_corpus_table(spark, sf_dir))
            ),
        )
        return first_pass_ids_df.union(
            _duplicate_ids_to_drop(
                _near_duplicate_members(texts_df).join(
                    first_pass_ids_df, "doc_id", "anti"
                )
            )
        )

    drop_ids_df = materialize_and_clean_up(spark, find_duplicate_ids)
    non_unique_ids_df = materialize(
        docs.groupBy("doc_id")
        .count()
        .filter("count > 1")
        .join(drop_ids_df, "doc_id", "anti")
    )
    first_rows_df = first_per_key(
        docs.join(non_unique_ids_df, "doc_id", "semi"),
        ["doc_id"],
        struct(*OUTPUT_COLUMNS),
    )
    return docs.join(
        drop_ids_df.union(non_unique_ids_df.select("doc_id")), "doc_id", "anti"
    ).union(first_rows_df)


def _near_duplicate_members(texts_df: DataFrame) -> DataFrame:
    """Return the `doc_id` and `component_id` of every document that has a near duplicate."""

    def find_members() -> DataFrame:
        duplicates_df = near_duplicate_groups(texts_df).filter("doc_id != component_id")
        return duplicates_df.select(
            explode(array("doc_id", "component_id")).alias("doc_id"), "component_id"
        ).distinct()

    return materialize_and_clean_up(texts_df.sparkSession, find_members)


def _duplicate_ids_to_drop(members_df: DataFrame) -> DataFrame:
    min_ids_df = members_df.groupBy("component_id").agg(F.min("doc_id").alias("doc_id"))
    return members_df.select("doc_id").join(min_ids_df, "doc_id", "anti")


def _members_from_originals(texts_df: DataFrame, originals_df: DataFrame) -> DataFrame:
    """Return the original near-duplicate group members still in `texts_df` with the same id and no added lines."""
    originals_df = originals_df.select("doc_id", "text")
    members_df = _near_duplicate_members(originals_df)
    cleaned_df = texts_df.toDF("doc_id", "cut").join(members_df, "doc_id")
    full_text_df = originals_df.join(members_df, "doc_id", "semi")
    added_lines = array_except(split("cut", "\n"), split("text", "\n"))
    return materialize(
        cleaned_df.join(full_text_df, "doc_id")
        .filter(size(added_lines) == 0)
        .select(members_df.columns)
    )


@frees_shuffles
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents in mix order, each repeated as many times as it is sampled.

    A document that crosses its source's target is included if at least half of it fits. Texts with no words are
    dropped. A null source or id is treated like any other value, and duplicate rows are sampled equally often.
    """
    sizes_df = mixing.document_sizes(docs)
    return mixing.repeat_documents(
        docs.select(OUTPUT_COLUMNS),
        mixing.build_schedule(sizes_df, build_round_robin_targets(sizes_df)),
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece token ids and verify that they decode back to the text.

    Every row is kept, with `doc_id`, `lang`, `source` and a `position` that increases in stored row order. A null text
    gets null token ids, and an empty text gets an empty array.
    """
    texts_df = docs.select(
        "doc_id", "lang", "source", _row_order_key(docs).alias("position"), "text"
    )
    if estimate_size_bytes(docs) <= REPARTITION_THRESHOLD_BYTES:
        num_partitions = spark.sparkContext.defaultParallelism
        texts_df = texts_df.repartitionByRange(
            num_partitions, "position"
        ).sortWithinPartitions("position")
    encoded_df = piece_codec.encode(texts_df, piece_codec.load_transducer())
    return encoded_df.withColumn(
        "n_tokens", zeroifnull(array_size("token_ids")).cast("bigint")
    )


def _row_order_key(docs: DataFrame) -> Column:
    """Build a sort key for stored row order from the file names, since Spark reads a table's files largest first."""
    try:
        file_metadata = docs.metadataColumn("_metadata")
    except AnalysisException:
        return monotonically_increasing_id()
    name_parts = (
        regexp_extract(file_metadata["file_name"], pattern, 1)
        for pattern in (r"^part-(\d+)", r"[-.]c(\d+)\.")
    )
    partition_id, file_counter = (
        zeroifnull(part.try_cast("bigint")) for part in name_parts
    )
    return partition_id * 2**40 + file_counter * 2**30 + file_metadata["row_index"]


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("sentencepiece", encode_pieces),
]


@frees_shuffles
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the encoded rows in mix order.

    Each stage's output is materialized as Parquet in the shared scratch directory, and only the final output is kept.
    """
    # Fail fast if the tokenizer is missing, rather than after four stages.
    piece_codec.load_transducer()

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_corpus_table(spark, sf_dir)
        *upstream_stages, (_, stage) = stages
        return materialize_and_clean_up(
            spark, lambda: stage(spark, run_stages(upstream_stages), sf_dir)
        )

    return run_stages(STAGES).orderBy("position")
