"""Queries that apply each operator to a full table in a data directory, using production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    crc32,
    floor,
    get,
    lit,
    octet_length,
    sha2,
    size,
    transform,
    when,
    zeroifnull,
)

from ticketloom.llm import mixing, piece_codec, warc
from ticketloom.llm.divergence import audit_sources
from ticketloom.llm.jaccard_join import near_duplicate_groups
from ticketloom.llm.language_id import fit_language_model, identify_language
from ticketloom.llm.line_dedup import remove_repeated_lines
from ticketloom.llm.quality import assess_quality
from ticketloom.llm.resampling import fit_importance, resample
from ticketloom.llm.scratch import frees_shuffles
from ticketloom.llm.substring_dedup import remove_repeated_windows
from ticketloom.llm.suffix_dedup import remove_earlier_passages
from ticketloom.llm.top_k import top_k
from ticketloom.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_rules_df
from ticketloom.scaling.lookups import join_lookup
from ticketloom.scaling.ranking import add_group_index
from ticketloom.scaling.sizing import repartition_if_small
from ticketloom.scaling.storage import resolve_output_folder

__all__ = [
    "language_id",
    "source_mix",
    "line_dedup",
    "sentencepiece",
    "jaccard_join",
    "suffix_array_dedup",
    "exact_top_k",
    "quality_rules",
    "warc_round_trip",
    "substring_dedup",
    "url_filter",
    "source_divergence",
    "importance_resampling",
]

MIX_WEIGHTS = (3, 1, 2)
MIX_SCALE = 1.5
MIX_MAX_EPOCHS = 2

# Default URL filter rules for the crawl, as (verdict, host, path).
URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the `documents`, `embeddings`, `pages` or `benchmark` Parquet table from a data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def build_round_robin_targets(sizes: DataFrame) -> DataFrame:
    """Build the standard mix targets, assigning `MIX_WEIGHTS` round-robin to sources ordered by name, nulls last."""
    sources = sizes.select("source", mixing.source_key().alias("key")).distinct()
    weight = get(lit(list(MIX_WEIGHTS)), (col("turn") % len(MIX_WEIGHTS)).cast("int"))
    weights = add_group_index(sources, [], ["key"], "turn").select(
        "source", weight.alias("weight")
    )
    return mixing.compute_source_targets(sizes, weights, MIX_SCALE, MIX_MAX_EPOCHS)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on an 80% split. The rest are flagged `held_out`."""
    docs = read_corpus_table(spark, data_dir).withColumn(
        "held_out", crc32(col("doc_id").cast("string")) % 5 == 0
    )
    model = fit_language_model(docs.filter("not held_out"))
    return identify_language(repartition_if_small(docs, "doc_id"), model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


@frees_shuffles
def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources to their target sizes and return each document's number of words used and schedule slots."""
    sizes = mixing.document_sizes(read_corpus_table(spark, data_dir))
    targets = build_round_robin_targets(sizes)
    usage = mixing.with_token_usage(
        sizes, mixing.build_schedule(sizes, targets)
    ).withColumn("key", mixing.source_key())
    mixed = join_lookup(
        usage, targets.withColumn("key", mixing.source_key()).drop("source"), ["key"]
    )
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "slots"
    )


@frees_shuffles
def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within an edit distance of two from an earlier line in the corpus."""
    deduplicated = remove_repeated_lines(
        repartition_if_small(read_corpus_table(spark, data_dir), "doc_id")
    )
    return deduplicated.select(
        "doc_id",
        size("removed_lines").cast("bigint").alias("n_removed"),
        "removed_lines",
        "text",
    )


def sentencepiece(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Tokenise each document into piece ids and report whether they decode back to the original text."""
    docs = repartition_if_small(read_corpus_table(spark, data_dir), "doc_id").select(
        "doc_id", "text"
    )
    encoded = piece_codec.encode(docs, piece_codec.load_transducer(model_path))
    return encoded.withColumn(
        "n_tokens", zeroifnull(array_size("token_ids")).cast("bigint")
    )


@frees_shuffles
def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using five-word shingles and a Jaccard threshold of 0.8."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir))


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings found in an earlier document. Return removal counts and a hash of the remaining text."""
    deduplicated = remove_earlier_passages(read_corpus_table(spark, data_dir))
    n_spans = size("spans").cast("bigint")
    digest = sha2("kept", 256)
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans.alias("n_spans"),
        digest.alias("kept_sha256"),
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every 50th embedding by inner product, quantising to steps of 1 / 256."""
    quantised = transform(
        "embedding",
        lambda x: when(F.abs(x) < float("inf"), floor(x.cast("double") * 256)),
    )
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", quantised.alias("vector")
    )
    return top_k(vectors.filter("vec_id % 50 = 0"), vectors)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, whether it is kept, and its text after line filtering."""
    assessed = assess_quality(
        repartition_if_small(read_corpus_table(spark, data_dir), "doc_id")
    ).select("doc_id", "quality.*")
    n_failed_lines = size(array_compact("line_faults")).cast("bigint")
    return assessed.withColumn("n_failed_lines", n_failed_lines).drop("line_faults")


@frees_shuffles
def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages in `output_dir` and read them back. Response sizes and digests come from the bytes read."""
    archive_dir = resolve_output_folder(spark, output_dir)
    warc.write_archive(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return warc.read_archive(spark, archive_dir).select(
        "page_id",
        coalesce(octet_length("payload"), "payload_bytes").alias("payload_bytes"),
        coalesce(sha2("payload", 256), "payload_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 35-word windows duplicated in the corpus. Return removal counts and a hash of the remaining text."""
    deduplicated = remove_repeated_windows(
        read_corpus_table(spark, data_dir), keep_spacing=False
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


@frees_shuffles
def url_filter(
    spark: SparkSession, data_dir: str, rules_path: str | None = None
) -> DataFrame:
    """Return each page's host, path and verdict, using the Parquet rules at `rules_path` or `URL_RULES` by default."""
    rules = (
        spark.read.parquet(rules_path)
        if rules_path
        else create_rules_df(spark, URL_RULES)
    )
    verdicts = apply_url_rules(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url"), rules
    )
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "canonical_rule"
    )


@frees_shuffles
def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's divergence from other sources in the same language, and its ten most distinctive terms."""
    return audit_sources(
        repartition_if_small(read_corpus_table(spark, data_dir), "doc_id")
    )


def importance_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each document by its similarity to the `benchmark` texts, and rank the 5% that are sampled."""
    docs = repartition_if_small(read_corpus_table(spark, data_dir), "doc_id")
    resampled = resample(
        docs, fit_importance(docs, read_corpus_table(spark, data_dir, "benchmark"))
    )
    return resampled.select(
        "doc_id", "n_features", "weight", "score", "rank", "n_words"
    )
