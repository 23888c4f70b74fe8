"""Measure vocabulary divergence between the sources of each language and find each source's distinctive terms.

Tasks pre-aggregate term counts with Arrow compute kernels, so only the counts are shuffled. Each language's merged
vocabulary is then partitioned into shards, each a small source-by-term matrix. The metric, triangular discrimination
(Topsøe 2000), is a sum over terms, so per-shard results can be added together. All arithmetic is in integers.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from ticketloom.llm.buffers import batch_slices_by_size
from ticketloom.llm.words import text_or_empty
from ticketloom.scaling.lookups import join_lookup
from ticketloom.scaling.ranking import top_k_per_group
from ticketloom.scaling.storage import materialize_and_clean_up, materialize

SHARD_TERMS = 1_024
BLOCK_SOURCES = 256

# A term is a run of ASCII letters and non-ASCII characters.
_TERM_DELIMITER = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
_BYTES_PER_BATCH = 2**22
_GROUP_KEYS = ["lang", "source"]
_COUNTS_SCHEMA = (
    "lang string, source string, term string, count bigint, documents bigint"
)
_FINDINGS_SCHEMA = "lang string, source string, part string, item string, value bigint"


def audit_sources(
    docs: DataFrame,
    min_documents: int = 10,
    smoothing: int = 2,
    top_terms: int = 10,
    shard_terms: int = SHARD_TERMS,
    block_sources: int = BLOCK_SOURCES,
) -> DataFrame:
    """Return findings per `lang` and `source`, with columns `part`, `item`, `value` and a 1-based `rank`.

    A language's vocabulary is the terms that occur in at least `min_documents` of its documents. Relative term
    frequencies are in parts per billion, with `smoothing` added to every count. The divergence between frequencies
    p and q is (p - q)² / (p + q). `part` is one of:

    - `pair`: every other source of the language, with the divergence summed over the vocabulary.
    - `term`: the `top_terms` terms most overrepresented in the source relative to the whole language.

    A null text, language or source is treated as empty, and a source without terms is still compared. Texts are
    never truncated and rows are not deduplicated. Ties are broken by `item` in UTF-8 order. Other columns are
    ignored, and empty input produces empty output.
    """
    if smoothing < 1:
        raise ValueError("smoothing must be positive.")

    def compare_shard(counts: pa.Table, sources: pa.Table) -> pa.Table:
        return _compare_in_shard(counts, sources, smoothing, top_terms)

    def compute_findings() -> DataFrame:
        counts = materialize(_with_vocabulary(count_terms(docs), min_documents))
        by_term, by_source = _shard_counts(counts, shard_terms, block_sources)
        keys = "lang", "shard", "block"
        partial = (
            by_term.groupBy(*keys)
            .cogroup(by_source.groupBy(*keys))
            .applyInArrow(compare_shard, _FINDINGS_SCHEMA)
        )
        return partial.groupBy(*_GROUP_KEYS, "part", "item").agg(
            F.sum("value").alias("value")
        )

    findings = materialize_and_clean_up(docs.sparkSession, compute_findings)
    order = [desc("value"), asc("item")]
    rank = row_number().over(Window.partitionBy(_GROUP_KEYS).orderBy(order))
    pairs = findings.filter("part = 'pair'").withColumn("rank", rank)
    return pairs.union(
        top_k_per_group(findings.filter("part = 'term'"), _GROUP_KEYS, order, top_terms)
    )


def count_terms(docs: DataFrame) -> DataFrame:
    """Count occurrences (`count`) and document frequency (`documents`) per `lang`, `source` and `term`.

    ASCII letters are lowercased. Empty tokens at either end of a text are kept as an empty term, so a source without
    terms still has a row.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in batch_slices_by_size(
                pc.binary_length(batch["text"]).to_numpy(), _BYTES_PER_BATCH
            ):
                yield from _partial_counts(batch[row_slice]).to_batches()

    partial = docs.select(
        [text_or_empty(name).alias(name) for name in (*_GROUP_KEYS, "text")]
    ).mapInArrow(count_batches, _COUNTS_SCHEMA)
    return partial.groupBy(*_GROUP_KEYS, "term").agg(
        *(F.sum(name).alias(name) for name in ("count", "documents"))
    )


def _partial_counts(docs: pa.RecordBatch) -> pa.Table:
    tokens = pc.split_pattern_regex(pc.ascii_lower(docs["text"]), _TERM_DELIMITER)
    encoded = {name: pc.dictionary_encode(docs[name]) for name in _GROUP_KEYS}
    encoded["term"] = pc.dictionary_encode(tokens.flatten())
    occurrences = pa.table(
        {"row": pc.list_parent_indices(tokens), "term": encoded["term"].indices}
    )
    per_doc = occurrences.group_by(["row", "term"], use_threads=False).aggregate(
        [("term", "count")]
    )
    for name in _GROUP_KEYS:
        per_doc = per_doc.append_column(
            name, encoded[name].indices.take(per_doc["row"])
        )
    sums = per_doc.group_by(list(encoded), use_threads=False).aggregate(
        [("term_count", "sum"), ("row", "count")]
    )
    decoded = {
        name: codes.dictionary.take(sums[name]) for name, codes in encoded.items()
    }
    return pa.table(
        {**decoded, "count": sums["term_count_sum"], "documents": sums["row_count"]}
    )


def _with_vocabulary(counts: DataFrame, min_documents: int) -> DataFrame:
    """Null out `term` and `count` for out-of-vocabulary terms, and flag one row per vocabulary term as `is_first`.

    The input has one row per term and source, so frequent terms do not skew the window.
    """
    term_window = Window.partitionBy("lang", "term")
    in_vocabulary = (col("term") != "") & (
        F.sum("documents").over(term_window) >= min_documents
    )
    is_first = in_vocabulary & (col("source") == F.min("source").over(term_window))
    masked_cols = [
        when(in_vocabulary, col(name)).alias(name) for name in ("term", "count")
    ]
    return counts.select(*_GROUP_KEYS, *masked_cols, is_first.alias("is_first"))


def _shard_counts(
    counts: DataFrame, shard_terms: int, block_sources: int
) -> tuple[DataFrame, DataFrame]:
    """Return in-vocabulary counts and per-source totals, keyed by vocabulary `shard` and source `block`."""
    total = zeroifnull(F.sum("count")).alias("total")
    first_count = count_if("is_first").alias("firsts")
    sources = materialize(
        counts.groupBy(_GROUP_KEYS).agg(total, first_count, count("term").alias("rows"))
    )
    layouts = sources.groupBy("lang").agg(
        F.sum("firsts").alias("vocabulary"),
        greatest(ceil(F.sum("firsts") / shard_terms), lit(1)).alias("shard"),
        ceil(count("*") / block_sources).alias("block"),
        F.sum("rows").alias("uses"),
    )

    def hash_bucket(key_col: str, num_buckets_col: str) -> Column:
        return pmod(xxhash64(key_col), col(num_buckets_col))

    def explode_buckets(num_buckets_col: str) -> Column:
        return explode(sequence(lit(0), col(num_buckets_col) - 1))

    by_term = join_lookup(
        counts.dropna(subset="term"), layouts, ["lang"], "inner", "uses"
    )
    partition_cols = hash_bucket("term", "shard").alias("shard"), explode_buckets(
        "block"
    ).alias("block")
    by_term = by_term.select(*_GROUP_KEYS, "term", "count", *partition_cols)
    by_source = join_lookup(sources, layouts, ["lang"], "inner").withColumn(
        "home", hash_bucket("source", "block")
    )
    return by_term, by_source.withColumn("shard", explode_buckets("shard")).withColumn(
        "block", explode_buckets("block")
    )


def _compare_in_shard(
    counts: pa.Table, sources: pa.Table, smoothing: int, top_terms: int
) -> pa.Table:
    """Compute one shard's partial findings for the sources assigned to this block (`home` equals `block`)."""
    source_names = sources["source"].combine_chunks()
    terms = pc.unique(counts["term"]).sort()
    matrix = np.zeros((len(source_names), len(terms)), np.int64)
    rows = pc.index_in(counts["source"], source_names)
    columns = pc.index_in(counts["term"], terms)
    matrix[rows.to_numpy(), columns.to_numpy()] = counts["count"].to_numpy()

    totals = sources["total"].to_numpy()
    smoothing_total = smoothing * sources["vocabulary"][0].as_py()
    source_freqs = _to_parts_per_billion(
        matrix + smoothing, totals[:, None] + smoothing_total
    )
    lang_freqs = _to_parts_per_billion(
        matrix.sum(axis=0) + smoothing, totals.sum() + smoothing_total
    )

    def build_findings(
        row: int, part: str, items: pa.Array, values: np.ndarray
    ) -> pa.Table:
        constants = {
            "lang": sources["lang"][row],
            "source": source_names[row],
            "part": part,
        }
        constant_cols = {
            name: pa.repeat(value, len(items)) for name, value in constants.items()
        }
        return pa.table({**constant_cols, "item": items, "value": values})

    findings = [build_findings(0, "pair", source_names[:0], totals[:0])]
    for row in np.flatnonzero(pc.equal(sources["home"], sources["block"])):
        other_rows = np.delete(np.arange(len(source_names)), row)
        findings.append(
            build_findings(
                row,
                "pair",
                source_names.take(other_rows),
                _triangular_discrimination(source_freqs[row], source_freqs).sum(axis=1)[
                    other_rows
                ],
            )
        )
        term_scores = _triangular_discrimination(source_freqs[row], lang_freqs)
        overrepresented = np.flatnonzero(
            (matrix[row] > 0) & (source_freqs[row] > lang_freqs)
        )
        top_indices = overrepresented[
            np.argsort(-term_scores[overrepresented], kind="stable")[:top_terms]
        ]
        findings.append(
            build_findings(
                row, "term", terms.take(top_indices), term_scores[top_indices]
            )
        )
    return pa.concat_tables(findings).combine_chunks()


def _to_parts_per_billion(
    numerators: np.ndarray, denominators: np.ndarray
) -> np.ndarray:
    """Return each ratio in parts per billion, rounded down, plus one.

    Long division avoids overflow for counts up to 9e15.
    """
    quotients = 0
    for _ in range(3):
        digits, numerators = np.divmod(numerators * 1000, denominators)
        quotients = quotients * 1000 + digits
    return quotients + 1


def _triangular_discrimination(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return np.square(p - q) // (p + q)
