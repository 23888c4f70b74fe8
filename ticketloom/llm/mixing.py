"""Interleave sources by target weight, so that every contiguous range of the mix stays close to those weights.

Each source's documents are shuffled and packed into fixed-size token blocks. Each slot in the mix is assigned a point
from a golden-ratio low-discrepancy sequence, the point selects a source by cumulative weight, and a source's n-th slot
takes its n-th shuffled block. The schedule is built from ids and sizes only; text is moved only for the final ordering.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    floor,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from ticketloom.llm.words import words
from ticketloom.scaling.lookups import join_lookup
from ticketloom.scaling.storage import materialize

_DOCUMENT_COLUMNS = ["doc_id", "source", "size"]
_POINTS_PER_CELL = 256
_SOURCE_BINS = 256
_MAX_STRIDE_CANDIDATES = 64
# A prime larger than any block count, so modular multiplication by it permutes the blocks.
_SHUFFLING_PRIME = 6_364_136_223_846_793_061


def document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize the distinct (`doc_id`, `source`, `size`) rows, where `size` is the word count (0 for null text)."""
    return materialize(docs.select("doc_id", "source", _size()).distinct())


def source_key(source_col: str = "source") -> Column:
    """Return a non-null string key for a source that sorts in code point order, with null sources last."""
    return coalesce(concat(lit("+"), col(source_col).cast("string")), lit("null"))


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, scale: float = 1.0, max_epochs: float = 2.0
) -> DataFrame:
    """Allocate `scale` times the total token count across sources in proportion to their `weight`.

    Returns `source`, `source_size` and `target`. Each target is capped at `max_epochs` times the source size, and the
    excess is redistributed to the other sources until none exceeds its cap. Null is treated as a regular source.
    Sources without a positive weight get a target of 0, and multiple weights for the same source are summed.
    """
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy(source_key().alias("key")).agg(
        F.sum(col("weight").cast("double")).alias("weight")
    )
    sources = materialize(
        source_sizes.withColumn("key", source_key()).join(
            source_weights.filter("weight > 0"), "key", "left"
        )
    )
    weight = zeroifnull("weight")
    cap = col("source_size") * float(max_epochs)

    tokens_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (cap <= weight * tokens_per_weight)
        remaining_tokens = F.sum(
            col("source_size") * float(scale) - when(is_capped, cap).otherwise(0)
        )
        next_tokens_per_weight = sources.agg(
            try_divide(remaining_tokens, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if (
            next_tokens_per_weight is None
            or next_tokens_per_weight <= tokens_per_weight * (1 + 1e-12)
        ):
            return sources.select(
                "source",
                "source_size",
                least(cap, weight * tokens_per_weight).alias("target"),
            )
        tokens_per_weight = next_tokens_per_weight


def build_schedule(
    sizes: DataFrame, targets: DataFrame, block_tokens: int = 2048, seed: int = 0
) -> DataFrame:
    """Build the mixing schedule, with one row per document chunk.

    Each row places `length` tokens of `doc_id`, beginning at `start`, at `offset` within block `slot`. Rows also
    include the document's `source`, `size` and `epoch`. Slots are numbered consecutively. Each source contributes its
    target rounded down, so only its last block can be partial, and it repeats no document until all of its others have
    been used. All randomness comes from hashing with `seed`, so results are deterministic regardless of partitioning.

    Documents with no tokens are skipped. Null ids and sources are treated as regular values, and ties in the random
    order are broken by id and size. Long documents span multiple blocks. Other columns are ignored. Empty input
    produces empty output.
    """
    quota = floor("target")
    sources = targets.filter(quota > 0).select(
        source_key().alias("key"), "source_size", quota.alias("quota")
    )
    sources = sources.withColumn(
        "blocks", _int_div(col("quota") + block_tokens - 1, block_tokens)
    )
    sources = sources.withColumns(
        {"all": lit(0), "bin": pmod(xxhash64("key"), lit(_SOURCE_BINS))}
    )
    sources = materialize(
        _with_prefix_sum(sources, ["all"], ["key"], col("blocks")).drop("all")
    )
    chunks = _pack_into_blocks(sizes, sources, block_tokens, seed).join(
        _assign_slots(sources, seed), ["key", "block"]
    )
    return chunks.select(
        "slot", "offset", "doc_id", "source", "size", "epoch", "start", "length"
    )


def with_token_usage(sizes: DataFrame, schedule: DataFrame) -> DataFrame:
    """Add each document's scheduled token count across all epochs (`taken`) and its sorted `slots` to `sizes`.

    Unscheduled documents get 0 and an empty array. Null ids and sources are treated as regular values.
    """
    entries = schedule.select(*_DOCUMENT_COLUMNS, "length", "slot").union(
        sizes.select(*_DOCUMENT_COLUMNS, lit(0), lit(None))
    )
    slots = sort_array(collect_set("slot")).alias("slots")
    return entries.groupBy(_DOCUMENT_COLUMNS).agg(F.sum("length").alias("taken"), slots)


def repeat_documents(docs: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return the rows of `docs` in schedule order, once for each epoch that uses at least half of the document.

    Each document is emitted whole at the position of its first chunk, regardless of length. Documents with no words
    are dropped. Null ids and sources are treated as regular values, and duplicate rows are adjacent in the output. All
    columns pass through, whatever their names.
    """
    doc_key = struct(*_DOCUMENT_COLUMNS).alias("document")
    first_position = min_by(struct("slot", "offset"), "start")
    epoch_usage = schedule.groupBy(doc_key, "epoch").agg(
        F.sum("length").alias("taken"), first_position.alias("place")
    )
    positions = materialize(
        epoch_usage.filter("2 * taken >= document.size").select("document", "place.*")
    )
    keyed_docs = docs.select(
        struct("doc_id", "source", _size()).alias("document"), struct("*").alias("row")
    )
    # Force a sort-merge join: orderBy samples its input first, which would recompute word counts with a broadcast join.
    return (
        keyed_docs.join(positions.hint("merge"), "document")
        .orderBy("slot", "offset")
        .select("row.*")
    )


def golden_stride(num_slots: int) -> int:
    """Return the stride near `num_slots` / golden ratio that is coprime to `num_slots` and spreads points most evenly.

    The discrepancy of the resulting sequence is bounded by the sum of the partial quotients of stride / num_slots.
    """

    def discrepancy_bound(stride: int) -> float:
        quotient_sum = 0
        larger = num_slots
        smaller = stride
        while smaller:
            quotient_sum, larger, smaller = (
                quotient_sum + larger // smaller,
                smaller,
                larger % smaller,
            )
        return quotient_sum if larger == 1 else math.inf

    ideal_stride = (math.isqrt(5 * num_slots**2) - num_slots) // 2
    return min(
        range(
            max(1, ideal_stride - _MAX_STRIDE_CANDIDATES),
            ideal_stride + _MAX_STRIDE_CANDIDATES,
        ),
        key=discrepancy_bound,
    )


def _assign_slots(sources: DataFrame, seed: int) -> DataFrame:
    """Assign a source and `block` to each `slot`. Each source covers a range of points as long as its block count."""
    total_blocks = sources.agg(F.sum("blocks")).first()[0] or 0
    modulus = max(total_blocks, 1)
    slots = sources.sparkSession.range(total_blocks).toDF("slot")
    slots = slots.withColumn(
        "point", _modular_step("slot", golden_stride(modulus), lit(seed), lit(modulus))
    )

    first_point = col("before")
    last_point = col("before") + col("blocks") - 1
    cells = sequence(
        _int_div(first_point, _POINTS_PER_CELL), _int_div(last_point, _POINTS_PER_CELL)
    )
    source_ranges = sources.select(
        "key", "blocks", "before", explode(cells).alias("cell")
    )
    assigned = slots.withColumn("cell", _int_div(col("point"), _POINTS_PER_CELL)).join(
        source_ranges, "cell"
    )
    assigned = assigned.filter(col("point").between(first_point, last_point)).select(
        "slot", "key", "blocks"
    )

    binned = assigned.withColumn("bin", floor(col("slot") / modulus * sqrt("blocks")))
    ranked = _with_prefix_sum(binned, ["key"], ["slot"], lit(1))
    block = _modular_step(
        "before", _SHUFFLING_PRIME, xxhash64("key", lit(seed)), col("blocks")
    )
    return ranked.select("slot", "key", block.alias("block"))


def _pack_into_blocks(
    sizes: DataFrame, sources: DataFrame, block_tokens: int, seed: int
) -> DataFrame:
    """Concatenate each source's documents, reshuffled every epoch, and split them into blocks up to its quota."""
    docs = sizes.filter("size > 0").select(
        "doc_id", "source", "size", source_key().alias("key")
    )
    docs = join_lookup(
        docs, sources.select("key", "source_size", "quota"), ["key"], "inner"
    )
    docs = docs.withColumn(
        "epoch",
        explode(sequence(lit(0), _int_div(col("quota") - 1, col("source_size")))),
    )
    docs = docs.withColumn("lot", _shuffle_key(col("epoch"), seed))
    binned = docs.withColumn("bin", floor(col("lot") * sqrt(col("source_size") / 256)))
    with_offsets = _with_prefix_sum(
        binned, ["key", "epoch"], ["lot", "doc_id", "size"], col("size")
    )

    doc_start = col("epoch") * col("source_size") + col("before")
    doc_end = least(doc_start + col("size"), "quota")
    blocks = sequence(
        _int_div(doc_start, block_tokens), _int_div(doc_end - 1, block_tokens)
    )
    block_start = col("block") * block_tokens
    chunk_start = greatest(doc_start, block_start)
    chunk_end = least(doc_end, block_start + block_tokens)
    chunks = with_offsets.filter(doc_start < doc_end).withColumn(
        "block", explode(blocks)
    )
    return chunks.withColumns(
        {
            "offset": chunk_start - block_start,
            "start": chunk_start - doc_start,
            "length": chunk_end - chunk_start,
        }
    )


def _size() -> Column:
    return size(words("text")).cast("bigint").alias("size")


def _shuffle_key(epoch: Column, seed: int) -> Column:
    """Return a document's pseudorandom sort key in [0, 1) for the given epoch."""
    return pmod(xxhash64("doc_id", epoch, lit(seed)), lit(2**52)) / 2**52


def _with_prefix_sum(
    df: DataFrame, group_cols: list[str], order_cols: list[str], value: Column
) -> DataFrame:
    """Add `before`, the exclusive prefix sum of `value` within each group, ordered by `bin` and then `order_cols`.

    Rows are partitioned by group and bin, so a single task does not have to process a whole group.
    """
    bin_totals = df.groupBy(*group_cols, "bin").agg(F.sum(value).alias("in_bin"))
    bin_offset = F.sum("in_bin").over(
        Window.partitionBy(group_cols).orderBy("bin")
    ) - col("in_bin")
    running_window = (
        Window.partitionBy(*group_cols, "bin")
        .orderBy(order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = df.join(
        bin_totals.select(*group_cols, "bin", bin_offset.alias("before")),
        [*group_cols, "bin"],
    )
    return joined.withColumn(
        "before", col("before") + F.sum(value).over(running_window) - value
    ).drop("bin")


def _int_div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _modular_step(
    steps_col: str, stride: int, start: Column, modulus: Column
) -> Column:
    """Compute `(steps_col * stride + start) mod modulus`, using decimal arithmetic to avoid overflow."""
    return pmod(col(steps_col).cast("decimal(17, 0)") * stride + start, modulus).cast(
        "bigint"
    )
