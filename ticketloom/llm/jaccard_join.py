"""Cluster near-duplicate documents with an exact Jaccard similarity join on word n-grams, using prefix trees.

1. Shingles are counted across the corpus and sorted by ascending frequency. Similar sets must share a shingle early
   in that order (prefix filtering), so a document with enough unique shingles is pruned immediately.
2. Identical sets are deduplicated. The rest are partitioned into cells of likely matches, and large cells are split
   into tiles of bounded size.
3. Two tiles are a candidate pair if their prefixes share a shingle with enough shingles after it to reach the
   threshold. The larger tile is indexed in a prefix tree and probed with the sets of the other.
4. The tiles of large cells are first compared only along a spanning tree. Sets connected in that pass are not
   compared again, so a very large cluster of near-duplicates takes linear time.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    min_by,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from ticketloom.llm.buffers import (
    flatten,
    to_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    batch_slices_by_size,
    concat_ranges,
    to_binary_array,
)
from ticketloom.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    contract_to_stars,
)
from ticketloom.llm.hashing import hash_spans, hash_windows, mix64
from ticketloom.llm.prefix_tree import TokenSets, similar_sets
from ticketloom.llm.shards import SHARD_BYTES, ShardedCorpus, lookup_corpus_counts
from ticketloom.llm.words import find_word_spans
from ticketloom.scaling.lookups import join_lookup
from ticketloom.scaling.sizing import materialize_unless_small
from ticketloom.scaling.storage import materialize_and_clean_up, materialize

TILE_SETS = 256

_TILE_TOKENS = 2**16
_GROUPS_PER_TASK = 1_024
_BYTES_PER_BATCH = 2**18
# A token packs a shingle's frequency bucket into the high bits above its fingerprint, so tokens sort rarest first.
_FINGERPRINT_BITS = 57
_ORDERED_SETS_SCHEMA = "doc_id bigint, n_shingles bigint, content binary, home bigint, prefix int, tokens array<bigint>"


def near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    shard_bytes: int = SHARD_BYTES,
    tile_sets: int = TILE_SETS,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least `percent`.

    Returns one row per input row with `doc_id`, `n_shingles` and `component_id`, the minimum id in the connected
    component. Shingles are `width` consecutive words with ASCII letters lowercased, compared by 57-bit fingerprints.
    A text with fewer words is a single shingle.

    A text that is null or has no words matches nothing. A row with a null id also matches nothing and has a null
    component. Rows that share an id are one node. Texts are never truncated. Other columns are ignored, and empty
    input produces empty output.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be between 1 and 100.")
    shards = ShardedCorpus(docs, shard_bytes)
    totals = shards.tally(lambda shard: _shingle_sets(shard["text"], width)[0])
    sets = materialize(
        shards.deliver(
            totals,
            partial(_order_sets, width, percent, shards.count),
            _ORDERED_SETS_SCHEMA,
        )
    )

    representative = min_by(struct(*sets.drop("content").columns), "doc_id").alias(
        "first"
    )
    distinct_sets = (
        sets.filter(col("content").isNotNull())
        .groupBy("content")
        .agg(representative, count("*").alias("copies"))
    )
    load = least(
        lit(1.0), greatest(size("first.tokens") / _TILE_TOKENS, lit(1 / tile_sets))
    )
    distinct_sets = materialize(
        distinct_sets.select("content", "copies", "first.*", load.alias("load"))
    )

    roots = materialize_and_clean_up(
        docs.sparkSession, partial(_find_components, distinct_sets, percent)
    ).withColumnRenamed("node", "doc_id")
    root = coalesce("root", "doc_id")
    labels = distinct_sets.join(roots, "doc_id", "left").select(
        "content", "copies", root.alias("root")
    )
    labelled = join_lookup(
        sets.select("doc_id", "n_shingles", "content"),
        labels,
        ["content"],
        frequency="copies",
    )
    return labelled.select("doc_id", "n_shingles", root.alias("component_id"))


def _shingle_sets(texts: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle fingerprints, concatenated, and the count per text."""
    data, offsets = flatten(texts)
    sets = []
    for row_slice in batch_slices_by_size(np.diff(offsets), _BYTES_PER_BATCH):
        batch_offsets = offsets[row_slice.start : row_slice.stop + 1]
        raw = data[batch_offsets[0] : batch_offsets[-1]]
        lowercased = raw | ((raw >= ord("A")) & (raw <= ord("Z"))) * np.uint8(0x20)
        starts, lengths, word_offsets = find_word_spans(
            lowercased, batch_offsets - batch_offsets[0]
        )
        word_counts = np.diff(word_offsets)
        # Pad short texts to one full shingle, using zero as the hash of a missing word.
        padded_offsets = lengths_to_offsets(np.maximum(word_counts, width))
        word_hashes = np.zeros(padded_offsets[-1], np.uint64)
        word_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = hash_spans(
            lowercased, starts, lengths
        )
        shingles = hash_windows(word_hashes, width)
        stops = np.where(
            word_counts > 0, padded_offsets[1:] - width + 1, padded_offsets[:-1]
        )
        sets.extend(
            np.sort(shingles[start:stop]) for start, stop in zip(padded_offsets, stops)
        )
    shingles, set_offsets = np.concatenate(sets), lengths_to_offsets(
        [len(text_shingles) for text_shingles in sets]
    )
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[set_offsets] = True
    return shingles[is_first[:-1]], _segment_sums(is_first[:-1], set_offsets)


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, modulo 2 ** 64."""
    return np.diff(lengths_to_offsets(values.astype(np.int64))[offsets])


def _order_sets(
    width: int, percent: int, buckets: int, _: int, docs: pa.Table, totals: pa.Table
) -> pa.Table:
    """Return each document's set size and, if it can have a match, its shared shingles in the global order.

    Every match shares one of the set's first `prefix` tokens. `home` is a blocking key: the first token in the same
    frequency bucket as the last prefix token, which small edits rarely change.
    """
    shingles, sizes = _shingle_sets(docs["text"], width)
    corpus_counts = lookup_corpus_counts(shingles, totals, buckets)
    offsets = lengths_to_offsets(sizes)
    shared_counts = _segment_sums(corpus_counts > 1, offsets)
    prefix_lengths = (shared_counts - (percent * sizes + 99) // 100 + 1).astype(
        np.int32
    )
    is_candidate = (
        (prefix_lengths > 0) & (sizes > 0) & docs["doc_id"].is_valid().to_numpy()
    )

    doc_indices = lengths_to_segment_ids(sizes)
    shared_indices = np.flatnonzero((corpus_counts > 1) & is_candidate[doc_indices])
    freq_buckets = np.minimum(2 * np.log2(corpus_counts[shared_indices]), 63).astype(
        np.int64
    )
    tokens = freq_buckets << _FINGERPRINT_BITS | (
        shingles[shared_indices] >> np.uint64(64 - _FINGERPRINT_BITS)
    ).astype(np.int64)
    tokens = tokens[np.lexsort((tokens, doc_indices[shared_indices]))]
    token_offsets = lengths_to_offsets(shared_counts * is_candidate)
    doc_freq_keys = doc_indices[shared_indices] << 6 | tokens >> _FINGERPRINT_BITS
    blocking_keys = np.zeros(len(sizes), np.int64)
    blocking_keys[is_candidate] = tokens[
        np.searchsorted(
            doc_freq_keys,
            doc_freq_keys[(token_offsets[:-1] + prefix_lengths - 1)[is_candidate]],
        )
    ]

    digests = np.column_stack(
        [_segment_sums(shingles, offsets), _segment_sums(mix64(shingles), offsets)]
    )
    content_hashes = pc.if_else(
        is_candidate,
        to_binary_array(digests.ravel(), 2 * np.arange(len(sizes) + 1)),
        None,
    )
    set_cols = {
        "content": content_hashes,
        "home": blocking_keys,
        "prefix": prefix_lengths,
        "tokens": to_list_array(tokens, token_offsets),
    }
    return pa.table({"doc_id": docs["doc_id"], "n_shingles": sizes, **set_cols})


def _find_components(sets: DataFrame, percent: int) -> DataFrame:
    """Find the connected components of the distinct sets. A `family` is a large subcomponent from the first pass."""
    tiling = _Tiling(sets.withColumn("family", lit(None).cast("bigint")), percent)
    if tiling.crowded.isEmpty():
        return connected_components(tiling.links(tiling.all_pairs()))

    initial_components = connected_components(tiling.links(tiling.spanning_pairs()))
    members = sets.select(col("doc_id").alias("node"), "load").join(
        initial_components, "node"
    )
    component_sizes = members.groupBy("root").agg(
        F.sum("load").alias("tiles"), count("*").alias("members")
    )
    members = join_lookup(
        members, component_sizes.filter("tiles > 0.5"), ["root"], "inner", "members"
    )
    labels = materialize(members.select("node", "root").toDF("doc_id", "family"))
    tiling = _Tiling(sets.join(labels, "doc_id", "left"), percent)
    return connected_components(
        initial_components.union(tiling.links(tiling.all_pairs()))
    )


class _Tiling:
    """A partitioning of sets into cells and tiles.

    Cells are keyed by `home`, `family`, size class, and whether a set could match another of the same size.
    """

    def __init__(self, sets: DataFrame, percent: int):
        self._percent = percent
        can_match_same_size = self._largest_partner(size("tokens")) >= col("n_shingles")
        size_class = floor(log(4.0, "n_shingles"))
        sets = sets.withColumn(
            "cell", xxhash64("home", size_class, can_match_same_size, "family")
        )
        cells = sets.groupBy("cell", "family").agg(
            F.sum("load").alias("total"), count("*").alias("sets")
        )
        self._cells = materialize(cells.withColumn("tiles", ceil("total")))
        self.crowded = materialize(
            self._cells.filter("tiles > 1").select("cell", "tiles", "sets")
        )
        tile = _tile_key(zeroifnull(pmod(xxhash64("doc_id"), "tiles")))
        self._sets = join_lookup(
            sets, self.crowded, ["cell"], frequency="sets"
        ).withColumn("tile", tile)

    def spanning_pairs(self) -> DataFrame:
        """Return tile pairs forming a binary tree in each multi-tile cell, plus candidate pairs of the tree roots."""
        tree_edges = _explode_tiles(self.crowded).select(
            _tile_key(col("number")), _tile_key(shiftright("number", 1))
        )
        return tree_edges.union(
            self._meetings(self._sets.filter("tiles > 1 and tile.number = 0"))
        )

    def all_pairs(self) -> DataFrame:
        """Return all tile pairs that may contain an undiscovered edge."""
        tile = _tile_key(col("number"))
        self_pairs = _explode_tiles(
            self._cells.filter("sets > 1 and family is null")
        ).select(tile, tile)
        return self_pairs.union(self._meetings(self._sets))

    def links(self, tile_pairs: DataFrame) -> DataFrame:
        """Return edges that connect all similar sets in each tile pair, with fewer edges than sets per pair.

        Small tiles paired with the same larger tile probe its prefix tree together, in batches of about one full tile.
        """
        loads = self._cells.select(
            "cell", (col("total") / col("tiles")).cast("decimal(9, 6)").alias("load")
        )
        pairs = tile_pairs.toDF("a", "b").distinct()
        for side in pairs.columns:
            with_load = pairs.join(loads, col(f"{side}.cell") == col("cell"))
            pairs = with_load.withColumn(
                side, struct("load", col(side).alias("tile"))
            ).select("a", "b")
        larger = greatest("a", "b")
        smaller = least("a", "b")
        pairs = pairs.select(larger["tile"], smaller["tile"], smaller["load"])
        pairs = materialize(pairs.toDF("stored", "probing", "load"))
        batch_counts = pairs.groupBy("stored").agg(
            ceil(F.sum("load")).cast("bigint").alias("batches")
        )
        batched = pairs.join(batch_counts, "stored").withColumn(
            "batch", pmod(xxhash64("probing"), "batches")
        )

        batch_tiles = batched.withColumn(
            "tile", explode(array("stored", "probing"))
        ).groupBy("stored", "batch", "tile")
        tile_roles = batch_tiles.agg(
            F.max(col("tile") == col("probing")).alias("is_probing")
        )
        batch_sets = self._sets.select("tile", "doc_id", "n_shingles", "tokens").join(
            tile_roles, "tile"
        )
        batch_sets = batch_sets.withColumn(
            "is_stored", col("tile") == col("stored")
        ).drop("tile")
        percent = self._percent
        return batch_sets.groupBy("stored", "batch").applyInArrow(
            lambda rows: _join_in_tree(rows, percent), EDGE_SCHEMA
        )

    def _largest_partner(self, overlap: Column) -> Column:
        """Return the maximum size of a set that can meet the similarity threshold with this overlap."""
        return floor(
            (100 + self._percent) * overlap.cast("bigint") / self._percent
        ) - col("n_shingles")

    def _meetings(self, sets: DataFrame) -> DataFrame:
        """Return candidate tile pairs: those that share a prefix token and pass the size filter in both directions.

        `reach` is the maximum size of a matching set. Whole families and cells are paired first, each as one group
        (`party`), so tiles of the same family are never paired.
        """
        prefixes = sets.select(
            "*", posexplode(F.slice("tokens", 1, "prefix")).alias("place", "token")
        )
        prefixes = prefixes.withColumn("party", coalesce("family", "cell"))
        # The number of tokens from the last prefix token onwards equals the minimum overlap required for a match.
        max_overlap = (
            col("prefix")
            - col("place")
            - 1
            + ceil(self._percent * col("n_shingles") / 100)
        )
        size_bounds = F.min("n_shingles").alias("size"), F.max(
            self._largest_partner(max_overlap)
        ).alias("reach")
        needs_self_join = count_if(col("family").isNull() & (col("tiles") > 1)) > 1
        group_stats = needs_self_join.alias("meets_itself"), count("*").alias("uses")
        groups = materialize(
            prefixes.groupBy("token", "party").agg(*size_bounds, *group_stats)
        )
        has_candidates = (count("*") > 1) | F.max("meets_itself")
        num_salts = when(has_candidates, ceil(count("*") / _GROUPS_PER_TASK)).alias(
            "salts"
        )
        tokens = materialize_unless_small(
            groups.groupBy("token").agg(num_salts, F.sum("uses").alias("uses")).dropna()
        )
        groups = join_lookup(groups.drop("uses"), tokens, ["token"], "inner", "uses")

        size_filter = "a.size <= b.reach and b.size <= a.reach"
        salted = groups.withColumn("salt", pmod(xxhash64("party"), "salts"))
        replicated = groups.withColumn(
            "salt", explode(sequence(lit(0), col("salts") - 1))
        )
        group_pairs = (
            salted.alias("a")
            .join(replicated.alias("b"), ["token", "salt"])
            .filter(size_filter)
        )
        group_pairs = group_pairs.filter(
            "a.party < b.party or a.party = b.party and a.meets_itself"
        )
        group_pairs = group_pairs.select(
            "token", "a.party", col("b.party").alias("other")
        )
        candidate_prefixes = prefixes.join(tokens, "token", "semi")
        postings = materialize(
            candidate_prefixes.groupBy("token", "party", "tile").agg(*size_bounds)
        )
        left_postings = postings.join(group_pairs, ["token", "party"])
        right_postings = postings.withColumnRenamed("party", "other")
        pairs = (
            left_postings.alias("a")
            .join(right_postings.alias("b"), ["token", "other"])
            .filter(size_filter)
        )
        return pairs.select(least("a.tile", "b.tile"), greatest("a.tile", "b.tile"))


def _tile_key(number: Column) -> Column:
    return struct("cell", number.alias("number"))


def _explode_tiles(cells: DataFrame) -> DataFrame:
    return cells.withColumn("number", explode(sequence(lit(0), col("tiles") - 1)))


def _join_in_tree(rows: pa.Table, percent: int) -> pa.Table:
    def to_token_sets(table: pa.Table) -> TokenSets:
        tokens = table["tokens"].combine_chunks()
        offsets = lengths_to_offsets(tokens.value_lengths().to_numpy())
        return TokenSets(
            tokens.flatten().to_numpy(), offsets, table["n_shingles"].to_numpy()
        )

    build_side = rows.filter(rows["is_stored"])
    probe_side = rows.filter(rows["is_probing"])
    is_similar = np.zeros((build_side.num_rows, probe_side.num_rows), bool)
    if is_similar.size:
        for build_index, probe_indices in similar_sets(
            to_token_sets(build_side), to_token_sets(probe_side), percent
        ):
            is_similar[build_index, probe_indices] = True
    left, right = np.nonzero(is_similar)
    return contract_to_stars(
        build_side["doc_id"].to_numpy()[left], probe_side["doc_id"].to_numpy()[right]
    )
