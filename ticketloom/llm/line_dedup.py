"""Corpus-wide exact and near-duplicate line removal based on edit distance. No Python code runs on executors.

If a line is split into `edits + 1` segments, any near duplicate contains one of them unchanged, at a position tightly
bounded by the two line lengths (Li, Deng, Wang and Feng 2011). Only segment hashes are shuffled; text is fetched for
the few lines that share a bucket with another. Templated lines create hot buckets on their fixed part, so they are
re-segmented at the positions where they differ. Within hot buckets, each line is compared against a growing number
of tiles per round, and stops searching all of its buckets after its first match.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    encode,
    exists,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    percentile_approx,
    pmod,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_mod,
    when,
    xxhash64,
)

from ticketloom.functions.arrays import let
from ticketloom.llm.edit_distance import (
    characters,
    bigram_parity_sketch,
    sketches_may_match,
    within_edit_distance,
)
from ticketloom.llm.words import WORD_PATTERN
from ticketloom.scaling.lookups import join_lookup
from ticketloom.scaling.storage import materialize

TILE_LINES = 256

_LINE_KEYS = ["doc_id", "line_no"]
_CONTENT_KEYS = ["digest", "check"]
_MIN_LINES_TO_SKETCH = 8
_MIN_TILES_TO_RESEGMENT = 4
_LOCAL_GROUP_LINES = 32
_ROUND_GROWTH_FACTOR = 4
_CHARACTER_BYTES = 4


def remove_repeated_lines(
    docs: DataFrame, edits: int = 2, min_length: int = 20, tile_lines: int = TILE_LINES
) -> DataFrame:
    """Remove each line of `text` that equals an earlier line or is within `edits` character edits of one.

    Lines are ordered by `doc_id`, then line number, and are compared against the original input, including lines that
    are themselves removed. Lines shorter than `min_length` characters must match exactly, since a few edits can change
    their meaning. Returns all rows and columns, plus `removed_lines`: the zero-based numbers of the removed lines.

    Lines with no words and null texts are left unchanged. Rows with a null id are neither cleaned nor compared. Rows
    that share an id, such as duplicate rows, are treated as one document and have the same line numbers removed. An
    existing `removed_lines` column is overwritten; no other column names can collide. Texts and lines are never
    truncated. Empty input produces empty output.
    """
    if min_length <= 2 * edits:
        raise ValueError("min_length must exceed twice the number of edits.")
    texts = docs.select("doc_id", "text").filter(col("doc_id").isNotNull())
    line = col("line")
    lines = texts.select(
        "doc_id", posexplode_outer(_split_lines("text")).alias("line_no", "line")
    ).filter(line.rlike(WORD_PATTERN))
    lines = lines.withColumns(
        {"digest": xxhash64(line), "check": xxhash64(lit(1), line)}
    )

    keys = let(
        _to_fixed_width(line),
        lambda encoded: when(
            _fixed_width_length(encoded) >= min_length,
            _uniform_segment_keys(encoded, edits),
        ),
    )
    keyed_lines = lines.select(
        *_CONTENT_KEYS, struct(*_LINE_KEYS, keys.alias("keys")).alias("line")
    )
    distinct_lines = keyed_lines.groupBy(_CONTENT_KEYS).agg(
        F.min("line").alias("first"), count("*").alias("copies")
    )
    distinct_lines = materialize(
        distinct_lines.select(*_CONTENT_KEYS, "copies", "first.*")
    )

    # Both joins with the documents reuse this shuffle, unless the caller selects additional columns.
    docs_by_id = docs.drop("removed_lines").repartition("doc_id")
    near_duplicates = _find_near_duplicates(
        _bucket_members(distinct_lines, edits + 1), docs_by_id, edits, tile_lines
    )
    duplicates = materialize(_find_exact_duplicates(lines, distinct_lines)).union(
        near_duplicates
    )
    removed_by_doc = duplicates.groupBy("doc_id").agg(
        sort_array(collect_set("line_no")).alias("removed_lines")
    )
    joined = docs_by_id.join(removed_by_doc, "doc_id", "left")
    line_numbers = col("removed_lines")
    cleaned_text = when(line_numbers.isNull(), col("text")).otherwise(
        let(
            _split_lines("text"), lambda doc_lines: _drop_lines(doc_lines, line_numbers)
        )
    )
    return joined.withColumns(
        {"text": cleaned_text, "removed_lines": coalesce(line_numbers, array())}
    )


def _split_lines(text: str) -> Column:
    return split(text, "\n")


def _drop_lines(lines: Column, line_numbers: Column) -> Column:
    kept_indices = array_except(sequence(lit(0), size(lines) - 1), line_numbers)
    return array_join(transform(kept_indices, lambda index: get(lines, index)), "\n")


def _to_fixed_width(line: Column) -> Column:
    """Encode the line as fixed-width UTF-32, because indexing into UTF-8 requires a linear scan."""
    return encode(line, "UTF-32")


def _fixed_width_length(encoded: Column) -> Column:
    return (octet_length(encoded) / _CHARACTER_BYTES).cast("int")


def _fixed_width_substring(
    encoded: Column, start: Column, stop: Column, shift: int
) -> Column:
    return substr(
        encoded,
        (start + shift) * _CHARACTER_BYTES + 1,
        (stop - start) * _CHARACTER_BYTES,
    )


def _segment_probes(edits: int) -> list[tuple[int, int, int]]:
    """Return (length difference, segment, shift) probes for a line.

    The line's own segments come first, followed by the positions where it could contain a segment of an equally long
    or shorter line. At least one unchanged segment has no more edits than segments before it, and likewise after it.
    This bounds the shifts to try: two edits need only twelve probes.
    """
    return [(0, segment, 0) for segment in range(edits + 1)] + [
        (length_diff, segment, shift)
        for length_diff in range(edits + 1)
        for segment in range(edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= edits - segment
        and (length_diff, shift) != (0, 0)
    ]


def _uniform_segment_keys(encoded: Column, edits: int) -> Column:
    """Return the bucket key of each probe, using equal-length segments."""

    def bucket_key(length_diff: int, segment: int, shift: int) -> Column:
        other_length = _fixed_width_length(encoded) - length_diff
        start, stop = (
            (other_length.cast("bigint") * cut / (edits + 1)).cast("int")
            for cut in (segment, segment + 1)
        )
        return xxhash64(
            other_length,
            lit(segment),
            _fixed_width_substring(encoded, start, stop, shift),
        )

    return array(*(bucket_key(*probe) for probe in _segment_probes(edits)))


def _find_exact_duplicates(lines: DataFrame, distinct_lines: DataFrame) -> DataFrame:
    first_occurrences = distinct_lines.filter("copies > 1").select(
        *_CONTENT_KEYS, "copies", struct(*_LINE_KEYS).alias("first")
    )
    occurrences = join_lookup(
        lines.drop("line"), first_occurrences, _CONTENT_KEYS, "inner", "copies"
    )
    return occurrences.filter(struct(*_LINE_KEYS) > col("first")).select(_LINE_KEYS)


def _bucket_members(distinct_lines: DataFrame, num_segments: int) -> DataFrame:
    """Return the members of buckets where an indexed segment collides with another segment or a probe.

    Each row has the bucket `key`, the line's `doc_id` and `line_no`, and `is_indexed`.
    """
    indexed = distinct_lines.select(
        *_LINE_KEYS, explode(F.slice("keys", 1, num_segments)).alias("key")
    )
    probes = distinct_lines.select(
        *_LINE_KEYS,
        explode(F.slice("keys", num_segments + 1, size("keys"))).alias("key"),
    )
    key_counts = materialize(indexed.groupBy("key").count())
    probe_hits = materialize(join_lookup(probes, key_counts, ["key"], "inner", "count"))
    colliding_keys = (
        key_counts.filter("count > 1")
        .union(probe_hits.select("key", "count"))
        .distinct()
    )
    indexed_hits = join_lookup(indexed, colliding_keys, ["key"], "inner", "count")
    members = indexed_hits.withColumn("is_indexed", lit(True)).unionByName(
        probe_hits.withColumn("is_indexed", lit(False))
    )
    return materialize(members.drop("count"))


def _with_line_text(members: DataFrame, docs: DataFrame) -> DataFrame:
    """Add each member's `line` text and, in larger buckets, a `sketch` that prunes most comparisons."""
    members_by_doc = members.groupBy("doc_id").agg(
        collect_list(struct(*members.columns)).alias("members")
    )

    def attach_lines(lines: Column) -> Column:
        return transform(
            "members",
            lambda member: member.withField("line", get(lines, member["line_no"])),
        )

    # An inner join would push a filter down into the documents scan and prevent shuffle reuse.
    joined = docs.select("doc_id", "text").join(members_by_doc, "doc_id", "left")
    with_text = joined.select(
        inline(
            when(col("members").isNotNull(), let(_split_lines("text"), attach_lines))
        )
    )
    return with_text.withColumn(
        "sketch",
        when(col("count") >= _MIN_LINES_TO_SKETCH, bigram_parity_sketch(col("line"))),
    )


def _balanced_segment_cuts(crowds: DataFrame, edits: int) -> DataFrame:
    """Compute per-bucket segment boundaries (`cuts`) that evenly divide the positions where its lines differ."""
    length = F.max(when(col("is_indexed"), F.length("line"))).alias("length")
    pivots = crowds.groupBy("key").agg(
        F.min("line").alias("pivot"), count("*").alias("lines"), length
    )

    def find_mismatches(pivot: Column) -> Column:
        def position_if_mismatch(character: Column, position: Column) -> Column:
            nearby_chars = F.slice(
                pivot, greatest(position + 1 - edits, lit(1)), 2 * edits + 1
            )
            return when(~array_contains(nearby_chars, character), position)

        return array_compact(transform(characters(col("line")), position_if_mismatch))

    def sample_position(positions: Column) -> Column:
        return get(
            positions, try_mod(F.hash("line").bitwiseAND(2**31 - 1), size(positions))
        )

    mismatch_position = let(
        let(characters(col("pivot")), find_mismatches), sample_position
    )
    quantiles = percentile_approx(
        mismatch_position, [cut / (edits + 1) for cut in range(1, edits + 1)]
    )
    cuts = concat(
        array(lit(0)),
        transform(quantiles, lambda position: least(position + 1, "length")),
        array("length"),
    )
    with_pivots = join_lookup(crowds, pivots, ["key"], "inner", "lines")
    return materialize(
        with_pivots.groupBy("key", "lines", "length").agg(cuts.alias("cuts")).dropna()
    )


def _recut(crowds: DataFrame, edits: int) -> DataFrame:
    """Split each hot bucket in `crowds` using its own segment boundaries, if that halves the number of comparisons.

    Any boundaries preserve recall: however a line is split into `edits + 1` segments, a near duplicate contains one
    of them.
    """
    cuts = col("cuts")

    def build_probes(encoded: Column) -> Column:
        def build_probe(length_diff: int, segment: int, shift: int) -> Column:
            key = xxhash64(
                "key",
                lit(segment),
                _fixed_width_substring(
                    encoded, cuts[segment], cuts[segment + 1], shift
                ),
            )
            entry = struct(
                key.alias("key"),
                (col("is_indexed") & lit(shift == 0)).alias("is_indexed"),
            )
            return when(
                _fixed_width_length(encoded) - length_diff == cuts[edits + 1], entry
            )

        return array_compact(
            array(*(build_probe(*probe) for probe in _segment_probes(edits)))
        )

    with_cuts = join_lookup(
        crowds, _balanced_segment_cuts(crowds, edits), ["key"], "inner", "lines"
    )
    exploded = with_cuts.withColumn(
        "role", explode(let(_to_fixed_width(col("line")), build_probes))
    )
    entries = exploded.select(
        col("key").alias("crowd"), "lines", *_LINE_KEYS, "line", "sketch", "role.*"
    )
    candidate_count = when(F.max("is_indexed"), count("*")).otherwise(0)
    sub_buckets = materialize(
        entries.groupBy("crowd", "lines", "key").agg(candidate_count.alias("count"))
    )
    costs = sub_buckets.groupBy("crowd", "lines").agg(
        F.sum(F.pow("count", 2)).alias("comparisons")
    )
    buckets_to_split = materialize(
        costs.filter("2 * comparisons < pow(lines, 2)").select("crowd")
    )

    colliding_keys = (
        sub_buckets.filter("count > 1")
        .join(buckets_to_split, "crowd", "semi")
        .select("key", "count")
    )
    unchanged = crowds.join(buckets_to_split.toDF("key"), "key", "anti")
    return unchanged.unionByName(
        join_lookup(entries, colliding_keys, ["key"], "inner", "count").select(
            crowds.columns
        )
    )


def _find_near_duplicates(
    members: DataFrame, docs: DataFrame, edits: int, tile_lines: int
) -> DataFrame:
    """Return the keys of lines that are within `edits` edits of an earlier line in the same bucket.

    Buckets are split into tiles of about `tile_lines` lines, and each group holds at most two tiles. Candidate pairs
    are never emitted as rows.
    """
    bucket_sizes = materialize(members.groupBy("key").count())
    num_tiles = ceil(col("count") / tile_lines)
    entries = _with_line_text(
        join_lookup(members, bucket_sizes, ["key"], "inner", "count"), docs
    )
    is_hot = num_tiles > _MIN_TILES_TO_RESEGMENT
    hot_matches = []
    if not bucket_sizes.filter(is_hot).isEmpty():
        entries = materialize(entries)
        hot_matches = _search_hot_buckets(
            materialize(_recut(entries.filter(is_hot), edits)), edits, tile_lines
        )
        entries = entries.filter(~is_hot)

    entries = entries.withColumn("tile", pmod(xxhash64(*_LINE_KEYS), num_tiles))
    replicated = entries.withColumn("visited", explode(sequence(lit(0), num_tiles - 1)))
    tile_pair = least("tile", "visited"), greatest("tile", "visited")
    return reduce(DataFrame.union, hot_matches, _matched(replicated, tile_pair, edits))


def _search_hot_buckets(
    crowds: DataFrame, edits: int, tile_lines: int
) -> list[DataFrame]:
    """Search the hot buckets in `crowds` in rounds, and return the matched lines from each round.

    The first round compares lines within small groups of each bucket, which needs no replication. Each later round
    compares the unmatched lines against more tiles. Unmatched lines tend to be the earliest in their bucket, and only
    candidates that precede the last of them need to be shuffled.
    """
    position = struct(*_LINE_KEYS)
    num_tiles = ceil(col("count") / tile_lines)
    num_groups = ceil(col("count") / min(tile_lines, _LOCAL_GROUP_LINES))
    group_id = pmod(xxhash64("key", *_LINE_KEYS), num_groups)
    local_groups = crowds.withColumns({"tile": group_id, "visited": group_id})
    matches = [materialize(_matched(local_groups, ("tile",), edits).distinct())]

    candidates = crowds.filter(num_groups > 1).withColumn(
        "tile", pmod(xxhash64(*_LINE_KEYS), num_tiles)
    )
    unmatched = candidates.drop("tile")
    start = 0
    stop = 1
    while not (
        unmatched := materialize(
            unmatched.filter(num_tiles > start).join(matches[-1], _LINE_KEYS, "anti")
        )
    ).isEmpty():
        agg_exprs = (
            count("*").alias("askers"),
            F.max(position).alias("last"),
            F.max("count").alias("lines"),
        )
        bucket_stats = materialize(unmatched.groupBy("key").agg(*agg_exprs))
        num_salts = ceil(col("askers") / tile_lines)
        query_side = join_lookup(unmatched, bucket_stats, ["key"], "inner", "askers")
        query_side = query_side.withColumn(
            "shift", pmod(xxhash64(*_LINE_KEYS), num_salts)
        )
        query_side = query_side.withColumn(
            "visited", explode(sequence(lit(start), least(lit(stop), num_tiles) - 1))
        )
        candidate_side = join_lookup(
            candidates.filter(col("tile").between(start, stop - 1)),
            bucket_stats,
            ["key"],
            "inner",
            "lines",
        )
        candidate_side = candidate_side.filter(position < col("last")).withColumn(
            "shift", explode(sequence(lit(0), num_salts - 1))
        )

        combined = query_side.unionByName(candidate_side, allowMissingColumns=True)
        matches.append(
            materialize(
                _matched(
                    combined, (coalesce("tile", "visited"), "shift"), edits
                ).distinct()
            )
        )
        start, stop = stop, stop * _ROUND_GROWTH_FACTOR
    return matches


def _matched(
    visits: DataFrame, group: tuple[Column | str, ...], edits: int
) -> DataFrame:
    """Return the keys of lines within `edits` edits of an earlier line whose `tile` equals their `visited` value."""
    entry = struct(
        struct(*_LINE_KEYS).alias("place"),
        "tile",
        "visited",
        "is_indexed",
        "sketch",
        "line",
    )
    groups = visits.groupBy("key", *group).agg(
        F.filter(collect_list(entry), lambda line: line["visited"].isNotNull()).alias(
            "askers"
        ),
        F.filter(collect_list(entry), lambda line: line["tile"].isNotNull()).alias(
            "hosts"
        ),
    )

    def is_duplicate_of(query: Column, other: Column) -> Column:
        is_candidate = (other["tile"] == query["visited"]) & (
            query["is_indexed"] | other["is_indexed"]
        )
        is_candidate &= sketches_may_match(query["sketch"], other["sketch"], edits) & (
            other["place"] < query["place"]
        )
        return is_candidate & within_edit_distance(query["line"], other["line"], edits)

    duplicates = F.filter(
        "askers",
        lambda query: exists("hosts", lambda other: is_duplicate_of(query, other)),
    )
    return groups.select(inline(duplicates["place"]))
