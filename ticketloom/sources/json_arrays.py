"""Read JSON array files of any size as one row per element, without loading a whole file into memory or one task."""

import re
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    collect_list,
    concat_ws,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from ticketloom.functions.text import WHITE_SPACE
from ticketloom.scaling.lookups import join_lookup
from ticketloom.scaling.ranking import add_group_index
from ticketloom.scaling.running import as_lines, cumulative_aggregate, summed
from ticketloom.scaling.storage import materialize_and_clean_up, materialize

_SPLIT_CHAR = "{"
_ESCAPE_PATTERN = re.compile(r"\\[^{]")
_BRACKET_PATTERN = re.compile(r"[\[\]{}]")
_STRUCTURAL_TOKEN_PATTERN = re.compile(rf'{_ESCAPE_PATTERN.pattern}|["\[\]{{}},]')
# Pairs that leave the parser state unchanged. "[}" is excluded because a brace does not close the outermost array.
_CLOSED_BRACKET_PAIRS = ("{}", "[]", "{]")
_PADDING = WHITE_SPACE + "\x1c\x1d\x1e\x1f"
_PART_LENGTH = 8_192
_ROWS_PER_BATCH = 1_000

_PART_FIELDS = [
    ("file", pa.string()),
    ("block", pa.int64()),
    ("place", pa.int64()),
    ("text", pa.string()),
]
_PART_SCHEMA = "file string, block bigint, place bigint, text string"


def read_elements(spark: SparkSession, path: str) -> DataFrame:
    """Return each array element's `file`, zero-based `ordinal` within that file, and raw text as `payload`.

    Each file block is split independently, and only elements that span a block boundary are reassembled. The remainder
    of a truncated file is returned as a final element that is not valid JSON. Objects outside an array are included.
    """
    segments = materialize_and_clean_up(
        spark, lambda: _split_blocks(materialize(_read_blocks(spark, path)))
    )
    # A block's last fragment and the next block's first fragment get the same position.
    block_spans = (
        segments.filter("not is_whole")
        .groupBy("file", "block")
        .agg(F.max("place").alias("start"))
    )
    offsets = cumulative_aggregate(
        materialize(block_spans), "file", "block", {"start": summed}, inclusive=False
    )
    positioned = join_lookup(segments, offsets, ["file", "block"]).withColumn(
        "position", zeroifnull("start") + col("place")
    )

    fragments = sort_array(collect_list(struct("block", "text")))["text"]
    text = btrim(array_join(fragments, ""), lit(_PADDING)).alias("text")
    reassembled = (
        positioned.filter("not is_whole")
        .groupBy("file", "position")
        .agg(text)
        .filter("text != ''")
    )
    elements = (
        positioned.filter("is_whole")
        .select(reassembled.columns)
        .unionByName(reassembled)
    )
    indexed = add_group_index(elements, ["file"], ["position"], "ordinal")
    return indexed.select("file", "ordinal", col("text").alias("payload"))


def _group_by_block(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    return groupby(
        (row for batch in batches for row in zip(*batch.to_pydict().values())),
        itemgetter(0, 1),
    )


def _to_record_batches(
    rows: Iterator[tuple], *fields: tuple[str, pa.DataType]
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(
            list(zip(*chunk)), schema=pa.schema([*_PART_FIELDS, *fields])
        )


def _parts(pieces: Iterable[str]) -> Iterator[str]:
    buffer, length = [], 0
    for piece in pieces:
        buffer.append(piece)
        length += len(piece)
        if length >= _PART_LENGTH:
            yield "".join(buffer)
            buffer, length = [], 0
    yield "".join(buffer)


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Read each block's `text` in parts, plus a summary row with `place` -1.

    The summary holds the block's count of `quotes` and its unmatched brackets for both possible start states:
    `outside` a string and `inside` one.
    """

    def summarize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (file, block), rows in _group_by_block(batches):
            quote_count, unmatched = 0, ([], [])
            pieces = (
                _SPLIT_CHAR * bool(block or index) + row[2]
                for index, row in enumerate(rows)
            )
            for index, text in enumerate(_parts(pieces)):
                segments = _ESCAPE_PATTERN.sub("", text).split('"')
                for starts_in_string, stack in enumerate(unmatched):
                    for bracket in _BRACKET_PATTERN.findall(
                        "".join(segments[(quote_count + starts_in_string) % 2 :: 2])
                    ):
                        if stack and stack[-1] + bracket in _CLOSED_BRACKET_PAIRS:
                            stack.pop()
                        else:
                            stack.append(bracket)
                quote_count += len(segments) - 1
                yield file, block, index, text, None, None, None
            yield file, block, -1, None, quote_count, *map("".join, unmatched)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            summarize_blocks(batches),
            ("quotes", pa.int64()),
            ("outside", pa.string()),
            ("inside", pa.string()),
        )

    pieces = spark.read.text(path, lineSep=_SPLIT_CHAR)
    with_metadata = pieces.select(
        "_metadata.file_path", "_metadata.file_block_start", make_valid_utf8("value")
    )
    return with_metadata.mapInArrow(
        read_partition, f"{_PART_SCHEMA}, quotes bigint, outside string, inside string"
    )


def _compute_block_prefixes(summaries: DataFrame) -> DataFrame:
    """Compute a short prefix `text` per block that reproduces the parser state after all preceding blocks."""
    quote_counts = cumulative_aggregate(
        materialize(summaries), "file", "block", {"quotes": summed}, inclusive=False
    )
    in_string = zeroifnull("quotes") % 2 == 1
    unmatched = quote_counts.withColumn(
        "text", when(in_string, col("inside")).otherwise(col("outside"))
    )
    prefixes = cumulative_aggregate(
        unmatched.drop("outside", "inside"),
        "file",
        "block",
        {"text": as_lines},
        inclusive=False,
    )
    text = concat_ws("", "text", when(in_string, '"')).alias("text")
    is_last = (col("block") == F.max("block").over(Window.partitionBy("file"))).alias(
        "is_last"
    )
    return prefixes.select("file", "block", "place", text, is_last)


def _split_blocks(parts: DataFrame) -> DataFrame:
    """Apply `split_elements` to each block and index the results by `place`."""

    def split_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for key, rows in _group_by_block(batches):
            *_, prefix, is_last = next(rows)
            for index, element in enumerate(
                split_elements((row[3] for row in rows), prefix, is_last)
            ):
                yield *key, index, *element

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(split_rows(batches), ("is_whole", pa.bool_()))

    text_parts = parts.filter("place >= 0").select("file", "block", "place", "text")
    prefixed = _compute_block_prefixes(parts.filter("place < 0")).unionByName(
        text_parts, allowMissingColumns=True
    )
    sorted_parts = prefixed.repartition("file", "block").sortWithinPartitions(
        "file", "block", "place"
    )
    return sorted_parts.mapInArrow(split_partition, f"{_PART_SCHEMA}, is_whole boolean")


def split_elements(
    pieces: Iterable[str], lead_in: str = "", is_last: bool = True
) -> Iterator[tuple[str, bool]]:
    """Yield the text of each array element in a block's `pieces`, and whether it is known to be complete.

    Fragments at the block boundaries are yielded unchanged, even if empty. No piece may end inside an escape sequence.
    """
    buffer = []
    depth = 0
    in_array = False
    in_string = False
    is_complete = False
    for index, piece in enumerate(chain([lead_in], pieces)):
        start = 0
        for match in _STRUCTURAL_TOKEN_PATTERN.finditer(piece):
            token = match[0]
            in_string ^= token == '"'
            if in_string or token not in ("[", "]", "{", "}", ","):
                continue
            is_delimiter = not depth and token in (
                ("]", ",") if in_array else ("[", ",")
            )
            if is_delimiter:
                in_array ^= token != ","
            else:
                depth = max(0, depth + (token in "[{") - (token in "]}"))
            if index and (is_delimiter or not (depth or in_array)):
                text = "".join([*buffer, piece[start : match.end() - is_delimiter]])
                if not is_complete:
                    yield text, False
                elif element := text.strip(_PADDING):
                    yield element, True
                buffer, start, is_complete = [], match.end(), True
        if index:
            buffer.append(piece[start:])
    yield "".join(buffer), False
    if is_last and in_array and not (depth or in_string):
        yield "", True
