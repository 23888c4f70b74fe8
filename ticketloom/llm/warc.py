"""Web archives (WARC 1.1) stored as seekable Zstandard bundles, with random access to individual records.

An archive is a directory. `bundles/` holds `.warc.zst` files whose frames each contain whole records, and the
Parquet table `index/` maps every record id to its bundle, frame, and offset within the frame. Each task attempt
writes its own bundles and Spark commits the index, so orphaned files from a lost executor are never read.
"""

import math
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    least,
    lit,
    octet_length,
    sequence,
    sha2,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ticketloom.llm.scratch import resolve_file_system
from ticketloom.llm.seekable import SeekableReader, SeekableWriter
from ticketloom.scaling.lookups import join_lookup
from ticketloom.scaling.storage import materialize

FRAME_BYTES = 2**18
BUNDLE_BYTES = 2**30
DEFAULT_URL = "about:blank"

# The standard WARC profile for a revisit record that omits a payload stored in another record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_FRAMES_PER_TASK = 256
_FRAMES_PER_SEEK = 16
_COPIES_PER_RUN = 4_096

_TEXT, _NUMBER = pa.string(), pa.int64()
_INDEX_SCHEMA = pa.schema(
    {
        "record_id": _TEXT,
        "page_id": _NUMBER,
        "bundle": _TEXT,
        "frame": _NUMBER,
        "offset": _NUMBER,
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": _TEXT,
        "record_type": _TEXT,
        "page_id": _NUMBER,
        "url": _TEXT,
        "payload": pa.binary(),
        "payload_bytes": _NUMBER,
        "payload_digest": _TEXT,
        "refers_to_record": _TEXT,
        "refers_to": _NUMBER,
    }
)


def write_archive(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    capture_time: datetime | None = None,
    frame_bytes: int = FRAME_BYTES,
    bundle_bytes: int = BUNDLE_BYTES,
) -> None:
    """Write one record per row of `page_id`, `url` and `html` to a new archive in a folder accessible to executors.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest id is written as a response
    and the others as revisits of it. Records are dated `capture_time`, which defaults to the current time.

    Null html becomes an empty payload, a null URL becomes `about:blank`, and characters not allowed in a header are
    percent-encoded. A page with a null id is always a response and is never referenced by a revisit. Duplicate rows
    produce records that differ only in record id, and ids are deterministic across reruns. A record larger than
    `frame_bytes` gets its own frame. Other columns are ignored, and empty input produces no bundles.
    """
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    rows = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        payload.alias("payload"),
    )
    rows = rows.withColumns(
        {"size": octet_length("payload"), "digest": sha2("payload", 256)}
    )

    dedup_candidates = rows.where(col("size") >= min_revisit_bytes).dropna(
        subset="page_id"
    )
    digests = materialize(dedup_candidates.drop("payload", "size"))
    first_page = F.min(struct("page_id", "url", "digest")).alias("original")
    originals = (
        digests.groupBy("digest")
        .agg(first_page, count("*").alias("copies"))
        .where("copies > 1")
    )
    revisits = join_lookup(digests, originals, ["digest"], "inner", "copies").where(
        "page_id > original.page_id"
    )
    revisits = materialize(revisits.select("page_id", "digest", "original").distinct())

    date = (
        (capture_time or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_bundles, f"{folder}/bundles", date, frame_bytes, bundle_bytes
    )
    records = _add_copy_index(rows).join(revisits, ["page_id", "digest"], "left")
    records.mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA)).write.parquet(
        f"{folder}/index"
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive index, with each record's `record_id`, `page_id`, `bundle`, `frame` and `offset`."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )


def read_archive(
    spark: SparkSession, folder: str, record_ids: DataFrame | None = None
) -> DataFrame:
    """Read all records, or those whose `record_id` is in `record_ids`. Only the required frames are decompressed.

    A revisit has a null `payload`; its size and digest are those of the original payload.
    """
    index = read_index(spark, folder)
    if record_ids is not None:
        index = index.join(record_ids.select("record_id"), "record_id", "semi")
    frames = index.groupBy("bundle", "frame").agg(
        collect_list("offset").alias("offsets")
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(frames.count() / _FRAMES_PER_TASK),
    )
    partitioned = frames.repartition(
        num_partitions, "bundle", floor(col("frame") / _FRAMES_PER_SEEK)
    )
    read_partition = partial(_read_frames, f"{folder}/bundles")
    return partitioned.sortWithinPartitions("bundle", "frame").mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def _add_copy_index(rows: DataFrame) -> DataFrame:
    """Add `copy`, a zero-based index within each group of identical rows.

    Only pages with a duplicate id are shuffled. To avoid skew, identical rows are first aggregated into a count and
    then exploded again in bounded runs that are spread across tasks.
    """
    hashed = rows.withColumn("id_hash", xxhash64("page_id"))
    first_copy = lit(0).cast("bigint")
    duplicate_hashes = materialize(hashed.groupBy("id_hash").count().where("count > 1"))
    if duplicate_hashes.isEmpty():
        return rows.withColumn("copy", first_copy)
    with_counts = join_lookup(hashed, duplicate_hashes, ["id_hash"], frequency="count")
    unique_rows = with_counts.where("count IS NULL").select(
        *rows.columns, first_copy.alias("copy")
    )
    duplicate_counts = (
        with_counts.where("count IS NOT NULL").groupBy(rows.columns).count()
    )
    run_starts = explode(sequence(first_copy, col("count") - 1, lit(_COPIES_PER_RUN)))
    runs = duplicate_counts.withColumn("start", run_starts).repartition(
        "page_id", "url", "digest", "start"
    )
    copy_index = explode(
        sequence("start", least(col("start") + _COPIES_PER_RUN, "count") - 1)
    )
    return unique_rows.union(runs.select(*rows.columns, copy_index))


def _make_record_id(page: dict) -> str:
    """Build a deterministic record id. A page without a `copy` index is treated as the first copy."""
    record_key = page["page_id"], page["url"], page["digest"], page.get("copy", 0)
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(record_key)).urn}>"


def _encode_target_uri(page: dict) -> str:
    return quote(page["url"] or DEFAULT_URL, safe=punctuation)


def _format_record(page: dict, record_id: str, date: str) -> bytes:
    original = page["original"]
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['size']}"
    block = http_header.encode() + _BLANK_LINE + (b"" if original else page["payload"])
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Page-ID": page["page_id"],
        "WARC-Profile": original and _REVISIT_PROFILE,
        "WARC-Refers-To": original and _make_record_id(original),
        "WARC-Refers-To-Target-URI": original and _encode_target_uri(original),
        "WARC-Refers-To-Date": original and date,
        "WARC-Refers-To-Page-ID": original and original["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    warc_header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return b"".join([warc_header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def _parse_header(content: bytes, start: int) -> tuple[dict[str, str], int]:
    """Parse the header at `start`, skipping its first line. Return its fields and the offset of the body."""
    end = content.index(_BLANK_LINE, start)
    lines = content[start:end].decode().split("\r\n")[1:]
    return dict(line.split(": ", 1) for line in lines), end + len(_BLANK_LINE)


def _parse_record(frame: bytes, offset: int) -> dict:
    fields, block_start = _parse_header(frame, offset)
    http_fields, payload_start = _parse_header(frame, block_start)
    page_id = fields.get("WARC-Page-ID")
    refers_to = fields.get("WARC-Refers-To-Page-ID")
    is_revisit = fields["WARC-Type"] == "revisit"
    return {
        "record_id": fields["WARC-Record-ID"],
        "record_type": fields["WARC-Type"],
        "page_id": page_id and int(page_id),
        "url": fields["WARC-Target-URI"],
        "payload": (
            None
            if is_revisit
            else frame[payload_start : block_start + int(fields["Content-Length"])]
        ),
        "payload_bytes": int(http_fields["Content-Length"]),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        "refers_to_record": fields.get("WARC-Refers-To"),
        "refers_to": refers_to and int(refers_to),
    }


def _build_frames(
    pages: Iterable[dict], date: str, frame_bytes: int
) -> Iterator[tuple[bytearray, list[dict]]]:
    """Pack whole records into frames, yielding each frame's uncompressed content and index entries."""
    content, entries = bytearray(), []
    for page in pages:
        record_id = _make_record_id(page)
        record = _format_record(page, record_id, date)
        if entries and len(content) + len(record) > frame_bytes:
            yield content, entries
            content, entries = bytearray(), []
        entries.append(
            {"record_id": record_id, "page_id": page["page_id"], "offset": len(content)}
        )
        content += record
    if entries:
        yield content, entries


def _write_bundles(
    folder: str,
    date: str,
    frame_bytes: int,
    bundle_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    fs, path = resolve_file_system(folder)
    chunks = (
        batch.slice(start, 256)
        for batch in batches
        for start in range(0, batch.num_rows, 256)
    )
    frames = _build_frames(
        chain.from_iterable(chunk.to_pylist() for chunk in chunks), date, frame_bytes
    )
    for first_frame in frames:
        bundle = f"{uuid.uuid4().hex}.warc.zst"
        fs.create_dir(path)
        with fs.open_output_stream(f"{path}/{bundle}", compression=None) as sink:
            writer = SeekableWriter(sink)
            for content, entries in chain([first_frame], frames):
                location = {"bundle": bundle, "frame": writer.add_frame(content)}
                yield pa.RecordBatch.from_pylist(
                    [entry | location for entry in entries], _INDEX_SCHEMA
                )
                if sink.tell() >= bundle_bytes:
                    break
            writer.finish()


def _read_frames(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, path = resolve_file_system(folder)
    for bundle, frames in groupby(
        chain.from_iterable(batch.to_pylist() for batch in batches),
        itemgetter("bundle"),
    ):
        with fs.open_input_file(f"{path}/{bundle}") as source:
            reader = SeekableReader(source)
            for frame in frames:
                content = reader.frame(frame["frame"])
                yield pa.RecordBatch.from_pylist(
                    [_parse_record(content, offset) for offset in frame["offsets"]],
                    _RECORD_SCHEMA,
                )
