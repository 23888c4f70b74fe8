"""Tests for WARC archives: round trips, random access, and the file format. All pages are synthetic."""

import hashlib
import io
import random
import struct

import pytest
import zstandard
from pyspark.sql.functions import lit

from tests.llm.corpora import assert_query_matches_sql, random_text
from tests.support import assert_same_rows, frame, records
from ticketloom.llm import queries, queries_sql, warc
from ticketloom.llm.seekable import SeekableReader

SCHEMA = "page_id bigint, url string, html string"
SHARED_TEXT = "é" * 50
PAGES = [
    *(
        (
            page_id,
            f"http://example.org/{page_id}",
            random_text(random.Random(page_id), 60),
        )
        for page_id in range(20, 80)
    ),
    *((page_id, None, SHARED_TEXT) for page_id in (9, 0, 0, 2**40, 9, None)),
    *(
        (page_id, "http://example.org/ä b\r\nWARC-Type: revisit", "x" * 99)
        for page_id in (1, 2)
    ),
    (3, "", None),
    (4, "http://example.org/", ""),
    (5, "http://example.org/", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00"),
    (6, "http://example.org/", "long " * 400_000),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive") / "with space"
    pages_df = (
        frame(spark, PAGES, SCHEMA)
        .withColumns({"digest": lit(1), "original": lit(1)})
        .repartition(2)
    )
    warc.write_archive(
        pages_df, f"file:{archive_dir}", frame_bytes=3_000, bundle_bytes=5_000
    )
    return archive_dir


def test_round_trip(spark, archive):
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        is_revisit = html == SHARED_TEXT and bool(page_id)
        record_fields = (
            ("revisit", None, 0) if is_revisit else ("response", payload, None)
        )
        expected.append(
            dict(
                enumerate(
                    [
                        page_id,
                        len(payload),
                        hashlib.sha256(payload).hexdigest(),
                        *record_fields,
                    ]
                )
            )
        )
    archive_df = warc.read_archive(spark, str(archive))
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "payload",
        "refers_to",
    ]
    assert_same_rows(records(archive_df.select(columns)), expected)

    by_id = {row["record_id"]: row for row in records(archive_df)}
    by_page = {row["page_id"]: row for row in by_id.values()}
    assert len(by_id) == len(PAGES)
    assert (
        by_id[by_page[9]["refers_to_record"]]["page_id"] == 0
        and by_page[9]["url"] == warc.DEFAULT_URL
    )
    assert (
        by_page[1]["url"] == "http://example.org/%C3%A4%20b%0D%0AWARC-Type:%20revisit"
    )


def test_duplicate_rows_get_unique_deterministic_ids(spark, tmp_path, nothing_is_small):
    pages_df = spark.range(9_000).select(
        lit(7).alias("page_id"), lit("").alias("url"), lit(SHARED_TEXT).alias("html")
    )
    ids = []
    for num_partitions in (1, 3):
        archive_dir = str(tmp_path / f"from-{num_partitions}")
        warc.write_archive(pages_df.repartition(num_partitions), archive_dir)
        ids.append(
            sorted(
                row["record_id"] for row in records(warc.read_index(spark, archive_dir))
            )
        )
    assert ids[0] == ids[1] and len(set(ids[0])) == len(ids[0]) == 9_000


def test_looks_up_records_by_id(spark, archive):
    index_df = warc.read_index(spark, str(archive)).filter("page_id in (33, 77)")
    rows = records(warc.read_archive(spark, str(archive), index_df), "page_id")
    assert [row["payload"].decode() for row in rows] == [PAGES[13][2], PAGES[57][2]]


def test_bundles_are_plain_zstandard_with_a_seek_table(archive):
    bundles = [path.read_bytes() for path in (archive / "bundles").iterdir()]
    num_frames = 0
    for bundle in bundles:
        reader = SeekableReader(io.BytesIO(bundle))
        decompressed = (
            zstandard.ZstdDecompressor()
            .stream_reader(bundle, read_across_frames=True)
            .read()
        )
        assert decompressed == b"".join(
            map(reader.frame, range(len(reader)))
        ) and decompressed.startswith(b"WARC/1.1\r\n")
        assert bundle.endswith(struct.pack("<IBI", len(reader), 0, 0x8F92EAB1))
        num_frames += len(reader)
    assert 2 < len(bundles) < num_frames < len(PAGES)
    with pytest.raises(ValueError, match="cut off"):
        SeekableReader(io.BytesIO(bundles[0][:-3]))


def test_empty_archive_ignores_orphan_files_from_failed_tasks(spark, tmp_path):
    warc.write_archive(frame(spark, [], SCHEMA), str(tmp_path))
    (tmp_path / "bundles").mkdir()
    (tmp_path / "bundles" / "orphan.warc.zst").write_bytes(b"half a frame")
    assert records(warc.read_archive(spark, str(tmp_path))) == []


def test_query_matches_reference_sql(spark, nothing_is_small):
    assert_query_matches_sql(spark, queries.warc_round_trip, queries_sql.ARCHIVED_PAGES)
