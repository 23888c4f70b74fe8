"""Tests that files round-trip unchanged and that storage never treats partial output as complete.

All exports and malformed cells are synthetic.
"""

import json
import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    read_csv_rows,
    frame,
    read_json_lines,
    records,
    session_settings,
    read_table_records,
    list_data_files,
)
from ticketloom.__main__ import main
from ticketloom.plans import intake, workload
from ticketloom.scaling import storage
from ticketloom.sources import json_arrays
from ticketloom.sources.csv_files import read_csv, save_csv, write_csv
from ticketloom.sources.json_files import (
    read_json_arrays,
    save_json_lines,
    write_json_arrays,
)
from ticketloom.sources.tables import read_table
from ticketloom.sources.workbooks import read_workbooks


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    rng = random.Random(3)
    fragments = [*"\"'\\\n\r, \t#\x00\N{ZERO WIDTH NO-BREAK SPACE}é🙂", "\r\n"]
    texts = [
        None,
        *("".join(rng.choices(fragments, k=rng.randint(0, 5))) for _ in range(3000)),
    ]
    df = frame(
        spark,
        [(a, n, b) for n, (a, b) in enumerate(zip(texts, texts[::-1]))],
        "a string, n int, b string",
    )

    assert records(save_csv(df, f"{tmp_path}/out"), "n") == records(df, "n")
    assert {int(row["n"]): row["a"] for row in read_csv_rows(tmp_path / "out")} == {
        n: a or "" for n, a in enumerate(texts)
    }


def test_read_csv_accepts_crlf_line_endings(spark, tmp_path):
    (tmp_path / "in.csv").write_bytes(b'n,text\r\n1,"a\r\nb"\r\n2,N/A\r\n3, None\r\n')
    rows = records(read_csv(spark, f"{tmp_path}/in.csv", "n int, text string"), "n")
    assert [row["text"] for row in rows] == ["a\r\nb", None, " None"]


def test_read_csv_rejects_mismatched_header(spark, tmp_path):
    (tmp_path / "in.csv").write_text("summary,description\na,b\n")
    with pytest.raises(Exception, match="header"):
        read_csv(
            spark, f"{tmp_path}/in.csv", "description string, summary string"
        ).collect()


@pytest.mark.parametrize("name", ["tickets", "subtopic_catalog"])
def test_tables_round_trip_through_json(spark, awkward_dir, tmp_path, name):
    original_df = read_table(spark, awkward_dir, name)
    save_json_lines(original_df, f"{tmp_path}/lines/{name}.json")
    write_json_arrays(
        original_df, f"{tmp_path}/arrays/{name}.json", original_df.columns[0]
    )
    for subdir in ("lines", "arrays"):
        assert_same_rows(
            records(read_table(spark, f"{tmp_path}/{subdir}", name)),
            records(original_df),
        )


def test_json_lines_are_not_parsed_as_array(spark, tmp_path):
    (tmp_path / "summaries.jsonl").write_text('{"summary_id": 1}\n{"summary_id": 2}\n')
    assert read_table(spark, str(tmp_path), "summaries").count() == 2
    with pytest.raises(Exception, match="does not hold a JSON array"):
        read_json_arrays(spark, str(tmp_path), "summary_id bigint").collect()


def test_tables_round_trip_through_csv(spark, medium_dir, tmp_path):
    original_df = read_table(spark, medium_dir, "topic_tickets")
    write_csv(original_df, f"{tmp_path}/topic_tickets.csv")
    expected_df = original_df.replace(
        ["", "None", "nan", "NaN", "NA", "N/A", "NULL", "null"], None
    )
    assert_same_rows(
        records(read_table(spark, str(tmp_path), "topic_tickets")), records(expected_df)
    )


def test_json_arrays_preserve_values_and_ordinals(spark, awkward_dir, tmp_path):
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        rows = records(
            intake.json_array_round_trip(spark, awkward_dir, str(tmp_path)),
            "file_label",
            "ordinal",
        )

    paths = list_data_files(tmp_path / "tickets.json")
    arrays_by_label = {
        path.stem[:10] + path.stem[-5:]: json.loads(path.read_bytes()) for path in paths
    }
    assert len(arrays_by_label) == len(paths)
    for array in arrays_by_label.values():
        ids = [record["ticket_id"] for record in array]
        assert (
            len(ids) <= 100
            and ids == sorted(ids)
            and all(len(record) == 6 for record in array)
        )
    assert all(
        arrays_by_label[row.pop("file_label")][row.pop("ordinal")]["ticket_id"]
        == row["ticket_id"]
        for row in rows
    )
    assert_same_rows(rows, read_table_records(awkward_dir, "tickets"))


def test_ingest_builds_ticket_table_from_export_files(spark, tmp_path):
    exports_dir = tmp_path / "exports"
    exports_dir.mkdir()
    (exports_dir / "b.json").write_text('[{"Description": NaN}, 7]')
    (exports_dir / "a.json").write_text(
        '[{"Description": "Rice", "Comment": " a ", "Comment.1": 5, "comment": "b"}]'
    )
    (exports_dir / "c.json").write_text("[]")
    rows = records(
        intake.ingest_ticket_export(spark, str(tmp_path), str(tmp_path)), "record_id"
    )

    actual = [(row["record_id"], row["status"], row["comments"]) for row in rows]
    assert actual == [(0, "ok", "a"), (1, "no_text", ""), (2, "malformed", None)]
    (ticket,) = read_table(spark, str(tmp_path), "tickets").collect()
    assert ticket == (0, None, "Rice", None, None, [" a "])


def test_truncated_export_quarantines_only_incomplete_tail(spark, tmp_path):
    exports_dir = tmp_path / "exports"
    exports_dir.mkdir()
    (exports_dir / "a.json").write_text(
        '[{"Description": "Rice"}, {"Description": "Oats"'
    )
    (exports_dir / "b.json").write_text('[{"Description": "Milk"}')
    (exports_dir / "c.json").write_text(
        '{"Description": "One"}\n{"Description": "Two"}\n'
    )
    rows = records(
        intake.ingest_ticket_export(spark, str(tmp_path), str(tmp_path)), "record_id"
    )
    assert [row["description"] for row in rows] == [
        "Rice",
        None,
        "Milk",
        None,
        "One",
        "Two",
    ]
    assert sorted(
        row["payload"] for row in read_table_records(tmp_path, "quarantine")
    ) == ["", '{"Description": "Oats"']


def test_large_json_array_is_read_across_partitions(spark, tmp_path):
    rng = random.Random(1)
    elements = [
        {"text": "".join(rng.choices('{}[],"\\ é\n', k=n % 9)), "inner": [{"n": n}]}
        for n in range(3000)
    ]
    (tmp_path / "large.json").write_text(json.dumps(elements, ensure_ascii=False))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        df = read_json_arrays(
            spark,
            str(tmp_path),
            "text string, inner array<struct<n: int>>",
            max_whole_bytes=1000,
        )
        expected = [
            {"file_label": "large.json", "ordinal": n, **record}
            for n, record in enumerate(elements)
        ]
        assert records(df, "ordinal") == expected


def test_json_array_scan_is_bounded_by_block_size(spark, tmp_path, monkeypatch):
    elements = [
        {"text": '{"]' * (n % 7), "inner": [{"n": n}] * (3000 if n == 500 else 1)}
        for n in range(3000)
    ]
    (tmp_path / "large.json").write_text(json.dumps(elements))
    original_split = json_arrays.split_elements
    log_path = tmp_path / "scanned"

    def split_and_log_size(chunks, *state):
        chunks = list(chunks)
        with log_path.open("a") as log_file:
            log_file.write(f"{sum(map(len, chunks))}\n")
        return original_split(chunks, *state)

    monkeypatch.setattr(json_arrays, "split_elements", split_and_log_size)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        rows = records(
            json_arrays.read_elements(spark, f"{tmp_path}/large.json"), "ordinal"
        )
    assert [(row["ordinal"], json.loads(row["payload"])) for row in rows] == list(
        enumerate(elements)
    )
    assert max(map(int, log_path.read_text().split())) < 11_000


def test_malformed_json_splitting_is_independent_of_block_size(spark, tmp_path):
    rng = random.Random(2)
    for i in range(20):
        (tmp_path / f"{i}.json").write_text(
            "".join(rng.choices('{{}}}[]],,"\\ é\n', k=150))
        )
    expected = records(
        json_arrays.read_elements(spark, str(tmp_path)), "file", "ordinal"
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "50"}):
        assert (
            expected
            and records(
                json_arrays.read_elements(spark, str(tmp_path)), "file", "ordinal"
            )
            == expected
        )


def test_read_table_does_not_modify_session_config(spark, awkward_dir):
    session = spark.newSession()
    original_conf = session.conf.getAll
    read_table(session, awkward_dir, "tickets")
    assert session.conf.getAll == original_conf


def test_workbook_columns_are_resolved_by_header(spark, tmp_path):
    (tmp_path / "a.sheet").write_text(
        json.dumps([["note", "created", "row_no"], ["x", " 1", 5], ["short"]])
    )
    (tmp_path / "b.sheet").write_text("[]")
    rows = records(
        read_workbooks(
            spark, str(tmp_path), "row_no bigint, created string", json.loads
        ),
        "ordinal",
    )
    actual = [(Path(row.pop("path")).name, *row.values()) for row in rows]
    assert actual == [("a.sheet", 0, 5, " 1"), ("a.sheet", 1, None, None)]


def test_ingest_splits_records_into_tickets_and_quarantine(
    spark, awkward_dir, tmp_path
):
    parsed = records(intake.ingest_ticket_export(spark, awkward_dir, str(tmp_path)))
    statuses = {row["record_id"]: row["status"] for row in parsed}
    valid_ids = {row["record_id"] for row in parsed if row["status"] == "ok"}
    assert {
        row["ticket_id"] for row in read_table_records(tmp_path, "tickets")
    } == valid_ids
    exported = [
        {**row, "status": statuses[row["record_id"]]}
        for row in read_table_records(awkward_dir, "export_records")
    ]
    assert_same_rows(
        read_table_records(tmp_path, "quarantine"),
        [row for row in exported if row["status"] != "ok"],
    )


def test_calendar_is_written_with_nulls_and_second_precision(
    spark, awkward_dir, tmp_path
):
    workload.build_calendar_table(spark, awkward_dir, str(tmp_path))
    assert {None, "2024-03-10T02:30:00"} < {
        row["created"] for row in read_json_lines(tmp_path / "calendar.jsonl")
    }
    null_counts = {
        (row["stage"], row["column_name"]): row["nulls"]
        for row in read_table_records(tmp_path, "null_report")
    }
    assert null_counts["before", "cause"] > 0 and null_counts["after", "cause"] == 0


def test_write_once_rewrites_partial_output_and_skips_completed_output(spark, tmp_path):
    def failing_write(path):
        spark.range(1).write.parquet(path)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        storage.write_once(spark, f"{tmp_path}/stage", failing_write)
    committed_path = storage.write_once(
        spark, f"{tmp_path}/stage", spark.range(5).write.parquet
    )
    assert spark.read.parquet(committed_path).count() == 5
    assert storage.write_once(spark, f"{tmp_path}/stage", failing_write).endswith(
        committed_path
    )


def test_scratch_uses_shared_folder_and_scope_deletes_only_its_own_files(spark):
    def create_scratch_file():
        return Path(urlparse(storage.materialize(spark.range(3)).inputFiles()[0]).path)

    unscoped_file = create_scratch_file()
    with storage.scratch_scope(spark):
        scoped_file = create_scratch_file()
    assert unscoped_file.is_relative_to(urlparse(storage.get_shared_folder(spark)).path)
    assert unscoped_file.exists() and not scoped_file.exists()


def test_cluster_without_shared_folder_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(cluster_session)


def test_cli_runs_job_with_custom_model(spark, awkward_dir, tmp_path):
    model_option = "model=ticketloom.models.baselines:opening_words"
    options = [
        "--output-dir",
        str(tmp_path),
        "--result",
        f"{tmp_path}/result",
        "--use",
        model_option,
    ]
    main(["summarize_tickets", awkward_dir, *options])
    summaries = pq.read_table(tmp_path / "result")["summary"].to_pylist()
    assert max(len(summary.split()) for summary in summaries) == 12
    assert len(read_csv_rows(tmp_path / "ticket_summaries.csv")) == len(summaries)
