"""Parsing of delivered files matches Python's csv module."""

import random
from operator import itemgetter

from tests import brute_force
from tests.comparing import assert_same_rows, collect_rows
from tests.samples import to_csv_text, create_df, read_rows
from titlemart.plans.deliveries import validate_files, read_records
from titlemart.queries import deliveries, streams
from titlemart.schema import CATALOG_COLUMNS


def read_sorted_deliveries(data_dir):
    return sorted(
        read_rows(data_dir, "export_files"), key=itemgetter("delivered_at", "file_id")
    )


def enumerate_records(files):
    for file in files:
        for record_no, record in enumerate(
            brute_force.parse_delivery(file["content"])[1], start=1
        ):
            yield file["file_id"], record_no, record


def test_ingest(spark, data_dir):
    expected = [
        (*key, *record.values())
        for *key, record in enumerate_records(read_sorted_deliveries(data_dir))
    ]
    assert_same_rows(deliveries.ingest_export_files(spark, data_dir), expected)


def test_audit(spark, data_dir):
    expected, first_id_by_content = [], {}
    for file in read_sorted_deliveries(data_dir):
        status, records, n_short = brute_force.parse_delivery(file["content"])
        counts = (len(records), n_short) if status == "accepted" else (None, None)
        expected.append(
            (file["file_id"], status, *counts, first_id_by_content.get(file["content"]))
        )
        first_id_by_content.setdefault(file["content"], file["file_id"])
    assert_same_rows(deliveries.export_file_audit(spark, data_dir), expected)


def test_diff(spark, data_dir):
    exported = {
        row["imdb_id"]: row
        for row in sorted(
            read_rows(data_dir, "raw_titles"), key=itemgetter("record_id")
        )
    }
    latest = {
        row["imdb_id"]: (file_id, row)
        for file_id, _, row in enumerate_records(read_sorted_deliveries(data_dir))
    }
    expected = []
    for imdb_id, (file_id, record) in latest.items():
        if imdb_id is None:
            continue
        if imdb_id not in exported:
            expected.append((imdb_id, file_id, "new", None))
            continue
        changed_cols = sorted(
            name
            for name in record
            if record[name] != brute_force.present(exported[imdb_id][name])
        )
        expected.append(
            (
                imdb_id,
                file_id,
                "changed" if changed_cols else "same",
                ",".join(changed_cols) or None,
            )
        )
    assert {status for _, _, status, _ in expected} == {"new", "same", "changed"}
    assert_same_rows(
        deliveries.diff_deliveries_against_export(spark, data_dir), expected
    )


def test_stream_keeps_latest_valid_delivery_per_file_name(spark, data_dir):
    files = read_sorted_deliveries(data_dir)
    valid_files = [
        file
        for file in files
        if brute_force.parse_delivery(file["content"])[0] == "accepted"
    ]
    latest_by_name = {file["file_name"]: file for file in valid_files}
    expected = [
        (*key, *brute_force.clean(record))
        for *key, record in enumerate_records(latest_by_name.values())
    ]
    assert_same_rows(streams.stream_export_files(spark, data_dir), expected)


def test_fuzzed_csv_with_valid_header_matches_reference_parser(spark):
    # Generate synthetic input from the characters that affect CSV parsing.
    rng = random.Random(4)
    tokens = ["a", " ", ",", ",,,,,,", '"', '""', '"x,\n"', "\n", "\r\n", "\r"]
    bodies = ("".join(rng.choices(tokens, k=rng.randrange(9))) for _ in range(3000))
    files = [
        {"file_id": n, "content": ",".join(CATALOG_COLUMNS) + "\n" + body}
        for n, body in enumerate(bodies)
    ]
    validated_df = validate_files(
        create_df(spark, "export_files", files).repartition(4)
    )
    statuses = [
        (file["file_id"], brute_force.parse_delivery(file["content"])[0])
        for file in files
    ]
    assert_same_rows(validated_df.select("file_id", "status"), statuses)
    expected = [(*key, *record.values()) for *key, record in enumerate_records(files)]
    assert_same_rows(read_records(validated_df.where("status = 'accepted'")), expected)


def test_long_files_and_fields_are_not_truncated(spark):
    long_title = 'say "when",\n' * 50_000
    content = to_csv_text(
        [CATALOG_COLUMNS, *[["t1", "x"]] * 30_000, ["t2", long_title]]
    )
    validated_df = validate_files(
        create_df(spark, "export_files", [{"content": content}]).repartition(2)
    )
    last_record_df = read_records(validated_df.where("status = 'accepted'")).where(
        "imdb_id = 't2'"
    )
    assert collect_rows(last_record_df.select("record_no", "title")) == [
        (30_001, long_title)
    ]
