"""Tests for reading and writing WARC files. All pages and corrupt files are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random

import pytest
from pyspark.sql import datasource
from pyspark.sql import functions as F

from tests.support import assert_same_rows, create_df
from tripmart.llm.page_archives import archive_pages, read_archived_pages
from tripmart.llm.warc_records import compress_record
from tripmart.llm.warc_source import SCHEMA, WarcReader, WarcWriter, read_warc

PAGES_SCHEMA = "page_id long, url string, html string"
WARC_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\0"
THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nX-Note: one\r\n two\r\nContent-Length: 2\r\n\r\n"
    b"hi\r\n\r\n",
    b"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI: http://a.example/\r\n"
    b"Content-Type: application/http\r\nContent-Length: 23\r\n\r\n"
    b"HTTP/1.1 200 OK\r\n\r\nbody\r\n\r\n",
]


def build_expected_row(page_id, html, refers_to=None, record_type=None):
    payload = (html or "").encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    record_type = record_type or ("response" if refers_to is None else "revisit")
    return page_id, len(payload), digest, record_type, refers_to


def read_directly(folder, *filters, partition_bytes=1 << 30):
    reader = WarcReader(str(folder), SCHEMA, partition_bytes)
    assert not reader.pushFilters(list(filters))
    batches = (
        batch for partition in reader.partitions() for batch in reader.read(partition)
    )
    return [row for batch in batches for row in batch.to_pylist()]


def test_pages_round_trip_with_one_response_per_payload(spark, tmp_path):
    large_html = "<p>" * 2_000_000
    folder = tmp_path / "an archive"
    rows = [
        (1, "u", "same"),
        (9, "u\r\nX: y", "same"),
        (None, None, "same"),
        (2, "u", WARC_LIKE_PAYLOAD),
    ]
    rows += [(3, "u", None), (4, "u", ""), (5, "ü", large_html), (None, "u", "lone")]
    rows += [(6, "u", "twin")] * 3 + [(7, "a", "tie"), (7, "b", "tie")]
    conflicting_cols = dict.fromkeys(
        ["payload", "key", "count", "revisit", "record_type"], F.lit(1)
    )
    archive_pages(
        create_df(spark, PAGES_SCHEMA, rows)
        .withColumns(conflicting_cols)
        .repartition(2),
        str(folder),
    )

    actual = read_archived_pages(spark, str(folder)).collect()
    expected = [
        build_expected_row(1, "same", 9),
        build_expected_row(9, "same"),
        build_expected_row(None, "same", 9),
    ]
    expected += [
        build_expected_row(2, WARC_LIKE_PAYLOAD),
        build_expected_row(3, "", 4),
        build_expected_row(4, ""),
        build_expected_row(5, large_html),
    ]
    expected += [
        build_expected_row(None, "lone"),
        build_expected_row(6, "twin"),
        *[build_expected_row(6, "twin", 6)] * 2,
    ]
    assert_same_rows(
        [row[:5] for row in actual],
        [*expected, build_expected_row(7, "tie"), build_expected_row(7, "tie", 7)],
    )
    assert {row.page_id: row.payload for row in actual}[2] == WARC_LIKE_PAYLOAD.encode()
    assert {"u%0D%0AX: y", "ü", None} < {row.url for row in actual}

    records = {record["record_id"]: record for record in read_directly(folder)}
    assert len(records) == len(rows)
    for record in records.values():
        if record["record_type"] == "revisit":
            original = records[record["refers_to"]]
            assert (
                original["payload_digest"] == record["payload_digest"]
                and not record["payload"]
            )
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in folder.iterdir()
    )
    assert decompressed.count(b"\r\nWARC-Record-ID: <urn:uuid:") == len(rows)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    archive_pages(
        create_df(spark, PAGES_SCHEMA, rows).coalesce(1),
        str(tmp_path),
        min_revisit_bytes=3,
    )
    record_types = {
        dict(row["headers"])["x-page-id"]: row["record_type"]
        for row in read_directly(tmp_path)
    }
    assert record_types == {
        "1": "response",
        "2": "response",
        "3": "revisit",
        "4": "response",
    }


def test_empty_input_produces_no_records(spark, tmp_path):
    archive_pages(create_df(spark, PAGES_SCHEMA, []), str(tmp_path / "none"))
    assert read_archived_pages(spark, str(tmp_path / "none")).collect() == []


def test_filter_pushdown_matches_spark_filtering(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, THIRD_PARTY_RECORDS))
    )
    (tmp_path / "whole.warc.gz").write_bytes(
        gzip.compress(b"".join(THIRD_PARTY_RECORDS))
    )
    (tmp_path / "other.warc.gz").write_bytes(
        compress_record([("WARC-Type", "request")], b"GET /", 1)
    )
    records_df = read_warc(
        spark, str(tmp_path), where="record_type IN ('response', 'warcinfo')"
    )
    assert "warcinfo" not in records_df._jdf.queryExecution().executedPlan().toString()
    union_df = records_df.where("target_uri IS NULL").union(
        records_df.where("target_uri LIKE 'http%'")
    )
    expected = [
        ({"x-note": "one two"}, None, b"hi"),
        ({}, "HTTP/1.1 200 OK", b"body"),
    ] * 3
    assert_same_rows(union_df.select("headers", "http_head", "payload"), expected)


@pytest.mark.parametrize(
    ("condition", "payloads"),
    [
        (datasource.IsNull(("target_uri",)), [b"hi"]),
        (datasource.Not(datasource.EqualTo(("target_uri",), "x")), [b"body"]),
        (
            datasource.Not(datasource.EqualNullSafe(("target_uri",), "x")),
            [b"hi", b"body"],
        ),
        (datasource.Not(datasource.In(("record_type",), ("response", None))), []),
        (datasource.GreaterThan(("content_length",), 3), [b"body"]),
        (datasource.StringContains(("record_type",), "info"), [b"hi"]),
    ],
)
def test_filters_follow_sql_semantics(tmp_path, condition, payloads):
    (tmp_path / "plain.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    assert [row["payload"] for row in read_directly(tmp_path, condition)] == payloads


def test_filtered_out_payload_is_not_decompressed(tmp_path):
    random_payload = random.Random(0).randbytes(50_000)
    corrupt_record = bytearray(
        compress_record([("WARC-Type", "request")], random_payload, 1)
    )
    corrupt_record[30_000] ^= 1
    valid_record = compress_record([("WARC-Type", "resource")], b"wanted", 1)
    (tmp_path / "a.warc.gz").write_bytes(corrupt_record + valid_record)
    resource_filter = datasource.EqualTo(("record_type",), "resource")
    assert [row["payload"] for row in read_directly(tmp_path, resource_filter)] == [
        b"wanted"
    ]
    with pytest.raises(ValueError, match="a.warc.gz is damaged"):
        read_directly(tmp_path)


@pytest.mark.parametrize(
    "content",
    [
        THIRD_PARTY_RECORDS[1][:-9],
        b"junk",
        gzip.compress(THIRD_PARTY_RECORDS[1])[:-20],
        compress_record([], b"block", 1)[:-3],
    ],
    ids=["plain", "junk", "gzip", "sized"],
)
def test_corrupt_file_raises_even_if_all_records_are_filtered_out(tmp_path, content):
    (tmp_path / "a.warc").write_bytes(content)
    with pytest.raises(ValueError, match="is damaged"):
        read_directly(tmp_path, datasource.EqualTo(("record_type",), "none"))


def test_files_roll_over_stay_hidden_until_commit_and_are_partitioned_by_size(
    spark, tmp_path
):
    records_df = create_df(spark, "payload binary", [(bytes([n]),) for n in range(5)])
    batches = records_df.toArrow().to_batches()
    writer = WarcWriter(str(tmp_path), file_bytes=1, level=1)
    lost_attempt = writer.write(iter(batches))
    retry = writer.write(iter(batches))
    assert len(lost_attempt.names) == 5 and read_directly(tmp_path) == []
    writer.commit([retry])
    assert sorted(row["payload"][0] for row in read_directly(tmp_path)) == [
        0,
        1,
        2,
        3,
        4,
    ]
    partitions = WarcReader(str(tmp_path), SCHEMA, 2 << 20).partitions()
    assert [len(partition.value) for partition in partitions] == [2, 2, 1]
