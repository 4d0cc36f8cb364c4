"""Tests for CSV I/O. All input files, including the deliberately malformed ones, are synthetic."""

from __future__ import annotations

import csv
from itertools import product
from pathlib import Path

import pytest

from tests.support import assert_same_rows, create_df
from tripmart.collected.consolidate import merge_collected_csv, merge_csv_files
from tripmart.jobs.exports import export_destinations_csv
from tripmart.session import overridden
from tripmart.sources.csv_files import CsvFiles, read_csv, read_written_csv, write_csv


def write_text_files(folder: Path, *texts: str) -> list[str]:
    paths = [folder / f"{index}.csv" for index in range(len(texts))]
    for path, text in zip(paths, texts):
        path.write_bytes(text.encode("latin-1"))
    return [str(path) for path in paths]


def read_written_files(folder: Path) -> list[list[list[str]]]:
    files = []
    for path in sorted(folder.glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            files.append(list(csv.reader(file, strict=True)))
    return files


def test_merge_aligns_columns_by_name_and_writes_utf8(spark, tmp_path):
    paths = write_text_files(
        tmp_path,
        'name,price,note\r\n Café ,007,"a, ""b""\r\nc"\r\n\r\n5" pipe,1\r\n',
        '\nprice,name,note\nGratis,back\\slash,"N/A"\nGratis,back\\slash, NA',
        "name,Name,a.b,name\nx,y,z,w\n",
        "",
        "only,header",
    )
    merged_df = merge_csv_files(spark, paths, str(tmp_path / "new" / "merged"))
    columns = ["name", "price", "note", "Name", "a.b", "name.1", "only", "header"]
    expected = [
        (" Café ", "007", 'a, "b"\r\nc'),
        ('5" pipe', "1"),
        ("back\\slash", "Gratis"),
        ("back\\slash", "Gratis", " NA"),
        ("x", None, None, "y", "z", "w"),
    ]
    expected = [row + (None,) * (len(columns) - len(row)) for row in expected]
    assert merged_df.columns == columns
    assert_same_rows(merged_df, expected)
    files = read_written_files(tmp_path / "new" / "merged")
    assert all(file[0] == columns for file in files)
    assert_same_rows(
        [[v or None for v in row] for file in files for row in file[1:]], expected
    )


def test_merge_preserves_empty_and_special_character_column_names(spark, tmp_path):
    paths = write_text_files(tmp_path, ',"a,`b",name \n0,1,2\n')
    merged_df = merge_csv_files(spark, paths, str(tmp_path / "merged"))
    assert merged_df.columns == ["", "a,`b", "name "]
    assert read_written_files(tmp_path / "merged") == [
        [merged_df.columns, ["0", "1", "2"]]
    ]


def test_merge_overwrites_previous_output(spark, tmp_path):
    first_path, second_path = write_text_files(tmp_path, "a,b\n1,2\n", 'c\nNA\n""\n3\n')
    merge_csv_files(spark, first_path, str(tmp_path / "merged"))
    merged_df = merge_csv_files(spark, second_path, str(tmp_path / "merged"))
    assert_same_rows(merged_df, [(None,), (None,), ("3",)])


@pytest.mark.parametrize(
    ("text", "problem"),
    [
        ("a,b\n1,2,3\n", "more fields than columns in record 1"),
        ('a,b\n1,"2\n3,4\n', "an unclosed quote"),
        ('a,b\n1,"2""', "an unclosed quote"),
        ('a,"b\n1,2\n', "an unclosed quote"),
        (
            'name,description\nA,"never closed\nB,plain\nC,"fine"\nD,last\n',
            "an unclosed quote",
        ),
    ],
)
def test_merge_reports_malformed_file_and_preserves_previous_output(
    spark, tmp_path, text, problem
):
    valid_path, malformed_path = write_text_files(tmp_path, "a,b\n1,2\n", text)
    merge_csv_files(spark, valid_path, str(tmp_path / "merged"))
    with pytest.raises(Exception, match=f"1.csv has {problem}"):
        merge_csv_files(spark, [valid_path, malformed_path], str(tmp_path / "merged"))
    assert read_written_files(tmp_path / "merged") == [[["a", "b"], ["1", "2"]]]


def test_merge_scans_each_file_once(spark, tmp_path):
    scan_count = spark.sparkContext.accumulator(0)

    def count_scans(batches):
        for batch in batches:
            scan_count.add(len(batch))
            yield batch

    schema = "file_name string, modified_at timestamp_ntz, csv_bytes binary"
    df = create_df(
        spark, schema, [("a", None, b"name,wifi\nA,yes"), ("b", None, b"name\nB")]
    )
    merged_df = merge_collected_csv(
        spark, {"collected_files": df.mapInArrow(count_scans, schema)}
    )
    assert merged_df.count() == scan_count.value == 2


def test_merge_of_empty_files_returns_default_columns(spark, tmp_path):
    df = merge_csv_files(
        spark, write_text_files(tmp_path, "", "\n"), str(tmp_path / "merged")
    )
    assert "name" in df.columns and df.collect() == []


def test_merge_rejects_output_folder_containing_input(spark, tmp_path):
    paths = write_text_files(tmp_path, "a,b\n1,2\n")
    with pytest.raises(ValueError, match="input"):
        merge_csv_files(spark, paths, str(tmp_path))
    assert Path(paths[0]).exists()


def test_schema_is_inferred_across_all_files(spark, tmp_path):
    paths = write_text_files(
        tmp_path,
        "whole,real,text,blank\n 1 ,2,3,\n",
        "text,real,whole\nfree,1e3,NULL\n",
    )
    df = read_csv(spark, paths)
    assert dict(df.dtypes) == {
        "whole": "bigint",
        "real": "double",
        "text": "string",
        "blank": "double",
    }
    assert_same_rows(df, [(1, 2.0, "3", None), (None, 1000.0, "free", None)])


def test_large_file_is_fully_read_into_multiple_partitions(spark):
    long_field = '"\n' * 300_000
    lines = [f"{number},{number**9}" for number in range(150_000)]
    content = "\n".join(
        ["n,text", *lines, '-1,"' + long_field.replace('"', '""') + '"']
    )
    df = create_df(
        spark, "file_name string, csv_bytes binary", [("big.csv", content.encode())]
    )
    records_df = (
        CsvFiles(df)
        .records(["n", "text"])
        .selectExpr("*", "spark_partition_id() AS task")
    )
    rows = records_df.collect()
    assert len(rows) == 150_001 and len({row.task for row in rows}) > 1
    assert [row.text for row in rows if row.n == "-1"] == [long_field]


def test_special_character_combinations_round_trip(spark, tmp_path):
    texts = [
        "".join(chars)
        for n in (1, 2, 3, 4)
        for chars in product('",\\\r\n a#', repeat=n)
    ]
    texts += ["\0", "a\0b", "\t", "﻿a", "\x85", "🎒"]
    df = create_df(spark, "first string, last string", zip(texts, texts))
    write_csv(df, str(tmp_path))
    assert_same_rows(
        [row for file in read_written_files(tmp_path) for row in file[1:]], df
    )
    assert_same_rows(read_written_csv(spark, str(tmp_path), df.schema), df)


def test_exported_destinations_are_sorted_by_id_across_files(spark, sample, tmp_path):
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        export_destinations_csv(spark, sample, str(tmp_path))
    files = read_written_files(tmp_path)
    ids = [int(row[0]) for file in files for row in file[1:]]
    assert len(files) > 1 and ids == sorted(ids)
