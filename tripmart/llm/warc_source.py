"""The Spark data source ``warc``, which reads and writes folders of web archives.

Whole files are bin-packed into partitions by size and streamed record by record. Filters on header
columns are applied as soon as a record's headers are parsed, before its block is decompressed, and
a schema without ``http_head`` and ``payload`` skips blocks entirely. Files are opened through
pyarrow, so a path may be local or on HDFS, S3 or GCS.
"""

from __future__ import annotations

import gzip
import io
import operator
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    BinaryType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tripmart.llm.warc_records import (
    Headers,
    compress_record,
    scan_records,
    split_block,
)
from tripmart.storage import Folder

HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}
SCHEMA = StructType(
    [
        *(StructField(name, StringType()) for name in HEADER_COLUMNS),
        StructField("content_length", LongType()),
        StructField("headers", MapType(StringType(), StringType())),
        StructField("http_head", StringType()),
        StructField("payload", BinaryType()),
        StructField("file", StringType()),
    ]
)
DEFAULT_OPTIONS = {
    "partitionBytes": 32 << 20,
    "fileBytes": 128 << 20,
    "compressionLevel": 3,
}

_BATCH_BYTES = 4 << 20
_RECORD_OVERHEAD = 1024
_OPEN_COST = 1 << 20
_HEADERS_WITH_COLUMNS = {
    "content-length",
    *(header.lower() for header in HEADER_COLUMNS.values()),
}
_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.StringContains: operator.contains,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.In: lambda value, values: value in values
    or (None if None in values else False),
}
_NULL_AWARE_PREDICATES = {
    datasource.IsNull: lambda value, _: value is None,
    datasource.IsNotNull: lambda value, _: value is not None,
    datasource.EqualNullSafe: lambda value, condition: value == condition.value,
}


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(SCHEMA.names),
    where: Column | str = "true",
    **options: int,
) -> DataFrame:
    """Read records from one archive, or from all ``.warc`` and ``.warc.gz`` files under a folder.

    ``headers`` holds the headers that have no dedicated column, keyed by lowercase name. Missing
    headers are null, and a corrupt file raises an error. Predicates on header columns in ``where``
    are pushed down to the scan.
    """
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    reader = spark.read.format("warc").schema(
        StructType([SCHEMA[name] for name in columns])
    )
    df = reader.options(**options).load(Folder(spark, path).uri).where(where)
    # Spark 4.1 caches one set of pushed filters per loaded Python source and would apply them to
    # every other use of that source. A nondeterministic filter blocks any further pushdown.
    return df.where(F.spark_partition_id() >= 0)


def write_warc(df: DataFrame, path: str, **options: int) -> None:
    """Append gzipped archives to a folder. ``df`` may have any subset of the ``read_warc`` columns.

    Output is staged in hidden files until all tasks finish, so task retries create no duplicates.
    Records without an id get a random one.
    """
    df.sparkSession.dataSource.register(WarcSource)
    writer = df.write.format("warc").mode("append").options(**options)
    writer.save(Folder(df.sparkSession, path).uri)


class WarcSource(datasource.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema, self._number("partitionBytes"))

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "Archives are never overwritten; append, or choose a new folder"
            )
        writer_args = self._number("fileBytes"), self._number("compressionLevel")
        return WarcWriter(self.options["path"], *writer_args)

    def _number(self, option: str) -> int:
        return int(self.options.get(option, DEFAULT_OPTIONS[option]))


class WarcReader(datasource.DataSourceReader):
    def __init__(self, uri: str, schema: StructType, partition_bytes: int):
        self._uri = uri
        self._schema = to_arrow_schema(schema)
        self._partition_bytes = partition_bytes
        self._conditions: list[datasource.Filter] = []

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        self._conditions = [
            condition for condition in filters if _is_header_filter(condition)
        ]
        return [condition for condition in filters if not _is_header_filter(condition)]

    def partitions(self) -> list[datasource.InputPartition]:
        file_groups, group_bytes = [[]], 0
        for file in sorted(
            _list_archives(self._uri), key=lambda file: (-file.size, file.path)
        ):
            if group_bytes and group_bytes + file.size > self._partition_bytes:
                file_groups.append([])
                group_bytes = 0
            file_groups[-1].append(file.path)
            group_bytes += file.size + _OPEN_COST
        return [datasource.InputPartition(paths) for paths in file_groups]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for path in partition.value:
            for row in self._rows(path):
                rows.append(row)
                batch_bytes += len(row.get("payload", b"")) + _RECORD_OVERHEAD
                if batch_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, self._schema)
                    rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _rows(self, path: str) -> Iterator[dict]:
        include_blocks = not {"http_head", "payload"}.isdisjoint(self._schema.names)
        filesystem, _ = fs.FileSystem.from_uri(self._uri)
        try:
            with io.BufferedReader(
                filesystem.open_input_file(path), buffer_size=1 << 18
            ) as file:
                for headers, block in scan_records(file, self._wanted, include_blocks):
                    extra_headers = [
                        pair
                        for pair in headers.items()
                        if pair[0] not in _HEADERS_WITH_COLUMNS
                    ]
                    row = _parse_header_columns(headers) | {
                        "headers": extra_headers,
                        "file": path,
                    }
                    if include_blocks:
                        row["http_head"], row["payload"] = split_block(headers, block)
                    yield row
        except (ValueError, EOFError, zlib.error, gzip.BadGzipFile) as error:
            raise ValueError(f"{path} is damaged: {error}") from error

    def _wanted(self, headers: Headers) -> bool:
        row = _parse_header_columns(headers)
        return all(_evaluate_filter(condition, row) for condition in self._conditions)


@dataclass
class _StagedFiles(datasource.WriterCommitMessage):
    names: list[str]


class WarcWriter(datasource.DataSourceArrowWriter):
    def __init__(self, uri: str, file_bytes: int, level: int):
        self._uri = uri
        self._file_bytes = file_bytes
        self._level = level

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _StagedFiles:
        filesystem, folder = fs.FileSystem.from_uri(self._uri)
        filesystem.create_dir(folder)
        chunks = (
            batch[i : i + 256] for batch in iterator for i in range(0, len(batch), 256)
        )
        members = (self._member(row) for chunk in chunks for row in chunk.to_pylist())
        names = []
        for member in members:
            names.append(f"part-{uuid4().hex}.warc.gz")
            staging_path = f"{folder}/.{names[-1]}"
            with filesystem.open_output_stream(
                staging_path, compression=None, buffer_size=1 << 20
            ) as file:
                file.write(member)
                while file.tell() < self._file_bytes and (
                    member := next(members, None)
                ):
                    file.write(member)
        return _StagedFiles(names)

    def commit(self, messages: list[_StagedFiles]) -> None:
        filesystem, folder = fs.FileSystem.from_uri(self._uri)
        filesystem.create_dir(folder)
        for name in (name for staged in messages for name in staged.names):
            filesystem.move(f"{folder}/.{name}", f"{folder}/{name}")

    def abort(self, messages: list[_StagedFiles | None]) -> None:
        filesystem, folder = fs.FileSystem.from_uri(self._uri)
        for name in (name for staged in messages if staged for name in staged.names):
            filesystem.delete_file(f"{folder}/.{name}")

    def _member(self, row: dict) -> bytes:
        row["record_type"] = row.get("record_type") or "resource"
        row["record_id"] = row.get("record_id") or f"<{uuid4().urn}>"
        headers = [
            (header, row.get(column)) for column, header in HEADER_COLUMNS.items()
        ]
        headers += row.get("headers") or []
        head = (
            f"{row['http_head']}\r\n\r\n".encode("latin-1")
            if row.get("http_head")
            else b""
        )
        non_null_headers = (pair for pair in headers if pair[1] is not None)
        return compress_record(
            non_null_headers, head + (row.get("payload") or b""), self._level
        )


def _list_archives(uri: str) -> list[fs.FileInfo]:
    filesystem, path = fs.FileSystem.from_uri(uri)
    if (path_info := filesystem.get_file_info(path)).is_file:
        return [path_info]
    return [
        file
        for file in filesystem.get_file_info(fs.FileSelector(path, recursive=True))
        if file.is_file
        and file.path.endswith((".warc", ".warc.gz"))
        and file.base_name[0] != "."
    ]


def _parse_header_columns(headers: Headers) -> dict:
    row = {
        column: headers.get(header.lower()) for column, header in HEADER_COLUMNS.items()
    }
    return row | {"content_length": int(headers["content-length"])}


def _is_header_filter(condition: datasource.Filter) -> bool:
    if isinstance(condition, datasource.Not):
        return _is_header_filter(condition.child)
    is_supported = type(condition) in _COMPARISONS | _NULL_AWARE_PREDICATES
    return is_supported and condition.attribute[0] in (
        *HEADER_COLUMNS,
        "content_length",
    )


def _evaluate_filter(condition: datasource.Filter, row: dict) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, where None means unknown."""
    if isinstance(condition, datasource.Not):
        child_result = _evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row[condition.attribute[0]]
    if predicate := _NULL_AWARE_PREDICATES.get(type(condition)):
        return predicate(value, condition)
    return (
        None if value is None else _COMPARISONS[type(condition)](value, condition.value)
    )
