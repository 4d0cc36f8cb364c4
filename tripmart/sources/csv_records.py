"""Executor-side parsing of Arrow batches of CSV files into batches of records."""

from __future__ import annotations

import csv
import io
from collections import Counter
from collections.abc import Collection, Iterator, Sequence, Sized
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripmart.session import register_module_by_value

# The tokens that spreadsheets and statistics tools write for a missing value.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
RECORDS_PER_BATCH = 10_000

_FIELDS = pa.list_(pa.string())

Batches = Iterator[pa.RecordBatch]

register_module_by_value(__name__)


def positional_column_names(columns: Sized) -> list[str]:
    """Return safe aliases for headers, which may be empty, contain dots or differ only in case."""
    return [f"value_{index}" for index in range(len(columns))]


def record_batches(
    batches: Batches,
    encoding: str,
    names: Sequence[str],
    unwritten: Collection[str] | None,
) -> Batches:
    """Parse CSV files into rows of file-level columns, ``record_no`` and the requested values.

    Each file's header is emitted first, as record 0. Unless ``unwritten`` is None, an
    ``as_written`` map of the record's raw fields is appended, excluding the names in ``unwritten``.
    """
    for file_batch in batches:
        headers: list[list[str]] = []
        records = _iter_records(file_batch, encoding, headers)
        while chunk := list(islice(records, RECORDS_PER_BATCH)):
            file_indices, record_numbers, fields = zip(*chunk)
            batch = file_batch.drop_columns("csv_bytes").take(pa.array(file_indices))
            batch = batch.append_column(
                "record_no", pa.array(record_numbers, pa.int64())
            )
            chunk_headers = pa.array(headers[file_indices[0] :], _FIELDS)
            row_headers = chunk_headers.take(np.subtract(file_indices, file_indices[0]))
            for name, column in _align_columns(
                pa.array(fields, _FIELDS), row_headers, names, unwritten
            ):
                batch = batch.append_column(name, column)
            yield batch


def _align_columns(
    fields: pa.Array,
    headers: pa.Array,
    names: Sequence[str],
    unwritten: Collection[str] | None,
) -> Iterator[tuple[str, pa.Array]]:
    """Map each record's fields to output columns using that record's header."""
    offsets = fields.offsets.to_numpy()
    values = fields.values
    row_indices = np.repeat(np.arange(len(fields)), np.diff(offsets))
    field_names = headers.values.take(
        np.arange(len(row_indices))
        + (headers.offsets.to_numpy() - offsets)[row_indices]
    )
    column_indices = pc.index_in(field_names, pa.array(names, pa.string()))
    column_indices = pc.if_else(
        pc.is_in(values, pa.array(MISSING_TOKENS)), None, column_indices
    ).fill_null(-1)
    for index, column in enumerate(positional_column_names(names)):
        matches = np.flatnonzero(column_indices.to_numpy() == index)
        value_indices = np.full(len(fields), -1)
        value_indices[row_indices[matches]] = matches
        yield column, values.take(pa.array(value_indices, mask=value_indices < 0))
    if unwritten is not None:
        include_mask = pc.invert(
            pc.is_in(field_names, pa.array(unwritten, pa.string()))
        )
        map_offsets = np.append(
            0, np.cumsum(include_mask.to_numpy(zero_copy_only=False))
        )[offsets]
        entries = field_names.filter(include_mask), values.filter(include_mask)
        yield "as_written", pa.MapArray.from_arrays(
            pa.array(map_offsets, pa.int32()), *entries
        )


def _iter_records(
    file_batch: pa.RecordBatch, encoding: str, headers: list[list[str]]
) -> Iterator[tuple[int, int, list[str]]]:
    """Yield (file index, record number, fields), appending each file's header to ``headers``."""
    for file_index, file_name in enumerate(file_batch["file_name"].to_pylist()):
        records = _parse_lines(
            file_name, file_batch["csv_bytes"][file_index].as_py(), encoding
        )
        headers.append(header := _read_header(records))
        for record_no, fields in enumerate(chain([header], records)):
            if len(fields) > len(header):
                raise ValueError(
                    f"{file_name} has more fields than columns in record {record_no}"
                )
            yield file_index, record_no, fields


def _parse_lines(file_name: str, content: bytes, encoding: str) -> Iterator[list[str]]:
    """Yield the fields of each CSV record, skipping blank lines."""
    csv.field_size_limit(max(csv.field_size_limit(), len(content)))
    # Without strict mode, the next quoted field would close an unclosed quote and lose records.
    reader = csv.reader(
        io.TextIOWrapper(io.BytesIO(content), encoding, newline=""), strict=True
    )
    try:
        yield from filter(None, reader)
    except csv.Error as error:
        reason = (
            f"an unclosed quote, or text after a closing one, by line {reader.line_num}"
        )
        raise ValueError(f"{file_name} has {reason}") from error


def _read_header(records: Iterator[list[str]]) -> list[str]:
    """Read the column names, suffixing duplicates with ``.1``, ``.2``, etc. so no field is lost."""
    raw_names = next(records, [])
    header, suffix_counts = {}, Counter()
    for name in raw_names:
        unique_name = name
        while unique_name in header or (
            unique_name != name and unique_name in raw_names
        ):
            suffix_counts[name] += 1
            unique_name = f"{name}.{suffix_counts[name]}"
        header[unique_name] = name
    return list(header)
