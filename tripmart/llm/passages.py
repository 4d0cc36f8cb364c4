"""Colocate all occurrences of a passage, so that small per-shard indexes find every duplicate.

An index over the whole corpus is too large for one task. However, every window of symbols has an
anchor, the minimum hash of its n-grams, and equal windows have equal anchors (Schleimer et al.,
"Winnowing", 2003). A passage is a run of windows with the same anchor, so an index over the
passages for a set of anchors sees every occurrence of their windows. Documents are shuffled once,
into blocks, and each block then

1. sends its anchors to their shards, to find out which occur more than once,
2. sends the passages of those anchors to their shards, where the operator's index flags duplicates,
3. removes the flagged windows.

Hashes are only used for routing. Texts are compared exactly, so collisions affect performance but
not results. Each block deduplicates its anchors and passages before sending them. To limit skew, a
hot ("crowded") anchor, one shared by many distinct passages, is replaced by per-window hashes.

All entries from one block to one shard are batched into a single message (a "parcel"). Messages get
smaller as the shard count grows, so their entries are packed into binary columns, which have far
less overhead than arrays in short rows.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from tripmart.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    chained,
    lists,
    mix64,
    reduce_windows,
    concat_ranges,
    find_run_offsets,
    to_utf8_buffer,
)
from tripmart.llm.frames import unused_column_name

BLOCK_BYTES_SETTING = "spark.tripmart.textBlockBytes"
DEFAULT_BLOCK_BYTES = 3 << 20
NULL_ID_SENTINEL = np.iinfo(np.int64).max

# Maximum windows per passage, so that one bit per window fits in a 32-bit mask.
_MAX_WINDOWS = 31
_ALL_WINDOWS_MASK = (1 << _MAX_WINDOWS) - 1
_REPEATED, _CROWDED = 1, 2
# These sizes keep the working arrays in the CPU cache.
_STRETCH_SYMBOLS, _INDEX_BYTES = 1 << 14, 60_000
# An anchor is much smaller than its passage, so one shard counts the anchors of several blocks.
_BLOCKS_PER_ANCHOR_SHARD = 8
_TAG = np.dtype("<i4")
_FLAGS = np.dtype("i1")
_MASK = np.dtype("<i4")
_REQUEST_DTYPE = np.dtype(
    [
        ("route", "<i2"),
        ("first", "<i8"),
        ("copies", "i1"),
        ("windows", "i1"),
        ("bytes", "<i4"),
    ]
)
_RESULT_SCHEMA = "size long, kept binary, spans array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class Symbols:
    """Concatenated texts, stored as one code per symbol, text boundaries and raw bytes.

    ``offsets`` holds the byte offsets of the symbols in ``data``. If None, each symbol is one byte.
    """

    codes: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    offsets: np.ndarray | None = None

    def byte_at(self, positions: np.ndarray) -> np.ndarray:
        return positions if self.offsets is None else self.offsets[positions]

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def spell(self, starts: np.ndarray, sizes: np.ndarray) -> Iterator[bytes]:
        data = self.data.tobytes()
        byte_ranges = zip(
            memoryview(self.byte_at(starts)), memoryview(self.byte_at(starts + sizes))
        )
        return (data[start:end] for start, end in byte_ranges)


class Runs(NamedTuple):
    """Passages ordered by position: first window, window count, anchor and content hash."""

    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    content: np.ndarray

    def where(self, selection: np.ndarray) -> Runs:
        return self._make(column[selection] for column in self)


class RepeatFinder(ABC):
    """Base class defining an operator's tokenization and its per-shard duplicate detection."""

    # One in ``crowd`` passages, sampled by content hash, marks its anchor as hot. An anchor with
    # 20 * ``crowd`` distinct passages thus reaches an index with a probability of 2 in a billion.
    crowd: int
    # Whether a window repeated only within a single text can be removed.
    within_texts: bool

    def __init__(self, window: int):
        if window < 2:
            raise ValueError("A repeat must be at least two symbols long")
        self.window = window

    @abstractmethod
    def symbols(self, texts: pa.Array) -> Symbols:
        """Tokenize the texts into the symbols that make up windows."""

    @abstractmethod
    def judge(
        self, passages: list[bytes], first: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Flag which windows of each distinct passage to remove from its first document.

        ``first`` is the smallest id of a document containing each passage, and ``counts`` is at
        least 2 if the passage is repeated. It is always removed from documents with larger ids.
        """

    def known_repeats(self, symbols: Symbols, runs: Runs) -> np.ndarray:
        """Flag windows that are removed wherever they occur and so need no shard lookup."""
        return np.zeros(len(symbols.codes), bool)


def remove_repeats(docs: DataFrame, finder: RepeatFinder) -> tuple[DataFrame, str]:
    """Remove duplicate windows, returning the documents and the name of an added result column.

    ``text`` is set to null. The result struct holds the text's ``size`` and removed ``spans``, both
    in symbols, and the remaining bytes in ``kept``.
    """
    shard_count = _compute_shard_count(docs)
    exchange = _Exchange(finder, shard_count)
    passthrough_cols = [f"column{i}" for i in range(len(docs.columns))]
    result_col = unused_column_name(docs)
    doc_struct = F.struct(
        F.col("doc_id").cast("long").alias("id"), F.col("text").alias("text")
    )
    df = docs.withColumns(
        {result_col: doc_struct, "text": F.lit(None).cast("string")}
    ).toDF(*passthrough_cols, "own")
    block_id = F.pmod(F.xxhash64("own"), F.lit(shard_count)).cast("int").alias("block")
    df = df.select(block_id, "own.id", "own.text", *passthrough_cols)

    # All three steps group identical rows, so that Spark shuffles the texts only once.
    def group_by_block():
        return df.toDF(*df.columns).groupBy("block")

    response_schema = "block int, shard int, flags binary, masks binary"
    anchors = group_by_block().applyInArrow(
        lambda block: exchange.send_anchors(block),
        "block int, shard int, entries binary",
    )
    flags = anchors.groupBy("shard").applyInArrow(_count_anchors, response_schema)
    passages = (
        group_by_block()
        .cogroup(flags.groupBy("block"))
        .applyInArrow(
            lambda block, responses: exchange.send_passages(block, responses),
            "block int, shard int, entries binary, text binary",
        )
    )
    masks = passages.groupBy("shard").applyInArrow(
        lambda parcels: exchange.judge_passages(parcels), response_schema
    )
    deduplicated = (
        group_by_block()
        .cogroup(flags.union(masks).groupBy("block"))
        .applyInArrow(
            lambda block, responses: exchange.cut(block, responses),
            StructType(
                [
                    *df.select(*passthrough_cols).schema,
                    *StructType.fromDDL(_RESULT_SCHEMA),
                ]
            ),
        )
    )
    result = deduplicated.select(*passthrough_cols, F.struct("size", "kept", "spans"))
    return result.toDF(*docs.columns, result_col), result_col


def find_anchored_runs(symbols: Symbols, window: int) -> Runs:
    """Group the windows of all texts into passages. Windows are unique within a passage."""
    sizes = np.diff(symbols.bounds)
    window_counts = np.maximum(sizes - window + 1, 0)
    is_valid = np.repeat(
        np.tile([True, False], len(sizes)),
        np.c_[window_counts, sizes - window_counts].ravel(),
    )
    chunks = [
        Runs(
            *(
                np.zeros(0, dtype)
                for dtype in (np.int64, np.int64, np.uint64, np.uint64)
            )
        )
    ]
    for start in range(0, len(is_valid) - window + 1, _STRETCH_SYMBOLS):
        end = start + _STRETCH_SYMBOLS
        padded_slice = slice(max(start - 1, 0), end + _MAX_WINDOWS + window)
        runs = _find_runs_in_chunk(
            symbols.codes[padded_slice], is_valid[padded_slice], window
        )
        runs = runs._replace(start=runs.start + padded_slice.start)
        chunks.append(
            runs.where(
                (runs.start >= start) & (runs.start < end) & is_valid[runs.start]
            )
        )
    return Runs(*map(np.concatenate, zip(*chunks)))


def _find_runs_in_chunk(codes: np.ndarray, is_valid: np.ndarray, window: int) -> Runs:
    ngrams_per_window = min(_MAX_WINDOWS, window - window // 5)
    ngram_hashes = reduce_windows(
        codes.astype(np.uint64), window - ngrams_per_window + 1, chained
    )
    min_hashes = reduce_windows(ngram_hashes, ngrams_per_window, np.minimum)
    size = len(min_hashes)
    is_boundary = np.ones(size + 1, bool)
    is_boundary[1:-1] = (min_hashes[1:] != min_hashes[:-1]) | (
        ngram_hashes[: size - 1] == min_hashes[:-1]
    )
    is_boundary[1:-1] |= is_valid[1:size] != is_valid[: size - 1]
    bounds = np.flatnonzero(is_boundary)
    starts = bounds[:-1]
    prefix_sums = np.cumsum(ngram_hashes)
    content_hashes = mix64(
        prefix_sums[bounds[1:] + ngrams_per_window - 2]
        - prefix_sums[starts]
        + ngram_hashes[starts]
    )
    return Runs(starts, np.diff(bounds), mix64(min_hashes[starts]), content_hashes)


def _compute_shard_count(docs: DataFrame) -> int:
    """Return the number of blocks, and of shards, needed for the configured block size."""
    block_bytes = int(
        docs.sparkSession.conf.get(BLOCK_BYTES_SETTING, str(DEFAULT_BLOCK_BYTES))
    )
    row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 64
    return 1 + (docs.select(F.sum(row_bytes)).first()[0] or 0) // block_bytes


class _DeduplicatedPassages:
    """Distinct passages, each with its smallest document id and occurrence count (capped at 2)."""

    def __init__(
        self,
        texts: Iterable[bytes],
        first: np.ndarray,
        counts: np.ndarray | None = None,
    ):
        index_by_text: dict[bytes, int] = {}
        indices = (index_by_text.setdefault(text, len(index_by_text)) for text in texts)
        self._number = np.fromiter(indices, np.int64, len(first))
        self.texts = list(index_by_text)
        self.example = np.zeros(len(index_by_text), np.int64)
        self.example[self._number] = np.arange(len(first))
        self.first = np.full(len(index_by_text), NULL_ID_SENTINEL)
        np.minimum.at(self.first, self._number, first)
        self.copies = np.bincount(self._number, counts).clip(max=2).astype(np.int8)
        self._later = first > self.first[self._number]

    def unfold(self, masks: np.ndarray) -> np.ndarray:
        """Expand per-passage masks to per-row masks, flagging every window in later documents."""
        return np.where(self._later, _ALL_WINDOWS_MASK, masks[self._number])


class _PassageRequests:
    """The passages a block sends to shards, in a deterministic order based only on its rows."""

    def __init__(
        self,
        symbols: Symbols,
        ids: np.ndarray,
        runs: Runs,
        crowded: np.ndarray,
        window: int,
    ):
        texts = symbols.spell(runs.start, runs.windows + window - 1)
        self._whole = passages = _DeduplicatedPassages(
            texts, ids[symbols.text_at(runs.start)]
        )
        part_counts = np.where(crowded, runs.windows, 1)[passages.example]
        self._part_of = passage_ids = np.repeat(
            np.arange(len(part_counts)), part_counts
        )
        self._shift = concat_ranges(0, part_counts)
        parts = runs.where(passages.example[passage_ids])
        crowded = crowded[passages.example[passage_ids]]
        window_counts = np.where(crowded, 1, parts.windows)
        texts = symbols.spell(parts.start + self._shift, window_counts + window - 1)
        self._asked = requests = _DeduplicatedPassages(
            texts, passages.first[passage_ids], passages.copies[passage_ids]
        )
        self._windows = window_counts[requests.example].astype(np.int8)
        routing_keys = parts.anchor[requests.example]
        hot_indices = np.flatnonzero(crowded[requests.example])
        routing_keys[hot_indices] = np.fromiter(
            (xxh64_intdigest(requests.texts[i]) for i in hot_indices), np.uint64
        )
        self._order = np.argsort(routing_keys, kind="stable")
        self.routes = routing_keys[self._order]

    def entries(self) -> tuple[np.ndarray, pa.Array]:
        """Return the request metadata and passage texts to send to the shards."""
        texts = pa.array(self._asked.texts, pa.large_binary()).take(self._order)
        entries = np.empty(len(texts), _REQUEST_DTYPE)
        entries["route"] = self.routes
        entries["first"] = self._asked.first[self._order]
        entries["copies"] = self._asked.copies[self._order]
        entries["windows"] = self._windows[self._order]
        entries["bytes"] = np.diff(to_utf8_buffer(texts)[1])
        return entries, texts

    def masks(self, response_masks: np.ndarray) -> np.ndarray:
        """Return a bitmask of the windows to remove for each run."""
        request_masks = np.zeros(len(self._order), np.int64)
        request_masks[self._order] = response_masks
        part_masks = self._asked.unfold(request_masks)
        is_unsplit = np.bincount(self._part_of)[self._part_of] == 1
        passage_masks = np.zeros(len(self._whole.texts), np.int64)
        np.add.at(
            passage_masks,
            self._part_of,
            np.where(is_unsplit, part_masks, (part_masks & 1) << self._shift),
        )
        return self._whole.unfold(passage_masks)


@dataclass(frozen=True)
class _Exchange:
    """The block-side and shard-side processing steps. Responses preserve request order."""

    finder: RepeatFinder
    shards: int

    def send_anchors(self, block: pa.Table) -> pa.Table:
        symbols = self._symbols(block)
        runs = find_anchored_runs(symbols, self.finder.window)
        anchors, anchor_ids = np.unique(runs.anchor, return_inverse=True)
        locations = (
            runs.start if self.finder.within_texts else symbols.text_at(runs.start)
        )
        sample_locations = np.zeros(len(anchors), np.int64)
        sample_locations[anchor_ids] = locations
        tags = anchors.astype(_TAG) << 2
        tags[anchor_ids[locations != sample_locations[anchor_ids]]] |= _REPEATED
        tags[anchor_ids[runs.content % self.finder.crowd == 0]] |= _CROWDED
        return _build_shard_messages(
            block, anchors, 1 + self.shards // _BLOCKS_PER_ANCHOR_SHARD, tags
        )

    def send_passages(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        *_, requests = self._questions(_sort_block(block), responses)
        return _build_shard_messages(
            block, requests.routes, self.shards, *requests.entries()
        )

    def judge_passages(self, parcels: pa.Table) -> pa.Table:
        requests = _unpack_entries(parcels["entries"], _REQUEST_DTYPE)
        data = _unpack_entries(parcels["text"], np.uint8).tobytes()
        bounds = sizes_to_offsets(requests["bytes"])
        texts = (data[start:end] for start, end in pairwise(memoryview(bounds)))
        passages = _DeduplicatedPassages(
            texts, np.ascontiguousarray(requests["first"]), requests["copies"]
        )
        routing_keys = requests["route"][passages.example]
        window_counts = requests["windows"][passages.example].astype(np.int64)
        order = np.argsort(routing_keys)
        sizes = np.fromiter(map(len, passages.texts), np.int64)
        key_bounds = find_run_offsets(routing_keys[order])
        batch_bounds = key_bounds[
            find_run_offsets(
                sizes_to_offsets(sizes[order])[key_bounds[:-1]] // _INDEX_BYTES
            )
        ]
        masks = np.zeros(len(order), np.int64)
        for start, end in pairwise(batch_bounds):
            batch = order[start:end]
            texts = [passages.texts[i] for i in batch.tolist()]
            is_duplicate = self.finder.judge(
                texts, passages.first[batch], passages.copies[batch]
            )
            bits = is_duplicate.astype(np.int64) << concat_ranges(
                0, window_counts[batch]
            )
            masks[batch] = np.add.reduceat(
                bits, sizes_to_offsets(window_counts[batch])[:-1]
            )
        return _build_response(
            parcels, _REQUEST_DTYPE, "masks", passages.unfold(masks).astype(_MASK)
        )

    def cut(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        block = _sort_block(block)
        symbols, is_duplicate, runs, requests = self._questions(block, responses)
        masks = requests.masks(
            _unpack_entries(responses.sort_by("shard")["masks"], _MASK)
        )
        for shift in range(_MAX_WINDOWS):
            is_duplicate[
                runs.start[(masks >> shift & 1 == 1) & (shift < runs.windows)] + shift
            ] = True
        passthrough = block.drop_columns(["block", "id", "text"])
        columns = dict(zip(passthrough.column_names, passthrough.columns))
        return pa.table(
            columns | _remove_flagged_windows(symbols, is_duplicate, self.finder.window)
        )

    def _symbols(self, block: pa.Table) -> Symbols:
        return self.finder.symbols(block["text"].combine_chunks())

    def _questions(
        self, block: pa.Table, responses: pa.Table
    ) -> tuple[Symbols, np.ndarray, Runs, _PassageRequests]:
        symbols = self._symbols(block)
        runs = find_anchored_runs(symbols, self.finder.window)
        _, anchor_ids = np.unique(runs.anchor, return_inverse=True)
        flags = _unpack_entries(responses.sort_by("shard")["flags"], _FLAGS)[anchor_ids]
        runs = runs.where(flags & _REPEATED > 0)
        flags = flags[flags & _REPEATED > 0]
        is_known_duplicate = self.finder.known_repeats(symbols, runs)
        transitions = find_run_offsets(is_known_duplicate)
        next_transition = transitions[np.searchsorted(transitions, runs.start, "right")]
        needs_lookup = ~is_known_duplicate[runs.start] | (
            next_transition < runs.start + runs.windows
        )
        runs = runs.where(needs_lookup)
        crowded = flags[needs_lookup] & _CROWDED > 0
        ids = block["id"].fill_null(NULL_ID_SENTINEL).to_numpy()
        return (
            symbols,
            is_known_duplicate,
            runs,
            _PassageRequests(symbols, ids, runs, crowded, self.finder.window),
        )


def _build_shard_messages(
    block: pa.Table,
    routing_keys: np.ndarray,
    shard_count: int,
    entries: np.ndarray,
    texts: pa.Array | None = None,
) -> pa.Table:
    """Build one row per destination shard. ``routing_keys`` must be in ascending order."""
    shard_ids = ((routing_keys >> 32) * shard_count >> 32).astype(np.int32)
    bounds = find_run_offsets(shard_ids)
    columns = {
        "block": pa.repeat(block["block"][0], len(bounds) - 1),
        "shard": shard_ids[bounds[:-1]],
        "entries": _pack_entries(entries, bounds),
    }
    if texts is not None:
        data, text_bounds = to_utf8_buffer(texts)
        columns["text"] = _pack_entries(data, text_bounds[bounds])
    return pa.table(columns)


def _count_anchors(parcels: pa.Table) -> pa.Table:
    tags = _unpack_entries(parcels["entries"], _TAG)
    _, anchor_ids, counts = np.unique(
        tags >> 2, return_inverse=True, return_counts=True
    )
    flags = np.where(counts > 1, _REPEATED, 0).astype(_FLAGS)
    for flag in (_REPEATED, _CROWDED):
        flags[anchor_ids[tags & flag > 0]] |= flag
    return _build_response(parcels, _TAG, "flags", flags[anchor_ids])


def _sort_block(block: pa.Table) -> pa.Table:
    return block.sort_by([("id", "ascending"), ("text", "ascending")])


def _pack_entries(entries: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return to_binary_array(entries.view(np.uint8), bounds * entries.itemsize).cast(
        pa.binary()
    )


def _unpack_entries(column: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    return to_utf8_buffer(column.combine_chunks())[0].view(dtype)


def _build_response(
    parcels: pa.Table, request_dtype: np.dtype, result_col: str, results: np.ndarray
) -> pa.Table:
    """Build one response per message, replacing its ``request_dtype`` entries with the results."""
    bounds = (
        to_utf8_buffer(parcels["entries"].combine_chunks())[1] // request_dtype.itemsize
    )
    null_columns = dict.fromkeys(
        ["flags", "masks"], pa.nulls(len(parcels), pa.binary())
    )
    key_columns = {"block": parcels["block"], "shard": parcels["shard"]}
    return pa.table(
        key_columns | null_columns | {result_col: _pack_entries(results, bounds)}
    )


def _remove_flagged_windows(
    symbols: Symbols, is_duplicate: np.ndarray, window: int
) -> dict[str, pa.Array]:
    """Merge the flagged windows into maximal spans within each text, and remove those spans."""
    starts, ends = (
        np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    ends = ends + window - 1
    text_ids = symbols.text_at(starts)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (text_ids[1:] != text_ids[:-1])
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    text_ids = text_ids[is_boundary[:-1]]
    span_bounds = np.searchsorted(text_ids, np.arange(len(symbols.bounds)))
    text_starts = symbols.bounds[text_ids]
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )

    starts = symbols.byte_at(starts)
    ends = symbols.byte_at(ends)
    segment_sizes = np.diff(
        np.c_[starts, ends].ravel(), prepend=0, append=len(symbols.data)
    )
    keep_mask = np.repeat(np.arange(len(segment_sizes)) % 2 == 0, segment_sizes)
    kept_bounds = (
        symbols.byte_at(symbols.bounds) - sizes_to_offsets(ends - starts)[span_bounds]
    )
    return {
        "size": pa.array(np.diff(symbols.bounds)),
        "kept": to_binary_array(symbols.data[keep_mask], kept_bounds).cast(pa.binary()),
        "spans": lists(spans, span_bounds),
    }
