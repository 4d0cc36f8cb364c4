"""Byte-level substring deduplication against earlier documents, using a suffix array per shard.

A suffix array and its Burrows-Wheeler transform (BWT) are built for each shard of passages. The
longest common prefix (LCP) array is computed from the BWT alone, shortest prefixes first, by
extending intervals backwards (Beller et al., "Computing the longest common prefix array based on
the Burrows-Wheeler transform", 2013). The search stops at the minimum match length: suffixes that
have not been separated by then share a prefix of at least that length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    find_run_offsets,
    build_suffix_array,
    to_utf8_buffer,
)
from tripmart.llm.passages import (
    NULL_ID_SENTINEL,
    RepeatFinder,
    Symbols,
    remove_repeats,
)


def remove_earlier_strings(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` bytes that also occur in a row with a smaller id.

    Matches are detected on the original input and never cross document boundaries. Adds ``n_bytes``
    (the original size), ``removed_spans`` (maximal ``[start, end)`` ranges of byte offsets) and
    ``kept_bytes`` (the exact remaining bytes). In the output ``text``, partially removed characters
    become U+FFFD.

    Null text becomes empty. Duplicates within a text or between rows with the same id do not count
    as matches. Rows with a null id are deduplicated against every row with a non-null id.
    """
    deduped_df, result_col = remove_repeats(docs, _DuplicateSubstringFinder(min_bytes))
    result = F.col(result_col)
    columns = {
        "text": F.make_valid_utf8(result["kept"].cast("string")),
        "n_bytes": result["size"],
        "removed_spans": result["spans"],
        "kept_bytes": result["kept"],
    }
    return deduped_df.withColumns(columns).drop(result_col)


def compute_lcp_array(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at ``limit``.

    The queue holds intervals of suffixes that share a prefix of the current length. Each interval
    is extended by every symbol that precedes one of its suffixes. If the new interval ends at an
    unvisited boundary, the LCP there equals the current length. Only those intervals are enqueued,
    since no others can reveal further boundaries.
    """
    size = len(bwt)
    by_symbol = np.argsort(bwt, kind="stable")
    bounds = find_run_offsets(bwt[by_symbol]).astype(np.int32)
    lf_mapping, prev_occurrence, next_occurrence = np.empty((3, size), np.int32)
    lf_mapping[by_symbol] = np.arange(size)
    prev_occurrence[by_symbol[1:]], next_occurrence[by_symbol[:-1]] = (
        by_symbol[:-1],
        by_symbol[1:],
    )
    (
        prev_occurrence[by_symbol[bounds[:-1]]],
        next_occurrence[by_symbol[bounds[1:] - 1]],
    ) = (-1, size)

    lcp = np.full(size + 1, limit, np.int32)
    lcp[bounds] = 0
    lows, highs = bounds[:-1], bounds[1:]
    for length in range(1, limit):
        if not len(lows):
            break
        sizes = highs - lows
        rows = concat_ranges(lows, sizes)
        targets = lf_mapping.take(rows)
        # The new intervals are disjoint, so sorting pairs each lower bound with its upper bound.
        lows = np.sort(
            targets.compress(prev_occurrence.take(rows) < lows.repeat(sizes))
        )
        highs = (
            np.sort(targets.compress(next_occurrence.take(rows) >= highs.repeat(sizes)))
            + 1
        )
        unvisited = lcp.take(highs) == limit
        lows = lows.compress(unvisited)
        highs = highs.compress(unvisited)
        lcp[highs] = length
    return lcp[:size]


class _DuplicateSubstringFinder(RepeatFinder):
    crowd = 4096
    within_texts = False

    def symbols(self, texts: pa.Array) -> Symbols:
        data, bounds = to_utf8_buffer(texts)
        return Symbols(data, bounds, data)

    def judge(
        self, passages: list[bytes], first_ids: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        text = np.frombuffer(b"".join(passages), np.uint8)
        suffixes = build_suffix_array(text, self.window)
        substring_id_by_pos = np.empty(len(text), np.int64)
        lcp = compute_lcp_array(text[suffixes - 1], self.window)
        substring_id_by_pos[suffixes] = np.cumsum(lcp < self.window)

        sizes = np.fromiter(map(len, passages), np.int64)
        n_windows = sizes - self.window + 1
        substring_ids = substring_id_by_pos[
            concat_ranges(sizes_to_offsets(sizes)[:-1], n_windows)
        ]
        doc_ids = np.repeat(first_ids, n_windows)
        min_doc_ids = np.full(len(text) + 1, NULL_ID_SENTINEL)
        np.minimum.at(min_doc_ids, substring_ids, doc_ids)
        return min_doc_ids[substring_ids] < doc_ids
