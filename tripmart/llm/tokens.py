"""Batched SentencePiece encoding and decoding.

Instead of walking a trie from every position, each task builds a suffix array over its batch and
looks up each piece once by binary search. The occurrences form the edges of a lattice, which are
sorted by position and relaxed in vectorized steps across all words. Pieces never cross word
boundaries, so each distinct word in a batch is indexed only once.

For a unigram model, relaxation keeps the best score (Viterbi). For a BPE model it keeps the one
edge that BPE would not merge with the preceding piece, which yields the same pieces as applying
the merges.
"""

from __future__ import annotations

from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tripmart.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    iter_chunks,
    lists,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_offsets,
    build_suffix_array,
    to_utf8_buffer,
)
from tripmart.llm.frames import make_arrow_udf, broadcast_model, with_struct_fields
from tripmart.llm.vocabulary import (
    SPACE_MARKER,
    AdjacencyCache,
    Vocabulary,
    to_code_points,
    read_vocabulary,
)

_PORTION_BYTES = 4 << 20
_INDEX_BYTES = 1 << 20
_DECODED_ROWS = 512
# Below this many edges per step, a Python loop is faster than vectorized relaxation.
_SMALL_EDGE_COUNT = 64
_SPACE = ord(" ")


def encode(docs: DataFrame, model_path: str | Path, verify: bool = False) -> DataFrame:
    """Tokenize ``text`` with the given model and add ``token_ids``, without BOS or EOS tokens.

    Null or empty text yields no tokens. With ``verify``, also adds ``round_trip``, which is true if
    decoding reproduces the text. It is false when normalization changes the text; every model
    normalizes U+2581.
    """
    get_vocabulary = broadcast_model(docs.sparkSession, read_vocabulary(model_path))

    def encode_batch(texts: pa.Array) -> pa.Array:
        codec, results = Codec(get_vocabulary()), []
        for chunk in iter_chunks(texts, _PORTION_BYTES):
            fields = {"token_ids": codec.encode(chunk)}
            if verify:
                decoded = codec.decode(fields["token_ids"])
                fields["round_trip"] = pc.equal(decoded, chunk.fill_null(""))
            results.append(pa.StructArray.from_arrays(fields.values(), list(fields)))
        return pa.concat_arrays(results)

    return_type = "token_ids array<int>" + (", round_trip boolean" if verify else "")
    return with_struct_fields(docs, make_arrow_udf(encode_batch, return_type)("text"))


def decode(df: DataFrame, model_path: str | Path) -> DataFrame:
    """Decode each row's ``token_ids`` into a ``text`` column.

    A null array decodes to an empty string. Null and out-of-vocabulary ids decode to the unknown
    piece, and invalid UTF-8 bytes to U+FFFD.
    """
    get_vocabulary = broadcast_model(df.sparkSession, read_vocabulary(model_path))

    def decode_batch(ids: pa.Array) -> pa.Array:
        codec = Codec(get_vocabulary())
        starts = range(0, len(ids) + 1, _DECODED_ROWS)
        return pa.concat_arrays(
            [codec.decode(ids[i : i + _DECODED_ROWS]) for i in starts]
        )

    return df.withColumn("text", make_arrow_udf(decode_batch, "string")("token_ids"))


class Codec:
    """Encodes and decodes Arrow arrays within a task."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._neighbours = (
            AdjacencyCache(vocabulary.merges) if vocabulary.merges else None
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        data, bounds = to_utf8_buffer(self._normalized(texts.fill_null("")))
        is_word_start = np.zeros(len(data) + 1, bool)
        if self._vocabulary.splits_at_spaces:
            is_word_start[1:-1] = (data[1:] == _SPACE) & (data[:-1] != _SPACE)
        is_word_start[bounds] = True
        word_bounds = np.flatnonzero(is_word_start)
        words = to_binary_array(data, word_bounds).dictionary_encode()
        word_tokens = [
            self._encode_words(chunk)
            for chunk in iter_chunks(words.dictionary, _INDEX_BYTES)
        ]
        tokens = pa.concat_arrays(word_tokens).take(words.indices)
        ids = tokens.values.to_numpy()
        bounds = tokens.offsets.to_numpy()[np.searchsorted(word_bounds, bounds)]
        if self._vocabulary.byte_ids is None:
            # Collapse consecutive unknown characters into a single token.
            unknown = np.flatnonzero(ids == self._vocabulary.unknown)
            redundant = np.setdiff1d(np.intersect1d(unknown, unknown + 1), bounds)
            ids = np.delete(ids, redundant)
            bounds = bounds - np.searchsorted(redundant, bounds)
        return lists(ids, bounds)

    def decode(self, token_lists: pa.Array) -> pa.Array:
        vocabulary = self._vocabulary
        ids = token_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids < 0) | (ids >= len(vocabulary.surfaces)), vocabulary.unknown, ids
        )
        data, token_bounds = to_utf8_buffer(vocabulary.surfaces.take(ids))
        bounds = token_bounds[
            sizes_to_offsets(token_lists.value_lengths().fill_null(0).to_numpy())
        ]
        starts = bounds[:-1].copy()
        non_empty = np.diff(bounds) > 0
        if vocabulary.adds_space or vocabulary.trims_spaces:
            first_visible = (
                np.searchsorted(token_bounds, starts[non_empty], "right") - 1
            )
            starts[non_empty] += vocabulary.opens_with_space[ids[first_visible]]
        spans = zip(starts.tolist(), bounds[1:].tolist())
        return pa.array(
            [str(data[a:b], "utf-8", "replace") for a, b in spans], pa.string()
        )

    def _normalized(self, texts: pa.Array) -> pa.Array:
        """Apply the model's normalization, replacing its space markers with plain spaces."""
        if self._vocabulary.normalizer:
            processor = SentencePieceProcessor(model_proto=self._vocabulary.normalizer)
            texts = pa.array(map(processor.normalize, texts.to_pylist()), pa.string())
        elif self._vocabulary.adds_space:
            prefixed = pc.binary_replace_slice(texts, 0, 0, " ")
            texts = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        return pc.replace_substring(texts, SPACE_MARKER, " ")

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, byte_bounds = to_utf8_buffer(words)
        char_bounds = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        bounds = np.searchsorted(char_bounds, byte_bounds)
        text = to_code_points(str(data, "utf-8").replace(" ", SPACE_MARKER))
        edge_ends, ids = self._edges(text, bounds)
        # Split words at boundaries that no piece spans; the segments are encoded independently.
        edge_starts = edge_ends - self._vocabulary.lengths[ids] + 1
        coverage_delta = np.bincount(edge_starts, minlength=len(text)) - np.bincount(
            edge_ends
        )
        segment_bounds = np.append(
            0, np.flatnonzero(np.cumsum(coverage_delta) == 0) + 1
        )
        last_piece = self._relaxed(edge_ends, ids, segment_bounds)

        is_token_end = np.zeros(len(text), bool)
        starts = segment_bounds[:-1]
        ends = segment_bounds[1:] - 1
        while len(ends):
            is_token_end[ends] = True
            ends = ends - self._vocabulary.lengths[last_piece[ends]]
            starts, ends = starts[ends >= starts], ends[ends >= starts]
        ends = np.flatnonzero(is_token_end)
        tokens = last_piece[ends]
        token_bounds = np.searchsorted(ends, bounds)

        if self._vocabulary.byte_ids is not None:
            unknown = tokens == self._vocabulary.unknown
            counts = np.where(unknown, np.diff(char_bounds)[ends], 1)
            fallback_bytes = data[
                concat_ranges(char_bounds[ends[unknown]], counts[unknown])
            ]
            tokens = tokens.repeat(counts)
            token_bounds = sizes_to_offsets(counts)[token_bounds]
            tokens[unknown.repeat(counts)] = self._vocabulary.byte_ids[fallback_bytes]
        return lists(tokens.astype(np.int32), token_bounds)

    def _edges(
        self, text: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the inclusive end and id of each piece occurrence, including unknown characters."""
        vocabulary = self._vocabulary
        present = np.bincount(text, minlength=int(vocabulary.letters.max()) + 1) > 0
        codes = np.where(present, np.cumsum(present), -1).astype(np.int32)
        # A 0 separator after each word prevents pieces from matching across words.
        indexed = np.insert(codes[text], bounds[1:], 0)
        sizes = np.diff(vocabulary.bounds)
        piece_codes = codes[vocabulary.letters]
        suffixes = build_suffix_array(indexed, sizes.max())

        lows = np.zeros(len(sizes), np.int64)
        highs = np.full(len(sizes), len(indexed))
        highs[offsets_to_segment_ids(vocabulary.bounds)[piece_codes < 0]] = 0
        for depth in range(sizes.max()):
            active = np.flatnonzero((sizes > depth) & (lows < highs))
            targets = piece_codes[vocabulary.bounds[active] + depth]
            shifted = indexed[depth:]
            lows[active] = _vectorized_lower_bound(
                shifted, suffixes, lows[active], highs[active], targets
            )
            highs[active] = _vectorized_lower_bound(
                shifted, suffixes, lows[active], highs[active], targets + 1
            )

        counts = highs - lows
        positions = (np.cumsum(indexed > 0) - 1)[suffixes]
        edge_ends = positions[concat_ranges(lows, counts)] + np.repeat(
            sizes - 1, counts
        )
        present[vocabulary.letters[vocabulary.bounds[:-1][sizes == 1]]] = False
        unknown = np.flatnonzero(present[text])
        ids = np.append(vocabulary.ids, vocabulary.unknown).repeat(
            np.append(counts, len(unknown))
        )
        return np.concatenate([edge_ends, unknown]), ids

    def _relaxed(
        self, edge_ends: np.ndarray, ids: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Return backpointers: the last piece in the encoding of a segment up to each position."""
        vocabulary = self._vocabulary
        depth = concat_ranges(0, np.diff(bounds))
        order = np.argsort(
            depth.astype(np.min_scalar_type(depth.max(initial=0))), kind="stable"
        )
        rank = np.empty_like(order)
        rank[order] = np.arange(len(rank))
        edges = rank[edge_ends] << 32 | ids
        edges.sort()

        last_piece = np.zeros(len(depth), np.int64)
        best_score = np.full(len(depth), -np.inf)
        step_bounds = np.searchsorted(edges, find_run_offsets(depth[order]) << 32)
        small_steps = np.flatnonzero(np.diff(step_bounds) < _SMALL_EDGE_COUNT)
        if len(small_steps) > _SMALL_EDGE_COUNT:
            step_bounds = step_bounds[: small_steps[_SMALL_EDGE_COUNT] + 1]
        for prefix_len, (start, end) in enumerate(pairwise(step_bounds), 1):
            positions = order[edges[start:end] >> 32]
            pieces = edges[start:end] & 0xFFFFFFFF
            lengths = vocabulary.lengths[pieces]
            is_first = lengths == prefix_len
            prev_positions = positions - lengths
            if self._neighbours:
                prev_pieces = np.where(
                    is_first, vocabulary.unknown, last_piece[prev_positions]
                )
                best = is_first | self._neighbours.stay_apart(prev_pieces, pieces)
            else:
                totals = (
                    np.where(is_first, 0, best_score[prev_positions])
                    + vocabulary.scores[pieces]
                )
                best = np.lexsort([-lengths, -totals, positions])[
                    find_run_offsets(positions)[:-1]
                ]
                best_score[positions[best]] = totals[best]
            last_piece[positions[best]] = pieces[best]

        positions = order[edges[step_bounds[-1] :] >> 32]
        pieces = edges[step_bounds[-1] :] & 0xFFFFFFFF
        self._relax_one_by_one(
            *map(memoryview, (positions, pieces, depth, last_piece, best_score))
        )
        return last_piece

    def _relax_one_by_one(
        self,
        edge_ends: memoryview,
        pieces: memoryview,
        depth: memoryview,
        last_piece: memoryview,
        best_score: memoryview,
    ) -> None:
        """Relax the remaining edges of the few unusually long segments in a scalar loop."""
        lengths = memoryview(self._vocabulary.lengths)
        scores = memoryview(self._vocabulary.scores)

        @cache
        def is_valid_pair(left: int, right: int) -> bool:
            return self._neighbours.stay_apart(np.array([left]), np.array([right]))[0]

        for pos, piece in zip(edge_ends, pieces):
            is_first = lengths[piece] > depth[pos]
            prev_pos = pos - lengths[piece]
            if self._neighbours:
                if is_first or is_valid_pair(last_piece[prev_pos], piece):
                    last_piece[pos] = piece
                continue
            total = scores[piece] + (0.0 if is_first else best_score[prev_pos])
            if (total, lengths[piece]) > (best_score[pos], lengths[last_piece[pos]]):
                last_piece[pos], best_score[pos] = piece, total


def _vectorized_lower_bound(
    text: np.ndarray,
    suffixes: np.ndarray,
    lows: np.ndarray,
    highs: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    """Binary search each range for the first suffix whose leading character is >= its target."""
    for _ in range(int((highs - lows).max(initial=0)).bit_length()):
        middle = (lows + highs) >> 1
        smaller = text.take(suffixes.take(middle, mode="clip"), mode="clip") < targets
        smaller &= middle < highs
        lows = np.where(smaller, middle + 1, lows)
        highs = np.where(smaller, highs, middle)
    return lows
