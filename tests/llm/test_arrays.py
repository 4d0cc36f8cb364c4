from __future__ import annotations

from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as some

from tripmart.llm.arrays import (
    iter_chunks,
    hash_segments,
    build_suffix_array,
    to_utf8_buffer,
)
from tripmart.llm.substring_dedup import SuffixAutomaton
from tripmart.llm.suffix_dedup import compute_lcp_array

no_deadline = settings(deadline=None, database=None)
sequences = some.lists(some.integers(0, 2), min_size=1, max_size=40)


@no_deadline
@given(sequences, some.integers(1, 60))
def test_suffix_and_lcp_arrays_match_brute_force(symbols, limit):
    text = np.array(symbols, np.uint8)
    suffix_array = build_suffix_array(text, limit)
    suffixes = [
        (symbols * (limit + 1))[start : start + limit] for start in suffix_array
    ]
    assert sorted(suffix_array) == list(range(len(text))) and suffixes == sorted(
        suffixes
    )
    expected = [0, *(len(commonprefix(pair)) for pair in zip(suffixes, suffixes[1:]))]
    assert compute_lcp_array(text[suffix_array - 1], limit).tolist() == expected


def test_suffix_array_is_sorted_when_ranks_are_too_wide_to_pack():
    text = np.random.default_rng(1).integers(0, 3, 500).astype(np.uint32) << 30
    suffixes = [
        np.roll(text, -start)[:9].tolist() for start in build_suffix_array(text, 9)
    ]
    assert suffixes == sorted(suffixes)


@no_deadline
@given(some.lists(some.tuples(sequences, some.integers(1, 2)), max_size=4), sequences)
def test_matching_statistics_return_longest_repeated_ngram_lengths(passages, query):
    def count_occurrences(ngram):
        return sum(
            n
            for words, n in passages
            for pos in range(40)
            if words[pos:][: len(ngram)] == ngram
        )

    automaton = SuffixAutomaton.of(
        [words for words, _ in passages], [n for _, n in passages]
    )
    assert automaton.matching_statistics(query) == [
        max(
            (
                end - start
                for start in range(end)
                if count_occurrences(query[start:end]) > 1
            ),
            default=0,
        )
        for end in range(1, len(query) + 1)
    ]


@no_deadline
@given(some.lists(some.text("ab\0é", min_size=1, max_size=30)))
def test_segment_hashes_are_deterministic_and_collision_free(texts):
    hashes = hash_segments(*to_utf8_buffer(pa.array(texts * 2, pa.string()))).tolist()
    assert len(set(zip(texts * 2, hashes))) == len(set(hashes)) == len(set(texts))


def test_chunking_preserves_text_boundaries_and_order():
    texts = ["abc", None, "x" * 50, "", "de", "f"]
    chunks = [
        chunk.to_pylist() for chunk in iter_chunks(pa.array(["cut", *texts])[1:], 10)
    ]
    assert chunks == [texts[:3], texts[3:]]
