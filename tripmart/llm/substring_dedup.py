"""Word-level substring deduplication using suffix automata built over reference shards.

Text is streamed through an automaton to compute its matching statistics: for each word, the length
of the longest run ending there that occurs at least twice in the reference. Maximal spans of runs
that reach the length threshold are removed.

The reference is the corpus itself, which is too large to broadcast. Instead, the most duplicated
passages form a bounded number of shards whose automata are broadcast, so boilerplate is matched
map-side. Automata for the remaining shards are built after the shuffle and give the same result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.arrays import (
    iter_chunks,
    hash_segments,
    concat_ranges,
    to_utf8_buffer,
)
from tripmart.llm.passages import (
    RepeatFinder,
    Runs,
    Symbols,
    find_anchored_runs,
    remove_repeats,
)

# Maximum passages per broadcast shard, and maximum bytes per broadcast passage.
SHARD_PASSAGES, PASSAGE_BYTES = 512, 2048

_SPACE = ord(" ")
_CHUNK_BYTES = 4 << 20


class SuffixAutomaton(NamedTuple):
    """Minimal automaton recognizing every run of words in a set of passages (Blumer et al., 1985).

    Each state stores its transitions by word (``moves``), its suffix link (``link``), the length
    of its longest run (``longest``), and whether its runs occur at least twice (``twice``).
    """

    moves: list[dict[bytes, int]]
    link: list[int]
    longest: list[int]
    twice: list[bool]

    @classmethod
    def of(
        cls, passages: Iterable[Sequence[bytes]], counts: Iterable[int]
    ) -> SuffixAutomaton:
        transitions = [{}]
        link = [-1]
        max_len = [0]
        end_counts = [0]

        def get_or_clone_target(state: int, word: bytes) -> int:
            """Return the state whose longest run is ``state``'s plus ``word``, cloning if needed."""
            target = transitions[state][word]
            if max_len[target] == max_len[state] + 1:
                return target
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            link.append(link[target])
            max_len.append(max_len[state] + 1)
            end_counts.append(0)
            link[target] = clone
            while state >= 0 and transitions[state][word] == target:
                transitions[state][word] = clone
                state = link[state]
            return clone

        for words, weight in zip(passages, counts):
            last = 0
            for word in words:
                if word in transitions[last]:
                    last = get_or_clone_target(last, word)
                    end_counts[last] += weight
                    continue
                state, last = last, len(transitions)
                transitions.append({})
                link.append(0)
                max_len.append(max_len[state] + 1)
                end_counts.append(weight)
                while state >= 0 and word not in transitions[state]:
                    transitions[state][word] = last
                    state = link[state]
                if state >= 0:
                    link[last] = get_or_clone_target(state, word)

        # A suffix link's target always repeats: it has its source's end positions plus at least one.
        is_repeated = np.array(end_counts) > 1
        is_repeated[link[1:]] = True
        return cls(transitions, link, max_len, is_repeated.tolist())

    def matching_statistics(self, words: Iterable[bytes]) -> list[int]:
        """Return the length of the longest run ending at each word that repeats in the passages."""
        transitions, link, max_len, is_repeated = self
        lengths, state, length = [], 0, 0
        for word in words:
            while state and word not in transitions[state]:
                state = link[state]
                length = max_len[state]
            state = transitions[state].get(word, 0)
            length = length + 1 if state else 0
            lengths.append(
                length if is_repeated[state] or not state else max_len[link[state]]
            )
        return lengths


def remove_repeated_runs(
    docs: DataFrame, min_words: int = 35, broadcast_shards: int = 4
) -> DataFrame:
    """Remove from ``text`` every run of at least ``min_words`` words that occurs more than once.

    Words are split on ASCII whitespace and compared exactly. Duplicates are detected on the
    original input and every occurrence is removed, including those within a single text, in
    duplicate rows and in rows with a null id. The output ``text`` joins the remaining words with
    single spaces; null text becomes empty. Adds ``n_words`` (the original word count) and
    ``removed_spans`` (maximal ``[start, end)`` ranges of word offsets).

    ``broadcast_shards`` limits the broadcast size and does not affect the result.
    """
    reference = _find_most_duplicated_passages(
        docs, _RepeatedRunFinder(min_words), broadcast_shards * SHARD_PASSAGES
    )
    shards = []
    for start in range(0, len(reference), SHARD_PASSAGES):
        anchors, texts = zip(*reference[start : start + SHARD_PASSAGES])
        automaton = SuffixAutomaton.of(
            [bytes(text).split() for text in texts], [2] * len(texts)
        )
        shards.append((np.array(anchors).view(np.uint64), tuple(automaton)))
    finder = _RepeatedRunFinder(
        min_words, docs.sparkSession.sparkContext.broadcast(shards)
    )
    deduped_df, result_col = remove_repeats(docs, finder)
    result = F.col(result_col)
    columns = {
        "text": F.rtrim(result["kept"].cast("string")),
        "n_words": result["size"],
        "removed_spans": result["spans"],
    }
    return deduped_df.withColumns(columns).drop(result_col)


class _RepeatedRunFinder(RepeatFinder):
    crowd = 256
    within_texts = True

    def __init__(self, window: int, reference: Broadcast | None = None):
        super().__init__(window)
        self._reference = reference

    def symbols(self, texts: pa.Array) -> Symbols:
        """Split the texts into words, each followed by a single space."""
        data, bounds = to_utf8_buffer(texts)
        data = np.insert(data, bounds[1:], _SPACE)
        is_space = (data == _SPACE) | (data - ord("\t") <= ord("\r") - ord("\t"))
        word_ends = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
        data[word_ends], is_space[word_ends] = _SPACE, False
        data = data[~is_space]
        offsets = np.concatenate([[0], np.flatnonzero(data == _SPACE) + 1])
        text_bounds = np.searchsorted(word_ends, bounds + np.arange(len(bounds)))
        return Symbols(hash_segments(data, offsets), text_bounds, data, offsets)

    def judge(
        self, passages: list[bytes], first_ids: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        words = [passage.split() for passage in passages]
        return self._matched_windows(SuffixAutomaton.of(words, counts.tolist()), words)

    def known_repeats(self, symbols: Symbols, runs: Runs) -> np.ndarray:
        """Match texts against each broadcast automaton, skipping runs with no anchor in its shard."""
        repeats = super().known_repeats(symbols, runs)
        for anchors, automaton in self._reference.value:
            shard_runs = runs.where(np.isin(runs.anchor, anchors))
            starts = np.setdiff1d(
                shard_runs.start,
                shard_runs.start + shard_runs.windows,
                assume_unique=True,
            )
            n_windows = (
                np.setdiff1d(
                    shard_runs.start + shard_runs.windows,
                    shard_runs.start,
                    assume_unique=True,
                )
                - starts
            )
            segments = map(
                bytes.split, symbols.spell(starts, n_windows + self.window - 1)
            )
            matched = self._matched_windows(SuffixAutomaton(*automaton), segments)
            repeats[concat_ranges(starts, n_windows)[matched]] = True
        return repeats

    def _matched_windows(
        self, automaton: SuffixAutomaton, texts: Iterable[Sequence[bytes]]
    ) -> np.ndarray:
        match_lengths = (
            automaton.matching_statistics(words)[self.window - 1 :] for words in texts
        )
        return np.fromiter(chain.from_iterable(match_lengths), np.int64) >= self.window


def _find_most_duplicated_passages(
    docs: DataFrame, finder: RepeatFinder, limit: int
) -> list[tuple[int, bytes]]:
    """Return the anchor and text of the ``limit`` passages most duplicated within chunks of rows."""

    def count_local_repeats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in iter_chunks(batch.column(0), _CHUNK_BYTES):
                yield from _count_repeated_windows(
                    finder.symbols(texts), finder.window
                ).to_batches()

    repeats_df = docs.select("text").mapInArrow(
        count_local_repeats, "anchor long, text binary, copies long"
    )
    counts_df = repeats_df.groupBy("anchor", "text").agg(
        F.sum("copies").alias("copies")
    )
    return (
        counts_df.orderBy(F.desc("copies"), "text")
        .limit(limit)
        .drop("copies")
        .collect()
    )


def _count_repeated_windows(symbols: Symbols, window: int) -> pa.Table:
    runs = find_anchored_runs(symbols, window)
    _, inverse, anchor_counts = np.unique(
        runs.anchor, return_inverse=True, return_counts=True
    )
    sizes = runs.windows + window - 1
    within_limit = (
        symbols.byte_at(runs.start + sizes) - symbols.byte_at(runs.start)
        <= PASSAGE_BYTES
    )
    is_candidate = within_limit & (anchor_counts[inverse] > 1)
    texts = pa.array(
        symbols.spell(runs.start[is_candidate], sizes[is_candidate]), pa.binary()
    )
    candidates = pa.table(
        {"anchor": runs.anchor[is_candidate].view(np.int64), "text": texts}
    )
    counts = candidates.group_by(["anchor", "text"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    counts = counts.rename_columns({"count_all": "copies"})
    return counts.filter(counts["copies"].to_numpy() > 1)
