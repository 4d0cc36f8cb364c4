"""Deobfuscation of words disguised by leetspeak, spacing or repeated letters.

Obfuscation is modelled as a noisy channel. Each suspicious span becomes a lattice of candidate
characters with channel costs, and the Viterbi algorithm picks the most likely path under those
costs and a character language model. The unchanged text is always one of the candidate paths.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from string import ascii_lowercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tripmart.llm.arrays import iter_chunks, to_utf8_buffer
from tripmart.llm.frames import sum_count_vectors

NGRAM_ORDER = 4

# The letters that digits and symbols commonly stand for.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "*": "aeiou",
}
SEPARATORS = " .-_*"

# Channel costs, in nats. The language model treats a non-letter within a word as a low-cost word
# break, so keeping one there carries a separate penalty.
_SUBSTITUTING, _SHORTENING = 1, 1
_KEEPING_LOOKALIKE = 12
_KEEPING_SEPARATOR = 6
_KEEPING_STRETCH = 4

# Model vocabulary: the word break, a to z (ignoring accents), and one symbol for all other letters.
_BREAK, _SYMBOLS = 0, 28
_NUM_CONTEXTS = _SYMBOLS ** (NGRAM_ORDER - 1)
_LETTER = 1
_LOOKALIKE = 2
_SEPARATOR = 4
_INNER_ONLY = 8
# All code points at or above this limit are treated as letters.
_CODE_POINT_LIMIT = 0x3040


def _encode_character(character: str) -> int:
    if not character.isalpha() and not unicodedata.combining(character):
        return _BREAK
    base = unicodedata.normalize("NFD", character)[0].lower()
    return ascii_lowercase.find(base) + 1 or _SYMBOLS - 1


_SYMBOL_LOOKUP = np.array(
    [
        *(_encode_character(chr(code)) for code in range(_CODE_POINT_LIMIT)),
        _SYMBOLS - 1,
    ],
    np.uint8,
)
_ROLE_LOOKUP = (_SYMBOL_LOOKUP != _BREAK).astype(np.uint8)
for _role, _members in (
    (_LOOKALIKE, LOOKALIKES),
    (_SEPARATOR, SEPARATORS),
    (_INNER_ONLY, "!|+*"),
):
    _ROLE_LOOKUP[list(map(ord, _members))] |= _role


def to_code_points(texts: pa.Array) -> tuple[str, np.ndarray, np.ndarray]:
    """Lower-case, newline-pad and join the texts. Return the string, code points and offsets."""
    padding = pa.scalar("\n" * (NGRAM_ORDER - 1), texts.type)
    padded = pc.binary_join_element_wise(
        pc.utf8_lower(texts.fill_null("")), padding, pa.scalar("", texts.type)
    )
    joined = str(to_utf8_buffer(padded)[0], "utf-8")
    codes = np.frombuffer(joined.encode("utf-32-le"), "<i4")
    return (
        joined,
        codes,
        np.concatenate([[0], np.cumsum(pc.utf8_length(padded).to_numpy())]),
    )


def is_letter(codes: np.ndarray) -> np.ndarray:
    return _SYMBOL_LOOKUP.take(codes, mode="clip") != _BREAK


def fit_language_model(docs: DataFrame) -> np.ndarray:
    """Fit a character n-gram model with Witten-Bell smoothing and return its costs in nats."""

    def count_ngrams(texts: pa.Array) -> np.ndarray:
        counts = np.zeros(_SYMBOLS**NGRAM_ORDER, np.int64)
        for chunk in iter_chunks(texts, 1 << 20):
            symbols = _SYMBOL_LOOKUP.take(to_code_points(chunk)[1], mode="clip")
            np.add.at(counts, _extract_char_ngrams(symbols), 1)
        return counts

    counts = sum_count_vectors(
        docs.select("text"), count_ngrams, _SYMBOLS**NGRAM_ORDER
    ).reshape([_SYMBOLS] * NGRAM_ORDER)
    probs = np.full(_SYMBOLS, 1 / _SYMBOLS)
    for order in range(1, NGRAM_ORDER + 1):
        ngram_counts = counts.sum(axis=tuple(range(NGRAM_ORDER - order)))
        n_types = np.maximum((ngram_counts > 0).sum(axis=-1, keepdims=True), 1)
        probs = (ngram_counts + n_types * probs) / (
            ngram_counts.sum(axis=-1, keepdims=True) + n_types
        )
    return -np.log(probs).astype(np.float32).ravel()


def _extract_char_ngrams(symbols: np.ndarray) -> np.ndarray:
    """Return the n-grams ending at each letter and after each word. Breaks reset the context."""
    letter_mask = symbols != _BREAK
    ngrams = symbols.astype(np.int32)
    for _ in range(NGRAM_ORDER - 1):
        ngrams[1:] = ngrams[:-1] * letter_mask[:-1] * _SYMBOLS + symbols[1:]
    return ngrams[ngrams > 0]


class Deobfuscator:
    """Deobfuscates the texts of a task using a single language model."""

    def __init__(self, language_model: np.ndarray):
        self._costs = memoryview(language_model)
        self._restored = lru_cache(maxsize=1 << 16)(
            lambda text: self.best_path(build_lattice(text))
        )

    def restore(self, texts: pa.Array) -> pa.Array:
        """Lower-case and deobfuscate the texts. Nulls become empty strings."""
        restored = []
        for chunk in iter_chunks(texts, 1 << 18):
            joined, codes, offsets = to_code_points(chunk)
            spans = _find_suspicious_spans(codes)
            spans_by_text = np.split(spans, np.searchsorted(spans[:, 0], offsets[1:-1]))
            for cursor, text_end, text_spans in zip(
                offsets.tolist(), offsets[1:].tolist(), spans_by_text
            ):
                parts = []
                for start, end in text_spans.tolist():
                    parts += [joined[cursor:start], self._restored(joined[start:end])]
                    cursor = end
                restored.append(
                    "".join([*parts, joined[cursor : text_end - (NGRAM_ORDER - 1)]])
                )
        return pa.array(restored, pa.string())

    def best_path(self, lattice: Iterable[dict[str, float]]) -> str:
        """Viterbi-decode the lowest-cost path, assuming a word break at each end of the lattice."""
        paths: dict[int, tuple[float, tuple]] = {0: (0.0, ())}
        for candidates in lattice:
            next_paths: dict[int, tuple[float, tuple]] = {}
            for context, (path_cost, path) in paths.items():
                for candidate, channel_cost in candidates.items():
                    next_context, cost = self.read(context, candidate)
                    cost += path_cost + channel_cost
                    if (
                        next_context not in next_paths
                        or cost < next_paths[next_context][0]
                    ):
                        next_paths[next_context] = cost, (candidate, path)
            paths = next_paths
        context = min(
            paths, key=lambda context: paths[context][0] + self.read(context, " ")[1]
        )
        path, candidates = paths[context][1], []
        while path:
            candidate, path = path
            candidates.append(candidate)
        return "".join(reversed(candidates))

    def read(self, context: int, text: str) -> tuple[int, float]:
        """Score ``text`` starting from ``context``. Return the new context and the text's cost."""
        cost = 0.0
        for character in text:
            symbol = _SYMBOL_LOOKUP.item(min(ord(character), _CODE_POINT_LIMIT))
            if ngram := context * _SYMBOLS + symbol:
                cost += self._costs[ngram]
            context = ngram % _NUM_CONTEXTS if symbol else 0
        return context, cost


def build_lattice(text: str) -> Iterator[dict[str, float]]:
    """Yield candidate replacements and their channel costs for each run of identical characters."""
    for character, repeats in groupby(text):
        run = "".join(repeats)
        candidates = {run: _KEEPING_STRETCH if len(run) > 2 else 0}
        if character in LOOKALIKES:
            candidates[run] = _KEEPING_LOOKALIKE
        if run in SEPARATORS:
            candidates |= {run: _KEEPING_SEPARATOR, "": _SUBSTITUTING}
        for letter in LOOKALIKES.get(
            character, character if character.isalpha() else ""
        ):
            for length in range(1, min(len(run), 2) + 1):
                cost = _SUBSTITUTING * (letter != character) + _SHORTENING * (
                    length < len(run)
                )
                candidates[letter * length] = cost
        yield candidates


def _find_suspicious_spans(codes: np.ndarray) -> np.ndarray:
    """Return the (start, end) spans of words with lookalikes, tripled letters or spaced letters.

    Symbols that also serve as punctuation count as lookalikes only when they occur singly within a
    word. Non-digit symbols never count in runs of three or more.
    """
    roles = _ROLE_LOOKUP.take(codes, mode="clip")
    letter = roles & _LETTER > 0
    separator = roles & _SEPARATOR > 0
    same_as_prev = codes == np.roll(codes, 1)
    triple_end = same_as_prev & np.roll(same_as_prev, 1)
    tripled = triple_end | np.roll(triple_end, -1) | np.roll(triple_end, -2)
    digit = (codes >= ord(digits[0])) & (codes <= ord(digits[-1]))
    lookalike = (roles & _LOOKALIKE > 0) & (digit | ~tripled)
    valid_at_edge = letter | lookalike & (roles & _INNER_ONLY == 0)
    lookalike &= valid_at_edge | np.roll(valid_at_edge, 1) & np.roll(valid_at_edge, -1)
    word_char = letter | lookalike | digit

    isolated = word_char & ~np.roll(word_char, 1) & ~np.roll(word_char, -1)
    gap = separator & np.roll(isolated, 1) & np.roll(isolated, -1)
    gap &= np.roll(gap, 2) | np.roll(gap, -2)
    boundaries = np.flatnonzero(np.diff(word_char | gap, prepend=False))
    beside_letter = np.roll(letter, 1) | np.roll(letter, -1)
    suspicious = np.flatnonzero((lookalike | gap) & beside_letter | triple_end & letter)
    return boundaries.reshape(-1, 2)[
        np.unique(np.searchsorted(boundaries, suspicious, "right") // 2)
    ]
