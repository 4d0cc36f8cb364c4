"""Brute-force reference implementations of the operators."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import groupby
from math import inf

from xxhash import xxh64_intdigest


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def windows(items, width: int) -> list:
    return [items[start : start + width] for start in range(len(items) - width + 1)]


def positions_to_spans(positions: set[int]) -> list[tuple[int, int]]:
    runs = groupby(enumerate(sorted(positions)), lambda pair: pair[1] - pair[0])
    return [(run[0][1], run[-1][1] + 1) for run in (list(pairs) for _, pairs in runs)]


def find_covered_positions(items, width: int, predicate) -> set[int]:
    starts = (
        start for start, window in enumerate(windows(items, width)) if predicate(window)
    )
    return {start + offset for start in starts for offset in range(width)}


def compute_text_metrics(text: str | None) -> tuple[int, ...]:
    words = tuple(split_words(text))
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngram_counts = Counter(windows(words, 8))
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(find_covered_positions(words, 8, lambda ngram: ngram_counts[ngram] > 1)),
    )


def remove_duplicate_substrings(docs, width: int) -> list[tuple]:
    """Return (ID, byte count, removed spans, remaining bytes) for each document."""
    texts = [
        (id_, inf if id_ is None else id_, (text or "").encode()) for id_, text in docs
    ]
    min_rank = {}
    for _, rank, text in sorted(texts, key=lambda row: row[1], reverse=True):
        min_rank.update(dict.fromkeys(windows(text, width), rank))
    result = []
    for id_, rank, text in texts:
        removed = find_covered_positions(
            text, width, lambda window: min_rank[window] < rank
        )
        remaining = bytes(byte for pos, byte in enumerate(text) if pos not in removed)
        result.append((id_, len(text), positions_to_spans(removed), remaining))
    return result


def remove_repeated_ngrams(docs, width: int) -> list[tuple]:
    """Return (ID, word count, removed spans, remaining text) for each document."""
    tokenized_docs = [(id_, tuple(split_words(text))) for id_, text in docs]
    ngram_counts = Counter(
        ngram for _, words in tokenized_docs for ngram in windows(words, width)
    )
    result = []
    for id_, words in tokenized_docs:
        removed = find_covered_positions(
            words, width, lambda ngram: ngram_counts[ngram] > 1
        )
        remaining = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        result.append((id_, len(words), positions_to_spans(removed), remaining))
    return result


def simhash(text: str | None) -> int:
    words = split_words(lowercase_ascii(text))
    shingles = windows(words, min(3, len(words))) if words else []
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    majority_bits = ("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes))
    return int("0" + "".join(majority_bits), 2)


def compute_contamination(docs, benchmark_items, width: int = 13) -> list[tuple]:
    """Return (ID, word count, matched word count, item IDs, contamination flag) per document."""

    def tokenize(text):
        return tuple(
            re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))
        )

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        if words := tokenize(text):
            for ngram in windows(words, min(width, len(words))):
                item_ids_by_ngram[ngram].add(item_id)
    result = []
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for id_, text in docs:
        words, hits, item_ids = tokenize(text), set(), set()
        for size in ngram_sizes:
            hits |= find_covered_positions(words, size, item_ids_by_ngram.__contains__)
            item_ids.update(
                *(item_ids_by_ngram.get(ngram, ()) for ngram in windows(words, size))
            )
        is_contaminated = bool(hits) and 20 * len(hits) >= len(words)
        result.append(
            (id_, len(words), len(hits), sorted(item_ids - {None}), is_contaminated)
        )
    return result
