"""Check byte- and word-level deduplication against brute force under different partitionings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    create_documents_df,
    generate_text,
    build_corpus_with_duplicates,
)
from tests.support import assert_same_rows, get_final_plan
from tripmart.llm import substring_dedup, suffix_dedup
from tripmart.llm.passages import (
    BLOCK_BYTES_SETTING,
    find_anchored_runs,
    remove_repeats,
)
from tripmart.llm.substring_dedup import remove_repeated_runs
from tripmart.llm.suffix_dedup import remove_earlier_strings
from tripmart.session import overridden

CORPUS = build_corpus_with_duplicates()


def collect_as_tuples(df, size_col: str, content_col: str) -> list[tuple]:
    return [
        (
            row.doc_id,
            row[size_col],
            list(map(tuple, row.removed_spans)),
            row[content_col],
        )
        for row in df.collect()
    ]


@pytest.mark.parametrize(
    ("min_bytes", "block_bytes", "crowd"),
    [(50, 1 << 20, 4096), (50, 20_000, 2), (7, 50_000, 50)],
)
def test_remove_earlier_strings_matches_brute_force(
    spark, monkeypatch, min_bytes, block_bytes, crowd
):
    monkeypatch.setattr(suffix_dedup._DuplicateSubstringFinder, "crowd", crowd)
    with overridden(spark, {BLOCK_BYTES_SETTING: block_bytes}):
        deduped_df = remove_earlier_strings(
            create_documents_df(spark, CORPUS), min_bytes
        )
    expected = brute_force.remove_duplicate_substrings(CORPUS, min_bytes)
    assert_same_rows(collect_as_tuples(deduped_df, "n_bytes", "kept_bytes"), expected)


@pytest.mark.parametrize(
    ("min_words", "block_bytes", "crowd", "broadcast_shards"),
    [(35, 1 << 20, 256, 4), (35, 20_000, 2, 0), (3, 50_000, 50, 1)],
)
def test_remove_repeated_runs_matches_brute_force(
    spark, monkeypatch, min_words, block_bytes, crowd, broadcast_shards
):
    monkeypatch.setattr(substring_dedup._RepeatedRunFinder, "crowd", crowd)
    with overridden(spark, {BLOCK_BYTES_SETTING: block_bytes}):
        deduped_df = remove_repeated_runs(
            create_documents_df(spark, CORPUS), min_words, broadcast_shards
        )
    expected = brute_force.remove_repeated_ngrams(CORPUS, min_words)
    assert_same_rows(collect_as_tuples(deduped_df, "n_words", "text"), expected)


def test_substring_matches_use_original_text_and_never_span_documents(spark):
    rows = [
        (1, "abcd"),
        (2, "efgh"),
        (3, "cdef"),
        (4, "abXabcdcd"),
        (5, "Xabc"),
        (6, "é€"),
        (7, "©€"),
    ]
    deduped_df = remove_earlier_strings(
        create_documents_df(spark, rows), min_bytes=4
    ).select("doc_id", "text")
    assert_same_rows(
        deduped_df, [*rows[:3], (4, "abXcd"), (5, ""), (6, "é€"), (7, "�")]
    )


def test_documents_are_scanned_once(spark, sample):
    docs_df = spark.read.parquet(f"{sample}/documents.parquet").select("doc_id", "text")
    assert (
        get_final_plan(remove_earlier_strings(docs_df).select("n_bytes")).count(
            "FileScan"
        )
        == 1
    )


def test_index_stays_small_for_passage_repeated_in_many_contexts(spark):
    class SizeCheckingFinder(suffix_dedup._DuplicateSubstringFinder):
        crowd = 16

        def judge(self, passages, first, copies):
            assert len(passages) < 2000
            return super().judge(passages, first, copies)

    boilerplate = "a stock phrase that every one of these texts has in it"
    rows = [(n, f"{n:06d}{boilerplate}{n:06d}") for n in range(6000)]
    with overridden(spark, {BLOCK_BYTES_SETTING: 100_000}):
        deduped_df, result_col = remove_repeats(
            create_documents_df(spark, rows), SizeCheckingFinder(50)
        )
    expected = [
        (row[0], row[3]) for row in brute_force.remove_duplicate_substrings(rows, 50)
    ]
    assert_same_rows(deduped_df.select("doc_id", f"{result_col}.kept"), expected)


def test_passages_cover_each_window_exactly_once():
    texts = [generate_text("a", 9000), "short", "z" * 40_000]
    symbols = suffix_dedup._DuplicateSubstringFinder(50).symbols(pa.array(texts))
    runs = find_anchored_runs(symbols, 50)
    covered = np.concatenate(
        [np.arange(n) + start for start, n in zip(runs.start, runs.windows)]
    )
    bounds = zip(symbols.bounds, symbols.bounds[1:])
    assert covered.tolist() == [
        offset for start, end in bounds for offset in range(start, end - 49)
    ]
