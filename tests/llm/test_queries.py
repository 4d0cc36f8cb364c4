"""Tests for the predefined queries and the corpus pipeline on the sample tables."""

from __future__ import annotations

import re
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpora import run_corpus_sql
from tests.support import assert_same_rows, brute_force_groups, get_sample_folder
from tripmart.llm import queries
from tripmart.llm.feistel import Permutation
from tripmart.llm.inputs import KEY_SETTING, get_default_tokenizer_path
from tripmart.llm.pseudonyms import pseudonymize_text
from tripmart.session import overridden
from tripmart.statements import load_statement

# Dummy key, used only in tests.
KEY = "a key for the tests"
PII_PATTERN = r"\S+@\S+\.com|\(\d{3}\) 555-\d{4}|\b(?:\d{1,3}\.){3}\d{1,3}\b|AKIA\w+"


def pairs(folder: str, table: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{folder}/{table}.parquet")
            .select([0, 1])
            .to_pydict()
            .values()
        )
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.earlier_string_removals,
        queries.repeated_run_removals,
        queries.benchmark_overlap,
    ],
)
def test_query_matches_reference_sql(spark, query):
    folder = get_sample_folder("sf0.001")
    expected_columns, expected_rows = run_corpus_sql(
        folder, load_statement(query.__name__)
    )
    result_df = query(spark, folder)
    assert result_df.columns == expected_columns
    assert_same_rows(result_df, expected_rows)


def test_pseudonymization_replaces_all_sample_pii(spark, sample):
    texts = dict(pairs(sample, "documents"))
    rows = queries.pseudonymized_documents(spark, sample).collect()
    pii_matches = [
        (pii, row) for row in rows for pii in re.findall(PII_PATTERN, texts[row.doc_id])
    ]
    assert len(pii_matches) > 30 and not any(
        pii in row.text for pii, row in pii_matches
    )
    assert all((row.text == texts[row.doc_id]) == (row.n_replaced == 0) for row in rows)


def test_pipeline_matches_stage_by_stage_reference(spark, sample):
    passed_ids = {
        row.doc_id
        for row in queries.quality_verdicts(spark, sample).collect()
        if row.kept
    }
    docs = {id_: text for id_, text in pairs(sample, "documents") if id_ in passed_ids}
    fingerprints = {id_: brute_force.simhash(text) for id_, text in docs.items()}
    edges = [
        (a, b)
        for a, b in combinations(docs, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    deduped_docs = [
        (id_, docs[id_])
        for id_, min_id, _ in brute_force_groups(docs, edges)
        if id_ == min_id
    ]
    contamination_rows = brute_force.compute_contamination(
        deduped_docs, pairs(sample, "benchmark")
    )
    clean_ids = [row[0] for row in contamination_rows if not row[-1]]
    assert 1000 > len(docs) > len(deduped_docs) > len(clean_ids) > 700

    tokenizer = SentencePieceProcessor(model_file=str(get_default_tokenizer_path()))
    texts = [
        pseudonymize_text(docs[id_], Permutation(KEY.encode()))[0] for id_ in clean_ids
    ]
    with overridden(spark, {KEY_SETTING: KEY}):
        result_df = corpus_pipeline.run(spark, sample).where(
            "round_trip AND n_tokens > 0"
        )
    assert_same_rows(
        result_df.select("doc_id", "text", "token_ids"),
        zip(clean_ids, texts, tokenizer.encode(texts)),
    )
