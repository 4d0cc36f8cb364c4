"""Test every operator and stage on nulls, duplicates, empty tables and column name collisions."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text
from tests.support import assert_same_rows, create_df
from tripmart.llm.decontamination import find_contamination
from tripmart.llm.inputs import get_default_tokenizer_path, read_table
from tripmart.llm.pseudonyms import pseudonymize
from tripmart.llm.quality_classifier import fit_quality_model, score_quality
from tripmart.llm.quality_rules import evaluate_quality_by_host, add_text_metrics
from tripmart.llm.simhash import find_near_duplicate_groups
from tripmart.llm.substring_dedup import remove_repeated_runs
from tripmart.llm.suffix_dedup import remove_earlier_strings
from tripmart.llm.tokens import encode
from tripmart.llm.toxicity import fit_toxicity_model, score_toxicity

DOCS_SCHEMA = "doc_id long, text string, source string"
ROWS = [
    *((doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
    *[(10, generate_text("twin", 50), "host")] * 2,
    (10, generate_text("namesake", 50), "host"),
    (None, generate_text("unnamed", 50), None),
    (11, generate_text("long", 40_000), "host"),
]
# Names that collide with the operators' intermediate columns, plus two that need quoting.
PASSTHROUGH_COLUMNS = {
    **dict.fromkeys(
        "key id row host block own size spans words token rank count".split(), "mine"
    ),
    **dict.fromkeys(
        ["_spare0", "_SPARE1", "column0", "position", "label", "a.b", "c `d`"], 7
    ),
    "start": datetime(2024, 5, 1, 12),
    "window": Decimal("1.50"),
    "first": [1, 2],
}
RESULT_COLUMNS = [
    "n_words",
    "kept",
    "score",
    "pii",
    "n_bytes",
    "token_ids",
    "n_hit",
    "fingerprint",
]


def create_null_labels_df(docs):
    return create_df(
        docs.sparkSession, "doc_id long, quality int, toxic int", [(None, None, None)]
    )


# Maps each name to (operator, output column, expected value for null text).
OPERATORS = {
    "rules": (
        lambda docs, _: evaluate_quality_by_host(add_text_metrics(docs)),
        "kept",
        False,
    ),
    "pseudonyms": (lambda docs, _: pseudonymize(docs, bytes(16)), "pii", {}),
    "quality": (
        lambda docs, _: score_quality(
            docs, fit_quality_model(docs, create_null_labels_df(docs))
        ),
        "score",
        0.5,
    ),
    "strings": (lambda docs, _: remove_earlier_strings(docs), "n_bytes", 0),
    "simhash": (lambda docs, _: find_near_duplicate_groups(docs), "fingerprint", 0),
    "tokens": (
        lambda docs, _: encode(docs, get_default_tokenizer_path()),
        "token_ids",
        [],
    ),
    "toxicity": (
        lambda docs, _: score_toxicity(
            docs, fit_toxicity_model(docs, create_null_labels_df(docs))
        ),
        "score",
        0.5,
    ),
    "runs": (lambda docs, _: remove_repeated_runs(docs), "n_words", 0),
    "benchmark": (find_contamination, "n_hit", 0),
}
IDS_AFTER_STAGE = {
    "quality_rules": [10, 10, 10, None, 11],
    "simhash_near_dedup": [0, 3, 4, 5, 10, 10, None, 11],
}


def create_docs_with_extra_columns(spark, rows, *stale_columns: str):
    extra_columns = PASSTHROUGH_COLUMNS | dict.fromkeys(stale_columns, "stale")
    docs = create_df(spark, DOCS_SCHEMA, rows).coalesce(2)
    return docs.withColumns(
        {name: F.lit(value) for name, value in extra_columns.items()}
    )


def run_on_edge_case_and_empty_inputs(spark, transform, *stale_columns: str):
    with ThreadPoolExecutor(2) as pool:
        edge_case_result, empty_result = pool.map(
            lambda rows: transform(
                create_docs_with_extra_columns(spark, rows, *stale_columns)
            ).collect(),
            [ROWS, []],
        )
    assert empty_result == []
    return edge_case_result


def assert_passthrough_columns_unchanged(rows):
    assert all(row.asDict().items() >= PASSTHROUGH_COLUMNS.items() for row in rows)


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_one_row_per_input_row(spark, sample, name):
    operator, column, expected_for_null = OPERATORS[name]
    benchmark = read_table(spark, sample, "benchmark").withColumn("words", F.lit(1))
    rows = run_on_edge_case_and_empty_inputs(
        spark, lambda docs: operator(docs, benchmark), *RESULT_COLUMNS
    )
    assert_same_rows([row[:1] for row in rows], [row[:1] for row in ROWS])
    assert [row[column] for row in rows if row.doc_id in (0, 1)] == [
        expected_for_null
    ] * 2
    assert len(rows[0]) == len(rows[0].asDict())
    if name != "simhash":
        assert_passthrough_columns_unchanged(rows)


@pytest.mark.parametrize(("name", "stage"), STAGES, ids=dict(STAGES))
def test_stage_preserves_input_columns(spark, sample, name, stage):
    stale_columns = [column for column in RESULT_COLUMNS if column != "token_ids"]
    rows = run_on_edge_case_and_empty_inputs(
        spark, lambda docs: stage(spark, docs, sample), *stale_columns
    )
    expected_ids = IDS_AFTER_STAGE.get(name, [row[0] for row in ROWS])
    assert_same_rows([row[:1] for row in rows], zip(expected_ids))
    assert {row[:3] for row in rows} <= set(ROWS)
    assert {row[column] for row in rows for column in stale_columns} == {"stale"}
    assert_passthrough_columns_unchanged(rows)
    added_columns = (
        ["token_ids", "round_trip", "n_tokens"] if name == "sentencepiece" else []
    )
    assert (
        list(rows[0].asDict())
        == create_docs_with_extra_columns(spark, [], *stale_columns).columns
        + added_columns
    )
