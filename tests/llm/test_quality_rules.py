from __future__ import annotations

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    create_documents_df,
    generate_text,
    build_corpus_with_duplicates,
)
from tests.support import assert_same_rows, create_df
from tripmart.llm.frames import BROADCAST_ROWS_SETTING
from tripmart.llm.quality_rules import (
    METRIC_COLUMNS,
    estimate_beta_prior,
    drop_low_quality,
    evaluate_quality_by_host,
    add_text_metrics,
)
from tripmart.session import overridden

GOOD, BAD = generate_text("good", 40), "too short"


def create_docs_by_host(spark, *groups):
    pages = [(host, text) for host, text, count in groups for _ in range(count)]
    rows = [(doc_id, *page) for doc_id, page in enumerate(pages)]
    return create_df(spark, "doc_id long, source string, text string", rows)


def test_text_metrics_match_brute_force(spark):
    rows = [
        *build_corpus_with_duplicates(),
        (1, "a\n\na\n \n \na \na\r\n<b> & #*$%|"),
        (2, "x " * 8),
        (3, "x " * 9),
    ]
    metrics_df = add_text_metrics(create_documents_df(spark, rows)).select(
        "doc_id", *METRIC_COLUMNS[:5]
    )
    assert_same_rows(
        metrics_df,
        [(id_, *brute_force.compute_text_metrics(text)) for id_, text in rows],
    )


def test_each_rule_enforces_its_threshold(spark):
    repeated = f"{generate_text('r', 15)} x {generate_text('r', 15)}"
    cases = {
        generate_text(1, 20): [],
        generate_text(1, 19): ["too_short"],
        f"{repeated} {generate_text(2, 69)}": [],
        f"{repeated} {generate_text(2, 68)}": ["repetitive"],
        GOOD.replace(" ", " | "): ["symbols"],
        GOOD + "\nok" * 7: ["duplicate_lines"],
        " ".join(generate_text(n, 9).replace(" ", "") for n in range(30)): [
            "overlong_words"
        ],
    }
    evaluated_df = evaluate_quality_by_host(
        add_text_metrics(
            create_docs_by_host(spark, *((None, text, 1) for text in cases))
        )
    )
    expected = [
        (text, rules, rules in (["too_short"], ["repetitive"]), not rules, None)
        for text, rules in cases.items()
    ]
    columns = ["text", "failed_rules", "base_failed", "kept", "host_failure_rate"]
    assert_same_rows(evaluated_df.select(columns), expected)


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_low_quality_host_is_rejected_unless_sample_is_small(spark, broadcast_rows):
    baseline_groups = [
        (f"h{n}.example", *page) for n in range(30) for page in ((GOOD, 18), (BAD, 2))
    ]
    docs = create_docs_by_host(
        spark,
        *baseline_groups,
        ("https://WWW.Spam.example/page?id=1", BAD, 36),
        ("spam.example", GOOD, 4),
        ("small.example", BAD, 2),
        ("small.example", GOOD, 1),
        (None, BAD, 50),
        (None, GOOD, 1),
    )
    with overridden(spark, {BROADCAST_ROWS_SETTING: broadcast_rows}):
        counts_by_host = dict(
            drop_low_quality(docs).groupBy("source").count().collect()
        )
    assert counts_by_host == {host: 18 for host, *_ in baseline_groups} | {
        "small.example": 1,
        None: 1,
    }


def test_host_at_failure_rate_threshold_passes(spark):
    assert (
        drop_low_quality(
            create_docs_by_host(spark, ("a", GOOD, 3), ("a", BAD, 3))
        ).count()
        == 3
    )


def test_beta_prior_estimate_recovers_true_parameters():
    rng = np.random.default_rng(3)
    sizes = rng.integers(1, 60, 20_000)
    failures = rng.binomial(sizes, rng.beta(2, 8, len(sizes)))
    moments = sizes.sum(), failures.sum(), (sizes**2).sum(), (failures**2 / sizes).sum()
    assert estimate_beta_prior(len(sizes), *moments) == pytest.approx((2, 8), rel=0.05)
