from __future__ import annotations

import re

import pytest

from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import assert_same_rows, create_df
from tripmart.llm import decontamination
from tripmart.llm.decontamination import drop_contaminated, find_contamination
from tripmart.session import overridden

LONG = generate_text("item", 40)
STOCK = "which of the following is true about"
BENCHMARK_ITEMS = [
    (10, LONG),
    (9, " ".join(LONG.split()[5:18])),
    (9, "Élan vital"),
    (2, "solo"),
    (3, "la " * 20),
    (3, "la " * 20),
    (4, "one two three four five six seven"),
    (5, None),
    (6, "?!"),
    (None, "an item without an id"),
    *((100 + n, f"{STOCK} {generate_text(n, 8)}") for n in range(20)),
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    LONG,
    f"{generate_text('a', 30_000)} {LONG}",
    LONG.replace(" ", ",\n").replace("k", "K"),
    *(" ".join(LONG.split()[5:][:size]) for size in (12, 13, 14)),
    *(f"{generate_text('b', size)} SOLO" for size in (19, 20)),
    "solo_solo",
    "ÉLAN VITAL",
    "élan vital",
    "la " * 12,
    "la " * 30,
    "one two three four five six",
    "three four five six seven",
    "zero one two three four five six seven an item without an id",
    *(f"{STOCK} {generate_text(n, 8)}" for n in range(15, 60)),
]
DOCS = [*enumerate(TEXTS), (0, LONG), (0, LONG), (None, LONG), (None, "clean")]


def create_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return create_df(spark, "item_id long, text string", items)


@pytest.mark.parametrize(
    ("items", "filter_bits"),
    [(BENCHMARK_ITEMS, 21), (BENCHMARK_ITEMS, 1), (BENCHMARK_ITEMS[:2], 21), ([], 21)],
)
def test_contamination_matches_brute_force_even_with_saturated_filter(
    spark, monkeypatch, items, filter_bits
):
    monkeypatch.setattr(decontamination, "FILTER_ROW_BITS", filter_bits)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        result_df = find_contamination(
            create_documents_df(spark, DOCS), create_benchmark_df(spark, items)
        ).drop("text")
        assert_same_rows(result_df, brute_force.compute_contamination(DOCS, items))


def test_drops_only_contaminated_rows_even_with_duplicate_ids(spark):
    reference_results = brute_force.compute_contamination(
        DOCS, BENCHMARK_ITEMS, width=4
    )
    clean_df = drop_contaminated(
        create_documents_df(spark, DOCS), create_benchmark_df(spark), window_words=4
    )
    assert_same_rows(
        clean_df,
        [row for row, result in zip(DOCS, reference_results) if not result[-1]],
    )


def test_documents_are_tokenized_once_in_jvm_without_shuffle(
    spark, sample, monkeypatch
):
    plans = []
    materialize = decontamination.materialize

    def capture_plan_and_materialize(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(decontamination, "materialize", capture_plan_and_materialize)
    find_contamination(
        spark.read.parquet(f"{sample}/documents.parquet"), create_benchmark_df(spark)
    )
    assert plans[0].count("regexp_extract_all") == 1
    assert not re.search(
        "Python|Arrow|Pandas|Exchange", plans[0].split("BroadcastExchange")[0]
    )
