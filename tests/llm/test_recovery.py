"""Output recomputed after executor loss must be consistent with the surviving shuffle output."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from tests.llm.corpora import build_corpus_with_duplicates
from tests.support import (
    NO_BROADCASTS,
    assert_survives_lost_shuffles,
    get_sample_folder,
)
from tripmart.llm import passages, queries, suffix_dedup
from tripmart.llm.frames import BROADCAST_ROWS_SETTING
from tripmart.session import overridden

LARGE_INPUT_CONF = {
    **NO_BROADCASTS,
    BROADCAST_ROWS_SETTING: 0,
    passages.BLOCK_BYTES_SETTING: 20_000,
}


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_verdicts,
        queries.earlier_string_removals,
        queries.simhash_components,
        queries.repeated_run_removals,
        queries.benchmark_overlap,
    ],
)
def test_query_recomputes_lost_shuffle_output(spark, query):
    with overridden(spark, LARGE_INPUT_CONF):
        assert_survives_lost_shuffles(query(spark, get_sample_folder("sf0.001")))


def test_block_shuffle_output_is_independent_of_row_order():
    exchange = passages._Exchange(suffix_dedup._DuplicateSubstringFinder(50), shards=40)

    def build_shuffle_output(seed: int) -> tuple[pa.Table, pa.Table]:
        rows = build_corpus_with_duplicates()
        random.Random(seed).shuffle(rows)
        block = pa.Table.from_pylist(
            [{"block": 0, "id": id_, "text": text} for id_, text in rows]
        )
        anchors = exchange.send_anchors(block)
        return anchors, exchange.send_passages(block, passages._count_anchors(anchors))

    assert all(len(table) > 1 for table in build_shuffle_output(1))
    assert build_shuffle_output(1) == build_shuffle_output(2)
