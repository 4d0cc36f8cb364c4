from __future__ import annotations

import random
from itertools import combinations, product

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import assert_same_rows, brute_force_groups, create_df
from tripmart.llm import hamming
from tripmart.llm.simhash import drop_near_duplicates, find_near_duplicate_groups


def signed(number: int) -> int:
    return number - (number >> 63 << 64)


def test_fingerprints_and_components_match_brute_force(spark):
    words, texts = generate_text("drift", 600).split(), [
        *EDGE_CASE_TEXTS,
        "two words",
        generate_text("long", 70_000),
    ]
    for step in range(80):
        words[7 * step] = "changed"
        texts += [" ".join(words), generate_text(step, 30)]
    fingerprints = {id_: brute_force.simhash(text) for id_, text in enumerate(texts)}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    components = brute_force_groups(fingerprints, edges)
    assert any(
        (fingerprints[id_] ^ fingerprints[min_id]).bit_count() > 2
        for id_, min_id, _ in components
    )
    assert_same_rows(
        find_near_duplicate_groups(create_documents_df(spark, enumerate(texts))),
        [
            (id_, signed(fingerprints[id_]), min_id, size)
            for id_, min_id, size in components
        ],
    )


@pytest.mark.parametrize(("distance", "partitions"), [(0, 1), (2, 3), (2, 2), (5, 4)])
def test_close_pairs_match_brute_force_on_skewed_bits(
    spark, monkeypatch, distance, partitions
):
    monkeypatch.setattr(hamming, "_partition_count", lambda *_: partitions)
    rng = random.Random(distance)
    values = [
        0,
        2**64 - 1,
        *(rng.getrandbits(bits) for bits in (12, 30, 64) for _ in range(150)),
    ]
    for _ in range(900):
        values.append(rng.choice(values) ^ 1 << rng.randrange(64))
    fingerprints_df = create_df(
        spark, "fingerprint long", [(signed(value),) for value in set(values)]
    )
    close_pairs = (
        pair
        for pair in combinations(set(values), 2)
        if (pair[0] ^ pair[1]).bit_count() <= distance
    )
    expected = [tuple(sorted(map(signed, pair), reverse=True)) for pair in close_pairs]
    assert_same_rows(
        hamming.find_close_pairs(fingerprints_df, distance).distinct(), expected
    )


def test_allocated_thresholds_minimize_cost_of_exact_search():
    costs = np.random.default_rng(0).random((3, 5, 40)).cumsum(axis=1)
    thresholds = hamming.allocate_thresholds(costs)
    candidates = [
        candidate
        for candidate in product(range(-1, 4), repeat=3)
        if sum(candidate) == 3 - 3 + 1
    ]
    for query_costs, allocation in zip(costs.transpose(2, 0, 1), thresholds.T):
        assert tuple(allocation) == min(
            candidates, key=lambda c: query_costs[range(3), np.add(c, 1)].sum()
        )


def test_constant_bits_share_a_partition_that_is_never_probed(spark):
    constant_bits = list(range(1, 64, 3))
    values = np.random.default_rng(0).integers(
        -(2**63), 2**63, 3000
    ) & ~hamming._bitmask(constant_bits)
    fingerprints_df = create_df(
        spark, "fingerprint long", [(value,) for value in values.tolist()]
    )
    total, cooccurrences = hamming._compute_bit_statistics(fingerprints_df)
    partitions = hamming.partition_bits_by_correlation(total, cooccurrences, 3)
    estimates = hamming._compute_neighbourhoods(fingerprints_df, partitions, 2)
    costs = np.stack([hamming._costs(values, slices, total) for slices in estimates])
    assert sorted(partitions[0]) == constant_bits
    assert set(hamming.allocate_thresholds(costs)[0]) == {-1}


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text_a = generate_text(1, 900)
    text_b = generate_text(2, 50)
    text_c = generate_text(3, 50)
    rows = [
        (5, text_a),
        (3, text_a.replace(" ", "\n")),
        (3, text_a + " "),
        (None, text_a),
        (4, text_a + " end"),
    ]
    rows += [
        (3, text_b),
        (3, text_b),
        (None, text_c),
        (None, text_c),
        (8, None),
        (9, ""),
    ]
    deduped_rows = drop_near_duplicates(create_documents_df(spark, rows)).collect()
    actual = [(id_, text and " ".join(text.split())) for id_, text in deduped_rows]
    assert_same_rows(actual, [(3, text_a), (3, text_b), (None, text_c), (8, None)])
