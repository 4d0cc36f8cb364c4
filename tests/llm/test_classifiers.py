"""Tests for the quality and toxicity classifiers on held-out labels, and for deobfuscation."""

from __future__ import annotations

import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import create_documents_df, generate_text
from tests.support import assert_same_rows, create_df, get_sample_folder
from tripmart.llm import ftrl, queries
from tripmart.llm.deobfuscation import Deobfuscator, fit_language_model, build_lattice
from tripmart.llm.inputs import read_table
from tripmart.llm.quality_classifier import (
    fit_quality_model,
    score_quality,
    word_ngrams,
)
from tripmart.llm.toxicity import (
    fit_toxicity_model,
    deobfuscate_texts,
    score_toxicity,
    word_stems,
)

QUERIES = {"quality": queries.quality_scores, "toxic": queries.toxicity_scores}
# These insults and their obfuscated forms are synthetic test data.
OBFUSCATION_CASES = {
    "1d10t": "idiot",
    "L0$3R!": "loser!",
    "s t u p i d": "stupid",
    "m.o.r.o.n": "moron",
    "traaaaash": "trash",
    "d!sgust!ng": "disgusting",
    "p-4-t-h-3-t-1-c": "pathetic",
    "cl*wn": "clown",
}


@pytest.fixture(scope="module")
def toxicity_model(spark, sample):
    return fit_toxicity_model(
        *(read_table(spark, sample, name) for name in ("documents", "labels"))
    )


@pytest.mark.parametrize(("label", "least_recall"), [("quality", 0.98), ("toxic", 0.9)])
def test_held_out_recall_meets_threshold_for_both_classes(spark, label, least_recall):
    folder = get_sample_folder("sf0.1")
    scored_df = QUERIES[label](spark, folder).join(
        read_table(spark, folder, "labels"), "doc_id"
    )
    rows = scored_df.collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    for true_label, min_recall in ((0, 0.98), (1, least_recall)):
        predictions = [
            row.predicted for row in rows if row.held_out and row[label] == true_label
        ]
        assert predictions.count(true_label) / len(predictions) >= min_recall


@pytest.mark.parametrize("label", QUERIES)
def test_scores_ignore_held_out_labels_other_columns_and_row_order(
    spark, tmp_path, label
):
    folder = get_sample_folder("sf0.001")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    flipped_label = F.when(is_held_out, 1 - F.col(label)).otherwise(F.col(label))
    labels_df = read_table(spark, folder, "labels").withColumn(label, flipped_label)
    labels_df.union(labels_df).write.parquet(f"{tmp_path}/labels.parquet")
    docs = (
        read_table(spark, folder, "documents").select("doc_id", "text").repartition(3)
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(
        QUERIES[label](spark, str(tmp_path)), QUERIES[label](spark, folder)
    )


def test_shard_averaged_model_scores_full_text(spark, monkeypatch):
    monkeypatch.setattr(ftrl, "SHARD_EXAMPLES", 50)
    texts = [
        generate_text(n, 40) if n % 2 else generate_text(n, 40).replace(" ", " | ")
        for n in range(300)
    ]
    labels = [*((n, n % 2) for n in range(300)), (None, 1), (3, None), (4, 7), (999, 0)]
    model = fit_quality_model(
        create_documents_df(spark, enumerate(texts)),
        create_df(spark, "doc_id long, quality int", labels),
        200,
    )
    good_text = generate_text("good", 2000)
    unseen_rows = [
        (1, good_text),
        (0, good_text + generate_text("bad", 60_000).replace(" ", " | ")),
    ]
    scored_rows = score_quality(
        create_documents_df(spark, unseen_rows), model
    ).collect()
    assert all(round(row.score) == row.doc_id for row in scored_rows)


def test_single_ftrl_update_produces_expected_weights():
    def featurize(_):
        return ftrl.SparseRows(np.array([0, 2]), np.array([4, 9]), np.array([2.0, 0.1]))

    optimizer = ftrl.Ftrl(alpha=0.5, beta=1.0, l1=0.25, l2=1.0, epochs=1)
    weights = optimizer.train(pa.array(["x"]), np.array([1]), featurize)
    assert weights[[4, 9, -1]] == pytest.approx([0.75 / 5, 0, 0.25 / 4])


@pytest.mark.parametrize("featurize", [word_ngrams, word_stems])
def test_features_are_independent_of_other_texts_in_batch(featurize):
    texts = ["ab ab", "ab", None, "ab, cd!", "", "!x é"]
    model = ftrl.LinearModel(featurize, np.random.default_rng(0).normal(size=2**21 + 1))
    unbatched_scores = [
        model.probabilities(pa.array([text], pa.string()))[0] for text in texts
    ]
    assert model.probabilities(pa.array(texts)) == pytest.approx(unbatched_scores)


def test_deobfuscation_restores_words_and_preserves_plain_text(spark, toxicity_model):
    plain_text = "it costs $5, or 10% of 2024! well... *really* a-b$$$ good | 3.14"
    cases = [*OBFUSCATION_CASES.items(), (plain_text.upper(), plain_text), (None, "")]
    texts_df = create_df(spark, "text string, meant string", cases)
    deobfuscated_df = deobfuscate_texts(texts_df, toxicity_model.language_model)
    assert_same_rows(deobfuscated_df, [(expected, expected) for _, expected in cases])


def test_detects_obfuscated_insults_at_end_of_long_text(spark, toxicity_model):
    benign_text = "the of and to with " * 20_000
    rows = [(0, benign_text), (1, benign_text + ", ".join(OBFUSCATION_CASES))]
    scored_rows = score_toxicity(
        create_documents_df(spark, rows), toxicity_model
    ).collect()
    assert all(round(row.score) == row.doc_id for row in scored_rows)
    assert toxicity_model.classifier.probabilities(pa.array([rows[1][1]]))[0] < 0.5


@pytest.mark.parametrize("text", ["1d10t", "s t.u p", "w0rth1e$$", "ooo1|*", "é111a"])
def test_viterbi_finds_minimum_cost_path(toxicity_model, text):
    deobfuscator = Deobfuscator(toxicity_model.language_model)
    lattice = list(build_lattice(text))

    def compute_cost(path):
        channel_cost = sum(costs[candidate] for costs, candidate in zip(lattice, path))
        return channel_cost + deobfuscator.read(0, "".join(path) + " ")[1]

    assert deobfuscator.best_path(lattice) == "".join(
        min(product(*lattice), key=compute_cost)
    )


def test_language_model_reflects_training_corpus(spark):
    for word in ("fail", "fall"):
        model = fit_language_model(
            create_documents_df(spark, [(1, f"{word} " * 50), (2, None)])
        )
        assert np.exp(-model.reshape(-1, 28)).sum(axis=1) == pytest.approx(1, abs=1e-4)
        assert Deobfuscator(model).restore(pa.array(["fa1l"])).to_pylist() == [word]
