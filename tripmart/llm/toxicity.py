"""Toxicity scoring that is robust to leetspeak, inserted spaces and repeated letters.

Texts are first deobfuscated with a character-level language model trained on the corpus. A sparse
logistic model then scores word prefixes, so a toxic term generalizes to all its inflections.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripmart.llm.arrays import chained, mix64
from tripmart.llm.deobfuscation import (
    Deobfuscator,
    to_code_points,
    fit_language_model,
    is_letter,
)
from tripmart.llm.frames import make_arrow_udf, broadcast_model
from tripmart.llm.ftrl import (
    Ftrl,
    LinearModel,
    SparseRows,
    fit_linear_model,
    sample_labelled_examples,
)

DEFAULT_OPTIMIZER = Ftrl(alpha=0.5, beta=1.0, l1=2.0, l2=0.1, epochs=6, by_lift=True)
SHORTEST_STEM, LONGEST_STEM = 3, 10


@dataclass(frozen=True)
class ToxicityModel:
    language_model: np.ndarray
    classifier: LinearModel


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = 20_000,
    optimizer: Ftrl = DEFAULT_OPTIMIZER,
) -> ToxicityModel:
    """Fit the language model on all texts and the classifier on up to ``max_labels`` of them.

    The target is ``labels.toxic``. Null labels and ids are ignored, and duplicates count once.
    With no labels, every score is 0.5.
    """
    language_model = fit_language_model(docs)
    examples = deobfuscate_texts(
        sample_labelled_examples(docs, labels, "toxic", max_labels), language_model
    )
    return ToxicityModel(
        language_model, fit_linear_model(examples, word_stems, optimizer)
    )


def deobfuscate_texts(docs: DataFrame, language_model: np.ndarray) -> DataFrame:
    """Replace ``text`` with its lowercased, deobfuscated form. Null text becomes empty."""
    get_language_model = broadcast_model(docs.sparkSession, language_model)

    def deobfuscate_batch(texts: pa.Array) -> pa.Array:
        return Deobfuscator(get_language_model()).restore(texts)

    return docs.withColumn("text", make_arrow_udf(deobfuscate_batch, "string")("text"))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` in [0, 1] for each full text. Null text is scored as empty."""
    get_model = broadcast_model(docs.sparkSession, model)

    def score_batch(texts: pa.Array) -> pa.Array:
        local_model = get_model()
        return pa.array(
            local_model.classifier.probabilities(
                Deobfuscator(local_model.language_model).restore(texts)
            )
        )

    return docs.withColumn("score", make_arrow_udf(score_batch, "double")("text"))


def word_stems(texts: pa.Array) -> SparseRows:
    """Return log-scaled counts of hashed word prefixes. The end of a word counts as a character.

    Counts are not normalized by text length, so long documents do not dilute toxic terms.
    """
    _, codes, bounds = to_code_points(texts)
    letters = np.where(is_letter(codes), codes, 0).astype(np.uint32)
    positions = np.flatnonzero(np.diff(letters > 0, prepend=False))[::2]
    rows = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(positions, bounds)))
    stem_hashes = np.zeros(len(positions), np.uint64)
    feature_groups = []
    for length in range(1, LONGEST_STEM + 1):
        stem_hashes = chained(stem_hashes, letters[positions])
        if length >= SHORTEST_STEM:
            feature_groups.append((rows, mix64(stem_hashes)))
        active = np.flatnonzero(letters[positions])
        positions = positions[active] + 1
        rows = rows[active]
        stem_hashes = stem_hashes[active]
    counts = SparseRows.counting(len(texts), feature_groups)
    return counts._replace(values=np.log1p(counts.values))
