"""Document quality scoring with logistic regression on hashed word n-grams.

Features are unigrams and bigrams of words and punctuation runs. To generalize to unseen words, the
model also uses n-grams of word shapes (case, digits, and repetition of a preceding word).
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, digits, whitespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripmart.llm.arrays import (
    sizes_to_offsets,
    chained,
    mix64,
    offsets_to_segment_ids,
    hash_segments,
    to_utf8_buffer,
)
from tripmart.llm.frames import make_arrow_udf, broadcast_model
from tripmart.llm.ftrl import (
    Ftrl,
    LinearModel,
    SparseRows,
    fit_linear_model,
    sample_labelled_examples,
)

DEFAULT_OPTIMIZER = Ftrl(alpha=4.0, beta=0.5, l1=0.01, l2=0.001, epochs=6)

_BLANK, _LOWER, _UPPER, _DIGIT, _OTHER_LETTER, _PUNCTUATION, _REPEAT = range(7)
_BYTE_CLASSES = np.full(256, _OTHER_LETTER, np.uint8)
_BYTE_CLASSES[:128] = _PUNCTUATION
for _class, _members in enumerate(
    [whitespace, ascii_lowercase, ascii_uppercase, digits]
):
    _BYTE_CLASSES[list(_members.encode())] = _class


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = 20_000,
    optimizer: Ftrl = DEFAULT_OPTIMIZER,
) -> LinearModel:
    """Train a model of ``labels.quality`` on the full text of up to ``max_labels`` documents.

    Null labels and ids are ignored, and duplicates count once. With no labels, all scores are 0.5.
    """
    examples = sample_labelled_examples(docs, labels, "quality", max_labels)
    return fit_linear_model(examples, word_ngrams, optimizer)


def score_quality(docs: DataFrame, model: LinearModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 computed on the full text. Null text is treated as empty."""
    get_model = broadcast_model(docs.sparkSession, model)

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(get_model().probabilities(texts))

    return docs.withColumn("score", make_arrow_udf(score_batch, "double")("text"))


def word_ngrams(texts: pa.Array) -> SparseRows:
    """Return the square root of each n-gram's relative frequency, normalizing for text length."""
    data, bounds = to_utf8_buffer(texts)
    byte_classes = _BYTE_CLASSES[data]
    token_types = (byte_classes > _BLANK).view(np.int8) + (byte_classes == _PUNCTUATION)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = token_types[1:] != token_types[:-1]
    is_boundary[bounds] = True
    run_bounds = np.flatnonzero(is_boundary)
    is_token = token_types[run_bounds[:-1]] > 0
    starts = run_bounds[:-1][is_token]
    ends = run_bounds[1:][is_token]
    text_bounds = np.searchsorted(starts, bounds)
    row_ids = offsets_to_segment_ids(text_bounds)
    token_hashes = hash_segments(data[token_types > 0], sizes_to_offsets(ends - starts))

    shapes = byte_classes[starts] << 4 | byte_classes[ends - 1]
    for lag in (1, 2):
        is_repeat = (token_hashes[lag:] == token_hashes[:-lag]) & (
            row_ids[lag:] == row_ids[:-lag]
        )
        shapes[lag:][is_repeat] = _REPEAT
    is_same_text = row_ids[1:] == row_ids[:-1]
    feature_groups = []
    for unigrams in (token_hashes, mix64(shapes.astype(np.uint64))):
        bigrams = chained(unigrams[:-1], unigrams[1:])
        feature_groups += [
            (row_ids, unigrams),
            (row_ids[1:][is_same_text], bigrams[is_same_text]),
        ]
    counts = SparseRows.counting(len(texts), feature_groups)
    lengths = np.diff(text_bounds).astype(np.float32).repeat(np.diff(counts.bounds))
    return counts._replace(values=np.sqrt(counts.values / lengths))
