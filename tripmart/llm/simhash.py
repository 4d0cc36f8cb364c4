"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002).

Fingerprints are deduplicated before the pair search, so exact duplicates add no search cost.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tripmart.llm.arrays import iter_utf8
from tripmart.llm.frames import make_arrow_udf, row_key, unused_column_name
from tripmart.llm.hamming import BITS, find_close_pairs
from tripmart.operators.components import with_connected_components
from tripmart.operators.groups import with_group_aggregates
from tripmart.workspace import materialize

SEED = 42

# The largest batch that cannot overflow a uint16 counter.
_SHINGLE_BATCH_SIZE = 65_535


def simhash_fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash, setting each bit that is set in over half the XXH64 shingle hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A shingle is ``shingle_words`` words
    joined by spaces; a shorter text forms a single shingle. Null or blank text hashes to 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text, shingle_words) for text in iter_utf8(texts)], pa.int64()
        )

    return make_arrow_udf(compute_fingerprints, "long")(text)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return only ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` per row.

    Rows whose fingerprints are within Hamming distance ``max_distance`` share an edge. Each
    connected component is identified by its smallest ``doc_id``, or null if all its ids are null.
    Blank texts are matched like any others.
    """
    fingerprint = simhash_fingerprint("text", shingle_words).alias("fingerprint")
    fingerprints_df = materialize(docs.select("doc_id", fingerprint))
    distinct_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")
    )
    components_df = with_group_aggregates(
        _with_components(distinct_df, max_distance),
        ["group_id"],
        component_id=F.min("first"),
        component_size=F.sum("n"),
    )
    return fingerprints_df.join(components_df, "fingerprint").select(
        "doc_id", "fingerprint", "component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return exactly one row per connected component, with its original columns.

    Keeps the row with the smallest id, breaking ties by a hash of the text. The choice between
    rows with the same id and text is arbitrary.
    """
    fingerprint = simhash_fingerprint("text", shingle_words).alias("fingerprint")
    rank = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", row_key().alias("key")
    )
    ranked_df = docs.select(rank.alias("rank"), fingerprint)
    min_rank = F.min("rank").alias("rank")
    components_df = _with_components(
        ranked_df.groupBy("fingerprint").agg(min_rank), max_distance
    )
    key_col = unused_column_name(docs)
    kept_keys_df = (
        components_df.groupBy("group_id")
        .agg(min_rank)
        .select(F.col("rank.key").alias(key_col))
    )
    keyed_df = docs.withColumn(key_col, row_key())
    return (
        keyed_df.join(kept_keys_df, key_col, "left_semi")
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def _with_components(distinct_df: DataFrame, max_distance: int) -> DataFrame:
    distinct_df = materialize(distinct_df)
    edges_df = find_close_pairs(distinct_df, max_distance)
    return with_connected_components(
        distinct_df.withColumn("id", F.col("fingerprint")), edges_df
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(shingle_size))))
    hashes = map(xxh64_intdigest, shingles, repeat(SEED))
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )
