"""Finding benchmark text in documents, by a prefix-filtered set join in plain DataFrame steps.

A window of a benchmark item is the set of its shingles, each at its offset. A document contains the
window only if it has all of them, so under any order of shingles a prefix of one is necessary
(Chaudhuri et al., "A Primitive Operator for Similarity Joins in Data Cleaning", 2006). Ordering by
frequency in the corpus makes that the rarest one, and stock phrases propose next to nothing.
Candidates that leave no room for the window are dropped, and the rest compared word by word.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.frames import (
    materialize_lookup,
    row_key,
    unused_column_name,
    join_lookup,
)
from tripmart.operators.groups import aggregate_by_key, union_by_name
from tripmart.session import split_skewed_joins
from tripmart.workspace import materialize, materialize_with_metrics

SHINGLE_WORDS = 5
# The Bloom filter has at most 2 ** 21 rows of 64 bits, which suits ten million shingles.
FILTER_ROW_BITS = 21

# After lower-casing: ASCII digits and letters, and everything beyond ASCII.
_WORD_PATTERN = r"[a-z0-9\x{80}-\x{10FFFF}]+"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 13, min_percent: int = 5
) -> DataFrame:
    """Add what each document has of a benchmark with the columns ``item_id`` and ``text``.

    Words are runs of ASCII letters, digits and any other than ASCII characters, with A-Z
    lower-cased. A window is ``window_words`` consecutive words of an item, or all of a shorter one.
    Adds ``n_words``, the number ``n_hit`` of words inside an occurrence of a window, the sorted
    ``item_ids`` of those windows, and whether the document is ``contaminated``: hit in at least
    ``min_percent`` of its words, and in one at least.

    Null and empty texts have no words or windows. Rows of the benchmark with equal ids are one
    item. An item with a null id hits words but isn't listed.
    """
    hits = _compute_hits(docs, benchmark, window_words).drop("n_words")
    found = join_lookup(
        docs.withColumn("n_words", F.size(_tokenize())), row_key(), hits
    )
    filled = {
        "n_hit": F.coalesce("n_hit", F.lit(0)),
        "item_ids": F.coalesce("item_ids", F.array()),
    }
    found = found.withColumns(filled | {"n_words": F.col("n_words").cast("long")})
    return found.withColumn("contaminated", _is_contaminated(min_percent))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 13, min_percent: int = 5
) -> DataFrame:
    """The documents that ``find_contamination`` clears, with the columns that they came with."""
    tainted = _compute_hits(docs, benchmark, window_words).where(
        _is_contaminated(min_percent)
    )
    key = unused_column_name(docs)
    keys = materialize_lookup(tainted.select(F.col("key").alias(key)))
    return docs.withColumn(key, row_key()).join(keys, key, "left_anti").drop(key)


def _compute_hits(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    """``n_words``, ``n_hit`` and ``item_ids`` by the ``key`` of each document with a hit."""
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    split_skewed_joins(docs.sparkSession)
    windows, measured, _ = materialize_with_metrics(
        _build_item_windows(benchmark, window_words), widths=F.collect_set("width")
    )
    widths = sorted(measured["widths"]) or [1]
    distinct = windows.drop("item_id").distinct()
    shingles = union_by_name(
        _with_shingles(distinct.where(F.col("width") == width), "window", width)
        for width in widths
    ).withColumnRenamed("position", "offset")

    sightings = materialize(
        _find_candidate_matches(docs, shingles, widths, window_words)
    )
    occurrences = _verify_candidates(
        sightings, _select_rarest_shingles(shingles, sightings)
    )
    items = aggregate_by_key(windows, ["window"], item_ids=F.collect_set("item_id"))
    by_window = occurrences.groupBy("key", "n_words", "window").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    return (
        by_window.join(items, "window")
        .groupBy("key", "n_words")
        .agg(
            _count_covered_words(F.flatten(F.collect_list("spans"))).alias("n_hit"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
                "item_ids"
            ),
        )
    )


def _build_item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Each ``window`` of each item, with the ``width`` of its shingles."""
    items = _with_words(benchmark.select("item_id", "text")).where(F.size("words") > 0)
    last_start = F.greatest(F.size("words") - window_words + 1, F.lit(1))
    starts = items.withColumn("start", F.explode(F.sequence(F.lit(1), last_start)))
    windows = starts.select(
        "item_id", F.slice("words", "start", window_words).alias("window")
    )
    return windows.withColumn("width", F.least(F.size("window"), F.lit(SHINGLE_WORDS)))


def _find_candidate_matches(
    docs: DataFrame, shingles: DataFrame, widths: list[int], window_words: int
) -> DataFrame:
    """Each place where a document seems to have a shingle of the benchmark, and the words around.

    The shingles are packed into a Bloom filter of fixed size, which can be broadcast however large
    the benchmark is. The few places that it lets through in vain find no partner in later joins.
    """
    texts = _with_words(docs.select("doc_id", "text"), key=row_key())
    places = texts.withColumn(
        "position", F.explode(F.sequence(F.lit(0), F.size("words")))
    )
    tokens = [_hash_shingle("words", width) for width in widths]
    token = tokens[0] if len(tokens) == 1 else F.explode(F.array(*tokens))
    slot, bits = _bloom_filter_entry(F.col("token"))
    bloom_filter = shingles.groupBy(slot.alias("slot")).agg(
        F.bit_or(bits).alias("bits")
    )
    passes = (slot == F.col("slot")) & (bits.bitwiseAND(F.col("bits")) == bits)
    seen = places.withColumn("token", token).join(
        F.broadcast(bloom_filter), passes, "left_semi"
    )
    origin = F.greatest(
        F.col("position") - max(window_words - SHINGLE_WORDS, 0), F.lit(0)
    )
    around = F.slice("words", origin + 1, F.col("position") - origin + window_words)
    return seen.select(
        "key",
        "token",
        "position",
        F.size("words").alias("n_words"),
        origin.alias("origin"),
        around.alias("around"),
    )


def _bloom_filter_entry(token: Column) -> tuple[Column, Column]:
    """A token's row in the Bloom filter, and its four bits there."""
    places = (
        F.shiftright(token, skipped).bitwiseAND(63).cast("int")
        for skipped in (0, 6, 12, 18)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), place) for place in places
    )
    mask = reduce(lambda some, more: some.bitwiseOR(more), bits)
    return F.shiftrightunsigned(token, 64 - FILTER_ROW_BITS), mask


def _select_rarest_shingles(shingles: DataFrame, sightings: DataFrame) -> DataFrame:
    """The rarest shingle of each window, unless that shows that no document has the window."""
    frequencies = aggregate_by_key(sightings, ["token"], frequency=F.count("*"))
    counted = shingles.join(frequencies, "token", "left").fillna({"frequency": 0})
    rarest = F.min(F.struct("frequency", "token", "offset")).alias("rarest")
    prefixes = counted.groupBy("window").agg(rarest).select("window", "rarest.*")
    return prefixes.where(F.col("frequency") > 0).drop("frequency")


def _verify_candidates(sightings: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Each occurrence of a window, from word ``start`` up to ``end`` of a document."""
    length = F.size("window")
    start = F.col("position") - F.col("offset")
    fits = (length <= F.col("n_words")) & start.between(
        F.col("origin"), F.col("n_words") - length
    )
    equal = F.slice("around", start - F.col("origin") + 1, length) == F.col("window")
    found = sightings.join(prefixes, "token").where(
        F.when(fits, equal).otherwise(False)
    )
    return found.withColumns({"start": start, "end": start + length})


def _count_covered_words(spans: Column) -> Column:
    """The number of words in the union of spans."""

    def add(so_far: Column, span: Column) -> Column:
        end = F.greatest(so_far["end"], span["end"])
        words = so_far["words"] + end - F.greatest(so_far["end"], span["start"])
        return F.struct(words.alias("words"), end.alias("end"))

    nothing = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    return F.aggregate(F.sort_array(spans), nothing, add)["words"].cast("long")


def _is_contaminated(min_percent: int) -> Column:
    hit = F.col("n_hit")
    return (hit > 0) & (100 * hit >= min_percent * F.col("n_words").cast("long"))


def _tokenize() -> Column:
    text = F.coalesce("text", F.lit(""))
    # ``lower`` is much faster than ``translate``, but would change letters beyond ASCII too.
    lowered = F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )
    return F.regexp_extract_all(lowered, F.lit(_WORD_PATTERN), 0)


def _with_words(rows: DataFrame, **more: Column) -> DataFrame:
    """Swap ``text`` for its ``words``, through a generator so that nothing recomputes them."""
    fields = (
        value.alias(name) for name, value in {"words": _tokenize(), **more}.items()
    )
    return rows.select("*", F.inline(F.array(F.struct(*fields)))).drop("text")


def _with_shingles(rows: DataFrame, words: str, width: int) -> DataFrame:
    positions = F.explode(F.sequence(F.lit(0), F.size(words) - width))
    return rows.withColumn("position", positions).withColumn(
        "token", _hash_shingle(words, width)
    )


def _hash_shingle(words: str, width: int) -> Column:
    """The hash of the shingle that starts at ``position``."""
    parts = (F.get(words, F.col("position") + step) for step in range(width))
    return F.xxhash64(F.lit(width), *parts)
