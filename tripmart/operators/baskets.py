"""Exact item co-occurrence counts that avoid generating every pair in very large baskets.

Baskets with identical items are first deduplicated, with their count kept in ``copies``. Small
baskets then generate all of their pairs, a bounded number per row. Large baskets generate only the
candidate pairs that survive pruning, and their support is added to every candidate by lookup:

* Prefix filtering: order an item's large baskets by descending size. Two items that share ``n`` of
  them also share one ranked ``n``-th or later for both, so the first ``n - 1`` can be skipped.
* Equivalent items: items in a basket that appear in the same larger baskets get the same support
  from them. When only the top-k neighbours are needed, the rarest few represent the whole group.
* Similarity bounds: the overlap of two items is bounded by their basket counts up to the last
  shared basket, and by a 64-bit signature of their baskets. A few likely neighbours are scored
  first, and an item then keeps only candidates that can still reach its k-th best similarity.

Items below the minimum support are dropped before pairing, unless they account for very few rows.
In that case small baskets are paired directly, which avoids exploding and regrouping them, and
item supports are joined only to the pairs that can still be frequent.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tripmart.functions import ColumnOrName
from tripmart.functions.numbers import sum_or_zero
from tripmart.operators.groups import aggregate_by_key, top_per_group, union_by_name
from tripmart.operators.sequences import with_row_number
from tripmart.session import get_block_rows
from tripmart.workspace import (
    materialize,
    materialize_if_nonempty,
    materialize_with_metrics,
)

SMALL_BASKET_ROWS = 200

# Dropping 10% of the rows removes about 20% of the pairs, too few to offset carrying the supports.
_RARE_ROW_FRACTION = 0.1
_MIN_HASHES = 16
_PAIR = ["rarer", "commoner"]
_TRIPLE = ["rarer", "second", "third"]


def find_similar_items(
    rows: DataFrame,
    basket_col: str,
    item_col: str,
    *,
    partners: int,
    min_shared: int,
    short_basket_rows: int = SMALL_BASKET_ROWS,
) -> DataFrame:
    """Return each item's top ``partners`` neighbours by Jaccard similarity.

    Only pairs that share at least ``min_shared`` baskets qualify. The output columns are ``item``,
    ``place``, ``other``, ``shared`` and ``similarity``. Ties go to the smaller item.
    """
    baskets = _Baskets(rows, basket_col, item_col, min_shared, short_basket_rows)
    return _select_top_similar_items(baskets.frequent_pairs(partners), partners)


def find_frequent_triples(
    rows: DataFrame,
    basket_col: str,
    item_col: str,
    *,
    min_shared: int,
    short_basket_rows: int = SMALL_BASKET_ROWS,
) -> DataFrame:
    """Return sorted ``items`` triples found in at least ``min_shared`` baskets, with their counts.

    Only triples whose three pairs are all frequent are counted (Apriori pruning).
    """
    return (
        _Baskets(rows, basket_col, item_col, min_shared, short_basket_rows)
        .holders_of_likely_triples()
        .groupBy(_TRIPLE)
        .agg(F.sum("copies").alias("shared"))
        .where(F.col("shared") >= min_shared)
        .select(F.sort_array(F.array(_TRIPLE)).alias("items"), "shared")
    )


class _Baskets:
    """Stores small baskets as sorted ``members`` arrays and large ones as one row per ``member``.

    A member is a ``(support, item)`` struct, so members sort by ascending support.
    """

    def __init__(
        self,
        rows: DataFrame,
        basket_col: str,
        item_col: str,
        min_shared: int,
        short_rows: int,
    ):
        self._min_shared = min_shared
        self._short_rows = short_rows
        rows = rows.select(
            F.col(basket_col).alias("basket"), F.col(item_col).alias("item")
        ).dropna()
        basket_sizes = rows.groupBy("basket").agg(F.count("*").alias("length"))
        large_baskets = materialize_if_nonempty(
            basket_sizes.where(F.col("length") > short_rows)
        )
        large_df = None
        if large_baskets is not None:
            large_df = _deduplicate_large_baskets(
                materialize(rows.join(large_baskets, "basket").distinct())
            )
            rows = rows.join(large_baskets, "basket", "left_anti")
        items = F.sort_array(F.collect_set("item")).alias("items")
        size = F.size("items").cast("long")
        deduped_df = _deduplicate_with_counts(
            rows.groupBy("basket").agg(items), "items"
        )
        small = materialize_with_metrics(
            deduped_df, ordered_pairs=sum_or_zero(size * (size - 1))
        )
        self._short_items = small.rows.select("copies", "items")
        self._short_pair_count = small.measures["ordered_pairs"] // 2

        self._short = small.rows.select(
            "basket", "copies", F.explode("items").alias("item")
        )
        basket_items = (
            self._short if large_df is None else union_by_name([self._short, large_df])
        )
        support = F.col("support")
        row_counts = Observation()
        rare_rows = sum_or_zero(F.when(support < min_shared, support))
        self._members = materialize(
            aggregate_by_key(basket_items, ["item"], support=F.sum("copies"))
            .observe(
                row_counts, sum_or_zero(support).alias("all"), rare_rows.alias("rare")
            )
            .where(support >= min_shared)
            .select("item", F.struct("support", "item").alias("member"))
        )
        self._few_rare_rows = (
            row_counts.get["rare"] <= _RARE_ROW_FRACTION * row_counts.get["all"]
        )
        self._long = (
            None
            if large_df is None
            else materialize(large_df.join(self._members, "item"))
        )

    def frequent_pairs(self, partners: int | None = None) -> DataFrame:
        """Return member pairs that meet the minimum support, with their exact ``shared`` count.

        If ``partners`` is set, pairs outside the top ``partners`` of both items may be omitted.
        """
        small_counts = (
            self._summed_as_items()
            if self._few_rare_rows
            else _sum_pair_counts(self._short_pairs())
        )
        if self._long is None:
            return self._frequent(small_counts)
        small_counts = materialize(small_counts)

        def count_frequent(large_pairs: DataFrame) -> DataFrame:
            candidates = _sum_pair_counts(
                small_counts, large_pairs.withColumn("copies", F.lit(0))
            )
            return self._frequent(self._plus_long_baskets(candidates))

        if not partners:
            return count_frequent(self.proposed_pairs())
        initial_top_k = _select_top_similar_items(
            count_frequent(self._likely_pairs(partners)), partners
        )
        thresholds = initial_top_k.where(F.col("place") == partners).select(
            "item", "similarity"
        )
        return count_frequent(
            self.proposed_pairs(partners + 1, thresholds.toDF("item", "floor"))
        )

    def holders_of_likely_triples(self) -> DataFrame:
        """Return partial basket counts (``copies``) for triples whose pairs are all frequent.

        The items in each triple are ordered by ascending support.
        """
        pairs = materialize(self.frequent_pairs().drop("shared"))

        def build_triples(pairs_df: DataFrame, *keys: str) -> DataFrame:
            third = pairs_df.select(*keys, "rarer", F.col("commoner").alias("third"))
            wedges = pairs_df.withColumnRenamed("commoner", "second").join(
                third, [*keys, "rarer"]
            )
            wedges = wedges.where(F.col("second") < F.col("third"))
            return wedges.join(
                pairs.toDF("second", "third"), ["second", "third"], "left_semi"
            )

        triple_dfs = [
            build_triples(
                materialize(self._short_pairs().join(pairs, _PAIR, "left_semi")),
                "basket",
            )
        ]
        if self._long is not None:
            triple_dfs.append(
                self._plus_long_baskets(
                    build_triples(pairs).withColumn("copies", F.lit(0))
                )
            )
        return union_by_name(triple_dfs).select(
            "copies", *(F.col(c)["item"].alias(c) for c in _TRIPLE)
        )

    def proposed_pairs(
        self,
        max_representatives: int | None = None,
        thresholds: DataFrame | None = None,
    ) -> DataFrame:
        """Generate candidate pairs from large baskets.

        Pairs that cannot reach the left item's similarity threshold (``floor``) are pruned.
        """
        signatures = aggregate_by_key(
            self._long_bitmaps, ["member"], marks=F.bit_or("bits")
        )
        left_df = right_df = self._ranked.join(signatures, "member")
        if max_representatives:
            right_df = top_per_group(
                right_df, ["basket", "history"], ["member"], max_representatives
            )
        if thresholds is None:
            left_df = left_df.withColumn("floor", F.lit(0.0))
        else:
            left_df = left_df.join(thresholds, "item", "left").fillna({"floor": 0.0})

        num_salts = F.ceil(F.sqrt(F.col("length") / self._short_rows)).cast("int")
        residual_support = (F.col("member.support") - F.bit_count("marks")).alias(
            "unmarked"
        )
        member_cols = ["member", "member.support", "rank", "marks", residual_support]
        left_df = left_df.where(
            F.col("rank") / F.col("member.support") >= F.col("floor")
        )
        left_df = left_df.select(
            "basket",
            F.pmod(F.hash("member"), num_salts).alias("slice"),
            "floor",
            *member_cols,
        )
        right_df = right_df.select(
            "basket", F.explode(F.sequence(F.lit(0), num_salts - 1)), *member_cols
        )
        right_df = right_df.toDF(
            "basket", "slice", *(f"its_{c}" for c in right_df.columns[2:])
        )

        common_bits = F.bit_count(F.col("marks").bitwiseAND(F.col("its_marks")))
        max_overlap = F.least(
            "rank", "its_rank", common_bits + F.least("unmarked", "its_unmarked")
        )
        can_reach_threshold = max_overlap / (
            F.col("support") + F.col("its_support") - max_overlap
        ) >= F.col("floor")
        # The join is expensive relative to its input size, so AQE must not coalesce its partitions.
        num_partitions = int(
            right_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return (
            left_df.repartition(num_partitions, "basket", "slice")
            .join(right_df, ["basket", "slice"])
            .where(can_reach_threshold & (max_overlap >= self._min_shared))
            .where(F.col("member") != F.col("its_member"))
            .select(_order_pair_by_support("member", "its_member"))
        )

    def _frequent(self, pairs: DataFrame) -> DataFrame:
        frequent_df = pairs.where(F.col("copies") >= self._min_shared)
        return frequent_df.select(*_PAIR, F.col("copies").alias("shared"))

    def _summed_as_items(self) -> DataFrame:
        """Sum small-basket ``copies`` for each member pair that can still be frequent."""
        sides = ["one", "other"]
        num_pairs = self._short_pair_count
        # Tasks aggregate pairs in memory, so size partitions by pair count rather than input size.
        num_partitions = (
            num_pairs // get_block_rows(self._short.sparkSession, num_pairs) + 1
        )
        pairs = _explode_pairs(
            self._short_items.repartition(num_partitions, "items"), "items", *sides
        )
        counts = pairs.groupBy(sides).agg(F.sum("copies").alias("copies"))

        supports = self._members.select("item", "member.support")
        if self._long is None:
            counts = counts.where(F.col("copies") >= self._min_shared)
            supports = supports.withColumn("in_long", F.lit(0))
        else:
            large_counts = self._long.groupBy("item").agg(
                F.sum("copies").alias("in_long")
            )
            supports = materialize(
                supports.join(large_counts, "item", "left").fillna({"in_long": 0})
            )
        for side in sides:
            # With one support row per item, a shuffle hash join is cheaper than sorting the pairs.
            lookup_df = supports.toDF(side, f"{side}_support", "in_long").hint(
                "shuffle_hash"
            )
            max_overlap = F.col("copies") + F.col("in_long")
            counts = (
                counts.join(lookup_df, side)
                .where(max_overlap >= self._min_shared)
                .drop("in_long")
            )
        members = (
            F.struct(
                F.col(f"{side}_support").alias("support"), F.col(side).alias("item")
            )
            for side in sides
        )
        return counts.select(*_order_pair_by_support(*members), "copies")

    def _short_pairs(self) -> DataFrame:
        return _explode_pairs(self._short_lists, "members", *_PAIR)

    @cached_property
    def _short_lists(self) -> DataFrame:
        members = F.sort_array(F.collect_list("member")).alias("members")
        return (
            self._short.join(self._members, "item")
            .groupBy("basket", "copies")
            .agg(members)
        )

    @cached_property
    def _ranked(self) -> DataFrame:
        # An item appears at most once per large basket, so its window holds few of their rows.
        window = Window.partitionBy("member")
        cumulative = window.orderBy(F.desc("length"), "basket")
        min_hashes = (
            F.min(F.hash(F.lit(seed), "basket")).over(window)
            for seed in range(_MIN_HASHES)
        )
        ranked = self._long.withColumns(
            {
                "rank": F.sum("copies").over(cumulative),
                "history": F.array(
                    *(agg.over(cumulative) for agg in _set_fingerprint_aggs("basket"))
                ),
                "sketch": F.array(*min_hashes),
            }
        )
        return materialize(ranked.where(F.col("rank") >= self._min_shared))

    def _likely_pairs(self, k: int) -> DataFrame:
        """Pair each member with the next ``k`` in its basket, ordered by rotated MinHash sketch."""
        offset = F.pmod(F.hash("basket"), F.lit(_MIN_HASHES)) + 1
        rotated_sketch = F.slice(F.concat("sketch", "sketch"), offset, _MIN_HASHES)
        df = self._ranked.withColumn("sketch", rotated_sketch)
        salt = F.pmod(
            F.hash("member"), F.ceil(F.col("length") / get_block_rows(df.sparkSession))
        )
        window = Window.partitionBy("basket", salt).orderBy("sketch", "member")
        next_members = F.collect_list("member").over(window.rowsBetween(1, k))
        pairs = df.withColumn("partner", next_members).withColumn(
            "partner", F.explode("partner")
        )
        return pairs.select(_order_pair_by_support("member", "partner"))

    @cached_property
    def _long_bitmaps(self) -> DataFrame:
        """Per-member bitmaps. Each ``word`` covers up to 64 large baskets of equal ``weight``."""
        baskets = materialize(self._long.select("basket", "copies").distinct())
        index = F.col("number") - 1
        word = F.struct(
            F.shiftright(index, 6).alias("at"), F.col("copies").alias("weight")
        )
        bit = F.call_function(
            "shiftleft", F.lit(1).cast("long"), (index % 64).cast("int")
        )
        numbered = with_row_number(baskets, "number", ["copies", "basket"]).drop(
            "copies"
        )
        by_word = self._long.join(numbered, "basket").groupBy(
            "member", word.alias("word")
        )
        return materialize(by_word.agg(F.bit_or(bit).alias("bits")))

    def _plus_long_baskets(self, itemsets: DataFrame) -> DataFrame:
        """Add large-basket support to the ``copies`` of each itemset. Itemsets must be distinct."""
        first_col, *other_cols = member_cols = [
            name for name in itemsets.columns if name != "copies"
        ]
        itemsets = itemsets.join(
            self._long_bitmaps.toDF(first_col, "word", "bits"), first_col, "left"
        )
        for other_col in other_cols:
            bitmaps = self._long_bitmaps.toDF(other_col, "word", "more")
            itemsets = itemsets.join(bitmaps, [other_col, "word"], "left")
            itemsets = itemsets.withColumn(
                "bits", F.col("bits").bitwiseAND(F.col("more"))
            ).drop("more")
        large_support = sum_or_zero(F.bit_count("bits") * F.col("word.weight"))
        return itemsets.groupBy(member_cols).agg(
            (F.max("copies") + large_support).alias("copies")
        )


def _select_top_similar_items(pairs: DataFrame, k: int) -> DataFrame:
    union_size = F.col("rarer.support") + F.col("commoner.support") - F.col("shared")
    directions = (
        F.struct(
            F.col(f"{left}.item").alias("item"), F.col(f"{right}.item").alias("other")
        )
        for left, right in (_PAIR, _PAIR[::-1])
    )
    scored_df = pairs.select(
        F.inline(F.array(*directions)),
        "shared",
        (F.col("shared") / union_size).alias("similarity"),
    )
    top_k_df = top_per_group(scored_df, ["item"], [F.desc("similarity"), "other"], k)
    return top_k_df.select("item", "place", "other", "shared", "similarity")


def _deduplicate_large_baskets(rows: DataFrame) -> DataFrame:
    """Keep the rows of one large basket per distinct itemset, with its count in ``copies``."""
    fingerprints = rows.groupBy("basket").agg(
        F.array(*_set_fingerprint_aggs("item")).alias("content")
    )
    return rows.join(
        materialize(_deduplicate_with_counts(fingerprints, "content").drop("content")),
        "basket",
    )


def _deduplicate_with_counts(baskets: DataFrame, key_col: str) -> DataFrame:
    min_basket = F.min("basket").alias("basket")
    return baskets.groupBy(key_col).agg(min_basket, F.count("*").alias("copies"))


def _explode_pairs(
    baskets: DataFrame, array_col: str, left_col: str, right_col: str
) -> DataFrame:
    """Explode ``array_col`` into one row per pair of an element and a later element."""
    exploded_df = baskets.select("*", F.posexplode(array_col).alias("at", left_col))
    remaining = F.slice(array_col, F.col("at") + 2, F.size(array_col))
    return exploded_df.withColumn(right_col, F.explode(remaining)).drop(array_col, "at")


def _order_pair_by_support(left: ColumnOrName, right: ColumnOrName) -> list[Column]:
    return [
        F.least(left, right).alias("rarer"),
        F.greatest(left, right).alias("commoner"),
    ]


def _set_fingerprint_aggs(column: str) -> list[Column]:
    """Return two aggregates that form a 128-bit fingerprint of a set without collecting it."""
    return [F.bit_xor(F.xxhash64(F.lit(seed), column)) for seed in (1, 2)]


def _sum_pair_counts(*pair_dfs: DataFrame) -> DataFrame:
    """Sum ``copies`` per pair. Grouping by flat columns instead of structs halves the row size."""
    fields = ("support", "item")
    flat_cols = (
        F.col(side)[field].alias(f"{side}_{field}")
        for side in _PAIR
        for field in fields
    )
    members = (
        F.struct(*(F.col(f"{side}_{field}").alias(field) for field in fields)).alias(
            side
        )
        for side in _PAIR
    )
    counts = (
        union_by_name(pair_dfs).groupBy(*flat_cols).agg(F.sum("copies").alias("copies"))
    )
    return counts.select(*members, "copies")
