"""Predict a destination's category from its name and description."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.numbers import sum_or_zero
from tripmart.functions.times import is_before
from tripmart.sources import SourceLike, open_source
from tripmart.workspace import materialize_with_metrics

# Smoothing pseudo-count per word, split across categories by token share. Dampens rare words.
PRIOR_USES = 10
# Scores are summed as fixed-point integers in this unit, so summation order can't affect ties.
_NATS_PER_UNIT = 1e-6
_RESULT_COLUMNS = ("destination_id", "category_id", "suggested_category_id")


def suggest_destination_category(
    spark: SparkSession, source: SourceLike, cutoff: str = "2025-01-01"
) -> DataFrame:
    """Suggest a category for every destination that is newer than ``cutoff`` or uncategorized.

    Trains a naive Bayes model on all tokens in the other destinations' names and descriptions.
    Token counts stay in a DataFrame and are joined for scoring, so vocabulary size is unbounded.
    """
    tables = open_source(spark, source)
    categories = tables["categories"].select(F.col("id").alias("known_id"))
    key_type = categories.schema["known_id"].dataType
    tokens = F.concat(_tokenize("description"), F.transform(_tokenize("name"), F.upper))
    examples = (
        tables["destinations"]
        .join(categories, F.col("category_id") == F.col("known_id"), "left")
        .select("id", "known_id", "created_at", tokens.alias("words"))
    )
    is_training = is_before("created_at", cutoff) & F.col("known_id").isNotNull()
    training_df = examples.where(is_training)
    scoring_df = examples.where(~is_training)

    class_sizes = sorted(training_df.groupBy("known_id").count().collect())
    if not class_sizes:
        return scoring_df.select("id", "known_id", F.lit(None).cast(key_type)).toDF(
            *_RESULT_COLUMNS
        )

    # One row per token, with a count column for each category.
    category_by_column = {
        f"uses_{index}": category for index, (category, _) in enumerate(class_sizes)
    }
    token_counts, token_totals, _ = materialize_with_metrics(
        training_df.select("known_id", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(
            *(
                F.count_if(F.col("known_id") == category_by_column[name]).alias(name)
                for name in category_by_column
            )
        ),
        **{name: sum_or_zero(name) for name in category_by_column},
    )

    def build_cost_struct(name: str, class_size: int) -> Column:
        token_share = (token_totals[name] + 1) / (
            sum(token_totals.values()) + len(token_totals)
        )
        log_lift = F.log1p(F.col(name) / (PRIOR_USES * token_share))
        log_likelihood = sum_or_zero((log_lift / _NATS_PER_UNIT).cast("long"))
        log_prior = round(math.log(class_size) / _NATS_PER_UNIT)
        category = F.lit(category_by_column[name]).cast(key_type)
        return F.struct(
            (-log_likelihood - log_prior).alias("cost"), category.alias("id")
        )

    best_category = F.array_min(
        F.array(
            *(
                build_cost_struct(name, size)
                for name, (_, size) in zip(category_by_column, class_sizes)
            )
        )
    )
    return (
        scoring_df.select("id", "known_id", F.explode_outer("words").alias("word"))
        .join(token_counts, "word", "left")
        .groupBy("id", "known_id")
        .agg(best_category["id"])
        .toDF(*_RESULT_COLUMNS)
    )


def _tokenize(column: str) -> Column:
    """Split text into lowercase tokens. The caller uppercases name tokens to weight them separately."""
    text = F.lower(F.upper(F.coalesce(column, F.lit(""))))
    return F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), 0)
