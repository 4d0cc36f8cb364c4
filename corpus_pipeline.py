"""Convert raw documents into token sequences for language model training.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

Filters run first so that later stages process fewer documents. Pseudonymization runs after
benchmark decontamination, which needs the original text.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.decontamination import drop_contaminated
from tripmart.llm.inputs import (
    get_default_tokenizer_path,
    get_pseudonym_key,
    read_table,
)
from tripmart.llm.pseudonyms import pseudonymize
from tripmart.llm.quality_rules import drop_low_quality
from tripmart.llm.simhash import drop_near_duplicates
from tripmart.llm.tokens import encode
from tripmart.session import build_session
from tripmart.workspace import intermediate_tables, materialize_and_clean_up


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a rule (including null or empty text) or have a rejected host."""
    return drop_low_quality(docs, host="source")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ID in each near-duplicate group and deduplicate identical rows."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Documents with no words are kept."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, benchmark, window_words=13, min_percent=5)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms. All rows are kept, and null text stays null."""
    return pseudonymize(docs, get_pseudonym_key(spark), counts=None)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, a round-trip flag and the token count. Null text yields no tokens."""
    encoded_df = encode(docs, get_default_tokenizer_path(), verify=True)
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_text),
    ("pii", replace_personal_data),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage reads the previous stage's Parquet output.

    Once a stage is materialized, its input and intermediate tables are deleted. The source
    ``documents`` table is never deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_dir = None
    for _, stage in STAGES:
        docs, _, output_dir = materialize_and_clean_up(
            partial(stage, spark, docs, sf_dir)
        )
        if previous_dir:
            previous_dir.remove()
        previous_dir = output_dir
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token sequences."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    with intermediate_tables():
        run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
