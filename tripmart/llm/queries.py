"""Queries that run each operator with its production settings on the tables in a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.decontamination import find_contamination
from tripmart.llm.inputs import (
    get_default_tokenizer_path,
    get_pseudonym_key,
    read_table,
)
from tripmart.llm.page_archives import archive_pages, read_archived_pages
from tripmart.llm.pseudonyms import pseudonymize
from tripmart.llm.quality_classifier import fit_quality_model, score_quality
from tripmart.llm.quality_rules import evaluate_quality_by_host, add_text_metrics
from tripmart.llm.simhash import find_near_duplicate_groups
from tripmart.llm.substring_dedup import remove_repeated_runs
from tripmart.llm.suffix_dedup import remove_earlier_strings
from tripmart.llm.tokens import encode
from tripmart.llm.toxicity import fit_toxicity_model, score_toxicity
from tripmart.workspace import resolve_output_path


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text metrics, failed rules, and document and host quality flags."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return evaluate_quality_by_host(add_text_metrics(docs).drop("text")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        "host_failure_rate",
        "host_rejected",
    )


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with PII pseudonymized, and the number of values replaced."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    n_replaced = _array_sum(F.map_values("pii")).alias("n_replaced")
    return pseudonymize(docs, get_pseudonym_key(spark)).select(
        "doc_id", "text", n_replaced
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_quality_model(docs, _read_training_labels(spark, folder))
    return _select_predictions(score_quality(docs, model), threshold=0.3)


def earlier_string_removals(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte substrings found in earlier documents and return per-document statistics."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_earlier_strings(docs, min_bytes=50).select(
        "doc_id",
        "n_bytes",
        _sum_span_lengths("removed_spans").alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fingerprint and its connected component at Hamming distance <= 2."""
    docs = read_table(spark, folder, "documents")
    groups_df = find_near_duplicate_groups(docs, shingle_words=3, max_distance=2)
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def token_sequences(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode back to its text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    encoded_df = encode(docs, model_path or get_default_tokenizer_path(), verify=True)
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    return encoded_df.select("doc_id", "token_ids", n_tokens, "round_trip")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_toxicity_model(docs, _read_training_labels(spark, folder))
    return _select_predictions(score_toxicity(docs, model), threshold=0.5)


def repeated_run_removals(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 35-word runs repeated anywhere in the corpus and return per-document statistics."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_runs(docs, min_words=35).select(
        "doc_id",
        "n_words",
        _sum_span_lengths("removed_spans").alias("n_removed"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's 13-gram benchmark overlap and a summary of the matched items."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark, window_words=13, min_percent=5).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def archived_pages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all pages to web archives in a new folder, then read back the record metadata."""
    archive_path = resolve_output_path(spark, output, "archives")
    archive_pages(read_table(spark, folder, "pages"), archive_path, min_revisit_bytes=0)
    return read_archived_pages(spark, archive_path).drop("payload")


def _is_held_out() -> Column:
    """Return a predicate for the 20% of ids whose labels are held out for model evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels").where(~_is_held_out())


def _select_predictions(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    held_out = F.coalesce(_is_held_out(), F.lit(False)).alias("held_out")
    return scored_df.select("doc_id", held_out, "score", predicted)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def _sum_span_lengths(spans_col: str) -> Column:
    return _array_sum(F.transform(spans_col, lambda span: span["end"] - span["start"]))
