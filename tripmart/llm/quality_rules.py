"""Document-level quality rules and host-level quality filtering.

A host whose pages mostly fail the rules is a poor source even for the pages that happen to pass.
Raw failure rates could reject a host for a single bad page, so each rate is smoothed towards the
global rate using a beta prior fitted to the corpus (empirical Bayes shrinkage).
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.arrays import iter_utf8
from tripmart.llm.frames import (
    make_arrow_udf,
    broadcast_if_small,
    with_struct_fields,
    join_lookup,
)
from tripmart.workspace import materialize, materialize_with_metrics

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)
REPEAT_WINDOW = 8

_SYMBOLS = b"#*$%&|<>"
# ASCII whitespace and UTF-8 continuation bytes.
_IGNORED_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
# Lower and upper bounds on the prior strength, as a pseudo-count of documents.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1000.0


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for document metrics and for a host's smoothed failure rate."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbols_per_word: float = 0.25
    max_dup_line_share: float = 0.7
    max_mean_word_length: float = 25.0
    max_host_failure_rate: float = 0.5

    def failures(self) -> dict[str, Column]:
        n_words = F.col("n_words")
        return {
            "too_short": n_words < self.min_words,
            "repetitive": 100 * F.col("n_repeat_words")
            > self.max_repeat_percent * n_words,
            "symbols": F.col("n_symbols") > self.max_symbols_per_word * n_words,
            "duplicate_lines": F.col("n_dup_lines")
            > self.max_dup_line_share * F.col("n_lines"),
            "overlong_words": F.col("word_chars") > self.max_mean_word_length * n_words,
        }


def add_text_metrics(docs: DataFrame) -> DataFrame:
    """Add the metric columns used by the quality rules. All are 0 for null or empty text.

    Words are split on ASCII whitespace. ``word_chars`` counts their characters, ``n_symbols`` the
    characters in ``#*$%&|<>``, ``n_lines`` the non-blank lines, ``n_dup_lines`` the duplicates of
    an earlier line, and ``n_repeat_words`` the words in any 8-word window repeated in the text.
    """

    def compute_metrics(texts: pa.Array) -> pa.Array:
        struct_type = pa.struct([(name, pa.int64()) for name in METRIC_COLUMNS])
        return pa.array(
            [_compute_text_metrics(text) for text in iter_utf8(texts)], struct_type
        )

    return_type = ", ".join(f"{name} long" for name in METRIC_COLUMNS)
    return with_struct_fields(
        docs, make_arrow_udf(compute_metrics, return_type)("text")
    )


def evaluate_quality_by_host(
    metrics_df: DataFrame,
    host: str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add document and host quality flags to the output of ``add_text_metrics``.

    The input is materialized, so drop unneeded columns first.

    ``failed_rules`` lists the rules a document fails, and ``base_failed`` is true if it is too
    short or repetitive. ``host_failure_rate`` is its host's smoothed failure rate, and
    ``host_rejected`` is true if that rate is strictly above the threshold. ``kept`` is true if the
    document passes every rule and its host is not rejected.

    ``host`` names a column of hostnames or URLs. Documents without a host are evaluated on the
    document rules only and get a null rate. Duplicate rows each count towards their host's rate.
    """
    failures = thresholds.failures()
    failed_rules = F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in failures.items()))
    )
    base_failed = failures["too_short"] | failures["repetitive"]
    checked_df = materialize(metrics_df).withColumns(
        {"base_failed": base_failed, "failed_rules": failed_rules}
    )
    failed = F.size("failed_rules") > 0
    # Hash the join key so the host table's rows stay narrow regardless of hostname length.
    host_key = F.unhex(F.sha2(extract_domain(F.col(host)), 256))
    joined_df = join_lookup(
        checked_df,
        host_key,
        _compute_host_failure_rates(checked_df.select(host_key.alias("key"), failed)),
    )
    rejected = F.coalesce(
        F.col("host_failure_rate") > thresholds.max_host_failure_rate, F.lit(False)
    )
    return joined_df.withColumns(
        {"host_rejected": rejected, "kept": ~failed & ~rejected}
    )


def drop_low_quality(
    docs: DataFrame,
    host: str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the documents that pass ``evaluate_quality_by_host``, with their original columns."""
    packed_df = docs.select(
        F.struct("*").alias("row"), "text", F.col(host).alias("host")
    )
    evaluated_df = evaluate_quality_by_host(
        add_text_metrics(packed_df).drop("text"), "host", thresholds
    )
    return evaluated_df.where("kept").select("row.*")


def extract_domain(host: Column) -> Column:
    """Return the host of a URL or plain name, lowercased and without a leading ``www.``."""
    hostname = F.trim(host.cast("string"))
    hostname = F.coalesce(F.try_parse_url(hostname, F.lit("HOST")), hostname)
    return F.nullif(F.regexp_replace(F.lower(hostname), r"^www\.", ""), F.lit(""))


def estimate_beta_prior(
    hosts: int,
    documents: int,
    failures: int,
    squared_sizes: float,
    squared_rates: float,
) -> tuple[float, float]:
    """Estimate alpha and beta for host failure rates using the beta-binomial method of moments.

    ``squared_sizes`` is the sum of squared per-host document counts. ``squared_rates`` is the sum
    of squared per-host failure rates, weighted by document count.
    """
    if not hosts:
        return 1.0, 1.0
    mean = failures / documents
    variance = mean * (1 - mean)
    excess_var = squared_rates - documents * mean**2 - (hosts - 1) * variance
    max_excess_var = variance * (documents - squared_sizes / documents - (hosts - 1))
    strength = (
        max_excess_var / excess_var - 1
        if excess_var > 0 and max_excess_var > 0
        else _STRONGEST_PRIOR
    )
    strength = min(max(strength, _WEAKEST_PRIOR), _STRONGEST_PRIOR)
    return mean * strength, (1 - mean) * strength


def _compute_host_failure_rates(outcomes_df: DataFrame) -> DataFrame:
    n_docs = F.col("size")
    failures = F.col("failures")
    by_host = outcomes_df.toDF("key", "failed").dropna().groupBy("key")
    host_stats = materialize_with_metrics(
        by_host.agg(F.count("*").alias("size"), F.count_if("failed").alias("failures")),
        hosts=F.count("*"),
        documents=F.sum(n_docs),
        failures=F.sum(failures),
        squared_sizes=F.sum(F.pow(n_docs, 2)),
        squared_rates=F.sum(F.pow(failures, 2) / n_docs),
    )
    alpha, beta = estimate_beta_prior(**host_stats.measures)
    smoothed_rate = (failures + alpha) / (n_docs + alpha + beta)
    rates_df = host_stats.rows.select(
        "key", F.round(smoothed_rate, 9).alias("host_failure_rate")
    )
    return broadcast_if_small(rates_df, host_stats.measures["hosts"])


def _compute_text_metrics(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, _IGNORED_BYTES)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        len(lines),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    shifted = [words[offset:] for offset in range(REPEAT_WINDOW)]
    if len(set(map(hash, zip(*shifted)))) == len(shifted[-1]):
        return 0
    window_counts = Counter(zip(*shifted))
    n_repeated = prev_end = 0
    for end, window in enumerate(zip(*shifted), REPEAT_WINDOW):
        if window_counts[window] > 1:
            n_repeated += min(REPEAT_WINDOW, end - prev_end)
            prev_end = end
    return n_repeated
