"""Write and read WARC archives of web pages with deduplicated payloads."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.frames import broadcast_if_small, join_lookup
from tripmart.llm.warc_source import read_warc, write_warc
from tripmart.workspace import materialize_with_metrics

PAGE_HEADER = "X-Page-ID"
ORIGINAL_HEADER = "X-Refers-To-Page-ID"

# The standard WARC profile for revisit records identified by payload digest.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_PREFIX = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
# The digits of ``conv`` in base 32, and the base32 alphabet of RFC 4648.
_RADIX_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def archive_pages(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a directory.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the largest
    id becomes the response record, and the rest become revisit records without a payload. A null
    ``html`` is treated as an empty payload, and null ids sort lowest. Ties on id are broken by URL
    digest, and duplicate rows produce only one response. Other columns are ignored.
    """
    write_warc(_build_warc_records(_with_originals(pages, min_revisit_bytes)), path)


def read_archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per archived page, with the size and base32 SHA-1 of its full payload.

    For response records, both are computed from the ``payload`` as read. Revisit records have no
    payload, so both come from the headers, and ``refers_to`` is the id of the original page.
    """
    columns = [
        "record_type",
        "target_uri",
        "payload_digest",
        "headers",
        "http_head",
        "payload",
    ]
    records = read_warc(
        spark, path, columns, F.col("record_type").isin("response", "revisit")
    )
    is_response = F.col("record_type") == "response"
    content_length = F.regexp_extract("http_head", r"(?im)^content-length: *(\d+)", 1)
    declared_bytes = content_length.try_cast("long")
    declared_digest = F.substring_index("payload_digest", ":", -1)
    return records.withColumn("sha1", F.sha1("payload")).select(
        F.col("headers")[PAGE_HEADER.lower()].try_cast("long").alias("page_id"),
        F.when(is_response, F.length("payload"))
        .otherwise(declared_bytes)
        .alias("payload_bytes"),
        F.when(is_response, _hex_to_base32(F.col("sha1")))
        .otherwise(declared_digest)
        .alias("payload_digest"),
        "record_type",
        F.col("headers")[ORIGINAL_HEADER.lower()].try_cast("long").alias("refers_to"),
        F.col("target_uri").alias("url"),
        F.when(is_response, F.col("payload")).alias("payload"),
    )


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add a ``revisit`` flag and, for duplicated payloads, a reference to the ``original`` page."""
    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    df = pages.select("page_id", "url", payload)
    # Archives record SHA-1, but it is vulnerable to collision attacks, so deduplicate on SHA-256.
    payload_hash = F.sha2("payload", 256)
    rank = F.struct("page_id", F.md5("url").alias("url_digest"))

    candidates = df.where(F.length("payload") >= min_revisit_bytes)
    row_counts = candidates.groupBy(
        payload_hash.alias("key"), rank.alias("rank")
    ).count()
    payload_stats = row_counts.groupBy("key").agg(
        F.max("rank").alias("original"),
        (F.max_by("count", "rank") > 1).alias("tied"),
        F.sum("count").alias("copies"),
    )
    duplicates, metrics, _ = materialize_with_metrics(
        payload_stats.where(F.col("copies") > 1),
        size=F.count("*"),
        ties=F.count_if("tied"),
    )
    df = join_lookup(df, payload_hash, broadcast_if_small(duplicates, metrics["size"]))
    df = df.withColumn("revisit", F.coalesce(rank != F.col("original"), F.lit(False)))
    if not metrics["ties"]:
        return df
    is_tied_original = F.col("tied").eqNullSafe(True) & ~F.col("revisit")
    tie_counts = df.where(is_tied_original).groupBy(*df.columns).count()
    numbered_ties = tie_counts.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "count"))
    )
    resolved_ties = numbered_ties.withColumn("revisit", F.col("copy") > 1).select(
        *df.columns
    )
    return df.where(~is_tied_original).union(resolved_ties)


def _build_warc_records(df: DataFrame) -> DataFrame:
    now = datetime.now(UTC)
    is_revisit = F.col("revisit")
    id_hash = F.sha2(F.concat(F.lit(now.isoformat()), F.sha2("payload", 256)), 256)
    original_record_id = F.regexp_replace(
        id_hash, "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )
    extra_headers = {
        PAGE_HEADER: F.col("page_id").cast("string"),
        ORIGINAL_HEADER: F.when(is_revisit, F.col("original.page_id").cast("string")),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
    }
    return df.withColumn("sha1", F.sha1("payload")).select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(~is_revisit & F.col("original").isNotNull(), original_record_id).alias(
            "record_id"
        ),
        F.lit(f"{now:%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        F.col("url").alias("target_uri"),
        F.concat(F.lit("sha1:"), _hex_to_base32(F.col("sha1"))).alias("payload_digest"),
        F.when(is_revisit, original_record_id).alias("refers_to"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.map_from_arrays(
            F.lit(list(extra_headers)), F.array(*extra_headers.values())
        ).alias("headers"),
        F.concat(F.lit(_HTTP_HEADER_PREFIX), F.length("payload")).alias("http_head"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )


def _hex_to_base32(sha1: Column) -> Column:
    """Convert 40 hex digits to 32 base32 characters, in chunks of 10 hex digits."""
    chunks = (
        F.lpad(F.conv(F.substring(sha1, pos, 10), 16, 32), 8, "0")
        for pos in range(1, 41, 10)
    )
    return F.translate(F.concat(*chunks), _RADIX_DIGITS, _BASE32)
