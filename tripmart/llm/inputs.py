"""Input tables, tokenizer path and pseudonymization key for the built-in queries and pipeline."""

from __future__ import annotations

import logging
import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

# Spark redacts settings with "secret" in their name from its logs.
KEY_SETTING = "spark.tripmart.pseudonymSecret"
TRIAL_KEY = "a public key, for trials only"
TOKENIZER_FILE = "piece_bpe_32k.model"

log = logging.getLogger(__name__)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_default_tokenizer_path() -> Path:
    """Return the path of the SentencePiece model in the ``TOKENIZER_DIR`` directory."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    return Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the session's pseudonymization key, or warn and fall back to an insecure default."""
    key = spark.conf.get(KEY_SETTING, None)
    if key is None:
        log.warning(
            "%s is not set, so anyone can reverse these pseudonyms", KEY_SETTING
        )
    return (TRIAL_KEY if key is None else key).encode()
