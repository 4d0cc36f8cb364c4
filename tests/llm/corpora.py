"""Small test corpora. All words, names and numbers are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

SYLLABLES = "ka lo mi ne su ta ri po ve du ön éa".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "Two WORDS",
    "ÉÀ İ ß Σ.  😀\x00\x1f\x85 é",
]


def generate_text(seed: object, n_words: int) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def create_documents_df(spark: SparkSession, rows) -> DataFrame:
    return create_df(spark, "doc_id long, text string", rows)


def build_corpus_with_duplicates() -> list[tuple]:
    """Build a corpus with exact and near duplicates, shared passages and repetitive text.

    Some document IDs are duplicated or null.
    """
    rng = random.Random(5)
    base = generate_text("base", 200)
    passage = generate_text("passage", 60)
    texts = [
        *EDGE_CASE_TEXTS,
        base,
        base,
        base.replace(" ", "\n \t"),
        base.upper(),
        base[:400],
        base[300:],
    ]
    texts += [base[:pos] + "X" + base[pos:] for pos in rng.sample(range(len(base)), 6)]
    texts += [
        f"{generate_text(n, n)} {passage} {generate_text(-n, 9)}" for n in range(30)
    ]
    texts += [" ".join(passage.split()[:size]) for size in (34, 35, 36)]
    texts += [
        f"{generate_text('twice', 40)} and {generate_text('twice', 40)}",
        "a " * 35,
        "b " * 36,
        "c d " * 90,
    ]
    texts += ["z" * 49, "z" * 50, "z" * 500, "é" * 30 + "a", "ɩ" + "é" * 30 + "è"]
    texts.append(
        f"{generate_text('long', 30_000)} {passage} {generate_text('long', 5_000)}"
    )
    rng.shuffle(texts)
    rows = [(7 * index - 100, text) for index, text in enumerate(texts)]
    duplicate_id_text = generate_text("own", 50)
    null_id_text = generate_text("unnamed", 50)
    return [
        *rows,
        (2**62, duplicate_id_text),
        (2**62, duplicate_id_text),
        (None, null_id_text),
        (None, null_id_text),
        (None, base),
    ]


def run_corpus_sql(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            path = Path(folder) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
        result = conn.execute(sql)
        return [column[0] for column in result.description], result.fetchall()
