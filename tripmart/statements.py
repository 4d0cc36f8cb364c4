"""Reference SQL that specifies each job's output, stored in ``sql`` folders beside the code.

The statements run on DuckDB over the source tables and are not optimized for scale. They document
the expected results, and tests validate the Spark jobs against them. ``{{name}}`` inlines another
statement. NaN is detected by string comparison, because DuckDB evaluates ``isnan`` from Parquet
statistics, which omit NaN.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from pathlib import Path

SQL_DIR = Path(__file__).parent


def load_statement(name: str, folders: Sequence[Path] = (SQL_DIR,)) -> str | None:
    """Return the SQL for ``name`` with referenced statements inlined, or None if not found."""
    for folder in folders:
        for file in folder.glob(f"*/sql/{name}.sql"):
            sql = file.read_text(encoding="utf-8")
            return re.sub(
                r"\{\{(\w+)\}\}",
                lambda match: f"(\n{load_statement(match[1], folders)})",
                sql,
            )
    return None
