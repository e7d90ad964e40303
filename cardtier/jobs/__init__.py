"""Jobs: ``(spark, tables_dir) -> DataFrame`` entry points over a folder of tables.

Some jobs have a DuckDB statement of their result beside them, as
``<name>.sql`` in this folder; the tests compare the job with it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load_sql(name: str) -> str:
    """The SQL statement ``<name>.sql`` kept beside the jobs."""
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")
