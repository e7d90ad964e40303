"""Each job against its DuckDB statement, on the sf0.01 tables and the odd rows."""

from __future__ import annotations

from pathlib import Path

import pytest

from cardtier.jobs import accounts, load_sql, mail, triage
from cardtier.streaming import jobs as streams
from oracle import compare

NAMES = sorted(p.stem for p in (Path(accounts.__file__).parent).glob("*.sql"))

# Where copies tie on the earliest landing, any one of them may be kept; the
# odd rows hold such ties with differing values, so only the key is compared.
ANY_TIE_KEYS = {"stream_dedup_messages": ["message_id", "ingested_at"]}


def job(name):
    for module in (accounts, triage, mail, streams):
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, data_root, folder, name):
    tables = str(data_root / folder)
    df, sql = job(name)(spark, tables), load_sql(name)
    if folder == "odd" and name in ANY_TIE_KEYS:
        keys = ANY_TIE_KEYS[name]
        df, sql = df.select(*keys), f"SELECT {', '.join(keys)} FROM ({sql})"
    only_ours, only_sql = compare(df, sql, tables)
    assert not only_ours and not only_sql, (list(only_ours)[:3], list(only_sql)[:3])
