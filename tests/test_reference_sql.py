"""Queries that SQL can state exactly, compared with their reference SQL on DuckDB."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from cachewise.plans import topic_reports

CASES = [
    ("duplicate_messages", topic_reports.duplicate_messages, topic_reports.DUPLICATE_MESSAGES_SQL),
    ("dedup_messages", topic_reports.dedup_messages, topic_reports.DEDUP_MESSAGES_SQL),
    ("offset_gap_audit", topic_reports.offset_gap_audit, topic_reports.OFFSET_GAP_AUDIT_SQL),
    ("late_messages", topic_reports.late_messages, topic_reports.LATE_MESSAGES_SQL),
    ("skip_oversized", topic_reports.skip_oversized, topic_reports.SKIP_OVERSIZED_SQL),
]


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.UTC) if v.tzinfo else v.replace(tzinfo=dt.UTC)
    return v


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, data_root, scale, name, query, sql):
    folder = os.path.join(data_root, scale)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW job_messages AS SELECT * FROM read_parquet('{folder}/job_messages.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    expected = sorted(tuple(_norm(v) for v in row) for row in rel.fetchall())
    df = query(spark, folder).select(*cols)
    got = sorted(tuple(_norm(v) for v in row) for row in df.collect())
    assert got == expected


def test_late_messages_same_with_many_chunks(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW job_messages AS SELECT * FROM read_parquet('{folder}/job_messages.parquet')")
    expected = sorted(tuple(_norm(v) for v in row) for row in con.execute(topic_reports.LATE_MESSAGES_SQL).fetchall())
    got = sorted(tuple(_norm(v) for v in row) for row in topic_reports.late_messages(spark, folder, chunk=37).collect())
    assert got == expected
