"""Each query with reference SQL returns the same rows as DuckDB running that
SQL over the same Parquet tables (the small scale and the table copy with
nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import json
import os

import pytest

from souk.operators import reference
from souk.plans import jobs
from tests.oracle import difference, duckdb_rows

# Queries whose reference SQL describes another query's rows.
SHARED = {"run_etl": "cleaning_audit"}
QUERIES = [n for n in reference.available() if hasattr(jobs, n)]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = f"{data_root}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"{path} absent")
    return path


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    cols, expected = duckdb_rows(reference.reference_sql(SHARED.get(name, name)), folder)
    assert list(df.columns) == cols
    diff = difference([tuple(r) for r in df.collect()], expected)
    assert not diff, diff


def test_encoded_records_are_the_complete_ones(spark, folder):
    df = jobs.encode_order_events(spark, folder)
    _, expected = duckdb_rows(reference.reference_sql("encoded_event_keys"), folder)
    diff = difference([tuple(r) for r in df.select("partition", "offset").collect()], expected)
    assert not diff, diff
    parsed = {(r.partition, r.offset): r for r in jobs.parse_order_events(spark, folder).collect()}
    for r in df.limit(200).collect():
        msg = json.loads(r.value)
        src = parsed[(r.partition, r.offset)]
        assert str(msg["order_id"]) == src.order_id and msg["amount"] == src.amount and msg["status"] == src.status
