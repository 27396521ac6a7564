"""The command-line jobs run end to end in their own processes."""

from __future__ import annotations

import os
import subprocess
import sys

import duckdb


def run(*args: str) -> str:
    env = dict(os.environ)
    out = subprocess.run([sys.executable, "-m", *args, "--master", "local[2]"], capture_output=True, text=True,
                         timeout=600, env=env)
    assert out.returncode == 0, out.stderr[-3000:]
    return out.stdout


def test_etl_load_and_ingest_from_the_command_line(small, scratch):
    clean, warehouse, stream = f"{scratch}/clean", f"{scratch}/warehouse", f"{scratch}/stream"
    run("souk.plans.etl", "--raw", small, "--clean", clean)
    assert duckdb.sql(f"SELECT count(*) FROM read_parquet('{clean}/orders.parquet/*.parquet')").fetchall()[0][0] > 0
    run("souk.plans.load", "--clean", clean, "--warehouse", warehouse)
    assert duckdb.sql(f"SELECT count(*) FROM read_parquet('{warehouse}/vendors/*.parquet')").fetchall()[0][0] > 0
    run("souk.plans.streams", "ingest", "--events", small, "--events-glob", "order_events.parquet",
        "--clean", clean, "--out", stream, "--checkpoint", f"{scratch}/cp", "--available-now")
    top = duckdb.sql(f"SELECT max(id) FROM read_parquet('{clean}/orders.parquet/*.parquet')").fetchall()[0][0]
    ids = duckdb.sql(f"SELECT min(id), max(id), count(*) FROM read_parquet('{stream}/orders/*/*.parquet')").fetchall()[0]
    assert ids[0] == top + 1 and ids[1] == top + ids[2]
