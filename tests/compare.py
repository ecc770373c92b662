"""Writing small tables, and comparing a Spark result with a reference
result as sorted rows.

Floats compare with a small relative tolerance (sums may be combined in a
different order), timestamps as UTC instants, and NULL equals NULL.
"""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb
import pandas as pd

from tickerpulse import schemas

TABLES = (
    "raw_posts raw_comments post_scores comment_scores daily_history directory_lines stop_symbols lexicon"
).split()


def write_tables(spark, folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write small tables with their declared schemas; tables not given are
    written empty.  Returns the folder."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in schemas.TABLES.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def duckdb_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple(sorted(value.items()))
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if not isinstance(v, float) else round(v, 6)) for v in row)


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def sql_rows(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def diff(actual: list[tuple], expected: list[tuple], limit: int = 5) -> str | None:
    """None when equal as multisets of rows, else a short description."""
    if len(actual) != len(expected):
        return f"{len(actual)} rows, expected {len(expected)}"
    a, e = sorted(actual, key=_key), sorted(expected, key=_key)
    bad = [(x, y) for x, y in zip(a, e) if len(x) != len(y) or not all(close(u, v) for u, v in zip(x, y))]
    if bad:
        return f"{len(bad)} rows differ, e.g. " + "; ".join(f"{x} != {y}" for x, y in bad[:limit])
    return None
