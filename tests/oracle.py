"""Run the expected-result SQL with DuckDB and compare results with Spark's."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ["investments", "text_lines", "activity_readings", "network_posts", "measure_messages"]


def duck_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normalise(value):
    if isinstance(value, float):
        return value
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v)) for k, v in value.items()))
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if hasattr(value, "asDict"):
        return tuple(normalise(v) for v in value)
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    if type(value).__name__ == "Decimal":
        return int(value) if value == value.to_integral_value() else float(value)
    return value


def _exact_part(row):
    return tuple("<float>" if isinstance(v, float) else repr(v) for v in row)


def _float_part(row):
    return tuple(v for v in row if isinstance(v, float))


def _close(a, b, rel):
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=rel, abs_tol=rel)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def assert_same(spark_df, sql: str, tables_dir: str, rel: float = 1e-9) -> int:
    """Same columns and the same multiset of rows; floats equal within ``rel``."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duck_rows(sql, tables_dir)
    assert s_cols == d_cols, (s_cols, d_cols)
    s = sorted((normalise(r) for r in s_rows), key=lambda r: (_exact_part(r), _float_part(r)))
    d = sorted((normalise(r) for r in d_rows), key=lambda r: (_exact_part(r), _float_part(r)))
    if len(s) != len(d):
        only_s = list((Counter(map(_exact_part, s)) - Counter(map(_exact_part, d))).items())[:5]
        only_d = list((Counter(map(_exact_part, d)) - Counter(map(_exact_part, s))).items())[:5]
        raise AssertionError(f"row counts differ: spark {len(s)}, duckdb {len(d)}; spark-only {only_s} duckdb-only {only_d}")
    for a, b in zip(s, d):
        if _exact_part(a) != _exact_part(b) or not all(
            _close(x, y, rel) for x, y in zip(_float_part(a), _float_part(b))
        ):
            raise AssertionError(f"rows differ: spark {a} duckdb {b}")
    return len(s)
