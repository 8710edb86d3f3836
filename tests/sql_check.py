"""Run the reference SQL in DuckDB over silver tables computed by Spark, and
compare result multisets with the Spark jobs."""

from __future__ import annotations

import datetime as dt
import math

import duckdb


def duck_over(tables: dict, folder: str):
    """DuckDB connection with each Spark frame in ``tables`` written under
    ``folder`` and registered as a view of the same name (times as UTC)."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name, df in tables.items():
        path = f"{folder}/{name}"
        df.write.mode("overwrite").parquet(path)
        cols = con.execute(f"DESCRIBE SELECT * FROM read_parquet('{path}/*.parquet')").fetchall()
        sel = ", ".join(
            f'CAST("{c}" AS TIMESTAMP) AS "{c}"' if t.startswith("TIMESTAMP") else f'"{c}"'
            for c, t, *_ in cols
        )
        con.execute(f"CREATE VIEW {name} AS SELECT {sel} FROM read_parquet('{path}/*.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 7)
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), 7)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.collect()), key=_key)


def rows_of_duck(con, sql, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in res.fetchall()), key=_key)


def assert_same(got, want, tol=1e-6):
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= tol * max(1.0, abs(y)), (a, b)
            else:
                assert x == y, (a, b)
