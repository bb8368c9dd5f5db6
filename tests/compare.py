"""Compare a Spark DataFrame with the rows of a DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["graphs", "edges", "edge_lines", "streams", "item_lines", "triangle_runs",
          "sketch_runs", "hash_draws"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(v.timestamp() * 1_000_000)
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_duck(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    got = rel.columns
    idx = [got.index(c) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()), key=_key)


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    a, b = set(spark_rows), set(duck_rows)
    only_s = sorted(a - b, key=_key)[:limit]
    only_d = sorted(b - a, key=_key)[:limit]
    return (f"spark rows {len(spark_rows)}, sql rows {len(duck_rows)}; "
            f"only in spark {only_s}; only in sql {only_d}")


def mismatches(df, con, sql: str, folder: str) -> tuple[int, int, int]:
    """Rows only in the Spark result, rows only in the SQL result, and Spark's row count.

    The Spark result is written to ``folder`` and compared inside DuckDB with
    ``EXCEPT ALL`` both ways; doubles are compared to six decimals and
    timestamps as microseconds since the epoch.
    """
    df.write.mode("overwrite").parquet(folder)
    exprs = []
    for f in df.schema.fields:
        t = f.dataType.simpleString()
        c = f'"{f.name}"'
        if t in ("double", "float"):
            exprs.append(f"round({c}::DOUBLE, 6) AS {c}")
        elif t.startswith("timestamp"):
            exprs.append(f"epoch_us({c}) AS {c}")
        elif t.startswith("decimal"):
            exprs.append(f"{c}::HUGEINT AS {c}")
        else:
            exprs.append(c)
    cols = ", ".join(exprs)
    got = f"SELECT {cols} FROM read_parquet('{folder}/*.parquet')"
    want = f"SELECT {cols} FROM ({sql})"
    q = (f"WITH a AS ({got}), b AS ({want}) SELECT "
         f"(SELECT count(*) FROM (SELECT * FROM a EXCEPT ALL SELECT * FROM b)), "
         f"(SELECT count(*) FROM (SELECT * FROM b EXCEPT ALL SELECT * FROM a)), "
         f"(SELECT count(*) FROM a)")
    return tuple(con.execute(q).fetchone())
