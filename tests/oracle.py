"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

import datetime as dt
import math

import duckdb

TABLES = ["order_lines", "geocode_replies", "order_feed", "prediction_log", "batch_stats", "score_requests"]


def duck(base):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows_of(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def compare(df, con, sql):
    got = rows_of(df.collect())
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    want = rows_of(cur.fetchall())
    assert names == df.columns, (names, df.columns)
    assert len(got) == len(want)
    assert got == want
