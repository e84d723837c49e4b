"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os
from collections import Counter

import duckdb

from hearth.sources.tables import SCHEMAS


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def rows_of_spark(df, places: int = 9):
    return [tuple(_norm(v, places) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str, places: int = 9):
    return [tuple(_norm(v, places) for v in r) for r in con.execute(sql).fetchall()]


def json_text(v):
    """Attribute text as a comparable value: numbers by numeric value, nested
    JSON by content, other text as is."""
    if not isinstance(v, str):
        return v
    try:
        parsed = json.loads(v)
    except ValueError:
        return v
    if isinstance(parsed, bool) or parsed is None:
        return v
    if isinstance(parsed, (int, float)):
        return round(float(parsed), 9)
    if isinstance(parsed, (dict, list)):
        return json.dumps(parsed, sort_keys=True)
    return v


def assert_same_rows(spark_df, con, sql: str, places: int = 9, json_cols=()):
    idx = [list(spark_df.columns).index(c) for c in json_cols]

    def fix(row):
        row = list(row)
        for i in idx:
            row[i] = json_text(row[i])
        return tuple(row)

    got = [fix(r) for r in rows_of_spark(spark_df, places)]
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    want = [fix(tuple(_norm(v, places) for v in r)) for r in cur.fetchall()]
    assert list(spark_df.columns) == names, (spark_df.columns, names)
    cg, cw = Counter(got), Counter(want)
    if cg != cw:
        extra = list((cg - cw).elements())[:5]
        missing = list((cw - cg).elements())[:5]
        raise AssertionError(f"{len(got)} vs {len(want)} rows; only in Spark: {extra}; "
                             f"only in reference: {missing}")
