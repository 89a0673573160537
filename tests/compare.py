"""Compare a Spark report with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firesieve.sources.tables import TABLES


def spark_rows(df: DataFrame) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.TimestampType):
            c = F.unix_micros(c)
        elif isinstance(f.dataType, T.DateType):
            c = c.cast("string")
        cols.append(c.alias(f.name))
    return [_norm(tuple(r)) for r in df.select(*cols).collect()]


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    rel = con.sql(sql)
    names = rel.columns
    types = [str(t) for t in rel.types]
    sel = []
    for n, t in zip(names, types):
        q = f'"{n}"'
        if t.startswith("TIMESTAMP"):
            sel.append(f"epoch_us({q}) AS {q}")
        elif t == "DATE":
            sel.append(f"CAST({q} AS VARCHAR) AS {q}")
        else:
            sel.append(q)
    rows = con.execute(f"SELECT {', '.join(sel)} FROM ({sql})").fetchall()
    return names, [_norm(tuple(r)) for r in rows]


def _norm(row: tuple) -> tuple:
    return tuple(_norm_value(v) for v in row)


def _norm_value(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, dt.date):
        return str(v)
    if hasattr(v, "__int__") and type(v).__name__ == "Decimal":
        return float(v)
    return v


def diff(spark_df: DataFrame, data_dir: str, sql: str, limit: int = 5) -> str:
    """Empty string when equal, else a short description of the difference."""
    names, expected = duck_rows(data_dir, sql)
    got = spark_rows(spark_df)
    if list(spark_df.columns) != list(names):
        return f"columns differ: spark={spark_df.columns} sql={names}"
    a, b = Counter(got), Counter(expected)
    if a == b:
        return ""
    extra = list((a - b).elements())[:limit]
    missing = list((b - a).elements())[:limit]
    return f"spark rows={len(got)} sql rows={len(expected)}\n only spark: {extra}\n only sql: {missing}"
