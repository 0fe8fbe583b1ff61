"""Helpers to compare a Spark result with a DuckDB result as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for p in sorted(Path(tables_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, as_float: bool = False):
    if v is None:
        return None
    if as_float and isinstance(v, str):
        try:
            v = float(v)
        except ValueError:
            return v
    if isinstance(v, bool):
        return v
    if isinstance(v, float) or (as_float and isinstance(v, (int, float))):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(f"{v:.9g}")
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return v.item()
    if isinstance(v, list):
        return tuple(v)
    return v


def canon(rows, columns, float_when=None):
    """Normalised multiset; ``float_when(row_dict, column)`` marks text that compares as a number."""
    out = Counter()
    for r in rows:
        d = dict(zip(columns, r))
        out[tuple(_norm(d[c], bool(float_when and float_when(d, c))) for c in columns)] += 1
    return out


def amount_values(d, column):
    """Violation values of amount columns compare as numbers (their spelling is free)."""
    return column == "field_value" and str(d.get("field_name", "")).endswith("_amount")


def diff(spark_df, tables_dir: str, sql: str, float_when=amount_values, limit: int = 8):
    cols = spark_df.columns
    spark_rows = [tuple(r) for r in spark_df.collect()]
    dcols, drows = duck_rows(tables_dir, sql)
    assert [c.lower() for c in dcols] == [c.lower() for c in cols], (dcols, cols)
    a = canon(spark_rows, cols, float_when)
    b = canon(drows, cols, float_when)
    only_spark = list((a - b).items())[:limit]
    only_sql = list((b - a).items())[:limit]
    return sum(a.values()), sum(b.values()), only_spark, only_sql
