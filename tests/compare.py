"""Compare a Spark query result with the result of DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ("card_loads", "roster", "scraped_pages", "layout_attributes", "hole_overrides", "rating_bands")


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(tables_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)) or isinstance(b, float) and isinstance(a, (int, float)):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def compare(df, sql: str, tables_dir: str, max_report: int = 5) -> list[str]:
    """Return a list of differences (empty when the results are equal as multisets of rows)."""
    want_cols, want = duckdb_rows(sql, tables_dir)
    got_cols = df.columns
    problems = []
    if [c.lower() for c in want_cols] != [c.lower() for c in got_cols]:
        return [f"columns differ: spark {got_cols} vs sql {want_cols}"]
    got = [tuple(_norm(x) for x in r) for r in df.collect()]
    want = [tuple(_norm(x) for x in r) for r in want]
    if len(got) != len(want):
        problems.append(f"row counts differ: spark {len(got)} vs sql {len(want)}")
    gc, wc = Counter(got), Counter(want)
    only_got = list((gc - wc).elements())
    only_want = list((wc - gc).elements())
    # pair up rows that differ only by float rounding
    rest = []
    for r in only_got:
        match = next((i for i, w in enumerate(only_want) if _close(r, w)), None)
        if match is None:
            rest.append(r)
        else:
            only_want.pop(match)
    for r in rest[:max_report]:
        problems.append(f"only in spark: {r}")
    for r in only_want[:max_report]:
        problems.append(f"only in sql: {r}")
    if rest or only_want:
        problems.append(f"{len(rest)} rows only in spark, {len(only_want)} only in sql")
    return problems
