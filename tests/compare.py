"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("workbook_files", "card_sheets", "card_cells", "promo_lines", "customer_groups", "published_verdicts")


def duck(base_dir: str):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def canon(v):
    """A hashable, engine-neutral form of a value."""
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dict):
        return tuple(canon(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(canon(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(canon(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(canon(x) for x in r) for r in con.sql(sql).fetchall()]


def same_rows(a: list[tuple], b: list[tuple]) -> tuple[bool, str]:
    def key(r):
        return tuple((x is None, str(x)) for x in r)
    sa, sb = sorted(a, key=key), sorted(b, key=key)
    if sa == sb:
        return True, ""
    only_a = [r for r in sa if r not in sb][:5]
    only_b = [r for r in sb if r not in sa][:5]
    return False, f"spark {len(sa)} rows, sql {len(sb)} rows; only spark: {only_a}; only sql: {only_b}"
