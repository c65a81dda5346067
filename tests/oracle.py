"""Helpers comparing a job's DataFrame with an SQL statement run by DuckDB."""

from __future__ import annotations

import math

import duckdb

TABLES = ("yellow_feed", "green_feed", "zone_lookup", "weather_payloads", "index_pages", "landed_files",
          "fare_rates")


SPARK_TO_DUCKDB = {"bigint": "BIGINT", "int": "INTEGER", "double": "DOUBLE", "string": "VARCHAR",
                   "date": "DATE", "timestamp_ntz": "TIMESTAMP", "boolean": "BOOLEAN"}


def duckdb_types(root: str, sql: str):
    """(column, DuckDB type) pairs of the statement's result."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return [(r[0], r[1]) for r in con.execute(f"DESCRIBE {sql}").fetchall()]


def spark_types(df):
    """(column, DuckDB type name) pairs of a DataFrame's schema."""
    return [(f.name, SPARK_TO_DUCKDB.get(f.dataType.simpleString(), f.dataType.simpleString()))
            for f in df.schema.fields]


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), _norm(x) if x is not None else 0) for x in row)


def same_rows(a, b, rel=1e-9, abs_=1e-6):
    """Order-insensitive equality, floats within tolerance. Returns (ok, message)."""
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    sa = sorted(a, key=_key)
    sb = sorted(b, key=_key)
    for ra, rb in zip(sa, sb):
        for x, y in zip(ra, rb):
            if x is None or y is None:
                if x is not y and not (x is None and y is None):
                    return False, f"{ra} != {rb}"
            elif isinstance(x, float) or isinstance(y, float):
                if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_):
                    return False, f"{ra} != {rb}"
            elif x != y:
                return False, f"{ra} != {rb}"
    return True, "ok"
