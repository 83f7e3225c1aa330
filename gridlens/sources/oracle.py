"""Independent DuckDB queries used to check reports.

Each report that can be stated in SQL has a ``<report>.sql`` file in
``gridlens/plans/sql``.  The SQL reads the input tables as views named after
them and covers every period of the data, the same way the folder runs in
``gridlens.plans.folder_runs`` do.  DuckDB runs in-process; nothing is served.
"""

from __future__ import annotations

import datetime as _dt
import decimal
import math
import os
import re
from pathlib import Path

from gridlens.sources.tables import TABLES

SQL_DIR = Path(__file__).resolve().parent.parent / "plans" / "sql"


_INCLUDE = re.compile(r"\{\{(\w+)\}\}")
_PKEY = re.compile(r"PKEY\(([\w.]+),\s*([\w.']+)\)")
_PSTART = re.compile(r"PSTART\(([\w.]+),\s*([\w.']+)\)")


def _pkey(d: str, g: str) -> str:
    return (
        f"(CASE {g} WHEN 'day' THEN strftime({d}, '%Y%m%d') "
        f"WHEN 'week' THEN CAST(date_part('isoyear', {d}) AS VARCHAR) || lpad(CAST(date_part('week', {d}) AS VARCHAR), 2, '0') "
        f"WHEN 'month' THEN strftime({d}, '%Y%m') "
        f"WHEN 'quarter' THEN CAST(year({d}) AS VARCHAR) || '0' || CAST(quarter({d}) AS VARCHAR) "
        f"WHEN 'half' THEN CAST(year({d}) AS VARCHAR) || CASE WHEN month({d}) <= 6 THEN '01' ELSE '02' END "
        f"ELSE CAST(year({d}) AS VARCHAR) END)"
    )


def _pstart(d: str, g: str) -> str:
    return (
        f"(CASE {g} WHEN 'day' THEN CAST({d} AS DATE) "
        f"WHEN 'week' THEN CAST(date_trunc('week', {d}) AS DATE) "
        f"WHEN 'month' THEN CAST(date_trunc('month', {d}) AS DATE) "
        f"WHEN 'quarter' THEN CAST(date_trunc('quarter', {d}) AS DATE) "
        f"WHEN 'half' THEN make_date(year({d}), CASE WHEN month({d}) <= 6 THEN 1 ELSE 7 END, 1) "
        f"ELSE CAST(date_trunc('year', {d}) AS DATE) END)"
    )


def _expand(text: str, sources: dict[str, str], depth: int = 0) -> str:
    if depth > 10:
        raise ValueError("SQL includes nest too deeply")
    text = _INCLUDE.sub(lambda m: "(" + _expand(sources[m.group(1)], sources, depth + 1) + ")", text)
    text = _PKEY.sub(lambda m: _pkey(m.group(1), m.group(2)), text)
    return _PSTART.sub(lambda m: _pstart(m.group(1), m.group(2)), text)


def report_sql(extra_dirs=()) -> dict[str, str]:
    """Every report's SQL text, by report name.

    Files may include another report's query as ``{{name}}`` and use
    ``PKEY(date, grain)`` / ``PSTART(date, grain)`` for the period key and start.
    Files whose name starts with an underscore are shared parts only.
    """
    sources = {}
    for d in (SQL_DIR, *map(Path, extra_dirs)):
        sources.update({p.stem: p.read_text() for p in sorted(Path(d).glob("*.sql"))})
    return {n: _expand(t, sources) for n, t in sources.items() if not n.startswith("_")}


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB over the tables of ``data_dir``; return column names and rows."""
    import duckdb

    con = duckdb.connect()
    try:
        con.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = os.path.join(data_dir, f"{name}.parquet")
            if os.path.exists(path):
                con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        cur = con.execute(sql)
        names = [d[0] for d in cur.description]
        return names, cur.fetchall()
    finally:
        con.close()


_NUMERIC = re.compile(r"^(TINYINT|SMALLINT|INTEGER|BIGINT|HUGEINT|UTINYINT|USMALLINT|UINTEGER|UBIGINT|FLOAT|REAL|DOUBLE|DECIMAL)")


def arrow_mismatches(got, sql: str, data_dir: str, limit: int = 5) -> tuple[list[str], int, int, list]:
    """Compare a pyarrow table with the rows of ``sql`` inside DuckDB, without Python rows.

    For results too large to hold as Python tuples.  It follows ``same_rows``:
    numbers are compared as doubles with the same tolerance, other values by
    their text, and rows are paired in one order computed the same way on both
    sides (numbers rounded to five significant digits, then exact values).
    Returns the oracle's column names, both row counts and up to ``limit``
    differing row pairs.
    """
    import duckdb

    con = duckdb.connect()
    try:
        con.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = os.path.join(data_dir, f"{name}.parquet")
            if os.path.exists(path):
                con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        con.register("got_raw", got)
        con.execute(f"CREATE TEMP TABLE want_raw AS {sql}")
        want_types = con.execute("DESCRIBE want_raw").fetchall()
        got_types = con.execute("DESCRIBE got_raw").fetchall()
        names = [r[0] for r in want_types]
        if len(got_types) != len(want_types):
            return names, got.num_rows, -1, [("column count", len(got_types), len(want_types))]
        numeric = [bool(_NUMERIC.match(g[1]) or _NUMERIC.match(w[1])) for g, w in zip(got_types, want_types)]

        def shaped(table: str, types) -> str:
            cols = []
            for i, ((name, typ, *_), num) in enumerate(zip(types, numeric)):
                q = '"' + name.replace('"', '""') + '"'
                if num:
                    cols.append(f"CAST({q} AS DOUBLE) AS c{i}")
                elif typ.startswith("TIMESTAMP"):
                    cols.append(f"CAST(CAST({q} AS TIMESTAMP) AS VARCHAR) AS c{i}")
                else:
                    cols.append(f"CAST({q} AS VARCHAR) AS c{i}")
            return f"SELECT {', '.join(cols)} FROM {table}"

        def rounded(c: str) -> str:
            return (f"CASE WHEN {c} IS NULL OR isnan({c}) OR isinf({c}) OR {c} = 0 THEN {c} "
                    f"ELSE round({c}, 4 - CAST(floor(log10(abs({c}))) AS INTEGER)) END")

        keys = [rounded(f"c{i}") if num else f"c{i}" for i, num in enumerate(numeric)]
        keys += [f"c{i}" for i, num in enumerate(numeric) if num]
        order = ", ".join(keys)
        for side, table, types in (("g", "got_raw", got_types), ("w", "want_raw", want_types)):
            con.execute(
                f"CREATE TEMP TABLE {side} AS SELECT *, row_number() OVER (ORDER BY {order}) AS rn "
                f"FROM ({shaped(table, types)})"
            )
        same = []
        for i, num in enumerate(numeric):
            a, b = f"g.c{i}", f"w.c{i}"
            if num:
                same.append(
                    f"coalesce(({a} IS NULL AND {b} IS NULL) OR (isnan({a}) AND isnan({b})) OR {a} = {b} "
                    f"OR abs({a} - {b}) <= greatest(1e-9, 1e-9 * greatest(abs({a}), abs({b}))), false)"
                )
            else:
                same.append(f"{a} IS NOT DISTINCT FROM {b}")
        n_got = con.execute("SELECT count(*) FROM g").fetchone()[0]
        n_want = con.execute("SELECT count(*) FROM w").fetchone()[0]
        bad = con.execute(
            f"SELECT g.*, w.* FROM g FULL JOIN w USING (rn) WHERE NOT ({' AND '.join(same)}) "
            f"ORDER BY coalesce(g.rn, w.rn) LIMIT {int(limit)}"
        ).fetchall()
        return names, n_got, n_want, bad
    finally:
        con.close()


def _norm(v):
    if v is None or isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    def k(x):
        if isinstance(x, float):
            x = float(f"{x:.5g}") if x != 0 else 0.0
        return (x is None, str(type(x)), str(x))

    return tuple(k(x) for x in row)


def normalized(rows) -> list[tuple]:
    """Rows as comparable tuples (numbers as floats), in a stable order."""
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_sort_key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(left: list[tuple], right: list[tuple]) -> bool:
    """Equal multisets of normalized rows, floats compared with a relative tolerance."""
    return len(left) == len(right) and all(_close(a, b) for a, b in zip(left, right))


def diff_rows(left, right, limit: int = 5) -> str:
    """Short description of the multiset difference between two row lists."""
    from collections import Counter

    a, b = Counter(left), Counter(right)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"only in first ({sum((a - b).values())}): {only_a}\nonly in second ({sum((b - a).values())}): {only_b}"
