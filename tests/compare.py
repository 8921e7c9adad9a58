"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables.

The Spark result is written to Parquet and read back by DuckDB, so values never
pass through Python objects (Python's datetime cannot hold year-57000 times).
Rows are compared as multisets; doubles are rounded to ``digits`` decimals and
times are compared in UTC.
"""

from __future__ import annotations

import os
import tempfile

import duckdb

INPUT_TABLES = ("sensor_records", "reading_files", "alert_rules", "devices")


def connect(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalized(con: duckdb.DuckDBPyConnection, view: str, digits: int) -> str:
    cols = con.execute(f"DESCRIBE {view}").fetchall()
    parts = []
    for name, typ, *_ in cols:
        q = f'"{name}"'
        if typ in ("DOUBLE", "FLOAT"):
            parts.append(f"round({q}, {digits}) AS {q}")
        elif typ.startswith("TIMESTAMP WITH TIME ZONE"):
            parts.append(f"timezone('UTC', {q}) AS {q}")
        elif typ.startswith("TIMESTAMP"):
            parts.append(f"{q}::TIMESTAMP AS {q}")
        elif typ == "VARCHAR[]":
            parts.append(f"list_sort({q}) AS {q}")
        else:
            parts.append(q)
    return ", ".join(parts)


def differences(df, sql: str, tables_dir: str, digits: int = 7, columns: list[str] | None = None) -> tuple[int, int, int, int]:
    """(spark rows, sql rows, rows only in spark, rows only in sql)."""
    out = os.path.join(tempfile.mkdtemp(prefix="bandwatch-test-"), "result")
    if columns is not None:
        df = df.select(*columns)
    df.write.parquet(out)
    con = connect(tables_dir)
    con.execute(f"CREATE VIEW expected AS {sql}")
    con.execute(f"CREATE VIEW actual AS SELECT * FROM read_parquet('{out}/*.parquet')")
    cols = columns or [r[0] for r in con.execute("DESCRIBE actual").fetchall()]
    con.execute(f"CREATE VIEW e AS SELECT {', '.join(chr(34) + c + chr(34) for c in cols)} FROM expected")
    con.execute(f"CREATE VIEW a AS SELECT {', '.join(chr(34) + c + chr(34) for c in cols)} FROM actual")
    ne = _normalized(con, "e", digits)
    na = _normalized(con, "a", digits)
    n_a = con.execute("SELECT count(*) FROM a").fetchall()[0][0]
    n_e = con.execute("SELECT count(*) FROM e").fetchall()[0][0]
    only_a = con.execute(f"SELECT count(*) FROM (SELECT {na} FROM a EXCEPT ALL SELECT {ne} FROM e)").fetchall()[0][0]
    only_e = con.execute(f"SELECT count(*) FROM (SELECT {ne} FROM e EXCEPT ALL SELECT {na} FROM a)").fetchall()[0][0]
    return n_a, n_e, only_a, only_e


def assert_same_rows(df, sql: str, tables_dir: str, digits: int = 7, columns: list[str] | None = None) -> int:
    n_a, n_e, only_a, only_e = differences(df, sql, tables_dir, digits, columns)
    assert (only_a, only_e) == (0, 0), f"spark {n_a} rows, sql {n_e} rows; {only_a} only in spark, {only_e} only in sql"
    return n_a
