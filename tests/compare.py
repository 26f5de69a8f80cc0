"""Run reference SQL in DuckDB over the raw tables and compare with a Spark result as multisets."""

from __future__ import annotations

import math
import os
import re

import duckdb

RAW_TABLES = (
    "cube_cells", "period_members", "version_members", "org_members", "measure_members",
    "project_members", "resource_members", "title_rates", "public_holidays",
)


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 4):.4f}"))
        else:
            out.append((1, str(v)))
    return out


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(got, want, columns, rel=1e-9, abs_tol=1e-6):
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if got:
        assert len(got[0]) == len(want[0]) == len(columns), f"column count {len(got[0])} != {len(want[0])}"
    got = sorted(got, key=_key)
    want = sorted(want, key=_key)
    for g, w in zip(got, want):
        for name, a, b in zip(columns, g, w):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None or a is b, f"{name}: {g} != {w}"
                if a is not None:
                    assert math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol), f"{name}: {g} != {w}"
            else:
                assert a == b, f"{name}: {g} != {w}"


def cell_shuffles(df) -> list[str]:
    """How the cells are dealt out: each shuffle in the plan by a coordinate of the cells."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    dealt = re.findall(r"Exchange ((?:hash|range)partitioning\(.*)", plan)
    return [x for x in dealt if re.search(r"(?<!\w)(period|version|project|org|resource|measure)#", x)]


def from_files(df, place: str):
    """The same rows read from files, whose size tells Spark that a table is small."""
    df.write.mode("overwrite").parquet(place)
    return df.sparkSession.read.parquet(place)
