"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["item_actions", "ad_events", "game_payments", "order_headers", "order_details",
          "order_facts", "categories", "category_changes", "city_incomes", "product_sales",
          "topic_records"]


def duck(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.isdir(path):
            path += "/*.parquet"
        if os.path.exists(os.path.join(folder, f"{t}.parquet")):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    con.close()
    return rows


def _norm(v):
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v, 6))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("d", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if hasattr(v, "asDict"):
        return _norm(tuple(v))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("f", float(v))
    return ("v", v)


def _key(row):
    return tuple((x[0], "" if x[1] is None else str(x[1])) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def _close(a, b) -> bool:
    if a[0] == "f" and b[0] == "f":
        if a[1] is None or b[1] is None:
            return a[1] is None and b[1] is None
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-6)
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y) for x, y in zip(a[1], b[1]))
    return a == b


def assert_same(spark_rows, duck_rows, limit: int = 5) -> None:
    left, right = normalise(spark_rows), normalise(duck_rows)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} duckdb {len(right)}"
    bad = [(x, y) for x, y in zip(left, right)
           if len(x) != len(y) or not all(_close(a, b) for a, b in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:limit]}"
