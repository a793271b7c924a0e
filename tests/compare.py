"""Result comparison helpers shared by the tests: Spark rows against DuckDB rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "landing_customers", "landing_geolocation", "landing_orders", "landing_order_items",
    "landing_order_reviews", "landing_payments", "landing_payment_feed", "landing_products",
    "landing_product_category", "landing_sellers", "events")


def duck(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        f = float(v)
        if math.isnan(f):
            return ("n", "nan")
        return ("n", round(f, 6))
    if v is None:
        return ("0", "")
    return ("s", str(v))


def _key(row):
    return tuple(_norm(v) for v in row)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def _close(a, b) -> bool:
    if a[0] == "n" and b[0] == "n" and a[1] != "nan" and b[1] != "nan":
        return math.isclose(a[1], b[1], rel_tol=1e-6, abs_tol=1e-6)
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y) for x, y in zip(a[1], b[1]))
    return a == b


def diff_rows(left: list[tuple], right: list[tuple], limit: int = 5) -> list[str]:
    """Differences between two row multisets, compared in sorted order with float tolerance."""
    a = sorted((_key(r) for r in left), key=repr)
    b = sorted((_key(r) for r in right), key=repr)
    problems = []
    if len(a) != len(b):
        problems.append(f"row counts differ: {len(a)} vs {len(b)}")
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(p, q) for p, q in zip(x, y)):
            problems.append(f"{x} != {y}")
            if len(problems) >= limit:
                break
    return problems
