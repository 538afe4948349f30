"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables, as bags of rows."""

from __future__ import annotations

import math
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

TABLES = ("user_snapshots", "dim_users", "posts", "comments", "likes", "app_events")


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{Path(sf_dir) / (t + '.parquet')}')")
    return con


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v, 9))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    return ("x", v)


def spark_rows(df: DataFrame, columns: list[str] | None = None) -> list[tuple]:
    cols = columns or df.columns
    # Timestamps leave Spark as UTC text, so the Python process time zone plays no part.
    from pyspark.sql import functions as F
    from pyspark.sql.types import TimestampType

    sel = []
    for f in df.select(*cols).schema.fields:
        if isinstance(f.dataType, TimestampType):
            sel.append(F.unix_micros(F.col(f.name)).alias(f.name))
        else:
            sel.append(F.col(f.name))
    out = []
    ts_cols = {f.name for f in df.select(*cols).schema.fields if isinstance(f.dataType, TimestampType)}
    for r in df.select(*sel).collect():
        out.append(tuple(("ts", r[c]) if c in ts_cols and r[c] is not None else _norm(r[c])
                         for c in cols))
    return out


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str, columns: list[str] | None = None) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    cols = columns or names
    idx = [names.index(c) for c in cols]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def bag_diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    if not only_a and not only_b:
        return ""
    return f"rows {len(a)} vs {len(b)}; only spark: {only_a}; only sql: {only_b}"


@contextmanager
def without_broadcasts(spark):
    """Small tables are joined as large ones are."""
    names = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {n: spark.conf.get(n, None) for n in names}
    for n in names:
        spark.conf.set(n, "-1")
    try:
        yield
    finally:
        for n, value in before.items():
            spark.conf.unset(n) if value is None else spark.conf.set(n, value)


def shuffled_rows(spark, work, unit="Records"):
    """What ``work`` returns, and how many rows (or, as ``unit``, "Bytes") were shuffled for it."""
    context, gateway = spark.sparkContext._jsc.sc(), spark.sparkContext._gateway

    def stages():
        context.listenerBus().waitUntilEmpty()
        found = context.statusStore().stageList(None, False, False, gateway.new_array(gateway.jvm.double, 0), None)
        return {s.stageId(): getattr(s, f"shuffleWrite{unit}")() for s in (found.apply(i) for i in range(found.size()))}

    last = max(stages(), default=-1)
    result = work()
    return result, sum(rows for stage, rows in stages().items() if stage > last)
