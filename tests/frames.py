"""Helpers to compare query results as multisets of canonical rows."""

import datetime as dt
import math
import re
from collections import Counter

import duckdb

FEEDS = ("businesses", "reviewers", "reviews", "tips", "checkins", "business_updates", "feed_lines")


def canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return canon(v.item())
    return v


def canon_rows(rows):
    return Counter(tuple(canon(x) for x in r) for r in rows)


def duck(source_dir: str, sql: str):
    con = duckdb.connect()
    for name in FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same(spark_df, duck_result, name=""):
    cols, drows = duck_result
    assert spark_df.columns == cols, f"{name}: columns {spark_df.columns} != {cols}"
    s = canon_rows(spark_df.collect())
    d = canon_rows(drows)
    if s != d:
        only_s = list((s - d).items())[:5]
        only_d = list((d - s).items())[:5]
        raise AssertionError(f"{name}: {sum(s.values())} vs {sum(d.values())} rows; "
                             f"spark only {only_s}; duckdb only {only_d}")


def broadcast_keys(frame):
    """The keys of every join that sent one side to all tasks when the frame was run."""
    frame.collect()
    plan = frame._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    return [re.sub(r"#\d+L?", "", keys) for keys in re.findall(r"BroadcastHashJoin \[(.*?)\]", plan)]


def shuffled_rows(frame):
    """How many rows all shuffles of the frame's plan wrote when it was run."""
    frame.collect()

    def rows(node):
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            return rows(node.executedPlan())
        if kind.endswith("QueryStageExec"):
            return rows(node.plan())
        own = node.metrics().apply("shuffleRecordsWritten").value() if kind == "ShuffleExchangeExec" else 0
        return own + sum(rows(node.children().apply(i)) for i in range(node.children().size()))
    return rows(frame._jdf.queryExecution().executedPlan())
