"""Data-quality rules and key audits over warehouse tables.

A rule is data (table, column, kind, bounds). The suite compiles all rules
of one table into a single aggregate, so each table is scanned once for all
its checks, and uniqueness rules become one grouped count each. The report
is a DataFrame with one row per rule, in declared order; ``assert_quality``
raises for the first failing rule.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starfold.schema import WAREHOUSE


@dataclass(frozen=True)
class Rule:
    table: str
    column: str
    kind: str            # not_empty | unique | not_null | not_blank | range
    low: float | None = None
    high: float | None = None


NOT_EMPTY, UNIQUE, NOT_NULL, NOT_BLANK, RANGE = "not_empty", "unique", "not_null", "not_blank", "range"

# The warehouse's declared checks, in the order they run.
DECLARED_RULES: tuple[Rule, ...] = (
    Rule("fact_review", "*", NOT_EMPTY), Rule("fact_checkin", "*", NOT_EMPTY),
    Rule("fact_tip", "*", NOT_EMPTY), Rule("fact_business_category", "*", NOT_EMPTY),
    Rule("dim_business", "*", NOT_EMPTY), Rule("dim_user", "*", NOT_EMPTY),
    Rule("dim_user", "user_id", UNIQUE), Rule("dim_user", "name", NOT_BLANK),
    Rule("dim_user", "user_id", NOT_NULL), Rule("dim_business", "business_id", NOT_NULL),
    Rule("dim_business", "name", NOT_BLANK),
    Rule("fact_review", "review_id", UNIQUE), Rule("fact_review", "review_id", NOT_BLANK),
    Rule("fact_review", "user_id", NOT_BLANK), Rule("fact_review", "business_id", NOT_BLANK),
    Rule("fact_review", "text", NOT_BLANK), Rule("fact_review", "stars", RANGE, 1, 5),
    Rule("fact_business_category", "category", NOT_BLANK),
    Rule("fact_business_category", "business_id", NOT_BLANK),
    Rule("fact_tip", "user_id", NOT_BLANK), Rule("fact_tip", "business_id", NOT_BLANK),
    Rule("fact_tip", "text", NOT_BLANK),
    Rule("fact_checkin", "business_id", NOT_BLANK), Rule("fact_checkin", "timestamp", NOT_BLANK),
    Rule("fact_friend", "user_id", NOT_BLANK), Rule("fact_friend", "friend_id", NOT_BLANK),
)


def violation_count(rule: Rule) -> Column:
    """Aggregate expression counting the rows (or emptiness) that break a row-level rule."""
    if rule.kind == NOT_EMPTY:
        return F.when(F.count(F.lit(1)) == 0, F.lit(1)).otherwise(F.lit(0)).cast("bigint")
    c = F.col(rule.column)
    if rule.kind == NOT_NULL:
        bad = c.isNull()
    elif rule.kind == NOT_BLANK:
        bad = F.coalesce(F.trim(c.cast("string")), F.lit("")) == ""
    elif rule.kind == RANGE:
        bad = (c < F.lit(rule.low)) | (c > F.lit(rule.high))
    else:
        raise ValueError(f"not a row-level rule: {rule.kind}")
    return F.count_if(bad).cast("bigint")


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Number of key values held by more than one row; NULL counts as a value."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
            .agg(F.count(F.lit(1)).cast("bigint").alias("violations")))


def quality_report(tables: Callable[[str], DataFrame], rules: tuple[Rule, ...] = DECLARED_RULES) -> DataFrame:
    """One row per rule: table_name, column_name, rule, violations, passed.

    ``tables`` maps a table name to its DataFrame. Row-level rules of one
    table share one aggregate; each uniqueness rule is one grouped count.
    """
    parts = []
    by_table: dict[str, list[tuple[int, Rule]]] = {}
    for i, r in enumerate(rules):
        if r.kind == UNIQUE:
            v = repeated_keys(tables(r.table), r.column)
            parts.append(v.select(F.lit(i).alias("_order"), F.lit(r.table).alias("table_name"),
                                  F.lit(r.column).alias("column_name"), F.lit(r.kind).alias("rule"),
                                  "violations"))
        else:
            by_table.setdefault(r.table, []).append((i, r))
    for table, trs in by_table.items():
        agg = tables(table).agg(*[violation_count(r).alias(f"v{i}") for i, r in trs])
        rows = [F.struct(F.lit(i).alias("_order"), F.lit(r.table).alias("table_name"),
                         F.lit(r.column).alias("column_name"), F.lit(r.kind).alias("rule"),
                         F.col(f"v{i}").alias("violations")) for i, r in trs]
        parts.append(agg.select(F.inline(F.array(*rows))))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return (report.withColumn("passed", F.col("violations") == 0)
            .orderBy("_order").drop("_order"))


def assert_quality(report: DataFrame) -> None:
    """Raise ValueError for the first failed rule, in declared order."""
    for row in report.collect():
        if not row["passed"]:
            raise ValueError(f"quality check failed: {row['table_name']}.{row['column_name']} "
                             f"{row['rule']} ({row['violations']} violations)")


def check_sql_scalar(spark: SparkSession, sql: str, expected: Any) -> None:
    """Run any SQL and compare the first column of its first row with ``expected``.

    No result row, or a different value, raises ValueError; a query error propagates.
    """
    row = spark.sql(sql).first()
    if row is None:
        raise ValueError(f"check returned no rows: {sql}")
    if row[0] != expected:
        raise ValueError(f"check returned {row[0]!r}, expected {expected!r}: {sql}")


def key_constraints() -> list[tuple[str, str, str | None, str | None]]:
    """(table, column, parent table, parent column) for every declared key; parent None for a primary key."""
    out: list[tuple[str, str, str | None, str | None]] = []
    for name in ("dim_date", "dim_user", "dim_business", "fact_review"):
        out.append((name, WAREHOUSE[name].primary_key, None, None))
    for spec in WAREHOUSE.values():
        for column, parent, parent_col in spec.foreign_keys:
            out.append((spec.name, column, parent, parent_col))
    return out


def check_keys(tables: Callable[[str], DataFrame]) -> DataFrame:
    """Audit declared primary and foreign keys, which loads do not enforce.

    Primary key: key values held by more than one row. Foreign key: child
    rows whose non-NULL value matches no parent key. Child rows are counted
    per value first, so that a left anti join meets each value once.
    """
    parts = []
    for i, (table, column, parent, parent_col) in enumerate(key_constraints()):
        if parent is None:
            name = f"{table}.{column}"
            v = repeated_keys(tables(table), column)
        else:
            name = f"{table}.{column}->{parent}"
            child = (tables(table).select(F.col(column).alias("_k")).where(F.col("_k").isNotNull())
                     .groupBy("_k").agg(F.count(F.lit(1)).alias("_n")))
            keys = tables(parent).select(F.col(parent_col).alias("_k")).distinct()
            v = (child.join(keys, "_k", "left_anti")
                 .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("violations")))
        parts.append(v.select(F.lit(i).alias("_order"), F.lit(name).alias("constraint"), "violations"))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.orderBy("_order").drop("_order")
