"""Star-schema builders: staged rows -> dimension and fact rows.

Builders are projections (plus one explode for categories); none joins a
dimension, as facts keep unknown users and businesses. ``split_rejects``
enforces each warehouse table's contract: a row with NULL in a NOT NULL
column, or text longer than its column width, goes to a quarantine output
with the reason, instead of failing the load or silently entering the table.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starfold.functions.conform import date_key, round_half_away, split_items, to_midnight
from starfold.schema import MAX_CATEGORY_ITEMS, WAREHOUSE, Table

REASON = "reason"


def in_table_order(df: DataFrame, table: str | Table) -> DataFrame:
    """Select a table's columns by name, in table order, cast to the table's types."""
    spec = WAREHOUSE[table] if isinstance(table, str) else table
    return df.select(*[F.col(c.name).cast(c.type).alias(c.name) for c in spec.columns])


def reject_reason(table: str | Table) -> Column:
    """The first contract breach of a row, or NULL for a good row.

    'null:COLUMN' for the first NOT NULL column (table order) holding NULL,
    else 'too_long:COLUMN' for the first string longer than its width.
    """
    spec = WAREHOUSE[table] if isinstance(table, str) else table
    branches = [(F.col(c.name).isNull(), f"null:{c.name}") for c in spec.columns if not c.nullable]
    branches += [(F.length(c.name) > c.width, f"too_long:{c.name}")
                 for c in spec.columns if c.width is not None]
    if not branches:
        return F.lit(None).cast("string")
    expr = None
    for cond, label in branches:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def with_reject_reason(df: DataFrame, table: str) -> DataFrame:
    return in_table_order(df, table).withColumn(REASON, reject_reason(table))


def split_rejects(df: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """(good rows in table order, rejected rows with their reason)."""
    marked = with_reject_reason(df, table)
    good = marked.where(F.col(REASON).isNull()).drop(REASON)
    rejected = marked.where(F.col(REASON).isNotNull())
    return good, rejected


# ------------------------------------------------------------- dimensions

def user_row() -> list:
    """dim_user's columns over staged users: join day at midnight, its key, whole-number average stars."""
    return ["user_id", "name",
            to_midnight("member_since").alias("member_since"),
            date_key("member_since").alias("member_since_date_id"),
            "review_count", F.col("useful").alias("usefull"), "funny", "cool", "fans",
            round_half_away("average_stars", "int").alias("avg_stars")]


def build_dim_user(staging_users: DataFrame) -> DataFrame:
    """Candidate dim_user rows."""
    return in_table_order(staging_users.select(*user_row()), "dim_user")


def build_dim_business(staging_businesses: DataFrame) -> DataFrame:
    """Candidate dim_business rows: the staged columns without the category list."""
    return in_table_order(staging_businesses, "dim_business")


def calendar(spark: SparkSession, start: date, end: date) -> DataFrame:
    """dim_date rows, one per day from ``start`` to ``end`` inclusive.

    The day count is bounded by the span (366 rows per year), so this is small
    whatever the size of the facts.
    """
    n_days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    days = spark.range(0, n_days, numPartitions=1).select(d.alias("date"))
    return in_table_order(days.select(
        date_key("date").alias("date_id"), "date",
        F.dayofmonth("date").alias("day"),
        (F.floor((F.dayofmonth("date") - 1) / 7) + 1).alias("week"),
        F.weekday("date").alias("weekday"),
        F.month("date").alias("month"), F.quarter("date").alias("quarter"),
        F.year("date").alias("year")), "dim_date")


def calendar_span(*timed: tuple[DataFrame, str]) -> tuple[date, date] | None:
    """January 1 of the earliest year to December 31 of the latest year among the given times.

    The year columns of all inputs are unioned and reduced by one global
    aggregate with map-side partial aggregation: one job, and only two
    numbers reach the driver.
    """
    years = None
    for df, column in timed:
        y = df.select(F.year(column).alias("y"))
        years = y if years is None else years.unionByName(y)
    row = years.agg(F.min("y").alias("lo"), F.max("y").alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    return date(row["lo"], 1, 1), date(row["hi"], 12, 31)


# ------------------------------------------------------------- facts

def review_row() -> list:
    """fact_review's columns over staged reviews."""
    return ["review_id", "user_id", "business_id",
            round_half_away("stars", "smallint").alias("stars"),
            date_key("date").alias("date_id"), "text",
            F.col("useful").alias("usefull"), "funny", "cool"]


def build_fact_review(staging_reviews: DataFrame) -> DataFrame:
    return in_table_order(staging_reviews.select(*review_row()), "fact_review")


def explode_categories(staging_businesses: DataFrame, max_items: int | None = MAX_CATEGORY_ITEMS) -> DataFrame:
    """One (category, business_id) row per list item among the first ``max_items``.

    Items are trimmed of spaces on both ends; items that are then '' drop.
    Case, inner spaces and repeats are kept.
    """
    items = split_items("categories")
    if max_items is not None:
        items = F.slice(items, 1, max_items)
    return (staging_businesses
            .select("business_id", F.explode(items).alias("category"))
            .select(F.trim("category").alias("category"), "business_id")
            .where(F.col("category") != ""))


def build_fact_business_category(staging_businesses: DataFrame,
                                 max_items: int | None = MAX_CATEGORY_ITEMS) -> DataFrame:
    return in_table_order(explode_categories(staging_businesses, max_items), "fact_business_category")


def build_fact_checkin(staging_checkins: DataFrame) -> DataFrame:
    c = staging_checkins
    return in_table_order(c.select("business_id", F.col("date").alias("timestamp"),
                                   date_key("date").alias("date_id")), "fact_checkin")


def build_fact_tip(staging_tips: DataFrame) -> DataFrame:
    return in_table_order(staging_tips, "fact_tip")


def build_fact_friend(staging_friends: DataFrame) -> DataFrame:
    return in_table_order(staging_friends, "fact_friend")


BUILDERS = {
    "dim_user": ("staging_users", build_dim_user),
    "dim_business": ("staging_businesses", build_dim_business),
    "fact_review": ("staging_reviews", build_fact_review),
    "fact_business_category": ("staging_businesses", build_fact_business_category),
    "fact_checkin": ("staging_checkins", build_fact_checkin),
    "fact_tip": ("staging_tips", build_fact_tip),
    "fact_friend": ("staging_friends", build_fact_friend),
}
