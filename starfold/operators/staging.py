"""Staging: conform each raw feed to its typed staging table.

Each function is one projection over its input: no shuffle, no Python, so it
fuses into the scan's whole-stage code. Repeated rows stay; de-duplication is
a separate, explicit job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfold.functions.conform import conform_text, cut, empty_as_null, parse_time_strict, trim_spaces
from starfold.schema import ID_WIDTH, POSTAL_WIDTH, STAGING, STATE_WIDTH, TEXT_WIDTH


def _in_order(df: DataFrame, table: str) -> DataFrame:
    spec = STAGING[table]
    return df.select(*[F.col(c.name).cast(c.type).alias(c.name) for c in spec.columns])


def business_columns(df: DataFrame) -> list:
    """Conformed business columns (staging rules), shared by feeds and daily deliveries."""
    return [
        conform_text("business_id", ID_WIDTH).alias("business_id"),
        conform_text("address").alias("address"),
        conform_text("categories").alias("categories"),
        conform_text("city").alias("city"),
        F.col("is_open").cast("boolean").alias("is_open"),
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
        conform_text("name").alias("name"),
        conform_text("postal_code", POSTAL_WIDTH).alias("postal_code"),
        F.col("review_count").cast("int").alias("review_count"),
        F.col("stars").cast("float").alias("stars"),
        conform_text("state", STATE_WIDTH).alias("state"),
    ]


def stage_businesses(businesses: DataFrame) -> DataFrame:
    """Business feed -> staging_businesses (12 columns)."""
    return _in_order(businesses.select(*business_columns(businesses)), "staging_businesses")


def user_columns(df: DataFrame) -> list:
    return [
        conform_text("user_id", ID_WIDTH).alias("user_id"),
        F.col("average_stars").cast("float").alias("average_stars"),
        F.col("cool").cast("int").alias("cool"),
        F.col("fans").cast("int").alias("fans"),
        conform_text("friends").alias("friends"),
        F.col("funny").cast("int").alias("funny"),
        conform_text("name").alias("name"),
        F.col("review_count").cast("int").alias("review_count"),
        F.col("useful").cast("int").alias("useful"),
        parse_time_strict(conform_text("member_since"), "member_since").alias("member_since"),
    ]


def stage_users(reviewers: DataFrame) -> DataFrame:
    """User feed -> staging_users (10 columns); an unparseable join time fails the job."""
    return _in_order(reviewers.select(*user_columns(reviewers)), "staging_users")


def review_columns(df: DataFrame) -> list:
    return [
        conform_text("review_id", ID_WIDTH).alias("review_id"),
        conform_text("user_id", ID_WIDTH).alias("user_id"),
        conform_text("business_id", ID_WIDTH).alias("business_id"),
        F.col("cool").cast("int").alias("cool"),
        parse_time_strict(conform_text("date"), "review date").alias("date"),
        F.col("funny").cast("int").alias("funny"),
        F.col("stars").cast("float").alias("stars"),
        conform_text("text", TEXT_WIDTH).alias("text"),
        F.col("useful").cast("int").alias("useful"),
    ]


def stage_reviews(reviews: DataFrame) -> DataFrame:
    """Review feed -> staging_reviews (9 columns); text is cut to 5000 characters."""
    return _in_order(reviews.select(*review_columns(reviews)), "staging_reviews")


def tip_columns(df: DataFrame) -> list:
    return [
        conform_text("business_id", ID_WIDTH).alias("business_id"),
        conform_text("user_id", ID_WIDTH).alias("user_id"),
        parse_time_strict(conform_text("date"), "tip date").alias("date"),
        conform_text("text").alias("text"),
        F.col("compliment_count").cast("smallint").alias("compliment_count"),
    ]


def stage_tips(tips: DataFrame) -> DataFrame:
    """Tip feed -> staging_tips (5 columns); tip text is never cut here."""
    return _in_order(tips.select(*tip_columns(tips)), "staging_tips")


def _trim_null_cut(c: str, width: int) -> F.Column:
    return cut(empty_as_null(trim_spaces(c)), width)


def stage_checkins(unnested: DataFrame) -> DataFrame:
    """Un-nested check-in rows -> staging_checkins.

    Values are trimmed of spaces and '' becomes NULL, so rows read back from
    the CSV hop and rows taken directly agree.
    """
    out = unnested.select(
        _trim_null_cut("business_id", ID_WIDTH).alias("business_id"),
        parse_time_strict(empty_as_null(trim_spaces("date")), "check-in time").alias("date"),
    )
    return _in_order(out, "staging_checkins")


def stage_friends(edges: DataFrame) -> DataFrame:
    """Un-nested friend edges -> staging_friends."""
    out = edges.select(_trim_null_cut("user_id", ID_WIDTH).alias("user_id"),
                       _trim_null_cut("friend_id", ID_WIDTH).alias("friend_id"))
    return _in_order(out, "staging_friends")


__all__ = ["stage_businesses", "stage_users", "stage_reviews", "stage_tips",
           "stage_checkins", "stage_friends", "business_columns", "user_columns", "review_columns", "tip_columns"]
