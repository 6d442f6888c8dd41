"""Jobs that stage one feed, or load one warehouse table, from a folder of raw feeds.

The ``stage_*`` jobs replace a staging table and return it. The ``build_*`` jobs load
the table into a new warehouse (staging it first, quarantining rejected
rows, in the table's mode: dimensions replace, facts append) and return the
loaded table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starfold.plans.warehouse import load_one, stage_table


def stage_businesses(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_table(spark, source_dir, "staging_businesses")


def stage_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_table(spark, source_dir, "staging_users")


def stage_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_table(spark, source_dir, "staging_reviews")


def stage_tips(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_table(spark, source_dir, "staging_tips")


def build_dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_one(spark, source_dir, "dim_date")


def build_dim_user(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_one(spark, source_dir, "dim_user")


def build_dim_business(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_one(spark, source_dir, "dim_business")


def build_fact_review(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_one(spark, source_dir, "fact_review")


def build_fact_business_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_one(spark, source_dir, "fact_business_category")


def build_fact_checkin(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_one(spark, source_dir, "fact_checkin")


def build_fact_tip(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_one(spark, source_dir, "fact_tip")


def build_fact_friend(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_one(spark, source_dir, "fact_friend")
