"""Jobs over the raw JSON feed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starfold.session import new_work_dir
from starfold.sources import json_lines
from starfold.sources.feeds import read_feed


def validate_feed_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Part the feed lines: bad ones go to a quarantine folder with their reason, good ones to a staging folder.

    Returns the quarantine as written.
    """
    lines, work = read_feed(spark, source_dir, "feed_lines"), new_work_dir(spark, "feed-lines")
    json_lines.validate_feed_lines(lines).write.parquet(f"{work}/quarantine")
    json_lines.good_lines(lines).select("line_id", "feed", "line").write.parquet(f"{work}/staging")
    return spark.read.parquet(f"{work}/quarantine")


def conform_feed_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Good review lines staged into the typed review columns, keys matched ignoring case."""
    return json_lines.conform_review_lines(read_feed(spark, source_dir, "feed_lines"))


def infer_feed_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inferred field names and types per feed."""
    return json_lines.infer_feed_schema(read_feed(spark, source_dir, "feed_lines"))
