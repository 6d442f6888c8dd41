"""Streaming jobs over a folder of feeds; each run keeps its state under a folder of its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starfold.session import new_work_dir
from starfold.streaming import ingest


def _paths(spark: SparkSession, state_dir: str | None, purpose: str) -> ingest.StreamPaths:
    return ingest.StreamPaths(state_dir or new_work_dir(spark, purpose))


def _source(source_dir: str, feed: str) -> ingest.StreamSource:
    """The feed's file in the folder, read as a stream source."""
    return ingest.StreamSource(source_dir, feed, files=f"{feed}.parquet")


def stream_reviews_dedup(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    return ingest.reviews_dedup(spark, _source(source_dir, "reviews"), _paths(spark, state_dir, "reviews-stream"))


def stream_daily_review_counts(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    return ingest.daily_review_counts(spark, _source(source_dir, "reviews"),
                                      _paths(spark, state_dir, "daily-counts-stream"))


def stream_tip_load(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    return ingest.tip_load(spark, _source(source_dir, "tips"), _paths(spark, state_dir, "tips-stream"))


def stream_feed_validation(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    return ingest.feed_validation(spark, _source(source_dir, "feed_lines"),
                                  _paths(spark, state_dir, "feed-lines-stream"))
