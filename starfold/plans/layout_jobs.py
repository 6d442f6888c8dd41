"""Layout jobs: the review fact rewritten for shuffle-free joins, for data skipping, or for lookups of single reviews."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfold.operators import analytics, layout
from starfold.operators.loading import Warehouse
from starfold.operators.numbering import kept
from starfold.plans.feed_jobs import conform_feed_lines
from starfold.plans.inputs import Feeds
from starfold.session import new_work_dir

CLUSTER_KEYS = ["review_id", "user_id", "business_id", "date_id"]


def bucket_fact_review(spark: SparkSession, source_dir: str, buckets: int | None = None,
                       warehouse: Warehouse | None = None) -> DataFrame:
    """Review fact and business dimension saved bucketed and sorted on business_id.

    Without ``buckets``, there are as many as the session has shuffle partitions.
    """
    f = Feeds(spark, source_dir)
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    wh = warehouse or Warehouse(spark)
    layout.write_bucketed(wh, f.loaded("dim_business"), "dim_business_bucketed", "business_id", buckets)
    return layout.write_bucketed(wh, f.loaded("fact_review"), "fact_review_bucketed", "business_id", buckets)


def cluster_fact_review(spark: SparkSession, source_dir: str, files: int = 256) -> DataFrame:
    """Review fact written as up to ``files`` files Z-ordered on review_id, user_id, business_id, date_id."""
    wh = Warehouse(spark)
    return layout.write_clustered(Feeds(spark, source_dir).loaded("fact_review"),
                                  os.path.join(wh.root, "fact_review_clustered"), CLUSTER_KEYS, files)


def reviews_to_look_up(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids worth a look in the loaded reviews: those given more than once, and those of newly arrived feed lines."""
    repeated = analytics.duplicate_keys_report({"reviews": (Feeds(spark, source_dir).raw("reviews"), "review_id")})
    arrived = conform_feed_lines(spark, source_dir).select("review_id")
    return repeated.select(F.col("key_value").alias("review_id")).unionByName(arrived)


def lookup_reviews(spark: SparkSession, source_dir: str, review_ids: DataFrame | None = None, cells: int = 256) -> DataFrame:
    """Fetch single reviews by id from the stored review fact, and say which ids it doesn't have.

    ``review_ids`` has a column review_id; by default it is ``reviews_to_look_up``.
    """
    work = new_work_dir(spark, "review-lookup")
    stored = layout.write_for_lookup(Feeds(spark, source_dir).loaded("fact_review"), f"{work}/reviews", "review_id", cells)
    wanted = review_ids if review_ids is not None else reviews_to_look_up(spark, source_dir)
    found = layout.lookup(stored, "review_id", cells, kept(wanted.select("review_id"), f"{work}/wanted"))
    return found.select("review_id", "found", *[c for c in found.columns if c not in ("review_id", "found")])
