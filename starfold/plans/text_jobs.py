"""Jobs over review text: near-duplicate detection and star learning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starfold.operators import similarity
from starfold.plans.inputs import Feeds


def near_duplicate_reviews(spark: SparkSession, source_dir: str, threshold: float = 0.8) -> DataFrame:
    """Review pairs under different ids whose texts are nearly the same (shingle Jaccard >= threshold)."""
    facts = Feeds(spark, source_dir).loaded("fact_review").select("review_id", "text")
    return similarity.near_duplicates(facts, threshold=threshold)


def review_star_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability that each held-out review is positive (4-5 stars), learned from review text."""
    from starfold.operators import learning
    return learning.star_classifier(Feeds(spark, source_dir).loaded("fact_review"))


def rating_matrix_factorization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted stars for each held-out review from biases and latent factors of past ratings."""
    from starfold.operators import learning
    return learning.rating_predictions(Feeds(spark, source_dir).loaded("fact_review"))
