"""Held-out quality of the learned models, and the exact id indexing they rely on."""

from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F

from starfold.operators import learning
from starfold.plans import text_jobs
from starfold.plans.inputs import Feeds
from tests.conftest import data_dir


def roc_auc(pos, neg):
    negs = sorted(neg)
    wins = sum(bisect_left(negs, x) + 0.5 * (bisect_right(negs, x) - bisect_left(negs, x)) for x in pos)
    return wins / (len(pos) * len(neg))


def test_classifier_scores_every_held_out_row_with_auc_above_075(spark):
    src = data_dir("sf0.01")
    facts = Feeds(spark, src).loaded("fact_review")
    test_rows = (facts.where(F.col("stars").between(1, 5) & (F.coalesce(F.trim("text"), F.lit("")) != "")
                             & F.col("review_id").rlike("^[A-H]")))
    scores = text_jobs.review_star_classifier(spark, src)
    assert scores.count() == test_rows.count()
    labels = test_rows.select("review_id", (F.col("stars") >= 4).alias("y")).dropDuplicates(["review_id"])
    rows = scores.join(labels, "review_id").collect()
    assert all(0.0 <= r.p_positive <= 1.0 for r in rows)
    auc = roc_auc([r.p_positive for r in rows if r.y], [r.p_positive for r in rows if not r.y])
    assert auc >= 0.75


def test_factorization_beats_the_mean_by_five_percent(spark):
    src = data_dir("sf0.01")
    facts = Feeds(spark, src).loaded("fact_review").where(F.col("stars").between(1, 5))
    train = facts.where(~F.col("review_id").rlike("^[A-H]"))
    test = facts.where(F.col("review_id").rlike("^[A-H]"))
    pred = text_jobs.rating_matrix_factorization(spark, src)
    assert pred.count() == test.count()
    mu = train.agg(F.avg("stars")).first()[0]
    known = (pred.join(test.select("review_id", "user_id", "business_id", "stars"),
                       ["review_id", "user_id", "business_id"])
             .join(train.select("user_id").distinct(), "user_id", "left_semi")
             .join(train.select("business_id").distinct(), "business_id", "left_semi"))
    r = known.agg(F.sqrt(F.avg((F.col("predicted") - F.col("stars")) ** 2)).alias("model"),
                  F.sqrt(F.avg((F.lit(mu) - F.col("stars")) ** 2)).alias("mean")).first()
    assert r.model <= 0.95 * r.mean
    assert pred.where(F.col("predicted").isNull()).count() == 0


def test_dense_index_is_a_bijection(spark):
    # made-up ids, with repeats and a NULL
    ids = [f"id{i % 37}" for i in range(200)] + [None]
    df = spark.createDataFrame([(i,) for i in ids], "user_id string")
    out = learning.dense_index(df, "user_id", buckets=8).collect()
    assert sorted(r.user_id_ix for r in out) == list(range(37))
    assert len({r.user_id for r in out}) == 37


def test_more_reviews_are_learned_from_in_more_tasks(spark):
    assert learning.spread(spark.range(0, 1_000_000, 1, 1)).rdd.getNumPartitions() == 50
