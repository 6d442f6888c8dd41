"""Streaming loads equal their batch counterparts and survive restarts without loss or duplicates."""

from pyspark.sql import functions as F

from starfold.plans import reference_sql as R
from starfold.plans import stream_jobs
from starfold.session import new_work_dir
from starfold.sources.feeds import read_feed
from starfold.streaming import ingest
from tests.conftest import data_dir
from tests.frames import assert_same, canon_rows, duck


def test_tip_stream_equals_tip_fact(spark):
    src = data_dir("odd")
    assert_same(stream_jobs.stream_tip_load(spark, src), duck(src, R.LOADED_FACT_TIP), "tips")


def test_feed_stream_quarantine_equals_validation(spark):
    src = data_dir("odd")
    assert_same(stream_jobs.stream_feed_validation(spark, src), duck(src, R.BAD_FEED_LINES), "feed")


def test_daily_counts_equal_batch(spark):
    src = data_dir("odd")
    assert_same(stream_jobs.stream_daily_review_counts(spark, src), duck(src, R.DISTINCT_REVIEWS_PER_DAY), "daily")


def test_review_stream_keeps_one_fact_row_per_id(spark):
    src = data_dir("odd")
    got = stream_jobs.stream_reviews_dedup(spark, src).collect()
    _, facts = duck(src, R.LOADED_FACT_REVIEW)
    ids = {r[0] for r in facts}
    assert len(got) == len({r.review_id for r in got}) == len(ids)
    fact_rows = canon_rows(facts)
    assert all(canon_rows([tuple(r)]).keys() <= fact_rows.keys() for r in got)


def _batches(feed_df, n):
    """Split given rows into ``n`` batches; a few rows go into two batches, as repeats across batches."""
    tagged = feed_df.withColumn("_b", F.abs(F.xxhash64(*feed_df.columns)) % n)
    repeats = tagged.where(F.col("_b") == 0).limit(20).withColumn("_b", F.lit(n - 1))
    everything = tagged.unionByName(repeats)
    return [everything.where(F.col("_b") == b).drop("_b") for b in range(n)]


def test_review_stream_restarts_without_loss_or_duplicates(spark):
    src = data_dir("odd")
    reviews = read_feed(spark, src, "reviews")
    landing = new_work_dir(spark, "stream-input")
    batches = _batches(reviews, 3)
    paths = ingest.StreamPaths(new_work_dir(spark, "stream-state"))
    source = ingest.StreamSource(landing, "reviews")
    for batch in batches:
        # new files land in the folder; each restart picks up only those
        batch.coalesce(1).write.mode("append").parquet(landing)
        out = ingest.reviews_dedup(spark, source, paths)
    ids = [r.review_id for r in out.collect()]
    assert len(ids) == len(set(ids))
    _, facts = duck(src, R.LOADED_FACT_REVIEW)
    assert set(ids) == {r[0] for r in facts}
    assert sum(b.count() for b in batches) > reviews.count()


def test_tip_stream_restart_adds_nothing(spark):
    src = data_dir("odd")
    paths = ingest.StreamPaths(new_work_dir(spark, "tips-state"))
    first = canon_rows(stream_jobs.stream_tip_load(spark, src, paths.root).collect())
    second = canon_rows(stream_jobs.stream_tip_load(spark, src, paths.root).collect())
    assert first == second


def test_daily_counts_survive_restarts_with_late_rows(spark):
    src = data_dir("odd")
    reviews = read_feed(spark, src, "reviews")
    # later batches carry older days and repeats of rows already counted
    ordered = reviews.withColumn("_d", F.trim("date")).orderBy(F.desc("_d")).drop("_d")
    batches = _batches(ordered, 3)
    landing = new_work_dir(spark, "daily-input")
    paths = ingest.StreamPaths(new_work_dir(spark, "daily-state"))
    for batch in batches:
        batch.coalesce(1).write.mode("append").parquet(landing)
        out = ingest.daily_review_counts(spark, ingest.StreamSource(landing, "reviews"), paths)
    assert_same(out, duck(src, R.DISTINCT_REVIEWS_PER_DAY), "daily after restarts")
