"""Business deliveries: upsert, history, resumable apply, day slices; compared with DuckDB and brute force."""

import pytest
from pyspark.sql import functions as F

from starfold.operators import changes
from starfold.plans import change_jobs
from starfold.plans import reference_sql as R
from starfold.session import new_work_dir
from starfold.sources.feeds import read_feed
from tests.conftest import data_dir
from tests.frames import assert_same, canon_rows, duck

CASES = {
    "upsert_business_updates": (change_jobs.upsert_business_updates, R.CURRENT_BUSINESSES),
    "business_history_scd2": (change_jobs.business_history_scd2, R.BUSINESS_VERSIONS),
    "resume_business_updates": (change_jobs.resume_business_updates, R.CURRENT_BUSINESSES),
    "load_delivery_slice": (change_jobs.load_delivery_slice, R.DELIVERY_SLICE),
    "load_reviews_for_day": (change_jobs.load_reviews_for_day, R.REVIEWS_OF_DAY),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, name, folder):
    job, sql = CASES[name]
    src = data_dir(folder)
    assert_same(job(spark, src), duck(src, sql), name)


def test_resume_after_stops_equals_one_pass(spark, monkeypatch):
    src = data_dir("sf0.01")
    base, updates = read_feed(spark, src, "businesses"), read_feed(spark, src, "business_updates")
    expected = canon_rows(changes.latest_businesses(base, updates).collect())
    root = new_work_dir(spark, "resume-test")
    changes.apply_deliveries_by_day(spark, base, updates, root, max_days=2)
    changes.apply_deliveries_by_day(spark, base, updates, root, max_days=1)

    # a stop in the middle of a day: the snapshot is written but the day is never recorded
    def stop_before_commit(*args, **kwargs):
        raise RuntimeError("stopped")
    monkeypatch.setattr(changes, "record_applied_day", stop_before_commit)
    with pytest.raises(RuntimeError):
        changes.apply_deliveries_by_day(spark, base, updates, root)
    monkeypatch.undo()
    final = changes.apply_deliveries_by_day(spark, base, updates, root)
    assert canon_rows(final.collect()) == expected
    ledger = changes.read_ledger(spark, root)
    n_days = updates.select("delivery_date").distinct().count()
    assert ledger.count() == n_days == ledger.select("delivery_date").distinct().count()


def test_merge_is_idempotent_and_order_free(spark):
    src = data_dir("odd")
    base, updates = read_feed(spark, src, "businesses"), read_feed(spark, src, "business_updates")
    once = changes.latest_businesses(base, updates)
    incoming = changes.as_current(changes.conform_deliveries(updates), "delivery_date")
    twice = changes.merge_current(once, incoming)
    assert canon_rows(once.collect()) == canon_rows(twice.collect())


def test_day_reload_touches_only_that_day(spark):
    """Into the fact of a full load: the day is as before, and so is every other day, also after a second reload."""
    from starfold.operators.loading import Warehouse
    from starfold.plans import warehouse as W
    src, wh = data_dir("sf0.001"), Warehouse(spark)
    columns = W.load_one(spark, src, "fact_review", wh).columns
    everything = canon_rows(wh.table("fact_review").collect())
    key = wh.table("fact_review").groupBy("date_id").count().orderBy(F.desc("count"), "date_id").first()["date_id"]
    day = f"{key // 10000}-{key // 100 % 100:02d}-{key % 100:02d}"
    for _ in range(2):
        assert change_jobs.load_reviews_for_day(spark, src, day, wh).count() > 0
        assert canon_rows(wh.table("fact_review").select(columns).collect()) == everything
    wh.overwrite_partition("fact_review", spark.createDataFrame([], wh.table("fact_review").schema), {"date_id": key})
    assert wh.table("fact_review").count() < sum(everything.values())
    change_jobs.load_reviews_for_day(spark, src, day, wh)
    assert canon_rows(wh.table("fact_review").select(columns).collect()) == everything
    wh.replace("fact_review", wh.table("fact_review").where(F.col("date_id") == key))
    assert wh.table("fact_review").select("date_id").distinct().count() == 1


def test_history_merged_by_day_equals_one_pass(spark):
    from starfold.operators.loading import Warehouse
    src, wh = data_dir("sf0.01"), Warehouse(spark)
    updates = read_feed(spark, src, "business_updates")
    days = [r[0] for r in updates.select("delivery_date").distinct().orderBy("delivery_date").limit(3).collect()]
    at_once = changes.merge_history(changes.open_history(read_feed(spark, src, "businesses")),
                                    updates.where(F.col("delivery_date").isin(days)))
    for day in [*days, days[0], days[2]]:  # two of them are delivered again
        history = change_jobs.business_history_scd2(spark, src, day, wh)
    assert history.where("version > 1").count() > 0
    assert canon_rows(history.collect()) == canon_rows(at_once.collect())
