"""Plan shape: un-nesting and staging stay in one stage and in the JVM; filters reach the scan."""

import pytest

from starfold.operators import model, unnest
from starfold.plans.inputs import Feeds
from tests.conftest import data_dir


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def feeds(spark):
    return Feeds(spark, data_dir("sf0.01"))


def test_unnest_and_category_split_do_not_shuffle(feeds):
    for df in (unnest.unnest_checkins(feeds.raw("checkins")), unnest.unnest_friends(feeds.raw("reviewers")),
               model.explode_categories(feeds.staged("staging_businesses"))):
        plan = physical(df)
        assert "Exchange" not in plan and "Generate" in plan


def test_staging_and_model_run_without_python(feeds):
    for table in ("staging_businesses", "staging_users", "staging_reviews", "staging_tips",
                  "staging_checkins", "staging_friends"):
        assert "EvalPython" not in physical(feeds.staged(table))
    for table in ("dim_user", "dim_business", "fact_review", "fact_business_category", "fact_checkin",
                  "fact_tip", "fact_friend"):
        plan = physical(feeds.loaded(table))
        assert "EvalPython" not in plan and "Exchange" not in plan


def test_scan_reads_only_needed_columns(feeds):
    from pyspark.sql import functions as F
    plan = physical(feeds.raw("reviews").where(F.col("stars") > 4).select("review_id"))
    assert "PushedFilters: [IsNotNull(stars), GreaterThan(stars,4.0)]" in plan
    assert "ReadSchema: struct<review_id:string,stars:float>" in plan
