"""Estimated reviewers of any span of months against exact counts."""

from collections import defaultdict

import pytest

from starfold.operators import reviewers as R
from starfold.operators.loading import Warehouse
from starfold.plans import warehouse as W
from starfold.plans import warehouse_jobs as J
from tests.conftest import data_dir
from tests.frames import canon_rows


def people(wh):
    found = defaultdict(lambda: defaultdict(set))
    for r in wh.table("fact_review").select("business_id", "date_id", "user_id").collect():
        found[r.business_id][r.date_id // 10000 * 12 + r.date_id // 100 % 100 - 1].add(r.user_id)
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_spans_match_exact_counts(spark, folder):
    wh = Warehouse(spark)
    W.load_one(spark, data_dir(folder), "fact_review", wh)
    exact = people(wh)
    for months in (1, 12, 300):
        got = J.distinct_reviewers_by_span(spark, "no such folder", months, wh).collect()
        assert len(got) == sum(map(len, exact.values()))
        for r in got:
            end = r.period // 100 * 12 + r.period % 100 - 1
            seen = set().union(*[p for m, p in exact[r.business_id].items() if end - months < m <= end])
            assert r.n_reviewers == pytest.approx(len(seen), rel=0.05)
    stored = wh.table(R.SUMMARIES.name)
    for r in R.reviewers_between(stored, 201011, 201902).collect():
        seen = set().union(*[p for m, p in exact[r.business_id].items() if 2010 * 12 + 10 <= m <= 2019 * 12 + 1])
        assert r.n_reviewers == pytest.approx(len(seen), rel=0.05)


def test_a_new_month_leaves_the_others(spark):
    wh = Warehouse(spark)
    W.load_one(spark, data_dir("sf0.001"), "fact_review", wh)
    before = canon_rows(R.reviewers_up_to(R.store_summaries(wh), 1).collect())
    # a made-up review in a later month
    row = wh.table("fact_review").limit(1).toPandas().assign(date_id=20300115, business_id="new", user_id="someone")
    wh.append("fact_review", spark.createDataFrame(row, wh.table("fact_review").schema))
    assert canon_rows(R.reviewers_up_to(R.store_summaries(wh), 1).collect()) == before
    after = canon_rows(R.reviewers_up_to(R.store_summaries(wh, [203001]), 1).collect())
    assert after - before == canon_rows([("new", 203001, 1.0)]) and not before - after
