"""Approximate reports stay within their stated error of the exact values."""

from collections import defaultdict

import pytest

from starfold.plans import reference_sql as R
from starfold.plans import reports
from tests.conftest import data_dir
from tests.frames import duck


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_distinct_reviewers_within_five_percent(spark, folder):
    src = data_dir(folder)
    _, exact = duck(src, R._with("SELECT business_id, count(DISTINCT user_id) FROM fact_review GROUP BY 1"))
    exact = dict(exact)
    got = {r.business_id: r.n_reviewers for r in reports.approx_distinct_reviewers(spark, src).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[b] - exact[b]) <= 0.05 * exact[b] for b in exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_length_quantiles_within_one_percent_rank(spark, folder):
    src = data_dir(folder)
    _, rows = duck(src, R._with("SELECT stars, length(text) FROM fact_review WHERE stars BETWEEN 1 AND 5"))
    lengths = defaultdict(list)
    for stars, n in rows:
        lengths[stars].append(n)
    got = {r.stars: r for r in reports.approx_review_length_quantiles(spark, src).collect()}
    assert set(got) == set(lengths)
    for stars, values in lengths.items():
        n = len(values)
        assert got[stars].n_reviews == n
        for q, v in ((0.5, got[stars].p50), (0.9, got[stars].p90)):
            assert v in values
            assert sum(x <= v for x in values) >= (q - 0.01) * n
            assert sum(x < v for x in values) <= (q + 0.01) * n
