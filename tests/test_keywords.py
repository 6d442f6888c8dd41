"""Words of each category: odd reviews count as they should, and every text is split into words once."""

from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from starfold.operators.analytics import category_keywords

# made-up reviews: one twice, one without text, two without a business, one of a business without a category
REVIEWS = [("b1", "Fresh fresh noodles"), ("b1", "Fresh fresh noodles"), ("b1", None), ("b2", "noodles, cold"), ("b2", ""),
           (None, "cold noodles"), (None, "parking"), ("b3", "cold parking")]
CATEGORIES = [("Food", "b1"), ("Food", "b1"), ("Food", "b2"), ("Bars", "b2"), ("Bars", None), ("Parks", "b9"), (None, "b1")]


@pytest.fixture(scope="module")
def keywords(spark):
    return category_keywords(spark.createDataFrame(REVIEWS, "business_id string, text string"),
                             spark.createDataFrame(CATEGORIES, "category string, business_id string"))


def test_odd_reviews_count(keywords):
    words = [(b, set((text or "").lower().replace(",", "").split())) for b, text in REVIEWS]
    everywhere = Counter(w for _, some in words for w in some)
    members = defaultdict(set)
    for category, business in CATEGORIES:
        if category and business:
            members[category].add(business)
    expected = set()
    for category, businesses in members.items():
        own = [some for b, some in words if b in businesses]
        counts = Counter(w for some in own for w in some)
        excess = {w: Fraction(n, len(own)) - Fraction(everywhere[w], len(REVIEWS)) for w, n in counts.items()}
        best = sorted((w for w in excess if excess[w] > 0), key=lambda w: (-excess[w], w))[:10]
        expected |= {(category, i, w, counts[w], round(float(excess[w]), 9)) for i, w in enumerate(best, 1)}
    got = [(r.category, r["rank"], r.word, r.n_reviews, round(r.excess, 9)) for r in keywords.collect()]
    assert len(got) == len(expected) and set(got) == expected and {"Food", "Bars"} == {r[0] for r in got}


def test_texts_are_split_once(keywords):
    keywords.collect()
    plan = keywords._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("Generate explode(array_distinct(") == 1
