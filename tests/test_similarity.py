"""Near-duplicate reviews against an exhaustive comparison of the same texts."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa

from starfold.operators import similarity
from starfold.plans import reference_sql as R
from starfold.plans import text_jobs
from tests.conftest import data_dir
from tests.frames import duck


def shingle_set(text):
    words = [w for w in re.split(r"\s+", text.lower()) if w]
    return {" ".join(words[i:i + 3]) for i in range(len(words) - 2)}


def exhaustive_pairs(rows, threshold):
    sets = defaultdict(list)
    for rid, text in {(r[0], r[5]) for r in rows if r[5] is not None}:
        s = shingle_set(text)
        if s:
            sets[rid].append(s)
    index = defaultdict(set)
    for rid, ss in sets.items():
        for s in ss:
            for g in s:
                index[g].add(rid)
    candidates = set()
    for ids in index.values():
        candidates.update(combinations(sorted(ids), 2))
    out = {}
    for a, b in candidates:
        best = max(len(x & y) / len(x | y) for x in sets[a] for y in sets[b])
        if best >= threshold:
            out[(a, b)] = best
    return out


def test_near_duplicates_match_exhaustive_search(spark):
    src = data_dir("sf0.01")
    _, rows = duck(src, R.LOADED_FACT_REVIEW)
    expected = exhaustive_pairs(rows, 0.8)
    got = {(r.review_a, r.review_b): r.similarity for r in text_jobs.near_duplicate_reviews(spark, src).collect()}
    assert all(abs(v - expected[k]) < 1e-9 for k, v in got.items())  # no pair below 0.8, exact values
    strong = [k for k, v in expected.items() if v >= 0.9]
    assert len(strong) > 0
    assert sum(k in got for k in strong) >= 0.95 * len(strong)


def test_shingles_of_short_and_odd_texts(spark):
    # made-up texts: too short, mixed whitespace and case
    df = spark.createDataFrame([("a", "one two"), ("b", "One\ttwo  THREE\nfour"), ("c", "   ")], "id string, t string")
    got = {r.id: sorted(r.sh) for r in df.select("id", similarity.shingles(df.t).alias("sh")).collect()}
    assert got == {"a": [], "b": ["one two three", "two three four"], "c": []}


def test_same_words_in_other_spacing_and_case_are_one_text(spark):
    # made-up reviews: copies, wide spaces, other case, one changed word at the end, too short, null
    text = " ".join(f"Mot{i} été" for i in range(12))
    rows = [("a", text), ("b", text), ("c", text.upper().replace(" ", "\u3000\u00a0")), ("d", text + "\n\tend"), ("e", "one two"), ("f", "one two"),
            ("g", None), ("h", None), ("a", "quite another text")]
    got = {(r.review_a, r.review_b): r.similarity
           for r in similarity.near_duplicates(spark.createDataFrame(rows, "review_id string, text string")).collect()}
    assert got == {("a", "b"): 1.0, ("a", "c"): 1.0, ("b", "c"): 1.0, ("a", "d"): 22 / 23, ("b", "d"): 22 / 23, ("c", "d"): 22 / 23}


def test_texts_that_only_open_alike_rarely_meet():
    """Their pairs grow with the square of the texts, so few of them may share a band."""
    rng = random.Random(3)
    texts = ["never again will i come back to " + " ".join(str(rng.random()) for _ in range(9)) for _ in range(1000)]
    batch = pa.record_batch({"id": [str(i) for i in range(1000)], "text_key": list(range(1000)), "text": texts})

    def meetings(*bands_and_rows):
        found = similarity.sign([batch], *bands_and_rows)
        sizes = Counter(band for signed in found for bands in signed["bands"].to_pylist() for band in bands)
        return sum(n * (n - 1) // 2 for n in sizes.values())

    assert 5 * meetings() < meetings(16, 4)
