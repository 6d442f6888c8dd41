"""Raw JSON feed lines: validation reasons, case-insensitive conforming and schema inference."""

import pytest

from starfold.plans import feed_jobs
from starfold.plans import reference_sql as R
from starfold.sources import json_lines
from tests.conftest import data_dir
from tests.frames import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_validation_matches_duckdb(spark, folder):
    src = data_dir(folder)
    assert_same(feed_jobs.validate_feed_lines(spark, src), duck(src, R.BAD_FEED_LINES), "validate")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_conformed_reviews_match_duckdb(spark, folder):
    src = data_dir(folder)
    assert_same(feed_jobs.conform_feed_lines(spark, src), duck(src, R.CONFORMED_REVIEW_LINES), "conform")


def test_each_reason_on_built_lines(spark):
    # made-up lines, one per rule, plus good lines with odd key case and string numbers
    rows = [
        (1, "review", '{"review_id":"r1","user_id":"u1","business_id":"b1","stars":"4.0","date":"2019-02-28 10:00:00"}'),
        (2, "review", '{"review_id":"r2","user_id":"u1","business_id":"b1","date":"2019-02-29 10:00:00"}'),
        (3, "review", '{"review_id":"r3","user_id":"u1"'),
        (4, "review", "   "),
        (5, "review", "null"),
        (6, "checkin", "[]"),
        (7, "checkin", '{"business_id":"b1","date":"2010-01-01 00:00:00, ","DATE":"x"}'),
        (8, "checkin", '{"business_id":"b1","date":""}'),
        (9, "checkin", '{"business_id":"b1","date":"2010-01-01 00:00:00, 2010-01-02 00:00:00"}'),
        (10, "tip", '{"USER_ID":"u1","text":"hi"}'),
        (11, "user", '{"user_id":"u2","member_since":"2020/01/05 10:00"}'),
        (12, "review", '{"Review_Id":"r4","USER_ID":"u1","business_id":"b1","STARS":5,"useful":"2.5",'
                       '"text":"jalape\\u00f1o","date":" 2020-01-05 10:00:00","extra":{"k":[1]}}'),
    ]
    df = spark.createDataFrame(rows, "line_id bigint, feed string, line string")
    got = {r.line_id: r.reason for r in json_lines.validate_feed_lines(df).collect()}
    assert got == {2: "bad_time", 3: "not_object", 4: "not_object", 5: "not_object", 6: "not_object",
                   7: "duplicate_key", 8: "bad_time", 10: "missing_id", 11: "bad_time"}
    conformed = {r.line_id: r for r in json_lines.conform_review_lines(df).collect()}
    assert set(conformed) == {1, 12}
    r = conformed[12]
    assert (r.review_id, r.user_id, r.stars, r.useful, r.text) == ("r4", "u1", 5.0, 3, "jalapeño")
    assert str(r.date) == "2020-01-05 10:00:00"
    assert conformed[1].stars == 4.0


def test_inferred_schema_lists_fields_per_feed(spark):
    out = {(r.feed, r.field): r.data_type for r in feed_jobs.infer_feed_schema(spark, data_dir("sf0.01")).collect()}
    assert out[("review", "review_id")] == "STRING"
    assert ("business", "attributes") in out
    assert {f for f, _ in out} == {"review", "user", "business", "tip", "checkin"}


def test_every_json_feed_conforms_to_its_staging_columns(spark):
    from starfold.schema import STAGING
    src = data_dir("odd")
    lines = feed_jobs.read_feed(spark, src, "feed_lines")
    good = json_lines.good_lines(lines).groupBy("feed").count().collect()
    counts = {r.feed: r["count"] for r in good}
    for feed, table in json_lines.STAGING_OF_FEED.items():
        out = json_lines.conform_lines(lines, feed)
        assert out.columns == ["line_id"] + STAGING[table].column_names
        assert out.count() == counts.get(feed, 0)


def test_business_line_with_boolean_and_string_numbers(spark):
    # a made-up business line: keys in odd case, is_open as a boolean, numbers as strings
    line = ('{"Business_Id":"b1","NAME":"  ","is_open":true,"latitude":"35.5","review_count":"7.5",'
            '"stars":4,"state":"ABCD","attributes":{"WiFi":"free"}}')
    df = spark.createDataFrame([(1, "business", line)], "line_id bigint, feed string, line string")
    r = json_lines.conform_lines(df, "business").first()
    assert (r.business_id, r.name, r.is_open, r.latitude, r.review_count, r.stars, r.state) == \
        ("b1", None, True, 35.5, 8, 4.0, "ABC")


def test_only_one_whole_object_per_line_passes(spark):
    # made-up lines: text after the object, two objects, a surplus brace and single quotes
    good = '{"user_id": "u", "member_since": null}'
    lines = [good, good + " x", good + good, good + "}", good.replace('"', "'"), good + ",", "[" + good + "]", "null", ""]
    df = spark.createDataFrame([(i, "user", x) for i, x in enumerate(lines)], "line_id long, feed string, line string")
    got = {r.line_id: r.reason for r in json_lines.validate_feed_lines(df).collect()}
    assert got == {i: "not_object" for i in range(1, len(lines))}
