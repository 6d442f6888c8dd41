"""Staging rules on small made-up rows, including the awkward ones."""

import pytest

from starfold.operators import staging
from starfold.schema import RAW_SCHEMAS


def raw(spark, feed, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS[feed])


def test_blank_text_becomes_null_but_empty_stays(spark):
    rows = [("b1", "  ", "", " a ", "ca", "1", 1.0, 2.0, 4.5, 3, 1, "\t\n"),
            ("b2", None, "x", None, "ABCD", "0" * 40, None, None, None, None, 0, None),
            ("b3", "n", None, None, None, None, None, None, None, None, None, "Food, Bars")]
    out = {r.business_id: r for r in staging.stage_businesses(raw(spark, "businesses", rows)).collect()}
    assert out["b1"].name is None and out["b1"].address == "" and out["b1"].city == " a "
    assert out["b1"].categories is None and out["b1"].is_open is True
    assert out["b2"].state == "ABC" and len(out["b2"].postal_code) == 32 and out["b2"].is_open is False
    assert out["b3"].is_open is None and out["b3"].categories == "Food, Bars"


def test_review_text_is_cut_by_characters(spark):
    # made-up text: 4999 letters then an emoji outside the basic plane, then more letters
    text = "a" * 4999 + "\U0001F600" + "bbb"
    rows = [("r1", "u1", "b1", 4.0, 1, 0, 0, text, "2019-02-28 10:00:00")]
    out = staging.stage_reviews(raw(spark, "reviews", rows)).first()
    assert len(out.text) == 5000 and out.text.endswith("\U0001F600")


def test_unparseable_join_time_fails_the_job(spark):
    rows = [("u1", "Ann", 3, "2021-02-29 00:00:00", 0, 0, 0, 0, 3.7, "None")]
    with pytest.raises(Exception, match="unparseable"):
        staging.stage_users(raw(spark, "reviewers", rows)).collect()


def test_spaces_around_times_are_trimmed(spark):
    rows = [("u1", "Ann", 3, " 2015-03-07 18:22:01 ", 0, 0, 0, 0, 3.7, "None"),
            ("u2", "Bo", 3, None, 0, 0, 0, 0, 2.5, None)]
    out = {r.user_id: r for r in staging.stage_users(raw(spark, "reviewers", rows)).collect()}
    assert str(out["u1"].member_since) == "2015-03-07 18:22:01"
    assert out["u2"].member_since is None and out["u2"].friends is None


def test_tip_text_is_never_cut(spark):
    rows = [("u1", "b1", "x" * 6000, "2020-01-01 00:00:00", 2)]
    assert len(staging.stage_tips(raw(spark, "tips", rows)).first().text) == 6000


def test_dimension_rounding_half_away_from_zero(spark):
    from starfold.operators import model
    rows = [(f"u{i}", "Ann", 1, "2015-03-07 18:22:01", 0, 0, 0, 0, s, None)
            for i, s in enumerate([3.7, 2.5, 2.49, None])]
    staged = staging.stage_users(raw(spark, "reviewers", rows))
    got = {r.user_id: (r.avg_stars, str(r.member_since), r.member_since_date_id)
           for r in model.build_dim_user(staged).collect()}
    assert got["u0"] == (4, "2015-03-07 00:00:00", 20150307)
    assert got["u1"][0] == 3 and got["u2"][0] == 2 and got["u3"][0] is None
