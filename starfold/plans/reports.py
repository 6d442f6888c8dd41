"""Report jobs over the warehouse, computed straight from a folder of raw feeds.

Each function reads the feeds it needs from ``source_dir``, applies the
staging and load rules lazily (``Feeds``), and returns the report as a
DataFrame. Parameters default to the values the reports are usually run with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starfold.operators import analytics as A
from starfold.plans.inputs import Feeds


def rating_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.rating_distribution(Feeds(spark, source_dir).loaded("fact_review"))


def business_rating_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.business_rating_distribution(Feeds(spark, source_dir).loaded("dim_business"))


def businesses_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.businesses_by_category(Feeds(spark, source_dir).loaded("fact_business_category"))


def businesses_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.businesses_by_city(Feeds(spark, source_dir).loaded("dim_business"))


def businesses_by_state_city(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.businesses_by_state_city(Feeds(spark, source_dir).loaded("dim_business"))


def top_businesses_in_city(spark: SparkSession, source_dir: str, city: str = "Orvale",
                           k: int = 10, min_reviews: int = 0) -> DataFrame:
    return A.top_businesses_in_city(Feeds(spark, source_dir).loaded("dim_business"), city, k, min_reviews)


def review_count_over_time(spark: SparkSession, source_dir: str,
                           business_id: str | None = None) -> DataFrame:
    facts = Feeds(spark, source_dir).loaded("fact_review")
    business_id = business_id or A.busiest_business(facts)
    return A.review_count_over_time(facts, business_id)


def satisfaction_over_time(spark: SparkSession, source_dir: str,
                           business_id: str | None = None) -> DataFrame:
    facts = Feeds(spark, source_dir).loaded("fact_review")
    business_id = business_id or A.busiest_business(facts)
    return A.satisfaction_over_time(facts, business_id)


def top_businesses_by_location(spark: SparkSession, source_dir: str, lat: float = 35.40,
                               lon: float = -111.90, radius_km: float = 5.0, k: int = 10) -> DataFrame:
    return A.top_businesses_by_location(Feeds(spark, source_dir).loaded("dim_business"),
                                        lat, lon, radius_km, k)


def top_businesses_in_category(spark: SparkSession, source_dir: str, category: str | None = None,
                               k: int = 10) -> DataFrame:
    f = Feeds(spark, source_dir)
    return A.top_businesses_in_category(f.loaded("fact_business_category"), f.loaded("dim_business"),
                                        category, k)


def top_users_by_review_count(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return A.top_users_by_review_count(Feeds(spark, source_dir).loaded("dim_user"), k)


def checkins_by_date(spark: SparkSession, source_dir: str, business_id: str | None = None) -> DataFrame:
    return A.checkins_by_date(Feeds(spark, source_dir).loaded("fact_checkin"), business_id)


def checkins_by_hour(spark: SparkSession, source_dir: str, city: str = "Orvale",
                     year_from: int = 2018, year_to: int = 2020) -> DataFrame:
    f = Feeds(spark, source_dir)
    return A.checkins_by_hour(f.loaded("fact_checkin"), f.loaded("dim_business"), city, year_from, year_to)


def checkins_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.checkins_by_weekday(Feeds(spark, source_dir).loaded("fact_checkin"))


def checkin_weekday_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.checkin_weekday_hour(Feeds(spark, source_dir).loaded("fact_checkin"))


def checkins_rolling_7day(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.checkins_rolling_7day(Feeds(spark, source_dir).loaded("fact_checkin"))


def review_trend_all_businesses(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.review_trend_all_businesses(Feeds(spark, source_dir).loaded("fact_review"))


def monthly_rating_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Feeds(spark, source_dir)
    return A.monthly_rating_by_city(f.loaded("fact_review"), f.loaded("dim_business"))


def top_categories_per_city(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    f = Feeds(spark, source_dir)
    return A.top_categories_per_city(f.loaded("fact_business_category"), f.loaded("dim_business"), k)


def category_cooccurrence(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.category_cooccurrence(Feeds(spark, source_dir).loaded("fact_business_category"))


def business_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Feeds(spark, source_dir)
    return A.business_scorecard(f.loaded("dim_business"), f.loaded("fact_review"), f.loaded("fact_tip"),
                                f.loaded("fact_checkin"), f.loaded("fact_business_category"))


def stated_vs_counted_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Feeds(spark, source_dir)
    return A.stated_vs_counted_reviews(f.loaded("dim_business"), f.raw("reviews"))


def user_activity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Feeds(spark, source_dir)
    return A.user_activity_summary(f.loaded("dim_user"), f.loaded("fact_review"), f.loaded("fact_tip"),
                                   f.loaded("fact_friend"))


def user_cohort_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Feeds(spark, source_dir)
    return A.user_cohort_activity(f.loaded("dim_user"), f.loaded("fact_review"))


def open_share_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Feeds(spark, source_dir)
    return A.open_share_by_category(f.loaded("fact_business_category"), f.loaded("dim_business"))


def city_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.city_name_variants(Feeds(spark, source_dir).loaded("dim_business"))


def dedupe_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.dedupe_reviews(Feeds(spark, source_dir).raw("reviews"))


def duplicate_keys_report(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Feeds(spark, source_dir)
    return A.duplicate_keys_report({"businesses": (f.raw("businesses"), "business_id"),
                                    "reviewers": (f.raw("reviewers"), "user_id"),
                                    "reviews": (f.raw("reviews"), "review_id")})


def friend_degree_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.friend_degree_distribution(Feeds(spark, source_dir).loaded("fact_friend"))


def orphan_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Feeds(spark, source_dir)
    return A.orphan_reviews(f.loaded("fact_review"), f.loaded("dim_user"), f.loaded("dim_business"))


def tips_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.tips_by_month(Feeds(spark, source_dir).staged("staging_tips"))


def approx_distinct_reviewers(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.approx_distinct_reviewers(Feeds(spark, source_dir).loaded("fact_review"))


def approx_review_length_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.approx_review_length_quantiles(Feeds(spark, source_dir).loaded("fact_review"))


def review_star_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews with their user, business and day; the calendar needs no more years than the reviews have."""
    f = Feeds(spark, source_dir)
    days = f.loaded("dim_date") if f.warehouse else f.calendar_of(("staging_reviews", "date"))
    return A.review_star_join(f.loaded("fact_review"), f.loaded("dim_user"), f.loaded("dim_business"), days)


def category_rating_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per category: businesses, mean stated stars, review volume and mean review stars."""
    f = Feeds(spark, source_dir)
    return A.category_rating_summary(f.loaded("fact_business_category"), f.loaded("dim_business"),
                                     f.loaded("fact_review"))


def monthly_business_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.monthly_business_trends(Feeds(spark, source_dir).loaded("fact_review"))


def friend_led_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Feeds(spark, source_dir)
    return A.friend_led_reviews(f.loaded("fact_review"), f.loaded("fact_friend"))


def category_keywords(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    f = Feeds(spark, source_dir)
    return A.category_keywords(f.loaded("fact_review"), f.loaded("fact_business_category"), k)


def nearest_competitors(spark: SparkSession, source_dir: str) -> DataFrame:
    f = Feeds(spark, source_dir)
    return A.nearest_competitors(f.loaded("dim_business"), f.loaded("fact_business_category"))
