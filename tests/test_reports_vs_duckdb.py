"""Every report that DuckDB can state is computed by both engines and compared."""

import pytest

from starfold.plans import model_jobs, reports
from starfold.plans import reference_sql as R
from tests.conftest import data_dir
from tests.frames import assert_same, duck

CASES = {
    "stage_businesses": (model_jobs.stage_businesses, R.STAGED_BUSINESSES),
    "stage_users": (model_jobs.stage_users, R.STAGED_USERS),
    "stage_reviews": (model_jobs.stage_reviews, R.STAGED_REVIEWS),
    "stage_tips": (model_jobs.stage_tips, R.STAGED_TIPS),
    "build_dim_date": (model_jobs.build_dim_date, R.CALENDAR),
    "build_dim_user": (model_jobs.build_dim_user, R.LOADED_DIM_USER),
    "build_dim_business": (model_jobs.build_dim_business, R.LOADED_DIM_BUSINESS),
    "build_fact_review": (model_jobs.build_fact_review, R.LOADED_FACT_REVIEW),
    "build_fact_business_category": (model_jobs.build_fact_business_category, R.LOADED_FACT_BUSINESS_CATEGORY),
    "build_fact_checkin": (model_jobs.build_fact_checkin, R.LOADED_FACT_CHECKIN),
    "build_fact_tip": (model_jobs.build_fact_tip, R.LOADED_FACT_TIP),
    "build_fact_friend": (model_jobs.build_fact_friend, R.LOADED_FACT_FRIEND),
    "rating_distribution": (reports.rating_distribution, R.REVIEWS_PER_STAR),
    "business_rating_distribution": (reports.business_rating_distribution, R.BUSINESSES_PER_RATING),
    "businesses_by_category": (reports.businesses_by_category, R.BUSINESSES_PER_CATEGORY),
    "businesses_by_city": (reports.businesses_by_city, R.BUSINESSES_PER_CITY),
    "businesses_by_state_city": (reports.businesses_by_state_city, R.BUSINESSES_PER_STATE_CITY),
    "top_businesses_in_city": (reports.top_businesses_in_city, R.BEST_IN_CITY),
    "review_count_over_time": (reports.review_count_over_time, R.YEARLY_REVIEWS_OF_BUSIEST),
    "satisfaction_over_time": (reports.satisfaction_over_time, R.YEARLY_STARS_OF_BUSIEST),
    "top_businesses_by_location": (reports.top_businesses_by_location, R.BEST_NEAR_POINT),
    "top_businesses_in_category": (reports.top_businesses_in_category, R.BEST_PER_CATEGORY),
    "top_users_by_review_count": (reports.top_users_by_review_count, R.TOP_USERS_BY_STATED_REVIEWS),
    "checkins_by_date": (reports.checkins_by_date, R.CHECKINS_PER_DAY),
    "checkins_by_hour": (reports.checkins_by_hour, R.CHECKINS_PER_HOUR_OF_CITY_BEST),
    "checkins_by_weekday": (reports.checkins_by_weekday, R.CHECKINS_PER_WEEKDAY),
    "checkin_weekday_hour": (reports.checkin_weekday_hour, R.CHECKIN_GRID),
    "checkins_rolling_7day": (reports.checkins_rolling_7day, R.CHECKINS_TRAILING_WEEK),
    "review_trend_all_businesses": (reports.review_trend_all_businesses, R.YEARLY_TREND_PER_BUSINESS),
    "monthly_rating_by_city": (reports.monthly_rating_by_city, R.MONTHLY_STARS_PER_CITY),
    "top_categories_per_city": (reports.top_categories_per_city, R.TOP_CATEGORIES_PER_CITY),
    "category_cooccurrence": (reports.category_cooccurrence, R.CATEGORY_PAIRS),
    "business_scorecard": (reports.business_scorecard, R.BUSINESS_SCORECARD),
    "stated_vs_counted_reviews": (reports.stated_vs_counted_reviews, R.STATED_VS_COUNTED),
    "user_activity_summary": (reports.user_activity_summary, R.USER_ACTIVITY),
    "user_cohort_activity": (reports.user_cohort_activity, R.COHORT_ACTIVITY),
    "open_share_by_category": (reports.open_share_by_category, R.OPEN_SHARE_PER_CATEGORY),
    "duplicate_keys_report": (reports.duplicate_keys_report, R.REPEATED_KEYS),
    "friend_degree_distribution": (reports.friend_degree_distribution, R.FRIEND_DEGREES),
    "orphan_reviews": (reports.orphan_reviews, R.ORPHANED_REVIEWS),
    "tips_by_month": (reports.tips_by_month, R.TIPS_PER_MONTH),
    "review_star_join": (reports.review_star_join, R.REVIEWS_WITH_DIMENSIONS),
    "category_rating_summary": (reports.category_rating_summary, R.CATEGORY_RATINGS),
    "monthly_business_trends": (reports.monthly_business_trends, R.MONTHLY_TREND_PER_BUSINESS),
    "friend_led_reviews": (reports.friend_led_reviews, R.REVIEWS_AFTER_FRIENDS),
    "category_keywords": (reports.category_keywords, R.WORDS_PER_CATEGORY),
    "nearest_competitors": (reports.nearest_competitors, R.NEAREST_OF_CATEGORY),
    "city_name_variants": (reports.city_name_variants, R.CITY_SPELLINGS),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, name, folder):
    job, sql = CASES[name]
    src = data_dir(folder)
    assert_same(job(spark, src), duck(src, sql), name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dedupe_counts_match_duckdb(spark, folder):
    src = data_dir(folder)
    got = reports.dedupe_reviews(spark, src).select("review_id", "n_copies", "n_versions")
    assert_same(got, duck(src, R.REVIEW_VERSIONS), "dedupe_reviews")
