"""Analytics over the loaded star schema.

Each function takes warehouse DataFrames (as read from the tables, or as
built lazily from feeds) and returns a small report. The plans aggregate
facts down to the grain they need *before* joining a dimension, so the
join moves pre-aggregated rows rather than raw facts; group-bys use Spark's
map-side partial aggregation, so one hot business or city adds at most one
row per map task to its reducer. Per-group top-k uses ``row_number`` with a
``<= k`` filter, which Spark plans as a partial ``WindowGroupLimit`` before
the shuffle.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starfold.functions.geo import haversine_km, latitude_band
from starfold.operators.nearest import nearest_other

# Ranking rule for "best" businesses: stated stars, then stated review count,
# then id; NULLs sort last.
def best_order() -> tuple[Column, Column, Column]:
    return (F.col("stars").desc_nulls_last(), F.col("review_count").desc_nulls_last(),
            F.col("business_id").asc())


def _zero(c: str) -> Column:
    """A count column where no match gives 0 rather than NULL."""
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)


def _year_of_key(date_id: str | Column = "date_id") -> Column:
    c = F.col(date_id) if isinstance(date_id, str) else date_id
    return F.floor(c / 10000).cast("int")


def _month_of_key(date_id: str = "date_id") -> Column:
    return F.floor(F.col(date_id) / 100).cast("int")


def _date_of_key(c: Column) -> Column:
    return F.to_date(c.cast("string"), "yyyyMMdd")


def _ranked_first_k(df: DataFrame, order: tuple, k: int) -> DataFrame:
    """Global top-k with a 1-based rank; planned as TakeOrderedAndProject."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def _ranked_per_group(df: DataFrame, group: str, order: tuple, k: int) -> DataFrame:
    w = Window.partitionBy(group).orderBy(*order)
    return (df.withColumn("rank", F.row_number().over(w).cast("int"))
              .where(F.col("rank") <= k))


# ------------------------------------------------------------ distributions

def rating_distribution(fact_review: DataFrame) -> DataFrame:
    """Reviews per star value, as loaded (out-of-range values included)."""
    return fact_review.groupBy("stars").agg(F.count(F.lit(1)).alias("n_reviews"))


def business_rating_distribution(dim_business: DataFrame) -> DataFrame:
    """Businesses per stated half-star rating; NULL stars form their own row."""
    return (dim_business.groupBy("stars")
            .agg(F.countDistinct("business_id").alias("n_businesses")))


def businesses_by_category(fact_business_category: DataFrame) -> DataFrame:
    return (fact_business_category.groupBy("category")
            .agg(F.countDistinct("business_id").alias("n_businesses")))


def businesses_by_city(dim_business: DataFrame) -> DataFrame:
    return dim_business.groupBy("city").agg(F.countDistinct("business_id").alias("n_businesses"))


def businesses_by_state_city(dim_business: DataFrame) -> DataFrame:
    return (dim_business.groupBy("state", "city")
            .agg(F.countDistinct("business_id").alias("n_businesses")))


# ------------------------------------------------------------ top lists

def top_businesses_in_city(dim_business: DataFrame, city: str, k: int = 10,
                           min_reviews: int = 0) -> DataFrame:
    """The city's best businesses; one without a stated count drops out only if ``min_reviews`` asks for reviews."""
    candidates = dim_business.where(F.col("city") == F.lit(city))
    if min_reviews > 0:
        candidates = candidates.where(F.col("review_count") >= F.lit(min_reviews))
    candidates = candidates.select("business_id", "name", "stars", "review_count").distinct()
    return _ranked_first_k(candidates, best_order(), k).select(
        "rank", "business_id", "name", "stars", "review_count")


def top_businesses_by_location(dim_business: DataFrame, lat: float, lon: float,
                               radius_km: float, k: int = 10) -> DataFrame:
    """Best businesses within ``radius_km`` of a point, ranked like the city list.

    A latitude band, which Parquet statistics can push down, prunes rows
    before the exact haversine distance is computed.
    """
    lo, hi = latitude_band(lat, radius_km)
    near = (dim_business
            .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
            .where(F.col("latitude").between(lo, hi))
            .select("business_id", "name", "stars", "review_count", "latitude", "longitude")
            .distinct()
            .withColumn("distance_km", haversine_km(F.col("latitude"), F.col("longitude"), lat, lon))
            .where(F.col("distance_km") <= F.lit(float(radius_km))))
    return _ranked_first_k(near, best_order(), k).select(
        "rank", "business_id", "name", "stars", "review_count", "distance_km")


def top_businesses_in_category(fact_business_category: DataFrame, dim_business: DataFrame,
                               category: str | None = None, k: int = 10) -> DataFrame:
    pairs = fact_business_category.select("category", "business_id")
    if category is not None:
        pairs = pairs.where(F.col("category") == F.lit(category))
    pairs = pairs.distinct()
    biz = dim_business.select("business_id", "name", "stars", "review_count").distinct()
    joined = pairs.join(biz, "business_id")
    return _ranked_per_group(joined, "category", best_order(), k).select(
        "category", "rank", "business_id", "name", "stars", "review_count")


def top_users_by_review_count(dim_user: DataFrame, k: int = 10) -> DataFrame:
    users = dim_user.distinct().select("user_id", "name", "review_count")
    order = (F.col("review_count").desc_nulls_last(), F.col("user_id").asc())
    return _ranked_first_k(users, order, k).select("rank", "user_id", "name", "review_count")


def top_categories_per_city(fact_business_category: DataFrame, dim_business: DataFrame,
                            k: int = 5) -> DataFrame:
    pairs = fact_business_category.select("category", "business_id").distinct()
    cities = dim_business.where(F.col("city").isNotNull()).select("business_id", "city").distinct()
    counts = (pairs.join(cities, "business_id")
              .groupBy("city", "category").agg(F.countDistinct("business_id").alias("n_businesses")))
    order = (F.col("n_businesses").desc(), F.col("category").asc())
    return _ranked_per_group(counts, "city", order, k).select("city", "rank", "category", "n_businesses")


# ------------------------------------------------------------ over time

def busiest_business(fact_review: DataFrame) -> str | None:
    """The business with the most fact rows (ties: smallest id)."""
    row = (fact_review.groupBy("business_id").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), F.col("business_id").asc()).select("business_id").first())
    return None if row is None else row[0]


def review_count_over_time(fact_review: DataFrame, business_id: str) -> DataFrame:
    yearly = (fact_review.where(F.col("business_id") == F.lit(business_id))
              .groupBy(_year_of_key().alias("period")).agg(F.count(F.lit(1)).alias("n_reviews")))
    running = Window.orderBy("period").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return yearly.withColumn("cumulative_reviews", F.sum("n_reviews").over(running).cast("bigint"))


def satisfaction_over_time(fact_review: DataFrame, business_id: str) -> DataFrame:
    return (fact_review.where(F.col("business_id") == F.lit(business_id))
            .groupBy(_year_of_key().alias("period"))
            .agg(F.avg("stars").alias("avg_stars"), F.count(F.lit(1)).alias("n_reviews")))


def review_trend_all_businesses(fact_review: DataFrame) -> DataFrame:
    """Per business and year: reviews, running total and mean stars.

    The window runs over the yearly aggregate, so a partition holds one row
    per year of a business, however many reviews it has.
    """
    yearly = (fact_review.groupBy("business_id", _year_of_key().alias("period"))
              .agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("stars").alias("avg_stars")))
    running = (Window.partitionBy("business_id").orderBy("period")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return yearly.select("business_id", "period", "n_reviews",
                         F.sum("n_reviews").over(running).cast("bigint").alias("cumulative_reviews"),
                         "avg_stars")


def monthly_rating_by_city(fact_review: DataFrame, dim_business: DataFrame) -> DataFrame:
    """Mean stars and volume per (state, city, yyyymm); reviews pre-aggregated per business first."""
    per_business = (fact_review.groupBy("business_id", _month_of_key().alias("period"))
                    .agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("s")))
    places = dim_business.select("business_id", "state", "city").distinct()
    return (per_business.join(places, "business_id")
            .groupBy("state", "city", "period")
            .agg(F.sum("n").alias("n_reviews"), (F.sum("s") / F.sum("n")).alias("avg_stars")))


def tips_by_month(staging_tips: DataFrame) -> DataFrame:
    t = staging_tips.where(F.col("date").isNotNull())
    return (t.groupBy((F.year("date") * 100 + F.month("date")).alias("period"))
            .agg(F.count(F.lit(1)).alias("n_tips"),
                 F.countDistinct("business_id").alias("n_businesses"),
                 F.sum(F.coalesce(F.col("compliment_count").cast("bigint"), F.lit(0))).alias("compliments")))


# ------------------------------------------------------------ check-ins

def checkins_by_date(fact_checkin: DataFrame, business_id: str | None = None) -> DataFrame:
    c = fact_checkin
    if business_id is not None:
        c = c.where(F.col("business_id") == F.lit(business_id))
    return c.groupBy(F.col("timestamp").cast("date").alias("date")).agg(
        F.count(F.lit(1)).alias("n_checkins"))


def checkins_by_hour(fact_checkin: DataFrame, dim_business: DataFrame, city: str,
                     year_from: int, year_to: int) -> DataFrame:
    """Check-ins per hour for the city's top business, over an inclusive range of years.

    The top business is a one-row frame, so the semi join broadcasts it.
    """
    top = top_businesses_in_city(dim_business, city, k=1).select("business_id")
    c = (fact_checkin.where(F.year("timestamp").between(year_from, year_to))
         .join(F.broadcast(top), "business_id", "left_semi"))
    return c.groupBy(F.hour("timestamp").alias("hour")).agg(F.count(F.lit(1)).alias("n_checkins"))


def checkins_by_weekday(fact_checkin: DataFrame) -> DataFrame:
    return (fact_checkin.groupBy(F.weekday("timestamp").cast("smallint").alias("weekday"))
            .agg(F.count(F.lit(1)).alias("n_checkins")))


def checkin_weekday_hour(fact_checkin: DataFrame) -> DataFrame:
    """Weekday-by-hour grid; the share is taken over at most 168 aggregated cells."""
    grid = (fact_checkin.groupBy(F.weekday("timestamp").cast("smallint").alias("weekday"),
                                 F.hour("timestamp").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_checkins")))
    return grid.withColumn("share", F.col("n_checkins") / F.sum("n_checkins").over(Window.partitionBy()))


def checkins_rolling_7day(fact_checkin: DataFrame) -> DataFrame:
    """Daily check-ins per business with a trailing seven-calendar-day total."""
    daily = (fact_checkin.groupBy("business_id", F.col("timestamp").cast("date").alias("date"))
             .agg(F.count(F.lit(1)).alias("n_checkins")))
    day_no = F.datediff(F.col("date"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("business_id").orderBy(day_no).rangeBetween(-6, 0)
    return daily.withColumn("rolling_7d", F.sum("n_checkins").over(w).cast("bigint"))


# ------------------------------------------------------------ categories

def category_cooccurrence(fact_business_category: DataFrame) -> DataFrame:
    """Pairs of categories held by the same business.

    Pairs are formed within one business, whose list is capped at 99 loaded
    items, so each business yields at most 4851 pairs.
    """
    pairs = fact_business_category.select("business_id", "category").distinct()
    a, b = pairs.alias("a"), pairs.alias("b")
    both = (a.join(b, (F.col("a.business_id") == F.col("b.business_id"))
                   & (F.col("a.category") < F.col("b.category")))
            .select(F.col("a.category").alias("category_a"), F.col("b.category").alias("category_b")))
    return both.groupBy("category_a", "category_b").agg(F.count(F.lit(1)).alias("n_businesses"))


def open_share_by_category(fact_business_category: DataFrame, dim_business: DataFrame) -> DataFrame:
    pairs = fact_business_category.select("category", "business_id").distinct()
    status = dim_business.select("business_id", "is_open").distinct()
    j = pairs.join(status, "business_id")
    out = j.groupBy("category").agg(
        F.countDistinct("business_id").alias("n_businesses"),
        F.countDistinct(F.when(F.col("is_open"), F.col("business_id"))).alias("n_open"))
    return out.withColumn("open_share", F.col("n_open") / F.col("n_businesses"))


# ------------------------------------------------------------ per entity

def business_scorecard(dim_business: DataFrame, fact_review: DataFrame, fact_tip: DataFrame,
                       fact_checkin: DataFrame, fact_business_category: DataFrame) -> DataFrame:
    """One row per business; every fact is reduced per business before the joins."""
    biz = dim_business.groupBy("business_id").agg(F.first("name").alias("name"),
                                                  F.first("city").alias("city"))
    reviews = fact_review.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.countDistinct("user_id").alias("n_reviewers"),
        F.avg("stars").alias("avg_review_stars"))
    tips = fact_tip.groupBy("business_id").agg(F.count(F.lit(1)).alias("n_tips"))
    checkins = fact_checkin.groupBy("business_id").agg(F.count(F.lit(1)).alias("n_checkins"))
    cats = fact_business_category.groupBy("business_id").agg(
        F.countDistinct("category").alias("n_categories"))
    out = (biz.join(reviews, "business_id", "left").join(tips, "business_id", "left")
           .join(checkins, "business_id", "left").join(cats, "business_id", "left"))
    return out.select("business_id", "name", "city", _zero("n_reviews"), _zero("n_reviewers"),
                      "avg_review_stars", _zero("n_tips"), _zero("n_checkins"), _zero("n_categories"))


def stated_vs_counted_reviews(dim_business: DataFrame, raw_reviews: DataFrame) -> DataFrame:
    stated = dim_business.groupBy("business_id").agg(F.first("review_count").alias("stated"))
    counted = raw_reviews.groupBy("business_id").agg(F.countDistinct("review_id").alias("counted"))
    out = stated.join(counted, "business_id", "left")
    counted_c = F.coalesce(F.col("counted"), F.lit(0)).cast("bigint")
    return out.select("business_id", F.col("stated").cast("int").alias("stated"),
                      counted_c.alias("counted"), (F.col("stated") - counted_c).cast("bigint").alias("gap"))


def user_activity_summary(dim_user: DataFrame, fact_review: DataFrame, fact_tip: DataFrame,
                          fact_friend: DataFrame) -> DataFrame:
    users = dim_user.select("user_id").distinct()
    reviews = fact_review.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg("stars").alias("avg_stars_given"),
        F.min("date_id").alias("first_id"), F.max("date_id").alias("last_id"))
    tips = fact_tip.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_tips"))
    friends = (fact_friend.where(F.col("friend_id") != F.col("user_id"))
               .groupBy("user_id").agg(F.countDistinct("friend_id").alias("n_friends")))
    out = users.join(reviews, "user_id", "left").join(tips, "user_id", "left").join(friends, "user_id", "left")
    return out.select("user_id", _zero("n_reviews"), "avg_stars_given",
                      _date_of_key(F.col("first_id")).alias("first_review"),
                      _date_of_key(F.col("last_id")).alias("last_review"),
                      _zero("n_tips"), _zero("n_friends"))


def user_cohort_activity(dim_user: DataFrame, fact_review: DataFrame) -> DataFrame:
    cohorts = (dim_user.where(F.col("member_since").isNotNull())
               .select("user_id", F.year("member_since").alias("cohort_year")).distinct())
    activity = (fact_review.groupBy("user_id", _year_of_key().alias("activity_year"))
                .agg(F.count(F.lit(1)).alias("n")))
    return (activity.join(cohorts, "user_id")
            .groupBy(F.col("cohort_year").cast("int").alias("cohort_year"), "activity_year")
            .agg(F.countDistinct("user_id").alias("n_active_users"), F.sum("n").alias("n_reviews")))


def orphan_reviews(fact_review: DataFrame, dim_user: DataFrame, dim_business: DataFrame) -> DataFrame:
    users = dim_user.select(F.col("user_id").alias("_u")).distinct().withColumn("_has_user", F.lit(True))
    biz = (dim_business.select(F.col("business_id").alias("_b")).distinct()
           .withColumn("_has_biz", F.lit(True)))
    j = (fact_review.select("review_id", "user_id", "business_id")
         .join(users, F.col("user_id") == F.col("_u"), "left")
         .join(biz, F.col("business_id") == F.col("_b"), "left"))
    no_user, no_biz = F.col("_has_user").isNull(), F.col("_has_biz").isNull()
    missing = (F.when(no_user & no_biz, "both").when(no_user, "user").when(no_biz, "business"))
    return (j.where(no_user | no_biz)
            .select("review_id", "user_id", "business_id", missing.alias("missing")))


def review_star_join(fact_review: DataFrame, dim_user: DataFrame, dim_business: DataFrame,
                     dim_date: DataFrame) -> DataFrame:
    """Reviews joined to their user, business and day along the declared keys.

    The calendar has at most 366 rows per year, so it is broadcast; the user
    and business joins are left to Spark, which broadcasts them when their
    measured size allows and otherwise sort-merge joins with skew splitting.
    """
    d = F.broadcast(dim_date.select("date_id", "date", "weekday"))
    u = dim_user.select("user_id", F.col("name").alias("user_name"))
    b = dim_business.select("business_id", F.col("name").alias("business_name"), "city", "state")
    return (fact_review.select("review_id", "stars", "date_id", "user_id", "business_id")
            .join(d, "date_id").join(u, "user_id").join(b, "business_id")
            .select("review_id", "stars", "date", "weekday", "user_name", "business_name", "city", "state"))


# ------------------------------------------------------------ estimates

def approx_distinct_reviewers(fact_review: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct reviewers per business from a mergeable HLL sketch.

    The sketch keeps exact hash coupons while a business has few reviewers,
    so small counts do not suffer register collisions, and has about
    1.04 / sqrt(2^lg_k) relative standard error (0.8% at 14) for large ones.
    Sketches merge map-side, so a hot business sends one sketch per map task.
    """
    return (fact_review.groupBy("business_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("double").alias("n_reviewers")))


def approx_review_length_quantiles(fact_review: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th-percentile text length per star value, from mergeable sketches."""
    r = (fact_review.where(F.col("stars").between(1, 5))
         .select("stars", F.length("text").alias("len")))
    q = F.percentile_approx("len", [0.5, 0.9], accuracy)
    return (r.groupBy("stars").agg(F.count(F.lit(1)).alias("n_reviews"), q.alias("q"))
            .select(F.col("stars").cast("smallint"), "n_reviews",
                    F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90")))


# ------------------------------------------------------------ cleaning reports

def dedupe_reviews(raw_reviews: DataFrame) -> DataFrame:
    """One row per review_id with copy and version counts.

    Rows are first reduced per (review_id, whole row), so a review repeated
    many times moves one row per version to the final aggregate.
    """
    cols = ["review_id", "user_id", "business_id", "stars", "useful", "funny", "cool", "text", "date"]
    versions = raw_reviews.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    kept = F.min_by(F.struct(*cols[1:]), F.struct(*cols[1:]))
    per_id = versions.groupBy("review_id").agg(
        F.sum("_n").alias("n_copies"), F.count(F.lit(1)).alias("n_versions"), kept.alias("_row"))
    return per_id.select("review_id", *[F.col(f"_row.{c}").alias(c) for c in cols[1:]],
                         F.col("n_copies").cast("bigint"), F.col("n_versions").cast("bigint"))


def duplicate_keys_report(keyed: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Natural keys held by more than one row, with the number of distinct row versions.

    Repeated keys are found from the key column alone; whole rows are compared only for those.
    """
    out = None
    for table_name, (df, key) in keyed.items():
        repeated = df.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
        rows = df.join(repeated, F.col(key).eqNullSafe(F.col("_key")), "left_semi")
        versions = rows.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_key = (versions.groupBy(F.col(key).alias("key_value"))
                   .agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
                   .select(F.lit(table_name).alias("table_name"), "key_value",
                           F.col("n_rows").cast("bigint"), F.col("n_versions").cast("bigint")))
        out = per_key if out is None else out.unionByName(per_key)
    return out


def friend_degree_distribution(fact_friend: DataFrame) -> DataFrame:
    degrees = (fact_friend.where(F.col("user_id") != F.col("friend_id"))
               .select("user_id", "friend_id").distinct()
               .groupBy("user_id").agg(F.count(F.lit(1)).alias("out_degree")))
    return degrees.groupBy("out_degree").agg(F.count(F.lit(1)).alias("n_users"))


@F.pandas_udf(T.StringType())
def _normalize_city(s: pd.Series) -> pd.Series:
    """NFC, Unicode lower case, outer whitespace stripped, inner runs collapsed to one space."""
    return s.map(lambda v: None if v is None else
                 " ".join(unicodedata.normalize("NFC", v).lower().split()))


def city_name_variants(dim_business: DataFrame) -> DataFrame:
    """Group city spellings into one normalized city per state and pick the usual spelling.

    Normalization runs on the distinct (city, state) values only, which are
    few, through one vectorized pandas UDF (Spark has no NFC function).
    """
    rows = (dim_business.where(F.col("city").isNotNull())
            .select("business_id", "city", "state").distinct())
    names = (rows.select(F.col("city").alias("_city"), F.col("state").alias("_state")).distinct()
             .select("_city", "_state", _normalize_city(F.col("_city")).alias("city_norm"),
                     F.upper(F.trim(F.col("_state"))).alias("state_norm")))
    keyed = (rows.join(names, (F.col("city") == F.col("_city")) & F.col("state").eqNullSafe(F.col("_state")))
             .select("business_id", "city", "city_norm", "state_norm"))
    per_spelling = (keyed.groupBy("state_norm", "city_norm", "city")
                    .agg(F.countDistinct("business_id").alias("n")))
    usual = F.min_by(F.col("city"), F.struct((-F.col("n")).alias("neg"), F.col("city")))
    spellings = per_spelling.groupBy("state_norm", "city_norm").agg(
        usual.alias("usual"), F.count(F.lit(1)).alias("n_spellings"))
    totals = keyed.groupBy("state_norm", "city_norm").agg(F.countDistinct("business_id").alias("n_businesses"))
    return (spellings.join(totals, [spellings["state_norm"].eqNullSafe(totals["state_norm"]),
                                    spellings["city_norm"] == totals["city_norm"]])
            .select(spellings["state_norm"], spellings["city_norm"], "usual",
                    F.col("n_spellings").cast("bigint"), F.col("n_businesses").cast("bigint")))


def category_rating_summary(fact_business_category: DataFrame, dim_business: DataFrame,
                            fact_review: DataFrame) -> DataFrame:
    """Per category: businesses, their mean stated stars, and the volume and mean stars of their reviews.

    Reviews are reduced to one row per business before the join, and each
    business counts once per category however often it lists it.
    """
    pairs = fact_business_category.select("category", "business_id").distinct()
    stated = dim_business.groupBy("business_id").agg(F.first("stars", ignorenulls=True).alias("stated"))
    per_business = fact_review.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("stars").alias("s"))
    j = pairs.join(stated, "business_id").join(per_business, "business_id", "left")
    return j.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_businesses"),
        F.avg("stated").alias("avg_business_stars"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_reviews"),
        (F.sum("s") / F.sum("n")).alias("avg_review_stars"))


# ------------------------------------------------------------ trends, keywords and friends

def monthly_business_trends(fact_review: DataFrame) -> DataFrame:
    """Per business and month: reviews, running total, mean stars of the month and of the last twelve months.

    Windows run over monthly sums, so a busy business has one row per month. The twelve months are calendar months,
    whether they have reviews or not.
    """
    monthly = (fact_review.groupBy("business_id", _month_of_key().alias("period"))
               .agg(F.count(F.lit(1)).alias("n_reviews"), F.sum("stars").alias("stars")))
    month = F.floor(F.col("period") / 100) * 12 + F.col("period") % 100
    in_order = Window.partitionBy("business_id").orderBy(month)
    year = in_order.rangeBetween(-11, 0)
    return monthly.select(
        "business_id", "period", "n_reviews",
        F.sum("n_reviews").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("cumulative_reviews"),
        (F.col("stars") / F.col("n_reviews")).alias("avg_stars"),
        (F.sum("stars").over(year) / F.sum("n_reviews").over(year)).alias("avg_stars_12m"))


def friend_led_reviews(fact_review: DataFrame, fact_friend: DataFrame) -> DataFrame:
    """Per business, its reviews written after someone whom the writer lists as a friend had reviewed it.

    Only the first day of each reviewer at each business matters. A friendship is looked up from the side of whoever
    has reviewed fewer businesses, so that neither a busy reviewer nor a popular friend multiplies rows.
    """
    written = fact_review.groupBy("business_id", "user_id", "date_id").agg(F.count(F.lit(1)).alias("n"))
    first = written.groupBy("business_id", "user_id").agg(F.min("date_id").alias("first_day"))
    visits = first.groupBy("user_id").agg(F.count(F.lit(1)).alias("visits"))
    edges = fact_friend.where("user_id != friend_id").select("user_id", "friend_id").distinct()
    edges = (edges.join(visits.withColumnRenamed("visits", "own"), "user_id")
             .join(visits.select(F.col("user_id").alias("friend_id"), F.col("visits").alias("theirs")), "friend_id"))
    theirs = first.select("business_id", F.col("user_id").alias("friend_id"), F.col("first_day").alias("friend_day"))
    own = first.select("business_id", "user_id")
    met = (edges.where("own <= theirs").join(own, "user_id").join(theirs, ["business_id", "friend_id"])
           .unionByName(edges.where("own > theirs").join(theirs, "friend_id").join(own, ["business_id", "user_id"]))
           .groupBy("business_id", "user_id").agg(F.min("friend_day").alias("friend_day")))
    led = F.coalesce(F.sum(F.when(F.col("friend_day") < F.col("date_id"), F.col("n"))), F.lit(0)).cast("long")
    return (written.join(met, ["business_id", "user_id"], "left").groupBy("business_id")
            .agg(F.sum("n").alias("n_reviews"), led.alias("n_friend_led"))
            .withColumn("friend_led_share", F.col("n_friend_led") / F.col("n_reviews")))


def category_keywords(fact_review: DataFrame, fact_business_category: DataFrame, k: int = 10) -> DataFrame:
    """Per category the words whose share of its reviews most exceeds their share of all reviews.

    Words are counted per business before categories are joined, so no review is repeated per category. Within a
    category all shares have the same denominator, so their exact order is that of whole numbers.

    Categories meet the counts in null-safe joins. A plain join would filter reviews without a business out of its own
    side before counting; the counts for all reviews would then be other ones, made in another pass over the texts.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
    per_business = (fact_review.select("business_id", F.explode(words).alias("word"))
                    .groupBy("business_id", "word").agg(F.count(F.lit(1)).alias("n")))
    sizes = fact_review.groupBy("business_id").agg(F.count(F.lit(1)).alias("reviews"))
    categories = (fact_business_category.where("business_id is not null")
                  .select("category", F.col("business_id").alias("member")).distinct())
    of_member = F.col("member").eqNullSafe(F.col("business_id"))
    held = (categories.join(sizes, of_member).groupBy("category").agg(F.sum("reviews").alias("held"))
            .crossJoin(sizes.agg(F.sum("reviews").alias("total"))))
    overall = per_business.groupBy("word").agg(F.sum("n").alias("everywhere"))

    def exact(c: str) -> Column:
        return F.col(c).cast("decimal(18, 0)")

    ahead = exact("n_reviews") * exact("total") - exact("everywhere") * exact("held")
    found = (categories.join(per_business, of_member).groupBy("category", "word").agg(F.sum("n").alias("n_reviews"))
             .join(held, "category").join(overall, "word").withColumn("ahead", ahead).where("ahead > 0"))
    return _ranked_per_group(found, "category", (F.desc("ahead"), F.asc("word")), k).select(
        "category", "rank", "word", "n_reviews",
        (F.col("ahead").cast("double") / (F.col("held").cast("double") * F.col("total").cast("double"))).alias("excess"))


def nearest_competitors(dim_business: DataFrame, fact_business_category: DataFrame) -> DataFrame:
    """Per category, each open business with the nearest other one, their distance and its lead in stars."""
    placed = (dim_business.where("is_open and latitude is not null and longitude is not null")
              .select("business_id", "latitude", "longitude", "stars").distinct())
    categories = fact_business_category.select("category", "business_id").distinct()
    near = nearest_other(categories.join(placed, "business_id").select(
        F.col("category").alias("group"), F.col("business_id").alias("id"), "latitude", "longitude"))
    stars = placed.select("business_id", "stars")
    return (near.select(F.col("group").alias("category"), F.col("id").alias("business_id"), F.col("other").alias("competitor_id"), "distance_km")
            .join(stars, "business_id")
            .join(stars.select(F.col("business_id").alias("competitor_id"), F.col("stars").alias("theirs")), "competitor_id")
            .select("category", "business_id", "competitor_id", "distance_km", (F.col("stars") - F.col("theirs")).alias("stars_lead")))
