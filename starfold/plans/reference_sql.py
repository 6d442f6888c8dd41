"""DuckDB SQL that states, independently of Spark, what the reports return.

Each constant is one DuckDB query over the raw feed tables, registered as
views under their own names (businesses, reviewers, reviews, tips,
checkins). A shared ``WITH`` prefix restates the staging and load rules in
DuckDB's dialect; the tests run both engines on the same files and compare.
"""

from __future__ import annotations


def _blank_null(c: str) -> str:
    # whitespace-only (space, tab, LF, CR, FF, VT) becomes NULL
    return f"(CASE WHEN regexp_full_match({c}, '[ \\t\\n\\r\\f\\v]+') THEN NULL ELSE {c} END)"


def _text(c: str, width: int | None = None) -> str:
    b = _blank_null(c)
    return b if width is None else f"substring({b}, 1, {width})"


def _time(c: str) -> str:
    t = f"trim({c})"
    return (f"(CASE WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
            f"THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S') END)")


def _key(c: str) -> str:
    return f"(year({c}) * 10000 + month({c}) * 100 + day({c}))"


def _trim_cut(c: str) -> str:
    return f"substring(nullif(trim({c}), ''), 1, 22)"


WAREHOUSE_CTES = f"""
staging_businesses AS (
  SELECT {_text('business_id', 22)} AS business_id, {_text('address')} AS address,
         {_text('categories')} AS categories, {_text('city')} AS city, CAST(is_open AS BOOLEAN) AS is_open,
         CAST(latitude AS DOUBLE) AS latitude, CAST(longitude AS DOUBLE) AS longitude, {_text('name')} AS name,
         {_text('postal_code', 32)} AS postal_code, CAST(review_count AS INTEGER) AS review_count,
         CAST(stars AS FLOAT) AS stars, {_text('state', 3)} AS state
  FROM businesses),
staging_users AS (
  SELECT {_text('user_id', 22)} AS user_id, CAST(average_stars AS FLOAT) AS average_stars, cool, fans,
         {_text('friends')} AS friends, funny, {_text('name')} AS name, review_count, useful,
         {_time(_blank_null('member_since'))} AS member_since
  FROM reviewers),
staging_reviews AS (
  SELECT {_text('review_id', 22)} AS review_id, {_text('user_id', 22)} AS user_id,
         {_text('business_id', 22)} AS business_id, cool, {_time(_blank_null('date'))} AS date, funny,
         CAST(stars AS FLOAT) AS stars, {_text('text', 5000)} AS text, useful
  FROM reviews),
staging_tips AS (
  SELECT {_text('business_id', 22)} AS business_id, {_text('user_id', 22)} AS user_id,
         {_time(_blank_null('date'))} AS date, {_text('text')} AS text,
         CAST(compliment_count AS SMALLINT) AS compliment_count
  FROM tips),
unnested_checkins AS (
  SELECT business_id, ltrim(unnest(string_split(date, ','))) AS date FROM checkins WHERE date IS NOT NULL),
staging_checkins AS (
  SELECT {_trim_cut('business_id')} AS business_id, {_time("nullif(trim(date), '')")} AS date
  FROM unnested_checkins),
unnested_friends AS (
  SELECT user_id, ltrim(unnest(string_split(friends, ','))) AS friend_id FROM reviewers
  WHERE friends <> 'None'),
staging_friends AS (
  SELECT {_trim_cut('user_id')} AS user_id, {_trim_cut('friend_id')} AS friend_id FROM unnested_friends),
dim_user AS (
  SELECT user_id, name, CAST(CAST(member_since AS DATE) AS TIMESTAMP) AS member_since,
         {_key('member_since')} AS member_since_date_id, review_count, useful AS usefull, funny, cool, fans,
         CAST(round(average_stars) AS INTEGER) AS avg_stars
  FROM staging_users WHERE user_id IS NOT NULL AND name IS NOT NULL),
dim_business AS (
  SELECT business_id, name, address, city, state, postal_code, latitude, longitude, stars, review_count, is_open
  FROM staging_businesses WHERE business_id IS NOT NULL AND name IS NOT NULL),
fact_review AS (
  SELECT review_id, user_id, business_id, CAST(round(stars) AS SMALLINT) AS stars, {_key('date')} AS date_id,
         text, useful AS usefull, funny, cool
  FROM staging_reviews
  WHERE review_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL
    AND date IS NOT NULL AND text IS NOT NULL),
fact_business_category AS (
  SELECT category, business_id FROM (
    SELECT trim(unnest(string_split(categories, ',')[1:99])) AS category, business_id
    FROM staging_businesses WHERE categories IS NOT NULL)
  WHERE category <> '' AND business_id IS NOT NULL),
fact_checkin AS (
  SELECT business_id, date AS "timestamp", {_key('date')} AS date_id FROM staging_checkins
  WHERE business_id IS NOT NULL AND date IS NOT NULL),
fact_tip AS (
  SELECT user_id, business_id, text, compliment_count FROM staging_tips
  WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND text IS NOT NULL AND length(text) <= 5000),
fact_friend AS (
  SELECT user_id, friend_id FROM staging_friends WHERE user_id IS NOT NULL AND friend_id IS NOT NULL),
span AS (
  SELECT min(y) AS lo, max(y) AS hi FROM (
    SELECT year(date) AS y FROM staging_reviews UNION ALL SELECT year(date) FROM staging_tips
    UNION ALL SELECT year(date) FROM staging_checkins UNION ALL SELECT year(member_since) FROM staging_users)),
dim_date AS (
  SELECT {_key('d')} AS date_id, d AS date, CAST(day(d) AS SMALLINT) AS day,
         CAST((day(d) - 1) // 7 + 1 AS SMALLINT) AS week, CAST(isodow(d) - 1 AS SMALLINT) AS weekday,
         CAST(month(d) AS SMALLINT) AS month, CAST(quarter(d) AS SMALLINT) AS quarter,
         CAST(year(d) AS SMALLINT) AS year
  FROM (SELECT CAST(unnest(generate_series(make_date(lo, 1, 1), make_date(hi, 12, 31), INTERVAL 1 DAY)) AS DATE) AS d
        FROM span WHERE lo IS NOT NULL)),
busiest AS (
  SELECT business_id FROM fact_review GROUP BY business_id ORDER BY count(*) DESC, business_id LIMIT 1)
"""


def _with(body: str) -> str:
    body = body.strip()
    sep = "" if body.startswith(",") else "\n"
    return f"WITH {WAREHOUSE_CTES.strip()}{sep}{body}"


_BEST = "stars DESC NULLS LAST, review_count DESC NULLS LAST, business_id"

STAGED_BUSINESSES = _with("SELECT * FROM staging_businesses")
STAGED_USERS = _with("SELECT * FROM staging_users")
STAGED_REVIEWS = _with("SELECT * FROM staging_reviews")
STAGED_TIPS = _with("SELECT * FROM staging_tips")
STAGED_CHECKINS = _with("SELECT * FROM staging_checkins")
STAGED_FRIENDS = _with("SELECT * FROM staging_friends")
CALENDAR = _with("SELECT * FROM dim_date")
LOADED_DIM_USER = _with("SELECT * FROM dim_user")
LOADED_DIM_BUSINESS = _with("SELECT * FROM dim_business")
LOADED_FACT_REVIEW = _with("SELECT * FROM fact_review")
LOADED_FACT_BUSINESS_CATEGORY = _with("SELECT * FROM fact_business_category")
LOADED_FACT_CHECKIN = _with("SELECT * FROM fact_checkin")
LOADED_FACT_TIP = _with("SELECT * FROM fact_tip")
LOADED_FACT_FRIEND = _with("SELECT * FROM fact_friend")
UNNESTED_CHECKINS = _with("SELECT business_id, date FROM unnested_checkins")
UNNESTED_FRIENDS = _with("SELECT user_id, friend_id FROM unnested_friends")

REVIEWS_PER_STAR = _with("SELECT stars, count(*) AS n_reviews FROM fact_review GROUP BY stars")
BUSINESSES_PER_RATING = _with(
    "SELECT stars, count(DISTINCT business_id) AS n_businesses FROM dim_business GROUP BY stars")
BUSINESSES_PER_CATEGORY = _with(
    "SELECT category, count(DISTINCT business_id) AS n_businesses FROM fact_business_category GROUP BY category")
BUSINESSES_PER_CITY = _with(
    "SELECT city, count(DISTINCT business_id) AS n_businesses FROM dim_business GROUP BY city")
BUSINESSES_PER_STATE_CITY = _with(
    "SELECT state, city, count(DISTINCT business_id) AS n_businesses FROM dim_business GROUP BY state, city")
BEST_IN_CITY = _with(f"""
SELECT CAST(row_number() OVER (ORDER BY {_BEST}) AS INTEGER) AS rank, business_id, name, stars, review_count
FROM (SELECT DISTINCT business_id, name, stars, review_count FROM dim_business
      WHERE city = 'Orvale')
ORDER BY {_BEST} LIMIT 10""")
YEARLY_REVIEWS_OF_BUSIEST = _with("""
SELECT period, n_reviews, CAST(sum(n_reviews) OVER (ORDER BY period) AS BIGINT) AS cumulative_reviews
FROM (SELECT CAST(date_id // 10000 AS INTEGER) AS period, count(*) AS n_reviews FROM fact_review
      WHERE business_id = (SELECT business_id FROM busiest) GROUP BY 1)""")
YEARLY_STARS_OF_BUSIEST = _with("""
SELECT CAST(date_id // 10000 AS INTEGER) AS period, avg(stars) AS avg_stars, count(*) AS n_reviews
FROM fact_review WHERE business_id = (SELECT business_id FROM busiest) GROUP BY 1""")
BEST_NEAR_POINT = _with(f"""
SELECT CAST(row_number() OVER (ORDER BY {_BEST}) AS INTEGER) AS rank, business_id, name, stars, review_count,
       distance_km
FROM (SELECT *, 2 * 6371 * asin(least(1, sqrt(pow(sin(radians(latitude - 35.40) / 2), 2)
          + cos(radians(latitude)) * cos(radians(35.40)) * pow(sin(radians(longitude + 111.90) / 2), 2))))
          AS distance_km
      FROM (SELECT DISTINCT business_id, name, stars, review_count, latitude, longitude FROM dim_business
            WHERE latitude IS NOT NULL AND longitude IS NOT NULL))
WHERE distance_km <= 5
ORDER BY {_BEST} LIMIT 10""")
BEST_PER_CATEGORY = _with(f"""
SELECT category, rank, business_id, name, stars, review_count FROM (
  SELECT p.category, CAST(row_number() OVER (PARTITION BY p.category ORDER BY {_BEST}) AS INTEGER) AS rank,
         b.business_id, b.name, b.stars, b.review_count
  FROM (SELECT DISTINCT category, business_id FROM fact_business_category) p
  JOIN (SELECT DISTINCT business_id, name, stars, review_count FROM dim_business) b USING (business_id))
WHERE rank <= 10""")
TOP_USERS_BY_STATED_REVIEWS = _with("""
SELECT CAST(row_number() OVER (ORDER BY review_count DESC NULLS LAST, user_id) AS INTEGER) AS rank,
       user_id, name, review_count
FROM (SELECT DISTINCT * FROM dim_user) ORDER BY review_count DESC NULLS LAST, user_id LIMIT 10""")
CHECKINS_PER_DAY = _with(
    'SELECT CAST("timestamp" AS DATE) AS date, count(*) AS n_checkins FROM fact_checkin GROUP BY 1')
CHECKINS_PER_HOUR_OF_CITY_BEST = _with(f"""
SELECT CAST(hour("timestamp") AS INTEGER) AS hour, count(*) AS n_checkins FROM fact_checkin
WHERE year("timestamp") BETWEEN 2018 AND 2020
  AND business_id = (SELECT business_id FROM (SELECT DISTINCT business_id, name, stars, review_count
                     FROM dim_business WHERE city = 'Orvale') ORDER BY {_BEST} LIMIT 1)
GROUP BY 1""")
CHECKINS_PER_WEEKDAY = _with("""
SELECT CAST(isodow("timestamp") - 1 AS SMALLINT) AS weekday, count(*) AS n_checkins FROM fact_checkin GROUP BY 1""")
CHECKIN_GRID = _with("""
SELECT weekday, hour, n_checkins, n_checkins / sum(n_checkins) OVER () AS share FROM (
  SELECT CAST(isodow("timestamp") - 1 AS SMALLINT) AS weekday, CAST(hour("timestamp") AS INTEGER) AS hour,
         count(*) AS n_checkins FROM fact_checkin GROUP BY 1, 2)""")
CHECKINS_TRAILING_WEEK = _with("""
SELECT a.business_id, a.date, a.n_checkins, CAST(sum(b.n_checkins) AS BIGINT) AS rolling_7d
FROM (SELECT business_id, CAST("timestamp" AS DATE) AS date, count(*) AS n_checkins FROM fact_checkin GROUP BY 1, 2) a
JOIN (SELECT business_id, CAST("timestamp" AS DATE) AS date, count(*) AS n_checkins FROM fact_checkin GROUP BY 1, 2) b
  ON a.business_id = b.business_id AND b.date BETWEEN a.date - 6 AND a.date
GROUP BY a.business_id, a.date, a.n_checkins""")
YEARLY_TREND_PER_BUSINESS = _with("""
SELECT business_id, period, n_reviews,
       CAST(sum(n_reviews) OVER (PARTITION BY business_id ORDER BY period) AS BIGINT) AS cumulative_reviews,
       avg_stars
FROM (SELECT business_id, CAST(date_id // 10000 AS INTEGER) AS period, count(*) AS n_reviews,
             avg(stars) AS avg_stars FROM fact_review GROUP BY 1, 2)""")
MONTHLY_STARS_PER_CITY = _with("""
SELECT b.state, b.city, CAST(r.date_id // 100 AS INTEGER) AS period, count(*) AS n_reviews, avg(r.stars) AS avg_stars
FROM fact_review r JOIN (SELECT DISTINCT business_id, state, city FROM dim_business) b USING (business_id)
GROUP BY 1, 2, 3""")
TOP_CATEGORIES_PER_CITY = _with("""
SELECT city, rank, category, n_businesses FROM (
  SELECT city, category, n_businesses,
         CAST(row_number() OVER (PARTITION BY city ORDER BY n_businesses DESC, category) AS INTEGER) AS rank
  FROM (SELECT b.city, p.category, count(DISTINCT p.business_id) AS n_businesses
        FROM (SELECT DISTINCT category, business_id FROM fact_business_category) p
        JOIN (SELECT DISTINCT business_id, city FROM dim_business WHERE city IS NOT NULL) b USING (business_id)
        GROUP BY 1, 2))
WHERE rank <= 5""")
CATEGORY_PAIRS = _with("""
SELECT a.category AS category_a, b.category AS category_b, count(DISTINCT a.business_id) AS n_businesses
FROM (SELECT DISTINCT business_id, category FROM fact_business_category) a
JOIN (SELECT DISTINCT business_id, category FROM fact_business_category) b
  ON a.business_id = b.business_id AND a.category < b.category
GROUP BY 1, 2""")
BUSINESS_SCORECARD = _with("""
SELECT b.business_id, b.name, b.city,
  (SELECT count(*) FROM fact_review r WHERE r.business_id = b.business_id) AS n_reviews,
  (SELECT count(DISTINCT user_id) FROM fact_review r WHERE r.business_id = b.business_id) AS n_reviewers,
  (SELECT avg(stars) FROM fact_review r WHERE r.business_id = b.business_id) AS avg_review_stars,
  (SELECT count(*) FROM fact_tip t WHERE t.business_id = b.business_id) AS n_tips,
  (SELECT count(*) FROM fact_checkin c WHERE c.business_id = b.business_id) AS n_checkins,
  (SELECT count(DISTINCT category) FROM fact_business_category f WHERE f.business_id = b.business_id) AS n_categories
FROM (SELECT business_id, any_value(name) AS name, any_value(city) AS city FROM dim_business GROUP BY 1) b""")
STATED_VS_COUNTED = _with("""
SELECT b.business_id, b.stated, coalesce(c.counted, 0) AS counted, b.stated - coalesce(c.counted, 0) AS gap
FROM (SELECT business_id, any_value(review_count) AS stated FROM dim_business GROUP BY 1) b
LEFT JOIN (SELECT business_id, count(DISTINCT review_id) AS counted FROM reviews GROUP BY 1) c USING (business_id)""")
USER_ACTIVITY = _with("""
SELECT u.user_id,
  coalesce(r.n_reviews, 0) AS n_reviews, r.avg_stars_given,
  strptime(CAST(r.first_id AS VARCHAR), '%Y%m%d')::DATE AS first_review,
  strptime(CAST(r.last_id AS VARCHAR), '%Y%m%d')::DATE AS last_review,
  coalesce(t.n_tips, 0) AS n_tips, coalesce(f.n_friends, 0) AS n_friends
FROM (SELECT DISTINCT user_id FROM dim_user) u
LEFT JOIN (SELECT user_id, count(*) AS n_reviews, avg(stars) AS avg_stars_given, min(date_id) AS first_id,
                  max(date_id) AS last_id FROM fact_review GROUP BY 1) r USING (user_id)
LEFT JOIN (SELECT user_id, count(*) AS n_tips FROM fact_tip GROUP BY 1) t USING (user_id)
LEFT JOIN (SELECT user_id, count(DISTINCT friend_id) AS n_friends FROM fact_friend
           WHERE friend_id <> user_id GROUP BY 1) f USING (user_id)""")
COHORT_ACTIVITY = _with("""
SELECT CAST(u.cohort_year AS INTEGER) AS cohort_year, CAST(r.date_id // 10000 AS INTEGER) AS activity_year,
       count(DISTINCT r.user_id) AS n_active_users, count(*) AS n_reviews
FROM fact_review r
JOIN (SELECT DISTINCT user_id, year(member_since) AS cohort_year FROM dim_user WHERE member_since IS NOT NULL) u
  USING (user_id)
GROUP BY 1, 2""")
OPEN_SHARE_PER_CATEGORY = _with("""
SELECT category, count(DISTINCT business_id) AS n_businesses,
       count(DISTINCT CASE WHEN is_open THEN business_id END) AS n_open,
       count(DISTINCT CASE WHEN is_open THEN business_id END) / count(DISTINCT business_id) AS open_share
FROM (SELECT DISTINCT category, business_id FROM fact_business_category) p
JOIN (SELECT DISTINCT business_id, is_open FROM dim_business) b USING (business_id)
GROUP BY 1""")
REVIEW_VERSIONS = _with("""
SELECT review_id, count(*) AS n_copies, count(DISTINCT (user_id, business_id, stars, useful, funny, cool, text, date))
       AS n_versions
FROM reviews GROUP BY 1""")
REPEATED_KEYS = _with("""
SELECT 'businesses' AS table_name, business_id AS key_value, count(*) AS n_rows,
       count(DISTINCT (name, address, city, state, postal_code, latitude, longitude, stars, review_count, is_open,
                       categories)) AS n_versions
FROM businesses GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'reviewers', user_id, count(*), count(DISTINCT (name, review_count, member_since, useful, funny, cool, fans,
                                                      average_stars, friends))
FROM reviewers GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'reviews', review_id, count(*), count(DISTINCT (user_id, business_id, stars, useful, funny, cool, text, date))
FROM reviews GROUP BY 2 HAVING count(*) > 1""")
FRIEND_DEGREES = _with("""
SELECT out_degree, count(*) AS n_users FROM (
  SELECT user_id, count(DISTINCT friend_id) AS out_degree FROM fact_friend WHERE user_id <> friend_id GROUP BY 1)
GROUP BY 1""")
ORPHANED_REVIEWS = _with("""
SELECT review_id, user_id, business_id,
       CASE WHEN nu AND nb THEN 'both' WHEN nu THEN 'user' ELSE 'business' END AS missing
FROM (SELECT r.review_id, r.user_id, r.business_id,
             r.user_id NOT IN (SELECT user_id FROM dim_user) AS nu,
             r.business_id NOT IN (SELECT business_id FROM dim_business) AS nb
      FROM fact_review r)
WHERE nu OR nb""")
TIPS_PER_MONTH = _with("""
SELECT CAST(year(date) * 100 + month(date) AS INTEGER) AS period, count(*) AS n_tips,
       count(DISTINCT business_id) AS n_businesses, sum(coalesce(compliment_count, 0)) AS compliments
FROM staging_tips WHERE date IS NOT NULL GROUP BY 1""")
REVIEWS_WITH_DIMENSIONS = _with("""
SELECT r.review_id, r.stars, d.date, d.weekday, u.name AS user_name, b.name AS business_name, b.city, b.state
FROM fact_review r JOIN dim_date d USING (date_id) JOIN dim_user u USING (user_id)
JOIN dim_business b USING (business_id)""")

_COUNTED = ("staging_businesses", "staging_users", "staging_reviews", "staging_tips", "staging_checkins",
            "staging_friends", "dim_date", "dim_user", "dim_business", "fact_review", "fact_business_category",
            "fact_tip", "fact_checkin", "fact_friend")

WAREHOUSE_ROW_COUNTS = _with("\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS n_rows FROM {t}" for t in _COUNTED))
RERUN_ROW_COUNTS = _with("\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS n_first, "
    f"{'2 * ' if t.startswith('fact_') else ''}count(*) AS n_second FROM {t}" for t in _COUNTED))


def _blank_count(t: str, c: str) -> str:
    return (f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'not_blank' AS rule, "
            f"count(*) FILTER (WHERE coalesce(trim(CAST({c} AS VARCHAR)), '') = '') AS violations FROM {t}")


def _unique_count(t: str, c: str) -> str:
    return (f"SELECT '{t}', '{c}', 'unique', (SELECT count(*) FROM (SELECT {c} FROM {t} GROUP BY {c} "
            f"HAVING count(*) > 1))")


_QUALITY_PARTS = (
    [f"SELECT '{t}' AS table_name, '*' AS column_name, 'not_empty' AS rule, "
     f"CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS violations FROM {t}"
     for t in ("fact_review", "fact_checkin", "fact_tip", "fact_business_category", "dim_business", "dim_user")]
    + [_unique_count("dim_user", "user_id"), _blank_count("dim_user", "name"),
       "SELECT 'dim_user', 'user_id', 'not_null', count(*) FILTER (WHERE user_id IS NULL) FROM dim_user",
       "SELECT 'dim_business', 'business_id', 'not_null', count(*) FILTER (WHERE business_id IS NULL) FROM dim_business",
       _blank_count("dim_business", "name"),
       _unique_count("fact_review", "review_id")]
    + [_blank_count("fact_review", c) for c in ("review_id", "user_id", "business_id", "text")]
    + ["SELECT 'fact_review', 'stars', 'range', count(*) FILTER (WHERE stars < 1 OR stars > 5) FROM fact_review"]
    + [_blank_count("fact_business_category", c) for c in ("category", "business_id")]
    + [_blank_count("fact_tip", c) for c in ("user_id", "business_id", "text")]
    + [_blank_count("fact_checkin", c) for c in ("business_id", '"timestamp"')]
    + [_blank_count("fact_friend", c) for c in ("user_id", "friend_id")])
QUALITY_CHECKS = _with(
    "SELECT table_name, replace(column_name, '\"', '') AS column_name, rule, CAST(violations AS BIGINT) AS violations, "
    "violations = 0 AS passed FROM (\n" + "\nUNION ALL\n".join(_QUALITY_PARTS) + ")")


def _pk(t: str, c: str) -> str:
    return (f"SELECT '{t}.{c}' AS constraint, (SELECT count(*) FROM (SELECT {c} FROM {t} GROUP BY {c} "
            f"HAVING count(*) > 1)) AS violations")


def _fk(t: str, c: str, p: str, pc: str) -> str:
    return (f"SELECT '{t}.{c}->{p}', (SELECT count(*) FROM {t} WHERE {c} IS NOT NULL "
            f"AND {c} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL))")


KEY_AUDIT = _with("\nUNION ALL\n".join(
    [_pk("dim_date", "date_id"), _pk("dim_user", "user_id"), _pk("dim_business", "business_id"),
     _pk("fact_review", "review_id"),
     _fk("dim_user", "member_since_date_id", "dim_date", "date_id"),
     _fk("fact_review", "user_id", "dim_user", "user_id"),
     _fk("fact_review", "business_id", "dim_business", "business_id"),
     _fk("fact_review", "date_id", "dim_date", "date_id"),
     _fk("fact_business_category", "business_id", "dim_business", "business_id"),
     _fk("fact_tip", "user_id", "dim_user", "user_id"), _fk("fact_tip", "business_id", "dim_business", "business_id"),
     _fk("fact_checkin", "business_id", "dim_business", "business_id"),
     _fk("fact_checkin", "date_id", "dim_date", "date_id"),
     _fk("fact_friend", "user_id", "dim_user", "user_id"), _fk("fact_friend", "friend_id", "dim_user", "user_id")]))

REJECTS_BY_REASON = _with("""
SELECT table_name, reason, count(*) AS n_rows FROM (
  SELECT 'dim_user' AS table_name, CASE WHEN user_id IS NULL THEN 'null:user_id' WHEN name IS NULL THEN 'null:name' END
         AS reason FROM staging_users
  UNION ALL
  SELECT 'dim_business', CASE WHEN business_id IS NULL THEN 'null:business_id' WHEN name IS NULL THEN 'null:name' END
  FROM staging_businesses
  UNION ALL
  SELECT 'fact_review', CASE WHEN review_id IS NULL THEN 'null:review_id' WHEN user_id IS NULL THEN 'null:user_id'
         WHEN business_id IS NULL THEN 'null:business_id' WHEN stars IS NULL THEN 'null:stars'
         WHEN date IS NULL THEN 'null:date_id' WHEN text IS NULL THEN 'null:text' END FROM staging_reviews
  UNION ALL
  SELECT 'fact_business_category', CASE WHEN business_id IS NULL THEN 'null:business_id' END
  FROM (SELECT business_id FROM fact_business_category WHERE false)
  UNION ALL
  SELECT 'fact_tip', CASE WHEN user_id IS NULL THEN 'null:user_id' WHEN business_id IS NULL THEN 'null:business_id'
         WHEN text IS NULL THEN 'null:text' WHEN length(text) > 5000 THEN 'too_long:text' END FROM staging_tips
  UNION ALL
  SELECT 'fact_checkin', CASE WHEN business_id IS NULL THEN 'null:business_id' WHEN date IS NULL
         THEN 'null:timestamp' END FROM staging_checkins
  UNION ALL
  SELECT 'fact_friend', CASE WHEN user_id IS NULL THEN 'null:user_id' WHEN friend_id IS NULL
         THEN 'null:friend_id' END FROM staging_friends)
WHERE reason IS NOT NULL GROUP BY 1, 2""")


def _field(key: str) -> str:
    # value text of the top-level key equal to ``key`` ignoring case
    found = f"list_filter(json_keys(line), lambda k: lower(k) = '{key}')"
    return f"(CASE WHEN len({found}) > 0 THEN json_extract_string(line, '$.\"' || {found}[1] || '\"') END)"


def _valid_time(v: str) -> str:
    return (f"(regexp_full_match(trim({v}), '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
            f"AND try_strptime(trim({v}), '%Y-%m-%d %H:%M:%S') IS NOT NULL)")


_LINE_REASON = f"""
CASE
  WHEN NOT coalesce(json_valid(line), false) OR json_type(line) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
  WHEN len(list_distinct(list_transform(json_keys(line), lambda k: lower(k)))) < len(json_keys(line)) THEN 'duplicate_key'
  WHEN (feed = 'review' AND ({_field('review_id')} IS NULL OR {_field('user_id')} IS NULL
                             OR {_field('business_id')} IS NULL))
    OR (feed = 'user' AND {_field('user_id')} IS NULL)
    OR (feed IN ('business', 'checkin') AND {_field('business_id')} IS NULL)
    OR (feed = 'tip' AND ({_field('user_id')} IS NULL OR {_field('business_id')} IS NULL)) THEN 'missing_id'
  WHEN (feed IN ('review', 'tip') AND {_field('date')} IS NOT NULL AND NOT {_valid_time(_field('date'))})
    OR (feed = 'user' AND {_field('member_since')} IS NOT NULL AND NOT {_valid_time(_field('member_since'))})
    OR (feed = 'checkin' AND {_field('date')} IS NOT NULL
        AND list_bool_or(list_transform(string_split({_field('date')}, ','), lambda x: NOT {_valid_time('x')})))
    THEN 'bad_time'
END"""

BAD_FEED_LINES = f"""
SELECT line_id, feed, reason FROM (SELECT line_id, feed, {_LINE_REASON.strip()} AS reason FROM feed_lines)
WHERE reason IS NOT NULL"""


def _num(key: str, to: str) -> str:
    d = f"TRY_CAST({_field(key)} AS DOUBLE)"
    return f"TRY_CAST(round({d}) AS INTEGER)" if to == "INTEGER" else f"TRY_CAST({d} AS {to})"


CONFORMED_REVIEW_LINES = f"""
SELECT line_id, {_text(_field('review_id'), 22)} AS review_id, {_text(_field('user_id'), 22)} AS user_id,
       {_text(_field('business_id'), 22)} AS business_id, {_num('cool', 'INTEGER')} AS cool,
       {_time(_blank_null(_field('date')))} AS date, {_num('funny', 'INTEGER')} AS funny,
       {_num('stars', 'FLOAT')} AS stars, {_text(_field('text'), 5000)} AS text, {_num('useful', 'INTEGER')} AS useful
FROM (SELECT * FROM feed_lines WHERE feed = 'review' AND ({_LINE_REASON.strip()}) IS NULL)"""

_BUSINESS_VALUES = ("address", "categories", "city", "is_open", "latitude", "longitude", "name", "postal_code",
                    "review_count", "stars", "state")
_CONFORMED_BUSINESS = (f"{_text('business_id', 22)} AS business_id, {_text('address')} AS address, "
                       f"{_text('categories')} AS categories, {_text('city')} AS city, "
                       f"CAST(is_open AS BOOLEAN) AS is_open, CAST(latitude AS DOUBLE) AS latitude, "
                       f"CAST(longitude AS DOUBLE) AS longitude, {_text('name')} AS name, "
                       f"{_text('postal_code', 32)} AS postal_code, CAST(review_count AS INTEGER) AS review_count, "
                       f"CAST(stars AS FLOAT) AS stars, {_text('state', 3)} AS state")
_VALUES = ", ".join(_BUSINESS_VALUES)

DELIVERY_SLICE = f"""
SELECT delivery_date, {_CONFORMED_BUSINESS} FROM business_updates WHERE delivery_date = DATE '2022-01-10'"""

CURRENT_BUSINESSES = f"""
WITH base AS (SELECT DISTINCT {_CONFORMED_BUSINESS} FROM businesses),
upd AS (SELECT delivery_date, {_CONFORMED_BUSINESS} FROM business_updates),
latest AS (SELECT * FROM upd QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY delivery_date DESC) = 1)
SELECT business_id, delivery_date AS last_delivery, {_VALUES} FROM latest
UNION ALL
SELECT business_id, CAST(NULL AS DATE), {_VALUES} FROM base WHERE business_id NOT IN (SELECT business_id FROM latest)"""

_SAME_AS_PREVIOUS = " AND ".join(
    f"{c} IS NOT DISTINCT FROM lag({c}) OVER w" for c in _BUSINESS_VALUES)

BUSINESS_VERSIONS = f"""
WITH rows AS (
  SELECT * FROM (SELECT DISTINCT business_id, CAST(NULL AS DATE) AS valid_from, {_VALUES}
                 FROM (SELECT {_CONFORMED_BUSINESS} FROM businesses))
  UNION ALL
  SELECT DISTINCT business_id, delivery_date, {_VALUES}
  FROM (SELECT delivery_date, {_CONFORMED_BUSINESS} FROM business_updates)),
marked AS (
  SELECT *, row_number() OVER w = 1 OR NOT ({_SAME_AS_PREVIOUS}) AS opens
  FROM rows WINDOW w AS (PARTITION BY business_id ORDER BY valid_from NULLS FIRST)),
versions AS (SELECT * FROM marked WHERE opens)
SELECT business_id, CAST(row_number() OVER v AS INTEGER) AS version, valid_from,
       lead(valid_from) OVER v AS valid_to, lead(valid_from) OVER v IS NULL AS is_current, {_VALUES}
FROM versions WINDOW v AS (PARTITION BY business_id ORDER BY valid_from NULLS FIRST)"""

REVIEWS_OF_DAY = _with("SELECT * FROM fact_review WHERE date_id = 20190615")

RECIPROCAL_FRIENDS = _with("""
SELECT DISTINCT x.user_id AS user_a, x.friend_id AS user_b FROM fact_friend x
WHERE x.user_id < x.friend_id
  AND EXISTS (SELECT 1 FROM fact_friend y WHERE y.user_id = x.friend_id AND y.friend_id = x.user_id)""")

TRIANGLES_PER_USER = _with(""",
v AS (SELECT DISTINCT user_id AS id FROM dim_user),
e AS (SELECT DISTINCT least(user_id, friend_id) AS a, greatest(user_id, friend_id) AS b FROM fact_friend
      WHERE user_id <> friend_id AND user_id IN (SELECT id FROM v) AND friend_id IN (SELECT id FROM v)),
adj AS (SELECT a AS s, b AS d FROM e UNION ALL SELECT b, a FROM e),
t AS (SELECT x.s AS id, count(*) AS n FROM adj x JOIN adj y ON x.s = y.s AND x.d < y.d
      JOIN e z ON z.a = x.d AND z.b = y.d GROUP BY 1)
SELECT v.id AS user_id, CAST(coalesce(t.n, 0) AS BIGINT) AS triangles FROM v LEFT JOIN t USING (id)""")

DISTINCT_REVIEWS_PER_DAY = _with("""
SELECT strptime(CAST(date_id AS VARCHAR), '%Y%m%d')::DATE AS date, count(DISTINCT review_id) AS n_reviews
FROM fact_review GROUP BY 1""")

CATEGORY_RATINGS = _with("""
SELECT p.category, count(*) AS n_businesses, avg(b.stated) AS avg_business_stars,
       CAST(coalesce(sum(r.n), 0) AS BIGINT) AS n_reviews, sum(r.s) / sum(r.n) AS avg_review_stars
FROM (SELECT DISTINCT category, business_id FROM fact_business_category) p
JOIN (SELECT business_id, any_value(stars ORDER BY stars NULLS LAST) AS stated FROM dim_business GROUP BY 1) b
  USING (business_id)
LEFT JOIN (SELECT business_id, count(*) AS n, sum(stars) AS s FROM fact_review GROUP BY 1) r USING (business_id)
GROUP BY 1""")

CITY_SPELLINGS = _with(r"""
, spelled AS (
  SELECT DISTINCT business_id, city, state,
         regexp_replace(regexp_replace(lower(nfc_normalize(city)), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS city_norm,
         upper(trim(state)) AS state_norm
  FROM dim_business WHERE city IS NOT NULL),
per_spelling AS (
  SELECT state_norm, city_norm, city, count(DISTINCT business_id) AS n FROM spelled GROUP BY 1, 2, 3)
SELECT p.state_norm, p.city_norm, arg_min(p.city, (-p.n, p.city)) AS usual, count(*) AS n_spellings,
       any_value(t.n_businesses) AS n_businesses
FROM per_spelling p
JOIN (SELECT state_norm, city_norm, count(DISTINCT business_id) AS n_businesses FROM spelled GROUP BY 1, 2) t
  ON p.state_norm IS NOT DISTINCT FROM t.state_norm AND p.city_norm = t.city_norm
GROUP BY 1, 2""")

FRIEND_GROUPS = _with(""",
v AS (SELECT DISTINCT user_id AS id FROM dim_user),
e AS (SELECT DISTINCT user_id AS a, friend_id AS b FROM fact_friend
      WHERE user_id <> friend_id AND user_id IN (SELECT id FROM v) AND friend_id IN (SELECT id FROM v)),
adj AS (SELECT a AS s, b AS d FROM e UNION SELECT b, a FROM e),
reach AS (SELECT * FROM (
  WITH RECURSIVE r(id, src) AS (
    SELECT id, id FROM v
    UNION
    SELECT adj.d, r.src FROM r JOIN adj ON adj.s = r.id)
  SELECT id, src FROM r))
SELECT id AS user_id, min(src) AS component, count(*) AS component_size FROM reach GROUP BY id""")
MONTHLY_TREND_PER_BUSINESS = _with(""",
monthly AS (
  SELECT business_id, CAST(date_id // 100 AS INTEGER) AS period, count(*) AS n, sum(stars) AS s,
         CAST(date_id // 10000 * 12 + date_id // 100 % 100 AS INTEGER) AS month
  FROM fact_review GROUP BY ALL)
SELECT a.business_id, a.period, a.n AS n_reviews,
       CAST(sum(b.n) AS BIGINT) AS cumulative_reviews, a.s / a.n AS avg_stars,
       sum(b.s) FILTER (b.month >= a.month - 11) / sum(b.n) FILTER (b.month >= a.month - 11) AS avg_stars_12m
FROM monthly a JOIN monthly b ON a.business_id = b.business_id AND b.month <= a.month
GROUP BY a.business_id, a.period, a.n, a.s, a.month""")
REVIEWS_AFTER_FRIENDS = _with("""
SELECT business_id, count(*) AS n_reviews, count(*) FILTER (led) AS n_friend_led, count(*) FILTER (led) / count(*) AS friend_led_share
FROM (SELECT r.business_id, EXISTS (
        SELECT 1 FROM fact_friend f JOIN fact_review e ON e.user_id = f.friend_id
        WHERE f.user_id = r.user_id AND f.friend_id <> f.user_id AND e.business_id = r.business_id AND e.date_id < r.date_id) AS led
      FROM fact_review r)
GROUP BY business_id""")
WORDS_PER_CATEGORY = _with(""",
numbered AS (SELECT row_number() OVER () AS id, business_id, text FROM fact_review),
words AS (SELECT DISTINCT id, business_id, unnest(regexp_extract_all(lower(text), '\\p{L}+')) AS word FROM numbered),
pairs AS (SELECT DISTINCT category, business_id FROM fact_business_category),
held AS (SELECT category, count(*) AS held FROM pairs JOIN fact_review USING (business_id) GROUP BY 1),
everywhere AS (SELECT word, count(*) AS everywhere FROM words GROUP BY 1),
counted AS (SELECT category, word, count(*) AS n FROM pairs JOIN words USING (business_id) GROUP BY 1, 2),
ahead AS (SELECT *, CAST(n AS HUGEINT) * (SELECT count(*) FROM fact_review) - CAST(everywhere AS HUGEINT) * held AS ahead
          FROM counted JOIN held USING (category) JOIN everywhere USING (word))
SELECT category, CAST(rank AS INTEGER) AS rank, word, n AS n_reviews, ahead / (CAST(held AS DOUBLE) * (SELECT count(*) FROM fact_review)) AS excess
FROM (SELECT *, row_number() OVER (PARTITION BY category ORDER BY ahead DESC, word) AS rank FROM ahead WHERE ahead > 0)
WHERE rank <= 10""")
NEAREST_OF_CATEGORY = _with(""",
places AS (SELECT DISTINCT category, b.business_id, radians(latitude) AS lat, radians(longitude) AS lon, stars
           FROM (SELECT DISTINCT business_id, latitude, longitude, stars FROM dim_business
                 WHERE is_open AND latitude IS NOT NULL AND longitude IS NOT NULL) b JOIN fact_business_category USING (business_id)),
pairs AS (SELECT a.category, a.business_id, b.business_id AS competitor_id, a.stars - b.stars AS stars_lead,
                 2 * 6371 * asin(least(1, sqrt(pow(sin((a.lat - b.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((a.lon - b.lon) / 2), 2)))) AS distance_km
          FROM places a JOIN places b ON a.category = b.category AND a.business_id <> b.business_id)
SELECT category, business_id, competitor_id, distance_km, stars_lead
FROM (SELECT *, row_number() OVER (PARTITION BY category, business_id ORDER BY distance_km, competitor_id) AS nth FROM pairs) WHERE nth = 1""")
