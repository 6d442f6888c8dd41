"""Table specifications: one place that declares every table's columns.

The raw feed schemas are what the loading jobs receive. The staging and
warehouse specs carry, per column, the Spark type, a declared width in
characters (for strings), whether the column may be NULL, and a description.
Readers, DDL, load contracts, the key audit and the data dictionary are all
generated from these specs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    name: str
    type: T.DataType
    width: int | None = None
    nullable: bool = True
    description: str = ""
    source: str = ""


@dataclass(frozen=True)
class Table:
    name: str
    columns: tuple[Column, ...]
    primary_key: str | None = None
    foreign_keys: tuple[tuple[str, str, str], ...] = ()  # (column, parent table, parent column)
    layout_keys: tuple[str, ...] = field(default=())
    description: str = ""

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    @property
    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.type, True) for c in self.columns])

    @property
    def not_null(self) -> list[str]:
        return [c.name for c in self.columns if not c.nullable]

    def ddl_columns(self) -> str:
        def comment(c: Column) -> str:
            text = c.description.replace("\\", "\\\\").replace("'", "\\'")
            return f" COMMENT '{text}'" if text else ""
        return ", ".join(f"`{c.name}` {c.type.simpleString()}{comment(c)}" for c in self.columns)


S, I, SH, F, D = T.StringType(), T.IntegerType(), T.ShortType(), T.FloatType(), T.DoubleType()
TS, DT, B, L = T.TimestampNTZType(), T.DateType(), T.BooleanType(), T.LongType()

ID_WIDTH = 22          # entity ids are 22 characters
STATE_WIDTH = 3
POSTAL_WIDTH = 32
TEXT_WIDTH = 5000      # review and tip text columns of the warehouse
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
MAX_CATEGORY_ITEMS = 99  # only the first 99 pieces of a category list are loaded

# ---------------------------------------------------------------- raw feeds

RAW_SCHEMAS: dict[str, T.StructType] = {
    "businesses": T.StructType([
        T.StructField("business_id", S), T.StructField("name", S), T.StructField("address", S),
        T.StructField("city", S), T.StructField("state", S), T.StructField("postal_code", S),
        T.StructField("latitude", D), T.StructField("longitude", D), T.StructField("stars", F),
        T.StructField("review_count", I), T.StructField("is_open", I), T.StructField("categories", S)]),
    "reviewers": T.StructType([
        T.StructField("user_id", S), T.StructField("name", S), T.StructField("review_count", I),
        T.StructField("member_since", S), T.StructField("useful", I), T.StructField("funny", I),
        T.StructField("cool", I), T.StructField("fans", I), T.StructField("average_stars", F),
        T.StructField("friends", S)]),
    "reviews": T.StructType([
        T.StructField("review_id", S), T.StructField("user_id", S), T.StructField("business_id", S),
        T.StructField("stars", F), T.StructField("useful", I), T.StructField("funny", I),
        T.StructField("cool", I), T.StructField("text", S), T.StructField("date", S)]),
    "tips": T.StructType([
        T.StructField("user_id", S), T.StructField("business_id", S), T.StructField("text", S),
        T.StructField("date", S), T.StructField("compliment_count", I)]),
    "checkins": T.StructType([T.StructField("business_id", S), T.StructField("date", S)]),
    "business_updates": T.StructType([
        T.StructField("business_id", S), T.StructField("delivery_date", DT), T.StructField("name", S),
        T.StructField("address", S), T.StructField("city", S), T.StructField("state", S),
        T.StructField("postal_code", S), T.StructField("latitude", D), T.StructField("longitude", D),
        T.StructField("stars", F), T.StructField("review_count", I), T.StructField("is_open", I),
        T.StructField("categories", S)]),
    "feed_lines": T.StructType([
        T.StructField("line_id", L), T.StructField("feed", S), T.StructField("line", S)]),
}

# ---------------------------------------------------------------- staging

STAGING: dict[str, Table] = {t.name: t for t in [
    Table("staging_businesses", (
        Column("business_id", S, ID_WIDTH), Column("address", S), Column("categories", S),
        Column("city", S), Column("is_open", B), Column("latitude", D), Column("longitude", D),
        Column("name", S), Column("postal_code", S, POSTAL_WIDTH), Column("review_count", I),
        Column("stars", F), Column("state", S, STATE_WIDTH)),
        description="business feed conformed to types"),
    Table("staging_users", (
        Column("user_id", S, ID_WIDTH), Column("average_stars", F), Column("cool", I),
        Column("fans", I), Column("friends", S), Column("funny", I), Column("name", S),
        Column("review_count", I), Column("useful", I), Column("member_since", TS)),
        description="user feed conformed to types"),
    Table("staging_reviews", (
        Column("review_id", S, ID_WIDTH), Column("user_id", S, ID_WIDTH),
        Column("business_id", S, ID_WIDTH), Column("cool", I), Column("date", TS),
        Column("funny", I), Column("stars", F), Column("text", S, TEXT_WIDTH), Column("useful", I)),
        description="review feed conformed to types, text cut to 5000 characters"),
    Table("staging_tips", (
        Column("business_id", S, ID_WIDTH), Column("user_id", S, ID_WIDTH), Column("date", TS),
        Column("text", S), Column("compliment_count", SH)),
        description="tip feed conformed to types, text kept whole"),
    Table("staging_checkins", (Column("business_id", S, ID_WIDTH), Column("date", TS)),
          description="one check-in time per row"),
    Table("staging_friends", (Column("user_id", S, ID_WIDTH), Column("friend_id", S, ID_WIDTH)),
          description="one directed friend edge per row"),
]}

# ---------------------------------------------------------------- warehouse

WAREHOUSE: dict[str, Table] = {t.name: t for t in [
    Table("dim_date", (
        Column("date_id", I, nullable=False, description="date key, yyyymmdd", source="calendar"),
        Column("date", DT, description="calendar date", source="calendar"),
        Column("day", SH, description="day of the month, 1-31", source="calendar"),
        Column("week", SH, description="week of the month, (day - 1) div 7 + 1", source="calendar"),
        Column("weekday", SH, description="day of the week, 0 = Monday to 6 = Sunday", source="calendar"),
        Column("month", SH, description="month of the year, 1-12", source="calendar"),
        Column("quarter", SH, description="quarter of the year, 1-4", source="calendar"),
        Column("year", SH, description="calendar year", source="calendar")),
        primary_key="date_id", layout_keys=("date_id",), description="calendar dimension"),
    Table("dim_user", (
        Column("user_id", S, ID_WIDTH, False, "user id", "user.user_id"),
        Column("name", S, None, False, "user's first name", "user.name"),
        Column("member_since", TS, description="day the user joined, at midnight", source="user.member_since"),
        Column("member_since_date_id", I, description="date key of the join day", source="user.member_since"),
        Column("review_count", I, description="reviews the user has written, as stated", source="user.review_count"),
        Column("usefull", I, description="useful votes received by the user", source="user.useful"),
        Column("funny", I, description="funny votes received by the user", source="user.funny"),
        Column("cool", I, description="cool votes received by the user", source="user.cool"),
        Column("fans", I, description="fans of the user", source="user.fans"),
        Column("avg_stars", I, description="average stars given, rounded to a whole number", source="user.average_stars")),
        primary_key="user_id", foreign_keys=(("member_since_date_id", "dim_date", "date_id"),),
        layout_keys=("user_id",), description="user dimension"),
    Table("dim_business", (
        Column("business_id", S, ID_WIDTH, False, "business id", "business.business_id"),
        Column("name", S, None, False, "business name", "business.name"),
        Column("address", S, description="street address", source="business.address"),
        Column("city", S, description="city", source="business.city"),
        Column("state", S, STATE_WIDTH, description="state code", source="business.state"),
        Column("postal_code", S, POSTAL_WIDTH, description="postal code", source="business.postal_code"),
        Column("latitude", D, description="latitude in degrees", source="business.latitude"),
        Column("longitude", D, description="longitude in degrees", source="business.longitude"),
        Column("stars", F, description="stated rating in half stars", source="business.stars"),
        Column("review_count", I, description="reviews of the business, as stated", source="business.review_count"),
        Column("is_open", B, description="true when the business is open", source="business.is_open")),
        primary_key="business_id", layout_keys=("business_id",), description="business dimension"),
    Table("fact_review", (
        Column("review_id", S, ID_WIDTH, False, "review id", "review.review_id"),
        Column("user_id", S, ID_WIDTH, False, "user who wrote the review", "review.user_id"),
        Column("business_id", S, ID_WIDTH, False, "business reviewed", "review.business_id"),
        Column("stars", SH, None, False, "stars given, a whole number", "review.stars"),
        Column("date_id", I, None, False, "date key of the review day", "review.date"),
        Column("text", S, TEXT_WIDTH, False, "review text, at most 5000 characters", "review.text"),
        Column("usefull", I, description="useful votes received", source="review.useful"),
        Column("funny", I, description="funny votes received", source="review.funny"),
        Column("cool", I, description="cool votes received", source="review.cool")),
        primary_key="review_id",
        foreign_keys=(("user_id", "dim_user", "user_id"), ("business_id", "dim_business", "business_id"),
                      ("date_id", "dim_date", "date_id")),
        layout_keys=("review_id", "user_id", "business_id", "date_id"), description="one row per review"),
    Table("fact_business_category", (
        Column("category", S, None, False, "category name, trimmed", "business.categories"),
        Column("business_id", S, ID_WIDTH, False, "business carrying the category", "business.business_id")),
        foreign_keys=(("business_id", "dim_business", "business_id"),),
        layout_keys=("business_id",), description="business to category bridge"),
    Table("fact_tip", (
        Column("user_id", S, ID_WIDTH, False, "user who left the tip", "tip.user_id"),
        Column("business_id", S, ID_WIDTH, False, "business the tip is about", "tip.business_id"),
        Column("text", S, TEXT_WIDTH, False, "tip text", "tip.text"),
        Column("compliment_count", SH, description="compliments the tip received", source="tip.compliment_count")),
        foreign_keys=(("user_id", "dim_user", "user_id"), ("business_id", "dim_business", "business_id")),
        layout_keys=("user_id", "business_id"), description="one row per tip"),
    Table("fact_checkin", (
        Column("business_id", S, ID_WIDTH, False, "business checked into", "checkin.business_id"),
        Column("timestamp", TS, None, False, "check-in time", "checkin.date"),
        Column("date_id", I, description="date key of the check-in day", source="checkin.date")),
        foreign_keys=(("business_id", "dim_business", "business_id"), ("date_id", "dim_date", "date_id")),
        description="one row per check-in"),
    Table("fact_friend", (
        Column("user_id", S, ID_WIDTH, False, "user listing the friend", "user.user_id"),
        Column("friend_id", S, ID_WIDTH, False, "friend listed", "user.friends")),
        foreign_keys=(("user_id", "dim_user", "user_id"), ("friend_id", "dim_user", "user_id")),
        description="directed friend edges"),
]}

ALL_TABLES: dict[str, Table] = {**STAGING, **WAREHOUSE}

DIMENSIONS = ("dim_user", "dim_business")
FACTS = ("fact_review", "fact_business_category", "fact_tip", "fact_checkin", "fact_friend")


def data_dictionary_rows() -> list[tuple[str, bool, str, str, bool, str, str]]:
    """One row per warehouse column: table, is_key, column, type, nullable, description, source."""
    rows = []
    for spec in WAREHOUSE.values():
        fk = {c for c, _, _ in spec.foreign_keys}
        for c in spec.columns:
            type_name = c.type.simpleString() + (f"({c.width})" if c.width else "")
            rows.append((spec.name, c.name == spec.primary_key or c.name in fk, c.name, type_name,
                         c.nullable, c.description, c.source))
    return rows
