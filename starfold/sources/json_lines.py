"""Raw JSON Lines from the source feeds: validation, case-insensitive conforming, schema inference.

Lines are parsed by Spark's JSON functions inside the JVM. Keys are matched
without regard to case by lower-casing the keys of a ``map<string,string>``
parse; a line whose keys collide once lower-cased is rejected before that
map is built, so no value is silently dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starfold.functions.conform import conform_text, is_valid_time, parse_time_strict
from starfold.schema import RAW_SCHEMAS, STAGING

# Ids a line must carry, per feed.
REQUIRED_IDS = {
    "review": ("review_id", "user_id", "business_id"),
    "user": ("user_id",),
    "business": ("business_id",),
    "checkin": ("business_id",),
    "tip": ("user_id", "business_id"),
}
# Time fields per feed; a check-in date is a comma-separated list of times.
TIME_FIELDS = {"review": ("date",), "tip": ("date",), "user": ("member_since",)}
LIST_TIME_FIELDS = {"checkin": ("date",)}

NOT_OBJECT, DUPLICATE_KEY, MISSING_ID, BAD_TIME = "not_object", "duplicate_key", "missing_id", "bad_time"


def _keys(line: Column) -> Column:
    return F.json_object_keys(line)


def _as_map(line: Column) -> Column:
    return F.from_json(line, "map<string,string>", {"allowSingleQuotes": "false"})


def _lowered_map(line: Column) -> Column:
    return F.transform_keys(_as_map(line), lambda k, v: F.lower(k))


def _is_one_object(line: Column) -> Column:
    """Whether the line is one complete JSON object and nothing else.

    Spark's parsers stop at the end of the first value, so the line is also parsed inside an array, which must
    have one item, and inside an object, which more text or a surplus brace would break.
    """
    in_array = F.json_array_length(F.concat(F.lit("["), line, F.lit("\n]")))
    in_object = F.json_object_keys(F.concat(F.lit('{"x":'), line, F.lit("\n}")))
    return F.coalesce((in_array == 1) & (F.size(in_object) == 1) & _as_map(line).isNotNull(), F.lit(False))


def with_parse(feed_lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``fields`` (keys lower-cased -> value text) and ``reason`` (NULL for a good line).

    Lines that have both already, as they were parsed and stored before, come back as they are.
    """
    if {"fields", "reason"} <= set(feed_lines.columns):
        return feed_lines
    keys = F.when(_is_one_object(F.col(line)), _keys(F.col(line)))
    has_dup = F.size(F.array_distinct(F.transform(keys, lambda k: F.lower(k)))) < F.size(keys)
    fields = F.when(keys.isNotNull() & ~has_dup, _lowered_map(F.col(line)))
    df = feed_lines.withColumn("_keys", keys).withColumn("_dup", has_dup).withColumn("fields", fields)
    m = F.col("fields")

    missing = F.lit(False)
    for feed, ids in REQUIRED_IDS.items():
        cond = F.lit(False)
        for i in ids:
            cond = cond | m[i].isNull()
        missing = F.when(F.col("feed") == feed, cond).otherwise(missing)

    bad_time = F.lit(False)
    for feed, names in TIME_FIELDS.items():
        cond = F.lit(False)
        for n in names:
            cond = cond | (m[n].isNotNull() & ~is_valid_time(m[n]))
        bad_time = F.when(F.col("feed") == feed, cond).otherwise(bad_time)
    for feed, names in LIST_TIME_FIELDS.items():
        cond = F.lit(False)
        for n in names:
            items = F.split(m[n], ",", -1)
            cond = cond | (m[n].isNotNull() & F.exists(items, lambda x: ~is_valid_time(F.trim(x))))
        bad_time = F.when(F.col("feed") == feed, cond).otherwise(bad_time)

    reason = (F.when(F.col("_keys").isNull() | (~F.col("_dup") & m.isNull()), F.lit(NOT_OBJECT))
              .when(F.col("_dup"), F.lit(DUPLICATE_KEY))
              .when(missing, F.lit(MISSING_ID))
              .when(bad_time, F.lit(BAD_TIME)))
    return df.withColumn("reason", reason).drop("_keys", "_dup")


def validate_feed_lines(feed_lines: DataFrame) -> DataFrame:
    """One row per bad line: line_id, feed, reason (the first rule it breaks)."""
    return (with_parse(feed_lines).where(F.col("reason").isNotNull())
            .select("line_id", "feed", "reason"))


def good_lines(feed_lines: DataFrame) -> DataFrame:
    return with_parse(feed_lines).where(F.col("reason").isNull()).drop("reason")


# Staging table each JSON feed is conformed to.
STAGING_OF_FEED = {"review": "staging_reviews", "user": "staging_users", "business": "staging_businesses",
                   "tip": "staging_tips"}


def _number(text: Column, to: str) -> Column:
    """A JSON number given as a number or as a string; whole-number types round half away from zero."""
    d = text.try_cast("double")
    if to in ("int", "smallint", "bigint"):
        return F.round(d).try_cast(to)
    return d.try_cast(to)


def _conformed_field(name: str, spark_type: str, width: int | None) -> Column:
    """One staging column from the lower-cased field map, by the staging rules of its type."""
    v = F.col("fields")[name]
    if spark_type == "string":
        return conform_text(v, width)
    if spark_type == "timestamp_ntz":
        return parse_time_strict(conform_text(v), name)
    if spark_type == "boolean":
        return F.lower(F.trim(v)).try_cast("boolean")
    return _number(v, spark_type)


def conform_lines(feed_lines: DataFrame, feed: str) -> DataFrame:
    """Good lines of one JSON feed -> line_id plus that feed's typed staging columns.

    Each column takes the top-level key equal to its name ignoring case; extra
    keys and nested values are ignored and a missing key gives NULL.
    """
    spec = STAGING[STAGING_OF_FEED[feed]]
    lines = good_lines(feed_lines.where(F.col("feed") == feed))
    return lines.select("line_id", *[_conformed_field(c.name, c.type.simpleString(), c.width).alias(c.name)
                                     for c in spec.columns])


def conform_review_lines(feed_lines: DataFrame) -> DataFrame:
    """Good review lines -> typed review staging columns plus line_id."""
    return conform_lines(feed_lines, "review")


#: Raw table that the records of each feed form.
TABLE_OF_FEED = {"business": "businesses", "user": "reviewers", "review": "reviews", "tip": "tips", "checkin": "checkins"}


def records(feed_lines: DataFrame, feed: str, *keep: str) -> DataFrame:
    """Good lines of one feed as rows of its raw table: text as it is, numbers as ``conform_lines`` reads them.

    ``keep`` names columns of ``feed_lines`` that come first.
    """
    def field(name: str, kind: str) -> Column:
        value = F.col("fields")[name]
        if name == "is_open":
            return F.lower(F.trim(value)).try_cast("boolean").cast(kind)
        return value if kind == "string" else _number(value, kind)

    return (good_lines(feed_lines.where(F.col("feed") == feed))
            .select(*keep, *[field(c.name, c.dataType.simpleString()).alias(c.name) for c in RAW_SCHEMAS[TABLE_OF_FEED[feed]]]))


def infer_feed_schema(feed_lines: DataFrame) -> DataFrame:
    """Field names and inferred types per feed, without a declared schema.

    Each line's top-level fields are parsed as variants and exploded; a
    mergeable aggregate then widens the types seen per (feed, field). Fields
    whose values disagree come out as VARIANT. Keys are reported as spelled.
    """
    fields = F.from_json(F.col("line"), "map<string,variant>")
    exploded = (feed_lines.select("feed", F.explode(fields).alias("field", "value")))
    return (exploded.groupBy("feed", "field")
            .agg(F.expr("schema_of_variant_agg(value)").alias("data_type"),
                 F.count(F.lit(1)).alias("n_lines")))
