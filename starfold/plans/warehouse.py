"""The warehouse load: raw feeds -> processed zone -> staging -> star schema -> checks.

``load_warehouse`` runs every step in one Spark application against a
``Warehouse`` (a catalog database of external Parquet tables):

1. un-nest check-ins and friends into header CSV folders (the processed zone);
2. create the 14 tables, plus a quarantine table per loaded table, if absent;
3. stage the six feeds, replacing the staging tables;
4. load the calendar when it is empty, spanning the whole years of all staged times;
5. load the two entity dimensions, then the five facts, each split by its
   contract into good rows and quarantined rejects;
6. run the quality suite and write its report.

Load modes are checked before anything is written, so an unknown mode
leaves every table as it was.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starfold.operators import model, quality, staging, unnest
from starfold.operators.loading import APPEND, REPLACE, Warehouse, check_mode
from starfold.schema import DIMENSIONS, FACTS, WAREHOUSE, Column, Table
from starfold.session import new_work_dir
from starfold.sources import json_lines
from starfold.sources.feeds import feed_path, read_csv_folder, read_feed, read_lines, write_csv_folder

STAGING_ORDER = ("staging_businesses", "staging_users", "staging_reviews", "staging_tips",
                 "staging_checkins", "staging_friends")
REPORTED_TABLES = STAGING_ORDER + ("dim_date", "dim_user", "dim_business") + FACTS

UNNESTED_CHECKINS = T.StructType([T.StructField("business_id", T.StringType()),
                                  T.StructField("date", T.StringType())])
UNNESTED_FRIENDS = T.StructType([T.StructField("user_id", T.StringType()),
                                 T.StructField("friend_id", T.StringType())])


def quarantine_spec(table: str) -> Table:
    spec = WAREHOUSE[table]
    cols = tuple(Column(c.name, c.type) for c in spec.columns) + (Column(model.REASON, T.StringType()),)
    return Table(f"quarantine_{table}", cols, description=f"rows rejected by the {table} contract")


QUALITY_REPORT = Table("quality_report", (
    Column("table_name", T.StringType()), Column("column_name", T.StringType()),
    Column("rule", T.StringType()), Column("violations", T.LongType()), Column("passed", T.BooleanType())))


def run_together(steps: list[Callable[[], object]], max_parallel: int = 4) -> None:
    """Run independent load steps as concurrent Spark jobs; the first failure is raised.

    Each step is its own action; submitting them from several threads lets
    the scheduler run the stages of small tables side by side instead of
    leaving most of the cluster idle between them.
    """
    with ThreadPoolExecutor(max_workers=max_parallel) as pool:
        for future in [pool.submit(step) for step in steps]:
            future.result()


def processed_paths(wh: Warehouse) -> dict[str, str]:
    return {"checkins": os.path.join(wh.root, "processed", "checkins"),
            "friends": os.path.join(wh.root, "processed", "friends")}


def write_processed_zone(spark: SparkSession, source_dir: str, wh: Warehouse) -> dict[str, str]:
    """Un-nest check-ins and friends into header CSV folders, replacing them."""
    paths = processed_paths(wh)
    run_together([
        lambda: write_csv_folder(unnest.unnest_checkins(read_feed(spark, source_dir, "checkins")),
                                 paths["checkins"]),
        lambda: write_csv_folder(unnest.unnest_friends(read_feed(spark, source_dir, "reviewers")),
                                 paths["friends"]),
    ])
    return paths


def create_all(wh: Warehouse) -> list[str]:
    created = wh.create_schema()
    extra = {t: quarantine_spec(t) for t in DIMENSIONS + FACTS}
    extra = {s.name: s for s in extra.values()}
    extra[QUALITY_REPORT.name] = QUALITY_REPORT
    created += wh.create_schema(extra)
    return created


def stage_all(spark: SparkSession, source_dir: str, wh: Warehouse) -> None:
    """Stage six feeds, replacing each staging table."""
    def raw(name: str) -> DataFrame:
        return read_feed(spark, source_dir, name)

    paths = processed_paths(wh)
    run_together([
        lambda: wh.replace("staging_businesses", staging.stage_businesses(raw("businesses"))),
        lambda: wh.replace("staging_users", staging.stage_users(raw("reviewers"))),
        lambda: wh.replace("staging_reviews", staging.stage_reviews(raw("reviews"))),
        lambda: wh.replace("staging_tips", staging.stage_tips(raw("tips"))),
        lambda: wh.replace("staging_checkins", staging.stage_checkins(
            read_csv_folder(spark, paths["checkins"], UNNESTED_CHECKINS))),
        lambda: wh.replace("staging_friends", staging.stage_friends(
            read_csv_folder(spark, paths["friends"], UNNESTED_FRIENDS))),
    ])


def load_calendar(spark: SparkSession, wh: Warehouse) -> bool:
    """Load dim_date from the staged times, only when it has no rows."""
    if not wh.table("dim_date").isEmpty():
        return False
    span = model.calendar_span((wh.table("staging_reviews"), "date"), (wh.table("staging_tips"), "date"),
                               (wh.table("staging_checkins"), "date"),
                               (wh.table("staging_users"), "member_since"))
    if span is None:
        return False
    return wh.load_if_empty("dim_date", model.calendar(spark, *span))


CALENDAR_CSV = T.StructType([
    T.StructField("date_id", T.IntegerType()), T.StructField("date", T.DateType()),
    T.StructField("day", T.ShortType()), T.StructField("week", T.ShortType()),
    T.StructField("weekday", T.ShortType()), T.StructField("month", T.ShortType()),
    T.StructField("quarter", T.ShortType()), T.StructField("year", T.ShortType())])


def load_calendar_from_csv(spark: SparkSession, wh: Warehouse, path: str) -> bool:
    """Load dim_date from a headerless calendar CSV, by column position, only when dim_date is empty.

    The file is parsed in full (FAILFAST) before anything is written, so a
    malformed line fails the load and leaves dim_date as it was.
    """
    wh.create_schema({"dim_date": WAREHOUSE["dim_date"]})
    if not wh.table("dim_date").isEmpty():
        return False
    rows = (spark.read.schema(CALENDAR_CSV).option("header", False).option("mode", "FAILFAST")
            .option("dateFormat", "yyyy-MM-dd").csv(path))
    rows.agg(*[F.count(c) for c in rows.columns]).collect()  # a plain count would not parse the values
    return wh.load_if_empty("dim_date", rows)


def load_model_table(wh: Warehouse, table: str, mode: str) -> None:
    """Build one dimension or fact from its staging table and load it with its quarantine."""
    source, build = model.BUILDERS[table]
    good, rejected = model.split_rejects(build(wh.table(source)), table)
    wh.load(table, good, mode)
    wh.load(f"quarantine_{table}", rejected, mode)


def load_warehouse(spark: SparkSession, source_dir: str, wh: Warehouse | None = None,
                   dimension_mode: str = REPLACE, fact_mode: str = APPEND,
                   unnest_feeds: bool = True, stage_feeds: bool = True,
                   raise_on_failure: bool = False) -> Warehouse:
    check_mode(dimension_mode)
    check_mode(fact_mode)
    wh = wh or Warehouse(spark)
    if unnest_feeds:
        write_processed_zone(spark, source_dir, wh)
    create_all(wh)
    if stage_feeds:
        stage_all(spark, source_dir, wh)
    load_calendar(spark, wh)
    run_together([lambda t=t: load_model_table(wh, t, dimension_mode) for t in DIMENSIONS])
    run_together([lambda t=t: load_model_table(wh, t, fact_mode) for t in FACTS])
    report = quality.quality_report(wh.table)
    wh.replace(QUALITY_REPORT.name, report)
    if raise_on_failure:
        quality.assert_quality(wh.table(QUALITY_REPORT.name))
    return wh


def table_counts(wh: Warehouse, column: str = "n_rows") -> DataFrame:
    """Row count per warehouse table, as one small DataFrame."""
    parts = [wh.table(t).agg(F.count(F.lit(1)).alias(column)).select(F.lit(t).alias("table_name"), column)
             for t in REPORTED_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------------ jobs

STAGERS = {
    "staging_businesses": ("businesses", staging.stage_businesses),
    "staging_users": ("reviewers", staging.stage_users),
    "staging_reviews": ("reviews", staging.stage_reviews),
    "staging_tips": ("tips", staging.stage_tips),
}
DEFAULT_MODE = {**{t: REPLACE for t in DIMENSIONS}, **{t: APPEND for t in FACTS}}


def stage_one(spark: SparkSession, source_dir: str, wh: Warehouse, table: str) -> None:
    """Stage one feed into its staging table (check-ins and friends through the processed zone)."""
    if table in STAGERS:
        feed, stage = STAGERS[table]
        wh.replace(table, stage(read_feed(spark, source_dir, feed)))
        return
    paths = processed_paths(wh)
    if table == "staging_checkins":
        write_csv_folder(unnest.unnest_checkins(read_feed(spark, source_dir, "checkins")), paths["checkins"])
        wh.replace(table, staging.stage_checkins(read_csv_folder(spark, paths["checkins"], UNNESTED_CHECKINS)))
    elif table == "staging_friends":
        write_csv_folder(unnest.unnest_friends(read_feed(spark, source_dir, "reviewers")), paths["friends"])
        wh.replace(table, staging.stage_friends(read_csv_folder(spark, paths["friends"], UNNESTED_FRIENDS)))
    else:
        raise KeyError(table)


def stage_table(spark: SparkSession, source_dir: str, table: str, wh: Warehouse | None = None) -> DataFrame:
    """Replace one staging table with its feed's conformed rows; a failed run keeps the old rows."""
    wh = wh or Warehouse(spark)
    create_all(wh)
    stage_one(spark, source_dir, wh, table)
    return wh.table(table)


def load_one(spark: SparkSession, source_dir: str, table: str, wh: Warehouse | None = None) -> DataFrame:
    """Stage what ``table`` needs and load it, with its quarantine, in its default mode; returns the table."""
    wh = wh or Warehouse(spark)
    create_all(wh)
    if table == "dim_date":
        run_together([lambda t=t: stage_one(spark, source_dir, wh, t)
                      for t in ("staging_reviews", "staging_tips", "staging_checkins", "staging_users")])
        load_calendar(spark, wh)
    else:
        stage_one(spark, source_dir, wh, model.BUILDERS[table][0])
        load_model_table(wh, table, DEFAULT_MODE[table])
    return wh.table(table)


def build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load a new warehouse from the feeds; one row per table with its row count."""
    wh = load_warehouse(spark, source_dir)
    return table_counts(wh)


def load_from_lines(spark: SparkSession, lines: DataFrame, wh: Warehouse | None = None) -> Warehouse:
    """Load a warehouse from JSON Lines (line_id, feed, line).

    Bad lines are set aside in the warehouse's folder with their reason. The others are parsed once, into raw
    tables that the load then reads like any other feed folder.
    """
    wh, landed = wh or Warehouse(spark), new_work_dir(spark, "landed-feeds")
    bad = os.path.join(wh.root, "quarantine_feed_lines", os.path.basename(landed))
    run_together([lambda: json_lines.validate_feed_lines(lines).write.parquet(bad),
                  *[lambda f=f, t=t: json_lines.records(lines, f).write.parquet(feed_path(landed, t))
                    for f, t in json_lines.TABLE_OF_FEED.items()]])
    return load_warehouse(spark, landed, wh)


def load_warehouse_from_json(spark: SparkSession, source_dir: str, templates: dict[str, str] | None = None,
                             run_date: date | None = None) -> DataFrame:
    """Load a new warehouse from JSON feeds; per table, the rows it took and the rows its contract rejected.

    With ``templates``, each feed's text files are found under ``source_dir`` by its path template and the run
    date; without, the lines come from the folder's ``feed_lines`` table.
    """
    if templates:
        paths = {feed: os.path.join(source_dir, path) for feed, path in templates.items()}
        lines = read_lines(spark, paths, run_date or date.today())
    else:
        lines = read_feed(spark, source_dir, "feed_lines")
    wh = load_from_lines(spark, lines)
    rejected = [wh.table(f"quarantine_{t}").select(F.lit(t).alias("table_name")) for t in DIMENSIONS + FACTS]
    rejected = reduce(DataFrame.unionByName, rejected).groupBy("table_name").agg(F.count(F.lit(1)).alias("n_rejected"))
    return (table_counts(wh).join(rejected, "table_name", "left")
            .select("table_name", "n_rows", F.coalesce("n_rejected", F.lit(0)).cast("long").alias("n_rejected")))


def rerun_warehouse(spark: SparkSession, source_dir: str, dimension_mode: str = REPLACE,
                    fact_mode: str = APPEND) -> DataFrame:
    """Load the same feeds twice into one warehouse and report the counts after each run."""
    wh = load_warehouse(spark, source_dir, dimension_mode=dimension_mode, fact_mode=fact_mode)
    first = {r["table_name"]: r["n_rows"] for r in table_counts(wh).collect()}
    load_warehouse(spark, source_dir, wh, dimension_mode=dimension_mode, fact_mode=fact_mode)
    second = table_counts(wh, "n_second")
    first_df = spark.createDataFrame([(t, first[t]) for t in REPORTED_TABLES],
                                     "table_name string, n_first bigint")
    return first_df.join(second, "table_name").select("table_name", "n_first", "n_second")


def quality_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 26 declared checks over a freshly loaded warehouse, every result reported."""
    wh = load_warehouse(spark, source_dir)
    return wh.table(QUALITY_REPORT.name)


def check_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit the 4 primary and 11 foreign keys of a freshly loaded warehouse."""
    wh = load_warehouse(spark, source_dir)
    return quality.check_keys(wh.table)


def reject_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows each load quarantined, per table and reason, over one warehouse load."""
    wh = load_warehouse(spark, source_dir)
    parts = [wh.table(f"quarantine_{t}").groupBy(model.REASON)
             .agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(t).alias("table_name"), F.col(model.REASON).alias("reason"), "n_rows")
             for t in DIMENSIONS + FACTS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unnest_checkins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Un-nest check-ins into a header CSV folder and return the rows as written."""
    wh = Warehouse(spark)
    path = processed_paths(wh)["checkins"]
    write_csv_folder(unnest.unnest_checkins(read_feed(spark, source_dir, "checkins")), path)
    return read_csv_folder(spark, path, UNNESTED_CHECKINS)


def unnest_friends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Un-nest friend lists into a header CSV folder and return the edges as written."""
    wh = Warehouse(spark)
    path = processed_paths(wh)["friends"]
    write_csv_folder(unnest.unnest_friends(read_feed(spark, source_dir, "reviewers")), path)
    return read_csv_folder(spark, path, UNNESTED_FRIENDS)


def stage_checkins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the check-in staging table from the processed-zone CSV folder."""
    return stage_table(spark, source_dir, "staging_checkins")


def stage_friends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the friend staging table from the processed-zone CSV folder."""
    return stage_table(spark, source_dir, "staging_friends")


__all__ = ["load_warehouse", "load_from_lines", "load_warehouse_from_json", "load_one", "load_calendar_from_csv", "build_warehouse", "rerun_warehouse",
           "quality_suite", "check_keys", "reject_report", "unnest_checkins", "unnest_friends",
           "stage_checkins", "stage_friends", "APPEND", "REPLACE"]
