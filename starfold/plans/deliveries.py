"""A delivery of changed and new records, merged into all tables of a loaded warehouse together.

For every user, business and review the last good record of the delivery takes the place of all rows that the
warehouse has for it, also of the lists un-nested from it. Tips and check-ins have no ids and are added.

The next version of every table is written before any table shows it. The ledger then names all versions in one
write, the tables are pointed at them, and a last ledger row closes the delivery. A run stopped before the ledger
names the versions leaves the warehouse as it was; one stopped later is completed by the next run, which only has to
point the tables. Each delivery rewrites the tables without a shuffle of their rows, as long as its ids are few enough
for Spark to broadcast them.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starfold.functions.conform import conform_text
from starfold.operators import model, staging, unnest
from starfold.operators.loading import Warehouse
from starfold.plans.warehouse import load_warehouse, run_together
from starfold.schema import DIMENSIONS, FACTS, ID_WIDTH, WAREHOUSE, Column, Table
from starfold.session import new_work_dir
from starfold.sources import json_lines
from starfold.sources.feeds import read_feed

LEDGER = Table("applied_deliveries", (
    Column("delivery", T.StringType(), description="name of the delivery"),
    Column("table_name", T.StringType(), description="table brought up to date; empty in the row that closes a delivery"),
    Column("version", T.StringType(), description="folder of the table's version with this delivery"),
    Column("n_before", T.LongType(), description="rows before"),
    Column("n_delivered", T.LongType(), description="rows that came with the delivery"),
    Column("n_after", T.LongType(), description="rows after")))

#: Per kind of record with an id: the id, the table whose contract decides whether a record counts, and how its row is made.
KEYED = {
    "reviewers": ("user_id", "dim_user", staging.user_columns, model.user_row),
    "businesses": ("business_id", "dim_business", staging.business_columns, lambda: [c.name for c in WAREHOUSE["dim_business"].columns]),
    "reviews": ("review_id", "fact_review", staging.review_columns, model.review_row),
}
#: The kind of record that replaces a table's rows; tables not named here only gain rows.
REPLACED_BY = {"dim_user": "reviewers", "fact_friend": "reviewers", "dim_business": "businesses",
               "fact_business_category": "businesses", "fact_review": "reviews"}


def last_good_records(rows: DataFrame, kind: str) -> DataFrame:
    """Of the raw records for one id, the last whose row the table's contract takes; ``_order`` tells which is last.

    The records come back as they were, so that what is un-nested from them belongs to the same one.
    """
    key, table, staged, row = KEYED[kind]
    raw = F.struct(*[c for c in rows.columns if c != "_order"]).alias("_raw")
    made = rows.select("_order", raw, *staged(rows)).select("_order", "_raw", *row())
    return (made.where(model.reject_reason(table).isNull())
            .groupBy(key).agg(F.max_by("_raw", "_order").alias("_raw")).select("_raw.*"))


def candidates(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The rows that raw records give each table, before its contract is applied."""
    staged = {"staging_users": staging.stage_users(raw["reviewers"]), "staging_businesses": staging.stage_businesses(raw["businesses"]),
              "staging_reviews": staging.stage_reviews(raw["reviews"]), "staging_tips": staging.stage_tips(raw["tips"]),
              "staging_checkins": staging.stage_checkins(unnest.unnest_checkins(raw["checkins"])),
              "staging_friends": staging.stage_friends(unnest.unnest_friends(raw["reviewers"]))}
    return {table: build(staged[source]) for table, (source, build) in model.BUILDERS.items()}


def parse_once(lines: DataFrame, folder: str) -> DataFrame:
    """The delivery's lines with their parsed fields, stored, as each kind of record and the bad lines are taken from them."""
    parsed = json_lines.with_parse(lines).drop("line")
    parsed.write.parquet(f"{folder}/lines")
    return lines.sparkSession.read.schema(parsed.schema).parquet(f"{folder}/lines")


def land(spark: SparkSession, lines: DataFrame, updates: DataFrame, folder: str) -> tuple[dict[str, DataFrame], ...]:
    """Per kind all records of the delivery, those that count, and the ids of these, from its parsed lines.

    Records are in order of their lines; business updates follow, by day. Ids are stored apart from the records, as
    Spark goes by the size of the files, texts and all, when it decides whether it can broadcast them.
    """
    landed, last, ids = {}, {}, {}

    def write(feed: str, kind: str) -> None:
        rows = json_lines.records(lines, feed, "line_id")
        rows = rows.select(F.struct(F.lit(0).alias("part"), F.col("line_id").alias("at")).alias("_order"), *rows.columns[1:])
        if kind == "businesses":
            day = F.struct(F.lit(1).alias("part"), F.unix_date("delivery_date").cast("long").alias("at")).alias("_order")
            rows = rows.unionByName(updates.select(day, *rows.columns[1:]))
        rows.write.parquet(f"{folder}/landed/{kind}")
        rows = spark.read.schema(rows.schema).parquet(f"{folder}/landed/{kind}")
        landed[kind] = last[kind] = rows.drop("_order")
        if kind in KEYED:
            good = last_good_records(rows, kind)
            good.write.parquet(f"{folder}/last/{kind}")
            last[kind] = spark.read.schema(good.schema).parquet(f"{folder}/last/{kind}")
            key = KEYED[kind][0]
            last[kind].select(conform_text(key, ID_WIDTH).alias(key)).write.parquet(f"{folder}/ids/{kind}")
            ids[kind] = spark.read.schema(f"{key} string").parquet(f"{folder}/ids/{kind}")

    run_together([lambda f=f, k=k: write(f, k) for f, k in json_lines.TABLE_OF_FEED.items()])
    return landed, last, ids


def write_versions(wh: Warehouse, delivery: str, lines: DataFrame, updates: DataFrame) -> None:
    """Write every table's next version and name them in the ledger; no table shows its own yet."""
    spark, entries, folder = wh.spark, [], new_work_dir(wh.spark, "delivery")
    lines = parse_once(lines, folder)
    landed, last, ids = land(spark, lines, updates, folder)
    new, everything = candidates(last), candidates(landed)

    def note(table: str, rows: DataFrame, added: DataFrame | None = None) -> None:
        """``added`` are the delivered rows among ``rows``; a table that only gains rows needs no count of them."""
        version = wh.write_version(table, rows)
        before, after = wh.row_count(table), spark.read.parquet(version).count()
        entries.append((delivery, table, version, before, after - before if added is None else added.count(), after))

    def merge(table: str) -> None:
        good, kept = model.split_rejects(new[table], table)[0], wh.table(table)
        if table not in REPLACED_BY:
            return note(table, kept.unionByName(good))
        kind = REPLACED_BY[table]
        kept = kept.join(ids[kind], KEYED[kind][0], "left_anti").select(kept.columns)
        note(table, kept.unionByName(good), good)

    def quarantine(table: str) -> None:
        rejected, name = model.split_rejects(everything[table], table)[1], f"quarantine_{table}"
        note(name, wh.table(name).unionByName(rejected))

    def calendar() -> None:
        held = wh.table("dim_date")
        times = (("reviews", staging.stage_reviews, "date"), ("tips", staging.stage_tips, "date"), ("reviewers", staging.stage_users, "member_since"))
        span = model.calendar_span((held, "date"), *[(stage(last[k]), c) for k, stage, c in times],
                                   (staging.stage_checkins(unnest.unnest_checkins(last["checkins"])), "date"))
        if span:
            days = model.calendar(spark, *span).join(held, "date_id", "left_anti")
            note("dim_date", held.unionByName(days))

    bad = os.path.join(wh.root, "quarantine_feed_lines", f"delivery-{uuid.uuid4().hex[:12]}")
    run_together([lambda: json_lines.validate_feed_lines(lines).write.parquet(bad), calendar,
                  *[lambda t=t: merge(t) for t in DIMENSIONS + FACTS], *[lambda t=t: quarantine(t) for t in DIMENSIONS + FACTS]])
    wh.append(LEDGER.name, spark.createDataFrame(entries, LEDGER.struct).coalesce(1))


def fingerprint(lines: DataFrame, updates: DataFrame) -> str:
    """A name for a delivery by its content, whatever the order of its rows."""
    found = []
    for rows in (lines, updates):
        sums = [F.sum(F.xxhash64(F.lit(i), *rows.columns).cast("decimal(38, 0)")) for i in range(2)]
        found += rows.agg(F.count(F.lit(1)), *sums).first()
    return "_".join(str(x or 0) for x in found)


def apply_delivery(wh: Warehouse, lines: DataFrame, updates: DataFrame, delivery: str | None = None) -> DataFrame:
    """Bring a warehouse up to date with a delivery, or complete a run that was stopped.

    ``lines`` are JSON Lines (line_id, feed, line), ``updates`` full business records with their delivery_date. The
    ledger knows a delivery by its name, or by its content where none is given, and applies none twice. Returns per
    table the rows before, those that came with the delivery, and the rows after.
    """
    delivery = delivery or fingerprint(lines, updates)
    wh.create_schema({LEDGER.name: LEDGER})
    entries = wh.table(LEDGER.name).where(F.col("delivery") == delivery).collect()
    closed = any(r.table_name == "" for r in entries)
    if not entries:
        write_versions(wh, delivery, lines, updates)
        entries = wh.table(LEDGER.name).where(F.col("delivery") == delivery).collect()
    if not closed:
        for r in entries:
            wh.point_at(r.table_name, r.version)
        wh.append(LEDGER.name, wh.spark.createDataFrame([(delivery, "", None, None, None, None)], LEDGER.struct))
    rows = [(r.table_name, r.n_after if closed else r.n_before, r.n_delivered, r.n_after) for r in entries if r.table_name in DIMENSIONS + FACTS]
    return wh.spark.createDataFrame(rows, "table_name string, n_before long, n_delivered long, n_after long")


def apply_next_delivery(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Apply the folder's raw lines and business updates to a warehouse, by default one loaded from its feeds."""
    wh = warehouse or load_warehouse(spark, source_dir)
    return apply_delivery(wh, read_feed(spark, source_dir, "feed_lines"), read_feed(spark, source_dir, "business_updates"))
