"""Jobs for changing data: business deliveries, history, resumable apply, one-day loads."""

from __future__ import annotations

import os
import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starfold.operators import changes, model
from starfold.operators.loading import Warehouse
from starfold.operators.staging import business_columns, stage_reviews
from starfold.schema import WAREHOUSE, Column, Table
from starfold.session import new_work_dir
from starfold.sources.feeds import read_feed

CURRENT_BUSINESS = Table("business_current", (
    Column("business_id", T.StringType()), Column("last_delivery", T.DateType()),
    *[Column(c, WAREHOUSE["dim_business"].column(c).type) if c != "categories" else Column(c, T.StringType())
      for c in changes.VALUE_COLUMNS]))

BUSINESS_HISTORY = Table("business_history", (
    Column("business_id", T.StringType()), Column("version", T.IntegerType()), Column("valid_from", T.DateType()),
    Column("valid_to", T.DateType()), Column("is_current", T.BooleanType()), *CURRENT_BUSINESS.columns[2:]))


def _as_date(d: str | date) -> date:
    return d if isinstance(d, date) else date.fromisoformat(d)


def merge_into_current(wh: Warehouse, incoming: DataFrame) -> None:
    """Merge delivered rows into the current-business table in place (write new version, then swap)."""
    wh.replace(CURRENT_BUSINESS.name, changes.merge_current(wh.table(CURRENT_BUSINESS.name), incoming))


def upsert_business_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the base feed as the current table, then merge every delivery into it."""
    wh = Warehouse(spark)
    wh.create_schema({CURRENT_BUSINESS.name: CURRENT_BUSINESS})
    wh.replace(CURRENT_BUSINESS.name, changes.as_current(
        changes.conform_base(read_feed(spark, source_dir, "businesses")), None))
    updates = read_feed(spark, source_dir, "business_updates")
    merge_into_current(wh, changes.as_current(changes.conform_deliveries(updates), "delivery_date"))
    return wh.table(CURRENT_BUSINESS.name)


def business_history_scd2(spark: SparkSession, source_dir: str, run_date: str | date | None = None,
                          warehouse: Warehouse | None = None) -> DataFrame:
    """Merge deliveries into the history table: changed businesses get a new version, their last one is closed.

    A warehouse without the table starts it from the base feed. ``run_date``
    merges that day's delivery only; without it, all of them.
    """
    wh = warehouse or Warehouse(spark)
    name = BUSINESS_HISTORY.name
    if not wh.exists(name):
        wh.create_schema({name: BUSINESS_HISTORY})
        wh.replace(name, changes.open_history(read_feed(spark, source_dir, "businesses")))
    updates = read_feed(spark, source_dir, "business_updates")
    if run_date is not None:
        updates = updates.where(F.col("delivery_date") == F.lit(_as_date(run_date)))
    wh.replace(name, changes.merge_history(wh.table(name), updates))
    return wh.table(name)


def resume_business_updates(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Apply deliveries day by day with a durable ledger; rerunning with the same state_dir resumes."""
    root = state_dir or new_work_dir(spark, "business-days")
    return changes.apply_deliveries_by_day(spark, read_feed(spark, source_dir, "businesses"),
                                           read_feed(spark, source_dir, "business_updates"), root)


def load_delivery_slice(spark: SparkSession, source_dir: str, run_date: str | date = "2022-01-10") -> DataFrame:
    """Stage only the business delivery of ``run_date``.

    The day filter reaches the Parquet scan, so row groups of other days are
    skipped; a folder laid out by day would be read through a rendered path
    (``starfold.sources.feeds.render_path``) and skip other days entirely.
    """
    day = _as_date(run_date)
    updates = read_feed(spark, source_dir, "business_updates").where(F.col("delivery_date") == F.lit(day))
    return updates.select(F.col("delivery_date"), *business_columns(updates))


def load_reviews_for_day(spark: SparkSession, source_dir: str, run_date: str | date = "2019-06-15",
                         warehouse: Warehouse | None = None) -> DataFrame:
    """Load one day's reviews into fact_review, replacing that day only, so reruns and backfills are safe.

    The fact is partitioned by date_id; one that is not yet is laid out by day first. A static partition
    overwrite then rewrites that day and nothing else. Rows that break the table's contract go to a quarantine
    folder of this run, with their reason.
    """
    day = _as_date(run_date)
    wh = warehouse or Warehouse(spark)
    fact = WAREHOUSE["fact_review"]
    if not wh.exists(fact.name):
        wh.create_schema({})
        wh.create_table(fact, partitioned_by=("date_id",))
    elif not wh.partition_columns(fact.name):
        wh.lay_out_by(fact.name, ("date_id",))
    staged = stage_reviews(read_feed(spark, source_dir, "reviews"))
    day_rows = staged.where(F.to_date("date") == F.lit(day))
    good, rejects = model.split_rejects(model.build_fact_review(day_rows), fact.name)
    key = day.year * 10000 + day.month * 100 + day.day
    rejects.write.parquet(os.path.join(wh.root, "quarantine_fact_review_days", f"{key}-{uuid.uuid4().hex[:12]}"))
    wh.overwrite_partition(fact.name, good, {"date_id": key})
    return wh.table(fact.name).where(F.col("date_id") == F.lit(key)).select(*fact.column_names)


__all__ = ["upsert_business_updates", "business_history_scd2", "resume_business_updates",
           "load_delivery_slice", "load_reviews_for_day"]
