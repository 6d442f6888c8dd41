"""Changing businesses: daily full-record deliveries merged into current and historical tables.

* ``latest_businesses`` - upsert: one row per business, the latest delivery
  winning over the base feed; merging is order-independent and idempotent.
* ``merge_history`` - slowly changing dimension, type 2: one row per
  version, a new version only when a delivery changes a value.
* ``apply_deliveries_by_day`` - the upsert applied one delivery day at a
  time with a durable ledger, so a stopped run resumes where it left off.

All three group by business_id; a business has at most one row per delivery
day, so no group grows with the size of the data.
"""

from __future__ import annotations

import os
import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starfold.operators.staging import business_columns

VALUE_COLUMNS = ("address", "categories", "city", "is_open", "latitude", "longitude", "name",
                 "postal_code", "review_count", "stars", "state")
CURRENT_COLUMNS = ("business_id", "last_delivery") + VALUE_COLUMNS


def conform_deliveries(updates: DataFrame) -> DataFrame:
    """Deliveries conformed by the business staging rules, plus delivery_date."""
    return updates.select(F.col("delivery_date").cast("date").alias("delivery_date"),
                          *business_columns(updates))


def conform_base(businesses: DataFrame) -> DataFrame:
    return businesses.select(*business_columns(businesses))


def as_current(rows: DataFrame, delivery: str | None) -> DataFrame:
    last = F.col(delivery) if delivery else F.lit(None).cast("date")
    return rows.select("business_id", last.alias("last_delivery"), *VALUE_COLUMNS)


def merge_current(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Per business, keep the row with the latest last_delivery (a base row, NULL, loses).

    Rows of one business and day are identical, so any of them may win a tie.
    Applying the same deliveries twice, or in another order, gives the same table.
    """
    both = current.select(*CURRENT_COLUMNS).unionByName(incoming.select(*CURRENT_COLUMNS))
    order = F.struct(F.col("last_delivery").isNotNull().alias("has"), F.col("last_delivery").alias("d"))
    winner = F.max_by(F.struct(*[F.col(c) for c in CURRENT_COLUMNS[1:]]), order)
    merged = both.groupBy("business_id").agg(winner.alias("w"))
    return merged.select("business_id", *[F.col(f"w.{c}").alias(c) for c in CURRENT_COLUMNS[1:]])


def latest_businesses(businesses: DataFrame, updates: DataFrame) -> DataFrame:
    """Current business table: base rows updated by their latest delivery, new businesses added."""
    base = as_current(conform_base(businesses), None)
    incoming = as_current(conform_deliveries(updates), "delivery_date")
    return merge_current(base, incoming)


HISTORY_COLUMNS = ("business_id", "version", "valid_from", "valid_to", "is_current") + VALUE_COLUMNS


def open_history(businesses: DataFrame) -> DataFrame:
    """Version 1 of every business in the base feed, open at both ends."""
    day = F.lit(None).cast("date")
    return conform_base(businesses).dropDuplicates(["business_id"]).select(
        "business_id", F.lit(1).alias("version"), day.alias("valid_from"), day.alias("valid_to"),
        F.lit(True).alias("is_current"), *VALUE_COLUMNS)


def merge_history(history: DataFrame, updates: DataFrame) -> DataFrame:
    """The history (SCD type 2) after further deliveries; closed versions stay as they are.

    A delivery closes the current version and opens the next when one of the
    eleven values differs from the version before it (NULL equal to NULL).
    Deliveries are merged in date order, in one call or many; one that is not
    later than the current version has been merged before and changes nothing.
    """
    days = (conform_deliveries(updates).dropDuplicates(["business_id", "delivery_date"])
            .select("business_id", F.lit(None).cast("int").alias("version"),
                    F.col("delivery_date").alias("valid_from"), *VALUE_COLUMNS))
    current = history.where("is_current").select("business_id", "version", "valid_from", *VALUE_COLUMNS)
    business = Window.partitionBy("business_id")
    in_order = business.orderBy(F.col("version").asc_nulls_last(), "valid_from")
    values = F.struct(*VALUE_COLUMNS)
    before = F.lag(values).over(in_order)
    since = F.max(F.when(F.col("version").isNotNull(), F.col("valid_from"))).over(business)
    opened = (current.unionByName(days).withColumn("_since", since)
              .where(F.col("version").isNotNull() | F.col("_since").isNull() | (F.col("valid_from") > F.col("_since")))
              .withColumn("_opens", before.isNull() | ~values.eqNullSafe(before)).where("_opens")
              .withColumn("_first", F.coalesce(F.max("version").over(business), F.lit(1)))
              .withColumn("_nth", F.row_number().over(in_order))
              .withColumn("valid_to", F.lead("valid_from").over(in_order)))
    merged = opened.withColumn("version", F.col("_first") + F.col("_nth") - 1).withColumn("is_current", F.col("valid_to").isNull())
    return history.where("not is_current").select(*HISTORY_COLUMNS).unionByName(merged.select(*HISTORY_COLUMNS))


# ------------------------------------------------------------- resumable apply

LEDGER_SCHEMA = "delivery_date date, snapshot string, applied_at timestamp"


def _ledger_path(root: str) -> str:
    return os.path.join(root, "ledger")


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    path = _ledger_path(root)
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(path)
    except Exception as e:  # a ledger that was never written has no folder yet
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return spark.createDataFrame([], LEDGER_SCHEMA)
        raise


def record_applied_day(spark: SparkSession, root: str, day: date, snapshot: str) -> None:
    """Commit a day: one ledger row, appended as its own file once the snapshot is complete."""
    row = spark.createDataFrame([(day, snapshot)], "delivery_date date, snapshot string")
    row.select("delivery_date", "snapshot", F.current_timestamp().alias("applied_at")) \
       .coalesce(1).write.mode("append").parquet(_ledger_path(root))


def current_snapshot(spark: SparkSession, root: str, businesses: DataFrame) -> DataFrame:
    """The table as of the last committed day, or the base feed before any day."""
    last = read_ledger(spark, root).orderBy(F.col("delivery_date").desc()).select("snapshot").first()
    if last is None:
        return as_current(conform_base(businesses), None)
    return spark.read.parquet(last[0])


def apply_deliveries_by_day(spark: SparkSession, businesses: DataFrame, updates: DataFrame, root: str,
                            max_days: int | None = None) -> DataFrame:
    """Apply deliveries one day at a time, in date order, skipping days the ledger has.

    Each day is merged into the last committed snapshot and written to a new
    snapshot folder; only then is the day recorded in the ledger. A run
    stopped at any point leaves either the whole day committed or none of it,
    and a restart continues from the ledger. ``max_days`` stops after that
    many newly applied days.
    """
    ledger = read_ledger(spark, root).select("delivery_date", "snapshot").collect()
    done = {r[0] for r in ledger}
    last = max(ledger, key=lambda r: r[0])[1] if ledger else None
    days = sorted(r[0] for r in updates.select("delivery_date").distinct().collect()
                  if r[0] is not None)
    applied = 0
    for day in days:
        if day in done:
            continue
        if max_days is not None and applied >= max_days:
            break
        current = (spark.read.parquet(last) if last is not None
                   else as_current(conform_base(businesses), None))
        incoming = as_current(conform_deliveries(updates.where(F.col("delivery_date") == F.lit(day))),
                              "delivery_date")
        snapshot = os.path.join(root, "snapshots", f"{day.isoformat()}-{uuid.uuid4().hex[:8]}")
        merge_current(current, incoming).write.mode("errorifexists").parquet(snapshot)
        record_applied_day(spark, root, day, snapshot)
        last = snapshot
        applied += 1
    return current_snapshot(spark, root, businesses)
