"""Jobs over a loaded warehouse: stored reports, the data dictionary and surrogate keys.

Each takes a warehouse, or loads one from the folder's feeds first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfold.operators import dictionary, reviewers, surrogates
from starfold.operators.loading import Warehouse
from starfold.plans import reports
from starfold.plans.warehouse import load_one, load_warehouse, run_together
from starfold.schema import Column, Table

#: The analysis questions that a warehouse answers as stored tables, with the column each report counts in.
STORED_REPORTS = {
    "rating_distribution": (reports.rating_distribution, "n_reviews"),
    "businesses_by_category": (reports.businesses_by_category, "n_businesses"),
    "businesses_by_city": (reports.businesses_by_city, "n_businesses"),
    "top_businesses_in_city": (reports.top_businesses_in_city, "review_count"),
    "review_count_over_time": (reports.review_count_over_time, "n_reviews"),
    "satisfaction_over_time": (reports.satisfaction_over_time, "n_reviews"),
    "top_businesses_by_location": (reports.top_businesses_by_location, "review_count"),
    "top_businesses_in_category": (reports.top_businesses_in_category, "review_count"),
    "top_users_by_review_count": (reports.top_users_by_review_count, "review_count"),
    "checkins_by_date": (reports.checkins_by_date, "n_checkins"),
    "checkins_by_weekday": (reports.checkins_by_weekday, "n_checkins"),
}


def store_report(wh: Warehouse, name: str) -> None:
    """Answer one question from the loaded tables and write the answer as table ``report_<name>``, replacing the last."""
    rows = STORED_REPORTS[name][0](wh.spark, wh)
    spec = Table(f"report_{name}", tuple(Column(f.name, f.dataType) for f in rows.schema.fields))
    wh.create_schema({spec.name: spec})
    wh.replace(spec.name, rows)


def warehouse_reports(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Write every stored report; returns their rows and totals, read from the written tables."""
    wh = warehouse or load_warehouse(spark, source_dir)
    run_together([lambda n=n: store_report(wh, n) for n in STORED_REPORTS])
    return reduce(DataFrame.unionByName, [
        wh.table(f"report_{name}").agg(F.count(F.lit(1)).alias("n_rows"), F.coalesce(F.sum(column), F.lit(0)).cast("long").alias("total"))
        .select(F.lit(name).alias("report"), "n_rows", "total") for name, (_, column) in STORED_REPORTS.items()])


def data_dictionary(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    return dictionary.data_dictionary(warehouse or load_warehouse(spark, source_dir))


def assign_surrogate_keys(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Number the warehouse's users and businesses and write its dimensions and facts with these numbers."""
    return surrogates.assign_keys(warehouse or load_warehouse(spark, source_dir))


def distinct_reviewers_by_span(spark: SparkSession, source_dir: str, months: int = 12, warehouse: Warehouse | None = None) -> DataFrame:
    """Different people who reviewed each business in the ``months`` up to each month, from stored monthly summaries.

    Without a warehouse, one is made that holds the review fact alone.
    """
    wh = warehouse
    if wh is None:
        wh = Warehouse(spark)
        load_one(spark, source_dir, "fact_review", wh)
    return reviewers.reviewers_up_to(reviewers.store_summaries(wh), months)
