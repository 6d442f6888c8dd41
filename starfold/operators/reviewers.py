"""How many different people reviewed a business in any span of months, from stored monthly summaries.

A summary is a mergeable sketch of the month's reviewers. Repeated rows and people who come back change nothing, and a
span's summaries are merged instead of reading its reviews again. With 2^14 registers, estimates are within 5% of the
exact count; those of small groups are exact or nearly so.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starfold.operators.loading import Warehouse
from starfold.schema import Column as Declared
from starfold.schema import Table

REGISTER_BITS = 14
SUMMARIES = Table("monthly_reviewers", (
    Declared("business_id", T.StringType(), description="business reviewed"),
    Declared("reviewers", T.BinaryType(), description="sketch of the month's distinct reviewers"),
    Declared("period", T.IntegerType(), description="month, yyyymm")))


def summarize(fact_review: DataFrame) -> DataFrame:
    return (fact_review.groupBy("business_id", F.floor(F.col("date_id") / 100).cast("int").alias("period"))
            .agg(F.hll_sketch_agg("user_id", REGISTER_BITS).alias("reviewers")))


def store_summaries(wh: Warehouse, months: list[int] | None = None) -> DataFrame:
    """Write the summaries of the given months (yyyymm), or of all if the warehouse has none yet; returns the table.

    Each month is a partition of its own, so a new or corrected month leaves the others as they are.
    """
    if not wh.exists(SUMMARIES.name):
        wh.create_schema({})
        wh.create_table(SUMMARIES, partitioned_by=("period",))
        if months is None:
            wh.append(SUMMARIES.name, summarize(wh.table("fact_review")).repartition("period"))
    for month in months or []:
        days = F.col("date_id").between(month * 100 + 1, month * 100 + 31)
        wh.overwrite_partition(SUMMARIES.name, summarize(wh.table("fact_review").where(days)), {"period": month})
    return wh.table(SUMMARIES.name)


def _merged() -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg("reviewers")).cast("double").alias("n_reviewers")


def reviewers_between(summaries: DataFrame, first: int, last: int) -> DataFrame:
    """(business_id, n_reviewers) over the months from ``first`` to ``last`` (yyyymm), both included."""
    return summaries.where(F.col("period").between(first, last)).groupBy("business_id").agg(_merged())


def reviewers_up_to(summaries: DataFrame, months: int = 12) -> DataFrame:
    """(business_id, period, n_reviewers) per month with reviews, over it and the ``months`` - 1 calendar months before."""
    month = F.floor(F.col("period") / 100) * 12 + F.col("period") % 100
    ends = summaries.select("business_id", "period", month.alias("end"))
    parts = summaries.select("business_id", "reviewers", F.explode(F.sequence(month, month + months - 1)).alias("end"))
    return parts.join(ends, ["business_id", "end"]).groupBy("business_id", "period").agg(_merged())
