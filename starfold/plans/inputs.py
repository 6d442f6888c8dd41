"""Lazy route from a folder of raw feeds to staged and loaded tables.

``Feeds`` builds, on demand, the DataFrame each warehouse table would hold
after a load, without writing anything: raw feed -> staging rules -> model
builder -> contract split. Reports that run straight off the feeds use it.
Given a loaded ``Warehouse`` instead of a folder, it hands out the written
tables, and a report then reads only the columns it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starfold.operators import model, staging, unnest
from starfold.operators.loading import Warehouse
from starfold.sources.feeds import read_feed


class Feeds:
    def __init__(self, spark: SparkSession, source: str | Warehouse):
        self.spark = spark
        self.warehouse = source if isinstance(source, Warehouse) else None
        self.source_dir = None if self.warehouse else source

    def raw(self, name: str) -> DataFrame:
        if self.warehouse:
            raise ValueError(f"{name} is a raw feed; give this report the feed folder, not a warehouse")
        return read_feed(self.spark, self.source_dir, name)

    # ------------------------------------------------------------ processed zone
    def unnested_checkins(self) -> DataFrame:
        return unnest.unnest_checkins(self.raw("checkins"))

    def unnested_friends(self) -> DataFrame:
        return unnest.unnest_friends(self.raw("reviewers"))

    # ------------------------------------------------------------ staging
    def staged(self, table: str) -> DataFrame:
        if self.warehouse:
            return self.warehouse.table(table)
        if table == "staging_businesses":
            return staging.stage_businesses(self.raw("businesses"))
        if table == "staging_users":
            return staging.stage_users(self.raw("reviewers"))
        if table == "staging_reviews":
            return staging.stage_reviews(self.raw("reviews"))
        if table == "staging_tips":
            return staging.stage_tips(self.raw("tips"))
        if table == "staging_checkins":
            return staging.stage_checkins(self.unnested_checkins())
        if table == "staging_friends":
            return staging.stage_friends(self.unnested_friends())
        raise KeyError(table)

    # ------------------------------------------------------------ warehouse
    def candidate(self, table: str) -> DataFrame:
        source, build = model.BUILDERS[table]
        return build(self.staged(source))

    def loaded(self, table: str) -> DataFrame:
        """The rows ``table`` holds after one load: good rows only."""
        if self.warehouse:
            return self.warehouse.table(table)
        if table == "dim_date":
            return self.dim_date()
        return model.split_rejects(self.candidate(table), table)[0]

    def rejected(self, table: str) -> DataFrame:
        return model.split_rejects(self.candidate(table), table)[1]

    def dim_date(self) -> DataFrame:
        return self.calendar_of(("staging_reviews", "date"), ("staging_tips", "date"), ("staging_checkins", "date"),
                                ("staging_users", "member_since"))

    def calendar_of(self, *timed: tuple[str, str]) -> DataFrame:
        """Calendar rows for the whole years of the given staging columns."""
        span = model.calendar_span(*[(self.staged(table), column) for table, column in timed])
        if span is None:
            return self.spark.createDataFrame([], model.WAREHOUSE["dim_date"].struct)
        return model.calendar(self.spark, *span)
