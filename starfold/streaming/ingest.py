"""Streaming loads: feeds read as streams, conformed, checked and written exactly once.

Every query keeps its progress in a checkpoint folder and writes through
Spark's file sink, whose commit log makes output exactly-once: a restarted
query replays an unfinished batch without duplicating committed files.
Rows a table contract rejects go to a quarantine sink of their own.

* ``reviews_dedup``       - one row per review_id across all batches and
  restarts. The de-duplication state is keyed by review_id and spread over
  the state store partitions; it has no watermark because late rows must
  never be dropped.
* ``daily_review_counts`` - distinct reviews per day, late rows included;
  each batch writes the full per-day table anew and the last one counts.
* ``tip_load``            - append-only tip fact.
* ``feed_validation``     - bad raw lines quarantined with a reason, good
  lines passed on to a staging sink.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfold.operators import model
from starfold.operators.staging import review_columns, tip_columns
from starfold.schema import RAW_SCHEMAS, STAGING
from starfold.sources import json_lines


@dataclass(frozen=True)
class StreamPaths:
    """Where one streaming load keeps its sinks and checkpoints."""
    root: str

    def sink(self, name: str) -> str:
        return os.path.join(self.root, "sinks", name)

    def checkpoint(self, name: str) -> str:
        return os.path.join(self.root, "checkpoints", name)


@dataclass(frozen=True)
class StreamSource:
    """A folder that receives Parquet files of one feed; ``files`` selects them by name."""
    folder: str
    feed: str
    files: str = "*.parquet"
    max_files_per_batch: int | None = None


def read_stream(spark: SparkSession, source: StreamSource) -> DataFrame:
    reader = spark.readStream.schema(RAW_SCHEMAS[source.feed]).option("pathGlobFilter", source.files)
    if source.max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", source.max_files_per_batch)
    return reader.parquet(source.folder)


def _run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _file_sink(df: DataFrame, paths: StreamPaths, name: str, mode: str = "append"):
    return (df.writeStream.format("parquet").outputMode(mode)
            .option("path", paths.sink(name)).option("checkpointLocation", paths.checkpoint(name))
            .trigger(availableNow=True).start())


def read_sink(spark: SparkSession, paths: StreamPaths, name: str, schema) -> DataFrame:
    """A file sink's committed rows (its commit log hides files of unfinished batches)."""
    try:
        return spark.read.schema(schema).parquet(paths.sink(name))
    except AnalysisException as e:  # a sink that never got a row has no folder yet
        if e.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def _fact_review_with_reason(raw: DataFrame) -> DataFrame:
    staged = raw.select(*review_columns(raw))
    return model.with_reject_reason(model.build_fact_review(staged), "fact_review")


def reviews_dedup(spark: SparkSession, source: StreamSource, paths: StreamPaths) -> DataFrame:
    """Stream reviews into the review fact keeping one row per review_id; returns the sink."""
    marked = _fact_review_with_reason(read_stream(spark, source))
    rejects = marked.where(F.col(model.REASON).isNotNull())
    good = marked.where(F.col(model.REASON).isNull()).drop(model.REASON).dropDuplicates(["review_id"])
    for q in (_file_sink(rejects, paths, "quarantine_fact_review"), _file_sink(good, paths, "fact_review")):
        _run_to_end(q)
    return read_sink(spark, paths, "fact_review", model.WAREHOUSE["fact_review"].struct)


def daily_review_counts(spark: SparkSession, source: StreamSource, paths: StreamPaths) -> DataFrame:
    """Stream reviews and keep distinct accepted reviews per day; returns the final counts."""
    marked = _fact_review_with_reason(read_stream(spark, source))
    days = (marked.where(F.col(model.REASON).isNull())
            .select(F.to_date(F.col("date_id").cast("string"), "yyyyMMdd").alias("date"), "review_id")
            .dropDuplicates(["date", "review_id"]))
    counts = days.groupBy("date").agg(F.count(F.lit(1)).alias("n_reviews"))
    target = paths.sink("daily_review_counts")

    def publish(batch: DataFrame, batch_id: int) -> None:
        # one small table (a row per day) per batch; a replayed batch rewrites only its own
        batch.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    q = (counts.writeStream.outputMode("complete").foreachBatch(publish)
         .option("checkpointLocation", paths.checkpoint("daily_review_counts"))
         .trigger(availableNow=True).start())
    _run_to_end(q)
    every = read_sink(spark, paths, "daily_review_counts", "date date, n_reviews bigint, batch bigint")
    last = every.agg(F.max("batch")).first()[0]
    return every.where(F.col("batch") == F.lit(last)).select("date", "n_reviews")


def tip_load(spark: SparkSession, source: StreamSource, paths: StreamPaths) -> DataFrame:
    """Stream tips into the tip fact exactly once; rejected tips are quarantined."""
    raw = read_stream(spark, source)
    staged = raw.select(*tip_columns(raw)).select(*STAGING["staging_tips"].column_names)
    marked = model.with_reject_reason(model.build_fact_tip(staged), "fact_tip")
    rejects = marked.where(F.col(model.REASON).isNotNull())
    good = marked.where(F.col(model.REASON).isNull()).drop(model.REASON)
    for q in (_file_sink(rejects, paths, "quarantine_fact_tip"), _file_sink(good, paths, "fact_tip")):
        _run_to_end(q)
    return read_sink(spark, paths, "fact_tip", model.WAREHOUSE["fact_tip"].struct)


def feed_validation(spark: SparkSession, source: StreamSource, paths: StreamPaths) -> DataFrame:
    """Stream raw lines: bad ones to quarantine with a reason, good ones to a staging sink."""
    parsed = json_lines.with_parse(read_stream(spark, source))
    bad = parsed.where(F.col("reason").isNotNull()).select("line_id", "feed", "reason")
    good = parsed.where(F.col("reason").isNull()).select("line_id", "feed", "line")
    for q in (_file_sink(bad, paths, "quarantine_feed_lines"), _file_sink(good, paths, "staged_feed_lines")):
        _run_to_end(q)
    return read_sink(spark, paths, "quarantine_feed_lines", "line_id bigint, feed string, reason string")
