"""Readers and writers for raw feeds and processed-zone files.

Raw feeds are read with a declared schema, so no pass over the data is spent
inferring one, and Parquet scans prune columns and push filters down.
"""

from __future__ import annotations

import os
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starfold.schema import RAW_SCHEMAS

# NULL is written as \N, so an empty string ('', written quoted) reads back as ''.
NULL_MARK = "\\N"


def feed_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def read_feed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw feed table (Parquet) with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(feed_path(source_dir, name))


def read_csv_folder(spark: SparkSession, path: str, schema: T.StructType, header: bool = True) -> DataFrame:
    """Read every CSV part under a folder with a declared schema.

    With ``header=True`` each part's first line is skipped. FAILFAST makes a
    malformed line fail the job instead of loading NULLs. Values are not
    trimmed, a quoted empty field stays '', and only \\N reads as NULL, so
    callers apply their own conforming rules.
    """
    return (spark.read.schema(schema)
            .option("header", header).option("mode", "FAILFAST")
            .option("escape", '"').option("multiLine", False)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", NULL_MARK).option("emptyValue", "")
            .csv(path))


def write_csv_folder(df: DataFrame, path: str) -> None:
    """Write rows as a CSV folder with a header line, replacing the folder."""
    (df.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("quoteAll", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).option("emptyValue", '""')
     .option("nullValue", NULL_MARK)
     .csv(path))


def render_path(template: str, run_date: date, **params: str) -> str:
    """Fill run parameters into a source path template.

    ``{ds}`` is the run date as yyyy-MM-dd, ``{ds_nodash}`` as yyyymmdd, and
    ``{year}``, ``{month}``, ``{day}`` its parts. Extra keyword parameters fill
    placeholders of the same name.
    """
    values = {"ds": run_date.isoformat(), "ds_nodash": run_date.strftime("%Y%m%d"),
              "year": f"{run_date.year:04d}", "month": f"{run_date.month:02d}",
              "day": f"{run_date.day:02d}", **params}
    return template.format(**values)


def read_lines(spark: SparkSession, templates: dict[str, str], run_date: date) -> DataFrame:
    """The text lines that each feed delivered for a run, as (line_id, feed, line).

    ``templates`` maps a feed to its path, with placeholders as in ``render_path``. ``line_id`` tells the lines
    of one feed apart.
    """
    parts = [spark.read.text(render_path(path, run_date))
             .select(F.monotonically_increasing_id().alias("line_id"), F.lit(feed).alias("feed"), F.col("value").alias("line"))
             for feed, path in templates.items()]
    return reduce(DataFrame.unionByName, parts)
