"""A warehouse loaded from JSON text files equals one loaded from the same records as Parquet."""

from datetime import date

from pyspark.sql import functions as F

from starfold.plans import warehouse as W
from starfold.sources.feeds import read_feed
from starfold.sources.json_lines import REQUIRED_IDS, TABLE_OF_FEED
from tests.conftest import data_dir
from tests.frames import canon_rows


def test_json_feeds_load_like_parquet(spark, tmp_path):
    """Keys in mixed case and reverse order, an extra key, and one cut-off line per feed, made up for the test."""
    for feed, table in TABLE_OF_FEED.items():
        rows = read_feed(spark, data_dir("sf0.001"), table).dropna(subset=list(REQUIRED_IDS[feed]))
        rows.write.parquet(f"{tmp_path}/raw/{table}.parquet")
        keys = [F.col(c).alias(c.upper() if i % 2 else c.title()) for i, c in enumerate(reversed(rows.columns))]
        lines = rows.select(F.to_json(F.struct(*keys, F.lit("x").alias("more"))).alias("value"))
        lines.union(spark.createDataFrame([('{"cut',)], "value string")).write.text(f"{tmp_path}/{feed}/2022/01/05")
    templates = {feed: feed + "/{year}/{month}/{day}" for feed in TABLE_OF_FEED}
    got = W.load_warehouse_from_json(spark, str(tmp_path), templates, date(2022, 1, 5))
    wh = W.load_warehouse(spark, f"{tmp_path}/raw")
    assert canon_rows(got.select("table_name", "n_rows").collect()) == canon_rows(W.table_counts(wh).collect())
    rejected = {r.table_name: r.n_rejected for r in got.collect()}
    assert all(rejected[t] == wh.row_count(f"quarantine_{t}") for t in W.DIMENSIONS + W.FACTS)
    assert rejected["dim_date"] == rejected["staging_users"] == 0
