"""Bucketed and Z-ordered rewrites keep every row and give the layouts they promise."""

from pyspark.sql import functions as F

from starfold.operators import layout
from starfold.operators.loading import Warehouse
from starfold.plans import layout_jobs, model_jobs
from tests.conftest import data_dir
from tests.frames import canon_rows


def test_bucketed_join_has_no_shuffle(spark):
    src = data_dir("sf0.01")
    wh = Warehouse(spark)
    fact = layout_jobs.bucket_fact_review(spark, src, 8, wh)
    assert canon_rows(fact.collect()) == canon_rows(model_jobs.build_fact_review(spark, src).collect())
    dim = wh.table("dim_business_bucketed")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = fact.join(dim, "business_id")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def share_of_files(out, keys, sample):
    """Per key, the share of files whose [min, max] contains a looked-up value."""
    stats = (out.withColumn("f", F.input_file_name()).groupBy("f")
             .agg(*[F.min(k).alias(f"lo_{k}") for k in keys], *[F.max(k).alias(f"hi_{k}") for k in keys])
             .collect())
    hits = {k: sum(s[f"lo_{k}"] is not None and s[f"lo_{k}"] <= row[k] <= s[f"hi_{k}"] for row in sample for s in stats)
            for k in keys}
    return len(stats), {k: n / (len(sample) * len(stats)) for k, n in hits.items()}


def test_clustered_files_keep_rows_and_skip_on_every_key(spark):
    src = data_dir("sf0.01")
    out = layout_jobs.cluster_fact_review(spark, src)
    expected = model_jobs.build_fact_review(spark, src)
    assert canon_rows(out.collect()) == canon_rows(expected.collect())
    keys = layout_jobs.CLUSTER_KEYS
    sample = expected.select(*keys).orderBy(F.xxhash64(*keys)).limit(200).collect()
    files, shares = share_of_files(out, keys, sample)
    assert 128 <= files <= 256
    assert max(shares.values()) <= 0.3, shares


def test_keys_with_a_long_common_start_still_skip(spark, tmp_path):
    # made-up ids that differ only after a long prefix, with some missing
    rows = spark.range(4000).select(
        F.when(F.col("id") % 50 != 0, F.concat(F.lit("customer-number-"), F.format_string("%06d", F.col("id")))).alias("a"),
        F.pmod(F.xxhash64("id"), F.lit(1000)).alias("b"))
    out = layout.write_clustered(rows, str(tmp_path / "rows"), ["a", "b"], 16)
    assert canon_rows(out.collect()) == canon_rows(rows.collect())
    sample = rows.where("a is not null").orderBy(F.xxhash64("a")).limit(100).collect()
    files, shares = share_of_files(out, ["a", "b"], sample)
    assert files == 16 and max(shares.values()) <= 0.35, shares


def rows_scanned(df):
    """Rows that the scan of a plan without shuffles hands on, row groups skipped by their filters not counted."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().collectLeaves().apply(0).metrics().apply("numOutputRows").value()


def test_lookup_reads_no_row_group_for_an_absent_key(spark, tmp_path):
    rows = spark.range(0, 40000, 2).select(F.format_string("k%06d", "id").alias("k"), F.col("id").alias("key_no"))
    stored = layout.write_for_lookup(rows, str(tmp_path / "rows"), "k", 4)
    wanted = lambda *ids: spark.createDataFrame([(i,) for i in ids], "k string")
    for absent in ("k000333", "k020001", "k039001"):  # between keys that are there
        assert rows_scanned(layout.possible_rows(stored, "k", 4, wanted(absent))) == 0
    assert 0 < rows_scanned(layout.possible_rows(stored, "k", 4, wanted("k020000"))) <= 6000
    got = layout.lookup(stored, "k", 4, wanted("k020000", "k020000", "k020001", None)).collect()
    assert sorted((r.k, r.found, r.key_no) for r in got) == [("k020000", True, 20000), ("k020001", False, None)]
    assert layout.lookup(stored, "k", 4, wanted()).count() == 0


def test_looked_up_reviews_are_those_loaded(spark):
    for folder in ("odd", "sf0.01"):
        src = data_dir(folder)
        ids = {r.review_id for r in layout_jobs.reviews_to_look_up(spark, src).collect()} - {None}
        fact = [r for r in model_jobs.build_fact_review(spark, src).collect() if r.review_id in ids]
        got = layout_jobs.lookup_reviews(spark, src).collect()
        assert canon_rows(r[:1] + r[2:] for r in got if r.found) == canon_rows(fact) and fact
        absent = [r for r in got if not r.found]
        assert sorted(r.review_id for r in absent) == sorted(ids - {r.review_id for r in fact})
        assert all(set(r[2:]) == {None} for r in absent)
