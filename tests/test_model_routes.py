"""Cross-checks between equivalent routes, the data dictionary and scalar checks."""

import pytest
from pyspark.sql import functions as F

from starfold.operators import model, quality, unnest
from starfold.plans import reports, warehouse
from starfold.plans.inputs import Feeds
from starfold.schema import WAREHOUSE, data_dictionary_rows
from tests.conftest import data_dir
from tests.frames import canon_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_category_split_equals_a_plain_split(spark, folder):
    staged = Feeds(spark, data_dir(folder)).staged("staging_businesses")
    got = model.explode_categories(staged).select("category", "business_id").collect()
    expected = [(c.strip(" "), r.business_id) for r in staged.collect()
                for c in (r.categories or "").split(",")[:99] if c.strip(" ")]
    assert canon_rows(got) == canon_rows(expected)


def test_reports_read_a_loaded_warehouse(spark):
    wh = warehouse.load_warehouse(spark, data_dir("odd"))
    for report in (reports.rating_distribution, reports.businesses_by_category, reports.review_trend_all_businesses):
        assert canon_rows(report(spark, wh).collect()) == canon_rows(report(spark, data_dir("odd")).collect())
    plan = reports.rating_distribution(spark, wh)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<stars:" in plan and "text:" not in plan.split("ReadSchema")[1]


def test_category_split_edge_cases(spark):
    # made-up lists: blanks, padding, repeats, a trailing comma, NULL and 120 items
    long_list = ", ".join(f"c{i}" for i in range(120))
    df = spark.createDataFrame([("b1", "Food, , Bars ,Food,"), ("b2", None), ("b3", long_list), ("b4", "\tTab ")],
                               "business_id string, categories string")
    rows = model.explode_categories(df).collect()
    assert [r.category for r in rows if r.business_id == "b1"] == ["Food", "Bars", "Food"]
    assert not [r for r in rows if r.business_id == "b2"]
    assert len([r for r in rows if r.business_id == "b3"]) == 99
    assert [r.category for r in rows if r.business_id == "b4"] == ["\tTab"]


def test_unnest_row_count_is_commas_plus_one(spark):
    src = data_dir("odd")
    raw = Feeds(spark, src).raw("checkins")
    expected = raw.where(F.col("date").isNotNull()).agg(
        F.sum(F.regexp_count("date", F.lit(",")) + 1)).first()[0]
    assert unnest.unnest_checkins(raw).count() == expected


def test_unnesting_keeps_odd_items(spark):
    # made-up lists: one time, an unsorted list, a closing comma, and friends that are blank or called None
    checkins = spark.createDataFrame([("cafe", "2015-03-04 08:30:00"), ("bar", "2019-07-01 23:10:05, 2018-02-02 20:00:00"),
                                      ("shut", None)], "business_id string, date string")
    assert sorted(tuple(r) for r in unnest.unnest_checkins(checkins).collect()) == [
        ("bar", "2018-02-02 20:00:00"), ("bar", "2019-07-01 23:10:05"), ("cafe", "2015-03-04 08:30:00")]
    users = spark.createDataFrame([("u", "Kim", "v, w"), ("v", "Lee", "None"), ("w", "Mo", None), ("x", "Bo", "u, , None")],
                                  "user_id string, name string, friends string")
    got = sorted(tuple(r) for r in unnest.unnest_friends(users).collect())
    assert got == [("u", "v"), ("u", "w"), ("x", ""), ("x", "None"), ("x", "u")]


def test_data_dictionary_lists_every_column():
    rows = data_dictionary_rows()
    assert len(rows) == sum(len(t.columns) for t in WAREHOUSE.values()) == 49
    assert all(r[5] for r in rows)


def test_scalar_check_fails_on_no_row_or_wrong_value(spark):
    quality.check_sql_scalar(spark, "SELECT count(*) > 0 FROM range(3)", True)
    with pytest.raises(ValueError):
        quality.check_sql_scalar(spark, "SELECT 1 FROM range(0)", 1)
    with pytest.raises(ValueError):
        quality.check_sql_scalar(spark, "SELECT count(*) = 0 FROM range(3)", True)


def c_type(spec, name):
    return spec.column(name).type.simpleString() if name in spec.column_names else None


def test_each_quality_rule_fails_on_its_dirty_table(spark):
    # made-up warehouse: two rows per table with NULL in every column and stars of 6; fact_tip is empty
    frames = {}
    for name, spec in WAREHOUSE.items():
        six = 6.0 if c_type(spec, "stars") == "float" else 6
        row = tuple(six if c.name == "stars" else None for c in spec.columns)
        frames[name] = spark.createDataFrame([row, row], spec.struct)
    frames["fact_tip"] = spark.createDataFrame([], WAREHOUSE["fact_tip"].struct)
    report = {(r.table_name, r.column_name, r.rule): r.passed
              for r in quality.quality_report(lambda t: frames[t]).collect()}
    assert len(report) == 26
    for (table, column, rule), passed in report.items():
        if rule == "not_empty":
            assert passed == (table != "fact_tip"), (table, rule)
        elif table != "fact_tip":
            assert not passed, (table, column, rule)
    with pytest.raises(ValueError):
        quality.assert_quality(quality.quality_report(lambda t: frames[t]))


def test_blank_name_breaks_not_blank(spark):
    # a made-up user whose name is only spaces
    spec = WAREHOUSE["dim_user"]
    row = tuple("  " if c.name == "name" else ("u1" if c.name == "user_id" else None) for c in spec.columns)
    frames = {t: spark.createDataFrame([row if t == "dim_user" else None], s.struct) if t == "dim_user"
              else spark.createDataFrame([], s.struct) for t, s in WAREHOUSE.items()}
    report = {(r.table_name, r.column_name, r.rule): r.violations
              for r in quality.quality_report(lambda t: frames[t]).collect()}
    assert report[("dim_user", "name", "not_blank")] == 1
    assert report[("dim_user", "user_id", "not_null")] == 0


def test_created_tables_carry_column_comments_and_keep_rows(spark):
    from starfold.operators.loading import Warehouse
    wh = Warehouse(spark)
    assert "dim_user" in wh.create_schema()
    cols = {c.name: c.description for c in spark.catalog.listColumns(f"{wh.database}.dim_user")}
    assert cols["name"] == WAREHOUSE["dim_user"].column("name").description
    wh.append("dim_user", spark.createDataFrame([("u1", "Ann")], "user_id string, name string"))
    assert wh.create_schema() == []
    assert wh.table("dim_user").count() == 1


def test_replace_keeps_old_rows_when_the_new_load_fails(spark):
    from starfold.operators.loading import Warehouse
    from starfold.functions.conform import parse_time_strict
    wh = Warehouse(spark)
    wh.create_schema()
    wh.replace("dim_business", spark.createDataFrame([("b1", "One")], "business_id string, name string"))
    # made-up bad input: a time that cannot parse makes the new load fail mid-write
    bad = spark.createDataFrame([("b2", "2021-02-29 00:00:00")], "business_id string, t string").select(
        "business_id", parse_time_strict("t", "t").cast("string").alias("name"))
    with pytest.raises(Exception):
        wh.replace("dim_business", bad)
    assert [tuple(r)[:2] for r in wh.table("dim_business").collect()] == [("b1", "One")]
    with pytest.raises(ValueError):
        wh.load("dim_business", bad, "merge")
