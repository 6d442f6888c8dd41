"""Stored reports equal those made from the feeds; the dictionary shows comments and missing values as they are."""

import pytest

from starfold.plans import warehouse as W
from starfold.plans import warehouse_jobs as J
from starfold.schema import WAREHOUSE
from tests.conftest import data_dir
from tests.frames import canon_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_reports_and_dictionary(spark, folder):
    src = data_dir(folder)
    wh = W.load_warehouse(spark, src)
    for _ in range(2):
        summary = {r.report: (r.n_rows, r.total) for r in J.warehouse_reports(spark, "no such folder", wh).collect()}
    assert len(summary) == 11
    for name, (job, column) in J.STORED_REPORTS.items():
        expected = job(spark, src).collect()
        assert canon_rows(wh.table(f"report_{name}").collect()) == canon_rows(expected), name
        assert summary[name] == (len(expected), sum(r[column] or 0 for r in expected))

    # a made-up comment set in the catalog after the load
    spark.sql(f"ALTER TABLE {wh.qualified('fact_tip')} CHANGE COLUMN text text STRING COMMENT 'what the user wrote'")
    found = {(r.table_name, r.column_name): r for r in J.data_dictionary(spark, src, wh).collect()}
    assert len(found) == 49 and found["fact_tip", "text"].column_description == "what the user wrote"
    for (table, column), r in found.items():
        missing = wh.table(table).where(f"`{column}` is null").count()
        assert r.n_nulls == missing and (r.nullable == "NULL" or missing == 0)
        assert r.column_description and r.data_type == WAREHOUSE[table].column(column).type.simpleString()
    assert sorted(r.is_key for r in found.values() if r.is_key) == ["FK"] * 11 + ["PK"] * 4
