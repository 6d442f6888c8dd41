"""The written warehouse, its checks and its processed zone, compared with DuckDB."""

import pytest

from starfold.plans import reference_sql as R
from starfold.plans import warehouse as W
from tests.conftest import data_dir
from tests.frames import assert_same, duck

CASES = {
    "unnest_checkins": (W.unnest_checkins, R.UNNESTED_CHECKINS),
    "unnest_friends": (W.unnest_friends, R.UNNESTED_FRIENDS),
    "stage_checkins": (W.stage_checkins, R.STAGED_CHECKINS),
    "stage_friends": (W.stage_friends, R.STAGED_FRIENDS),
    "build_warehouse": (W.build_warehouse, R.WAREHOUSE_ROW_COUNTS),
    "rerun_warehouse": (W.rerun_warehouse, R.RERUN_ROW_COUNTS),
    "quality_suite": (W.quality_suite, R.QUALITY_CHECKS),
    "check_keys": (W.check_keys, R.KEY_AUDIT),
    "reject_report": (W.reject_report, R.REJECTS_BY_REASON),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, name, folder):
    job, sql = CASES[name]
    src = data_dir(folder)
    assert_same(job(spark, src), duck(src, sql), name)


def test_unknown_mode_fails_before_any_write(spark):
    from starfold.operators.loading import Warehouse
    src = data_dir("odd")
    wh = W.load_warehouse(spark, src, Warehouse(spark))
    before = sorted(tuple(r) for r in W.table_counts(wh).collect())
    with pytest.raises(ValueError):
        W.load_warehouse(spark, src, wh, fact_mode="merge")
    with pytest.raises(ValueError):
        W.load_warehouse(spark, src, wh, dimension_mode="upsert")
    assert sorted(tuple(r) for r in W.table_counts(wh).collect()) == before


def test_dimension_append_mode_doubles_dimensions(spark):
    from starfold.operators.loading import Warehouse
    src = data_dir("odd")
    out = {r.table_name: (r.n_first, r.n_second)
           for r in W.rerun_warehouse(spark, src, dimension_mode="append").collect()}
    assert out["dim_user"][1] == 2 * out["dim_user"][0]
    assert out["dim_business"][1] == 2 * out["dim_business"][0]
    assert out["dim_date"][1] == out["dim_date"][0]
