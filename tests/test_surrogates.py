"""Surrogate keys: one lasting number per member, and facts that refer to members by it."""

from collections import Counter

import pytest

from starfold.operators import surrogates as S
from starfold.operators.loading import Warehouse
from starfold.plans import warehouse as W
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def wh(spark) -> Warehouse:
    return W.load_warehouse(spark, data_dir("odd"))


def test_counts_and_lasting_keys(spark, wh):
    found = {d: {r.natural_key: r for r in S.assign_keys(wh).collect() if r.dimension == d} for d in W.DIMENSIONS}
    refer = {d: Counter() for d in W.DIMENSIONS}
    for t in W.FACTS:
        for column, d in S.REFERENCES.items():
            if column in wh.table(t).columns:
                refer[d].update(r[0] for r in wh.table(t).select(column).collect())
    for d, members in found.items():
        ids = {r[0] for r in wh.table(d).select(W.WAREHOUSE[d].primary_key).collect()}
        assert set(members) == ids | {None}
        assert len({r.surrogate_key for r in members.values()}) == len(members)
        for name, r in members.items():
            expected = refer[d][name] if name is not None else sum(n for i, n in refer[d].items() if i not in ids)
            assert r.n_references == expected, (d, name)

    # made-up members that a later load adds
    wh.append("dim_user", spark.createDataFrame([("new-1", "A"), ("new-2", "B"), ("new-2", "B")], "user_id string, name string"))
    later = {r.natural_key: r.surrogate_key for r in S.assign_keys(wh).collect() if r.dimension == "dim_user"}
    before = {name: r.surrogate_key for name, r in found["dim_user"].items()}
    assert {name: later[name] for name in before} == before
    assert set(later) - set(before) == {"new-1", "new-2"} and len(set(later.values())) == len(later)


def test_keyed_tables_join_back(spark, wh):
    S.assign_keys(wh)
    facts, users = wh.table("fact_tip_keyed"), wh.table("dim_user_keyed")
    assert "user_id" not in facts.columns and facts.count() == wh.row_count("fact_tip")
    by_number = facts.join(users, facts.user_key == users.surrogate_key).count()
    assert by_number == wh.table("fact_tip").join(wh.table("dim_user"), "user_id").count()
