"""A merged delivery against the same merge in plain Python, also when it is stopped or repeated."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from starfold.operators.loading import Warehouse
from starfold.plans import deliveries as D
from starfold.plans import warehouse as W
from starfold.schema import RAW_SCHEMAS
from starfold.sources.feeds import read_feed
from tests.conftest import data_dir
from tests.frames import canon_rows

TABLES = W.DIMENSIONS + W.FACTS


def contents(wh):
    return {t: canon_rows(wh.table(t).collect()) for t in (*TABLES, "dim_date", *[f"quarantine_{t}" for t in TABLES])}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_last_good_record_replaces_all_rows_of_its_id(spark, folder):
    src = data_dir(folder)
    wh = W.load_warehouse(spark, src)
    before = {t: [tuple(r) for r in wh.table(t).collect()] for t in TABLES}
    got = {r.table_name: r for r in D.apply_next_delivery(spark, src, wh).collect()}

    # every delivered record with its place in the delivery, as rows of its own table and of those un-nested from it
    lines, updates = read_feed(spark, src, "feed_lines"), read_feed(spark, src, "business_updates")
    delivered = defaultdict(list)
    for feed, kind, key in (("user", "reviewers", "user_id"), ("business", "businesses", "business_id"), ("review", "reviews", "review_id")):
        rows = [(0, r.line_id, r) for r in D.json_lines.records(lines, feed, "line_id").collect()]
        if kind == "businesses":
            rows += [(1, r.delivery_date.toordinal(), r) for r in updates.collect()]
        for _, _, r in sorted(rows, key=lambda x: x[:2]):
            delivered[kind].append(r)
    needed = {"reviewers": ["name"], "businesses": ["name"], "reviews": ["user_id", "business_id", "stars", "date", "text"]}
    last = {}
    for kind, rows in delivered.items():
        key, kept = D.KEYED[kind][0], {}
        for r in rows:
            if all(r[c] is not None and str(r[c]).strip(" \t\n\r\f\v") != "" for c in [key, *needed[kind]]):
                kept[r[key][:22]] = tuple(r[c] for c in RAW_SCHEMAS[kind].names)
        last[kind] = spark.createDataFrame(list(kept.values()), RAW_SCHEMAS[kind])
    last["tips"], last["checkins"] = (D.json_lines.records(lines, f) for f in ("tip", "checkin"))
    new = {t: [tuple(r) for r in D.model.split_rejects(rows, t)[0].collect()] for t, rows in D.candidates(last).items()}
    for t in TABLES:
        kept = before[t]
        if t in D.REPLACED_BY:
            kind = D.REPLACED_BY[t]
            key = D.KEYED[kind][0]
            at, gone = wh.table(t).columns.index(key), {r[key][:22] for r in last[kind].collect()}
            kept = [r for r in kept if r[at] not in gone]
        assert canon_rows(wh.table(t).collect()) == canon_rows(kept + new[t]), t
        assert (got[t].n_before, got[t].n_delivered, got[t].n_after) == (len(before[t]), len(new[t]), len(kept) + len(new[t]))
    assert got["dim_business"].n_delivered and got["fact_review"].n_delivered


def test_stopped_and_repeated_runs_give_the_same_warehouse(spark, monkeypatch):
    """One run stops before the ledger is written, the next between two tables, the third completes, the fourth repeats."""
    src = data_dir("sf0.001")
    whole, wh = W.load_warehouse(spark, src), W.load_warehouse(spark, src)
    start = contents(wh)
    D.apply_next_delivery(spark, src, whole)
    expected = contents(whole)
    assert expected != start

    class Stopped(Exception):
        pass

    def stop(*_):
        raise Stopped

    point, pointed = Warehouse.point_at, []

    def only_three(self, table, *more):
        if len(pointed) == 3:
            raise Stopped
        pointed.append(table)
        point(self, table, *more)

    with monkeypatch.context() as m:
        m.setattr(Warehouse, "append", stop)
        with pytest.raises(Stopped):
            D.apply_next_delivery(spark, src, wh)
    assert contents(wh) == start
    with monkeypatch.context() as m:
        m.setattr(Warehouse, "point_at", only_three)
        with pytest.raises(Stopped):
            D.apply_next_delivery(spark, src, wh)
    assert contents(wh) not in (start, expected)
    for _ in range(2):
        report = D.apply_next_delivery(spark, src, wh).collect()
        assert contents(wh) == expected
    assert all(r.n_before == r.n_after for r in report)


def test_merge_into_a_fact_laid_out_by_day(spark):
    src = data_dir("sf0.001")
    plain, by_day = W.load_warehouse(spark, src), W.load_warehouse(spark, src)
    by_day.lay_out_by("fact_review", ("date_id",))
    for wh in (plain, by_day):
        D.apply_next_delivery(spark, src, wh)
    assert by_day.partition_columns("fact_review") == ("date_id",)
    columns = plain.table("fact_review").columns
    assert canon_rows(by_day.table("fact_review").select(columns).collect()) == canon_rows(plain.table("fact_review").collect())
    assert by_day.table("dim_date").agg(F.max("date_id")).first()[0] >= by_day.table("fact_review").agg(F.max("date_id")).first()[0]


def test_lines_are_parsed_once(spark, tmp_path):
    # made-up lines: good ones, one with a key twice, a cut one, one without an id, no line, no feed, an unknown feed
    lines = spark.createDataFrame([
        (1, "tip", '{"User_ID": "u", "business_id": "b", "text": "nice", "date": "2020-01-02 03:04:05", "compliment_count": "2"}'),
        (2, "tip", '{"user_id": "u", "business_id": "b", "text": null}'), (2, "tip", '{"user_id": "u", "business_id": "b", "text": null}'),
        (3, "user", '{"user_id": "u", "USER_ID": "v"}'), (4, "business", '{"business_id": "b"'), (5, "review", '{"text": "no id"}'),
        (6, "checkin", None), (7, None, '{"business_id": "b"}'), (8, "photo", '{"business_id": "b"}'),
        (9, "business", '{"business_id": "b", "name": "", "hours": {"open": 8}}')], "line_id long, feed string, line string")
    parsed = D.parse_once(lines, str(tmp_path))
    for made in (D.json_lines.validate_feed_lines, *[lambda x, f=f: D.json_lines.records(x, f, "line_id") for f in D.json_lines.TABLE_OF_FEED]):
        assert canon_rows(made(parsed).collect()) == canon_rows(made(lines).collect())
        assert "json" not in made(parsed)._jdf.queryExecution().optimizedPlan().toString().lower()
    assert D.json_lines.validate_feed_lines(parsed).count() == 4 and D.json_lines.records(parsed, "tip").count() == 3


def test_ids_are_as_small_to_spark_as_they_are(spark, tmp_path):
    # made-up reviews with long texts, each sent twice, and one without an id
    text = " ".join(str(i * i) for i in range(3000))
    line = '{"review_id": "%s", "user_id": "u", "business_id": "b", "stars": 4, "date": "2020-01-02 03:04:05", "text": "%s%s"}'
    rows = [(i, "review", line % (f"r{i % 200}", i, text)) for i in range(400)] + [(400, "review", line % (" ", "", text))]
    lines = D.parse_once(spark.createDataFrame(rows, "line_id long, feed string, line string"), str(tmp_path))
    _, last, ids = D.land(spark, lines, spark.createDataFrame([], RAW_SCHEMAS["business_updates"]), str(tmp_path))
    assert sorted(r.review_id for r in ids["reviews"].collect()) == sorted(f"r{i}" for i in range(200))

    def estimated(rows):
        return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    assert estimated(ids["reviews"]) * 5 < estimated(last["reviews"].select("review_id"))
