"""Lasting whole-number keys for users and businesses, and facts that refer to them.

A key table per dimension remembers which number belongs to which id. New ids get the numbers after the highest one
given so far, in ranges per task; numbers given before never change. Number 0 is the unknown member, to which facts
refer whose id no dimension row has.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starfold.operators.loading import Warehouse
from starfold.operators.numbering import number_rows
from starfold.schema import DIMENSIONS, FACTS, WAREHOUSE, Column, Table
from starfold.session import new_work_dir

UNKNOWN = 0
KEYED = "_keyed"  # ends the names of tables with surrogate keys
#: Fact columns that hold ids, with the dimension they refer to.
REFERENCES = {"user_id": "dim_user", "friend_id": "dim_user", "business_id": "dim_business"}


def key_table(dimension: str) -> Table:
    return Table(f"{dimension}_keys", (Column("natural_key", T.StringType(), description="id; NULL for the unknown member"),
                                       Column("surrogate_key", T.LongType(), description="lasting number of the id")))


def keyed_table(table: str) -> Table:
    """A table's declaration with numbers in place of ids; a dimension keeps its id and gets its number beside it."""
    spec, columns = WAREHOUSE[table], []
    for c in spec.columns:
        if table in DIMENSIONS or c.name not in REFERENCES:
            columns.append(c)
        else:
            columns.append(Column(key_name(c.name), T.LongType(), None, False, f"surrogate key: {c.description}"))
    own = [Column("surrogate_key", T.LongType(), None, False, "lasting number of the id")] if table in DIMENSIONS else []
    return dataclasses.replace(spec, name=table + KEYED, columns=(*own, *columns))


def key_name(id_column: str) -> str:
    return id_column.removesuffix("_id") + "_key"


def give_keys(wh: Warehouse, dimension: str) -> DataFrame:
    """The dimension's key table, after every id without a number got one."""
    spec, id_column = key_table(dimension), WAREHOUSE[dimension].primary_key
    wh.create_schema({spec.name: spec})
    wh.load_if_empty(spec.name, wh.spark.createDataFrame([(None, UNKNOWN)], spec.struct))
    given = wh.table(spec.name)
    ids = wh.table(dimension).select(F.col(id_column).alias("natural_key")).distinct().join(given, "natural_key", "left_anti")
    highest = given.agg(F.max("surrogate_key")).first()[0]
    numbered = number_rows(ids, new_work_dir(wh.spark, "new-keys"), name="surrogate_key")
    wh.append(spec.name, numbered.withColumn("surrogate_key", F.col("surrogate_key") + F.lit(highest + 1)))
    return wh.table(spec.name)


def with_keys(rows: DataFrame, keys: dict[str, DataFrame]) -> DataFrame:
    """Facts with a number for each of their ids. Ids are compared exactly; unmatched ones get the unknown member."""
    for column in [c for c in rows.columns if c in REFERENCES]:
        known = keys[REFERENCES[column]].select(F.col("natural_key").alias(column), F.col("surrogate_key").alias(key_name(column)))
        rows = rows.join(known, column, "left").drop(column).fillna(UNKNOWN, key_name(column))
    return rows


def assign_keys(wh: Warehouse) -> DataFrame:
    """Write both dimensions and the five facts with surrogate keys; returns how often facts refer to each member.

    One row per member: dimension, natural_key, surrogate_key, n_references.
    """
    keys = {d: give_keys(wh, d) for d in DIMENSIONS}
    specs = {t: keyed_table(t) for t in DIMENSIONS + FACTS}
    wh.create_schema({s.name: s for s in specs.values()})
    for d in DIMENSIONS:
        known = keys[d].withColumnRenamed("natural_key", WAREHOUSE[d].primary_key)
        wh.replace(specs[d].name, wh.table(d).join(known, WAREHOUSE[d].primary_key))
    counts = {d: [] for d in DIMENSIONS}
    for t in FACTS:
        wh.replace(specs[t].name, with_keys(wh.table(t), keys))
        for column in [c.name for c in WAREHOUSE[t].columns if c.name in REFERENCES]:
            counts[REFERENCES[column]].append(wh.table(specs[t].name).groupBy(F.col(key_name(column)).alias("surrogate_key")).count())
    parts = []
    for d in DIMENSIONS:
        used = counts[d][0]
        for more in counts[d][1:]:
            used = used.unionByName(more)
        used = used.groupBy("surrogate_key").agg(F.sum("count").alias("n_references"))
        parts.append(keys[d].join(used, "surrogate_key", "left").select(
            F.lit(d).alias("dimension"), "natural_key", "surrogate_key", F.coalesce("n_references", F.lit(0)).cast("long").alias("n_references")))
    return parts[0].unionByName(parts[1])
