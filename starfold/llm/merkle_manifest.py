"""A manifest that proves which documents a data set holds: a tree of SHA-256 digests whose parents keep hash states.

Documents are leaves, in ascending order of their ids, of one tree per group (such as a language); the roots of these
trees are the leaves of one more. A parent's digest is the SHA-256 of its children's digests in hexadecimal, written
one after the other. Each parent keeps the state that the hash had before each child. To see what another digest in
place of one child would give, the state before that child is resumed with the new digest and the siblings to its
right; what stands to its left is never hashed again.

Trees are built in units of ``UNIT_LEVELS`` levels. A unit is one row of the manifest with all states and digests of
its nodes, and no task holds more than one, however many documents there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starfold.llm.groups import written
from starfold.llm.midstates import START, absorb, finish, from_bytes, in_hex, to_bytes

FAN_OUT = 2
UNIT_LEVELS = 12


def field(value: Column) -> Column:
    """A value with its length in bytes before it, so that no two records read alike; ``-`` for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def record_digest(*values: Column) -> Column:
    return F.sha2(F.concat(*[field(v) for v in values]), 256)


def depth(size: int, fan_out: int) -> int:
    """Levels above ``size`` nodes until one is left."""
    levels = 0
    while size > 1:
        size, levels = ceil(size / fan_out), levels + 1
    return levels


class Unit:
    """The nodes of a few levels: each level's digests, and its parents' states before every child but the first."""

    def __init__(self, fan_out: int, digests: list[np.ndarray], states: list[np.ndarray]):
        self.fan_out, self.digests, self.states = fan_out, digests, states

    @classmethod
    def build(cls, leaves: np.ndarray, levels: int, fan_out: int) -> Unit:
        digests, states = [leaves], []
        for _ in range(levels):
            below = digests[-1]
            size = below.shape[1]
            parents = -(-size // fan_out)
            state, kept = np.repeat(START, parents, 1), []
            for slot in range(fan_out):
                if slot:
                    kept.append(state.copy())
                have = -(-(size - slot) // fan_out)  # only the last parents can lack a child
                if have > 0:
                    state[:, :have] = absorb(state[:, :have], in_hex(below[:, slot::fan_out]))
            states.append(np.stack(kept))
            digests.append(finish(state, np.minimum(fan_out, size - np.arange(parents) * fan_out)))
        return cls(fan_out, digests, states)

    @property
    def top(self) -> bytes:
        return to_bytes(self.digests[-1])[0]

    def to_bytes(self) -> bytes:
        return b"".join(np.ascontiguousarray(x).tobytes() for x in [*self.digests, *self.states])

    @classmethod
    def from_bytes(cls, data: bytes, size: int, levels: int, fan_out: int) -> Unit:
        words, at = np.frombuffer(data, np.uint32), 0
        sizes = [size]
        for _ in range(levels):
            sizes.append(-(-sizes[-1] // fan_out))
        found = []
        for shape in [(8, n) for n in sizes] + [(fan_out - 1, 8, n) for n in sizes[1:]]:
            found.append(words[at:at + np.prod(shape)].reshape(shape))
            at += np.prod(shape)
        return cls(fan_out, found[:levels + 1], found[levels + 1:])

    def steps(self, at: np.ndarray) -> np.ndarray:
        """For every level above the given leaves: slot, number of children, state before the slot, and siblings.

        The shape is (levels, leaves, 10 + 8 * (fan-out - 1)); missing siblings are zero.
        """
        out = np.zeros((len(self.states), len(at), 10 + 8 * (self.fan_out - 1)), np.uint32)
        for step, below, states in zip(out, self.digests, self.states, strict=False):
            parent, slot = at // self.fan_out, at % self.fan_out
            size = np.minimum(self.fan_out, below.shape[1] - parent * self.fan_out)
            step[:, 0], step[:, 1] = slot, size
            before = np.concatenate([np.repeat(START[None], states.shape[2], 2), states])
            step[:, 2:10] = before[slot, :, parent]
            for i in range(self.fan_out - 1):
                child = i + (i >= slot)
                have = child < size
                step[have, 10 + 8 * i:18 + 8 * i] = below[:, (parent * self.fan_out + child)[have]].T
            at = parent
        return out


def fold(digests: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """The digest at the top if the leaves were these, each on its own: resume the state, add the right siblings."""
    for step in steps:
        slot, size = step[:, 0], step[:, 1]
        state = absorb(np.ascontiguousarray(step[:, 2:10].T), in_hex(digests))
        for i in range((step.shape[1] - 10) // 8):
            right = np.flatnonzero((i >= slot) & (i + 1 < size))
            if len(right):
                state[:, right] = absorb(state[:, right], in_hex(step[right, 10 + 8 * i:18 + 8 * i].T))
        digests = finish(state, size)
    return digests


def siblings(steps: np.ndarray) -> list[bytes]:
    """All siblings on each leaf's way up, level by level, left to right."""
    out = [b""] * steps.shape[1]
    for step in steps:
        data = step[:, 10:].astype(">u4")
        out = [have + row.tobytes()[:32 * (n - 1)] for have, row, n in zip(out, data, step[:, 1].tolist(), strict=True)]
    return out


def in_order(rows: DataFrame, path: str) -> DataFrame:
    """Number rows within their tree, by id and digest: adds ``at`` (from 0) and ``size``; no task holds a tree.

    Rows are sorted in ranges and written. Places count on from the totals of the earlier ranges.
    """
    order = ["tree_key", "doc_id", "leaf"]
    held = written(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn("_row", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_row", 33)), path)
    parts = held.groupBy("tree_key", "_part").agg(F.count(F.lit(1)).alias("n"), F.min("_row").alias("first"))
    tree = Window.partitionBy("tree_key")
    ahead = tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (parts.withColumn("before", F.coalesce(F.sum("n").over(ahead), F.lit(0))).withColumn("size", F.sum("n").over(tree))
             .withColumn("tree", (F.dense_rank().over(Window.orderBy("tree_key")) - 1).cast("long")).drop("n"))
    return (held.join(parts, ["tree_key", "_part"]).withColumn("at", F.col("_row") - F.col("first") + F.col("before"))
            .drop("_row", "_part", "first", "before"))


def sorted_unit(table: pa.Table) -> pa.Table:
    return table.sort_by("at")


def climb(nodes: DataFrame, size: int, fan_out: int, path: str) -> tuple[DataFrame, DataFrame]:
    """From nodes (tree, at, size, digest): each one's steps up to its tree's root (tree, at, path), and the roots.

    ``size`` is that of the largest tree.
    """
    width = fan_out ** UNIT_LEVELS

    def unit(table: pa.Table) -> pa.Table:
        table = sorted_unit(table)
        held, n = table.num_rows, table.column("size")[0].as_py()
        built = Unit.build(from_bytes(table.column("digest").to_pylist()), min(UNIT_LEVELS, depth(n, fan_out)), fan_out)
        steps = built.steps(np.arange(held)).transpose(1, 0, 2)
        first = table.slice(0, 1)
        return pa.table({
            "tree": pa.array([first.column("tree")[0].as_py()] * (held + 1), pa.int64()),
            "unit": pa.array([first.column("unit")[0].as_py()] * (held + 1), pa.int64()),
            "at": pa.array([*table.column("at").to_pylist(), None], pa.int64()),
            "size": pa.array([ceil(n / width)] * (held + 1), pa.int64()),
            "digest": pa.array([None] * held + [built.top], pa.binary()),
            "path": pa.array([np.ascontiguousarray(s).tobytes() for s in steps] + [None], pa.binary())})

    done = written(nodes.withColumn("unit", F.floor(F.col("at") / width)).groupBy("tree", "unit")
                   .applyInArrow(unit, "tree long, unit long, at long, size long, digest binary, path binary"), f"{path}-{size}")
    tops = done.where("at is null").select("tree", F.col("unit").alias("at"), "size", "digest")
    ways = done.where("at is not null").select("tree", "unit", "at", "path")
    if size <= width:
        return ways.drop("unit"), tops.select("tree", "digest")
    above, roots = climb(tops, ceil(size / width), fan_out, path)
    above = above.select("tree", F.col("at").alias("unit"), F.col("path").alias("above"))
    return ways.join(above, ["tree", "unit"]).select("tree", "at", F.concat("path", "above").alias("path")), roots


def write_manifest(records: DataFrame, group: str, folder: str, fan_out: int = FAN_OUT) -> None:
    """Build the trees and write the manifest to ``folder``, which must be new and reachable by all executors.

    ``records`` has doc_id, leaf (a digest in hexadecimal, see ``record_digest``), the column ``group`` that names a
    document's tree, and any other columns, which the manifest keeps. Trees are ordered by name, null first. Records
    without an id come first in their tree, repeated ids are ordered by digest. No records give an empty manifest.

    Tables: ``leaves`` (records with tree and place), ``units`` (nodes, states and the way from each unit to the
    root) and ``roots``.
    """
    spark, width = records.sparkSession, fan_out ** UNIT_LEVELS
    named = records.withColumn("tree_key", F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit("")))
    leaves = written(in_order(named, f"{folder}/sorted").drop("tree_key").withColumn("unit", F.floor(F.col("at") / width)), f"{folder}/leaves")

    def unit(table: pa.Table) -> pa.Table:
        table = sorted_unit(table)
        n = table.column("size")[0].as_py()
        levels = min(UNIT_LEVELS, depth(n, fan_out))
        built = Unit.build(from_bytes(table.column("leaf").to_pylist()), levels, fan_out)
        return pa.Table.from_pylist([{"tree": table.column("tree")[0].as_py(), "at": table.column("unit")[0].as_py(),
                                      "size": ceil(n / width), "leaves": table.num_rows, "levels": levels,
                                      "digest": built.top, "nodes": built.to_bytes()}])

    units = written(leaves.select("tree", "unit", "at", "size", F.unhex("leaf").alias("leaf")).groupBy("tree", "unit")
                    .applyInArrow(unit, "tree long, at long, size long, leaves long, levels long, digest binary, nodes binary"),
                    f"{folder}/built")
    largest, trees = units.agg(F.coalesce(F.max("size"), F.lit(1)), F.countDistinct("tree")).first()
    ways, subroots = climb(units.select("tree", "at", "size", "digest"), largest, fan_out, f"{folder}/climb")
    over, root = climb(subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("at"),
                                       F.lit(trees).cast("long").alias("size"), "digest"), max(1, trees), fan_out, f"{folder}/join")
    over = over.select(F.col("at").alias("tree"), F.col("path").alias("over"))
    top = root.first()
    roots = written(subroots.join(over, "tree").select("tree", F.col("digest").alias("subroot"), "over",
                                                       F.lit(top and top["digest"]).cast("binary").alias("root")), f"{folder}/roots")
    (units.drop("size", "digest").join(ways, ["tree", "at"]).join(roots, "tree")
     .select("tree", F.col("at").alias("unit"), "leaves", "levels", "nodes", F.concat("path", "over").alias("path"), "subroot", "root")
     .write.parquet(f"{folder}/units"))


def prove(spark: SparkSession, folder: str, found: str = "leaf", fan_out: int = FAN_OUT) -> DataFrame:
    """One row per record: doc_id, leaf, subroot, root, siblings and folded_root.

    ``folded_root`` is the root that the manifest would have with the digest in column ``found`` in place of the
    record's own; it differs from ``root`` if the record does. ``siblings`` holds the digests that a proof needs
    besides the record's own, 32 bytes each, level by level from the leaf up. Digests are hexadecimal text.
    """
    def unit(leaves: pa.Table, units: pa.Table) -> pa.Table:
        leaves, row = sorted_unit(leaves), units.to_pylist()[0]
        held = Unit.from_bytes(row["nodes"], row["leaves"], row["levels"], fan_out)
        steps = held.steps(np.arange(row["leaves"]))
        above = np.frombuffer(row["path"], np.uint32).reshape(-1, 1, steps.shape[2])
        steps = np.concatenate([steps, np.repeat(above, row["leaves"], 1)])
        folded = fold(from_bytes(leaves.column("found").to_pylist()), steps)
        return pa.table({"doc_id": leaves.column("doc_id"), "leaf": leaves.column("leaf"),
                         "subroot": pa.array([row["subroot"]] * len(leaves), pa.binary()),
                         "root": pa.array([row["root"]] * len(leaves), pa.binary()),
                         "siblings": pa.array(siblings(steps), pa.binary()), "folded_root": pa.array(to_bytes(folded), pa.binary())})

    leaves = spark.read.parquet(f"{folder}/leaves")
    leaves = leaves.select("tree", "unit", "at", "doc_id", F.unhex("leaf").alias("leaf"), F.unhex(found).alias("found"))
    kind = leaves.schema["doc_id"].dataType.simpleString()
    folded = (leaves.groupBy("tree", "unit").cogroup(spark.read.parquet(f"{folder}/units").groupBy("tree", "unit"))
              .applyInArrow(unit, f"doc_id {kind}, leaf binary, subroot binary, root binary, siblings binary, folded_root binary"))
    return folded.select("doc_id", *[F.lower(F.hex(c)).alias(c) for c in ("leaf", "subroot", "root")], "siblings",
                         F.lower(F.hex("folded_root")).alias("folded_root"))
