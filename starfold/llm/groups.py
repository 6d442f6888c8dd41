"""Work on groups of rows of any size: linked groups, whole groups per Arrow chunk, large groups as pairs of blocks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfold.session import new_work_dir


def block_pairs(members: DataFrame, group: str, member: str, limit: int) -> DataFrame:
    """Deal each group out so that any two of its members meet in some unit of at most about 2 * ``limit`` rows.

    Adds the columns ``left``, ``right`` (which blocks meet in the unit) and ``own`` (the row's block). A
    group within the limit is one unit with left = right = 0.
    """
    sizes = members.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / limit).cast("int").alias("blocks"))
    dealt = (members.join(sizes, group)
             .withColumn("own", F.pmod(F.xxhash64(member), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    return (dealt.withColumn("left", F.least("own", "other")).withColumn("right", F.greatest("own", "other"))
            .drop("blocks", "other"))


def written(rows: DataFrame, path: str) -> DataFrame:
    """The rows written as Parquet and read again: small files share a task, and Spark sizes the next join anew."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


#: A filter of ids has 16 bits for each, and so many at most: half a million rows of 64 bits to broadcast.
MOST_FILTER_BITS = 1 << 25


def possibly_in(rows: DataFrame, ids: DataFrame, name: str = "id") -> DataFrame:
    """The rows whose id may be among ``ids``: all that are, and few of the others. Both ids are 64-bit fingerprints.

    The filter is broadcast; its size has a bound, beyond which it lets more of the others through.
    """
    bits = min(MOST_FILTER_BITS, 1 << max(10, (16 * ids.count()).bit_length()))
    place = F.col(name).bitwiseAND(bits - 1)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(63).cast("int"))
    held = ids.groupBy(F.shiftright(place, 6).alias("_at")).agg(F.bit_or(bit).alias("_bits"))
    return (rows.withColumn("_at", F.shiftright(place, 6)).join(F.broadcast(held), "_at")
            .where(F.col("_bits").bitwiseAND(bit) != 0).select(rows.columns))


def linked_groups(pairs: DataFrame) -> DataFrame:
    """(id, label) for every id in ``pairs`` (a, b; both long): the smallest id it can reach.

    Each round every id joins the first of its neighbours and itself, and the pairs are rewritten between those
    that were joined; what is left shrinks until no pair is. Odd rounds take the smallest id as the first, which
    settles groups linked through their smallest member at once. Even rounds take a new random order, which shortens
    chains of any order by a constant share. Rounds are kept as small tables in the session's shared folder.
    """
    work = new_work_dir(pairs.sparkSession, "groups")
    steps, left = [], pairs.where("a != b")
    while not steps or not left.isEmpty():
        at = len(steps) + 1
        rank = (lambda c: F.col(c)) if at % 2 else (lambda c, at=at: F.xxhash64(c, F.lit(at)))
        ends = left if steps else pairs
        near = ends.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e"))
        joined = (near.select(F.col("e.a").alias("id"), F.col("e.b").alias("other"))
                  .groupBy("id").agg(F.min_by("other", rank("other")).alias("other"))
                  .select("id", F.when(rank("id") <= rank("other"), F.col("id")).otherwise(F.col("other")).alias("label")))
        joined = written(joined, f"{work}/joined-{at}")
        steps.append(joined)
        left = (left.join(joined.select(F.col("id").alias("a"), F.col("label").alias("x")), "a")
                .join(joined.select(F.col("id").alias("b"), F.col("label").alias("y")), "b").where("x != y")
                .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
        left = written(left, f"{work}/left-{at}")
    labels = steps.pop()
    if not steps:
        return labels
    while steps:
        later = labels.select(F.col("id").alias("label"), F.col("label").alias("next"))
        labels = steps.pop().join(later, "label", "left").select("id", F.coalesce("next", "label").alias("label"))
        labels = written(labels, f"{work}/labels-{len(steps)}")
    least = labels.groupBy("label").agg(F.min("id").alias("least"))
    return labels.join(least, "label").select("id", F.col("least").alias("label"))


def together(rows: DataFrame, *keys: str) -> DataFrame:
    """Bring the rows of each key to one task, next to each other; Spark's sort spills, so size is no matter."""
    return rows.repartition(*keys).sortWithinPartitions(*keys)


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str],
                 most: int = 4000) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """From rows sorted by integer keys, chunks that hold whole groups, with the bounds of each group."""
    held: list[pa.RecordBatch] = []

    def chunk(last: bool) -> tuple[pa.RecordBatch | None, np.ndarray, pa.RecordBatch | None]:
        rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        new = np.zeros(rows.num_rows, bool)
        new[0] = True
        for k in keys:
            v = rows.column(k).to_numpy(zero_copy_only=False)
            new[1:] |= v[1:] != v[:-1]
        bounds = np.flatnonzero(new)
        if last:
            return rows, np.append(bounds, rows.num_rows), None
        if len(bounds) == 1:
            return None, bounds, rows
        return rows.slice(0, bounds[-1]), bounds, rows.slice(bounds[-1])

    waiting, goal = 0, most
    for batch in batches:
        for at in range(0, batch.num_rows, most):
            held.append(batch.slice(at, most))
            waiting += held[-1].num_rows
            if waiting < goal:
                continue
            whole, bounds, rest = chunk(False)
            held[:] = [rest]
            waiting = rest.num_rows
            goal = max(most, 2 * waiting)
            if whole is not None:
                yield whole, bounds
    if waiting:
        whole, bounds, _ = chunk(True)
        yield whole, bounds
