"""Physical layout of warehouse tables: bucketing for shuffle-free joins, Z-order for data skipping.

* ``write_bucketed`` saves a table bucketed and sorted on a key; two tables
  bucketed alike on the join key join without an Exchange.
* ``write_clustered`` cuts every key into the same number of ranges and
  interleaves the bits of the range numbers (Morton order). Each file holds one
  cell of that grid, so it covers a narrow slice of every key and Parquet
  min/max statistics skip files whichever key a filter uses.
* ``write_for_lookup`` deals rows to folders by the hash of one key and gives every file a Bloom filter of it;
  ``lookup`` then opens only folders that a wanted key belongs to and skips row groups that can't hold it.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starfold.operators.loading import Warehouse
from starfold.operators.numbering import kept

FINER_BITS = 2  # rows inside a file are ordered by ranges four times as fine per key


def write_bucketed(wh: Warehouse, df: DataFrame, table: str, key: str, buckets: int, splits: int = 4) -> DataFrame:
    """Save ``df`` as a catalog table bucketed and sorted on ``key``; returns the table.

    Rows are gathered by bucket first, so a bucket has about ``splits`` files however many tasks read ``df``, and
    a key that holds a large share of the rows is written by several tasks.
    """
    wh.create_schema({})
    bucket = F.pmod(F.hash(key), F.lit(buckets))
    (df.repartition(buckets * splits, bucket, F.pmod(F.xxhash64(*df.columns), F.lit(splits)))
     .write.mode("overwrite").format("parquet")
     .option("path", f"{wh.root}/{table}")
     .bucketBy(buckets, key).sortBy(key)
     .saveAsTable(wh.qualified(table)))
    return wh.table(table)


#: A clustered file has about so many rows at most; larger tables get more files.
FILE_ROWS = 2_000_000


def range_starts(df: DataFrame, key: str, ranges: int) -> list:
    """The smallest value of each but the first of up to ``ranges`` even ranges of a key, compared as whole values."""
    held = df.select(key).where(F.col(key).isNotNull()).repartitionByRange(ranges, key)
    starts = held.withColumn("_range", F.spark_partition_id()).groupBy("_range").agg(F.min(key).alias("start"))
    return sorted(r.start for r in starts.collect())[1:]


def z_order(df: DataFrame, keys: list[str], bits: int) -> Column:
    """The interleaved range numbers of ``keys``, each cut into up to ``2 ** bits`` ranges; NULLs take the last one.

    ``df`` needs the keys only, and is read once per key.
    """
    z = F.lit(0).cast("long")
    for j, key in enumerate(keys):
        starts, last = range_starts(df, key, 1 << bits), (1 << bits) - 1
        below = reduce(lambda n, start: n + (F.col(key) >= F.lit(start)).cast("int"), starts, F.lit(0))
        # a key with few distinct values is spread over all range numbers, so that it still splits on its top bit
        number = F.coalesce(F.floor(below * F.lit((last + 1) / (len(starts) + 1))), F.lit(last)).cast("long")
        for bit in range(bits):
            one = F.shiftright(number, bit).bitwiseAND(F.lit(1))
            z = z.bitwiseOR(F.shiftleft(one, bit * len(keys) + len(keys) - 1 - j))
    return z


def write_clustered(df: DataFrame, path: str, keys: list[str], files: int) -> DataFrame:
    """Write ``df`` as at most ``files`` Parquet files clustered on ``keys`` with equal weight.

    A file holds one cell of the grid of key ranges, so empty cells give fewer files, and tables of more than
    ``FILE_ROWS`` rows a file give more. ``df`` is computed once for its keys, which are written beside the result,
    and once for its rows. Returns the written rows.
    """
    held = kept(df.select(*keys), f"{path}-keys")
    cell_bits = max(files.bit_length() - 1, (held.count() // FILE_ROWS).bit_length())
    files = 1 << cell_bits
    bits = -(-cell_bits // len(keys)) + FINER_BITS
    ordered = df.withColumn("_z", z_order(held, keys, bits))
    (ordered.withColumn("z_cell", F.shiftright("_z", bits * len(keys) - cell_bits))
     .repartitionByRange(files, "z_cell").sortWithinPartitions("z_cell", "_z").drop("_z")
     .write.mode("errorifexists").partitionBy("z_cell").parquet(path))
    return df.sparkSession.read.parquet(path).select(df.columns)


#: Up to so many wanted keys are compared in the scan itself, where the Bloom filters of the files rule row groups out.
SCANNED_KEYS = 100


def cell_of(key: str, cells: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(cells)).cast("int")


def write_for_lookup(df: DataFrame, path: str, key: str, cells: int) -> DataFrame:
    """Write ``df`` for lookups by ``key`` and return the written rows with their folder number, ``key_cell``.

    A key that holds a large share of the rows is written by several tasks. Keys are stored without a dictionary, which
    unique values would only fill up.
    """
    dealt = df.withColumn("key_cell", cell_of(key, cells))
    (dealt.hint("rebalance", "key_cell").sortWithinPartitions("key_cell", key)
     .write.mode("errorifexists").partitionBy("key_cell")
     .option(f"parquet.bloom.filter.enabled#{key}", "true").option("parquet.bloom.filter.adaptive.enabled", "true")
     .option(f"parquet.enable.dictionary#{key}", "false")
     .parquet(path))
    return df.sparkSession.read.schema(dealt.schema).parquet(path)


def possible_rows(stored: DataFrame, key: str, cells: int, wanted: DataFrame) -> DataFrame:
    """The part of a table written for lookup that has to be read for the ``wanted`` keys (distinct, not null)."""
    used = wanted.select(cell_of(key, cells).alias("key_cell")).distinct().collect()
    part = stored.where(F.col("key_cell").isin([r.key_cell for r in used]))
    few = [r[key] for r in wanted.select(key).limit(SCANNED_KEYS + 1).collect()]
    if few and len(few) <= SCANNED_KEYS:
        part = part.where(reduce(or_, [F.col(key) == value for value in few]))
    return part.drop("key_cell")


def lookup(stored: DataFrame, key: str, cells: int, wanted: DataFrame) -> DataFrame:
    """All stored rows of each wanted key with ``found`` true, and one row with ``found`` false for a key without any.

    A key wanted twice counts once; a missing key (null) asks for nothing. ``wanted`` is read several times.
    """
    wanted = wanted.select(key).where(F.col(key).isNotNull()).distinct()
    part = possible_rows(stored, key, cells, wanted)
    found = part.join(wanted, key, "left_semi").withColumn("found", F.lit(True))
    absent = wanted.join(part.select(key), key, "left_anti").withColumn("found", F.lit(False))
    return found.unionByName(absent, allowMissingColumns=True)
