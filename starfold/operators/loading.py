"""Warehouse tables and load modes.

A ``Warehouse`` is a Spark catalog database whose tables are external
Parquet tables under one root folder. Loads follow three modes:

* replace ('delete-load'): the new rows are written to a fresh folder first,
  and only when that write has succeeded is the table pointed at it. A
  failed load leaves the old rows in place.
* append: rows are inserted next to the existing ones, without de-duplication.
* if-empty: rows are appended only when the table has no rows yet.

Columns are always bound by name and cast to the table's types before a
write, since ``insertInto`` binds by position.
"""

from __future__ import annotations

import dataclasses
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfold.schema import ALL_TABLES, Table
from starfold.session import new_work_dir

REPLACE = "delete-load"
APPEND = "append"
LOAD_MODES = (REPLACE, APPEND)
FOLLOWING = "__following"  # ends the name of a table that is about to take another's place


def check_mode(mode: str) -> str:
    if mode not in LOAD_MODES:
        raise ValueError(f"unknown load mode {mode!r}; expected one of {LOAD_MODES}")
    return mode


def quote(path: str) -> str:
    return path.replace("\\", "\\\\").replace("'", "\\'")


class Warehouse:
    """A catalog database of external Parquet tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str | None = None, database: str | None = None):
        self.spark = spark
        self.root = root or new_work_dir(spark, "warehouse")
        self.database = database or f"starfold_{uuid.uuid4().hex[:10]}"

    # ---------------------------------------------------------- names
    def qualified(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.qualified(table))

    # ---------------------------------------------------------- DDL
    def create_schema(self, tables: dict[str, Table] | None = None) -> list[str]:
        """Create the database and every missing table; existing tables and rows are kept."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` "
                       f"LOCATION '{quote(os.path.join(self.root, '_catalog'))}'")
        created = []
        for spec in (ALL_TABLES if tables is None else tables).values():
            if not self.exists(spec.name) and self.exists(spec.name + FOLLOWING):
                self._take_place(spec.name)  # a run stopped just before this step
            if not self.exists(spec.name):
                self.create_table(spec)
                created.append(spec.name)
        return created

    def create_table(self, spec: Table, location: str | None = None,
                     partitioned_by: tuple[str, ...] = ()) -> None:
        location = location or os.path.join(self.root, spec.name, "v0")
        parts = f" PARTITIONED BY ({', '.join(partitioned_by)})" if partitioned_by else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(spec.name)} ({spec.ddl_columns()}) "
            f"USING parquet{parts} LOCATION '{quote(location)}'")

    # ---------------------------------------------------------- loads
    def _conformed(self, table: str, df: DataFrame) -> DataFrame:
        """Bind ``df`` to the table's columns by name; a column ``df`` lacks is loaded as NULL."""
        have = set(df.columns)
        cols = self.table(table).schema
        return df.select(*[(F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
                           for f in cols.fields])

    def partition_columns(self, table: str) -> tuple[str, ...]:
        return tuple(c.name for c in self.spark.catalog.listColumns(self.qualified(table)) if c.isPartition)

    def write_version(self, table: str, df: DataFrame, partitioned_by: tuple[str, ...] | None = None) -> str:
        """Write ``df`` as a new version of a table, which readers don't see yet; returns its folder.

        It is partitioned like the table, or as asked. Rebalancing then gathers small partitions and lets large
        ones be written by several tasks.
        """
        parts = self.partition_columns(table) if partitioned_by is None else partitioned_by
        target = os.path.join(self.root, table, f"v-{uuid.uuid4().hex[:12]}")
        rows = self._conformed(table, df)
        if parts:
            rows.hint("rebalance", *parts).write.mode("errorifexists").partitionBy(*parts).parquet(target)
        else:
            rows.write.mode("errorifexists").parquet(target)
        return target

    def point_at(self, table: str, folder: str, partitioned_by: tuple[str, ...] | None = None) -> None:
        """Let a table show the version in ``folder``; doing so twice changes nothing.

        A partitioned table is declared over the folder under another name first, which then takes its place.
        """
        parts = self.partition_columns(table) if partitioned_by is None else partitioned_by
        if parts:
            following = dataclasses.replace(ALL_TABLES[table], name=table + FOLLOWING)
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(following.name)}")
            self.create_table(following, folder, parts)
            self.spark.sql(f"ALTER TABLE {self.qualified(following.name)} RECOVER PARTITIONS")
            self.spark.sql(f"DROP TABLE {self.qualified(table)}")
            self._take_place(table)
        else:
            self.spark.sql(f"ALTER TABLE {self.qualified(table)} SET LOCATION '{quote(folder)}'")
        self.spark.catalog.refreshTable(self.qualified(table))

    def _take_place(self, table: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.qualified(table + FOLLOWING)} RENAME TO {self.qualified(table)}")

    def replace(self, table: str, df: DataFrame) -> None:
        """Write ``df`` to a new folder, then point the table at it.

        The old folder is left untouched, so the table keeps its old rows if
        the write fails, and readers never see a half-empty table.
        """
        self.point_at(table, self.write_version(table, df))

    def lay_out_by(self, table: str, columns: tuple[str, ...]) -> None:
        """Partition a warehouse table by ``columns``, keeping its rows."""
        self.point_at(table, self.write_version(table, self.table(table), columns), columns)

    def append(self, table: str, df: DataFrame) -> None:
        self._conformed(table, df).write.insertInto(self.qualified(table))
        self.spark.catalog.refreshTable(self.qualified(table))

    def load(self, table: str, df: DataFrame, mode: str) -> None:
        check_mode(mode)
        if mode == REPLACE:
            self.replace(table, df)
        else:
            self.append(table, df)

    def load_if_empty(self, table: str, df: DataFrame) -> bool:
        """Append only when the table has no rows; returns whether it loaded."""
        if not self.table(table).isEmpty():
            return False
        self.append(table, df)
        return True

    def overwrite_partition(self, table: str, df: DataFrame, partition: dict[str, object]) -> None:
        """Replace exactly one partition of a partitioned table with ``df``'s rows.

        A static ``INSERT OVERWRITE ... PARTITION`` touches only that partition;
        when ``df`` is empty the partition ends up empty.
        """
        cols = [f for f in self.table(table).schema.fields if f.name not in partition]
        view = f"_starfold_slice_{uuid.uuid4().hex[:12]}"
        df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in cols]).createOrReplaceTempView(view)
        spec = ", ".join(f"`{k}` = {v!r}" if isinstance(v, str) else f"`{k}` = {v}" for k, v in partition.items())
        try:
            self.spark.sql(f"INSERT OVERWRITE TABLE {self.qualified(table)} PARTITION ({spec}) "
                           f"SELECT {', '.join('`' + f.name + '`' for f in cols)} FROM `{view}`")
        finally:
            self.spark.catalog.dropTempView(view)
        self.spark.catalog.refreshTable(self.qualified(table))

    def row_count(self, table: str) -> int:
        return self.table(table).count()
