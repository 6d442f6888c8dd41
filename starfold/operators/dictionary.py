"""The data dictionary: what the catalog and the data say about each column of a loaded warehouse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfold.operators.loading import Warehouse
from starfold.schema import WAREHOUSE

COLUMNS = "table_name string, is_key string, column_name string, data_type string, nullable string, column_description string"


def data_dictionary(wh: Warehouse) -> DataFrame:
    """One row per column: its table, key role, type, whether it may be missing, meaning and number of missing values.

    Types and descriptions are read back from the catalog, so they show what the tables really carry. Missing values
    are counted in one pass per table.
    """
    rows, counts = [], []
    for spec in WAREHOUSE.values():
        foreign = {column for column, _, _ in spec.foreign_keys}
        for c in wh.spark.catalog.listColumns(wh.qualified(spec.name)):
            role = "PK" if c.name == spec.primary_key else "FK" if c.name in foreign else ""
            needed = "NULL" if spec.column(c.name).nullable else "NOT NULL"
            rows.append((spec.name, role, c.name, c.dataType, needed, c.description))
        names = spec.column_names
        missing = wh.table(spec.name).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in names])
        entries = F.array(*[F.struct(F.lit(spec.name).alias("table_name"), F.lit(c).alias("column_name"), F.col(c).alias("n_nulls")) for c in names])
        counts.append(missing.select(F.inline(entries)))
    return (wh.spark.createDataFrame(rows, COLUMNS).join(reduce(DataFrame.unionByName, counts), ["table_name", "column_name"])
            .select("table_name", "is_key", "column_name", "data_type", "nullable", "column_description", "n_nulls"))
