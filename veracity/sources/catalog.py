"""Tables that any session on the same catalogue finds by name.

Publishing writes the rows to a new folder first and then points the name there, so a reader sees
the earlier table or the new one, never a part; only when columns change is the name gone for a
moment. Earlier folders stay, for queries that still read
them, until whoever keeps the warehouse removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veracity.sources.reports import write_table


def new_folder(spark: SparkSession, name: str, location: str | None = None) -> str:
    """A new, unique folder for the rows of the table ``name``, below ``location`` or the session's warehouse."""
    root = (location or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def publish(df: DataFrame, name: str, location: str | None = None, path: str | None = None) -> DataFrame:
    """Saves ``df`` as the catalogue table ``name`` and returns it as read by name.

    Landed tables are copied as they lie in their files, without a shuffle. If ``df`` was landed for
    this table, in a ``new_folder``, ``path`` says where: the name then points there and nothing is copied.
    ``location`` is the folder that holds the table's folders, by default the session's warehouse.
    """
    spark = df.sparkSession
    path = path or write_table(df, new_folder(spark, name, location), rebalance=False)
    quoted = ".".join(f"`{part}`" for part in name.split("."))
    if spark.catalog.tableExists(name) and spark.table(name).schema == spark.read.parquet(path).schema:
        spark.sql(f"ALTER TABLE {quoted} SET LOCATION '{path}'")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {quoted}")
        spark.sql(f"CREATE TABLE {quoted} USING parquet LOCATION '{path}'")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def describe(spark: SparkSession, name: str) -> DataFrame:
    """One row per column of a table: table_name, column_name, data_type, n_rows, n_null."""
    table = spark.table(name)
    counts = table.agg(F.count(F.lit(1)).alias("n_rows"),
                       *(F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(table.columns)))
    return counts.select("n_rows", F.inline(F.array(*(
        F.struct(F.lit(field.name).alias("column_name"), F.lit(field.dataType.simpleString()).alias("data_type"),
                 F.col(f"n{i}").alias("n_null")) for i, field in enumerate(table.schema.fields))))).select(
        F.lit(name).alias("table_name"), "column_name", "data_type", "n_rows", "n_null")
