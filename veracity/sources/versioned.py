"""A Parquet table whose whole content is replaced by writing a new version.

Each version is a ``version=<n>`` partition under the table folder; readers
take the highest version. A new version appears only when its write job
commits, so readers never see a half-written replacement, and older
versions stay readable.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from veracity.operators.cleaning import REVIEW_KEY

# What a version holds of a partition value: all its rows, or only those it added or changed.
WHOLE, INSERTED, UPDATED = "whole", "inserted", "updated"


def current_version(spark: SparkSession, root: str) -> int | None:
    """The highest version, taken from the names of the table's folders; no row is read for it."""
    try:
        files = spark.read.parquet(root).inputFiles()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    # The last such name, as the folders above the table may be called so too.
    return max((int(re.findall(r"/version=(\d+)/", file)[-1]) for file in files), default=None)


def read_current(spark: SparkSession, root: str) -> DataFrame:
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return spark.read.parquet(root).filter(F.col("version") == version).drop("version")


def commit(df: DataFrame, root: str) -> int:
    """Writes ``df`` as the next version and returns its number."""
    spark = df.sparkSession
    current = current_version(spark, root)
    version = 0 if current is None else current + 1
    (df.withColumn("version", F.lit(version)).write.mode("append")
     .partitionBy("version").parquet(root))
    return version


def read_stored(spark: SparkSession, root: str, part: str, before: int | None = None) -> DataFrame:
    """Rows of each value of ``part`` with ``version`` and ``kind``: its newest whole content and all
    later changes, of versions below ``before`` if given. Only the folders of these versions are read."""
    table = spark.read.parquet(root)
    if before is not None:
        table = table.where(F.col("version") < before)
    whole = F.col("kind") == WHOLE
    # One row per value of the partition column.
    newest = table.groupBy(part).agg(F.coalesce(F.max(F.when(whole, F.col("version"))), F.lit(-1))).collect()
    current = F.lit(False)
    for value, version in newest:
        later = F.when(whole, F.col("version") == version).otherwise(F.col("version") > version)
        current = current | (F.col(part).eqNullSafe(F.lit(value)) & later)
    return table.where(current)


def newest_rows(stored: DataFrame, key: list[str]) -> DataFrame:
    """Of rows with the same key, the one of the newest version."""
    order = Window.partitionBy(*key).orderBy(F.desc("version"))
    return stored.withColumn("__rn", F.row_number().over(order)).where(F.col("__rn") == 1).drop("__rn")


def read_parts(spark: SparkSession, root: str, part: str, before: int | None = None,
               key: list[str] = REVIEW_KEY) -> DataFrame:
    """The table as of its newest version, or of the newest one below ``before``: changed rows stand
    in for earlier ones with the same ``key``."""
    stored = read_stored(spark, root, part, before)
    whole, changes = stored.where(F.col("kind") == WHOLE), stored.where(F.col("kind") != WHOLE)
    if changes.isEmpty():
        return whole.drop("version", "kind")
    changes = newest_rows(changes, key)
    keys = changes.select(*(F.col(c).alias(f"__{c}") for c in key))
    kept = whole.join(keys, [whole[c].eqNullSafe(keys[f"__{c}"]) for c in key], "left_anti")
    return kept.unionByName(changes).drop("version", "kind")


def _write_version(df: DataFrame, root: str, part: str, version: int) -> None:
    (df.withColumn("version", F.lit(version)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(part, "version", "kind").parquet(root))


def replace_parts(df: DataFrame, root: str, part: str, version: int) -> None:
    """Writes ``df``, whole new contents of some values of ``part``, as their given version.

    Files of other values and of earlier versions stay as they are. Writing a version again
    replaces it, so a job that was broken off can be repeated.
    """
    _write_version(df.withColumn("kind", F.lit(WHOLE)), root, part, version)


def change_parts(df: DataFrame, root: str, part: str, version: int) -> None:
    """Writes the rows that a version adds to some values of ``part`` or changes in them. Their column
    ``kind`` says which: INSERTED or UPDATED. Otherwise as ``replace_parts``."""
    _write_version(df, root, part, version)
