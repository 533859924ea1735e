"""Small tab-separated text reports and landed tables.

Reports hold a handful of lines (one per model or per feature), so they are
written through a single partition as one text file inside the report
folder, header first. Reading a report back numbers its lines from 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

METRIC_COLUMNS = ["model", "n", "accuracy", "f1", "f1_weighted", "roc_auc", "pr_auc"]


def format_cell(c: F.Column, dtype: T.DataType) -> F.Column:
    """Doubles with 6 decimals, other values as text, null as 'null'."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        text = F.format_string("%.6f", c)
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit("null"))


def write_lines(lines: DataFrame, path: str) -> str:
    """Writes ``lines`` (columns ``order`` and ``line``) as one text file in ``path``."""
    (lines.coalesce(1).sortWithinPartitions("order").select("line")
     .write.mode("overwrite").text(path))
    return path


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """A written report as (line_no, line), numbered from 1 in file order."""
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("__file"),
        F.monotonically_increasing_id().alias("__pos"), F.col("value").alias("line"))
    w = Window.orderBy("__file", "__pos")
    return raw.select(F.row_number().over(w).cast("int").alias("line_no"), "line")


def table_lines(table: DataFrame, columns: list[str], order_by: list[str]) -> DataFrame:
    """Header plus one tab-separated line per row of ``table`` in ``order_by`` order."""
    types = dict((f.name, f.dataType) for f in table.schema.fields)
    header = table.sparkSession.createDataFrame([(0, "\t".join(columns))],
                                                "order int, line string")
    w = Window.orderBy(*order_by)
    body = table.select(F.row_number().over(w).alias("order"),
                        F.concat_ws("\t", *[format_cell(F.col(c), types[c]) for c in columns])
                        .alias("line"))
    return header.unionByName(body)


def write_metrics_report(metrics_table: DataFrame, path: str) -> str:
    """Model results, one line per model ordered by model name."""
    return write_lines(table_lines(metrics_table, METRIC_COLUMNS, ["model"]), path)


def correlation_grid_lines(matrix: DataFrame, features: list[str]) -> DataFrame:
    """Header 'feature' + names, then one line per feature with its correlations."""
    spark = matrix.sparkSession
    cells = matrix.select("feature_a", "feature_b",
                          format_cell(F.col("corr"), T.DoubleType()).alias("cell"))
    grid = cells.groupBy("feature_a").pivot("feature_b", features).agg(F.first("cell"))
    order = spark.createDataFrame([(i + 1, f) for i, f in enumerate(features)],
                                  "order int, feature_a string")
    body = grid.join(F.broadcast(order), "feature_a").select(
        "order", F.concat_ws("\t", F.col("feature_a"),
                             *[F.coalesce(F.col(f), F.lit("null")) for f in features])
        .alias("line"))
    header = spark.createDataFrame([(0, "\t".join(["feature", *features]))],
                                   "order int, line string")
    return header.unionByName(body)


def write_correlation_report(matrix: DataFrame, features: list[str], path: str) -> str:
    return write_lines(correlation_grid_lines(matrix, features), path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite", rebalance: bool = True) -> str:
    """Lands a DataFrame as Parquet, optionally partitioned (readers then prune).

    With ``rebalance`` the rows pass through Spark's rebalance hint first:
    adaptive execution sizes the output partitions and splits skewed ones, so
    a partitioned table gets a few well-sized files per partition value
    instead of one small file per task and value, and the busiest value (the
    latest review year) is still written by many tasks.
    """
    if rebalance:
        df = df.hint("rebalance", *(partition_by or []))
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
