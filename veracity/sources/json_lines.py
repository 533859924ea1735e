"""Parsing delivered JSON lines with a declared schema.

Each line is parsed once into Spark's ``variant`` type. The declared schema
says which JSON kind every known field must have; ``schema_of_variant`` gives
the exact kind of each field as written, so a number in a string field, text
in a number field or a fraction in an integer field makes the whole line
corrupt, as do invalid JSON, blank lines and anything that is not one object.
A corrupt line keeps its text in ``corrupt_record`` and nulls in every parsed
field. Unknown fields are ignored; values are taken as written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGER_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]

# Declared schema of one review line: field name and Spark type.
REVIEW_LINE_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("parent_asin", T.StringType()),
    T.StructField("asin", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("helpful_vote", T.LongType()),
    T.StructField("verified_purchase", T.BooleanType()),
    T.StructField("title", T.StringType()),
    T.StructField("text", T.StringType()),
])

# Declared schema of one product line. ``details`` is a JSON object kept as its
# JSON text; ``price`` may be a number, a string or null and is kept as text.
PRODUCT_LINE_SCHEMA = T.StructType([
    T.StructField("parent_asin", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("main_category", T.StringType()),
    T.StructField("store", T.StringType()),
    T.StructField("price", T.StringType(), metadata={"json": "scalar_text"}),
    T.StructField("categories", T.ArrayType(T.StringType())),
    T.StructField("details", T.StringType(), metadata={"json": "object_text"}),
])


def _get(v: Column, name: str, type_name: str | None = None) -> Column:
    path = "$['" + name + "']"
    if type_name is None:
        return F.try_variant_get(v, path, "variant")
    return F.try_variant_get(v, path, type_name)


def _kind(v: Column, name: str) -> Column:
    """JSON kind of a field as written: 'STRING', 'BIGINT', 'DECIMAL(3,1)', 'VOID' for
    JSON null, ..., or null when the field is absent."""
    return F.schema_of_variant(_get(v, name))


def _kind_ok(kind: Column, field: T.StructField) -> Column:
    mode = (field.metadata or {}).get("json")
    absent_or_null = kind.isNull() | (kind == "VOID")
    dt = field.dataType
    if mode == "object_text":
        ok = kind.startswith("OBJECT")
    elif mode == "scalar_text":
        ok = (kind == "STRING") | kind.isin(*INTEGER_KINDS) | kind.startswith("DECIMAL") \
            | kind.isin("DOUBLE", "FLOAT")
    elif isinstance(dt, T.StringType):
        ok = kind == "STRING"
    elif isinstance(dt, T.LongType):
        ok = kind.isin(*INTEGER_KINDS)
    elif isinstance(dt, T.DoubleType):
        ok = kind.isin(*INTEGER_KINDS, "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    elif isinstance(dt, T.BooleanType):
        ok = kind == "BOOLEAN"
    elif isinstance(dt, T.ArrayType) and isinstance(dt.elementType, T.StringType):
        ok = kind.isin("ARRAY<STRING>", "ARRAY<VOID>")
    else:
        raise TypeError(f"unsupported declared type for {field.name}: {dt}")
    return absent_or_null | ok


def _value(v: Column, raw: Column, field: T.StructField) -> Column:
    mode = (field.metadata or {}).get("json")
    if mode == "object_text":
        # The object's JSON text with keys in their written order.
        return F.get_json_object(raw, "$['" + field.name + "']")
    if mode == "scalar_text":
        # Strings as written; numbers in their shortest decimal form (12.50 -> '12.5').
        number = _get(v, field.name, "double").cast("decimal(38,12)").cast("string")
        plain = F.regexp_replace(number, r"\.?0+$", "")
        return (F.when(_kind(v, field.name).isin("DOUBLE", "FLOAT"), plain)
                .otherwise(_get(v, field.name, "string")))
    return _get(v, field.name, field.dataType.simpleString())


def parse_json_lines(lines: DataFrame, schema: T.StructType, value_col: str = "value",
                     corrupt_col: str = "corrupt_record") -> DataFrame:
    """Parse a column of JSON lines into the declared fields plus ``corrupt_record``.

    Other columns of ``lines`` (file name, line number, landing time) are kept in
    front. One output row per input row.
    """
    raw = F.col(value_col)
    v = F.col("__v")
    # The parser ignores what follows the first value of a text. So the line is put into a list
    # before a number that it cannot hold itself, its own hash: only if that comes second has the
    # line been read to its end and is one value.
    own_hash = F.xxhash64(raw)
    listed = F.try_parse_json(F.concat(F.lit("["), raw, F.lit(","), own_hash.cast("string"), F.lit("]")))
    parsed = (lines.withColumn("__list", listed)
              .withColumn("__v", F.try_variant_get("__list", "$[0]", "variant")))
    checks = [F.schema_of_variant(v).startswith("OBJECT"),
              F.try_variant_get("__list", "$[1]", "bigint") == own_hash,
              F.try_variant_get("__list", "$[2]", "variant").isNull()]
    for field in schema.fields:
        checks.append(_kind_ok(_kind(v, field.name), field))
    valid = checks[0]
    for c in checks[1:]:
        valid = valid & c
    parsed = parsed.withColumn("__ok", F.coalesce(valid, F.lit(False)))
    keep = [c for c in lines.columns if c != value_col]
    fields = [F.when(F.col("__ok"), _value(v, raw, f)).cast(f.dataType).alias(f.name)
              for f in schema.fields]
    return parsed.select(*keep, *fields,
                         F.when(~F.col("__ok"), raw).alias(corrupt_col))


def read_reviews(lines: DataFrame) -> DataFrame:
    """Typed review fields of each delivered review line (see ``REVIEW_LINE_SCHEMA``)."""
    return parse_json_lines(lines, REVIEW_LINE_SCHEMA)


def read_products(lines: DataFrame) -> DataFrame:
    """Typed product fields of each delivered metadata line; price stays text as
    ``price_raw`` and details stays the JSON text of its object."""
    parsed = parse_json_lines(lines, PRODUCT_LINE_SCHEMA)
    return parsed.withColumnRenamed("price", "price_raw")


def read_line_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw JSON-lines files as (file_name, line_no, landed_at, value).

    ``landed_at`` is the file's modification time. Large files are read as many splits. Only the
    number of lines of each split is gathered; a line's number is the lines of the splits before
    its own plus its place there, so no task sees a whole file.
    """
    text = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__pos"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value"))
    before = Window.partitionBy("file_name").orderBy("__block").rowsBetween(
        Window.unboundedPreceding, -1)
    # Positions count on without gaps within a split.
    splits = (text.groupBy("file_name", "__block")
              .agg(F.min("__pos").alias("__first"), F.count(F.lit(1)).alias("__n"))
              .withColumn("__before", F.coalesce(F.sum("__n").over(before), F.lit(0))).drop("__n"))
    line_no = F.col("__before") + F.col("__pos") - F.col("__first") + 1
    return (text.join(splits, ["file_name", "__block"])
            .select("file_name", line_no.alias("line_no"), "landed_at", "value"))
