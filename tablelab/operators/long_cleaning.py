"""Cleaning tables of any shape together, in long form.

A table is a set of cells (file_id, row_no, col_no, col_name, value), so files with different columns share
one plan: types, medians, fences and text codes are found per file and column. The rules are those of
``operators.cleaning``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelab.functions.ranking import dense_codes
from tablelab.functions.stats import exact_quantiles
from tablelab.functions.text import NA_TOKENS, strip_unicode
from tablelab.operators.cleaning import FILL_TEXT

COLUMN = ["file_id", "col_no"]


def typed_cells(cells: DataFrame, types: DataFrame) -> DataFrame:
    """The cells with ``kind`` (number, flag or text), ``text`` (null for null tokens) and ``number``."""
    kind = F.when(F.col("spark_type").isin("bigint", "double"), "number").when(F.col("spark_type") == "boolean", "flag").otherwise("text")
    text = F.when(~F.col("value").isin(*NA_TOKENS), F.col("value"))
    number = F.when(F.col("kind") == "number", F.col("text").try_cast("double")).when(
        F.col("kind") == "flag", (F.lower("text") == "true").cast("double"))
    named = types.select(*COLUMN, kind.alias("kind"))
    return cells.join(named, COLUMN).withColumn("text", text).withColumn("number", number)


def first_rows(typed: DataFrame) -> DataFrame:
    """The cells of rows that equal no earlier row of their file in every typed value."""
    # Long integers differ where their doubles don't; 1 and 1.0 are equal.
    whole = F.when(F.col("number") == F.floor("number"), F.col("text").try_cast("decimal(38,0)").cast("string"))
    value = F.when(F.col("kind") == "text", F.col("text")).otherwise(F.coalesce(whole, F.col("number").cast("string")))
    mark = lambda seed: F.xxhash64(F.lit(seed), "col_no", value.isNull(), value)
    rows = typed.groupBy("file_id", "row_no").agg(F.bit_xor(mark(1)).alias("a"), F.sum(mark(2).cast("decimal(38,0)")).alias("b"))
    first = rows.groupBy("file_id", "a", "b").agg(F.min("row_no").alias("row_no")).select("file_id", "row_no")
    return typed.join(first, ["file_id", "row_no"])


def column_statistics(typed: DataFrame, k: float = 1.5) -> DataFrame:
    """Per numeric column with a value: the median that fills nulls, and the median and fences of the filled column."""
    numbers = typed.where("kind = 'number'")
    fill = exact_quantiles(numbers, COLUMN, "number", [0.5], ["fill"]).drop("n")
    filled = numbers.select(*COLUMN, "number").join(fill, COLUMN).select(*COLUMN, F.coalesce("number", "fill").alias("number"), "fill")
    found = exact_quantiles(filled, COLUMN, "number", [0.25, 0.5, 0.75], ["q1", "median", "q3"]).drop("n")
    reach = k * (F.col("q3") - F.col("q1"))
    return found.join(fill, COLUMN).select(*COLUMN, "fill", "median", (F.col("q1") - reach).alias("low"), (F.col("q3") + reach).alias("high"))


def text_codes(typed: DataFrame) -> DataFrame:
    """(file_id, col_no, stripped, code): the sorted distinct texts of each text column."""
    stripped = strip_unicode(F.coalesce(F.col("text"), F.lit(FILL_TEXT))).alias("stripped")
    return dense_codes(typed.where("kind = 'text'").select(*COLUMN, stripped), COLUMN, "stripped", "code")


def cleaned_cells(typed: DataFrame, statistics: DataFrame, codes: DataFrame) -> DataFrame:
    """The cells with ``cleaned``, and ``change``: filled, replaced, encoded or null."""
    stripped = F.when(F.col("kind") == "text", strip_unicode(F.coalesce(F.col("text"), F.lit(FILL_TEXT))))
    joined = (typed.withColumn("stripped", stripped).join(statistics, COLUMN, "left").join(codes, [*COLUMN, "stripped"], "left"))
    filled = F.coalesce("number", "fill")
    outside = (filled < F.col("low")) | (filled > F.col("high"))
    number = F.when(outside, F.col("median")).otherwise(filled)
    change = (F.when(F.col("kind") == "text", F.when(F.col("text").isNull(), "filled").otherwise("encoded"))
              .when(F.col("kind") == "number", F.when(outside, "replaced").when(F.col("number").isNull() & F.col("fill").isNotNull(), "filled")))
    return joined.withColumn("cleaned", F.when(F.col("kind") == "text", F.col("code").cast("double")).when(
        F.col("kind") == "number", number).otherwise(F.col("number"))).withColumn("change", change)
