"""String expressions shared by cleaning, parsing and validation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space at either end of a value (spaces, tabs, line breaks,
# no-break spaces, the other Unicode separators and the ASCII information
# separators); Spark's trim only removes spaces.
_EDGE_SPACE = r"^[\s\p{Z}\x{85}\x{1C}-\x{1F}]+|[\s\p{Z}\x{85}\x{1C}-\x{1F}]+$"

# Tokens that mean "missing" when a text file is parsed (pandas' defaults).
NA_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
             "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None",
             "n/a", "nan", "null")

INT_PATTERN = r"^[+-]?[0-9]+$"
FLOAT_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
TIME_PATTERN = r"^([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]$"
BOOL_TOKENS = ("True", "False", "TRUE", "FALSE", "true", "false")


def strip_unicode(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def is_int_text(c: Column) -> Column:
    return c.rlike(INT_PATTERN)


def is_float_text(c: Column) -> Column:
    return c.rlike(FLOAT_PATTERN)


def is_date_text(c: Column) -> Column:
    """A real calendar date written yyyy-M-d (Feb 30 and bare years fail)."""
    return c.rlike(DATE_PATTERN) & F.try_to_date(c, "yyyy-M-d").isNotNull()


def is_time_text(c: Column) -> Column:
    return c.rlike(TIME_PATTERN)


def is_valid_for(type_col: Column, value: Column) -> Column:
    """Whether a text cell fits a declared type (int, float, string, date, time)."""
    nonempty = value != ""
    return (
        F.when(type_col == "string", F.lit(True))
        .when(type_col == "int", nonempty & is_int_text(value))
        .when(type_col == "float", nonempty & is_float_text(value))
        .when(type_col == "date", nonempty & is_date_text(value))
        .when(type_col == "time", nonempty & is_time_text(value))
        .otherwise(F.lit(False))
    )


def null_if_na(c: Column) -> Column:
    """Null for NA tokens (after stripping padding), else the stripped text."""
    s = strip_unicode(c)
    return F.when(s.isin(*NA_TOKENS), F.lit(None).cast("string")).otherwise(s)
