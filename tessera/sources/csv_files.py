"""Headed CSV files read with declared types, by column name."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_headed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of the CSV file or folder at ``path`` with the columns and types of ``schema``.

    Columns are found by their header, in any order; one that the file lacks is
    null.  Text stays as written, with its edge spaces and line breaks; a quote
    in it is doubled.  Only an empty field is null.  A value that doesn't fit its
    type is an error.  Where each record is one line, many tasks share a file.  A
    line with an odd number of quotes shows a record that goes on in the next
    line; then each file is read in one task.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    spans_lines = not spark.read.text(path).where(quotes % 2 == 1).isEmpty()
    text = (spark.read.options(header=True, multiLine=spans_lines, escape='"', nullValue="", emptyValue="", enforceSchema=False,
                               ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path))
    found = set(text.columns)
    value = lambda name: F.nullif(F.col(f"`{name}`"), F.lit("")) if name in found else F.lit(None)
    return text.select(*(value(f.name).cast(f.dataType).alias(f.name) for f in schema.fields))


def combine_csv(spark: SparkSession, paths: Mapping[str, str], schema: T.StructType, source: str = "source") -> DataFrame:
    """The rows of several headed CSV files with the column ``source``, the name of each row's file in ``paths``."""
    return reduce(DataFrame.unionByName, [read_headed_csv(spark, path, schema).withColumn(source, F.lit(name)) for name, path in paths.items()])
