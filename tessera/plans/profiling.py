"""Profiles of the domain tables: types, row counts, non-null and missing values per column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from tessera.operators.profile import missing_report as missing_values
from tessera.operators.profile import numeric_summary, table_info
from tessera.sources.tables import DOMAIN_TABLES, SCHEMAS, read_stored


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row count, type as read and non-null count of every column of the eleven domain tables."""
    return table_info({t: read_stored(spark, root, t) for t in DOMAIN_TABLES})


def missing_report(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per column of the passenger and loan tables (empty strings are values)."""
    return missing_values({t: read_stored(spark, root, t) for t in ("passengers", "loan_payments")})


def numeric_column_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, deviation, minimum, quartiles and maximum of every numeric column of the domain tables."""
    return numeric_summary({t: read_stored(spark, root, t) for t in DOMAIN_TABLES})


NUMERIC_COLUMN_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, count(*) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, "
    f"quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q75, max(x) AS max "
    f"FROM (SELECT CAST(\"{f.name}\" AS DOUBLE) AS x FROM {t}) WHERE x IS NOT NULL AND NOT isnan(x)"
    for t in DOMAIN_TABLES for f in SCHEMAS[t].fields if isinstance(f.dataType, NumericType))


def _missing_sql(table: str, columns) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) - count(\"{c}\") > 0 AS any_missing, "
        f"count(*) - count(\"{c}\") AS missing, 100.0 * (count(*) - count(\"{c}\")) / count(*) AS percent FROM {table}"
        for c in columns)


MISSING_REPORT_SQL = " UNION ALL ".join(
    _missing_sql(t, [f.name for f in SCHEMAS[t].fields]) for t in ("passengers", "loan_payments"))
