"""Data quality audits for stored tables: row counts and constraints that Parquet does not enforce."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, expr, inline, lit

from tripledger.schemas import MAX_TEXT_LENGTH


def count_table_rows(tables: Mapping[str, DataFrame], name_col: str) -> DataFrame:
    """Count ``num_rows`` for all tables in a single stage, with each table's name in ``name_col``."""
    spark = next(iter(tables.values())).sparkSession
    zero_counts = spark.range(1, numPartitions=1).select(
        explode(lit(list(tables))).alias(name_col), lit(0).alias("rows")
    )
    tagged_tables = (df.select(lit(name), lit(1)) for name, df in tables.items())
    return (
        reduce(DataFrame.union, tagged_tables, zero_counts)
        .groupBy(name_col)
        .agg(F.sum("rows").alias("num_rows"))
    )


def count_constraint_violations(df: DataFrame, primary_key: str) -> DataFrame:
    """Return the ``violations`` count and ``num_rows`` audited for each ``column_name`` and ``rule``.

    Checks for nulls, maximum string length and primary key uniqueness. Only the primary key check
    needs a shuffle, and it shuffles only the key column.
    """
    string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
    row_rules = [
        *(
            _violation_struct(name, "not_null", f"count_if({name} IS NULL)")
            for name in df.columns
        ),
        *(
            _violation_struct(
                name, "max_length", f"count_if(length({name}) > {MAX_TEXT_LENGTH})"
            )
            for name in string_cols
        ),
    ]
    key_rule = _violation_struct(
        primary_key, "primary_key", f"count(*) - count(DISTINCT {primary_key})"
    )
    return _aggregate_violations(df, row_rules).unionByName(
        _aggregate_violations(df, [key_rule])
    )


def _violation_struct(column_name: str, rule: str, count_sql: str) -> Column:
    return expr(
        f"struct('{column_name}' AS column_name, '{rule}' AS rule, {count_sql} AS violations)"
    )


def _aggregate_violations(df: DataFrame, violation_structs: list[Column]) -> DataFrame:
    counts = df.agg(
        array(*violation_structs).alias("findings"), count("*").alias("num_rows")
    )
    return counts.select(inline("findings"), "num_rows")
