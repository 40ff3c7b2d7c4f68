"""Input tables: declared-schema reads and the typed load job.

Every analysis reads ``households``, ``products`` and ``transactions`` with
the schemas in :mod:`basketlens.schema`, so Parquet column pruning and
predicate pushdown reach the scan and a drifted source cannot silently change
types downstream.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens import schema as S


class SchemaMismatch(ValueError):
    """A source lacks a declared column or stores it with another type."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table from ``root``; fails where a declared column is missing or has another type.

    Only one file's schema is looked at.  Where tables come in several files that may
    differ, pass them through :func:`load_tables` first, which looks at every row.
    """
    source = spark.read.parquet(table_path(root, name))
    check_schema(source.schema, S.SCHEMAS[name], name)
    return source.select(*S.SCHEMAS[name].fieldNames())


@dataclass(frozen=True)
class Tables:
    households: DataFrame
    products: DataFrame
    transactions: DataFrame


def read_tables(spark: SparkSession, root: str) -> Tables:
    return Tables(
        households=read_table(spark, root, "households"),
        products=read_table(spark, root, "products"),
        transactions=read_table(spark, root, "transactions"),
    )


def check_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    """Fail when a declared column is missing or has another type.

    Nullability is not compared (every column is nullable) and extra source
    columns are allowed; they are simply not carried over.
    """
    by_name = {f.name: f.dataType for f in found.fields}
    missing = [f.name for f in declared.fields if f.name not in by_name]
    if missing:
        raise SchemaMismatch(f"{name}: missing column(s) {', '.join(missing)}")
    wrong = [
        f"{f.name} is {by_name[f.name].simpleString()}, declared {f.dataType.simpleString()}"
        for f in declared.fields
        if by_name[f.name] != f.dataType
    ]
    if wrong:
        raise SchemaMismatch(f"{name}: " + "; ".join(wrong))


# Values that stand for a column which a file lacks.  No row of the tables holds them.
ABSENT = {
    "bigint": "-9223372036854775808L",
    "int": "-2147483648",
    "string": "'<no such column>'",
    "date": "DATE '0001-01-01'",
    "decimal(18,2)": "-9999999999999999.99BD",
}


def with_defaults(declared: T.StructType) -> T.StructType:
    """The schema with ``ABSENT`` as each column's default, which Spark reads where a file lacks the column."""
    return T.StructType(
        [T.StructField(f.name, f.dataType, True, {"EXISTS_DEFAULT": ABSENT[f.dataType.simpleString()]}) for f in declared]
    )


def present(field: T.StructField) -> Column:
    """A column read with :func:`with_defaults`; rows of a file without it raise an error."""
    absent = F.col(field.name) == F.expr(ABSENT[field.dataType.simpleString()])
    message = F.lit(f"a file lacks the column {field.name}")
    return F.when(absent, F.raise_error(message).cast(field.dataType)).otherwise(F.col(field.name)).alias(field.name, metadata={})


def load_tables(spark: SparkSession, source_root: str, target_root: str) -> DataFrame:
    """Validate the three sources, write them as typed tables, count the rows.

    Each source's own schema (from the Parquet footers) is checked against the
    declared one before any data moves, so a mismatch fails the job instead of
    being coerced; so does a column that only some files of a source lack.  The tables are written with overwrite, so a re-run replaces
    rather than doubles them.  Nothing is cleaned or deduplicated.  Returns one
    row per table with the number of rows written, counted on the written
    table.
    """
    counts = []
    for name, declared in S.SCHEMAS.items():
        src = spark.read.parquet(table_path(source_root, name))
        check_schema(src.schema, declared, name)
        typed = spark.read.schema(with_defaults(declared)).parquet(table_path(source_root, name)).select(*map(present, declared))
        out = table_path(target_root, name)
        typed.write.mode("overwrite").parquet(out)
        counts.append((name, spark.read.schema(declared).parquet(out).count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


# Rows per source table, every row counted.
LOAD_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {name}" for name in S.SCHEMAS
)
