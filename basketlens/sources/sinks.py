"""Result sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write rows as JSON lines, keeping NULL fields as explicit nulls."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def write_table(df: DataFrame, path: str) -> None:
    """Write a result as Parquet, replacing any earlier run's output."""
    df.write.mode("overwrite").parquet(path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back, cutting its lineage.

    Used where a result is scanned several times (quantile search, several
    outputs from one score table): later passes read the compact written
    table instead of recomputing the joins, and survive executor loss.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
