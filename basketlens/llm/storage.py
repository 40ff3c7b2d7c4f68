"""Tables that a job writes for its own later steps."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from basketlens.session import shared_root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of ``name`` under the session's shared folder."""
    return f"{shared_root(spark)}/basketlens/llm/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, path: str, **options: str) -> DataFrame:
    """Write ``df`` and read it back.

    The written table cuts the lineage, survives lost executors, and has a
    known size from which Spark can choose between broadcast and shuffle joins.
    """
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until ``df`` has no such column."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
