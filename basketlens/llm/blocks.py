"""Tables of a few large rows, each a block of vectors or of queries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def every_pair(blocks: DataFrame, asked: DataFrame, key: str) -> DataFrame:
    """Each row of ``blocks`` beside each row of ``asked``; ``key`` is a column that differs between blocks.

    Every block lies in one lane, and a copy of every asked row visits each lane.  The
    copies are shuffled: as a broadcast, they would all lie in the memory of the driver and
    of each executor, and Spark can't tell from the size of a file how many there are.
    """
    lanes = max(1, min(int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")), blocks.count()))
    visits = asked.withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))))
    return blocks.withColumn("lane", F.pmod(F.xxhash64(key), F.lit(lanes)).cast("int")).join(visits.hint("merge"), "lane")
