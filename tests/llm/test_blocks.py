"""Blocks of vectors and queries meet without a copy of all of them in one place."""

from pyspark.sql import functions as F

from basketlens.llm import blocks, negatives, topk


def test_every_pair_meets_once(spark):
    left, right = spark.range(23).toDF("a"), spark.range(7).toDF("b")
    assert sorted(map(tuple, blocks.every_pair(left, right, "a").select("a", "b").collect())) == [(a, b) for a in range(23) for b in range(7)]
    assert blocks.every_pair(left.limit(0), right, "a").count() == 0


def test_blocks_are_not_broadcast(spark):
    given = spark.range(60).select(F.col("id").alias("vec_id"), (F.col("id") % 3).alias("label"), F.array(F.rand(1), F.rand(2)).alias("embedding"))
    whole, labelled = topk.whole_numbers(given).cache(), negatives.labelled_vectors(given).cache()
    anchors = labelled.where("vec_id % 20 = 0").withColumn("low", F.array(F.lit(0))).withColumn("high", F.array(F.lit(1 << 40)))
    for found in (topk.nearest(whole, whole.where("vec_id % 20 = 0")), negatives.best_in_ranges(labelled, anchors, 3, True)):
        assert found.count() > 0
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
