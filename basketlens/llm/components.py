"""Connected components of links between integer labels."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.storage import run_folder, saved


def forest(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest member of each of ``n`` members' component, by links between positions."""
    root = np.arange(n)
    while len(left):
        a, b = root[left], root[right]
        open_ = a != b
        left, right, a, b = left[open_], right[open_], a[open_], b[open_]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != (up := root[root])).any():
            root = up
    return root


def components(links: DataFrame) -> DataFrame:
    """Smallest label that each linked label reaches, as ``(node, component)``.

    ``links`` has the bigint columns ``a`` and ``b``; order, repeats and loops do not
    matter.  Labels without a link have no row.  Each round points every label's
    larger neighbours, then its smaller ones, to its smallest neighbour, which
    ends in stars after few rounds.  The links of a round are written to the shared
    folder; none pass through the driver.
    """
    folder = run_folder(links.sparkSession, "components")
    low, high = F.least("a", "b"), F.greatest("a", "b")
    edges = saved(links.where("a <> b").select(high.alias("a"), low.alias("b")).distinct(), f"{folder}/0")
    step, before = 0, None
    while True:
        state = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        before = state
        both = edges.union(edges.select("b", "a"))
        step += 1
        least = saved(both.groupBy("a").agg(F.least(F.min("b"), "a").alias("least")), f"{folder}/{step}-large")
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        # A label without larger neighbours keeps its links to smaller ones through theirs.
        edges = saved(larger.distinct(), f"{folder}/{step}-links")
        least = saved(edges.groupBy("a").agg(F.min("b").alias("least")), f"{folder}/{step}-small")
        smaller = edges.join(least, "a").select(
            F.explode(
                F.array(
                    F.struct(F.col("a"), F.col("least").alias("b")),
                    F.struct(F.col("b").alias("a"), F.col("least").alias("b")),
                )
            ).alias("link")
        )
        edges = saved(smaller.select("link.*").where("a <> b").distinct(), f"{folder}/{step}")
