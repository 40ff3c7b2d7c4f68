"""Products bought together.

Pairs come from a self-join of basket lines on basket_num.  Lines are first
collapsed to (basket, product, line count).  A basket with m lines of A and n lines
of B adds m×n to the pair, which the collapsed counts give as a product instead of
m×n joined rows.  A basket number that many receipts share by mistake can hold very
many products: those are dealt to parts, and each two parts are joined on their own,
so that such a basket is spread over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Products of a basket that are joined in one piece, about.
PART_PRODUCTS = 1000


def basket_products(t: DataFrame) -> DataFrame:
    """(basket_num, product_num, lines) for lines with a basket number."""
    return (
        t.select("basket_num", "product_num")
        .where(F.col("basket_num").isNotNull())
        .repartition("basket_num")
        .groupBy("basket_num", "product_num")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def _pair_rows(bp: DataFrame) -> DataFrame:
    parts = F.ceil(F.count(F.lit(1)).over(Window.partitionBy("basket_num")) / PART_PRODUCTS)
    dealt = bp.withColumn("parts", parts.cast("int")).withColumn("part", F.pmod(F.hash("product_num"), "parts"))
    # Every part meets itself and each other part once.
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "basket_num", "product_num", "lines", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")
    )
    a, b = met.alias("a"), met.alias("b")
    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("basket_num", "low", "high")]
    once = (F.col("a.part") != F.col("b.part")) | (F.col("a.low") == F.col("a.high"))
    return a.join(b, [*same, F.col("a.product_num") < F.col("b.product_num"), once]).select(
        F.col("a.basket_num").alias("basket_num"),
        F.col("a.product_num").alias("product_a"),
        F.col("b.product_num").alias("product_b"),
        (F.col("a.lines") * F.col("b.lines")).alias("weight"),
    )


def pair_counts(t: DataFrame) -> DataFrame:
    """Unordered pair counts (product_a < product_b, m×n per basket)."""
    return (
        _pair_rows(basket_products(t))
        .groupBy("product_a", "product_b")
        .agg(F.sum("weight").alias("pair_count"))
    )


def product_pairs(t: DataFrame) -> DataFrame:
    """Pair counts ordered by pair_count descending.

    Very many pairs have equal counts; ordering them by product too lets several tasks share them.
    """
    return pair_counts(t).orderBy(F.col("pair_count").desc(), "product_a", "product_b")


PRODUCT_PAIRS_SQL = """
SELECT a.product_num AS product_a, b.product_num AS product_b, count(*) AS pair_count
FROM transactions a JOIN transactions b
  ON a.basket_num = b.basket_num AND a.product_num < b.product_num
GROUP BY 1, 2 ORDER BY 3 DESC
"""


def top_product_pairs(t: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent pairs, ties broken by product_a then product_b."""
    return pair_counts(t).orderBy(F.col("pair_count").desc(), "product_a", "product_b").limit(k)


TOP_PRODUCT_PAIRS_SQL = f"""
SELECT * FROM ({PRODUCT_PAIRS_SQL}) ORDER BY pair_count DESC, product_a, product_b LIMIT 20
"""


def product_pair_baskets(t: DataFrame) -> DataFrame:
    """Number of distinct baskets holding both products of each pair."""
    return (
        _pair_rows(basket_products(t))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("baskets"))
    )


PRODUCT_PAIR_BASKETS_SQL = """
WITH bp AS (SELECT DISTINCT basket_num, product_num FROM transactions WHERE basket_num IS NOT NULL)
SELECT a.product_num AS product_a, b.product_num AS product_b, count(*) AS baskets
FROM bp a JOIN bp b ON a.basket_num = b.basket_num AND a.product_num < b.product_num
GROUP BY 1, 2
"""


def approx_top_product_pairs(t: DataFrame, k: int = 20, tracked: int = 20_000) -> DataFrame:
    """The k most frequent pairs, about, from a sketch of at most ``tracked`` pairs for each task.

    A reported count is off by at most 3.5 / ``tracked`` of all pair counts together,
    which is 0.0175% by default.
    """
    pairs = _pair_rows(basket_products(t))
    each = F.explode(F.array_repeat(F.concat_ws(" ", "product_a", "product_b"), F.col("weight").cast("int")))
    top = pairs.select(each.alias("pair")).agg(F.expr(f"approx_top_k(pair, {k}, {tracked})").alias("top"))
    name = F.split("item", " ")
    return (
        top.select(F.inline("top"))
        .select(name[0].cast("bigint").alias("product_a"), name[1].cast("bigint").alias("product_b"), F.col("count").alias("pair_count"))
        .orderBy(F.col("pair_count").desc(), "product_a", "product_b")
    )


def commodity_basket_lift(t: DataFrame, p: DataFrame) -> DataFrame:
    """Support, confidence and lift of commodity pairs over distinct baskets.

    A basket holds a commodity when one of its lines names a product of that
    commodity (stripped label; unknown products and missing, blank or
    ``'null'`` commodities are left out).  For commodities a < b: baskets = baskets holding both,
    support = baskets / all baskets with a commodity, confidence_a_b =
    baskets / baskets holding a (and b-to-a likewise), lift = support /
    (support_a · support_b).  Commodities are few, so the per-commodity
    counts are a small table; the pair count is a self-join of distinct
    (basket, commodity) rows on the basket.
    """
    from basketlens.functions.text import strip_ws

    commodity = p.select("product_num", strip_ws(F.col("commodity")).alias("commodity")).where(
        ~F.col("commodity").isin("", "null")
    )
    held = (
        t.select("basket_num", "product_num")
        .where(F.col("basket_num").isNotNull())
        .join(commodity, "product_num")
        .select("basket_num", "commodity")
        .distinct()
    )
    per_commodity = held.groupBy("commodity").agg(F.count(F.lit(1)).alias("n"))
    all_baskets = held.agg(F.count_distinct("basket_num").alias("total"))
    a, b = held.alias("a"), held.alias("b")
    pairs = (
        a.join(b, (F.col("a.basket_num") == F.col("b.basket_num")) & (F.col("a.commodity") < F.col("b.commodity")))
        .groupBy(F.col("a.commodity").alias("commodity_a"), F.col("b.commodity").alias("commodity_b"))
        .agg(F.count(F.lit(1)).alias("baskets"))
    )
    na = per_commodity.select(F.col("commodity").alias("commodity_a"), F.col("n").alias("n_a"))
    nb = per_commodity.select(F.col("commodity").alias("commodity_b"), F.col("n").alias("n_b"))
    n = F.col("baskets").cast("double")
    total = F.col("total").cast("double")
    return (
        pairs.join(na, "commodity_a")
        .join(nb, "commodity_b")
        .crossJoin(F.broadcast(all_baskets))
        .select(
            "commodity_a",
            "commodity_b",
            "baskets",
            (n / total).alias("support"),
            (n / F.col("n_a")).alias("confidence_a_b"),
            (n / F.col("n_b")).alias("confidence_b_a"),
            (n * total / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"),
        )
    )


def _commodity_lift_sql() -> str:
    from basketlens.functions.text import WHITE_SPACE_SQL

    return f"""
WITH held AS (
  SELECT DISTINCT t.basket_num, trim(p.commodity, {WHITE_SPACE_SQL}) AS commodity
  FROM transactions t JOIN products p ON t.product_num = p.product_num
  WHERE t.basket_num IS NOT NULL AND trim(p.commodity, {WHITE_SPACE_SQL}) NOT IN ('', 'null')),
n AS (SELECT commodity, count(*) AS n FROM held GROUP BY 1),
tot AS (SELECT count(DISTINCT basket_num) AS total FROM held),
pairs AS (SELECT a.commodity AS commodity_a, b.commodity AS commodity_b, count(*) AS baskets
          FROM held a JOIN held b ON a.basket_num = b.basket_num AND a.commodity < b.commodity GROUP BY 1, 2)
SELECT commodity_a, commodity_b, CAST(baskets AS BIGINT) AS baskets,
       baskets / total AS support, baskets / na.n AS confidence_a_b, baskets / nb.n AS confidence_b_a,
       baskets * total / (CAST(na.n AS DOUBLE) * nb.n) AS lift
FROM pairs JOIN n na ON na.commodity = commodity_a JOIN n nb ON nb.commodity = commodity_b, tot
"""


COMMODITY_BASKET_LIFT_SQL = _commodity_lift_sql()
