"""Product prices, taken from what was paid, and how sales react to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.dates import WEEK_START_SQL, calendar_week

_PAID = "spend > 0 AND units > 0"


def line_previous_price(t: DataFrame) -> DataFrame:
    """Each line with the price at which its product was last sold on an earlier day.

    Only lines with spend and units above zero have and set a price; a day's price is the
    spend of all such lines over their units.  Lines are first collapsed to products and
    days, so a popular product reaches the look back as one row for each day.
    """
    spend, units = (F.sum(F.when(F.expr(_PAID), F.col(c))).cast("double") for c in ("spend", "units"))
    days = t.where(F.col("purchase").isNotNull()).groupBy("product_num", "purchase").agg((spend / units).alias("price"))
    earlier = Window.partitionBy("product_num").orderBy("purchase").rowsBetween(Window.unboundedPreceding, -1)
    priced = F.when(F.col("price").isNotNull(), F.struct("purchase", "price"))
    before = days.select("product_num", "purchase", F.last(priced, ignorenulls=True).over(earlier).alias("before"))
    unit_price = F.when(F.expr(_PAID), F.col("spend").cast("double") / F.col("units"))
    return t.join(before, ["product_num", "purchase"], "left").select(
        "basket_num",
        "hshd_num",
        "product_num",
        "purchase",
        unit_price.alias("unit_price"),
        F.col("before.purchase").alias("previous_date"),
        F.col("before.price").alias("previous_price"),
        (unit_price / F.col("before.price")).alias("price_ratio"),
    )


LINE_PREVIOUS_PRICE_SQL = """
WITH days AS (
  SELECT product_num, purchase, CAST(sum(spend) AS DOUBLE) / sum(units) AS price FROM transactions
  WHERE spend > 0 AND units > 0 AND purchase IS NOT NULL GROUP BY 1, 2),
lines AS (SELECT *, CASE WHEN spend > 0 AND units > 0 THEN CAST(spend AS DOUBLE) / units END AS unit_price FROM transactions)
SELECT basket_num, hshd_num, l.product_num, l.purchase, unit_price, d.purchase AS previous_date, price AS previous_price,
       unit_price / price AS price_ratio
FROM lines l ASOF LEFT JOIN days d ON l.product_num = d.product_num AND l.purchase > d.purchase
"""


def price_elasticity(t: DataFrame) -> DataFrame:
    """Per product, by how many percent weekly units change with a price one percent higher.

    This is the slope of the least-squares line of the logarithms over the product's
    weeks, with its standard error.  A week's price is its spend over its units, to four
    decimals.  All regressions come from one aggregation of their sums.
    """
    # Whole cents, so that the price is rounded exactly.
    cents = F.sum((F.col("spend") * 100).cast("bigint"))
    weeks = (
        t.where(_PAID)
        .select("product_num", "spend", "units", calendar_week(F.col("year"), F.col("week_num")).alias("week"))
        .where(F.col("week").isNotNull())
        .groupBy("product_num", "week")
        .agg(cents.alias("cents"), F.sum("units").alias("units"))
        .withColumn("price", F.expr("(200 * cents + units) div (2 * units)"))
        .where("price > 0")
    )
    y, x = F.ln("units"), F.ln(F.col("price") / 10_000)
    sums = weeks.groupBy("product_num").agg(
        F.count("*").alias("weeks"),
        (F.min("price") < F.max("price")).alias("moved"),
        *(f(y, x).alias(name) for name, f in (("sxx", F.regr_sxx), ("sxy", F.regr_sxy), ("syy", F.regr_syy))),
    )
    known = (F.col("weeks") > 2) & F.col("moved")
    rest = F.greatest(F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx"), F.lit(0.0))
    return sums.select(
        "product_num",
        "weeks",
        F.when(known, F.round(F.col("sxy") / F.col("sxx"), 6)).alias("elasticity"),
        F.when(known, F.round(F.sqrt(rest / (F.col("weeks") - 2) / F.col("sxx")), 6)).alias("std_error"),
    )


PRICE_ELASTICITY_SQL = f"""
WITH lines AS (
  SELECT product_num, date_trunc('week', {WEEK_START_SQL.format(y="year", w="week_num")}) AS week, spend, units
  FROM transactions WHERE spend > 0 AND units > 0),
sums AS (
  SELECT product_num, sum(units) AS u, (200 * CAST(sum(spend) * 100 AS HUGEINT) + sum(units)) // (2 * sum(units)) AS p
  FROM lines WHERE week IS NOT NULL GROUP BY product_num, week),
logs AS (SELECT product_num, p, ln(u) AS y, ln(p / 10000) AS x FROM sums WHERE p > 0),
fits AS (
  SELECT product_num, count(*) AS weeks, count(*) > 2 AND min(p) < max(p) AS known, regr_sxx(y, x) AS sxx,
         regr_sxy(y, x) AS sxy, regr_syy(y, x) AS syy
  FROM logs GROUP BY 1)
SELECT product_num, weeks, CASE WHEN known THEN round(sxy / sxx, 6) END AS elasticity,
       CASE WHEN known THEN round(sqrt(greatest(syy - sxy * sxy / sxx, 0) / (weeks - 2) / sxx), 6) END AS std_error
FROM fits
"""
