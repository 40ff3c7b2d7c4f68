"""Chance that a household stops buying, from how recently and how often it bought.

Time is cut into periods of equal length, counted back from the latest week.  Households
are alike when, in a period, they last bought equally long before its end and in equally
many weeks.  The model is the share of each such group that bought nothing in the
following period: a table of at most a hundred rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.dates import calendar_week

#: Weight of the prior chance, in households.
PRIOR = 5


def household_weeks(t: DataFrame) -> DataFrame:
    """The calendar weeks in which each household bought, the NULL household included."""
    week = calendar_week(F.col("year"), F.col("week_num")).alias("week")
    return t.select("hshd_num", week).where("week IS NOT NULL").distinct()


def household_periods(active: DataFrame, weeks: int = 13) -> DataFrame:
    """One row per household and period with a purchase.

    ``active`` comes from :func:`household_weeks`.  Period 0 ends with the latest week.
    ``silent`` counts the weeks from the last purchase to the period's end, ``active`` the
    weeks with a purchase.  ``churned`` tells whether the household bought nothing in
    the next period; it is NULL for period 0.
    """
    latest = active.agg(F.max("week").alias("latest"))
    ago = F.expr("datediff(latest, week) div 7")
    following = F.lag("period").over(Window.partitionBy("hshd_num").orderBy("period"))
    return (
        active.where("hshd_num IS NOT NULL")
        .crossJoin(F.broadcast(latest))
        .withColumn("period", F.floor(ago / weeks).cast("int"))
        .groupBy("hshd_num", "period", "latest")
        .agg((F.min(ago) % weeks).cast("int").alias("silent"), F.count("*").cast("int").alias("active"))
        .select(
            "hshd_num",
            "period",
            F.expr(f"date_sub(latest, {7 * weeks} * period)").alias("as_of"),
            "silent",
            "active",
            F.when(F.col("period") > 0, ~F.coalesce(following == F.col("period") - 1, F.lit(False))).alias("churned"),
        )
    )


def train_churn_rates(periods: DataFrame) -> DataFrame:
    """Households and churned ones by ``silent`` and ``active``, for predictions at the end of periods 0 and 1.

    A prediction for period ``scored`` learns only from periods whose outcome was known by its end.
    """
    known = periods.where("period > 0").withColumn("scored", F.explode(F.array(F.lit(0), F.lit(1))))
    return (
        known.where(F.col("period") > F.col("scored"))
        .groupBy("scored", "silent", "active")
        .agg(F.count("*").alias("households"), F.count_if("churned").alias("lost"))
    )


def predict_household_churn(periods: DataFrame, rates: DataFrame) -> DataFrame:
    """Each household's chance to buy nothing in the period after the latest two.

    Groups with few households lean on a prior chance, the silent share of the household's weeks.
    """
    prior = (F.col("silent") + 1) / (F.col("silent") + F.col("active") + 2)
    lost, seen = (F.coalesce(c, F.lit(0)) for c in ("lost", "households"))
    return (
        periods.where("period <= 1")
        .withColumnRenamed("period", "scored")
        .join(rates, ["scored", "silent", "active"], "left")
        .select("as_of", "hshd_num", ((lost + PRIOR * prior) / (seen + PRIOR)).alias("churn_probability"), "churned")
    )
