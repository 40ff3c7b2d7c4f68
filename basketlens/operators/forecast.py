"""Weekly units of each commodity in the coming weeks.

A commodity's recent weekly mean sets the level.  The season comes from all commodities
together: how their total of the same weeks one and two years earlier compared with the
weeks before them.  Single commodities sell too unevenly for a season of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.dates import calendar_week
from basketlens.functions.text import MISSING_LABEL, category_label

#: Days between a week and the same week a year earlier.
YEAR = 364


def commodity_weeks(t: DataFrame, p: DataFrame) -> DataFrame:
    """Units per commodity and calendar week; NULL units count 0.

    Lines count once under each different cleaned commodity of their product, and under
    'None' without one.  They are summed by product first, so that a popular product
    reaches the join as one row per week.
    """
    products = (
        t.select("product_num", "units", calendar_week(F.col("year"), F.col("week_num")).alias("week"))
        .where(F.col("week").isNotNull())
        .groupBy("product_num", "week")
        .agg(F.coalesce(F.sum("units"), F.lit(0)).alias("units"))
    )
    labels = p.select("product_num", category_label(F.col("commodity")).alias("commodity")).distinct()
    return (
        products.join(labels, "product_num", "left")
        .groupBy(F.coalesce("commodity", F.lit(MISSING_LABEL)).alias("commodity"), "week")
        .agg(F.sum("units").alias("units"))
    )


def forecast_commodity_units(weekly: DataFrame, weeks: int = 13) -> DataFrame:
    """Units of each commodity in each of the ``weeks`` weeks after two dates.

    ``weekly`` comes from :func:`commodity_weeks`.  The dates are the latest week and the
    one ``weeks`` earlier, whose forecasts stand beside the actual units.  A forecast uses
    only weeks up to its date.  Years that lack some of the weeks before are left out of
    the season; without any the level is repeated.
    """
    span = 7 * weeks
    latest = F.max("week")
    origins = weekly.agg(latest.alias("latest")).where("latest IS NOT NULL").select(
        "latest", F.explode(F.array(F.date_sub("latest", span), "latest")).alias("as_of")
    )
    recent = F.when(F.col("week") > F.date_sub("as_of", span), F.col("units")).otherwise(0)
    level = (
        weekly.crossJoin(F.broadcast(origins))
        .where(F.col("week") <= F.col("as_of"))
        .groupBy("as_of", "latest", "commodity")
        .agg((F.sum(recent) / weeks).alias("level"))
    )
    steps = F.explode(F.sequence(F.lit(1 - weeks), F.lit(weeks))).alias("step")
    past = (
        origins.select("as_of", F.explode(F.array(F.lit(1), F.lit(2))).alias("years"))
        .select("as_of", "years", steps)
        .withColumn("week", F.expr(f"date_add(as_of, 7 * step - {YEAR} * years)"))
        .join(weekly.groupBy("week").agg(F.sum("units").alias("total")), "week")
    )
    before = past.where("step <= 0").groupBy("as_of", "years").agg(F.avg("total").alias("before"), F.count("*").alias("known"))
    season = (
        past.where("step > 0")
        .join(before.where((F.col("known") == weeks) & (F.col("before") > 0)), ["as_of", "years"])
        .groupBy("as_of", "step")
        .agg(F.avg(F.col("total") / F.col("before")).alias("season"))
    )
    actual = weekly.select("commodity", "week", F.col("units").alias("actual"))
    return (
        level.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(weeks))))
        .withColumn("week", F.expr("date_add(as_of, 7 * step)"))
        .join(season, ["as_of", "step"], "left")
        .join(actual, ["commodity", "week"], "left")
        .select(
            "as_of",
            "commodity",
            "week",
            (F.col("level") * F.coalesce("season", F.lit(1.0))).cast("double").alias("forecast_units"),
            F.when(F.col("as_of") < F.col("latest"), F.coalesce("actual", F.lit(0))).cast("bigint").alias("actual_units"),
        )
    )
