"""Changes over time: households that stopped buying, cohorts, drivers of spend.

Each analysis first collapses the lines to a far smaller table (per household,
household and month, or product and year) with map-side partial aggregation.
The second step reads that table several times, so callers write it once between
the two steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.dates import WEEK_START_SQL, calendar_week, week_start_date
from basketlens.functions.text import rtrim_spaces

MONEY = "decimal(38,2)"

_DATE_SQL = WEEK_START_SQL.format(y="year", w="week_num")


def last_purchase_weeks(t: DataFrame) -> DataFrame:
    """Monday of the latest purchase week per household, the NULL household included."""
    return (
        t.select("hshd_num", calendar_week(F.col("year"), F.col("week_num")).alias("week"))
        .groupBy("hshd_num")
        .agg(F.max("week").alias("last_week"))
    )


def household_churn_weeks(last_weeks: DataFrame, gap: int = 8) -> DataFrame:
    """Weeks from each household's last purchase week to the latest week of all lines.

    ``last_weeks`` comes from :func:`last_purchase_weeks`.  A household has lapsed when
    more than ``gap`` weeks have passed.  Without any dated line all values are NULL.
    """
    latest = last_weeks.agg(F.max("last_week").alias("latest"))
    since = (F.datediff("latest", "last_week") / 7).cast("int")
    return (
        last_weeks.where(F.col("hshd_num").isNotNull())
        .crossJoin(F.broadcast(latest))
        .select("hshd_num", "last_week", since.alias("weeks_since"), (since > gap).alias("lapsed"))
    )


HOUSEHOLD_CHURN_WEEKS_SQL = f"""
WITH w AS (SELECT hshd_num, CAST(date_trunc('week', {_DATE_SQL}) AS DATE) AS week FROM transactions),
s AS (SELECT hshd_num, max(week) AS last_week FROM w WHERE hshd_num IS NOT NULL GROUP BY 1)
SELECT hshd_num, last_week, CAST(datediff('day', last_week, latest) // 7 AS INTEGER) AS weeks_since,
       datediff('day', last_week, latest) // 7 > 8 AS lapsed
FROM s, (SELECT max(week) AS latest FROM w)
"""


def purchase_spans(t: DataFrame) -> DataFrame:
    """Mondays of the first and the last purchase week per household, the NULL household included."""
    weeks = t.select("hshd_num", calendar_week(F.col("year"), F.col("week_num")).alias("week"))
    return weeks.groupBy("hshd_num").agg(F.min("week").alias("first_week"), F.max("week").alias("last_week"))


def household_survival(spans: DataFrame, gap: int = 8) -> DataFrame:
    """Share of households that still buy a number of weeks after their first purchase.

    ``spans`` comes from :func:`purchase_spans`.  A household has stopped if it bought nothing
    in the last ``gap`` weeks; the others are followed up to then, and count as at risk
    that long but never as lost.  Only the counts per number of weeks, of which there are
    as many as weeks in the data, are put in order in one task.
    """
    end = spans.agg(F.date_sub(F.max("last_week"), 7 * gap).alias("end"))
    followed = (
        spans.where(F.col("hshd_num").isNotNull())
        .crossJoin(F.broadcast(end))
        .where(F.col("first_week") <= F.col("end"))
        .select((F.datediff(F.least("last_week", "end"), "first_week") / 7).cast("int").alias("weeks"), (F.col("last_week") < F.col("end")).alias("stopped"))
    )
    counts = followed.groupBy("weeks").agg(F.count("*").alias("households"), F.count_if("stopped").alias("stopped"))
    every = counts.agg(F.max("weeks").alias("most")).select(F.explode(F.sequence(F.lit(0), "most")).alias("weeks"))
    at_risk = F.sum(F.coalesce("households", F.lit(0))).over(Window.orderBy(F.desc("weeks")))
    rows = every.join(counts, "weeks", "left").select("weeks", at_risk.alias("at_risk"), F.coalesce("stopped", F.lit(0)).alias("stopped"))
    staying = F.product(1 - F.col("stopped") / F.col("at_risk")).over(Window.orderBy("weeks"))
    return rows.withColumn("still_buying", staying)


HOUSEHOLD_SURVIVAL_SQL = f"""
WITH w AS (SELECT hshd_num, CAST(date_trunc('week', {_DATE_SQL}) AS DATE) AS week FROM transactions),
e AS (SELECT max(week) - 56 AS e FROM w),
h AS (SELECT min(week) AS a, max(week) AS b FROM w WHERE hshd_num IS NOT NULL GROUP BY hshd_num),
d AS (SELECT datediff('day', a, least(b, e)) // 7 AS d, b < e AS stopped FROM h, e WHERE a <= e),
r AS (SELECT CAST(unnest(range(0, (SELECT max(d) FROM d) + 1)) AS INTEGER) AS weeks),
c AS (SELECT weeks, (SELECT count(*) FROM d WHERE d >= weeks) AS at_risk,
             (SELECT count(*) FROM d WHERE d = weeks AND stopped) AS stopped FROM r)
SELECT weeks, at_risk, stopped, product(1 - stopped / at_risk) OVER (ORDER BY weeks) AS still_buying FROM c
"""


def cohort_months(t: DataFrame) -> DataFrame:
    """Buying households and their spend per cohort and month.

    A household's cohort is the month of its first dated line.
    """
    monthly = (
        t.select("hshd_num", "spend", F.trunc(week_start_date(F.col("year"), F.col("week_num")), "month").alias("month"))
        .where(F.col("hshd_num").isNotNull() & F.col("month").isNotNull())
        .groupBy("hshd_num", "month")
        .agg(F.sum("spend").alias("spend"))
    )
    first = F.min("month").over(Window.partitionBy("hshd_num"))
    return (
        monthly.withColumn("cohort_month", first)
        .groupBy("cohort_month", "month")
        .agg(F.count(F.lit(1)).alias("active_households"), F.coalesce(F.sum("spend"), F.lit(0)).cast(MONEY).alias("total_spend"))
    )


def cohort_retention(months: DataFrame) -> DataFrame:
    """Share of each cohort that buys in every month from its first to the latest.

    ``months`` comes from :func:`cohort_months`.  All of a cohort's households buy in
    its first month, so that month gives the size; months without buyers count 0.
    """
    latest = months.agg(F.max("month").alias("latest"))
    sizes = months.where(F.col("month") == F.col("cohort_month")).select(
        "cohort_month", F.col("active_households").alias("cohort_size")
    )
    every = sizes.crossJoin(F.broadcast(latest)).select(
        "cohort_month", "cohort_size",
        F.posexplode(F.sequence("cohort_month", "latest", F.expr("INTERVAL 1 MONTH"))).alias("months_since", "month"),
    )
    active = F.coalesce(F.col("active_households"), F.lit(0))
    return every.join(months, ["cohort_month", "month"], "left").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        active.alias("active_households"),
        (active / F.col("cohort_size")).alias("retention"),
        F.coalesce(F.col("total_spend"), F.lit(0)).cast(MONEY).alias("total_spend"),
    )


COHORT_RETENTION_SQL = f"""
WITH m AS (SELECT hshd_num, CAST(date_trunc('month', {_DATE_SQL}) AS DATE) AS month, spend FROM transactions WHERE hshd_num IS NOT NULL),
c AS (SELECT hshd_num, min(month) AS cohort_month FROM m WHERE month IS NOT NULL GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1),
every AS (SELECT cohort_month, cohort_size, unnest(range(datediff('month', cohort_month, (SELECT max(month) FROM m)) + 1)) AS months_since FROM sizes),
active AS (SELECT cohort_month, datediff('month', cohort_month, month) AS months_since, count(DISTINCT m.hshd_num) AS n, sum(spend) AS s
           FROM m JOIN c ON m.hshd_num = c.hshd_num WHERE month IS NOT NULL GROUP BY 1, 2)
SELECT e.cohort_month, CAST(e.months_since AS INTEGER) AS months_since, cohort_size, coalesce(n, 0) AS active_households,
       coalesce(n, 0) / cohort_size AS retention, CAST(coalesce(s, 0) AS DECIMAL(38,2)) AS total_spend
FROM every e LEFT JOIN active a ON e.cohort_month = a.cohort_month AND e.months_since = a.months_since
"""


def product_years(t: DataFrame) -> DataFrame:
    """Spend and units per product and year, over lines that have spend, units and year."""
    return (
        t.select("product_num", "year", "spend", "units")
        .dropna(subset=["year", "spend", "units"])
        .groupBy("product_num", "year")
        .agg(F.sum("spend").alias("spend"), F.sum("units").alias("units"))
    )


def spend_change_drivers(yearly: DataFrame, p: DataFrame) -> DataFrame:
    """Price, quantity and range effects on each department's change in yearly spend.

    ``yearly`` comes from :func:`product_years`.  For a product with positive units in
    both years, the change in its mean price times this year's units is the price effect,
    and the change in units times last year's price the quantity effect.  The change of
    any other product is the range effect.  Products count under each of their
    departments, trailing spaces ignored, and unknown ones under NULL.
    """
    years = yearly.select("year").distinct()
    followed = years.join(years.select((F.col("year") + 1).alias("year")), "year", "left_semi")
    now = yearly.select("product_num", "year", F.col("spend").alias("s1"), F.col("units").alias("u1"))
    before = yearly.select(
        "product_num", (F.col("year") + 1).alias("year"), F.col("spend").alias("s0"), F.col("units").alias("u0")
    )
    departments = p.select("product_num", rtrim_spaces(F.col("department")).alias("department")).distinct()
    both = (
        now.join(before, ["product_num", "year"], "full")
        .na.fill(0, ["u1", "u0"])
        .withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast(MONEY) for c in ("s1", "s0")})
        .join(followed, "year", "left_semi")
        .join(departments, "product_num", "left")
    )
    s1, s0, u1, u0 = (F.col(c).cast("double") for c in ("s1", "s0", "u1", "u0"))
    sold = (F.col("u1") > 0) & (F.col("u0") > 0)

    def effect(kept, value):
        return F.sum(F.when(kept, value).otherwise(0.0))

    return both.groupBy("department", "year").agg(
        F.sum("s1").cast(MONEY).alias("total_spend"),
        F.sum("s0").cast(MONEY).alias("prior_total"),
        effect(sold, s1 - F.try_divide(s0, u0) * u1).alias("price_effect"),
        effect(sold, (u1 - u0) * F.try_divide(s0, u0)).alias("quantity_effect"),
        effect(~sold, s1 - s0).alias("range_effect"),
    )


SPEND_CHANGE_DRIVERS_SQL = """
WITH l AS (SELECT product_num, year, sum(spend) AS s, sum(units) AS u FROM transactions
           WHERE spend IS NOT NULL AND units IS NOT NULL AND year IS NOT NULL GROUP BY 1, 2),
ys AS (SELECT DISTINCT year FROM l WHERE year - 1 IN (SELECT year FROM l)),
x AS (SELECT k.product_num, k.y, coalesce(a.s, 0) AS s1, coalesce(a.u, 0) AS u1, coalesce(b.s, 0) AS s0, coalesce(b.u, 0) AS u0
      FROM (SELECT DISTINCT product_num, ys.year AS y FROM l JOIN ys ON l.year IN (ys.year, ys.year - 1)) k
      LEFT JOIN l a ON a.product_num = k.product_num AND a.year = k.y
      LEFT JOIN l b ON b.product_num = k.product_num AND b.year = k.y - 1),
d AS (SELECT DISTINCT product_num, rtrim(department, ' ') AS department FROM products)
SELECT department, CAST(y AS INTEGER) AS year, CAST(sum(s1) AS DECIMAL(38,2)) AS total_spend, CAST(sum(s0) AS DECIMAL(38,2)) AS prior_total,
       sum(CASE WHEN u1 > 0 AND u0 > 0 THEN (s1 / u1 - s0 / u0) * u1 ELSE 0 END) AS price_effect,
       sum(CASE WHEN u1 > 0 AND u0 > 0 THEN (u1 - u0) * s0 / u0 ELSE 0 END) AS quantity_effect,
       CAST(sum(CASE WHEN u1 > 0 AND u0 > 0 THEN 0 ELSE s1 - s0 END) AS DOUBLE) AS range_effect
FROM x LEFT JOIN d ON x.product_num = d.product_num GROUP BY 1, 2
"""


def return_visits(t: DataFrame) -> DataFrame:
    """Households per week and the Monday of the week in which they bought before, NULL at first.

    It has at most one row for each pair of weeks and answers :func:`households_reached`
    for any span.  A week in which only unknown households bought has 0 households.
    """
    weeks = t.select("hshd_num", calendar_week(F.col("year"), F.col("week_num")).alias("week")).where("week IS NOT NULL").distinct()
    before = F.lag("week").over(Window.partitionBy("hshd_num").orderBy("week"))
    return weeks.withColumn("previous", before).groupBy("previous", "week").agg(F.count("hshd_num").alias("households"))


def households_reached(visits: DataFrame) -> DataFrame:
    """Different households that bought in each span of weeks.

    ``visits`` comes from :func:`return_visits`.  A household counts in the first of its
    weeks in a span: that whose previous one lies before the span.
    """
    weeks = visits.select("week").distinct()
    spans = weeks.select(F.col("week").alias("first_week")).join(weeks, F.col("first_week") <= F.col("week"))
    # A visit is new to every span that begins after the previous one.
    new_from = F.coalesce(F.date_add("previous", 1), F.lit("0001-01-01").cast("date"))
    known = visits.select(new_from.alias("first_week"), "week", "households", F.lit(False).alias("span"))
    both = spans.select("first_week", "week", F.lit(0).cast("bigint").alias("households"), F.lit(True).alias("span")).unionAll(known)
    new = F.sum("households").over(Window.partitionBy("week").orderBy("first_week"))
    reached = F.sum("new").over(Window.partitionBy("first_week").orderBy("week"))
    return both.withColumn("new", new).where("span").select("first_week", F.col("week").alias("last_week"), reached.alias("households"))


HOUSEHOLDS_REACHED_SQL = f"""
WITH w AS (SELECT DISTINCT hshd_num, CAST(date_trunc('week', {_DATE_SQL}) AS DATE) AS week FROM transactions),
d AS (SELECT DISTINCT week FROM w WHERE week IS NOT NULL)
SELECT a.week AS first_week, b.week AS last_week, count(DISTINCT hshd_num) AS households
FROM d a JOIN d b ON a.week <= b.week JOIN w ON w.week BETWEEN a.week AND b.week
GROUP BY 1, 2
"""
