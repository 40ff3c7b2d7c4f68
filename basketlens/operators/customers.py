"""Household engagement, risk, lifetime and value.

Per-household metrics aggregate on hshd_num with map-side partial
aggregation, so the store card (a tenth of all lines) reaches the shuffle as
one partial row per task.  Engagement pre-aggregates lines by
(household, product) before attaching commodities, which also collapses the
most popular product before its join.  Global maxima and quantiles are
one-row results, joined back as broadcast one-row tables or literals rather
than through an unpartitioned window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.dates import WEEK_START_SQL, week_start_date
from basketlens.functions.numeric import ratio
from basketlens.functions.quantile import approx_quantile, exact_quantile

MONEY = "decimal(38,2)"

METRICS = ["transaction_frequency", "average_spend", "product_diversity"]


def engagement_metrics(t: DataFrame, h: DataFrame, p: DataFrame, exact_diversity: bool = True) -> DataFrame:
    """Lines, mean line spend and distinct commodities per household.

    Counts follow the enriched lines (t left-joined to h and p): a line
    matching k household records and m product records counts k·m times.
    Household multiplicity scales counts and sums alike, so it is applied
    after aggregation from a per-household record count.
    """
    per_product = (
        t.where(F.col("hshd_num").isNotNull())
        .groupBy("hshd_num", "product_num")
        .agg(
            F.count("basket_num").alias("n"),
            F.sum("spend").alias("s"),
            F.count("spend").alias("c"),
        )
    )
    with_commodity = per_product.join(p.select("product_num", "commodity"), "product_num", "left")
    # A sketch starts small and grows with what it has seen.  It skips empty text, so each value gets a letter in front.
    sketch = F.hll_sketch_agg(F.concat(F.lit("c"), "commodity"), F.lit(14))
    distinct = F.count_distinct("commodity") if exact_diversity else F.hll_sketch_estimate(sketch)
    per_household = with_commodity.groupBy("hshd_num").agg(
        F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum("c").alias("c"), distinct.alias("d")
    )
    records = h.groupBy("hshd_num").agg(F.count(F.lit(1)).alias("k"))
    k = F.coalesce(F.col("k"), F.lit(1))
    return per_household.join(records, "hshd_num", "left").select(
        "hshd_num",
        (F.col("n") * k).cast("bigint").alias("transaction_frequency"),
        F.try_divide(F.col("s").cast("double"), F.nullif(F.col("c"), F.lit(0))).alias("average_spend"),
        F.col("d").cast("bigint").alias("product_diversity"),
    )


ENGAGEMENT_METRICS_SQL = """
SELECT t.hshd_num, CAST(count(t.basket_num) AS BIGINT) AS transaction_frequency,
       CAST(sum(t.spend) AS DOUBLE) / nullif(count(t.spend), 0) AS average_spend,
       CAST(count(DISTINCT p.commodity) AS BIGINT) AS product_diversity
FROM transactions t
LEFT JOIN households h ON t.hshd_num = h.hshd_num
LEFT JOIN products p ON t.product_num = p.product_num
WHERE t.hshd_num IS NOT NULL
GROUP BY 1
"""


def engagement_score(metrics: DataFrame) -> DataFrame:
    """Add the mean of the three metrics, each divided by its global maximum."""
    maxima = metrics.agg(*[F.max(c).alias(f"max_{c}") for c in METRICS])
    terms = [ratio(F.col(c), F.col(f"max_{c}")) for c in METRICS]
    score = (terms[0] + terms[1] + terms[2]) / 3.0
    return metrics.crossJoin(F.broadcast(maxima)).select(
        "hshd_num", *METRICS, score.alias("engagement_score")
    )


ENGAGEMENT_SCORE_SQL = f"""
WITH m AS ({ENGAGEMENT_METRICS_SQL}),
mx AS (SELECT max(transaction_frequency) AS f, max(average_spend) AS a, max(product_diversity) AS d FROM m)
SELECT m.*, (m.transaction_frequency / nullif(mx.f, 0) + m.average_spend / nullif(mx.a, 0)
             + m.product_diversity / nullif(mx.d, 0)) / 3.0 AS engagement_score
FROM m, mx
"""


def risk_threshold_value(scores: DataFrame, q: float = 0.2, approximate: bool = False) -> float | None:
    """The q-quantile of engagement_score (exact unless ``approximate``)."""
    if approximate:
        return approx_quantile(scores, "engagement_score", q)
    return exact_quantile(scores, "engagement_score", q)


def risk_threshold(scores: DataFrame, q: float = 0.2) -> DataFrame:
    """One row: the exact q-quantile of the scores, linear interpolation."""
    value = risk_threshold_value(scores, q)
    return scores.sparkSession.range(1).select(F.lit(value).cast("double").alias("risk_threshold"))


RISK_THRESHOLD_SQL = f"""
SELECT CAST(quantile_cont(engagement_score, 0.2) AS DOUBLE) AS risk_threshold FROM ({ENGAGEMENT_SCORE_SQL})
"""


def risk_summary_for(scores: DataFrame, threshold: float | None) -> DataFrame:
    """Threshold, households strictly below it, and all scored rows."""
    below = F.col("engagement_score") < F.lit(threshold).cast("double")
    return scores.agg(
        F.lit(threshold).cast("double").alias("risk_threshold"),
        F.count_if(F.coalesce(below, F.lit(False))).cast("bigint").alias("at_risk_count"),
        F.count(F.lit(1)).alias("total_customers"),
    )


def risk_summary(scores: DataFrame, q: float = 0.2, approximate: bool = False) -> DataFrame:
    return risk_summary_for(scores, risk_threshold_value(scores, q, approximate))


RISK_SUMMARY_SQL = f"""
WITH s AS ({ENGAGEMENT_SCORE_SQL}), th AS (SELECT quantile_cont(engagement_score, 0.2) AS v FROM s)
SELECT CAST(th.v AS DOUBLE) AS risk_threshold,
       CAST(count(*) FILTER (WHERE s.engagement_score < th.v) AS BIGINT) AS at_risk_count,
       CAST(count(*) AS BIGINT) AS total_customers
FROM s, th GROUP BY th.v
"""


def flag_at_risk(scores: DataFrame, threshold: float | None) -> DataFrame:
    """Add at_risk: score strictly below the threshold; NULL for a NULL score."""
    flag = F.when(F.col("engagement_score").isNotNull(), F.coalesce(
        F.col("engagement_score") < F.lit(threshold).cast("double"), F.lit(False)
    ))
    return scores.withColumn("at_risk", flag)


def at_risk_households(scores: DataFrame, threshold: float | None) -> DataFrame:
    """Households scoring strictly below the threshold."""
    return scores.where(F.col("engagement_score") < F.lit(threshold).cast("double")).select(
        "hshd_num", "engagement_score"
    )


AT_RISK_HOUSEHOLDS_SQL = f"""
WITH s AS ({ENGAGEMENT_SCORE_SQL}), th AS (SELECT quantile_cont(engagement_score, 0.2) AS v FROM s)
SELECT s.hshd_num, s.engagement_score FROM s, th WHERE s.engagement_score < th.v
"""

ENGAGEMENT_ANALYSIS_SQL = f"""
WITH s AS ({ENGAGEMENT_SCORE_SQL}), th AS (SELECT quantile_cont(engagement_score, 0.2) AS v FROM s)
SELECT s.*, CASE WHEN s.engagement_score IS NULL THEN NULL
                 ELSE coalesce(s.engagement_score < th.v, false) END AS at_risk
FROM s, th
"""


def at_risk_household_profiles(at_risk: DataFrame, h: DataFrame) -> DataFrame:
    """At-risk households with their display-cleaned demographics."""
    from basketlens.operators.cleaning import display_clean_households

    return at_risk.join(display_clean_households(h), "hshd_num")


def engagement_histogram(scores: DataFrame, bins: int = 30) -> DataFrame:
    """Counts of non-NULL scores in ``bins`` equal-width bins from min to max."""
    s = scores.select(F.col("engagement_score").alias("s")).where(F.col("s").isNotNull())
    bounds = s.agg(F.min("s").alias("s_min"), F.max("s").alias("s_max"))
    w = (F.col("s_max") - F.col("s_min")) / F.lit(float(bins))
    b = F.when(F.col("s_max") > F.col("s_min"), F.least(F.floor((F.col("s") - F.col("s_min")) / w), F.lit(bins - 1))).otherwise(
        F.lit(0)
    )
    binned = s.crossJoin(F.broadcast(bounds)).select(b.cast("int").alias("bin"), "s_min", "s_max")
    counts = binned.groupBy("bin", "s_min", "s_max").agg(F.count(F.lit(1)).alias("households"))
    width = F.when(F.col("s_max") > F.col("s_min"), w).otherwise(F.lit(0.0))
    return counts.select(
        "bin",
        (F.col("s_min") + F.col("bin") * width).alias("lo"),
        (F.col("s_min") + (F.col("bin") + 1) * width).alias("hi"),
        "households",
    )


ENGAGEMENT_HISTOGRAM_SQL = f"""
WITH s AS (SELECT engagement_score AS s FROM ({ENGAGEMENT_SCORE_SQL}) WHERE engagement_score IS NOT NULL),
b AS (SELECT min(s) AS m, max(s) AS mx FROM s),
x AS (SELECT CASE WHEN mx > m THEN least(floor((s - m) / ((mx - m) / 30.0)), 29) ELSE 0 END AS bin, m, mx FROM s, b)
SELECT CAST(bin AS INTEGER) AS bin,
       m + bin * CASE WHEN mx > m THEN (mx - m) / 30.0 ELSE 0 END AS lo,
       m + (bin + 1) * CASE WHEN mx > m THEN (mx - m) / 30.0 ELSE 0 END AS hi,
       CAST(count(*) AS BIGINT) AS households
FROM x GROUP BY bin, m, mx
"""


def _lines_by_household(t: DataFrame) -> DataFrame:
    return t.where(F.col("hshd_num").isNotNull()).select(
        "hshd_num", "basket_num", "spend", week_start_date(F.col("year"), F.col("week_num")).alias("week_date")
    )


def customer_lifetime(t: DataFrame) -> DataFrame:
    """First and last purchase week dates per household and the days between."""
    return (
        _lines_by_household(t)
        .groupBy("hshd_num")
        .agg(F.min("week_date").alias("first_date"), F.max("week_date").alias("last_date"))
        .select("hshd_num", "first_date", "last_date", F.datediff("last_date", "first_date").alias("days_active"))
    )


_WEEK_DATE_SQL = WEEK_START_SQL.format(y="year", w="week_num")

CUSTOMER_LIFETIME_SQL = f"""
SELECT hshd_num, min(d) AS first_date, max(d) AS last_date, CAST(datediff('day', min(d), max(d)) AS INTEGER) AS days_active
FROM (SELECT hshd_num, {_WEEK_DATE_SQL} AS d FROM transactions WHERE hshd_num IS NOT NULL) GROUP BY 1
"""


def customer_value(t: DataFrame) -> DataFrame:
    """Total spend (0 when all NULL) and line count per household."""
    return (
        t.where(F.col("hshd_num").isNotNull())
        .groupBy("hshd_num")
        .agg(
            F.coalesce(F.sum("spend"), F.lit(0)).cast(MONEY).alias("total_spend"),
            F.count("basket_num").alias("basket_count"),
        )
    )


CUSTOMER_VALUE_SQL = """
SELECT hshd_num, CAST(coalesce(sum(spend), 0) AS DECIMAL(38,2)) AS total_spend,
       CAST(count(basket_num) AS BIGINT) AS basket_count
FROM transactions WHERE hshd_num IS NOT NULL GROUP BY 1
"""


def retention_profile(t: DataFrame) -> DataFrame:
    """Lifetime and value per household in one aggregation."""
    return (
        _lines_by_household(t)
        .groupBy("hshd_num")
        .agg(
            F.min("week_date").alias("first_date"),
            F.max("week_date").alias("last_date"),
            F.coalesce(F.sum("spend"), F.lit(0)).cast(MONEY).alias("total_spend"),
            F.count("basket_num").alias("basket_count"),
        )
        .select(
            "hshd_num",
            F.datediff("last_date", "first_date").alias("days_active"),
            "total_spend",
            "basket_count",
        )
    )


RETENTION_ANALYSIS_SQL = f"""
SELECT hshd_num, CAST(datediff('day', min(d), max(d)) AS INTEGER) AS days_active,
       CAST(coalesce(sum(spend), 0) AS DECIMAL(38,2)) AS total_spend, CAST(count(basket_num) AS BIGINT) AS basket_count
FROM (SELECT hshd_num, spend, basket_num, {_WEEK_DATE_SQL} AS d FROM transactions WHERE hshd_num IS NOT NULL) GROUP BY 1
"""


def average_customer_value(value: DataFrame) -> DataFrame:
    """Mean household total spend, exact, rounded half away from zero to cents.

    The mean is formed in integer cents (sum and count are exact), so no
    intermediate rounding can move a value across a half-cent boundary.
    """
    totals = value.agg(
        (F.sum("total_spend") * 100).cast("decimal(38,0)").alias("cents"), F.count(F.lit(1)).alias("n")
    )
    a = F.abs(F.col("cents"))
    q = F.expr("abs(cents) div n")
    r = a - q * F.col("n")
    rounded = q + F.when(r * 2 >= F.col("n"), F.lit(1)).otherwise(F.lit(0))
    signed = F.when(F.col("cents") < 0, -rounded).otherwise(rounded)
    return totals.select(
        F.when(F.col("n") > 0, (signed.cast("decimal(38,0)") / 100).cast(MONEY)).alias("avg_value")
    )


AVERAGE_CUSTOMER_VALUE_SQL = f"""
WITH v AS ({CUSTOMER_VALUE_SQL}), c AS (SELECT CAST(sum(total_spend) * 100 AS HUGEINT) AS cents, count(*) AS n FROM v)
SELECT CASE WHEN n > 0 THEN CAST(sign(cents) * ((abs(cents) // n) + CASE WHEN 2 * (abs(cents) % n) >= n THEN 1 ELSE 0 END)
       / 100.0 AS DECIMAL(38,2)) END AS avg_value FROM c
"""


def _profiles_sql() -> str:
    from basketlens.operators.cleaning import DISPLAY_CLEAN_HOUSEHOLDS_SQL

    return f"SELECT a.*, d.* EXCLUDE (hshd_num) FROM ({AT_RISK_HOUSEHOLDS_SQL}) a JOIN ({DISPLAY_CLEAN_HOUSEHOLDS_SQL}) d ON a.hshd_num = d.hshd_num"


AT_RISK_HOUSEHOLD_PROFILES_SQL = _profiles_sql()


def household_spend_trend(t: DataFrame) -> DataFrame:
    """Weekly spend per household with its rolling 4-week mean.

    Lines are first summed per (household, week start date), so the window
    runs over at most one row per household and week (the store card
    included).  rolling_4wk_mean = spend of the current and three previous
    calendar weeks divided by 4, weeks without purchases counting as 0, so a
    falling value marks a household buying less.  Days before the year's first
    Monday belong to the calendar week that began in December.  Lines without a week date
    are left out.
    """
    from pyspark.sql import Window

    weekly = (
        _lines_by_household(t)
        .where(F.col("week_date").isNotNull())
        .withColumn("week_date", F.date_trunc("week", "week_date").cast("date"))
        .groupBy("hshd_num", "week_date")
        .agg(F.coalesce(F.sum("spend"), F.lit(0)).cast(MONEY).alias("week_spend"), F.count(F.lit(1)).alias("lines"))
    )
    day = F.unix_date(F.col("week_date"))
    window = Window.partitionBy("hshd_num").orderBy(day).rangeBetween(-21, 0)
    return weekly.select(
        "hshd_num",
        "week_date",
        "week_spend",
        "lines",
        (F.sum(F.col("week_spend").cast("double")).over(window) / 4.0).alias("rolling_4wk_mean"),
    )


HOUSEHOLD_SPEND_TREND_SQL = f"""
WITH w AS (
  SELECT hshd_num, d AS week_date, CAST(coalesce(sum(spend), 0) AS DECIMAL(38,2)) AS week_spend, CAST(count(*) AS BIGINT) AS lines
  FROM (SELECT hshd_num, spend, CAST(date_trunc('week', {_WEEK_DATE_SQL}) AS DATE) AS d FROM transactions WHERE hshd_num IS NOT NULL)
  WHERE d IS NOT NULL GROUP BY 1, 2)
SELECT hshd_num, week_date, week_spend, lines,
       sum(CAST(week_spend AS DOUBLE)) OVER (PARTITION BY hshd_num ORDER BY week_date
            RANGE BETWEEN INTERVAL 21 DAYS PRECEDING AND CURRENT ROW) / 4.0 AS rolling_4wk_mean
FROM w
"""
