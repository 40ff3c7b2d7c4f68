"""Spend and unit breakdowns for the demographics dashboard.

Grouping keys are compared the way a padded text key compares in the
source database: trailing U+0020 spaces do not count, everything else
(leading spaces, U+00A0, case, the literal ``'null'``) does, and NULL is a
group of its own.  Returns count with their negative amounts.

Scale: the fact table is pre-aggregated on the dimension key before any
join (eager aggregation), so the store card household and the most popular
product collapse to one partial row per task instead of skewing a join
partition; the join then runs on dimension-sized inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.text import rtrim_spaces

MONEY = "decimal(38,2)"

DEMOGRAPHIC_KEYS = ["hh_size", "income_range", "children"]


def household_list(h: DataFrame) -> DataFrame:
    """Distinct household numbers of the household table."""
    return h.select("hshd_num").where(F.col("hshd_num").isNotNull()).distinct()


HOUSEHOLD_LIST_SQL = "SELECT DISTINCT hshd_num FROM households WHERE hshd_num IS NOT NULL"


def spend_by_demographics(t: DataFrame, h: DataFrame) -> DataFrame:
    """Total spend by (hh_size, income_range, children) over t ⋈ h.

    A line matching k household records counts k times; NULL spend is
    skipped and an all-NULL group totals NULL.
    """
    per_household = (
        t.where(F.col("hshd_num").isNotNull())
        .groupBy("hshd_num")
        .agg(F.sum("spend").alias("spend"))
    )
    keys = h.select("hshd_num", *[rtrim_spaces(F.col(k)).alias(k) for k in DEMOGRAPHIC_KEYS])
    return (
        per_household.join(keys, "hshd_num")
        .groupBy(*DEMOGRAPHIC_KEYS)
        .agg(F.sum("spend").cast(MONEY).alias("total_spend"))
    )


SPEND_BY_DEMOGRAPHICS_SQL = """
SELECT rtrim(h.hh_size, ' ') AS hh_size, rtrim(h.income_range, ' ') AS income_range,
       rtrim(h.children, ' ') AS children, CAST(sum(t.spend) AS DECIMAL(38,2)) AS total_spend
FROM transactions t JOIN households h ON t.hshd_num = h.hshd_num
GROUP BY 1, 2, 3
"""


def _rollup_dimension(demo: DataFrame, key: str) -> DataFrame:
    return (
        demo.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.sum(F.coalesce(F.col("total_spend"), F.lit(0))).cast(MONEY).alias("total_spend"))
        .orderBy(key)
    )


def spend_by_household_size(demo: DataFrame) -> DataFrame:
    """Re-aggregate spend_by_demographics by hh_size; NULL keys dropped."""
    return _rollup_dimension(demo, "hh_size")


def spend_by_income(demo: DataFrame) -> DataFrame:
    """Re-aggregate spend_by_demographics by income_range; NULL keys dropped."""
    return _rollup_dimension(demo, "income_range")


def spend_by_children(demo: DataFrame) -> DataFrame:
    """Re-aggregate spend_by_demographics by the raw children value."""
    return _rollup_dimension(demo, "children")


def _rollup_sql(key: str) -> str:
    return f"""
WITH demo AS ({SPEND_BY_DEMOGRAPHICS_SQL})
SELECT {key}, CAST(sum(coalesce(total_spend, 0)) AS DECIMAL(38,2)) AS total_spend
FROM demo WHERE {key} IS NOT NULL GROUP BY 1 ORDER BY 1
"""


SPEND_BY_HOUSEHOLD_SIZE_SQL = _rollup_sql("hh_size")
SPEND_BY_INCOME_SQL = _rollup_sql("income_range")
SPEND_BY_CHILDREN_SQL = _rollup_sql("children")


def spend_by_demographic_dimension(demo: DataFrame) -> DataFrame:
    """The three demographic roll-ups in one pass, as (dimension, value, total)."""
    long = demo.unpivot(
        ids=["total_spend"], values=DEMOGRAPHIC_KEYS, variableColumnName="dimension", valueColumnName="value"
    )
    return (
        long.where(F.col("value").isNotNull())
        .groupBy("dimension", "value")
        .agg(F.sum(F.coalesce(F.col("total_spend"), F.lit(0))).cast(MONEY).alias("total_spend"))
    )


SPEND_BY_DEMOGRAPHIC_DIMENSION_SQL = f"""
WITH demo AS ({SPEND_BY_DEMOGRAPHICS_SQL}),
long AS (
  SELECT 'hh_size' AS dimension, hh_size AS value, total_spend FROM demo
  UNION ALL SELECT 'income_range', income_range, total_spend FROM demo
  UNION ALL SELECT 'children', children, total_spend FROM demo)
SELECT dimension, value, CAST(sum(coalesce(total_spend, 0)) AS DECIMAL(38,2)) AS total_spend
FROM long WHERE value IS NOT NULL GROUP BY 1, 2
"""


def _spend_by(t: DataFrame, key: str) -> DataFrame:
    return (
        t.groupBy(key)
        .agg(F.sum("spend").cast(MONEY).alias("total_spend"))
        .orderBy(F.col(key).asc_nulls_first())
    )


def spend_by_year(t: DataFrame) -> DataFrame:
    """Total spend per calendar year over all lines, NULL year first."""
    return _spend_by(t, "year")


def spend_by_week(t: DataFrame) -> DataFrame:
    """Total spend per week number pooled across years, NULL week first."""
    return _spend_by(t, "week_num")


SPEND_BY_YEAR_SQL = """
SELECT year, CAST(sum(spend) AS DECIMAL(38,2)) AS total_spend
FROM transactions GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

SPEND_BY_WEEK_SQL = """
SELECT week_num, CAST(sum(spend) AS DECIMAL(38,2)) AS total_spend
FROM transactions GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


def spend_year_over_year(by_year: DataFrame) -> DataFrame:
    """Yearly totals with the previous year's total and the growth rate."""
    cur = by_year.where(F.col("year").isNotNull())
    prior = cur.select((F.col("year") + 1).alias("year"), F.col("total_spend").alias("prior_total"))
    growth = F.try_divide(
        (F.col("total_spend") - F.col("prior_total")).cast("double"),
        F.nullif(F.col("prior_total").cast("double"), F.lit(0.0)),
    )
    return (
        cur.join(prior, "year", "left")
        .select("year", "total_spend", F.col("prior_total").cast(MONEY).alias("prior_total"), growth.alias("growth"))
        .orderBy("year")
    )


SPEND_YEAR_OVER_YEAR_SQL = f"""
WITH y AS ({SPEND_BY_YEAR_SQL})
SELECT c.year, c.total_spend, p.total_spend AS prior_total,
       CASE WHEN p.total_spend <> 0 THEN CAST(c.total_spend - p.total_spend AS DOUBLE)
            / CAST(p.total_spend AS DOUBLE) END AS growth
FROM y c LEFT JOIN y p ON p.year = c.year - 1
WHERE c.year IS NOT NULL ORDER BY c.year
"""


def _units_by(t: DataFrame, p: DataFrame, keys: list[str]) -> DataFrame:
    per_product = t.groupBy("product_num").agg(F.sum("units").alias("units"))
    attrs = p.select("product_num", *[rtrim_spaces(F.col(k)).alias(k) for k in keys])
    return per_product.join(attrs, "product_num").groupBy(*keys).agg(F.sum("units").alias("total_units"))


def units_by_department(t: DataFrame, p: DataFrame) -> DataFrame:
    """Total units per department over t ⋈ p, largest first, NULL totals last."""
    return _units_by(t, p, ["department"]).orderBy(F.col("total_units").desc_nulls_last())


def units_by_brand_organic(t: DataFrame, p: DataFrame) -> DataFrame:
    """Total units per (brand_ty, natural_organic_flag) over t ⋈ p."""
    return _units_by(t, p, ["brand_ty", "natural_organic_flag"])


UNITS_BY_DEPARTMENT_SQL = """
SELECT rtrim(p.department, ' ') AS department, CAST(sum(t.units) AS BIGINT) AS total_units
FROM transactions t JOIN products p ON t.product_num = p.product_num
GROUP BY 1 ORDER BY 2 DESC NULLS LAST
"""

UNITS_BY_BRAND_ORGANIC_SQL = """
SELECT rtrim(p.brand_ty, ' ') AS brand_ty, rtrim(p.natural_organic_flag, ' ') AS natural_organic_flag,
       CAST(sum(t.units) AS BIGINT) AS total_units
FROM transactions t JOIN products p ON t.product_num = p.product_num
GROUP BY 1, 2
"""


# Label of a store region whose text is missing, blank or the 'null' token.
UNKNOWN_REGION = "UNKNOWN"


def store_region(c):
    """Store region text stripped of white space and upper-cased; missing is 'UNKNOWN'."""
    from basketlens.functions.text import NULL_TOKEN, strip_ws

    s = F.upper(strip_ws(c))
    return F.when(s.isNull() | (s == F.lit("")) | (s == F.lit(NULL_TOKEN.upper())), F.lit(UNKNOWN_REGION)).otherwise(s)


def store_region_spend(t: DataFrame) -> DataFrame:
    """Spend, units, lines and distinct baskets per store region and year.

    Region text is normalised (white space stripped, case folded, missing as
    'UNKNOWN') so the tills' spelling drift does not split a region.  The
    distinct basket count is a two-level aggregation: (region, year, basket)
    first, with map-side partial aggregation, then per (region, year).
    """
    lines = t.select(store_region(F.col("store_r")).alias("store_region"), "year", "basket_num", "spend", "units")
    per_basket = lines.groupBy("store_region", "year", "basket_num").agg(
        F.sum("spend").alias("spend"), F.sum("units").alias("units"), F.count(F.lit(1)).alias("lines")
    )
    return (
        per_basket.groupBy("store_region", "year")
        .agg(
            F.sum("spend").cast(MONEY).alias("total_spend"),
            F.sum("units").alias("total_units"),
            F.sum("lines").alias("lines"),
            F.count("basket_num").alias("baskets"),
        )
        .orderBy("store_region", F.col("year").asc_nulls_first())
    )


def _store_region_sql() -> str:
    from basketlens.functions.text import WHITE_SPACE_SQL

    region = f"upper(trim(store_r, {WHITE_SPACE_SQL}))"
    return f"""
SELECT CASE WHEN {region} IS NULL OR {region} = '' OR {region} = 'NULL' THEN 'UNKNOWN' ELSE {region} END AS store_region,
       year, CAST(sum(spend) AS DECIMAL(38,2)) AS total_spend, CAST(sum(units) AS BIGINT) AS total_units,
       CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT basket_num) AS BIGINT) AS baskets
FROM transactions GROUP BY 1, 2 ORDER BY 1, 2 NULLS FIRST
"""


STORE_REGION_SPEND_SQL = _store_region_sql()
