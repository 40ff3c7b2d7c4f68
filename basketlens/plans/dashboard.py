"""The demographics and engagement dashboard: every chart from one job.

Scans are shared: one join of per-household spend with households feeds the
four demographic charts (the small breakdown is written once and re-read),
one grouping-sets pass over the lines yields both the year and the week
totals, one grouping-sets pass over per-product units joined to products
yields the department and brand charts, and the pair chart runs the basket
self-join.  Each chart is written as its own table; the returned long table
is their union, read back from what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.text import rtrim_spaces
from basketlens.operators import baskets, sales
from basketlens.session import run_workspace
from basketlens.sources.sinks import materialize
from basketlens.sources.tables import read_tables

MONEY = "decimal(38,2)"

CHART_KEYS = {
    "spend_by_demographics": ["hh_size", "income_range", "children"],
    "spend_by_household_size": ["hh_size"],
    "spend_by_income": ["income_range"],
    "spend_by_children": ["children"],
    "spend_by_year": ["year"],
    "spend_by_week": ["week_num"],
    "units_by_department": ["department"],
    "units_by_brand_organic": ["brand_ty", "natural_organic_flag"],
    "top_product_pairs": ["product_a", "product_b"],
}
CHART_TOTAL = {
    "units_by_department": "total_units",
    "units_by_brand_organic": "total_units",
    "top_product_pairs": "pair_count",
}


def year_and_week_sets(t: DataFrame) -> DataFrame:
    """Year totals and week totals from one pass over the lines, tagged by grouping id."""
    return t.groupingSets([["year"], ["week_num"]], "year", "week_num").agg(
        F.sum("spend").cast(MONEY).alias("total_spend"), F.grouping_id().alias("gid")
    )


def year_and_week_totals(both: DataFrame) -> tuple[DataFrame, DataFrame]:
    # grouping_id bit 1 is year, bit 0 is week_num; a set of one key leaves the other bit on.
    by_year = both.where(F.col("gid") == 1).select("year", "total_spend")
    by_week = both.where(F.col("gid") == 2).select("week_num", "total_spend")
    return by_year, by_week


def department_and_brand_sets(t: DataFrame, p: DataFrame) -> DataFrame:
    """Department and brand/flag unit totals from one join of per-product units."""
    per_product = t.groupBy("product_num").agg(F.sum("units").alias("units"))
    attrs = p.select(
        "product_num",
        *[rtrim_spaces(F.col(c)).alias(c) for c in ("department", "brand_ty", "natural_organic_flag")],
    )
    joined = per_product.join(attrs, "product_num")
    return joined.groupingSets(
        [["department"], ["brand_ty", "natural_organic_flag"]], "department", "brand_ty", "natural_organic_flag"
    ).agg(F.sum("units").alias("total_units"), F.grouping_id().alias("gid"))


def department_and_brand_units(both: DataFrame) -> tuple[DataFrame, DataFrame]:
    by_department = both.where(F.col("gid") == 3).select("department", "total_units")
    by_brand = both.where(F.col("gid") == 4).select("brand_ty", "natural_organic_flag", "total_units")
    return by_department, by_brand


def chart_tables(spark: SparkSession, root: str, base: str) -> dict[str, DataFrame]:
    """Compute and write every chart; returns each chart read back."""
    tabs = read_tables(spark, root)
    t, h, p = tabs.transactions, tabs.households, tabs.products
    demo = materialize(sales.spend_by_demographics(t, h), f"{base}/spend_by_demographics")
    charts = {
        "spend_by_household_size": sales.spend_by_household_size(demo),
        "spend_by_income": sales.spend_by_income(demo),
        "spend_by_children": sales.spend_by_children(demo),
    }
    # Each grouping-sets result is tiny (one row per group) and feeds two charts: write it once.
    by_year, by_week = year_and_week_totals(materialize(year_and_week_sets(t), f"{base}/_year_week"))
    charts["spend_by_year"] = by_year.orderBy(F.col("year").asc_nulls_first())
    charts["spend_by_week"] = by_week.orderBy(F.col("week_num").asc_nulls_first())
    by_department, by_brand = department_and_brand_units(
        materialize(department_and_brand_sets(t, p), f"{base}/_department_brand")
    )
    charts["units_by_department"] = by_department.orderBy(F.col("total_units").desc_nulls_last())
    charts["units_by_brand_organic"] = by_brand
    charts["top_product_pairs"] = baskets.top_product_pairs(t)
    out = {"spend_by_demographics": demo}
    for name, df in charts.items():
        out[name] = materialize(df.coalesce(1), f"{base}/{name}")
    return out


def long_form(name: str, df: DataFrame) -> DataFrame:
    keys = CHART_KEYS[name]
    cols = [F.col(k).cast("string") for k in keys] + [F.lit(None).cast("string")] * (3 - len(keys))
    total = F.col(CHART_TOTAL.get(name, "total_spend")).cast(MONEY)
    return df.select(
        F.lit(name).alias("chart"),
        *[c.alias(f"key_{i + 1}") for i, c in enumerate(cols)],
        total.alias("total"),
    )


def demographics_dashboard(spark: SparkSession, root: str) -> DataFrame:
    base = run_workspace(spark, root, "demographics_dashboard")
    tables = chart_tables(spark, root, base)
    result = None
    for name in CHART_KEYS:
        part = long_form(name, tables[name])
        result = part if result is None else result.unionByName(part)
    return result


def _dashboard_sql() -> str:
    statements = {
        "spend_by_demographics": sales.SPEND_BY_DEMOGRAPHICS_SQL,
        "spend_by_household_size": sales.SPEND_BY_HOUSEHOLD_SIZE_SQL,
        "spend_by_income": sales.SPEND_BY_INCOME_SQL,
        "spend_by_children": sales.SPEND_BY_CHILDREN_SQL,
        "spend_by_year": sales.SPEND_BY_YEAR_SQL,
        "spend_by_week": sales.SPEND_BY_WEEK_SQL,
        "units_by_department": sales.UNITS_BY_DEPARTMENT_SQL,
        "units_by_brand_organic": sales.UNITS_BY_BRAND_ORGANIC_SQL,
        "top_product_pairs": baskets.TOP_PRODUCT_PAIRS_SQL,
    }
    parts = []
    for name, sql in statements.items():
        keys = CHART_KEYS[name]
        cols = [f"CAST({k} AS VARCHAR)" for k in keys] + ["CAST(NULL AS VARCHAR)"] * (3 - len(keys))
        total = CHART_TOTAL.get(name, "total_spend")
        parts.append(
            f"SELECT '{name}' AS chart, {cols[0]} AS key_1, {cols[1]} AS key_2, {cols[2]} AS key_3, "
            f"CAST({total} AS DECIMAL(38,2)) AS total FROM ({sql})"
        )
    return "\nUNION ALL\n".join(parts)


DEMOGRAPHICS_DASHBOARD_SQL = _dashboard_sql()
