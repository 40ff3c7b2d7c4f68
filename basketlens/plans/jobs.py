"""One job per analysis, each taking a session and the folder of tables.

Jobs return lazy DataFrames; jobs with side outputs (written tables, logs,
models) write them under the folder :func:`basketlens.session.workspace`
names for the input folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators import baskets, churn, cleaning, customers, enrich, forecast, prices, quality, recommend, sales, stats, trends
from basketlens.session import run_workspace, workspace
from basketlens.sources import tables as src
from basketlens.sources.sinks import materialize, write_json_lines, write_table


def _t(spark: SparkSession, root: str) -> src.Tables:
    return src.read_tables(spark, root)


# --- breakdowns -----------------------------------------------------------


def spend_by_demographics(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return sales.spend_by_demographics(t.transactions, t.households)


def spend_by_household_size(spark: SparkSession, root: str) -> DataFrame:
    return sales.spend_by_household_size(spend_by_demographics(spark, root))


def spend_by_income(spark: SparkSession, root: str) -> DataFrame:
    return sales.spend_by_income(spend_by_demographics(spark, root))


def spend_by_children(spark: SparkSession, root: str) -> DataFrame:
    return sales.spend_by_children(spend_by_demographics(spark, root))


def spend_by_demographic_dimension(spark: SparkSession, root: str) -> DataFrame:
    return sales.spend_by_demographic_dimension(spend_by_demographics(spark, root))


def spend_by_year(spark: SparkSession, root: str) -> DataFrame:
    return sales.spend_by_year(_t(spark, root).transactions)


def spend_by_week(spark: SparkSession, root: str) -> DataFrame:
    return sales.spend_by_week(_t(spark, root).transactions)


def spend_year_over_year(spark: SparkSession, root: str) -> DataFrame:
    return sales.spend_year_over_year(spend_by_year(spark, root))


def units_by_department(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return sales.units_by_department(t.transactions, t.products)


def units_by_brand_organic(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return sales.units_by_brand_organic(t.transactions, t.products)


def household_list(spark: SparkSession, root: str) -> DataFrame:
    return sales.household_list(_t(spark, root).households)


# --- baskets --------------------------------------------------------------


def product_pairs(spark: SparkSession, root: str) -> DataFrame:
    return baskets.product_pairs(_t(spark, root).transactions)


def top_product_pairs(spark: SparkSession, root: str) -> DataFrame:
    return baskets.top_product_pairs(_t(spark, root).transactions)


def product_pair_baskets(spark: SparkSession, root: str) -> DataFrame:
    return baskets.product_pair_baskets(_t(spark, root).transactions)


def approx_top_product_pairs(spark: SparkSession, root: str) -> DataFrame:
    return baskets.approx_top_product_pairs(_t(spark, root).transactions)


# --- lines, lookups, cleaning --------------------------------------------


def enriched_lines(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return enrich.enrich_transactions(t.transactions, t.households, t.products)


def enrich_transactions(spark: SparkSession, root: str) -> DataFrame:
    return enriched_lines(spark, root)


def default_household(spark: SparkSession, root: str) -> int | None:
    """The household the lookup jobs show when none is given: the smallest number."""
    return _t(spark, root).households.agg(F.min("hshd_num")).first()[0]


def household_transactions(spark: SparkSession, root: str, hshd_num: int | None = None) -> DataFrame:
    """One household's joined, sorted lines; without a number, the smallest household's."""
    t = _t(spark, root)
    key = default_household(spark, root) if hshd_num is None else hshd_num
    return enrich.household_transactions(t.transactions, t.households, t.products, key)


def household_dashboard_lookup(spark: SparkSession, root: str, hshd_num: int | None = None) -> DataFrame:
    """Cleaned lookup rows, also written as JSON lines with explicit nulls.

    Without a number the smallest household's rows are shown; the JSON goes
    to ``<workspace>/household_dashboard_lookup/<hshd_num>``, one part per
    sorted range, in row order.
    """
    t = _t(spark, root)
    key = default_household(spark, root) if hshd_num is None else hshd_num
    rows = enrich.household_dashboard_lookup(t.transactions, t.households, t.products, key)
    out = f"{run_workspace(spark, root, 'household_dashboard_lookup')}/{key}"
    write_json_lines(rows, out)
    return rows


def household_history_export(spark: SparkSession, root: str) -> DataFrame:
    """Write every household's history range-laid-out by hshd_num; read it back."""
    t = _t(spark, root)
    out = run_workspace(spark, root, "household_history")
    write_table(enrich.household_history_layout(t.transactions, t.households, t.products), out)
    return spark.read.parquet(out)


def display_clean_households(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.display_clean_households(_t(spark, root).households)


def coerce_numeric(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return cleaning.coerce_numeric(t.transactions, t.households, t.products)


def normalize_categories(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return cleaning.normalize_categories(t.transactions, t.households, t.products)


def category_modes(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.category_modes(normalize_categories(spark, root))


def category_codes(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.category_codes(normalize_categories(spark, root))


def week_start_dates(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.week_start_dates(_t(spark, root).transactions)


def transaction_quality_report(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return quality.transaction_quality_report(t.transactions, t.households, t.products)


def load_tables(spark: SparkSession, root: str) -> DataFrame:
    return src.load_tables(spark, root, workspace(spark, root, "tables"))


# --- engagement, risk, retention ------------------------------------------


def engagement_metrics(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return customers.engagement_metrics(t.transactions, t.households, t.products)


def engagement_score(spark: SparkSession, root: str) -> DataFrame:
    return customers.engagement_score(engagement_metrics(spark, root))


def scores_table(spark: SparkSession, root: str) -> DataFrame:
    """Engagement scores written once and read back for repeated scans."""
    return materialize(engagement_score(spark, root), run_workspace(spark, root, "engagement_scores"))


def risk_threshold(spark: SparkSession, root: str) -> DataFrame:
    return customers.risk_threshold(scores_table(spark, root))


def risk_summary(spark: SparkSession, root: str) -> DataFrame:
    return customers.risk_summary(scores_table(spark, root))


def approx_risk_threshold(spark: SparkSession, root: str) -> DataFrame:
    return customers.risk_summary(scores_table(spark, root), approximate=True)


def at_risk_households(spark: SparkSession, root: str) -> DataFrame:
    scores = scores_table(spark, root)
    return customers.at_risk_households(scores, customers.risk_threshold_value(scores))


def at_risk_household_profiles(spark: SparkSession, root: str) -> DataFrame:
    return customers.at_risk_household_profiles(at_risk_households(spark, root), _t(spark, root).households)


def engagement_histogram(spark: SparkSession, root: str) -> DataFrame:
    return customers.engagement_histogram(engagement_score(spark, root))


def approx_product_diversity(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return customers.engagement_metrics(t.transactions, t.households, t.products, exact_diversity=False).select(
        "hshd_num", "product_diversity"
    )


def customer_lifetime(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_lifetime(_t(spark, root).transactions)


def customer_value(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_value(_t(spark, root).transactions)


def average_customer_value(spark: SparkSession, root: str) -> DataFrame:
    return customers.average_customer_value(customer_value(spark, root))


def engagement_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Per-household scores with the at-risk flag; the summary row is written too."""
    scores = scores_table(spark, root)
    threshold = customers.risk_threshold_value(scores)
    base = run_workspace(spark, root, "engagement_analysis")
    write_table(customers.risk_summary_for(scores, threshold), f"{base}/summary")
    flagged = customers.flag_at_risk(scores, threshold)
    write_table(flagged, f"{base}/households")
    return spark.read.parquet(f"{base}/households")


def retention_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime and value per household; the average value is written alongside."""
    t = _t(spark, root)
    base = run_workspace(spark, root, "retention_analysis")
    profile = customers.retention_profile(t.transactions)
    write_table(profile, f"{base}/households")
    written = spark.read.parquet(f"{base}/households")
    write_table(customers.average_customer_value(written), f"{base}/average_customer_value")
    return written


def engagement_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Household correlation matrix; the ranking against at-risk status is written too."""
    profile = stats.household_profile_columns(engagement_analysis(spark, root), retention_analysis(spark, root))
    matrix = materialize(stats.engagement_correlations(profile), run_workspace(spark, root, "engagement_correlations"))
    write_table(stats.target_correlations(matrix), run_workspace(spark, root, "target_correlations"))
    return matrix


def target_correlations(spark: SparkSession, root: str) -> DataFrame:
    return stats.target_correlations(engagement_correlations(spark, root))


def line_feature_correlations(spark: SparkSession, root: str) -> DataFrame:
    return stats.line_feature_correlations(coerce_numeric(spark, root))


def household_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per known household with engagement, risk, lifetime and value."""
    known = household_list(spark, root)
    analysis = engagement_analysis(spark, root).select("hshd_num", "engagement_score", "at_risk")
    retention = retention_analysis(spark, root).select("hshd_num", "days_active", "total_spend", "basket_count")
    return known.join(analysis, "hshd_num", "left").join(retention, "hshd_num", "left")


def _summary_sql() -> str:
    return f"""
SELECT k.hshd_num, a.engagement_score, a.at_risk, r.days_active, r.total_spend, r.basket_count
FROM ({sales.HOUSEHOLD_LIST_SQL}) k
LEFT JOIN ({customers.ENGAGEMENT_ANALYSIS_SQL}) a ON k.hshd_num = a.hshd_num
LEFT JOIN ({customers.RETENTION_ANALYSIS_SQL}) r ON k.hshd_num = r.hshd_num
"""


HOUSEHOLD_SUMMARY_SQL = _summary_sql()


def store_region_spend(spark: SparkSession, root: str) -> DataFrame:
    return sales.store_region_spend(_t(spark, root).transactions)


def commodity_basket_lift(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return baskets.commodity_basket_lift(t.transactions, t.products)


def household_spend_trend(spark: SparkSession, root: str) -> DataFrame:
    return customers.household_spend_trend(_t(spark, root).transactions)


def household_churn_weeks(spark: SparkSession, root: str, gap: int = 8) -> DataFrame:
    """Weeks since each household's last purchase, flagged beyond ``gap``."""
    weeks = trends.last_purchase_weeks(_t(spark, root).transactions)
    return trends.household_churn_weeks(materialize(weeks, run_workspace(spark, root, "last_purchase_weeks")), gap)


def household_survival(spark: SparkSession, root: str, gap: int = 8) -> DataFrame:
    """Share of households that still buy a number of weeks after their first purchase."""
    spans = trends.purchase_spans(_t(spark, root).transactions)
    return trends.household_survival(materialize(spans, run_workspace(spark, root, "purchase_spans")), gap)


def households_reached(spark: SparkSession, root: str) -> DataFrame:
    """Different households that bought in any span of weeks, from a small written table of return visits."""
    visits = trends.return_visits(_t(spark, root).transactions)
    return trends.households_reached(materialize(visits, run_workspace(spark, root, "return_visits")))


def line_previous_price(spark: SparkSession, root: str) -> DataFrame:
    return prices.line_previous_price(_t(spark, root).transactions)


def price_elasticity(spark: SparkSession, root: str) -> DataFrame:
    return prices.price_elasticity(_t(spark, root).transactions)


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Buying households and spend of each monthly cohort in every later month."""
    months = trends.cohort_months(_t(spark, root).transactions)
    return trends.cohort_retention(materialize(months, run_workspace(spark, root, "cohort_months")))


def forecast_commodity_units(spark: SparkSession, root: str) -> DataFrame:
    """Units of each commodity in the next 13 weeks, and in the last 13 for comparison."""
    t = _t(spark, root)
    weekly = materialize(forecast.commodity_weeks(t.transactions, t.products), run_workspace(spark, root, "commodity_weeks"))
    return forecast.forecast_commodity_units(weekly)


def spend_change_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Price, quantity and range effects on each department's yearly spend."""
    t = _t(spark, root)
    yearly = materialize(trends.product_years(t.transactions), run_workspace(spark, root, "product_years"))
    return trends.spend_change_drivers(yearly, t.products)


def predict_household_churn(spark: SparkSession, root: str) -> DataFrame:
    """Chance of each active household to buy nothing in the next 13 weeks; saves the trained rates."""
    active = materialize(churn.household_weeks(_t(spark, root).transactions), run_workspace(spark, root, "household_weeks"))
    periods = materialize(churn.household_periods(active), run_workspace(spark, root, "household_periods"))
    rates = materialize(churn.train_churn_rates(periods), run_workspace(spark, root, "churn_model"))
    return churn.predict_household_churn(periods, rates)


def recommend_products(spark: SparkSession, root: str) -> DataFrame:
    """Ten products for each household that it has not bought yet."""
    t = _t(spark, root)
    bought = materialize(recommend.household_products(t.transactions), run_workspace(spark, root, "household_products"))
    return recommend.recommend_products(bought, t.products)
