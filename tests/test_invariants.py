"""Laws the results must satisfy whatever the data."""

import pytest
from pyspark.sql import functions as F

from basketlens.plans import dashboard, jobs
from basketlens.sources.tables import read_tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def total_spend(df):
    return df.agg(F.sum("total_spend")).first()[0]


def test_year_and_week_totals_add_up_to_all_spend(spark, root):
    t = read_tables(spark, root).transactions
    everything = t.agg(F.sum("spend")).first()[0]
    assert total_spend(jobs.spend_by_year(spark, root)) == everything
    assert total_spend(jobs.spend_by_week(spark, root)) == everything


def test_dimension_rollups_add_up(spark, root):
    demo = jobs.spend_by_demographics(spark, root)
    for key, job in (("hh_size", jobs.spend_by_household_size), ("income_range", jobs.spend_by_income), ("children", jobs.spend_by_children)):
        want = demo.where(F.col(key).isNotNull()).agg(F.sum("total_spend")).first()[0]
        assert total_spend(job(spark, root)) == want
        dims = jobs.spend_by_demographic_dimension(spark, root).where(F.col("dimension") == key)
        assert dims.count() == job(spark, root).count()


def test_enrichment_keeps_every_line(spark, root):
    tabs = read_tables(spark, root)
    enriched = jobs.enrich_transactions(spark, root)
    h_mult = tabs.households.groupBy("hshd_num").count().where(F.col("count") > 1).count()
    p_mult = tabs.products.groupBy("product_num").count().where(F.col("count") > 1).count()
    if h_mult == 0 and p_mult == 0:
        assert enriched.count() == tabs.transactions.count()
    else:
        assert enriched.count() >= tabs.transactions.count()


def test_correlations_are_symmetric_and_bounded(spark, root):
    for job in (jobs.engagement_correlations, jobs.line_feature_correlations):
        rows = {(r["x"], r["y"]): r["corr"] for r in job(spark, root).collect()}
        assert len(rows) == 36
        for (x, y), c in rows.items():
            other = rows[(y, x)]
            assert (c is None) == (other is None)
            if c is not None:
                assert c == pytest.approx(other, abs=1e-12) and -1.0 <= c <= 1.0
            if x == y and c is not None:
                assert c == 1.0


def test_histogram_counts_every_score(spark, root):
    scored = jobs.engagement_score(spark, root).where(F.col("engagement_score").isNotNull()).count()
    hist = jobs.engagement_histogram(spark, root).collect()
    assert sum(r["households"] for r in hist) == scored
    assert all(0 <= r["bin"] <= 29 and r["lo"] <= r["hi"] for r in hist)


def test_risk_laws(spark, root):
    summary = jobs.risk_summary(spark, root).first()
    analysis = jobs.engagement_analysis(spark, root)
    assert analysis.where(F.col("at_risk")).count() == summary["at_risk_count"]
    assert analysis.count() == summary["total_customers"]
    assert jobs.at_risk_households(spark, root).count() == summary["at_risk_count"]


def test_dashboard_charts_have_their_queries_row_counts(spark, root):
    got = {r["chart"]: r["count"] for r in dashboard.demographics_dashboard(spark, root).groupBy("chart").count().collect()}
    for chart in dashboard.CHART_KEYS:
        assert got[chart] == getattr(jobs, chart)(spark, root).count()


def test_pair_supports_never_exceed_pair_counts(spark, root):
    counts = jobs.product_pairs(spark, root).select("product_a", "product_b", "pair_count")
    support = jobs.product_pair_baskets(spark, root)
    joined = counts.join(support, ["product_a", "product_b"], "full")
    assert joined.where(F.col("pair_count").isNull() | F.col("baskets").isNull()).count() == 0
    assert joined.where(F.col("baskets") > F.col("pair_count")).count() == 0
