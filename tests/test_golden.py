"""Hand-worked answers on the ten-line fixture."""

import datetime as dt
from decimal import Decimal

import pytest

from fixture import write_fixture
from basketlens import schema as S
from basketlens.operators import baskets, customers
from basketlens.plans import jobs
from basketlens.sources import tables


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return write_fixture(spark, str(tmp_path_factory.mktemp("fixture")))


def as_dict(df, key, value):
    return {tuple(r[k] for k in key) if isinstance(key, list) else r[key]: r[value] for r in df.collect()}


def test_spend_by_demographics(spark, root):
    got = as_dict(jobs.spend_by_demographics(spark, root), ["hh_size", "income_range", "children"], "total_spend")
    assert got == {
        ("3", "50-74K", "1"): Decimal("20.00"),
        ("1", "UNDER 35K", "null"): Decimal("9.00"),
        ("5+", "50-74K", "3+"): Decimal("8.00"),
        (None, None, None): Decimal("3.00"),
    }


def test_dimension_rollups(spark, root):
    assert [tuple(r) for r in jobs.spend_by_household_size(spark, root).collect()] == [
        ("1", Decimal("9.00")), ("3", Decimal("20.00")), ("5+", Decimal("8.00"))
    ]
    assert [tuple(r) for r in jobs.spend_by_income(spark, root).collect()] == [
        ("50-74K", Decimal("28.00")), ("UNDER 35K", Decimal("9.00"))
    ]
    assert [tuple(r) for r in jobs.spend_by_children(spark, root).collect()] == [
        ("1", Decimal("20.00")), ("3+", Decimal("8.00")), ("null", Decimal("9.00"))
    ]


def test_year_and_week(spark, root):
    assert [tuple(r) for r in jobs.spend_by_year(spark, root).collect()] == [
        (2018, Decimal("21.00")), (2019, Decimal("19.00"))
    ]
    assert [tuple(r) for r in jobs.spend_by_week(spark, root).collect()] == [
        (0, Decimal("8.00")), (1, Decimal("20.00")), (10, Decimal("9.00")), (53, Decimal("3.00"))
    ]


def test_units(spark, root):
    assert [tuple(r) for r in jobs.units_by_department(spark, root).collect()] == [
        ("FOOD", 9), ("PHARMA", 1), ("NON-FOOD", 0)
    ]
    assert as_dict(jobs.units_by_brand_organic(spark, root), ["brand_ty", "natural_organic_flag"], "total_units") == {
        ("PRIVATE", "N"): 5, ("NATIONAL", "Y"): 5, ("NATIONAL", "N"): 0
    }


def test_pairs_multiply_repeated_lines(spark, root):
    assert [tuple(r) for r in jobs.top_product_pairs(spark, root).collect()] == [(10, 20, 3), (10, 30, 1), (20, 30, 1)]
    assert as_dict(jobs.product_pair_baskets(spark, root), ["product_a", "product_b"], "baskets") == {
        (10, 20): 2, (10, 30): 1, (20, 30): 1
    }


def test_household_lookup(spark, root):
    rows = jobs.household_transactions(spark, root, 1).collect()
    assert len(rows) == 4
    assert [r["product_num"] for r in rows] == [10, 10, 20, 30]
    assert jobs.household_transactions(spark, root, 12345).count() == 0
    shown = jobs.household_dashboard_lookup(spark, root, 3).collect()
    assert shown[0]["age_range"] == "null" and shown[0]["homeowner"] == "N/A" and shown[0]["store_r"] == "null"


def test_engagement(spark, root):
    rows = {r["hshd_num"]: r for r in jobs.engagement_score(spark, root).collect()}
    assert set(rows) == {1, 2, 3, 4, 9}
    assert (rows[1]["transaction_frequency"], rows[1]["average_spend"], rows[1]["product_diversity"]) == (4, 5.0, 3)
    assert rows[4]["product_diversity"] == 0 and rows[9]["average_spend"] is None
    assert rows[1]["engagement_score"] == pytest.approx(0.875)
    assert rows[2]["engagement_score"] == pytest.approx(0.708333, abs=1e-6)
    assert rows[3]["engagement_score"] == pytest.approx(0.527778, abs=1e-6)
    assert rows[4]["engagement_score"] == pytest.approx(0.208333, abs=1e-6)
    assert rows[9]["engagement_score"] is None


def test_risk(spark, root):
    summary = jobs.risk_summary(spark, root).first()
    assert summary["risk_threshold"] == pytest.approx(0.4)
    assert (summary["at_risk_count"], summary["total_customers"]) == (1, 5)
    assert [r["hshd_num"] for r in jobs.at_risk_households(spark, root).collect()] == [4]
    flags = {r["hshd_num"]: r["at_risk"] for r in jobs.engagement_analysis(spark, root).collect()}
    assert flags == {1: False, 2: False, 3: False, 4: True, 9: None}


def test_retention(spark, root):
    rows = {r["hshd_num"]: tuple(r)[1:] for r in jobs.retention_analysis(spark, root).collect()}
    assert rows == {
        1: (371, Decimal("20.00"), 4),
        2: (0, Decimal("9.00"), 3),
        3: (0, Decimal("8.00"), 1),
        4: (0, Decimal("3.00"), 1),
        9: (0, Decimal("0.00"), 1),
    }
    life = {r["hshd_num"]: r for r in jobs.customer_lifetime(spark, root).collect()}
    assert life[1]["first_date"] == dt.date(2018, 1, 1) and life[1]["last_date"] == dt.date(2019, 1, 7)
    assert jobs.average_customer_value(spark, root).first()["avg_value"] == Decimal("8.00")


def test_household_summary_keeps_households_without_lines(spark, root):
    rows = {r["hshd_num"]: r for r in jobs.household_summary(spark, root).collect()}
    assert set(rows) == {1, 2, 3, 4, 5}
    assert rows[5]["engagement_score"] is None and rows[5]["basket_count"] is None


def test_quality_report(spark, root):
    got = {r["check_name"]: r["lines"] for r in jobs.transaction_quality_report(spark, root).collect()}
    assert got == {
        "null_spend": 1, "negative_spend": 1, "zero_spend": 0, "null_units": 1, "null_household": 0,
        "unknown_household": 1, "unknown_product": 1, "null_week": 0, "repeated_line": 1,
    }


def test_history_export_restricted_to_a_household_equals_its_lookup(spark, data_dir):
    from oracle import compare, rows_of
    from basketlens.operators.enrich import lookup_exported_history

    root = f"{data_dir}/odd"
    exported = jobs.household_history_export(spark, root)
    for key in (jobs.default_household(spark, root), 1000000):
        compare(rows_of(lookup_exported_history(exported, key)), rows_of(jobs.household_transactions(spark, root, key)))
    plan = lookup_exported_history(exported, 1000000)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(hshd_num,1000000)" in plan


def test_spend_trend_joins_the_week_around_new_year(spark):
    rows = [(1, 9, d, 5, Decimal(4), 1, "EAST", w, y) for d, w, y in ((None, 52, 2020), (None, 0, 2021), (None, 1, 2021))]
    trend = customers.household_spend_trend(spark.createDataFrame(rows, S.TRANSACTIONS)).orderBy("week_date").collect()
    assert [(str(r.week_date), int(r.week_spend)) for r in trend] == [("2020-12-28", 8), ("2021-01-04", 4)]


def test_commodity_lift_leaves_out_missing_labels(spark):
    lines = spark.createDataFrame([(1, 9, None, p, Decimal(4), 1, "EAST", 1, 2021) for p in (1, 2, 3, 4, 5)], S.TRANSACTIONS)
    products = spark.createDataFrame([(1, "A"), (2, "B "), (3, "null"), (4, " "), (5, None)], "product_num bigint, commodity string")
    assert [tuple(r)[:3] for r in baskets.commodity_basket_lift(lines, products).collect()] == [("A", "B", 1)]


def test_results_outlive_later_runs(spark, root):
    at_risk = jobs.at_risk_households(spark, root)
    want = at_risk.count()
    jobs.risk_summary(spark, root).collect()
    assert at_risk.count() == want


def test_missing_column_fails(spark, root, scratch):
    spark.read.parquet(f"{root}/transactions.parquet").drop("spend").write.parquet(f"{scratch}/transactions.parquet")
    with pytest.raises(tables.SchemaMismatch, match="spend"):
        tables.read_table(spark, scratch, "transactions")


def test_pairs_of_a_large_basket_meet_once(spark, monkeypatch):
    from basketlens.operators import baskets

    monkeypatch.setattr(baskets, "PART_PRODUCTS", 7)
    t = spark.createDataFrame([(1, p) for p in range(40)] + [(1, 3), (2, 1), (2, 2), (None, 5), (None, 6)], "basket_num bigint, product_num bigint")
    got = {(r[0], r[1]): r[2] for r in baskets.pair_counts(t).collect()}
    want = {(a, b): 1 + (3 in (a, b)) for a in range(40) for b in range(a + 1, 40)}
    want[1, 2] += 1
    assert got == want


def test_several_tasks_share_pairs_of_equal_counts(spark):
    from basketlens.operators import baskets

    # Made up: every pair is bought once.
    t = spark.range(12_000).selectExpr("id div 4 AS basket_num", "id AS product_num")
    joins_small_tasks = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(joins_small_tasks, False)
    try:
        sizes = baskets.product_pairs(t).rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    finally:
        spark.conf.unset(joins_small_tasks)
    assert sum(sizes) == 18_000
    assert max(sizes) < 9_000
