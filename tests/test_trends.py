"""Hand-worked answers of the analyses over time."""

import datetime as dt
from decimal import Decimal

import pytest

from basketlens import schema as S
from basketlens.operators import prices, trends


def lines(spark, rows):
    """Purchase lines from (household, product, spend, units, week, year)."""
    full = [(i, h, None, p, None if s is None else Decimal(s), u, "EAST", w, y) for i, (h, p, s, u, w, y) in enumerate(rows)]
    return spark.createDataFrame(full, S.TRANSACTIONS)


def test_weeks_since_last_purchase(spark):
    t = lines(spark, [
        (1, 1, 4, 1, 52, 2020), (2, 1, 4, 1, 0, 2021), (2, 1, 4, 1, 3, 2020), (4, 1, 4, 1, 1, 2021),
        (5, 1, 4, 1, None, 2021), (None, 1, 4, 1, 9, 2021),
    ])
    got = {r[0]: tuple(r)[1:] for r in trends.household_churn_weeks(trends.last_purchase_weeks(t)).collect()}
    december, january = dt.date(2020, 12, 28), dt.date(2021, 1, 4)
    assert got == {1: (december, 9, True), 2: (december, 9, True), 4: (january, 8, False), 5: (None, None, None)}


def test_cohorts_show_months_without_buyers(spark):
    t = lines(spark, [(1, 1, 4, 1, 1, 2021), (2, 1, 5, 1, 1, 2021), (1, 1, None, 1, 9, 2021), (3, 1, -2, -1, 9, 2021), (None, 1, 1, 1, 20, 2021)])
    got = sorted(tuple(r) for r in trends.cohort_retention(trends.cohort_months(t)).collect())
    january, march = dt.date(2021, 1, 1), dt.date(2021, 3, 1)
    assert got == [
        (january, 0, 2, 2, 1.0, Decimal(9)), (january, 1, 2, 0, 0.0, Decimal(0)), (january, 2, 2, 1, 0.5, Decimal(0)),
        (march, 0, 1, 1, 1.0, Decimal(-2)),
    ]


def test_spend_change_splits_into_effects(spark):
    t = lines(spark, [(1, 1, 10, 5, 1, 2020), (1, 1, 12, 4, 1, 2021), (1, 2, 7, 1, 1, 2021), (1, 3, 3, 1, 1, 2020), (1, 1, 9, None, 1, 2021)])
    products = spark.createDataFrame([(1, "FOOD "), (1, "FOOD"), (2, "FOOD")], "product_num bigint, department string")
    got = {r[0]: tuple(r)[1:] for r in trends.spend_change_drivers(trends.product_years(t), products).collect()}
    assert got["FOOD"] == (2021, Decimal(19), Decimal(10), pytest.approx(4), pytest.approx(-2), pytest.approx(7))
    assert got[None] == (2021, Decimal(0), Decimal(3), 0.0, 0.0, -3.0)


def test_survival_follows_current_customers_without_counting_them_as_lost(spark):
    # Latest week 30, so the end is week 22 of 2021: households 1 and 2 stopped after 2 and 4 weeks, 3 still buys.
    t = lines(spark, [(1, 1, 4, 1, 1, 2021), (1, 1, 4, 1, 3, 2021), (2, 1, 4, 1, 5, 2021), (2, 1, 4, 1, 9, 2021), (3, 1, 4, 1, 20, 2021), (3, 1, 4, 1, 30, 2021), (4, 1, 4, 1, 25, 2021)])
    got = [tuple(r) for r in trends.household_survival(trends.purchase_spans(t)).orderBy("weeks").collect()]
    assert got == [(0, 3, 0, 1.0), (1, 3, 0, 1.0), (2, 3, 1, pytest.approx(2 / 3)), (3, 1, 0, pytest.approx(2 / 3)), (4, 1, 1, 0.0)]
    assert trends.household_survival(trends.purchase_spans(t.limit(0))).count() == 0


def test_households_count_once_in_each_span_of_weeks(spark):
    # Household 1 buys in all three weeks, 2 in the first and the last; in week 4 only an unknown one does.
    t = lines(spark, [(h, 1, 4, 1, w, 2021) for h, w in [(1, 1), (1, 1), (1, 2), (1, 3), (2, 1), (2, 3), (3, 2), (None, 4)]])
    got = trends.households_reached(trends.return_visits(t)).orderBy("first_week", "last_week").collect()
    assert [r["households"] for r in got] == [2, 3, 3, 3, 2, 3, 3, 2, 2, 0]
    assert trends.households_reached(trends.return_visits(t.limit(0))).count() == 0


def test_elasticity_and_previous_prices(spark):
    # Units fall to a quarter when the price doubles: an elasticity of -2 without error.
    t = lines(spark, [(1, 1, 16, 16, 1, 2021), (1, 1, 8, 4, 2, 2021), (1, 1, 4, 1, 3, 2021), (1, 2, 4, 1, 1, 2021), (1, 2, -4, -1, 2, 2021)])
    assert {tuple(r) for r in prices.price_elasticity(t).collect()} == {(1, 3, -2.0, 0.0), (2, 1, None, None)}
    days = [dt.date(2021, 1, d) for d in (1, 1, 2, 3)]
    sold = spark.createDataFrame(
        [(i, 1, day, 1, Decimal(s), u, "EAST", 1, 2021) for i, (day, s, u) in enumerate(zip([*days, None], (2, 6, -5, 9, 1), (1, 3, -1, 3, 1)))], S.TRANSACTIONS
    )
    got = {r["basket_num"]: tuple(r)[4:] for r in prices.line_previous_price(sold).collect()}
    assert got == {0: (2, None, None, None), 1: (2, None, None, None), 2: (None, days[0], 2, None), 3: (3, days[0], 2, 1.5), 4: (1, None, None, None)}
