"""Churn chances and recommendations: hand-worked cases, and quality against what households did next."""

import datetime as dt

import pytest

from basketlens import schema as S
from basketlens.operators import churn
from basketlens.plans import jobs

LATEST = dt.date(2021, 12, 27)


def weeks(spark, rows):
    """Active weeks from (household, weeks before the latest)."""
    return spark.createDataFrame([(h, LATEST - dt.timedelta(7 * ago)) for h, ago in rows], "hshd_num bigint, week date")


def lines(spark, rows):
    """Purchase lines from (household, product, week_num) of 2021."""
    return spark.createDataFrame([(i, h, None, p, None, 1, None, w, 2021) for i, (h, p, w) in enumerate(rows)], S.TRANSACTIONS)


def test_periods_tell_who_bought_nothing_next(spark):
    active = weeks(spark, [(1, 0), (1, 13), (1, 15), (2, 25), (3, 40), (3, 5), (None, 0)])
    got = {tuple(r)[:2]: tuple(r)[2:] for r in churn.household_periods(active).collect()}
    before = [LATEST - dt.timedelta(91 * i) for i in range(4)]
    assert got == {
        (1, 0): (before[0], 0, 1, None), (1, 1): (before[1], 0, 2, False), (2, 1): (before[1], 12, 1, True),
        (3, 3): (before[3], 1, 1, True), (3, 0): (before[0], 5, 1, None),
    }


def test_chances_rest_on_outcomes_known_by_their_date(spark):
    # The same past, but for what followed the earlier date.
    past = [(h, 13 + 13 * p) for h in range(20) for p in range(3) if h % (p + 2)]
    a, b = (churn.household_periods(weeks(spark, [*past, *later, (99, 0)])) for later in ([], [(h, 3) for h in range(20)]))
    chances = [
        {r.hshd_num: r.churn_probability for r in churn.predict_household_churn(p, churn.train_churn_rates(p)).collect() if r.as_of < LATEST}
        for p in (a, b)
    ]
    assert chances[0] == chances[1] and len(chances[0]) == 10
    assert churn.predict_household_churn(a.limit(0), churn.train_churn_rates(a.limit(0))).count() == 0


def test_churned_households_have_higher_chances(spark, data_dir):
    rows = [r for r in jobs.predict_household_churn(spark, f"{data_dir}/sf0.01").collect() if r.churned is not None]
    left, stayed = ([r.churn_probability for r in rows if r.churned == c] for c in (True, False))
    pairs = sum((a > b) + (a == b) / 2 for a in left for b in stayed)
    assert pairs >= 0.7 * len(left) * len(stayed)
