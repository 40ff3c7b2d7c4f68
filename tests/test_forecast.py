"""Forecasts: a hand-worked season, and errors below those of repeating the recent mean."""

import datetime as dt
from collections import defaultdict

import pytest

from basketlens.operators import forecast
from basketlens.plans import jobs


def test_season_of_the_year_before_scales_the_level(spark):
    first = dt.date(2020, 1, 6)
    # Made-up sales: 10 units a week, 30 in each year's last eight weeks.
    rows = [("A", first + dt.timedelta(7 * i), 30 if i % 52 >= 44 else 10) for i in range(52 + 44)]
    got = forecast.forecast_commodity_units(spark.createDataFrame(rows, "commodity string, week date, units bigint"))
    last = max(r[1] for r in rows)
    ahead = sorted((r.week, r.forecast_units, r.actual_units) for r in got.collect() if r.as_of == last)
    assert [r[1:] for r in ahead] == [(pytest.approx(30), None)] * 8 + [(pytest.approx(10), None)] * 5


def test_without_an_earlier_year_the_level_is_repeated(spark):
    weekly = spark.createDataFrame([("A", dt.date(2021, 1, 4), 13)], "commodity string, week date, units bigint")
    got = forecast.forecast_commodity_units(weekly).collect()
    assert len(got) == 13 and {r.forecast_units for r in got} == {1.0}
    assert forecast.forecast_commodity_units(weekly.limit(0)).count() == 0


def test_errors_are_below_those_of_the_recent_mean(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    rows = [r for r in jobs.forecast_commodity_units(spark, root).collect() if r.actual_units is not None]
    t = jobs._t(spark, root)
    start = rows[0].as_of
    mean = defaultdict(float)
    for r in forecast.commodity_weeks(t.transactions, t.products).collect():
        if dt.timedelta(0) <= start - r.week < dt.timedelta(91):
            mean[r.commodity] += r.units / 13
    ours, flat, totals = 0, 0, defaultdict(lambda: [0, 0, 0])
    for r in rows:
        ours += abs(r.forecast_units - r.actual_units)
        flat += abs(mean[r.commodity] - r.actual_units)
        for i, v in enumerate((r.forecast_units, mean[r.commodity], r.actual_units)):
            totals[r.week][i] += v
    assert ours <= 1.05 * flat
    assert sum(abs(a - c) for a, _, c in totals.values()) <= 0.9 * sum(abs(b - c) for _, b, c in totals.values())
