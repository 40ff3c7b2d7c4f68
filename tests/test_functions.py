"""Column expressions and distributed helpers against brute force."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketlens.functions import quantile
from basketlens.functions.dates import week_start_date
from basketlens.functions.text import display_text, category_label, strip_ws, text_to_number


def one_col(spark, values, expr, ddl="s string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col(df.columns[0]))).collect()]


def test_display_text(spark):
    # A leading no-break space and an ideographic space are made-up dirty values.
    got = one_col(spark, [None, "  ", " a ", "null", "\u00a035-44", "x\u3000", "a  b"], display_text)
    assert got == ["N/A", "N/A", "a", "null", "35-44", "x", "a  b"]


def test_strip_is_idempotent(spark):
    values = ["\t x \n", "  ", "y "]
    once = one_col(spark, values, strip_ws)
    assert one_col(spark, once, strip_ws) == once == ["x", "", "y"]


def test_text_to_number(spark):
    got = one_col(spark, [" 3 ", "5+", "null", None, "NaN", "1d", "2 ", "-1.50", "1e3", "Infinity", "1e999", ".5", ""], text_to_number)
    assert got == [3.0, 0.0, 0.0, 0.0, 0.0, 0.0, 2.0, -1.5, 1000.0, 0.0, 0.0, 0.5, 0.0]


def test_category_label(spark):
    assert one_col(spark, [None, "", " FOOD ", "null", "food"], category_label) == ["None", "", "FOOD", "null", "food"]


def test_week_start_examples(spark):
    rows = [(2021, 1), (2021, 0), (2022, 52), (2020, 1), (2020, 54), (None, 3), (2019, None), (2018, 1), (2019, 1)]
    df = spark.createDataFrame(rows, "year int, week_num int")
    got = [r[0] for r in df.select(week_start_date(F.col("year"), F.col("week_num"))).collect()]
    assert got == [
        dt.date(2021, 1, 4), dt.date(2021, 1, 1), dt.date(2022, 12, 26), dt.date(2020, 1, 6),
        None, None, None, dt.date(2018, 1, 1), dt.date(2019, 1, 7),
    ]


def test_week_start_matches_python_monday_weeks(spark):
    rows = [(y, w) for y in range(2015, 2031) for w in range(1, 53)]
    df = spark.createDataFrame(rows, "year int, week_num int")
    got = [r[0] for r in df.select(week_start_date(F.col("year"), F.col("week_num"))).collect()]
    want = [dt.datetime.strptime(f"{y}-{w}-1", "%Y-%W-%w").date() for y, w in rows]
    assert got == want


def brute_quantile(values, q):
    s = sorted(v for v in values if v is not None)
    if not s:
        return None
    h = q * (len(s) - 1)
    lo = int(np.floor(h))
    hi = min(lo + 1, len(s) - 1)
    return s[lo] + (h - lo) * (s[hi] - s[lo])


@pytest.mark.parametrize("seed", [1, 2])
def test_exact_quantile_narrowing_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    values = [rng.choice([None, round(rng.random(), 3), rng.random()]) for _ in range(20_000)]
    values += [0.5] * 3000  # a block of ties
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(7)
    for q in (0.0, 0.2, 0.5, 0.97, 1.0):
        assert quantile.exact_quantile(df, "x", q, accuracy=100) == pytest.approx(brute_quantile(values, q), abs=1e-12)


def test_exact_quantile_between_two_blocks_of_ties(spark):
    df = spark.range(40_000).select(F.when(F.col("id") < 20_000, 0.25).otherwise(0.75).alias("x"))
    assert quantile.exact_quantile(df, "x", 0.5, accuracy=100) == pytest.approx(0.5)
    assert quantile.exact_quantile(df, "x", 0.2, accuracy=100) == 0.25


def test_exact_quantile_edge_cases(spark):
    empty = spark.createDataFrame([(None,)], "x double")
    assert quantile.exact_quantile(empty, "x", 0.2) is None
    same = spark.createDataFrame([(0.3,)] * 10, "x double")
    assert quantile.exact_quantile(same, "x", 0.2) == pytest.approx(0.3)


def test_correlations_of_five_rows(spark):
    from basketlens.functions.correlation import pearson_matrix

    # Around their means 3 and 4, x and y have the products 4, 0, 0, 0, 2 and the squares 10 and 6.
    rows = [(1, 2, 7, 1), (2, 4, 7, None), (3, 5, 7, 3), (4, 4, 7, None), (5, 5, 7, 2)]
    df = spark.createDataFrame(rows, "x int, y int, same int, some int")
    got = {(r["x"], r["y"]): r["corr"] for r in pearson_matrix(df, df.columns).collect()}
    assert got["x", "y"] == got["y", "x"] == pytest.approx(6 / 60**0.5)
    # Only three rows have both x and some: 1, 3, 5 and 1, 3, 2.
    assert got["x", "some"] == pytest.approx(2 / (8 * 2) ** 0.5)
    assert got["x", "x"] == 1 and got["x", "same"] is None and got["same", "same"] is None


def _labels(spark, commodity, marital):
    from basketlens import schema as S

    rows = []
    for i, (c, m) in enumerate(zip(commodity, marital)):
        values = {col: "x" for col in S.CATEGORICAL}
        values.update(commodity=c, marital=m)
        rows.append((i, 1, 1, *[values[col] for col in S.CATEGORICAL]))
    return spark.createDataFrame(rows, ", ".join(["basket_num bigint", "hshd_num bigint", "product_num bigint"] + [f"{c} string" for c in S.CATEGORICAL]))


def test_modes_break_ties_to_the_smallest_and_keep_a_null_mode(spark):
    from basketlens.operators.cleaning import category_codes, category_modes

    df = _labels(spark, ["b", "b", "a", "a", "null"], ["null", "null", "a", "None", ""])
    modes = {r["column_name"]: (r["mode_value"], r["replaced_lines"]) for r in category_modes(df).collect()}
    assert modes["commodity"] == ("a", 1)
    assert modes["marital"] == ("null", 0)
    codes = {(r["column_name"], r["value"]): (r["code"], r["lines"]) for r in category_codes(df).collect()}
    assert codes[("commodity", "a")] == (0, 3) and codes[("commodity", "b")] == (1, 2)
    assert ("commodity", "null") not in codes
    assert [codes[("marital", v)][0] for v in ("", "None", "a", "null")] == [0, 1, 2, 3]
