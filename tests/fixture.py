"""A ten-line hand-made table set with duplicates, orphans, a return and
every spelling of a missing value.  All values are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from basketlens import schema as S

HOUSEHOLDS = [
    (1, "Y", "35-44", "Married", "50-74K", "Homeowner", "2 Adults and Kids", "3", "1"),
    (2, "Y", "35-44  ", "Single", "UNDER 35K", "Renter", "1 Adult", "1", "null"),
    (3, "N", "null", "Married", "50-74K", "", "2 Adults and Kids", "5+", "3+"),
    (4, "Y", None, None, None, None, None, None, None),
    (5, "N", "65+", "Single", "75K+", "Homeowner", "1 Adult", "1", "null"),
]

PRODUCTS = [
    (10, "FOOD", "DAIRY", "PRIVATE", "N"),
    (20, "FOOD", "PRODUCE", "NATIONAL", "Y"),
    (30, "NON-FOOD", "PET", "NATIONAL", "N"),
    (40, "PHARMA", "null", "PRIVATE", "N"),
]


def _line(basket, hshd, day, product, spend, units, region, week, year):
    return (
        basket, hshd, dt.date.fromisoformat(day), product,
        None if spend is None else Decimal(spend), units, region, week, year,
    )


TRANSACTIONS = [
    _line(100, 1, "2018-01-02", 10, "2.00", 1, "EAST", 1, 2018),
    _line(100, 1, "2018-01-02", 10, "2.00", 1, "EAST", 1, 2018),  # the till sent this line twice
    _line(100, 1, "2018-01-02", 20, "5.00", 2, "EAST", 1, 2018),
    _line(101, 1, "2019-01-08", 30, "11.00", 1, "WEST", 1, 2019),  # same week, next year
    _line(200, 2, "2018-03-06", 10, "4.00", 2, "EAST", 10, 2018),
    _line(200, 2, "2018-03-06", 20, "6.00", 3, "EAST", 10, 2018),
    _line(200, 2, "2018-03-06", 30, "-1.00", -1, "EAST", 10, 2018),  # a return
    _line(300, 3, "2019-01-03", 40, "8.00", 1, "null", 0, 2019),  # week 0
    _line(400, 4, "2018-12-31", 99, "3.00", 1, "SOUTH", 53, 2018),  # unknown product, week 53
    _line(900, 9, "2019-03-12", 20, None, None, "WEST", 10, 2019),  # unknown household, no spend
]


def write_fixture(spark: SparkSession, root: str) -> str:
    for name, rows in (("households", HOUSEHOLDS), ("products", PRODUCTS), ("transactions", TRANSACTIONS)):
        spark.createDataFrame(rows, S.SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            f"{root}/{name}.parquet"
        )
    return root
