"""Data-quality counts for watching loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHECKS = [
    "null_spend",
    "negative_spend",
    "zero_spend",
    "null_units",
    "null_household",
    "unknown_household",
    "unknown_product",
    "null_week",
    "repeated_line",
]


def transaction_quality_report(t: DataFrame, h: DataFrame, p: DataFrame) -> DataFrame:
    """Lines carrying each defect and their share of all lines.

    Dimension membership uses the distinct keys of each dimension (a left
    join that keeps the line count); repeated lines are the line count minus
    the number of distinct lines over all nine columns, NULL equal to NULL.
    """
    hk = h.select(F.col("hshd_num"), F.lit(True).alias("_known_h")).distinct()
    pk = p.select(F.col("product_num"), F.lit(True).alias("_known_p")).distinct()
    flagged = t.join(hk, "hshd_num", "left").join(pk, "product_num", "left")
    counts = flagged.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("spend").isNull()).alias("null_spend"),
        F.count_if(F.col("spend") < 0).alias("negative_spend"),
        F.count_if(F.col("spend") == 0).alias("zero_spend"),
        F.count_if(F.col("units").isNull()).alias("null_units"),
        F.count_if(F.col("hshd_num").isNull()).alias("null_household"),
        F.count_if(F.col("hshd_num").isNotNull() & F.col("_known_h").isNull()).alias("unknown_household"),
        F.count_if(F.col("_known_p").isNull()).alias("unknown_product"),
        F.count_if(F.col("week_num").isNull() | F.col("year").isNull()).alias("null_week"),
    )
    distinct_lines = t.distinct().agg(F.count(F.lit(1)).alias("distinct_lines"))
    one = counts.crossJoin(distinct_lines).withColumn(
        "repeated_line", F.col("lines") - F.col("distinct_lines")
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("check_name"),
                F.col(c).cast("bigint").alias("lines"),
                F.try_divide(F.col(c).cast("double"), F.col("lines").cast("double")).alias("share"),
            )
            for c in CHECKS
        ]
    )
    return one.select(F.inline(rows))


TRANSACTION_QUALITY_REPORT_SQL = """
WITH c AS (
  SELECT count(*) AS lines,
    count(*) FILTER (WHERE spend IS NULL) AS null_spend,
    count(*) FILTER (WHERE spend < 0) AS negative_spend,
    count(*) FILTER (WHERE spend = 0) AS zero_spend,
    count(*) FILTER (WHERE units IS NULL) AS null_units,
    count(*) FILTER (WHERE hshd_num IS NULL) AS null_household,
    count(*) FILTER (WHERE hshd_num IS NOT NULL AND hshd_num NOT IN (SELECT hshd_num FROM households WHERE hshd_num IS NOT NULL)) AS unknown_household,
    count(*) FILTER (WHERE product_num NOT IN (SELECT product_num FROM products WHERE product_num IS NOT NULL) OR product_num IS NULL) AS unknown_product,
    count(*) FILTER (WHERE week_num IS NULL OR year IS NULL) AS null_week,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM transactions)) AS repeated_line
  FROM transactions)
SELECT check_name, CAST(lines_ AS BIGINT) AS lines, lines_ / c.lines AS share FROM c,
  (VALUES ('null_spend'), ('negative_spend'), ('zero_spend'), ('null_units'), ('null_household'),
          ('unknown_household'), ('unknown_product'), ('null_week'), ('repeated_line')) v(check_name),
  LATERAL (SELECT CASE v.check_name WHEN 'null_spend' THEN c.null_spend WHEN 'negative_spend' THEN c.negative_spend
     WHEN 'zero_spend' THEN c.zero_spend WHEN 'null_units' THEN c.null_units WHEN 'null_household' THEN c.null_household
     WHEN 'unknown_household' THEN c.unknown_household WHEN 'unknown_product' THEN c.unknown_product
     WHEN 'null_week' THEN c.null_week ELSE c.repeated_line END AS lines_)
"""
