"""Correlation reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens import schema as S
from basketlens.functions.correlation import pearson_matrix, pearson_matrix_sql
from basketlens.operators.cleaning import coerce_numeric_sql
from basketlens.operators.enrich import ENRICH_TRANSACTIONS_SQL

HOUSEHOLD_COLUMNS = [
    "transaction_frequency",
    "average_spend",
    "product_diversity",
    "days_active",
    "total_spend",
    "customer_status",
]

TARGET = "customer_status"


def line_feature_correlations(numeric: DataFrame) -> DataFrame:
    """Correlation matrix of the six cleaned numeric line columns."""
    return pearson_matrix(numeric, S.NUMERIC)


LINE_FEATURE_CORRELATIONS_SQL = pearson_matrix_sql(coerce_numeric_sql(ENRICH_TRANSACTIONS_SQL), S.NUMERIC)


def household_profile_columns(analysis: DataFrame, retention: DataFrame) -> DataFrame:
    """The six household columns: engagement metrics, lifetime, value, status."""
    return analysis.join(retention.select("hshd_num", "days_active", "total_spend"), "hshd_num", "left").select(
        "transaction_frequency",
        "average_spend",
        "product_diversity",
        "days_active",
        "total_spend",
        F.when(F.col("at_risk"), F.lit(1)).otherwise(F.lit(0)).alias(TARGET),
    )


def engagement_correlations(profile: DataFrame) -> DataFrame:
    return pearson_matrix(profile, HOUSEHOLD_COLUMNS)


def target_correlations(matrix: DataFrame, target: str = TARGET) -> DataFrame:
    """Each column's signed correlation with the target, ascending, NULLs last."""
    return (
        matrix.where(F.col("y") == F.lit(target))
        .select(F.col("x").alias("feature"), "corr")
        .orderBy(F.col("corr").asc_nulls_last(), "feature")
    )


def engagement_correlations_sql(analysis_sql: str, retention_sql: str) -> str:
    rel = f"""
SELECT a.transaction_frequency, a.average_spend, a.product_diversity, r.days_active, r.total_spend,
       CASE WHEN a.at_risk THEN 1 ELSE 0 END AS customer_status
FROM ({analysis_sql}) a LEFT JOIN ({retention_sql}) r ON a.hshd_num = r.hshd_num
"""
    return pearson_matrix_sql(rel, HOUSEHOLD_COLUMNS)


def target_correlations_sql(matrix_sql: str) -> str:
    return (
        f"SELECT x AS feature, corr FROM ({matrix_sql}) WHERE y = '{TARGET}' "
        "ORDER BY corr ASC NULLS LAST, feature"
    )


def _household_sql() -> tuple[str, str]:
    from basketlens.operators.customers import ENGAGEMENT_ANALYSIS_SQL, RETENTION_ANALYSIS_SQL

    matrix = engagement_correlations_sql(ENGAGEMENT_ANALYSIS_SQL, RETENTION_ANALYSIS_SQL)
    return matrix, target_correlations_sql(matrix)


ENGAGEMENT_CORRELATIONS_SQL, TARGET_CORRELATIONS_SQL = _household_sql()
