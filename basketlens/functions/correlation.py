"""Pearson correlation matrices in one aggregation pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.numeric import round_half_even_2dp


def pearson_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Correlation of every ordered pair of ``columns``, on pairwise-complete rows.

    One ``agg`` computes the co-moments of each unordered pair; the 36 (or
    n²) result rows are unfolded from that single row.  corr is NULL with
    fewer than two complete rows or a constant column; the diagonal is 1
    otherwise, and values are clamped to [-1, 1] against rounding.
    """
    aggs = []
    for i, x in enumerate(columns):
        for y in columns[i:]:
            tag = f"{i}_{columns.index(y)}"
            aggs += [
                F.regr_count(F.col(y), F.col(x)).alias(f"n_{tag}"),
                F.regr_sxx(F.col(y), F.col(x)).alias(f"sxx_{tag}"),
                F.regr_syy(F.col(y), F.col(x)).alias(f"syy_{tag}"),
                F.regr_sxy(F.col(y), F.col(x)).alias(f"sxy_{tag}"),
            ]
    one = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).agg(*aggs)

    def corr(i: int, j: int):
        a, b = min(i, j), max(i, j)
        tag = f"{a}_{b}"
        ok = (F.col(f"n_{tag}") >= 2) & (F.col(f"sxx_{tag}") > 0) & (F.col(f"syy_{tag}") > 0)
        if i == j:
            return F.when(ok, F.lit(1.0))
        r = F.col(f"sxy_{tag}") / F.sqrt(F.col(f"sxx_{tag}") * F.col(f"syy_{tag}"))
        return F.when(ok, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))

    rows = F.array(
        *[
            F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), corr(i, j).alias("corr"))
            for i, x in enumerate(columns)
            for j, y in enumerate(columns)
        ]
    )
    return one.select(F.inline(rows)).select("x", "y", "corr", round_half_even_2dp(F.col("corr")).alias("corr_2dp"))


def pearson_matrix_sql(relation_sql: str, columns: list[str]) -> str:
    """DuckDB SQL of the same matrix over a relation."""
    parts = []
    for x in columns:
        for y in columns:
            n = f"regr_count({y}, {x})"
            sxx, syy, sxy = f"regr_sxx({y}, {x})", f"regr_syy({y}, {x})", f"regr_sxy({y}, {x})"
            ok = f"{n} >= 2 AND {sxx} > 0 AND {syy} > 0"
            val = "1.0" if x == y else f"greatest(-1.0, least(1.0, {sxy} / sqrt({sxx} * {syy})))"
            parts.append(
                f"SELECT '{x}' AS x, '{y}' AS y, CASE WHEN {ok} THEN {val} END AS corr FROM rel"
            )
    body = "\nUNION ALL\n".join(parts)
    return f"WITH rel AS ({relation_sql}) SELECT x, y, corr, round_even(corr, 2) AS corr_2dp FROM ({body})"
