"""Line-level joins: enrichment, the household lookup and its export.

The joins are plain equi-joins; Catalyst and AQE choose broadcast or
sort-merge from the measured sizes (no side is forced into a broadcast, as
the household dimension grows with the data) and split skewed join
partitions at run time, which matters for the store card household.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens import schema as S
from basketlens.functions.text import display_text


def enrich_transactions(t: DataFrame, h: DataFrame, p: DataFrame) -> DataFrame:
    """Every line with its household and product attributes (left joins).

    A line with no matching record keeps NULLs; a NULL key matches nothing;
    a line matching k household and m product records appears
    max(1,k)·max(1,m) times.
    """
    return (
        t.join(h, "hshd_num", "left")
        .join(p, "product_num", "left")
        .select(*S.TRANSACTION_COLUMNS, *S.HOUSEHOLD_ATTRIBUTES, *S.PRODUCT_ATTRIBUTES)
    )


ENRICH_TRANSACTIONS_SQL = """
SELECT t.*, h.* EXCLUDE (hshd_num), p.* EXCLUDE (product_num)
FROM transactions t
LEFT JOIN households h ON t.hshd_num = h.hshd_num
LEFT JOIN products p ON t.product_num = p.product_num
"""


def purchase_history(t: DataFrame, h: DataFrame, p: DataFrame) -> DataFrame:
    """t ⋈ h ⋈ p (inner joins) in the 19 lookup columns, values unchanged."""
    return t.join(h, "hshd_num").join(p, "product_num").select(*S.LOOKUP_COLUMNS)


def household_transactions(t: DataFrame, h: DataFrame, p: DataFrame, hshd_num: int) -> DataFrame:
    """One household's lines with household and product details, sorted.

    The literal key filter is pushed into both the transactions and the
    households scans.  Sorted ascending, NULLs first, on the seven lookup
    keys; ``purchase`` is not a sort key.
    """
    key = F.col("hshd_num") == F.lit(hshd_num)
    return (
        purchase_history(t.where(key), h.where(key), p)
        .orderBy(*[F.col(c).asc_nulls_first() for c in S.LOOKUP_SORT])
    )


_HISTORY_SQL = """
SELECT t.hshd_num, t.basket_num, t.purchase, t.product_num, p.department, p.commodity, t.spend,
       t.units, t.store_r, t.week_num, t.year, h.l, h.age_range, h.marital, h.income_range,
       h.homeowner, h.hshd_composition, h.hh_size, h.children
FROM transactions t
JOIN households h ON t.hshd_num = h.hshd_num
JOIN products p ON t.product_num = p.product_num
"""

_SORT_SQL = ", ".join(f"{c} ASC NULLS FIRST" for c in S.LOOKUP_SORT)


def household_transactions_sql(hshd_num_sql: str) -> str:
    """SQL of the lookup for a household given as a SQL expression."""
    return f"SELECT * FROM ({_HISTORY_SQL}) WHERE hshd_num = {hshd_num_sql} ORDER BY {_SORT_SQL}"


def household_dashboard_lookup(t: DataFrame, h: DataFrame, p: DataFrame, hshd_num: int) -> DataFrame:
    """The lookup page rows: household_transactions with text cleaned for display.

    Rows are sorted on the uncleaned keys first; text columns are then
    stripped and NULL or blank shown as 'N/A'.  Numbers and dates keep
    their values.
    """
    rows = household_transactions(t, h, p, hshd_num)
    text = {f.name for f in rows.schema.fields if f.dataType.simpleString() == "string"}
    return rows.select(*[display_text(F.col(c)).alias(c) if c in text else F.col(c) for c in S.LOOKUP_COLUMNS])


def household_dashboard_lookup_sql(hshd_num_sql: str, text_columns: list[str], ws_sql: str) -> str:
    cols = ", ".join(
        f"coalesce(nullif(trim({c}, {ws_sql}), ''), 'N/A') AS {c}" if c in text_columns else c
        for c in S.LOOKUP_COLUMNS
    )
    return f"SELECT {cols} FROM ({_HISTORY_SQL}) WHERE hshd_num = {hshd_num_sql} ORDER BY {_SORT_SQL}"


def household_history_layout(t: DataFrame, h: DataFrame, p: DataFrame) -> DataFrame:
    """Every household's history, laid out for per-household lookups.

    Range-partitioned on (hshd_num, basket_num) and sorted within each
    partition, so written files hold narrow household ranges and Parquet
    min/max statistics let a ``hshd_num = H`` read skip almost every row
    group.  Adding basket_num to the range key lets the store card's lines
    spread over several files instead of one oversized task.
    """
    return (
        purchase_history(t, h, p)
        .repartitionByRange("hshd_num", "basket_num")
        .sortWithinPartitions(*S.LOOKUP_SORT)
    )


def lookup_exported_history(history: DataFrame, hshd_num: int) -> DataFrame:
    """One household's lines from the exported history, in lookup order.

    ``history`` is the written export; the key filter reaches the Parquet
    reader, whose row-group statistics skip every file and row group whose
    household range excludes the key.
    """
    return history.where(F.col("hshd_num") == F.lit(hshd_num)).orderBy(
        *[F.col(c).asc_nulls_first() for c in S.LOOKUP_SORT]
    )


HOUSEHOLD_HISTORY_SQL = _HISTORY_SQL


# The lookup jobs show the smallest household number when none is chosen.
DEFAULT_HOUSEHOLD_SQL = "(SELECT min(hshd_num) FROM households)"

_LOOKUP_TEXT = [
    "department", "commodity", "store_r", "l", "age_range", "marital",
    "income_range", "homeowner", "hshd_composition", "hh_size", "children",
]


def _lookup_sql() -> tuple[str, str]:
    from basketlens.functions.text import WHITE_SPACE_SQL

    return (
        household_transactions_sql(DEFAULT_HOUSEHOLD_SQL),
        household_dashboard_lookup_sql(DEFAULT_HOUSEHOLD_SQL, _LOOKUP_TEXT, WHITE_SPACE_SQL),
    )


HOUSEHOLD_TRANSACTIONS_SQL, HOUSEHOLD_DASHBOARD_LOOKUP_SQL = _lookup_sql()
